"""The report's data work: derived insights and the formatted tables.

Everything is computed from the summary tables of a run (top countries,
region totals, indicator totals, the global trend and the headline summary),
so the report can be produced either from a live panel or from the written
outputs of a processing run. Amounts are shown as ``money`` ('$1,234.50B')
and shares as ``pct`` ('12.34%'); both round the exact double half to even.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG
from debtlens.functions.formatting import grouped_int, money, pct
from debtlens.operators import summaries


class Summaries(NamedTuple):
    """The summary tables a report is built from."""

    top_countries: DataFrame
    indicator_totals: DataFrame
    region_totals: DataFrame
    global_trend: DataFrame
    headline: DataFrame
    profile: DataFrame | None = None
    country_rows: DataFrame | None = None


def from_panel(panel: DataFrame, config=DEFAULT_CONFIG, profile: DataFrame | None = None) -> Summaries:
    return Summaries(
        summaries.top_countries(panel, config),
        summaries.indicator_totals(panel, config),
        summaries.region_totals(panel, config),
        summaries.global_trend(panel, config),
        summaries.headline_summary(panel, config),
        profile,
        summaries.country_rows(panel, config),
    )


def _first_rows(s: Summaries, n: int) -> DataFrame:
    """The n largest country rows; stored summaries hold ``TOP_ROWS`` of them at most."""
    if s.country_rows is None and n > summaries.TOP_ROWS:
        raise ValueError(f"The stored summary holds the {summaries.TOP_ROWS} largest rows, not {n}; start from the panel.")
    rows = s.top_countries if s.country_rows is None else s.country_rows
    return rows.orderBy(F.desc("debt_value_usd"), F.asc("country_name"), F.asc("country_code")).limit(n)


def _total(s: Summaries) -> DataFrame:
    return s.headline.select(
        F.col("main_year").cast("int").alias("main_year"),
        F.col("total_external_debt_billions_usd").alias("__total"),
    )


def _share(numerator, total):
    return F.when(total != 0, F.lit(100.0) * numerator / total)


def top_n_concentration(s: Summaries, n: int = 10) -> DataFrame:
    """Percent of the headline total held by the first n top-country rows."""
    first = _first_rows(s, n).agg(F.sum("value_billions_usd").alias("__top"), F.count(F.lit(1)).alias("__rows"))
    return _total(s).crossJoin(F.broadcast(first)).select(
        "main_year",
        F.lit(n).cast("long").alias("top_n"),
        F.when(F.col("__rows") > 0, _share(F.col("__top"), F.col("__total"))).alias("top_n_share_pct"),
    )


def leading_region(s: Summaries) -> DataFrame:
    """The largest region, its billions and its percent of the headline total."""
    best = s.region_totals.orderBy(F.desc("debt_value_usd"), F.asc("region")).limit(1)
    return best.crossJoin(F.broadcast(_total(s))).select(
        "region", "value_billions_usd", _share(F.col("value_billions_usd"), F.col("__total")).alias("share_pct")
    )


def period_change(s: Summaries) -> DataFrame:
    """First and last year of the trend and the percent change between them."""
    ends = s.global_trend.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("value_billions_usd", "year").alias("__first"),
        F.max_by("value_billions_usd", "year").alias("__last"),
        F.count(F.lit(1)).alias("__years"),
    )
    return ends.filter(F.col("__years") > 0).select(
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        F.when(F.col("__first") != 0, F.lit(100.0) * (F.col("__last") - F.col("__first")) / F.col("__first"))
        .alias("change_pct"),
    )


def insights(s: Summaries) -> DataFrame:
    """The five headline sentences; a sentence whose value is missing is left out."""
    total = _total(s)
    top = s.headline.select("top_country", "top_country_debt_billions_usd")
    conc = top_n_concentration(s).select("top_n_share_pct")
    region = leading_region(s)
    change = period_change(s)
    y = F.col("main_year").cast("string")
    sentences = [
        total.select(
            F.lit(1).alias("position"),
            F.when(F.col("__total").isNotNull(),
                   F.concat(F.lit("In "), y, F.lit(", total external debt across the analysed countries was "),
                            money(F.col("__total")), F.lit("."))).alias("text"),
        ),
        top.select(
            F.lit(2).alias("position"),
            F.concat(F.col("top_country"), F.lit(" had the highest total external debt at "),
                     money(F.col("top_country_debt_billions_usd")), F.lit(".")).alias("text"),
        ),
        conc.select(
            F.lit(3).alias("position"),
            F.concat(F.lit("The top 10 countries accounted for "), pct(F.col("top_n_share_pct")),
                     F.lit(" of total external debt.")).alias("text"),
        ),
        region.select(
            F.lit(4).alias("position"),
            F.concat(F.col("region"), F.lit(" was the largest regional contributor with "),
                     money(F.col("value_billions_usd")), F.lit(", or "), pct(F.col("share_pct")),
                     F.lit(" of the analysed total.")).alias("text"),
        ),
        change.select(
            F.lit(5).alias("position"),
            F.concat(F.lit("From "), F.col("first_year").cast("string"), F.lit(" to "),
                     F.col("last_year").cast("string"), F.lit(", total external debt changed by "),
                     pct(F.col("change_pct")), F.lit(".")).alias("text"),
        ),
    ]
    out = sentences[0]
    for part in sentences[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("text").isNotNull()).select(F.col("position").cast("int"), "text").orderBy("position")


KEY_METRIC_LABELS = (
    "Main reporting year",
    "Processed rows",
    "Countries",
    "Indicators",
    "Total external debt",
    "Highest-debt country",
    "Lowest-debt country",
)


def key_metrics(s: Summaries) -> DataFrame:
    """Seven (metric, value) rows of the reporting year, as text."""
    if s.profile is None:
        raise ValueError("key metrics need the quality profile")
    joined = s.headline.crossJoin(F.broadcast(s.profile.select("cleaned_rows")))
    values = (
        F.col("main_year").cast("string"),
        grouped_int(F.col("cleaned_rows")),
        grouped_int(F.col("country_count")),
        grouped_int(F.col("indicator_count")),
        money(F.col("total_external_debt_billions_usd")),
        F.col("top_country"),
        F.col("lowest_country"),
    )
    labelled = joined.select(*[v.alias(label) for v, label in zip(values, KEY_METRIC_LABELS)])
    metrics = list(KEY_METRIC_LABELS)
    long = labelled.unpivot([], metrics, "metric", "value")
    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return long.orderBy(order)


def ranked_country_table(s: Summaries, n: int = 10) -> DataFrame:
    """Positions 1..n of the top-country rows with region and money amount."""
    first = _first_rows(s, n)
    order = Window.orderBy(F.desc("debt_value_usd"), F.asc("country_name"), F.asc("country_code"))
    # At most n rows reach this window.
    return first.select(
        F.row_number().over(order).cast("int").alias("position"),
        "country_name",
        "region",
        money(F.col("value_billions_usd")).alias("debt"),
    ).orderBy("position")


def region_table(s: Summaries) -> DataFrame:
    """Every region with its money amount, largest first."""
    return s.region_totals.orderBy(F.desc("debt_value_usd"), F.asc("region")).select(
        "region", money(F.col("value_billions_usd")).alias("debt")
    )


def indicator_table(s: Summaries, n: int = 10) -> DataFrame:
    """The n largest indicator totals with measure type and money amount
    (n is 10 in the long layout and 8 in the short one)."""
    return (
        s.indicator_totals.orderBy(F.desc("debt_value_usd"), F.asc("series_code"))
        .limit(n)
        .select("series_name", "measure_type", money(F.col("value_billions_usd")).alias("value"),
                "debt_value_usd", "series_code")
        .orderBy(F.desc("debt_value_usd"), F.asc("series_code"))
        .select("series_name", "measure_type", "value")
    )


# DuckDB restatements over the headline-summary CTEs (default parameters).
_MONEY = "'$' || format('{{:,.2f}}', {x}) || 'B'"
_PCT = "format('{{:,.2f}}', {x}) || '%'"

_REPORT_SQL = summaries.HEADLINE_SUMMARY_CTES_SQL + f""",
top20 AS (SELECT * FROM hp ORDER BY debt_value_usd DESC, country_name, country_code LIMIT 20),
top10 AS (SELECT * FROM top20 ORDER BY debt_value_usd DESC, country_name, country_code LIMIT 10),
regions AS (SELECT region, SUM(debt_value_usd) AS s, CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS b
            FROM hp GROUP BY region),
top_region AS (SELECT region, b FROM regions ORDER BY s DESC, region LIMIT 1),
trend AS (SELECT year, CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS b FROM panel
          WHERE series_code = '{DEFAULT_CONFIG.headline_code}' GROUP BY year),
conc AS (
  SELECT CAST({DEFAULT_CONFIG.main_year} AS INTEGER) AS main_year, CAST(10 AS BIGINT) AS top_n,
         CASE WHEN (SELECT COUNT(*) FROM top10) > 0 AND (SELECT total_external_debt_billions_usd FROM summary) <> 0
              THEN 100.0 * (SELECT SUM(value_billions_usd) FROM top10) / (SELECT total_external_debt_billions_usd FROM summary)
         END AS top_n_share_pct
),
region_lead AS (
  SELECT region, b AS value_billions_usd,
         CASE WHEN t.total_external_debt_billions_usd <> 0 THEN 100.0 * b / t.total_external_debt_billions_usd END AS share_pct
  FROM top_region, summary t
),
change AS (
  SELECT CAST(MIN(year) AS INTEGER) AS first_year, CAST(MAX(year) AS INTEGER) AS last_year,
         CASE WHEN arg_min(b, year) <> 0 THEN 100.0 * (arg_max(b, year) - arg_min(b, year)) / arg_min(b, year) END AS change_pct
  FROM trend HAVING COUNT(*) > 0
)
"""

TOP_N_CONCENTRATION_SQL = _REPORT_SQL + "SELECT * FROM conc"
LEADING_REGION_SQL = _REPORT_SQL + "SELECT * FROM region_lead"
PERIOD_CHANGE_SQL = _REPORT_SQL + "SELECT * FROM change"
INSIGHTS_SQL = _REPORT_SQL + f"""
SELECT * FROM (
  SELECT 1 AS position, 'In ' || main_year || ', total external debt across the analysed countries was '
         || {_MONEY.format(x="total_external_debt_billions_usd")} || '.' AS text FROM summary
  UNION ALL
  SELECT 2, top_country || ' had the highest total external debt at '
         || {_MONEY.format(x="top_country_debt_billions_usd")} || '.' FROM summary
  UNION ALL
  SELECT 3, 'The top 10 countries accounted for ' || {_PCT.format(x="top_n_share_pct")} || ' of total external debt.'
  FROM conc
  UNION ALL
  SELECT 4, region || ' was the largest regional contributor with ' || {_MONEY.format(x="value_billions_usd")}
         || ', or ' || {_PCT.format(x="share_pct")} || ' of the analysed total.' FROM region_lead
  UNION ALL
  SELECT 5, 'From ' || first_year || ' to ' || last_year || ', total external debt changed by '
         || {_PCT.format(x="change_pct")} || '.' FROM change
) WHERE text IS NOT NULL
"""
KEY_METRICS_SQL = _REPORT_SQL + f"""
SELECT 'Main reporting year' AS metric, CAST(main_year AS VARCHAR) AS value FROM summary
UNION ALL SELECT 'Processed rows', format('{{:,d}}', row_count) FROM summary
UNION ALL SELECT 'Countries', format('{{:,d}}', country_count) FROM summary
UNION ALL SELECT 'Indicators', format('{{:,d}}', indicator_count) FROM summary
UNION ALL SELECT 'Total external debt', {_MONEY.format(x="total_external_debt_billions_usd")} FROM summary
UNION ALL SELECT 'Highest-debt country', top_country FROM summary
UNION ALL SELECT 'Lowest-debt country', lowest_country FROM summary
"""
RANKED_COUNTRY_TABLE_SQL = _REPORT_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY debt_value_usd DESC, country_name, country_code) AS INTEGER) AS position,
       country_name, region, {_MONEY.format(x="value_billions_usd")} AS debt
FROM top10
"""
REGION_TABLE_SQL = _REPORT_SQL + f"SELECT region, {_MONEY.format(x='b')} AS debt FROM regions"
INDICATOR_TABLE_SQL = _REPORT_SQL + f"""
SELECT series_name, measure_type, {_MONEY.format(x="value_billions_usd")} AS value FROM (
  SELECT series_code, series_name, measure_type, SUM(debt_value_usd) AS s,
         CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS value_billions_usd
  FROM panel WHERE year = {DEFAULT_CONFIG.main_year} GROUP BY series_code, series_name, measure_type
  ORDER BY s DESC, series_code LIMIT 10)
"""
