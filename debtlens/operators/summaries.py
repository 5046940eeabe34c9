"""Quality profile and the summary tables of a processing run.

All of them read the cleaned panel ``P``. ``HP`` is P's headline rows of the
reporting year Y and ``v`` is ``debt_value_usd``. Single-row results are
cross-joins of one-row aggregates, each of which is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.functions.numbers import as_sum, to_billions
from debtlens.operators import clean
from debtlens.operators.clean import PANEL_SQL
from debtlens.sources.raw import RawTables

_Y = DEFAULT_CONFIG.main_year
_HC = DEFAULT_CONFIG.headline_code

PROFILE_COLUMNS = (
    "raw_rows",
    "raw_columns",
    "dedup_rows",
    "dedup_columns",
    "filtered_rows",
    "filtered_columns",
    "year_start",
    "year_end",
    "cleaned_rows",
    "countries",
    "indicators",
    "missing_values_after_cleaning",
)

SUMMARY_COLUMNS = (
    "main_year",
    "row_count",
    "country_count",
    "indicator_count",
    "total_external_debt_usd",
    "total_external_debt_billions_usd",
    "top_country",
    "top_country_debt_billions_usd",
    "lowest_country",
    "lowest_country_debt_billions_usd",
    "top_indicator",
    "top_indicator_billions_usd",
)


def headline_panel_rows(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG, all_years: bool = False) -> DataFrame:
    rows = panel.filter(F.col("series_code") == F.lit(config.headline_code))
    return rows if all_years else rows.filter(F.col("year") == F.lit(config.main_year))


def _with_billions(grouped: DataFrame) -> DataFrame:
    return grouped.withColumn("value_billions_usd", to_billions(F.col("debt_value_usd")))


# Profile ---------------------------------------------------------------------


def row_digest(df: DataFrame) -> Column:
    """256 bits that tell whole rows of text columns apart: equal rows, nulls
    included, have equal digests, and different rows have different ones."""
    names = [f"`{c}`" for c in df.columns]
    # The lengths tell where each cell ends, and '-' marks a null.
    lengths = ", ".join(f"coalesce(cast(length({c}) AS string), '-')" for c in names)
    return F.expr(f"unhex(sha2(concat(concat_ws(' ', {lengths}), ':', concat_ws('', {', '.join(names)})), 256))")


def profile_stages(
    normalised: RawTables,
    config: PanelConfig = DEFAULT_CONFIG,
    approximate: bool = False,
    panel: DataFrame | None = None,
):
    """The one-row quality profile and the panel rows it describes.

    The copies of each row are counted by a digest of the whole row, so only
    digests are shuffled: their counts give the raw and deduplicated row counts,
    the filter flag the filtered count. A panel that is already computed may be
    passed in for the panel counts.
    """
    layout = clean.resolve_layout(normalised.data, config)
    columns = len(normalised.data.columns)
    flagged = normalised.data.select(row_digest(normalised.data).alias("__row"), clean.keep_predicate(config).alias("__keep"))
    stages = flagged.groupBy("__row", "__keep").agg(F.count(F.lit(1)).alias("__copies")).agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).cast("long").alias("dedup_rows"),
        F.count_if("__keep").cast("long").alias("filtered_rows"),
    )
    rows = clean.panel_rows(normalised, config) if panel is None else panel
    distinct = (
        (lambda c: F.approx_count_distinct(c, 0.01)) if approximate else (lambda c: F.count_distinct(c))
    )
    panel_stats = rows.agg(
        F.count(F.lit(1)).cast("long").alias("cleaned_rows"),
        distinct("country_code").cast("long").alias("countries"),
        distinct("series_code").cast("long").alias("indicators"),
        F.count_if(F.col("debt_value_usd").isNull()).cast("long").alias("missing_values_after_cleaning"),
    )
    profile = stages.crossJoin(F.broadcast(panel_stats)).select(
        "raw_rows",
        F.lit(columns).cast("long").alias("raw_columns"),
        "dedup_rows",
        F.lit(columns).cast("long").alias("dedup_columns"),
        "filtered_rows",
        F.lit(columns).cast("long").alias("filtered_columns"),
        F.lit(layout.year_start).alias("year_start"),
        F.lit(layout.year_end).alias("year_end"),
        "cleaned_rows",
        "countries",
        "indicators",
        "missing_values_after_cleaning",
    )
    return profile, rows


def quality_profile(normalised: RawTables, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Row and column counts of each cleaning stage and the panel's size, one row."""
    return profile_stages(normalised, config)[0]


def approx_quality_profile(normalised: RawTables, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """As :func:`quality_profile`, with HyperLogLog++ distinct counts (1%
    relative standard deviation) for countries and indicators."""
    return profile_stages(normalised, config, approximate=True)[0]


# Summary tables ----------------------------------------------------------------


#: Rows of the stored top-country table.
TOP_ROWS = 20


def country_rows(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """All HP rows with the columns of the top-country table."""
    return headline_panel_rows(panel, config).select(
        "country_name", "country_code", "region", "income_group", "year", "debt_value_usd", "value_billions_usd"
    )


def top_countries(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG, n: int = TOP_ROWS) -> DataFrame:
    """The n largest HP rows (not aggregated); ties to the smaller name, then code."""
    return (
        country_rows(panel, config)
        .orderBy(F.desc("debt_value_usd"), F.asc("country_name"), F.asc("country_code"))
        .limit(n)
    )


def _indicator_sums(panel: DataFrame, config: PanelConfig) -> DataFrame:
    """Year-Y sum per (series_code, series_name, measure_type), in no order."""
    grouped = (
        panel.filter(F.col("year") == F.lit(config.main_year))
        .groupBy("series_code", "series_name", "measure_type")
        .agg(as_sum(F.sum("debt_value_usd")).alias("debt_value_usd"))
    )
    return _with_billions(grouped)


def indicator_totals(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-Y sum per (series_code, series_name, measure_type), largest first."""
    return _indicator_sums(panel, config).orderBy(F.desc("debt_value_usd"), F.asc("series_code"))


def region_totals(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sum of HP per region (a blank region is a group of its own), largest first."""
    grouped = headline_panel_rows(panel, config).groupBy("region").agg(
        as_sum(F.sum("debt_value_usd")).alias("debt_value_usd")
    )
    return _with_billions(grouped).orderBy(F.desc("debt_value_usd"), F.asc("region"))


def global_trend(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headline sum per year over all countries, by year."""
    grouped = headline_panel_rows(panel, config, all_years=True).groupBy("year").agg(
        as_sum(F.sum("debt_value_usd")).alias("debt_value_usd")
    )
    return _with_billions(grouped).orderBy("year")


def region_totals_by_year(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`region_totals` for every year at once."""
    grouped = headline_panel_rows(panel, config, all_years=True).groupBy("year", "region").agg(
        as_sum(F.sum("debt_value_usd")).alias("debt_value_usd")
    )
    return _with_billions(grouped).orderBy("year", F.desc("debt_value_usd"), F.asc("region"))


def indicator_totals_by_year(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`indicator_totals` for every year at once."""
    grouped = panel.groupBy("year", "series_code", "series_name", "measure_type").agg(
        as_sum(F.sum("debt_value_usd")).alias("debt_value_usd")
    )
    return _with_billions(grouped).orderBy("year", F.desc("debt_value_usd"), F.asc("series_code"))


def headline_summary(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Twelve headline facts of year Y, one row.

    The top and lowest rows come from ``min_by``/``max_by`` over an ordering
    struct, which combine map-side, so no sort of HP is needed.
    """
    counts = panel.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("country_code").cast("long").alias("country_count"),
        F.count_distinct("series_code").cast("long").alias("indicator_count"),
    )
    v = F.col("debt_value_usd")
    named = F.struct(F.col("country_name").alias("name"), F.col("value_billions_usd").alias("billions"))
    headline = headline_panel_rows(panel, config).agg(
        F.sum(v).alias("__total"),
        F.min_by(named, F.struct((-v).alias("neg"), F.col("country_name"), F.col("country_code"))).alias("__top"),
        F.max_by(named, F.struct((-v).alias("neg"), F.col("country_name"), F.col("country_code"))).alias("__low"),
    )
    totals = _indicator_sums(panel, config)
    top_indicator = totals.agg(
        F.min_by(
            F.struct(F.col("series_name").alias("name"), F.col("value_billions_usd").alias("billions")),
            F.struct((-F.col("debt_value_usd")).alias("neg"), F.col("series_code")),
        ).alias("__ind")
    )
    total = F.coalesce(F.col("__total").cast("double"), F.lit(0.0))
    return (
        counts.crossJoin(F.broadcast(headline)).crossJoin(F.broadcast(top_indicator))
        .select(
            F.lit(config.main_year).cast("long").alias("main_year"),
            "row_count",
            "country_count",
            "indicator_count",
            total.alias("total_external_debt_usd"),
            (F.coalesce(F.col("__total"), F.lit(0).cast("decimal(38,4)")).cast("double") / F.lit(1e9))
            .alias("total_external_debt_billions_usd"),
            F.col("__top.name").alias("top_country"),
            F.col("__top.billions").alias("top_country_debt_billions_usd"),
            F.col("__low.name").alias("lowest_country"),
            F.col("__low.billions").alias("lowest_country_debt_billions_usd"),
            F.col("__ind.name").alias("top_indicator"),
            F.col("__ind.billions").alias("top_indicator_billions_usd"),
        )
    )


# DuckDB restatements with the default parameters --------------------------------

_HP = f"(SELECT * FROM panel WHERE series_code = '{_HC}' AND year = {_Y})"

_YEAR_COLUMNS_SQL = (
    "(SELECT column_name FROM information_schema.columns WHERE table_name = 'debt_wide' "
    "AND regexp_full_match(column_name, 'y[0-9]{4}') "
    f"AND CAST(substr(column_name, 2) AS INTEGER) BETWEEN {DEFAULT_CONFIG.start_year} AND {DEFAULT_CONFIG.end_year})"
)

QUALITY_PROFILE_SELECT_SQL = f"""
SELECT
  (SELECT COUNT(*) FROM debt_wide) AS raw_rows,
  (SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'debt_wide') AS raw_columns,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_trimmed)) AS dedup_rows,
  (SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'debt_wide') AS dedup_columns,
  (SELECT COUNT(*) FROM kept) AS filtered_rows,
  (SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'debt_wide') AS filtered_columns,
  (SELECT substr(min(column_name), 2) FROM {_YEAR_COLUMNS_SQL}) AS year_start,
  (SELECT substr(max(column_name), 2) FROM {_YEAR_COLUMNS_SQL}) AS year_end,
  (SELECT COUNT(*) FROM panel) AS cleaned_rows,
  (SELECT COUNT(DISTINCT country_code) FROM panel) AS countries,
  (SELECT COUNT(DISTINCT series_code) FROM panel) AS indicators,
  (SELECT COUNT(*) FROM panel WHERE debt_value_usd IS NULL) AS missing_values_after_cleaning
"""
QUALITY_PROFILE_SQL = PANEL_SQL + QUALITY_PROFILE_SELECT_SQL

TOP_COUNTRIES_SQL = PANEL_SQL + f"""
SELECT country_name, country_code, region, income_group, year, debt_value_usd, value_billions_usd
FROM {_HP} h ORDER BY debt_value_usd DESC, country_name, country_code LIMIT 20
"""

INDICATOR_TOTALS_SQL = PANEL_SQL + f"""
SELECT series_code, series_name, measure_type, CAST(SUM(debt_value_usd) AS DECIMAL(38,4)) AS debt_value_usd,
       CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS value_billions_usd
FROM panel WHERE year = {_Y} GROUP BY series_code, series_name, measure_type
"""

REGION_TOTALS_SQL = PANEL_SQL + f"""
SELECT region, CAST(SUM(debt_value_usd) AS DECIMAL(38,4)) AS debt_value_usd,
       CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS value_billions_usd
FROM {_HP} h GROUP BY region
"""

GLOBAL_TREND_SQL = PANEL_SQL + f"""
SELECT year, CAST(SUM(debt_value_usd) AS DECIMAL(38,4)) AS debt_value_usd,
       CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS value_billions_usd
FROM panel WHERE series_code = '{_HC}' GROUP BY year
"""

REGION_TOTALS_BY_YEAR_SQL = PANEL_SQL + f"""
SELECT year, region, CAST(SUM(debt_value_usd) AS DECIMAL(38,4)) AS debt_value_usd,
       CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS value_billions_usd
FROM panel WHERE series_code = '{_HC}' GROUP BY year, region
"""

INDICATOR_TOTALS_BY_YEAR_SQL = PANEL_SQL + """
SELECT year, series_code, series_name, measure_type, CAST(SUM(debt_value_usd) AS DECIMAL(38,4)) AS debt_value_usd,
       CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS value_billions_usd
FROM panel GROUP BY year, series_code, series_name, measure_type
"""

_HEADLINE_SUMMARY_BODY = f""",
hp AS {_HP},
totals AS (
  SELECT series_code, series_name, SUM(debt_value_usd) AS s, CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS b
  FROM panel WHERE year = {_Y} GROUP BY series_code, series_name, measure_type
),
top_row AS (SELECT country_name, value_billions_usd FROM hp ORDER BY debt_value_usd DESC, country_name, country_code LIMIT 1),
low_row AS (SELECT country_name, value_billions_usd FROM hp ORDER BY debt_value_usd ASC, country_name DESC, country_code DESC LIMIT 1),
top_ind AS (SELECT series_name, b FROM totals ORDER BY s DESC, series_code LIMIT 1),
summary AS (
  SELECT CAST({_Y} AS BIGINT) AS main_year,
         (SELECT COUNT(*) FROM panel) AS row_count,
         (SELECT COUNT(DISTINCT country_code) FROM panel) AS country_count,
         (SELECT COUNT(DISTINCT series_code) FROM panel) AS indicator_count,
         CAST(COALESCE((SELECT SUM(debt_value_usd) FROM hp), 0) AS DOUBLE) AS total_external_debt_usd,
         CAST(COALESCE((SELECT SUM(debt_value_usd) FROM hp), 0) AS DOUBLE) / 1e9 AS total_external_debt_billions_usd,
         (SELECT country_name FROM top_row) AS top_country,
         (SELECT value_billions_usd FROM top_row) AS top_country_debt_billions_usd,
         (SELECT country_name FROM low_row) AS lowest_country,
         (SELECT value_billions_usd FROM low_row) AS lowest_country_debt_billions_usd,
         (SELECT series_name FROM top_ind) AS top_indicator,
         (SELECT b FROM top_ind) AS top_indicator_billions_usd
)
"""

HEADLINE_SUMMARY_CTES_SQL = PANEL_SQL + _HEADLINE_SUMMARY_BODY
HEADLINE_SUMMARY_SQL = HEADLINE_SUMMARY_CTES_SQL + "SELECT * FROM summary"

