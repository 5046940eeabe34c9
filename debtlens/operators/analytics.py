"""The thirty analytical queries over the star, plus the year-over-year change.

Each takes the three star tables and the configuration (reporting year Y and
headline code) and returns a lazy DataFrame. ``H`` below is the fact rows of
the headline series in year Y and ``v`` is ``debt_value_usd``.

Plan shape:

* aggregates by country or indicator *name* first aggregate the fact by
  *code* (map-side combine), then join the small result to the dimension, so
  the large side never crosses a join;
* one-row scalars (a total, a mean) are cross-joined with ``broadcast``: their
  size is exactly one row;
* top-k reports use ``orderBy(...).limit(k)`` (each partition keeps k rows);
  per-group top-k uses a rank filter, which Spark plans with a partial
  group limit before the shuffle;
* the global rank uses running counts of distinct amounts (:func:`rank_by`),
  not a window without partitioning.

Ties are broken by name and code wherever the query leaves them open, but
never inside ``RANK``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.functions.numbers import FACT_BILLIONS_TYPE, as_sum, exceeds_share, mean_of, percent_of
from debtlens.operators.ids import rank_by
from debtlens.operators.star import STAR_SQL, Star

_Y = DEFAULT_CONFIG.main_year
_HC = DEFAULT_CONFIG.headline_code


def fact_of_year(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    return star.fact.filter(F.col("year") == F.lit(config.main_year))


def headline_rows(star: Star, config: PanelConfig = DEFAULT_CONFIG, all_years: bool = False) -> DataFrame:
    """``H``: fact rows of the headline series (of year Y unless ``all_years``)."""
    rows = star.fact.filter(F.col("indicator_code") == F.lit(config.headline_code))
    return rows if all_years else rows.filter(F.col("year") == F.lit(config.main_year))


def with_country_name(df: DataFrame, star: Star, *extra: str) -> DataFrame:
    return df.join(star.countries.select("country_code", "country_name", *extra), "country_code")


def with_indicator_name(df: DataFrame, star: Star, *extra: str) -> DataFrame:
    return df.join(star.indicators.select("indicator_code", "indicator_name", *extra), "indicator_code")


def order_position(fact: DataFrame) -> Column:
    """Order of fact rows: ``debt_id``, or the panel-order key of an
    unnumbered fact (the same order)."""
    return F.col("debt_id") if "debt_id" in fact.columns else F.col("panel_order")


# Basic queries ---------------------------------------------------------------


def distinct_country_names(star: Star) -> DataFrame:
    """Every distinct country name of the country dimension (byte order)."""
    return star.countries.select("country_name").distinct().orderBy(F.col("country_name").asc_nulls_last())


def country_count(star: Star) -> DataFrame:
    return star.countries.agg(F.count(F.lit(1)).alias("total_countries"))


def indicator_count(star: Star) -> DataFrame:
    return star.indicators.agg(F.count(F.lit(1)).alias("total_indicators"))


def first_records(star: Star, n: int = 10) -> DataFrame:
    """The n fact rows with the smallest ids, with country and indicator names."""
    fact = star.fact
    if "debt_id" in fact.columns:
        first = fact.orderBy("debt_id").limit(n)
    else:
        # The n smallest panel keys are the rows numbered 1..n.
        first = fact.orderBy("panel_order").limit(n).withColumn(
            "debt_id", F.row_number().over(Window.orderBy("panel_order")).cast("long")
        )
    named = with_indicator_name(with_country_name(first, star), star)
    return named.select(
        "debt_id", "country_name", "country_code", "indicator_name", "indicator_code", "year", "debt_value_usd"
    ).orderBy("debt_id")


def global_total(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sum of v over H and the sum of the stored billions (no row when H is empty)."""
    return (
        headline_rows(star, config)
        .groupBy("year")
        .agg(
            as_sum(F.sum("debt_value_usd")).alias("total_global_external_debt_usd"),
            F.sum("value_billions_usd").cast("decimal(38,8)").alias("total_global_external_debt_billions_usd"),
        )
    )


def distinct_indicator_names(star: Star) -> DataFrame:
    return star.indicators.select("indicator_name").distinct().orderBy(F.col("indicator_name").asc_nulls_last())


def records_per_country(star: Star) -> DataFrame:
    """Fact rows per country name, all years and indicators."""
    per_code = star.fact.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"))
    return (
        with_country_name(per_code, star)
        .groupBy("country_name")
        .agg(F.sum("n").cast("long").alias("record_count"))
        .orderBy(F.desc("record_count"), F.asc("country_name"))
    )


def records_above(star: Star, config: PanelConfig = DEFAULT_CONFIG, threshold: int | None = None) -> DataFrame:
    """Year-Y rows of any indicator with v strictly above the threshold."""
    limit = config.records_threshold if threshold is None else threshold
    rows = fact_of_year(star, config).filter(F.col("debt_value_usd") > F.lit(limit))
    named = with_indicator_name(with_country_name(rows, star), star)
    return named.select("country_name", "indicator_name", "year", "debt_value_usd").orderBy(
        F.desc("debt_value_usd"), "country_name", "indicator_name"
    )


def value_stats(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Minimum, maximum and mean of v over all year-Y rows, indicators pooled."""
    return fact_of_year(star, config).agg(
        F.min("debt_value_usd").alias("minimum_debt_usd"),
        F.max("debt_value_usd").alias("maximum_debt_usd"),
        mean_of(F.sum("debt_value_usd"), F.count("debt_value_usd")).alias("average_debt_usd"),
    )


def record_count(star: Star) -> DataFrame:
    return star.fact.agg(F.count(F.lit(1)).alias("total_records"))


# Intermediate queries --------------------------------------------------------


def total_by_country(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sum of H per country name (codes sharing a name add up)."""
    per_code = headline_rows(star, config).groupBy("country_code", "year").agg(F.sum("debt_value_usd").alias("s"))
    return (
        with_country_name(per_code, star)
        .groupBy("country_name", "year")
        .agg(as_sum(F.sum("s")).alias("total_external_debt_usd"))
        .orderBy(F.desc("total_external_debt_usd"), "country_name")
    )


def _top_headline(star: Star, config: PanelConfig, n: int, *extra: str) -> DataFrame:
    named = with_country_name(headline_rows(star, config), star, *extra)
    return named.orderBy(F.desc("debt_value_usd"), F.asc("country_name"), F.asc("country_code")).limit(n)


def highest_countries(star: Star, config: PanelConfig = DEFAULT_CONFIG, n: int = 10) -> DataFrame:
    """The n largest H rows, not aggregated."""
    return _top_headline(star, config, n).select(
        "country_name", F.col("debt_value_usd").alias("total_external_debt_usd")
    )


def average_by_country(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean headline amount per country name over the years present."""
    per_code = headline_rows(star, config, all_years=True).groupBy("country_code").agg(
        F.sum("debt_value_usd").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return (
        with_country_name(per_code, star)
        .groupBy("country_name")
        .agg(mean_of(F.sum("s"), F.sum("n")).alias("average_external_debt_usd"))
        .orderBy(F.desc("average_external_debt_usd"), "country_name")
    )


def total_by_indicator(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-Y sum per indicator name and measure type."""
    per_code = fact_of_year(star, config).groupBy("indicator_code").agg(F.sum("debt_value_usd").alias("s"))
    return (
        with_indicator_name(per_code, star, "measure_type")
        .groupBy("indicator_name", "measure_type")
        .agg(as_sum(F.sum("s")).alias("total_value_usd"))
    )


def _indicator_leaders(star: Star, config: PanelConfig, n: int) -> DataFrame:
    return total_by_indicator(star, config).orderBy(
        F.desc("total_value_usd"), F.asc("indicator_name"), F.asc("measure_type")
    ).limit(n)


def highest_indicator(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    return _indicator_leaders(star, config, 1)


def lowest_country(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The smallest H row (zero and negatives count)."""
    named = with_country_name(headline_rows(star, config), star)
    return (
        named.orderBy(F.asc("debt_value_usd"), F.asc("country_name"), F.asc("country_code"))
        .limit(1)
        .select("country_name", F.col("debt_value_usd").alias("total_external_debt_usd"))
    )


def total_by_country_indicator(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-Y sum per pair of country and indicator names."""
    per_codes = fact_of_year(star, config).groupBy("country_code", "indicator_code").agg(
        F.sum("debt_value_usd").alias("s")
    )
    named = with_indicator_name(with_country_name(per_codes, star), star)
    return (
        named.groupBy("country_name", "indicator_name")
        .agg(as_sum(F.sum("s")).alias("total_value_usd"))
        .orderBy(F.asc("country_name"), F.desc("total_value_usd"), F.asc("indicator_name"))
    )


def indicators_per_country(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct year-Y indicator codes per country name."""
    pairs = fact_of_year(star, config).select("country_code", "indicator_code").distinct()
    return (
        with_country_name(pairs, star)
        .groupBy("country_name")
        .agg(F.count_distinct("indicator_code").cast("long").alias("indicator_count"))
        .orderBy(F.desc("indicator_count"), F.asc("country_name"))
    )


def countries_above_average(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """H rows strictly above the mean of all H rows."""
    h = headline_rows(star, config)
    total, rows = F.sum("debt_value_usd"), F.count(F.lit(1))
    mean = h.agg(total.alias("__total"), rows.alias("__rows"), mean_of(total, rows).alias("average_country_debt_usd"))
    named = with_country_name(h, star)
    return (
        named.crossJoin(F.broadcast(mean))
        .filter(F.col("debt_value_usd") * F.col("__rows") > F.col("__total"))  # exact, unlike the mean
        .select(
            "country_name",
            F.col("debt_value_usd").alias("total_external_debt_usd"),
            "average_country_debt_usd",
        )
        .orderBy(F.desc("total_external_debt_usd"), "country_name")
    )


def rank_countries(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """RANK of H by v, largest first: ties share a rank, the next one skips."""
    named = with_country_name(headline_rows(star, config), star).select(
        "country_name", "country_code", F.col("debt_value_usd").alias("total_external_debt_usd")
    )
    ranked = rank_by(named, "total_external_debt_usd", "debt_rank")
    return ranked.select(
        "country_name", "total_external_debt_usd", F.col("debt_rank").cast("long").alias("debt_rank")
    ).orderBy("debt_rank", "country_name")


# Advanced queries ------------------------------------------------------------


def highest_indicators(star: Star, config: PanelConfig = DEFAULT_CONFIG, n: int = 5) -> DataFrame:
    return _indicator_leaders(star, config, n)


def _shares(star: Star, config: PanelConfig) -> DataFrame:
    h = headline_rows(star, config)
    total = h.agg(F.sum("debt_value_usd").alias("__total"))
    return with_country_name(h, star).crossJoin(F.broadcast(total))


def country_share(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each H row's percent of the H total, rounded half up to 4 places."""
    return (
        _shares(star, config)
        .select(
            "country_name",
            F.col("debt_value_usd").alias("total_external_debt_usd"),
            percent_of(F.col("debt_value_usd"), F.col("__total")).alias("percentage_contribution"),
        )
        .orderBy(F.desc("percentage_contribution"), "country_name")
    )


def top_countries_per_indicator(star: Star, config: PanelConfig = DEFAULT_CONFIG, n: int = 3) -> DataFrame:
    """Year-Y rows ranked within their indicator code; rank <= n (ties kept)."""
    window = Window.partitionBy("indicator_code").orderBy(F.desc("debt_value_usd"))
    ranked = fact_of_year(star, config).select(
        "indicator_code", "country_code", "debt_value_usd", F.rank().over(window).alias("indicator_rank")
    ).filter(F.col("indicator_rank") <= n)
    named = with_indicator_name(with_country_name(ranked, star), star)
    return named.select(
        "indicator_name", "country_name", "debt_value_usd", F.col("indicator_rank").cast("long").alias("indicator_rank")
    ).orderBy("indicator_name", "indicator_rank", "country_name")


def range_by_country(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headline maximum, minimum and their difference per country name, all years."""
    per_code = headline_rows(star, config, all_years=True).groupBy("country_code").agg(
        F.max("debt_value_usd").alias("hi"), F.min("debt_value_usd").alias("lo")
    )
    return (
        with_country_name(per_code, star)
        .groupBy("country_name")
        .agg(F.max("hi").alias("maximum_external_debt_usd"), F.min("lo").alias("minimum_external_debt_usd"))
        .withColumn(
            "debt_range_usd",
            (F.col("maximum_external_debt_usd") - F.col("minimum_external_debt_usd")).cast("decimal(24,4)"),
        )
        .orderBy(F.desc("debt_range_usd"), "country_name")
    )


def top_countries_view_name(n: int, year: int) -> str:
    return f"v_top_{n}_countries_external_debt_{year}"


def top_countries_view(star: Star, config: PanelConfig = DEFAULT_CONFIG, n: int = 10) -> DataFrame:
    """Create or replace the temporary view of the n largest H rows, then read it."""
    top = _top_headline(star, config, n, "region").select(
        "country_name",
        "region",
        F.col("debt_value_usd").alias("total_external_debt_usd"),
        F.col("value_billions_usd").cast(FACT_BILLIONS_TYPE).alias("total_external_debt_billions_usd"),
    )
    name = top_countries_view_name(n, config.main_year)
    top.createOrReplaceTempView(name)
    return top.sparkSession.table(name)


def debt_bands(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """H rows banded High (>= high), Medium (>= medium) or Low."""
    v = F.col("debt_value_usd")
    band = (
        F.when(v >= F.lit(config.high_debt), F.lit("High Debt"))
        .when(v >= F.lit(config.medium_debt), F.lit("Medium Debt"))
        .otherwise(F.lit("Low Debt"))
    )
    return (
        with_country_name(headline_rows(star, config), star)
        .select("country_name", v.alias("total_external_debt_usd"), band.alias("debt_category"))
        .orderBy(F.desc("total_external_debt_usd"), "country_name")
    )


def cumulative_by_country(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running headline sum per country code over years (then panel order).

    One country's headline rows are one per year, so the window partitions
    stay small however skewed the panel is.
    """
    h = headline_rows(star, config, all_years=True)
    window = (
        Window.partitionBy("country_code")
        .orderBy(F.col("year"), order_position(h))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = h.select(
        "country_code", "year", "debt_value_usd",
        as_sum(F.sum("debt_value_usd").over(window)).alias("cumulative_external_debt_usd"),
    )
    return (
        with_country_name(running, star)
        .select("country_name", "year", "debt_value_usd", "cumulative_external_debt_usd")
        .orderBy("country_name", "year", "cumulative_external_debt_usd")
    )


def indicators_above_average(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Indicators whose year-Y mean is strictly above the mean of all year-Y rows."""
    rows = fact_of_year(star, config)
    total, count = F.sum("debt_value_usd"), F.count(F.lit(1))
    overall = rows.agg(total.alias("__total"), count.alias("__rows"), mean_of(total, count).alias("overall_average_usd"))
    per_code = rows.groupBy("indicator_code").agg(
        total.alias("__own_total"), count.alias("__own_rows"), mean_of(total, count).alias("indicator_average_usd")
    )
    return (
        with_indicator_name(per_code, star)
        .crossJoin(F.broadcast(overall))
        .filter(F.col("__own_total") * F.col("__rows") > F.col("__total") * F.col("__own_rows"))
        .select("indicator_name", "indicator_average_usd", "overall_average_usd")
        .orderBy(F.desc("indicator_average_usd"), "indicator_name")
    )


def countries_above_share(star: Star, config: PanelConfig = DEFAULT_CONFIG, share: float | None = None) -> DataFrame:
    """Country-share rows whose unrounded share is strictly above ``share``."""
    bound = config.share_threshold if share is None else share
    return (
        _shares(star, config)
        .filter(exceeds_share(F.col("debt_value_usd"), F.col("__total"), bound))
        .select(
            "country_name",
            F.col("debt_value_usd").alias("total_external_debt_usd"),
            percent_of(F.col("debt_value_usd"), F.col("__total")).alias("percentage_contribution"),
        )
        .orderBy(F.desc("total_external_debt_usd"), "country_name")
    )


def dominant_indicator(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per country code, its largest year-Y row (headline included); ties go
    to the smaller indicator code. The largest amounts are found first, from
    the code and the amount alone."""
    rows = fact_of_year(star, config).select("country_code", "indicator_code", "debt_value_usd")
    most = rows.groupBy(F.col("country_code").alias("__code")).agg(F.max("debt_value_usd").alias("dominant_indicator_value_usd"))
    best = rows.join(most, (F.col("country_code") == F.col("__code")) & (F.col("debt_value_usd") == F.col("dominant_indicator_value_usd")))
    flat = best.groupBy("country_code", "dominant_indicator_value_usd").agg(F.min("indicator_code").alias("indicator_code"))
    named = with_indicator_name(with_country_name(flat, star), star)
    return named.select(
        "country_name", F.col("indicator_name").alias("dominant_indicator"), "dominant_indicator_value_usd"
    ).orderBy(F.desc("dominant_indicator_value_usd"), "country_name")


def year_over_year_change(star: Star, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headline external debt per country code and year, with the change from
    the country's previous reported year (absolute and percent).

    Repeated rows of one code and year are summed first; the window then
    partitions by country code over at most one row per year, so it stays
    small however skewed the panel is.
    """
    per_year = headline_rows(star, config, all_years=True).groupBy("country_code", "year").agg(
        as_sum(F.sum("debt_value_usd")).alias("debt_value_usd")
    )
    window = Window.partitionBy("country_code").orderBy("year")
    previous = per_year.select(
        "country_code", "year", "debt_value_usd",
        F.lag("year").over(window).alias("previous_year"),
        F.lag("debt_value_usd").over(window).alias("previous_debt_value_usd"),
    )
    change = F.col("debt_value_usd") - F.col("previous_debt_value_usd")
    return (
        with_country_name(previous, star)
        .select(
            "country_code", "country_name", "year", "debt_value_usd", "previous_year", "previous_debt_value_usd",
            change.cast("decimal(38,4)").alias("change_usd"),
            percent_of(change, F.col("previous_debt_value_usd")).alias("change_pct"),
        )
        .orderBy("country_code", "year")
    )


# DuckDB restatements over the star CTEs, with the default parameters --------

_H = f"(SELECT * FROM debt_data WHERE indicator_code = '{_HC}' AND year = {_Y})"
_FY = f"(SELECT * FROM debt_data WHERE year = {_Y})"

DISTINCT_COUNTRY_NAMES_SQL = STAR_SQL + "SELECT DISTINCT country_name FROM countries"
COUNTRY_COUNT_SQL = STAR_SQL + "SELECT COUNT(*) AS total_countries FROM countries"
INDICATOR_COUNT_SQL = STAR_SQL + "SELECT COUNT(*) AS total_indicators FROM indicators"
FIRST_RECORDS_SQL = STAR_SQL + """
SELECT d.debt_id, c.country_name, d.country_code, i.indicator_name, d.indicator_code, d.year, d.debt_value_usd
FROM debt_data d JOIN countries c USING (country_code) JOIN indicators i USING (indicator_code)
ORDER BY d.debt_id LIMIT 10
"""
GLOBAL_TOTAL_SQL = STAR_SQL + f"""
SELECT year, CAST(SUM(debt_value_usd) AS DECIMAL(38,4)) AS total_global_external_debt_usd,
       CAST(SUM(value_billions_usd) AS DECIMAL(38,8)) AS total_global_external_debt_billions_usd
FROM {_H} h GROUP BY year
"""
DISTINCT_INDICATOR_NAMES_SQL = STAR_SQL + "SELECT DISTINCT indicator_name FROM indicators"
RECORDS_PER_COUNTRY_SQL = STAR_SQL + """
SELECT c.country_name, COUNT(*) AS record_count
FROM debt_data d JOIN countries c USING (country_code) GROUP BY c.country_name
"""
RECORDS_ABOVE_SQL = STAR_SQL + f"""
SELECT c.country_name, i.indicator_name, d.year, d.debt_value_usd
FROM {_FY} d JOIN countries c USING (country_code) JOIN indicators i USING (indicator_code)
WHERE d.debt_value_usd > {DEFAULT_CONFIG.records_threshold}
"""
VALUE_STATS_SQL = STAR_SQL + f"""
SELECT MIN(debt_value_usd) AS minimum_debt_usd, MAX(debt_value_usd) AS maximum_debt_usd,
       CAST(SUM(debt_value_usd) AS DOUBLE) / NULLIF(COUNT(debt_value_usd), 0) AS average_debt_usd
FROM {_FY} d
"""
RECORD_COUNT_SQL = STAR_SQL + "SELECT COUNT(*) AS total_records FROM debt_data"
TOTAL_BY_COUNTRY_SQL = STAR_SQL + f"""
SELECT c.country_name, h.year, CAST(SUM(h.debt_value_usd) AS DECIMAL(38,4)) AS total_external_debt_usd
FROM {_H} h JOIN countries c USING (country_code) GROUP BY c.country_name, h.year
"""
HIGHEST_COUNTRIES_SQL = STAR_SQL + f"""
SELECT c.country_name, h.debt_value_usd AS total_external_debt_usd
FROM {_H} h JOIN countries c USING (country_code)
ORDER BY h.debt_value_usd DESC, c.country_name, c.country_code LIMIT 10
"""
AVERAGE_BY_COUNTRY_SQL = STAR_SQL + f"""
SELECT c.country_name, CAST(SUM(d.debt_value_usd) AS DOUBLE) / COUNT(*) AS average_external_debt_usd
FROM debt_data d JOIN countries c USING (country_code)
WHERE d.indicator_code = '{_HC}' GROUP BY c.country_name
"""
TOTAL_BY_INDICATOR_SQL = STAR_SQL + f"""
SELECT i.indicator_name, i.measure_type, CAST(SUM(d.debt_value_usd) AS DECIMAL(38,4)) AS total_value_usd
FROM {_FY} d JOIN indicators i USING (indicator_code) GROUP BY i.indicator_name, i.measure_type
"""
HIGHEST_INDICATOR_SQL = TOTAL_BY_INDICATOR_SQL + " ORDER BY total_value_usd DESC, indicator_name, measure_type LIMIT 1"
LOWEST_COUNTRY_SQL = STAR_SQL + f"""
SELECT c.country_name, h.debt_value_usd AS total_external_debt_usd
FROM {_H} h JOIN countries c USING (country_code)
ORDER BY h.debt_value_usd ASC, c.country_name, c.country_code LIMIT 1
"""
TOTAL_BY_COUNTRY_INDICATOR_SQL = STAR_SQL + f"""
SELECT c.country_name, i.indicator_name, CAST(SUM(d.debt_value_usd) AS DECIMAL(38,4)) AS total_value_usd
FROM {_FY} d JOIN countries c USING (country_code) JOIN indicators i USING (indicator_code)
GROUP BY c.country_name, i.indicator_name
"""
INDICATORS_PER_COUNTRY_SQL = STAR_SQL + f"""
SELECT c.country_name, COUNT(DISTINCT d.indicator_code) AS indicator_count
FROM {_FY} d JOIN countries c USING (country_code) GROUP BY c.country_name
"""
COUNTRIES_ABOVE_AVERAGE_SQL = STAR_SQL + f""",
m AS (SELECT CAST(SUM(debt_value_usd) AS DOUBLE) / COUNT(*) AS average_country_debt_usd FROM {_H} h)
SELECT c.country_name, h.debt_value_usd AS total_external_debt_usd, m.average_country_debt_usd
FROM {_H} h JOIN countries c USING (country_code) CROSS JOIN m
WHERE CAST(h.debt_value_usd AS DOUBLE) > m.average_country_debt_usd
"""
RANK_COUNTRIES_SQL = STAR_SQL + f"""
SELECT c.country_name, h.debt_value_usd AS total_external_debt_usd,
       CAST(RANK() OVER (ORDER BY h.debt_value_usd DESC) AS BIGINT) AS debt_rank
FROM {_H} h JOIN countries c USING (country_code)
"""
HIGHEST_INDICATORS_SQL = TOTAL_BY_INDICATOR_SQL + " ORDER BY total_value_usd DESC, indicator_name, measure_type LIMIT 5"
_SHARES_SQL = STAR_SQL + f""",
t AS (SELECT SUM(debt_value_usd) AS total FROM {_H} h),
shares AS (
  SELECT c.country_name, h.debt_value_usd AS total_external_debt_usd, t.total,
         CAST(ROUND(CAST(h.debt_value_usd AS DECIMAL(24,4)) * 100 / NULLIF(t.total, 0), 4) AS DOUBLE)
           AS percentage_contribution
  FROM {_H} h JOIN countries c USING (country_code) CROSS JOIN t
)
"""
COUNTRY_SHARE_SQL = _SHARES_SQL + "SELECT country_name, total_external_debt_usd, percentage_contribution FROM shares"
TOP_COUNTRIES_PER_INDICATOR_SQL = STAR_SQL + f"""
SELECT i.indicator_name, c.country_name, r.debt_value_usd, r.indicator_rank
FROM (SELECT *, CAST(RANK() OVER (PARTITION BY indicator_code ORDER BY debt_value_usd DESC) AS BIGINT) AS indicator_rank
      FROM {_FY} d) r
JOIN countries c USING (country_code) JOIN indicators i USING (indicator_code)
WHERE r.indicator_rank <= 3
"""
RANGE_BY_COUNTRY_SQL = STAR_SQL + f"""
SELECT c.country_name, MAX(d.debt_value_usd) AS maximum_external_debt_usd, MIN(d.debt_value_usd) AS minimum_external_debt_usd,
       CAST(MAX(d.debt_value_usd) - MIN(d.debt_value_usd) AS DECIMAL(24,4)) AS debt_range_usd
FROM debt_data d JOIN countries c USING (country_code)
WHERE d.indicator_code = '{_HC}' GROUP BY c.country_name
"""
TOP_COUNTRIES_VIEW_SQL = STAR_SQL + f"""
SELECT c.country_name, c.region, h.debt_value_usd AS total_external_debt_usd,
       h.value_billions_usd AS total_external_debt_billions_usd
FROM {_H} h JOIN countries c USING (country_code)
ORDER BY h.debt_value_usd DESC, c.country_name, c.country_code LIMIT 10
"""
DEBT_BANDS_SQL = STAR_SQL + f"""
SELECT c.country_name, h.debt_value_usd AS total_external_debt_usd,
       CASE WHEN h.debt_value_usd >= {DEFAULT_CONFIG.high_debt} THEN 'High Debt'
            WHEN h.debt_value_usd >= {DEFAULT_CONFIG.medium_debt} THEN 'Medium Debt'
            ELSE 'Low Debt' END AS debt_category
FROM {_H} h JOIN countries c USING (country_code)
"""
CUMULATIVE_BY_COUNTRY_SQL = STAR_SQL + f"""
SELECT c.country_name, d.year, d.debt_value_usd,
       CAST(SUM(d.debt_value_usd) OVER (PARTITION BY d.country_code ORDER BY d.year, d.debt_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS cumulative_external_debt_usd
FROM debt_data d JOIN countries c USING (country_code)
WHERE d.indicator_code = '{_HC}'
"""
INDICATORS_ABOVE_AVERAGE_SQL = STAR_SQL + f""",
o AS (SELECT CAST(SUM(debt_value_usd) AS DOUBLE) / COUNT(*) AS overall_average_usd FROM {_FY} d),
a AS (SELECT indicator_code, CAST(SUM(debt_value_usd) AS DOUBLE) / COUNT(*) AS indicator_average_usd
      FROM {_FY} d GROUP BY indicator_code)
SELECT i.indicator_name, a.indicator_average_usd, o.overall_average_usd
FROM a JOIN indicators i USING (indicator_code) CROSS JOIN o
WHERE a.indicator_average_usd > o.overall_average_usd
"""
COUNTRIES_ABOVE_SHARE_SQL = _SHARES_SQL + f"""
SELECT country_name, total_external_debt_usd, percentage_contribution FROM shares
WHERE (total > 0 AND total_external_debt_usd > total * {DEFAULT_CONFIG.share_threshold})
   OR (total < 0 AND total_external_debt_usd < total * {DEFAULT_CONFIG.share_threshold})
"""
DOMINANT_INDICATOR_SQL = STAR_SQL + f"""
SELECT c.country_name, i.indicator_name AS dominant_indicator, r.debt_value_usd AS dominant_indicator_value_usd
FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY debt_value_usd DESC, indicator_code) AS rn
      FROM {_FY} d) r
JOIN countries c USING (country_code) JOIN indicators i USING (indicator_code)
WHERE r.rn = 1
"""
YEAR_OVER_YEAR_CHANGE_SQL = STAR_SQL + f""",
per_year AS (
  SELECT country_code, year, CAST(SUM(debt_value_usd) AS DECIMAL(38,4)) AS debt_value_usd
  FROM debt_data WHERE indicator_code = '{_HC}' GROUP BY country_code, year
),
lagged AS (
  SELECT *, LAG(year) OVER (PARTITION BY country_code ORDER BY year) AS previous_year,
         LAG(debt_value_usd) OVER (PARTITION BY country_code ORDER BY year) AS previous_debt_value_usd
  FROM per_year
)
SELECT l.country_code, c.country_name, l.year, l.debt_value_usd, l.previous_year, l.previous_debt_value_usd,
       CAST(l.debt_value_usd - l.previous_debt_value_usd AS DECIMAL(38,4)) AS change_usd,
       CAST(ROUND((l.debt_value_usd - l.previous_debt_value_usd) * 100 / NULLIF(l.previous_debt_value_usd, 0), 4)
            AS DOUBLE) AS change_pct
FROM lagged l JOIN countries c USING (country_code)
"""

