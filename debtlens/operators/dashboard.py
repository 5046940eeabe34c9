"""The dashboard's datasets: parameterised queries on the serving table.

``S`` is the serving table with unknown region and income group labelled.
A selection is (year, region, measure_type); ``None`` means "All". The filters
do not apply uniformly: ``HS`` - the headline rows of the year, of the region
when given - ignores the measure type, while :func:`slice_panel` uses all
three. Every dataset is a lazy DataFrame; a dashboard session would persist
``S`` once and reuse it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.functions.numbers import as_sum, to_billions
from debtlens.operators.ids import exact_median
from debtlens.operators.clean import PANEL_SQL
from debtlens.operators.star import SERVING_COLUMNS

UNKNOWN = "Unknown"
ALL = "All"

HEADLINE_SLICE_COLUMNS = (
    "country_name", "country_code", "region", "income_group", "year", "debt_value_usd", "value_billions_usd",
)


class Selection(NamedTuple):
    """A dashboard selection; ``None`` stands for "All"."""

    year: int = DEFAULT_CONFIG.main_year
    region: str | None = None
    measure_type: str | None = None


def _unknown(column: str) -> Column:
    c = F.col(column)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(UNKNOWN)).otherwise(c).alias(column)


def fill_unknown(serving: DataFrame) -> DataFrame:
    """Null or empty region and income group become 'Unknown'."""
    return serving.select(
        *[_unknown(c) if c in ("region", "income_group") else F.col(c) for c in serving.columns]
    )


def slice_panel(filled: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Rows of the year, narrowed to the region and the measure type when given."""
    rows = filled.filter(F.col("year") == F.lit(selection.year))
    if selection.region is not None:
        rows = rows.filter(F.col("region") == F.lit(selection.region))
    if selection.measure_type is not None:
        rows = rows.filter(F.col("measure_type") == F.lit(selection.measure_type))
    return rows


def _headline(filled: DataFrame, config: PanelConfig, region: str | None) -> DataFrame:
    rows = filled.filter(F.col("series_code") == F.lit(config.headline_code))
    if region is not None:
        rows = rows.filter(F.col("region") == F.lit(region))
    return rows


def headline_slice(filled: DataFrame, selection: Selection = Selection(), config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """``HS`` with the table's seven columns, largest first; measure type never narrows it."""
    rows = _headline(filled, config, selection.region).filter(F.col("year") == F.lit(selection.year))
    return rows.select(*HEADLINE_SLICE_COLUMNS).orderBy(
        F.desc("debt_value_usd"), F.asc("country_name"), F.asc("country_code")
    )


def _leading_rows(filled: DataFrame, selection: Selection, config: PanelConfig, n: int) -> DataFrame:
    rows = _headline(filled, config, selection.region).filter(F.col("year") == F.lit(selection.year))
    return rows.select(*HEADLINE_SLICE_COLUMNS).orderBy(
        F.desc("debt_value_usd"), F.asc("country_name"), F.asc("country_code")
    ).limit(n)


def kpis(filled: DataFrame, selection: Selection = Selection(), config: PanelConfig = DEFAULT_CONFIG,
         approximate: bool = False) -> DataFrame:
    """Total and distinct countries of HS, distinct indicators of the slice,
    and the median HS amount (exact, or a 0.01%-rank-error sketch)."""
    hs = _headline(filled, config, selection.region).filter(F.col("year") == F.lit(selection.year))
    head = hs.agg(
        F.coalesce(as_sum(F.sum("debt_value_usd")), F.lit(0).cast("decimal(38,4)")).alias("total_debt_usd"),
        F.count_distinct("country_code").cast("long").alias("country_count"),
    )
    indicators = slice_panel(filled, selection).agg(
        F.count_distinct("series_code").cast("long").alias("indicator_count")
    )
    if approximate:
        median = hs.agg(
            F.percentile_approx("debt_value_usd", 0.5, 10000).cast("double").alias("median_country_debt_usd")
        )
    else:
        median = exact_median(hs, "debt_value_usd").withColumnRenamed("median", "median_country_debt_usd")
    return head.crossJoin(F.broadcast(indicators)).crossJoin(F.broadcast(median)).select(
        "total_debt_usd", "country_count", "indicator_count", "median_country_debt_usd"
    )


def country_leaders(filled: DataFrame, selection: Selection = Selection(), config: PanelConfig = DEFAULT_CONFIG,
                    n: int = 15) -> DataFrame:
    """The n largest HS rows, shown smallest first as the bar chart draws them."""
    return _leading_rows(filled, selection, config, n).orderBy(
        F.asc("debt_value_usd"), F.desc("country_name"), F.desc("country_code")
    )


def indicator_leaders(filled: DataFrame, selection: Selection = Selection(), n: int = 12) -> DataFrame:
    """The slice summed per (series_name, measure_type); the n largest, shown
    smallest first. Codes sharing a name merge."""
    grouped = slice_panel(filled, selection).groupBy("series_name", "measure_type").agg(
        as_sum(F.sum("debt_value_usd")).alias("debt_value_usd")
    )
    top = grouped.orderBy(F.desc("debt_value_usd"), F.asc("series_name"), F.asc("measure_type")).limit(n)
    return top.withColumn("value_billions_usd", to_billions(F.col("debt_value_usd"))).orderBy(
        F.asc("debt_value_usd"), F.desc("series_name"), F.desc("measure_type")
    )


def default_trend_countries(filled: DataFrame, selection: Selection = Selection(),
                            config: PanelConfig = DEFAULT_CONFIG, n: int = 5) -> DataFrame:
    """Names of the n largest HS rows: the trend chart's default choice."""
    return _leading_rows(filled, selection, config, n).select("country_name").distinct()


def country_trends(filled: DataFrame, selection: Selection = Selection(), config: PanelConfig = DEFAULT_CONFIG,
                   countries: list[str] | None = None, n: int = 5) -> DataFrame:
    """All-year headline rows of the region (when given) for the chosen
    country names; by default the names of the n largest HS rows, found by a
    semi join rather than on the driver. An empty list gives no rows."""
    rows = _headline(filled, config, selection.region)
    if countries is None:
        rows = rows.join(default_trend_countries(filled, selection, config, n), "country_name", "left_semi")
    else:
        rows = rows.filter(F.col("country_name").isin(list(countries))) if countries else rows.limit(0)
    return rows.select("country_name", "country_code", "year", "debt_value_usd", "value_billions_usd").orderBy(
        "country_name", "year", "country_code"
    )


def region_breakdown(filled: DataFrame, selection: Selection = Selection(), config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """HS summed per region, largest first."""
    hs = _headline(filled, config, selection.region).filter(F.col("year") == F.lit(selection.year))
    grouped = hs.groupBy("region").agg(as_sum(F.sum("debt_value_usd")).alias("debt_value_usd"))
    return grouped.withColumn("value_billions_usd", to_billions(F.col("debt_value_usd"))).orderBy(
        F.desc("debt_value_usd"), F.asc("region")
    )


def filter_options(filled: DataFrame, selection: Selection = Selection(), config: PanelConfig = DEFAULT_CONFIG,
                   n: int = 5) -> DataFrame:
    """Selector choices as (facet, value, is_default) rows.

    Years (as text; the reporting year is the default when present, else the
    latest), 'All' plus each region and each measure type, and the region's
    headline country names with the trend chart's defaults flagged.
    """
    years = filled.select(F.col("year")).distinct()
    latest = years.agg(
        F.max(F.when(F.col("year") == F.lit(config.main_year), F.col("year"))).alias("__usual"),
        F.max("year").alias("__latest"),
    ).select(F.coalesce("__usual", "__latest").alias("__default"))
    year_rows = years.crossJoin(F.broadcast(latest)).select(
        F.lit("year").alias("facet"),
        F.col("year").cast("string").alias("value"),
        (F.col("year") == F.col("__default")).alias("is_default"),
    )

    def with_all(facet: str, column: str) -> DataFrame:
        values = filled.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
        listed = values.select(F.lit(facet).alias("facet"), "value", F.lit(False).alias("is_default"))
        everything = filled.sparkSession.range(1).select(
            F.lit(facet).alias("facet"), F.lit(ALL).alias("value"), F.lit(True).alias("is_default")
        )
        return everything.unionByName(listed)

    names = _headline(filled, config, selection.region).select("country_name").filter(
        F.col("country_name").isNotNull()
    ).distinct()
    defaults = default_trend_countries(filled, selection, config, n).select(
        F.col("country_name").alias("__default_name")
    )
    country_rows = names.join(defaults, F.col("country_name") == F.col("__default_name"), "left").select(
        F.lit("country").alias("facet"),
        F.col("country_name").alias("value"),
        F.col("__default_name").isNotNull().alias("is_default"),
    )
    return (
        year_rows.unionByName(with_all("region", "region"))
        .unionByName(with_all("measure_type", "measure_type"))
        .unionByName(country_rows)
    )


# DuckDB restatements with the default selection (2022, all regions, all types).
_Y = DEFAULT_CONFIG.main_year
_HC = DEFAULT_CONFIG.headline_code
_SERVING_FILLED_SQL = PANEL_SQL + f""",
s AS (
  SELECT {", ".join(
      f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END AS {c}" if c in ("region", "income_group") else c
      for c in SERVING_COLUMNS)}
  FROM panel
),
hs AS (SELECT * FROM s WHERE series_code = '{_HC}' AND year = {_Y})
"""

FILL_UNKNOWN_SQL = _SERVING_FILLED_SQL + "SELECT * FROM s"
SLICE_PANEL_SQL = _SERVING_FILLED_SQL + f"SELECT * FROM s WHERE year = {_Y}"
HEADLINE_SLICE_SQL = _SERVING_FILLED_SQL + f"SELECT {', '.join(HEADLINE_SLICE_COLUMNS)} FROM hs"
KPIS_SQL = _SERVING_FILLED_SQL + f"""
SELECT CAST(COALESCE((SELECT SUM(debt_value_usd) FROM hs), 0) AS DECIMAL(38,4)) AS total_debt_usd,
       (SELECT COUNT(DISTINCT country_code) FROM hs) AS country_count,
       (SELECT COUNT(DISTINCT series_code) FROM s WHERE year = {_Y}) AS indicator_count,
       (SELECT CAST(quantile_cont(debt_value_usd, 0.5) AS DOUBLE) FROM hs) AS median_country_debt_usd
"""
COUNTRY_LEADERS_SQL = _SERVING_FILLED_SQL + f"""
SELECT {', '.join(HEADLINE_SLICE_COLUMNS)} FROM hs
ORDER BY debt_value_usd DESC, country_name, country_code LIMIT 15
"""
INDICATOR_LEADERS_SQL = _SERVING_FILLED_SQL + f"""
SELECT series_name, measure_type, CAST(SUM(debt_value_usd) AS DECIMAL(38,4)) AS debt_value_usd,
       CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS value_billions_usd
FROM s WHERE year = {_Y} GROUP BY series_name, measure_type
ORDER BY SUM(debt_value_usd) DESC, series_name, measure_type LIMIT 12
"""
COUNTRY_TRENDS_SQL = _SERVING_FILLED_SQL + f"""
SELECT country_name, country_code, year, debt_value_usd, value_billions_usd
FROM s WHERE series_code = '{_HC}' AND country_name IN (
  SELECT country_name FROM hs ORDER BY debt_value_usd DESC, country_name, country_code LIMIT 5)
"""
REGION_BREAKDOWN_SQL = _SERVING_FILLED_SQL + """
SELECT region, CAST(SUM(debt_value_usd) AS DECIMAL(38,4)) AS debt_value_usd,
       CAST(SUM(debt_value_usd) AS DOUBLE) / 1e9 AS value_billions_usd
FROM hs GROUP BY region
"""
FILTER_OPTIONS_SQL = _SERVING_FILLED_SQL + f""",
years AS (SELECT DISTINCT year FROM s),
dflt AS (SELECT COALESCE(MAX(CASE WHEN year = {_Y} THEN year END), MAX(year)) AS y FROM years),
top5 AS (SELECT DISTINCT country_name FROM
         (SELECT country_name FROM hs ORDER BY debt_value_usd DESC, country_name, country_code LIMIT 5))
SELECT 'year' AS facet, CAST(year AS VARCHAR) AS value, year = (SELECT y FROM dflt) AS is_default FROM years
UNION ALL SELECT 'region', 'All', true
UNION ALL SELECT DISTINCT 'region', region, false FROM s WHERE region IS NOT NULL
UNION ALL SELECT 'measure_type', 'All', true
UNION ALL SELECT DISTINCT 'measure_type', measure_type, false FROM s WHERE measure_type IS NOT NULL
UNION ALL SELECT DISTINCT 'country', country_name, country_name IN (SELECT country_name FROM top5)
  FROM s WHERE series_code = '{_HC}' AND country_name IS NOT NULL
"""
