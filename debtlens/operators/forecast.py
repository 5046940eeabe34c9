"""Project debt stocks past the last reported year, with a test of past projections.

The growth of a series is the median over all pairs of its years (the Theil-Sen
line through the logarithms), so single odd amounts don't bend the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.operators.clean import PANEL_SQL

#: Years projected, least years with an amount that a projection needs, and years that the test leaves out.
YEARS_AHEAD, LEAST_YEARS, YEARS_TESTED = 5, 5, 3
STOCKS = ("total_external_debt_stock", "debt_stock")


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _growth(points: Column) -> Column:
    """Median slope of the logarithms over all pairs of years."""
    slopes = F.transform(points, lambda a: F.transform(F.filter(points, lambda b: b["year"] > a["year"]), lambda b: (b["log"] - a["log"]) / (b["year"] - a["year"])))
    return _median(F.flatten(slopes))


def _level(points: Column, growth: Column) -> Column:
    return _median(F.transform(points, lambda p: p["log"] - growth * p["year"]))


def debt_forecast(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each country's debt stocks five years ahead, with yearly growth and the error of an earlier projection.

    A series' amount in a year is the mean of its rows. Only positive amounts
    count, and series with fewer than five give no rows.
    ``backtest_error_pct`` compares the reporting year with a projection from
    the years up to three before it; it is null where either is missing.
    """
    keys = ["country_code", "series_code"]
    yearly = panel.filter(F.col("measure_type").isin(*STOCKS)).groupBy(*keys, "year").agg(
        (F.sum("debt_value_usd").cast("double") / F.count(F.lit(1))).alias("amount")
    )
    # One point a year: a series' list is as short as the range of years.
    points = F.collect_list(F.struct("year", F.log("amount").alias("log")))
    actual = F.max(F.when(F.col("year") == config.main_year, F.col("amount")))
    series = yearly.filter("amount > 0").groupBy(*keys).agg(points.alias("points"), actual.alias("actual")).filter(F.size("points") >= LEAST_YEARS)
    series = series.withColumn("earlier", F.filter("points", lambda p: p["year"] <= config.main_year - YEARS_TESTED))
    series = series.withColumns({"growth": _growth(F.col("points")), "growth_then": _growth(F.col("earlier"))})
    series = series.withColumns({"level": _level(F.col("points"), F.col("growth")), "level_then": _level(F.col("earlier"), F.col("growth_then"))})
    missed = F.abs(F.exp(F.col("level_then") + F.col("growth_then") * config.main_year) / F.col("actual") - 1)
    ahead = F.sequence(F.lit(config.main_year + 1), F.lit(config.main_year + YEARS_AHEAD))
    return series.select(
        *keys,
        F.explode(ahead).alias("year"),
        "level",
        "growth",
        F.when(F.size("earlier") >= LEAST_YEARS, F.round(100 * missed, 4)).alias("backtest_error_pct"),
    ).select(
        *keys,
        "year",
        F.exp(F.col("level") + F.col("growth") * F.col("year")).alias("forecast_usd"),
        F.round(100 * (F.exp("growth") - 1), 4).alias("growth_pct"),
        "backtest_error_pct",
    )


DEBT_FORECAST_SQL = PANEL_SQL + f""",
points AS (
  SELECT country_code, series_code, year, sum(debt_value_usd)::DOUBLE / count(*) AS amount
  FROM panel WHERE measure_type IN ({", ".join(f"'{s}'" for s in STOCKS)}) GROUP BY ALL HAVING amount > 0
),
fits AS (SELECT unnest([{DEFAULT_CONFIG.main_year}, {DEFAULT_CONFIG.main_year - YEARS_TESTED}]) AS until),
used AS (
  SELECT * FROM points, fits WHERE year <= until
  QUALIFY count(*) OVER (PARTITION BY until, country_code, series_code) >= {LEAST_YEARS}
),
growths AS (
  SELECT until, country_code, series_code, median((ln(b.amount) - ln(a.amount)) / (b.year - a.year)) AS m
  FROM used a JOIN used b USING (until, country_code, series_code) WHERE b.year > a.year GROUP BY ALL
),
trends AS (
  SELECT until, country_code, series_code, m, median(ln(amount) - m * year) AS c
  FROM used JOIN growths USING (until, country_code, series_code) GROUP BY ALL
)
SELECT t.country_code, t.series_code, CAST(ahead.year AS INTEGER) AS year, exp(t.c + t.m * ahead.year) AS forecast_usd,
       round(100 * (exp(t.m) - 1), 4) AS growth_pct,
       round(100 * abs(exp(e.c + e.m * {DEFAULT_CONFIG.main_year}) / p.amount - 1), 4) AS backtest_error_pct
FROM trends t
CROSS JOIN range({DEFAULT_CONFIG.main_year + 1}, {DEFAULT_CONFIG.main_year + YEARS_AHEAD + 1}) AS ahead(year)
LEFT JOIN trends e ON e.until < t.until AND e.country_code = t.country_code AND e.series_code = t.series_code
LEFT JOIN points p ON p.year = {DEFAULT_CONFIG.main_year} AND p.country_code = t.country_code AND p.series_code = t.series_code
WHERE t.until = {DEFAULT_CONFIG.main_year}
"""
