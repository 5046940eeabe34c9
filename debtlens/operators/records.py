"""What stands behind the panel's totals: creditor areas, and records counted more than once.

Both jobs add up the export's amounts per key first and only then look up how
often the metadata repeats the key's codes, since each repetition makes another
panel row of every amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.functions.classify import is_relevant, measure_type
from debtlens.operators import clean
from debtlens.sources.raw import RawTables


def _with_copies(totals: DataFrame, inputs: RawTables) -> DataFrame:
    """``totals`` of countries with a region, with ``copies``: the panel rows that each amount becomes."""
    countries = inputs.country_meta.where(F.col("region").isNotNull()).groupBy(F.col("code").alias("country_code"))
    series = inputs.series_meta.groupBy(F.col("code").alias("series_code"))
    joined = totals.join(countries.agg(F.count(F.lit(1)).alias("regions")), "country_code")
    joined = joined.join(series.agg(F.count(F.lit(1)).alias("topics")), "series_code", "left")
    return joined.withColumn("copies", F.col("regions") * F.coalesce("topics", F.lit(1))).drop("regions", "topics")


def _counted(total: str) -> Column:
    return (F.col(total) * F.col("copies").cast("decimal(10,0)")).cast("decimal(38,4)")


def counterpart_breakdown(inputs: RawTables, config: PanelConfig = DEFAULT_CONFIG, measure: str | None = None) -> DataFrame:
    """What each country owes to each creditor area per series in the reporting year.

    ``inputs`` are trimmed. ``world_total_usd`` is the all-creditor amount that
    the export itself states, and ``share_pct`` the area's percentage of it;
    both are null where the export states none. ``measure`` keeps the series of
    one measure type.
    """
    this_year = clean.resolve_layout(inputs.data, config.with_years(config.main_year, config.main_year))
    wide = inputs.data.where(is_relevant(F.col("series_name"), config) & (F.col("counterpart_area_code") != ""))
    if measure:
        wide = wide.where(measure_type(F.col("series_name"), F.col("series_code"), config) == measure)
    wide = wide.dropDuplicates()
    totals = clean.unpivot_years(wide, this_year).groupBy("country_code", "counterpart_area_code", "series_code").agg(
        *(F.max(name).alias(name) for name in ("country_name", "counterpart_area_name", "series_name")), F.sum("debt_value_usd").alias("total")
    )
    amounts = _with_copies(totals, inputs).withColumn("amount_usd", _counted("total"))
    area = F.col("counterpart_area_code")
    world = F.max(F.when(area == config.counterpart_code, F.col("amount_usd"))).over(Window.partitionBy("country_code", "series_code"))
    share = F.when(F.col("world_total_usd") != 0, 100 * F.col("amount_usd").cast("double") / F.col("world_total_usd").cast("double"))
    return amounts.withColumn("world_total_usd", world).where(F.upper(area) != config.counterpart_code.upper()).select(
        "country_code", "country_name", "counterpart_area_code", "counterpart_area_name", "series_code", "series_name", "amount_usd", "world_total_usd", share.alias("share_pct")
    )


def double_counted_records(inputs: RawTables, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each country, series and year that several panel rows share, so that totals add it up repeatedly.

    ``inputs`` are trimmed. ``source_rows`` counts the export's distinct rows
    behind the ``record_count`` panel rows; where it is smaller, repeated
    metadata codes make up the rest.
    """
    long = clean.unpivot_years(clean.filtered_wide(inputs, config), clean.resolve_layout(inputs.data, config))
    value = F.col("debt_value_usd")
    totals = long.groupBy("country_code", "series_code", "year").agg(
        F.count(F.lit(1)).alias("source_rows"), F.min(value).alias("lowest_usd"), F.max(value).alias("highest_usd"), F.sum(value).alias("total")
    )
    records = _with_copies(totals, inputs).withColumn("record_count", F.col("source_rows") * F.col("copies"))
    return records.where("record_count > 1").select(
        "country_code", "series_code", "year", "record_count", "source_rows", "lowest_usd", "highest_usd", _counted("total").alias("counted_usd")
    )


_ALL_AREAS_SQL = clean.PANEL_SQL.replace(f"counterpart_area_code = '{DEFAULT_CONFIG.counterpart_code}'", "true")

COUNTERPART_BREAKDOWN_SQL = _ALL_AREAS_SQL + f""",
owed AS (
  SELECT country_code, max(country_name) AS country_name, counterpart_area_code,
         max(counterpart_area_name) AS counterpart_area_name, series_code, max(series_name) AS series_name,
         CAST(sum(debt_value_usd) AS DECIMAL(38,4)) AS amount_usd
  FROM joined WHERE year = {DEFAULT_CONFIG.main_year}
  GROUP BY country_code, counterpart_area_code, series_code
)
SELECT o.*, w.amount_usd AS world_total_usd,
       100 * CAST(o.amount_usd AS DOUBLE) / nullif(CAST(w.amount_usd AS DOUBLE), 0) AS share_pct
FROM owed o
LEFT JOIN owed w ON w.country_code = o.country_code AND w.series_code = o.series_code AND w.counterpart_area_code = 'WLD'
WHERE o.counterpart_area_code <> '' AND upper(o.counterpart_area_code) <> 'WLD'
"""

# Debt stocks owed to single creditor areas, for the statements of other jobs.
STOCKS_OWED_SQL = _ALL_AREAS_SQL + f"""
SELECT country_code, counterpart_area_code, series_code, CAST(sum(debt_value_usd) AS DECIMAL(38,4)) AS amount_usd
FROM joined
WHERE year = {DEFAULT_CONFIG.main_year} AND measure_type = 'debt_stock' AND counterpart_area_code <> '' AND upper(counterpart_area_code) <> 'WLD'
GROUP BY ALL
"""

DOUBLE_COUNTED_RECORDS_SQL = clean.PANEL_SQL + """,
sources AS (SELECT country_code, series_code, year, count(*) AS source_rows FROM amounts WHERE debt_value_usd IS NOT NULL GROUP BY ALL)
SELECT country_code, series_code, year, count(*) AS record_count, any_value(source_rows) AS source_rows,
       min(debt_value_usd) AS lowest_usd, max(debt_value_usd) AS highest_usd,
       CAST(sum(debt_value_usd) AS DECIMAL(38,4)) AS counted_usd
FROM panel JOIN sources USING (country_code, series_code, year)
GROUP BY country_code, series_code, year HAVING count(*) > 1
"""
