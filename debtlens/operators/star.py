"""Star model of the panel: country and indicator dimensions, the debt fact,
and the denormalised serving table.

A dimension row takes its attributes from the code's first panel row (the
smallest ``debt_id``). The first id or year of each code is found from that
column alone, by a hash aggregate. Only the rows at that position are then read
with their attributes, so the panel is never sorted for it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.numbers import to_fact_billions
from debtlens.operators.clean import PANEL_SQL, panel_order_key

COUNTRY_COLUMNS = (
    "country_code",
    "country_name",
    "short_name",
    "region",
    "income_group",
    "lending_category",
    "currency_unit",
)

INDICATOR_COLUMNS = (
    "indicator_code",
    "indicator_name",
    "measure_type",
    "topic",
    "source",
    "short_definition",
)

FACT_COLUMNS = ("debt_id", "country_code", "indicator_code", "year", "debt_value_usd", "value_billions_usd")

SERVING_COLUMNS = (
    "debt_id",
    "country_code",
    "country_name",
    "short_name",
    "region",
    "income_group",
    "lending_category",
    "series_code",
    "series_name",
    "measure_type",
    "year",
    "debt_value_usd",
    "value_billions_usd",
)


class Star(NamedTuple):
    """The three published tables."""

    countries: DataFrame
    indicators: DataFrame
    fact: DataFrame


def panel_position(panel: DataFrame):
    """What orders panel rows: ``debt_id`` when numbered, else the panel-order
    key (the same order, without numbering the rows)."""
    return F.col("debt_id") if "debt_id" in panel.columns else panel_order_key()


def _first_by_id(panel: DataFrame, key: str, attributes: dict[str, str]) -> DataFrame:
    record = F.struct(*[F.col(src).alias(dst) for dst, src in attributes.items()])
    position = "debt_id" if "debt_id" in panel.columns else "year"
    begins = panel.groupBy(F.col(key).alias("__key")).agg(F.min(position).alias("__begin"))
    early = panel.join(begins, (F.col(key) == F.col("__key")) & (F.col(position) == F.col("__begin")))
    first = early.groupBy(key).agg(F.min_by(record, panel_position(panel)).alias("__first"))
    return first.select(F.col(key), *[F.col(f"__first.{dst}").alias(dst) for dst in attributes])


def dim_countries(panel: DataFrame) -> DataFrame:
    """One row per country code of the panel, attributes from its first row."""
    attrs = {c: c for c in COUNTRY_COLUMNS[1:]}
    return _first_by_id(panel, "country_code", attrs).select(*COUNTRY_COLUMNS)


def dim_indicators(panel: DataFrame) -> DataFrame:
    """One row per series code of the panel, attributes from its first row; a
    renamed series keeps its earliest name."""
    attrs = {
        "indicator_name": "series_name",
        "measure_type": "measure_type",
        "topic": "topic",
        "source": "source",
        "short_definition": "short_definition",
    }
    first = _first_by_id(panel, "series_code", attrs)
    return first.withColumnRenamed("series_code", "indicator_code").select(*INDICATOR_COLUMNS)


def fact_debt(panel: DataFrame) -> DataFrame:
    """One row per panel row: keys, year and both amounts (billions as
    ``decimal(20,8)``, rounded half up). Nothing is merged.

    From an unnumbered panel the fact carries ``panel_order`` (the panel-order
    key) in place of ``debt_id``; queries that only need the order use it.
    """
    position = (
        [F.col("debt_id")] if "debt_id" in panel.columns else [panel_order_key().alias("panel_order")]
    )
    return panel.select(
        *position,
        "country_code",
        F.col("series_code").alias("indicator_code"),
        "year",
        "debt_value_usd",
        to_fact_billions(F.col("debt_value_usd")).alias("value_billions_usd"),
    )


def serving_table(panel: DataFrame) -> DataFrame:
    """The 13-column denormalised projection used by dashboards and reports."""
    return panel.select(*SERVING_COLUMNS)


def build_star(panel: DataFrame) -> Star:
    return Star(dim_countries(panel), dim_indicators(panel), fact_debt(panel))


# DuckDB restatement of the star over the panel CTE; statements that test the
# analytical queries extend it with `countries`, `indicators` and `debt_data`.
STAR_SQL = PANEL_SQL + """,
countries AS (
  SELECT country_code, country_name, short_name, region, income_group, lending_category, currency_unit
  FROM panel QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY debt_id) = 1
),
indicators AS (
  SELECT series_code AS indicator_code, series_name AS indicator_name, measure_type, topic, source, short_definition
  FROM panel QUALIFY row_number() OVER (PARTITION BY series_code ORDER BY debt_id) = 1
),
debt_data AS (
  SELECT debt_id, country_code, series_code AS indicator_code, year, debt_value_usd,
         CAST(ROUND(debt_value_usd * 0.000000001, 8) AS DECIMAL(20,8)) AS value_billions_usd
  FROM panel
)
"""

DIM_COUNTRIES_SQL = STAR_SQL + "SELECT * FROM countries"
DIM_INDICATORS_SQL = STAR_SQL + "SELECT * FROM indicators"
FACT_DEBT_SQL = STAR_SQL + "SELECT * FROM debt_data"
SERVING_TABLE_SQL = PANEL_SQL + f"SELECT {', '.join(SERVING_COLUMNS)} FROM panel"
