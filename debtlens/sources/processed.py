"""Schemas and readers of a processing run's outputs: the headed CSV tables
and the profile document. Readers take explicit schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()
AMOUNT = DecimalType(24, 4)
TOTAL = DecimalType(38, 4)

SERVING_SCHEMA = _schema(
    ("debt_id", L), ("country_code", S), ("country_name", S), ("short_name", S), ("region", S),
    ("income_group", S), ("lending_category", S), ("series_code", S), ("series_name", S), ("measure_type", S),
    ("year", I), ("debt_value_usd", AMOUNT), ("value_billions_usd", D),
)
COUNTRIES_SCHEMA = _schema(
    ("country_code", S), ("country_name", S), ("short_name", S), ("region", S), ("income_group", S),
    ("lending_category", S), ("currency_unit", S),
)
INDICATORS_SCHEMA = _schema(
    ("indicator_code", S), ("indicator_name", S), ("measure_type", S), ("topic", S), ("source", S),
    ("short_definition", S),
)
FACT_SCHEMA = _schema(
    ("debt_id", L), ("country_code", S), ("indicator_code", S), ("year", I), ("debt_value_usd", AMOUNT),
    ("value_billions_usd", DecimalType(20, 8)),
)
TOP_COUNTRIES_SCHEMA = _schema(
    ("country_name", S), ("country_code", S), ("region", S), ("income_group", S), ("year", I),
    ("debt_value_usd", AMOUNT), ("value_billions_usd", D),
)
INDICATOR_TOTALS_SCHEMA = _schema(
    ("series_code", S), ("series_name", S), ("measure_type", S), ("debt_value_usd", TOTAL), ("value_billions_usd", D),
)
REGION_TOTALS_SCHEMA = _schema(("region", S), ("debt_value_usd", TOTAL), ("value_billions_usd", D))
TREND_SCHEMA = _schema(("year", I), ("debt_value_usd", TOTAL), ("value_billions_usd", D))

SUMMARY_SCHEMA = _schema(
    ("main_year", L), ("row_count", L), ("country_count", L), ("indicator_count", L),
    ("total_external_debt_usd", D), ("total_external_debt_billions_usd", D), ("top_country", S),
    ("top_country_debt_billions_usd", D), ("lowest_country", S), ("lowest_country_debt_billions_usd", D),
    ("top_indicator", S), ("top_indicator_billions_usd", D),
)
PROFILE_DOCUMENT_SCHEMA = _schema(
    ("raw_shape", ArrayType(L)), ("after_duplicate_removal_shape", ArrayType(L)),
    ("filtered_wide_shape", ArrayType(L)), ("year_start", S), ("year_end", S), ("cleaned_rows", L),
    ("countries", L), ("indicators", L), ("missing_values_after_cleaning", L),
    ("generated_files", ArrayType(S)), ("summary", SUMMARY_SCHEMA),
)

# CSV dialect of the written tables: headed, doubled quotes, cells kept as
# they are (no trimming), quoted newlines allowed.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def output_names(main_year: int) -> tuple[str, ...]:
    """The eight tables of a processing run, in their listed order."""
    return (
        "debt_cleaned_long",
        "countries",
        "indicators",
        "debt_data",
        f"top_countries_total_external_debt_{main_year}",
        f"indicator_totals_{main_year}",
        f"region_total_external_debt_{main_year}",
        "global_total_external_debt_trend",
    )


def output_schemas(main_year: int) -> dict[str, StructType]:
    schemas = (
        SERVING_SCHEMA, COUNTRIES_SCHEMA, INDICATORS_SCHEMA, FACT_SCHEMA, TOP_COUNTRIES_SCHEMA,
        INDICATOR_TOTALS_SCHEMA, REGION_TOTALS_SCHEMA, TREND_SCHEMA,
    )
    return dict(zip(output_names(main_year), schemas))


def table_path(output_dir: str, name: str) -> str:
    return os.path.join(output_dir, f"{name}.csv")


def profile_path(output_dir: str) -> str:
    return os.path.join(output_dir, "data_quality_summary.json")


def read_processed_csv(spark: SparkSession, output_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read one written table back with its schema; a missing table is an error."""
    path = table_path(output_dir, name)
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
    return reader.csv(path)


def read_processed_tables(spark: SparkSession, output_dir: str, main_year: int) -> dict[str, DataFrame]:
    return {name: read_processed_csv(spark, output_dir, name, schema)
            for name, schema in output_schemas(main_year).items()}


def read_profile_json(spark: SparkSession, output_dir: str) -> DataFrame:
    """The profile document as one nested row."""
    return spark.read.schema(PROFILE_DOCUMENT_SCHEMA).json(profile_path(output_dir))
