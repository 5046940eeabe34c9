"""Readers of the three raw inputs: the wide data export and two metadata files.

Every column is read as a nullable string, as a text export holds it; amounts
and years are cast explicitly by the cleaning job, which avoids an inference
pass over the data.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# File names of the standard CSV export.
DATA_CSV = "IDS_ALLCountries_Data.csv"
COUNTRY_META_CSV = "IDS_CountryMetaData.csv"
SERIES_META_CSV = "IDS_SeriesMetaData.csv"

# Table names of the same inputs stored as Parquet.
DATA_TABLE = "debt_wide"
COUNTRY_META_TABLE = "country_meta"
SERIES_META_TABLE = "series_meta"


class RawTables(NamedTuple):
    """The wide export and its two metadata tables, all-string."""

    data: DataFrame
    country_meta: DataFrame
    series_meta: DataFrame


def all_strings(df: DataFrame) -> DataFrame:
    """Cast every non-string column to string, keeping names and order."""
    if all(isinstance(f.dataType, StringType) for f in df.schema.fields):
        return df
    return df.select(
        [F.col(f"`{f.name}`").cast("string").alias(f.name) if not isinstance(f.dataType, StringType)
         else F.col(f"`{f.name}`") for f in df.schema.fields]
    )


def read_raw_tables(spark: SparkSession, directory: str) -> RawTables:
    """Read ``debt_wide``, ``country_meta`` and ``series_meta`` Parquet tables
    from ``directory``."""
    def table(name: str) -> DataFrame:
        return all_strings(spark.read.parquet(os.path.join(directory, f"{name}.parquet")))

    return RawTables(table(DATA_TABLE), table(COUNTRY_META_TABLE), table(SERIES_META_TABLE))


#: Cells of a CSV export that stand for a missing value, as common table tools read them.
MISSING_CELLS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _csv_header(spark: SparkSession, path: str, encoding: str) -> list[str]:
    """Column names from the header line, read by Spark (one small job)."""
    first = (
        spark.read.option("header", False).option("encoding", encoding).option("escape", '"')
        .option("multiLine", True).csv(path).limit(1).collect()
    )
    if not first:
        raise ValueError(f"empty CSV input: {path}")
    return [c if c is not None else "" for c in first[0]]


def read_csv_table(spark: SparkSession, path: str, *, multi_line: bool, encoding: str = "iso-8859-1") -> DataFrame:
    """Read one Latin-1 CSV export with a header as an all-string DataFrame.

    ``multi_line`` allows quoted newlines (needed for the metadata files) but
    stops a file from being split, so it stays off for the wide export.
    """
    names = _csv_header(spark, path, encoding)
    schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(len(names))])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    named = df.toDF(*names)
    cells = [F.col(f"`{c}`") for c in named.columns]
    return named.select(*[F.when(~c.isin(*MISSING_CELLS), c).alias(name) for c, name in zip(cells, named.columns, strict=True)])


def read_raw_csv(
    spark: SparkSession,
    directory: str,
    data_file: str = DATA_CSV,
    country_meta_file: str = COUNTRY_META_CSV,
    series_meta_file: str = SERIES_META_CSV,
) -> RawTables:
    """Read the three CSV files of a raw export directory."""
    return RawTables(
        read_csv_table(spark, os.path.join(directory, data_file), multi_line=False),
        read_csv_table(spark, os.path.join(directory, country_meta_file), multi_line=True),
        read_csv_table(spark, os.path.join(directory, series_meta_file), multi_line=True),
    )
