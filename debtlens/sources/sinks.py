"""Sinks of a processing run: headed CSV tables, the profile document and the
star published as typed catalog tables."""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.sources.processed import CSV_OPTIONS, profile_path, table_path

log = logging.getLogger(__name__)

DATABASE = "debt_panel"
STAR_TABLES = ("countries", "indicators", "debt_data")


def write_csv_outputs(outputs: dict[str, DataFrame], output_dir: str, parallel_jobs: int = 4) -> list[str]:
    """Overwrite each table as a headed CSV folder ``<name>.csv``; returns the
    file names in the given order.

    The tables do not depend on each other, so their write jobs are submitted
    from a few threads at once: the small summaries run while the panel-sized
    tables are still being written, and the cluster is not left idle between jobs.
    """
    def write(item):
        name, df = item
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(table_path(output_dir, name))
        return f"{name}.csv"

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        return list(pool.map(write, outputs.items()))


def profile_document(profile: DataFrame, generated_files: list[str], summary: DataFrame) -> DataFrame:
    """One nested row: stage shapes as [rows, columns] lists, the panel
    counts, the generated file names and the headline summary as a struct."""
    def shape(rows: str, cols: str):
        return F.array(F.col(rows), F.col(cols))

    files = F.array(*[F.lit(name) for name in generated_files])
    return profile.crossJoin(F.broadcast(summary.select(F.struct(*summary.columns).alias("summary")))).select(
        shape("raw_rows", "raw_columns").alias("raw_shape"),
        shape("dedup_rows", "dedup_columns").alias("after_duplicate_removal_shape"),
        shape("filtered_rows", "filtered_columns").alias("filtered_wide_shape"),
        "year_start",
        "year_end",
        "cleaned_rows",
        "countries",
        "indicators",
        "missing_values_after_cleaning",
        files.alias("generated_files"),
        "summary",
    )


def write_profile_json(document: DataFrame, output_dir: str) -> str:
    """Write the one-row document as a single JSON object (one file)."""
    path = profile_path(output_dir)
    document.coalesce(1).write.mode("overwrite").json(path)
    return path


def flatten_profile(document: DataFrame) -> DataFrame:
    """The document read back as one flat row: shapes as row and column
    counts, then the file list, then the summary fields."""
    summary_fields = [f.name for f in document.schema["summary"].dataType.fields]
    return document.select(
        F.col("raw_shape")[0].alias("raw_rows"),
        F.col("raw_shape")[1].alias("raw_columns"),
        F.col("after_duplicate_removal_shape")[0].alias("dedup_rows"),
        F.col("after_duplicate_removal_shape")[1].alias("dedup_columns"),
        F.col("filtered_wide_shape")[0].alias("filtered_rows"),
        F.col("filtered_wide_shape")[1].alias("filtered_columns"),
        "year_start",
        "year_end",
        "cleaned_rows",
        "countries",
        "indicators",
        "missing_values_after_cleaning",
        "generated_files",
        *[F.col(f"summary.{name}").alias(name) for name in summary_fields],
    )


class Published(NamedTuple):
    """Row counts read back from the published tables, and their integrity report."""

    counts: DataFrame
    integrity: DataFrame


#: Written with each file of the fact, so that a look-up of one country skips the row groups that lack it.
COUNTRY_FILTER = {"parquet.bloom.filter.enabled#country_code": "true", "parquet.bloom.filter.expected.ndv#country_code": "1000"}


def typed_fact(fact: DataFrame) -> DataFrame:
    """The fact with its published column types."""
    return fact.select(
        F.col("debt_id").cast("long"), "country_code", "indicator_code", F.col("year").cast("int"),
        F.col("debt_value_usd").cast("decimal(24,4)"), F.col("value_billions_usd").cast("decimal(20,8)"),
    )


def write_star_table(spark: SparkSession, table: DataFrame, name: str, database: str) -> None:
    """Replace one published table; the fact is partitioned by year."""
    # With its path stated, a table is replaced even if another session's catalog made it.
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    if name == STAR_TABLES[-1]:
        table = table.sortWithinPartitions("year", "indicator_code")
        writer = table.write.partitionBy("year").options(**COUNTRY_FILTER)
    else:
        writer = table.write
    writer.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`", path=f"{root}/{name}")


def replace_years(spark: SparkSession, fact: DataFrame, years: list[int], database: str = DATABASE) -> None:
    """Replace these years of the published fact by those of ``fact``; years that it lacks are emptied."""
    name = f"`{database}`.`{STAR_TABLES[-1]}`"
    fields = spark.table(name).schema.fields
    chosen = fact.filter(F.col("year").isin(years))
    found = {row.year for row in chosen.select("year").distinct().collect()}
    for year in sorted(set(years) - found):
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields if f.name != "year")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (year = {int(year)}) SELECT {nothing} WHERE false")
    if found:
        rows = chosen.select(*[f.name for f in fields]).sortWithinPartitions("year", "indicator_code")
        # Only the session's setting keeps the other years; an option of the writer does not reach a catalog table.
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            rows.write.mode("overwrite").insertInto(name)
        finally:
            spark.conf.set(setting, before)


def publish_star(
    spark: SparkSession,
    countries: DataFrame,
    indicators: DataFrame,
    fact: DataFrame,
    database: str = DATABASE,
    location: str | None = None,
    strict: bool = False,
) -> Published:
    """Replace the three star tables in ``database`` (created when absent,
    at ``location`` when given), dimensions before the fact.

    The fact is partitioned by year and sorted by indicator within each file,
    so year filters prune folders and indicator filters skip row groups; Bloom
    filters do the same for countries. The
    written tables are then checked against the declared constraints; with
    ``strict`` a key or not-null violation raises.
    """
    from debtlens.operators.integrity import integrity_report
    from debtlens.operators.star import Star

    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, table in zip(STAR_TABLES, (countries, indicators, typed_fact(fact)), strict=True):
        write_star_table(spark, table, name, database)

    tables = {name: spark.table(f"`{database}`.`{name}`") for name in STAR_TABLES}
    report = integrity_report(Star(tables["countries"], tables["indicators"], tables["debt_data"]))
    checks = report.collect()  # one row per declared constraint
    violated = [(r["check"], r["violations"]) for r in checks if r["violations"]]
    if violated:
        log.warning("published star violates constraints: %s", violated)
        hard = [c for c, _ in violated if c.startswith(("pk_", "fk_", "not_null_"))]
        if strict and hard:
            raise ValueError(f"published star violates key or not-null constraints: {hard}")
    counts = None
    for name in STAR_TABLES:
        part = tables[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    integrity = spark.createDataFrame(checks, report.schema)
    return Published(counts, integrity)


def default_location(shared: str, database: str = DATABASE) -> str:
    return os.path.join(shared, "warehouse", f"{database}.db")
