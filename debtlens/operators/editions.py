"""Compare two editions of the panel and bring the published star from one to the next."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.functions.numbers import as_sum
from debtlens.operators.integrity import integrity_report
from debtlens.operators.star import Star
from debtlens.sources import sinks

KEY = ("country_code", "series_code", "year")


class Update(NamedTuple):
    """The changed records, the parts of the tables that were written anew, and the constraint report."""

    changes: DataFrame
    replaced: list[str]
    integrity: DataFrame


def _amounts(fact: DataFrame, amount: str) -> DataFrame:
    """The summed amount of each record of a fact table."""
    keyed = fact.withColumnRenamed("indicator_code", "series_code")
    return keyed.groupBy(*KEY).agg(as_sum(F.sum("debt_value_usd")).alias(amount))


def record_changes(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Every record that two fact tables don't share with the same amount: ``added``, ``withdrawn`` or ``revised``.

    A record is a country, series and year; rows that share one are added up.
    Names, attributes and row numbers don't count.
    """
    both = _amounts(earlier, "earlier_usd").join(_amounts(new, "new_usd"), list(KEY), "full")
    change = F.when(F.col("earlier_usd").isNull(), "added").when(F.col("new_usd").isNull(), "withdrawn").when(F.col("earlier_usd") != F.col("new_usd"), "revised")
    return both.select(*KEY, change.alias("change"), "earlier_usd", "new_usd").filter(F.col("change").isNotNull())


def _content(df: DataFrame) -> list[Column]:
    """Aggregates that are equal for equal sets of rows, in any order."""
    names = sorted(df.columns)
    nulls = F.concat_ws(",", *[F.col(c).isNull().cast("string") for c in names])  # the hash passes over nulls
    sums = (F.sum(F.xxhash64(F.lit(seed), nulls, *names).cast("decimal(20,0)")) for seed in (1, 2))
    return [F.count(F.lit(1)).alias("rows"), *(s.alias(f"sum{i}") for i, s in enumerate(sums))]


def update_star(spark: SparkSession, model: Star, changes_path: str, database: str = sinks.DATABASE) -> Update:
    """Bring the published star to ``model`` and list what changed.

    The changed records are written to ``changes_path`` before any table is
    touched. Then a dimension is replaced if it differs, and of the fact only
    the years that do. A model equal to the published star replaces nothing.
    """
    published = Star(*(spark.table(f"`{database}`.`{name}`") for name in sinks.STAR_TABLES))
    new = Star(model.countries, model.indicators, sinks.typed_fact(model.fact))
    record_changes(published.fact, new.fact).write.parquet(changes_path)

    replaced = []
    for name, old, table in zip(sinks.STAR_TABLES[:2], published, new, strict=False):
        if old.agg(*_content(old)).first() != table.agg(*_content(table)).first():
            sinks.write_star_table(spark, table, name, database)
            replaced.append(name)
    before, after = ({row.year: row for row in fact.groupBy("year").agg(*_content(fact)).collect()} for fact in (published.fact, new.fact))  # a row a year
    years = sorted(year for year in before.keys() | after.keys() if before.get(year) != after.get(year))
    if years:
        sinks.replace_years(spark, new.fact, years, database)
        replaced += [f"{sinks.STAR_TABLES[2]}/year={year}" for year in years]
    current = Star(*(spark.table(f"`{database}`.`{name}`") for name in sinks.STAR_TABLES))
    return Update(spark.read.parquet(changes_path), replaced, integrity_report(current))
