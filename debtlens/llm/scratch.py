"""Intermediate tables in the cluster's shared folder, and column names that clash with none."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from debtlens.session import scratch_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """The frame, written to a new folder under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor costs later steps nothing, and a
    step that is read twice runs once. The session deletes the folder at its end.
    """
    spark = df.sparkSession
    path = os.path.join(scratch_dir(spark, label), "table.parquet")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Each name, with underscores in front until no column of ``df`` has it (case aside)."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        out.append(name)
    return out


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
