"""Shuffle a table uniformly into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from the
multivariate hypergeometric distribution: it is the law of these counts under a
uniform shuffle. Each partition then deals out its rows in a random order that
has exactly those counts, and each shard orders what it got at random again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtlens.llm.scratch import fresh

#: Rows of a shard that one task sorts, about.
BLOCK_ROWS = 20_000
#: NumPy draws hypergeometric numbers of populations below this size.
LARGEST = 10**9


def _drawn(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows, drawn without replacement, are good."""
    if good < LARGEST and bad < LARGEST:
        return int(rng.hypergeometric(good, bad, sample))
    part = sample / (good + bad)  # two binomials, given their sum, follow the same law
    while True:
        x = rng.binomial(good, part, 100_000)
        right = np.flatnonzero(x + rng.binomial(bad, part, 100_000) == sample)
        if len(right):
            return int(x[right[0]])


def communication(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows from each partition to each shard; shard sizes differ by one at most."""
    total, rng = sum(counts), np.random.default_rng(seed)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    out = np.zeros((len(counts), shards), np.int64)
    for i, n in enumerate(counts):
        rest = sum(left)
        for s in range(shards):
            rest -= left[s]
            out[i, s] = x = _drawn(rng, left[s], rest, n) if n and left[s] else 0
            left[s] -= x
            n -= x
    return out


def _deal(seed: int, partition: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each row of a partition, in a random order with these counts, and a random key."""
    rng = np.random.default_rng([seed, partition])
    shard = rng.permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))
    return shard, rng.integers(0, 2**62, len(shard))


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` from 0 and ``slot``, the gapless place from 0 in the shard.

    Shards differ by one row at most. Every row of any content is kept, repeated
    and null ones too; columns named ``shard`` and ``slot`` are replaced.
    ``docs`` has to be a stored table, whose partitions hold the same rows in
    the same order when a lost task runs again.
    """
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    block, key = fresh(docs, "block", "key")
    sizes = {r.part: r["count"] for r in docs.groupBy(F.spark_partition_id().alias("part")).count().collect()}  # a row for each partition
    parts = sorted(sizes)
    matrix = dict(zip(parts, communication([sizes[p] for p in parts], shards, seed), strict=True))
    blocks = max(1, -(-sum(sizes.values()) // (shards * BLOCK_ROWS)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        shard, keys = _deal(seed, part, matrix.get(part, np.zeros(shards, np.int64)))
        for batch in batches:
            own = slice(at, at := at + batch.num_rows)
            if at > len(shard):
                raise ValueError(f"Partition {part} has more rows than when it was counted; store the table first.")
            yield batch.append_column("shard", pa.array(shard[own])).append_column(block, pa.array((keys[own] % blocks).astype(np.int32))).append_column(key, pa.array(keys[own]))

    fields = [T.StructField("shard", T.IntegerType()), T.StructField(block, T.IntegerType()), T.StructField(key, T.LongType())]
    rows = docs.mapInArrow(dealt, T.StructType([*docs.schema.fields, *fields]))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The same draws once more, without the rows: how many each block gets."""
        for frame in frames:
            for part in frame["part"]:
                shard, keys = _deal(seed, int(part), matrix[int(part)])
                got = np.bincount(shard.astype(np.int64) * blocks + keys % blocks, minlength=shards * blocks)
                yield pd.DataFrame({"s": np.repeat(np.arange(shards), blocks), "b": np.tile(np.arange(blocks), shards), "n": got})

    drawn = spark.createDataFrame([(int(p),) for p in parts], "part long").repartition(max(1, min(len(parts), 64))).mapInPandas(counted, "s int, b int, n long")
    before = Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = drawn.groupBy("s", "b").agg(F.sum("n").alias("n")).select("s", "b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"))
    s, b, n = fresh(rows, "s", "b", "n")
    offsets = F.broadcast(offsets.toDF(s, b, n))  # a row for each BLOCK_ROWS rows of input
    place = F.row_number().over(Window.partitionBy("shard", block).orderBy(key))
    placed = rows.withColumn("slot", place.cast("long") - 1)
    placed = placed.join(offsets, (F.col("shard") == F.col(s)) & (F.col(block) == F.col(b)))
    return placed.withColumn("slot", F.col("slot") + F.col(n)).drop(s, b, n, block, key)
