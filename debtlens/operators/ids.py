"""Global positions over a distributed, sorted DataFrame.

A window without ``partitionBy`` moves every row through one task. Instead,
rows are range-partitioned on the full sort key (the sampled boundaries split
even a hot key across partitions when the remaining key columns vary), sorted
within each partition, and tagged with their position inside the partition.
Per-partition row counts - one row per partition, so their size is bounded by
the partition count - give each partition its offset. The result is a gapless
1..N numbering that does not depend on how the input was partitioned.

The tagged rows are checkpointed to the session's shared checkpoint folder:
the row branch and the count branch must see the same range boundaries, which
are sampled from the data, so both read one reliable copy. That copy also
cuts the lineage, so a lost executor costs a re-read, not a recomputation.

Exact global ranks and medians come from running counts of distinct values.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def ensure_checkpoint_dir(spark) -> str:
    """The context's checkpoint folder.

    Taken from ``spark.checkpoint.dir`` when the context has none yet. Only a
    local master, whose tasks all run on this machine, may fall back to a
    fresh temporary folder; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="debtlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_gapless_ids(
    df: DataFrame,
    order: list[Column],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend ``id_col`` = 1..N following ``order``.

    ``order`` should be a total order; rows equal in every order column are
    interchangeable, so which of them gets which id does not change the set of
    (id, row) pairs when they are equal in all columns.
    """
    n = num_partitions or default_partitions(df)
    names = df.columns
    # The range exchange samples its input in a job of its own before the
    # shuffle; keep the input for that job and the checkpoint that follows.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (
        source.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__tag", F.monotonically_increasing_id())
        .select(
            *[F.col(f"`{c}`") for c in names],
            F.shiftright(F.col("__tag"), _POSITION_BITS).alias("__part"),
            (F.col("__tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))).alias("__pos"),
        )
    )
    ensure_checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    source.unpersist()
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition: a bounded table, safe to order globally and broadcast.
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part")) - F.col("__size")).alias("__offset"),
    )
    return tagged.join(F.broadcast(offsets), "__part").select(
        (F.col("__offset") + F.col("__pos") + F.lit(1)).alias(id_col),
        *[F.col(f"`{c}`") for c in names],
    )


def running_counts(df: DataFrame, value_col: str, descending: bool = False, num_partitions: int | None = None) -> DataFrame:
    """One row per distinct value: ``__value``, its rows ``__n``, and the rows ``__before`` it in order (nulls last).

    Rows are counted by value with partial sums first, so a value that most
    rows share weighs no more than any other.
    """
    from debtlens.session import scratch_dir

    value = F.col("__value").desc_nulls_last() if descending else F.col("__value").asc_nulls_last()
    counts = df.groupBy(F.col(value_col).alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
    parts = counts.repartitionByRange(num_partitions or default_partitions(df), value).withColumn("__part", F.spark_partition_id())
    # Stored, so that both branches below see the same range bounds.
    path = f"{scratch_dir(df.sparkSession, 'values')}/counts.parquet"
    parts.write.parquet(path)
    parts = df.sparkSession.read.schema(parts.schema).parquet(path)
    sizes = parts.groupBy(F.col("__part").alias("__of")).agg(F.sum("__n").alias("__size"))
    # One row per partition: a bounded table, safe to order globally and broadcast.
    offsets = sizes.select("__of", (F.sum("__size").over(Window.orderBy("__of")) - F.col("__size")).alias("__offset"))
    within = F.sum("__n").over(Window.partitionBy("__part").orderBy(value)) - F.col("__n")
    placed = parts.withColumn("__within", within).join(F.broadcast(offsets), F.col("__part") == F.col("__of"))
    return placed.select("__value", "__n", (F.col("__offset") + F.col("__within")).alias("__before"))


def rank_by(df: DataFrame, value_col: str, rank_col: str, descending: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows with a strictly better value
    (``RANK()`` semantics: ties share a rank and the next rank skips).

    The rows are neither sorted nor numbered: each takes the rank of its value
    from a table with one row per distinct value.
    """
    ranks = running_counts(df, value_col, descending, num_partitions).select("__value", (F.col("__before") + 1).alias(rank_col))
    joined = df.join(ranks, F.col(value_col).eqNullSafe(F.col("__value")))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], F.col(rank_col))


def exact_median(df: DataFrame, value_col: str, num_partitions: int | None = None) -> DataFrame:
    """One row, ``median``: the middle value of the non-null values of
    ``value_col``, or the mean of the two middle values when their number is
    even; null when there are none. Exact, from the counts of distinct values."""
    counts = running_counts(df.filter(F.col(value_col).isNotNull()), value_col, num_partitions=num_partitions)
    total = counts.agg(F.sum("__n").alias("__total"))

    def holds(place: Column) -> Column:
        return ((place > F.col("__before")) & (place <= F.col("__before") + F.col("__n"))).cast("int")

    lower, upper = F.floor((F.col("__total") + 1) / 2), F.floor(F.col("__total") / 2) + 1
    middle = counts.crossJoin(F.broadcast(total)).withColumn("__hits", holds(lower) + holds(upper)).filter("__hits > 0")
    return middle.agg((F.sum(F.col("__value") * F.col("__hits")).cast("double") / 2).alias("median"))
