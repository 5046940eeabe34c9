"""Distributed positions, ranks and medians against brute-force answers."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from debtlens.operators.ids import assign_gapless_ids, exact_median, rank_by


def _values(seed: int, n: int, hot_share: float = 0.0):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        if rng.random() < hot_share:
            out.append((i, 7))  # one hot value holding a large share of the rows
        else:
            out.append((i, rng.randint(-50, 50)))
    return out


def test_ids_are_gapless_and_ordered_for_any_partitioning(spark):
    rows = _values(1, 500, hot_share=0.34)
    df = spark.createDataFrame(rows, "k long, v long")
    for partitions in (1, 3, 7):
        shuffled = df.repartition(partitions)
        numbered = assign_gapless_ids(shuffled, [F.col("v").asc(), F.col("k").asc()], "id", num_partitions=5)
        got = [(r.id, r.k) for r in numbered.collect()]
        expected = [(i + 1, k) for i, (k, _) in enumerate(sorted(rows, key=lambda kv: (kv[1], kv[0])))]
        assert sorted(got) == expected


def test_ids_with_null_keys_sort_last(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (3, "a"), (4, None)], "k long, s string")
    numbered = assign_gapless_ids(df, [F.col("s").asc_nulls_last(), F.col("k").asc()], "id", 2)
    assert [r.k for r in numbered.orderBy("id").collect()] == [3, 2, 1, 4]


def test_rank_matches_sql_rank(spark):
    rows = _values(2, 300, hot_share=0.3)
    df = spark.createDataFrame(rows, "k long, v long").repartition(4)
    ranked = {r.k: r.r for r in rank_by(df, "v", "r", descending=True, num_partitions=3).collect()}
    for k, v in rows:
        assert ranked[k] == 1 + sum(1 for _, other in rows if other > v)


def test_rank_skips_after_ties(spark):
    df = spark.createDataFrame([(1, 9), (2, 7), (3, 5), (4, 5), (5, 1)], "k long, v long")
    got = sorted((r.k, r.r) for r in rank_by(df, "v", "r").collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 3), (5, 5)]


def test_exact_median_even_odd_and_empty(spark):
    for n in (1, 2, 5, 10, 101):
        rows = _values(n, n, hot_share=0.2)
        df = spark.createDataFrame(rows, "k long, v long").repartition(3)
        got = exact_median(df, "v", num_partitions=4).collect()[0][0]
        assert got == float(statistics.median(v for _, v in rows))
    empty = spark.createDataFrame([], "k long, v long")
    assert exact_median(empty, "v").collect()[0][0] is None
