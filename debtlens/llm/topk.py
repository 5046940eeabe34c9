"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

The index keeps one bitmap for each bit of the quantised components. The inner
product of two vectors is then a weighted sum of bit counts of ANDed bitmaps.
A search adds the most significant slices of the candidates first. After each
slice, the rest can change a score by a known amount only, so candidates that
cannot reach the best k any more are dropped; those left get exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.llm.scratch import partitions, saved

#: Vectors of an index block, and queries that are searched together.
BLOCK_ROWS, PACK_ROWS = 16_384, 256
#: Quantised components have to fit this many bits with their sign.
MOST_BITS = 24

_BLOCK = "block long, ids array<long>, queries array<int>, width int, bits int, slices binary"
_PACK = "home long, width int, bits int, places array<int>, query_ids array<long>, slices binary"
_HIT = "home long, place int, query_id long, vec_id long, score long"


def _sliced(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit slices (two's complement, the sign last) by rows by 64-bit words of components."""
    padded = np.zeros((len(values), -(-values.shape[1] // 64) * 64), np.int64)
    padded[:, : values.shape[1]] = values
    return np.stack([np.packbits((padded >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)])


def _weights(bits: int) -> np.ndarray:
    """What each slice counts; the sign slice counts negatively."""
    return np.array([2**b for b in range(bits - 1)] + [-(2 ** (bits - 1))], np.int64)


def build_index(vectors: DataFrame, key: str, vector: str, scale: float, is_query: Column) -> DataFrame:
    """Blocks of bit slices of ``floor(scale * x)`` for every component x.

    Rows whose vector is null, or holds a null or non-finite component, take no part.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col(vector).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"), whole.alias("v"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("v").value_lengths())
            flat = batch.column("v").flatten().to_numpy(zero_copy_only=False)
            begins = np.cumsum(sizes) - sizes
            for width in np.unique(sizes).tolist():  # only vectors of equal length are compared
                own = np.flatnonzero(sizes == width)
                for part in np.split(own, range(BLOCK_ROWS, len(own), BLOCK_ROWS)):
                    values = flat[begins[part][:, None] + np.arange(width)].reshape(len(part), width)
                    bits = 1 + max((int(x).bit_length() for x in (values.max(initial=0), ~values.min(initial=0))), default=0)
                    if bits > MOST_BITS:
                        raise ValueError(f"Quantised components need {bits} bits; use a smaller scale.")
                    columns = [[0], [batch.column("id").take(pa.array(part)).to_pylist()], [np.flatnonzero(batch.column("query").to_numpy(zero_copy_only=False)[part])], [width], [bits], [_sliced(values, bits).tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _types(), strict=True)], ["block", "ids", "queries", "width", "bits", "slices"])

    built = rows.mapInArrow(blocks, _BLOCK)
    return saved(built.withColumn("block", F.monotonically_increasing_id()), "index")


def _types() -> list[pa.DataType]:
    return [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.binary()]


def _best(query: np.ndarray, q_bits: int, slices: np.ndarray, ids: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the rows that can be among the ``k`` best; ``own`` is left out."""
    bits, rows = len(slices), np.arange(slices.shape[1])
    weights = _weights(bits)
    small = np.int16 if query.shape[1] * 64 << q_bits < 2**15 else np.int64
    signed = sum(int(w) * np.unpackbits(q.view(np.uint8)).astype(np.int64) for w, q in zip(_weights(q_bits), query, strict=True))
    above, below = int(signed[signed > 0].sum()), int(signed[signed < 0].sum())
    most = k + (own >= 0)  # the query itself may be among them until the end
    score = np.zeros(len(rows), np.int64)
    for b in range(bits - 1, -1, -1):
        part = slices[b] if len(rows) == slices.shape[1] else slices[b][rows]
        counted = np.zeros(len(rows), small)
        for i, q in enumerate(query[::-1]):  # the sign slice first, which counts negatively
            np.left_shift(counted, 1, out=counted)
            hits = np.bitwise_count(part[:, 0] & q[0]) if part.shape[1] == 1 else np.bitwise_count(part & q).sum(1, dtype=small)
            (np.add if i else np.subtract)(counted, hits, out=counted)
        score += counted * weights[b]
        left = 2**b - 1  # what the slices below can add, at most, for each component
        if len(rows) > most and (above - below) * left < score.max() - score.min():
            least = np.partition(score, len(score) - most)[len(score) - most] + below * left
            keep = score + above * left >= least
            rows, score = rows[keep], score[keep]
    rows, score = rows[rows != own], score[rows != own]
    first = np.lexsort((ids[rows], -score))[:k]
    return rows[first], score[first]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: float = 64) -> DataFrame:
    """For each query row its ``k`` best other rows: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Equal scores go by the smaller key, null keys last. Only the query's own row
    is left out, so a repeated row finds its copies. Query packs meet all blocks
    of the index; each meeting returns at most ``k`` rows a query.
    """
    index = build_index(vectors, key, vector, scale, is_query)
    null_id = np.iinfo(np.int64).max

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                slices = np.frombuffer(row["slices"], np.uint64).reshape(row["bits"], len(row["ids"]), -1)
                for i in range(0, len(row["queries"]), PACK_ROWS):
                    places = row["queries"][i : i + PACK_ROWS]
                    columns = [[row["block"]], [row["width"]], [row["bits"]], [places], [[row["ids"][p] for p in places]], [np.ascontiguousarray(slices[:, places]).tobytes()]]
                    types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["home", "width", "bits", "places", "query_ids", "slices"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array([null_id if i is None else i for i in row["ids"]], np.int64)
                slices = np.frombuffer(row["slices"], np.uint64).reshape(row["bits"], len(ids), -1)
                queries = np.frombuffer(row["q_slices"], np.uint64).reshape(row["q_bits"], len(row["places"]), -1)
                found = []
                for i, (place, query_id) in enumerate(zip(row["places"], row["query_ids"], strict=True)):
                    rows, scores = _best(queries[:, i], row["q_bits"], slices, ids, k, place if row["home"] == row["block"] else -1)
                    found += [(row["home"], place, query_id, row["ids"][r], s) for r, s in zip(rows.tolist(), scores.tolist(), strict=True)]
                columns = zip(*found, strict=True) if found else [[]] * 5
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["home", "place", "query_id", "vec_id", "score"])

    # A grid of cells, about two for each task: a block lies in all cells of its row, a pack in all of its
    # column, so each pair meets in one cell. Vectors of different length have grids of their own.
    tasks = partitions(vectors)
    side = max(1, round((2 * tasks) ** 0.5))

    def in_cells(table: DataFrame, width: str, row: Column, column: Column) -> DataFrame:
        cell = (F.col(width).cast("long") * side + row) * side + column
        return table.withColumn("cell", cell).drop(width).repartition(tasks, "cell")

    def line(number: str) -> Column:
        return F.pmod(F.xxhash64(number), F.lit(side))

    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    asked = saved(index.mapInArrow(packs, _PACK).withColumn("pack", F.monotonically_increasing_id()), "queries")
    asked = asked.withColumnsRenamed({"width": "q_width", "bits": "q_bits", "slices": "q_slices"}).withColumn("place_in_line", every)
    blocks = in_cells(index.drop("queries").withColumn("place_in_line", every), "width", line("block"), F.col("place_in_line")).drop("place_in_line")
    meetings = blocks.join(in_cells(asked, "q_width", F.col("place_in_line"), line("pack")).drop("place_in_line", "pack"), "cell").drop("cell")
    hits = meetings.mapInArrow(search, _HIT)
    order = Window.partitionBy("home", "place").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
