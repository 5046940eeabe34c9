"""Compress vectors into short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are trained by Lloyd's rounds on whole numbers, so results are
exact and the same on any cluster. A round after the first does little work:
a part whose entry has not moved keeps its stored distance and is compared with
the moved entries only. Parts whose entry has moved are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtlens.llm.scratch import fresh, saved

#: Vectors that are compared at once.
BATCH_ROWS = 8192


def _distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries; whole numbers below 2**53, so exact in floating point."""
    a, b = values.astype(np.float64), entries.astype(np.float64)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the lowest number among equals, and its squared distance."""
    far = _distances(values, entries)
    best = far.argmin(1)
    return best, far[np.arange(len(far)), best]


def reassign(values: np.ndarray, entries: np.ndarray, moved: np.ndarray, place: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``nearest``, from the places and distances before the ``moved`` entries moved."""
    place, far = place.copy(), far.copy()
    lost = moved[place]
    if lost.any():
        place[lost], far[lost] = nearest(values[lost], entries)
    active = np.flatnonzero(moved)
    if len(active) and not lost.all():
        own = np.flatnonzero(~lost)
        best, least = nearest(values[own], entries[active])
        best = active[best]
        closer = (least < far[own]) | ((least == far[own]) & (best < place[own]))
        place[own[closer]], far[own[closer]] = best[closer], least[closer]
    return place, far


def _packed(matrix: np.ndarray) -> pa.Array:
    """The bytes of each row."""
    matrix = np.ascontiguousarray(matrix)
    return pa.Array.from_buffers(pa.binary(matrix.strides[0]), len(matrix), [None, pa.py_buffer(matrix)]).cast(pa.binary())


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _whole(rows: list, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of every component."""
    whole = np.floor(np.array(rows, np.float64) * scale)
    if whole.size and 4 * whole.shape[-1] * np.abs(whole).max() ** 2 >= 2**53:
        raise ValueError("Components are too large for exact distances; use a smaller scale.")
    return whole.astype(np.int32)


def _centres(state: DataFrame, names: list[str], books: np.ndarray) -> np.ndarray:
    """The codebooks after a round: each entry is the mean of its parts, rounded down; unused ones stay."""
    parts, entries, size = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, size + 1), np.int64)  # the last column counts
        for batch in batches:
            values, places = _matrix(batch.column(0), "<i4", parts * size).reshape(-1, parts, size), _matrix(batch.column(1), "<u2", parts)
            for part in range(parts):
                np.add.at(total[part], places[:, part], np.append(values[:, part], np.ones((len(values), 1), np.int64), 1))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total.ravel()[some])], ["at", "total"])

    found = np.zeros(parts * entries * (size + 1), np.int64)
    for row in state.select(*names).mapInArrow(summed, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect():  # as many as the codebooks have numbers
        found[row.at] = row.total
    found = found.reshape(parts, entries, size + 1)
    counts = found[:, :, -1:]
    return np.where(counts > 0, found[:, :, :-1] // np.maximum(counts, 1), books)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: float = 256, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """The rows with ``code`` and ``error`` in place of their vector, and the codebooks (part, entry, component).

    ``code`` holds the entry's number from 0 for each part, in one byte, or in two
    (the low one first) if there are over 256 entries. ``error`` is the sum of the
    squared distances. Components count as ``floor(scale * x)``. The codebooks start from the rows with the ``entries``
    smallest keys (null keys last, equal keys by vector); with fewer rows they
    are as short as the table. Equal distances go to the lower number.

    Rows whose vector is null or empty or holds a null or non-finite component are
    dropped, and so are those of another length than the first row's. That
    length has to be a multiple of ``parts``. Repeated rows all count. An empty
    table gives no rows and empty codebooks. Columns named ``code`` and
    ``error`` are replaced.
    """
    vectors = vectors.drop(*({"code", "error"} - {key, vector}))
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    kept = vectors.where((F.size(vector) > 0) & finite)
    order = [F.asc_nulls_last(key), F.col(vector)]
    first = kept.orderBy(*order).select(F.size(vector)).first()
    width = first[0] if first else 0
    if width % parts:
        raise ValueError(f"Vectors of {width} components do not divide into {parts} parts.")
    kept = kept.where(F.size(vector) == width)
    heads = [row[0] for row in kept.orderBy(*order).select(vector).limit(entries).collect()]
    size = width // parts
    books = _whole(heads, scale).reshape(len(heads), parts, size).transpose(1, 0, 2).astype(np.int64)
    others = [f for f in vectors.schema.fields if f.name != vector]
    names = fresh(vectors, "whole", "places", "distances")
    stored = T.StructType([*others, *(T.StructField(name, T.BinaryType()) for name in names)])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(at, BATCH_ROWS)
                flat = rows.column(vector).flatten().to_numpy(zero_copy_only=False)
                whole = _whole(flat.reshape(rows.num_rows, width), scale)
                found = [nearest(whole[:, i * size : (i + 1) * size], books[i]) for i in range(parts)]
                yield with_state(rows.select([f.name for f in others]), whole, found)

    def with_state(rows: pa.RecordBatch, whole: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        places, far = (np.stack(x, 1) for x in zip(*found, strict=True))
        for name, matrix in zip(names, (whole.astype("<i4"), places.astype("<u2"), far.astype("<i8")), strict=True):
            rows = rows.append_column(name, _packed(matrix))
        return rows

    def again(new: np.ndarray, moved: np.ndarray):
        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole, places, far = (_matrix(batch.column(n), kind, w) for n, kind, w in zip(names, ("<i4", "<u2", "<i8"), (width, parts, parts), strict=True))
                found = [reassign(whole[:, i * size : (i + 1) * size], new[i], moved[i], places[:, i].astype(np.int64), far[:, i]) for i in range(parts)]
                yield with_state(batch.select([f.name for f in others]), whole, found)

        return compared

    state = saved(kept.mapInArrow(begin, stored), "codes")
    for _ in range(rounds if heads else 0):
        new = _centres(state, names[:2], books)
        state = saved(state.mapInArrow(again(new, (new != books).any(2)), stored), "codes")
        books = new

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _matrix(batch.column(names[1]), "<u2", parts).astype("u1" if entries <= 256 else "<u2")
            rows = batch.select([f.name for f in others]).append_column("code", _packed(places))
            yield rows.append_column("error", pa.array(_matrix(batch.column(names[2]), "<i8", parts).sum(1)))

    return state.mapInArrow(coded, T.StructType([*others, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])), books
