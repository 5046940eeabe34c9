"""Audit quality filters together: what each removes, in every order in which they could run.

Each document gets a mask with one bit for each filter that it fails. Documents
are counted by mask, which leaves a few dozen rows for each part of the corpus.
What one document adds to all steps of all orders depends on its mask alone and
is packed into one wide integer, a 64-bit field for each count of each step.
The sum of these integers over a part then holds all of its counts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtlens.llm.scratch import saved
from debtlens.llm.words import cut_at_spaces, slices, text_bytes, word_hashes, word_spans

#: The filters on one text alone, in the order of their bits; ``E`` compares texts with each other.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT, SYMBOLS = 200, 50, 3, b"#$%&*|"
#: Counts of a step, in the order of their fields.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
#: Bytes of text that are measured at once.
PART_BYTES = 2_000_000

_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _totals(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.append(0, np.cumsum(mask))[offsets])


def measure(texts: pa.Array) -> np.ndarray:
    """Words, distinct words, capital letters A-Z, code points and symbols of each text, one column each."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(before))
    hashes = word_hashes(data, starts, ends)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
    distinct = np.bincount(owner[new], minlength=len(texts))
    return np.stack([np.diff(before), distinct, _totals(_CAPITAL[data], offsets), _totals(data & 0xC0 != 0x80, offsets), _totals(_SYMBOL[data], offsets)], 1)


def _measure_long(text: bytes) -> np.ndarray:
    """The same for one very long text, a part at a time."""
    total, seen = np.zeros(5, np.int64), np.zeros(0, np.uint64)
    for part in cut_at_spaces(text, PART_BYTES):
        array = pa.array([part], pa.binary()).cast(pa.large_binary()).view(pa.large_string())
        total += measure(array)[0]
        data, offsets = text_bytes(array)
        seen = np.union1d(seen, word_hashes(data, *word_spans(data, offsets)[:2]))
    total[1] = len(seen)
    return total[None]


def failed(texts: pa.Array) -> np.ndarray:
    """The mask of filters A to D that each text fails; null counts as empty."""
    rows = [np.zeros((0, 5), np.int64)]
    for part in slices(texts, PART_BYTES):
        data, _ = text_bytes(part)
        rows.append(_measure_long(data.tobytes()) if len(part) == 1 and len(data) > 2 * PART_BYTES else measure(part))
    words, distinct, capitals, points, symbols = np.concatenate(rows).T
    tests = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words, 100 * capitals > MOST_CAPITALS_PERCENT * points, symbols > 0)
    return sum(test.astype(np.int32) << bit for bit, test in enumerate(tests))


def masks(docs: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``part`` and ``mask`` of every row: a bit for each of the ``FILTERS`` that it fails.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 3%
    of the characters are capitals A-Z. D: holds any of ``#$%&*|``. E: the text
    equals that of a row with a smaller key. Null texts count as empty, null
    parts as the empty string, and a null key as larger than all others.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            view = memoryview(np.ascontiguousarray(data))
            digests = [sha256(view[i:j]).digest() for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            columns = [batch.column("key"), batch.column("part"), pa.array(failed(batch.column("text")), pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "part", "mask", "digest"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    fields = [*rows.schema.fields[:2], T.StructField("mask", T.IntegerType()), T.StructField("digest", T.BinaryType())]
    rows = saved(rows.mapInArrow(measured, T.StructType(fields)), "masks")
    # One row for each distinct text, by partial minima, so that no group of copies is gathered.
    firsts = rows.groupBy(F.col("digest").alias("same")).agg(F.min("key").alias("first"))
    copies = rows.join(firsts, (F.col("digest") == F.col("same")) & F.col("key").eqNullSafe(F.col("first")), "left")
    return copies.select("key", "part", F.when(F.col("same").isNull(), F.col("mask") + 16).otherwise(F.col("mask")).alias("mask"))


def _outcomes(orders: list[tuple[int, ...]], mask: int, good: bool, toxic: bool) -> int:
    """What one document with this mask adds to every count of every step, packed into one integer."""
    counts = np.zeros((len(orders), len(orders[0]), len(COUNTS)), "<u8")
    for at, order in enumerate(orders):
        gone = False
        for step, bit in enumerate(order):
            fails = mask >> bit & 1
            removed = fails and not gone
            counts[at, step] = (not fails and not gone, removed, fails and gone, mask == 1 << bit, removed and good, removed and toxic)
            gone = gone or bool(fails)
    return int.from_bytes(counts.tobytes(), "little")


def interactions(counted: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with the ``COUNTS`` and ``shapley`` of the step's filter.

    ``counted`` has ``part``, ``mask``, ``good``, ``toxic`` and ``n``, the number
    of documents with these values. A part has few such rows, whatever its size.
    ``shapley`` is what the filter removes, summed over all orders.
    """
    orders = list(permutations(range(len(filters))))
    names = ["".join(filters[bit] for bit in order) for order in orders]
    schema = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in (*COUNTS, 'shapley'))}"

    def unpacked(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        total = sum(row["n"] * _outcomes(orders, row["mask"], row["good"], row["toxic"]) for row in rows)
        shape = (len(orders), len(filters), len(COUNTS))
        counts = np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<u8").reshape(shape).astype(np.int64)
        removed = np.zeros(len(filters), np.int64)
        np.add.at(removed, np.ravel(orders), counts[:, :, 1].ravel())
        columns = {
            "part": [rows[0]["part"]] * counts[:, :, 0].size,
            "filter_order": np.repeat(names, len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)),
            **{name: counts[:, :, i].ravel() for i, name in enumerate(COUNTS)},
            "shapley": removed[np.ravel(orders)],
        }
        return pa.table(columns)

    return counted.groupBy("part").applyInArrow(unpacked, schema)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text", good: Column | None = None, toxic: Column | None = None) -> DataFrame:
    """How the five filters interact in each part of the corpus; see ``masks`` and ``interactions``.

    ``good`` and ``toxic`` are conditions on ``labels``, by default ``quality = 1``
    and ``toxic = 1``. A document has a label when any of its rows in ``labels``
    does. Rows of ``labels`` without a key count for nothing. An empty table
    has no parts and gives no rows.
    """
    marks = {"good": F.col("quality") == 1 if good is None else good, "toxic": F.col("toxic") == 1 if toxic is None else toxic}
    own = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("of")).agg(*(F.coalesce(F.bool_or(m), F.lit(False)).alias(name) for name, m in marks.items()))
    rows = masks(docs, part, key, text).join(own, F.col("key") == F.col("of"), "left")
    marked = [F.coalesce(name, F.lit(False)).alias(name) for name in marks]
    return interactions(rows.select("part", "mask", *marked).groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n")))
