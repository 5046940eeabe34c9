"""Remove passages that occur more than once in a corpus, word for word.

A run of ``width`` words always holds one whole block of half that length from
its document's fixed grid of blocks. The grid blocks of all documents form the
index, and every rolling run of the same length probes it. Around the hits,
whole windows are compared with each other, which extends the hits to the
maximal exact repeats.

Documents are dealt into chunks of a few megabytes. A chunk sends the hashes it
asks about to the task that owns them, each hash once however often it occurs,
and gets one bit back for each. So a passage that fills the corpus weighs no
more than any other.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtlens.llm.scratch import fresh, partitions
from debtlens.llm.words import WORD_BASE, covered, span_hashes, text_bytes, window_starts, word_hashes, word_spans

#: Bytes of text in a chunk, about.
CHUNK_BYTES = 4_000_000

_ASKED = "owner int, asker int, hashes binary, twice binary, indexed binary"
_ANSWERED = "asker int, step int, owner int, found binary"


def _bits(mask: np.ndarray) -> bytes:
    return np.packbits(mask).tobytes()


def _mask(bits: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)


class _Chunk:
    """The words of a chunk's texts and the hashes that it asks about in each step."""

    def __init__(self, texts: pa.ChunkedArray, width: int, owners: int):
        data, offsets = text_bytes(texts)
        starts, ends, self.before = word_spans(data, offsets)
        self.words, self.width, self.owners = word_hashes(data, starts, ends), width, owners

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and hash of every rolling run of half the width, and which of them lie on the grid."""
        block = (self.width + 1) // 2
        at = window_starts(self.before, block)
        first = np.repeat(self.before[:-1], np.maximum(np.diff(self.before) - block + 1, 0))
        # Here 32 bits and the owner are enough: a chance hit only leads to a comparison of windows.
        hashes = span_hashes(self.words, at, at + block, WORD_BASE)
        return at, (hashes >> np.uint64(32)) % np.uint64(self.owners) << np.uint64(32) | (hashes & np.uint64(0xFFFFFFFF)), (at - first) % block == 0

    def windows(self, hit: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of the windows over a block that was found."""
        block = (self.width + 1) // 2
        near = np.zeros(len(self.words) + self.width + 1, np.int64)
        near[at[hit] + 1] = 1
        near = np.cumsum(near)
        start = window_starts(self.before, self.width)
        start = start[near[start + self.width - block + 1] > near[start]]
        return start, span_hashes(self.words, start, start + self.width, WORD_BASE)

    def found(self, answers: pa.Table, step: int, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """For each distinct hash of a step, in order of owner and hash, what its owner answered."""
        got = {r["owner"]: r["found"] for r in answers.select(["step", "owner", "found"]).to_pylist() if r["step"] == step}
        owners, sizes = np.unique(owner, return_counts=True)
        return np.concatenate([np.zeros(0, bool), *(_mask(got[o], n) for o, n in zip(owners.tolist(), sizes.tolist(), strict=True))])


def _questions(asker: int, hashes: np.ndarray, owner: np.ndarray, twice: np.ndarray, indexed: np.ndarray, kind: type) -> pa.Table:
    """One row for each owner, with the distinct hashes that it owns, sorted."""
    owners, first = np.unique(owner, return_index=True)
    rows = [
        {"owner": int(o), "asker": asker, "hashes": hashes[i:j].astype(kind).tobytes(), "twice": _bits(twice[i:j]), "indexed": _bits(indexed[i:j])}
        for o, i, j in zip(owners, first, np.append(first, len(owner))[1:], strict=True)
    ]
    return pa.Table.from_pylist(rows, pa.schema([("owner", pa.int32()), ("asker", pa.int32()), ("hashes", pa.binary()), ("twice", pa.binary()), ("indexed", pa.binary())]))


def _answers(step: int, kind: type):
    """What an owner replies: whether a hash occurs twice in the corpus, and on the grid at least once."""

    def answer(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        each = [np.frombuffer(r["hashes"], kind) for r in rows]
        every = np.concatenate(each)
        order = np.argsort(every, kind="stable")
        ordered = every[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        group = np.cumsum(new) - 1
        twice, indexed = (np.concatenate([_mask(r[c], len(x)) for r, x in zip(rows, each, strict=True)])[order] for c in ("twice", "indexed"))
        times, marked = np.bincount(group, 1 + twice), np.bincount(group, indexed)
        out = np.empty(len(every), bool)
        out[order] = ((times > 1) & (marked > 0))[group]
        parts = np.split(out, np.cumsum([len(x) for x in each])[:-1])
        columns = [pa.array([r["asker"] for r in rows], pa.int32()), pa.array([step] * len(rows), pa.int32()), pa.array([r["owner"] for r in rows], pa.int32()), pa.array(map(_bits, parts), pa.binary())]
        return pa.table(columns, ["asker", "step", "owner", "found"])

    return answer


def remove_repeats(docs: DataFrame, text: str = "text", width: int = 35) -> DataFrame:
    """``docs`` with every word removed that lies in a run of ``width`` words occurring elsewhere too.

    Elsewhere may be the same text. All occurrences go, judged on the input. The
    words left are joined by single spaces; words are unchanged and separated
    by ASCII white space. Null texts come back empty. Adds ``n_words`` and
    ``n_removed`` (replaced if there). Repeated rows count as repeats.
    """
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    owners = chunks = max(partitions(docs), size // CHUNK_BYTES)
    chunk, = fresh(docs, "chunk")
    # The three steps below read this one exchange.
    dealt = docs.withColumn(chunk, F.pmod(F.xxhash64(*docs.columns), F.lit(chunks)).cast("int"))
    by_chunk = dealt.groupBy(chunk)

    def block_keys(own: _Chunk) -> tuple:
        at, keys, grid = own.blocks()
        distinct, place, times = np.unique(keys, return_inverse=True, return_counts=True)
        return at, grid, distinct, place, times, (distinct >> np.uint64(32)).astype(np.int64)

    def window_keys(own: _Chunk, answers: pa.Table) -> tuple:
        at, _, distinct, place, _, owner = block_keys(own)
        start, hashes = own.windows(own.found(answers, 1, distinct, owner)[place], at)
        distinct, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        return start, distinct, place, times, (distinct // np.uint64(2**64 // owners + 1)).astype(np.int64)

    def ask_blocks(table: pa.Table) -> pa.Table:
        _, grid, distinct, place, times, owner = block_keys(_Chunk(table.column(text), width, owners))
        indexed = np.zeros(len(distinct), bool)
        indexed[place[grid]] = True
        return _questions(table.column(chunk)[0].as_py(), distinct, owner, times > 1, indexed, np.uint32)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _questions(0, *[np.zeros(0, np.int64)] * 4, np.uint64)
        _, distinct, _, times, owner = window_keys(_Chunk(table.column(text), width, owners), answers)
        return _questions(table.column(chunk)[0].as_py(), distinct, owner, times > 1, np.ones(len(distinct), bool), np.uint64)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Chunk(table.column(text), width, owners)
        start, distinct, place, _, owner = window_keys(own, answers)
        gone = covered(start[own.found(answers, 2, distinct, owner)[place]], width, len(own.words))
        bodies = []
        for body, i, j in zip(table.column(text), own.before[:-1].tolist(), own.before[1:].tolist(), strict=True):
            words = (body.as_py() or "").encode().split()
            bodies.append(b" ".join(compress(words, ~gone[i:j]) if gone[i:j].any() else words))
        n_removed = np.diff(np.append(0, np.cumsum(gone))[own.before])
        table = table.drop_columns([chunk])
        table = table.set_column(table.column_names.index(text), text, pa.array(bodies, pa.binary()).cast(pa.string()))
        return table.append_column("n_words", pa.array(np.diff(own.before))).append_column("n_removed", pa.array(n_removed))

    answers = by_chunk.applyInArrow(ask_blocks, _ASKED).groupBy("owner").applyInArrow(_answers(1, np.uint32), _ANSWERED)
    asked = by_chunk.cogroup(answers.groupBy("asker")).applyInArrow(ask_windows, _ASKED)
    answers = answers.union(asked.groupBy("owner").applyInArrow(_answers(2, np.uint64), _ANSWERED))
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    return by_chunk.cogroup(answers.groupBy("asker")).applyInArrow(remove, T.StructType([*docs.schema.fields, *added]))
