"""Write texts as Huffman-coded token ids and read them back.

Ids are coded with one canonical, length-limited Huffman code from their counts
in the whole corpus. The files hold blocks that decode on their own. Inside a
block, the bit offset of every ``STRIDE``-th id is known, so a reader decodes
all strides side by side, each step with one look-up in a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from debtlens.llm.byte_bpe import encoder
from debtlens.llm.scratch import partitions, saved
from debtlens.llm.words import distinct_spans, slices, spread_runs, text_bytes, word_spans

#: Ids of a block, about; ids between two checkpoints; bits of the longest code.
BLOCK_IDS, STRIDE, MOST_BITS = 65_536, 64, 16
#: Words whose ids a worker remembers, about 200 MB.
KNOWN_WORDS = 1_000_000

_IDS = "part int, begin long, keys array<long>, sizes array<int>, ids binary"
_CODED = "part int, begin long, keys array<long>, sizes array<int>, offsets binary, bits binary"


#: A letter or digit and a punctuation mark other than ' never share a word of a tokenizer that splits at punctuation.
_SIDES = np.zeros(256, np.uint8)
_SIDES[[b for b in range(33, 127) if b != ord("'")]] = 2
_SIDES[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_AS_IS >= 65) & (_AS_IS < 91), _AS_IS + 32, _AS_IS).astype(np.uint8)


class Encoder:
    """Encodes whole columns with one tokenizer, each distinct word once; the ids equal those of the tokenizer itself.

    For tokenizers that drop white space and split at punctuation. Others, and
    texts that hold the tokenizer's special tokens, are encoded text by text.
    It remembers the ids of up to ``KNOWN_WORDS`` words.
    """

    def __init__(self, tokenizer: str):
        self.own, self.alone = Tokenizer.from_str(tokenizer), encoder(tokenizer)
        self.marks = [t.content for t in self.own.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        parts = ["Ab", ",", "c", "-", "d", "12", "x", "é", ")", "Q", "it's", "!?"]
        self.splits = self.ids("Ab, c-d\n\n 12 x  é )Q it's!? ") == [i for part in parts for i in self.ids(part)]
        self.bytes = _LOWER if self.ids("QZ Abé") == self.ids("qz abé") else _AS_IS

    def ids(self, text: str) -> list[int]:
        return self.own.encode(text, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        """Encode many words in one go; the place of each id tells its word."""
        for i in range(0, len(words), 1000):
            some = words[i : i + 1000]
            got = self.own.encode(" ".join(some), add_special_tokens=False)
            ids, begins = np.array(got.ids, np.uint32), np.array([begin for begin, _ in got.offsets], np.int64)
            edges = np.searchsorted(begins, np.append(0, np.cumsum([len(w) + 1 for w in some]))).tolist()
            self.known.update((w, ids[i:j].tobytes()) for w, i, j in zip(some, edges[:-1], edges[1:], strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has."""
        if not self.splits or any(pc.any(pc.match_substring(texts, mark)).as_py() for mark in self.marks):
            each = [self.alone(text or "") for text in texts.to_pylist()]
            return np.concatenate([np.zeros(0, np.uint32), *each]), np.fromiter(map(len, each), np.int64, len(each))
        data, offsets = text_bytes(texts)
        data = self.bytes[data]
        starts, ends, before = word_spans(data, offsets, sides=_SIDES)
        words, codes = distinct_spans(data, starts, ends)
        words = words.to_pylist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = words
        self.learn(new)
        ids = [self.known[w] for w in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        per_text = np.diff(np.append(0, np.cumsum(sizes[codes]))[before])
        return spread_runs(np.frombuffer(b"".join(ids), np.uint32), sizes, codes), per_text


@cache
def _loaded(tokenizer: str) -> Encoder:
    """Each worker keeps its encoder, with the words that it knows, from task to task."""
    return Encoder(tokenizer)


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Bits of each symbol in the best prefix code with no code longer than ``most``; 0 for those that never occur."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 2**most:
        raise ValueError(f"{len(used)} symbols need codes of more than {most} bits.")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    level, flags = leaves, [np.ones(len(leaves), bool)]
    for _ in range(most - 1):  # pair up the cheapest, and offer the pairs beside the symbols again
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        level = np.concatenate([leaves, pairs])
        order = np.argsort(level, kind="stable")
        level = level[order]
        flags.append(order < len(leaves))
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(flags):
        leaf_count = int(is_leaf[:taken].sum())
        out[used[:leaf_count]] += 1
        taken = 2 * (taken - leaf_count)
    return out


def canonical(lengths: np.ndarray) -> np.ndarray:
    """The codes that follow from their lengths: shorter first, then by symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 2 ** (MOST_BITS - lengths[order])
    out = np.zeros(len(lengths), np.int64)
    out[order] = (np.cumsum(steps) - steps) >> (MOST_BITS - lengths[order])
    return out


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit offset of every ``STRIDE``-th id, and the bits as 32-bit words."""
    size = lengths[ids]
    at = np.cumsum(size) - size
    total = int(size.sum())
    spread = codes[ids].astype(np.uint64) << (64 - (at & 31) - size).astype(np.uint64)
    words = np.bincount(at >> 5, (spread >> np.uint64(32)).astype(np.float64), total // 32 + 3)
    words += np.bincount((at >> 5) + 1, (spread & np.uint64(0xFFFFFFFF)).astype(np.float64), len(words))
    return at[::STRIDE].astype(np.uint32), words.astype(np.uint32)


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every possible run of the next ``MOST_BITS`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 2 ** (MOST_BITS - lengths[order])
    symbols, sizes = np.repeat(order, steps), np.repeat(lengths[order], steps)
    rest = 2**MOST_BITS - len(symbols)  # a lone symbol leaves half of the table free
    return np.append(symbols, np.zeros(rest, np.int64)), np.append(sizes, np.ones(rest, np.int64))


def unpack(offsets: np.ndarray, words: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of a block, from all checkpoints at once."""
    symbols, sizes = table
    wide = words[:-1].astype(np.uint64) << np.uint64(32) | words[1:]
    at, out = offsets.astype(np.int64), np.zeros((STRIDE, len(offsets)), np.uint32)
    last = len(wide) * 32 - 1
    for step in range(STRIDE):
        at = np.minimum(at, last)  # the last stride may be shorter
        seen = (wide[at >> 5] >> (64 - MOST_BITS - (at & 31)).astype(np.uint64)).astype(np.int64) & (2**MOST_BITS - 1)
        out[step] = symbols[seen]
        at = at + sizes[seen]
    return out.T.reshape(-1)[:count]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, each closed by ``end``, to ``folder`` in ascending order of the key.

    ``tokenizer`` is the tokenizer's JSON. Null texts count as empty and leave
    just ``end``; null keys come first. Only key and text are written.
    """
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange(partitions(docs), "key").sortWithinPartitions("key")

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, begin = _loaded(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), 8_000_000):
                flat, sizes = own.encode(texts)
                flat = np.insert(flat, np.cumsum(sizes), end)
                sizes = sizes + 1
                keys = batch.column("key").slice(at, len(texts)).to_pylist()
                at += len(texts)
                edges = np.append(0, np.cumsum(sizes))
                cuts = np.unique(np.searchsorted(edges, np.arange(0, edges[-1], BLOCK_IDS)))
                for i, j in zip(cuts, [*cuts[1:], len(sizes)], strict=True):
                    if i < j:
                        columns = [[part], [begin + int(edges[i])], [keys[i:j]], [sizes[i:j].tolist()], [flat[edges[i] : edges[j]].tobytes()]]
                        yield _batch(columns, ["part", "begin", "keys", "sizes", "ids"])
                begin += int(edges[-1])

    table = saved(ordered.mapInArrow(tokenized, _IDS), "ids")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), np.uint32))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])

    rows = table.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()  # the vocabulary at most
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    codes = canonical(lengths)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                offsets, bits = pack(np.frombuffer(batch.column("ids")[i].as_buffer(), np.uint32).astype(np.int64), lengths, codes)
                row = batch.slice(i, 1).select(["part", "begin", "keys", "sizes"])
                yield row.append_column("offsets", pa.array([offsets.tobytes()])).append_column("bits", pa.array([bits.tobytes()]))

    table.mapInArrow(coded, _CODED).write.parquet(f"{folder}/blocks", compression="none")
    spark = docs.sparkSession
    spark.createDataFrame([(lengths.tolist(),)], "lengths array<int>").coalesce(1).write.parquet(f"{folder}/code")


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``key``, ``start`` (the ids of all texts before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each) of every text."""
    lengths = np.array(spark.read.parquet(f"{folder}/code").first().lengths)
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each written partition
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch.column("sizes")[i].values.to_numpy().astype(np.int64)
                bits, offsets = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint32) for c in ("bits", "offsets"))
                ids = unpack(offsets, bits, int(sizes.sum()), table)
                edges = np.append(0, np.cumsum(sizes))
                binary = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(edges * 4), pa.py_buffer(np.ascontiguousarray(ids))])
                start = edges[:-1] + batch.column("begin")[i].as_py() + batch.column("earlier")[i].as_py()
                yield pa.RecordBatch.from_arrays([batch.column("keys")[i].values, pa.array(start), pa.array(sizes), binary.cast(pa.binary())], ["key", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(parts), "part").mapInArrow(decoded, "key long, start long, n_tokens long, ids binary")
