"""Pack tokenized documents into sequences of a fixed window with little padding and few cuts.

A document fills whole windows as far as it goes; what is left of it is shorter
than a window. Combinations of up to three such rests that fill a window are
enumerated, and non-negative least squares finds how often each one is to be
used so that together they use up the histogram of lengths. The rounded counts
are carried out. The few rests that remain are laid end to end and cut at the
window; the tail goes into sequences whose lengths are powers of two.

Each task packs blocks of a few million tokens by themselves. So nothing is
shuffled or gathered, and a lost task repeats only its own blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.byte_bpe import encoder

#: Tokens that are packed together, about.
BLOCK_TOKENS = 8_000_000
#: Lengths are rounded up to multiples of this many tokens when combinations are counted.
STEP = 4
#: Sequence numbers of a task start at its partition's number times this.
PER_TASK = 1 << 36

_PIECES = "key long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def combinations(lengths: np.ndarray, full: int) -> np.ndarray:
    """All ways to fill ``full`` with one to three of the sorted ``lengths``: their places, padded with -1."""
    place = np.full(full + 1, -1)
    place[lengths] = np.arange(len(lengths))
    found = [np.array([[place[full], -1, -1]])] if place[full] >= 0 else []
    first = lengths[2 * lengths <= full]
    found.append(np.stack([place[first], place[full - first], np.full(len(first), -1)], 1))
    for a in lengths[3 * lengths <= full]:
        b = lengths[(lengths >= a) & (2 * lengths <= full - a)]
        found.append(np.stack([np.full(len(b), place[a]), place[b], place[full - a - b]], 1))
    rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
    size = np.where(rows[:, 1] < 0, 1, np.where(rows[:, 2] < 0, 2, 3))
    # Where the length that is needed does not occur, its place is -1 and the sum too small.
    return rows[(lengths[rows] * (np.arange(3) < size[:, None])).sum(1) == full] if len(lengths) else rows


def repeats(ways: np.ndarray, counts: np.ndarray, batch: int = 8) -> np.ndarray:
    """How often to use each way, by non-negative least squares against the histogram ``counts``.

    An active-set method: the ways that would lower the error most join in
    batches, and those that would turn negative leave again.
    """
    size = len(counts)
    used, x = np.zeros(len(ways), bool), np.zeros(len(ways))
    error, best = counts.astype(np.float64), np.inf
    for _ in range(4 * size + 10):
        gain = np.where(used, 0, np.append(error, 0)[ways].sum(1))  # place -1 reads the 0
        new = np.argsort(-gain)[:batch]
        new = new[gain[new] > 0.25]
        if not len(new):
            break
        used[new] = True
        while True:
            own = np.flatnonzero(used)
            matrix = np.zeros((size + 1, len(own)))
            np.add.at(matrix, (ways[own].T, np.arange(len(own))), 1)
            matrix = matrix[:-1]
            wanted = np.linalg.solve(matrix.T @ matrix + 1e-6 * np.eye(len(own)), matrix.T @ counts)
            falling = wanted <= 0
            if not falling.any():
                x[own] = wanted
                break
            held = x[own]
            step = (held[falling] / np.maximum(held[falling] - wanted[falling], 1e-12)).min()
            held = held + step * (wanted - held)
            gone = falling & (held <= 1e-9)
            x[own] = np.where(gone, 0, held)
            used[own[gone]] = False
        error = counts - matrix @ x[own]
        total = float(error @ error)
        if total > 0.999 * best:  # as good as it gets
            if batch == 1:
                break
            batch = max(1, batch // 4)
        best = min(best, total)
    return x


def _tail(tokens: int) -> list[int]:
    """The powers of two that add up to ``tokens``, largest first."""
    return [1 << bit for bit in range(tokens.bit_length() - 1, -1, -1) if tokens >> bit & 1]


def pack(sizes: np.ndarray, window: int) -> np.ndarray:
    """Pieces of documents with these numbers of tokens: document, start, length, sequence and offset, one column each."""
    whole = sizes // window
    doc = np.repeat(np.arange(len(sizes)), whole)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [np.stack([doc, number * window, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64)], 1)]
    sequences = len(doc)

    rest = sizes % window
    docs = np.flatnonzero(rest)
    steps = -(-rest[docs] // STEP)
    docs = docs[np.argsort(steps, kind="stable")]
    lengths, counts = np.unique(steps, return_counts=True)
    ways = combinations(lengths, window // STEP)
    wanted = np.rint(repeats(ways, counts)).astype(np.int64)
    at, end = np.cumsum(counts) - counts, np.cumsum(counts)
    for way in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted)]:
        places, times = np.unique(ways[way][ways[way] >= 0], return_counts=True)
        n = min(int(wanted[way]), int(((end - at)[places] // times).min()))
        offset = np.zeros(n, np.int64)
        for place in np.repeat(places, times) if n else ():
            own = docs[at[place] : at[place] + n]
            at[place] += n
            pieces.append(np.stack([own, whole[own] * window, rest[own], sequences + np.arange(n), offset], 1))
            offset = offset + rest[own]
        sequences += n

    left = np.concatenate([np.zeros(0, np.int64), *(docs[i:j] for i, j in zip(at, end, strict=True))])
    edges = np.append(0, np.cumsum(rest[left]))
    total = int(edges[-1])
    begins = np.concatenate([np.arange(0, total // window * window, window), total // window * window + np.append(0, np.cumsum(_tail(total % window)))]).astype(np.int64)
    cuts = np.unique(np.concatenate([edges, begins]))
    start, length = cuts[:-1], np.diff(cuts)
    owner, sequence = np.searchsorted(edges, start, "right") - 1, np.searchsorted(begins, start, "right") - 1
    own = left[owner]
    pieces.append(np.stack([own, whole[own] * window + start - edges[owner], length, sequences + sequence, start - begins[sequence]], 1))
    return np.concatenate(pieces)


def pack_documents(docs: DataFrame, tokenizer: str, end: int, window: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents and the place of each in a sequence of at most ``window`` tokens.

    One row per piece: ``key``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian, 32 bits each). Every document ends with the id
    ``end``, so empty and null texts have one token. Each token lies in exactly
    one piece. Rows with repeated or null keys are documents of their own.
    Sequence numbers are unique, but not gapless. ``tokenizer`` is the JSON of a
    tokenizers file and ``window`` a power of two. An empty table gives no rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    if window < 2 * STEP or window & (window - 1):
        raise ValueError(f"The window has to be a power of two from {2 * STEP} on, not {window}.")

    def placed(keys: list[int | None], ids: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        doc, start, length, sequence, offset = pack(sizes, window).T
        begin = (np.cumsum(sizes) - sizes)[doc] + start
        order = np.argsort(begin)  # as the tokens lie, so that one copy serves all pieces
        flat = np.concatenate(ids).astype("<u4")
        binary = pa.Array.from_buffers(pa.large_binary(), len(order), [None, pa.py_buffer(np.append(begin[order], len(flat)) * 4), pa.py_buffer(flat)])
        columns = [pa.array(keys, pa.int64()).take(pa.array(doc[order])), *(pa.array(c[order]) for c in (start, length, sizes[doc], first + sequence, offset)), binary.cast(pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), first + int(sequence.max()) + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, keys, ids, held = encoder(tokenizer), [], [], 0
        first = TaskContext.get().partitionId() * PER_TASK
        for batch in batches:
            for own, body in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                keys.append(own)
                ids.append(np.append(encode(body.as_py()), np.uint32(end)))
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    out, first = placed(keys, ids, first)
                    yield out
                    keys, ids, held = [], [], 0
        if keys:
            yield placed(keys, ids, first)[0]

    return rows.mapInArrow(packed, _PIECES)
