"""Words of Arrow text columns as NumPy arrays: spans, hashes and rolling hashes.

The functions work on the UTF-8 bytes of a whole column at once, so a task
needs no Python loop over words. Word hashes are polynomials over the bytes
modulo 2**64 with random coefficients per byte value, finished by a bit mixer;
they are the same in every process.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

#: White space that separates words: the space and the control characters 9 to 13.
SPACES = b" \t\n\v\f\r"
#: Odd multipliers of the byte polynomial and of the word polynomial.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offsets of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
        if isinstance(texts, pa.ChunkedArray):  # an empty column
            texts = pa.array([], pa.string())
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, spaces: bytes = SPACES, sides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each text (one more entry than texts).

    ``sides`` may give byte values a side, 1 or 2 (0 for none): a word also ends between bytes of different sides.
    """
    inside = np.ones(256, bool)
    inside[list(spaces)] = False
    inner = np.empty(len(data) + 1, bool)
    inner[:-1] = inside[data]
    inner[-1] = False
    first = inner.copy()
    first[1:] &= ~inner[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    first[cuts] = inner[cuts]  # a text begins a word even if the text before it ends in one
    last = inner.copy()
    last[:-1] &= ~inner[1:]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] = inner[ends]
    if sides is not None and len(data):
        side = sides[data]
        cut = (side[1:] | side[:-1]) == 3
        first[1:-1] |= cut
        last[:-2] |= cut
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@cache
def _byte_values() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers(base: int, log_size: int) -> np.ndarray:
    out = np.full(1 << log_size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    return _powers(base, max(16, int(size).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; equal runs have equal hashes wherever they lie."""
    power = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    inverse = powers(pow(base, -1, 2**64), len(values) + 1)
    return mixed((total[ends] - total[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    return span_hashes(_byte_values()[data], starts, ends, BYTE_BASE)


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct strings among ``data[start:end]``, and the number of the string at each place."""
    edges = np.empty(2 * len(starts) + 1, np.int64)
    edges[0], edges[1::2], edges[2::2] = 0, starts, ends
    pieces = pa.LargeStringArray.from_buffers(2 * len(starts), pa.py_buffer(edges), pa.py_buffer(data))
    coded = pieces.take(pa.array(np.arange(1, 2 * len(starts), 2))).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def spread_runs(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` (of these sizes) one after the other, in the order of ``codes``."""
    begins, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
    return flat[np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)]


def window_starts(before: np.ndarray, width: int) -> np.ndarray:
    """Positions at which a run of ``width`` words lies within one text; ``before`` as from ``word_spans``."""
    counts = np.diff(before)
    fits = np.maximum(counts - width + 1, 0)
    return np.arange(fits.sum()) + np.repeat(before[:-1] - (np.cumsum(fits) - fits), fits)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """A mask of ``size`` positions that lie in any run of ``width`` positions from ``starts``."""
    edges = np.zeros(size + width + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:size]) > 0


def slices(texts: pa.Array, most_bytes: int) -> list[pa.Array]:
    """The column in runs of at most ``most_bytes`` of text each, or of one text where that is longer."""
    sizes = np.diff(text_bytes(texts)[1])
    out, begin, held = [], 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > most_bytes:
            out.append(texts.slice(begin, i - begin))
            begin, held = i, 0
        held += n
    return [*out, texts.slice(begin)] if len(texts) > begin else out


def cut_at_spaces(text: bytes, most_bytes: int) -> list[bytes]:
    """The text in parts of about ``most_bytes``, each but the last cut after a white-space byte; longer only within one word."""
    data, out, begin = np.frombuffer(text, np.uint8), [], 0
    space = np.flatnonzero(np.isin(data, list(SPACES))) + 1
    while len(text) - begin > most_bytes:
        later = space[np.searchsorted(space, begin + most_bytes) :]
        if not len(later):
            break
        out.append(text[begin : later[0]])
        begin = int(later[0])
    return [*out, text[begin:]]
