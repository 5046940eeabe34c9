"""Groups of near-duplicate texts: banded MinHash, odd sketches, exact confirmation.

Every text becomes the set of its distinct word shingles. Texts with equal sets
form one class, and only classes are compared. Classes that agree in a band of
MinHash samples are candidates; their odd sketches (parity bitmaps of the same
samples) rule out those that are clearly less alike, parity bitmaps of the sets
themselves those that surely are, and the rest are confirmed on their full sets.

Inside a large bucket, all classes are first compared with one centre: the class
that shares most buckets with others, such as the original of many edited
copies. This joins a large group in a few comparisons per class. Only pairs
whose ends are still in different groups are then compared one by one, so no
link between groups is missed and no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtlens.llm.scratch import fresh, saved
from debtlens.llm.words import WORD_BASE, mixed, slices, span_hashes, text_bytes, word_hashes, word_spans

#: MinHash samples, in bands of ROWS. At a similarity of 0.75, a pair shares no band once in 200,000.
BANDS, ROWS = 32, 4
#: Bits of an odd sketch and of the parity bitmap of a set, kept as 64-bit words.
SKETCH_BITS, SET_BITS = 256, 1024
#: Candidates whose estimated similarity lies this much below the threshold are dropped. Fewer than one true link in 100,000 is.
MARGIN = 0.3
#: Sets from this size on get a second, finer odd sketch, as their parity bitmaps are full: its samples, bits and margin.
LONG_SET, FINE_SAMPLES, FINE_BITS, FINE_MARGIN = 2000, 2048, 8192, 0.06
#: Buckets up to this size are compared pair by pair at once.
SMALL_BUCKET = 6

_UPPER_TO_LOWER = np.arange(256, dtype=np.uint8)
_UPPER_TO_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words, A-Z lower-cased.

    A text with fewer words has one, of all its words; one without words or a
    null has none.
    """
    data, offsets = text_bytes(texts)
    data = _UPPER_TO_LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(before)
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    first = np.arange(sizes.sum()) + np.repeat(before[:-1] - (np.cumsum(sizes) - sizes), sizes)
    shingles = span_hashes(hashes, first, np.minimum(first + words, np.repeat(before[1:], sizes)), WORD_BASE)
    return [np.unique(x) for x in np.split(shingles, np.cumsum(sizes)[:-1])] if len(sizes) else []


_rng = np.random.Generator(np.random.PCG64(11))
_FACTORS = _rng.integers(0, 2**31, BANDS * ROWS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_MASKS = _rng.integers(0, 2**32, BANDS * ROWS, np.uint32)[:, None]


def _parities(places: np.ndarray, size: int) -> list[int]:
    """The bitmap, as 64-bit words, of the places that occur an odd number of times."""
    bits = np.bincount((places % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def _fine(shingles: np.ndarray) -> list[int]:
    """The number of samples and the odd sketch of a large set: its least hash in each of ``FINE_SAMPLES`` equal shares of all hashes."""
    if len(shingles) < LONG_SET:
        return []
    hashes = np.sort(mixed(shingles.copy()))
    share = hashes >> np.uint64(65 - FINE_SAMPLES.bit_length())
    samples = hashes[np.append(True, share[1:] != share[:-1])]
    return [len(samples), *_parities(mixed(samples), FINE_BITS)]


def described(shingles: np.ndarray) -> tuple[int, int, list[int], list[int], list[int], list[int]]:
    """Size, class key, band keys, odd sketch, own parity bitmap and, if it is large, the finer odd sketch of a set."""
    if not len(shingles):
        return 0, 0, [], [], [], []
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    samples = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(samples, ((low[None, i : i + 2048] ^ _MASKS) * _FACTORS).min(1), out=samples)
    places = samples.astype(np.uint64) | np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)
    bands = np.add.reduce(mixed(places).reshape(BANDS, ROWS) * np.array([1, 3, 5, 7], np.uint64), 1)
    key = mixed(np.array([mixed(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))]))
    return len(shingles), int(key.view(np.int64)[0]), bands.view(np.int64).tolist(), _parities(mixed(places), SKETCH_BITS), _parities(shingles, SET_BITS), _fine(shingles)


def similarity(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    common = len(left) + len(right) - len(np.union1d(left, right))
    return common, len(left) + len(right) - common


def _odd(left: Column, right: Column, bits: int) -> Column:
    """In how many bits two bitmaps differ."""
    return sum((F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(bits // 64)), F.lit(0))


def estimated(left: Column, right: Column) -> Column:
    """The similarity that the odd sketches of two sets suggest."""
    inside = F.greatest(1 - 2 * _odd(left, right, SKETCH_BITS) / SKETCH_BITS, F.lit(1e-3))
    return 1 + F.log(inside) * (SKETCH_BITS / (4 * BANDS * ROWS))


def finely_near(left: Column, right: Column, percent: int) -> Column:
    """False for large sets whose finer sketches suggest that they are less alike, beyond all but one chance in 100,000."""
    a, b = left["fine"], right["fine"]
    words = F.zip_with(F.slice(a, 2, FINE_BITS // 64), F.slice(b, 2, FINE_BITS // 64), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    odd = F.aggregate(words, F.lit(0), lambda total, n: total + n)
    differing = -F.log(F.greatest(1 - 2 * odd / FINE_BITS, F.lit(1e-3))) * (FINE_BITS / 2)
    # Shares in which a pair at the threshold has hashes at all.
    filled = FINE_SAMPLES * (1 - F.exp(-(left["size"] + right["size"]) / ((1 + percent / 100) * FINE_SAMPLES)))
    near = (a[0] + b[0] - differing) / 2 >= (percent / 100 - FINE_MARGIN) * filled
    return F.when((F.size(a) > 0) & (F.size(b) > 0), near).otherwise(True)


def possible(left: Column, right: Column, percent: int) -> Column:
    """False only for sets that surely are less alike: each bit that differs stands for a shingle that one of them lacks."""
    sizes = left["size"] + right["size"]
    return (100 + percent) * _odd(left["parity"], right["parity"], SET_BITS) <= (100 - percent) * sizes


def _closer(links: DataFrame) -> DataFrame:
    """The links ``a > b`` after joining each node's larger, then its smaller neighbours to its least one."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
    small = large.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    return saved(small.union(least.select("n", "m")).distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable, for each node with a smaller one among the links ``a``, ``b``.

    Repeats until every node is linked with its root alone. A node with many
    links is only ever joined and counted with partial sums, never gathered.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        links = _closer(links)
        inner = links.select(F.col("b").alias("a"), F.lit(1).alias("as_root")).distinct()
        open_ends = links.select("a", F.lit(0).alias("as_root")).union(inner).groupBy("a").count().where("count > 1")
        if open_ends.isEmpty():
            return links.toDF("node", "root")


def confirmed(pairs: DataFrame, full: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a > b`` of rows of ``full`` (``r``, ``body``) whose shingle sets are alike enough."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.chunked_array([batch.column("left"), batch.column("right")]).combine_chunks().dictionary_encode()
            sets = [s for part in slices(texts.dictionary, 2_000_000) for s in shingle_sets(part, words)]
            ends = texts.indices.to_numpy().reshape(2, -1)
            sizes = (similarity(sets[i], sets[j]) for i, j in ends.T)
            yield batch.select(["a", "b"]).filter(pa.array([100 * common >= percent * union for common, union in sizes], pa.bool_()))

    # Stored first: where the pairs are few, the texts are picked without shuffling them.
    ends = saved(pairs, "pairs").select("a", "b", F.explode(F.array("a", "b")).alias("r"))
    both = full.join(ends, "r").groupBy("a", "b").agg(F.max_by("body", "r").alias("left"), F.min_by("body", "r").alias("right"))
    return both.mapInArrow(alike, "a long, b long")


def _pairs(grouped: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Classes of ``grouped`` and ``others`` in one bucket that are apart, and may be alike by their sketches."""
    apart = F.col("root") < F.col("top") if others is grouped else F.col("root") != F.col("top")
    other = others.select(F.col("band").alias("bucket"), F.col("r").alias("d"), F.col("root").alias("top"), F.col("about").alias("other")).hint("merge")  # stored, it looks far smaller than it is
    own, theirs = F.col("about"), F.col("other")
    near = possible(own, theirs, percent) & (estimated(own["sketch"], theirs["sketch"]) >= percent / 100 - MARGIN)
    near = near & finely_near(own, theirs, percent)
    found = grouped.join(other, (F.col("band") == F.col("bucket")) & apart & near)
    return found.select(F.greatest("r", "d").alias("a"), F.least("r", "d").alias("b"))


def _links(members: DataFrame, full: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links that join all linked classes.

    ``members`` has the buckets ``band`` of each class ``r`` with their sizes
    ``n``, how many classes it meets in all of them (``met``), and its sketches.
    """

    def checked(pairs: DataFrame) -> DataFrame:
        return saved(confirmed(pairs.distinct(), full, words, percent), "confirmed")

    apart = members.withColumn("root", F.col("r"))
    small, large = apart.where(F.col("n") <= SMALL_BUCKET), apart.where(F.col("n") > SMALL_BUCKET)
    centres = large.groupBy("band").agg(F.max_by(F.struct("r", "root", "about"), F.struct("met", "r")).alias("centre")).select("band", "centre.*")
    groups = components(checked(_pairs(small, small, percent).union(_pairs(large, centres, percent))))
    grouped = large.drop("root").join(groups, F.col("r") == F.col("node"), "left").withColumn("root", F.coalesce("root", "r"))
    return groups.toDF("a", "b").union(checked(_pairs(grouped, grouped, percent)))


def _grouped(docs: DataFrame, text: str, words: int, percent: int) -> tuple[DataFrame, DataFrame, str, str, str]:
    """The stored documents and their rows without texts, with the names of the columns for row number, set size and group."""
    row, size, own, bands, sketch, parity, fine = fresh(docs, "row", "n_shingles", "own", "bands", "sketch", "parity", "fine")
    fields = [T.StructField(c, T.LongType()) for c in (size, own)] + [T.StructField(c, T.ArrayType(T.LongType())) for c in (bands, sketch, parity, fine)]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [described(s) for part in slices(batch.column(text), 2_000_000) for s in shingle_sets(part, words)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
            for field, values in zip(fields, columns, strict=True):
                kind = pa.int64() if isinstance(field.dataType, T.LongType) else pa.list_(pa.int64())
                batch = batch.append_column(field.name, pa.array(values, kind))
            yield batch

    table = saved(docs.withColumn(row, F.monotonically_increasing_id()).mapInArrow(sketched, T.StructType([*docs.schema.fields, T.StructField(row, T.LongType()), *fields])), "sketches")
    full = table.where(F.col(size) > 0)
    classes = full.groupBy(own).agg(F.min(row).alias("first"))
    firsts = full.select(F.col(row).alias("r"), F.explode(bands).alias("band")).join(classes.select(F.col("first").alias("r")), "r", "left_semi")
    shared = firsts.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = firsts.join(shared, "band").groupBy("r").agg(F.sum("n").alias("met"), F.collect_list(F.struct("band", "n")).alias("buckets"))  # at most BANDS each
    about = F.struct(F.col(size).alias("size"), F.col(sketch).alias("sketch"), F.col(parity).alias("parity"), F.col(fine).alias("fine"))
    members = saved(buckets.join(full.select(F.col(row).alias("r"), about.alias("about")), "r").select("r", "met", "about", F.inline("buckets")), "members")
    groups = components(_links(members, full.select(F.col(row).alias("r"), F.col(text).alias("body")), words, percent))

    # The class of a row is named by its first row, and its group by the least of these.
    rows = table.drop(text, bands, sketch, parity, fine)
    which, first, node, top = fresh(rows, "which", "first", "node", "top")
    roots = classes.toDF(which, first).join(groups.toDF(node, top), F.col(first) == F.col(node), "left")
    rows = rows.join(roots.select(which, F.coalesce(top, first).alias(top)), F.col(own) == F.col(which), "left")
    return table, rows.drop(own, which), row, size, top


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: its other columns with ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when ``100 * intersection >= percent * union`` of their
    shingle sets. ``component_id`` is the smallest key reachable over links,
    ``kept`` marks the rows that have it as their own key. Texts without words
    are linked with nothing. Rows with a null key take the component of their
    group, and are kept when no row of it has a key. Rows that repeat a key are
    told apart by their texts. Columns with the added names are replaced.
    """
    docs = docs.drop("n_shingles", "component_id", "kept")
    others = [c for c in docs.columns if c != text]
    _, rows, _, size, group = _grouped(docs, text, words, percent)
    g, least = fresh(rows, "g", "least")
    smallest = rows.where(F.col(size) > 0).groupBy(F.col(group).alias(g)).agg(F.min(key).alias(least))
    rows = rows.withColumnRenamed(group, own := "of_" + group).join(smallest, (F.col(own) == F.col(g)) & (F.col(size) > 0), "left")
    component = F.when(F.col(size) > 0, F.col(least)).otherwise(F.col(key))
    return rows.select(*others, F.col(size).alias("n_shingles"), component.alias("component_id"), F.col(key).eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest key, null keys last.

    Texts without words all stay. Of repeated rows, one stays.
    """
    table, rows, row, size, group = _grouped(docs, text, words, percent)
    first = F.min_by(row, F.struct(F.col(key).isNull(), F.col(key), F.col(row)))
    kept = rows.where(F.col(size) > 0).groupBy(group).agg(first.alias(row)).select(row).union(rows.where(F.col(size) == 0).select(row))
    return table.join(kept, row, "left_semi").select(docs.columns)
