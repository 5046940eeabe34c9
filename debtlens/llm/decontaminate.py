"""Find benchmark passages in training texts by their word n-grams.

Every run of ``width`` words of a benchmark item is a window. An occurrence of
a window in a document always holds one whole block of the document's fixed
grid of short word blocks. So the documents are scanned once, block by block,
against a broadcast hash set of the windows' short n-grams. Only at hits are
the surrounding words compared with whole windows. Everything runs in Spark's
own expressions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.scratch import fresh

#: Anything but a digit, a lower-case ASCII letter or a non-ASCII character separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Up to this many windows are broadcast; more are joined by shuffling.
BROADCAST_WINDOWS = 200_000


def normal_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _block(width: int) -> int:
    """The longest block of which a fixed grid puts one whole into any run of ``width`` words."""
    return (width + 1) // 2


def _part(words: Column, start: Column | int, size: int) -> Column:
    """``size`` words from the zero-based ``start``."""
    return F.slice(words, (start if isinstance(start, Column) else F.lit(start)) + 1, F.lit(size))


def item_windows(items: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """Distinct windows: their text, length in words and the ids of the items that hold them.

    An item of fewer than ``width`` words is one window; one without words has
    none. An item with a null id marks words but has no id to report.
    """
    words = items.select(F.col(item_id).alias("item"), normal_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    n = F.size("words")
    starts = F.sequence(F.lit(0), F.greatest(n - width, F.lit(0)))
    windows = words.select("item", F.least(n, F.lit(width)).alias("length"), F.explode(F.transform(starts, lambda i: _part(F.col("words"), i, width))).alias("window"))
    return windows.groupBy(F.array_join("window", " ").alias("window"), "length").agg(F.collect_set("item").alias("items"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 10,
) -> DataFrame:
    """One row per row of ``docs``: its columns but the text, with what the benchmark covers.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (sorted distinct ids of items with occurring windows) and
    ``spans`` (start word and end word of each occurring window). Null and
    empty texts have no words. Input columns with these names are replaced.
    """
    windows = item_windows(items, item_id, item_text, width)
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # at most ``width`` rows
    lengths, small = sorted(sizes), sum(sizes.values()) <= BROADCAST_WINDOWS
    held = F.broadcast if small else lambda df: df

    added = ("n_words", "n_hit", "items", "spans")
    docs = docs.drop(*added)
    kept = [c for c in docs.columns if c != text]
    row, words, probe, hit, found, gram, size, known, owners = fresh(docs, "row", "words", "probe", "hit", "found", "gram", "size", "known", "owners")
    scan = docs.select(*kept, F.monotonically_increasing_id().alias(row), normal_words(F.col(text)).alias(words))

    n = F.size(words)

    def probes(block: int) -> Column:
        """Every block of the grid, with the words around it that a window over it can reach."""
        longest = max(length for length in lengths if _block(length) == block)

        def probe_at(q: Column) -> Column:
            before = F.greatest(q - (block - 1), F.lit(0))
            near = _part(F.col(words), before, longest + block - 1)
            return F.struct(q.alias("at"), F.lit(block).alias("block"), F.xxhash64(_part(F.col(words), q, block)).alias("gram"), near.alias("near"), before.alias("before"))

        return F.transform(F.sequence(F.lit(0), F.greatest(n - block, F.lit(0)), F.lit(block)), probe_at)

    def anchors(block: int) -> DataFrame:
        """The n-grams of the windows that such a block can be."""
        own = windows.where(F.col("length").isin([length for length in lengths if _block(length) == block]))
        grams = F.transform(F.sequence(F.lit(0), F.lit(block - 1)), lambda j: F.xxhash64(_part(F.split("window", " "), j, block)))
        return own.select(F.lit(block).alias(size), F.explode(grams).alias(gram))

    blocks = sorted({_block(length) for length in lengths})
    if not blocks:  # no item has words
        nothing = F.array().cast(items.select(F.array(item_id)).dtypes[0][1])
        return scan.select(*kept, F.size(words).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), nothing.alias("items"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    grams = reduce(DataFrame.unionByName, map(anchors, blocks)).distinct().withColumn(hit, F.lit(True))
    scanned = scan.select(*kept, row, n.alias("n_words"), F.explode(F.concat(*map(probes, blocks))).alias(probe))
    p = F.col(probe)
    marked = scanned.join(held(grams), (p["gram"] == F.col(gram)) & (p["block"] == F.col(size)), "left")
    # One row of each document stays in any case, so that documents without hits are reported too.
    marked = marked.where(F.col(hit) | (p["at"] == 0))

    def candidate(length: int, back: int) -> Column:
        start = p["at"] - back
        fits = F.col(hit) & (p["block"] == _block(length)) & (start >= 0) & (start + length <= F.col("n_words"))
        window = F.array_join(_part(p["near"], start - p["before"], length), " ")
        return F.when(fits, F.struct(start.alias("start"), (start + length).alias("end"), window.alias("window")))

    candidates = F.array_compact(F.array(*(candidate(length, back) for length in lengths for back in range(_block(length)))))
    tried = marked.select(*kept, row, "n_words", F.explode_outer(candidates).alias(found))
    f = F.col(found)
    verified = tried.join(held(windows.select(F.col("window").alias(known), F.col("items").alias(owners))), f["window"] == F.col(known), "left")

    span = F.when(F.col(known).isNotNull(), F.struct(f["start"].alias("start"), f["end"].alias("end")))
    whole = verified.groupBy(row).agg(
        F.first(F.struct(*kept, "n_words")).alias(probe),
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(owners)))).alias("items"),
    )
    reach = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: a["n"].cast("long"),
    )
    return whole.select(*(p[c].alias(c) for c in kept), p["n_words"].cast("long").alias("n_words"), reach.alias("n_hit"), "items", "spans")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options: object) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; other rows stay as they are.

    Rows are matched by all columns' values, so repeated rows share one fate
    and null ids do no harm.
    """
    same, = fresh(docs, "same_row")
    marked = docs.withColumn(same, F.xxhash64(*docs.columns))
    bad = find_contamination(marked.select(same, text), items, text, **options).where("n_hit > 0").select(same).distinct()
    return marked.join(bad, same, "left_anti").drop(same)
