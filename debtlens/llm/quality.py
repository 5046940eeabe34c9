"""Rate texts by how well a language model of trusted texts predicts them.

The model is an interpolated n-gram model of characters with modified
Kneser-Ney smoothing, one for each language. It never stands in one place:
texts are packed into compressed chunks, each chunk asks for its distinct
n-grams, and joins give it their probabilities. N-grams that trusted texts lack
take part in the same tables with a count of 0. The texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtlens.llm.scratch import fresh, saved
from debtlens.llm.words import mixed, slices, window_starts

#: Bytes of text in a chunk and in the part of it that is handled at once, about.
CHUNK_BYTES, PART_BYTES = 32_000_000, 2_000_000
#: Each text is judged as if so many characters of average trusted text came with it: a few characters prove little.
PRIOR_CHARS = 50
#: The limit is raised by this factor, as the model has seen the trusted texts that set it, but not the others.
SLACK = 1.1

_GRAMS = "chunk long, key long, lang string, gram string, times long"


def _grams(texts: pa.Array, langs: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the texts, and start, key and text number of each n-gram; one ends at each character."""
    margin = pa.scalar("\n" * (order - 1), pa.large_string())  # a text begins as a line does
    texts = pc.binary_join_element_wise(margin, texts.cast(pa.large_string()).fill_null(""), pa.scalar("", pa.large_string()))
    points = np.frombuffer("".join(texts.to_pylist()).replace("\0", " ").encode("utf-32-le"), np.uint32)
    edges = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)))
    start = window_starts(edges, order)
    owner = np.repeat(np.arange(len(texts)), np.diff(edges) - order + 1)
    coded = langs.fill_null("").dictionary_encode()
    seeds = np.array([int.from_bytes(x.encode()[:64], "little") % (2**61 - 1) for x in coded.dictionary.to_pylist()], np.uint64)
    key = mixed(seeds)[coded.indices.to_numpy()][owner] if len(seeds) else np.zeros(0, np.uint64)
    for i in range(order):
        key = (key ^ points[start + i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return points, start, key.view(np.int64), owner


def _asked(chunk: int, texts: pa.Array, langs: pa.Array, trusted: np.ndarray, order: int) -> pa.Table:
    """The distinct n-grams of the texts, and how often they occur in trusted ones."""
    points, start, key, owner = _grams(texts, langs, order)
    coded = pa.array(key).dictionary_encode()
    place = coded.indices.to_numpy()
    example = np.zeros(len(coded.dictionary), np.int64)
    example[place] = np.arange(len(place))
    times = np.bincount(place, trusted[owner], len(example)).astype(np.int64)
    letters = points[start[example][:, None] + np.arange(order)]
    grams = np.ascontiguousarray(letters).view(f"<U{order}").ravel()
    columns = [pa.array(np.full(len(example), chunk)), coded.dictionary, langs.fill_null("").take(pa.array(owner[example])), pa.array(grams.tolist(), pa.string()), pa.array(times)]
    return pa.table(columns, ["chunk", "key", "lang", "gram", "times"])


def _discount(by_lang: DataFrame) -> DataFrame:
    """What modified Kneser-Ney takes from counts of 1, 2 and more, from how many n-grams occur 1 to 4 times."""
    n = by_lang.groupBy("lang").agg(*(F.count_if(F.col("times") == i).alias(f"n{i}") for i in range(1, 5)))
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))

    def taken(i: int) -> Column:
        exact = i - (i + 1) * y * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}"))
        return F.when((exact > 0) & (exact < i), exact).otherwise(0.5 * i)  # tiny corpora have no such counts

    return n.select("lang", F.array(F.lit(0.0), *map(taken, (1, 2, 3))).alias("discount"))


def probabilities(grams: DataFrame, order: int) -> DataFrame:
    """``lang``, ``gram`` and its probability ``p`` after its own first characters.

    ``grams`` holds distinct n-grams of ``order`` characters and how often they
    occur (``times``, 0 for those that are only asked about). Other columns stay.
    """
    others = [c for c in grams.columns if c not in ("lang", "gram", "times")]
    levels = [grams]
    for size in range(order - 1, 0, -1):  # shorter ones count in how many different places they go on
        levels.append(levels[-1].groupBy("lang", F.substring("gram", 2, size).alias("gram")).agg(F.count_if(F.col("times") > 0).alias("times")))
    lower = levels[-1].groupBy("lang").agg((1 / F.count(F.lit(1))).alias("rest_p")).withColumn("rest", F.lit(""))
    for size, level in enumerate(reversed(levels), 1):
        taken = F.element_at("discount", (F.least("times", F.lit(3)) + 1).cast("int"))
        more = others if size == order else []
        own = level.join(_discount(level), "lang").select("lang", "gram", "times", *more, taken.alias("taken"), F.substring("gram", 1, size - 1).alias("before"), F.substring("gram", 2, size - 1).alias("rest"))
        before = own.groupBy("lang", "before").agg(F.sum("times").alias("total"), F.sum("taken").alias("left"))
        p = F.when(F.col("total") == 0, F.col("rest_p")).otherwise((F.col("times") - F.col("taken") + F.col("left") * F.col("rest_p")) / F.col("total"))
        full = own.join(before, ["lang", "before"]).join(lower, ["lang", "rest"]).select("lang", "gram", *more, p.alias("p"))
        lower = full.withColumnsRenamed({"gram": "rest", "p": "rest_p"})
    return full


def _chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows in compressed chunks (``body``), each with its number and the keys in their order."""
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("keys", T.ArrayType(docs.schema[key].dataType)), T.StructField("body", T.BinaryType())])

    def packed(number: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        with pa.BufferOutputStream() as out:
            with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
            body = out.getvalue()
        keys = table.column(key).combine_chunks()
        keys = pa.concat_arrays(keys.chunks) if isinstance(keys, pa.ChunkedArray) else keys
        listed = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)
        return pa.RecordBatch.from_arrays([pa.array([number]), listed, pa.array([body.to_pybytes()])], ["chunk", "keys", "body"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            at = 0
            for part in slices(batch.column(text), PART_BYTES):
                held.append(batch.slice(at, len(part)))
                at, size = at + len(part), size + part.nbytes
                if size >= CHUNK_BYTES:
                    yield packed(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield packed(number, held)

    return docs.mapInArrow(pack, schema)


def with_perplexity(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", order: int = 4, out: str = "perplexity") -> DataFrame:
    """One row per row of ``docs``: its columns but the text, with ``n_chars`` and the perplexity per character.

    Each whole text is judged by the model of its language, however long it is.
    The model learns from all rows whose key is in ``trusted``, each as often as
    it occurs. Null and empty texts have no characters and get null. A null
    language is one of its own; one without trusted texts finds all characters
    equally likely. Columns named ``out`` and ``n_chars`` are replaced. ``docs``
    has to give the same rows when it is read again, as a stored table does.
    """
    docs = docs.drop(out, "n_chars")
    chunks = _chunks(docs, key, text)
    # Both steps below read this one exchange. Only keys and places travel to find the trusted rows.
    by_chunk = chunks.select("chunk", "body").groupBy("chunk")
    places = chunks.select("chunk", F.posexplode("keys").alias("place", "own"))
    marked = places.join(trusted.select(F.col(key).alias("own")).distinct(), "own", "left_semi").select(F.col("chunk").alias("of"), "place")

    def parts(body: pa.Table) -> Iterator[tuple[int, pa.Table, pa.Array, pa.Array]]:
        """Runs of rows with the place of the first, and their texts and languages."""
        table, at = pa.ipc.open_stream(body.column("body")[0].as_buffer()).read_all(), 0
        for batch in table.combine_chunks().to_batches():
            begin = 0
            for part in slices(batch.column(text), PART_BYTES):
                rows = batch.slice(begin, len(part))
                yield at, rows, part, rows.column(lang)
                at, begin = at + len(part), begin + len(part)

    def ask(body: pa.Table, marks: pa.Table) -> pa.Table:
        good, asked = marks.column("place").to_numpy(), []
        for at, _, texts, langs in parts(body):
            asked.append(_asked(body.column("chunk")[0].as_py(), texts, langs, np.isin(np.arange(at, at + len(texts)), good), order))
        return pa.concat_tables(asked).group_by(["chunk", "key", "lang", "gram"]).aggregate([("times", "sum")]).rename_columns(["chunk", "key", "lang", "gram", "times"])

    def rate(body: pa.Table, answers: pa.Table) -> pa.Table:
        keys = answers.column("key").to_numpy()
        ranked = np.argsort(keys)
        keys, logs = keys[ranked], answers.column("log_p").to_numpy()[ranked]
        rated = []
        for _, rows, texts, langs in parts(body):
            _, _, own, owner = _grams(texts, langs, order)
            total = np.bincount(owner, logs[np.searchsorted(keys, own)] if len(own) else None, len(texts))
            count = np.bincount(owner, minlength=len(texts))
            rate = np.where(count > 0, np.exp(-total / np.maximum(count, 1)), np.nan)
            rated.append(pa.Table.from_batches([rows]).drop_columns([text]).append_column("n_chars", pa.array(count)).append_column(out, pa.array(rate, from_pandas=True)))
        return pa.concat_tables(rated)

    asked = saved(by_chunk.cogroup(marked.groupBy("of")).applyInArrow(ask, _GRAMS), "grams")
    known = asked.groupBy("key").agg(F.first("lang").alias("lang"), F.first("gram").alias("gram"), F.sum("times").alias("times"))
    known = saved(known, "counts")
    log_p = probabilities(known, order).select("key", F.log("p").cast("float").alias("log_p"))
    answers = asked.select("chunk", "key").join(log_p, "key")
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(rate, T.StructType([*docs.drop(text).schema.fields, T.StructField("n_chars", T.LongType()), T.StructField(out, T.DoubleType())]))


def rate_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", quantile: float = 0.99, **options: object) -> DataFrame:
    """One row per row of ``docs``: its columns but the text, with ``n_chars``, ``perplexity`` and ``good``.

    ``good`` tells whether the perplexity is below the language's limit;
    ``trusted`` holds the keys of the texts to learn from.

    The limit is the ``quantile`` of the trusted texts of the language, where
    ``PRIOR_CHARS`` characters of its median are added to each text, times ``SLACK``. Texts
    without characters, and those of a language without trusted ones, are good:
    nothing speaks against them. Columns with these names are replaced.
    """
    docs = docs.drop("perplexity", "good")
    rated = saved(with_perplexity(docs, trusted, key, text, lang, **options), "perplexity")
    of, usual, most = fresh(rated, "of", "usual", "most")
    base = rated.join(trusted.select(key).distinct(), key, "left_semi")
    usuals = base.groupBy(F.col(lang).alias(of)).agg(F.percentile_approx("perplexity", F.lit(0.5), F.lit(10_000)).alias(usual))
    n = F.col("n_chars")
    weighed = (n * F.log("perplexity") + PRIOR_CHARS * F.log(usual)) / (n + PRIOR_CHARS)
    same = F.col(lang).eqNullSafe(F.col(of))
    limits = base.join(usuals, same).groupBy(of, usual).agg(F.percentile_approx(weighed, F.lit(quantile), F.lit(10_000)).alias(most))
    return rated.join(limits, same, "left").withColumn("good", F.coalesce(weighed <= F.col(most) + float(np.log(SLACK)), F.lit(True))).drop(of, usual, most)
