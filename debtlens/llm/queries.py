"""Corpus jobs by name, each a function of the session and the folder with the tables."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.llm.codes import compress
from debtlens.llm.decontaminate import find_contamination
from debtlens.llm.filters import audit_filters
from debtlens.llm.lines import drop_boilerplate, html_lines
from debtlens.llm.near import near_duplicates
from debtlens.llm.packing import pack_documents
from debtlens.llm.pieces import decode, encode
from debtlens.llm.quality import rate_quality
from debtlens.llm.repeats import remove_repeats
from debtlens.llm.scratch import saved
from debtlens.llm.shards import shuffle_into_shards
from debtlens.llm.token_files import read_tokens, write_tokens
from debtlens.llm.topk import top_k
from debtlens.llm.toxicity import fit, with_toxicity
from debtlens.session import new_run_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold runs of ten words of benchmark items, how many words and of which items."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, source_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the words of passages of 35 words or more that occur elsewhere too."""
    left = remove_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth vector among all others."""
    return top_k(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text again."""
    with open(model_file or _tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    ids = encode(_table(spark, source_dir, "documents").select("doc_id", "text"), model)
    back = decode(ids, model)
    return back.select("doc_id", F.size("ids").alias("n_pieces"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def token_files(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """What the Huffman-coded token files of all documents hold, read back."""
    with open(tokenizer_file or _tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_run_dir(spark, "tokens")
    write_tokens(_table(spark, source_dir, "documents"), folder, tokenizer, end=2)
    return read_tokens(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The perplexity of every document under a model of those labelled good, and whether its language's limit allows it."""
    trusted = _table(spark, source_dir, "labels").where("quality = 1")
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return rate_quality(docs, trusted).select("doc_id", "lang", "perplexity", F.col("good").alias("kept"))


def _held_out(key: Column) -> Column:
    """A fifth of the keys, on which no model is trained."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, by a model trained on four fifths of the labelled ones."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit(docs, _table(spark, source_dir, "labels").where(~_held_out(F.col("doc_id"))))
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def uniform_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, in random order."""
    text = F.coalesce("text", F.lit(""))
    placed = shuffle_into_shards(_table(spark, source_dir, "documents").select("doc_id", "text"), shards=8)
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one to keep of each."""
    return near_duplicates(_table(spark, source_dir, "documents").select("doc_id", "text"))


def page_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text lines of every web page without those that over a fiftieth of the site's pages repeat."""
    pages = _table(spark, source_dir, "pages")
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    # Stored, so that the tags are taken out once and not in each of the steps.
    lines = saved(pages.select("page_id", host.alias("host"), html_lines(F.col("html")).alias("text")), "page-lines")
    return drop_boilerplate(lines, "host")


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies when all are packed into sequences of 1,024 tokens."""
    with open(tokenizer_file or _tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = pack_documents(_table(spark, source_dir, "documents"), tokenizer, end=0)
    return pieces.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector as sixteen codebook entries, with its error and that of all vectors of its label."""
    coded, books = compress(_table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove from each language at every step of all orders in which they could run."""
    return audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
