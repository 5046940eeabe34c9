"""Clean a corpus of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before has kept, and
the folder with the tables. All but the last return documents again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.llm import near
from debtlens.llm.decontaminate import drop_contaminated
from debtlens.llm.lines import drop_boilerplate
from debtlens.llm.pieces import encode
from debtlens.llm.scratch import fresh, saved
from debtlens.llm.toxicity import fit, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't call toxic."""
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score, = fresh(docs, "toxicity")
    return with_toxicity(docs, model, out=score).where(F.col(score) < 0.5).drop(score)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that over a fiftieth of their source repeats."""
    counts = [c for c in docs.columns if c.lower() in ("n_lines", "n_dropped")]
    aside = dict(zip(counts, fresh(docs, *counts), strict=True))  # own columns of the documents with the names of the added ones
    kept = drop_boilerplate(docs.withColumnsRenamed(aside), "source").drop("n_lines", "n_dropped")
    kept = kept.withColumnsRenamed({new: old for old, new in aside.items()})
    return kept.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text").cast("long"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no run of ten words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return encode(docs, file.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
