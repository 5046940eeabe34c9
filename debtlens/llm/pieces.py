"""Encode texts with a SentencePiece model and decode them again.

Texts are cut where no piece of the model's vocabulary can reach across, which
is before each run of spaces. Each distinct part of a batch is encoded once, so
a text of any length costs one look-up for each of its words. Giant texts are
dealt to several tasks in sections, cut at such places too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from debtlens.llm.scratch import fresh
from debtlens.llm.words import distinct_spans, slices, spread_runs, text_bytes

#: The mark that SentencePiece puts in place of a space.
SPACE = "▁"
#: Characters of a section of a giant text, about.
SECTION = 4_000_000


def separable(model: SentencePieceProcessor) -> bool:
    """Whether no piece holds a space after another character, and spaces are neither dropped nor merged."""
    pieces = (model.id_to_piece(i).lstrip(SPACE) for i in range(model.vocab_size()))
    return all(SPACE not in piece for piece in pieces) and model.decode(model.encode("  a   b ")) == "  a   b "


def encode_texts(model: SentencePieceProcessor, texts: pa.Array, later: np.ndarray | None = None) -> pa.Array:
    """The ids of each text, the same as ``model.encode`` gives for it; null counts as empty.

    ``later`` marks texts that continue another one and begin with a space.
    """
    data, offsets = text_bytes(texts)
    space = np.append(data == 32, False)
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    # The model itself puts a space in front, so each part but a text's first gives one of its own.
    inner = ~np.isin(starts, heads if later is None else heads[~later[np.diff(offsets) > 0]])
    words, codes = distinct_spans(data, starts + inner, ends)
    words = words.to_pylist()
    alone = [model.piece_to_id(SPACE)]  # a single space at the end of a text
    ids = [x if w else alone for w, x in zip(words, model.encode(words, num_threads=1), strict=True)] if words else []
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for word in ids for i in word), np.int32, sizes.sum())
    before = np.append(0, np.cumsum(sizes[codes]))[np.searchsorted(starts, offsets)]
    return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(spread_runs(flat, sizes, codes)))


def _loaded(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _with_ids(docs: DataFrame, model: bytes, text: str, out: str, section: str | None = None) -> DataFrame:
    """``docs`` with the ids of each text, where ``section`` counts the sections of a text from 0."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded(model)
        for batch in batches:
            at = 0
            for part in slices(batch.column(text), 8_000_000):
                rows = batch.slice(at, len(part))
                yield rows.append_column(out, encode_texts(own, part, rows.column(section).to_numpy() > 0 if section else None))
                at += len(part)

    return docs.mapInArrow(encoded, T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def _encode_giants(docs: DataFrame, model: bytes, text: str, out: str, size: int) -> DataFrame:
    """The same as :func:`_with_ids`, by sections that end before a run of spaces and are ``size`` characters or longer.

    A row is known by 128 bits of hashes. Equal rows are encoded once and counted.
    """
    high, low, section, copies, rest, sections = fresh(docs, "high", "low", "section", "copies", "rest", "sections")
    others = [c for c in docs.columns if c != text]
    every = [F.col(f"`{c}`") for c in docs.columns]
    cut = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{size}}} *[^ ]*"), F.lit(0))
    parts = docs.select(
        F.xxhash64(*every).alias(high),
        F.xxhash64(F.lit(1), *every).alias(low),
        F.struct(F.lit(0).alias(section), *[F.col(f"`{c}`") for c in others]).alias(rest),
        F.posexplode(cut).alias(section, text),
    )
    dealt = parts.groupBy(high, low, section).agg(
        F.first(F.when(F.col(section) == 0, F.col(rest))).alias(rest), F.first(text).alias(text), F.count(F.lit(1)).cast("int").alias(copies)
    )
    whole = _with_ids(dealt, model, text, out, section).groupBy(high, low).agg(
        F.first(rest, ignorenulls=True).alias(rest), F.first(copies).alias(copies), F.array_sort(F.collect_list(F.struct(section, text, out))).alias(sections)
    )
    joined = {text: F.array_join(F.col(sections)[text], ""), out: F.flatten(F.col(sections)[out])}
    columns = [joined.get(c, F.col(rest)[c]).alias(c) for c in [*docs.columns, out]]
    return whole.select(*columns, F.explode(F.sequence(F.lit(1), copies)).alias(copies)).drop(copies)


def encode(docs: DataFrame, model: bytes, text: str = "text", out: str = "ids", section: int = SECTION) -> DataFrame:
    """``docs`` with the piece ids of each text; a column named ``out`` is replaced. Null and empty texts have none.

    Texts of over twice ``section`` bytes are encoded in sections by several
    tasks; to find them, ``docs`` are read a second time. A text without spaces
    can't be cut.
    """
    docs = docs.drop(out)
    if not separable(_loaded(model)):
        raise ValueError("The model has pieces that reach across spaces, or changes spaces.")
    giant = F.coalesce(F.octet_length(text) > 2 * section, F.lit(False))
    return _with_ids(docs.filter(~giant), model, text, out).unionByName(_encode_giants(docs.filter(giant), model, text, out, section))


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its piece ids; a column named ``out`` is replaced. Null ids give an empty text."""
    encoded = encoded.drop(out)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded(model)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                yield part.append_column(out, pa.array(own.decode([x or [] for x in part.column(ids).to_pylist()], num_threads=1), pa.string()))

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema.fields, T.StructField(out, T.StringType())]))
