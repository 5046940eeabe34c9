"""Toxicity scores from a bag of subword embeddings under a linear softmax.

A word's vector is the mean of the embeddings of its character n-grams, so an
unseen misspelling shares most of its vector with the known word. A passage is
the mean of its word vectors, repeated words counting once, and a text is as
toxic as its worst passage. Embeddings and softmax are trained together in NumPy on a bounded sample; as
the model is linear, it then collapses to one number per n-gram, which every
task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtlens.llm.words import BYTE_BASE, _byte_values, distinct_spans, slices, span_hashes, text_bytes, window_starts, word_spans

#: Lengths in bytes of the n-grams of a word between its two marks.
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 17
#: Words of a passage; a shorter one counts as ``SHORT`` words, so that a word or two don't decide.
PASSAGE, SHORT = 40, 20
#: Bound of the training sample: rows of each class, and characters of a text in it.
SAMPLE_ROWS, SAMPLE_CHARS = 1500, 10_000
#: Standard errors from which a difference between the classes counts.
CLEARLY = 4


@dataclass
class Model:
    """The logit of a passage: ``bias`` plus the mean over its words of the mean of ``weights`` over each word's n-grams."""

    weights: np.ndarray
    bias: float


def _vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the word number at each place, and the words before each text."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_spans(data, offsets)
    return *distinct_spans(data, starts, ends), before


def _subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word of every character n-gram of ``<word>``, lower-cased."""
    marked = pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x for x in ("<", pc.utf8_lower(words), ">", "")))
    data, offsets = text_bytes(marked)
    values = _byte_values()[data]
    buckets, owners = [], []
    for n in GRAMS:
        at = window_starts(offsets, n)
        buckets.append((span_hashes(values, at, at + n, BYTE_BASE) & np.uint64(BUCKETS - 1)).astype(np.int32))
        owners.append(np.repeat(np.arange(len(words), dtype=np.int32), np.maximum(np.diff(offsets) - n + 1, 0)))
    return np.concatenate(buckets), np.concatenate(owners)


def _passages(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each passage, and the passages before each text; a text without words has none."""
    counts = -(-np.diff(before) // PASSAGE)
    first = np.concatenate([[0], np.cumsum(counts)])
    return np.repeat(before[:-1], counts) + PASSAGE * (np.arange(first[-1]) - np.repeat(first[:-1], counts)), first


def _once(passage: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, so that a word repeated all over a passage counts once in it."""
    pairs = np.unique(passage.astype(np.int64) << 32 | word)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _telling(buckets: np.ndarray, owners: np.ndarray, codes: np.ndarray, before: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Buckets whose share of texts differs between the classes by ``CLEARLY`` standard errors."""
    found = np.zeros((2, BUCKETS))
    order = np.argsort(owners, kind="stable")
    buckets, edges = buckets[order], np.searchsorted(owners[order], np.arange(owners.max() + 2))
    for i, mark in enumerate(labels):
        words = np.unique(codes[before[i] : before[i + 1]])
        held = np.repeat(edges[words] - np.cumsum(np.append(0, np.diff(edges)[words]))[:-1], np.diff(edges)[words]) + np.arange(np.diff(edges)[words].sum())
        found[mark, np.unique(buckets[held])] += 1
    ratio = np.log((found[1] + 0.5) / (labels.sum() + 1)) - np.log((found[0] + 0.5) / (len(labels) - labels.sum() + 1))
    return np.flatnonzero(np.abs(ratio) > CLEARLY * np.sqrt(1 / (found[1] + 0.5) + 1 / (found[0] + 0.5)))


def train(texts: list[str], toxic: list[int], share: float, width: int = 6, steps: int = 200, rate: float = 0.05) -> Model:
    """Fit embeddings and softmax together; ``share`` is the part of toxic rows where the sample came from.

    Only n-grams that tell the classes apart get an embedding; the others count
    as zero vectors in the means, so chance words of the sample are not learnt.
    """
    labels = np.array(toxic, np.int64)
    neutral = Model(np.zeros(BUCKETS, np.float32), 8.0 if len(labels) and labels.all() else -8.0)
    words, codes, before = _vocabulary(pa.array(texts, pa.large_string()))
    if len(set(toxic)) < 2 or not len(words):  # nothing to tell apart
        return neutral
    buckets, owners = _subwords(words)
    telling = _telling(buckets, owners, codes, before, labels)
    if not len(telling):
        return neutral
    grams = np.bincount(owners, minlength=len(words))
    number = np.full(BUCKETS, -1)
    number[telling] = np.arange(len(telling))
    chosen = number[buckets] >= 0
    gram, owner = number[buckets[chosen]], owners[chosen]
    some, owner = np.unique(owner, return_inverse=True)  # words with such n-grams
    part = 1 / grams[some][owner]

    at, first = _passages(before)
    has = np.flatnonzero(np.diff(first))  # texts with words
    labels, first = labels[has], first[:-1][has]
    spans = np.diff(np.append(at, len(codes)))
    sizes = np.maximum(spans, SHORT)
    place = np.full(len(words), -1)
    place[some] = np.arange(len(some))
    hit = np.flatnonzero(place[codes] >= 0)
    passage, word = _once(np.repeat(np.arange(len(at)), spans)[hit], place[codes[hit]])
    weight = 1 / sizes[passage]
    text_of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))

    def spread(values: np.ndarray, source: np.ndarray, target: np.ndarray, by: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(target, column[source] * by, size) for column in values.T], 1)

    rng = np.random.default_rng(5)
    table, softmax, bias = rng.normal(0, 0.1, (len(telling), width)), rng.normal(0, 0.5, (width, 2)), np.zeros(2)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (table, softmax, bias)]
    for step in range(1, steps + 1):
        means = spread(spread(table, gram, owner, part, len(some)), word, passage, weight, len(at))
        logits = means @ softmax + bias
        margin = logits[:, 1] - logits[:, 0]
        tops = np.flatnonzero(margin == np.maximum.reduceat(margin, first)[text_of])
        tops = tops[np.unique(text_of[tops], return_index=True)[1]]  # the worst passage of each text
        odds = np.exp(logits[tops] - logits[tops].max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(tops)), labels] -= 1
        error /= len(tops)
        back = np.zeros_like(means)
        back[tops] = error @ softmax.T
        to_table = spread(spread(back, passage, word, weight, len(some)), owner, gram, part, len(telling)) + 1e-6 * table
        for x, grad, (mean, square) in zip((table, softmax, bias), (to_table, means[tops].T @ error, error.sum(0)), state, strict=True):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[telling] = table @ (softmax[:, 1] - softmax[:, 0])
    share = min(max(share, 1e-6), 1 - 1e-6)
    prior = np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean()))
    return Model(weights, float(bias[1] - bias[0] + prior))


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """The toxicity of each text from 0 to 1; a text without words gets that of the bias alone."""
    words, codes, before = _vocabulary(texts)
    buckets, owners = _subwords(words)
    per_word = np.bincount(owners, model.weights[buckets], len(words)) / np.maximum(np.bincount(owners, minlength=len(words)), 1)
    at, first = _passages(before)
    sizes = np.maximum(np.diff(np.append(at, len(codes))), SHORT)
    hit = np.flatnonzero(per_word[codes])
    passage, word = _once(np.searchsorted(at, hit, "right") - 1, codes[hit])
    means = np.bincount(passage, per_word[word], len(at)) / sizes
    logits = np.zeros(len(texts))
    has = np.diff(first) > 0
    logits[has] = np.maximum.reduceat(means, first[:-1][has]) if has.any() else 0
    return 1 / (1 + np.exp(-np.clip(logits + model.bias, -40, 40)))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> Model:
    """Train on labelled rows: ``SAMPLE_ROWS`` of each class at most, picked by a hash of the key.

    Texts longer than ``SAMPLE_CHARS`` are left out of the sample. Null labels,
    keys and texts are not used. Class shares come from all labelled rows.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("mark"))
    counts = {r.mark: r["count"] for r in marks.groupBy("mark").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    short = docs.where(F.length(text) <= SAMPLE_CHARS).select(key)
    keys = short.join(marks, key)
    keys = reduce(DataFrame.union, (keys.where(F.col("mark") == mark).orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS) for mark in (0, 1)))
    # Keys are chosen first, so that only the texts of the sample travel.
    picked = docs.select(key, F.col(text).alias("body")).join(F.broadcast(keys), key).where(F.length("body") <= SAMPLE_CHARS)
    picked = picked.dropDuplicates([key, "mark"]).withColumn("all", F.lit(0))

    def trained(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([(key, "ascending"), ("mark", "ascending")])
        model = train(sample.column("body").to_pylist(), sample.column("mark").to_pylist(), share)
        return pa.table({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    # One task trains on the bounded sample, so that the session's own process needs no memory for it.
    model = picked.groupBy("all").applyInArrow(trained, "weights binary, bias double").first()
    return Model(np.frombuffer(model.weights, np.float32), model.bias) if model else train([], [], share)


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text; a column named ``out`` is replaced. Null counts as empty."""
    docs = docs.drop(out)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [score(model, part) for part in slices(batch.column(text), 4_000_000)]
            yield batch.append_column(out, pa.array(np.concatenate([*values, np.zeros(0)])))

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(out, T.DoubleType())]))
