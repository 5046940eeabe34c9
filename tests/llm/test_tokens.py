"""Token ids against the tokenizers themselves, and files against what was written."""

from __future__ import annotations

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from debtlens.llm.pieces import decode, encode
from debtlens.llm.token_files import canonical, code_lengths, read_tokens, write_tokens

#: Made up for the tests.
TEXTS = ["The is  a test.", " lead and trail ", "", None, "ÄÖ ß\n\ttabs\t", "x " * 5000, "▁ mark", "日本語 text", "same", "same", "It's a,b;C-d 're e\u0301,x 12.5% \u2014,-\u2014 ÀÉ"]


@pytest.fixture(scope="module")
def folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_model_and_decode(spark, folder):
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    own = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "ids long, text string").withColumnRenamed("ids", "doc_id")
    rows = decode(encode(docs, model), model).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: own.encode(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in rows)


@pytest.mark.parametrize("section", [1, 3, 8])
def test_giant_texts_are_encoded_in_sections(spark, folder, section):
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    own = SentencePieceProcessor(model_proto=model)
    texts = [*TEXTS, "ends in a space ", "ends in spaces   ", "   ", " ", "  a   b\n  c \n", "nospaceatallhere", "😀😀 😀 😀😀😀 x"]
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts) for _ in range(1 + i % 3)], "section long, text string, high long")
    encoded = encode(docs, model, section=section)
    assert encoded.columns == ["section", "text", "high", "ids"]
    expected = [(i // 2, t, i, own.encode(t or "")) for i, t in enumerate(texts) for _ in range(1 + i % 3)]
    assert sorted(map(repr, map(tuple, encoded.collect()))) == sorted(map(repr, expected))
    assert encode(docs.select("text"), model, section=section).count() == docs.count()


@pytest.mark.parametrize("name, more", [("word_bpe_49k", []), ("word_bpe_49k", ["a<|endoftext|>b <|ENDOFTEXT|>"]), ("byte_bpe_50k", [])])
def test_files_give_back_all_ids_in_order(spark, folder, scratch, name, more):
    with open(f"{folder}/{name}.json", encoding="utf-8") as file:
        tokenizer = file.read()
    own, texts = Tokenizer.from_str(tokenizer), TEXTS + more
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    write_tokens(docs, f"{scratch}/tokens", tokenizer, end=2)
    rows, start = sorted(read_tokens(spark, f"{scratch}/tokens").collect()), 0
    for row, text in zip(rows, reversed(texts), strict=True):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids) and row.start == start
        start += len(ids)
    write_tokens(docs.limit(0), f"{scratch}/none", tokenizer, end=2)
    assert read_tokens(spark, f"{scratch}/none").count() == 0


def test_code_is_complete_and_short_enough():
    counts = np.array([0, *(2**i for i in range(30)), 0, 3])
    lengths = code_lengths(counts, 16)
    used = lengths[lengths > 0]
    assert (lengths > 0).tolist() == (counts > 0).tolist() and used.max() <= 16
    assert (0.5**used).sum() == 1
    codes = {format(c, f"0{n}b") for c, n in zip(canonical(lengths), lengths, strict=True) if n}
    assert len(codes) == len(used) and not any(a != b and b.startswith(a) for a in codes for b in codes)
