"""Packed sequences, vector codes and the filter audit against plain Python versions.

All texts, vectors and labels are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from debtlens.llm import filters, packing
from debtlens.llm.byte_bpe import encoder
from debtlens.llm.codes import compress, nearest, reassign
from debtlens.llm.filters import audit_filters
from debtlens.llm.packing import pack, pack_documents

ODD = [None, "", " ", "a", "don't  stop\n\n", "Ünï  code x y", "日本語 text", "ends <|endoftext|> here", "x" * 3000, "tab\t\t end ", "0 1 22 333", "word " * 4000]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), encoding="utf-8") as file:
        return file.read()


def test_encoder_gives_the_tokenizers_ids(tokenizer, monkeypatch):
    own = Tokenizer.from_str(tokenizer)
    monkeypatch.setattr("debtlens.llm.byte_bpe.PART_CHARS", 50)
    for text in ODD[1:]:
        assert encoder(tokenizer)(text).tolist() == own.encode(text, add_special_tokens=False).ids


def padding(pieces: np.ndarray, window: int) -> int:
    """Padded tokens; sequences of a power of two need none. Checks that no two pieces overlap."""
    fill = Counter()
    for _, _, length, sequence, offset in sorted(pieces.tolist(), key=lambda p: p[3:]):
        assert offset == fill[sequence] and length > 0
        fill[sequence] += length
    assert max(fill.values(), default=0) <= window
    return sum(window - n for n in fill.values() if n & (n - 1))


@pytest.mark.parametrize("case", ["spread", "few", "equal", "single", "none"])
def test_pack_places_every_token_once_with_little_padding(case):
    rng = np.random.default_rng(2)
    sizes = {"spread": np.exp(rng.normal(6, 1.2, 5000)).astype(int) + 1, "few": np.array([5, 700, 5000]), "equal": np.full(999, 700), "single": np.array([1]), "none": np.zeros(0, int)}[case]
    pieces = pack(sizes, 1024)
    held = defaultdict(list)
    for doc, start, length, *_ in pieces.tolist():
        held[doc].append((start, length))
    for doc, size in enumerate(sizes.tolist()):
        at = 0
        for start, length in sorted(held[doc]):
            assert start == at
            at += length
        assert at == size
    assert padding(pieces, 1024) <= 0.005 * sizes.sum()
    if case == "spread":  # the solved combinations place nearly all documents without a cut
        assert len(pieces) - np.ceil(sizes / 1024).sum() < 0.02 * len(sizes)


def test_packed_pieces_hold_all_ids(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 3000)
    own, texts = Tokenizer.from_str(tokenizer), ODD * 3
    docs = spark.createDataFrame([(i if i else None, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, ids int, Key int").repartition(2)
    rows = pack_documents(docs, tokenizer, end=7).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.length, r.doc_tokens, bytes(r.ids)) for r in rows if (r.key or 0) == i)
        ids = np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist()
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 7]
        assert all(p[1] * 4 == len(p[3]) and p[2] == len(ids) for p in pieces)
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)])[:-1].tolist()
    padding(np.array([(0, 0, r.length, r.sequence_id, r.offset) for r in rows]), 1024)
    assert pack_documents(docs.limit(0), tokenizer, end=7).count() == 0


def test_active_entries_give_the_same_as_a_full_scan():
    rng = np.random.default_rng(4)
    for _ in range(30):
        values, old = rng.integers(-4, 5, (200, 2)), rng.integers(-4, 5, (12, 2))  # so small that ties abound
        new = np.where(rng.random((12, 1)) < 0.3, rng.integers(-4, 5, (12, 2)), old)
        found = reassign(values, new, (new != old).any(1), *nearest(values, old))
        assert all((a == b).all() for a, b in zip(found, nearest(values, new), strict=True))


def test_codes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {int(i): rng.normal(0, 0.3, 8).astype(np.float32).tolist() for i in rng.permutation(150)}
    vectors[149] = vectors[148]
    rows = [(i, v, i % 3 or None, "c") for i, v in vectors.items()]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("-inf")], [0.0] * 4]
    table = spark.createDataFrame([*rows, *((200 + i, v, 1, "c") for i, v in enumerate(odd))], "vec_id long, embedding array<float>, label int, Code string").repartition(3)
    coded, books = compress(table, parts=4, entries=10)

    whole = np.floor(np.array([vectors[i] for i in range(150)]) * 256).astype(int).reshape(150, 4, 2)
    expected = whole[:10].transpose(1, 0, 2).copy()
    for step in range(3):
        far = ((whole[:, :, None] - expected[None]) ** 2).sum(-1)
        place = far.argmin(-1)
        if step < 2:
            for part in range(4):
                for entry in range(10):
                    own = whole[place[:, part] == entry, part]
                    if len(own):
                        expected[part, entry] = own.sum(0) // len(own)
    assert (books == expected).all()
    errors = np.take_along_axis(far, place[:, :, None], -1).sum((1, 2))
    assert {r.vec_id: (list(r.code), r.error) for r in coded.collect()} == {i: (place[i].tolist(), errors[i]) for i in range(150)}
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert compress(table.limit(0))[0].count() == 0


def test_filter_audit_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(filters, "PART_BYTES", 500)  # so that some texts are measured in parts
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["w", "ß", "Xy", "#"][: rng.randrange(1, 5)]) + str(rng.randrange(10 ** rng.randrange(1, 4))) for _ in range(rng.randrange(150, 600))) for _ in range(60)]
    texts += [*texts[:10], *texts[:4], None, "", "A", "  \n", " ".join(f"n{i}" for i in range(250))]
    docs = [(i, t, ["en", "de", None, ""][i % 4], 0) for i, t in enumerate(rng.sample(texts, len(texts)))] + [(None, texts[0], "en", 0), (5, "twice", "en", 0), (5, "twice", "en", 0)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 70, 2)] + [(4, 1, 1), (None, 1, 1)]

    def mask(key, text):
        text = text or ""
        own = re.findall("[^\x20\x09-\x0d]+", text)
        smaller = any((t or "") == text and k is not None and (key is None or k < key) for k, t, *_ in docs)
        tests = (len(own) < 200, 100 * len(set(own)) < 50 * len(own), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), smaller)
        return {name for name, test in zip("ABCDE", tests, strict=True) if test}

    marks = {name: {row[0] for row in labels if row[i] == 1 and row[0] is not None} for i, name in ((1, "good"), (2, "toxic"))}
    parts, expected = defaultdict(list), {}
    for key, text, lang, _ in docs:
        parts[lang or ""].append((mask(key, text), key in marks["good"], key in marks["toxic"]))
    for part, rows in parts.items():
        removed = Counter()
        for order in permutations("ABCDE"):
            left, gone = rows, []
            for step, name in enumerate(order, 1):
                out = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                counts = [len(left), len(out), sum(name in r[0] for r in gone), sum(r[0] == {name} for r in rows), sum(r[1] for r in out), sum(r[2] for r in out)]
                gone = gone + out
                removed[name] += len(out)
                expected[part, "".join(order), step] = counts
        for (own, order, step), counts in expected.items():
            if own == part:
                counts.append(removed[order[step - 1]])
    tables = spark.createDataFrame(docs, "doc_id long, text string, lang string, mask int"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(*tables).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected and len(found) == 600 * len(parts)
    assert audit_filters(tables[0].limit(0), tables[1]).count() == 0
    assert audit_filters(tables[0], tables[1].limit(0)).where("good_lost + toxic_lost > 0").count() == 0
