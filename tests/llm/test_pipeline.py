"""The corpus pipeline from end to end on a small made-up corpus."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_other_columns(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(5)

    def prose(n):
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))

    clean = {i: f"{prose(30)}\n{prose(30)}" for i in range(300)}
    item = prose(14)
    texts = {i: f"{text}\nsubscribe now" for i, text in clean.items()}
    texts |= {300 + i: f"{prose(10)} blorfgrim blorfgrims {prose(10)}" for i in range(100)}
    texts |= {500: texts[7], 501: texts[8] + " more", 502: f"{prose(20)} {item} {prose(20)}", 503: None, 504: ""}
    rows = [(i, text, "en", "src", len(text or ""), i, f"t{i}", -i) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines long, toxicity string, N_Dropped long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(300 <= i < 400)) for i in [*range(200), *range(300, 380)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "ids"]
    found = {r.doc_id: r for r in out.collect()}
    assert not [i for i in found if 300 <= i < 400 or i in (500, 501, 502)]
    assert {i: found[i].text for i in clean} == clean
    assert all((r.n_lines, r.toxicity, r.N_Dropped) == (i, f"t{i}", -i) and (r.text is None or r.n_chars == len(r.text)) for i, r in found.items())
    assert found[0].ids and found[503].ids == []
