"""Every corpus job against a brute-force version, a round trip or held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from debtlens.llm import near, quality
from debtlens.llm.decontaminate import drop_contaminated, find_contamination
from debtlens.llm.lines import drop_boilerplate
from debtlens.llm.near import drop_near_duplicates, near_duplicates
from debtlens.llm.quality import PRIOR_CHARS, SLACK, probabilities, rate_quality, with_perplexity
from debtlens.llm.repeats import remove_repeats
from debtlens.llm.scratch import saved
from debtlens.llm.shards import shuffle_into_shards
from debtlens.llm.topk import top_k
from debtlens.llm.toxicity import fit, with_toxicity

DOCS = "doc_id long, text string, row string, key long, chunk int, Band string"
SPACES = "[^\x20\x09-\x0d]+"


def words(rng: random.Random, n: int, pool: int = 400) -> list[str]:
    return [f"w{rng.randrange(pool)}é" if rng.random() < 0.1 else f"w{rng.randrange(pool)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Plain texts, exact and near copies, shared passages, a very long text, and odd rows."""
    rng = random.Random(4)
    texts = [" ".join(words(rng, rng.randrange(1, 150))) for _ in range(120)]
    passage = words(rng, 60)
    texts += [" ".join(words(rng, 20) + passage[i:] + words(rng, 9)) for i in range(0, 60, 6)]
    base = words(rng, 100)
    for i in range(25):  # a chain and a crowd of near copies
        copy = list(base)
        copy[rng.randrange(100)] = f"other{i}"
        copy[rng.randrange(100)] = f"more{i}"
        texts.append(" ".join(copy).upper() if i % 5 == 0 else "\n ".join(copy))
    texts += [texts[3]] * 8 + [None, "", " \t\n", "One", "one", "ONE two", " ".join(words(rng, 30_000, 5000)), "x " * 200]
    return [(i, t, "r", i % 3, None, "b") for i, t in enumerate(texts)] + [(None, texts[5], None, None, None, None), (7, texts[7], "r", 1, None, "b")]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "corpus-of-tests.parquet")
    spark.createDataFrame(corpus, DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_contamination_matches_brute_force(spark, docs, corpus):
    rng = random.Random(1)
    bodies = [t.split() for _, t, *_ in corpus[:130] if t and len(t.split()) > 40]
    items = [(i, " ".join(words(rng, 3) + b[5:22]).replace("w", "W")) for i, b in enumerate(bodies[:20])]
    items += [(90, "ONE, two!"), (91, None), (92, "..."), (None, " ".join(bodies[3][:12])), (90, "ONE, two!")]
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"

    def split(text):
        return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        own = split(text)
        for i in range(max(1, len(own) - 9)) if own else ():
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    expected = []
    for doc, text, *_ in corpus:
        own, hit, held = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if (found := windows.get(tuple(own[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    held |= found
        expected.append((doc, len(own), len(hit), sorted(i for i in held if i is not None)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "items").collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)
    assert any(e[2] for e in expected)
    assert drop_contaminated(docs, benchmark).count() == sum(not e[2] for e in expected)
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit = 0").count() == len(corpus)


def test_repeats_match_brute_force(docs, corpus):
    split = [re.findall(SPACES, t or "") for _, t, *_ in corpus]
    times = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = Counter()
    for (doc, *_), own in zip(corpus, split, strict=True):
        gone = {j for i in range(len(own) - 34) if times[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)] += 1
    found = remove_repeats(docs).select("doc_id", "n_words", "n_removed", "text").collect()
    assert Counter(map(tuple, found)) == expected
    assert remove_repeats(docs.limit(0)).count() == 0


def near_groups(corpus):
    """How often each document, set size and smallest linked key occur, and the number of groups, by comparing all pairs."""
    sets = []
    for _, text, *_ in corpus:
        own = re.findall(SPACES, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(sets)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[top(i)] = top(j)
    groups = {}
    for i, (doc, *_) in enumerate(corpus):
        groups.setdefault(top(i), []).append(doc)
    least = {g: min((d for d in ids if d is not None), default=None) for g, ids in groups.items()}
    expected = Counter((doc, len(sets[i]), least[top(i)]) for i, (doc, *_) in enumerate(corpus))
    return expected, len(groups)


def test_near_duplicates_match_brute_force(docs, corpus):
    expected, groups = near_groups(corpus)
    assert Counter(map(tuple, near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect())) == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == groups
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_links_of_a_large_group_beyond_its_centre(spark):
    """Edited copies, many of them too far from the original but some linked with each other."""
    rng = random.Random(3)
    base = words(rng, 150)
    rows = [(0, " ".join(base))]
    for i in range(1, 120):
        own = list(base if i % 4 else rows[rng.randrange(i)][1].split())
        for _ in range(rng.randrange(1, 9)):
            own[rng.randrange(150)] = f"edit{rng.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    expected, groups = near_groups(rows)
    assert 5 < groups < 100
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == expected


def test_links_whose_sketches_suggest_far_less_are_kept(spark):
    texts = []
    for i in (1187, 2080):  # pairs at a similarity of 0.75 whose odd sketches suggest under 0.55
        own = [f"w{i}n{j}" for j in range(40)]
        texts += [" ".join(own[:35]), " ".join(own[5:])]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 2}


def test_long_texts_below_the_threshold_are_not_compared_in_full(spark, monkeypatch):
    """Long texts that share two thirds of their shingles, and true links among them."""
    rng = random.Random(21)
    shared = [f"s{i}" for i in range(2400)]
    rows = [(i, " ".join(shared + [f"own{i}n{j}" for j in range(640)])) for i in range(60)]
    rows += [(100 + i, rows[i][1] + f" tail{i}" * rng.randrange(1, 300)) for i in range(0, 60, 6)]
    checked = []
    monkeypatch.setattr("debtlens.llm.near.saved", lambda df, label: (out := saved(df, label), label == "pairs" and checked.append(out.count()))[0])
    expected, _ = near_groups(rows)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == expected
    assert sum(checked) < 0.1 * len(rows) * (len(rows) - 1) / 2


def test_fine_sketches_keep_pairs_at_the_threshold(spark):
    rng, rows = np.random.default_rng(2), []
    for size in (2000, 3000, 20_000):
        for share in (6 / 7, 10 / 13):  # of each set: similarities of 0.75 and 0.625
            for _ in range(25):
                common = rng.integers(0, 2**63, int(size * share), np.uint64)
                sets = [np.unique(np.append(common, rng.integers(0, 2**63, size - len(common), np.uint64))) for _ in range(2)]
                rows.append((share > 0.8, *({"size": len(s), "fine": near._fine(s)} for s in sets)))
    about = "struct<size: long, fine: array<long>>"
    table = spark.createDataFrame(rows, f"alike boolean, a {about}, b {about}")
    found = table.groupBy("alike").agg(F.avg(near.finely_near(F.col("a"), F.col("b"), 75).cast("int")).alias("kept")).collect()
    kept = {r.alike: r.kept for r in found}
    assert kept[True] == 1 and kept[False] < 0.05


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.3, (300, 20)).round(2)
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [None] * 20), (302, [float("nan")] * 20), (303, [float("inf")] * 20)]
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:20]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_k(table, F.col("vec_id") % 20 == 0).collect())) == expected
    assert top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_top_k_keeps_lengths_apart_and_spreads_its_work(spark):
    rows = [(i, [float(i % 7)] * (2 + i % 3)) for i in range(60)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5), F.col("vec_id") < 6, k=50)
    assert {(r.query_id, r.vec_id) for r in found.collect()} == {(q, i) for q in range(6) for i in range(60) if i != q and i % 3 == q % 3}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cell" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_lines_match_brute_force(spark):
    rng = random.Random(2)
    common = [" menu", "menu", "", "legal", "a notice that is longer than any story on the pages of this site", *(f"rare {i}" for i in range(60))]
    rows = [(i, ["a.example", "b.example", None][i % 3], "\n".join([*rng.sample(common, 12), f"story {i}"])) for i in range(900)]
    rows += [(900, "a.example", None), (901, "a.example", ""), (902, "rare.example", "menu"), (903, "a.example", None)] + [(910 + i, "b.example", "copied\nwhole\nmenu") for i in range(300)]
    texts = {(site, text) for _, site, text in rows}
    pages = Counter(site for site, _ in texts)
    seen = Counter((site, line) for site, text in texts for line in {x.strip(" ") for x in (text or "").split("\n")} - {""})
    expected = {
        i: None if text is None else "\n".join(x for x in text.split("\n") if not (seen[site, x.strip(" ")] >= 5 and seen[site, x.strip(" ")] > 0.02 * pages[site]))
        for i, site, text in rows
    }
    table = spark.createDataFrame(rows, "page long, host string, text string")
    assert {r.page: r.text for r in drop_boilerplate(table, "host").collect()} == expected
    assert expected[910] == "copied\nwhole" and expected[0] == "story 0"
    assert drop_boilerplate(table.limit(0), "host").count() == 0


def test_lines_on_all_pages_go_however_long_the_story(spark):
    pages = [(i, "a.example", f"Home\nLog in\nstory {i}\n{'we use cookies ' * 20}\nSubscribe now") for i in range(200)]
    table = spark.createDataFrame(pages, "page long, host string, text string")
    assert {r.text for r in drop_boilerplate(table, "host").collect()} == {f"story {i}" for i in range(200)}


def test_lines_on_a_few_percent_of_a_large_site_go_and_copied_texts_stay(spark):
    clean = [f"own {i}\nmore {i}\n{'shared by chance' if i % 250 == 0 else 'third'} {i % 250 and i}" for i in range(1000)]
    texts = [f"{text}\nsubscribe now" if i % 25 == 0 else text for i, text in enumerate(clean)]  # on 4% of the pages
    copied = ["a whole text\nin two lines"] * 200
    table = spark.createDataFrame([(i, "a.example", text) for i, text in enumerate(texts + copied)], "page long, host string, text string")
    assert [r.text for r in drop_boilerplate(table, "host").orderBy("page").collect()] == clean + copied


def test_shards_hold_every_row_once_in_exact_sizes(docs, corpus):
    placed = shuffle_into_shards(docs, shards=8).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter((d, t) for d, t, *_ in corpus)
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(docs.where("doc_id < 0")).count() == 0


def test_toxicity_finds_unseen_misspellings(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        text = words(rng, 30)
        if i % 3 == 0:
            bad = "blorfgrim" if i < 600 else rng.choice(["blorfgrimm", "bblorfgrim", "blorfgriim"])
            text[5:7] = [bad, bad + "s"]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame([*rows, (None, "x", 1), (901, None, None), (902, "", None)], "doc_id long, text string, toxic int")
    model = fit(table, table.where("doc_id < 600").select("doc_id", "toxic"))
    scored = with_toxicity(table, model).where("doc_id >= 600").collect()
    right = [(r.score >= 0.5) == bool(r.toxic) for r in scored]
    assert len(scored) == 302 and np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)
    assert with_toxicity(table, fit(table, table.limit(0).select("doc_id", "toxic"))).where("score >= 0.5").count() == 0


def test_quality_model_is_a_distribution_and_tells_noise(spark):
    rng = random.Random(8)
    letters = "abcd"
    seen = Counter("".join(rng.choices(letters, [8, 4, 2, 1], k=3)) for _ in range(300))
    grams = [("x", a + b + c, seen[a + b + c]) for a in letters for b in letters for c in letters]
    p = probabilities(spark.createDataFrame(grams, "lang string, gram string, times long"), 3).collect()
    totals = Counter()
    for r in p:
        totals[r.gram[:2]] += r.p
        assert r.p > 0
    assert len(totals) == 16 and all(abs(t - 1) < 1e-9 for t in totals.values())

    rows = [(i, " ".join(words(rng, 40)), "en", True if i < 200 else None) for i in range(300)]
    rows += [(i, "".join(rng.choices("XYZ#!%", k=200)), "en", None) for i in range(300, 330)]
    rows += [(400, None, "en", None), (401, "", "en", True), (402, "ab\0", None, None), (402, "ab\0", None, None)]
    table = spark.createDataFrame(rows, "chunk long, text string, lang string, trusted boolean")
    trusted = table.where("trusted")
    rated = rate_quality(table, trusted, key="chunk").collect()
    assert len(rated) == len(rows)
    assert not any(r.good for r in rated if 300 <= r.chunk < 330)
    assert np.mean([r.good for r in rated if 200 <= r.chunk < 300]) > 0.9
    assert all(r.good for r in rated if r.chunk >= 400)
    assert rate_quality(table.limit(0), trusted, key="chunk").count() == 0


def test_perplexities_match_a_plain_kneser_ney_model(spark, monkeypatch):
    """Three-letter model with counts of histories, discounts and back-off written out."""
    monkeypatch.setattr(quality, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(quality, "PART_BYTES", 700)
    rng = random.Random(12)
    rows = [(i, "".join(rng.choices("abcde ", [9, 7, 4, 2, 1, 5], k=rng.randrange(1, 90))), "en" if i % 3 else None) for i in range(150)]
    rows += [(200, "zzé", "en"), (201, None, "en"), (202, "ab" * 1500, "en"), (202, "ab", "en")]
    good = {i for i, *_ in rows if i % 2}
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(2)
    trusted = spark.createDataFrame([(i,) for i in [*good, *good]], "doc_id long")
    found = sorted((r.doc_id, r.n_chars, r.perplexity or 0) for r in with_perplexity(table, trusted, order=3).collect())

    expected = []
    for lang in ("en", None):
        own = [(i, "\n\n" + (t or "")) for i, t, x in rows if x == lang]
        grams = {t[j : j + 3] for _, t in own for j in range(len(t) - 2)}
        times = [Counter(t[j : j + 3] for i, t in own if i in good for j in range(len(t) - 2))]
        known = [grams]
        for _ in range(2):
            times.append(Counter(g[1:] for g in known[-1] if times[-1][g]))
            known.append({g[1:] for g in known[-1]})

        def taken(level, count):
            n = [sum(times[level][g] == k for g in known[level]) for k in range(5)]
            if not count:
                return 0.0
            k = min(count, 3)
            exact = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] if n[1] + n[2] and n[k] and k < 4 else -1
            return exact if 0 < exact < k else 0.5 * k

        def p(gram, level=0):
            if not gram:
                return 1 / len(known[2])
            same = [g for g in known[level] if g[:-1] == gram[:-1]]
            total = sum(times[level][g] for g in same)
            rest = p(gram[1:], level + 1)
            left = sum(taken(level, times[level][g]) for g in same)
            return (times[level][gram] - taken(level, times[level][gram]) + left * rest) / total if total else rest

        ps = {g: p(g) for g in grams}
        for i, t in own:
            logs = [np.log(ps[t[j : j + 3]]) for j in range(len(t) - 2)]
            expected.append((i, len(logs), np.exp(-np.mean(logs)) if logs else 0))
    assert np.allclose(found, sorted(expected), rtol=1e-5)


def test_quality_limit_is_raised_by_a_factor_of_the_perplexity(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(words(rng, 40)), "en", i < 200) for i in range(500)]
    rows = [(i, "".join(rng.choice("XYZ#!%") if rng.random() < (i - 200) / 3000 else x for x in text), *rest) for i, text, *rest in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, trusted boolean")
    rated = rate_quality(table, table.where("trusted")).collect()
    usual = np.log(np.median([r.perplexity for r in rated if r.trusted]))
    weighed = {r.doc_id: (r.n_chars * np.log(r.perplexity) + PRIOR_CHARS * usual) / (r.n_chars + PRIOR_CHARS) for r in rated}
    most = max(weighed[r.doc_id] for r in rated if r.trusted)
    above = [r.good for r in rated if weighed[r.doc_id] > most + np.log(SLACK) + 0.001]
    assert above and not any(above)
    assert any(r.good for r in rated if not r.trusted)
