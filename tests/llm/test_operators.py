"""Corpus operators on small made-up tables with odd rows, against brute-force results."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlake.llm import (
    benchmark_leaks,
    language_model,
    licence_scan,
    near_duplicates,
    nearest_vectors,
    page_text,
    quality,
    repeated_passages,
    source_mix,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, n_chars long, number int, label string, score double"
_draw = random.Random(3)
VOCABULARY = ["".join(_draw.choices("abcdefghijklmnop", k=_draw.randint(2, 9))) for _ in range(400)]


def _text(words: int) -> str:
    return " ".join(_draw.choices(VOCABULARY, k=words))


def _row(doc_id, text, source="a"):
    return (doc_id, text, source, len(text or ""), 1, "x", 0.5)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, nulls, repeated ids and rows, short and very long texts."""
    base, passage = _text(120), _text(40)
    near = base.split()
    near[60] = "changed"
    out = [_row(1, base), _row(2, base, "b"), _row(3, " ".join(near)), _row(4, _text(80) + " " + passage), _row(5, passage + " " + _text(90), None)]
    out += [_row(6, None), _row(7, "", None), _row(8, " \t\n"), _row(9, "Ein Wört"), _row(9, _text(30)), _row(None, _text(50)), _row(None, base)]
    out += [_row(10, "same same same " * 40), _row(10, "same same same " * 40), _row(11, _text(30_000))]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = []
    for row in rows:
        w = _words(row[1])
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = []
    for i, row in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, group, strict=True) if g == group[i] and r[0] is not None]
        least = row[0] if not sets[i] else min(ids, default=None)
        expected.append((row[0], len(sets[i]), least, row[0] == least))
    found = near_duplicates.near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_one_row_stays_of_each_group(docs):
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=repr)
    assert ids == sorted([1, 4, 5, 6, 7, 8, 9, 9, None, 10, 11], key=repr)


def test_repeated_passages_match_all_windows(docs, rows):
    rank = [2**63 if r[0] is None else r[0] for r in rows]
    data = [(r[1] or "").encode() for r in rows]
    first = {}
    for k, text in zip(rank, data, strict=True):
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(k, first.get(text[i : i + 50], k))
    expected = []
    for row, k, text in zip(rows, rank, data, strict=True):
        cut = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < k:
                cut[i : i + 50] = True
        left = bytes(np.frombuffer(text, np.uint8)[~cut[:-1]])
        runs = int((cut[:-1] & ~np.concatenate([[False], cut[:-2]])[: len(text)]).sum()) if text else 0
        expected.append((row[0], len(text), int(cut.sum()), runs, hashlib.sha256(left).hexdigest()))
    found = repeated_passages.passage_report(docs).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert repeated_passages.without_repeats(docs).columns == docs.columns


def test_repeated_passages_beside_clashing_columns(docs):
    clashing = docs.withColumn("_copy", F.lit("mine")).withColumn("_CUTS", F.lit(1)).withColumn("rank", F.lit(2))
    left = repeated_passages.without_repeats(clashing)
    assert left.columns == clashing.columns
    want = repeated_passages.without_repeats(docs)
    assert left.select(docs.columns).exceptAll(want).count() == 0 and left.where("_copy = 'mine' AND rank = 2").count() == docs.count()


def test_smaller_neighbours(draw=np.random.default_rng(3)):
    for n in (0, 1, 2, 50, 400):
        values = draw.integers(0, 1 + n // 3, n)
        want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(n)]
        assert repeated_passages.previous_smaller(values).tolist() == want


def test_previous_factors_match_all_pairs(monkeypatch, draw=np.random.default_rng(4)):
    """Suffixes of a text of few letters; the runs that are sorted at once are small."""
    monkeypatch.setattr(repeated_passages, "SORTED", 40)
    text = draw.integers(97, 99, 700).astype(np.uint8)
    text[300:400] = text[100:200]
    places, document = np.arange(650), draw.integers(0, 9, 650)
    found = repeated_passages.has_previous_factor(text, places, document)
    windows = [text[p : p + repeated_passages.LENGTH].tobytes() for p in places]
    first = {}
    for window, d in zip(windows, document):
        first[window] = min(d, first.get(window, d))
    assert found.tolist() == [first[w] < d for w, d in zip(windows, document)] and found.any()


def test_mix_meets_the_targets(docs):
    found = source_mix.mix(docs, F.array("source")).collect()
    taken, target = {}, {}
    for r in found:
        taken[r["sources"][0]] = taken.get(r["sources"][0], 0) + r["taken"]
        target[r["sources"][0]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_flow_repeats_only_where_it_must():
    groups = {frozenset("a"): 10, frozenset("ab"): 10, frozenset("b"): 10}
    assert source_mix.route(groups, {"a": 15, "b": 15}) == {g: 10 for g in groups}
    assert sum(source_mix.route(groups, {"a": 40, "b": 0}).values()) == 40


def test_leaks_survive_edits(spark, docs):
    item = _text(40)
    edited = item.split()
    edited[7], edited[21] = "other", "words"
    del edited[30]
    more = docs.unionByName(spark.createDataFrame([_row(20, _text(50) + " " + " ".join(edited) + " " + _text(50))], SCHEMA))
    tests = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, _text(30))], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_leaks.leaks(more, tests).collect()] == [(20, 1)]
    assert benchmark_leaks.without_leaks(more, tests).count() == docs.count()


def test_leaks_find_heavily_edited_copies_beside_exact_ones(spark):
    item = _text(30).split()
    edited = [f"changed{k}" if k % 6 == 5 else w for k, w in enumerate(item)]
    docs = spark.createDataFrame([_row(k, " ".join([_text(50), *copy, _text(50)])) for k, copy in enumerate((item, edited, []))], SCHEMA)
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in benchmark_leaks.leaks(docs, tests).collect()) == [0, 1]


def test_leaks_of_items_that_share_an_id_or_have_none(spark):
    items = [_text(30) for _ in range(4)]
    docs = spark.createDataFrame([_row(k, f"{_text(20)} {item} {_text(20)}") for k, item in enumerate(items)], SCHEMA)
    tests = spark.createDataFrame(list(zip((1, 1, None, None), items, strict=True)), "item_id long, text string")
    found = benchmark_leaks.leaks(docs, tests).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (1, 1), (2, None), (3, None)]
    assert benchmark_leaks.without_leaks(docs, tests).isEmpty()


def test_licences_are_found_across_line_breaks(spark, docs):
    notice = 'Released under\nthe "MIT License".'
    found = licence_scan.licences(docs.unionByName(spark.createDataFrame([_row(20, _text(9) + "\n" + notice)], SCHEMA))).collect()
    assert [(r["doc_id"], r["licence"], r["first_word"], r["n_words"]) for r in found] == [(20, "MIT", 9, 5)]


def test_licences_of_one_family_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cc = "This work is licensed under a Creative Commons Attribution-{} License."
    bsd = licence_scan._BSD_START + "{}" + licence_scan._BSD_END.replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "REGENTS AND CONTRIBUTORS")
    notices = {
        "GPL-2.0": gnu.format("program", "General Public License", 2), "GPL-3.0": gnu.format("program", "General Public License", 3),
        "LGPL-2.1": gnu.format("library", "Lesser General Public License", 2.1), "LGPL-3.0": gnu.format("program", "Lesser General Public License", 3),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", 3),
        "CC-BY-NC-4.0": cc.format("NonCommercial 4.0 International"), "CC-BY-ND-4.0": cc.format("NoDerivatives 4.0 International"),
        "CC-BY-NC-SA-3.0": cc.format("NonCommercial-ShareAlike 3.0 Unported"), "CC-BY-SA-3.0": cc.format("ShareAlike 3.0 United States"),
        "CC0-1.0": "To the extent possible under law, the authors have waived all copyright and related or neighboring rights to this work.",
        "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format(licence_scan._BSD_NAMES),
    }
    docs = spark.createDataFrame([_row(k, f"{_text(20)}\n{notice}\n{_text(20)}") for k, notice in enumerate(notices.values())], SCHEMA)
    found = sorted((r["doc_id"], r["licence"]) for r in licence_scan.licences(docs).collect())
    assert found == list(enumerate(notices))


@pytest.mark.parametrize(("text", "licence"), [
    ("// SPDX-License-Identifier: MIT\nint main", "MIT"),
    ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("/* SPDX-License-Identifier: BSD-3-Clause */", "BSD-3-Clause"),
    ("This plugin is licensed under the GPL v2 and maintained by volunteers", "GPL-2.0"),
    ("Name: tool\nLicense: GPLv3\nSummary: a tool", "GPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright (C) 2007", "GPL-3.0"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999", "LGPL-2.1"),
    ("Altered. " + licence_scan._ZLIB.replace("authors", "author"), "Zlib"),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file)", "BSL-1.0"),
    (licence_scan._BOOST, "BSL-1.0"),
    ("Text. " + licence_scan._EPL.format(version="2.0"), "EPL-2.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike License.", "CC-BY-SA"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("The driver needs a license to drive; MIT is a university", None),
])
def test_short_forms_and_further_licences(text, licence):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    found = [name for out in licence_scan._scan(licence_scan.TEMPLATES)([batch]) for name in out.column("licence").to_pylist()]
    assert found == ([licence] if licence else [])


def test_licences_of_similar_wording_stand_side_by_side(spark):
    text = (
        "This work is licensed under the GNU General Public License, version 2. "
        "This project is licensed under the GNU General Public License, version 3."
    )
    found = licence_scan.licences(spark.createDataFrame([_row(1, text)], SCHEMA)).collect()
    assert [(r["licence"], r["first_word"]) for r in found] == [("GPL-2.0", 0), ("GPL-3.0", 14)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", ""),
        ("<nav>Menu</nav><article><h1>A &amp; B</h1><p>One<br>two  <b>three</b></p><script>x('</p>')</script></article><footer>F</footer>", "A & B\nOne two three"),
        ("<article><p>Text of the page</p><div class='comments'><p>Nice one</p></div></article>", "Text of the page"),
        ("<article><p>Cut off in a ta<", "Cut off in a ta"),
        ("<div class='with-sidebar'><article><p>Short text</p></article><div class='sidebar'><p>Latest</p></div></div>", "Short text"),
        ("<article class='post category-social'><h1>Title</h1><p>Short text</p></article><p>Imprint</p>", "Title\nShort text"),
        ("<div id='search-page'><main><p>Short text</p></main></div>", "Short text"),
        (f"<div class='notice'><h1>Title</h1><p>{'long text ' * 30}</p></div><div class='ad'><p>Buy</p></div>", "Title\n" + ("long text " * 30).strip()),
        (f"<article><p>{'long text ' * 60}</p></article><ol class='comments'><li><article class='comment-body'><p>{'I agree ' * 30}</p></article></li></ol>", ("long text " * 60).strip()),
    ],
)
def test_main_text(html, text):
    assert page_text.main_text(html) == text


SHORT = [f"Short paragraph {k}." for k in range(40)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<nav><a href='/'>Home</a></nav><h1>Title</h1><p>One short line.</p><footer>Imprint</footer>", "Title\nOne short line."),
        ("<div class='ad'>Buy</div><p>Hi.</p><div class='ad'>Buy</div>", "Hi."),
        ("".join(f"<p>{t}</p>" for t in SHORT), "\n".join(SHORT)),
        ("<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul><h1>News</h1><p>Rain fell.</p><form><p>Sign up now</p></form>", "News\nRain fell."),
    ],
)
def test_plain_pages_keep_their_text(html, text):
    """No article or main element says where the text is."""
    assert page_text.main_text(f"<html><body>{html}</body></html>") == text


def test_time_grows_with_the_page():
    """A page of 50,000 blocks, some of them adverts, takes seconds."""
    blocks = ["<div class='ad'><a href='/'>Buy now</a></div>" if k % 3 == 0 else f"<p>{'word ' * (k % 90)}end</p>" for k in range(50_000)]
    start = time.monotonic()
    assert len(page_text.main_text("".join(blocks)).split("\n")) == sum("<p>" in b for b in blocks)
    assert time.monotonic() - start < 20


def test_cut_is_the_smallest(draw=random.Random(5)):
    """Against all labellings of small networks; of equal cuts, the one with the least content."""
    for _ in range(150):
        n = draw.randint(1, 7)
        capacities = [(draw.randint(0, 9), draw.randint(0, 9)) for _ in range(n)]
        edges = [(draw.randrange(n), draw.randrange(n), draw.randint(1, 3)) for _ in range(draw.randint(0, 9))]
        edges = [e for e in edges if e[0] != e[1]]

        def cost(keep):
            own = sum(b if k else c for k, (c, b) in zip(keep, capacities))
            return own + sum(c for a, b, c in edges if keep[a] != keep[b]), sum(keep)

        best = min(itertools.product([False, True], repeat=n), key=cost)
        assert tuple(page_text.min_cut(capacities, edges)) == best


def _counted(texts):
    """Counts of tokens and of pairs with the token before; None ends a text and stands before its first word."""
    alone, pairs = Counter(), Counter()
    for text in texts:
        tokens = [*_words(text), None]
        alone.update(tokens)
        pairs.update(zip([None, *tokens], tokens))
    return alone, pairs


@pytest.mark.parametrize("common_share", [2**-20, 2**-6, 1.0])
def test_language_model_matches_plain_counts(docs, rows, monkeypatch, common_share):
    """Wherever a pair's count is held, with every worker or in a part, the score is the same."""
    monkeypatch.setattr(language_model, "COMMON_SHARE", common_share)
    found = {(r["doc_id"], r["n_tokens"]): r for r in language_model.scores(docs, F.coalesce(F.col("doc_id") == 4, F.lit(False))).collect()}
    alone, pairs = _counted(row[1] for row in rows if row[0] != 4)
    total = sum(alone.values())
    smoothed = total + 0.1 * (len(alone) + 1)
    step, prior = language_model.STEP, language_model.PRIOR

    def probability(before, word):
        n = pairs[before, word]
        held = step ** np.floor(np.log(n) / np.log(step) + 1e-9) if n else 0
        return (held + prior * (alone[word] + 0.1) / smoothed) / (alone[before] + prior)

    for row in rows:
        tokens = [*_words(row[1]), None]
        r = found[row[0], len(tokens)]
        assert (r["train_tokens"], r["n_known"]) == (total, sum(w in alone for w in tokens))
        assert r["base_score"] == pytest.approx(sum(np.log10((alone[w] + 0.1) / smoothed) for w in tokens))
        # A false hit of the filter, about one in a thousand probes, can only raise a score, and mostly by less than one.
        expected = sum(np.log10(probability(*pair)) for pair in zip([None, *tokens], tokens))
        assert expected - 1e-6 <= r["score"] <= expected + 1 + 0.002 * len(tokens)


def test_texts_that_occur_twice_are_likelier(spark):
    texts = [_text(60) for _ in range(60)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts + texts[:30])], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] - r["base_score"] for r in language_model.scores(docs, F.lit(False)).collect()}
    assert min(found[k] for k in range(30)) > max(found[k] for k in range(30, 60))


def test_nearest_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[50:80] = vectors[49]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [1.0], "x"), (None, [1.0] * 8, "x"), rows[5]]
    found = nearest_vectors.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, node string"), F.col("vec_id") % 49 == 0)
    hits = 0
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    for q in range(0, 300, 49):
        d = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        d[q] = np.inf
        hits += sum(got[q, k + 1] == v for k, v in enumerate(np.lexsort((np.arange(300), d))[:10]))
    assert hits >= 0.9 * 70


def test_models_learn_and_take_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label in ((toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")):
        known = job(spark, folder).where("held_out").join(labels, "doc_id").select(label, "score").toPandas()
        good, other = (known.loc[known[label] == k, "score"].to_numpy() for k in (1, 0))
        assert (good[:, None] > other).mean() + (good[:, None] == other).mean() / 2 > 0.75
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert toxicity.toxicity(docs, labels.limit(0)).where("score > 0.01").isEmpty()
    assert quality.quality(docs.limit(0), labels).isEmpty()


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (
        near_duplicates.near_duplicates(none), repeated_passages.passage_report(none), source_mix.mix(none, F.array("source")),
        licence_scan.licences(none), language_model.scores(none, F.lit(False)),
    ):
        assert made.isEmpty()
