"""Benchmark search against brute force and on planted passages."""

from __future__ import annotations

import os
import random

import numpy as np

from sievekit.llm import decontamination as dc


def plain_common(a: list[int], b: list[int]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for k, y in enumerate(b, 1):
            before, row[k] = row[k], before + 1 if x == y else max(row[k], row[k - 1])
    return row[-1]


def test_common_subsequence():
    draw = random.Random(1)
    for _ in range(300):
        a, b = ([draw.randrange(6) for _ in range(draw.randint(1, 90))] for _ in range(2))
        assert dc.common_in_order(np.array(a), np.array(b)) == plain_common(a, b)


def test_finds_every_item_that_occurs_word_for_word(spark, data_dir):
    docs, benchmark = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("documents", "benchmark"))
    items = {r.item_id: f" {' '.join(dc.words_of(r.text))} " for r in benchmark.collect()}
    want = {(r.doc_id, i) for r in docs.collect() for text in [f" {' '.join(dc.words_of(r.text))} "] for i, item in items.items() if item in text}
    got = {(r.doc_id, r.item_id): r.similarity for r in dc.find_leaks(docs, benchmark).collect()}
    assert want
    assert want <= set(got)
    assert all(got[k] >= dc.PARAPHRASE for k in got)
    assert len(got) <= len(want) + 2


def test_paraphrases_need_the_answer(spark):
    draw = random.Random(2)
    item = [f"word{k}" for k in range(30)]
    filler = lambda n: [f"other{draw.randrange(500)}" for _ in range(n)]
    changed = [w if k % 3 else f"new{k}" for k, w in enumerate(item)]
    light = [w if k % 8 else f"new{k}" for k, w in enumerate(item)]
    texts = [[*filler(200), *changed, *filler(90)], [*filler(200), *changed, "forty", "two"], [*filler(10), *light], filler(300), item[:9]]
    docs = [(k, " ".join(t), "clash") for k, t in enumerate(texts)] + [(9, None, None), (None, " ".join(item), ""), (9, "", "")]
    docs += [(100 + k, " ".join([*filler(50), *draw.sample(item, 4)]), None) for k in range(300)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, " ".join(item), "forty two"), (2, None, None), (3, "", "x")], "item_id long, text string, answer string")
    assert sorted((str(r.doc_id), r.item_id) for r in dc.find_leaks(docs, benchmark).collect()) == [("1", 1), ("2", 1), ("None", 1)]
    clean = dc.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [0, 3, 4, 9, 9, *range(100, 400)]
    assert dc.find_leaks(docs.where("false"), benchmark).collect() == []
    assert dc.find_leaks(docs, benchmark.where("false")).collect() == []


def test_recall_against_brute_force_when_fitted_on_few_passages(spark, data_dir, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    texts = {r.doc_id: dc.words_of(r.text) for r in docs.collect()}
    draw = random.Random(6)
    items = []
    for k, source in enumerate(draw.sample(sorted(i for i, words in texts.items() if len(words) > 60), 80)):
        start = draw.randrange(len(texts[source]) - 40)
        words = texts[source][start : start + 40]
        # made up for the test: up to three words in ten are replaced
        changed = set(draw.sample(range(40), 4 * (k % 4)))
        items.append((k, [f"new{i}" if i in changed else w for i, w in enumerate(words)], [w for i, w in enumerate(words) if i not in changed][:2]))
    monkeypatch.setattr(dc, "FITTED_PASSAGES", 500)
    benchmark = spark.createDataFrame([(k, " ".join(words), " ".join(answer)) for k, words, answer in items], "item_id long, text string, answer string")
    got = {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, benchmark).collect()}
    # with no least overlap, every passage is compared with every item
    monkeypatch.setattr(dc, "MIN_OVERLAP", -np.inf)
    index = dc.LatentIndex(items)
    size = len(index.vocabulary) + 1
    index.weigh(np.ones(size), 10)
    index.project(np.ones((size, 1)), np.ones(1))
    want = {(i, leak[0]) for i, words in texts.items() for leak in index.leaks(index.encode(words))}
    assert len(want) >= 80
    assert len(want & got) >= 0.9 * len(want)
