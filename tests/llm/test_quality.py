"""Counts against a plain reading of their definitions; verdicts against held labels."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from sievekit.llm import quality


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    inside = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:k] for k, x in enumerate(lines)), len(inside)


def test_counts():
    draw = random.Random(1)
    texts = [None, "", " \n\t", "é ü|x\x85y\x1cz", "a b c d e f g h " * 3]
    texts += ["".join(draw.choices(["a", "b", " ", "\n", "#", "é", " a b\n"], k=draw.randint(1, 200))) for _ in range(200)]
    assert [quality.measure(t)[:5] for t in texts] == [plain_counts(t) for t in texts]


def test_estimates_recover_rule_accuracies():
    """Two rules that each catch another kind of bad text, and err on some good ones."""
    draw = np.random.default_rng(1)
    likely = np.array([[[0.9, 0.05, 0.05], [0.02, 0.9, 0.08], [0.005, 0.9, 0.095]], [[0.05, 0.8, 0.15], [0.85, 0.1, 0.05], [0.008, 0.9, 0.092]], [[0.6, 0.2, 0.2], [0.5, 0.3, 0.2], [0.005, 0.95, 0.045]]])
    kind = draw.choice(3, 60_000, p=[0.1, 0.1, 0.8])
    votes = np.zeros((len(kind), 3), np.int64)
    for rule in range(3):
        for k in range(3):
            votes[kind == k, rule] = draw.choice(3, (kind == k).sum(), p=likely[rule, k])
    kinds, n = np.unique(votes, axis=0, return_counts=True)
    prior, table = quality.estimate(kinds, n.astype(float))
    assert abs(prior[-1] - 0.8) < 0.03
    assert np.abs(table[:, -1] - likely[:, -1]).max() < 0.03


def test_verdicts_agree_with_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    found = quality.score_documents(docs).where("n_words >= 20").join(labels.where("quality is not null"), "doc_id")
    found = found.select((labels["quality"] == 1).alias("good"), "kept").groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = dict(map(tuple, found))
    assert share[True] > 0.98
    assert share[False] < 0.2


def test_odd_rows(spark):
    rows = [(None, "word " * 30, 1), (1, None, 1), (1, "", 2), (2, "one two", None)]
    got = quality.score_documents(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.base_failed, r.kept) for r in got) == [("1", 0, True, False), ("1", 0, True, False), ("2", 2, True, False), ("None", 30, True, False)]
    assert quality.score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
