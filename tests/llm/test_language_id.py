"""Language models: estimates against a direct calculation, held-out accuracy, odd rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from sievekit.llm import language_id as lid

WORDS = {"en": "the cat sat on the mat with the other cats and this is that".split(), "fr": "le chat est sur la table avec les autres chats et ceci une".split()}
draw = random.Random(1)
ROWS = [(k, " ".join(draw.choices(WORDS[lang], k=12)), lang) for k, lang in enumerate(["en", "fr"] * 80)]


def test_probabilities_sum_to_one_and_follow_the_formula():
    words = {"ab": 3, "abb": 1, "ba": 2}
    counts = {}
    for word, n in words.items():
        padded = "    " + word + " "
        for i in range(len(word) + 1):
            counts[padded[i : i + 5]] = counts.get(padded[i : i + 5], 0) + n
    models = lid.LanguageModels.from_counts(np.array(["x"] * len(counts)), list(counts), np.array(list(counts.values())))

    def p(gram: str) -> float:
        """The formula, by plain counting over the listed n-grams."""
        if not gram:
            return 1 / (len(set("ab ")) + 1)
        table = {g: float(n) for g, n in counts.items()}
        for size in range(4, len(gram) - 1, -1):
            table = {g[-size:]: float(len({h for h in table if h[-size:] == g[-size:]})) for g in table}
        same = {g: n for g, n in table.items() if g[:-1] == gram[:-1]}
        if not same:
            return p(gram[1:])
        total = sum(same.values())
        return max(same.get(gram, 0) - lid.DISCOUNT, 0) / total + lid.DISCOUNT * len(same) / total * p(gram[1:])

    for word in ("ab", "ba", "bbb", "a", "zab"):
        padded = "    " + word + " "
        want = sum(math.log(p(padded[i : i + 5])) for i in range(len(word) + 1))
        assert abs(models.word_scores([word])[0, 0] - want) < 1e-4


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    got = lid.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, kept = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int"))).first()
    assert right > 0.98
    assert kept > 0.99


def test_odd_rows_and_other_columns(spark):
    odd = [(None, "the cat", "en"), (901, None, None), (902, "", "fr"), (903, "123 ... ²", "en"), (904, "the mat " * 30_000, None), (904, "the mat", None)]
    docs = spark.createDataFrame([(d, t, g, "clash") for d, t, g in [*ROWS, *odd]], "doc_id long, text string, lang string, _language string")
    got = lid.identify_languages(docs).collect()
    assert len(got) == len(ROWS) + len(odd)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[k].lang_pred for k in (None, 901, 902, 903, 904)] == ["en", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got)
    kept = lid.keep_identified(docs, lid.fit(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.lang_pred != "und"}


def test_letters_of_no_known_language_are_rejected(spark):
    models = lid.fit(spark.createDataFrame(ROWS, "doc_id long, text string, lang string"))
    assert models.predict(["xqzjvkw wqxzkj vvqqx zzkxq jjqwx " * 5, "the cat"])[2].tolist() == [True, False]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score, r.rejected) for r in lid.identify_languages(docs).collect()] == [("und", 0.0, True)]
    assert lid.identify_languages(docs.where("false")).collect() == []
