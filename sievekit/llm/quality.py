"""Document quality from rules that vote, weighed by how reliable they turn out to be.

No rule decides alone.  Each one votes that a text is good or bad, or abstains;
expectation-maximisation over all documents that pass two plain limits estimates how
often each vote falls on good texts and on each kind of bad ones, and a text is kept
if its votes make it more likely good than bad.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm.batches import small_batches
from sievekit.session import cut_lineage, ship_package
from sievekit.sources.tables import load

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = string.punctuation.encode()
REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct", "n_bare")
BAD, GOOD, ABSTAINS = 0, 1, 2
#: A rule calls at most this share of good texts bad, and at least that share of the bad texts of its kind.
MOST_FALSE_ALARMS, LEAST_CATCH = 0.01, 0.5
#: For each rule a share and its limits: good up to the first, bad from the second on, else the rule abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.2),
    "repeated_words": ("n_repeat_words / n_words", 0.1, 0.3),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 10)", 0.1, 0.3),
    "capitals": ("n_upper / n_words", 0.1, 0.4),
    "words_without_letters": ("n_bare / n_words", 0.05, 0.2),
    "one_word_over_and_over": ("1 - least(n_distinct, 200) / least(n_words, 200)", 0.6, 0.75),
    "word_length": ("abs(word_chars / n_words - 6)", 3.0, 6.0),
}


def repeated_words(ids: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` (a power of two) which occurs twice or more."""
    names, span = ids, 1
    while span < window:
        if len(names) <= span:
            return 0
        pairs = names[:-span].astype(np.int64) * (int(names.max()) + 1) + names[span:]
        kinds, names = np.unique(pairs, return_inverse=True)
        if len(kinds) == len(pairs):
            return 0
        span *= 2
    twice = np.flatnonzero(np.bincount(names)[names] > 1)
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[twice] += 1
    edges[twice + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The text's ``COUNTS``; words end at ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - len(data) + sum(map(len, words)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        len(lines),
        sum(w.isupper() and len(w) > 1 for w in words),
        len(known),
        sum(not w.strip(PUNCTUATION) for w in words),
    )


def add_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of each text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in small_batches(b)):
            counts = np.array([measure(t) for t in batch.column(1).to_pylist()], np.int64)
            yield pa.record_batch([batch.column(0), *(pa.array(c) for c in counts.T)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}")


def vote(rule: str) -> Column:
    share, good, bad = RULES[rule]
    value = F.expr(share)
    return F.when(F.col("n_words") == 0, ABSTAINS).when(value >= bad, BAD).when(value <= good, GOOD).otherwise(ABSTAINS)


def _bound(rows: np.ndarray, vote: int, least: float, most: float) -> None:
    """Move the chance of ``vote`` into its limits and scale the other votes to fit."""
    new = np.clip(rows[:, vote], least, most)
    rest = (1 - new) / np.maximum(1 - rows[:, vote], 1e-12)
    rows *= rest[:, None]
    rows[:, vote] = new


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the kinds of text, and how likely each kind gets each vote of each rule.

    ``votes`` has a row for every combination that occurs and ``counts`` its
    documents.  Bad texts are bad in different ways, so there is one kind of them
    for each rule; the last kind is good.  It starts from texts without a bad vote
    as good and the others as the kinds of their bad votes, and adds one made-up
    document to every cell, so that no vote is ever impossible.  Votes of a single
    rule cannot tell its errors from its catches; ``MOST_FALSE_ALARMS`` and
    ``LEAST_CATCH`` say how far a rule is trusted then.
    """
    bad = (votes == BAD).astype(float)
    clean = ~bad.any(1)
    share = np.column_stack([0.95 * bad / np.maximum(bad.sum(1, keepdims=True), 1), np.full(len(votes), 0.05)])
    share[clean] = [0.05 / bad.shape[1]] * bad.shape[1] + [0.95]
    for _ in range(rounds):
        weight = (share * counts[:, None]).T
        prior = (weight.sum(1) + 1) / (counts.sum() + len(weight))
        table = np.array([[np.bincount(v, w, 3) + 1 for w in weight] for v in votes.T])
        table = table / table.sum(2, keepdims=True)
        _bound(table[:, -1], BAD, 0, MOST_FALSE_ALARMS)
        for r in range(votes.shape[1]):
            _bound(table[r, r][None], BAD, LEAST_CATCH, 1)
        chance = np.log(prior) + sum(np.log(t[:, v]).T for t, v in zip(table, votes.T))
        chance = np.exp(chance - chance.max(1, keepdims=True))
        before, share = share, chance / chance.sum(1, keepdims=True)
        if not len(votes) or np.abs(share - before).max() < 1e-9:
            break
    return prior, table


def score_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 20 words, or over 30 % of them in
    repeated runs), ``kept`` and ``quality``, the probability that the text is good.
    Null texts count as empty and fail.  At most three to the power of the number of
    rules combinations of votes reach the driver, whatever the number of documents.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = cut_lineage(add_counts(docs).withColumn("base_failed", failed))
    votes = {f"v_{r}": vote(r) for r in RULES}
    table = counted.where("not base_failed").select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).agg(F.count(F.lit(1)).alias("n")).orderBy(*votes).collect()
    prior, shares = estimate(np.array([r[:-1] for r in table], np.int64).reshape(-1, len(RULES)), np.array([r.n for r in table], float))
    chances = [
        F.exp(reduce(Column.__add__, [F.element_at(F.array(*[F.lit(float(np.log(x))) for x in rule[kind]]), v + 1) for rule, v in zip(shares, votes.values())], F.lit(float(np.log(prior[kind])))))
        for kind in range(len(prior))
    ]
    rows = counted.withColumn("quality", chances[-1] / reduce(Column.__add__, chances))
    return rows.select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.col("quality") > 0.5)).alias("kept"), "quality")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every text in the ``documents`` table."""
    return score_documents(load(spark, root, "documents", ["doc_id", "text"]))
