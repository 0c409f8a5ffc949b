"""Active-learning selection: uncertainty scores, query lists and pseudo-labels.

Inputs are a pool table (``sample_id``, ``label_json``, ``embedding`` ...) and
a scores table with one row per sample, round and stochastic pass holding a
10-class probability array.  Everything is a native Column expression plus a
top-k, so each query is one scan of the scores, one join and a
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.functions import labels as L
from sievekit.functions import probs as P
from sievekit.functions.hashing import hash_key
from sievekit.operators.ranking import positions, top_k

N_CLASSES = 10


def unlabelled(pool: DataFrame) -> DataFrame:
    """Distinct ``sample_id`` of pool rows without a label."""
    return pool.filter(F.col("label_json").isNull()).select("sample_id").distinct()


def latest_round(scores: DataFrame) -> int | None:
    """The highest round present in the scores table (a single scalar)."""
    return scores.agg(F.max("round")).first()[0]


def round_passes(scores: DataFrame, round_no: int | None = None, pass_id: int | None = None) -> DataFrame:
    """Valid probability rows of one round: repeated rows once, 10 non-null values.

    ``round_no`` defaults to the highest round; ``pass_id`` selects one pass.
    """
    if round_no is None:
        round_no = latest_round(scores)
    rows = scores.filter(F.col("round") == F.lit(round_no))
    if pass_id is not None:
        rows = rows.filter(F.col("pass_id") == F.lit(pass_id))
    rows = rows.distinct()
    return rows.filter(P.is_complete("probs", N_CLASSES))


def single_pass(scores: DataFrame, round_no: int | None = None) -> DataFrame:
    """Pass 0 of the highest round: ``sample_id, probs, loss_score``."""
    return round_passes(scores, round_no, 0).select("sample_id", "probs", "loss_score")


def pass_stack(scores: DataFrame, round_no: int | None = None) -> DataFrame:
    """All valid passes of a round gathered per sample (at most one row per pass)."""
    rows = round_passes(scores, round_no)
    return rows.groupBy("sample_id").agg(
        F.sort_array(F.collect_list(F.struct("pass_id", "probs"))).alias("passes"),
    ).select(
        "sample_id",
        F.transform("passes", lambda s: s["probs"]).alias("stack"),
        F.size("passes").cast("int").alias("n_passes"),
    )


def ranked_query(scored: DataFrame, score_col: str, n: int, largest: bool) -> DataFrame:
    """The ``n`` best rows by ``score_col`` (ties by ascending sample_id), ranked from 1."""
    order = F.col(score_col).desc() if largest else F.col(score_col).asc()
    return top_k(scored, n, [order, F.col("sample_id").asc()])


def uncertainty_query(pool: DataFrame, scores: DataFrame, method: str, n: int = 1000) -> DataFrame:
    """Single-pass uncertainty sampling over unlabelled samples.

    ``method`` is ``least_confidence`` (smallest top probability), ``margin``
    (smallest gap between the two top probabilities) or ``entropy`` (largest).
    """
    probs = single_pass(scores)
    cand = unlabelled(pool).join(probs, "sample_id")
    if method == "least_confidence":
        scored, largest = cand.select("sample_id", P.top_prob("probs").alias("score")), False
    elif method == "margin":
        scored, largest = cand.select("sample_id", P.margin("probs").alias("score")), False
    elif method == "entropy":
        scored, largest = cand.select("sample_id", P.entropy("probs").alias("score")), True
    else:
        raise ValueError(f"unknown uncertainty method {method!r}")
    return ranked_query(scored, "score", n, largest).select("sample_id", "score", "rank")


def dropout_query(pool: DataFrame, scores: DataFrame, n: int = 1000) -> DataFrame:
    """Entropy of the probabilities averaged over the stochastic passes."""
    stacked = unlabelled(pool).join(pass_stack(scores), "sample_id")
    scored = stacked.select(
        "sample_id", "n_passes", P.entropy(P.element_mean("stack", N_CLASSES)).alias("score")
    )
    return ranked_query(scored, "score", n, True).select("sample_id", "n_passes", "score", "rank")


def bald_query(pool: DataFrame, scores: DataFrame, n: int = 1000) -> DataFrame:
    """Mutual information: entropy of the mean minus the mean of pass entropies."""
    stacked = unlabelled(pool).join(pass_stack(scores), "sample_id")
    mean_entropy = F.aggregate(F.transform("stack", lambda p: P.entropy(p)), F.lit(0.0), lambda a, x: a + x) / F.size(
        "stack"
    )
    scored = stacked.select(
        "sample_id", (P.entropy(P.element_mean("stack", N_CLASSES)) - mean_entropy).alias("score")
    )
    return ranked_query(scored, "score", n, True).select("sample_id", "score", "rank")


def mean_std_query(pool: DataFrame, scores: DataFrame, n: int = 1000) -> DataFrame:
    """Class-mean of the population standard deviation across passes."""
    stacked = unlabelled(pool).join(pass_stack(scores), "sample_id")
    k = F.size("stack")

    def class_std(i):
        mean = F.aggregate("stack", F.lit(0.0), lambda a, row: a + row[i]) / k
        var = F.aggregate("stack", F.lit(0.0), lambda a, row: a + (row[i] - mean) * (row[i] - mean)) / k
        return F.sqrt(var)

    stds = F.transform(F.sequence(F.lit(0), F.lit(N_CLASSES - 1)), class_std)
    scored = stacked.select(
        "sample_id", (F.aggregate(stds, F.lit(0.0), lambda a, x: a + x) / F.lit(float(N_CLASSES))).alias("score")
    )
    return ranked_query(scored, "score", n, True).select("sample_id", "score", "rank")


def random_query(pool: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """``n`` unlabelled samples drawn without replacement in seeded hash order."""
    cand = unlabelled(pool).withColumn("_h", hash_key(seed, "sample_id"))
    return cand.orderBy("_h", "sample_id").limit(n).select("sample_id")


def waal_query(pool: DataFrame, scores: DataFrame, n: int = 1000, weight: float = 10.0) -> DataFrame:
    """Lowest 0.5 * ||ln p||_2 + 0.5 * ||ln p||_1 - weight * discriminator score."""
    probs = single_pass(scores).filter(F.col("loss_score").isNotNull())
    cand = unlabelled(pool).join(probs, "sample_id")
    has_zero = F.exists("probs", lambda x: x <= 0)
    logs = F.transform("probs", lambda x: F.ln(x))
    l2 = F.sqrt(F.aggregate(logs, F.lit(0.0), lambda a, x: a + x * x))
    l1 = F.aggregate(logs, F.lit(0.0), lambda a, x: a - x)
    total = F.when(has_zero, F.lit(float("inf"))).otherwise(
        F.lit(0.5) * l2 + F.lit(0.5) * l1 - F.lit(weight) * F.col("loss_score")
    )
    scored = cand.select("sample_id", total.alias("total"))
    return ranked_query(scored, "total", n, False).select("sample_id", "total", "rank")


def ceal_round(pool: DataFrame, scores: DataFrame, n: int = 1000, delta0: float = 5e-5, decay: float = 3.3e-7) -> DataFrame:
    """Query the ``n`` most uncertain samples and pseudo-label very certain ones.

    The certainty threshold shrinks with the round: delta = delta0 - decay * round.
    """
    round_no = latest_round(scores)
    delta = delta0 - decay * round_no
    probs = single_pass(scores, round_no)
    cand = unlabelled(pool).join(probs, "sample_id").select(
        "sample_id", P.entropy("probs").alias("entropy"), P.argmax("probs").alias("cls")
    )
    queried = ranked_query(cand, "entropy", n, True).select("sample_id", "entropy")
    query_rows = queried.select(
        "sample_id", "entropy", F.lit("query").alias("status"), F.lit(None).cast("int").alias("pseudo_class")
    )
    pseudo = (
        cand.join(queried.select("sample_id"), "sample_id", "left_anti")
        .filter(F.col("entropy") < F.lit(delta))
        .select("sample_id", "entropy", F.lit("pseudo").alias("status"), F.col("cls").alias("pseudo_class"))
    )
    return query_rows.unionByName(pseudo).withColumn("delta", F.lit(delta))


def labelled_truth(pool: DataFrame, categories: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Labelled samples whose first annotation names one of the first ``n_classes`` categories.

    ``truth`` is the category id minus one.  The category table is tiny and
    fixed, so it is broadcast.
    """
    names = categories.filter(F.col("category_id").between(1, n_classes)).select(
        F.col("name").alias("_first"), (F.col("category_id") - 1).cast("int").alias("truth")
    )
    first = pool.select("sample_id", L.first_class("label_json").alias("_first")).filter(F.col("_first").isNotNull())
    return first.join(F.broadcast(names), "_first").select("sample_id", "truth").distinct()


def calibrate_threshold(
    conf_truth: DataFrame, accuracy: float = 0.8, skip_share: float = 0.1, default: float = 0.99
) -> DataFrame:
    """Confidence above which predictions reach ``accuracy``: one row ``n_labelled, theta``.

    ``conf_truth`` has ``sample_id, conf, correct`` (0/1).  Rows are put in
    ascending confidence order with a distributed prefix scan; the accuracy of
    the suffix starting at position i is (total correct - correct before i) /
    (N - i).  The first position after the skipped share whose suffix reaches
    ``accuracy`` gives theta; without one theta is ``default``.
    """
    totals = conf_truth.agg(F.count(F.lit(1)).alias("n"), F.sum("correct").alias("ok")).first()
    n, ok = int(totals["n"]), int(totals["ok"] or 0)
    skip = int(n * skip_share)
    placed = positions(
        conf_truth, [F.col("conf").asc(), F.col("sample_id").asc()], name="_pos", running={"_ok_upto": F.col("correct")}
    )
    i = F.col("_pos") - 1
    suffix_ok = F.lit(ok) - F.col("_ok_upto") + F.col("correct")
    suffix_n = F.lit(n) - i
    eligible = placed.filter((i >= skip + 1) & (i <= n - 1) & (suffix_ok >= F.lit(accuracy) * suffix_n))
    return eligible.agg(F.min_by("conf", "_pos").alias("_hit")).select(
        F.lit(n).cast("long").alias("n_labelled"), F.coalesce("_hit", F.lit(default)).alias("theta")
    )
