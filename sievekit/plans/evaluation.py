"""Classifier evaluation, ensembling and embedding jobs on the sample pool and stored scores."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievekit.functions import labels as L
from sievekit.functions import probs as P
from sievekit.operators import active as A
from sievekit.sources.tables import load

N = A.N_CLASSES

# Largest number of class centroids kept inline in a query plan for nearest-centroid lookups.
CENTROID_LIMIT = 10_000


def _pool(spark, root, *cols):
    return load(spark, root, "pool", list(cols))


def _scores(spark, root):
    return load(spark, root, "scores", ["sample_id", "round", "pass_id", "probs", "loss_score"])


def _truth(spark, root) -> DataFrame:
    return A.labelled_truth(_pool(spark, root, "sample_id", "label_json"), load(spark, root, "categories"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class confusion counts, precision, recall and F1, with accuracy and macro F1."""
    rows = _truth(spark, root).join(A.single_pass(_scores(spark, root)), "sample_id").select(
        "truth", P.argmax("probs").alias("pred")
    )
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("truth") == F.col("pred")).cast("long")).alias("ok")).first()
    as_truth = rows.groupBy(F.col("truth").alias("cls")).agg(
        F.count(F.lit(1)).alias("support"), F.sum((F.col("truth") == F.col("pred")).cast("long")).alias("tp")
    )
    as_pred = rows.groupBy(F.col("pred").alias("cls")).agg(
        F.sum((F.col("truth") != F.col("pred")).cast("long")).alias("fp")
    )
    per = as_truth.join(as_pred, "cls", "full")
    tp, fp = F.coalesce("tp", F.lit(0)), F.coalesce("fp", F.lit(0))
    support = F.coalesce("support", F.lit(0))
    fn = support - tp
    per = per.select(
        F.col("cls").cast("int"), support.cast("long").alias("support"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"), fn.cast("long").alias("fn")
    )
    p = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    r = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    per = per.withColumns({"precision": p, "recall": r})
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1)
    acc = (total["ok"] or 0) / total["n"] if total["n"] else 0.0
    # one row per class (at most ten), so the macro mean is a tiny global window
    return per.withColumns({"accuracy": F.lit(acc), "macro_f1": F.avg("f1").over(Window.partitionBy())})


def roc_auc_ovo(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-one ROC AUC per class pair and its macro average.

    For each ordered pair (a, b) the Mann-Whitney statistic is computed from
    per-score counts of positives (truth a) and negatives (truth b), with
    ties counting one half.  Scores are grouped before ranking, so each pair
    orders at most its number of distinct scores.
    """
    rows = _truth(spark, root).join(A.single_pass(_scores(spark, root)), "sample_id").select("truth", "probs")
    present = sorted(r["truth"] for r in rows.select("truth").distinct().collect())
    others = F.array(*[F.lit(c) for c in present])
    # each sample takes part in the ordered pairs (its class, other) as a positive and (other, its class) as a negative
    pos = rows.select(F.col("truth").alias("a"), F.explode(F.filter(others, lambda o: o != F.col("truth"))).alias("b"), "probs").select(
        "a", "b", F.element_at("probs", F.col("a") + 1).alias("score"), F.lit(1).alias("is_pos")
    )
    neg = rows.select(F.col("truth").alias("b"), F.explode(F.filter(others, lambda o: o != F.col("truth"))).alias("a"), "probs").select(
        "a", "b", F.element_at("probs", F.col("a") + 1).alias("score"), F.lit(0).alias("is_pos")
    )
    both = pos.unionByName(neg)
    per_score = both.groupBy("a", "b", "score").agg(F.sum("is_pos").alias("np"), F.sum(1 - F.col("is_pos")).alias("nn"))
    w = Window.partitionBy("a", "b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("below", F.coalesce(F.sum("nn").over(w), F.lit(0)))
    directed = per_score.groupBy("a", "b").agg(
        F.sum(F.col("np") * (F.col("below") + 0.5 * F.col("nn"))).alias("u"), F.sum("np").alias("n_pos"), F.sum("nn").alias("n_neg")
    ).withColumn("auc", F.col("u") / (F.col("n_pos") * F.col("n_neg")))
    fwd = directed.filter(F.col("a") < F.col("b")).select(F.col("a").alias("class_a"), F.col("b").alias("class_b"), F.col("auc").alias("_ab"), F.col("n_pos").alias("n_a"), F.col("n_neg").alias("n_b"))
    back = directed.filter(F.col("a") > F.col("b")).select(F.col("b").alias("class_a"), F.col("a").alias("class_b"), F.col("auc").alias("_ba"))
    pairs = fwd.join(back, ["class_a", "class_b"]).select(
        F.col("class_a").cast("int"), F.col("class_b").cast("int"), F.col("n_a").cast("long"), F.col("n_b").cast("long"),
        ((F.col("_ab") + F.col("_ba")) / 2).alias("pair_auc"),
    )
    # at most 45 pair rows
    return pairs.withColumn("macro_auc", F.avg("pair_auc").over(Window.partitionBy()))


def probability_loss(spark: SparkSession, root: str, alpha: float = 0.25, gamma: float = 1.5) -> DataFrame:
    """Log loss and focal loss of every scoring pass on labelled samples."""
    passes = A.round_passes(_scores(spark, root)).select("sample_id", "pass_id", "probs")
    rows = _truth(spark, root).join(passes, "sample_id")
    pt = F.element_at(P.clip_normalise("probs"), F.col("truth") + 1)
    return rows.groupBy("pass_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-F.ln(pt)).alias("log_loss"),
        F.avg(-F.lit(alpha) * F.pow(1 - pt, gamma) * F.ln(pt)).alias("focal_loss"),
    ).select(F.col("pass_id").cast("int"), "n", "log_loss", "focal_loss")


def blend_passes(spark: SparkSession, root: str) -> DataFrame:
    """Soft voting (mean probabilities) and hard voting (majority class) over the scoring passes."""
    stacked = A.pass_stack(_scores(spark, root))
    mean_p = P.element_mean("stack", N)
    votes = F.transform("stack", lambda p: P.argmax(p))
    counts = F.transform(F.sequence(F.lit(0), F.lit(N - 1)), lambda c: F.size(F.filter(votes, lambda v: v == c)))
    return stacked.select(
        "sample_id",
        F.col("n_passes").cast("int").alias("n_members"),
        mean_p.alias("mean_p"),
        P.argmax(mean_p).alias("soft_class"),
        P.argmax(counts.cast("array<double>")).alias("hard_class"),
    )


def greedy_ensemble(spark: SparkSession, root: str, size: int = 5, eps: float = 1e-15) -> DataFrame:
    """Forward selection with replacement over the passes, minimising log loss; weights are pick shares."""
    passes = A.round_passes(_scores(spark, root)).select("sample_id", "pass_id", "probs")
    wide = passes.groupBy("sample_id").agg(
        *[F.max(F.when(F.col("pass_id") == k, F.col("probs"))).alias(f"p{k}") for k in range(5)]
    ).dropna()
    rows = _truth(spark, root).join(wide, "sample_id").cache()
    picks = [0] * 5

    def loss_of(counts: list[int]):
        total = sum(counts)
        mix = F.transform(
            F.sequence(F.lit(0), F.lit(N - 1)),
            lambda i: sum((F.col(f"p{k}")[i] * float(c) for k, c in enumerate(counts) if c), F.lit(0.0)) / float(total),
        )
        pt = F.element_at(P.clip_normalise(mix, eps), F.col("truth") + 1)
        return F.avg(-F.ln(pt))

    for _ in range(size):
        trials = []
        for k in range(5):
            c = list(picks)
            c[k] += 1
            trials.append(loss_of(c).alias(f"l{k}"))
        got = rows.agg(*trials).first()
        best = min(range(5), key=lambda k: (got[f"l{k}"], k))
        picks[best] += 1
    final = rows.agg(loss_of(picks).alias("l")).first()["l"]
    rows.unpersist()
    entries = F.array(*[F.struct(F.lit(k).alias("pass_id"), F.lit(picks[k]).alias("picks"), F.lit(picks[k] / size).alias("weight")) for k in range(5)])
    return wide.agg(F.count(F.lit(1)).alias("_n")).select(F.inline(entries)).select(
        F.col("pass_id").cast("int"), F.col("picks").cast("int"), F.col("weight").cast("double"), F.lit(final).cast("double").alias("final_loss")
    )


def score_density(spark: SparkSession, root: str, grid: int = 200, adjust: float = 0.01) -> DataFrame:
    """Gaussian kernel density of the true-class probability per class on a fixed grid."""
    rows = _truth(spark, root).join(A.single_pass(_scores(spark, root)), "sample_id").select(
        F.col("truth").alias("cls"), F.element_at("probs", F.col("truth") + 1).alias("v")
    )
    stats = rows.groupBy("cls").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.lit(adjust) * F.col("s") * F.pow(F.col("n"), -0.2))
    stats = stats.withColumns({"x0": F.col("lo") - 3 * F.col("h"), "x1": F.col("hi") + 3 * F.col("h")})
    # one row per class; broadcast to every value
    pts = rows.join(F.broadcast(stats), "cls").withColumn("grid_idx", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
    step = (F.col("x1") - F.col("x0")) / (grid - 1)
    x = F.when(F.col("grid_idx") == grid - 1, F.col("x1")).otherwise(F.col("grid_idx") * step + F.col("x0"))
    pts = pts.withColumn("x", x)
    kern = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    return pts.groupBy("cls", "grid_idx", "x").agg(F.avg(kern).alias("density")).select(
        F.col("cls").cast("int"), F.col("grid_idx").cast("int"), "x", "density"
    )


def _labelled_embeddings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pool = _pool(spark, root, "sample_id", "label_json", "embedding").distinct()
    emb = pool.select("sample_id", F.col("embedding").cast("array<double>").alias("e"), L.first_class("label_json").alias("class"))
    return emb, emb.filter(F.col("class").isNotNull())


def _centroids(labelled: DataFrame) -> DataFrame:
    dims = labelled.select("class", F.posexplode("e").alias("d", "x")).groupBy("class", "d").agg(F.avg("x").alias("m"))
    return dims.groupBy("class").agg(F.transform(F.array_sort(F.collect_list(F.struct("d", "m"))), lambda s: s["m"]).alias("c"))


def class_compactness(spark: SparkSession, root: str) -> DataFrame:
    """Mean Euclidean distance of labelled embeddings to their class centroid."""
    _, lab = _labelled_embeddings(spark, root)
    cen = _centroids(lab)
    dist = F.sqrt(F.aggregate(F.zip_with("e", "c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return lab.join(F.broadcast(cen), "class").groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.avg(dist).alias("mean_dist"))


def nearest_class_match(spark: SparkSession, root: str) -> DataFrame:
    """Most similar class centroid of every sample by cosine similarity, and whether labelled samples match their class."""
    emb, lab = _labelled_embeddings(spark, root)
    cen = sorted(((r["class"], r["c"]) for r in _centroids(lab).collect()), key=lambda t: t[0].encode("utf-8"))
    if len(cen) > CENTROID_LIMIT:
        raise ValueError("too many classes for an inline centroid table")
    names = F.array(*[F.lit(c) for c, _ in cen])
    vecs = [np.asarray(v, dtype=float) for _, v in cen]
    norm_e = F.sqrt(F.aggregate("e", F.lit(0.0), lambda s, x: s + x * x))
    cos = F.array(
        *[
            F.aggregate(F.zip_with("e", F.array(*[F.lit(float(x)) for x in v]), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
            / (norm_e * F.lit(float(np.linalg.norm(v))))
            for v in vecs
        ]
    )
    out = emb.withColumns({"_cos": cos}).select(
        "sample_id", "class", F.element_at(names, F.array_position("_cos", F.array_max("_cos")).cast("int")).alias("match"), F.array_max("_cos").alias("cosine")
    )
    return out.select("sample_id", "match", "cosine", F.when(F.col("class").isNotNull(), F.col("match") == F.col("class")).alias("correct"))


def prediction_columns(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Argmax class and name, its probability, and the multilabel classes above the threshold."""
    cats = load(spark, root, "categories").select((F.col("category_id") - 1).cast("int").alias("pred"), F.col("name").alias("pred_name"))
    rows = A.single_pass(_scores(spark, root)).select(
        "sample_id",
        P.argmax("probs").alias("pred"),
        P.top_prob("probs").alias("top_p"),
        F.filter(F.sequence(F.lit(0), F.lit(N - 1)), lambda i: F.col("probs")[i] > threshold).alias("above"),
    )
    return rows.join(F.broadcast(cats), "pred", "left").select("sample_id", "pred", "pred_name", "top_p", "above")


def reduce_dimensions(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Projections of pool embeddings onto their leading principal components.

    Means and the Gram matrix come from one distributed aggregate; only the
    d x d covariance matrix is decomposed on the driver, and the projection
    is a Column expression with the k x d component matrix inline.
    """
    pool = _pool(spark, root, "sample_id", "embedding").distinct()
    e = pool.select("sample_id", F.col("embedding").cast("array<double>").alias("e"))
    d = len(e.select("e").first()["e"])
    # Gram matrix as d*d partial sums of the flattened outer product (map-side combined)
    outer = F.flatten(F.transform("e", lambda a: F.transform("e", lambda b: a * b)))
    gram = e.select(F.posexplode(outer).alias("k", "v")).groupBy("k").agg(F.sum("v").alias("v")).collect()
    sums = e.select(F.posexplode("e").alias("k", "v")).groupBy("k").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("n")).collect()
    n = sums[0]["n"]
    mean = np.zeros(d)
    for r in sums:
        mean[r["k"]] = r["v"] / n
    g = np.zeros(d * d)
    for r in gram:
        g[r["k"]] = r["v"]
    cov = (g.reshape(d, d) - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order].T
    for r in range(len(comps)):
        if comps[r][np.argmax(np.abs(comps[r]))] < 0:
            comps[r] = -comps[r]
    centred = F.transform("e", lambda x, i: x - F.element_at(F.array(*[F.lit(float(m)) for m in mean]), i + 1))
    proj = F.array(
        *[F.aggregate(F.zip_with(centred, F.array(*[F.lit(float(v)) for v in comp]), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x) for comp in comps]
    )
    return e.select("sample_id", proj.alias("proj"))


# ---------------------------------------------------------------- caller-supplied models and metrics


def centroid_model_loader(centroids: np.ndarray, temperature: float = 0.1):
    """A stand-in model: softmax over cosine similarity to class centroids.

    Returns a ``make_predict_fn`` for ``predict_batch_udf``; pass your own
    loader (ONNX session, fitted estimator, ...) to ``batch_predict`` instead.
    """
    c = centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)

    def make_predict_fn():
        def predict(x: np.ndarray) -> np.ndarray:
            x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
            z = (x @ c.T) / temperature
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            return e / e.sum(axis=1, keepdims=True)

        return predict

    return make_predict_fn


def batch_predict(spark: SparkSession, root: str, make_predict_fn=None, batch_size: int = 256, mode: str = "predict") -> DataFrame:
    """Apply a model to pool embeddings in Arrow batches; ``mode="library"`` returns unit-length embeddings instead.

    Without a model, class centroids of the labelled samples serve as a
    nearest-centroid classifier.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    from sievekit.session import ship_package

    emb, lab = _labelled_embeddings(spark, root)
    if mode == "library":
        norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda s, x: s + x * x))
        return emb.select("sample_id", F.transform("e", lambda x: x / norm).alias("vector"))
    classes = None
    if make_predict_fn is None:
        cen = sorted(((r["class"], r["c"]) for r in _centroids(lab).collect()), key=lambda t: t[0].encode("utf-8"))
        if len(cen) > CENTROID_LIMIT:
            raise ValueError("too many classes for the centroid model")
        classes = [c for c, _ in cen]
        make_predict_fn = centroid_model_loader(np.array([v for _, v in cen], dtype=float))
    ship_package(spark)
    dim = len(emb.select("e").first()["e"])
    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size, input_tensor_shapes=[[dim]])
    out = emb.select("sample_id", udf("e").alias("probs")).withColumn("pred", P.argmax("probs"))
    if classes is not None:
        out = out.withColumn("pred_class", F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("pred") + 1))
    return out


def custom_metric(spark: SparkSession, root: str, metric=None, by: tuple[str, ...] = ("label_source",)) -> DataFrame:
    """A metric of truth and prediction per group of labelled samples.

    ``metric`` maps (truth, pred) Columns to an aggregate Column, so it runs
    as an ordinary distributed aggregate; a grouped-aggregate ``pandas_udf``
    taking (truth, pred) series also works for metrics that need all values
    of a group.  The default is accuracy of the pass-0 argmax.
    """
    pool = _pool(spark, root, "sample_id", "label_json", *by).distinct()
    truth = A.labelled_truth(pool.select("sample_id", "label_json"), load(spark, root, "categories"))
    rows = truth.join(A.single_pass(_scores(spark, root)), "sample_id").join(pool.select("sample_id", *by), "sample_id")
    rows = rows.select(*by, "truth", P.argmax("probs").alias("pred"))
    if metric is None:

        def metric(t, p):
            return F.avg((t == p).cast("double"))

    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), metric(F.col("truth"), F.col("pred")).alias("metric"))


def stack_models(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    """A logistic meta-model over the passes' class probabilities, with out-of-fold meta predictions."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from sievekit.functions.hashing import hash_key
    from sievekit.operators.ranking import positions
    from sievekit.session import cut_lineage

    passes = A.round_passes(_scores(spark, root)).select("sample_id", "pass_id", "probs")
    wide = passes.groupBy("sample_id").agg(*[F.max(F.when(F.col("pass_id") == j, F.col("probs"))).alias(f"p{j}") for j in range(5)]).dropna()
    rows = _truth(spark, root).join(wide, "sample_id").select(
        "sample_id", F.col("truth").cast("double").alias("label"), array_to_vector(F.concat(*[F.col(f"p{j}") for j in range(5)])).alias("features")
    )
    folded = positions(rows.withColumn("_h", hash_key(seed, "sample_id")), [F.col("_h"), F.col("sample_id")], name="_p")
    folded = cut_lineage(folded.withColumn("fold", ((F.col("_p") - 1) % k).cast("int")).drop("_h", "_p"))
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01)
    parts = None
    for f in range(k):
        model = lr.fit(folded.filter(F.col("fold") != f))
        pred = model.transform(folded.filter(F.col("fold") == f)).select(
            "sample_id", "fold", F.col("label").cast("int").alias("truth"), F.col("prediction").cast("int").alias("meta_pred"),
            F.array_max(vector_to_array("probability")).alias("meta_prob"),
        )
        parts = pred if parts is None else parts.unionByName(pred)
    return parts


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

_EVAL_BASE_SQL = """
latest AS (SELECT max(round) AS r FROM scores),
p AS (
  SELECT DISTINCT ON (sample_id) sample_id, probs FROM scores, latest
  WHERE round = latest.r AND pass_id = 0 AND probs IS NOT NULL AND len(probs) = 10 AND list_count(probs) = 10 ORDER BY sample_id
),
ps AS (
  SELECT DISTINCT ON (sample_id, pass_id) sample_id, pass_id, probs FROM scores, latest
  WHERE round = latest.r AND probs IS NOT NULL AND len(probs) = 10 AND list_count(probs) = 10 ORDER BY sample_id, pass_id
),
lab0 AS (
  SELECT DISTINCT ON (sample_id) sample_id, embedding, label_json,
    CASE WHEN label_json IS NOT NULL AND json_valid(replace(label_json, '''', '"')) THEN replace(label_json, '''', '"') END AS j
  FROM pool ORDER BY sample_id
),
labs AS (
  SELECT *, CASE WHEN j IS NOT NULL AND json_type(j, '$.annotations') = 'ARRAY'
    THEN list_transform(json_extract_string(j, '$.annotations[*].category_id'), lambda x: trim(x)) END AS classes
  FROM lab0
),
truth AS (
  SELECT l.sample_id, CAST(c.category_id - 1 AS INTEGER) AS truth
  FROM labs l JOIN categories c ON c.name = l.classes[1] AND c.category_id BETWEEN 1 AND 10
)
"""

PROBABILITY_LOSS_SQL = (
    "WITH"
    + _EVAL_BASE_SQL
    + """,
c AS (SELECT ps.pass_id, t.truth, list_transform(ps.probs, lambda x: least(greatest(x, 1e-15), 1 - 1e-15)) AS q FROM ps JOIN truth t USING (sample_id)),
n AS (SELECT pass_id, q[truth + 1] / list_sum(q) AS pt FROM c)
SELECT CAST(pass_id AS INTEGER) AS pass_id, count(*) AS n, avg(-ln(pt)) AS log_loss, avg(-0.25 * pow(1 - pt, 1.5) * ln(pt)) AS focal_loss
FROM n GROUP BY pass_id
"""
)

CLASS_COMPACTNESS_SQL = (
    "WITH"
    + _EVAL_BASE_SQL
    + """,
e AS (SELECT sample_id, classes[1] AS class, CAST(embedding AS DOUBLE[]) AS e FROM labs WHERE classes IS NOT NULL AND len(classes) >= 1),
x AS (SELECT class, sample_id, k, e[k] AS v FROM e, range(1, 33) t(k)),
c AS (SELECT class, k, avg(v) AS m FROM x GROUP BY class, k),
d AS (SELECT x.class, x.sample_id, sqrt(sum(pow(x.v - c.m, 2))) AS dist FROM x JOIN c USING (class, k) GROUP BY x.class, x.sample_id)
SELECT class, count(*) AS n, avg(dist) AS mean_dist FROM d GROUP BY class
"""
)

BLEND_PASSES_SQL = (
    "WITH"
    + _EVAL_BASE_SQL
    + """,
el AS (SELECT sample_id, pass_id, k, probs[k] AS v FROM ps, range(1, 11) t(k)),
m AS (SELECT sample_id, list(avg_v ORDER BY k) AS mean_p FROM (SELECT sample_id, k, avg(v) AS avg_v FROM el GROUP BY sample_id, k) GROUP BY sample_id),
votes AS (SELECT sample_id, list_position(probs, list_max(probs)) - 1 AS v FROM ps),
vc AS (SELECT sample_id, v, count(*) AS c FROM votes GROUP BY sample_id, v),
hard AS (SELECT DISTINCT ON (sample_id) sample_id, CAST(v AS INTEGER) AS hard_class FROM vc ORDER BY sample_id, c DESC, v),
nm AS (SELECT sample_id, CAST(count(*) AS INTEGER) AS n_members FROM ps GROUP BY sample_id)
SELECT sample_id, n_members, mean_p, CAST(list_position(mean_p, list_max(mean_p)) - 1 AS INTEGER) AS soft_class, hard_class
FROM m JOIN hard USING (sample_id) JOIN nm USING (sample_id)
"""
)

ROC_AUC_OVO_SQL = (
    "WITH"
    + _EVAL_BASE_SQL
    + """,
r AS (SELECT t.truth, p.probs FROM truth t JOIN p USING (sample_id)),
cls AS (SELECT DISTINCT truth AS c FROM r),
pairs AS (SELECT a.c AS a, b.c AS b FROM cls a, cls b WHERE a.c <> b.c),
pos AS (SELECT pr.a, pr.b, r.probs[pr.a + 1] AS s FROM pairs pr JOIN r ON r.truth = pr.a),
neg AS (SELECT pr.a, pr.b, r.probs[pr.a + 1] AS s FROM pairs pr JOIN r ON r.truth = pr.b),
auc AS (
  SELECT x.a, x.b, avg(CASE WHEN x.s > y.s THEN 1.0 WHEN x.s = y.s THEN 0.5 ELSE 0.0 END) AS auc
  FROM pos x JOIN neg y ON x.a = y.a AND x.b = y.b GROUP BY x.a, x.b
),
n AS (SELECT truth AS c, count(*) AS n FROM r GROUP BY truth),
pa AS (
  SELECT f.a AS class_a, f.b AS class_b, na.n AS n_a, nb.n AS n_b, (f.auc + g.auc) / 2 AS pair_auc
  FROM auc f JOIN auc g ON f.a = g.b AND f.b = g.a JOIN n na ON na.c = f.a JOIN n nb ON nb.c = f.b WHERE f.a < f.b
)
SELECT CAST(class_a AS INTEGER) AS class_a, CAST(class_b AS INTEGER) AS class_b, n_a, n_b, pair_auc, avg(pair_auc) OVER () AS macro_auc FROM pa
"""
)
