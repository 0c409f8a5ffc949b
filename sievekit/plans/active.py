"""Labelling-round jobs over the sample pool and the classifier's stored scores.

Each public function takes ``(spark, root)`` where ``root`` is the folder that
holds the tables, and returns the result DataFrame.  Jobs that hand results to
people (annotators, the next round) also write them; their output folder
defaults to a fresh folder below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.functions import labels as L
from sievekit.functions import probs as P
from sievekit.functions.hashing import hash_key
from sievekit.operators import active as A
from sievekit.operators.ranking import positions, top_k, top_k_per_group
from sievekit.session import cut_lineage, scratch_path
from sievekit.sources.tables import load


def _pool(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return load(spark, root, "pool", list(cols) if cols else None)


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "scores", ["sample_id", "round", "pass_id", "probs", "loss_score"])


def _categories(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "categories")


def least_confidence_query(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Unlabelled samples whose top class probability is smallest."""
    return A.uncertainty_query(_pool(spark, root, "sample_id", "label_json"), _scores(spark, root), "least_confidence", n)


def margin_query(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Unlabelled samples with the smallest gap between the two top probabilities."""
    return A.uncertainty_query(_pool(spark, root, "sample_id", "label_json"), _scores(spark, root), "margin", n)


def entropy_query(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Unlabelled samples with the most uncertain predicted distribution."""
    return A.uncertainty_query(_pool(spark, root, "sample_id", "label_json"), _scores(spark, root), "entropy", n)


def dropout_uncertainty_query(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Entropy of class probabilities averaged over stochastic passes."""
    return A.dropout_query(_pool(spark, root, "sample_id", "label_json"), _scores(spark, root), n)


def bald_query(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Largest disagreement between passes (mutual information)."""
    return A.bald_query(_pool(spark, root, "sample_id", "label_json"), _scores(spark, root), n)


def mean_std_query(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Largest class-mean standard deviation across passes."""
    return A.mean_std_query(_pool(spark, root, "sample_id", "label_json"), _scores(spark, root), n)


def random_query(spark: SparkSession, root: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """A repeatable uniform draw of unlabelled samples."""
    return A.random_query(_pool(spark, root, "sample_id", "label_json"), n, seed)


def waal_query(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Lowest log-probability bound minus ten times the discriminator score."""
    return A.waal_query(_pool(spark, root, "sample_id", "label_json"), _scores(spark, root), n)


def ceal_round(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Entropy query plus pseudo-labels under a round-dependent threshold."""
    return A.ceal_round(_pool(spark, root, "sample_id", "label_json"), _scores(spark, root), n)


def _predictions_on_labelled(spark: SparkSession, root: str) -> DataFrame:
    pool = _pool(spark, root, "sample_id", "label_json")
    truth = A.labelled_truth(pool, _categories(spark, root))
    probs = A.single_pass(_scores(spark, root))
    return truth.join(probs, "sample_id").select(
        "sample_id",
        "truth",
        "probs",
        P.top_prob("probs").alias("conf"),
        P.argmax("probs").alias("pred"),
    )


def calibrate_confidence_threshold(spark: SparkSession, root: str, accuracy: float = 0.8) -> DataFrame:
    """Confidence threshold at which labelled predictions reach the target accuracy."""
    preds = _predictions_on_labelled(spark, root).withColumn(
        "correct", (F.col("pred") == F.col("truth")).cast("int")
    )
    cal = A.calibrate_threshold(preds.select("sample_id", "conf", "correct"), accuracy)
    row = cal.first()
    kept = preds.filter(F.col("conf") >= F.lit(row["theta"])).agg(F.avg("correct")).first()[0]
    return cal.select("n_labelled", "theta", F.lit(kept).cast("double").alias("kept_accuracy"))


def pseudo_label(spark: SparkSession, root: str, threshold: float = 0.8, quantile: float = 0.8, share: float = 0.2) -> DataFrame:
    """Pseudo-labels for unlabelled samples in threshold, per-class-quantile and top-number modes."""
    pool = _pool(spark, root, "sample_id", "label_json")
    cand = A.unlabelled(pool).join(A.single_pass(_scores(spark, root)), "sample_id").select(
        "sample_id", P.argmax("probs").alias("cls"), P.top_prob("probs").alias("top")
    )
    by_threshold = cand.filter(F.col("top") >= F.lit(threshold)).withColumn("mode", F.lit("threshold"))
    cuts = cand.groupBy("cls").agg(F.percentile("top", F.lit(quantile)).alias("_q"))
    by_quantile = (
        cand.join(F.broadcast(cuts), "cls").filter(F.col("top") >= F.col("_q")).drop("_q").withColumn("mode", F.lit("quantile"))
    )
    n_unlabelled = A.unlabelled(pool).count()
    m = max(10, int(n_unlabelled / A.N_CLASSES * share))
    by_number = top_k_per_group(cand, m, ["cls"], [F.col("top").desc(), F.col("sample_id").asc()], "_r").drop("_r")
    by_number = by_number.withColumn("mode", F.lit("number"))
    cols = ["mode", "sample_id", "cls", "top"]
    return by_threshold.select(cols).unionByName(by_quantile.select(cols)).unionByName(by_number.select(cols))


def flag_hard_examples(spark: SparkSession, root: str, n: int = 100, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Predict every unlabelled sample, attach its annotation and flag the hardest by entropy.

    Writes the flagged predictions as a manifest (CSV ``sample_id, path, annotation, confidence, is_hard``).
    """
    pool = _pool(spark, root, "sample_id", "path", "label_json")
    paths = pool.filter(F.col("label_json").isNull()).select("sample_id", "path").distinct()
    names = _categories(spark, root).select((F.col("category_id") - 1).cast("int").alias("pred"), "name")
    scored = paths.join(A.single_pass(_scores(spark, root)), "sample_id").select(
        "sample_id",
        "path",
        P.argmax("probs").alias("pred"),
        P.top_prob("probs").alias("confidence"),
        P.entropy("probs").alias("_h"),
    )
    hard = top_k(scored.select("sample_id", "_h"), n, [F.col("_h").desc(), F.col("sample_id").asc()], "_r")
    out = (
        scored.join(F.broadcast(names), "pred", "left")
        .join(hard.select("sample_id", F.lit(1).alias("_hard")), "sample_id", "left")
        .select(
            "sample_id",
            "path",
            L.annotation_json(F.col("name")).alias("annotation"),
            "confidence",
            F.coalesce("_hard", F.lit(0)).cast("int").alias("is_hard"),
        )
    )
    if write:
        target = out_dir or scratch_path(spark, "hard-examples")
        out = cut_lineage(out)
        out.write.mode("errorifexists").option("header", True).csv(target)
    return out


def parse_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Typed annotation lists from manifest label text, with the first as the single label."""
    pool = _pool(spark, root, "sample_id", "path", "label_json").distinct()
    classes = L.label_classes("label_json")
    out = pool.select("sample_id", "path", "label_json", classes.alias("annotations"))
    status = (
        F.when(F.col("label_json").isNull(), "unlabelled")
        .when(F.col("annotations").isNull(), "invalid")
        .when(F.size("annotations") == 0, "empty")
        .otherwise("labelled")
    )
    return out.select(
        "sample_id",
        "path",
        "annotations",
        F.try_element_at("annotations", F.lit(1)).alias("single_label"),
        status.alias("status"),
    )


def compare_labelled_sets(spark: SparkSession, root: str, r1: int = 2, r2: int = 3) -> DataFrame:
    """Which samples were added, removed or re-classed between two labelling rounds."""
    pool = _pool(spark, root, "sample_id", "label_json", "round").filter(F.col("label_json").isNotNull()).distinct()
    classes = F.coalesce(F.array_sort(F.array_distinct(L.label_classes("label_json"))), F.array().cast("array<string>"))
    rows = pool.select("sample_id", "round", classes.alias("cls"))

    def labelled_in(r: int, name: str) -> DataFrame:
        # one class list per sample: the union of its labelled rows up to round r
        return (
            rows.filter(F.col("round") <= r)
            .groupBy("sample_id")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("cls")))).alias(name))
        )

    a, b = labelled_in(r1, "_a"), labelled_in(r2, "_b")
    both = a.join(b, "sample_id", "full")
    change = (
        F.when(F.col("_a").isNull(), "added")
        .when(F.col("_b").isNull(), "removed")
        .when(F.col("_a") != F.col("_b"), "changed")
        .otherwise("same")
    )
    return both.select("sample_id", change.alias("change"))


def labeling_round(
    spark: SparkSession, root: str, n: int = 1000, accuracy: float = 0.8, out_dir: str | None = None, write: bool = True
) -> DataFrame:
    """A whole labelling round on stored scores.

    Calibrates a confidence threshold on labelled samples, auto-labels
    confident unlabelled samples, queries the least confident for annotators
    and writes the next pool snapshot, the query list, and the labels that
    cannot be used.
    """
    pool = _pool(spark, root, "sample_id", "label_json").distinct()
    cats = _categories(spark, root)
    probs = A.single_pass(_scores(spark, root)).select(
        "sample_id", P.top_prob("probs").alias("conf"), P.argmax("probs").alias("pred")
    )
    truth = A.labelled_truth(pool, cats)
    labelled = truth.join(probs, "sample_id").withColumn("correct", (F.col("pred") == F.col("truth")).cast("int"))
    theta = A.calibrate_threshold(labelled.select("sample_id", "conf", "correct"), accuracy).first()["theta"]

    unl = pool.filter(F.col("label_json").isNull()).select("sample_id").join(probs, "sample_id")
    auto = unl.filter(F.col("conf") > F.lit(theta))
    rest = unl.filter(~(F.col("conf") > F.lit(theta)))
    query = top_k(rest, n, [F.col("conf").asc(), F.col("sample_id").asc()], "_r").select("sample_id")
    status = (
        truth.select("sample_id", F.lit("labelled").alias("status"), F.col("truth").alias("class"))
        .unionByName(auto.select("sample_id", F.lit("auto").alias("status"), F.col("pred").alias("class")))
        .unionByName(query.select("sample_id", F.lit("query").alias("status"), F.lit(None).cast("int").alias("class")))
        .unionByName(
            rest.join(query, "sample_id", "left_anti").select(
                "sample_id", F.lit("pool").alias("status"), F.lit(None).cast("int").alias("class")
            )
        )
    )
    out = status.withColumn("theta", F.lit(theta))
    if write:
        target = out_dir or scratch_path(spark, "labeling-round")
        invalid = pool.where("label_json IS NOT NULL").join(truth.select("sample_id"), "sample_id", "left_anti")
        invalid.write.mode("errorifexists").parquet(f"{target}/invalid_labels")
        out.write.mode("errorifexists").parquet(f"{target}/pool_snapshot")
        out = spark.read.parquet(f"{target}/pool_snapshot")
        out.filter(F.col("status") == "query").select("sample_id").write.mode("errorifexists").option("header", True).csv(
            f"{target}/query_list"
        )
    return out


def stratified_split(spark: SparkSession, root: str, val_share: float = 0.2, seed: int = 0) -> DataFrame:
    """Train/validation split of labelled samples keeping each class's share.

    Within each class samples are ordered by a seeded hash; the first
    floor(share * n) go to validation, and the remaining validation seats
    (to reach ceil(share * N) overall) go to the classes with the largest
    fractional remainders.  Positions come from the distributed prefix scan.
    """
    import math

    pool = _pool(spark, root, "sample_id", "label_json")
    labelled = (
        pool.select("sample_id", L.first_class("label_json").alias("class"))
        .filter(F.col("class").isNotNull())
        .distinct()
    )
    counts = labelled.groupBy("class").count()
    sizes = {r["class"]: int(r["count"]) for r in counts.collect()}  # one row per class
    total = sum(sizes.values())
    target = math.ceil(val_share * total)
    base = {c: int(math.floor(val_share * k)) for c, k in sizes.items()}
    extra = target - sum(base.values())
    order = sorted(sizes, key=lambda c: (-(val_share * sizes[c] - base[c]), c))
    for c in order[:extra]:
        base[c] += 1
    quota = spark.createDataFrame([(c, q) for c, q in base.items()], "class string, _quota long")
    ranked = positions(
        labelled.withColumn("_h", hash_key(seed, "sample_id")), [F.col("_h"), F.col("sample_id")], ["class"], "_pos"
    )
    return ranked.join(F.broadcast(quota), "class").select(
        "sample_id", "class", F.when(F.col("_pos") <= F.col("_quota"), "val").otherwise("train").alias("split")
    )


def kcenter_greedy_query(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Pick samples one at a time, each the farthest from everything labelled or already picked."""
    import numpy as np

    from sievekit.operators import selection as SEL
    from sievekit.operators.ranking import positions as _positions

    pool = _pool(spark, root, "sample_id", "label_json", "embedding").distinct()
    emb = pool.select("sample_id", F.col("embedding").cast("array<double>").alias("e"), F.col("label_json").isNotNull().alias("lab"))
    cands = emb.filter(~F.col("lab")).select("sample_id", "e", F.lit(None).cast("double").alias("min_dist"))
    labelled = emb.filter(F.col("lab")).select("sample_id", "e")
    n_lab = labelled.count()
    if n_lab:
        numbered = _positions(labelled, [F.col("sample_id")], name="_pos")
        for start in range(0, n_lab, SEL.CENTRE_BLOCK):
            block = numbered.filter(F.col("_pos").between(start + 1, start + SEL.CENTRE_BLOCK)).select("e").collect()
            cands = SEL.fold_centres(cands, np.stack([np.asarray(r["e"], dtype=float) for r in block]))
    picks = SEL.kcenter_greedy(cands, n)
    schema = "pick int, sample_id long, min_dist double"
    return spark.createDataFrame(picks, schema)


def kmeans_query(spark: SparkSession, root: str, n: int = 1000, seed: int = 1) -> DataFrame:
    """Cluster unlabelled embeddings into n groups and pick the member nearest each centre."""
    from sievekit.operators import selection as SEL

    pool = _pool(spark, root, "sample_id", "label_json", "embedding").distinct()
    pts = pool.filter(F.col("label_json").isNull()).select("sample_id", F.col("embedding").cast("array<double>").alias("e"))
    u = pts.count()
    k = min(n, u)
    if k == u:
        # as many clusters as samples: every sample is its own centre
        ranked = positions(pts, [F.col("sample_id")], name="_pos")
        return ranked.select(
            (F.col("_pos") - 1).cast("int").alias("cluster"), "sample_id", F.lit(1).cast("long").alias("n_members"), F.lit(0.0).alias("dist")
        )
    assigned, _ = SEL.kmeans(pts, k, seed)
    best = assigned.groupBy("cluster").agg(
        F.min_by(F.struct("sample_id", "dist"), F.struct("dist", "sample_id")).alias("m"), F.count(F.lit(1)).alias("n_members")
    )
    return best.select(F.col("cluster").cast("int"), F.col("m.sample_id").alias("sample_id"), "n_members", F.col("m.dist").alias("dist"))



def badge_query(spark: SparkSession, root: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Diverse uncertain samples: k-means++-style seeding on gradient embeddings.

    The gradient embedding of a sample is (p - onehot(argmax p)) outer its
    embedding.  The first pick has the largest gradient norm; every later
    pick maximises d^2 / E, where d is the distance to the nearest pick and
    E a fixed seeded exponential clock per sample - the exponential-race form
    of drawing proportionally to d^2.  Because d only shrinks as picks are
    added, the certified k-center machinery selects exactly this sequence.
    """
    import numpy as np

    from sievekit.functions.hashing import uniform
    from sievekit.operators import selection as SEL

    pool = _pool(spark, root, "sample_id", "label_json", "embedding").distinct()
    probs = A.single_pass(_scores(spark, root))
    rows = pool.filter(F.col("label_json").isNull()).join(probs, "sample_id")
    k = P.argmax("probs")
    diff = F.transform(F.sequence(F.lit(0), F.lit(A.N_CLASSES - 1)), lambda i: F.col("probs")[i] - F.when(i == k, 1.0).otherwise(0.0))
    emb = F.col("embedding").cast("array<double>")
    grad = F.flatten(F.transform(diff, lambda d: F.transform(emb, lambda x: d * x)))
    clock = -F.ln(F.greatest(uniform(seed, "sample_id"), F.lit(1e-300)))
    cands = rows.select("sample_id", grad.alias("e"), (F.lit(1.0) / F.sqrt(clock)).alias("w"))
    norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda a, x: a + x * x))
    first = cands.orderBy(norm.desc(), F.col("sample_id")).limit(1).collect()
    if not first:
        return spark.createDataFrame([], "pick int, sample_id long, grad_dist double")
    rest = cands.filter(F.col("sample_id") != first[0]["sample_id"]).withColumn("min_dist", F.lit(None).cast("double"))
    rest = SEL.fold_centres(rest.select("sample_id", "e", "min_dist", "w"), np.asarray([first[0]["e"]], dtype=float))
    picks = [(1, int(first[0]["sample_id"]), None)] + [(p + 1, i, d) for p, i, d in SEL.kcenter_greedy(rest, n - 1)]
    return spark.createDataFrame(picks, "pick int, sample_id long, grad_dist double")


def boundary_query(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Unlabelled samples closest to flipping class under a linear head on their embeddings.

    A multinomial logistic head is fitted on labelled embeddings; for a
    linear head the smallest perturbation that moves a sample from class k
    to class j is |f_k - f_j| / ||w_k - w_j|| (the DeepFool step), and the
    sample's distance is the minimum over j.
    """
    import numpy as np
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    pool = _pool(spark, root, "sample_id", "label_json", "embedding").distinct()
    truth = A.labelled_truth(pool, _categories(spark, root))
    emb = pool.select("sample_id", F.col("embedding").cast("array<double>").alias("e"), "label_json")
    train = emb.join(truth, "sample_id").select(array_to_vector("e").alias("features"), F.col("truth").cast("double").alias("label"))
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01).fit(train)
    W = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    c = len(b)
    logits = F.array(*[F.aggregate(F.zip_with("e", F.array(*[F.lit(float(x)) for x in W[j]]), lambda a, y: a * y), F.lit(float(b[j])), lambda s, x: s + x) for j in range(c)])
    rows = emb.filter(F.col("label_json").isNull()).select("sample_id", logits.alias("f"))
    rows = rows.withColumn("pred", P.argmax("f"))
    norms = F.array(*[F.array(*[F.lit(float(np.linalg.norm(W[i] - W[j])) if i != j else 0.0) for j in range(c)]) for i in range(c)]) if c else F.array()
    dist = F.transform(
        F.sequence(F.lit(0), F.lit(c - 1)),
        lambda j: F.when(j == F.col("pred"), F.lit(float("inf"))).otherwise(
            F.abs(F.element_at("f", F.col("pred") + 1) - F.element_at("f", j + 1)) / F.element_at(F.element_at(norms, F.col("pred") + 1), j + 1)
        ),
    )
    scored = rows.select("sample_id", "pred", dist.alias("_d")).select(
        "sample_id", "pred", (F.array_position("_d", F.array_min("_d")) - 1).cast("int").alias("flip_to"), F.array_min("_d").alias("distance")
    )
    return ranked_query_by(scored, "distance", n)


def ranked_query_by(scored: DataFrame, col: str, n: int) -> DataFrame:
    return top_k(scored, n, [F.col(col).asc(), F.col("sample_id").asc()])


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

_LATEST_PASS0_SQL = """
latest AS (SELECT max(round) AS r FROM scores),
p AS (
  SELECT DISTINCT ON (sample_id) sample_id, probs, loss_score
  FROM scores, latest
  WHERE round = latest.r AND pass_id = 0 AND probs IS NOT NULL AND len(probs) = 10 AND list_count(probs) = 10
  ORDER BY sample_id
),
unl AS (SELECT DISTINCT sample_id FROM pool WHERE label_json IS NULL)
"""

ENTROPY_QUERY_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + """,
s AS (
  SELECT sample_id, -list_sum(list_transform(probs, lambda x: CASE WHEN x > 0 THEN x * ln(x) ELSE 0.0 END)) AS score
  FROM unl JOIN p USING (sample_id)
)
SELECT sample_id, score, CAST(row_number() OVER (ORDER BY score DESC, sample_id) AS INTEGER) AS rank
FROM s QUALIFY rank <= 1000
"""
)

LEAST_CONFIDENCE_QUERY_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + """,
s AS (SELECT sample_id, list_max(probs) AS score FROM unl JOIN p USING (sample_id))
SELECT sample_id, score, CAST(row_number() OVER (ORDER BY score, sample_id) AS INTEGER) AS rank
FROM s QUALIFY rank <= 1000
"""
)

MARGIN_QUERY_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + """,
s AS (
  SELECT sample_id, list_sort(probs, 'DESC')[1] - list_sort(probs, 'DESC')[2] AS score
  FROM unl JOIN p USING (sample_id)
)
SELECT sample_id, score, CAST(row_number() OVER (ORDER BY score, sample_id) AS INTEGER) AS rank
FROM s QUALIFY rank <= 1000
"""
)

WAAL_QUERY_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + """,
s AS (
  SELECT sample_id,
    CASE WHEN list_min(probs) <= 0 THEN 'inf'::DOUBLE
         ELSE 0.5 * sqrt(list_sum(list_transform(probs, lambda x: ln(x) * ln(x))))
              + 0.5 * list_sum(list_transform(probs, lambda x: -ln(x))) - 10 * loss_score END AS total
  FROM unl JOIN p USING (sample_id)
  WHERE loss_score IS NOT NULL
)
SELECT sample_id, total, CAST(row_number() OVER (ORDER BY total, sample_id) AS INTEGER) AS rank
FROM s QUALIFY rank <= 1000
"""
)

_LABELS_SQL = """
lab0 AS (
  SELECT DISTINCT ON (sample_id) sample_id, path, label_json,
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

PARSE_MANIFEST_SQL = (
    "WITH"
    + _LABELS_SQL
    + """
SELECT sample_id, path, classes AS annotations, classes[1] AS single_label,
  CASE WHEN label_json IS NULL THEN 'unlabelled' WHEN classes IS NULL THEN 'invalid' WHEN len(classes) = 0 THEN 'empty' ELSE 'labelled' END AS status
FROM labs
"""
)

CALIBRATE_CONFIDENCE_THRESHOLD_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + ","
    + _LABELS_SQL
    + """,
r AS (
  SELECT t.sample_id, list_max(p.probs) AS conf, CAST(list_position(p.probs, list_max(p.probs)) - 1 = t.truth AS INTEGER) AS ok
  FROM truth t JOIN p USING (sample_id)
),
o AS (
  SELECT *, row_number() OVER (ORDER BY conf, sample_id) - 1 AS i, count(*) OVER () AS n,
    sum(ok) OVER (ORDER BY conf DESC, sample_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS suffix_ok
  FROM r
),
hit AS (SELECT min_by(conf, i) AS theta FROM o WHERE i >= floor(0.1 * n) + 1 AND i <= n - 1 AND suffix_ok >= 0.8 * (n - i)),
th AS (SELECT coalesce((SELECT theta FROM hit), 0.99) AS theta)
SELECT (SELECT count(*) FROM r) AS n_labelled, th.theta, (SELECT avg(ok) FROM r WHERE conf >= th.theta) AS kept_accuracy FROM th
"""
)

PREDICTION_COLUMNS_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + """
SELECT p.sample_id, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS pred, c.name AS pred_name, list_max(probs) AS top_p,
  list_transform(list_filter(range(10), lambda i: probs[i + 1] > 0.5), lambda i: CAST(i AS INTEGER)) AS above
FROM p LEFT JOIN categories c ON c.category_id = list_position(probs, list_max(probs))
"""
)

BALD_QUERY_SQL = """
WITH latest AS (SELECT max(round) AS r FROM scores),
ps AS (
  SELECT DISTINCT ON (sample_id, pass_id) sample_id, pass_id, probs FROM scores, latest
  WHERE round = latest.r AND probs IS NOT NULL AND len(probs) = 10 AND list_count(probs) = 10
  ORDER BY sample_id, pass_id
),
unl AS (SELECT DISTINCT sample_id FROM pool WHERE label_json IS NULL),
el AS (SELECT sample_id, pass_id, k, probs[k] AS v FROM ps, range(1, 11) t(k)),
m AS (SELECT sample_id, k, avg(v) AS mv, stddev_pop(v) AS sd FROM el GROUP BY sample_id, k),
hm AS (SELECT sample_id, -sum(CASE WHEN mv > 0 THEN mv * ln(mv) ELSE 0 END) AS h_mean, avg(sd) AS mean_sd FROM m GROUP BY sample_id),
he AS (SELECT sample_id, avg(-list_sum(list_transform(probs, lambda x: CASE WHEN x > 0 THEN x * ln(x) ELSE 0.0 END))) AS mean_h FROM ps GROUP BY sample_id),
s AS (SELECT sample_id, h_mean - mean_h AS score FROM hm JOIN he USING (sample_id) JOIN unl USING (sample_id))
SELECT sample_id, score, CAST(row_number() OVER (ORDER BY score DESC, sample_id) AS INTEGER) AS rank FROM s QUALIFY rank <= 1000
"""

MEAN_STD_QUERY_SQL = BALD_QUERY_SQL.replace(
    "s AS (SELECT sample_id, h_mean - mean_h AS score FROM hm JOIN he USING (sample_id) JOIN unl USING (sample_id))",
    "s AS (SELECT sample_id, mean_sd AS score FROM hm JOIN unl USING (sample_id))",
)

LABELING_ROUND_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + ","
    + _LABELS_SQL
    + """,
pr AS (SELECT sample_id, list_max(probs) AS conf, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS pred FROM p),
r AS (SELECT t.sample_id, t.truth, pr.conf, CAST(pr.pred = t.truth AS INTEGER) AS ok FROM truth t JOIN pr USING (sample_id)),
o AS (
  SELECT *, row_number() OVER (ORDER BY conf, sample_id) - 1 AS i, count(*) OVER () AS n,
    sum(ok) OVER (ORDER BY conf DESC, sample_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS suffix_ok
  FROM r
),
th AS (SELECT coalesce((SELECT min_by(conf, i) FROM o WHERE i >= floor(0.1 * n) + 1 AND i <= n - 1 AND suffix_ok >= 0.8 * (n - i)), 0.99) AS theta),
u AS (SELECT l.sample_id, pr.conf, pr.pred FROM labs l JOIN pr USING (sample_id) WHERE l.label_json IS NULL),
auto_ AS (SELECT sample_id, 'auto' AS status, pred AS class FROM u, th WHERE conf > th.theta),
rest AS (SELECT u.* FROM u, th WHERE NOT (conf > th.theta)),
q AS (SELECT sample_id FROM rest ORDER BY conf, sample_id LIMIT 1000),
allr AS (
  SELECT sample_id, 'labelled' AS status, truth AS class FROM truth
  UNION ALL SELECT * FROM auto_
  UNION ALL SELECT sample_id, 'query', CAST(NULL AS INTEGER) FROM q
  UNION ALL SELECT sample_id, 'pool', CAST(NULL AS INTEGER) FROM rest WHERE sample_id NOT IN (SELECT sample_id FROM q)
)
SELECT sample_id, status, class, th.theta FROM allr, th
"""
)

CLASSIFICATION_REPORT_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + ","
    + _LABELS_SQL
    + """,
r AS (SELECT t.truth, CAST(list_position(p.probs, list_max(p.probs)) - 1 AS INTEGER) AS pred FROM truth t JOIN p USING (sample_id)),
cls AS (SELECT truth AS cls FROM r UNION SELECT pred FROM r),
c AS (
  SELECT cls,
    (SELECT count(*) FROM r WHERE truth = cls) AS support,
    (SELECT count(*) FROM r WHERE truth = cls AND pred = cls) AS tp,
    (SELECT count(*) FROM r WHERE pred = cls AND truth <> cls) AS fp
  FROM cls
),
m AS (
  SELECT cls, support, tp, fp, support - tp AS fn,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM c
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m)
SELECT cls, support, tp, fp, fn, precision, recall, f1,
  (SELECT avg(CAST(truth = pred AS DOUBLE)) FROM r) AS accuracy, avg(f1) OVER () AS macro_f1
FROM f
"""
)

PSEUDO_LABEL_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + """,
c AS (
  SELECT sample_id, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS cls, list_max(probs) AS top
  FROM unl JOIN p USING (sample_id)
),
q AS (SELECT cls, quantile_cont(top, 0.8) AS q FROM c GROUP BY cls),
m AS (SELECT greatest(10, CAST(floor((SELECT count(*) FROM unl) / 10 * 0.2) AS INTEGER)) AS m)
SELECT 'threshold' AS mode, sample_id, cls, top FROM c WHERE top >= 0.8
UNION ALL
SELECT 'quantile', sample_id, c.cls, top FROM c JOIN q USING (cls) WHERE top >= q.q
UNION ALL
SELECT 'number', sample_id, cls, top FROM (
  SELECT *, row_number() OVER (PARTITION BY cls ORDER BY top DESC, sample_id) AS r FROM c
) WHERE r <= (SELECT m FROM m)
"""
)

CEAL_ROUND_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + """,
c AS (
  SELECT sample_id, -list_sum(list_transform(probs, lambda x: CASE WHEN x > 0 THEN x * ln(x) ELSE 0.0 END)) AS entropy,
    CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS cls
  FROM unl JOIN p USING (sample_id)
),
q AS (SELECT sample_id FROM c ORDER BY entropy DESC, sample_id LIMIT 1000),
d AS (SELECT 5e-5 - 3.3e-7 * (SELECT r FROM latest) AS delta)
SELECT sample_id, entropy, 'query' AS status, CAST(NULL AS INTEGER) AS pseudo_class, d.delta FROM c, d WHERE sample_id IN (SELECT sample_id FROM q)
UNION ALL
SELECT sample_id, entropy, 'pseudo', cls, d.delta FROM c, d WHERE sample_id NOT IN (SELECT sample_id FROM q) AND entropy < d.delta
"""
)

COMPARE_LABELLED_SETS_SQL = """
WITH rows_ AS (
  SELECT DISTINCT sample_id, round,
    CASE WHEN json_valid(replace(label_json, '''', '"')) AND json_type(replace(label_json, '''', '"'), '$.annotations') = 'ARRAY'
      THEN list_sort(list_distinct(list_transform(json_extract_string(replace(label_json, '''', '"'), '$.annotations[*].category_id'), lambda x: trim(x))))
      ELSE [] END AS cls
  FROM pool WHERE label_json IS NOT NULL
),
a AS (SELECT sample_id, list_sort(list_distinct(flatten(list(cls)))) AS ca FROM rows_ WHERE round <= 2 GROUP BY sample_id),
b AS (SELECT sample_id, list_sort(list_distinct(flatten(list(cls)))) AS cb FROM rows_ WHERE round <= 3 GROUP BY sample_id)
SELECT coalesce(a.sample_id, b.sample_id) AS sample_id,
  CASE WHEN a.sample_id IS NULL THEN 'added' WHEN b.sample_id IS NULL THEN 'removed' WHEN ca <> cb THEN 'changed' ELSE 'same' END AS change
FROM a FULL JOIN b USING (sample_id)
"""

DROPOUT_UNCERTAINTY_QUERY_SQL = """
WITH latest AS (SELECT max(round) AS r FROM scores),
ps AS (
  SELECT DISTINCT ON (sample_id, pass_id) sample_id, pass_id, probs FROM scores, latest
  WHERE round = latest.r AND probs IS NOT NULL AND len(probs) = 10 AND list_count(probs) = 10
  ORDER BY sample_id, pass_id
),
unl AS (SELECT DISTINCT sample_id FROM pool WHERE label_json IS NULL),
el AS (SELECT sample_id, k, probs[k] AS v FROM ps, range(1, 11) t(k)),
m AS (SELECT sample_id, k, avg(v) AS mv FROM el GROUP BY sample_id, k),
h AS (SELECT sample_id, -sum(CASE WHEN mv > 0 THEN mv * ln(mv) ELSE 0 END) AS score FROM m GROUP BY sample_id),
n AS (SELECT sample_id, CAST(count(*) AS INTEGER) AS n_passes FROM ps GROUP BY sample_id),
s AS (SELECT sample_id, n_passes, score FROM h JOIN n USING (sample_id) JOIN unl USING (sample_id))
SELECT sample_id, n_passes, score, CAST(row_number() OVER (ORDER BY score DESC, sample_id) AS INTEGER) AS rank FROM s QUALIFY rank <= 1000
"""

FLAG_HARD_EXAMPLES_SQL = (
    "WITH"
    + _LATEST_PASS0_SQL
    + """,
u AS (SELECT DISTINCT ON (sample_id) sample_id, path FROM pool WHERE label_json IS NULL ORDER BY sample_id),
s AS (
  SELECT u.sample_id, u.path, CAST(list_position(probs, list_max(probs)) AS INTEGER) AS cid, list_max(probs) AS confidence,
    -list_sum(list_transform(probs, lambda x: CASE WHEN x > 0 THEN x * ln(x) ELSE 0.0 END)) AS h
  FROM u JOIN p USING (sample_id)
),
r AS (SELECT *, row_number() OVER (ORDER BY h DESC, sample_id) AS rk FROM s)
SELECT r.sample_id, r.path, '{"annotations": [{"category_id": "' || c.name || '"}]}' AS annotation, r.confidence,
  CAST(CASE WHEN rk <= 100 THEN 1 ELSE 0 END AS INTEGER) AS is_hard
FROM r LEFT JOIN categories c ON c.category_id = r.cid
"""
)
