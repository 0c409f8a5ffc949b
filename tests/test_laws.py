"""Laws of the seeded, iterative and fitted jobs on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from sievekit.plans import active, annotations, evaluation, tabular


def test_split_dataset_sizes_and_repeatability(spark, sf001):
    a = annotations.split_dataset(spark, sf001, write=False).toPandas()
    n = len(a)
    tv = math.floor(0.9 * n)
    tr = math.floor(0.9 * tv)
    counts = a["split"].value_counts()
    assert counts["train"] == tr and counts["val"] == tv - tr and counts["test"] == n - tv
    b = annotations.split_dataset(spark, sf001, write=False).toPandas()
    assert a.sort_values("image_id")["split"].tolist() == b.sort_values("image_id")["split"].tolist()


def test_stratified_split_quotas(spark, sf001):
    s = active.stratified_split(spark, sf001).toPandas()
    n = len(s)
    assert (s["split"] == "val").sum() == math.ceil(0.2 * n)
    for _, g in s.groupby("class"):
        v = (g["split"] == "val").sum()
        assert math.floor(0.2 * len(g)) <= v <= math.ceil(0.2 * len(g))


def test_fold_sizes_balanced(spark, sf001):
    f = tabular.assign_folds(spark, sf001).toPandas()
    for _, g in f.groupby("y"):
        sizes = g["fold"].value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


def test_random_query_is_repeatable_and_exact(spark, sf001):
    a = sorted(r["sample_id"] for r in active.random_query(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(r["sample_id"] for r in active.random_query(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    n_unl = spark.read.parquet(f"{sf001}/pool.parquet").filter("label_json IS NULL").select("sample_id").distinct().count()
    assert a == b and len(a) == min(1000, n_unl) and len(set(a)) == len(a)


def test_fit_anchors_fixed_point(spark, sf001):
    got = annotations.fit_anchors(spark, sf001).toPandas().sort_values("anchor_idx")
    assert len(got) == 9 and (got["n_boxes"] > 0).all()
    areas = (got["w"] * got["h"]).to_numpy()
    assert (np.diff(areas) >= 0).all()


def test_reduce_dimensions_law(spark, sf001):
    p = np.stack(evaluation.reduce_dimensions(spark, sf001).toPandas()["proj"].to_numpy())
    cov = np.cov(p, rowvar=False)
    off = cov - np.diag(np.diag(cov))
    assert np.abs(off).max() < 1e-9
    assert (np.diff(np.diag(cov)) <= 1e-12).all()


def test_fingerprint_laws(spark, sf001):
    df = spark.read.parquet(f"{sf001}/contacts.parquet")
    a = tabular.fingerprint(df).first()["digest"]
    b = tabular.fingerprint(df.repartition(7).orderBy(F.rand(3))).first()["digest"]
    c = tabular.fingerprint(df.union(df.limit(1))).first()["digest"]
    d = tabular.fingerprint(df.withColumnRenamed("age", "age2")).first()["digest"]
    assert a == b and a != c and a != d


def test_geohash_known_value(spark):
    df = spark.createDataFrame([(57.64911, 10.40744)], "lat double, lon double")
    got = df.select(tabular.geohash(F.col("lat"), F.col("lon"), 11).alias("g")).first()["g"]
    assert got == "u4pruydqqvj"


def _ref_dedup(hists, lookahead=4, thr=0.99):
    h = [np.asarray(x, dtype=float) for x in hists]
    alive = list(range(len(h)))
    removed, p = {}, 0
    while len(alive) >= lookahead + 1:
        p += 1
        marked = [False] * len(alive)
        for i in range(len(alive) - lookahead):
            if marked[i]:
                continue
            for j in range(i + 1, i + lookahead + 1):
                a, b = h[alive[i]], h[alive[j]]
                sim = 0.0 if a.std() == 0 or b.std() == 0 else float(np.corrcoef(a, b)[0, 1])
                if not marked[j] and sim > thr:
                    marked[j] = True
        if not any(marked):
            break
        for k, m in enumerate(marked):
            if m:
                removed[alive[k]] = p
        alive = [a for a, m in zip(alive, marked) if not m]
    return removed


def test_duplicate_columns_fingerprints(spark):
    from sievekit.operators.tabular import duplicate_columns

    rows = [(1, 1, 1, 1.0, "x"), (None, None, 2, None, None), (3, 3, 3, 3.0, "y"), (4, 4, None, 4.0, "z")]
    df = spark.createDataFrame(rows, "a int, b int, c int, d double, e string").repartition(3)
    assert duplicate_columns(df) == {"b": "a"}


def test_ingest_replay_and_old_revisions(spark, sf0001):
    import tempfile

    from pyspark.sql import functions as F

    from sievekit.plans.annotations import ANNOTATION_SCHEMA, ingest_batch
    from sievekit.sources.tables import load

    state = tempfile.mkdtemp(prefix="sievekit-ingest-") + "/state"
    batch = spark.read.schema(ANNOTATION_SCHEMA).parquet(f"{sf0001}/annotations.parquet")
    images = load(spark, sf0001, "images", ["image_id", "width", "height", "split"])
    cats = load(spark, sf0001, "categories")
    first = sorted(tuple(r) for r in ingest_batch(spark, batch, images, cats, state).collect())
    again = sorted(tuple(r) for r in ingest_batch(spark, batch, images, cats, state).collect())
    assert first == again
    # an older copy of every row, one day earlier with a moved box, must not replace the newer one
    older = batch.withColumn("updated_at", F.col("updated_at") - F.expr("INTERVAL 1 DAY")).withColumn(
        "bbox", F.transform("bbox", lambda v: v + 1)
    )
    after = sorted(tuple(r) for r in ingest_batch(spark, older, images, cats, state).collect())
    assert after == first
