"""Further jobs against plain pandas/NumPy computations written from their definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from sievekit.operators import active as A
from sievekit.plans import evaluation, tabular


def _walk(p, t):
    i = j = tp = fp = fn = 0
    while i < len(p) and j < len(t):
        if p[i][1] < t[j][0]:
            fp, i = fp + 1, i + 1
        elif p[i][0] > t[j][1]:
            fn, j = fn + 1, j + 1
        else:
            tp, i, j = tp + 1, i + 1, j + 1
    return tp, fp + len(p) - i, fn + len(t) - j


def test_score_density_matches_reference(spark, sf001):
    got = evaluation.score_density(spark, sf001).toPandas()
    truth = A.labelled_truth(spark.read.parquet(f"{sf001}/pool.parquet"), spark.read.parquet(f"{sf001}/categories.parquet"))
    probs = A.single_pass(spark.read.parquet(f"{sf001}/scores.parquet"))
    rows = truth.join(probs, "sample_id").toPandas()
    for cls, g in rows.groupby("truth"):
        v = np.array([p[cls] for p in g["probs"]])
        if len(v) < 2 or v.std(ddof=1) == 0:
            assert cls not in set(got["cls"])
            continue
        h = 0.01 * v.std(ddof=1) * len(v) ** (-0.2)
        x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-(((x[:, None] - v[None, :]) / h) ** 2) / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
        mine = got[got["cls"] == cls].sort_values("grid_idx")
        assert np.allclose(mine["x"], x, atol=1e-12)
        assert np.allclose(mine["density"], dens, rtol=1e-9, atol=1e-12)


def test_nearest_class_match_matches_reference(spark, sf001):
    pool = pd.read_parquet(f"{sf001}/pool.parquet").drop_duplicates("sample_id")
    from sievekit.functions import labels as L

    first = spark.read.parquet(f"{sf001}/pool.parquet").select("sample_id", L.first_class("label_json").alias("c")).distinct().toPandas()
    pool = pool.merge(first, on="sample_id")
    lab = pool[pool["c"].notna()]
    cen = {c: np.stack(g["embedding"].to_numpy()).astype(float).mean(axis=0) for c, g in lab.groupby("c")}
    names = sorted(cen, key=lambda s: s.encode())
    mat = np.stack([cen[n] for n in names])
    got = {r["sample_id"]: (r["match"], r["cosine"], r["correct"]) for r in evaluation.nearest_class_match(spark, sf001).collect()}
    for _, r in pool.iterrows():
        e = np.asarray(r["embedding"], dtype=float)
        cos = mat @ e / (np.linalg.norm(mat, axis=1) * np.linalg.norm(e))
        k = int(np.argmax(cos))
        m, c, ok = got[r["sample_id"]]
        assert m == names[k] and abs(c - cos[k]) < 1e-12
        assert ok == (None if r["c"] is None or pd.isna(r["c"]) else names[k] == r["c"])


def test_greedy_ensemble_matches_reference(spark, sf001):
    truth = A.labelled_truth(spark.read.parquet(f"{sf001}/pool.parquet"), spark.read.parquet(f"{sf001}/categories.parquet")).toPandas()
    passes = A.round_passes(spark.read.parquet(f"{sf001}/scores.parquet")).toPandas()
    wide = passes.pivot(index="sample_id", columns="pass_id", values="probs").dropna()
    rows = truth.merge(wide, left_on="sample_id", right_index=True)
    P = np.stack([np.stack(rows[k].to_numpy()) for k in range(5)])
    y = rows["truth"].to_numpy()

    def loss(counts):
        mix = sum(P[k] * c for k, c in enumerate(counts)) / sum(counts)
        q = np.clip(mix, 1e-15, 1 - 1e-15)
        q = q / q.sum(axis=1, keepdims=True)
        return float(np.mean(-np.log(q[np.arange(len(y)), y])))

    picks = [0] * 5
    for _ in range(5):
        best = min(range(5), key=lambda k: (loss([c + (i == k) for i, c in enumerate(picks)]), k))
        picks[best] += 1
    got = {r["pass_id"]: (r["picks"], r["final_loss"]) for r in evaluation.greedy_ensemble(spark, sf001).collect()}
    assert [got[k][0] for k in range(5)] == picks
    assert abs(got[0][1] - loss(picks)) < 1e-9


def test_drop_collinear_clusters(spark, sf001):
    got = tabular.drop_collinear(spark, sf001).toPandas()
    assert got.groupby("cluster")["kept"].sum().eq(1).all()
    assert sorted(got["cluster"].unique()) == list(range(got["cluster"].nunique()))


def test_rank_scale_matches_reference(spark, sf001):
    from statistics import NormalDist

    c = pd.read_parquet(f"{sf001}/contacts.parquet")[["contact_id", "balance"]]

    def num(s):
        try:
            v = float(s.strip())
        except (AttributeError, ValueError):
            return None
        return v if math.isfinite(v) else None

    c["b"] = c["balance"].map(num)
    valid = c[c["b"].notna()].sort_values(["b", "contact_id"]).reset_index(drop=True)
    n = len(valid)
    nd = NormalDist()
    ref = {int(r.contact_id): nd.inv_cdf((j * 1.998 / (n - 1) - 0.999 + 1) / 2) / math.sqrt(2) for j, r in valid.iterrows()}
    got = {r["contact_id"]: r["balance_gauss"] for r in tabular.rank_scale(spark, sf001).collect()}
    assert {k for k, v in got.items() if v is not None} == set(ref)
    assert all(abs(got[k] - v) < 1e-9 for k, v in ref.items())


def _geohash(lat, lon, precision=12):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    la, lo = [-90.0, 90.0], [-180.0, 180.0]
    bits, out, even = [], [], True
    while len(out) < precision:
        rng, v = (lo, lon) if even else (la, lat)
        mid = (rng[0] + rng[1]) / 2
        if v > mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
        if len(bits) == 5:
            out.append(alphabet[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geo_features_match_reference(spark, sf001):
    c = pd.read_parquet(f"{sf001}/contacts.parquet")[["contact_id", "lat", "lon"]]
    got = {r["contact_id"]: (r["dist_km"], r["geohash"]) for r in tabular.geo_features(spark, sf001).collect()}
    for r in c.itertuples():
        ok = r.lat is not None and r.lon is not None and -90 <= r.lat <= 90 and -180 <= r.lon <= 180
        d, g = got[r.contact_id]
        if not ok:
            assert d is None and g is None
            continue
        p, q = math.radians(r.lat), math.radians(r.lon)
        ref_d = 2 * 6371.0 * math.asin(math.sqrt(math.sin(p / 2) ** 2 + math.cos(p) * math.sin(q / 2) ** 2))
        assert abs(d - ref_d) < 1e-9 and g == _geohash(r.lat, r.lon)


def test_ranks_of_common_values_are_broadcast(spark):
    rows = [(n, 0, float(n % 7 == 0) * n) for n in range(2000)] + [(n, 1, -float(n)) for n in range(2000)]
    long = spark.createDataFrame(rows, "contact_id long, k int, v double")
    ranks = pd.DataFrame(rows, columns=["contact_id", "k", "v"])
    ranks["r"] = ranks.groupby("k").v.rank()
    ranks["cnt"] = ranks.groupby(["k", "v"]).v.transform("size")
    table = spark.createDataFrame(ranks[["k", "v", "r", "cnt"]].drop_duplicates().astype({"k": "int32"}))
    got = tabular._rank_rows(long, table, 2)
    assert "BroadcastHashJoin" in got._jdf.queryExecution().executedPlan().toString()
    want = ranks.pivot(index="contact_id", columns="k", values="r")
    assert {r[0]: r[1:] for r in got.collect()} == {n: tuple(x) for n, x in zip(want.index, want.to_numpy())}
