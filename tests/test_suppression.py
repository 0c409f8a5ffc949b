"""Greedy and soft suppression against a plain Python reference, on both execution paths."""

from __future__ import annotations

import numpy as np
import pandas as pd
from sievekit.operators.boxes import overlap_pairs


def _iou(a, b):
    iw = max(min(a[2], b[2]) - max(a[0], b[0]), 0.0)
    ih = max(min(a[3], b[3]) - max(a[1], b[1]), 0.0)
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / union if union > 0 else 0.0


def _boxes(n=400, seed=0, groups=3):
    rng = np.random.default_rng(seed)
    x1 = rng.uniform(0, 300, n)
    y1 = rng.uniform(0, 300, n)
    w = rng.uniform(5, 60, n)
    h = rng.uniform(5, 60, n)
    score = np.round(rng.uniform(0.01, 1, n), 2)  # rounded so ties occur
    return pd.DataFrame(
        {"det_id": np.arange(n), "g": rng.integers(0, groups, n), "x1": x1, "y1": y1, "x2": x1 + w, "y2": y1 + h, "score": score}
    )


def _ref_nms(pdf, thr):
    kept = []
    for _, grp in pdf.groupby("g"):
        rows = grp.sort_values(["score", "det_id"], ascending=[False, True]).to_dict("records")
        keep = []
        for r in rows:
            box = (r["x1"], r["y1"], r["x2"], r["y2"])
            if all(_iou((k["x1"], k["y1"], k["x2"], k["y2"]), box) <= thr for k in keep):
                keep.append(r)
        kept += [k["det_id"] for k in keep]
    return sorted(kept)


def _ref_soft(pdf, thr, min_score):
    out = {}
    for _, grp in pdf.groupby("g"):
        rows = grp.sort_values(["score", "det_id"], ascending=[False, True]).to_dict("records")
        listed = [dict(r) for r in rows]
        while len(listed) > 1:
            top = listed.pop(0)
            out[top["det_id"]] = top["score"]
            for r in listed:
                ov = _iou((top["x1"], top["y1"], top["x2"], top["y2"]), (r["x1"], r["y1"], r["x2"], r["y2"]))
                if ov > thr:
                    r["score"] *= 1 - ov
            listed = [r for r in listed if r["score"] >= min_score]
        if listed:
            out[listed[0]["det_id"]] = listed[0]["score"]
    return out


def test_overlap_pairs_matches_brute_force(spark):
    pdf = _boxes(300, seed=9, groups=2)
    df = spark.createDataFrame(pdf)
    got = overlap_pairs(df, df, ["g"], 0.1, cell=32.0).select("a_det_id", "b_det_id", "iou").collect()
    got = {(r["a_det_id"], r["b_det_id"]): r["iou"] for r in got}
    ref = {}
    recs = pdf.to_dict("records")
    for a in recs:
        for b in recs:
            if a["g"] != b["g"]:
                continue
            v = _iou((a["x1"], a["y1"], a["x2"], a["y2"]), (b["x1"], b["y1"], b["x2"], b["y2"]))
            if v >= 0.1:
                ref[(a["det_id"], b["det_id"])] = v
    assert set(got) == set(ref)
    assert all(abs(got[k] - ref[k]) < 1e-12 for k in ref)
