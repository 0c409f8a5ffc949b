"""Tables and files that jobs write beside their result, and jobs checked against plain versions."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest

from sievekit.operators.misc import ColumnFunction
from sievekit.plans import active, detection, training


def test_chosen_threshold_by_counting(spark, sf001):
    gt, dets = detection._gt(spark, sf001), detection._dets(spark, sf001)
    truth = {r.category_id: r.n_truth for r in detection.n_truth(gt).collect()}
    scores = defaultdict(list)
    for r in detection.label_tp(detection.suppress(dets, 0.001, 0.6, 300), gt, 0.5).collect():
        scores[r.model_id, r.category_id].append((r.score, r.is_tp))
    got = {r.model_id: tuple(r[1:]) for r in detection.choose_detector_threshold(spark, sf001).collect()}
    assert set(got) == {m for m, _ in scores}
    cuts = np.arange(1000) / 999
    for model, found in got.items():
        curves = []
        for category, n_truth in truth.items():
            rows = np.array(scores.get((model, category), np.zeros((0, 2))), dtype=float)
            above = rows[:, 0][:, None] >= cuts
            n, tp = above.sum(axis=0), (above * rows[:, 1][:, None]).sum(axis=0)
            p = np.where(n > 0, tp / np.maximum(n, 1), 1.0 if len(rows) else 0.0)
            r = tp / n_truth
            curves.append((p, r, np.where(p + r > 0, 2 * p * r / np.maximum(p + r, 1e-300), 0.0)))
        p, r, f1 = np.mean(curves, axis=0)
        smooth = np.convolve(np.pad(f1, 50, mode="edge"), np.ones(101) / 101, mode="valid")
        k = int(np.flatnonzero(smooth >= smooth.max() - 1e-9)[0])
        assert found == pytest.approx((k / 999, p[k], r[k], f1[k]))


def test_candidates_for_review_are_a_coco_document(spark, sf001, tmp_path):
    rows = detection.auto_annotate_images(spark, sf001, min_score=0.3, out_dir=str(tmp_path / "out")).collect()
    document = json.load(open(tmp_path / "out" / "candidates.json"))
    assert rows and {(a["id"], a["image_id"], a["category_id"], tuple(a["bbox"])) for a in document["annotations"]} == {(r.det_id, r.image_id, r.category_id, tuple(r.bbox)) for r in rows}
    assert {i["id"] for i in document["images"]} == {r.image_id for r in rows}
    assert {r.name for r in rows} <= {c["name"] for c in document["categories"]}


def test_unusable_labels_are_set_aside(spark, sf001, tmp_path):
    known = {r.sample_id for r in active.labeling_round(spark, sf001, out_dir=str(tmp_path / "out")).where("status = 'labelled'").collect()}
    invalid = {r.sample_id for r in spark.read.parquet(str(tmp_path / "out" / "invalid_labels")).collect()}
    labelled = {r.sample_id for r in spark.read.parquet(f"{sf001}/pool.parquet").where("label_json IS NOT NULL").collect()}
    assert invalid and invalid | known == labelled and not invalid & known


def test_grid_targets_by_a_plain_loop(spark, sf001):
    want = {}
    for r in sorted(training._gt_sized(spark, sf001).collect(), key=lambda r: r.ann_id):
        x1, x2 = (min(max(v, 0), r.width) * 416 / r.width for v in (r.x1, r.x2))
        y1, y2 = (min(max(v, 0), r.height) * 416 / r.height for v in (r.y1, r.y2))
        if x2 <= x1 or y2 <= y1:
            continue
        for k, (w, h) in enumerate(training.GRID_ANCHORS):
            stride = training.GRID_STRIDES[k // 3]
            x, y, area = (x1 + x2) / 2 / stride, (y1 + y2) / 2 / stride, (x2 - x1) * (y2 - y1)
            want[r.image_id, k, int(x), int(y)] = (r.ann_id, x % 1, y % 1, np.log((x2 - x1) / w), np.log((y2 - y1) / h), min(area, w * h) / max(area, w * h))
    rows = training.encode_grid_targets(spark, sf001).collect()
    got = {(r.image_id, r.anchor, r.gx, r.gy): (r.ann_id, r.tx, r.ty, r.tw, r.th, r.area_ratio) for r in rows}
    assert got.keys() == want.keys() and len(got) == len(rows)
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in got)
    assert all(0 <= r.gx < r.grid and 0 <= r.gy < r.grid and r.scale == r.anchor // 3 for r in rows)


def test_dynamic_assignment_by_a_plain_loop(spark, sf0001):
    def iou(a, b):
        common = max(0, min(a.x2, b.x2) - max(a.x1, b.x1)) * max(0, min(a.y2, b.y2) - max(a.y1, b.y1))
        return common / ((a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - common) if common else 0.0

    boxes, dets = training._gt(spark, sf0001).collect(), defaultdict(list)
    for d in training._dets(spark, sf0001).collect():
        dets[d.image_id, d.model_id].append(d)
    claims = defaultdict(list)
    for g in boxes:
        for (image, model), candidates in dets.items():
            if image != g.image_id:
                continue
            found = []
            for d in candidates:
                x, y = (d.x1 + d.x2) / 2, (d.y1 + d.y2) / 2
                inside = g.x1 <= x <= g.x2 and g.y1 <= y <= g.y2
                near = max(abs(x - (g.x1 + g.x2) / 2), abs(y - (g.y1 + g.y2) / 2)) < 48
                if (overlap := iou(g, d)) > 0 and (inside or near):
                    other = 20.0 if d.category_id != g.category_id else -np.log(max(d.score, 1e-8))
                    found.append((-3 * np.log(overlap + 1e-8) + other + (0 if inside and near else 1e5), d.det_id, overlap))
            k = max(1, int(sum(sorted((f[2] for f in found), reverse=True)[:10])))
            for cost, det_id, _ in sorted(found)[:k]:
                claims[model, det_id].append((cost, g.ann_id, k))
    want = {key: min(c)[1:] for key, c in claims.items()}
    got = {(r.model_id, r.det_id): (r.ann_id, r.k) for r in training.assign_dynamic_k(spark, sf0001).collect()}
    assert want and got == want


def test_saved_stage_keeps_its_function(spark, tmp_path):
    factor = 3
    ColumnFunction(lambda c: c * factor, "id", "more").save(str(tmp_path / "stage"))
    got = ColumnFunction.load(str(tmp_path / "stage")).transform(spark.range(3))
    assert [tuple(r) for r in got.collect()] == [(0, 0), (1, 3), (2, 6)]
