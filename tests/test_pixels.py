"""Pixel jobs on small stored images and frames with gaps, faults and changed sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from sievekit.operators.neighbours import with_previous
from sievekit.plans import pixels


@pytest.mark.parametrize("span", [1, 3, 1000])
def test_previous_rows_across_gaps_and_pieces(spark, span):
    places = {1: [0, 1, 5, 6, 7, 20, 21], 2: [3], 3: [-4, 2, 900]}
    rows = [(k, n, f"{k}:{n}") for k, ns in places.items() for n in ns]
    got = with_previous(spark.createDataFrame(rows + rows[:4], "k long, n long, v string"), "k", "n", ["v", "n"], span)
    want = [(k, n, f"{k}:{n}", b and f"{k}:{b[0]}", b and b[0]) for k, ns in places.items() for n, b in zip(ns, [None, *((m,) for m in ns)])]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_motion_between_frames(spark, tmp_path):
    draw = np.random.default_rng(2)
    frames = []
    for k in [*range(12), 15, 2000, 2001]:
        h, w = (4, 6) if k != 9 else (6, 4)
        grey = draw.integers(0, 256, h * w).tolist()
        grey = {3: None, 5: grey[:-1], 7: [None, *grey[1:]]}.get(k, grey)
        frames.append((7, k, h, w, grey))
    spark.createDataFrame(frames * 2, "video_id long, frame_idx long, height int, width int, grey array<int>").write.parquet(str(tmp_path / "frame_pixels.parquet"))
    got = {r.frame_idx: r.changed_share for r in pixels.frame_motion(spark, str(tmp_path)).collect()}
    want = {}
    for (_, k, *size, now), before in zip(frames, [None, *frames]):
        usable = before and before[2:4] == tuple(size) and all(g is not None and len(g) == 24 and None not in g for g in (now, before[4]))
        want[k] = float(np.mean(np.abs(np.subtract(now, before[4])) > 100)) if usable else None
    assert got == want and {k for k, v in want.items() if v is None} == {0, 3, 4, 5, 6, 7, 8, 9, 10}


def test_objects_without_a_crop_are_listed(spark, sf001, tmp_path):
    crops = pixels.build_crop_dataset(spark, sf001, str(tmp_path / "out"))
    left_out = spark.read.parquet(str(tmp_path / "out" / "left_out"))
    reasons = {r.reason for r in left_out.select("reason").distinct().collect()}
    assert {"no stored pixels", "image size unknown"} <= reasons
    assert not {r.ann_id for r in left_out.collect()} & {r.ann_id for r in crops.collect()}
    folders = {p.name for p in (tmp_path / "out" / "crops").glob("class=*")}
    assert folders == {f"class={r.name}" for r in crops.select("name").distinct().collect()}
    assert all(len(r.pixels) == r.crop_height * r.crop_width * r.channels for r in crops.collect())


def test_model_input_by_the_formula():
    draw = np.random.default_rng(4)
    means, stds = (0.485, 0.456, 0.406), (0.229, 0.224, 0.225)
    for height, width, channels in [(16, 16, 3), (16, 9, 1), (7, 16, 4), (1, 1, 3), (40, 3, 3), (12, 31, 1)]:
        image = draw.integers(0, 256, (height, width, channels))
        new = [16 * n // min(height, width) for n in (height, width)]
        got, want = pixels.image_tensor(image), []
        for channel in range(3):
            for r in range(14):
                for c in range(14):
                    ends = []
                    for k, (i, old) in enumerate(zip((r, c), (height, width))):
                        place = min(max((round((new[k] - 14) / 2) + i + 0.5) * old / new[k] - 0.5, 0), old - 1)
                        ends.append([(int(place), 1 - place % 1), (min(int(place) + 1, old - 1), place % 1)])
                    value = sum(image[y, x, 0 if channels == 1 else channel] * a * b for y, a in ends[0] for x, b in ends[1])
                    want.append((value / 255 - means[channel]) / stds[channel])
        assert got.tolist() == pytest.approx(want)


def test_unreadable_images_keep_a_row(spark, sf001):
    rows = pixels.prepare_image_tensors(spark, sf001).collect()
    stored = spark.read.parquet(f"{sf001}/image_pixels.parquet")
    assert len(rows) == stored.select("image_id").distinct().count()
    assert all((r.tensor is None) != (r.error is None) and (r.tensor is None or len(r.tensor) == 588) for r in rows)
    assert any(r.error for r in rows)


def test_altered_copies(spark, sf001):
    copies = {(r.image_id, r.method): r for r in pixels.augment_pixels(spark, sf001, seed=3).collect()}
    again = pixels.augment_pixels(spark, sf001, seed=3)
    assert {(r.image_id, r.method): r for r in again.repartition(5).collect()} == copies
    stored = {r.image_id: np.array(r.pixels).reshape(r.height, r.width, 3) for r in spark.read.parquet(f"{sf001}/image_pixels.parquet").collect() if r.pixels and r.channels == 3 and len(r.pixels) == r.height * r.width * 3}
    lost = 0
    for (image_id, method), r in copies.items():
        old, new = stored[image_id], np.array(r.pixels).reshape(stored[image_id].shape)
        if method == "color":
            assert (new == np.minimum(np.floor(old * r.params), 255)).all()
        elif method == "noise":
            changed = (old != new).any(axis=2)
            assert set(map(tuple, new[changed])) <= {(0, 0, 0), (255, 255, 255)}
        else:
            left, top, w, h = map(int, r.params)
            assert left + w <= old.shape[1] and top + h <= old.shape[0] and w * h <= 0.2 * old[:, :, 0].size
            outside = np.ones(old.shape[:2], bool)
            outside[top : top + h, left : left + w] = False
            assert (old == new)[outside].all()
            whole = copies[image_id, "color"].ann_ids
            assert set(r.ann_ids) <= set(whole) and whole == sorted(whole)
            lost += len(whole) - len(r.ann_ids)
    assert lost > 0 and len(copies) % 3 == 0


def test_model_input_leaves_large_batches_in_parts():
    images = [[9] * 12, None, *[[k % 256] * 12 for k in range(2 * pixels.PART_IMAGES)]]
    columns = [range(len(images)), [None if i else "nothing stored" for i in images], [2] * len(images), [2] * len(images), images]
    kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int32()))
    batch = pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["image_id", "error", "height", "width", "pixels"])
    parts = list(pixels.tensors_in_parts([batch]))
    assert [p.num_rows for p in parts] == [pixels.PART_IMAGES, pixels.PART_IMAGES, 2]
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["image_id"] for r in rows] == list(range(len(images)))
    assert rows[1]["tensor"] is None and rows[1]["error"] == "nothing stored"
    assert np.allclose(rows[-1]["tensor"], pixels.image_tensor(np.full((2, 2, 3), images[-1][0])))
