"""Run-length masks against plain pixel-by-pixel versions."""

from __future__ import annotations

from itertools import groupby

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from sievekit.operators.masks import Layout, draw_polygons, erode, intersect, remove_specks
from sievekit.plans import masks as jobs


def encode(image):
    """Run lengths of a 0/1 image, column by column, starting with background."""
    flat = image.T.ravel().tolist()
    return ([0] if flat[0] else []) + [len(list(run)) for _, run in groupby(flat)]


def decode(counts, height, width):
    values = np.repeat(np.arange(len(counts)) % 2, counts)
    return values.reshape(width, height).T.astype(bool)


def components(image):
    """8-connected regions in reading order, each a list of pixels, by flood fill."""
    left, found = set(zip(*np.nonzero(image))), []
    for pixel in sorted(left):
        if pixel not in left:
            continue
        left.discard(pixel)
        region, todo = [], [pixel]
        while todo:
            r, c = todo.pop()
            region.append((r, c))
            near = {(r + i, c + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            todo += near
        found.append(region)
    return found


def without_specks(image, least):
    image = image.copy()
    for region in components(~image):
        if len(region) < least:
            image[tuple(zip(*region))] = True
    islands = components(image)
    largest = max(islands, key=len)
    for region in islands:
        if len(region) < least and region is not largest:
            image[tuple(zip(*region))] = False
    return image


def boundary(image, reach):
    padded = np.pad(image, reach)
    h, w = image.shape
    inside = np.ones_like(image)
    for i in range(2 * reach + 1):
        for j in range(2 * reach + 1):
            inside &= padded[i : i + h, j : j + w]
    return image & ~inside


def box(image):
    rows, columns = np.nonzero(image)
    return [columns.min(), rows.min(), columns.max(), rows.max()]


@pytest.fixture(scope="module")
def images():
    """Random speckled and blocky images of many sizes, single pixels and full images included."""
    draw = np.random.default_rng(1)
    found = [np.ones((1, 1), bool), np.ones((5, 7), bool), np.eye(9, dtype=bool)]
    for _ in range(300):
        h, w = draw.integers(1, 25, 2)
        image = draw.random((h, w)) < draw.choice([0.1, 0.5, 0.9])
        if draw.random() < 0.5:
            image = np.kron(image, np.ones((3, 4), bool))
        image[0, draw.integers(image.shape[1])] = True
        found.append(image)
    return found


def laid_out(images, margin=1):
    heights, widths = (np.array([i.shape[k] for i in images]) for k in (0, 1))
    return Layout(heights, widths, margin), pa.array([encode(i) for i in images], pa.list_(pa.int32()))


def test_specks_go_as_by_flood_fill(images):
    layout, counts = laid_out(images)
    for least in (2, 6, 20):
        runs, altered = remove_specks(counts, layout, least)
        want = [without_specks(i, least) for i in images]
        assert [c.tolist() for c in layout.counts(runs)] == [encode(i) for i in want]
        assert altered.tolist() == [not np.array_equal(i, j) for i, j in zip(images, want)]
        assert layout.boxes(runs).T.tolist() == [box(i) for i in want]
        assert runs.pixels(len(images)).tolist() == [i.sum() for i in want]


def test_common_pixels_and_erosion(images):
    reach = np.arange(len(images)) % 4
    others = [i[::-1, ::-1] for i in images]
    layout, counts = laid_out(images, 2 * reach + 1)
    (one, a), (other, b) = layout.runs(counts), layout.runs(laid_out(others)[1])
    one, other = one.where(a), other.where(b)
    assert intersect(one, other).pixels(len(images)).tolist() == [(i & j).sum() for i, j in zip(images, others)]
    want = [i & ~boundary(i, int(d)) for i, d in zip(images, reach)]
    assert [c.tolist() for c in layout.counts(erode(one, layout, reach))] == [encode(i) for i in want]


def usable(counts, height, width):
    return counts is not None and all(n is not None and n >= 0 for n in counts) and sum(counts) == height * width and sum(counts[1::2]) > 0


def distinct(rows):
    """Greedy removal of overlapping boxes; rows are (order, group, box, ident)."""
    kept = []
    for _, group, b, ident in sorted(rows):
        area = (b[2] - b[0]) * (b[3] - b[1])
        for _, o, _ in (k for k in kept if k[0] == group):
            common = max(0, min(b[2], o[2]) - max(b[0], o[0])) * max(0, min(b[3], o[3]) - max(b[1], o[1]))
            union = area + (o[2] - o[0]) * (o[3] - o[1]) - common
            if union and common / union > 0.7:
                break
        else:
            kept.append((group, b, ident))
    return {ident for _, _, ident in kept}


def test_curated_masks(spark, sf001, tmp_path):
    rows = duckdb.sql(f"SELECT DISTINCT ON (mask_id) mask_id, model_id, image_id, height, width, counts, predicted_iou, stability FROM '{sf001}/mask_candidates.parquet'").fetchall()
    masks = {r[0]: r for r in rows if usable(r[5], r[3], r[4]) and r[6] is not None and r[6] > 0.88 and r[7] >= 0.95}
    before = {k: decode(r[5], r[3], r[4]) for k, r in masks.items()}
    first = distinct([((-r[6], k), r[1:3], box(before[k]), k) for k, r in masks.items()])
    after = {k: without_specks(before[k], 20) for k in first}
    changed = {k: not np.array_equal(before[k], after[k]) for k in first}
    last = distinct([((changed[k], k), masks[k][1:3], box(after[k]), k) for k in first])
    want = sorted((k, *masks[k][1:3], changed[k], encode(after[k]), after[k].sum(), *box(after[k])) for k in last)

    got = jobs.curate_masks(spark, sf001, str(tmp_path / "out"))
    assert got.columns == ["mask_id", "model_id", "image_id", "changed", "counts", "area", "x1", "y1", "x2", "y2"]
    assert sorted(map(tuple, got.collect())) == want
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert {r.mask_id for r in rejects.collect()} == {r[0] for r in rows if not usable(r[5], r[3], r[4])}


def test_report_on_masks(spark, sf001):
    objects = duckdb.sql(f"SELECT DISTINCT ON (object_id) object_id, height, width, counts FROM '{sf001}/object_masks.parquet'").fetchall()
    objects = {r[0]: r[1:] for r in objects if usable(r[3], r[1], r[2])}
    masks = duckdb.sql(f"SELECT DISTINCT ON (mask_id) mask_id, model_id, object_id, height, width, counts, predicted_iou FROM '{sf001}/mask_candidates.parquet'").fetchall()
    best = {}
    for r in sorted(masks, key=lambda r: (r[6] is None, -(r[6] or 0), r[0])):
        if usable(r[5], r[3], r[4]) and r[2] in objects and objects[r[2]][:2] == r[3:5]:
            best.setdefault((r[1], r[2]), r)
    want = {}
    for model in {r[1] for r in masks}:
        scores = []
        for (m, key), r in best.items():
            if m == model:
                h, w, counts = objects[key]
                pair = decode(r[5], h, w), decode(counts, h, w)
                edges = [boundary(i, max(1, round(0.02 * np.hypot(h, w)))) for i in pair]
                scores.append([(a & b).sum() / (a | b).sum() for a, b in (pair, edges)])
        want[model] = (len(objects), len(scores), *np.mean(scores, axis=0))
    got = {r[0]: tuple(r[1:]) for r in jobs.segment_masks_report(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for model, values in want.items():
        assert got[model] == pytest.approx(values)


def inside(polygon, x, y):
    """Even-odd rule for one point."""
    points = list(zip(polygon[::2], polygon[1::2]))
    crossings = 0
    for (xa, ya), (xb, yb) in zip(points, points[1:] + points[:1]):
        if (xa <= x) != (xb <= x):
            crossings += ya + (x - xa) * (yb - ya) / (xb - xa) <= y
    return crossings % 2 == 1


def test_drawn_polygons():
    """Random polygons, also crossing themselves and each other, leaving the image, or too thin for any pixel."""
    draw = np.random.default_rng(3)
    objects, sizes = [[[2.0, 2.0, 8.0, 2.0, 8.0, 6.0, 2.0, 6.0]], [[1.6, 0.0, 1.9, 0.0, 1.7, 9.0]], []], [(9, 10), (9, 9), (4, 4)]
    for _ in range(150):
        h, w = draw.integers(1, 20, 2)
        step = draw.choice([0.01, 0.5])
        objects.append([(np.round(draw.uniform(-5, 25, 2 * draw.integers(3, 9)) / step) * step).tolist() for _ in range(draw.integers(1, 4))])
        sizes.append((h, w))
    layout = Layout(*np.array(sizes).T)
    runs = draw_polygons(pa.array(objects, pa.list_(pa.list_(pa.float64()))), layout)
    want = [np.array([[any(inside(p, c + 0.5, r + 0.5) for p in polygons) for c in range(w)] for r in range(h)]) for polygons, (h, w) in zip(objects, sizes)]
    assert [c.tolist() for c in layout.counts(runs)] == [encode(i) for i in want]
    assert want[0].sum() == 24 and not want[1].any()


def test_masks_from_polygons(spark, sf001, tmp_path):
    got = jobs.polygons_to_masks(spark, sf001, str(tmp_path / "out")).collect()
    left_out = {r.ann_id: r.reason for r in spark.read.parquet(str(tmp_path / "out" / "left_out")).collect()}
    every = {r[0] for r in duckdb.sql(f"SELECT DISTINCT ann_id FROM '{sf001}/annotations.parquet'").fetchall()}
    assert {r.ann_id for r in got} | set(left_out) == every and len(got) + len(left_out) == len(every)
    assert {"crowd", "no polygons", "image size unknown"} <= set(left_out.values())
    for r in got:
        if r.height * r.width < 5_000_000:
            image = decode(r.counts, r.height, r.width)
            assert (sum(r.counts), image.sum(), 0 in r.counts[1:]) == (r.height * r.width, r.area, False)
            assert [r.x1, r.y1, r.x2, r.y2] == box(image)
