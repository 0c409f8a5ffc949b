"""Pasted objects, blended images, tiles and token vectors against plain loops and laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sievekit.functions.hashing import shuffled
from sievekit.plans import annotations, detection, mixing


def test_pasted_objects_as_by_a_plain_loop(spark, sf001):
    labels = mixing._labels(spark, sf001, "segmentation").collect()
    images = defaultdict(list)
    for r in sorted(labels, key=lambda r: r.ann_id):
        box = (max(r.x1, 0), max(r.y1, 0), min(r.x2, r.width), min(r.y2, r.height))
        if box[2] > box[0] and box[3] > box[1]:
            images[r.image_id].append((r, box))
    want = {}
    for objects in images.values():
        present = [box for _, box in objects]
        for r, (x1, y1, x2, y2) in objects:
            if r.segmentation is None:
                continue
            new = (r.width - x2, y1, r.width - x1, y2)
            hidden = (max(0, min(new[2], b[2]) - max(new[0], b[0])) * max(0, min(new[3], b[3]) - max(new[1], b[1])) / ((b[2] - b[0]) * (b[3] - b[1])) for b in present)
            if all(h < 0.3 for h in hidden):
                present.append(new)
                want[r.ann_id] = new
    got = {r.ann_id: (r.x1, r.y1, r.x2, r.y2) for r in mixing.paste_objects(spark, sf001).collect()}
    assert got == want and len(want) > 100


def test_blends_keep_all_labels_of_both_images(spark, sf001):
    labels = {r.ann_id: r for r in mixing._labels(spark, sf001).collect()}
    per_image, size = Counter(r.image_id for r in labels.values()), {r.image_id: (r.width, r.height) for r in labels.values()}
    rows = mixing.mixup_images(spark, sf001).collect()
    mixes = {(r.image_id, r.partner_id, r.ratio) for r in rows}
    assert {m[0] for m in mixes} == set(per_image) and len(mixes) == len(per_image)
    assert all(image != partner and 0 < ratio < 1 for image, partner, ratio in mixes)
    assert Counter(r.image_id for r in rows) == {image: per_image[image] + per_image[partner] for image, partner, _ in mixes}
    for r in rows:
        source = labels[r.ann_id]
        assert source.image_id in (r.image_id, r.partner_id)
        sx, sy = (size[r.image_id][k] / size[source.image_id][k] for k in (0, 1))
        assert (r.x1, r.y1, r.x2, r.y2) == pytest.approx((source.x1 * sx, source.y1 * sy, source.x2 * sx, source.y2 * sy))


def test_partners_do_not_depend_on_partitions(spark):
    images = spark.range(5000).select(F.col("id").alias("image_id"))
    one, other = ({tuple(r) for r in mixing.draw_partners(images.repartition(n), 3, per_piece=100).collect()} for n in (1, 17))
    assert one == other and {p for _, p, _ in one} == set(range(5000))
    assert mixing.draw_partners(images, 4).where("partner_id = image_id + 1").count() < 10
    ratios = [r for _, _, r in one]
    mean = sum(ratios) / 5000
    # Beta(32, 32) has mean 1/2 and variance 1 / (4 * 65)
    assert abs(mean - 0.5) < 0.004 and abs(sum((r - mean) ** 2 for r in ratios) / 5000 * 260 - 1) < 0.1
    assert mixing.draw_partners(images.limit(1), 3).count() == 0


def test_shuffled_numbers_stay_apart(spark):
    keys = spark.range(-50_000, 50_000).select((F.col("id") * 2**40 + F.col("id") % 7).alias("k"))
    assert keys.select(shuffled(1, "k")).distinct().count() == keys.distinct().count()


def test_tiles_show_each_object_once(spark):
    """Made-up detections on a wide image: inside one tile, across an inner edge, in two tiles, and at the image's edge."""
    sizes = spark.createDataFrame([(1, 3000, 1500)], "image_id long, width int, height int")
    tiles = annotations.image_tiles(sizes)
    grid = sorted((t.layer, t.x0, t.y0, t.x1, t.y1) for t in tiles.collect())
    objects = {1: (100, 100, 300, 300), 2: (grid[1][3] - 300, 100, grid[1][3] + 200, 400), 3: (1450, 50, 1550, 150), 4: (2900, 1400, 3000, 1500)}
    rows = []
    for k, (x1, y1, x2, y2) in objects.items():
        for layer, left, top, right, bottom in grid:
            box = (max(x1, left) - left, max(y1, top) - top, min(x2, right) - left, min(y2, bottom) - top)
            if box[2] > box[0] and box[3] > box[1]:
                rows.append((k, 1, "m", 2, *map(float, box), 0.5, layer, left, top))
    found = spark.createDataFrame(rows, "det_id long, image_id long, model_id string, category_id int, x1 double, y1 double, x2 double, y2 double, score double, layer int, tile_x int, tile_y int")
    got = detection.merge_tiles(found, tiles, sizes).collect()
    assert {r.det_id: (r.x1, r.y1, r.x2, r.y2) for r in got} == objects and len(got) == 4
    assert {r.det_id: r.layer for r in got} == {1: 1, 2: 1, 3: 1, 4: 1}


def test_raw_output_is_decoded(spark):
    """A cell of the middle grid on an image twice as wide as high: 640 x 320 pixels between two bars of 160."""
    raw = [(1, 9, "m", 3, 16, 10, 12, 0.5, 0.25, 0.0, 0.0, 0.9, 0.5), (2, 9, "m", 3, 16, 10, 12, 0.5, 0.25, 0.0, 0.0, 0.5, 0.5), (3, 9, "m", 3, 8, 0, 0, 0.5, 0.5, 0.0, 0.0, 1.0, 1.0)]
    names = "det_id long, image_id long, model_id string, category_id int, stride int, col int, row int, tx double, ty double, tw double, th double, objectness double, class_prob double"
    sizes = spark.createDataFrame([(9, 1280, 640)], "image_id long, width int, height int")
    got = detection.decode_predictions(spark.createDataFrame(raw, names), sizes).collect()
    assert [tuple(r) for r in got] == [(1, 9, "m", 3, 320.0, 56.0, 352.0, 88.0, 0.45)]
