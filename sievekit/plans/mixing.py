"""Augmentation across boxes and images: pasted copies of objects, and blends of two images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.functions.hashing import hash_key, shuffled
from sievekit.operators import annotations as AN
from sievekit.operators.boxes import overlap_pairs
from sievekit.operators.neighbours import with_previous
from sievekit.operators.suppression import resolve_rounds
from sievekit.sources.tables import load

CORNERS = ["x1", "y1", "x2", "y2"]


def _labels(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Valid boxes with a known class on images of known size."""
    ann = load(spark, root, "annotations", ["ann_id", "image_id", "category_id", "bbox", "updated_at", *extra])
    sizes = AN.image_sizes(load(spark, root, "images", ["image_id", "width", "height"]))
    return AN.valid_boxes(ann, load(spark, root, "categories")).join(sizes, "image_id")


def paste_objects(spark: SparkSession, root: str, max_cover: float = 0.3) -> DataFrame:
    """Objects mirrored into the other half of their image, where they cover less than ``max_cover`` of every box there.

    Objects are tried in order of ``ann_id``, and each pasted one counts for those after it.  Conflicts come
    from an overlap join and are resolved in rounds, so a crowded image is not one task's work.
    """
    boxes = _labels(spark, root, "segmentation").withColumns(AN.clip_corners(F.col("width"), F.col("height")))
    boxes = boxes.drop(*CORNERS).withColumnsRenamed({f"c{c}": c for c in CORNERS}).where("x2 > x1 AND y2 > y1")
    keys = ["image_id", "ann_id", "category_id"]
    present = boxes.select(*keys, *CORNERS)
    mirrored = boxes.where("segmentation IS NOT NULL").select(*keys, (F.col("width") - F.col("x2")).alias("x1"), "y1", (F.col("width") - F.col("x1")).alias("x2"), "y2")

    def covering(under: DataFrame) -> DataFrame:
        """Pairs of a mirrored object (``a_``) and a box (``b_``) of which it hides too much."""
        pairs = overlap_pairs(mirrored, under, ["image_id"])
        common = (F.least("a_x2", "b_x2") - F.greatest("a_x1", "b_x1")) * (F.least("a_y2", "b_y2") - F.greatest("a_y1", "b_y1"))
        return pairs.where(common / ((F.col("b_x2") - F.col("b_x1")) * (F.col("b_y2") - F.col("b_y1"))) >= max_cover)

    free = mirrored.join(covering(present).select(F.col("a_ann_id").alias("ann_id")).distinct(), "ann_id", "left_anti")
    free_ids = free.select("ann_id")
    edges = covering(mirrored).where("b_ann_id < a_ann_id").select(F.col("b_ann_id").alias("src"), F.col("a_ann_id").alias("dst"), "iou")
    edges = edges.join(free_ids.toDF("src"), "src", "left_semi").join(free_ids.toDF("dst"), "dst", "left_semi")
    nodes = free.select("ann_id", F.lit(0.0).alias("_score"), F.lit(False).alias("_first"))
    pasted = resolve_rounds(nodes, edges, "ann_id").where("kept").select("ann_id")
    return free.join(pasted, "ann_id", "left_semi").select("ann_id", "image_id", "category_id", *CORNERS)


def draw_partners(images: DataFrame, seed: int, per_piece: int = 1000) -> DataFrame:
    """A different random image for each: ``image_id``, ``partner_id``, and ``ratio``, drawn from Beta(32, 32).

    Images take the one before them in a shuffled order, the first one the last.  The order and
    the ratio follow from seed and id alone.  A single image has no partner.
    """
    ordered = images.select("image_id", shuffled(seed, "image_id").alias("place"), F.lit(0).alias("all"))
    n, first, last = ordered.agg(F.count(F.lit(1)), F.min_by("image_id", "place"), F.max_by("image_id", "place")).first()
    if n < 2:
        return images.sparkSession.createDataFrame([], "image_id long, partner_id long, ratio double")
    pairs = with_previous(ordered, "all", "place", ["image_id"], span=min(2**62, 2**64 * per_piece // n))
    partner = F.when(F.col("image_id") == first, F.lit(last)).otherwise(F.col("prev_image_id"))
    # the middle one of 63 even draws has the distribution Beta(32, 32)
    draws = F.array(*(F.shiftrightunsigned(hash_key(seed + k, "image_id"), 11) / float(2**53) for k in range(63)))
    return pairs.select("image_id", partner.alias("partner_id"), F.array_sort(draws)[31].alias("ratio"))


def mixup_images(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Every labelled image blended with a random other one: the ratio and the labels of both, in the first one's pixels."""
    labels = _labels(spark, root).select("image_id", "width", "height", "ann_id", "category_id", *CORNERS)
    sizes = labels.select("image_id", "width", "height").distinct()
    mixes = draw_partners(sizes, seed).join(sizes, "image_id")
    own = mixes.drop("width", "height").join(labels, "image_id")
    added = labels.withColumnsRenamed({"image_id": "partner_id", "width": "_w", "height": "_h"}).join(mixes, "partner_id")
    added = added.withColumns({c: F.col(c) * (F.col("width") / F.col("_w") if c[0] == "x" else F.col("height") / F.col("_h")) for c in CORNERS})
    names = ["image_id", "partner_id", "ratio", "ann_id", "category_id", *CORNERS]
    return own.select(names).unionByName(added.select(names))
