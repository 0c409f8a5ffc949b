"""Box geometry and the overlap join.

Overlapping box pairs are found with a keyed spatial-grid equi-join instead
of a per-image nested loop: each box is listed under every grid cell it
touches, boxes meet only in shared cells, and a pair is kept only in the one
cell that contains the top-left corner of its intersection.  A dense image
(tens of thousands of boxes) therefore produces work proportional to its
local overlaps, not to the square of its box count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL = 256.0


def iou(ax1, ay1, ax2, ay2, bx1, by1, bx2, by2, plus_one: bool = False) -> Column:
    """Intersection over union of two corner boxes; a zero union gives 0.

    ``plus_one`` counts widths and heights as ``x2 - x1 + 1`` (pixel-inclusive).
    """
    e = F.lit(1.0 if plus_one else 0.0)
    iw = F.greatest(F.least(ax2, bx2) - F.greatest(ax1, bx1) + e, F.lit(0.0))
    ih = F.greatest(F.least(ay2, by2) - F.greatest(ay1, by1) + e, F.lit(0.0))
    inter = iw * ih
    area_a = (ax2 - ax1 + e) * (ay2 - ay1 + e)
    area_b = (bx2 - bx1 + e) * (by2 - by1 + e)
    union = area_a + area_b - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def overlap_metrics(iou: str, a: str = "a_", b: str = "b_") -> dict[str, Column]:
    """GIoU, DIoU and CIoU of two boxes with positive sides, from their ``iou`` column and prefixed corner columns.

    GIoU takes off the share of the enclosing box that neither covers, DIoU the squared distance of the
    centres over the enclosing box's squared diagonal, and CIoU also a term for differing proportions.
    """
    (ax1, ay1, ax2, ay2), (bx1, by1, bx2, by2) = ([F.col(p + c) for c in ("x1", "y1", "x2", "y2")] for p in (a, b))
    value = F.col(iou)
    width, height = F.greatest(ax2, bx2) - F.least(ax1, bx1), F.greatest(ay2, by2) - F.least(ay1, by1)
    union = ((ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1)) / (value + 1)
    apart = ((ax1 + ax2 - bx1 - bx2) ** 2 + (ay1 + ay2 - by1 - by2) ** 2) / 4
    shape = (F.atan((bx2 - bx1) / (by2 - by1)) - F.atan((ax2 - ax1) / (ay2 - ay1))) ** 2 * (4 / math.pi**2)
    diou = value - apart / (width * width + height * height)
    return {
        "giou": value - (width * height - union) / (width * height),
        "diou": diou,
        "ciou": diou - F.when(shape > 0, shape * shape / (shape - value + 1)).otherwise(0.0),
    }


def _cells(x1: Column, y1: Column, x2: Column, y2: Column, cell: float, pad: float) -> Column:
    cx = F.sequence(F.floor((x1 - pad) / cell).cast("long"), F.floor((x2 + pad) / cell).cast("long"))
    cy = F.sequence(F.floor((y1 - pad) / cell).cast("long"), F.floor((y2 + pad) / cell).cast("long"))
    return F.flatten(F.transform(cx, lambda i: F.transform(cy, lambda j: F.struct(i.alias("gx"), j.alias("gy")))))


def overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    min_iou: float = 0.0,
    strict: bool = False,
    plus_one: bool = False,
    cell: float = DEFAULT_CELL,
    left_prefix: str = "a_",
    right_prefix: str = "b_",
) -> DataFrame:
    """All pairs of boxes with equal ``keys`` whose IoU is >= ``min_iou`` (> when ``strict``).

    Both inputs carry ``keys`` plus ``x1, y1, x2, y2`` and any other columns;
    non-key columns are returned with the given prefixes, plus ``iou``.
    Pairs need a positive intersection (a zero IoU is never returned).
    """
    pad = 1.0 if plus_one else 0.0

    def prep(df: DataFrame, prefix: str) -> DataFrame:
        other = [c for c in df.columns if c not in keys]
        renamed = df.select(*keys, *[F.col(c).alias(prefix + c) for c in other])
        return renamed.withColumn(
            "_g", F.explode(_cells(F.col(prefix + "x1"), F.col(prefix + "y1"), F.col(prefix + "x2"), F.col(prefix + "y2"), cell, pad))
        ).select("*", F.col("_g.gx").alias("_gx"), F.col("_g.gy").alias("_gy")).drop("_g")

    a = prep(left, left_prefix)
    b = prep(right, right_prefix)
    pairs = a.join(b, [*keys, "_gx", "_gy"])

    def L(c: str) -> Column:
        return F.col(left_prefix + c)

    def R(c: str) -> Column:
        return F.col(right_prefix + c)

    # the reference point (top-left of the intersection) lies in exactly one cell
    ref_x = F.floor(F.greatest(L("x1"), R("x1")) / cell)
    ref_y = F.floor(F.greatest(L("y1"), R("y1")) / cell)
    value = iou(L("x1"), L("y1"), L("x2"), L("y2"), R("x1"), R("y1"), R("x2"), R("y2"), plus_one)
    pairs = pairs.filter((F.col("_gx") == ref_x) & (F.col("_gy") == ref_y)).drop("_gx", "_gy").withColumn("iou", value)
    cond = (F.col("iou") > min_iou) if strict else (F.col("iou") >= min_iou)
    return pairs.filter(cond & (F.col("iou") > 0))
