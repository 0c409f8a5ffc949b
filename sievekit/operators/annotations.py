"""Ground-truth annotations: revision merging, validation and box geometry.

Annotations arrive COCO-style with ``bbox = [x, y, w, h]`` in pixels.  All
downstream work uses pixel corners ``x1, y1, x2, y2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievekit.sources.tables import latest_by


def latest_annotations(ann: DataFrame) -> DataFrame:
    """Per ann_id the revision with the latest ``updated_at`` (exact repeats once)."""
    return latest_by(ann, ["ann_id"], "updated_at")


def distinct_images(images: DataFrame) -> DataFrame:
    """One row per image_id (repeated image rows are copies)."""
    return images.distinct()


def has_four_values(bbox: Column | str = "bbox") -> Column:
    b = F.col(bbox) if isinstance(bbox, str) else bbox
    return b.isNotNull() & (F.size(b) == 4) & ~F.exists(b, lambda v: v.isNull())


def bbox_parts(bbox: str = "bbox") -> dict[str, Column]:
    b = F.col(bbox)
    return {"bx": b[0], "by": b[1], "bw": b[2], "bh": b[3]}


def with_corners(df: DataFrame, bbox: str = "bbox") -> DataFrame:
    """Add ``x1, y1, x2, y2`` from ``[x, y, w, h]``."""
    b = F.col(bbox)
    return df.withColumns({"x1": b[0], "y1": b[1], "x2": b[0] + b[2], "y2": b[1] + b[3]})


def valid_boxes(ann: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Latest revisions with a 4-value bbox of positive size (and a known category).

    The category table is small and fixed, so the membership test is a
    broadcast semi join.
    """
    rows = latest_annotations(ann)
    b = F.col("bbox")
    rows = rows.filter(has_four_values("bbox")).filter((b[2] > 0) & (b[3] > 0))
    if categories is not None:
        rows = rows.join(F.broadcast(categories.select("category_id")), "category_id", "left_semi")
    return with_corners(rows)


def image_sizes(images: DataFrame) -> DataFrame:
    """``image_id, width, height`` with known sizes only."""
    return (
        distinct_images(images)
        .filter(F.col("width").isNotNull() & F.col("height").isNotNull())
        .select("image_id", "width", "height")
    )


def clip_corners(width: Column, height: Column) -> dict[str, Column]:
    """Corners clipped to ``[0, width] x [0, height]``."""
    return {
        "cx1": F.least(F.greatest(F.col("x1"), F.lit(0.0)), width.cast("double")),
        "cy1": F.least(F.greatest(F.col("y1"), F.lit(0.0)), height.cast("double")),
        "cx2": F.least(F.greatest(F.col("x2"), F.lit(0.0)), width.cast("double")),
        "cy2": F.least(F.greatest(F.col("y2"), F.lit(0.0)), height.cast("double")),
    }


def strip_extension(name: Column) -> Column:
    """File name without its extension (text after the last '.' of the last path part)."""
    return F.regexp_replace(name, r"\.[^./\\]*$", "")


def extension(name: Column) -> Column:
    """Lower-cased text after the last '.'; null without a dot."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))
