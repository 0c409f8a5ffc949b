"""Box conversions and simple box transforms as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def convert_boxes(df: DataFrame, src: str, dst: str, width: str = "width", height: str = "height") -> DataFrame:
    """Convert ``b0..b3`` between ``xyxy`` (corners), ``xywh`` (top-left + size),
    ``cxcywh`` (centre + size) and ``ncxcywh`` (centre + size normalised by the image size).

    Writes the result into the same four columns.
    """
    b = [F.col(f"b{i}") for i in range(4)]
    W, H = F.col(width).cast("double"), F.col(height).cast("double")
    if src == "xyxy":
        x1, y1, x2, y2 = b
    elif src == "xywh":
        x1, y1, x2, y2 = b[0], b[1], b[0] + b[2], b[1] + b[3]
    elif src == "cxcywh":
        x1, y1, x2, y2 = b[0] - b[2] / 2, b[1] - b[3] / 2, b[0] + b[2] / 2, b[1] + b[3] / 2
    elif src == "ncxcywh":
        x1, y1, x2, y2 = (b[0] - b[2] / 2) * W, (b[1] - b[3] / 2) * H, (b[0] + b[2] / 2) * W, (b[1] + b[3] / 2) * H
    else:
        raise ValueError(f"unknown box form {src!r}")
    if dst == "xyxy":
        out = [x1, y1, x2, y2]
    elif dst == "xywh":
        out = [x1, y1, x2 - x1, y2 - y1]
    elif dst == "cxcywh":
        out = [(x1 + x2) / 2, (y1 + y2) / 2, x2 - x1, y2 - y1]
    elif dst == "ncxcywh":
        out = [(x1 + x2) / 2 / W, (y1 + y2) / 2 / H, (x2 - x1) / W, (y2 - y1) / H]
    else:
        raise ValueError(f"unknown box form {dst!r}")
    return df.withColumns({f"b{i}": c for i, c in enumerate(out)})


def expand_boxes(df: DataFrame, gain: float = 1.02, pad: float = 10.0, square: bool = False) -> DataFrame:
    """Grow corner boxes ``x1..y2`` about their centre by ``gain`` plus ``pad`` pixels (optionally squared first)."""
    cx, cy = (F.col("x1") + F.col("x2")) / 2, (F.col("y1") + F.col("y2")) / 2
    w, h = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    if square:
        w = h = F.greatest(w, h)
    w2, h2 = (w * gain + pad) / 2, (h * gain + pad) / 2
    return df.withColumns({"x1": cx - w2, "y1": cy - h2, "x2": cx + w2, "y2": cy + h2})


def warp_boxes(df: DataFrame, matrix: list[list[float]], width: Column | str | None = None, height: Column | str | None = None) -> DataFrame:
    """Map the four corners through a 2x3 affine matrix and take their enclosing box, clipped to the image if given."""
    (a, b, c), (d, e, f) = matrix
    xs = [F.col(x) for x in ("x1", "x2", "x2", "x1")]
    ys = [F.col(y) for y in ("y1", "y1", "y2", "y2")]
    tx = [x * a + y * b + c for x, y in zip(xs, ys)]
    ty = [x * d + y * e + f for x, y in zip(xs, ys)]
    out = {"x1": F.least(*tx), "y1": F.least(*ty), "x2": F.greatest(*tx), "y2": F.greatest(*ty)}
    if width is not None and height is not None:
        W = F.col(width) if isinstance(width, str) else width
        H = F.col(height) if isinstance(height, str) else height
        out = {
            "x1": F.least(F.greatest(out["x1"], F.lit(0.0)), W),
            "y1": F.least(F.greatest(out["y1"], F.lit(0.0)), H),
            "x2": F.least(F.greatest(out["x2"], F.lit(0.0)), W),
            "y2": F.least(F.greatest(out["y2"], F.lit(0.0)), H),
        }
    return df.withColumns(out)
