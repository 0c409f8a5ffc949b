"""Jobs on segmentation masks: curation of predicted masks and their comparison with reference masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.operators import annotations as AN
from sievekit.operators.masks import Layout, draw_polygons, erode, intersect, remove_specks
from sievekit.operators.suppression import greedy_nms
from sievekit.session import scratch_path, ship_package
from sievekit.sources.tables import load

BOX = ["x1", "y1", "x2", "y2"]


def mask_fault() -> Column:
    """Why a mask's ``counts`` cannot be used, or null if they can."""
    counts = F.col("counts")
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, n: acc + n)
    return (
        F.when(counts.isNull(), "no run lengths")
        .when(F.exists(counts, lambda n: n.isNull() | (n < 0)), "a run length is null or negative")
        .when(~total.eqNullSafe(F.col("height").cast("long") * F.col("width")), "run lengths do not add up to the image")
        .when(~F.exists(F.transform(counts, lambda n, k: (k % 2 == 1) & (n > 0)), lambda inside: inside), "no foreground")
    )


def clean_masks(masks: DataFrame, min_pixels: int = 20) -> DataFrame:
    """``masks`` with small holes filled and small islands removed.

    ``counts`` are replaced; new are ``changed``, ``area``, the box of the cleaned mask (``x1``, ``y1``, ``x2``,
    ``y2``: its first and last column and row) and that of the mask as it was (``old_x1`` to ``old_y2``).
    All masks must be free of the faults that :func:`mask_fault` names.
    """
    ship_package(masks.sparkSession)
    kept = [c for c in masks.columns if c != "counts"]
    boxes = [*BOX, *(f"old_{c}" for c in BOX)]
    schema = ", ".join([*(f"`{c}` {masks.schema[c].dataType.simpleString()}" for c in kept), "counts array<int>, changed boolean, area long", *(f"{c} int" for c in boxes)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            layout = Layout(*(batch.column(c).to_numpy() for c in ("height", "width")))
            runs, foreground = layout.runs(batch.column("counts"))
            cleaned, changed = remove_specks(batch.column("counts"), layout, min_pixels)
            corners = np.concatenate((layout.boxes(cleaned), layout.boxes(runs.where(foreground)))).astype(np.int32)
            made = [pa.array(layout.counts(cleaned), pa.list_(pa.int32())), pa.array(changed), pa.array(cleaned.pixels(len(layout))), *map(pa.array, corners)]
            yield pa.record_batch([*(batch.column(c) for c in kept), *made], [*kept, "counts", "changed", "area", *boxes])

    return masks.select(*kept, "counts").mapInArrow(run, schema)


def curate_masks(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    min_iou: float = 0.88,
    min_stability: float = 0.95,
    max_overlap: float = 0.7,
    min_pixels: int = 20,
) -> DataFrame:
    """Confident, stable, distinct masks without specks, written to ``<out_dir>/masks``.

    Masks of one model and image whose boxes overlap by more than ``max_overlap`` are duplicates: the
    surest one stays.  Cleaning changes boxes, so duplicates are dropped once more, and then a
    mask that cleaning did not touch goes before one that it did.  Masks with faulty run lengths go
    to ``<out_dir>/rejects`` with the reason.
    """
    out_dir = out_dir or scratch_path(spark, "masks")
    columns = ["mask_id", "model_id", "image_id", "height", "width", "counts", "predicted_iou", "stability"]
    masks = load(spark, root, "mask_candidates", columns).dropDuplicates(["mask_id"]).withColumn("reason", mask_fault())
    masks.where("reason IS NOT NULL").write.parquet(f"{out_dir}/rejects")

    sure = masks.where((F.col("predicted_iou") > min_iou) & (F.col("stability") >= min_stability) & F.col("reason").isNull())
    path = f"{out_dir}/cleaned"
    clean_masks(sure.select(*columns[:-1]), min_pixels).write.parquet(path)
    cleaned = spark.read.parquet(path)

    images = ["model_id", "image_id"]
    first = cleaned.select("mask_id", *images, "changed", F.col("predicted_iou").alias("score"), *(F.col(f"old_{c}").cast("double").alias(c) for c in BOX))
    distinct = greedy_nms(first, images, max_overlap, ident="mask_id").select("mask_id")
    second = cleaned.join(distinct, "mask_id", "left_semi")
    second = second.select("mask_id", *images, F.when(F.col("changed"), 0.0).otherwise(1.0).alias("score"), *(F.col(c).cast("double") for c in BOX))
    distinct = greedy_nms(second, images, max_overlap, ident="mask_id").select("mask_id")
    cleaned.join(distinct, "mask_id", "left_semi").select("mask_id", *images, "changed", "counts", "area", *BOX).write.parquet(f"{out_dir}/masks")
    return spark.read.parquet(f"{out_dir}/masks")


def mask_overlaps(pairs: DataFrame, edge: float = 0.02) -> DataFrame:
    """``iou`` and ``boundary_iou`` of two masks of one size, ``counts`` and ``reference``, beside the other columns.

    A mask's boundary is what lies within ``edge`` times the image's diagonal of its outline, inside it.
    """
    ship_package(pairs.sparkSession)
    kept = [c for c in pairs.columns if c not in ("counts", "reference", "height", "width")]
    schema = ", ".join([*(f"`{c}` {pairs.schema[c].dataType.simpleString()}" for c in kept), "iou double, boundary_iou double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            height, width = (batch.column(c).to_numpy().astype(np.int64) for c in ("height", "width"))
            reach = np.maximum(np.rint(edge * np.hypot(height, width)).astype(np.int64), 1)
            layout, n = Layout(height, width, 2 * reach), batch.num_rows
            (one, inside), (other, within) = (layout.runs(batch.column(c)) for c in ("counts", "reference"))
            one, other = one.where(inside), other.where(within)
            core, other_core = erode(one, layout, reach), erode(other, layout, reach)
            common = intersect(one, other).pixels(n)
            edges = common - intersect(core, other).pixels(n) - intersect(one, other_core).pixels(n) + intersect(core, other_core).pixels(n)
            sizes = one.pixels(n) + other.pixels(n)
            iou, boundary = common / (sizes - common), edges / (sizes - core.pixels(n) - other_core.pixels(n) - edges)
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(iou), pa.array(boundary)], [*kept, "iou", "boundary_iou"])

    return pairs.select(*kept, "height", "width", "counts", "reference").mapInArrow(run, schema)


def segment_masks_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean overlap of each segmentation model's masks, and of their boundaries, with the reference masks.

    For every object a model's surest mask of the same image size counts; objects without one are
    counted in ``n_objects`` only.
    """
    size = ["object_id", "height", "width"]
    references = load(spark, root, "object_masks", [*size, "counts"]).dropDuplicates(["object_id"]).where(mask_fault().isNull())
    masks = load(spark, root, "mask_candidates", ["mask_id", "model_id", *size, "counts", "predicted_iou"]).dropDuplicates(["mask_id"])
    n_objects = references.count()
    models = masks.select("model_id").distinct()
    best = F.max_by("counts", F.struct("predicted_iou", -F.col("mask_id")))
    predicted = masks.where(mask_fault().isNull()).groupBy("model_id", *size).agg(best.alias("counts"))
    scored = mask_overlaps(predicted.join(references.withColumnRenamed("counts", "reference"), size))
    means = scored.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_scored"), F.avg("iou").alias("mean_iou"), F.avg("boundary_iou").alias("mean_boundary_iou"))
    return models.join(means, "model_id", "left").select("model_id", F.lit(n_objects).cast("long").alias("n_objects"), F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "mean_iou", "mean_boundary_iou")


def polygons_to_masks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every labelled object's polygons drawn as a mask with run lengths, area and box, written to ``<out_dir>/masks``.

    Crowds, and objects without polygons, known class, known image size or any pixel, go to ``<out_dir>/left_out``
    with the reason.  Polygons of fewer than three points, odd length or with nulls are ignored.
    """
    out_dir = out_dir or scratch_path(spark, "polygon-masks")
    ann = AN.latest_annotations(load(spark, root, "annotations", ["ann_id", "image_id", "category_id", "iscrowd", "segmentation", "updated_at"]))
    sizes = AN.distinct_images(load(spark, root, "images", ["image_id", "width", "height"]))
    known = load(spark, root, "categories", ["category_id"]).withColumn("known", F.lit(True))
    usable = F.filter("segmentation", lambda p: p.isNotNull() & (F.size(p) >= 6) & (F.size(p) % 2 == 0) & ~F.exists(p, lambda v: v.isNull()))
    rows = ann.join(F.broadcast(known), "category_id", "left").join(sizes, "image_id", "left").withColumn("polygons", usable)
    reason = (
        F.when(F.col("iscrowd") == 1, "crowd")
        .when(F.col("segmentation").isNull(), "no polygons")
        .when(F.col("known").isNull(), "unknown class")
        .when(F.col("width").isNull() | F.col("height").isNull(), "image size unknown")
    )
    rows = rows.select("ann_id", "image_id", "category_id", "height", "width", "polygons", reason.alias("reason"))
    ship_package(spark)
    kept = ["ann_id", "image_id", "category_id", "height", "width"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            while batch.num_rows:
                layout = Layout(*(batch.column(c).to_numpy() for c in ("height", "width")))
                runs = draw_polygons(batch.column("polygons"), layout)
                area = runs.pixels(len(layout))
                if area.all():
                    made = [pa.array(layout.counts(runs), pa.list_(pa.int32())), pa.array(area), *map(pa.array, layout.boxes(runs).astype(np.int32))]
                    yield pa.record_batch([*(batch.column(c) for c in kept), *made], [*kept, "counts", "area", *BOX])
                    break
                batch = batch.filter(pa.array(area > 0))

    drawn = rows.where("reason IS NULL").select(*kept, "polygons")
    schema = "ann_id long, image_id long, category_id int, height int, width int, counts array<int>, area long, x1 int, y1 int, x2 int, y2 int"
    drawn.mapInArrow(run, schema).write.parquet(f"{out_dir}/masks")
    masks = spark.read.parquet(f"{out_dir}/masks")
    left_out = rows.join(masks.select("ann_id"), "ann_id", "left_anti").select("ann_id", "image_id", F.coalesce("reason", F.lit("no pixel inside")).alias("reason"))
    left_out.write.parquet(f"{out_dir}/left_out")
    return masks
