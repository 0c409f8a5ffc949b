"""Annotated-image dataset jobs: ingest, validate, convert, split and weigh ground truth."""

from __future__ import annotations

import uuid
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.functions.hashing import hash_key
from sievekit.operators import annotations as AN
from sievekit.operators.ranking import positions
from sievekit.session import cut_lineage, scratch_path
from sievekit.sources.tables import load, table_path

ANNOTATION_SCHEMA = T.StructType(
    [
        T.StructField("ann_id", T.LongType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
        T.StructField("area", T.DoubleType()),
        T.StructField("iscrowd", T.IntegerType()),
        T.StructField("difficult", T.IntegerType()),
        T.StructField("segmentation", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("keypoints", T.ArrayType(T.DoubleType())),
        T.StructField("annotator", T.StringType()),
        T.StructField("source_format", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def _ann(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return load(spark, root, "annotations", list(cols) if cols else None)


def _images(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return load(spark, root, "images", list(cols) if cols else None)


def _cats(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "categories")


# ---------------------------------------------------------------- ingest


REJECT_REASONS = ("bad_bbox", "empty_box", "unknown_category", "unknown_image", "no_size", "outside")


def validate_annotations(latest: DataFrame, images: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach a rejection reason (first failing check) and clipped corners to merged annotations."""
    imgs = AN.distinct_images(images).select("image_id", "width", "height", "split", F.lit(True).alias("_img"))
    cats = F.broadcast(categories.select("category_id", "name"))
    rows = latest.join(cats, "category_id", "left").join(imgs, "image_id", "left")
    b = F.col("bbox")
    rows = AN.with_corners(rows.withColumn("bbox", F.when(AN.has_four_values("bbox"), b)))
    rows = rows.withColumns(AN.clip_corners(F.col("width"), F.col("height")))
    area = (F.col("cx2") - F.col("cx1")) * (F.col("cy2") - F.col("cy1"))
    reason = (
        F.when(F.col("bbox").isNull(), "bad_bbox")
        .when((b[2] <= 0) | (b[3] <= 0), "empty_box")
        .when(F.col("name").isNull(), "unknown_category")
        .when(F.col("_img").isNull(), "unknown_image")
        .when(F.col("width").isNull() | F.col("height").isNull(), "no_size")
        .when(area <= 0, "outside")
    )
    return rows.withColumn("reason", reason)


def accepted_boxes(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).select(
        "ann_id",
        "image_id",
        "category_id",
        "name",
        F.col("cx1").alias("x1"),
        F.col("cy1").alias("y1"),
        F.col("cx2").alias("x2"),
        F.col("cy2").alias("y2"),
        F.coalesce(F.col("difficult") == 1, F.lit(False)).alias("difficult"),
        F.coalesce(F.col("iscrowd") == 1, F.lit(False)).alias("iscrowd"),
        F.coalesce("split", F.lit("unassigned")).alias("split"),
        "updated_at",
    )


def _latest_committed(fs_root: str, spark: SparkSession) -> str | None:
    """Folder of the newest committed state version below ``fs_root`` (one with a _SUCCESS marker)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(fs_root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    versions = []
    for st in fs.listStatus(jvm_path):
        name = st.getPath().getName()
        if name.startswith("v") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            versions.append(name)
    return f"{fs_root}/{max(versions)}" if versions else None


def ingest_batch(spark: SparkSession, batch: DataFrame, images: DataFrame, categories: DataFrame, state_dir: str) -> DataFrame:
    """Upsert one batch of annotation rows into the merged state and return accepted boxes.

    State versions are immutable folders ``v000001-...``, ``v000002-...``, with a
    part of the name that each attempt draws anew.  A version counts only once
    its ``_SUCCESS`` marker exists, so a run stopped midway leaves the previous
    version in force and a rerun reproduces the same result.  Merging keeps the latest ``updated_at`` per ann_id, so replaying
    a batch or an older revision never changes the table.
    """
    previous = _latest_committed(f"{state_dir}/merged", spark)
    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in ANNOTATION_SCHEMA.fields])
    if previous:
        rows = spark.read.schema(ANNOTATION_SCHEMA).parquet(previous).unionByName(rows)
    merged = AN.latest_annotations(rows)
    n = 1 if previous is None else int(previous.rsplit("/v", 1)[1][:6]) + 1
    version = f"v{n:06d}-{uuid.uuid4().hex[:8]}"
    target = f"{state_dir}/merged/{version}"
    merged.write.mode("errorifexists").parquet(target)
    merged = spark.read.schema(ANNOTATION_SCHEMA).parquet(target)
    validated = validate_annotations(merged, images, categories)
    validated.filter(F.col("reason").isNotNull()).select("ann_id", "reason", "updated_at").write.mode("errorifexists").parquet(
        f"{state_dir}/quarantine/{version}"
    )
    boxes = accepted_boxes(validated)
    boxes.write.mode("errorifexists").partitionBy("split").parquet(f"{state_dir}/boxes/{version}")
    written = spark.read.parquet(f"{state_dir}/boxes/{version}")
    return written.select(*boxes.columns)


def ingest_annotations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge annotation revisions, quarantine invalid rows and write clean corner boxes by split."""
    batch = spark.read.schema(ANNOTATION_SCHEMA).parquet(table_path(root, "annotations"))
    images = _images(spark, root, "image_id", "width", "height", "split")
    state = out_dir or scratch_path(spark, "ingest-annotations")
    boxes = ingest_batch(spark, batch, images, _cats(spark, root), state)
    return boxes


# ---------------------------------------------------------------- checks and selections


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Images without annotations and annotations whose image is not registered."""
    images = _images(spark, root, "image_id").distinct()
    ann = AN.latest_annotations(_ann(spark, root, "ann_id", "image_id", "updated_at")).select("image_id")
    no_labels = images.join(ann.distinct(), "image_id", "left_anti").select(
        F.lit("image_without_labels").alias("kind"), "image_id", F.lit(None).cast("long").alias("n_annotations")
    )
    no_image = (
        ann.join(images, "image_id", "left_anti")
        .groupBy("image_id")
        .agg(F.count(F.lit(1)).alias("n_annotations"))
        .select(F.lit("labels_without_image").alias("kind"), "image_id", "n_annotations")
    )
    return no_labels.unionByName(no_image)


def filter_images_by_labels(spark: SparkSession, root: str, wanted: tuple[str, ...] = ("forklift", "pallet")) -> DataFrame:
    """All boxes of the images that show at least one object of a ``wanted`` class."""
    categories = load(spark, root, "categories", ["category_id", "name"])
    boxes = AN.valid_boxes(_ann(spark, root, "ann_id", "image_id", "category_id", "bbox", "updated_at"), categories)
    boxes = boxes.join(F.broadcast(categories), "category_id").withColumn("wanted", F.col("name").isin(*wanted))
    shown = boxes.where("wanted").select("image_id").distinct().join(_images(spark, root, "image_id"), "image_id", "left_semi")
    return boxes.join(shown, "image_id", "left_semi").select("ann_id", "image_id", "name", "wanted", "x1", "y1", "x2", "y2")


FILTER_IMAGES_BY_LABELS_SQL = """
WITH a AS (SELECT ann_id, arg_max({'i': image_id, 'c': category_id, 'b': bbox}, updated_at) AS v FROM annotations GROUP BY ann_id),
g AS (SELECT ann_id, v.i AS image_id, name, name IN ('forklift', 'pallet') AS wanted, v.b[1] AS x1, v.b[2] AS y1, v.b[1] + v.b[3] AS x2, v.b[2] + v.b[4] AS y2
      FROM a JOIN categories ON category_id = v.c
      WHERE len(v.b) = 4 AND len(list_filter(v.b, lambda q: q IS NULL)) = 0 AND v.b[3] > 0 AND v.b[4] > 0)
SELECT * FROM g WHERE image_id IN (SELECT image_id FROM images) AND image_id IN (SELECT image_id FROM g WHERE wanted)
"""


def find_split_leaks(spark: SparkSession, root: str, splits: tuple[str, ...] = ("train", "val", "test")) -> DataFrame:
    """Image contents that are in more than one split, with their number of images in each."""
    images = _images(spark, root, "image_id", "split", "file_bytes", "content_sha1").distinct()
    images = images.where(F.col("split").isin(*splits) & (F.col("file_bytes") > 0) & F.col("content_sha1").isNotNull())
    counts = images.groupBy(F.lower("content_sha1").alias("content_sha1")).agg(*(F.count_if(F.col("split") == s).alias(f"n_{s}") for s in splits))
    return counts.where(sum((F.col(f"n_{s}") > 0).cast("int") for s in splits) > 1)


FIND_SPLIT_LEAKS_SQL = """
SELECT lower(content_sha1) AS content_sha1, count(DISTINCT image_id) FILTER (split = 'train') AS n_train,
       count(DISTINCT image_id) FILTER (split = 'val') AS n_val, count(DISTINCT image_id) FILTER (split = 'test') AS n_test
FROM images WHERE split IN ('train', 'val', 'test') AND file_bytes > 0 AND content_sha1 IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT split) > 1
"""


def filter_annotated_images(spark: SparkSession, root: str, min_keypoints: int = 10) -> DataFrame:
    """Images usable for detection training."""
    images = _images(spark, root, "image_id").distinct()
    ann = AN.latest_annotations(_ann(spark, root, "ann_id", "image_id", "bbox", "keypoints", "updated_at"))
    ann = ann.filter(AN.has_four_values("bbox"))
    b = F.col("bbox")
    kp = F.col("keypoints")
    has_kp = kp.isNotNull() & (F.size(kp) >= 3)
    n_triples = F.floor(F.size(kp) / 3).cast("int")
    n_visible = F.when(
        has_kp, F.size(F.filter(F.sequence(F.lit(0), n_triples - 1), lambda i: kp[i * 3 + 2] > 0))
    ).otherwise(F.lit(0))
    per_image = ann.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.bool_and((b[2] <= 1) | (b[3] <= 1)).alias("_tiny"),
        F.bool_or(has_kp).alias("_has_kp"),
        F.sum(F.when(has_kp, n_visible).otherwise(0)).cast("long").alias("n_visible_keypoints"),
    )
    kept = per_image.filter(~F.col("_tiny") & (~F.col("_has_kp") | (F.col("n_visible_keypoints") >= min_keypoints)))
    return kept.join(images, "image_id", "left_semi").select("image_id", "n_annotations", "n_visible_keypoints")


def remap_categories(spark: SparkSession, root: str, supercategory: str = "vehicle") -> DataFrame:
    """Keep one supercategory's annotations and renumber its categories densely from 0."""
    cats = _cats(spark, root).filter(F.col("supercategory") == supercategory)
    kept = positions(cats.select("category_id", "name"), [F.col("category_id")], name="_pos").select(
        "category_id", "name", (F.col("_pos") - 1).cast("int").alias("new_class")
    )
    ann = AN.latest_annotations(_ann(spark, root, "ann_id", "image_id", "category_id", "updated_at"))
    return ann.join(F.broadcast(kept), "category_id").select("ann_id", "image_id", "category_id", "new_class", "name")


def clip_and_filter_boxes(spark: SparkSession, root: str, wh_thr: float = 2.0, ar_thr: float = 100.0, area_thr: float = 0.1) -> DataFrame:
    """Clip boxes to their image and keep those still usable for training."""
    ann = AN.latest_annotations(_ann(spark, root, "ann_id", "image_id", "category_id", "bbox", "updated_at"))
    ann = AN.with_corners(ann.filter(AN.has_four_values("bbox")))
    rows = ann.join(AN.image_sizes(_images(spark, root, "image_id", "width", "height")), "image_id")
    rows = rows.withColumns(AN.clip_corners(F.col("width"), F.col("height")))
    w1, h1 = F.col("cx2") - F.col("cx1"), F.col("cy2") - F.col("cy1")
    w0, h0 = F.col("bbox")[2], F.col("bbox")[3]
    keep = (
        (w1 > wh_thr)
        & (h1 > wh_thr)
        & (F.greatest(w1 / h1, h1 / w1) < ar_thr)
        & (w0 * h0 > 0)
        & ((w1 * h1) / (w0 * h0) > area_thr)
    )
    return rows.filter(keep).select(
        "ann_id", "image_id", "category_id",
        F.col("cx1").alias("x1"), F.col("cy1").alias("y1"), F.col("cx2").alias("x2"), F.col("cy2").alias("y2"),
    )


def keypoints_to_coco(spark: SparkSession, root: str) -> DataFrame:
    """Person keypoints as COCO keypoint records (occluded points marked visible)."""
    ann = AN.latest_annotations(_ann(spark, root, "ann_id", "image_id", "bbox", "keypoints", "updated_at"))
    ann = ann.filter(F.col("keypoints").isNotNull() & AN.has_four_values("bbox"))
    kp = F.transform("keypoints", lambda x, i: F.when((i % 3 == 2) & (x == 1), F.lit(2.0)).otherwise(x))
    return ann.select("ann_id", "image_id", kp.alias("keypoints"), "bbox").select(
        "ann_id",
        "image_id",
        "keypoints",
        F.size(F.filter("keypoints", lambda x, i: (i % 3 == 2) & (x > 0))).cast("int").alias("num_keypoints"),
        "bbox",
        (F.col("bbox")[2] * F.col("bbox")[3]).alias("area"),
    )


def polygon_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Enclosing box of the polygon points that lie inside the image."""
    ann = AN.latest_annotations(_ann(spark, root, "ann_id", "image_id", "segmentation", "updated_at"))
    ann = ann.filter(F.col("segmentation").isNotNull())
    rows = ann.join(AN.image_sizes(_images(spark, root, "image_id", "width", "height")), "image_id")

    def points(poly):
        n = F.floor(F.size(poly) / 2).cast("int")
        return F.when(
            n >= 1, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(poly[i * 2].alias("x"), poly[i * 2 + 1].alias("y")))
        ).otherwise(F.array().cast("array<struct<x:double,y:double>>"))

    pts = F.flatten(F.transform("segmentation", lambda p: F.coalesce(points(p), F.array().cast("array<struct<x:double,y:double>>"))))
    inside = F.filter(
        pts,
        lambda p: (p["x"] >= 0) & (p["x"] <= F.col("width")) & (p["y"] >= 0) & (p["y"] <= F.col("height")),
    )
    used = rows.select("ann_id", "image_id", inside.alias("p")).filter(F.size("p") > 0)
    xs = F.transform("p", lambda q: q["x"])
    ys = F.transform("p", lambda q: q["y"])
    return used.select(
        "ann_id",
        "image_id",
        F.size("p").cast("int").alias("n_points"),
        F.array_min(xs).alias("x1"),
        F.array_min(ys).alias("y1"),
        F.array_max(xs).alias("x2"),
        F.array_max(ys).alias("y2"),
    )


def label_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Images and objects per split and class, with class shares of each split."""
    boxes = AN.valid_boxes(_ann(spark, root, "ann_id", "image_id", "category_id", "bbox", "updated_at"), _cats(spark, root))
    imgs = AN.distinct_images(_images(spark, root, "image_id", "split")).select(
        "image_id", F.coalesce("split", F.lit("unassigned")).alias("split")
    )
    objs = boxes.join(imgs, "image_id")
    per = objs.groupBy("split", "category_id").agg(
        F.count_distinct("image_id").alias("n_images"), F.count(F.lit(1)).alias("n_objects")
    )
    totals = objs.groupBy("split").agg(F.count(F.lit(1)).alias("_tot"))
    return per.join(F.broadcast(totals), "split").select(
        "split", "category_id", "n_images", "n_objects", (F.col("n_objects") / F.col("_tot")).alias("share")
    )


def _class_weight_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cats = _cats(spark, root).select("category_id")
    ann = AN.latest_annotations(_ann(spark, root, "ann_id", "image_id", "category_id", "updated_at"))
    objs = ann.join(F.broadcast(cats), "category_id", "left_semi")
    counts = objs.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    per_cat = cats.join(counts, "category_id", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    agg = per_cat.agg(
        F.sum(1.0 / F.greatest(F.col("n"), F.lit(1))).alias("_z"), F.sum("n").alias("_total"), F.count(F.lit(1)).alias("_k")
    ).first()
    weights = per_cat.select(
        "category_id",
        "n",
        ((1.0 / F.greatest(F.col("n"), F.lit(1))) / F.lit(agg["_z"])).alias("inverse"),
        F.when(F.col("n") > 0, F.lit(agg["_total"]) / (F.lit(agg["_k"]) * F.col("n"))).alias("balanced"),
    )
    return weights, objs


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Normalised inverse-frequency and balanced class weights."""
    return _class_weight_table(spark, root)[0]


def image_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per-image sampling weight: summed inverse-frequency weights of its objects."""
    weights, objs = _class_weight_table(spark, root)
    return (
        objs.join(F.broadcast(weights.select("category_id", "inverse")), "category_id")
        .groupBy("image_id")
        .agg(F.count(F.lit(1)).alias("n_objects"), F.sum("inverse").alias("weight"))
    )


# ---------------------------------------------------------------- image catalogue


def catalogue_images(spark: SparkSession, root: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Validate the image catalogue and set aside unusable or duplicate files with a reason."""
    imgs = AN.distinct_images(_images(spark, root, "image_id", "file_name", "width", "height", "channels", "file_bytes", "content_sha1"))
    digest = F.lower(F.col("content_sha1"))
    firsts = imgs.filter(F.col("content_sha1").isNotNull()).groupBy(digest.alias("_d")).agg(F.min("image_id").alias("_first"))
    rows = imgs.withColumn("_d", digest).join(firsts, "_d", "left")
    dup_of = F.when(F.col("_first") != F.col("image_id"), F.col("_first"))
    status = (
        F.when(F.col("file_bytes") == 0, "empty")
        .when(F.col("width").isNull() | F.col("height").isNull(), "unreadable")
        .when(F.col("channels").isNull() | (F.col("channels") != 3), "not_rgb")
        .when(dup_of.isNotNull(), "duplicate")
        .otherwise("ok")
    )
    name = F.trim(F.col("file_name"))
    out = rows.select(
        "image_id", name.alias("file_name"), AN.extension(name).alias("ext"), "width", "height", status.alias("status"), dup_of.alias("dup_of")
    )
    if write:
        target = out_dir or scratch_path(spark, "catalogue")
        out = cut_lineage(out)
        out.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{target}/quarantine")
        out.filter(F.col("status") == "ok").write.mode("errorifexists").parquet(f"{target}/usable")
    return out


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense sequential ids and new file names in file-name order."""
    imgs = AN.distinct_images(_images(spark, root, "image_id", "file_name")).select("image_id", F.trim("file_name").alias("name"))
    ranked = positions(imgs, [F.col("name"), F.col("image_id")], name="new_id")
    ext = F.coalesce(F.lower(F.substring_index("name", ".", -1)), F.lit(""))
    return ranked.select(
        "image_id", "new_id", F.concat(F.format_string("%06d", F.col("new_id")), F.lit("."), ext).alias("new_name")
    )


ASPECT_EDGES = [2 ** (j / 3 - 1) for j in range(7)]


def aspect_ratio_groups(spark: SparkSession, root: str) -> DataFrame:
    """Quantised aspect-ratio group of every image with a known size."""
    imgs = AN.image_sizes(_images(spark, root, "image_id", "width", "height"))
    aspect = F.col("width") / F.col("height")
    grp = F.lit(0)
    for e in ASPECT_EDGES:
        grp = grp + F.when(aspect >= F.lit(e), 1).otherwise(0)
    return imgs.select("image_id", aspect.alias("aspect"), grp.cast("int").alias("grp"))


def split_dataset(
    spark: SparkSession, root: str, trainval: float = 0.9, train: float = 0.9, seed: int = 0, out_dir: str | None = None, write: bool = True
) -> DataFrame:
    """Exact-size train/val/test split of images; annotations follow their image."""
    imgs = _images(spark, root, "image_id").distinct()
    n = imgs.count()
    tv = int(math.floor(trainval * n))
    n_train = int(math.floor(train * tv))
    ranked = positions(imgs.withColumn("_h", hash_key(seed, "image_id")), [F.col("_h"), F.col("image_id")], name="_pos")
    split = F.when(F.col("_pos") <= n_train, "train").when(F.col("_pos") <= tv, "val").otherwise("test")
    assigned = cut_lineage(ranked.select("image_id", split.alias("split")))
    ann = AN.latest_annotations(_ann(spark, root))
    counts = ann.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_annotations"))
    out = assigned.join(counts, "image_id", "left").select(
        "image_id", "split", F.coalesce("n_annotations", F.lit(0)).cast("long").alias("n_annotations")
    )
    if write:
        target = out_dir or scratch_path(spark, "split-dataset")
        full = AN.distinct_images(_images(spark, root))
        full.drop("split").join(assigned, "image_id").write.mode("errorifexists").partitionBy("split").parquet(f"{target}/images")
        ann.join(assigned, "image_id").write.mode("errorifexists").partitionBy("split").parquet(f"{target}/annotations")
    return out


# ---------------------------------------------------------------- geometry for training inputs


DEFAULT_ANCHORS = [(10, 13), (16, 30), (33, 23), (30, 61), (62, 45), (59, 119), (116, 90), (156, 198), (373, 326)]


def _scaled_boxes(spark: SparkSession, root: str, size: int = 640) -> DataFrame:
    boxes = AN.valid_boxes(_ann(spark, root, "ann_id", "image_id", "category_id", "bbox", "updated_at"), _cats(spark, root))
    sizes = AN.image_sizes(_images(spark, root, "image_id", "width", "height"))
    s = F.lit(float(size)) / F.greatest(F.col("width"), F.col("height"))
    return boxes.join(sizes, "image_id").select("ann_id", (F.col("bbox")[2] * s).alias("bw"), (F.col("bbox")[3] * s).alias("bh"))


def _shape_iou(bw, bh, aw: float, ah: float):
    """IoU of two boxes sharing a corner: min(w)*min(h) over the union of the areas."""
    inter = F.least(bw, F.lit(aw)) * F.least(bh, F.lit(ah))
    return inter / (bw * bh + F.lit(aw * ah) - inter)


def anchor_fitness(spark: SparkSession, root: str, thr: float = 4.0) -> DataFrame:
    """Best possible recall, anchors per box and mean best IoU of the default anchors."""
    boxes = _scaled_boxes(spark, root)
    bw, bh = F.col("bw"), F.col("bh")
    fits = [F.least(bw / aw, F.lit(float(aw)) / bw, bh / ah, F.lit(float(ah)) / bh) for aw, ah in DEFAULT_ANCHORS]
    ious = [_shape_iou(bw, bh, float(aw), float(ah)) for aw, ah in DEFAULT_ANCHORS]
    best_fit = F.greatest(*fits)
    n_fit = sum((F.when(f > 1.0 / thr, 1).otherwise(0) for f in fits), F.lit(0))
    return boxes.agg(
        F.count(F.lit(1)).alias("n_boxes"),
        F.avg(F.when(best_fit > 1.0 / thr, 1.0).otherwise(0.0)).alias("bpr"),
        F.avg(n_fit.cast("double")).alias("aat"),
        F.avg(F.greatest(*ious)).alias("mean_best_iou"),
    )


def letterbox_boxes(spark: SparkSession, root: str, size: int = 640, stride: int = 32) -> DataFrame:
    """Boxes mapped into a letterboxed square network input (aspect kept, minimal padding)."""
    ann = AN.latest_annotations(_ann(spark, root, "ann_id", "image_id", "bbox", "updated_at"))
    ann = AN.with_corners(ann.filter(AN.has_four_values("bbox")))
    rows = ann.join(AN.image_sizes(_images(spark, root, "image_id", "width", "height")), "image_id")
    W, H = F.col("width").cast("double"), F.col("height").cast("double")
    r = F.least(F.lit(float(size)) / H, F.lit(float(size)) / W)
    nw, nh = F.bround(W * r, 0), F.bround(H * r, 0)
    pw = F.pmod(F.lit(float(size)) - nw, F.lit(float(stride))) / 2
    ph = F.pmod(F.lit(float(size)) - nh, F.lit(float(stride))) / 2
    rows = rows.withColumns({"r": r, "pad_w": pw, "pad_h": ph})
    return rows.select(
        "ann_id",
        "image_id",
        "r",
        "pad_w",
        "pad_h",
        (F.col("x1") * F.col("r") + F.col("pad_w")).alias("x1"),
        (F.col("y1") * F.col("r") + F.col("pad_h")).alias("y1"),
        (F.col("x2") * F.col("r") + F.col("pad_w")).alias("x2"),
        (F.col("y2") * F.col("r") + F.col("pad_h")).alias("y2"),
    )


def image_tiles(sizes: DataFrame, overlap_ratio: float = 512 / 1500) -> DataFrame:
    """The whole frame (layer 0) and a 2x2 grid of overlapping tiles (layer 1) of every image: ``layer, x0, y0, x1, y1``."""
    W, H = F.col("width"), F.col("height")
    o = F.floor(F.lit(overlap_ratio) * F.least(W, H))
    cw = F.ceil((o + W) / 2)
    ch = F.ceil((o + H) / 2)

    def tile(layer, x0, y0, x1, y1):
        return F.struct(F.lit(layer).alias("layer"), x0.cast("int").alias("x0"), y0.cast("int").alias("y0"), x1.cast("int").alias("x1"), y1.cast("int").alias("y1"))

    lefts = [F.lit(0), F.floor(cw - o)]
    tops = [F.lit(0), F.floor(ch - o)]
    tiles = [tile(0, F.lit(0), F.lit(0), W, H)]
    for y0 in tops:
        for x0 in lefts:
            tiles.append(tile(1, x0, y0, F.least(x0 + cw, W), F.least(y0 + ch, H)))
    return sizes.select("image_id", F.inline(F.array(*tiles)))


def tile_large_images(spark: SparkSession, root: str, overlap_ratio: float = 512 / 1500) -> DataFrame:
    """The whole frame plus a 2x2 grid of overlapping tiles per image, with boxes centred in each."""
    all_tiles = image_tiles(AN.image_sizes(_images(spark, root, "image_id", "width", "height")), overlap_ratio)
    ann = AN.latest_annotations(_ann(spark, root, "ann_id", "image_id", "bbox", "updated_at"))
    b = F.col("bbox")
    centres = ann.filter(AN.has_four_values("bbox") & (b[2] > 0) & (b[3] > 0)).select(
        "image_id", (b[0] + b[2] / 2).alias("cx"), (b[1] + b[3] / 2).alias("cy")
    )
    # each box is tested against its own image's five tiles, then counted per tile
    per_box = centres.join(all_tiles, "image_id").filter(
        (F.col("cx") >= F.col("x0")) & (F.col("cx") < F.col("x1")) & (F.col("cy") >= F.col("y0")) & (F.col("cy") < F.col("y1"))
    )
    counts = per_box.groupBy("image_id", "layer", "x0", "y0").agg(F.count(F.lit(1)).alias("n_boxes"))
    return all_tiles.join(counts, ["image_id", "layer", "x0", "y0"], "left").select(
        "image_id", "layer", "x0", "y0", "x1", "y1", F.coalesce("n_boxes", F.lit(0)).cast("long").alias("n_boxes")
    )


def _assign_expr(anchors: list[tuple[float, float]]):
    """Index of the anchor with the highest shape IoU (ties to the lower index) and that IoU."""
    bw, bh = F.col("bw"), F.col("bh")
    ious = F.array(*[_shape_iou(bw, bh, float(aw), float(ah)) for aw, ah in anchors])
    best = F.array_max(ious)
    return (F.array_position(ious, best) - 1).cast("int"), best


def fit_anchors(spark: SparkSession, root: str, k: int = 9, size: int = 640, min_side: float = 2.0, max_iter: int = 100) -> DataFrame:
    """k-medians anchor shapes under 1 - IoU, iterated to a fixed point.

    Each round assigns boxes to their best anchor with a Column expression
    over the k current anchors, and recomputes every anchor as the exact
    median width and height of its boxes (a grouped aggregate).  The box
    sizes are cached once; rounds stop when no anchor changes.  An anchor
    that loses all its boxes is re-seeded at the worst-fitting box.
    """
    boxes = _scaled_boxes(spark, root, size).filter((F.col("bw") >= min_side) & (F.col("bh") >= min_side))
    boxes = boxes.select("ann_id", "bw", "bh").persist()
    anchors = [(float(a), float(b)) for a, b in DEFAULT_ANCHORS[:k]]

    for _ in range(max_iter):
        idx, iou = _assign_expr(anchors)
        assigned = boxes.withColumns({"a": idx, "iou": iou})
        stats = assigned.groupBy("a").agg(F.median("bw").alias("w"), F.median("bh").alias("h")).collect()
        new = list(anchors)
        seen = set()
        for r in stats:
            new[r["a"]] = (float(r["w"]), float(r["h"]))
            seen.add(r["a"])
        missing = [j for j in range(k) if j not in seen]
        if missing:
            worst = assigned.orderBy(F.col("iou").asc(), F.col("ann_id").asc()).limit(len(missing)).collect()
            for j, r in zip(missing, worst):
                new[j] = (float(r["bw"]), float(r["bh"]))
        if new == anchors:
            break
        anchors = new

    idx, iou = _assign_expr(anchors)
    final = boxes.withColumns({"a": idx, "iou": iou}).groupBy("a").agg(
        F.count(F.lit(1)).alias("n_boxes"), F.avg("iou").alias("mean_iou")
    )
    order = sorted(range(k), key=lambda j: (anchors[j][0] * anchors[j][1], j))
    table = F.array(
        *[F.struct(F.lit(j).alias("a"), F.lit(rank).alias("anchor_idx"), F.lit(anchors[j][0]).alias("w"), F.lit(anchors[j][1]).alias("h")) for rank, j in enumerate(order)]
    )
    # k fitted shapes (a literal table of k rows) joined to the final per-anchor statistics
    shapes = spark.range(1).select(F.inline(table))
    return final.join(shapes, "a", "right").select(
        F.col("anchor_idx").cast("int"), "w", "h", F.coalesce("n_boxes", F.lit(0)).cast("long").alias("n_boxes"), "mean_iou"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

_LATEST_ANN_SQL = """
ann AS (SELECT DISTINCT ON (ann_id) * FROM annotations ORDER BY ann_id, updated_at DESC),
img AS (SELECT DISTINCT ON (image_id) * FROM images ORDER BY image_id)
"""

FIND_ORPHANS_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """
SELECT 'image_without_labels' AS kind, image_id, CAST(NULL AS BIGINT) AS n_annotations
FROM img WHERE image_id NOT IN (SELECT image_id FROM ann)
UNION ALL
SELECT 'labels_without_image', image_id, count(*) FROM ann
WHERE image_id NOT IN (SELECT image_id FROM img) GROUP BY image_id
"""
)

CLASS_WEIGHTS_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
n AS (
  SELECT c.category_id, count(a.ann_id) AS n
  FROM categories c LEFT JOIN ann a ON a.category_id = c.category_id GROUP BY c.category_id
)
SELECT category_id, n,
  (1.0 / greatest(n, 1)) / sum(1.0 / greatest(n, 1)) OVER () AS inverse,
  CASE WHEN n > 0 THEN sum(n) OVER () / (count(*) OVER () * n) END AS balanced
FROM n
"""
)

LABEL_STATISTICS_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
obj AS (
  SELECT a.image_id, a.category_id, coalesce(i.split, 'unassigned') AS split
  FROM ann a JOIN img i USING (image_id)
  WHERE a.bbox IS NOT NULL AND len(a.bbox) = 4 AND list_count(a.bbox) = 4 AND a.bbox[3] > 0 AND a.bbox[4] > 0
    AND a.category_id IN (SELECT category_id FROM categories)
)
SELECT split, category_id, count(DISTINCT image_id) AS n_images, count(*) AS n_objects,
  count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM obj GROUP BY split, category_id
"""
)

ASSIGN_IDS_SQL = """
WITH img AS (SELECT DISTINCT ON (image_id) image_id, trim(file_name) AS name FROM images ORDER BY image_id),
r AS (SELECT image_id, name, row_number() OVER (ORDER BY name, image_id) AS new_id FROM img)
SELECT image_id, new_id, printf('%06d', new_id) || '.' || lower(string_split(name, '.')[-1]) AS new_name FROM r
"""

ASPECT_RATIO_GROUPS_SQL = """
WITH img AS (SELECT DISTINCT ON (image_id) * FROM images WHERE width IS NOT NULL AND height IS NOT NULL ORDER BY image_id)
SELECT image_id, width / height AS aspect,
  CAST((SELECT count(*) FROM range(7) t(j) WHERE pow(2, j / 3.0 - 1) <= width / height) AS INTEGER) AS grp
FROM img
"""

CATALOGUE_IMAGES_SQL = """
WITH img AS (SELECT DISTINCT ON (image_id) * FROM images ORDER BY image_id),
d AS (SELECT lower(content_sha1) AS h, min(image_id) AS first FROM img WHERE content_sha1 IS NOT NULL GROUP BY 1)
SELECT image_id, trim(file_name) AS file_name,
  CASE WHEN strpos(trim(file_name), '.') > 0 THEN lower(string_split(trim(file_name), '.')[-1]) END AS ext,
  width, height,
  CASE WHEN file_bytes = 0 THEN 'empty'
       WHEN width IS NULL OR height IS NULL THEN 'unreadable'
       WHEN channels IS NULL OR channels <> 3 THEN 'not_rgb'
       WHEN d.first IS NOT NULL AND d.first <> image_id THEN 'duplicate'
       ELSE 'ok' END AS status,
  CASE WHEN d.first <> image_id THEN d.first END AS dup_of
FROM img LEFT JOIN d ON lower(img.content_sha1) = d.h
"""

CLIP_AND_FILTER_BOXES_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
b AS (
  SELECT a.ann_id, a.image_id, a.category_id, a.bbox[3] AS w0, a.bbox[4] AS h0,
    least(greatest(a.bbox[1], 0), i.width) AS x1, least(greatest(a.bbox[2], 0), i.height) AS y1,
    least(greatest(a.bbox[1] + a.bbox[3], 0), i.width) AS x2, least(greatest(a.bbox[2] + a.bbox[4], 0), i.height) AS y2
  FROM ann a JOIN img i USING (image_id)
  WHERE a.bbox IS NOT NULL AND len(a.bbox) = 4 AND list_count(a.bbox) = 4 AND i.width IS NOT NULL AND i.height IS NOT NULL
)
SELECT ann_id, image_id, category_id, x1, y1, x2, y2 FROM b
WHERE x2 - x1 > 2 AND y2 - y1 > 2 AND greatest((x2 - x1) / (y2 - y1), (y2 - y1) / (x2 - x1)) < 100
  AND w0 * h0 > 0 AND (x2 - x1) * (y2 - y1) / (w0 * h0) > 0.1
"""
)

LETTERBOX_BOXES_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
b AS (
  SELECT a.ann_id, a.image_id, a.bbox, CAST(i.width AS DOUBLE) AS W, CAST(i.height AS DOUBLE) AS H
  FROM ann a JOIN img i USING (image_id)
  WHERE a.bbox IS NOT NULL AND len(a.bbox) = 4 AND list_count(a.bbox) = 4 AND i.width IS NOT NULL AND i.height IS NOT NULL
),
r AS (SELECT *, least(640 / H, 640 / W) AS r FROM b),
p AS (SELECT *, ((640 - round_even(W * r, 0)) % 32) / 2 AS pad_w, ((640 - round_even(H * r, 0)) % 32) / 2 AS pad_h FROM r)
SELECT ann_id, image_id, r, pad_w, pad_h, bbox[1] * r + pad_w AS x1, bbox[2] * r + pad_h AS y1,
  (bbox[1] + bbox[3]) * r + pad_w AS x2, (bbox[2] + bbox[4]) * r + pad_h AS y2
FROM p
"""
)

TILE_LARGE_IMAGES_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
i AS (SELECT image_id, width AS W, height AS H FROM img WHERE width IS NOT NULL AND height IS NOT NULL),
g AS (SELECT *, floor(512 / 1500 * least(W, H)) AS o FROM i),
s AS (SELECT *, ceil((o + W) / 2) AS cw, ceil((o + H) / 2) AS ch FROM g),
tiles AS (
  SELECT image_id, 0 AS layer, 0 AS x0, 0 AS y0, W AS x1, H AS y1 FROM s
  UNION ALL
  SELECT image_id, 1, xs.x0, ys.y0, least(xs.x0 + cw, W), least(ys.y0 + ch, H)
  FROM s, LATERAL (SELECT unnest([0, floor(cw - o)]) AS x0) xs, LATERAL (SELECT unnest([0, floor(ch - o)]) AS y0) ys
),
c AS (
  SELECT image_id, bbox[1] + bbox[3] / 2 AS cx, bbox[2] + bbox[4] / 2 AS cy FROM ann
  WHERE bbox IS NOT NULL AND len(bbox) = 4 AND list_count(bbox) = 4 AND bbox[3] > 0 AND bbox[4] > 0
)
SELECT t.image_id, CAST(t.layer AS INTEGER) AS layer, CAST(t.x0 AS INTEGER) AS x0, CAST(t.y0 AS INTEGER) AS y0,
  CAST(t.x1 AS INTEGER) AS x1, CAST(t.y1 AS INTEGER) AS y1,
  count(c.image_id) AS n_boxes
FROM tiles t LEFT JOIN c ON c.image_id = t.image_id AND c.cx >= t.x0 AND c.cx < t.x1 AND c.cy >= t.y0 AND c.cy < t.y1
GROUP BY ALL
"""
)

KEYPOINTS_TO_COCO_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
k AS (
  SELECT ann_id, image_id, bbox,
    list_transform(keypoints, lambda x, i: CASE WHEN i % 3 = 0 AND x = 1 THEN 2.0 ELSE x END) AS kp
  FROM ann WHERE keypoints IS NOT NULL AND bbox IS NOT NULL AND len(bbox) = 4 AND list_count(bbox) = 4
)
SELECT ann_id, image_id, kp AS keypoints,
  CAST(len(list_filter(kp, lambda x, i: i % 3 = 0 AND x > 0)) AS INTEGER) AS num_keypoints, bbox, bbox[3] * bbox[4] AS area
FROM k
"""
)

REMAP_CATEGORIES_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
k AS (
  SELECT category_id, name, CAST(row_number() OVER (ORDER BY category_id) - 1 AS INTEGER) AS new_class
  FROM categories WHERE supercategory = 'vehicle'
)
SELECT a.ann_id, a.image_id, a.category_id, k.new_class, k.name FROM ann a JOIN k USING (category_id)
"""
)

EXPORT_YOLO_LABELS_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
c AS (SELECT category_id, CAST(row_number() OVER (ORDER BY category_id) - 1 AS INTEGER) AS cls FROM categories),
b AS (
  SELECT a.ann_id, a.image_id, a.bbox, i.file_name, CAST(i.width AS DOUBLE) AS W, CAST(i.height AS DOUBLE) AS H, c.cls
  FROM ann a JOIN img i USING (image_id) JOIN c USING (category_id)
  WHERE a.bbox IS NOT NULL AND len(a.bbox) = 4 AND list_count(a.bbox) = 4 AND a.bbox[3] > 0 AND a.bbox[4] > 0
    AND coalesce(a.difficult, 0) <> 1 AND i.width IS NOT NULL AND i.height IS NOT NULL
)
SELECT ann_id, image_id, regexp_replace(trim(file_name), '\\.[^./\\\\]*$', '') || '.txt' AS label_file, cls,
  (bbox[1] + bbox[3] / 2) / W AS cx, (bbox[2] + bbox[4] / 2) / H AS cy, bbox[3] / W AS nw, bbox[4] / H AS nh
FROM b
"""
)

INGEST_ANNOTATIONS_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
v AS (
  SELECT a.*, c.name, i.width, i.height, i.split, i.image_id IS NOT NULL AS has_img,
    CASE WHEN a.bbox IS NOT NULL AND len(a.bbox) = 4 AND list_count(a.bbox) = 4 THEN a.bbox END AS b
  FROM ann a LEFT JOIN categories c USING (category_id) LEFT JOIN img i USING (image_id)
),
k AS (
  SELECT *, least(greatest(b[1], 0), width) AS cx1, least(greatest(b[2], 0), height) AS cy1,
    least(greatest(b[1] + b[3], 0), width) AS cx2, least(greatest(b[2] + b[4], 0), height) AS cy2
  FROM v
)
SELECT ann_id, image_id, category_id, name, cx1 AS x1, cy1 AS y1, cx2 AS x2, cy2 AS y2,
  coalesce(difficult = 1, false) AS difficult, coalesce(iscrowd = 1, false) AS iscrowd, coalesce(split, 'unassigned') AS split, updated_at
FROM k
WHERE b IS NOT NULL AND b[3] > 0 AND b[4] > 0 AND name IS NOT NULL AND has_img AND width IS NOT NULL AND height IS NOT NULL
  AND (cx2 - cx1) * (cy2 - cy1) > 0
"""
)

FILTER_ANNOTATED_IMAGES_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
a AS (
  SELECT image_id, bbox, keypoints IS NOT NULL AND len(keypoints) >= 3 AS has_kp,
    CASE WHEN keypoints IS NOT NULL AND len(keypoints) >= 3
      THEN len(list_filter(range(CAST(floor(len(keypoints) / 3) AS BIGINT)), lambda t: keypoints[t * 3 + 3] > 0)) ELSE 0 END AS vis
  FROM ann WHERE bbox IS NOT NULL AND len(bbox) = 4 AND list_count(bbox) = 4
),
g AS (
  SELECT image_id, count(*) AS n_annotations, bool_and(bbox[3] <= 1 OR bbox[4] <= 1) AS tiny, bool_or(has_kp) AS any_kp,
    CAST(sum(vis) AS BIGINT) AS n_visible_keypoints
  FROM a GROUP BY image_id
)
SELECT image_id, n_annotations, n_visible_keypoints FROM g
WHERE image_id IN (SELECT image_id FROM img) AND NOT tiny AND (NOT any_kp OR n_visible_keypoints >= 10)
"""
)

POLYGON_BOXES_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
s AS (
  SELECT a.ann_id, a.image_id, i.width AS W, i.height AS H, unnest(a.segmentation) AS poly
  FROM ann a JOIN img i USING (image_id) WHERE a.segmentation IS NOT NULL AND i.width IS NOT NULL AND i.height IS NOT NULL
),
p AS (
  SELECT ann_id, image_id, W, H, poly[2 * t + 1] AS x, poly[2 * t + 2] AS y
  FROM s, LATERAL (SELECT unnest(range(CAST(floor(len(poly) / 2) AS BIGINT))) AS t)
)
SELECT ann_id, image_id, CAST(count(*) AS INTEGER) AS n_points, min(x) AS x1, min(y) AS y1, max(x) AS x2, max(y) AS y2
FROM p WHERE x >= 0 AND x <= W AND y >= 0 AND y <= H GROUP BY ann_id, image_id
"""
)

IMAGE_WEIGHTS_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
o AS (SELECT image_id, category_id FROM ann WHERE category_id IN (SELECT category_id FROM categories)),
n AS (SELECT c.category_id, count(o.category_id) AS n FROM categories c LEFT JOIN o USING (category_id) GROUP BY c.category_id),
w AS (SELECT category_id, (1.0 / greatest(n, 1)) / sum(1.0 / greatest(n, 1)) OVER () AS w FROM n)
SELECT image_id, count(*) AS n_objects, sum(w) AS weight FROM o JOIN w USING (category_id) GROUP BY image_id
"""
)

ANCHOR_FITNESS_SQL = (
    "WITH"
    + _LATEST_ANN_SQL
    + """,
b AS (
  SELECT a.ann_id, a.bbox[3] * 640.0 / greatest(i.width, i.height) AS bw, a.bbox[4] * 640.0 / greatest(i.width, i.height) AS bh
  FROM ann a JOIN img i USING (image_id)
  WHERE a.bbox IS NOT NULL AND len(a.bbox) = 4 AND list_count(a.bbox) = 4 AND a.bbox[3] > 0 AND a.bbox[4] > 0
    AND a.category_id IN (SELECT category_id FROM categories) AND i.width IS NOT NULL AND i.height IS NOT NULL
),
an AS (SELECT * FROM (VALUES (10, 13), (16, 30), (33, 23), (30, 61), (62, 45), (59, 119), (116, 90), (156, 198), (373, 326)) t(aw, ah)),
f AS (
  SELECT b.ann_id, b.bw, b.bh, an.aw, an.ah, least(bw / aw, aw / bw, bh / ah, ah / bh) AS fit,
    least(bw, aw) * least(bh, ah) / (bw * bh + aw * ah - least(bw, aw) * least(bh, ah)) AS iou
  FROM b, an
),
per AS (SELECT ann_id, max(fit) AS best_fit, count(*) FILTER (WHERE fit > 0.25) AS n_fit, max(iou) AS best_iou FROM f GROUP BY ann_id)
SELECT count(*) AS n_boxes, avg(CASE WHEN best_fit > 0.25 THEN 1.0 ELSE 0.0 END) AS bpr, avg(n_fit) AS aat, avg(best_iou) AS mean_best_iou FROM per
"""
)
