"""Detector post-processing and evaluation jobs.

Detections are raw candidate boxes per model; ground truth comes from the
merged annotation table.  Overlaps are found with the spatial-grid join,
sequential suppression runs per (model, image, class) group, and curves are
built with the distributed ordered scan, so the dense tiled image is handled
like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievekit.operators import annotations as AN
from sievekit.operators.boxes import overlap_metrics, overlap_pairs
from sievekit.operators.ranking import positions
from sievekit.operators.suppression import cap_per_group, greedy_nms, soft_nms
from sievekit.session import cut_lineage, scratch_path
from sievekit.sources.coco import Coco, write_coco
from sievekit.sources.tables import load

DET_COLS = ["det_id", "model_id", "image_id", "category_id", "x1", "y1", "x2", "y2", "score"]
IMAGE_GROUP = ["model_id", "image_id"]
CLASS_GROUP = ["model_id", "image_id", "category_id"]


def _dets(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """One row per det_id (re-delivered batches are exact copies)."""
    return load(spark, root, "detections", DET_COLS + list(extra)).distinct()


def _gt(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid ground truth with a known category: ``ann_id, image_id, category_id, corners, difficult``."""
    ann = load(spark, root, "annotations", ["ann_id", "image_id", "category_id", "bbox", "difficult", "updated_at"])
    return AN.valid_boxes(ann, load(spark, root, "categories")).select(
        "ann_id", "image_id", "category_id", "x1", "y1", "x2", "y2", F.coalesce("difficult", F.lit(0)).alias("difficult")
    )


def _models(dets: DataFrame) -> list[str]:
    """Distinct model ids (a handful of rows)."""
    return sorted(r["model_id"] for r in dets.select("model_id").distinct().collect())


def _per_model(df: DataFrame, models: list[str]) -> DataFrame:
    """Repeat each row once per model (the model list is a short literal)."""
    return df.withColumn("model_id", F.explode(F.array(*[F.lit(m) for m in models])))


# ---------------------------------------------------------------- suppression


def suppress(dets: DataFrame, min_score: float, iou_thr: float, max_det: int = 300) -> DataFrame:
    """Greedy same-class suppression per model and image, then the best ``max_det`` per image."""
    cands = dets.filter(F.col("score") > min_score)
    kept = greedy_nms(cands, CLASS_GROUP, iou_thr)
    return cap_per_group(kept, IMAGE_GROUP, max_det)


def nms_per_image(spark: SparkSession, root: str) -> DataFrame:
    """Greedy NMS of raw candidates (score > 0.25, IoU > 0.45), at most 300 boxes per image."""
    return suppress(_dets(spark, root), 0.25, 0.45).select(*DET_COLS)


def soft_nms_per_image(spark: SparkSession, root: str) -> DataFrame:
    """Linear soft-NMS (IoU > 0.3 decays by 1 - IoU, removal below 0.02) per model, image and class."""
    kept = soft_nms(_dets(spark, root), CLASS_GROUP, 0.3, 0.02)
    return kept.select("det_id", "model_id", "image_id", "category_id", "final_score")


def weighted_box_merge(spark: SparkSession, root: str, iou_thr: float = 0.45) -> DataFrame:
    """Replace each kept box by the score-weighted mean of the candidates overlapping it."""
    cands = _dets(spark, root).filter(F.col("score") > 0.25)
    kept = cap_per_group(greedy_nms(cands, CLASS_GROUP, iou_thr), IMAGE_GROUP, 300)
    pairs = overlap_pairs(
        kept.select(*CLASS_GROUP, "det_id", "score", "x1", "y1", "x2", "y2"),
        cands.select(*CLASS_GROUP, "det_id", "score", "x1", "y1", "x2", "y2"),
        CLASS_GROUP,
        iou_thr,
        strict=True,
    )
    # a box always supports itself, also when its own IoU test is degenerate
    pairs = pairs.filter(F.col("a_det_id") != F.col("b_det_id")).select(
        *CLASS_GROUP, "a_det_id", "a_score", "b_score", "b_x1", "b_y1", "b_x2", "b_y2"
    )
    selfs = kept.select(
        *CLASS_GROUP, F.col("det_id").alias("a_det_id"), F.col("score").alias("a_score"), F.col("score").alias("b_score"),
        F.col("x1").alias("b_x1"), F.col("y1").alias("b_y1"), F.col("x2").alias("b_x2"), F.col("y2").alias("b_y2"),
    )
    allp = pairs.unionByName(selfs)
    w = F.col("b_score")
    merged = allp.groupBy(*CLASS_GROUP, "a_det_id", "a_score").agg(
        F.count(F.lit(1)).alias("n_support"),
        (F.sum(w * F.col("b_x1")) / F.sum(w)).alias("x1"),
        (F.sum(w * F.col("b_y1")) / F.sum(w)).alias("y1"),
        (F.sum(w * F.col("b_x2")) / F.sum(w)).alias("x2"),
        (F.sum(w * F.col("b_y2")) / F.sum(w)).alias("y2"),
    )
    return merged.filter(F.col("n_support") > 1).select(
        F.col("a_det_id").alias("det_id"), "model_id", "image_id", "category_id", F.col("a_score").alias("score"),
        "n_support", "x1", "y1", "x2", "y2",
    )


def export_coco_results(spark: SparkSession, root: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Detections as COCO result records, written as one result file per model."""
    d = _dets(spark, root)
    bbox = F.array(
        F.bround(F.col("x1"), 3), F.bround(F.col("y1"), 3), F.bround(F.col("x2") - F.col("x1"), 3), F.bround(F.col("y2") - F.col("y1"), 3)
    )
    out = d.select("det_id", "model_id", "image_id", "category_id", bbox.alias("bbox"), F.bround("score", 5).alias("score"))
    if write:
        target = out_dir or scratch_path(spark, "coco-results")
        out.write.mode("errorifexists").partitionBy("model_id").json(target)
    return out


def decode_predictions(raw: DataFrame, images: DataFrame, min_score: float = 0.25, side: int = 640) -> DataFrame:
    """Boxes in image pixels from a detector's raw grid output on letterboxed images.

    ``raw`` has ``det_id``, ``image_id``, ``model_id``, ``category_id``, the ``stride`` of its grid, the cell (``col``,
    ``row``), the centre's place in it (``tx``, ``ty``), the logarithms of the sides in strides (``tw``, ``th``), and the
    probabilities ``objectness`` and ``class_prob``.  ``images`` has ``image_id``, ``width`` and ``height``; its longer side
    was scaled to ``side`` and the shorter one centred.  Boxes are clipped to the image; empty ones go.
    """
    rows = raw.withColumn("score", F.col("objectness") * F.col("class_prob")).where(F.col("score") > min_score).join(images, "image_id")
    ratio = F.lit(float(side)) / F.greatest("width", "height")
    found = {}
    for axis, cell, size in (("x", "col", "width"), ("y", "row", "height")):
        centre = (F.col(f"t{axis}") + F.col(cell)) * F.col("stride")
        half = F.exp(F.col("tw" if axis == "x" else "th")) * F.col("stride") / 2
        padding = (side - F.col(size) * ratio) / 2
        for k, place in ((1, centre - half), (2, centre + half)):
            found[f"{axis}{k}"] = F.greatest(F.lit(0.0), F.least((place - padding) / ratio, F.col(size).cast("double")))
    boxes = rows.withColumns(found).where("x2 > x1 AND y2 > y1")
    return boxes.select("det_id", "image_id", "model_id", "category_id", "x1", "y1", "x2", "y2", "score")


def merge_tiles(found: DataFrame, tiles: DataFrame, sizes: DataFrame, margin: float = 20.0, iou_thr: float = 0.7) -> DataFrame:
    """Detections on overlapping tiles in image pixels, without cut objects and duplicates.

    ``found`` has a detection's columns with corners counted from the tile's own, and the tile's ``layer``, ``tile_x`` and
    ``tile_y``; ``tiles`` comes from :func:`sievekit.plans.annotations.image_tiles`, ``sizes`` has the images' sizes.  A box within
    ``margin`` of a tile's edge that is not the image's edge was probably cut, and another tile shows it whole.
    Small tiles, which show more detail, go before the whole frame.
    """
    tile = tiles.withColumnsRenamed({"x0": "tile_x", "y0": "tile_y", "x1": "tile_right", "y1": "tile_bottom"})
    rows = found.join(tile, ["image_id", "layer", "tile_x", "tile_y"]).join(sizes, "image_id")
    rows = rows.withColumns({c: F.col(c) + F.col(f"tile_{c[0]}") for c in ("x1", "y1", "x2", "y2")})
    cut = F.lit(False)
    for low, high, start, end, size in (("x1", "x2", "tile_x", "tile_right", "width"), ("y1", "y2", "tile_y", "tile_bottom", "height")):
        cut |= (F.col(low) - F.col(start) <= margin) & (F.col(low) > margin)
        cut |= (F.col(end) - F.col(high) <= margin) & (F.col(size) - F.col(high) > margin)
    # scores are at most 1, so a layer more outweighs any; an id for each box of a detection settles ties
    place = F.when(F.col("layer") == 0, 0).otherwise(F.when(F.col("tile_x") > 0, 2).otherwise(0) + F.when(F.col("tile_y") > 0, 1).otherwise(0))
    ranked = rows.where(~cut).withColumns({"rank": F.col("layer") + F.col("score"), "box_id": F.col("det_id") * 8 + F.col("layer") * 4 + place})
    kept = greedy_nms(ranked.select("box_id", *DET_COLS, "layer", "tile_x", "tile_y", "rank"), CLASS_GROUP, iou_thr, score="rank", ident="box_id")
    return kept.select("det_id", "image_id", "model_id", "category_id", "layer", "tile_x", "tile_y", "x1", "y1", "x2", "y2", "score")


# ---------------------------------------------------------------- matching


def best_box_matches(dets: DataFrame, gt: DataFrame, thr: float, plus_one: bool = False) -> DataFrame:
    """Each detection's best same-class box with IoU >= ``thr`` (ties: lowest ann_id).

    Returns ``det_id, model_id, category_id, score, ann_id, difficult, iou`` for
    detections that have such a box.
    """
    pairs = overlap_pairs(
        dets.select("image_id", "category_id", "det_id", "model_id", "score", "x1", "y1", "x2", "y2"),
        gt.select("image_id", "category_id", "ann_id", "difficult", "x1", "y1", "x2", "y2"),
        ["image_id", "category_id"],
        thr,
        plus_one=plus_one,
    )
    best = pairs.groupBy("a_det_id").agg(
        F.max_by(F.struct("b_ann_id", "b_difficult", "iou"), F.struct(F.col("iou"), -F.col("b_ann_id"))).alias("m")
    )
    return best.select(F.col("a_det_id").alias("det_id"), F.col("m.b_ann_id").alias("ann_id"), F.col("m.b_difficult").alias("difficult"), F.col("m.iou").alias("iou"))


def label_tp(dets: DataFrame, gt: DataFrame, thr: float = 0.5, plus_one: bool = False, use_difficult: bool = False) -> DataFrame:
    """Mark each detection TP or FP (or ignored, for VOC's difficult boxes).

    A detection claims its best same-class box with IoU >= ``thr``; the
    highest-scoring claimant of a box (ties: lowest det_id) is TP, all other
    detections FP.  With ``use_difficult`` a claim on a difficult box makes
    the detection ignored instead.
    """
    best = best_box_matches(dets, gt, thr, plus_one)
    rows = dets.select("det_id", "model_id", "category_id", "score").join(best, "det_id", "left")
    ignored = F.lit(False)
    if use_difficult:
        ignored = F.coalesce(F.col("difficult") == 1, F.lit(False))
    rows = rows.withColumn("ignored", ignored)
    claim = rows.filter(F.col("ann_id").isNotNull() & ~F.col("ignored"))
    winners = claim.groupBy("model_id", "ann_id").agg(
        F.min_by("det_id", F.struct(-F.col("score"), F.col("det_id"))).alias("det_id")
    ).select("det_id", F.lit(True).alias("is_tp"))
    return rows.join(winners, "det_id", "left").withColumn("is_tp", F.coalesce("is_tp", F.lit(False)))


def n_truth(gt: DataFrame, exclude_difficult: bool = False) -> DataFrame:
    g = gt.filter(F.col("difficult") != 1) if exclude_difficult else gt
    return g.groupBy("category_id").agg(F.count(F.lit(1)).alias("n_truth"))


def curve(labelled: DataFrame, truth: DataFrame, keys: tuple[str, ...] = ("model_id", "category_id")) -> DataFrame:
    """Cumulative PR points per ``keys`` (model, class) in descending score (ties: det_id), with the envelope."""
    rows = labelled.join(F.broadcast(truth), "category_id", "left").withColumn("n_truth", F.coalesce("n_truth", F.lit(0)))
    tp = F.col("is_tp").cast("long")
    return positions(
        rows,
        [F.col("score").desc(), F.col("det_id").asc()],
        list(keys),
        "rank",
        running={"cum_tp": tp, "cum_fp": F.lit(1) - tp},
        derive={
            "precision": F.col("cum_tp") / F.col("rank"),
            "recall": F.when(F.col("n_truth") > 0, F.col("cum_tp") / F.col("n_truth")),
        },
        suffix_max={"envelope": F.col("cum_tp") / F.col("rank")},
    )


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative precision-recall points per model and class with the precision envelope."""
    gt = _gt(spark, root)
    labelled = label_tp(_dets(spark, root), gt, 0.5)
    return curve(labelled, n_truth(gt)).select(
        "model_id", "category_id", "det_id", "score", "is_tp", "rank",
        F.col("cum_tp").cast("long"), F.col("cum_fp").cast("long"), "precision", "recall", "envelope",
    )


def voc07_ap(points: DataFrame, keys: list[str]) -> DataFrame:
    """11-point AP per ``keys``: the mean over recall levels 0, 0.1, ..., 1 of the best precision at that recall or higher.

    ``points`` has ``keys, recall, precision``; only rows reaching each level
    contribute, so each key's work is one grouped aggregate.
    """
    levels = [round(0.1 * i, 1) for i in range(11)]
    best = points.groupBy(*keys).agg(
        *[F.max(F.when(F.col("recall") >= F.lit(t), F.col("precision"))).alias(f"p{i}") for i, t in enumerate(levels)]
    )
    return best.select(*keys, (sum(F.coalesce(F.col(f"p{i}"), F.lit(0.0)) for i in range(11)) / 11.0).alias("ap11"))


def evaluate_detector_voc(spark: SparkSession, root: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """VOC average precision per model and class at IoU 0.5 (+1 pixel areas, difficult boxes ignored)."""
    gt = _gt(spark, root)
    dets = _dets(spark, root)
    labelled = label_tp(dets, gt, 0.5, plus_one=True, use_difficult=True).filter(~F.col("ignored"))
    truth = n_truth(gt, exclude_difficult=True).filter(F.col("n_truth") > 0)
    pts = curve(labelled, truth)
    per = pts.groupBy("model_id", "category_id").agg(
        F.count(F.lit(1)).alias("n_det"),
        F.sum(F.col("is_tp").cast("long")).alias("tp"),
        F.sum(F.when(F.col("is_tp"), F.col("envelope")).otherwise(0.0)).alias("_env_sum"),
    )
    rows = _per_model(truth, _models(dets)).join(per, ["model_id", "category_id"], "left")
    ap = F.when(F.col("n_det").isNull(), F.lit(0.0)).otherwise(F.col("_env_sum") / F.col("n_truth"))
    res = rows.select(
        "model_id", "category_id", F.col("n_truth").cast("long"),
        F.coalesce("n_det", F.lit(0)).cast("long").alias("n_det"),
        F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        (F.coalesce("n_det", F.lit(0)) - F.coalesce("tp", F.lit(0))).cast("long").alias("fp"),
        ap.alias("ap"),
    )
    res = res.withColumn("map_model", F.avg("ap").over(Window.partitionBy("model_id")))
    if write:
        target = out_dir or scratch_path(spark, "voc-eval")
        res.write.mode("errorifexists").parquet(target)
        return spark.read.parquet(target)
    return res


def operating_point_f1(spark: SparkSession, root: str, cut: float = 0.5) -> DataFrame:
    """Precision, recall and F1 per model and class for detections scoring at least ``cut``."""
    gt = _gt(spark, root)
    dets = _dets(spark, root)
    labelled = label_tp(dets, gt, 0.5).filter(F.col("score") >= cut)
    counts = labelled.groupBy("model_id", "category_id").agg(
        F.sum(F.col("is_tp").cast("long")).alias("tp"), F.sum((~F.col("is_tp")).cast("long")).alias("fp")
    )
    truth = n_truth(gt)
    present = dets.select("model_id", "category_id").distinct().unionByName(
        _per_model(truth.select("category_id"), _models(dets))
    ).distinct()
    rows = present.join(F.broadcast(truth), "category_id", "left").join(counts, ["model_id", "category_id"], "left")
    nt, tp, fp = F.coalesce("n_truth", F.lit(0)), F.coalesce("tp", F.lit(0)), F.coalesce("fp", F.lit(0))
    p = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    r = F.when(nt > 0, tp / nt).otherwise(0.0)
    rows = rows.select("model_id", "category_id", nt.cast("long").alias("n_truth"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"), p.alias("precision"), r.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return rows.withColumn("f1", f1)


LAMR_REFS = [10.0 ** (-2.0 + k * 0.25) for k in range(9)]


def log_average_miss_rate(spark: SparkSession, root: str) -> DataFrame:
    """Log-average miss rate over nine false-positives-per-image references from 0.01 to 1."""
    gt = _gt(spark, root)
    dets = _dets(spark, root)
    n_images = load(spark, root, "images", ["image_id"]).distinct().count()
    truth = n_truth(gt).filter(F.col("n_truth") > 0)
    pts = curve(label_tp(dets, gt, 0.5), truth)
    fppi = F.col("cum_fp") / F.lit(float(n_images))
    per = pts.groupBy("model_id", "category_id").agg(
        *[F.max(F.when(fppi <= F.lit(ref), F.col("recall"))).alias(f"r{k}") for k, ref in enumerate(LAMR_REFS)]
    )
    rows = _per_model(truth, _models(dets)).join(per, ["model_id", "category_id"], "left")
    logs = [F.ln(F.greatest(F.lit(1.0) - F.coalesce(F.col(f"r{k}"), F.lit(0.0)), F.lit(1e-10))) for k in range(len(LAMR_REFS))]
    lamr = F.exp(sum(logs, F.lit(0.0)) / F.lit(float(len(LAMR_REFS))))
    return rows.select("model_id", "category_id", lamr.alias("lamr"))


def detection_confusion_matrix(spark: SparkSession, root: str, conf: float = 0.25, iou_thr: float = 0.45) -> DataFrame:
    """Class-blind confusion counts between truth and detected classes, with background (class 0)."""
    gt = _gt(spark, root)
    dets = _dets(spark, root).filter(F.col("score") > conf)
    pairs = overlap_pairs(
        dets.select("image_id", "det_id", "model_id", F.col("category_id").alias("pred"), "x1", "y1", "x2", "y2"),
        gt.select("image_id", "ann_id", F.col("category_id").alias("truth"), "x1", "y1", "x2", "y2"),
        ["image_id"],
        iou_thr,
        strict=True,
    )
    per_det = pairs.groupBy("a_det_id").agg(
        F.max_by(F.struct("a_model_id", "b_ann_id", "a_pred", "b_truth", "iou"), F.struct(F.col("iou"), -F.col("b_ann_id"))).alias("m")
    ).select("a_det_id", "m.*")
    per_gt = per_det.groupBy("a_model_id", "b_ann_id").agg(
        F.max_by(F.struct("a_det_id", "a_pred", "b_truth"), F.struct(F.col("iou"), -F.col("a_det_id"))).alias("m")
    ).select(F.col("a_model_id").alias("model_id"), "b_ann_id", "m.*")
    matched = per_gt.select("model_id", F.col("b_truth").alias("truth_class"), F.col("a_pred").alias("pred_class"))
    models = _models(dets)
    missed = (
        _per_model(gt.select("ann_id", "category_id"), models)
        .join(per_gt.select("model_id", F.col("b_ann_id").alias("ann_id")), ["model_id", "ann_id"], "left_anti")
        .select("model_id", F.col("category_id").alias("truth_class"), F.lit(0).alias("pred_class"))
    )
    false_pos = dets.join(per_gt.select(F.col("a_det_id").alias("det_id")), "det_id", "left_anti").select(
        "model_id", F.lit(0).alias("truth_class"), F.col("category_id").alias("pred_class")
    )
    allrows = matched.unionByName(missed).unionByName(false_pos)
    return allrows.groupBy("model_id", "truth_class", "pred_class").agg(F.count(F.lit(1)).alias("n")).select(
        "model_id", F.col("truth_class").cast("int"), F.col("pred_class").cast("int"), "n"
    )


def box_overlap_pairs(spark: SparkSession, root: str, thr: float = 0.5) -> DataFrame:
    """All detection / ground-truth pairs on one image with IoU >= 0.5, any class."""
    gt = _gt(spark, root)
    dets = _dets(spark, root)
    pairs = overlap_pairs(
        dets.select("image_id", "det_id", "category_id", "x1", "y1", "x2", "y2"),
        gt.select("image_id", "ann_id", "category_id", "x1", "y1", "x2", "y2"),
        ["image_id"],
        thr,
    )
    return pairs.select(
        "image_id", F.col("a_det_id").alias("det_id"), F.col("b_ann_id").alias("ann_id"),
        (F.col("a_category_id") == F.col("b_category_id")).alias("same_class"), "iou",
    )


def multilabel_image_report(spark: SparkSession, root: str, cut: float = 0.5) -> DataFrame:
    """Per model: each annotated image's class set against the classes detected at score >= cut."""
    gt = _gt(spark, root)
    cats = load(spark, root, "categories").select("category_id")
    n_classes = cats.count()
    truth = gt.groupBy("image_id").agg(F.array_sort(F.collect_set("category_id")).alias("T"))
    dets = _dets(spark, root)
    pred = (
        dets.filter(F.col("score") >= cut)
        .join(F.broadcast(cats), "category_id", "left_semi")
        .groupBy("model_id", "image_id")
        .agg(F.array_sort(F.collect_set("category_id")).alias("P"))
    )
    rows = _per_model(truth, _models(dets)).join(pred, ["model_id", "image_id"], "left")
    rows = rows.withColumn("P", F.coalesce("P", F.array().cast("array<int>")))
    inter = F.size(F.array_intersect("T", "P")).cast("double")
    nt, npred = F.size("T").cast("double"), F.size("P").cast("double")
    per = rows.select(
        "model_id",
        (F.col("T") == F.col("P")).cast("double").alias("exact"),
        ((nt + npred - 2 * inter) / F.lit(float(n_classes))).alias("ham"),
        F.when(npred > 0, inter / npred).otherwise(0.0).alias("p"),
        (inter / nt).alias("r"),
        F.when(nt + npred > 0, 2 * inter / (nt + npred)).otherwise(0.0).alias("f"),
    )
    return per.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.avg("exact").alias("subset_accuracy"),
        F.avg("ham").alias("hamming_loss"),
        F.avg("p").alias("precision"),
        F.avg("r").alias("recall"),
        F.avg("f").alias("f1"),
    )


# ---------------------------------------------------------------- mAP over IoU thresholds

IOU_THRESHOLDS = [round(0.5 + 0.05 * i, 2) for i in range(10)]


def _threshold_matches(kept: DataFrame, gt: DataFrame) -> DataFrame:
    """TP flags of kept detections at each IoU threshold (YOLO-style matching)."""
    pairs = overlap_pairs(
        kept.select("image_id", "category_id", "det_id", "model_id", "score", "x1", "y1", "x2", "y2"),
        gt.select("image_id", "category_id", "ann_id", "x1", "y1", "x2", "y2"),
        ["image_id", "category_id"],
        IOU_THRESHOLDS[0],
    )
    pairs = pairs.select("a_det_id", "a_model_id", "a_score", "b_ann_id", "iou").withColumn(
        "t", F.explode(F.array(*[F.lit(t) for t in IOU_THRESHOLDS]))
    ).filter(F.col("iou") >= F.col("t"))
    best = pairs.groupBy("t", "a_det_id").agg(
        F.max_by(F.struct("b_ann_id", "a_model_id", "a_score"), F.struct(F.col("iou"), -F.col("b_ann_id"))).alias("m")
    ).select("t", "a_det_id", "m.*")
    tp = best.groupBy("t", "a_model_id", "b_ann_id").agg(
        F.min_by("a_det_id", F.struct(-F.col("a_score"), F.col("a_det_id"))).alias("det_id")
    ).select("t", "det_id", F.lit(True).alias("is_tp"))
    grid = kept.select("det_id", "model_id", "category_id", "score").withColumn(
        "t", F.explode(F.array(*[F.lit(t) for t in IOU_THRESHOLDS]))
    )
    return grid.join(tp, ["t", "det_id"], "left").withColumn("is_tp", F.coalesce("is_tp", F.lit(False)))


def interpolated_ap(points: DataFrame, keys: list[str]) -> DataFrame:
    """101-point interpolated AP (trapezoid) of PR points per ``keys``.

    ``points`` has ``keys, rank, recall, envelope``.  The curve starts at
    (0, 1) and ends at (1, 0); each grid recall x takes the linear
    interpolation between the last point with recall <= x and the next point.
    """
    start = points.select(*keys).distinct().select(*keys, F.lit(0).cast("long").alias("rank"), F.lit(0.0).alias("recall"), F.lit(1.0).alias("envelope"))
    last = points.groupBy(*keys).agg(F.max("rank").alias("_r")).select(*keys, (F.col("_r") + 1).alias("rank"), F.lit(1.0).alias("recall"), F.lit(0.0).alias("envelope"))
    pts = points.select(*keys, "rank", "recall", "envelope").unionByName(start).unionByName(last)
    nxt = pts.select(*keys, (F.col("rank") - 1).alias("rank"), F.col("recall").alias("n_recall"), F.col("envelope").alias("n_env"))
    seg = pts.join(nxt, [*keys, "rank"], "left")
    lo = F.greatest(F.floor(F.col("recall") * 100).cast("int") - 1, F.lit(0))
    hi = F.least(F.coalesce(F.ceil(F.col("n_recall") * 100).cast("int") + 1, F.lit(100)), F.lit(100))
    ks = seg.withColumn("k", F.explode(F.sequence(lo, hi))).withColumn("x", F.col("k") * F.lit(0.01))
    ks = ks.withColumn("x", F.when(F.col("k") == 100, F.lit(1.0)).otherwise(F.col("x")))
    inside = (F.col("x") >= F.col("recall")) & (F.col("n_recall").isNull() | (F.col("x") < F.col("n_recall")))
    y = F.when(
        F.col("n_recall").isNull(), F.col("envelope")
    ).otherwise(F.col("envelope") + (F.col("x") - F.col("recall")) * (F.col("n_env") - F.col("envelope")) / (F.col("n_recall") - F.col("recall")))
    grid = ks.filter(inside).select(*keys, "k", "x", y.alias("y"))
    w = Window.partitionBy(*keys).orderBy("k")
    trap = grid.withColumn("_nx", F.lead("x").over(w)).withColumn("_ny", F.lead("y").over(w))
    return trap.groupBy(*keys).agg(F.sum(F.when(F.col("_nx").isNotNull(), (F.col("_nx") - F.col("x")) * (F.col("y") + F.col("_ny")) / 2)).alias("ap"))


def detector_map_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Per model and class with GT: n_truth, ap50 and ap50_95; also the kept detections."""
    gt = _gt(spark, root)
    dets = _dets(spark, root)
    kept = cut_lineage(suppress(dets, 0.001, 0.6, 300))
    flags = _threshold_matches(kept, gt)
    truth = n_truth(gt).filter(F.col("n_truth") > 0)
    pts = curve(flags, truth, ("t", "model_id", "category_id"))
    ap = interpolated_ap(pts.select("t", "model_id", "category_id", "rank", "recall", "envelope"), ["t", "model_id", "category_id"])
    per = ap.groupBy("model_id", "category_id").agg(
        F.max(F.when(F.col("t") == 0.5, F.col("ap"))).alias("ap50"),
        F.sum("ap").alias("_ap_sum"),
    )
    rows = _per_model(truth, _models(dets)).join(per, ["model_id", "category_id"], "left")
    res = rows.select(
        "model_id", "category_id", F.col("n_truth").cast("long"),
        F.coalesce("ap50", F.lit(0.0)).alias("ap50"),
        (F.coalesce("_ap_sum", F.lit(0.0)) / F.lit(float(len(IOU_THRESHOLDS)))).alias("ap50_95"),
    )
    return res, kept


def evaluate_detector_map(spark: SparkSession, root: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Suppress, match at ten IoU thresholds and report AP50 and AP50-95 per model and class."""
    res, kept = detector_map_table(spark, root)
    if write:
        target = out_dir or scratch_path(spark, "map-eval")
        res.write.mode("errorifexists").parquet(f"{target}/per_class")
        res = spark.read.parquet(f"{target}/per_class")
        bbox = F.array(F.bround("x1", 3), F.bround("y1", 3), F.bround(F.col("x2") - F.col("x1"), 3), F.bround(F.col("y2") - F.col("y1"), 3))
        kept.select("model_id", "image_id", "category_id", bbox.alias("bbox"), F.bround("score", 5).alias("score")).write.mode(
            "overwrite"
        ).partitionBy("model_id").json(f"{target}/results")
    return res


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Rank models by fitness = 0.1 * mAP50 + 0.9 * mAP50-95."""
    res, _ = detector_map_table(spark, root)
    per = res.groupBy("model_id").agg(F.avg("ap50").alias("map50"), F.avg("ap50_95").alias("map50_95"))
    per = per.withColumn("fitness", 0.1 * F.col("map50") + 0.9 * F.col("map50_95"))
    return per.withColumn("rank", F.rank().over(Window.orderBy(F.col("fitness").desc())).cast("int"))


def choose_detector_threshold(spark: SparkSession, root: str, steps: int = 1000, reach: int = 50) -> DataFrame:
    """The score from which each model should be trusted: where its smoothed mean F1 over classes is best.

    Detections are suppressed and matched as in :func:`evaluate_detector_map` and counted by score step, so
    all that follows works on ``steps`` rows for each model and class.
    """
    dets, gt = _dets(spark, root), _gt(spark, root)
    labelled = label_tp(suppress(dets, 0.001, 0.6, 300), gt, 0.5)
    step = F.floor(F.col("score") * (steps - 1) + 1e-9).cast("int").alias("k")
    counts = labelled.groupBy("model_id", "category_id", step).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_tp").alias("tp"))
    grid = _per_model(n_truth(gt), _models(dets)).withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    one_class = Window.partitionBy("model_id", "category_id")
    above = one_class.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    rows = grid.join(counts, ["model_id", "category_id", "k"], "left")
    rows = rows.select("model_id", "k", "n_truth", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(c) for c in ("n", "tp")), F.sum("n").over(one_class).alias("kept"))
    precision = F.when(F.col("kept").isNull(), 0.0).when(F.col("n") == 0, 1.0).otherwise(F.try_divide("tp", "n"))
    rows = rows.select("model_id", "k", precision.alias("p"), (F.col("tp") / F.col("n_truth")).alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    means = rows.groupBy("model_id", "k").agg(F.avg("p").alias("precision"), F.avg("r").alias("recall"), F.avg(f1).alias("f1"))

    one_model = Window.partitionBy("model_id").orderBy("k")
    whole = one_model.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = F.greatest(reach - F.col("k"), F.lit(0)), F.greatest(F.col("k") + reach - (steps - 1), F.lit(0))
    total = F.sum("f1").over(one_model.rowsBetween(-reach, reach)) + before * F.first("f1").over(whole) + after * F.last("f1").over(whole)
    smooth = means.withColumn("smooth", total / (2 * reach + 1))
    best = smooth.withColumn("best", F.max("smooth").over(Window.partitionBy("model_id"))).where("smooth >= best - 1e-9")
    chosen = best.groupBy("model_id").agg(F.min_by(F.struct((F.col("k") / (steps - 1)).alias("threshold"), "precision", "recall", "f1"), "k").alias("m"))
    return chosen.select("model_id", "m.*")


def auto_annotate_images(
    spark: SparkSession, root: str, model_id: str = "det-medium-v3", min_score: float = 0.5, out_dir: str | None = None, write: bool = True
) -> DataFrame:
    """Turn one model's confident, suppressed detections on unannotated images into candidate annotations.

    They are written for review as the COCO document ``candidates.json``, with a list of the images in ``review_manifest``.
    """
    imgs = AN.distinct_images(load(spark, root, "images", ["image_id", "file_name", "width", "height"]))
    annotated = load(spark, root, "annotations", ["image_id"]).distinct()
    todo = imgs.join(annotated, "image_id", "left_anti")
    cats = load(spark, root, "categories").select("category_id", "name")
    dets = (
        _dets(spark, root)
        .filter((F.col("model_id") == model_id) & (F.col("score") > 0.25))
        .join(todo.select("image_id"), "image_id", "left_semi")
        .join(F.broadcast(cats.select("category_id")), "category_id", "left_semi")
    )
    kept = cap_per_group(greedy_nms(dets, ["image_id", "category_id"], 0.45), ["image_id"], 300)
    sized = todo.filter(F.col("width").isNotNull() & F.col("height").isNotNull()).select("image_id", "width", "height")
    rows = kept.filter(F.col("score") >= min_score).join(sized, "image_id").withColumns(AN.clip_corners(F.col("width"), F.col("height")))
    w, h = F.col("cx2") - F.col("cx1"), F.col("cy2") - F.col("cy1")
    out = rows.filter((w > 0) & (h > 0)).join(F.broadcast(cats), "category_id").select(
        "det_id", "image_id", "category_id", "name", F.array(F.col("cx1"), F.col("cy1"), w, h).alias("bbox"), (w * h).alias("area"), "score"
    )
    if write:
        target = out_dir or scratch_path(spark, "auto-annotate")
        out = cut_lineage(out)
        shown = imgs.join(out.select("image_id").distinct(), "image_id").withColumn("document", F.lit("candidates"))
        images = shown.select("document", F.col("image_id").alias("id"), F.trim("file_name").alias("file_name"), "width", "height")
        boxes = out.select(F.lit("candidates").alias("document"), F.col("det_id").alias("id"), "image_id", "category_id", "bbox", "area", F.lit(0).alias("iscrowd"), "score")
        write_coco(Coco(images, boxes, cats.select(F.col("category_id").alias("id"), "name")), target).count()
        out.select("image_id").distinct().join(imgs.select("image_id", "file_name"), "image_id").write.mode("errorifexists").option(
            "header", True
        ).csv(f"{target}/review_manifest")
    return out



# ---------------------------------------------------------------- COCO summary

COCO_METRICS = ["AP", "AP50", "AP75", "AP_small", "AP_medium", "AP_large", "AR1", "AR10", "AR100", "AR_small", "AR_medium", "AR_large"]


def coco_detection_summary(spark: SparkSession, root: str, max_det: int = 100) -> DataFrame:
    """The twelve COCO summary numbers per model over the annotated images: one row per model and metric."""
    import pandas as pd
    from pyspark.sql import types as T

    from sievekit.operators import coco as CO
    from sievekit.session import cut_lineage, ship_package

    ann = load(spark, root, "annotations", ["ann_id", "image_id", "category_id", "bbox", "iscrowd", "updated_at"])
    gt = AN.valid_boxes(ann, load(spark, root, "categories")).select(
        "ann_id", "image_id", "category_id", "x1", "y1", "x2", "y2",
        (F.col("bbox")[2] * F.col("bbox")[3]).alias("area"), (F.coalesce("iscrowd", F.lit(0)) == 1).alias("iscrowd"),
    )
    gt = cut_lineage(gt)
    cats = load(spark, root, "categories").select("category_id")
    dets = (
        _dets(spark, root)
        .join(gt.select("image_id").distinct(), "image_id", "left_semi")
        .join(F.broadcast(cats), "category_id", "left_semi")
    )
    dets = top_k_by_image_and_class(dets, max_det).withColumn("area", (F.col("x2") - F.col("x1")) * (F.col("y2") - F.col("y1")))
    gt_lists = gt.groupBy("image_id", "category_id").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2", "area", "iscrowd")).alias("gts")
    )
    rows = dets.join(gt_lists, ["image_id", "category_id"], "left")
    ship_package(spark)
    schema = T.StructType(
        [T.StructField("det_id", T.LongType()), T.StructField("t_idx", T.IntegerType()), T.StructField("a_idx", T.IntegerType()), T.StructField("state", T.IntegerType())]
    )
    n_buckets = CO.match_buckets(_dets(spark, root).count(), spark.sparkContext.defaultParallelism)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return CO.match_batch(pdf)

    bucketed = rows.select("model_id", "image_id", "category_id", "det_id", "score", "x1", "y1", "x2", "y2", "area", "gts").withColumn(
        "_b", F.pmod(F.xxhash64("model_id", "image_id"), F.lit(n_buckets))
    )
    states = cut_lineage(bucketed.groupBy("_b").applyInPandas(lambda p: run(p.drop(columns=["_b"])), schema))
    flags = states.join(dets.select("det_id", "model_id", "category_id", "score", "_img_rank"), "det_id")
    lo_hi = list(CO.AREA_RANGES.values())
    in_range = [(F.col("area") >= lo) & (F.col("area") <= hi) for lo, hi in lo_hi]
    npig = gt.filter(~F.col("iscrowd")).select(
        "category_id", F.explode(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(in_range)])).alias("a_idx")
    ).filter(F.col("a_idx").isNotNull()).groupBy("category_id", "a_idx").agg(F.count(F.lit(1)).alias("npig"))
    scored = flags.filter(F.col("state") != 2).join(F.broadcast(npig), ["category_id", "a_idx"])
    keys = ["model_id", "category_id", "t_idx", "a_idx"]
    tp = (F.col("state") == 1).cast("long")
    pts = positions(
        scored, [F.col("score").desc(), F.col("det_id").asc()], keys, "rank",
        running={"cum_tp": tp, "cum_fp": F.lit(1) - tp},
        derive={"recall": F.col("cum_tp") / F.col("npig"), "prev_recall": (F.col("cum_tp") - (F.col("state") == 1).cast("long")) / F.col("npig")},
        suffix_max={"envelope": F.col("cum_tp") / F.col("rank")},
    )
    ks = pts.withColumn("k", F.explode(F.sequence(F.greatest(F.floor(F.col("prev_recall") * 100).cast("int") - 1, F.lit(0)), F.least(F.ceil(F.col("recall") * 100).cast("int") + 1, F.lit(100)))))
    x = F.when(F.col("k") == 100, F.lit(1.0)).otherwise(F.col("k") * F.lit(0.01))
    ks = ks.filter((x <= F.col("recall")) & ((x > F.col("prev_recall")) | (F.col("rank") == 1)))
    q = ks.groupBy(*keys, "k").agg(F.max("envelope").alias("q"))
    ap = q.groupBy(*keys).agg((F.sum("q") / 101.0).alias("ap"))
    classes = npig.select("category_id", "a_idx")
    models = _models(dets)
    grid = _per_model(classes, models).withColumn("t_idx", F.explode(F.sequence(F.lit(0), F.lit(len(CO.IOU_THRESHOLDS) - 1))))
    ap = grid.join(ap, keys, "left").withColumn("ap", F.coalesce("ap", F.lit(0.0)))
    rec = flags.filter(F.col("state") == 1).groupBy("model_id", "category_id", "t_idx", "a_idx").agg(
        *[F.count(F.when(F.col("_img_rank") <= m, 1)).alias(f"tp{m}") for m in (1, 10, max_det)]
    )
    rec = grid.join(rec, keys, "left").join(F.broadcast(npig), ["category_id", "a_idx"])
    rec = rec.select(*keys, *[(F.coalesce(F.col(f"tp{m}"), F.lit(0)) / F.col("npig")).alias(f"r{m}") for m in (1, 10, max_det)])
    ap_t = ap.groupBy("model_id", "t_idx", "a_idx").agg(F.avg("ap").alias("v"))
    rc_t = rec.groupBy("model_id", "t_idx", "a_idx").agg(*[F.avg(f"r{m}").alias(f"r{m}") for m in (1, 10, max_det)])
    a_all, a_s, a_m, a_l = 0, 1, 2, 3
    t50, t75 = CO.IOU_THRESHOLDS.index(0.5), CO.IOU_THRESHOLDS.index(0.75)

    def mean_ap(cond, name):
        return ap_t.filter(cond).groupBy("model_id").agg(F.avg("v").alias("value")).withColumn("metric", F.lit(name))

    def mean_ar(cond, col, name):
        return rc_t.filter(cond).groupBy("model_id").agg(F.avg(col).alias("value")).withColumn("metric", F.lit(name))

    parts = [
        mean_ap(F.col("a_idx") == a_all, "AP"),
        mean_ap((F.col("a_idx") == a_all) & (F.col("t_idx") == t50), "AP50"),
        mean_ap((F.col("a_idx") == a_all) & (F.col("t_idx") == t75), "AP75"),
        mean_ap(F.col("a_idx") == a_s, "AP_small"),
        mean_ap(F.col("a_idx") == a_m, "AP_medium"),
        mean_ap(F.col("a_idx") == a_l, "AP_large"),
        mean_ar(F.col("a_idx") == a_all, "r1", "AR1"),
        mean_ar(F.col("a_idx") == a_all, "r10", "AR10"),
        mean_ar(F.col("a_idx") == a_all, f"r{max_det}", "AR100"),
        mean_ar(F.col("a_idx") == a_s, f"r{max_det}", "AR_small"),
        mean_ar(F.col("a_idx") == a_m, f"r{max_det}", "AR_medium"),
        mean_ar(F.col("a_idx") == a_l, f"r{max_det}", "AR_large"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model_id", "metric", "value")


def top_k_by_image_and_class(dets: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-scoring detections per (model, image, class) with their rank as ``_img_rank``."""
    from sievekit.operators.ranking import top_k_per_group

    return top_k_per_group(dets, k, [*IMAGE_GROUP, "category_id"], [F.col("score").desc(), F.col("det_id").asc()], "_img_rank")


def localization_report(spark: SparkSession, root: str, thr: float = 0.5) -> DataFrame:
    """How tightly each model's boxes fit the objects they find: mean IoU, GIoU, DIoU and CIoU per class."""
    dets, gt = _dets(spark, root).where("x2 > x1 AND y2 > y1"), _gt(spark, root)
    pairs = overlap_pairs(dets, gt.select("image_id", "category_id", "ann_id", "x1", "y1", "x2", "y2"), ["image_id", "category_id"], thr)
    metrics = F.struct("iou", *(v.alias(k) for k, v in overlap_metrics("iou").items()))
    best = pairs.groupBy(F.col("a_model_id").alias("model_id"), "category_id", "b_ann_id").agg(
        F.max_by(metrics, F.struct("iou", "a_score", -F.col("a_det_id"))).alias("m")
    )
    kinds = ("iou", "giou", "diou", "ciou")
    found = best.groupBy("model_id", "category_id").agg(F.count(F.lit(1)).alias("n_found"), *(F.avg(f"m.{k}").alias(f"mean_{k}") for k in kinds))
    every = _per_model(n_truth(gt), _models(dets))
    report = every.join(found, ["model_id", "category_id"], "left").withColumn("n_found", F.coalesce("n_found", F.lit(0)))
    return report.select("model_id", "category_id", "n_truth", "n_found", *(f"mean_{k}" for k in kinds))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

_GT_DETS_SQL = """
ann AS (SELECT DISTINCT ON (ann_id) * FROM annotations ORDER BY ann_id, updated_at DESC),
gt AS (
  SELECT ann_id, image_id, category_id, coalesce(difficult, 0) AS difficult,
    bbox[1] AS x1, bbox[2] AS y1, bbox[1] + bbox[3] AS x2, bbox[2] + bbox[4] AS y2
  FROM ann
  WHERE bbox IS NOT NULL AND len(bbox) = 4 AND list_count(bbox) = 4 AND bbox[3] > 0 AND bbox[4] > 0
    AND category_id IN (SELECT category_id FROM categories)
),
d AS (SELECT DISTINCT ON (det_id) * FROM detections ORDER BY det_id)
"""

_PAIRS_SQL = """
pairs AS (
  SELECT d.det_id, d.model_id, d.category_id, d.score, g.ann_id, g.difficult,
    greatest(least(d.x2, g.x2) - greatest(d.x1, g.x1) + {e}, 0) * greatest(least(d.y2, g.y2) - greatest(d.y1, g.y1) + {e}, 0) AS inter,
    (d.x2 - d.x1 + {e}) * (d.y2 - d.y1 + {e}) + (g.x2 - g.x1 + {e}) * (g.y2 - g.y1 + {e}) AS sum_area
  FROM d JOIN gt g ON d.image_id = g.image_id AND d.category_id = g.category_id
),
ious AS (SELECT *, CASE WHEN sum_area - inter > 0 THEN inter / (sum_area - inter) ELSE 0 END AS iou FROM pairs),
best AS (SELECT DISTINCT ON (det_id) det_id, model_id, ann_id, difficult, iou FROM ious WHERE iou >= 0.5 ORDER BY det_id, iou DESC, ann_id)
"""

PR_CURVE_SQL = (
    "WITH"
    + _GT_DETS_SQL
    + ","
    + _PAIRS_SQL.format(e=0)
    + """,
win AS (
  SELECT DISTINCT ON (b.model_id, b.ann_id) b.det_id FROM best b JOIN d USING (det_id)
  ORDER BY b.model_id, b.ann_id, d.score DESC, b.det_id
),
nt AS (SELECT category_id, count(*) AS n_truth FROM gt GROUP BY category_id),
lab AS (
  SELECT d.model_id, d.category_id, d.det_id, d.score, d.det_id IN (SELECT det_id FROM win) AS is_tp FROM d
),
c AS (
  SELECT l.*, coalesce(nt.n_truth, 0) AS n_truth,
    row_number() OVER w AS rank,
    sum(CAST(is_tp AS BIGINT)) OVER w AS cum_tp,
    sum(1 - CAST(is_tp AS BIGINT)) OVER w AS cum_fp
  FROM lab l LEFT JOIN nt USING (category_id)
  WINDOW w AS (PARTITION BY model_id, category_id ORDER BY score DESC, det_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_id, category_id, det_id, score, is_tp, rank, cum_tp, cum_fp, cum_tp / rank AS precision,
  CASE WHEN n_truth > 0 THEN cum_tp / n_truth END AS recall,
  max(cum_tp / rank) OVER (PARTITION BY model_id, category_id ORDER BY score DESC, det_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS envelope
FROM c
"""
)

EVALUATE_DETECTOR_VOC_SQL = (
    "WITH"
    + _GT_DETS_SQL
    + ","
    + _PAIRS_SQL.format(e=1)
    + """,
lab0 AS (
  SELECT d.model_id, d.category_id, d.det_id, d.score, b.ann_id, coalesce(b.difficult = 1, false) AS ignored FROM d LEFT JOIN best b USING (det_id)
),
win AS (
  SELECT DISTINCT ON (model_id, ann_id) det_id FROM lab0 WHERE ann_id IS NOT NULL AND NOT ignored
  ORDER BY model_id, ann_id, score DESC, det_id
),
lab AS (SELECT *, det_id IN (SELECT det_id FROM win) AS is_tp FROM lab0 WHERE NOT ignored),
nt AS (SELECT category_id, count(*) AS n_truth FROM gt WHERE difficult <> 1 GROUP BY category_id HAVING count(*) > 0),
c AS (
  SELECT l.*, row_number() OVER w AS rank, sum(CAST(is_tp AS BIGINT)) OVER w AS cum_tp
  FROM lab l WINDOW w AS (PARTITION BY model_id, category_id ORDER BY score DESC, det_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
e AS (
  SELECT *, max(cum_tp / rank) OVER (PARTITION BY model_id, category_id ORDER BY score DESC, det_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS env FROM c
),
per AS (
  SELECT model_id, category_id, count(*) AS n_det, sum(CAST(is_tp AS BIGINT)) AS tp, sum(CASE WHEN is_tp THEN env ELSE 0 END) AS env_sum
  FROM e GROUP BY model_id, category_id
),
models AS (SELECT DISTINCT model_id FROM d),
rows_ AS (
  SELECT m.model_id, nt.category_id, nt.n_truth, coalesce(p.n_det, 0) AS n_det, coalesce(p.tp, 0) AS tp,
    coalesce(p.n_det, 0) - coalesce(p.tp, 0) AS fp, CASE WHEN p.n_det IS NULL THEN 0.0 ELSE p.env_sum / nt.n_truth END AS ap
  FROM models m CROSS JOIN nt LEFT JOIN per p ON p.model_id = m.model_id AND p.category_id = nt.category_id
)
SELECT model_id, category_id, n_truth, n_det, tp, fp, ap, avg(ap) OVER (PARTITION BY model_id) AS map_model FROM rows_
"""
)

BOX_OVERLAP_PAIRS_SQL = (
    "WITH"
    + _GT_DETS_SQL
    + """,
p AS (
  SELECT d.image_id, d.det_id, g.ann_id, d.category_id = g.category_id AS same_class,
    greatest(least(d.x2, g.x2) - greatest(d.x1, g.x1), 0) * greatest(least(d.y2, g.y2) - greatest(d.y1, g.y1), 0) AS inter,
    (d.x2 - d.x1) * (d.y2 - d.y1) + (g.x2 - g.x1) * (g.y2 - g.y1) AS s
  FROM d JOIN gt g ON d.image_id = g.image_id
)
SELECT image_id, det_id, ann_id, same_class, CASE WHEN s - inter > 0 THEN inter / (s - inter) ELSE 0 END AS iou
FROM p WHERE (CASE WHEN s - inter > 0 THEN inter / (s - inter) ELSE 0 END) >= 0.5
"""
)

OPERATING_POINT_F1_SQL = (
    "WITH"
    + _GT_DETS_SQL
    + ","
    + _PAIRS_SQL.format(e=0)
    + """,
win AS (
  SELECT DISTINCT ON (b.model_id, b.ann_id) b.det_id FROM best b JOIN d USING (det_id)
  ORDER BY b.model_id, b.ann_id, d.score DESC, b.det_id
),
lab AS (SELECT d.model_id, d.category_id, d.score, d.det_id IN (SELECT det_id FROM win) AS is_tp FROM d),
cnt AS (
  SELECT model_id, category_id, sum(CAST(is_tp AS BIGINT)) AS tp, sum(1 - CAST(is_tp AS BIGINT)) AS fp
  FROM lab WHERE score >= 0.5 GROUP BY model_id, category_id
),
nt AS (SELECT category_id, count(*) AS n_truth FROM gt GROUP BY category_id),
keys AS (
  SELECT DISTINCT model_id, category_id FROM d
  UNION SELECT m.model_id, nt.category_id FROM (SELECT DISTINCT model_id FROM d) m CROSS JOIN nt
),
r AS (
  SELECT k.model_id, k.category_id, coalesce(nt.n_truth, 0) AS n_truth, coalesce(c.tp, 0) AS tp, coalesce(c.fp, 0) AS fp
  FROM keys k LEFT JOIN nt USING (category_id) LEFT JOIN cnt c ON c.model_id = k.model_id AND c.category_id = k.category_id
),
pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision, CASE WHEN n_truth > 0 THEN tp / n_truth ELSE 0.0 END AS recall FROM r
)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr
"""
)

MULTILABEL_IMAGE_REPORT_SQL = (
    "WITH"
    + _GT_DETS_SQL
    + """,
t AS (SELECT image_id, list(DISTINCT category_id) AS T FROM gt GROUP BY image_id),
m AS (SELECT DISTINCT model_id FROM d),
p AS (
  SELECT model_id, image_id, list(DISTINCT category_id) AS P FROM d
  WHERE score >= 0.5 AND category_id IN (SELECT category_id FROM categories) GROUP BY model_id, image_id
),
j AS (
  SELECT m.model_id, t.image_id, t.T, coalesce(p.P, []) AS P FROM m CROSS JOIN t
  LEFT JOIN p ON p.model_id = m.model_id AND p.image_id = t.image_id
),
s AS (
  SELECT model_id, len(list_intersect(T, P)) AS i, len(T) AS nt, len(P) AS np,
    list_sort(T) = list_sort(P) AS same FROM j
)
SELECT model_id, count(*) AS n_images, avg(CAST(same AS DOUBLE)) AS subset_accuracy,
  avg((nt + np - 2 * i) / (SELECT count(*) FROM categories)) AS hamming_loss,
  avg(CASE WHEN np > 0 THEN i / np ELSE 0.0 END) AS precision, avg(i / nt) AS recall,
  avg(CASE WHEN nt + np > 0 THEN 2 * i / (nt + np) ELSE 0.0 END) AS f1
FROM s GROUP BY model_id
"""
)

LOG_AVERAGE_MISS_RATE_SQL = (
    "WITH"
    + _GT_DETS_SQL
    + ","
    + _PAIRS_SQL.format(e=0)
    + """,
win AS (
  SELECT DISTINCT ON (b.model_id, b.ann_id) b.det_id FROM best b JOIN d USING (det_id)
  ORDER BY b.model_id, b.ann_id, d.score DESC, b.det_id
),
nt AS (SELECT category_id, count(*) AS n_truth FROM gt GROUP BY category_id),
ni AS (SELECT count(DISTINCT image_id) AS n FROM images),
c AS (
  SELECT d.model_id, d.category_id, nt.n_truth,
    sum(CAST(d.det_id IN (SELECT det_id FROM win) AS BIGINT)) OVER w AS cum_tp,
    sum(1 - CAST(d.det_id IN (SELECT det_id FROM win) AS BIGINT)) OVER w AS cum_fp
  FROM d JOIN nt USING (category_id)
  WINDOW w AS (PARTITION BY d.model_id, d.category_id ORDER BY d.score DESC, d.det_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
refs AS (SELECT k, pow(10, -2 + k / 4) AS ref FROM range(9) t(k)),
m AS (SELECT DISTINCT model_id FROM d),
grid AS (SELECT m.model_id, nt.category_id, nt.n_truth, refs.k, refs.ref FROM m, nt, refs),
hit AS (
  SELECT g.model_id, g.category_id, g.k, max(c.cum_tp / g.n_truth) AS r
  FROM grid g LEFT JOIN c ON c.model_id = g.model_id AND c.category_id = g.category_id AND c.cum_fp / (SELECT n FROM ni) <= g.ref
  GROUP BY ALL
)
SELECT model_id, category_id, exp(avg(ln(greatest(1 - coalesce(r, 0.0), 1e-10)))) AS lamr FROM hit GROUP BY model_id, category_id
"""
)

DETECTION_CONFUSION_MATRIX_SQL = (
    "WITH"
    + _GT_DETS_SQL
    + """,
dd AS (SELECT * FROM d WHERE score > 0.25),
p AS (
  SELECT dd.model_id, dd.det_id, g.ann_id, dd.category_id AS pred, g.category_id AS truth,
    greatest(least(dd.x2, g.x2) - greatest(dd.x1, g.x1), 0) * greatest(least(dd.y2, g.y2) - greatest(dd.y1, g.y1), 0) AS inter,
    (dd.x2 - dd.x1) * (dd.y2 - dd.y1) + (g.x2 - g.x1) * (g.y2 - g.y1) AS s
  FROM dd JOIN gt g ON dd.image_id = g.image_id
),
pi AS (SELECT *, CASE WHEN s - inter > 0 THEN inter / (s - inter) ELSE 0 END AS iou FROM p),
pd_ AS (SELECT DISTINCT ON (det_id) * FROM pi WHERE iou > 0.45 ORDER BY det_id, iou DESC, ann_id),
pg AS (SELECT DISTINCT ON (model_id, ann_id) * FROM pd_ ORDER BY model_id, ann_id, iou DESC, det_id),
m AS (SELECT DISTINCT model_id FROM dd),
rows_ AS (
  SELECT model_id, truth AS truth_class, pred AS pred_class FROM pg
  UNION ALL
  SELECT m.model_id, g.category_id, 0 FROM m CROSS JOIN gt g
  WHERE NOT EXISTS (SELECT 1 FROM pg WHERE pg.model_id = m.model_id AND pg.ann_id = g.ann_id)
  UNION ALL
  SELECT model_id, 0, category_id FROM dd WHERE det_id NOT IN (SELECT det_id FROM pg)
)
SELECT model_id, CAST(truth_class AS INTEGER) AS truth_class, CAST(pred_class AS INTEGER) AS pred_class, count(*) AS n
FROM rows_ GROUP BY ALL
"""
)

EXPORT_COCO_RESULTS_SQL = """
SELECT det_id, model_id, image_id, category_id,
  [round_even(x1, 3), round_even(y1, 3), round_even(x2 - x1, 3), round_even(y2 - y1, 3)] AS bbox, round_even(score, 5) AS score
FROM (SELECT DISTINCT ON (det_id) * FROM detections ORDER BY det_id)
"""

LOCALIZATION_REPORT_SQL = """
WITH a AS (SELECT ann_id, arg_max({'i': image_id, 'c': category_id, 'b': bbox}, updated_at) AS v FROM annotations GROUP BY ann_id),
g AS (SELECT ann_id, v.i AS image_id, v.c AS category_id, v.b[1] AS gx1, v.b[2] AS gy1, v.b[1] + v.b[3] AS gx2, v.b[2] + v.b[4] AS gy2 FROM a
      WHERE v.c IN (SELECT category_id FROM categories) AND len(v.b) = 4 AND len(list_filter(v.b, lambda q: q IS NULL)) = 0 AND v.b[3] > 0 AND v.b[4] > 0),
d AS (SELECT DISTINCT det_id, model_id, image_id, category_id, x1, y1, x2, y2, score FROM detections WHERE x2 > x1 AND y2 > y1),
p AS (SELECT *, greatest(0, least(x2, gx2) - greatest(x1, gx1)) * greatest(0, least(y2, gy2) - greatest(y1, gy1)) AS i,
             (x2 - x1) * (y2 - y1) + (gx2 - gx1) * (gy2 - gy1) AS s,
             greatest(x2, gx2) - least(x1, gx1) AS cw, greatest(y2, gy2) - least(y1, gy1) AS ch,
             pow((x1 + x2 - gx1 - gx2) / 2, 2) + pow((y1 + y2 - gy1 - gy2) / 2, 2) AS d2,
             4 / pow(pi(), 2) * pow(atan((gx2 - gx1) / (gy2 - gy1)) - atan((x2 - x1) / (y2 - y1)), 2) AS v
      FROM d JOIN g USING (image_id, category_id)),
q AS (SELECT *, i / (s - i) AS iou FROM p WHERE i > 0),
b AS (SELECT *, iou - (cw * ch - s + i) / (cw * ch) AS giou, iou - d2 / (cw * cw + ch * ch) AS diou FROM q WHERE iou >= 0.5
      QUALIFY row_number() OVER (PARTITION BY model_id, ann_id ORDER BY iou DESC, score DESC, det_id) = 1),
r AS (SELECT model_id, category_id, count(*) AS n, avg(iou) AS iou, avg(giou) AS giou, avg(diou) AS diou,
             avg(diou - CASE WHEN v = 0 THEN 0 ELSE v * v / (v - iou + 1) END) AS ciou FROM b GROUP BY ALL),
t AS (SELECT category_id, count(*) AS n_truth FROM g GROUP BY 1)
SELECT model_id, category_id, n_truth, coalesce(n, 0) AS n_found, iou AS mean_iou, giou AS mean_giou, diou AS mean_diou, ciou AS mean_ciou
FROM (SELECT DISTINCT model_id FROM d) CROSS JOIN t LEFT JOIN r USING (model_id, category_id)
"""
