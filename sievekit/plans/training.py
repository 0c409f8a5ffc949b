"""Training-data jobs for detectors: target assignment, proposal sampling, crops and box-level augmentation.

All geometry is Column arithmetic on box tables; random choices are seeded
hashes of row keys, so the same seed gives the same samples on any cluster.
Pixels are not part of these tables: augmentation jobs produce the
transformed image geometry and boxes that a pixel stage would apply.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievekit.functions.hashing import hash_key, uniform
from sievekit.operators import annotations as AN
from sievekit.operators.boxes import iou, overlap_pairs
from sievekit.operators.ranking import positions, top_k_per_group
from sievekit.session import scratch_path
from sievekit.sources.tables import load


def _gt(spark: SparkSession, root: str) -> DataFrame:
    ann = load(spark, root, "annotations", ["ann_id", "image_id", "category_id", "bbox", "updated_at"])
    return AN.valid_boxes(ann, load(spark, root, "categories")).select("ann_id", "image_id", "category_id", "x1", "y1", "x2", "y2")


def _gt_sized(spark: SparkSession, root: str) -> DataFrame:
    boxes = _gt(spark, root)
    sizes = AN.image_sizes(load(spark, root, "images", ["image_id", "width", "height"]))
    return boxes.join(sizes, "image_id").select("ann_id", "image_id", "category_id", "x1", "y1", "x2", "y2", "width", "height")


def _dets(spark: SparkSession, root: str) -> DataFrame:
    cols = ["det_id", "model_id", "image_id", "category_id", "x1", "y1", "x2", "y2", "score"]
    return load(spark, root, "detections", cols).distinct()


def assign_dynamic_k(spark: SparkSession, root: str, top_n: int = 10, iou_weight: float = 3.0, radius: float = 1.5, stride: float = 32.0) -> DataFrame:
    """Assign each model's stored candidates to ground-truth boxes with a dynamic k per box.

    Cost = iou_weight * -ln(IoU) + class cost (-ln(score) for the box's
    class, a large constant otherwise).  Each box takes its k cheapest
    overlapping candidates, k = max(1, int(sum of its top ``top_n`` IoUs));
    a candidate claimed by several boxes stays with the cheapest (ties: lower ann_id).
    Its centre must lie in the box or within ``radius`` strides of the box's centre; one
    that does not meet both is taken only where better ones are missing.
    """
    gt = _gt(spark, root)
    dets = _dets(spark, root)
    pairs = overlap_pairs(gt, dets, ["image_id"], 0.0)
    cls_cost = F.when(F.col("a_category_id") == F.col("b_category_id"), -F.ln(F.greatest(F.col("b_score"), F.lit(1e-8)))).otherwise(F.lit(20.0))
    middle = {c: (F.col(f"{c[0]}_{c[1]}1") + F.col(f"{c[0]}_{c[1]}2")) / 2 for c in ("ax", "ay", "bx", "by")}
    inside = middle["bx"].between(F.col("a_x1"), F.col("a_x2")) & middle["by"].between(F.col("a_y1"), F.col("a_y2"))
    near = (F.abs(middle["bx"] - middle["ax"]) < radius * stride) & (F.abs(middle["by"] - middle["ay"]) < radius * stride)
    pairs = pairs.where(inside | near)
    cost = F.lit(iou_weight) * -F.ln(F.col("iou") + 1e-8) + cls_cost + F.when(inside & near, 0.0).otherwise(100_000.0)
    pairs = pairs.select(
        F.col("b_model_id").alias("model_id"), "image_id", F.col("a_ann_id").alias("ann_id"), F.col("b_det_id").alias("det_id"), "iou", cost.alias("cost")
    )
    top = top_k_per_group(pairs, top_n, ["model_id", "ann_id"], [F.col("iou").desc(), F.col("det_id")], "_r")
    ks = top.groupBy("model_id", "ann_id").agg(F.greatest(F.lit(1), F.floor(F.sum("iou")).cast("int")).alias("k"))
    ranked = pairs.join(ks, ["model_id", "ann_id"]).withColumn(
        "_c", F.row_number().over(Window.partitionBy("model_id", "ann_id").orderBy("cost", "det_id"))
    )
    chosen = ranked.filter(F.col("_c") <= F.col("k"))
    final = chosen.groupBy("model_id", "det_id").agg(
        F.min_by(F.struct("ann_id", "image_id", "iou", "cost", "k"), F.struct("cost", "ann_id")).alias("m")
    )
    return final.select("model_id", "det_id", "m.ann_id", "m.image_id", "m.iou", "m.cost", "m.k")


def _offsets(px1, py1, px2, py2, gx1, gy1, gx2, gy2) -> dict:
    pw, ph = px2 - px1, py2 - py1
    gw, gh = gx2 - gx1, gy2 - gy1
    return {
        "dx": ((gx1 + gw / 2) - (px1 + pw / 2)) / pw,
        "dy": ((gy1 + gh / 2) - (py1 + ph / 2)) / ph,
        "dw": F.ln(gw / pw),
        "dh": F.ln(gh / ph),
    }


def label_proposals(
    spark: SparkSession, root: str, pos: float = 0.7, neg: float = 0.3, n: int = 256, pos_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Label every model's boxes as positive or negative proposals and sample ``n`` per model and image, at most half positive."""
    gt = _gt(spark, root)
    props = _dets(spark, root).select("det_id", "model_id", "image_id", "x1", "y1", "x2", "y2")
    pairs = overlap_pairs(props, gt, ["image_id"], 0.0)
    best = pairs.groupBy("a_det_id").agg(
        F.max_by(F.struct("b_ann_id", "iou", "b_x1", "b_y1", "b_x2", "b_y2"), F.struct(F.col("iou"), -F.col("b_ann_id"))).alias("m")
    ).select(F.col("a_det_id").alias("det_id"), "m.*")
    for_box = pairs.groupBy("a_model_id", "b_ann_id").agg(F.min_by("a_det_id", F.struct(-F.col("iou"), F.col("a_det_id"))).alias("det_id")).select(
        "det_id", F.lit(True).alias("_best_for_box")
    ).distinct()
    rows = props.join(best, "det_id", "left").join(for_box, "det_id", "left")
    max_iou = F.coalesce(F.col("iou"), F.lit(0.0))
    label = F.when((max_iou >= pos) | F.coalesce(F.col("_best_for_box"), F.lit(False)), 1).when(max_iou < neg, 0)
    rows = rows.withColumn("label", label).filter(F.col("label").isNotNull()).withColumn("_h", hash_key(seed, "det_id"))
    n_pos = int(n * pos_share)
    pos_rows = top_k_per_group(rows.filter(F.col("label") == 1), n_pos, ["model_id", "image_id"], [F.col("_h"), F.col("det_id")], "_r")
    n_pos_img = pos_rows.groupBy("model_id", "image_id").agg(F.count(F.lit(1)).alias("_np"))
    negs = rows.filter(F.col("label") == 0).withColumn("_r", F.row_number().over(Window.partitionBy("model_id", "image_id").orderBy("_h", "det_id")))
    negs = negs.join(n_pos_img, ["model_id", "image_id"], "left").filter(F.col("_r") <= F.lit(n) - F.coalesce("_np", F.lit(0))).drop("_np")
    off = _offsets(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), F.col("b_x1"), F.col("b_y1"), F.col("b_x2"), F.col("b_y2"))
    pos_out = pos_rows.select("model_id", "image_id", "det_id", F.lit(1).alias("label"), F.col("b_ann_id").alias("ann_id"), max_iou.alias("max_iou"), *[v.alias(k) for k, v in off.items()])
    neg_out = negs.select(
        "model_id", "image_id", "det_id", F.lit(0).alias("label"), F.lit(None).cast("long").alias("ann_id"), max_iou.alias("max_iou"),
        *[F.lit(None).cast("double").alias(k) for k in off],
    )
    return pos_out.unionByName(neg_out)


# anchor shapes (w, h) at a 416-pixel input, three per output grid from fine to coarse
GRID_ANCHORS = [(10, 13), (16, 30), (33, 23), (30, 61), (62, 45), (59, 119), (116, 90), (156, 198), (373, 326)]
GRID_STRIDES = [8, 16, 32]


def encode_grid_targets(spark: SparkSession, root: str, size: int = 416) -> DataFrame:
    """Grid-cell targets for three detection scales with three anchors each.

    Boxes are clipped to their image and resized with it to ``size`` x ``size``.  On every scale a box falls
    into the cell that holds its centre and gives a target for each anchor there: the centre's place in the cell, the
    logarithms of its sides over the anchor's, and the smaller area over the larger.  The last box
    (highest ``ann_id``) wins a shared cell.
    """
    gt = _gt_sized(spark, root).withColumns(AN.clip_corners(F.col("width"), F.col("height"))).where("cx2 > cx1 AND cy2 > cy1")
    sx, sy = F.lit(float(size)) / F.col("width"), F.lit(float(size)) / F.col("height")
    boxes = gt.select(
        "image_id", "ann_id", "category_id",
        ((F.col("cx1") + F.col("cx2")) / 2 * sx).alias("cx"), ((F.col("cy1") + F.col("cy2")) / 2 * sy).alias("cy"),
        ((F.col("cx2") - F.col("cx1")) * sx).alias("bw"), ((F.col("cy2") - F.col("cy1")) * sy).alias("bh"),
    )
    anchors = [
        F.struct(F.lit(k // 3).alias("scale"), F.lit(k).alias("anchor"), F.lit(float(GRID_STRIDES[k // 3])).alias("stride"), F.lit(float(w)).alias("aw"), F.lit(float(h)).alias("ah"))
        for k, (w, h) in enumerate(GRID_ANCHORS)
    ]
    # the last box of a cell is the same for its three anchors, so it is found before they are spread out
    cells = boxes.withColumn("scale", F.explode(F.array(*(F.lit(k) for k in range(3)))))
    stride = F.element_at(F.array(*(F.lit(float(s)) for s in GRID_STRIDES)), F.col("scale") + 1)
    cells = cells.withColumns({"gx": F.floor(F.col("cx") / stride).cast("int"), "gy": F.floor(F.col("cy") / stride).cast("int")})
    won = cells.groupBy("image_id", "scale", "gx", "gy").agg(F.max_by(F.struct("ann_id", "category_id", "cx", "cy", "bw", "bh"), "ann_id").alias("m"))
    rows = won.select("image_id", "scale", "gx", "gy", "m.*", F.explode(F.filter(F.array(*anchors), lambda a: a["scale"] == F.col("scale"))).alias("a"))
    area, anchor_area = F.col("bw") * F.col("bh"), F.col("a.aw") * F.col("a.ah")
    return rows.select(
        "image_id", "scale", "gx", "gy", F.col("a.anchor").alias("anchor"), (F.lit(size) / F.col("a.stride")).cast("int").alias("grid"), "ann_id", "category_id",
        (F.col("cx") / F.col("a.stride") - F.col("gx")).alias("tx"), (F.col("cy") / F.col("a.stride") - F.col("gy")).alias("ty"),
        F.ln(F.col("bw") / F.col("a.aw")).alias("tw"), F.ln(F.col("bh") / F.col("a.ah")).alias("th"),
        (F.least(area, anchor_area) / F.greatest(area, anchor_area)).alias("area_ratio"),
    )


def sample_crops(
    spark: SparkSession, root: str, per_box: int = 5, background: int = 15, min_side: float = 48.0, seed: int = 0
) -> DataFrame:
    """Jittered square crops around boxes labelled positive (IoU > 0.6) or part (> 0.3), plus negative background crops.

    Corner offsets are divided by the crop side.  Negatives are random squares
    whose IoU with every box of the image stays below 0.01.
    """
    gt = _gt_sized(spark, root).filter(F.greatest(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")) >= min_side)
    j = gt.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(per_box - 1))))
    w, h = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")

    def u(tag: str):
        return uniform(seed, "ann_id", "j", F.lit(tag))

    side = F.floor(F.least(w, h) * 0.8 + u("s") * (F.greatest(w, h) * 1.25 - F.least(w, h) * 0.8))
    cx = F.col("x1") + w / 2 + (u("x") - 0.5) * 0.4 * w
    cy = F.col("y1") + h / 2 + (u("y") - 0.5) * 0.4 * h
    crops = j.withColumns({"side": side}).withColumns(
        {"nx1": F.greatest(F.floor(cx - F.col("side") / 2), F.lit(0.0)), "ny1": F.greatest(F.floor(cy - F.col("side") / 2), F.lit(0.0))}
    ).withColumns({"nx2": F.col("nx1") + F.col("side"), "ny2": F.col("ny1") + F.col("side")})
    crops = crops.filter((F.col("nx2") <= F.col("width")) & (F.col("ny2") <= F.col("height")) & (F.col("side") > 0))
    ov = iou(F.col("nx1"), F.col("ny1"), F.col("nx2"), F.col("ny2"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    crops = crops.withColumn("iou", ov).withColumn("label", F.when(F.col("iou") > 0.6, "positive").when(F.col("iou") > 0.3, "part"))
    crops = crops.filter(F.col("label").isNotNull())
    s = F.col("side")
    pos = crops.select(
        "image_id", F.concat_ws("-", F.col("ann_id").cast("string"), F.col("j").cast("string")).alias("crop_id"),
        F.col("nx1").alias("x1"), F.col("ny1").alias("y1"), F.col("nx2").alias("x2"), F.col("ny2").alias("y2"), "label", "ann_id",
        ((F.col("x1") - F.col("nx1")) / s).alias("off_x1"), ((F.col("y1") - F.col("ny1")) / s).alias("off_y1"),
        ((F.col("x2") - F.col("nx2")) / s).alias("off_x2"), ((F.col("y2") - F.col("ny2")) / s).alias("off_y2"),
    )
    imgs = gt.select("image_id", "width", "height").distinct().withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(background - 1))))

    def v(tag: str):
        return uniform(seed, "image_id", "j", F.lit(tag))

    bside = F.floor(F.lit(12.0) + v("s") * (F.least(F.col("width"), F.col("height")) / 2 - 12))
    bg = imgs.withColumn("side", bside).filter(F.col("side") >= 12).withColumns(
        {"x1": F.floor(v("x") * (F.col("width") - F.col("side"))), "y1": F.floor(v("y") * (F.col("height") - F.col("side")))}
    ).withColumns({"x2": F.col("x1") + F.col("side"), "y2": F.col("y1") + F.col("side")}).withColumn(
        "crop_id", F.concat_ws("-", F.lit("bg"), F.col("image_id").cast("string"), F.col("j").cast("string"))
    )
    all_gt = _gt_sized(spark, root).select("image_id", "ann_id", "x1", "y1", "x2", "y2")
    touching = overlap_pairs(bg.select("image_id", "crop_id", "x1", "y1", "x2", "y2"), all_gt, ["image_id"], 0.01).select(
        F.col("a_crop_id").alias("crop_id")
    )
    neg = bg.join(touching, "crop_id", "left_anti").select(
        "image_id", "crop_id", "x1", "y1", "x2", "y2", F.lit("negative").alias("label"), F.lit(None).cast("long").alias("ann_id"),
        *[F.lit(None).cast("double").alias(c) for c in ("off_x1", "off_y1", "off_x2", "off_y2")],
    )
    return pos.unionByName(neg)


AUGMENT_METHODS = ("hflip", "vflip", "rotate90", "scale", "crop")


def augment_images(spark: SparkSession, root: str, methods=AUGMENT_METHODS, seed: int = 0, min_keep: float = 0.3) -> DataFrame:
    """Geometric augmentation of labelled images: new image size and the transformed boxes per method.

    hflip/vflip mirror, rotate90 turns clockwise, scale resizes by a seeded
    factor in [0.5, 1.5], crop keeps a seeded 60-90% window and the boxes
    that retain more than ``min_keep`` of their area.
    """
    gt = _gt_sized(spark, root)
    rows = gt.withColumn("method", F.explode(F.array(*[F.lit(m) for m in methods])))
    W, H = F.col("width").cast("double"), F.col("height").cast("double")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    f = 0.5 + uniform(seed, "image_id", F.lit("scale"))
    cw, ch = W * (0.6 + 0.3 * uniform(seed, "image_id", F.lit("cw"))), H * (0.6 + 0.3 * uniform(seed, "image_id", F.lit("ch")))
    ox, oy = uniform(seed, "image_id", F.lit("cx")) * (W - cw), uniform(seed, "image_id", F.lit("cy")) * (H - ch)
    m = F.col("method")
    out = rows.select(
        "image_id", "method", "ann_id", "category_id",
        F.when(m == "rotate90", H).when(m == "scale", W * f).when(m == "crop", cw).otherwise(W).alias("new_width"),
        F.when(m == "rotate90", W).when(m == "scale", H * f).when(m == "crop", ch).otherwise(H).alias("new_height"),
        F.when(m == "hflip", W - x2).when(m == "rotate90", H - y2).when(m == "scale", x1 * f).when(m == "crop", F.greatest(x1 - ox, F.lit(0.0))).otherwise(x1).alias("nx1"),
        F.when(m == "vflip", H - y2).when(m == "rotate90", x1).when(m == "scale", y1 * f).when(m == "crop", F.greatest(y1 - oy, F.lit(0.0))).otherwise(y1).alias("ny1"),
        F.when(m == "hflip", W - x1).when(m == "rotate90", H - y1).when(m == "scale", x2 * f).when(m == "crop", F.least(x2 - ox, cw)).otherwise(x2).alias("nx2"),
        F.when(m == "vflip", H - y1).when(m == "rotate90", x2).when(m == "scale", y2 * f).when(m == "crop", F.least(y2 - oy, ch)).otherwise(y2).alias("ny2"),
        ((x2 - x1) * (y2 - y1)).alias("_a0"),
    )
    kept_area = F.greatest(F.col("nx2") - F.col("nx1"), F.lit(0.0)) * F.greatest(F.col("ny2") - F.col("ny1"), F.lit(0.0))
    out = out.filter((F.col("method") != "crop") | (kept_area > min_keep * F.col("_a0")))
    return out.select(
        "image_id", "method", "new_width", "new_height", "ann_id", "category_id",
        F.col("nx1").alias("x1"), F.col("ny1").alias("y1"), F.col("nx2").alias("x2"), F.col("ny2").alias("y2"),
    )


def mosaic_images(spark: SparkSession, root: str, size: int = 416, seed: int = 0, min_side: float = 2.0) -> DataFrame:
    """Tile four labelled images around a seeded centre of a 2*size canvas; boxes are clipped at the seams.

    Images are grouped in fours in seeded hash order.  Each image is scaled
    so its longer side is ``size`` and placed in its quadrant against the
    centre; boxes are clipped to the part of the image that lands in that
    quadrant and dropped when a side falls below ``min_side``.
    """
    gt = _gt_sized(spark, root)
    imgs = gt.select("image_id", "width", "height").distinct()
    ranked = positions(imgs.withColumn("_h", hash_key(seed, "image_id")), [F.col("_h"), F.col("image_id")], name="_p")
    slots = ranked.select("image_id", "width", "height", ((F.col("_p") - 1) / 4).cast("long").alias("mosaic_id"), ((F.col("_p") - 1) % 4).cast("int").alias("slot"))

    def centre(tag: str):
        return F.lit(size * 0.5) + uniform(seed, "mosaic_id", F.lit(tag)) * size

    s = F.lit(float(size)) / F.greatest(F.col("width"), F.col("height"))
    w, h = F.col("width") * s, F.col("height") * s
    xc, yc = centre("x"), centre("y")
    slot = F.col("slot")
    left = F.when(slot.isin(0, 2), xc - w).otherwise(xc)
    top = F.when(slot.isin(0, 1), yc - h).otherwise(yc)
    lo_x = F.when(slot.isin(0, 2), F.greatest(left, F.lit(0.0))).otherwise(xc)
    hi_x = F.when(slot.isin(0, 2), xc).otherwise(F.least(left + w, F.lit(2.0 * size)))
    lo_y = F.when(slot.isin(0, 1), F.greatest(top, F.lit(0.0))).otherwise(yc)
    hi_y = F.when(slot.isin(0, 1), yc).otherwise(F.least(top + h, F.lit(2.0 * size)))
    placed = slots.select("image_id", "mosaic_id", "slot", s.alias("s"), left.alias("left"), top.alias("top"), lo_x.alias("lo_x"), hi_x.alias("hi_x"), lo_y.alias("lo_y"), hi_y.alias("hi_y"))
    boxes = gt.join(placed, "image_id")
    bx1 = F.least(F.greatest(F.col("x1") * F.col("s") + F.col("left"), F.col("lo_x")), F.col("hi_x"))
    by1 = F.least(F.greatest(F.col("y1") * F.col("s") + F.col("top"), F.col("lo_y")), F.col("hi_y"))
    bx2 = F.least(F.greatest(F.col("x2") * F.col("s") + F.col("left"), F.col("lo_x")), F.col("hi_x"))
    by2 = F.least(F.greatest(F.col("y2") * F.col("s") + F.col("top"), F.col("lo_y")), F.col("hi_y"))
    out = boxes.select("mosaic_id", "slot", "image_id", "ann_id", "category_id", bx1.alias("x1"), by1.alias("y1"), bx2.alias("x2"), by2.alias("y2"))
    return out.filter((F.col("x2") - F.col("x1") >= min_side) & (F.col("y2") - F.col("y1") >= min_side))


def write_shards(
    spark: SparkSession, root: str, size_per_file: int = 64 * 1024 * 1024, max_files: int = 1000, out_dir: str | None = None
) -> DataFrame:
    """Write the pool as Parquet shards whose count follows its total byte size, capped at ``max_files``.

    Row sizes are estimated from the column values (string lengths, 4 bytes
    per embedding value, 8 per number); shards = min(max_files,
    ceil(total / max(size_per_file, 128 * mean row bytes))).
    """
    pool = load(spark, root, "pool")
    est = (
        F.lit(8 * 3)
        + F.coalesce(F.octet_length("path"), F.lit(0))
        + F.coalesce(F.octet_length("label_json"), F.lit(0))
        + F.coalesce(F.octet_length("label_source"), F.lit(0))
        + F.coalesce(F.size("embedding"), F.lit(0)) * 4
    )
    st = pool.agg(F.sum(est).alias("total"), F.avg(est).alias("mean"), F.count(F.lit(1)).alias("n")).first()
    total, mean = float(st["total"] or 0), float(st["mean"] or 0)
    shards = max(1, min(max_files, math.ceil(total / max(size_per_file, 128 * mean)))) if st["n"] else 1
    target = out_dir or scratch_path(spark, "shards")
    shaped = pool.repartition(shards, F.xxhash64("sample_id")).withColumn("shard", F.spark_partition_id())
    shaped.drop("shard").write.mode("errorifexists").parquet(target)
    return shaped.groupBy("shard").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(est).alias("est_bytes")).withColumn("n_shards", F.lit(shards))
