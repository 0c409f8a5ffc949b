"""Jobs on stored pixels: change between video frames, colour statistics, crops, model input and altered copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.operators import annotations as AN
from sievekit.operators.neighbours import with_previous
from sievekit.session import scratch_path, ship_package
from sievekit.sources.tables import load


def whole_pixels(values: str, channels: Column | int = 1) -> Column:
    """Whether a list holds a value for every pixel and channel of ``height`` x ``width``."""
    size = F.col("height").cast("long") * F.col("width") * channels
    return F.coalesce(F.size(values) == size, F.lit(False)) & ~F.exists(values, lambda v: v.isNull())


def frame_motion(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Share of grey pixels that changed by more than ``threshold`` since the previous stored frame of the video.

    Null for a first frame, and where either frame is incomplete or their sizes differ.
    """
    frames = load(spark, root, "frame_pixels").withColumn("grey", F.when(whole_pixels("grey"), F.col("grey")))
    pairs = with_previous(frames, "video_id", "frame_idx", ["height", "width", "grey"])
    alike = (F.col("height") == F.col("prev_height")) & (F.col("width") == F.col("prev_width")) & F.col("grey").isNotNull()
    ship_package(spark)

    @F.pandas_udf("double")
    def share(now: pd.Series, before: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else np.mean(np.abs(a - b) > threshold) for a, b in zip(now, before)], dtype="float64")

    compared = share(F.col("grey"), F.when(alike, F.col("prev_grey")))
    return pairs.select("video_id", "frame_idx", F.nanvl(compared, F.lit(None).cast("double")).alias("changed_share"))


FRAME_MOTION_SQL = """
WITH f AS (SELECT DISTINCT video_id, frame_idx, height AS h, width AS w,
                  CASE WHEN len(grey) = h * w AND len(list_filter(grey, lambda g: g IS NULL)) = 0 THEN grey END AS g FROM frame_pixels),
p AS (SELECT *, lag({'h': h, 'w': w, 'g': g}) OVER (PARTITION BY video_id ORDER BY frame_idx) AS b FROM f)
SELECT video_id, frame_idx,
       CASE WHEN g IS NOT NULL AND b.g IS NOT NULL AND h = b.h AND w = b.w
            THEN len(list_filter(range(1, h * w + 1), lambda i: abs(g[i] - b.g[i]) > 100)) / (h * w) END AS changed_share
FROM p
"""


def image_channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and standard deviation of each colour channel per dataset, every pixel weighing the same."""
    images = AN.distinct_images(load(spark, root, "images", ["image_id", "dataset"]))
    stored = load(spark, root, "image_pixels").where("channels = 3").where(whole_pixels("pixels", 3)).dropDuplicates(["image_id"])
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for image, pixels in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = pixels.values.to_numpy().reshape(-1, 3).astype(np.int64)
                sums = [pa.array(v) for v in (values.sum(axis=0), (values**2).sum(axis=0))]
                yield pa.record_batch([pa.array([image] * 3), pa.array(range(3), pa.int32()), pa.array([len(values)] * 3), *sums], ["image_id", "channel", "n", "total", "squares"])

    sums = stored.select("image_id", "pixels").where("size(pixels) > 0").mapInArrow(run, "image_id long, channel int, n long, total long, squares long")
    added = sums.join(images, "image_id").groupBy("dataset", "channel").agg(
        F.count(F.lit(1)).alias("n_images"), F.sum("n").alias("n_pixels"), (F.sum("total") / F.sum("n")).alias("m"), (F.sum("squares") / F.sum("n")).alias("q")
    )
    spread = F.sqrt(F.greatest(F.col("q") - F.col("m") * F.col("m"), F.lit(0.0))) / 255
    return added.select("dataset", "channel", "n_images", "n_pixels", (F.col("m") / 255).alias("mean"), spread.alias("std"))


IMAGE_CHANNEL_STATS_SQL = """
WITH p AS (SELECT DISTINCT image_id, pixels FROM image_pixels
           WHERE channels = 3 AND len(pixels) = height * width * 3 AND len(list_filter(pixels, lambda v: v IS NULL)) = 0),
v AS (SELECT dataset, image_id, unnest(pixels) / 255 AS v, (generate_subscripts(pixels, 1) - 1) % 3 AS channel
      FROM p JOIN (SELECT DISTINCT image_id, dataset FROM images) USING (image_id))
SELECT dataset, channel::INT AS channel, count(DISTINCT image_id) AS n_images, count(*) AS n_pixels, avg(v) AS mean, stddev_pop(v) AS std
FROM v GROUP BY ALL
"""


def build_crop_dataset(spark: SparkSession, root: str, out_dir: str | None = None, gain: float = 1.02, margin: float = 10.0) -> DataFrame:
    """Every labelled object cut out of its image's stored pixels, with some surroundings.

    A crop has the object's sides times ``gain`` plus ``margin``.  Crops go to
    ``<out_dir>/crops/class=<name>``, objects without one to ``<out_dir>/left_out`` with the reason.
    """
    out_dir = out_dir or scratch_path(spark, "crops")
    categories = load(spark, root, "categories", ["category_id", "name"])
    objects = AN.valid_boxes(load(spark, root, "annotations", ["ann_id", "image_id", "category_id", "bbox", "updated_at"]), categories)
    sizes = AN.distinct_images(load(spark, root, "images", ["image_id", "width", "height"])).select("image_id", F.col("width").alias("image_width"), F.col("height").alias("image_height"))
    stored = load(spark, root, "image_pixels").dropDuplicates(["image_id"]).withColumn("pixels", F.when(whole_pixels("pixels", F.col("channels")), F.col("pixels")))

    rows = objects.join(F.broadcast(categories), "category_id").join(sizes, "image_id", "left").join(stored.withColumn("stored", F.lit(True)), "image_id", "left")

    def edge(low: str, high: str, sign: int, size: str) -> Column:
        """One side of the crop area in image pixels."""
        half = ((F.col(high) - F.col(low)) * gain + margin) / 2
        place = F.round((F.col(low) + F.col(high)) / 2 + sign * half, 6).cast("long")
        return F.greatest(F.lit(0), F.least(place, F.col(size)))

    first = {c: F.floor(F.expr(f"({c}_low * {stored_size}) DIV {size}")) for c, stored_size, size in (("x", "width", "image_width"), ("y", "height", "image_height"))}
    end = {c: F.expr(f"({c}_high * {stored_size} + {size} - 1) DIV {size}") for c, stored_size, size in (("x", "width", "image_width"), ("y", "height", "image_height"))}
    rows = rows.withColumns(
        {"x_low": edge("x1", "x2", -1, "image_width"), "x_high": edge("x1", "x2", 1, "image_width"), "y_low": edge("y1", "y2", -1, "image_height"), "y_high": edge("y1", "y2", 1, "image_height")}
    ).withColumns({"left": first["x"], "right": end["x"], "top": first["y"], "bottom": end["y"]})
    reason = (
        F.when(F.col("image_width").isNull() | F.col("image_height").isNull(), "image size unknown")
        .when(F.col("stored").isNull(), "no stored pixels")
        .when(F.col("pixels").isNull(), "stored pixels incomplete")
        .when((F.col("left") >= F.col("right")) | (F.col("top") >= F.col("bottom")), "outside the image")
    )
    rows = rows.withColumn("reason", reason)
    rows.where("reason IS NOT NULL").select("ann_id", "image_id", "name", "reason").write.parquet(f"{out_dir}/left_out")

    # rows of the crop are slices of the flat list: the image itself never leaves the joined row
    line = F.expr("transform(sequence(top, bottom - 1), r -> slice(pixels, CAST((r * width + left) * channels + 1 AS INT), CAST((right - left) * channels AS INT)))")
    crops = rows.where("reason IS NULL").select(
        "ann_id",
        "image_id",
        "name",
        (F.col("bottom") - F.col("top")).cast("int").alias("crop_height"),
        (F.col("right") - F.col("left")).cast("int").alias("crop_width"),
        "channels",
        F.flatten(line).alias("pixels"),
        F.col("name").alias("class"),
    )
    crops.write.partitionBy("class").parquet(f"{out_dir}/crops")
    return spark.read.schema(crops.schema).parquet(f"{out_dir}/crops").drop("class")


BUILD_CROP_DATASET_SQL = """
WITH a AS (SELECT ann_id, arg_max({'i': image_id, 'c': category_id, 'b': bbox}, updated_at) AS v FROM annotations GROUP BY ann_id),
g AS (SELECT ann_id, v.i AS image_id, name, v.b[1] AS x, v.b[2] AS y, v.b[3] AS w, v.b[4] AS h FROM a JOIN categories ON category_id = v.c
      WHERE len(v.b) = 4 AND len(list_filter(v.b, lambda q: q IS NULL)) = 0 AND v.b[3] > 0 AND v.b[4] > 0),
s AS (SELECT g.*, im.width AS iw, im.height AS ih, p.width AS pw, p.height AS ph, channels, pixels
      FROM g JOIN (SELECT DISTINCT image_id, width, height FROM images) im USING (image_id) JOIN (SELECT DISTINCT * FROM image_pixels) p USING (image_id)
      WHERE im.width IS NOT NULL AND im.height IS NOT NULL AND len(pixels) = p.width * p.height * channels),
c AS (SELECT *, greatest(0, least(iw, trunc(round(x + w / 2 - (w * 1.02 + 10) / 2, 6)))) AS x1, greatest(0, least(iw, trunc(round(x + w / 2 + (w * 1.02 + 10) / 2, 6)))) AS x2,
             greatest(0, least(ih, trunc(round(y + h / 2 - (h * 1.02 + 10) / 2, 6)))) AS y1, greatest(0, least(ih, trunc(round(y + h / 2 + (h * 1.02 + 10) / 2, 6)))) AS y2 FROM s),
e AS (SELECT *, x1::BIGINT * pw // iw AS l, (x2::BIGINT * pw + iw - 1) // iw AS r, y1::BIGINT * ph // ih AS t, (y2::BIGINT * ph + ih - 1) // ih AS b FROM c)
SELECT ann_id, image_id, name, (b - t)::INT AS crop_height, (r - l)::INT AS crop_width, channels,
       flatten(list_transform(range(t, b), lambda i: pixels[(i * pw + l) * channels + 1 : (i * pw + r) * channels])) AS pixels
FROM e WHERE r > l AND b > t
"""


#: Means and standard deviations of red, green and blue that pretrained image models expect.
CHANNEL_MEANS, CHANNEL_STDS = (0.485, 0.456, 0.406), (0.229, 0.224, 0.225)


def _places(size: int, shorter: int, side: int, crop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pixel of the central crop along one side: the two old pixels it lies between, and how far on."""
    new = side * size // shorter
    places = (round((new - crop) / 2) + np.arange(crop) + 0.5) * size / new - 0.5
    places = np.clip(places, 0, size - 1)
    low = np.floor(places).astype(int)
    return low, np.minimum(low + 1, size - 1), places - low


def image_tensor(image: np.ndarray, side: int = 16, crop: int = 14) -> np.ndarray:
    """The centre of a ``height x width x channels`` image as normalised model input, channel by channel.

    The shorter side is scaled to ``side`` with linear interpolation; of that the central ``crop`` pixels stay.
    """
    height, width, channels = image.shape
    (top, bottom, down), (left, right, across) = (_places(n, min(height, width), side, crop) for n in (height, width))
    colour = np.repeat(image, 3, axis=2) if channels == 1 else image[:, :, :3]
    rows = colour[top] * (1 - down)[:, None, None] + colour[bottom] * down[:, None, None]
    cut = rows[:, left] * (1 - across)[:, None] + rows[:, right] * across[:, None]
    return ((cut / 255 - CHANNEL_MEANS) / CHANNEL_STDS).transpose(2, 0, 1).ravel()


#: Images whose tensors a worker holds at a time.
PART_IMAGES = 256


def tensors_in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``image_id``, ``tensor`` and ``error`` for batches of ``image_id``, ``error``, ``height``, ``width`` and ``pixels``; null pixels have no tensor."""
    for part in (b.slice(k, PART_IMAGES) for b in batches for k in range(0, b.num_rows, PART_IMAGES)):
        ids, errors, heights, widths, pixels = part.columns
        images = (None if not p.is_valid else p.values.to_numpy().reshape(h, w, -1) for p, h, w in zip(pixels, heights.to_pylist(), widths.to_pylist()))
        tensors = [None if i is None else image_tensor(i).astype(np.float32) for i in images]
        yield pa.record_batch([ids, pa.array(tensors, pa.list_(pa.float32())), errors], ["image_id", "tensor", "error"])


def prepare_image_tensors(spark: SparkSession, root: str) -> DataFrame:
    """Every stored image as model input, or the reason why it has none."""
    stored = load(spark, root, "image_pixels").dropDuplicates(["image_id"])
    error = (
        F.when(F.col("height").isNull() | F.col("width").isNull() | F.col("pixels").isNull(), "nothing stored")
        .when(~F.coalesce(F.col("channels").isin(1, 3, 4), F.lit(False)), "unknown number of channels")
        .when(~whole_pixels("pixels", F.col("channels")) | (F.size("pixels") == 0), "pixels missing")
    )
    ship_package(spark)

    rows = stored.withColumn("error", error).withColumn("pixels", F.when(F.col("error").isNull(), F.col("pixels")))
    return rows.select("image_id", "error", "height", "width", "pixels").mapInArrow(tensors_in_parts, "image_id long, tensor array<float>, error string")


def recolour(image: np.ndarray, draw: np.random.Generator) -> tuple[list[float], np.ndarray]:
    """Each channel times its own gain between 0.5 and 1.5."""
    gains = draw.uniform(0.5, 1.5, image.shape[2])
    return gains.tolist(), np.minimum(image * gains, 255).astype(np.int32)


def add_specks(image: np.ndarray, draw: np.random.Generator, share: float = 0.01) -> tuple[list[float], np.ndarray]:
    """Single pixels turned white, and then others black."""
    image = image.copy()
    for colour in (255, 0):
        image[draw.random(image.shape[:2]) < share] = colour
    return [], image


def erase(image: np.ndarray, draw: np.random.Generator) -> tuple[list[float], np.ndarray]:
    """A rectangle of 2 to 10 percent of the area, 0.3 to 3.3 times as high as wide, filled with random values.

    On an image so narrow that its sides rule out a proportion, the nearest possible one is drawn.
    """
    height, width, _ = image.shape
    area = draw.uniform(0.02, 0.1) * height * width
    low, high = max(0.3, area / width**2), min(3.3, height**2 / area)
    ratio = np.exp(draw.uniform(*np.log((min(low, high), high))))
    h, w = (int(np.clip(round(np.sqrt(v)), 1, side)) for v, side in ((area * ratio, height), (area / ratio, width)))
    top, left = draw.integers(height - h + 1), draw.integers(width - w + 1)
    image = image.copy()
    image[top : top + h, left : left + w] = draw.integers(0, 256, (h, w, image.shape[2]))
    return [float(v) for v in (left, top, w, h)], image


METHODS = {"color": recolour, "noise": add_specks, "erase": erase}


def augment_pixels(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = 7) -> DataFrame:
    """A recoloured, a noisy and a partly erased copy of every labelled image, with the labels that stay visible.

    An object is no longer visible if half of it or more is erased.  Draws follow from seed and
    ``image_id``.  The copies are written to ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "augmented")
    ann = load(spark, root, "annotations", ["ann_id", "image_id", "category_id", "bbox", "updated_at"])
    boxes = AN.valid_boxes(ann, load(spark, root, "categories"))
    labels = boxes.groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct("ann_id", "x1", "y1", "x2", "y2"))).alias("labels"))
    sizes = AN.image_sizes(load(spark, root, "images", ["image_id", "width", "height"])).toDF("image_id", "image_width", "image_height")
    stored = load(spark, root, "image_pixels").where("channels = 3").where(whole_pixels("pixels", 3)).where("size(pixels) > 0").dropDuplicates(["image_id"])
    labelled = labels.join(sizes, "image_id")
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for image_id, height, width, pixels in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3), strict=True):
                image = pixels.values.to_numpy().reshape(height, width, 3)
                made = [method(image, np.random.default_rng([seed, k, image_id % 2**64])) for k, method in enumerate(METHODS.values())]
                columns = [[image_id] * 3, [height] * 3, [width] * 3, list(METHODS), [p for p, _ in made], [i.ravel() for _, i in made]]
                types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.float64()), pa.list_(pa.int32())]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["image_id", "height", "width", "method", "params", "pixels"])

    wanted = stored.join(labelled.select("image_id"), "image_id", "left_semi").select("image_id", "height", "width", "pixels")
    copies = wanted.mapInArrow(run, "image_id long, height int, width int, method string, params array<double>, pixels array<int>").join(labelled, "image_id")

    def hidden(label: Column) -> Column:
        """The share of a box that the erased rectangle covers."""
        x, y = F.col("image_width") / F.col("width"), F.col("image_height") / F.col("height")
        left, top, w, h = (F.get("params", F.lit(k)) for k in range(4))
        across = F.least(label["x2"], (left + w) * x) - F.greatest(label["x1"], left * x)
        down = F.least(label["y2"], (top + h) * y) - F.greatest(label["y1"], top * y)
        return F.greatest(across, F.lit(0.0)) * F.greatest(down, F.lit(0.0)) / ((label["x2"] - label["x1"]) * (label["y2"] - label["y1"]))

    visible = F.transform(F.filter("labels", lambda b: (F.col("method") != "erase") | (hidden(b) < 0.5)), lambda b: b["ann_id"])
    copies.select("image_id", "method", "params", "pixels", visible.alias("ann_ids")).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
