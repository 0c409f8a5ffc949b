"""Reading and writing tables, manifests and one-line-per-image box indexes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.functions import labels as L

_FORMATS = {".csv": "csv", ".txt": "text", ".parquet": "parquet", ".json": "json", ".jsonl": "json"}


def read_table(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV, text, Parquet or JSON chosen by the extension of a file, folder or glob.

    CSV files are read with a header row and inferred types unless options say
    otherwise.  An unknown extension raises ``ValueError``.
    """
    ext = os.path.splitext(path.rstrip("/").replace("*", ""))[1].lower()
    fmt = _FORMATS.get(ext)
    if fmt is None:
        raise ValueError(f"cannot tell the format of {path!r}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.options(**options).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Write a table (Parquet by default, one file per partition); the target must not exist yet."""
    writer = df.write.format(fmt).mode("errorifexists")
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


MANIFEST_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("path", T.StringType()), T.StructField("label", T.StringType())]
)


def read_manifest(spark: SparkSession, path: str, single: str | None = None) -> DataFrame:
    """A CSV manifest ``id,path,label`` with its label parsed into class names.

    ``single="first"`` keeps the first object as the single label, ``"last"`` the last one.
    """
    df = spark.read.option("header", True).option("escape", '"').schema(MANIFEST_SCHEMA).csv(path)
    out = df.select("id", "path", "label", L.label_classes("label").alias("classes"))
    if single == "first":
        out = out.withColumn("single_label", F.try_element_at("classes", F.lit(1)))
    elif single == "last":
        out = out.withColumn("single_label", F.try_element_at("classes", F.lit(-1)))
    return out


def write_manifest(samples: DataFrame, path: str) -> None:
    """Write ``id, path, classes`` as a CSV manifest whose label is JSON ``{"annotations": [...]}``."""
    label = F.to_json(F.struct(F.transform("classes", lambda c: F.struct(c.alias("category_id"))).alias("annotations")))
    samples.select("id", "path", label.alias("label")).write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def write_box_index(boxes: DataFrame, path: str) -> None:
    """One text line per image: its path, then ``x1,y1,x2,y2,cls`` groups in box order.

    ``boxes`` has ``path, box_id, x1, y1, x2, y2, cls``; coordinates are written as integers.
    """
    group = F.concat_ws(",", *[F.col(c).cast("long").cast("string") for c in ("x1", "y1", "x2", "y2", "cls")])
    lines = boxes.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("box_id", group.alias("g")))).alias("_b"))
    lines.select(F.concat_ws(" ", F.col("path"), F.array_join(F.transform("_b", lambda s: s["g"]), " ")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def read_box_index(spark: SparkSession, path: str) -> DataFrame:
    """Box-index text lines back to ``path, box_no, x1, y1, x2, y2, cls`` (box_no from 1)."""
    lines = spark.read.text(path)
    parts = F.split(F.trim("value"), r"\s+")
    rows = lines.select(parts[0].alias("path"), F.slice(parts, F.lit(2), F.size(parts)).alias("groups"))
    boxes = rows.select("path", F.posexplode("groups").alias("i", "g"))
    v = F.split("g", ",")
    return boxes.select(
        "path",
        (F.col("i") + 1).alias("box_no"),
        *[v[k].cast("double").alias(c) for k, c in enumerate(("x1", "y1", "x2", "y2"))],
        v[4].cast("int").alias("cls"),
    )


def conform(df: DataFrame, schema: T.StructType, drop_extra: bool = False) -> DataFrame:
    """Bring a table to a schema frozen at fit time.

    A missing column raises; numeric columns are cast to the expected numeric
    type; other mismatches pass through unchanged.  Extra columns are kept
    (after the expected ones) unless ``drop_extra``.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, numeric) and isinstance(have[f.name], numeric) and have[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    extra = [] if drop_extra else [F.col(n) for n in df.columns if n not in {f.name for f in schema.fields}]
    return df.select(*cols, *extra)


REGION_SCHEMA = T.StructType([T.StructField("all_points_x", T.ArrayType(T.DoubleType())), T.StructField("all_points_y", T.ArrayType(T.DoubleType()))])


def read_polygon_csv(spark: SparkSession, path: str, images: DataFrame | None = None) -> DataFrame:
    """Polygon-region annotations (CSV ``filename, region_shape_attributes`` as JSON point lists) as enclosing boxes.

    With ``images`` (``file_name`` column) only regions of registered images are kept.
    """
    df = spark.read.option("header", True).option("escape", '"').csv(path)
    shape = F.from_json(F.col("region_shape_attributes"), REGION_SCHEMA)
    boxes = df.select(
        F.col("filename").alias("file_name"),
        F.array_min(shape["all_points_x"]).alias("x1"), F.array_min(shape["all_points_y"]).alias("y1"),
        F.array_max(shape["all_points_x"]).alias("x2"), F.array_max(shape["all_points_y"]).alias("y2"),
    ).filter(F.col("x1").isNotNull() & F.col("y1").isNotNull())
    if images is not None:
        boxes = boxes.join(images.select("file_name").distinct(), "file_name", "left_semi")
    return boxes
