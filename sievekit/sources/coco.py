"""COCO documents: JSON files with lists of images, annotations and categories.

Documents are written with one object on each line.  They are ordinary JSON for other
tools, and since a line break cannot stand inside a JSON string, Spark can deal the
lines of a large document out to many tasks without cutting an object.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.operators.annotations import has_four_values
from sievekit.sources.files import relative_path, write_line_files

IMAGE = "id long, file_name string, width int, height int"
ANNOTATION = "id long, image_id long, category_id int, bbox array<double>, area double, iscrowd int, segmentation array<array<double>>"
CATEGORY = "id int, name string"
DOCUMENT = f"images array<struct<{IMAGE}>>, annotations array<struct<{ANNOTATION}>>, categories array<struct<{CATEGORY}>>"
SECTIONS = {"images": IMAGE, "annotations": ANNOTATION, "categories": CATEGORY}


class Coco(NamedTuple):
    """The lists of many documents; ``document`` is the path of a row's document below the folder, without ``.json``."""

    images: DataFrame
    annotations: DataFrame
    categories: DataFrame


def write_coco(coco: Coco, folder: str) -> DataFrame:
    """Write ``<folder>/<document>.json`` for every ``document`` that ``coco.images`` names; returns ``path, n_bytes``.

    Columns other than ``document`` become the objects' fields, in order of ``id``.  Categories without a
    column ``document`` go into every document.
    """
    documents = coco.images.select("document").distinct()
    lines = [documents.select("document", F.lit(2 * len(SECTIONS)).alias("part"), F.lit(None).cast("long").alias("id"), F.lit("]}").alias("line"))]
    for k, (section, rows) in enumerate(zip(SECTIONS, coco, strict=True)):
        if "document" not in rows.columns:
            rows = documents.crossJoin(F.broadcast(rows))
        fields = F.to_json(F.struct(*(c for c in rows.columns if c != "document")))
        head = documents.select("document", F.lit(2 * k), F.lit(None).cast("long"), F.lit(("], " if k else "{") + f'"{section}": ['))
        lines += [head, rows.select("document", F.lit(2 * k + 1), F.col("id").cast("long"), fields)]
    together = reduce(DataFrame.union, lines)
    named = together.select(F.concat("document", F.lit(".json")).alias("name"), "part", "id", "line", F.when(F.col("part") % 2 == 1, F.col("part")).alias("list"))
    return write_line_files(named, folder, "name", ["part", "id"], "line", "list")


def read_coco(spark: SparkSession, folder: str, by_line: bool = False) -> tuple[Coco, DataFrame]:
    """All documents ``<folder>/**/*.json``, and lines that are no readable object (``document``, ``line``).

    With ``by_line`` every object must stand on a line of its own, as :func:`write_coco` writes them;
    a document is then read by as many tasks as it needs.  Without it any layout is read, a document by one task.
    """
    files = spark.read.option("pathGlobFilter", "*.json").option("recursiveFileLookup", True)
    document = F.regexp_replace(relative_path(F.col("_metadata.file_path"), folder), r"\.json$", "").alias("document")
    if not by_line:
        whole = files.schema(DOCUMENT).option("multiLine", True).json(folder).select(document, *SECTIONS)
        lists = (whole.select("document", F.inline(section)) for section in SECTIONS)
        return Coco(*lists), spark.createDataFrame([], "document string, line string")
    fields = {f.name: f.dataType.simpleString() for schema in SECTIONS.values() for f in T._parse_datatype_string(schema)}
    schema = ", ".join(f"{name} {kind}" for name, kind in {**fields, "id": "bigint", "_corrupt": "string"}.items())
    lines = files.text(folder).select(document, F.rtrim("value").alias("line")).where("NOT line RLIKE '^(]|\\\\{.*\\\\[$)'")
    text = F.regexp_replace("line", ",$", "")
    parsed = lines.select("document", "line", F.from_json(text, schema, {"columnNameOfCorruptRecord": "_corrupt"}).alias("o"))
    unreadable = F.col("o").isNull() | F.col("o._corrupt").isNotNull() | F.col("o.id").isNull()
    rows = parsed.where(~unreadable)
    kinds = (F.col("o.file_name").isNotNull(), F.col("o.image_id").isNotNull(), F.col("o.file_name").isNull() & F.col("o.image_id").isNull())
    lists = (
        rows.where(kind).select("document", *(F.col(f"o.{f.name}").cast(f.dataType).alias(f.name) for f in T._parse_datatype_string(schema)))
        for kind, schema in zip(kinds, SECTIONS.values(), strict=True)
    )
    return Coco(*lists), parsed.where(unreadable).select("document", "line")


def boxes_with_names(coco: Coco) -> tuple[DataFrame, DataFrame]:
    """Every image with its boxes as whole-pixel corners inside it and their class names; and the annotations left out.

    An annotation counts if its document has its image and category, and its ``bbox`` four values.  An
    image without any keeps one row with nulls.  Corners are truncated, then clipped.
    """
    known = F.broadcast(coco.categories.select("document", F.col("id").alias("category_id"), "name").distinct())
    images = coco.images.select("document", F.col("id").alias("image_id"), "file_name", "width", "height")
    rows = coco.annotations.select("document", F.col("id").alias("ann_id"), "image_id", "category_id", "bbox")
    rows = rows.join(known.withColumn("known", F.lit(True)), ["document", "category_id"], "left")
    rows = rows.join(images.select("document", "image_id", F.lit(True).alias("placed")), ["document", "image_id"], "left")
    reason = F.when(F.col("placed").isNull(), "no such image").when(F.col("known").isNull(), "no such category").when(~has_four_values("bbox"), "no four box values")
    rows = rows.withColumn("reason", reason)
    x, y, w, h = (F.col("bbox")[k] for k in range(4))

    def inside(value: Column, size: str) -> Column:
        return F.greatest(F.lit(0), F.least(value.cast("long"), F.col(size))).cast("int")

    kept = rows.where("reason IS NULL").select("document", "image_id", "ann_id", "name", x.alias("x1"), y.alias("y1"), (x + w).alias("x2"), (y + h).alias("y2"))
    joined = images.join(kept, ["document", "image_id"], "left")
    corners = {c: F.when(F.col("ann_id").isNotNull(), inside(F.col(c), size)) for c, size in (("x1", "width"), ("y1", "height"), ("x2", "width"), ("y2", "height"))}
    boxes = joined.withColumns(corners).select("document", "image_id", "file_name", "ann_id", "name", *corners)
    return boxes, rows.where("reason IS NOT NULL").select("document", "image_id", "ann_id", "category_id", "bbox", "reason")
