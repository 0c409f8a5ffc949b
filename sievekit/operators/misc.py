"""Small reusable jobs: regression metrics, media catalogues, caller stages, unions and column selectors."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def regression_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """MSE, RMSE, MAE, MSLE and R^2 of a prediction column, in one aggregate."""
    err = F.col(pred) - F.col(label)
    sle = F.pow(F.log1p(F.col(pred)) - F.log1p(F.col(label)), 2)
    agg = df.agg(
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(sle).alias("msle"),
        F.var_pop(label).alias("_var"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "n", "mse", F.sqrt("mse").alias("rmse"), "mae", "msle",
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"),
    )


def scan_media(spark: SparkSession, root: str, exts: Sequence[str] = ("jpg", "jpeg", "png"), label_from_dir: bool = False) -> DataFrame:
    """Recursive catalogue of media files below ``root`` (file contents are not loaded).

    Empty files are dropped; with ``label_from_dir`` the parent folder name is the label.
    """
    pattern = "*.{" + ",".join(exts) + "}" if len(exts) > 1 else f"*.{exts[0]}"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "length", "modificationTime")
        .filter(F.col("length") > 0)
    )
    if label_from_dir:
        files = files.withColumn("label", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1))
    return files


class ColumnFunction(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds ``output`` = ``fn(input column)`` for a caller-supplied Column function.

    The function is saved with the stage, so load stages only from folders that you trust.
    """

    function = Param(Params._dummy(), "function", "the pickled function, in base 64", TypeConverters.toString)
    input_col = Param(Params._dummy(), "input_col", "column to read", TypeConverters.toString)
    output_col = Param(Params._dummy(), "output_col", "column to add", TypeConverters.toString)

    def __init__(self, fn: Callable[[Column], Column] | None = None, input_col: str = "x", output_col: str = "y"):
        super().__init__()
        self._set(input_col=input_col, output_col=output_col)
        if fn is not None:
            self._set(function=base64.b64encode(CloudPickleSerializer().dumps(fn)).decode())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fn = CloudPickleSerializer().loads(base64.b64decode(self.getOrDefault("function")))
        return dataset.withColumn(self.getOrDefault("output_col"), fn(F.col(self.getOrDefault("input_col"))))


def concat_datasets(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a part are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


_KINDS = {
    "numeric": (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "float": (T.FloatType, T.DoubleType, T.DecimalType),
    "string": (T.StringType,),
    "boolean": (T.BooleanType,),
    "datetime": (T.TimestampType, T.TimestampNTZType, T.DateType),
}


def select_columns(df: DataFrame, kind: str | None = None, pattern: str | None = None, max_distinct: int | None = None) -> list[str]:
    """Names of the columns of a kind (numeric, integer, float, string, boolean, datetime) whose name matches a regex.

    With ``max_distinct`` only columns with at most that many distinct
    non-null values remain (one aggregate over the candidates).
    """
    names = [
        f.name
        for f in df.schema.fields
        if (kind is None or isinstance(f.dataType, _KINDS[kind])) and (pattern is None or re.search(pattern, f.name))
    ]
    if max_distinct is not None and names:
        row = df.agg(*[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(names)]).first()
        names = [c for i, c in enumerate(names) if row[f"d{i}"] <= max_distinct]
    return names
