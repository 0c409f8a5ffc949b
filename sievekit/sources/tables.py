"""Loading the curation tables and collapsing repeated or revised rows.

Every job reads its inputs through :func:`load`, which only names the
columns it needs so that Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table, optionally projecting to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows equal in ``keys`` are exact copies.

    Because the copies are identical, a plain ``distinct()`` suffices: a hash
    aggregate on the selected columns with map-side partial combine, cheaper
    than keeping the first value of every other column per key.
    """
    return df.distinct()


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (a revision merge).

    Implemented as ``max_by`` over a struct of the row, which Spark evaluates
    as a partial + final hash aggregate: hot keys are combined map-side and
    no key's rows are ever gathered into one task.  Rows equal in the key and
    the order column are expected to be exact copies.
    """
    other = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in other])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order_col)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in other])
    )


def first_by(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, the row with the smallest ``order_col``."""
    other = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in other])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, F.col(order_col)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in other])
    )


def with_columns(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.withColumns(cols)


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    names = list(names)
    return df.select(*[c for c in df.columns if c in names])


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing has been written yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
