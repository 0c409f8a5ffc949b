"""Column profiling and cleaning decisions for raw tabular training sets.

Statistics for all columns are gathered in as few passes as possible: one
aggregate evaluates every per-column count, distinct count, min/max or
pairwise equality test together.  Only the small per-column result (one
value per column) reaches the driver, where decisions are made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_TOKEN = "\\N"

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def is_integer(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGER_TYPES)


def is_float(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES) or isinstance(dt, T.DecimalType)


def is_numeric(dt: T.DataType) -> bool:
    return is_integer(dt) or is_float(dt)


def columns_of(df: DataFrame, pred, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if pred(f.dataType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return columns_of(df, is_numeric, exclude)


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return columns_of(df, lambda t: isinstance(t, T.StringType), exclude)


def null_sentinels(df: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    """Replace the missing-value token (exact match) with null in every string column."""
    repl = {c: F.when(F.col(c) == F.lit(token), F.lit(None).cast("string")).otherwise(F.col(c)) for c in string_columns(df)}
    return df.withColumns(repl) if repl else df


def parse_number(c: Column) -> Column:
    """Trimmed text as a double; 'inf' and '-inf' parse; anything else unparseable is null."""
    return F.trim(c).try_cast("double")


def finite_or_null(c: Column) -> Column:
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def unpivot_stats(spark_row, names: Sequence[str], stats: Sequence[str]) -> list[dict]:
    """Turn one wide aggregate row ``{stat}__{col}`` into one dict per column."""
    return [{"column_name": n, **{s: spark_row[f"{s}__{i}"] for s in stats}} for i, n in enumerate(names)]


def distinct_counts(df: DataFrame, names: Sequence[str]) -> dict[str, int]:
    """Exact non-null distinct count of every listed column in one aggregate."""
    row = df.agg(*[F.count_distinct(F.col(c)).alias(f"d__{i}") for i, c in enumerate(names)]).first()
    return {c: int(row[f"d__{i}"]) for i, c in enumerate(names)}


def duplicate_columns(df: DataFrame, names: Sequence[str] | None = None) -> dict[str, str]:
    """Columns equal (null-safe, same type) on every row to an earlier column.

    One pass computes two 64-bit fingerprints per column, the XOR over rows
    of a hash of (row id, value); only same-typed columns with equal
    fingerprints are then confirmed exactly with ``bool_and(a <=> b)``.  The
    work is linear in the number of columns instead of quadratic.
    Returns ``{column: first earlier equal column}``.
    """
    fields = [f for f in df.schema.fields if names is None or f.name in names]
    if len(fields) < 2:
        return {}
    rows = df.select(F.monotonically_increasing_id().alias("_rid"), *[F.col(f.name) for f in fields])
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.bit_xor(F.xxhash64(F.lit(1), F.col("_rid"), F.col(f.name))).alias(f"h{i}"))
        aggs.append(F.bit_xor(F.xxhash64(F.lit(2), F.col("_rid"), F.col(f.name))).alias(f"g{i}"))
    prints = rows.agg(*aggs).first()
    pairs = []
    for j, b in enumerate(fields):
        for i, a in enumerate(fields[:j]):
            if a.dataType == b.dataType and prints[f"h{i}"] == prints[f"h{j}"] and prints[f"g{i}"] == prints[f"g{j}"]:
                pairs.append((a.name, b.name))
    if not pairs:
        return {}
    row = df.agg(
        *[F.coalesce(F.bool_and(F.col(a).eqNullSafe(F.col(b))), F.lit(True)).alias(f"p{k}") for k, (a, b) in enumerate(pairs)]
    ).first()
    same: dict[str, str] = {}
    for k, (a, b) in enumerate(pairs):
        if row[f"p{k}"] and b not in same:
            same[b] = a
    return same


def is_idlike_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.BooleanType)) or is_integer(dt)
