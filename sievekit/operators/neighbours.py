"""Columns of the row before, in sequences of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, order: str, columns: Sequence[str], span: int = 1000) -> DataFrame:
    """``rows`` with the ``columns`` of the previous row of the same ``key`` by ``order``, as ``prev_<column>``.

    ``order`` is a whole number and may have gaps; rows equal in both are copies, of which one is
    kept.  A sequence is dealt out in pieces of ``span`` numbers.  The last row of each piece is
    copied to the next piece that has rows, so wide rows are shuffled once and no task sees a whole sequence.
    """
    pieces = rows.withColumn("_piece", F.floor(F.col(order) / span))
    last = pieces.groupBy(key, "_piece").agg(F.max(order).alias(order))
    last = last.select(key, order, F.lead("_piece").over(Window.partitionBy(key).orderBy("_piece")).alias("_next"))
    placed = pieces.join(last, [key, order], "left")
    placed = placed.select(*rows.columns, F.posexplode(F.array("_piece", "_next")).alias("_copy", "_piece")).where("_piece IS NOT NULL")
    placed = placed.repartition(key, "_piece").dropDuplicates([key, "_piece", order])
    before = Window.partitionBy(key, "_piece").orderBy(order)
    return placed.withColumns({f"prev_{c}": F.lag(c).over(before) for c in columns}).where("_copy = 0").drop("_copy", "_piece")
