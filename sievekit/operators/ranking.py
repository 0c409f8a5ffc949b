"""Ranks and positions that stay distributed.

An unpartitioned ``row_number()`` window moves every row into one task, and a
window partitioned by a hot key does the same for that key.  The operators
here avoid both:

* :func:`top_k` and :func:`top_k_per_group` let Spark keep only ``k`` rows per
  map partition before the shuffle (``TakeOrderedAndProject`` and the partial
  ``WindowGroupLimit``), so the final step never sees more than
  ``k x partitions`` rows of any group.
* :func:`positions` computes exact 1-based positions in a total order (global
  or within groups) with a range-partitioned sort: partition sizes are
  counted, offsets are summed over the small count table, and each row adds
  its offset to its place inside the partition.  A group that holds a third
  of the data is spread over many sorted partitions like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievekit.session import cut_lineage

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, k: int, order_by: Sequence[ColumnLike], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with a 1-based rank.

    ``order_by`` must be a total order (end it with a unique key).  Spark
    plans ``orderBy().limit()`` as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; the rank window then runs on ``k`` rows.
    """
    order = [_col(c) for c in order_by]
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    k: int,
    partition_by: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group, ranked from 1.

    The ``row_number() <= k`` filter lets Spark insert a partial
    ``WindowGroupLimit`` below the shuffle, so hot groups are trimmed to
    ``k`` rows per map partition before they meet in one task.
    """
    w = Window.partitionBy(*[_col(c) for c in partition_by]).orderBy(*[_col(c) for c in order_by])
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


# Largest group (rows) that the ordered scan sorts inside one task with plain windows.
LOCAL_SCAN_LIMIT = 1_000_000


def _windowed_scan(df, order_by, group, name, running, derive, suffix_max) -> DataFrame:
    """The ordered scan with per-group windows, for groups proven small by a count."""
    order = [_col(c) for c in order_by]
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn(name, F.row_number().over(w).cast("long"))
    if running:
        out = out.withColumns({k: F.sum(v).over(upto) for k, v in running.items()})
    if derive:
        out = out.withColumns(derive)
    if suffix_max:
        # a growing frame in reversed order (a frame ending at unboundedFollowing would be re-evaluated per row)
        back = Window.partitionBy(*group) if group else Window.partitionBy()
        after = back.orderBy(F.col(name).desc()).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumns({f"_s_{k}": v for k, v in suffix_max.items()})
        out = out.withColumns({k: F.max(f"_s_{k}").over(after) for k in suffix_max}).drop(*[f"_s_{k}" for k in suffix_max])
    return out


def positions(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    partition_by: Sequence[str] = (),
    name: str = "position",
    running: dict[str, Column] | None = None,
    derive: dict[str, Column] | None = None,
    suffix_max: dict[str, Column] | None = None,
    checkpoint: bool = True,
    local_limit: int | None = None,
) -> DataFrame:
    """An exact, distributed ordered scan.

    Adds, in ``order_by`` order within ``partition_by``:

    * ``name``: the 1-based position of the row;
    * ``running``: inclusive running sums of numeric expressions;
    * ``derive``: plain columns computed from the above (for example a precision);
    * ``suffix_max``: the largest value of an expression (which may use derived
      columns) at this row or any later row.

    ``order_by`` must make the order total.  The data is range-partitioned and
    sorted once, then checkpointed to the shared checkpoint folder so that the
    partition numbering is fixed between the counting pass and the numbering
    pass, also after task retries.  Per-partition subtotals are combined over
    a table with one row per (partition, group), so a group holding a third
    of all rows is still spread over many tasks.  Group columns must not be null.

    With ``local_limit`` (default ``LOCAL_SCAN_LIMIT``) a grouped count is taken
    first; when no group exceeds it, plain windows per group are used instead
    (one sort per group, groups in parallel), which is cheaper for bounded groups.
    """
    if local_limit is None:
        local_limit = LOCAL_SCAN_LIMIT
    running = dict(running or {})
    derive = dict(derive or {})
    suffix_max = dict(suffix_max or {})
    group = list(partition_by)
    if checkpoint:
        # computed once: both the size check and the scan read the materialised input
        df = cut_lineage(df)
    if local_limit:
        sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")) if group else df.agg(F.count(F.lit(1)).alias("_n"))
        largest = sizes.agg(F.max("_n")).first()[0] or 0
        if largest <= local_limit:
            return _windowed_scan(df, order_by, group, name, running, derive, suffix_max)
    order = [F.col(c) for c in group] + [_col(c) for c in order_by]
    base = df.withColumns({f"_v_{k}": v for k, v in running.items()}) if running else df
    ordered = base.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        ordered = cut_lineage(ordered)
    ordered = ordered.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    aggs = [F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(f"_v_{k}").alias(f"_t_{k}") for k in running]
    stats = ordered.groupBy("_pid", *group).agg(*aggs)
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = {"_offset": F.coalesce(F.sum("_n").over(before), F.lit(0))}
    offsets.update({f"_o_{k}": F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)) for k in running})
    stats = stats.withColumns(offsets).select("_pid", *group, "_first", *offsets.keys())
    if not group:
        stats = F.broadcast(stats)
    out = ordered.join(stats, ["_pid", *group], "inner")
    out = out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
    local = Window.partitionBy("_pid", *group).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    if running:
        out = out.withColumns({k: F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(local) for k in running})
    if derive:
        out = out.withColumns(derive)
    if suffix_max:
        out = out.withColumns({f"_s_{k}": v for k, v in suffix_max.items()})
        back = Window.partitionBy("_pid", *group).orderBy(F.col("_mid").desc()).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumns({f"_l_{k}": F.max(f"_s_{k}").over(back) for k in suffix_max})
        pmax = out.groupBy("_pid", *group).agg(*[F.max(f"_s_{k}").alias(f"_p_{k}") for k in suffix_max])
        later = Window.partitionBy(*group).orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
        pmax = pmax.select("_pid", *group, *[F.max(f"_p_{k}").over(later).alias(f"_a_{k}") for k in suffix_max])
        if not group:
            pmax = F.broadcast(pmax)
        out = out.join(pmax, ["_pid", *group], "inner")
        out = out.withColumns(
            {k: F.when(F.col(f"_a_{k}").isNull(), F.col(f"_l_{k}")).otherwise(F.greatest(F.col(f"_l_{k}"), F.col(f"_a_{k}"))) for k in suffix_max}
        )
    drop = ["_mid", "_pid", "_first", "_offset"]
    drop += [f"_{p}_{k}" for k in running for p in ("o", "v")]
    drop += [f"_{p}_{k}" for k in suffix_max for p in ("s", "l", "a")]
    return out.drop(*drop)
