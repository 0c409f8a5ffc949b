"""The trie of all conversation prefixes, from SQL roll-ups over positional turn columns.

Conversations that open with the same turns can share the work done on them: a
prompt cache or a packed training batch holds a common prefix once.  The first
``WIDTH`` turns of every conversation lie side by side in as many columns, and one
``ROLLUP`` over them aggregates all prefixes together.  Longer conversations go on
in a further block of columns, keyed by the node where the block before it ended,
for as long as two conversations still share that node; the rest of a conversation
that nobody shares is a plain chain and needs no grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievekit.llm.steps import finish_step

#: Turns that one roll-up covers.
WIDTH = 8
#: Turn numbers in a piece of a conversation, and ids in a piece of a member list, that one task orders at once.
PIECE = 4096


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``n_turns``, ``role`` and ``text`` of every turn.

    Turns are ordered by ``turn``, null first, and where that ties by role and text.
    Null roles and texts become empty; rows without ``conv_id`` belong to no conversation
    and are left out.  A conversation of any length is numbered piece by piece.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
        F.coalesce(F.expr(f"CAST(turn AS BIGINT) DIV {PIECE}"), F.lit(-(2**63))).alias("piece"),
    )
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "piece").count()
    sizes = sizes.select("conv_id", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), F.sum("count").over(whole).alias("n_turns"))
    inside = Window.partitionBy("conv_id", "piece").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = rows.withColumn("inside", F.row_number().over(inside)).join(sizes, ["conv_id", "piece"])
    return numbered.select("conv_id", (F.col("before") + F.col("inside")).alias("position"), "n_turns", "role", "text")


def _turn_columns(width: int) -> list[str]:
    return [f"t{k}" for k in range(1, width + 1)]


def _blocks(turns: DataFrame, conversations: DataFrame | None, width: int) -> DataFrame:
    """One row for every ``width`` turns of a conversation: its turn ids and sizes side by side."""
    said = F.concat(F.length("role"), F.lit(":"), "role", "text")
    turn = F.struct(F.substring(F.sha2(said, 256), 1, 32).alias("id"), F.octet_length("text").cast("long").alias("size"))
    numbered = number_turns(turns).select("conv_id", "position", "n_turns", turn.alias("turn"))
    in_order = F.array_sort(F.collect_list(F.struct("position", "turn")))
    blocks = numbered.groupBy("conv_id", "n_turns", F.expr(f"(position - 1) DIV {width}").alias("block")).agg(in_order.alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        silent = ids.join(blocks.where("block = 0"), "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.select("conv_id", F.lit(0).alias("n_turns"), F.lit(0).alias("block")), allowMissingColumns=True)
    return blocks.select("conv_id", "n_turns", "block", *(F.get("turns", F.lit(k))["turn"].alias(c) for k, c in enumerate(_turn_columns(width))))


def _node(columns: list[str]) -> Column:
    """Name of the node that ``columns`` lead to from the node ``prior``; null columns lead no further."""
    ids = F.concat("prior", *(F.coalesce(F.col(c)["id"], F.lit("")) for c in columns)) if columns else F.col("prior")
    return F.when(F.col(columns[0]).isNull(), F.col("prior")).otherwise(F.substring(F.sha2(ids, 256), 1, 32)) if columns else ids


def _roll_up(rows: DataFrame, columns: list[str], measures: str) -> DataFrame:
    """``measures`` over the rows below every prefix of ``columns``; ``level`` is the prefix's length."""
    keys = ", ".join(columns)
    query = f"SELECT prior, {keys}, {len(columns)} - bit_count(grouping_id()) AS level, {measures} FROM {{rows}} GROUP BY prior, ROLLUP ({keys})"
    found = rows.sparkSession.sql(query, rows=rows)
    last = F.get(F.array(*columns), F.col("level") - 1)
    return found.withColumn("last", last).where("level = 0 OR last IS NOT NULL")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """All distinct prefixes of the conversations in ``turns``, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    ``conversations`` may name conversations (``conv_id``) that have no turns: they are
    members of the root alone.  For nulls and ties see :func:`number_turns`; repeated rows
    are turns said twice.  Empty tables give no nodes, not even a root.

    The first table has a row per node: ``node`` (its name), ``conv_id`` (smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included) and ``saved_tokens``: the bytes of
    text, standing for tokens, that its subtree need not repeat when each node is kept once.
    The second has ``conv_id`` and the ``node`` in which that conversation ends.
    """
    columns = _turn_columns(width)
    blocks = finish_step(_blocks(turns, conversations, width))
    rows = blocks.where("block = 0").withColumn("prior", F.lit(""))
    levels, ends, lone = [], [], []
    while True:
        top = len(levels) * width
        nodes = _roll_up(rows, columns, "count(*) AS n_convs, min(conv_id) AS conv_id, max(n_turns) AS longest")
        nodes = finish_step(nodes if not levels else nodes.where("level > 0"))
        levels.append(nodes)
        ends.append(rows.where(F.col("n_turns") <= top + width).select("conv_id", _node(columns).alias("node")))
        unfinished = nodes.where((F.col("level") == width) & (F.col("longest") > top + width))
        alone = unfinished.where("n_convs = 1").select("conv_id", _node(columns).alias("prior"), F.col("longest").alias("n_turns"), F.lit(top + width).alias("top"))
        lone.append(alone)
        if unfinished.where("n_convs > 1").isEmpty():
            break
        going_on = rows.where(F.col("n_turns") > top + width).join(alone, "conv_id", "left_anti").select("conv_id", _node(columns).alias("prior"))
        rows = finish_step(blocks.where(F.col("block") == len(levels)).join(going_on, "conv_id"))

    found, below = [], None
    for k, nodes in reversed(list(enumerate(levels))):
        depth = F.col("level") + k * width
        own = nodes.withColumns(
            {
                "leaves": ((F.col("longest") == depth) | ((F.col("level") == width) & (F.col("n_convs") == 1))).cast("long"),
                "saved": F.coalesce((F.col("n_convs") - 1) * F.col("last")["size"], F.lit(0)),
            }
        )
        if below is not None:
            own = own.withColumn("node", _node(columns)).join(below, "node", "left")
            own = own.withColumns({c: F.col(c) + F.coalesce(F.col(f"{c}_below"), F.lit(0)) for c in ("leaves", "saved")})
        sums = "max(n_convs) AS n_convs, min(conv_id) AS conv_id, max(longest) AS longest, sum(leaves) AS n_leaves, sum(saved) AS saved_tokens"
        rolled = finish_step(_roll_up(own, columns, sums))
        below = rolled.where("level = 0").select(F.col("prior").alias("node"), F.col("n_leaves").alias("leaves_below"), F.col("saved_tokens").alias("saved_below"))
        parent = reduce(lambda deeper, d: F.when(F.col("level") == d, _node(columns[: d - 1])).otherwise(deeper), range(1, width + 1), F.lit(None))
        named = rolled.where("level > 0" if k else "true").select("*", _node(columns).alias("node"), parent.alias("parent"), depth.cast("long").alias("depth"))
        runs_on = ((F.col("level") == width) & (F.col("n_convs") == 1) & (F.col("longest") > F.col("depth"))).cast("long")
        found.append(named.select("node", "parent", "depth", "conv_id", "n_convs", "n_leaves", "saved_tokens", runs_on.alias("runs_on")))

    shared = reduce(DataFrame.unionByName, found)
    children = shared.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = shared.join(children, "node", "left").join(parents, "parent", "left")
    shared = shared.withColumn("n_children", F.coalesce("children", "runs_on"))

    alone = reduce(DataFrame.unionByName, lone)
    chains, chain_ends = _chains(alone)
    names = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return shared.select(names).unionByName(chains.select(names)), reduce(DataFrame.unionByName, [*ends, chain_ends])


def _chains(alone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the turns after ``top`` of conversations that share them with nobody, and their ends."""

    def name(depth: Column) -> Column:
        return F.concat_ws(":", "prior", depth)

    pieces = alone.withColumn("start", F.explode(F.sequence(F.col("top") + F.lit(1).cast("long"), "n_turns", F.lit(PIECE).cast("long"))))
    nodes = pieces.withColumn("depth", F.explode(F.sequence("start", F.least("n_turns", F.col("start") + PIECE - 1))))
    one = F.lit(1).cast("long")
    nodes = nodes.select(
        name(F.col("depth")).alias("node"),
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        one.alias("n_convs"),
        (F.col("depth") < F.col("n_turns")).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
    )
    return nodes, alone.select("conv_id", name(F.col("n_turns")).alias("node"))


def digest_members(members: DataFrame) -> DataFrame:
    """SHA-256, per ``node``, of its members' decimal ``conv_id``, ascending, with commas between.

    Ids are first joined in pieces, each from ``PIECE`` neighbouring ids; a node's pieces then pass
    through one hasher in order, so that a list of any length takes no memory.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = members.groupBy("node", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hasher = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node == current:
                    hasher.update(b"," + text.encode())
                    continue
                if hasher:
                    nodes.append(current)
                    digests.append(hasher.hexdigest())
                current, hasher = node, hashlib.sha256(text.encode())
            yield pa.record_batch([pa.array(nodes, pa.string()), pa.array(digests, pa.string())], ["node", "digest"])
        if hasher:
            yield pa.record_batch([pa.array([current]), pa.array([hasher.hexdigest()])], ["node", "digest"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(run, "node string, digest string")


def prefix_table(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """The nodes of :func:`build_trie`, each with ``ends_sha256``: a digest of the conversations that end there."""
    nodes, ends = build_trie(turns, conversations, width)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    found = nodes.join(digest_members(ends), "node", "left")
    return found.select(*nodes.columns[1:], F.coalesce("digest", nothing).alias("ends_sha256"))
