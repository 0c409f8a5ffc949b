"""Assignment of records to weighted shards by rendezvous hashing.

Every record draws a score for every shard from a hash of its key and the shard's
number, and goes to the shard with the best score.  A shard's scores do not depend
on how many others there are: one more shard takes only the records it wins, and
no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievekit.sources.tables import load

#: Groups in which the records of a shard are numbered; each is one window partition.
NUMBERING_GROUPS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0 on, that wins ``key``; a shard's share follows its weight.

    A null key is a key like any other: all its records share a shard.  Equal
    scores, which two 53-bit draws hardly ever give, go to the lower shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")

    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.log(draw) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights)]
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_within(rows: DataFrame, group: str, order: Sequence[str], into: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group may hold any share of the rows: its rows are spread over
    ``NUMBERING_GROUPS`` parts by a hash of the ``order`` columns, numbered
    inside each part, and moved up by the sizes of the parts before it.  The
    table of part sizes has at most ``NUMBERING_GROUPS`` rows a group.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(NUMBERING_GROUPS)).cast("int")
    parted = rows.withColumn("_part", part)
    sizes = parted.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    numbered = parted.withColumn("_inside", inside)
    found = numbered.join(first, (F.col(group).eqNullSafe(F.col("_group"))) & (F.col("_part") == F.col("_of")))
    return found.select(*rows.columns, (F.col("_first") + F.col("_inside") - 1).alias(into))


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * 24) -> DataFrame:
    """Shard and slot of every document, by its ``doc_id``.

    Returns ``doc_id``, ``size`` (bytes of the text plus 8), ``text_crc32``,
    ``law`` (always ``key``: the key and the shards alone decide), ``shard``,
    ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (the shard if
    there were one more of weight 1).  A null text has no bytes; rows that share
    a ``doc_id`` share a shard and get slots of their own; other columns are not
    read; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).select(
        "*",
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"),
    )
    numbered = number_within(rows, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal the ``documents`` table out to 24 equal shards."""
    return shard_documents(load(spark, root, "documents", ["doc_id", "text"]))
