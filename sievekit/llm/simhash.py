"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint holds 64 majority votes over the hashes of a text's word shingles,
so similar texts differ in few bits.  Fingerprints within ``radius`` bits of each
other agree on at least one of ``radius + 1`` blocks of bits; only those that do
are compared.  The comparison holds the fingerprints of a tile as 64 bit planes:
one operation on a machine word updates the distances of 64 fingerprints at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm.batches import small_batches
from sievekit.llm.components import connected_components
from sievekit.session import cut_lineage, ship_package
from sievekit.sources.tables import load

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Fingerprints compared with each other in one go; larger groups are split into tiles.
TILE = 4096
#: Machine words of a plane that are given up together once all their distances exceed the radius.
BLOCK_WORDS = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends, strict=True)], np.uint64)
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 8192):
        votes += np.unpackbits(hashes[k : k + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash that tells rows with one id apart) and ``print``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in small_batches(b)):
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(prints.view(np.int64))], ["doc_id", "text_key", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    return rows.mapInArrow(run, "doc_id long, text_key long, print long")


def close_rows(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint a row of bits that mark those within ``radius`` of it, itself included."""
    n = len(prints)
    blocks = -(-n // (64 * BLOCK_WORDS))
    bits = np.zeros((64, blocks * BLOCK_WORDS * 64), np.uint8)
    bits[:, :n] = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8").reshape(64, blocks, BLOCK_WORDS)
    flips = np.where(bits[:, :n] > 0, ~np.uint64(0), np.uint64(0))
    query, block = (x.ravel() for x in np.indices((n, blocks)))
    counters = [np.zeros((len(query), BLOCK_WORDS), np.uint64) for _ in range((radius + 1).bit_length())]
    over = np.zeros_like(counters[0])
    for p in range(0, 64, 2):
        first, second = (planes[k][block] ^ flips[k][query][:, None] for k in (p, p + 1))
        half = counters[0] ^ first
        carry = (counters[0] & first) | (half & second)
        counters[0] = half ^ second
        for k in range(1, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if p % 8 == 6:
            over |= _above(counters, radius)
            open_ = (over != ~np.uint64(0)).any(1)
            if not open_.all():
                query, block, over = query[open_], block[open_], over[open_]
                counters = [c[open_] for c in counters]
    found = np.zeros((n, blocks, BLOCK_WORDS), np.uint64)
    found[query, block] = ~over
    found = found.reshape(n, -1)
    found &= np.packbits(np.arange(found.shape[1] * 64) < n, bitorder="little").view("<u8")
    return found


def _above(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Bits that mark the lanes whose count exceeds ``limit``."""
    more, same = np.zeros_like(counters[0]), np.full_like(counters[0], ~np.uint64(0))
    for k in reversed(range(len(counters))):
        if limit >> k & 1:
            same &= counters[k]
        else:
            more |= same & counters[k]
            same &= ~counters[k]
    return more


def close_groups(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints which chains of close pairs connect: each to its group's first."""
    near = close_rows(prints, radius)
    places = lambda row: np.flatnonzero(np.unpackbits(row.view(np.uint8), bitorder="little"))
    linked = np.flatnonzero(np.bitwise_count(near).sum(1) > 1)
    seen = np.zeros(len(prints), bool)
    ends: list[np.ndarray] = []
    starts: list[np.ndarray] = []
    for root in linked.tolist():
        if seen[root]:
            continue
        done, reached = np.zeros_like(near[root]), near[root]
        while (new := reached & ~done).any():
            done |= new
            reached = reached | np.bitwise_or.reduce(near[places(new)], axis=0)
        members = places(done)
        seen[members] = True
        ends.append(prints[members[members != root]])
        starts.append(np.full(len(ends[-1]), prints[root]))
    none = np.empty(0, prints.dtype)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links between distinct fingerprints that connect all those within ``radius`` bits of each other.

    ``prints`` has one column, ``print``, without repeats.  A group of fingerprints
    that agree on a block is compared in tiles, each pair of tiles by one task, so
    no group is too large; a task returns at most one link for each row it reads.
    The table of group sizes has at most ``2 ** 13`` rows for each block at the
    default radius, which makes it safe to broadcast.
    """
    ship_package(prints.sparkSession)
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    block = lambda i, j: F.shiftrightunsigned("print", i).bitwiseAND(F.lit((1 << (j - i)) - 1))
    keyed = prints.select("print", F.posexplode(F.array(*[block(i, j) for i, j in zip(edges, edges[1:])])).alias("block", "value"))
    sizes = keyed.groupBy("block", "value").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    sized = keyed.join(F.broadcast(sizes) if radius >= 4 else sizes, ["block", "value"]).withColumn("own", F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: (t != F.col("own")) | (F.col("tiles") == 1))
    dealt = sized.withColumn("other", F.explode(others)).select("block", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")
    group = ["block", "value", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for keys, prints in _whole_groups(batches, waiting):
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])).tolist()
            found = [close_groups(prints[i:j], radius) for i, j in zip(starts, [*starts[1:], len(prints)]) if j - i > 1]
            if any(len(a) for a, _ in found):
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch], waiting: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of sorted batches, regrouped so that no group is cut: keys and fingerprints."""
    keys, prints = np.empty((0, 4), np.int64), np.empty(0, np.uint64)
    for batch in batches:
        more = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:4]], 1)
        keys, prints = np.concatenate([keys, more]), np.concatenate([prints, batch.column(4).to_numpy().view(np.uint64)])
        if len(keys):
            last = int(np.argmax((keys == keys[-1]).all(1)))
            if last:
                yield keys[:last], prints[:last]
                keys, prints = keys[last:], prints[last:]
    if len(keys):
        yield keys, prints


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``text_key``, ``print`` and ``component_id``: the smallest
    ``doc_id`` that chains of fingerprints within ``radius`` bits reach, null if
    no document of the group has an id.  Texts without words, null ones included,
    have fingerprint 0 and are linked like any other.  Rows with equal ids or
    texts each keep a row; an empty table gives an empty result.
    """
    prints = cut_lineage(add_fingerprints(docs, shingle_words))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    found = rooted.join(smallest, "component").select("print", "component", "component_id")
    return prints.join(found, "print").select("doc_id", "text_key", "print", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of every near-duplicate group, all columns unchanged: the one with the smallest ``doc_id``.

    Rows without an id come last; among equal ids a hash of the text decides.
    """
    grouped = group_near_duplicates(docs, shingle_words, radius)
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    kept = grouped.groupBy("component").agg(F.min(rank).alias("kept")).select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_key").alias("_kept_key")).distinct()
    names = list(docs.columns)
    rows = docs.toDF(*[f"c{k}" for k in range(len(names))])
    doc_id, text = (F.col(f"c{names.index(c)}") for c in ("doc_id", "text"))
    rows = rows.withColumn("_id", doc_id.cast("long")).withColumn("_key", F.xxhash64(text.cast("string")))
    one = rows.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_key") == F.col("_kept_key")), "left_semi").dropDuplicates(["_id", "_key"])
    return one.drop("_id", "_key").toDF(*names)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of the ``documents`` table."""
    found = group_near_duplicates(load(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
