"""Laws of the shard assignment, on small tables."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from sievekit.llm.sharding import rendezvous_shard, shard_documents


def test_every_row_gets_a_gapless_slot_and_a_true_digest(spark):
    rows = [(k, f"text {k} é", "clash", 1) for k in range(400)] + [(7, None, "x", None), (7, "", None, 2), (None, "t", None, 2), *[(9, "same", "", 3)] * 50]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int"), [1.0] * 5).collect()
    assert len(got) == len(rows)
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    want = Counter((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, *_ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    assert all(len({r.shard for r in got if r.doc_id == k}) == 1 for k in (7, 9))


def test_one_more_shard_takes_rows_only_into_itself(spark):
    got = shard_documents(spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))).collect()
    moved = [r for r in got if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {24}
    assert 0.8 < len(moved) / (20_000 / 25) < 1.2
    assert {r.shard for r in got} == set(range(24))


def test_shares_follow_weights(spark):
    shares = Counter(r[0] for r in spark.range(20_000).select(rendezvous_shard(F.col("id"), [1, 3])).collect())
    assert 0.23 < shares[0] / 20_000 < 0.27


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
