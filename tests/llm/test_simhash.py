"""Fingerprints, bit-sliced distances and groups against brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash

from sievekit.llm import simhash
from sievekit.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes: list, linked) -> dict:
    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and group[a] != group[b] and linked(a, b):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {n: new if g == old else g for n, g in group.items()}
    return group


def test_fingerprints():
    texts = [None, "", " \n", "One", "a b c d", "a b c d e É\x1c\x85x Ä  b\tc\x0bd " * 5, "the cat " * 9000]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_distances(radius):
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 700, np.uint64)
    near = base[:600] ^ (np.uint64(1) << draw.integers(0, 64, 600, np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 600, np.uint64))
    prints = np.concatenate([base, near])
    rows = np.unpackbits(simhash.close_rows(prints, radius).view(np.uint8), axis=1, bitorder="little")[:, : len(prints)]
    assert (rows == (np.bitwise_count(prints[:, None] ^ prints[None]) <= radius)).all()


def test_links_connect_all_close_pairs_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    draw = random.Random(2)
    prints = {draw.getrandbits(63) for _ in range(60)}
    for _ in range(500):
        p = draw.choice(sorted(prints))
        for _ in range(draw.randint(1, 4)):
            p ^= 1 << draw.randrange(63)
        prints.add(p)
    rows = sorted(prints)
    links = simhash.close_links(spark.createDataFrame([(p,) for p in rows], "print long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_groups(rows, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {p: got.get(p, p) for p in rows} == want


def test_components_of_long_chains_and_hubs(spark):
    draw = random.Random(4)
    chain = [(k, k + 1) for k in range(100, 160)]
    links = [*chain, *((200, k) for k in range(201, 260)), (5, 5), (7, None), (300, 260), (260, 230)]
    draw.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 200 for k in [*range(200, 261), 300]}


def test_groups_of_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    odd = spark.createDataFrame([(None, "x y", None, None, None), (900_001, None, None, None, 1), (900_002, "", "fr", None, 1), (900_003, "x y", "", "", 2), (900_003, "x y", "", "", 2)], docs.schema)
    docs = docs.union(odd)
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    group = plain_groups(sorted({p for _, p in rows}), lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for d, p in rows:
        first[group[p]] = min(first.get(group[p], 10**9), d if d is not None else 10**9)
    got = simhash.group_near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.print % 2**64, r.component_id) for r in got) == sorted((str(d), p, first[group[p]]) for d, p in rows)
    kept = simhash.keep_one_of_each(docs.withColumnRenamed("source", "component"))
    assert kept.columns == ["doc_id", "text", "lang", "component", "n_chars"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert simhash.keep_one_of_each(docs.where("false")).collect() == []
