"""The prefix trie against one built turn by turn in Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sievekit.llm.prefix_trie import prefix_table

TURNS = "conv_id long, turn long, role string, text string, depth string, node int"


def walk(turns, silent=()):
    """Every node by its tuple of turns, the plain way."""
    said = defaultdict(list)
    for c, turn, role, text, *_ in turns:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple((r, t) for _, _, r, t in sorted(v)) for c, v in said.items()} | {c: () for c in silent if c not in said}
    members = defaultdict(set)
    for c, path in said.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, who in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(who) - 1) * len(path[-1][1].encode()) if path else 0
    ends = {p: ",".join(str(c) for c in sorted(who) if said[c] == p) for p, who in members.items()}
    return sorted(
        (min(who), len(p), min(members[p[:-1]]) if p else -1, len(who), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, who in members.items()
    )


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.fixture(scope="module")
def turns():
    """Made-up turns: a common opening, branches, copies, one long lone tail, nulls and repeated rows."""
    draw, rows = random.Random(4), []
    opening = [("user", "héllo"), ("assistant", ""), ("user", None), *[("user", f"step {k}") for k in range(9)]]
    for c in range(60):
        path = opening[: draw.randint(0, 12)] + [(draw.choice(["user", None]), draw.choice("abc")) for _ in range(draw.randint(0, 3))]
        rows += [(c * 1_000_003, k or None, r, t, "clash", 0) for k, (r, t) in enumerate(path)]
    rows += [(77, k * 3000, "user", str(k), None, None) for k in range(30)]
    rows += [(78, 5, "user", "b", None, None), (78, 5, "user", "a", None, None), (78, 5, "user", "a", None, None), (None, 0, "user", "nobody", None, None)]
    return rows


@pytest.mark.parametrize("width", [2, 3, 8])
def test_same_nodes_as_a_plain_walk(spark, turns, width):
    silent = spark.createDataFrame([(5,), (77,), (None,)], "conv_id long")
    got = prefix_table(spark.createDataFrame(turns, TURNS), silent, width)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert found(got) == walk(turns, [5, 77])


def test_a_piece_boundary_keeps_the_order_of_members(spark):
    turns = [(c, 0, "user", "same", None, None) for c in (4095, 4096, 9, 10, -5, 20_000_000_000)]
    assert found(prefix_table(spark.createDataFrame(turns, TURNS))) == walk(turns)


def test_empty_table(spark):
    assert prefix_table(spark.createDataFrame([], TURNS)).collect() == []
