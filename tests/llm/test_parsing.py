"""Locally consistent parsing: equal passages are cut alike, and likeness follows what texts share."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sievekit.llm.parsing import PHRASES, add_fingerprints, compare_versions, fingerprints, likeness, parse


def prose(draw, n_words):
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(n_words))


def phrases(text):
    """Names of all phrases with their places, level by level, as a plain walk over lengths."""
    found = []
    for names, lengths, _ in parse([text]):
        starts = np.cumsum(lengths) - lengths
        found.append({(int(n), int(s), int(k)) for n, s, k in zip(names, starts, lengths)})
    return found


def test_equal_passages_share_their_inner_phrases_at_any_offset():
    draw = random.Random(1)
    passage = prose(draw, 300)
    for offset in (0, 1, 7, 500):
        before, after = prose(draw, 200)[:offset], prose(draw, 50)
        alone, placed = phrases(passage), phrases(before + passage + after)
        for level, margin in enumerate((40, 150, 500)):
            inner = {(n, s, k) for n, s, k in alone[level] if margin <= s and s + k <= len(passage) - margin}
            assert len(inner) > 10
            assert inner <= {(n, s - offset, k) for n, s, k in placed[level]}


def test_phrases_cover_the_text_and_end_as_one():
    for text in ("a", "ab", "aaaa", "abab" * 50, "\n" * 1000, "é😀" * 7, prose(random.Random(2), 400)):
        levels = phrases(text)
        assert all(sum(k for _, _, k in level) == len(text) for level in levels)
        assert len(levels[-1]) == 1 and all(len(level) > 1 for level in levels[:-1])


def test_fingerprints_do_not_depend_on_neighbours_in_a_batch():
    draw = random.Random(3)
    texts = ["", "a", "a", *(prose(draw, k) for k in (1, 5, 900, 40_000)), "", "a" * 5000]
    together = fingerprints(texts)
    assert together == [fingerprints([t])[0] for t in texts]
    assert together[0] == b"" and len(set(together)) == len(set(texts))
    assert max(map(len, together)) == 5 * PHRASES


def test_likeness_is_near_the_weighted_overlap_of_all_phrases():
    """Against the exact overlap of all phrases, weighted as documented."""
    draw, errors = random.Random(5), []
    for words in (3, 30, 300, 3000):
        for _ in range(15):
            text, other = prose(draw, words), prose(draw, words)
            edited = text[: draw.randint(0, len(text))] + other
            one, two = ({(n >> 32, min(k, 32)) for level in phrases(t) for n, _, k in level} for t in (text, edited))
            exact = 2 * sum(k * k for _, k in one & two) / (sum(k * k for _, k in one) + sum(k * k for _, k in two))
            errors.append(abs(likeness(*([f] for f in fingerprints([text, edited])))[0] - exact))
    assert np.mean(errors) < 0.05 and max(errors) < 0.3


def test_limits_of_likeness():
    a, b, empty = fingerprints(["one text", "quite another", ""])
    assert likeness([a, a, a, empty], [a, b, empty, empty]).tolist() == [1.0, 0.0, 0.0, 1.0]
    assert likeness([], []).tolist() == []


@pytest.mark.parametrize("rows", [0, 4])
def test_table_of_versions(spark, rows):
    draw = random.Random(6)
    long, other = prose(draw, 2000), prose(draw, 2000)
    data = [(1, long, "clash"), (None, None, None), (3, "", ""), (1, long, "clash")][:rows]
    docs = spark.createDataFrame(data, "doc_id long, text string, fingerprint string")
    versions = add_fingerprints(docs).selectExpr("*", "concat(left(text, length(text) div 2), 'x') AS edited", "unhex('') AS next")
    got = compare_versions(versions).collect()
    assert len(got) == rows
    if rows:
        by_size = sorted(got, key=lambda r: r.n_chars)
        assert [r.n_chars for r in by_size] == [0, 0, len(long), len(long)]
        assert by_size[2] == by_size[3] and 0.5 < by_size[2].near_edited < 0.85 and by_size[2].near_next == 0.0
        assert by_size[0].near_edited == 0.0 and by_size[0].near_next == 1.0
