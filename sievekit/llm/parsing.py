"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, the phrases into longer ones, and so on until one
is left.  Where a phrase ends depends only on the few characters or phrases around
it: neighbours toss coins that their own names determine, and a phrase begins at each
local maximum.  Equal passages are therefore cut alike inside, whatever stands before
them, and their phrases get the same names.  A fingerprint is a weighted sample of a
text's phrase names from all levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievekit.session import ship_package

#: Phrases kept in a fingerprint; an estimate of likeness is off by about 1 / sqrt(PHRASES).
PHRASES = 64
#: Characters from which a longer phrase weighs no more.  Phrases of about this length tell most
#: about common passages: shorter ones are shared by all texts of a language, longer ones are few.
FULL_LENGTH = 32
#: Bytes of a kept phrase: 32 bits of its name, 8 for its length up to ``FULL_LENGTH``.
ENTRY_BYTES = 5
#: Characters and texts parsed together, so that the working arrays stay in the processor's cache.
SLICE_CHARS, SLICE_TEXTS = 200_000, 4096
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
#: Bits of the 32-bit float 2**-44, which comes before any draw.
EARLIEST = np.float32(2.0**-44).view(np.uint32)
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each value."""
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


def _toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Coins from 0 to 5 with no two equal neighbours, from names with no two equal neighbours.

    A coin is the lowest bit in which a name differs from its left neighbour, with
    that bit's value.  Four rounds take 64 bits to 127, 13, 7 and then 5 at most.
    """
    for _ in range(4):
        differing = names ^ np.concatenate((names[:1], names[:-1]))
        differing[first] = 1
        bit = np.bitwise_count((differing & -differing) - np.array(1, names.dtype)).astype(names.dtype)
        names = (bit << np.array(1, names.dtype)) | ((names >> bit) & np.array(1, names.dtype))
        names = names.astype(np.uint8)
    return names


def _joined(names: np.ndarray, lengths: np.ndarray, owners: np.ndarray, starts: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases that begin at ``starts``, as names, lengths in characters and owners; one of a single part keeps its name."""
    parts = np.diff(starts, append=len(names))
    place = np.arange(len(names)) - np.repeat(starts, parts)
    joined = _mixed(np.add.reduceat(names * POWERS[place], starts) + np.uint64(level))
    return np.where(parts > 1, joined, names[starts]), np.add.reduceat(lengths, starts), owners[starts]


def _runs(names: np.ndarray, lengths: np.ndarray, owners: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of equal neighbours as one phrase, named for what is repeated and how often."""
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (owners[1:] != owners[:-1])
    if new.all():
        return names, lengths, owners
    starts = np.flatnonzero(new)
    repeats = np.diff(starts, append=len(names))
    named = np.where(repeats > 1, _mixed(names[starts] + repeats.astype(np.uint64) * POWERS[1] + np.uint64(level)), names[starts])
    return named, np.add.reduceat(lengths, starts), owners[starts]


def parse(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Names, lengths in characters and owners (places in ``texts``) of the phrases of all levels, shortest first.

    Every text that is not empty ends as one phrase; a phrase that did not grow on a level comes again.
    """
    names = _mixed(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1))
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    lengths, level = np.ones(len(names), np.int64), 0
    while len(names):
        level += 2
        names, lengths, owners = _runs(names, lengths, owners, level)
        first = np.concatenate(([True], owners[1:] != owners[:-1]))
        coins = _toss(names, first)
        begins = first.copy()
        last = np.concatenate((first[1:], [True]))
        begins[1:-1] |= (coins[1:-1] > coins[:-2]) & (coins[1:-1] > coins[2:]) & ~last[1:-1]
        names, lengths, owners = _joined(names, lengths, owners, np.flatnonzero(begins), level + 1)
        yield names, lengths, owners
        whole = np.bincount(owners)[owners] == 1
        names, lengths, owners = names[~whole], lengths[~whole], owners[~whole]


def _draws(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each kept phrase, and when it is drawn (0 to 16,383): the heavier, the sooner.

    The time is an exponential one whose rate is the weight, on a logarithmic scale of 8 bits an octave.
    """
    weights = (phrases & np.uint64(0xFF)).astype(np.float32) ** 2
    clocks = -np.log(((phrases >> np.uint64(8)) + 0.5) / 2.0**32).astype(np.float32) / weights
    return weights, (np.clip(clocks.view(np.uint32), EARLIEST, None) - EARLIEST) >> 15


def _time(draws: np.ndarray) -> np.ndarray:
    """The moment at which each step of the scale of :func:`_draws` begins."""
    return ((draws.astype(np.uint32) << 15) + EARLIEST).view(np.float32).astype(float)


def _fingerprint_slice(texts: list[str]) -> list[bytes]:
    levels = list(parse(texts))
    if not levels:
        return [b""] * len(texts)
    names, lengths, owners = (np.concatenate(parts) for parts in zip(*levels, strict=True))
    phrases = (names >> np.uint64(32) << np.uint64(8)) | np.minimum(lengths, FULL_LENGTH).astype(np.uint64)
    # owner, time and phrase in one number: sorted, it lists every text's phrases in the order of their draw
    low = (phrases >> np.uint64(8) << np.uint64(6)) | (phrases & np.uint64(0xFF)) - np.uint64(1)
    keys = np.sort((owners.astype(np.uint64) << np.uint64(52)) | (_draws(phrases)[1].astype(np.uint64) << np.uint64(38)) | low)
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    starts = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(52))
    ends = np.minimum(starts + PHRASES, np.append(starts[1:], len(keys)))
    phrases = ((keys >> np.uint64(6) & np.uint64(0xFFFFFFFF)) << np.uint64(8)) | (keys & np.uint64(0x3F)) + np.uint64(1)
    packed = phrases.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - ENTRY_BYTES :].tobytes()
    return [packed[ENTRY_BYTES * i : ENTRY_BYTES * j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]


def fingerprints(texts: list[str]) -> list[bytes]:
    """The first ``PHRASES`` distinct phrases drawn from each text, in order of their draw."""
    found, start, size = [], 0, 0
    for k, text in enumerate(texts):
        if k > start and (size + len(text) > SLICE_CHARS or k - start == SLICE_TEXTS):
            found += _fingerprint_slice(texts[start:k])
            start, size = k, 0
        size += len(text)
    return found + _fingerprint_slice(texts[start:])


def likeness(ones: list[bytes], others: list[bytes]) -> np.ndarray:
    """Share of two texts that they have in common, from 0 to 1, for each pair of fingerprints.

    Until the shorter of two samples ends, both hold every phrase that was drawn.  Each of
    these phrases counts by its weight over the chance of being drawn by then.
    """
    n = len(ones)
    sizes = np.array([len(f) // ENTRY_BYTES for f in (*ones, *others)], np.int64)
    bytes_of = np.zeros((sizes.sum(), 8), np.uint8)
    bytes_of[:, 8 - ENTRY_BYTES :] = np.frombuffer(b"".join((*ones, *others)), np.uint8).reshape(-1, ENTRY_BYTES)
    phrases = bytes_of.view(">u8").ravel().astype(np.uint64)
    weights, draws = _draws(phrases)
    last = np.full(2 * n, 1 << 14, np.int64)
    full = sizes == PHRASES
    last[full] = draws[np.cumsum(sizes)[full] - 1]
    until = np.minimum(last[:n], last[n:])
    pair = np.repeat(np.tile(np.arange(n), 2), sizes)
    counted = draws < until[pair]
    phrases, weights, pair = phrases[counted], weights[counted], pair[counted]
    counts = weights / -np.expm1(-weights * np.where(until < 1 << 14, _time(np.minimum(until, (1 << 14) - 1)), np.inf)[pair])
    order = np.argsort((pair.astype(np.uint64) << np.uint64(40)) | phrases, kind="stable")
    phrases, counts, pair = phrases[order], counts[order], pair[order]
    twice = np.flatnonzero((phrases[1:] == phrases[:-1]) & (pair[1:] == pair[:-1]))
    shared, total = 2 * np.bincount(pair[twice], counts[twice], n), np.bincount(pair, counts, n)
    same = np.fromiter((a == b for a, b in zip(ones, others, strict=True)), bool, n)
    return np.where(same, 1.0, np.minimum(1.0, shared / np.where(total > 0, total, 1.0)))


def fingerprint(text: Column) -> Column:
    """A binary fingerprint of each whole text; :func:`likeness_of` compares two of them.

    Equal texts have equal fingerprints.  A null text counts as empty, and an empty text's
    fingerprint is empty.  While a text is parsed it takes about 60 bytes of memory a character.
    """

    @F.pandas_udf("binary")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.tolist()), dtype=object)

    return find(F.coalesce(text, F.lit("")))


def likeness_of(one: Column, other: Column) -> Column:
    """The share from 0 to 1 that two texts have in common, from their fingerprints.

    Null if either fingerprint is null; two empty texts are alike.
    """

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        known = a.notna() & b.notna()
        found = pd.Series(pd.NA, index=a.index, dtype="Float64")
        found[known] = likeness(a[known].tolist(), b[known].tolist())
        return found

    return compare(one, other)


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and the ``fingerprint`` of every document.

    Other columns are not read, repeated rows stay, and an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.withColumn("fingerprint", fingerprint(F.col("text")))


def compare_versions(versions: DataFrame) -> DataFrame:
    """How alike each text is to an edited version of it, and to another text.

    ``versions`` has ``doc_id``, ``text``, ``fingerprint``, ``edited`` (the edited text) and ``next``
    (the other text's fingerprint).  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, the fingerprints of
    both versions in hexadecimal digits, and the likenesses ``near_edited`` and ``near_next``.
    """
    ship_package(versions.sparkSession)
    edited = F.coalesce("edited", F.lit(""))
    coded = versions.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint(edited).alias("changed"),
        "next",
    )
    return coded.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("changed")).alias("edited_fingerprint"),
        likeness_of(F.col("fingerprint"), F.col("changed")).alias("near_edited"),
        likeness_of(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
