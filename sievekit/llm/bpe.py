"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A byte pair that occurs inside no vocabulary token can never end up inside one
token, so every text is cut between the two bytes and the fragments are encoded on
their own: their ids, laid end to end, are the ids of the whole text.  Most fragments are
words that come again and again, and a process encodes each of them once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sievekit.llm.batches import small_batches
from sievekit.session import ship_package
from sievekit.sources.tables import load

#: Endings that the pre-tokenizer's pattern splits off after an apostrophe.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
#: White space outside ASCII.  A cut after white space could change how the run before a word is split.
WIDE_SPACE = re.compile("[\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")
#: Fragments whose ids a process remembers, and the longest of them in bytes; the ids do not depend on either.
MOST_FRAGMENTS, LONGEST_KEPT = 300_000, 64
#: How the tokenizer splits text before it merges bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Fragments(dict):
    """Ids by the bytes of a fragment, each encoded when it is first met."""

    def __init__(self, codec: ForcedBoundaryCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, fragment: bytes) -> bytes:
        if len(self) == MOST_FRAGMENTS:
            self.clear()
        ids = self.codec.encode_fragment(fragment.decode())
        if len(fragment) <= LONGEST_KEPT:
            self[fragment] = ids
        return ids


class ForcedBoundaryCodec:
    """Encodes and decodes text exactly as the tokenizer file's own ``encode`` and ``decode``.

    ``encode`` returns the ids packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alphabet = byte_alphabet()
        added = {k: t.content.encode() for k, t in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {k: bytes(alphabet[c] for c in t) for t, k in self.tokenizer.get_vocab(with_added_tokens=False).items() if k not in added}
        self.token_bytes = [b""] * (max([*vocabulary, *added]) + 1)
        for k, token in (vocabulary | added).items():
            self.token_bytes[k] = token
        spans = [*self.token_bytes, *(c.encode() for c in CONTRACTIONS)]
        self.forced = self._forced_pairs([t for t in spans if not WIDE_SPACE.search(t.decode("utf-8", "replace"))])
        self.forced_near_wide_space = self._forced_pairs(spans) & (np.arange(65536) >> 8 < 0x80)
        self.added = [t.decode() for t in added.values() if t]
        ranks = {token: k for k, token in vocabulary.items()}
        if not self._merges_follow_ids(path, vocabulary):
            raise ValueError("the tokenizer's merges are not in the order of its ids")
        self.fragments = Fragments(self)
        self.merger = tiktoken.Encoding("pieces", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def _merges_follow_ids(path: str, vocabulary: dict[int, bytes]) -> bool:
        """Whether earlier merges make lower ids, so that an id also ranks its merge."""
        alphabet = byte_alphabet()
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        ids = {token: k for k, token in vocabulary.items()}
        made = [ids[bytes(alphabet[c] for c in ("".join(m) if isinstance(m, list) else m.replace(" ", "")))] for m in merges]
        return all(a < b for a, b in zip(made, made[1:]))

    @staticmethod
    def _forced_pairs(tokens: list[bytes]) -> np.ndarray:
        """Whether a text may be cut between two bytes, by ``256 * left + right``.

        Besides pairs inside tokens, cuts are ruled out inside a character, after
        white space, and before an apostrophe, where the pre-tokenizer's pattern
        would read the right-hand piece differently on its own.
        """
        joined = np.frombuffer(b"".join(tokens), np.uint8).astype(np.int64)
        ends = np.cumsum([len(t) for t in tokens])
        inside = np.ones(len(joined), bool)
        inside[ends[ends > 0] - 1] = False
        left = np.flatnonzero(inside[:-1])
        forced = np.ones((256, 256), bool)
        forced[joined[left], joined[left + 1]] = False
        forced[:, 0x80:0xC0] = False
        forced[:0x21, :] = False
        forced[:, ord("'")] = False
        return forced.ravel()

    def cuts(self, text: str, data: bytes) -> list[int]:
        """The forced boundaries of a text, as places in its UTF-8 bytes ``data``."""
        raw = np.frombuffer(data, np.uint8)
        table = self.forced if text.isascii() or not WIDE_SPACE.search(text) else self.forced_near_wide_space
        return (np.flatnonzero(table[(raw[:-1].astype(np.uint16) << 8) | raw[1:]]) + 1).tolist()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        data, known = text.encode(), self.fragments
        cuts = self.cuts(text, data)
        return b"".join([known[data[i:j]] for i, j in zip([0, *cuts], [*cuts, len(data)], strict=True)])

    def encode_fragment(self, piece: str) -> bytes:
        """The ids of a text that is not cut."""
        if any(token in piece for token in self.added):
            return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.merger.encode_ordinary(piece), "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        table = self.token_bytes
        return b"".join([table[k] for k in memoryview(ids).cast("I")]).decode("utf-8", "replace")


_CODECS: dict[str, ForcedBoundaryCodec] = {}


def codec(path: str) -> ForcedBoundaryCodec:
    """This process's codec for a tokenizer file, read once."""
    if path not in _CODECS:
        _CODECS[path] = ForcedBoundaryCodec(path)
    return _CODECS[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (packed little-endian unsigned
    32-bit integers) and ``decoded``.  A null text counts as empty: no ids and an
    empty decoded text.  A null ``doc_id`` stays null, repeated rows each give a
    row, other columns are not read, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(path)
        for batch in batches:
            for part in small_batches(batch):
                ids = [known.encode(t) for t in part.column(1).to_pylist()]
                decoded = [known.decode(i) for i in ids]
                yield pa.record_batch(
                    [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def round_trip_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids and of the decoded text."""
    coded = encode_and_decode(docs, tokenizer)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table; digests tell whether anything was lost."""
    return round_trip_digests(load(spark, root, "documents", ["doc_id", "text"]))
