"""Search for benchmark items in a corpus, paraphrases included.

Passages and items are TF-IDF vectors over the benchmark's words, projected to a
latent space that a randomised singular value decomposition finds.  Passages that
lie near an item there are compared with it word by word: a passage leaks the item
if it holds most of its words in order, or fewer of them but also its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.functions.hashing import uniform
from sievekit.llm.batches import small_batches
from sievekit.session import cut_lineage, ship_package
from sievekit.sources.tables import load

WORD = re.compile(r"\w+")
#: Words of a passage; passages overlap by half.
PASSAGE = 64
#: Dimensions of the latent space.
RANK = 256
#: Passages that the decomposition is fitted on, about; all passages are searched.
FITTED_PASSAGES = 20_000
#: Items that a worker holds at a time; a larger benchmark is searched in blocks.
BLOCK_ITEMS = 5_000
#: Share of an item's direction in latent space that a passage must hold to be compared with it.
MIN_OVERLAP = 0.45
#: Share of an item's words, in order, that make a copy, and a paraphrase if the answer is there too.
COPY, PARAPHRASE = 0.8, 0.6
#: Share of an item's distinct words, the rarest, that count as its answer where the table has none.
ANSWER_SHARE = 0.2


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def common_in_order(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence; one bit per word of ``item``."""
    places: dict[int, int] = {}
    for k, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for w in passage.tolist():
        if hit := places.get(w):
            both = row & hit
            row = ((row + both) | (row - both)) & full
    return len(item) - row.bit_count()


class LatentIndex:
    """The benchmark items of one block in the latent space of the corpus."""

    def __init__(self, items: list[tuple[int, list[str], list[str]]]):
        self.ids = [i for i, _, _ in items]
        self.vocabulary = {w: k + 1 for k, w in enumerate(sorted({w for _, words, answer in items for w in (*words, *answer)}))}
        self.kind = "<u2" if len(self.vocabulary) < 65535 else "<u4"
        self.items = [self.encode(words) for _, words, _ in items]
        self.answers = [self.encode(answer) for _, _, answer in items]

    def encode(self, words: list[str]) -> np.ndarray:
        """Word numbers; 0 stands for every word that no item has."""
        known = self.vocabulary.get
        return np.array([known(w, 0) for w in words], self.kind)

    def weigh(self, frequencies: np.ndarray, passages: int) -> None:
        """Set the words' weights, squared inverse document frequencies, from counts of passages."""
        self.weights = (np.log((passages + 1) / (frequencies + 1)) + 0.01).astype(np.float32) ** 2
        self.weights[0] = 0
        for k, (item, answer) in enumerate(zip(self.items, self.answers)):
            if not len(answer):
                words = np.unique(item)
                self.answers[k] = words[np.argsort(-self.weights[words], kind="stable")[: max(1, round(ANSWER_SHARE * len(words)))]]

    def project(self, basis: np.ndarray, strengths: np.ndarray) -> None:
        """Place all items by the right singular vectors, each scaled down by its strength.

        The scaling keeps directions that most passages share from hiding the few
        words that set an item apart.  Long items count as several parts.
        """
        self.terms = (self.weights[:, None] * basis / strengths).astype(np.float32)
        parts = [(k, p) for k, item in enumerate(self.items) for p in np.array_split(item, -(-len(item) // PASSAGE))]
        vectors = np.stack([self.terms[p].sum(0) for _, p in parts])
        self.owner = np.array([k for k, _ in parts])
        self.vectors = (vectors / np.maximum((vectors**2).sum(1, keepdims=True), 1e-12)).T.copy()

    def leaks(self, words: np.ndarray) -> list[tuple[int, float, float]]:
        """Items that an encoded text holds: item id, share of its words found in order, and overlap."""
        if not words.any():
            return []
        half = PASSAGE // 2
        passages = np.add.reduceat(self.terms[words], np.arange(0, len(words), half), axis=0)
        passages[:-1] += passages[1:].copy()
        overlap = passages @ self.vectors
        found: dict[int, tuple[float, float]] = {}
        for at, part in zip(*np.nonzero(overlap >= MIN_OVERLAP)):
            k = int(self.owner[part])
            item, answer = self.items[k], self.answers[k]
            margin = half if len(item) <= PASSAGE else len(item)
            passage = words[max(0, at * half - margin) : at * half + PASSAGE + margin]
            share = common_in_order(item, passage) / len(item)
            if share >= COPY or share >= PARAPHRASE and np.isin(answer, passage).all():
                found[k] = max(found.get(k, (0.0, 0.0)), (share, float(overlap[at, part])))
        return [(self.ids[k], *best) for k, best in found.items()]


def _decompose(sample: DataFrame, index: LatentIndex, rank: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors and (damped) singular values of the weighted passages, by randomised subspace iteration.

    Every step multiplies the passages where they are and brings back one matrix of
    words by dimensions from each of a few tasks.
    """
    size = len(index.vocabulary) + 1
    rank = min(rank, size)
    weights, kind = index.weights, index.kind

    def multiply(basis: np.ndarray) -> np.ndarray:
        shared = sample.sparkSession.sparkContext.broadcast(basis.astype(np.float32))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, basis.shape[1]), np.float32)
            for batch in batches:
                rows = [np.frombuffer(x, kind) for x in batch.column(0).to_pylist()]
                for k in range(0, len(rows), 256):
                    part = rows[k : k + 256]
                    cells = np.concatenate([i * size + r.astype(np.int64) for i, r in enumerate(part)])
                    matrix = np.bincount(cells, minlength=len(part) * size).reshape(len(part), size).astype(np.float32) * weights
                    total += matrix.T @ (matrix @ shared.value)
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

        parts = sample.mapInArrow(run, "total binary").collect()
        return sum((np.frombuffer(p.total, np.float32).reshape(size, -1).astype(float) for p in parts), np.zeros((size, basis.shape[1])))

    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, rank)))[0]
    for _ in range(2):
        basis = np.linalg.qr(multiply(basis))[0]
    squares, turn = np.linalg.eigh(basis.T @ multiply(basis))
    real = squares > 1e-6 * squares[-1]
    return basis @ turn[:, real], np.sqrt(squares[real] + squares[real].mean())


def _search_block(docs: DataFrame, items: list[tuple[int, list[str], list[str]]], rank: int) -> DataFrame:
    spark = docs.sparkSession
    index = LatentIndex(items)
    shared = spark.sparkContext.broadcast(index)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in small_batches(b)):
            words = [shared.value.encode(words_of(t)).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(words, pa.binary())], ["doc_id", "text_key", "words"])

    text = F.col("text").cast("string")
    encoded = cut_lineage(docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key")).mapInArrow(encode, "doc_id long, text_key long, words binary"))
    kind, size = index.kind, len(index.vocabulary) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many passages each word occurs; word 0 counts the passages."""
        total = np.zeros(size, np.int64)
        for batch in batches:
            for words in (np.frombuffer(x, kind) for x in batch.column(0).to_pylist()):
                cells = np.unique(np.arange(len(words)) // PASSAGE * size + words)
                total += np.bincount(cells % size, minlength=size)
                total[0] += -(-len(words) // PASSAGE) - (cells % size == 0).sum()
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(total)], ["word", "n"])

    counts = encoded.select("words").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(size, np.int64)
    frequencies[counts["word"].to_numpy()] = counts["n"].to_numpy()
    passages = int(frequencies[0])
    index.weigh(frequencies, passages)
    width = np.dtype(kind).itemsize * PASSAGE
    starts = F.sequence(F.lit(0), F.floor((F.length("words") - 1) / width).cast("int"))
    cut = encoded.where(F.length("words") > 0).select("text_key", "words", F.explode(starts).alias("k"))
    drawn = cut.where(uniform(3, "text_key", "k") < FITTED_PASSAGES / max(passages, 1)).select(F.expr(f"substring(words, k * {width} + 1, {width})").alias("words"))
    given = spark.createDataFrame([(i.tobytes(),) for i in index.items], "words binary")
    sample = cut_lineage(drawn.union(given).repartition(8))
    index.project(*_decompose(sample, index, rank))
    ready = spark.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, key, *leak) for d, key, x in zip(*(c.to_pylist() for c in batch.columns)) for leak in ready.value.leaks(np.frombuffer(x, kind))]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))], ["doc_id", "text_key", "item_id", "similarity", "overlap"])

    return encoded.mapInArrow(search, "doc_id long, text_key long, item_id long, similarity double, overlap double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = RANK) -> DataFrame:
    """Documents that hold a benchmark item, one row for each document and item.

    ``benchmark`` has ``item_id``, ``text`` and, if it likes, ``answer``.  Returns
    ``doc_id``, ``text_key`` (a hash of the text, for rows that share an id),
    ``item_id``, ``similarity`` (the share of the item's words found in order) and
    ``overlap`` (in latent space).  Null texts and items without words match nothing; repeated rows
    are each reported; without documents or items the result is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text"), answer.alias("answer")).distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], "doc_id long, text_key long, item_id long, similarity double, overlap double")
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        block = [(r.item_id, words, words_of(r.answer)) for r in own if (words := words_of(r.text))]
        if block:
            found = found.union(_search_block(docs, block, rank))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    names = list(docs.columns)
    leaks = find_leaks(docs.select("doc_id", "text"), benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.toDF(*[f"c{k}" for k in range(len(names))])
    doc_id, text = (F.col(f"c{names.index(c)}") for c in ("doc_id", "text"))
    clean = rows.join(leaks, doc_id.cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text.cast("string")) == F.col("_key")), "left_anti")
    return clean.toDF(*names)


def documents_with_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Search the ``documents`` table for every item of the ``benchmark`` table."""
    return find_leaks(load(spark, root, "documents", ["doc_id", "text"]), load(spark, root, "benchmark")).drop("text_key")
