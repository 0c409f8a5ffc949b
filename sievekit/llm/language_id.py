"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the letters in its words.
All models share sorted arrays of n-gram hashes, one per order, with a column of
log-probabilities for each language, so one binary search serves them all.  A
text gets the language whose model needs the fewest bits per letter; it is
rejected where even that model needs far more than it did on texts it knows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.functions.hashing import uniform
from sievekit.llm.batches import small_batches
from sievekit.session import ship_package
from sievekit.sources.tables import load

ORDER = 5
DISCOUNT = 0.75
#: Texts of each language that the models learn from, about; it bounds their size, which every worker holds.
DOCS_PER_LANGUAGE = 3000
UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: An odd multiplier that spreads the hashes of letter runs over 64 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
PREDICTION = "struct<lang: string, score: double, rejected: boolean>"


def _hashes(letters: np.ndarray, order: int) -> list[np.ndarray]:
    """For every position the hashes of its last 0, 1, ..., ``order`` letters."""
    own = (letters.astype(np.uint64) + np.uint64(1)) * SPREAD
    own ^= own >> np.uint64(29)
    found = [np.zeros(len(letters), np.uint64), own]
    for _ in range(order - 1):
        before = np.concatenate([np.zeros(1, np.uint64), found[-1][:-1]])
        found.append(own + before * SPREAD)
    return found


def _spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points, each word after ``ORDER - 1`` spaces, and the positions that a model scores."""
    gap = " " * (ORDER - 1)
    points = np.frombuffer((gap + gap.join(words) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    letter = points != 32
    return points, letter | np.concatenate([[False], letter[:-1]])


def count_ngrams(texts: pa.Array, langs: pa.Array) -> pa.RecordBatch:
    """Letter n-grams of the longest order with their counts, by language."""
    rows: dict[str, dict[str, int]] = {}
    for text, lang in zip(texts.to_pylist(), langs.to_pylist(), strict=True):
        words = rows.setdefault(lang, {})
        for word in WORD.findall((text or "").lower()):
            words[word] = words.get(word, 0) + 1
    out: dict[tuple[str, str], int] = {}
    for lang, words in rows.items():
        for word, n in words.items():
            padded = " " * (ORDER - 1) + word + " "
            for i in range(len(word) + 1):
                key = (lang, padded[i : i + ORDER])
                out[key] = out.get(key, 0) + n
    return pa.record_batch([pa.array([k[0] for k in out], pa.string()), pa.array([k[1] for k in out], pa.string()), pa.array(list(out.values()), pa.int64())], ["lang", "gram", "n"])


@dataclass
class _Order:
    """N-grams of one order: interpolated log-probabilities, and back-off weights of their contexts."""

    grams: np.ndarray
    scores: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Models of all languages; see ``fit``."""

    langs: list[str]
    orders: list[_Order]
    unseen: float
    sharpness: float = 1.0
    usual: np.ndarray = field(default_factory=lambda: np.empty(0))
    most: np.ndarray = field(default_factory=lambda: np.empty(0))
    most_scaled: np.ndarray = field(default_factory=lambda: np.empty(0))

    @classmethod
    def from_counts(cls, langs: np.ndarray, grams: list[str], counts: np.ndarray) -> LanguageModels:
        """Interpolated Kneser-Ney estimates from counts of the longest n-grams.

        Shorter n-grams count the distinct letters seen before them instead of
        their occurrences.
        """
        names = sorted(set(langs.tolist()))
        lang = np.searchsorted(names, langs)
        points = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, ORDER)
        hashes = [h.reshape(-1, ORDER) for h in _hashes(points.ravel(), ORDER)]
        uniform_p = 1 / (len(np.unique(points)) + 1)
        levels, kept = [], np.arange(len(lang))
        weight = counts.astype(float)
        for order in range(ORDER, 0, -1):
            levels.append((order, lang[kept], hashes[order][kept, -1], hashes[order - 1][kept, -2] if order > 1 else np.zeros(len(kept), np.uint64), hashes[order - 1][kept, -1], weight))
            if order > 1:
                pairs = np.stack([lang[kept].astype(np.uint64), hashes[order - 1][kept, -1]], 1)
                _, first, group = np.unique(pairs, axis=0, return_index=True, return_inverse=True)
                kept, weight = kept[first], np.bincount(group.ravel()).astype(float)
        orders: list[_Order] = []
        for order, of, gram, context, suffix, n in reversed(levels):
            contexts, c = np.unique(context, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(names)))
            np.add.at(total, (c, of), n)
            np.add.at(kinds, (c, of), 1)
            backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            keys, first, g = np.unique(gram, return_index=True, return_inverse=True)
            own = np.zeros((len(keys), len(names)))
            np.add.at(own, (g, of), (n - DISCOUNT) / total[c, of])
            lower = np.exp(orders[-1].scores[_find(orders[-1].grams, suffix[first])[0]]) if orders else uniform_p
            orders.append(_Order(keys, np.log(own + backoff[c[first]] * lower).astype(np.float32), contexts, np.log(backoff).astype(np.float32)))
        return cls(names, orders, float(np.log(uniform_p)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word by language."""
        points, scored = _spelled(words)
        hashes, at = _hashes(points, ORDER), np.flatnonzero(scored)
        found = np.zeros((len(at), len(self.langs)), np.float32)
        open_ = np.arange(len(at))
        for order in range(ORDER, 0, -1):
            level, here = self.orders[order - 1], at[open_]
            row, hit = _find(level.grams, hashes[order][here])
            found[open_[hit]] += level.scores[row[hit]]
            open_, here = open_[~hit], here[~hit]
            row, hit = _find(level.contexts, hashes[order - 1][here - 1] if order > 1 else np.zeros(len(here), np.uint64))
            found[open_[hit]] += level.backoff[row[hit]]
        found[open_] += self.unseen
        starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])[:-1]])
        return np.add.reduceat(found, starts, axis=0)

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per letter of every text under each language, and its number of letters (0: nothing to go by)."""
        index: dict[str, int] = {}
        codes, sizes, letters = [], [], []
        for text in texts:
            words = WORD.findall((text or "").lower())
            if not any(c.isalpha() for w in words for c in w):
                words = []
            codes += [index.setdefault(w, len(index)) for w in words]
            sizes.append(len(words))
            letters.append(sum(map(len, words)) + len(words))
        sizes, letters = np.array(sizes), np.array(letters)
        out = np.zeros((len(texts), len(self.langs)))
        if index:
            scores = self.word_scores(list(index))
            full = np.flatnonzero(sizes)
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            out[full] = -np.add.reduceat(scores[codes].astype(float), starts, axis=0) / letters[full, None]
        return out, letters

    def calibrate(self, texts: list[str], langs: list[str]) -> None:
        """Fit the confidence and the limits of rejection on texts that the counts do not hold.

        ``sharpness`` makes the confidence fit how often the choice was right.  A
        text is rejected if its cross-entropy is half as much again as that of all
        but one in a thousand of these texts, both as it stands and in relation to
        its length; short texts vary most.
        """
        entropy, letters = self.cross_entropy(texts)
        truth = np.searchsorted(self.langs, langs)
        entropy, letters, truth = entropy[letters > 0], letters[letters > 0], truth[letters > 0]
        best, rows = entropy.argmin(1), np.arange(len(truth))

        def loss(sharpness: float) -> float:
            return -np.log(np.maximum(_confidence(entropy, sharpness)[rows, truth], 1e-12)).mean()

        self.sharpness = min((float(s) for s in 2.0 ** np.arange(-2, 8)), key=loss) if len(truth) else 1.0
        size = len(self.langs)
        self.usual, self.most, self.most_scaled = np.full(size, np.inf), np.full(size, np.inf), np.full(size, np.inf)
        for k in range(size):
            if (own := best == k).any():
                e, root = entropy[own, k], np.sqrt(letters[own])
                self.usual[k] = np.median(e)
                self.most[k] = 1.5 * np.quantile(e, 0.999)
                self.most_scaled[k] = 1.5 * np.quantile((e - self.usual[k]) * root, 0.999)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1 and whether the text is rejected.

        Texts without a letter are undetermined, with confidence 0, and rejected.
        """
        entropy, letters = self.cross_entropy(texts)
        best, rows = entropy.argmin(1), np.arange(len(texts))
        empty, own = letters == 0, entropy[rows, best]
        score = np.where(empty, 0.0, _confidence(entropy, self.sharpness)[rows, best])
        excess = np.where(np.isfinite(self.usual[best]), own - np.nan_to_num(self.usual[best], posinf=0.0), 0.0)
        far = (own > self.most[best]) & (excess * np.sqrt(letters) > self.most_scaled[best])
        return [UNDETERMINED if e else self.langs[b] for e, b in zip(empty, best)], score, empty | far


def _confidence(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    share = np.exp(-sharpness * (entropy - entropy.min(1, keepdims=True)))
    return share / share.sum(1, keepdims=True)


def fit(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, seed: int = 17) -> LanguageModels:
    """Learn a model per language from ``text`` and ``lang``.

    About ``docs_per_language`` texts of every language are drawn by a hash of the
    text, so the same rows give the same models anywhere; a tenth of them calibrate
    confidence and rejection.  N-grams are counted on the executors.  Rows with a
    null or empty text or a null language teach nothing; without any row left the
    models know no language, and every text is undetermined.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("length(text) > 0 and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModels([], [], 0.0)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, docs_per_language / n)]), F.col("lang"))
    key = F.xxhash64("text")
    drawn = rows.where(uniform(seed, key) < share).withColumn("_check", uniform(seed + 1, key) < 0.1)

    def count(batches):
        for batch in (x for b in batches for x in small_batches(b, 0)):
            yield count_ngrams(batch.column(0), batch.column(1))

    counts = drawn.where("not _check").select("text", "lang").mapInArrow(count, "lang string, gram string, n long")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return LanguageModels([], [], 0.0)
    models = LanguageModels.from_counts(np.array(table["lang"].to_pylist()), table["gram"].to_pylist(), table["n"].to_numpy())
    check = drawn.where("_check").where(F.col("lang").isin(models.langs)).select("text", "lang").toArrow()
    models.calibrate(check["text"].to_pylist(), check["lang"].to_pylist())
    return models


def predicted(text: Column, models: LanguageModels, spark: SparkSession) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for every text.

    The models travel as a broadcast; their size is bounded by the rows that
    ``fit`` draws.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for part in small_batches(pa.record_batch([texts], ["text"]), 0):
            values = part.column(0).to_pylist()
            if shared.value.langs:
                langs, score, rejected = shared.value.predict(values)
            else:
                langs, score, rejected = [UNDETERMINED] * len(values), np.zeros(len(values)), np.ones(len(values), bool)
            found.append(pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score, pa.float64()), pa.array(rejected)], ["lang", "score", "rejected"]))
        return pa.concat_arrays(found) if found else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))

    return predict(text.cast("string"))


def keep_identified(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language, all columns unchanged."""
    name = "_language"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, predicted(F.col("text"), models, docs.sparkSession)).where(~F.col(f"{name}.rejected")).drop(name)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that the models never learn from; never true of a null ``doc_id``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled ``docs`` and predict the language of all.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``rejected``, one
    row for each input row.  A null text, or one without letters, is ``und``.
    """
    models = fit(docs.where(~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    rows = docs.select(F.col("doc_id").cast("long"), is_held_out(F.col("doc_id")).alias("held_out"), predicted(F.col("text"), models, docs.sparkSession).alias("p"))
    return rows.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.rejected").alias("rejected"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every text in the ``documents`` table."""
    return identify_languages(load(spark, root, "documents", ["doc_id", "text", "lang"]))
