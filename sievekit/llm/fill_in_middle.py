"""Fill-in-middle training texts, cut from texts that are stored as seekable compressed frames.

A text is stored once, as independent Zstandard frames with running counts of
characters and line ends.  Each pass over the corpus can then cut it elsewhere: only the
frames that hold a cut are decompressed to find it, and the parts are read frame by
frame in their new order, so a text is never whole in memory again.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import permutations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm.batches import small_batches
from sievekit.session import ship_package
from sievekit.sources.tables import load

#: Characters in a frame.
FRAME_CHARS = 65_536
FRAMES = "frames array<binary>, chars array<long>, line_ends array<long>"
COMPRESSOR, DECOMPRESSOR = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


@dataclass
class FramedText:
    """Compressed frames, with the characters and line ends up to the end of each."""

    frames: list[bytes] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    line_ends: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, parts: Iterable[str], size: int = FRAME_CHARS) -> FramedText:
        """The text that ``parts`` make up, in frames of ``size`` characters."""
        made, waiting = cls(), ""
        for part in parts:
            for start in range(0, len(part), size):
                waiting += part[start : start + size]
                if len(waiting) >= size:
                    made._add(waiting[:size])
                    waiting = waiting[size:]
        if waiting:
            made._add(waiting)
        return made

    def _add(self, text: str) -> None:
        self.frames.append(COMPRESSOR.compress(text.encode()))
        self.chars.append(len(self) + len(text))
        self.line_ends.append((self.line_ends[-1] if self.line_ends else 0) + text.count("\n"))

    def __len__(self) -> int:
        return self.chars[-1] if self.chars else 0

    def _frame(self, k: int) -> str:
        return DECOMPRESSOR.decompress(self.frames[k]).decode()

    def read(self, start: int = 0, end: int | None = None) -> Iterator[str]:
        """Characters ``start`` to ``end``, frame by frame."""
        end = len(self) if end is None else end
        for k in range(bisect_right(self.chars, start), len(self.frames)):
            first = self.chars[k - 1] if k else 0
            if first >= end:
                return
            yield self._frame(k)[max(0, start - first) : end - first]

    def n_lines(self) -> int:
        """Lines, counting a last one without a line end."""
        if not self.frames:
            return 0
        return self.line_ends[-1] + (not self._frame(-1).endswith("\n"))

    def after_line(self, n: int) -> int:
        """The place after the first ``n`` lines."""
        if n == 0:
            return 0
        if not self.frames or n > self.line_ends[-1]:
            return len(self)
        k = bisect_left(self.line_ends, n)
        text, place = self._frame(k), -1
        for _ in range(n - (self.line_ends[k - 1] if k else 0)):
            place = text.index("\n", place + 1)
        return (self.chars[k - 1] if k else 0) + place + 1

    def find(self, what: str, start: int = 0) -> int:
        """Where ``what`` first begins at or after ``start``; -1 if nowhere."""
        kept, place = "", start
        for text in self.read(start):
            window = kept + text
            if (at := window.find(what)) >= 0:
                return place - len(kept) + at
            place += len(text)
            kept = window[len(window) - min(len(window), len(what) - 1) :]
        return -1


@dataclass(frozen=True)
class Marks:
    """The strings that announce the prefix, the suffix and the middle.

    No mark may begin as another one, or itself, ends: then the marks in an output are
    found again whatever text stands around them.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = self.all()
        overlap = any(a.endswith(b[:k]) for a in marks for b in marks for k in range(1, min(len(a), len(b))))
        if overlap or any(a in b for a, b in permutations(marks, 2)):
            raise ValueError("no mark may be empty, overlap with a mark or hold another")

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


@dataclass(frozen=True)
class Plan:
    """How many of 100 texts are cut, how many of those begin with the suffix, and the seed of the draws."""

    rate: int = 100
    suffix_first: int = 50
    seed: int = 7
    marks: Marks = Marks()

    def draws(self, doc_id: int | None) -> list[int]:
        """Four numbers below 2**32 for a document: two cuts, cut or not, and the form."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def rearrange(text: FramedText, doc_id: int | None, plan: Plan) -> tuple[str, int | None, int | None, Iterator[str]]:
    """Form, characters of the prefix and of the middle, and the output in parts.

    ``plain``: the text as it is, if it is empty, holds a mark or is not drawn.
    ``psm``: prefix, suffix, middle, each after its mark.  ``spm``: suffix, prefix, middle.
    """
    one, other, drawn, form = plan.draws(doc_id)
    if not len(text) or drawn % 100 >= plan.rate or any(text.find(mark) >= 0 for mark in plan.marks.all()):
        return "plain", None, None, text.read()
    units = text.n_lines() + 1
    start, end = (text.after_line(n) for n in sorted((one % units, other % units)))
    spans = {"prefix": (0, start), "suffix": (end, len(text)), "middle": (start, end)}
    form, order = ("spm", ("suffix", "prefix", "middle")) if form % 100 < plan.suffix_first else ("psm", ("prefix", "suffix", "middle"))

    def parts() -> Iterator[str]:
        for name in order:
            yield getattr(plan.marks, name)
            yield from text.read(*spans[name])

    return form, start, end - start, parts()


def restore(output: FramedText, form: str, marks: Marks) -> Iterator[str]:
    """The text that an output was made from, in parts."""
    if form == "plain":
        yield from output.read()
        return
    places = {name: output.find(getattr(marks, name)) for name in ("prefix", "suffix", "middle")}
    bounds = sorted([*places.values(), len(output)])
    for name in ("prefix", "middle", "suffix"):
        yield from output.read(places[name] + len(getattr(marks, name)), bounds[bounds.index(places[name]) + 1])


def store_frames(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole text of every document as compressed frames with running counts.

    A null text counts as empty and has no frames; repeated rows stay; other columns are not
    read; an empty table gives an empty result.  A text of any length is stored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                framed = [FramedText.of([t or ""]) for t in part.column(1).to_pylist()]
                yield _record(part.column(0), framed)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, {FRAMES}")


def _record(keys: pa.Array, framed: list[FramedText], more: dict[str, pa.Array] | None = None) -> pa.RecordBatch:
    columns = {
        "doc_id": keys,
        **(more or {}),
        "frames": pa.array([t.frames for t in framed], pa.list_(pa.binary())),
        "chars": pa.array([t.chars for t in framed], pa.list_(pa.int64())),
        "line_ends": pa.array([t.line_ends for t in framed], pa.list_(pa.int64())),
    }
    return pa.record_batch(list(columns.values()), list(columns))


def _framed(batch: pa.RecordBatch) -> Iterator[FramedText]:
    for k in range(batch.num_rows):
        yield FramedText(*(batch.column(c)[k].as_py() for c in ("frames", "chars", "line_ends")))


def fill_in_middle(stored: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """A training text from every stored one: its middle, between two drawn line breaks, moves to the end.

    ``stored`` comes from :func:`store_frames`.  Returns ``doc_id``, ``n`` (lines), ``form`` (see
    :func:`rearrange`), ``prefix_chars`` and ``middle_chars`` (null if plain), and the output as frames again.
    The draws depend on seed and ``doc_id`` alone, so rows that share both are cut at the same draws.
    """
    ship_package(stored.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, outputs = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), _framed(batch), strict=True):
                form, prefix, middle, parts = rearrange(text, doc_id, plan)
                rows.append((text.n_lines(), form, prefix, middle))
                outputs.append(FramedText.of(parts))
            n, form, prefix, middle = zip(*rows, strict=True) if rows else ((), (), (), ())
            more = {"n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()), "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64())}
            yield _record(batch.column(0), outputs, more)

    return stored.mapInArrow(run, f"doc_id long, n long, form string, prefix_chars long, middle_chars long, {FRAMES}")


def _digest(parts: Iterable[str]) -> str:
    hasher = hashlib.sha256()
    for part in parts:
        hasher.update(part.encode())
    return hasher.hexdigest()


def digest_outputs(outputs: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """The rows of :func:`fill_in_middle` with digests of each output and of the text restored from it, in place of the frames."""
    ship_package(outputs.sparkSession)
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column("form").to_pylist()
            digests = [(_digest(t.read()), _digest(restore(t, form, marks))) for t, form in zip(_framed(batch), forms, strict=True)]
            both = [pa.array([d[k] for d in digests], pa.string()) for k in (0, 1)]
            yield pa.record_batch([*(batch.column(c) for c in kept), *both], [*kept, "output_sha256", "restored_sha256"])

    return outputs.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def document_training_texts(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-middle texts of the whole ``documents`` table; digests tell whether each can be restored."""
    return digest_outputs(fill_in_middle(store_frames(load(spark, root, "documents", ["doc_id", "text"]))))
