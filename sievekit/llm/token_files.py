"""Token ids on disk as Arrow files of equal-length sequences.

All documents, in ascending ``doc_id`` order and each closed by an end id, form
one long run of ids.  Every file holds a stretch of it as Arrow record batches
whose rows are fixed-size lists: ``input_ids`` and ``attention_mask`` (false on
the padding that fills up a file's last row).  The lists have no offsets, so row
``k`` of a memory-mapped file is a view into the file, not a copy.  A second
small file beside each one says where its documents begin.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm.batches import small_batches
from sievekit.llm.bpe import codec, default_tokenizer
from sievekit.session import scratch_path, ship_package
from sievekit.sources.tables import load

SEQUENCE_LENGTH = 2048
#: Rows of one record batch: with 2,048 ids a row, 1 MB at two bytes an id.
BATCH_ROWS = 256
INDEX = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())])
PARTS = "part int, file string, n_tokens long, n_documents long"


def _open_for_reading(path: str) -> pa.ipc.RecordBatchFileReader:
    store, inner = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner))


class _SequenceWriter:
    """Cuts a run of ids into rows of equal length and writes them batch by batch."""

    def __init__(self, path: str, length: int, kind: np.dtype):
        store, inner = fs.FileSystem.from_uri(path)
        self.length, self.kind, self.waiting, self.n_waiting = length, kind, [], 0
        self.schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("attention_mask", pa.list_(pa.bool_(), length))])
        self.sink = store.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BATCH_ROWS * self.length:
            self._write(self.n_waiting // (BATCH_ROWS * self.length) * BATCH_ROWS)

    def _write(self, rows: int) -> None:
        ids = np.concatenate(self.waiting)
        now, later = ids[: rows * self.length], ids[rows * self.length :]
        self.waiting, self.n_waiting = [later], len(later)
        mask = np.arange(rows * self.length) < len(now)
        now = np.pad(now, (0, len(mask) - len(now)))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (now, mask)]
        self.writer.write_table(pa.Table.from_arrays(lists, schema=self.schema), max_chunksize=BATCH_ROWS)

    def close(self) -> None:
        if self.n_waiting:
            self._write(-(-self.n_waiting // self.length))
        self.writer.close()
        self.sink.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = 2) -> None:
    """Encode every text and write the ids below ``folder``, which must not exist yet.

    Documents are range-partitioned by ``doc_id``, so files follow each other in
    that order; a null ``doc_id`` comes first, and rows with the same ``doc_id``
    are ordered by a hash of their text.  A null text counts as empty and gives
    the end id alone.  An empty table gives no files.  Other columns are ignored.

    A task names its files anew in each attempt, and only files of finished tasks
    are listed in ``manifest``, so a lost executor leaves nothing half-written
    that a reader could see.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = tokenizer or default_tokenizer()
    kind = np.dtype("<u2" if len(codec(path).token_bytes) <= 65536 and end_id < 65536 else "<u4")
    end = np.array([end_id], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, known = TaskContext.get().partitionId(), codec(path)
        file, sequences, index, written = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.arrow", None, None, [0, 0]
        for batch in (x for b in batches for x in small_batches(b)):
            if sequences is None:
                store, inner = fs.FileSystem.from_uri(file)
                store.create_dir(inner.rpartition("/")[0], recursive=True)
                sequences = _SequenceWriter(file, length, kind)
                index_sink = store.open_output_stream(f"{inner}.index")
                index = pa.ipc.new_file(index_sink, INDEX)
            sizes = []
            for text in batch.column(1).to_pylist():
                ids = np.frombuffer(known.encode(text), "<u4").astype(kind)
                sequences.add(ids)
                sequences.add(end)
                sizes.append(len(ids) + 1)
            offsets = written[0] + np.cumsum([0, *sizes])
            index.write_batch(pa.record_batch([batch.column(0), pa.array(offsets[:-1]), pa.array(sizes, pa.int64())], schema=INDEX))
            written = [int(offsets[-1]), written[1] + batch.num_rows]
        if sequences is not None:
            sequences.close()
            index.close()
            index_sink.close()
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([file]), *(pa.array([n], pa.int64()) for n in written)], ["part", "file", "n_tokens", "n_documents"])

    tie = F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(run, PARTS).repartition(1).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are packed
    little-endian unsigned 32-bit integers with the end id last.  Each file is
    read by one task, batch by batch; the driver sees one manifest row per file.
    """
    ship_package(spark)
    parts = spark.read.schema(PARTS).parquet(f"{folder}/manifest").orderBy("part").collect()
    starts = np.cumsum([0, *(p.n_tokens for p in parts)]).tolist()
    files = [(p.file, start) for p, start in zip(parts, starts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k in (k for b in batches for k in b.column(0).to_pylist()):
            file, first = files[k]
            sequences, index = _open_for_reading(file), _open_for_reading(f"{file}.index")
            held, held_from, batch = np.empty(0, "<u4"), 0, 0
            for docs in (index.get_batch(i) for i in range(index.num_record_batches)):
                offsets, sizes = docs.column(1).to_numpy(), docs.column(2).to_numpy()
                held, held_from = held[offsets[0] - held_from :], offsets[0]
                more = [held]
                while held_from + sum(map(len, more)) < offsets[-1] + sizes[-1]:
                    more.append(sequences.get_batch(batch).column(0).flatten().to_numpy().astype("<u4"))
                    batch += 1
                held = np.concatenate(more)
                ids = [held[i : i + n].tobytes() for i, n in zip((offsets - held_from).tolist(), sizes.tolist())]
                yield pa.record_batch([docs.column(0), pa.array(first + offsets), docs.column(2), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of the ``documents`` table and list each document as read back from them."""
    folder = scratch_path(spark, "token-files")
    write_token_files(load(spark, root, "documents", ["doc_id", "text"]), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
