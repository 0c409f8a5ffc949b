"""Derivatives of archived web responses: metadata and plain-text records.

For each WARC response two records are made that refer to it: ``metadata`` with the
source's headers, title, links and digests as JSON, and ``conversion`` with its
plain text.  Record ids follow from the source's id, so a repeated run makes the
same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.llm.batches import small_batches
from sievekit.session import ship_package

RECORD = "source_id string, record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, block_digest string, source_digest string, block binary"
SKIPPED = {"script", "style", "noscript", "template", "head"}
BREAKS = set("address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th tr ul".split())
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


class _Page(HTMLParser):
    """Collects the text, title and links of a page."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.text, self.title, self.links, self.skipped, self.in_title = [], [], [], [], False
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """As in the parser, but markup that it refuses, such as ``<![ x``, is text."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            self.handle_data("<![")
            return i + 3

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in SKIPPED:
            self.skipped.append(tag)
        elif tag == "body":
            self.skipped.clear()
        elif tag in BREAKS:
            self.text.append("\n")
        self.in_title = tag == "title" or self.in_title
        self.links += [{"tag": tag, "url": v} for k, v in attrs if v and k in ("href", "src")]

    def handle_endtag(self, tag: str) -> None:
        if tag in self.skipped:
            del self.skipped[self.skipped.index(tag) :]
        elif tag in BREAKS:
            self.text.append("\n")
        self.in_title = self.in_title and tag != "title"

    def handle_data(self, data: str) -> None:
        if self.in_title:
            self.title.append(data)
        elif not self.skipped:
            self.text.append(data)


def _tidy(parts: list[str]) -> str:
    lines = (" ".join(x.split()) for x in "".join(parts).split("\n"))
    return "\n".join(x for x in lines if x)


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; all of it is body where no status line begins it."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines)], body


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, as one; what follows a damaged chunk is left out."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.match(rb"\s*([0-9a-fA-F]+)", body[at:end])
        if not size or int(size[1], 16) == 0:
            break
        at = end + 2 + int(size[1], 16)
        parts.append(body[end + 2 : at])
        at += 2
    return b"".join(parts)


def decoded_body(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body with its transfer and content encodings undone; as far as it can be read if it is damaged or cut short.

    Archives often keep the headers of a body that they have decoded already, so
    an encoding counts only if the body begins like one.  Encodings other than gzip and deflate stay.
    """
    named = {k.lower(): v.lower() for k, v in headers}
    if "chunked" in named.get("transfer-encoding", "") and re.match(rb"\s*[0-9a-fA-F]+\s*(;[^\r\n]*)?\r\n", body):
        body = _unchunked(body)
    for encoding in reversed(re.findall(r"[\w-]+", named.get("content-encoding", ""))):
        if encoding in ("gzip", "x-gzip") and body.startswith(b"\x1f\x8b"):
            body = _inflated(body, 31)
        elif encoding == "deflate":
            body = _inflated(body, 15) or _inflated(body, -15) or body
    return body


def _inflated(data: bytes, window: int) -> bytes:
    """What can be decompressed of ``data``, read in small pieces so that damage costs only what comes after it."""
    parts, reader = [], zlib.decompressobj(window)
    try:
        for at in range(0, len(data), 4096):
            parts.append(reader.decompress(data[at : at + 4096]))
            if reader.eof:
                break
    except zlib.error:
        pass
    return b"".join(parts)


def derive(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response, as rows of ``RECORD``."""
    status, headers, received = split_response(block or b"")
    body = decoded_body(headers, received)
    kind = next((v for k, v in headers if k.lower() == "content-type"), "text/html")
    charset = CHARSET.search(kind) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        html = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        html = body.decode("utf-8", "replace")
    page = _Page(html) if "html" in kind.lower() else None
    text = _tidy(page.text) if page else html if kind.lower().startswith("text/") else ""
    source = digest(received)
    facts = {"status": status, "headers": headers, "title": _tidy(page.title) if page else "", "links": page.links if page else [], "payload_digest": source, "payload_length": len(received)}
    made = []
    for type_, content, data in (("metadata", "application/json", json.dumps(facts, ensure_ascii=False).encode()), ("conversion", "text/plain", text.encode("utf-8", "replace"))):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{type_} {record_id} {uri} {date} {source}')}>"
        made.append((record_id, own, type_, record_id, uri, date, content, digest(data), source, data))
    return made


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all ``responses``.

    These have ``record_id``, ``target_uri``, ``date`` and ``block``, the HTTP
    response as it was received; digests are of its body as received, texts of the decoded
    body.  Each row gives two records, and equal rows give equal ones, ids included.  A null
    or empty block gives empty text and the digest of nothing; null ids, addresses
    and dates stay null; other columns are not read.
    """
    ship_package(responses.sparkSession)
    names = [f.split()[0] for f in RECORD.split(", ")]
    types = [pa.binary() if f.endswith("binary") else pa.string() for f in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in small_batches(b, 3)):
            rows = [r for source in zip(*(c.to_pylist() for c in batch.columns)) for r in derive(*source)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return responses.select(*[F.col(c).cast("string") for c in ("record_id", "target_uri", "date")], F.col("block").cast("binary")).mapInArrow(run, RECORD)


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write records as gzipped WARC files below ``folder`` and list the files of finished tasks.

    Every record is a gzip member of its own, so that a reader can start at any one.
    """
    ship_package(records.sparkSession)
    fields = (("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("Content-Type", "content_type"), ("WARC-Block-Digest", "block_digest"), ("WARC-Refers-To-Payload-Digest", "source_digest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sink, n = f"{folder}/derived-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz", None, 0
        for row in (r for b in batches for r in b.to_pylist()):
            if sink is None:
                store, inner = fs.FileSystem.from_uri(path)
                store.create_dir(inner.rpartition("/")[0], recursive=True)
                sink = store.open_output_stream(inner, compression=None)
            head = "".join(f"{name}: {row[c]}\r\n" for name, c in fields if row[c] is not None)
            sink.write(gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(row['block'])}\r\n\r\n".encode() + row["block"] + b"\r\n\r\n", 6))
            n += 1
        if sink is not None:
            sink.close()
            yield pa.record_batch([pa.array([path]), pa.array([n], pa.int64())], ["file", "n_records"])

    found = records.mapInArrow(run, "file string, n_records long").collect()
    return records.sparkSession.createDataFrame(found, "file string, n_records long")
