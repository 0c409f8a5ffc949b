"""Derivative records of small made-up responses, and the files they are written to."""

from __future__ import annotations

import gzip
import json
import zlib

from pyarrow import fs

from sievekit.llm import warc
from sievekit.session import scratch_path

PAGE = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><nav><a href='/x'>x</a></nav><p>One <b>two</b><br>thr&eacute;e<script>var a = '</p>';</script></p></body></html>"
BLOCK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Own: a: b\r\n\r\n" + PAGE.encode()


def test_records_refer_to_their_source(spark):
    rows = [("<urn:1>", "http://a/", "2025-01-01T00:00:00Z", BLOCK, "clash"), ("<urn:2>", None, None, None, None), (None, "u", "d", b"", ""), ("<urn:3>", "u", "d", b"plain <p>body", "")]
    got = warc.build_derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, warc_type string")).collect()
    assert len(got) == 2 * len(rows)
    meta, text = (next(r for r in got if r.refers_to == "<urn:1>" and r.warc_type == t) for t in ("metadata", "conversion"))
    assert text.block.decode() == "x\nOne two\nthrée"
    facts = json.loads(meta.block)
    assert (facts["title"], facts["links"], facts["headers"][1]) == ("A & B", [{"tag": "a", "url": "/x"}], ["X-Own", "a: b"])
    assert meta.source_digest == text.source_digest == facts["payload_digest"] == warc.digest(PAGE.encode())
    assert text.block_digest == warc.digest(bytes(text.block))
    assert len({r.record_id for r in got}) == len(got)
    assert [r.block for r in got if r.refers_to == "<urn:2>" and r.warc_type == "conversion"] == [b""]


def text_of(head: str, body: bytes) -> str:
    made = warc.derive("<urn:1>", "u", "d", f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body)
    assert made[0][8] == made[1][8] == warc.digest(body)
    return made[1][9].decode()


def test_malformed_markup_is_text():
    for markup in ("<![foo[x]]>", "<![ x", "<![", "<![]", "<!x>", "<!-- open", "</ >", "<a href='", "<![CDATA[", "&#xffffffffff;"):
        for page in (f"<p>before</p>{markup}<p>after</p>", f"before {markup}"):
            assert text_of("Content-Type: text/html", page.encode()).startswith("before")
    assert text_of("Content-Type: text/html", b"a <![foo[x]]> b") == "a <![foo[x]]> b"


def test_encoded_bodies_are_decoded():
    page = PAGE.encode()
    chunked = b"5;note=1\r\n" + page[:5] + b"\r\n" + f"{len(page) - 5:X}\r\n".encode() + page[5:] + b"\r\n0\r\n\r\n"
    zipped = gzip.compress(page)
    want = "x\nOne two\nthrée"
    assert text_of("Transfer-Encoding: chunked", chunked) == want
    assert text_of("Content-Encoding: gzip", zipped) == want
    assert text_of("content-encoding: gzip\r\ntransfer-encoding: chunked", f"{len(zipped):x}\r\n".encode() + zipped + b"\r\n0\r\n\r\n") == want
    assert text_of("Content-Encoding: deflate", zlib.compress(page)) == text_of("Content-Encoding: deflate", zlib.compress(page)[2:-4]) == want
    # decoded already, although the headers still name the encodings
    assert text_of("Content-Encoding: gzip, deflate\r\nTransfer-Encoding: chunked", page) == want
    long = gzip.compress(b"".join(b"<p>%d</p>" % k for k in range(50_000)))
    assert text_of("Content-Encoding: gzip", long[: len(long) // 2]).startswith("0\n1\n2\n")


def test_equal_rows_give_equal_records_and_others_do_not(spark):
    rows = [(None, None, None, b"one"), (None, None, None, b"two"), (None, None, None, b"one")]
    got = warc.build_derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")).collect()
    assert len(got) == 6 and len({r.record_id for r in got}) == len(set(map(str, got))) == 4


def test_files_read_back(spark):
    rows = [(f"<urn:{k}>", "http://a/", "2025-01-01T00:00:00Z", BLOCK) for k in range(5)]
    records = warc.build_derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    files = warc.write_warc(records, scratch_path(spark, "warc-test")).collect()
    assert sum(f.n_records for f in files) == 10
    data = b""
    for f in files:
        store, path = fs.FileSystem.from_uri(f.file)
        data += gzip.decompress(store.open_input_stream(path, compression=None).read())
    found = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert warc.digest(rest[:size]) == fields["WARC-Block-Digest"]
        assert fields["WARC-Refers-To-Payload-Digest"] == warc.digest(PAGE.encode())
        assert rest[size : size + 4] == b"\r\n\r\n"
        found.append((fields["WARC-Refers-To"], fields["WARC-Type"]))
        data = rest[size + 4 :]
    assert sorted(found) == sorted((r[0], t) for r in rows for t in ("metadata", "conversion"))
