"""Derived records carry the source's identity and content, and files read back."""

from __future__ import annotations

import gzip
import json
import time

import pytest

from tablesmith.llm.warc import derive_records, digest, read_page, unpack, write_warc

PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{x:"</p>"}</style><script>var t="</p><a href='no'>";</script></head>
<body><nav><a href="/one?x=1&amp;y=2">One</a><a HREF='two.html'>Two</a></nav><!-- <p>hidden</p> --><p title="a > b">First<br>second  line</p>
<img src=pic.png>café &lt;tag&gt; 1 < 2</body></html>"""
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=%s\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n"
SCHEMA = "record_id string, target_uri string, warc_date string, block binary"


def test_page():
    title, text, links = read_page(PAGE, "http://host.example/dir/page")
    assert title == "A & B"
    assert text == "A & B\nOneTwo\nFirst\nsecond line\ncafé <tag> 1 < 2"
    assert links == [{"tag": "a", "url": "http://host.example/one?x=1&y=2"}, {"tag": "a", "url": "http://host.example/dir/two.html"}, {"tag": "img", "url": "http://host.example/dir/pic.png"}]


def test_records_refer_to_their_response(spark, tmp_path):
    body = PAGE.encode("latin-1")
    rows = [("<urn:a>", "http://host.example/", "2025-01-01T00:00:00Z", HEAD % b"latin-1" + body), ("<urn:b>", "http://host.example/b", None, b"HTTP/1.1 404 Gone\r\nContent-Type: image/png\r\n\r\n\x00\xff")]
    records = derive_records(spark.createDataFrame(rows, SCHEMA))
    got = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert len(got) == 4 and len({r.record_id for r in got.values()}) == 4
    text, data = got["<urn:a>", "conversion"], json.loads(got["<urn:a>", "metadata"].block)
    assert "café" in text.block and text.headers["WARC-Source-Payload-Digest"] == data["payload-digest"] == digest(body)
    assert data["http-headers"]["set-cookie"] == "a=1, b=2" and data["status"] == "HTTP/1.1 200 OK" and len(data["links"]) == 3
    for r in got.values():
        assert r.headers["WARC-Block-Digest"] == digest(r.block.encode()) and int(r.headers["Content-Length"]) == len(r.block.encode())
        assert r.headers["WARC-Refers-To"] == r.refers_to and r.headers["WARC-Target-URI"] == r.target_uri
    assert got["<urn:b>", "conversion"].block == ""

    write_warc(records.coalesce(1), str(tmp_path / "out"))
    data, read = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((tmp_path / "out").glob("part-*"))), []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
        read.append((headers["WARC-Record-ID"], rest[:size].decode()))
        data = rest[size + 4 :]
    assert sorted(read) == sorted((r.record_id, r.block) for r in got.values())


def test_odd_responses(spark):
    rows = [(None, "u", "d", b"x"), ("<urn:c>", None, None, None), ("<urn:c>", None, None, None), ("<urn:d>", "http://[bad", "d", HEAD % b"nonsense" + b"<a href='http://[x'>x</a><" + b"<div>" * 50_000 + b"end"), ("<urn:e>", "u", "d", HEAD % b"utf-8" + b"<a " + b"x='1' " * 50_000)]
    responses = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as headers", "2 as warc_type")
    got = derive_records(responses).where("warc_type = 'conversion'").collect()
    assert sorted(r.refers_to for r in got) == ["<urn:c>", "<urn:c>", "<urn:d>", "<urn:e>"]
    assert {r.refers_to: r.block for r in got}["<urn:d>"] == "x<\nend"
    assert derive_records(responses.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<!", "<a \"", "</script ", "<title ", "<a href=", "&#", "x="])
def test_broken_pages_of_a_megabyte_take_no_longer_than_others(piece):
    start = time.perf_counter()
    read_page(piece * (1_000_000 // len(piece)) + "'>", "http://x/")
    read_page("<a " + piece * (1_000_000 // len(piece)) + ">", "http://x/")
    assert time.perf_counter() - start < 10


def test_packed_bodies():
    page = b"<title>T</title>" + b"<p>word</p>" * 50
    chunks = b"".join(b"%x;name=value\r\n%s\r\n" % (len(page[i : i + 100]), page[i : i + 100]) for i in range(0, len(page), 100)) + b"0\r\n\r\n"
    assert unpack({"transfer-encoding": "chunked"}, chunks) == page
    assert unpack({"content-encoding": "gzip"}, gzip.compress(page)) == page
    assert page.startswith(unpack({"content-encoding": "gzip"}, gzip.compress(page)[:-40]))
    assert unpack({"content-encoding": "gzip", "transfer-encoding": "chunked"}, page) == page
