"""Derive metadata and plain-text records from archived web responses.

For each WARC response two records are made: a metadata record with the page's title,
links and headers, and a conversion record with its text. Both name the response they
come from, its time and address, and the digest of its payload, so either can be traced
back to the archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements without text, tags and declarations. An open tag ends at the next ``<``, so that no search runs on to the end of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*+>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"(?<![a-zA-Z-])([a-zA-Z-]++)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", re.I)
_CHUNK = re.compile(rb"(?:\r\n)?([0-9a-fA-F]{1,8})[^\r\n]{0,200}\r\n")
#: Tags that end a line of text.
_BLOCKS = frozenset("address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split())
_LINKS = {"a": "href", "area": "href", "link": "href", "img": "src", "iframe": "src"}

_SCHEMA = "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, headers map<string,string>, block string"


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """(status line, headers, body) of an HTTP response; a repeated header is joined with commas."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return status, headers, body


def unpack(headers: dict[str, str], body: bytes) -> bytes:
    """The body without chunk sizes and compression; what is broken is read as far as it goes."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        at, parts = 0, []
        while m := _CHUNK.match(body, at):
            size = int(m[1], 16)
            parts.append(body[m.end() : m.end() + size])
            at = m.end() + size
            if not size:
                break
        body = b"".join(parts) if parts else body
    coding = headers.get("content-encoding", "").strip().lower()
    if coding in ("gzip", "x-gzip", "deflate"):
        reader = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            return reader.decompress(body)
        except zlib.error:
            return body
    return body


def decode(body: bytes, content_type: str) -> str:
    """The body as text, in the character set that the header or the page names, else UTF-8."""
    named = _CHARSET.search(content_type.encode("latin-1", "replace")) or _CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def read_page(html: str, base: str) -> tuple[str, str, list[dict[str, str]]]:
    """(title, text, links) of a page. Scripts, styles and comments are no text; block tags end a line."""
    parts: list[str] = []
    links, title, at, title_from = [], None, 0, None
    for m in _TOKEN.finditer(html):
        parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "title" and title is None:
            if m[2] and title_from is not None:
                title = " ".join(unescape("".join(parts[title_from:])).split())
            else:
                title_from = len(parts)
        if tag in _BLOCKS:
            parts.append("\n")
        if tag in _LINKS and not m[2]:
            found = {k.lower(): unescape(a or b or c) for k, a, b, c in _ATTRIBUTE.findall(m[4])}
            if url := found.get(_LINKS[tag], "").strip():
                try:
                    links.append({"tag": tag, "url": urljoin(base, url)})
                except ValueError:  # an address that cannot be resolved stays as it is
                    links.append({"tag": tag, "url": url})
    parts.append(html[at:])
    lines = (" ".join(line.split()) for line in unescape("".join(parts)).split("\n"))
    return title or "", "\n".join(line for line in lines if line), links


def _derive(record_id: str, uri: str, date: str, block: bytes) -> Iterator[tuple]:
    status, http, body = split_response(block)
    payload = digest(body)
    length, body = len(body), unpack(http, body)
    kind = http.get("content-type", "")
    is_page = "html" in kind or not kind
    title, text, links = read_page(decode(body, kind), uri) if is_page else ("", decode(body, kind) if kind.startswith("text/") else "", [])
    metadata = {"status": status, "http-headers": http, "payload-digest": payload, "payload-length": length, "title": title, "links": links}
    for warc_type, content_type, content in (
        ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False)),
        ("conversion", "text/plain; charset=utf-8", text),
    ):
        data = content.encode("utf-8", "replace")
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {record_id}')}>"
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": name,
            "WARC-Refers-To": record_id,
            "WARC-Target-URI": uri,
            "WARC-Date": date,
            "WARC-Source-Payload-Digest": payload,
            "WARC-Block-Digest": digest(data),
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        yield name, warc_type, record_id, uri, date, [(k, v) for k, v in headers.items() if v], data.decode()


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records, metadata and conversion, for each response.

    ``responses`` has record_id, target_uri and warc_date (text) and block, the HTTP response
    as bytes. The metadata record's block is JSON with the source's status, headers, digest,
    title and links; the conversion record's is the text, empty for content that is no text.
    Record ids depend on the source's id only, so a repeated run names its records alike and
    repeated responses give repeated records. A null block counts as an empty response. A
    response without an id has nothing to refer to and gives no records. Further columns are
    ignored.
    """
    fields = pa.schema([(n, pa.string()) for n in ("record_id", "warc_type", "refers_to", "target_uri", "warc_date")] + [("headers", pa.map_(pa.string(), pa.string())), ("block", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 500).columns))
                made = [x for r, u, d, b in rows for x in _derive(r, u or "", d or "", b or b"")]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), fields)], schema=fields)

    texts = [F.col(c).cast("string") for c in ("record_id", "target_uri", "warc_date")]
    return responses.where("record_id is not null").select(*texts, F.col("block").cast("binary")).mapInArrow(run, _SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files, one per partition; ``path`` must be new."""
    lines = F.array_join(F.transform(F.map_entries("headers"), lambda h: F.concat(h.key, F.lit(": "), h.value)), "\r\n")
    text = F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n\r\n"), "block")
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
