"""Derived WARC records: metadata and plain text made from response records.

Each response record gives a ``metadata`` record with its HTTP status,
headers, title and links, and, when its payload is HTML or plain text, a
``conversion`` record with the readable text. Both refer to the response by
its record id, keep its address, date and payload digest, and carry a
digest of their own block. Record ids follow from the response's id, so
reruns make the same records. Chunked and compressed payloads are undone
first; what is broken or cut off gives the part before the fault.

Other record types, NULL and what does not parse as a WARC record give no
records. An empty payload gives an empty text. Repeated records give
repeated results.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.arrays import slices
from quern.llm.html import text_lines

_TITLE = re.compile(r"<title[^<>]*>(.*?)</title", re.I | re.S)
_LINK = re.compile(r"""<a\s[^<>]*?href\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)

SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
          "source_headers string, source_digest string, block_digest string, content string, record binary")


def digest(block: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def headers(block: bytes) -> tuple[str, dict[str, str]]:
    """First line and fields of a header block; names in lower case, repeated fields joined."""
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first, fields


def make_record(fields: dict[str, str], block: bytes) -> bytes:
    """A whole WARC record; its length is added to the given fields."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def unchunked(payload: bytes) -> bytes:
    """The data of a chunked payload; one that does not begin with a chunk is returned as it is."""
    out, at = [], 0
    while size := _CHUNK.match(payload, at):
        length = int(size[1], 16)
        if not length:
            break
        out.append(payload[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(out) if out or size else payload


def inflated(payload: bytes, window: int) -> bytes:
    """Decompressed data, of all members of a gzip payload; as it is when it is not compressed."""
    out, rest = [], payload
    while rest:
        stream = zlib.decompressobj(window)
        try:
            # In pieces, so that a fault costs only what comes after it.
            for a in range(0, len(rest), 1024):
                out.append(stream.decompress(rest[a:a + 1024]))
                if stream.eof:
                    rest = stream.unused_data + rest[a + 1024:]
                    break
            else:
                break
        except zlib.error:
            break
    return b"".join(out) if any(out) or not payload or stream.eof else payload


def body(payload: bytes, fields: dict[str, str]) -> bytes:
    """The payload without the transfer and content encodings that its HTTP headers name."""
    codings = [x.strip().lower() for name in ("content-encoding", "transfer-encoding")
               for x in fields.get(name, "").split(",")]
    for coding in reversed(codings):  # the last one was applied last
        if coding == "chunked":
            payload = unchunked(payload)
        elif coding in ("gzip", "x-gzip"):
            payload = inflated(payload, 31)
        elif coding == "deflate":
            # With a zlib header, as the standard says, or without, as some servers send it.
            zlib_header = len(payload) > 1 and payload[0] & 15 == 8 and int.from_bytes(payload[:2]) % 31 == 0
            payload = inflated(payload, 15 if zlib_header else -15)
    return payload


def decode(payload: bytes, content_type: str) -> str:
    """Payload as text, by the charset that its header or its first kilobyte names."""
    named = _CHARSET.search(content_type) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _one_line(text: str) -> str:
    return " ".join(text.split())


def derived(record: bytes) -> list[tuple]:
    """Rows of ``SCHEMA`` made from one record."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, source = headers(head)
    length = source.get("content-length", "")
    if not (blank and version.startswith("WARC/") and source.get("warc-type") == "response"
            and source.get("warc-record-id") and length.isdecimal()):
        return []
    http, _, payload = rest[:int(length)].partition(b"\r\n\r\n")
    status, fields = headers(http)
    kind = fields.get("content-type", "")
    html = "html" in kind.lower()
    page = decode(body(payload, fields), kind) if html or kind.lower().startswith("text/plain") else None
    about = [f"http-status: {status}", *(f"http-header-{k}: {v}" for k, v in fields.items())]
    if html:
        title = _TITLE.search(page)
        about += [f"title: {_one_line(unescape(title[1]))}"] if title else []
        about += [f"outlink: {_one_line(unescape(a or b or c))}" for a, b, c in _LINK.findall(page)]
    blocks = [("metadata", "application/warc-fields", "".join(f"{x}\r\n" for x in about))]
    if page is not None:
        blocks.append(("conversion", "text/plain; charset=utf-8", "\n".join(text_lines(page)) if html else page))
    of = source["warc-record-id"]
    uri, date = source.get("warc-target-uri", ""), source.get("warc-date", "")
    own = source.get("warc-payload-digest") or digest(payload)
    rows = []
    for name, content_type, text in blocks:
        block = text.encode("utf-8", "replace")
        ident = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {of}')}>"
        out = make_record({
            "WARC-Type": name, "WARC-Record-ID": ident, "WARC-Refers-To": of, "WARC-Target-URI": uri,
            "WARC-Date": date, "WARC-Source-Payload-Digest": own, "WARC-Block-Digest": digest(block),
            "Content-Type": content_type}, block)
        rows.append((name, ident, of, uri, date, http.decode("utf-8", "replace"), own, digest(block),
                     block.decode(), out))
    return rows


def derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all ``responses`` (a binary column ``record``)."""
    kinds = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string())
                       for c in SCHEMA.split(", ")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "record"):
                rows = [row for record in part.column("record").to_pylist() for row in derived(record)]
                columns = zip(*rows) if rows else [()] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

    return responses.select(F.coalesce("record", F.lit(b"")).alias("record")).mapInArrow(build, SCHEMA)
