"""Derivatives of WARC response records: metadata and plain-text conversions.

A record is a row of ``headers`` (its named fields) and ``block`` (its content).
Each response gives two records that refer to it: ``metadata`` with the source's
HTTP headers and digests, and ``conversion`` with the page's plain text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package

VERSION = "WARC/1.1"
RECORD = "headers map<string, string>, block binary"
_FIELDS = pa.map_(pa.string(), pa.string())
# What is never closed ends with the page, as in browsers; so each part of a page is looked at once.
_HIDDEN = re.compile(r"(?is)<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)")
_BREAKS = re.compile(
    r"(?i)</?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|title|blockquote|pre|br)\b[^>]*(?:>|\Z)"
)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*(?:>|\Z)")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_CHUNK_SIZE = re.compile(rb"[ \t]*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?")
# Compressed bytes that are read together; damage loses so many at most.
INFLATED_AT_ONCE = 1 << 10
_CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")


def digest(data: bytes) -> str:
    """SHA-1 digest as WARC files label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields in order, and body of an HTTP response."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("iso-8859-1").split("\r\n")
    fields = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in fields], body


def plain_text(page: str) -> str:
    """Visible text of an HTML page, a line for each block of it."""
    page = _BREAKS.sub("\n", _HIDDEN.sub(" ", page))
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(_TAG.sub("", page)))).strip()


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("iso-8859-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _unchunked(body: bytes) -> bytes:
    """A body without its chunk sizes.  Crawlers often store it without them, but keep the header."""
    chunks, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = _CHUNK_SIZE.fullmatch(body, at, end)
        if not size:
            return b"".join(chunks) if chunks else body
        length = int(size[1], 16)
        if not length:
            break
        chunks.append(body[end + 2 : end + 2 + length])
        at = end + 2 + length + 2
    else:
        return b"".join(chunks) if chunks else body
    return b"".join(chunks)


def _inflated(body: bytes, coding: str) -> bytes:
    """A compressed body as it was before; of a damaged one, what can be read."""
    # gzip or zlib by their headers; what calls itself deflate may be a bare stream.
    for window in (47, -15) if coding == "deflate" else (47,):
        reader, parts = zlib.decompressobj(window), []
        try:
            for at in range(0, len(body), INFLATED_AT_ONCE):
                parts.append(reader.decompress(body[at : at + INFLATED_AT_ONCE]))
            parts.append(reader.flush())
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def content(fields: list[tuple[str, str]], body: bytes) -> str | None:
    """The text of an HTTP response with these header fields; None if it is of another kind or in an unknown coding."""
    named = {name.lower(): value for name, value in reversed(fields)}
    if "chunked" in named.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for coding in reversed(named.get("content-encoding", "").lower().replace(" ", "").split(",")):
        if coding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body, coding)
        elif coding not in ("", "identity"):
            return None
    content_type = named.get("content-type", "")
    mime = content_type.partition(";")[0].strip().lower()
    if mime in ("", "text/html", "application/xhtml+xml"):
        return plain_text(_decoded(body, content_type))
    return _decoded(body, content_type) if mime == "text/plain" else None


def derive(headers: dict[str, str], block: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The metadata record of one response and, if it holds a page or plain text, the conversion record."""
    source = headers.get("WARC-Record-ID", "")
    status, fields, body = split_response(block)
    text = content(fields, body)
    about = [("http-status", status)] if status else []
    about += [(f"http-header-{name.lower()}", value) for name, value in fields]
    about += [
        ("source-block-digest", headers.get("WARC-Block-Digest") or digest(block)),
        ("source-payload-digest", headers.get("WARC-Payload-Digest") or digest(body)),
    ]
    derived = []
    for kind, mime, data in (
        ("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in about).encode()),
        ("conversion", "text/plain; charset=utf-8", None if text is None else text.encode()),
    ):
        if data is None:
            continue
        # The id follows from the source, so a repeated run gives the same records.
        own = {
            "WARC-Type": kind,
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>",
            "WARC-Refers-To": source,
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Date": headers.get("WARC-Date"),
            "WARC-Warcinfo-ID": headers.get("WARC-Warcinfo-ID"),
            "WARC-Block-Digest": digest(data),
            "Content-Type": mime,
            "Content-Length": str(len(data)),
        }
        derived.append(({n: v for n, v in own.items() if v}, data))
    return derived


def derivatives(records: DataFrame) -> DataFrame:
    """Metadata and conversion records, as ``headers, block``, of the responses in ``records``.

    Transfer and content encodings are undone before the text is taken; digests are
    those of the bytes as stored.  Images and other content without text, and content
    in an unknown encoding, give metadata only.  An empty table gives no records.
    Records of other types and rows without headers give none.  A NULL block
    counts as empty.  A response without an id gives records that refer to none.
    Repeated responses give repeated records.
    """
    ship_package(records.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("headers"), batch.column("block"))
            rows = [r for headers, block in both for r in derive(dict(headers.as_py()), block.as_py() or b"")]
            columns = [pa.array([list(h.items()) for h, _ in rows], _FIELDS), pa.array([b for _, b in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["headers", "block"])

    responses = records.where(F.col("headers")["WARC-Type"] == "response").select("headers", "block")
    return responses.mapInArrow(build, RECORD)


def record_bytes(headers: Column, block: Column) -> Column:
    """A record as it stands in a WARC file."""
    lines = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    head = F.concat(F.lit(f"{VERSION}\r\n"), F.array_join(lines, ""), F.lit("\r\n"))
    return F.concat(head.cast("binary"), block, F.lit("\r\n\r\n").cast("binary"))
