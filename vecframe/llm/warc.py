"""Derive metadata and plain-text records from the HTTP responses of a web archive.

For each WARC ``response`` record there are two new records. The ``conversion`` holds the
page's plain text; the ``metadata`` holds the source's HTTP headers, digests, title and
links. Both name the response in ``WARC-Refers-To``, and the metadata names the conversion in
``WARC-Concurrent-To``. Record ids follow from the source's id, so a repeated run gives the
same records.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A head may lack its end tag. It also ends at text, and at any tag that cannot stand in it.
HIDDEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)
    | <head\b[^<>]*> (?:
        \s+ | <!--.*?(?:-->|\Z) | <(title|script|style|noscript|template)\b.*?(?:</\2\s*>|\Z)
        | <(?:meta|link|base|basefont|bgsound)\b (?: (?:"[^"]*"|'[^']*'|[^>"'])*> | [^>]*> )
        | </(?!(?:head|body|html|br)\b)[^<>]*>
    )* (?:</head\s*>)?""",
    re.S | re.I | re.X,
)
BREAKS = re.compile(r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|tr|table|td|th|section|article|header|footer|nav|main|pre|blockquote)\b[^<>]*>", re.I)
LINE_END = re.compile(r"<pre\b.*?(?:</pre\s*>|\Z)|[\r\n]+", re.S | re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^<>]*>")
TITLE = re.compile(r"<title\b[^<>]*>(.*?)(?:</title|\Z)", re.S | re.I)
LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"<>]*)\"|'([^'<>]*)'|([^\s\"'<>]+))", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
CHUNK = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
MOST_UNPACKED = 1 << 28
SCHEMA = "record_type string, record_id string, refers_to string, target_uri string, headers map<string,string>, block string"
TYPES = {x: pa.string() for x in ("record_type", "record_id", "refers_to", "target_uri")} | {
    "headers": pa.map_(pa.string(), pa.string()), "block": pa.string()
}


def digest(data: bytes) -> str:
    """A digest as web archives write it."""
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def split_message(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """``(first_line, headers, body)`` of a WARC record or an HTTP message."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    parts = (x.partition(":") for x in lines if ":" in x)
    return first, [(name.strip(), value.strip()) for name, _, value in parts], body


def unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks; a body that does not start with one as it is."""
    parts, at = [], 0
    while (size := CHUNK.match(body, at)) and int(size[1], 16):
        at = size.end() + int(size[1], 16)
        parts.append(body[size.end() : at])
    return b"".join(parts) if parts or size else body


def inflated(body: bytes, most: int = MOST_UNPACKED) -> bytes:
    """The content of a gzip or deflate body, as far as it goes; any other body as it is.

    So is one of more than ``most`` bytes: a few kilobytes can be packed to fill any memory.
    """
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a gzip or zlib header, without one
        made, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(form)
                made.append(stream.decompress(rest, most + 1))
                most -= len(made[-1])
                if most < 0:
                    return body
                rest = stream.unused_data
        except zlib.error:
            pass
        if made:
            return b"".join(made)
    return body


def content(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """An HTTP body without the codings that its headers name (chunked, gzip, deflate).

    Archives often store the plain body under the original headers, so a body that is not in
    the named form stays. Other codings are left.
    """
    for header in ("transfer-encoding", "content-encoding"):
        codings = ",".join(value for name, value in headers if name.lower() == header).lower().split(",")
        for coding in reversed([x.strip() for x in codings]):
            if coding == "chunked":
                body = unchunked(body)
            elif coding in ("gzip", "x-gzip", "deflate"):
                body = inflated(body)
    return body


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block, without blank lines.

    Line ends of the page itself are spaces, but for preformatted text.
    """
    page = LINE_END.sub(lambda found: found[0] if found[0][0] == "<" else " ", HIDDEN.sub(" ", page))
    text = unescape(TAG.sub("", BREAKS.sub("\n", page)))
    lines = (" ".join(x.split()) for x in text.split("\n"))
    return "\n".join(x for x in lines if x)


def derived(record: bytes) -> list[tuple]:
    """The conversion and metadata record of a response; nothing for any other record."""
    version, pairs, block = split_message(record)
    source = {name.lower(): value for name, value in pairs}
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response" or "warc-record-id" not in source:
        return []
    size = source.get("content-length", "")
    block = block[: int(size)] if size.isdecimal() else block
    status, http, body = split_message(block)
    kind = next((value for name, value in http if name.lower() == "content-type"), "")
    charset = CHARSET.search(kind)
    plain = content(body, http)
    try:
        page = plain.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):  # no such encoding, or one that is not for pages
        page = plain.decode("utf-8", "replace")
    title = TITLE.search(page)
    links = dict.fromkeys(unescape(a or b or c) for a, b, c in LINK.findall(HIDDEN.sub(" ", page)))
    about = [
        ("http-status", status),
        *((f"http-{name.lower()}", value) for name, value in http),
        ("source-block-digest", source.get("warc-block-digest", digest(block))),
        ("source-payload-digest", source.get("warc-payload-digest", digest(body))),
        ("title", plain_text(title[1]) if title else ""),
        *(("outlink", x) for x in links),
    ]
    fields = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in about)
    origin = source["warc-record-id"]
    ids = {kind: f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{origin} {kind}')}>" for kind in ("conversion", "metadata")}
    made = []
    for kind, media, text in (("conversion", "text/plain; charset=utf-8", plain_text(page)), ("metadata", "application/warc-fields", fields)):
        data = text.encode("utf-8", "replace")
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": origin,
            "WARC-Target-URI": source.get("warc-target-uri", ""), "WARC-Date": source.get("warc-date", ""),
            "WARC-Block-Digest": digest(data), "Content-Type": media, "Content-Length": str(len(data)),
        }
        if kind == "metadata":
            headers["WARC-Concurrent-To"] = ids["conversion"]
        headers = {name: value for name, value in headers.items() if value}
        made.append((kind, ids[kind], origin, source.get("warc-target-uri"), list(headers.items()), data.decode()))
    return made


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response in the binary column ``record``.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``headers`` and
    ``block``. Records of other types, malformed ones and nulls give none; repeated ones give
    theirs each time. Other columns are ignored.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):  # pages can be large
                rows = [x for record in batch["record"][start : start + 256] if record.is_valid for x in derived(record.as_py())]
                columns = zip(*rows) if rows else [[]] * len(TYPES)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, TYPES.values())], [*TYPES])

    return responses.select("record").mapInArrow(derive, SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files, one per task, to a new folder."""
    lines = F.transform(F.map_entries("headers"), lambda x: F.concat(x["key"], F.lit(": "), x["value"]))
    text = F.concat(F.lit("WARC/1.0\r\n"), F.array_join(lines, "\r\n"), F.lit("\r\n\r\n"), F.col("block"))
    records.select(text).write.option("lineSep", "\r\n\r\n").text(path)
