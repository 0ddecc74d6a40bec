"""Derivative WARC records: metadata and plain text made from responses.

Every captured response gives two records, as web archives keep beside the raw
captures:

- ``metadata``: the source's digest, status line and HTTP headers, the charset
  and the links of the page
- ``conversion``: the page's text as ``text/plain``

Both name the response in ``WARC-Refers-To`` and keep its target URI and date.
Record ids are derived from the response's id, so a rerun gives the same records.

Input columns: ``record_id``, ``target_uri``, ``date`` (strings) and ``http``
(binary: status line, headers, blank line, body). A NULL or empty response gives
records with empty content; a NULL id, URI or date leaves its header out. Repeated
responses give repeated records. Bytes that the charset doesn't allow become
replacement characters.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|head|noscript|title)\b.*?</\1\s*>", re.S | re.I)
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
BLOCK = re.compile(
    r"</?(?:p|div|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|aside|main|body|html|blockquote|pre|form|br|hr)\b[^>]*>",
    re.I,
)
TAG = re.compile(r"<[^>]*>")
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
CHARSET = re.compile(rb"""charset\s*=\s*["']?([A-Za-z0-9_.:-]+)""", re.I)

COLUMNS = (
    "warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
    "source_digest string, block_digest string, content string"
)


def digest(data: bytes) -> str:
    """Labelled SHA-1 in base 32, the usual form in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(record_id: str | None, kind: str, block: bytes) -> str:
    """Id of a derived record; without a source id it follows from the content."""
    name = record_id if record_id is not None else digest(block)
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{name}')}>"


def _unchunk(body: bytes) -> bytes:
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body  # stored already joined
        if size == 0:
            break
        out.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(out)


def split_response(http: bytes) -> tuple[list[str], bytes]:
    """Header lines (status line first) and the decoded body of an HTTP response."""
    head, _, body = http.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n") if head else []
    fields = {k.strip().lower(): v.strip().lower() for k, _, v in (x.partition(":") for x in lines[1:])}
    if "chunked" in fields.get("transfer-encoding", ""):
        body = _unchunk(body)
    try:
        if "gzip" in fields.get("content-encoding", ""):
            body = gzip.decompress(body)
        elif "deflate" in fields.get("content-encoding", ""):
            body = zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass  # stored already decoded
    return lines, body


def page_text(html: str) -> str:
    """Title and visible text of a page, one line per block element."""
    title = TITLE.search(html)
    shown = TAG.sub("", BLOCK.sub("\n", HIDDEN.sub("\n", html)))
    lines = [" ".join(x.split()) for x in unescape((title[1] if title else "") + "\n" + shown).split("\n")]
    return "\n".join(x for x in lines if x)


def _derive(record_id: str | None, uri: str | None, date: str | None, http: bytes | None) -> Iterator[tuple]:
    http = http or b""
    headers, body = split_response(http)
    named = CHARSET.search("\n".join(headers).encode("latin-1")) or CHARSET.search(body[:4096])
    charset = named[1].decode() if named else "utf-8"
    try:
        html = body.decode(charset, "replace")
    except LookupError:
        charset, html = "utf-8", body.decode("utf-8", "replace")
    source = digest(http)
    links = [unescape(a or b or c) for a, b, c in LINK.findall(html)]
    fields = [("source-digest", source), ("charset", charset), *(("source-header", h) for h in headers), *(("outlink", x) for x in links)]
    metadata = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields)
    for kind, mime, content in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain", page_text(html))):
        block = content.encode("utf-8", "replace")
        yield kind, derived_id(record_id, kind, block), record_id, uri, date, mime, source, digest(block), block.decode()


def derive_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two derived records per response; the ``keep`` columns are carried along."""
    source = responses.select(
        *[responses[c].alias(f"keep_{i}") for i, c in enumerate(keep)], *[responses[c] for c in ("record_id", "target_uri", "date", "http")]
    )
    kept = source.schema.fields[: len(keep)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.name for f in kept] + [c.split()[0] for c in COLUMNS.split(", ")]
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            rows = [(*row[: len(kept)], *record) for row in batch.itertuples(index=False, name=None) for record in _derive(*row[len(kept) :])]
            yield pd.DataFrame(rows, columns=names)

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kept] + [COLUMNS])
    return source.mapInPandas(run, schema).withColumnsRenamed({f"keep_{i}": c for i, c in enumerate(keep)})


def warc_text(records: DataFrame) -> Column:
    """Header and content of a record; the blank lines after it are the writer's."""

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    r = records
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", r["warc_type"]),
        line("WARC-Record-ID", r["record_id"]),
        line("WARC-Refers-To", r["refers_to"]),
        line("WARC-Target-URI", r["target_uri"]),
        line("WARC-Date", r["date"]),
        line("WARC-Block-Digest", r["block_digest"]),
        line("Content-Type", r["content_type"]),
        line("Content-Length", F.octet_length(r["content"]).cast("string")),
        F.lit("\r\n"),
        r["content"],
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one per partition.

    All derived records are UTF-8 text, so Spark's text writer with the record
    end as line end gives valid files on any file system, and its commit keeps
    failed tasks from leaving half files.
    """
    records.select(warc_text(records).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
