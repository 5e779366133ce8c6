"""WARC derivatives: linked metadata and plain-text conversion records for captured pages."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.llm.html import blocks
from plankset.llm.tables import read

TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LINKS = re.compile(r"""<a\b[^>]*?\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
FIELDS = "record_id string, warc_type string, refers_to string, headers string, content string"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _identifier(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def _record(kind: str, source: dict, content: str, content_type: str, created: str) -> dict:
    body = content.encode("utf-8", "replace")
    own = _identifier(kind, source["record_id"])
    headers = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source["record_id"], "WARC-Date": created,
               **source["headers"], "WARC-Block-Digest": digest(body), "Content-Type": content_type, "Content-Length": len(body)}
    return {"record_id": own, "warc_type": kind, "refers_to": source["record_id"], "content": content,
            "headers": "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items())}


def derive(source: dict, html: str, created: str) -> list[dict]:
    """The metadata and conversion records of one response."""
    one_line = lambda text: " ".join(unescape(text).split())
    fields = [("source-payload-digest", digest(html.encode("utf-8", "replace"))), ("source-length", len(html.encode("utf-8", "replace")))]
    if title := TITLE.search(html):
        fields.append(("title", one_line(title[1])))
    fields += [("outlink", one_line("".join(link))) for link in LINKS.findall(html)]
    return [_record("metadata", source, "".join(f"{k}: {v}\r\n" for k, v in fields), "application/warc-fields", created),
            _record("conversion", source, "\n".join(b.text for b in blocks(html)), "text/plain; charset=utf-8", created)]


def derivatives(responses: DataFrame, created: str | None = None) -> DataFrame:
    """Two WARC records for each of ``responses`` (``page_id``, ``url``, ``html``, perhaps ``record_id``).

    Returns ``page_id, record_id, warc_type, refers_to, headers, content``. The metadata record
    lists the source's payload digest and length, its title and its links; the conversion record
    holds all of the page's visible text, a block to a line. Both refer to the response's
    ``record_id``, or to one made from its address and content, and keep its address as header.
    ``created`` is the records' date, by default now. Null html counts as an empty page.
    """
    created = created or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = [c for c in ("page_id", "url", "html", "record_id") if c in responses.columns]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), *((f.split()[0], pa.string()) for f in FIELDS.split(", "))])
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                html, url = page["html"] or "", "%20".join((page["url"] or "").split())
                source = {"record_id": page.get("record_id") or _identifier("response", url, digest(html.encode("utf-8", "replace"))),
                          "headers": {"WARC-Target-URI": url} if url else {}}
                rows += [{"page_id": page["page_id"], **record} for record in derive(source, html, created)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return responses.select(*columns).mapInArrow(convert, f"page_id long, {FIELDS}")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files below the new folder ``path``, one for each partition."""
    records.select(F.concat("headers", F.lit("\r\n"), "content")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def page_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """The derived records of the ``pages`` table."""
    return derivatives(read(spark, root, "pages", "page_id", "url", "html"))
