"""Build, read and write WARC 1.1 records.

A record is a row with binary ``head`` and ``payload`` columns. The head holds the raw bytes before
the payload: the WARC headers and, for an HTTP message, its status line and headers.
"""

import gzip
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

from meterbook.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    make_batched_udf,
    stored,
    encode_utf8,
)
from meterbook.operators.joins import lookup_join
from meterbook.session import session_settings
from meterbook.storage.locations import Location

BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def build_record_headers(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build the record ``head`` and payload ``digest`` for each page (page_id, url, html).

    Among pages with an identical payload of at least ``min_revisit_bytes``, the smallest id becomes
    the response record. The rest become revisit records, which have no payload and a null digest.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and whitespace in URLs is
    escaped. Null ids are omitted from the record and sort last. Duplicate rows produce identical
    records.
    """
    captures = stored(
        pages.select(
            "page_id",
            coalesce("url", lit("about:blank")).alias("url"),
            sha2(encode_utf8("html"), 256).alias("digest"),
            length(encode_utf8("html")).alias("size"),
        ).withColumn("id", md5(concat_ws(" ", "page_id", "digest", "url")))
    )
    originals = captures.where(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = originals.agg(
        expr("min(struct(page_id IS NULL, page_id, id, url)) AS original")
    )

    is_revisit = coalesce(col("id") != col("original.id"), lit(False))
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": col("size"),
    }
    http_header = _lines("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _uuid_urn("id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_url("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _uuid_urn("original.id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, _escape_url("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return lookup_join(captures, originals, ["digest"]).select(
        concat(_lines("WARC/1.1", warc_fields), http_header)
        .cast("binary")
        .alias("head"),
        when(~is_revisit, col("digest")).alias("digest"),
    )


def write_warc(records: DataFrame, folder: Location) -> None:
    """Write records as ``.warc.gz`` files, one per task, to a folder that must not already exist.

    Each record is gzipped separately, as the standard recommends, so that readers can seek to it.
    """
    gzip_members = records.select(
        make_batched_udf(_gzip_record, "binary")("head", "payload").cast("string")
    )
    with session_settings(folder.spark, SHUFFLE_CLEANUP_CONF):
        gzip_members.write.text(folder.path, compression="none", lineSep="\0")
    for name in folder.names():
        if name.endswith(".txt"):
            (folder / name).move_to(folder / name.replace(".txt", ".warc.gz"))


def read_warc(folder: Location) -> DataFrame:
    """Read records from a folder's ``.warc.gz`` files, gzipped either per file or per record.

    Each task streams its files, holding only one batch of records in memory. Payloads may contain
    arbitrary bytes. A malformed or truncated file fails the job.
    """
    lines = folder.spark.read.text(
        folder.path, lineSep="\n", pathGlobFilter="*.warc.gz"
    )
    return lines.selectExpr("binary(value)").mapInArrow(
        _parse_records, "head binary, payload binary"
    )


def index_records(records: DataFrame) -> DataFrame:
    """Index records as (page_id, url, record_type, payload_bytes, payload_digest, refers_to).

    Size and SHA-256 are computed from the payload. A revisit uses the payload of the referenced
    record, whose page id is ``refers_to``. All three are null if that record is not in ``records``.
    """
    warc_header = substring_index(col("head").cast("string"), BLANK_LINE, 1)

    def extract_field(name: str) -> Column:
        matches = regexp_extract_all("fields", lit(rf"\r\n(?i:{name}):[ \t]*([^\r]*)"))
        return get(matches, 0)

    entries = stored(
        records.select("payload", warc_header.alias("fields")).select(
            extract_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            extract_field("WARC-Target-URI").alias("url"),
            extract_field("WARC-Type").alias("record_type"),
            extract_field("WARC-Record-ID").alias("id"),
            extract_field("WARC-Refers-To").alias("original"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    record_cols = ["page_id", "url", "record_type"]
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = entries.where(~is_revisit)
    originals = non_revisits.selectExpr(
        "id AS original", *payload_cols, "page_id AS refers_to"
    )
    revisits = entries.where(is_revisit).select(*record_cols, "original")
    revisits = lookup_join(
        revisits, originals.dropDuplicates(["original"]), ["original"]
    )
    return non_revisits.select(*record_cols, *payload_cols).unionByName(
        revisits.drop("original"), True
    )


def _lines(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block: the start line, the non-null fields and a terminating blank line."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat(concat_ws("\r\n", lit(start_line), *lines), lit(BLANK_LINE))


def _uuid_urn(md5_col: str) -> Column:
    """Format an MD5 hash as a name-based UUID URN, so that a retried task writes the same id."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_col, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _escape_url(url_col: str) -> Column:
    escaped = col(url_col)
    for char in " \t\r\n":
        escaped = replace(escaped, lit(char), lit(f"%{ord(char):02X}"))
    return escaped


def _gzip_record(head: bytes | None, payload: bytes | None) -> bytes:
    """Compress a record as a gzip member, omitting the final zero byte.

    The text writer restores that byte as its line separator. It is the most significant byte of the
    record length, so it is nonzero from 16 MiB up, in which case an empty member is appended.
    """
    record = b"".join([head or b"", payload or b"", BLANK_LINE.encode()])
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble the lines of whole files and split them into records by Content-Length."""
    separator = BLANK_LINE.encode()
    buffer = bytearray()
    for batch in batches:
        buffer += b"\n".join([*batch[0].to_pylist(), b""])
        heads, payloads, start = [], [], 0
        while (body_start := buffer.find(separator, start) + len(separator)) >= len(
            separator
        ):
            length_match = _CONTENT_LENGTH_PATTERN.search(buffer, start, body_start)
            if not length_match or not buffer.startswith(b"WARC/", start):
                raise ValueError(
                    f"not a WARC record: {bytes(buffer[start : start + 80])!r}"
                )
            end = body_start + int(length_match[1])
            if len(buffer) < end + len(separator):
                break
            if not buffer.startswith(separator, end):
                raise ValueError(
                    f"wrong length in WARC record {bytes(buffer[start:body_start])!r}"
                )
            if _HTTP_CONTENT_TYPE_PATTERN.search(buffer, start, body_start):
                http_end = buffer.find(separator, body_start, end)
                body_start = end if http_end < 0 else http_end + len(separator)
            heads.append(buffer[start:body_start])
            payloads.append(buffer[body_start:end])
            start = end + len(separator)
        del buffer[:start]
        columns = [pa.array(heads, pa.binary()), pa.array(payloads, pa.binary())]
        yield pa.record_batch(columns, ["head", "payload"])
    if buffer:
        raise ValueError(f"a WARC file ends inside the record {bytes(buffer[:200])!r}")
