"""Tests for WARC I/O and the content-addressed archive. All pages and records here are synthetic."""

import gzip
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterbook.llm.archive import Archive
from meterbook.llm.queries import archived_pages
from meterbook.llm.warc import index_records, read_warc, write_warc
from meterbook.session import session_settings
from meterbook.storage.locations import Location
from tests.llm.brute_force import sha256
from tests.llm.support import TINY_BATCHES, sample_rows, with_clashing_columns
from tests.support import make_df, collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "head binary, payload binary"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_index_rows(pages):
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), sha256(payload), *type_and_ref))
    return rows


def make_external_record(record_id, payload):
    header = b"WARC/1.0\r\nwarc-type:  resource\r\nX-Note: \xff%d\r\ncontent-length: %d\r\n\r\n"
    return header % (record_id, len(payload)), payload


def test_warc_round_trip_stores_duplicates_as_revisits(spark, out):
    bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n\r\n" * 9,
        "long\n" * 200_000,
    ]
    pages = [
        (20 - i, f"http://a.example/{i}", body) for i, body in enumerate(bodies * 2)
    ]
    pages += [
        (30, None, bodies[3]),
        (31, "http://b.example/\r\nWARC-Type: x", "y"),
        pages[9],
    ]
    archive = Archive(out / "archive")
    archive.add_pages(with_clashing_columns(make_df(spark, PAGE_SCHEMA, pages)))
    write_warc(archive.records(), out / "warc")

    records_df = read_warc(out / "warc")
    assert collect_sorted(records_df) == collect_sorted(archive.records())
    index_df = index_records(records_df)
    assert collect_sorted(index_df, *INDEX_COLUMNS) == expected_index_rows(pages)
    urls = collect_sorted(index_df.where("page_id >= 30"), "url")
    assert urls == ["about:blank", "http://b.example/%0D%0AWARC-Type:%20x"]
    distinct_payloads = sorted({(html or "").encode() for _, _, html in pages})
    assert collect_sorted(archive.table("payloads"), "payload") == distinct_payloads


def test_external_records_are_rebuilt_exactly_from_deduplicated_payloads(
    spark, tmp_path, out
):
    rng = random.Random(1)
    payloads = [
        bytes(rng.choices(b"\r\n\x00\xff\xefa", k=rng.randrange(300)))
        for _ in range(20)
    ]
    records = [
        make_external_record(record_id, rng.choice(payloads))
        for record_id in range(100)
    ]
    archive = Archive(out)
    for name, batch in (("first", records[:60]), ("second", records[60:])):
        (tmp_path / name).mkdir()
        members = (
            gzip.compress(header + payload + b"\r\n\r\n") for header, payload in batch
        )
        (tmp_path / name / "crawl.warc.gz").write_bytes(b"".join(members))
        with session_settings(spark, TINY_BATCHES):
            archive.add_records(read_warc(Location(spark, tmp_path / name)))
    assert collect_sorted(archive.records()) == sorted(records)
    assert archive.table("payloads").count() == len({payload for _, payload in records})


def test_each_record_is_a_separate_gzip_member(spark, out):
    payloads = [b"", b"\0\0", bytes(range(256)), b"long\n" * 2**22, b"last"]
    records = [
        make_external_record(record_id, payload)
        for record_id, payload in enumerate(payloads)
    ]
    write_warc(make_df(spark, RECORD_SCHEMA, records).coalesce(1), out)

    (file,) = Path(out.path).glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [*filter(None, members)] == [
        header + payload + b"\r\n\r\n" for header, payload in records
    ]
    assert collect_sorted(read_warc(out)) == records


def test_detects_corrupt_payload(spark, out):
    archive = Archive(out)
    archive.add_records(
        make_df(spark, RECORD_SCHEMA, [make_external_record(1, b"true")])
    )
    for file in Path(out.path).glob("*/payloads/**/*.parquet"):
        table = pq.ParquetFile(file).read()
        corrupt_payloads = pa.array([b"fake"] * len(table), "binary")
        pq.write_table(table.set_column(1, "payload", corrupt_payloads), file)
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive.records().collect()


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"".join(make_external_record(1, b"abc"))[:-1])
    )
    with pytest.raises(Exception, match="ends inside the record"):
        read_warc(Location(spark, tmp_path)).collect()


def test_handles_failed_write_empty_input_and_nulls(spark, out):
    archive = Archive(out / "archive")
    failing_df = spark.range(1).selectExpr(
        "binary(raise_error('stop ' || id)) head", "X'01' payload"
    )
    with pytest.raises(Exception, match="stop 0"):
        archive.add_records(failing_df)
    assert archive.table("payloads").collect() == archive.records().collect() == []

    archive.add_pages(make_df(spark, PAGE_SCHEMA, []))
    write_warc(archive.records(), out / "warc")
    assert index_records(read_warc(out / "warc")).collect() == []

    archive.add_pages(
        make_df(spark, PAGE_SCHEMA, [(None, None, "x" * 100), (7, None, "x" * 100)])
    )
    actual = collect_sorted(
        index_records(archive.records()), "page_id", "record_type", "refers_to"
    )
    assert actual == [(None, "revisit", 7), (7, "response", None)]
    archive.add_records(make_df(spark, RECORD_SCHEMA, [(None, None)]))
    assert collect_sorted(archive.records())[0] == (b"", b"")


def test_archived_pages_matches_expected_index_on_sample_data(spark, data_dir):
    pages = sample_rows(data_dir, "pages", "page_id", "url", "html")
    assert collect_sorted(archived_pages(spark, data_dir)) == expected_index_rows(pages)
