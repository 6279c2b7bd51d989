"""A content-addressed archive of WARC records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, sha2, when

from meterbook.llm.frames import SHUFFLE_CLEANUP_CONF, encode_utf8
from meterbook.llm.warc import build_record_headers
from meterbook.operators.joins import lookup_join
from meterbook.session import session_settings
from meterbook.storage.locations import Location, time_stamp

_TABLE_SCHEMAS = {
    "heads": "head binary, digest string",
    "payloads": "digest string, payload binary",
}
_COMPLETE = "_COMPLETE"


class Archive:
    """Stores deduplicated payloads keyed by SHA-256, with verbatim headers in a separate table.

    Each batch is a directory holding both tables and is visible only once its commit marker exists,
    so failed writes are safe to retry. Concurrent writers are not supported. Payloads are
    deduplicated by content, not by digest alone, and digests are verified when records are read.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def add_records(self, records: DataFrame) -> None:
        """Append (head, payload) records, including duplicates. Nulls are stored as empty bytes."""
        records = records.selectExpr(
            "nvl(head, X'') AS head", "nvl(payload, X'') AS payload"
        )
        self._add(records.select("head", _payload_digest()), records.select("payload"))

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
    ) -> None:
        """Append one record per page (see ``build_record_headers``). Extra columns are ignored."""
        headers = build_record_headers(pages, captured_at, min_revisit_bytes)
        self._add(headers, pages.select(encode_utf8("html").alias("payload")))

    def records(self) -> DataFrame:
        """Return all (head, payload) records as added. Missing or corrupt payloads fail the job."""
        headers = self.table("heads")
        joined = lookup_join(
            headers.where("digest IS NOT NULL"), self.table("payloads"), ["digest"]
        )
        integrity_error = raise_error(
            concat(lit("missing or damaged payload "), "digest")
        )
        verified = when(_payload_digest() == col("digest"), col("payload")).otherwise(
            integrity_error
        )
        header_only = headers.where("digest IS NULL").selectExpr(
            "head", "X'' AS payload"
        )
        return joined.select("head", verified.alias("payload")).union(header_only)

    def table(self, name: str) -> DataFrame:
        """Read ``heads`` (head, digest) or ``payloads`` (digest, payload). Both start out empty."""
        paths = [(batch_dir / name).path for batch_dir in self._additions()]
        return self.folder.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(*paths)

    def _additions(self) -> list[Location]:
        batch_dirs = [self.folder / name for name in self.folder.names()]
        return [
            batch_dir for batch_dir in batch_dirs if (batch_dir / _COMPLETE).exists()
        ]

    def _add(self, headers: DataFrame, payloads: DataFrame) -> None:
        spark = self.folder.spark
        batch_dir = self.folder / time_stamp()
        new_payloads = payloads.select(_payload_digest(), "payload").distinct()
        existing = self.table("payloads")
        if self._additions():
            new_payloads = new_payloads.join(
                existing, ["digest", "payload"], "left_anti"
            )
        with session_settings(spark, SHUFFLE_CLEANUP_CONF):
            new_payloads.write.parquet(
                (batch_dir / "payloads").path, compression="zstd"
            )
            headers.write.parquet((batch_dir / "heads").path, compression="zstd")
        written = spark.read.schema(_TABLE_SCHEMAS["payloads"]).parquet(
            (batch_dir / "payloads").path
        )
        if (
            collision := existing.union(written)
            .groupBy("digest")
            .count()
            .where("count > 1")
            .first()
        ):
            raise ValueError(f"different payloads claim the digest {collision.digest}")
        (batch_dir / _COMPLETE).write_text("")


def _payload_digest() -> Column:
    return sha2("payload", 256).alias("digest")
