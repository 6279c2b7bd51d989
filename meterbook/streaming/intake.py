"""Streaming jobs that ingest the usage data delivered by services."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, session_window

from meterbook.functions.money import sum_columns
from meterbook.functions.months import Months, is_late
from meterbook.operators.joins import absent_from
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.schemas import CONTENT_COLUMNS, TABLES
from meterbook.session import run_concurrently
from meterbook.sources.service_files import (
    Delivery,
    identify_uploads,
    get_latest_uploads,
)
from meterbook.storage.locations import Location
from meterbook.storage.scratch import materialize
from meterbook.storage.versioned import VersionedTable
from meterbook.streaming.job import StreamJob, has_batch, union_with_stored

SESSION_GAP_MINUTES = 30


def _usage_totals(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        expr("count(*) AS line_count"),
        expr("coalesce(sum(su_hours), 0) AS su_hours"),
        *sum_columns("cost"),
    )


class FileIngest(StreamJob):
    """Syncs the ``usage`` and ``quarantine`` tables with the latest upload of each service file.

    The latest upload for each path is tracked even if it was rejected or empty, so an older upload
    that arrives out of order has no effect.
    """

    source = "usage_files"
    arrival = "uploaded_at"
    columns = tuple(TABLES["usage_files"])

    def __init__(self, folder: Location, policy: Policy = DEFAULT_POLICY):
        super().__init__(folder)
        self.policy = policy
        self.usage = VersionedTable(folder / "usage", by_month=True)
        self.quarantine = VersionedTable(folder / "quarantine", by_month=True)

    def prepare(self, df: DataFrame) -> DataFrame:
        return identify_uploads(df, self.policy).where("service IS NOT NULL")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        # Each use rescans the whole batch, including the CSV text, so materialize the metadata once.
        metadata = materialize(batch.drop("csv_text"))
        months = Months.of(metadata)
        latest = materialize(
            get_latest_uploads(union_with_stored(metadata, self.table, months))
        )
        updated_files = latest.join(metadata, "upload_id", "left_semi")
        new_uploads = batch.join(updated_files, "upload_id", "left_semi")
        delivery = Delivery.of_uploads(
            new_uploads, self.policy, numbered=False
        ).stored()

        def overwrite_by_path(table: VersionedTable, df: DataFrame) -> None:
            if has_batch(table, batch_id):
                return
            if table.exists():
                existing = table.read(months.names)
                df = df.unionByName(absent_from(existing, updated_files, "file_path"))
            table.replace(df, batch_id, months.names)

        run_concurrently(
            self.spark,
            lambda: overwrite_by_path(self.usage, delivery.usage),
            lambda: overwrite_by_path(self.quarantine, delivery.quarantine),
        )
        self.table.replace(
            identify_uploads(latest, self.policy), batch_id, months.names
        )

    def result(self) -> DataFrame:
        """Return usage totals for each loaded file."""
        keys = ["file_path", "upload_id", "invoice_month", "service"]
        return _usage_totals(self.usage.read(), *keys)


class Deduplication(StreamJob):
    """Appends each distinct usage line once, dropping duplicates no matter how late they arrive.

    The state store keeps a 32-byte digest per line, on executor disk rather than on the heap.
    """

    columns = tuple(TABLES["usage_lines"])
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def prepare(self, df: DataFrame) -> DataFrame:
        digest = (
            f"unhex(sha2(to_json(struct({', '.join(CONTENT_COLUMNS)})), 256)) AS digest"
        )
        return df.selectExpr("*", digest).dropDuplicates(["digest"]).drop("digest")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def result(self) -> DataFrame:
        """Return totals of the deduplicated lines by month and service."""
        return _usage_totals(self.table.read(), "invoice_month", "service")


class DeliverySessions(StreamJob):
    """Sessionizes deliveries by service and month, ending a session after an inactivity gap.

    Each batch is sessionized on its own, then merged with the stored sessions for its months.
    """

    columns = ("invoice_month", "service", "delivered_at", "cost")
    # Key cardinality is low, so each task must merge sessions locally before the shuffle.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(self, folder: Location, quiet_minutes: int = SESSION_GAP_MINUTES):
        super().__init__(folder)
        self.quiet_minutes = quiet_minutes

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["invoice_month", "service"]
        gap = f"{self.quiet_minutes} minutes"
        agg_exprs = [
            expr("min(first_delivered) AS first_delivered"),
            expr("max(last_delivered) AS last_delivered"),
            expr("sum(line_count) AS line_count"),
            expr("sum(late_lines) AS late_lines"),
            *sum_columns("cost"),
        ]
        lines = batch.withColumns(
            {
                **dict.fromkeys(
                    ["first_delivered", "last_delivered"], col("delivered_at")
                ),
                "line_count": lit(1),
                "late_lines": is_late().cast("int"),
            }
        )
        sessions = lines.groupBy(*keys, session_window("delivered_at", gap)).agg(
            *agg_exprs
        )
        months = Months.of(batch)

        # Sessions are at least one gap apart, so their count is bounded by time, not data volume.
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_delivered"
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        previous_end = f"max(last_delivered) OVER ({window_spec} {preceding_frame})"
        merged = (
            union_with_stored(sessions.drop("session_window"), self.table, months)
            .selectExpr(
                "*", f"first_delivered > {previous_end} + INTERVAL {gap} AS starts_anew"
            )
            .selectExpr(
                "*", f"count_if(starts_anew) OVER ({window_spec}) AS session_no"
            )
            .groupBy(*keys, "session_no")
            .agg(*agg_exprs)
        )
        self.table.replace(merged.drop("session_no"), batch_id, months.names)
