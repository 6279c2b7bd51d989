"""Shared logic for streaming jobs: the file source, checkpointing and exactly-once writes.

Usage can arrive weeks late and still counts toward its invoice month, so no watermark could safely
evict a month's totals. Most jobs therefore keep their state in their own result table, partitioned
by month or account, and each batch rewrites only the affected partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.months import Months
from meterbook.schemas import TABLES, ddl
from meterbook.session import session_settings
from meterbook.storage.locations import Location
from meterbook.storage.scratch import scratch_scope
from meterbook.storage.versioned import DEFAULT_BUCKETS, VersionedTable


def has_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether ``table`` has committed this batch, which Spark may replay on restart."""
    last_batch_id = table.label()
    return last_batch_id is not None and last_batch_id >= batch_id


def union_with_stored(
    df: DataFrame, table: VersionedTable, months: Months
) -> DataFrame:
    """Union ``df`` with the same columns of the rows stored in ``table`` for ``months``."""
    if not table.exists():
        return df
    return df.unionByName(table.read(months.names).select(*df.columns))


class StreamJob(ABC):
    """A job that merges a Parquet file stream into ``table``, storing all its state in ``folder``.

    Attributes:
        source: Name of the input table being streamed.
        arrival: Arrival timestamp column of the input table.
        columns: Input columns that the job reads.
        by_month: Whether ``table`` is partitioned by month.
        bucket_by: Optional column used to hash-partition ``table`` into ``buckets``. More buckets
            make small batches cheaper. The bucket count cannot be changed later.
    """

    source = "usage_lines"
    arrival = "delivered_at"
    columns: Sequence[str]
    by_month = True
    bucket_by: str | None = None
    settings: Mapping[str, str] = {}

    def __init__(self, folder: Location, buckets: int = DEFAULT_BUCKETS):
        self.spark = folder.spark
        self.folder = folder
        self.table = VersionedTable(
            folder / "table", self.by_month, self.bucket_by, buckets
        )

    def start(
        self,
        source_dir: Location,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Stream files recursively from ``source_dir``, resuming from the checkpoint if it exists.

        If ``every`` is a trigger interval such as ``"5 minutes"``, the job keeps running. Otherwise
        it processes the available data and stops. ``partitions`` overrides the session's shuffle
        partition count, which is fixed at the first start for jobs with streaming state.
        """
        reader = self.spark.readStream.schema(ddl(TABLES[self.source]))
        stream_df = reader.option("recursiveFileLookup", "true").parquet(
            source_dir.path
        )
        writer = (
            self.prepare(stream_df.select(*self.columns))
            .writeStream.option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._take_batch)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": partitions} if partitions else {}
        )
        with session_settings(self.spark, {**self.settings, **shuffle_conf}):
            return writer.start()

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, if any."""
        return df

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The last step must commit to ``table`` with label ``batch_id``."""

    def result(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def accumulate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
        months: Months,
        batch_id: int,
    ) -> None:
        """Upsert ``df`` into the table, aggregating rows with the same key using ``agg_exprs``."""
        merged = (
            union_with_stored(df, self.table, months).groupBy(*keys).agg(*agg_exprs)
        )
        self.table.replace(merged, batch_id, months.names)

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.table, batch_id):
            # Stateful operators only commit their state once their output has been consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self.merge(batch, batch_id)
