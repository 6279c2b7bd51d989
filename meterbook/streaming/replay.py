"""Backfill a streaming job's state by replaying a table of historical data."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from meterbook.schemas import TABLES
from meterbook.session import run_concurrently
from meterbook.storage.locations import Location, time_stamp
from meterbook.storage.scratch import materialize
from meterbook.streaming.job import StreamJob

BATCHES = 3


def _write_batches_by_arrival(
    df: DataFrame, arrival_col: str, batches: int, target: Location
) -> None:
    """Write ``df`` to ``batches`` subdirectories of similar size, ordered by arrival time."""
    spark, timestamp = df.sparkSession, time_stamp()
    fractions = ", ".join(f"{(index + 1) / batches}D" for index in range(batches))
    quantiles = (
        f"approx_percentile(unix_micros({arrival_col}), array({fractions}), 100)"
    )
    boundaries, row_count = df.selectExpr(quantiles, "count(*)").first()
    boundaries = sorted(set(boundaries or []))[:-1]
    predicates = [
        f"{arrival_col} <= timestamp_micros({boundary})" for boundary in boundaries
    ]
    # Aim for one file per core in each batch, while avoiding small files.
    rows_per_file = max(
        row_count // (batches * spark.sparkContext.defaultParallelism), 20_000
    )

    def write_batch(index: int, lower: str, upper: str) -> None:
        writer = df.where(f"NOT ({lower}) AND {upper}").write.option(
            "compression", "zstd"
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{target}/{timestamp}-{index:06d}"
        )

    ranges = pairwise(["false", *predicates, "true"])
    run_concurrently(
        spark,
        *(partial(write_batch, index, *bounds) for index, bounds in enumerate(ranges)),
    )


def replay(
    history: DataFrame,
    job: StreamJob,
    batches: int = BATCHES,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``job`` on the unprocessed rows of ``history`` in arrival order and return its result.

    The job stops after each batch and resumes from its checkpoint for the next. An interrupted
    replay resumes where it left off when rerun. ``partitions`` is passed to ``job.start``.
    """
    pending_dir = job.folder / "waiting"
    source_dir = job.folder / "feed"

    def process_pending_batches() -> None:
        for run_id in pending_dir.names():
            for batch_name in (pending_dir / run_id).names():
                (pending_dir / run_id / batch_name).move_to(source_dir / batch_name)
                job.start(source_dir, partitions=partitions).awaitTermination()

    id_col = next(iter(TABLES[job.source]))
    unprocessed = history.select(*dict.fromkeys([*job.columns, job.arrival, id_col]))
    if source_dir.exists():
        job.start(source_dir, partitions=partitions).awaitTermination()
    process_pending_batches()
    if source_dir.exists():
        processed = job.spark.read.schema(unprocessed.schema).parquet(
            source_dir.path, recursiveFileLookup=True
        )
        unprocessed = materialize(unprocessed.join(processed, id_col, "left_anti"))
    if not source_dir.exists() or not unprocessed.isEmpty():
        timestamp = time_stamp()
        _write_batches_by_arrival(
            unprocessed, job.arrival, batches, job.folder / f"cutting-{timestamp}"
        )
        (job.folder / f"cutting-{timestamp}").move_to(pending_dir / timestamp)
        process_pending_batches()
    return job.result()
