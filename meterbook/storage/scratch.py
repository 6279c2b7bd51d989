"""Intermediate tables in the cluster's shared checkpoint directory.

They truncate lineage, survive executor loss, and give the optimizer accurate size statistics for
join planning. Each is stored in a directory created by this module, and only those directories are
ever deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterbook.errors import BillingError
from meterbook.session import releasing_shuffles, session_settings
from meterbook.storage.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Stored lines expand about 20x when read, and a task should sort its partition without spilling.
SORTABLE_SPLITS = {"spark.sql.files.maxPartitionBytes": "32m"}


class _ScratchFolder(Location):
    """A uniquely named temporary directory, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{_shared_folder(spark)}/meterbook-{uuid.uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


_scoped_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to Hadoop's temp directory in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise BillingError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


def scratch_folder(spark: SparkSession) -> Location:
    """Create an empty scratch directory that all executors can access."""
    folder = _ScratchFolder(spark)
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Required for long-running jobs."""
    created_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return a job's output location: ``out_dir``, or a scratch directory for a trial run."""
    return scratch_folder(spark) if out_dir is None else Location(spark, out_dir)


def persistent_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return ``out_dir``, defaulting to a new shared directory that outlives the application."""
    return Location(
        spark, out_dir or f"{_shared_folder(spark)}/meterbook-kept-{uuid.uuid4().hex}"
    )


@contextmanager
def sortable_splits(spark: SparkSession, wanted: bool = True) -> Iterator[None]:
    """If ``wanted``, limit input splits in the block to a size that a task can sort in memory."""
    with session_settings(spark, SORTABLE_SPLITS if wanted else {}):
        yield


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    To keep the result beyond the current ``scratch_scope``, pass a ``folder`` created before it.
    """
    spark = df.sparkSession
    table = (folder or scratch_folder(spark)) / "rows"
    with releasing_shuffles(spark):
        df.write.parquet(table.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(table.path)
