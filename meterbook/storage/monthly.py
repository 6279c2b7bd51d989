"""Plain Parquet tables partitioned by month, readable by any tool, with per-partition overwrite.

Data is written to a staging directory and then promoted one partition at a time, so a failed job
never leaves a partially written month. Overwritten data is archived under ``_replaced``. Readers
skip directories whose names start with an underscore.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterbook.errors import MissingInputError
from meterbook.functions.months import Months
from meterbook.session import releasing_shuffles
from meterbook.storage.locations import Location, time_stamp
from meterbook.storage.scratch import sortable_splits


class Staging:
    """Staging area for a single overwrite of selected subdirectories of ``root``."""

    def __init__(self, root: Location):
        self.root = root
        self.stamp = time_stamp()
        self.folder = root / "_staging" / self.stamp

    def promote(self, staged: str, target: str) -> None:
        """Replace the root's ``target`` with ``staged``, or with an empty directory if absent."""
        source = self.folder / staged
        destination = self.root / target
        if not source.exists():
            source.make_folder()
        if destination.exists():
            destination.move_to(self.root / "_replaced" / self.stamp / target)
        source.move_to(destination)


def month_folder(month: str) -> str:
    """Return the partition directory name for ``month``."""
    return f"invoice_month={month}"


def replace_months(
    df: DataFrame,
    table: Location,
    months: Months,
    sort_by: Sequence[str] = (),
    range_partition: bool = False,
    regroup: bool = True,
) -> DataFrame:
    """Overwrite the ``months`` partitions of ``table`` with ``df`` and read them back.

    A month without rows becomes an empty partition; other partitions are untouched. ``sort_by``
    sorts rows within each file, enabling data skipping for filters on those columns. With
    ``range_partition``, rows are also sorted across files, so filters can skip whole files.
    Multi-month writes are rebalanced so that each task does not write a small file per month.
    ``regroup=False`` skips the shuffle, which suits large materialized or range-partitioned inputs.
    """
    staging, partitioned = Staging(table), df
    if regroup and range_partition:
        partitioned = df.repartitionByRange("invoice_month", *sort_by)
    elif regroup and len(months.names) > 1:
        partitioned = df.hint("rebalance", "invoice_month")
    writer = partitioned.sortWithinPartitions("invoice_month", *sort_by).write
    with releasing_shuffles(df.sparkSession), sortable_splits(
        df.sparkSession, not regroup
    ):
        writer.partitionBy("invoice_month").parquet(staging.folder.path)
    for month in months.names:
        staging.promote(month_folder(month), month_folder(month))
    return read_months(table, months, df.schema)


def stored_months(table: Location) -> Months:
    """Return the months that have a partition in ``table``."""
    if not table.exists():
        raise MissingInputError(f"there is no table at {table}")
    prefix = month_folder("")
    return Months(
        tuple(name[len(prefix) :] for name in table.names() if name.startswith(prefix))
    )


def read_months(
    table: Location, months: Months, schema: StructType | None = None
) -> DataFrame:
    """Read only the partitions for ``months``, inferring the schema if none is given."""
    if not months.names:
        return table.spark.createDataFrame([], schema)
    partition_paths = [(table / month_folder(month)).path for month in months.names]
    df = table.spark.read.load(partition_paths, "parquet", schema, basePath=table.path)
    return df.select(*(f"`{name}`" for name in (schema or df.schema).names))
