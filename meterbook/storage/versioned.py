"""Versioned Parquet tables that store the ledgers and streaming job state.

These tables are read, modified and written back, so an interruption must never leave a partial
update. Each commit writes new Parquet directories and then publishes a small numbered manifest
listing the directories that make up the table. Until the manifest exists, readers see the previous
version; older versions stay readable. A table supports only one writer at a time.
"""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from meterbook.errors import MissingInputError
from meterbook.storage.locations import Location, time_stamp
from meterbook.storage.scratch import sortable_splits

DEFAULT_BUCKETS = 8
_UNPARTITIONED = "all"


class VersionedTable:
    """An optionally partitioned table with atomic commits.

    It can be partitioned by ``invoice_month``, by a hash of the ``bucket_by`` column, or both.
    Partitions are named like "2024-01", "7" or "2024-01.7"; a month alone selects all its buckets.

    Each version has a writer-defined ``label``, such as the closed month or the micro-batch ID,
    which a restarted job uses to determine where to resume.
    """

    def __init__(
        self,
        folder: Location,
        by_month: bool = False,
        bucket_by: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.folder = folder
        keys = ["invoice_month"] if by_month else []
        keys += [f"string(pmod(xxhash64({bucket_by}), {buckets}))"] if bucket_by else []
        self._part = f"concat_ws('.', {', '.join(keys)})" if keys else None
        self._latest_seen = 0

    def latest_version(self) -> int:
        """Return the latest committed version number (starting at 1), or 0 if there is none."""
        while self._version_file(self._latest_seen + 1).exists():
            self._latest_seen += 1
        return self._latest_seen

    def exists(self) -> bool:
        return self.latest_version() > 0

    def label(self) -> int | str | None:
        """Return the label of the latest version, or None if there is no version."""
        return self._describe()["label"] if self.exists() else None

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition names for ``df``, at most one per month and bucket."""
        return [part for (part,) in df.selectExpr(self._part).distinct().collect()]

    def within(self, df: DataFrame, parts: Iterable[str]) -> DataFrame:
        """Filter ``df`` to the partitions in ``parts``, named as by ``parts_of``."""
        return df.where(expr(self._part).isin(*parts))

    def read(
        self, parts: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read ``version`` (default: latest), optionally pruned to the partitions in ``parts``."""
        manifest = self._describe(version)
        stored = manifest["parts"]
        selected = _match_partitions(manifest["parts"], parts)
        paths = [
            (self.folder / path).path
            for part in sorted(selected)
            for path in stored[part]
        ]
        spark = self.folder.spark
        schema = StructType.fromJson(manifest["schema"])
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        label: int | str | None,
        parts: Iterable[str] | None = None,
        regroup: bool = True,
    ) -> None:
        """Drop the partitions in ``parts`` (default: all) and add ``df`` in a single commit.

        If ``regroup`` is false, there is no shuffle and each task writes one file for each table
        partition in its data.
        """
        latest, part_paths = self.latest_version(), {}
        if latest and parts is not None:
            previous = self._describe(latest)
            if previous.get("split", self._part) != self._part:
                raise ValueError(
                    f"{self.folder} is split by {previous['split']}, not {self._part}"
                )
            dropped = _match_partitions(previous["parts"], parts)
            part_paths = {
                part: paths
                for part, paths in previous["parts"].items()
                if part not in dropped
            }
        for part, path in self._write(df, regroup).items():
            part_paths.setdefault(part, []).append(path)
        schema = df.schema.jsonValue()
        manifest = {
            "label": label,
            "schema": schema,
            "split": self._part,
            "parts": part_paths,
        }
        temp_file = self.folder / "versions" / f"{time_stamp()}.draft"
        temp_file.write_text(json.dumps(manifest, indent=1))
        temp_file.move_to(self._version_file(latest + 1))

    def append(self, df: DataFrame, label: int | str, regroup: bool = True) -> None:
        """Append ``df`` as a new version without rewriting existing data."""
        self.replace(df, label, parts=(), regroup=regroup)

    def _write(self, df: DataFrame, regroup: bool) -> dict[str, str]:
        path = f"data/{time_stamp()}"
        target = self.folder / path
        if self._part is None:
            df.write.parquet(target.path)
            return {_UNPARTITIONED: path}
        keyed_df = df.withColumn("_part", expr(self._part))
        writer = (keyed_df.hint("rebalance", "_part") if regroup else keyed_df).write
        with sortable_splits(df.sparkSession, not regroup):
            writer.partitionBy("_part").parquet(target.path, compression="zstd")
        partition_dirs = [name for name in target.names() if name.startswith("_part=")]
        return {
            name.removeprefix("_part="): f"{path}/{name}" for name in partition_dirs
        }

    def _version_file(self, version: int) -> Location:
        return self.folder / "versions" / f"{version:010d}.json"

    def _describe(self, version: int | None = None) -> dict:
        manifest_file = self._version_file(version or self.latest_version())
        if not manifest_file.exists():
            raise MissingInputError(f"no such table version: {manifest_file}")
        return json.loads(manifest_file.read_text())


def _match_partitions(stored: Iterable[str], parts: Iterable[str] | None) -> set[str]:
    """Return the ``stored`` partitions matching ``parts`` by name or month, or all if None."""
    if parts is None:
        return set(stored)
    requested = set(parts)
    return {part for part in stored if {part, part.partition(".")[0]} & requested}
