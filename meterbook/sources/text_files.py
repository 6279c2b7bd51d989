"""Read text files in parallel, preserving line order and without skipping any file."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr, monotonically_increasing_id

from meterbook.errors import MissingInputError
from meterbook.operators.joins import lookup_join
from meterbook.storage.files import decoded_path
from meterbook.storage.locations import Location
from meterbook.storage.scratch import materialize, scratch_folder

# Separator-delimited segments per chunk: a few hundred kilobytes of typical JSON.
CHUNK_PIECES = 2**14
# By default, Spark starts a task for every 32 files, however small they are.
FILES_PER_TASK = 512
TASKS_PER_CORE = 4


class TextFiles:
    """Reader for a single file, or for all files in a directory (non-recursive).

    Only files ending in ``suffix`` are read. Spark's ``_SUCCESS`` marker is ignored.

    Attributes:
        listing: Each file's ``file_path`` and 1-based ``file_id``, assigned in name order.
        are_json_lines: Whether any file has the JSON Lines extension, ``.jsonl``.
    """

    def __init__(self, location: Location, suffix: str = ""):
        if not location.exists():
            raise MissingInputError(f"{location} does not exist")
        self._spark = location.spark
        self._suffix = suffix
        self._folders = [location.path]
        paths = [
            path for path in location.file_paths() if not path.endswith("/_SUCCESS")
        ]
        cores = self._spark.sparkContext.defaultParallelism
        self._tasks = max(TASKS_PER_CORE * cores, len(paths) // FILES_PER_TASK)
        listing = {
            "file_id": pa.array(range(1, len(paths) + 1), pa.int64()),
            "file_path": pa.array(paths, pa.string()),
            "read_from": pa.array(
                [self._readable(path) for path in paths], pa.string()
            ),
        }
        self._sources = self._spark.createDataFrame(pa.table(listing))
        self.listing = self._sources.drop("read_from")
        self.are_json_lines = any(path.endswith(".jsonl") for path in paths)

    def texts(self) -> DataFrame:
        """Return the ``file_id`` and full ``file_text`` of each file."""
        contents = self._read(wholetext=True).selectExpr(
            f"{decoded_path()} AS read_from", "value"
        )
        joined = self._sources.join(contents, "read_from", "left")
        return joined.selectExpr("file_id", "nvl(value, '') AS file_text")

    def lines(self) -> DataFrame:
        """Return the ``file_id``, 1-based ``line_no`` and ``raw_line`` of each line.

        Large files are read as multiple input splits in parallel. Lines are numbered within each
        split, then offset by the cumulative line count of the preceding splits.
        """
        lines = self._read(lineSep="\n").selectExpr(
            "_metadata.file_path AS address",
            "_metadata.file_block_start AS split_start",
            r"regexp_replace(value, r'\r\z', '') AS raw_line",
        )
        lines = lines.coalesce(self._tasks).withColumn(
            "counter", monotonically_increasing_id()
        )
        lines = materialize(lines)
        split_keys = ["address", "split_start"]
        window = "PARTITION BY address ORDER BY split_start"
        offsets = (
            lines.groupBy(*split_keys)
            .agg(expr("min(counter) AS first"), expr("count(*) AS size"))
            .selectExpr(
                *split_keys, f"sum(size) OVER ({window}) - size + 1 - first AS shift"
            )
            .withColumn("read_from", expr(decoded_path("address")))
            .join(self._sources, "read_from")
        )
        with_offsets = lines.join(offsets, split_keys)
        return with_offsets.selectExpr(
            "file_id", "counter + shift AS line_no", "raw_line"
        )

    def chunks(self, separator: str) -> DataFrame:
        """Split each file into ``text`` chunks at separator boundaries, ordered by ``chunk_id``.

        Large files are read in parallel, even if they consist of a single line. Separators at chunk
        boundaries and at the end of the file are dropped; ``file_size`` is the full size in bytes.
        """
        segments = self._read(lineSep=separator).selectExpr(
            "_metadata.file_path AS address",
            "_metadata.file_size",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS counter",
            "value",
        )
        chunk_id = expr(
            f"struct(split_start, counter DIV {CHUNK_PIECES} AS block) AS chunk_id"
        )
        sorted_segments = expr("sort_array(collect_list(struct(counter, value))).value")
        chunks = (
            segments.groupBy("address", "file_size", chunk_id)
            .agg(array_join(sorted_segments, separator).alias("text"))
            .withColumn("read_from", expr(decoded_path("address")))
        )
        joined = lookup_join(chunks, self._sources, ["read_from"], "inner")
        return materialize(joined.select("file_id", "chunk_id", "file_size", "text"))

    def _read(self, **options) -> DataFrame:
        glob_pattern = f"*{self._suffix}"
        reader = self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=glob_pattern
        )
        return reader.text(self._folders, **options)

    def _readable(self, path: str) -> str:
        """Return a readable path, copying files prefixed with "_" or "." since Spark skips them."""
        name = path.rpartition("/")[2]
        if not name.startswith(("_", ".")) or not name.endswith(self._suffix):
            return path
        copy = self._copies / f"x{name}"
        Location(self._spark, path).copy_to(copy)
        return copy.file_paths()[0]

    @cached_property
    def _copies(self) -> Location:
        scratch_dir = scratch_folder(self._spark)
        self._folders.append(scratch_dir.path)
        return scratch_dir
