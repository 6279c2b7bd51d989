"""Import manually maintained side files into input tables, quarantining invalid records.

Files of the same kind form one ordered list. Many rules depend on that order, such as precedence
between conflicting entries, so table rows are numbered by file and by position within the file.
"""

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from meterbook.errors import BillingError, MissingInputError
from meterbook.schemas import TABLES
from meterbook.session import run_concurrently
from meterbook.sources.side_files import FILE_KINDS, LOADED, Files, StoredFiles
from meterbook.sources.text_files import TextFiles
from meterbook.storage.locations import Location
from meterbook.storage.monthly import Staging
from meterbook.storage.scratch import materialize

LEDGER_KINDS = ("ledger", "credits", "debits", "contacts", "memberships", "aliases")
RULE_KINDS = ("account_exclusions", "project_exclusions", "institutions")
# Treating these as empty would grant incorrect credits or spend prepaid funds twice.
REQUIRED_KINDS = ("ledger", "debits", "rates")


class SideImport:
    """Parsed side files, grouped by kind.

    Args:
        files: Source files, keyed by any subset of ``FILE_KINDS``.
        renames: Mapping from nonstandard source headers or keys to the expected names.

    Attributes:
        entries: Materialized entries for each kind, both valid and invalid.
    """

    def __init__(
        self, files: Mapping[str, Files], renames: Mapping[str, str] | None = None
    ):
        if unknown := sorted(files.keys() - FILE_KINDS.keys()):
            raise BillingError(f"unknown kinds of file: {', '.join(unknown)}")
        if ("credits" in files) != ("debits" in files):
            raise MissingInputError(
                "credits and debits make one table and must be given together"
            )

        def read_entries(kind: str) -> DataFrame:
            if kind in REQUIRED_KINDS and files[kind].listing.isEmpty():
                raise MissingInputError(f"there is no {kind} file")
            return materialize(FILE_KINDS[kind].read(files[kind], renames or {}))

        self.spark = next(iter(files.values())).listing.sparkSession
        results = run_concurrently(
            self.spark, *(partial(read_entries, kind) for kind in files)
        )
        self.entries = dict(zip(files, results))

    @classmethod
    def of_table(cls, side_files: DataFrame, kinds: Iterable[str]) -> Self:
        """Read the given kinds from the ``side_files`` table."""
        return cls(
            {kind: StoredFiles(side_files.where(col("kind") == kind)) for kind in kinds}
        )

    @classmethod
    def of_paths(
        cls,
        spark: SparkSession,
        paths: Mapping[str, str],
        renames: Mapping[str, str] | None = None,
    ) -> Self:
        """Read each kind from a single file, or from a directory of files in name order."""
        files = {kind: TextFiles(Location(spark, path)) for kind, path in paths.items()}
        return cls(files, renames)

    @classmethod
    def of_folder(cls, folder: Location, kinds: Iterable[str]) -> Self:
        """Read the file or subdirectory named after each kind, treating missing kinds as empty."""
        names = {name.partition(".")[0]: name for name in reversed(folder.names())}
        empty = StoredFiles(
            folder.spark.createDataFrame([], "file_id bigint, file_text string")
        )
        files = {
            kind: TextFiles(folder / names[kind]) if kind in names else empty
            for kind in kinds
        }
        return cls(files)

    def tables(self) -> dict[str, DataFrame]:
        """Build the input tables from the valid entries, keyed by table name."""
        tables = {}
        for kind, entries in self.entries.items():
            name = FILE_KINDS[kind].table
            df = entries.where(LOADED)
            first_col, first_type = next(iter(TABLES[name].items()))
            if first_type == "bigint":
                ordered = df.orderBy("file_id", "place")
                df = materialize(
                    ordered.withColumn(first_col, monotonically_increasing_id() + 1)
                )
            df = df.select(*TABLES[name])
            tables[name] = tables[name].union(df) if name in tables else df
        return tables

    def all_entries(self) -> DataFrame:
        """Union all entries into one DataFrame, tagged with their file's ``kind``."""
        tagged = (df.withColumn("kind", lit(kind)) for kind, df in self.entries.items())
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)

    def rejects(self) -> DataFrame:
        """Return the rejected files and entries, with their rejection reasons."""
        rejected = self.all_entries().where(f"NOT ({LOADED})")
        return rejected.select("kind", "file_id", "place", "status", "detail")

    def write(self, output_dir: Location) -> None:
        """Overwrite the tables in ``output_dir`` and append rejects to its ``side_quarantine``."""
        staging = Staging(output_dir)
        outputs = {f"{name}.parquet": df for name, df in self.tables().items()}
        outputs[f"side_quarantine/{staging.stamp}"] = self.rejects()
        writes = (
            partial(df.write.parquet, (staging.folder / name).path)
            for name, df in outputs.items()
        )
        run_concurrently(self.spark, *writes)
        for name in outputs:
            staging.promote(name, name)


def flatten_rules(entries: DataFrame) -> DataFrame:
    """Flatten entries of all ``RULE_KINDS`` into one row per entry plus one per nested item."""
    items_expr = """coalesce(
        clusters,
        transform(
            nvl(domains, non_billed_su_types.name),
            name -> struct(name AS name, NULL AS start_month, NULL AS end_month)))"""
    entries = entries.withColumnRenamed("place", "entry_no").withColumn(
        "items", expr(items_expr)
    )
    entry_rows = entries.selectExpr(
        "file_id",
        "entry_no",
        "0 AS item_no",
        "kind",
        "status",
        "coalesce(account, project, display_name) AS name",
        "start_month",
        "end_month",
        "is_billable",
        "partner_since",
        "include_in_total",
        "courses_nonbillable",
        "array_size(items) AS item_count",
        "IF(array_size(extra_keys) > 0, array_join(extra_keys, ','), NULL) AS extra_keys",
    )
    item_rows = entries.selectExpr("*", "posexplode(items)").selectExpr(
        "file_id", "entry_no", "pos + 1 AS item_no", "kind", "status", "col.*"
    )
    return entry_rows.unionByName(item_rows, allowMissingColumns=True)
