"""The input tables of a billing run."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.errors import MissingInputError
from meterbook.schemas import LINE_COLUMNS, TABLES, conform_to_schema, ddl
from meterbook.storage.locations import Location


class Tables:
    """Expose the tables in ``schemas.TABLES`` as lazily loaded attributes.

    Each table is read from ``<data_dir>/<name>.parquet`` (a file or directory) unless it is
    overridden by a DataFrame passed as a keyword argument.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **overrides: DataFrame
    ):
        unknown = sorted(overrides.keys() - TABLES.keys())
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        self.spark = spark
        self.data_dir = data_dir
        self._opened = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.data_dir, **{**self._opened, **overrides})

    def _open(self, name: str) -> DataFrame:
        if self.data_dir is None:
            raise MissingInputError(f"table {name} was not given")
        table = Location(self.spark, self.data_dir) / f"{name}.parquet"
        if not table.exists():
            raise MissingInputError(f"table {name} does not exist at {table}")
        if name == "usage_lines":
            return conform_to_schema(
                self.spark.read.parquet(table.path), LINE_COLUMNS, name
            )
        return self.spark.read.schema(ddl(TABLES[name])).parquet(table.path)
