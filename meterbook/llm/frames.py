"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterbook.session import session_settings
from meterbook.storage.locations import Location
from meterbook.storage.scratch import materialize

# Delete a job's shuffle files as soon as its table is written, without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
MAX_CLASSES = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, scratch_dir: Location | None = None) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, scratch_dir)


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def make_batched_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to each row of an Arrow batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns):
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(apply, return_type)


def alias_passthrough_columns(df: DataFrame, *input_columns: str) -> DataFrame:
    """Alias all columns except ``input_columns`` to avoid collisions with an operator's columns."""
    names = [
        name if name in input_columns else f"_extra_{i}"
        for i, name in enumerate(df.columns)
    ]
    return df.toDF(*names)


def restore_passthrough_columns(
    result: DataFrame, original: DataFrame, *added_columns: str
) -> DataFrame:
    """Undo ``alias_passthrough_columns`` and append ``added_columns``.

    Added columns replace original columns of the same name.
    """
    result_columns = set(result.columns)
    passthrough_columns = [
        col(f"_extra_{i}" if f"_extra_{i}" in result_columns else name).alias(name)
        for i, name in enumerate(original.columns)
        if name.lower() not in added_columns
    ]
    return result.select(*passthrough_columns, *added_columns)


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters do not re-evaluate it."""
    return inline(array(struct))


def with_struct_fields(df: DataFrame, input_column: str, struct: Column) -> DataFrame:
    """Add the fields of a ``struct`` derived from ``input_column``, replacing same-named columns."""
    result = alias_passthrough_columns(df, input_column).select(
        "*", expand_struct(struct)
    )
    return restore_passthrough_columns(result, df, *result.columns[len(df.columns) :])


def draw_balanced_sample(
    df: DataFrame, label_column: str, sample_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` distinct rows by hash, with an equal quota for each label."""
    class_counts = df.groupBy(label_column).count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_column} has more than {MAX_CLASSES} values, too many for a classifier"
        )
    if not class_counts:
        return df
    sampling_rates = map_from_arrays(
        lit([label for label, _ in class_counts]),
        lit([sample_size / len(class_counts) / count for _, count in class_counts]),
    )
    sample_key = (
        pmod(xxhash64(*df.columns), 2**52) / 2**52 / sampling_rates[col(label_column)]
    )
    return df.where(sample_key < 1).distinct().orderBy(sample_key).limit(sample_size)
