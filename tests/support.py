"""Helpers for building small tables and comparing results."""

from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from meterbook.schemas import TABLES, ddl


def arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Decimals may be given as ints or strings."""
    fields = StructType.fromDDL(schema)
    records = [
        dict(row if isinstance(row, Mapping) else zip(fields.names, row))
        for row in rows
    ]
    for record in records:
        for name, value in record.items():
            if isinstance(fields[name].dataType, DecimalType) and value is not None:
                record[name] = Decimal(value)
    return pa.Table.from_pylist(records, to_arrow_schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows, as accepted by ``arrow_table``."""
    return spark.createDataFrame(arrow_table(schema, rows))


def input_table(name: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build the named input table, generating row numbers if its first column is a bigint."""
    columns = list(TABLES[name])
    if TABLES[name][columns[0]] == "bigint":
        rows = [
            (
                {columns[0]: row_number, **row}
                if isinstance(row, Mapping)
                else (row_number, *row)
            )
            for row_number, row in enumerate(rows, start=1)
        ]
    return arrow_table(ddl(TABLES[name]), rows)


def write_tables(data_dir: Path, **table_rows: Iterable[tuple | Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables with no rows given are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            input_table(name, table_rows.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not table_rows, f"unknown tables: {list(table_rows)}"
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect ``columns`` as tuples (scalars for one column), sorted by ``by`` or else by value."""
    columns = columns or tuple(df.columns)
    rows = df.orderBy(*([by] if by else columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a copy of every input table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        conn.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    conn = duckdb.connect()
    conn.register("found", actual_table)
    conn.register("expected", expected)
    assert actual_table.column_names == expected.column_names
    assert conn.table("found").types == conn.table("expected").types
    columns = ", ".join(
        (
            f'round("{field.name}", 9)'
            if pa.types.is_floating(field.type)
            else f'"{field.name}"'
        )
        for field in actual_table.schema
    )
    unexpected, missing = (
        conn.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        .order("ALL")
        .fetchall()
        for left, right in [("found", "expected"), ("expected", "found")]
    )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows: {unexpected[:3]}\n{len(missing)} missing rows: {missing[:3]}"
