"""Joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterbook.operators.crowding import (
    broadcast_if_small,
    group_limit,
    shuffle_partitions,
    estimate_task_count,
)
from meterbook.storage.scratch import materialize

SALTS_PER_PARTITION = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Inner- or left-join possibly skewed ``rows`` to a lookup ``table`` with unique keys.

    Adaptive execution splits a skewed join partition only if both sides come directly from a
    shuffle, which is not true of a table just grouped by its keys. Adding the keys' hash to the
    join condition forces a separate shuffle of the table, unless it is small enough to broadcast.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(key_aliases.values())})"
    ]
    conditions += [
        f"{key} {'<=>' if match_nulls else '='} {key_aliases[key]}" for key in keys
    ]
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def listed_in(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose keys are in ``other`` (semi join). Either side may have duplicate keys."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def absent_from(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose keys are not in ``other`` (anti join), including rows with a null key."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_anti")


def split_by_match(
    rows: DataFrame, other: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with and without a match in ``other``, using one materialized join."""
    other_keys = other.select(*keys).distinct().withColumn("_listed", lit(True))
    flagged = materialize(lookup_join(rows, other_keys, keys))
    return flagged.where("_listed").drop("_listed"), flagged.where(
        "_listed IS NULL"
    ).drop("_listed")


def salted_join(
    lines: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    line_count: int | None = None,
) -> DataFrame:
    """Left-join ``lines`` to ``table`` with null-safe equality, salting skewed keys.

    Lines with a skewed key are salted by ``line_id``, and the matching row of ``table`` is
    replicated for each salt. Unless ``line_count`` is too small for skew to matter, ``lines`` is
    read twice, so it should be cheap to compute.
    """
    return make_salted_joiner(lines, keys, line_count)(lines, table)


def make_salted_joiner(
    lines: DataFrame, keys: Sequence[str], line_count: int | None = None
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Detect skewed keys once and return a reusable ``salted_join`` for subsets of ``lines``."""
    skewed_hashes = (
        None
        if _is_small(lines, line_count)
        else _find_skewed_hashes(_count_by_key(lines, keys))
    )

    def join(subset: DataFrame, table: DataFrame) -> DataFrame:
        return _join_by_value(
            _keyed(subset, keys), _keyed(table, keys).drop(*keys), skewed_hashes
        )

    return join


def look_up_distinct_values(
    lines: DataFrame,
    columns: Sequence[str],
    look_up: Callable[[DataFrame], DataFrame],
    line_count: int | None = None,
    figures: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``look_up(lines)``, evaluating each distinct value of ``columns`` once.

    ``look_up`` may read only ``columns``, may modify them and add others, and must return one row
    per input row. Even a heavily skewed value is a single row in all of its joins. However many
    joins it performs, the lines go through just one, salted as in ``salted_join``. Its input also
    includes any ``figures``, which are aliased SQL aggregates over each value's lines.
    """
    keyed_lines = _keyed(lines, columns).drop(*columns)
    value_counts = _count_by_key(lines, columns, figures)
    if _is_small(lines, line_count):
        return _join_by_value(keyed_lines, look_up(value_counts).drop("_lines"), None)

    distinct_values = materialize(value_counts.drop("_value"))
    collision_check = "count(*) > count(DISTINCT _value_hash)"
    line_count, has_collisions = distinct_values.selectExpr(
        "sum(_lines)", collision_check
    ).first()
    # If there are no hash collisions, the hash replaces the value in all shuffles.
    if has_collisions:
        distinct_values = _keyed(distinct_values.drop("_value_hash"), columns)
    else:
        keyed_lines = keyed_lines.drop("_value")
    lookup_results = materialize(look_up(distinct_values.drop("_lines")))
    return _join_by_value(
        keyed_lines, lookup_results, _find_skewed_hashes(distinct_values), line_count
    )


def _is_small(lines: DataFrame, line_count: int | None) -> bool:
    """Return whether even a key with half of all lines would be within the group limit."""
    return line_count is not None and line_count <= 2 * group_limit(lines.sparkSession)


def _keyed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_struct = f"struct({', '.join(keys)})"
    # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
    hash_args = ", ".join(f"{key}, {key} IS NULL" for key in keys)
    return rows.selectExpr(
        "*", f"xxhash64({hash_args}) AS _value_hash", f"{key_struct} AS _value"
    )


def _count_by_key(
    lines: DataFrame, keys: Sequence[str], figures: Sequence[str] = ()
) -> DataFrame:
    return _keyed(
        lines.groupBy(*keys).agg(*map(expr, ["count(*) AS _lines", *figures])), keys
    )


def _find_skewed_hashes(counts: DataFrame) -> DataFrame | None:
    """Return the hash and number of ``_salts`` for each skewed value, or None if there are none."""
    spark = counts.sparkSession
    skewed_hashes = (
        counts.where(f"_lines > {group_limit(spark)}").select("_value_hash").distinct()
    )
    num_salts = lit(SALTS_PER_PARTITION * shuffle_partitions(spark))
    skewed_hashes = materialize(skewed_hashes.withColumn("_salts", num_salts))
    return (
        broadcast_if_small(skewed_hashes, count)
        if (count := skewed_hashes.count())
        else None
    )


def _join_by_value(
    lines: DataFrame,
    table: DataFrame,
    skewed_hashes: DataFrame | None,
    line_count: int | None = None,
) -> DataFrame:
    # Put the hash first in the join key so the sort rarely has to compare the values themselves.
    join_keys = [name for name in ("_value_hash", "_value") if name in lines.columns]
    if skewed_hashes is not None:
        base_cols = "* EXCEPT (_salts)"
        lines, table = (
            side.join(skewed_hashes, "_value_hash", "left") for side in (lines, table)
        )
        lines = lines.selectExpr(
            base_cols, "pmod(hash(line_id), nvl(_salts, 1)) AS _salt"
        )
        table = table.selectExpr(
            base_cols, "explode(sequence(0, nvl(_salts, 1) - 1)) AS _salt"
        )
        join_keys.append("_salt")
    if num_tasks := estimate_task_count(lines.sparkSession, line_count):
        lines, table = (
            side.repartition(num_tasks, *join_keys)
            for side in (lines, table.hint("merge"))
        )
    return lines.join(table, join_keys, "left").drop(*join_keys)
