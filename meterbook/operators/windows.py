"""Running sums and group-level aggregates with skew handling.

A window sends each group to one task, and adaptive execution cannot split it. Groups up to about
the size of a shuffle partition therefore use a plain window, while skewed groups are split into
blocks of consecutive rows that are summed by separate tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.operators.crowding import (
    block_bits,
    broadcast_if_small,
    find_skewed_groups,
    fits_one_task,
    estimate_task_count,
)
from meterbook.operators.joins import lookup_join
from meterbook.storage.scratch import materialize


def window_frames(keys: Sequence[str], order: Sequence[str]) -> tuple[str, str]:
    """Return ``OVER`` clauses for the running and full-partition frames, which share one sort."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    frame_prefix = f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        f"{frame_prefix} AND CURRENT ROW)",
        f"{frame_prefix} AND UNBOUNDED FOLLOWING)",
    )


def _split_skewed_groups(
    df: DataFrame, keys: Sequence[str], most_rows: int | None, is_stored: bool
) -> tuple[DataFrame, DataFrame | None]:
    if fits_one_task(df.sparkSession, most_rows):
        return df, None
    num_partitions, skewed_df = None, None
    if not is_stored:
        df = materialize(df)
        most_rows = df.count()
        num_partitions = estimate_task_count(df.sparkSession, most_rows)
    skewed_keys = (
        None
        if fits_one_task(df.sparkSession, most_rows)
        else find_skewed_groups(df, keys)
    )
    if skewed_keys is not None:
        skewed_df = lookup_join(df, skewed_keys, keys, "left_semi", match_nulls=True)
        df = lookup_join(df, skewed_keys, keys, "left_anti", match_nulls=True)
    return df.repartition(num_partitions, *keys) if num_partitions else df, skewed_df


def add_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
    most_rows: int | None = None,
    is_stored: bool = False,
    shuffle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add running sums and group-level aggregates to every row.

    Args:
        df: Input DataFrame.
        keys: Columns to partition the window by.
        order: Integer columns that together order a group's rows without ties.
        running: Maps output column names to non-null SQL expressions, each summed up to and
            including the current row.
        overall: Maps output column names to SQL aggregates over the row's entire group.
        most_rows: Known upper bound on the row count of any group.
        is_stored: Whether ``df`` is cheap to re-read and so does not need to be materialized.
        shuffle: Partitions non-skewed rows by ``keys``, replacing the window's own shuffle.
    """
    overall = overall or {}
    non_skewed_df, skewed_df = _split_skewed_groups(df, keys, most_rows, is_stored)
    running_frame, full_frame = window_frames(keys, order)
    result = (shuffle(non_skewed_df) if shuffle else non_skewed_df).selectExpr(
        "*",
        *(f"sum({expr}) {running_frame} AS {name}" for name, expr in running.items()),
        *(f"{aggregate} {full_frame} AS {name}" for name, aggregate in overall.items()),
    )
    if skewed_df is None:
        return result
    skewed_result = _running_sums_in_blocks(skewed_df, keys, order, running)
    if overall:
        agg_exprs = [
            F.expr(f"{aggregate} AS {name}") for name, aggregate in overall.items()
        ]
        group_aggs = broadcast_if_small(
            materialize(skewed_df.groupBy(*keys).agg(*agg_exprs))
        )
        skewed_result = lookup_join(skewed_result, group_aggs, keys, match_nulls=True)
    return result.unionByName(skewed_result)


def _running_sums_in_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], running: Mapping[str, str]
) -> DataFrame:
    """Compute running sums for ``add_window_aggregates`` without sending a whole group to one task.

    A row's sum is the running sum within its block plus the total of all earlier blocks. That
    offset is computed recursively as a running sum over block totals, so ids can be arbitrarily
    sparse. ``df`` is read twice and should be cheap to compute.
    """
    leading_col, *inner_order = order
    if inner_order:
        block_col, max_block_rows = leading_col, None
    else:
        bits = block_bits(df.sparkSession)
        block_col = f"_block_{leading_col}"
        max_block_rows = 2**bits
        inner_order = [leading_col]
        df = df.selectExpr(
            "*", f"shiftright(bigint({leading_col}), {bits}) AS {block_col}"
        )
    block_keys = [*keys, block_col]

    block_totals = df.groupBy(*block_keys).agg(
        *(F.expr(f"sum({expr}) AS _own_{name}") for name, expr in running.items())
    )
    cumulative_exprs = {f"_through_{name}": f"_own_{name}" for name in running}
    offsets = add_window_aggregates(
        block_totals, keys, [block_col], cumulative_exprs
    ).selectExpr(
        *block_keys,
        *(f"_through_{name} - _own_{name} AS _before_{name}" for name in running),
    )

    local_sums = add_window_aggregates(
        df, block_keys, inner_order, running, most_rows=max_block_rows, is_stored=True
    )
    offsets = broadcast_if_small(materialize(offsets))
    result = lookup_join(local_sums, offsets, block_keys, match_nulls=True).withColumns(
        {name: F.expr(f"{name} + _before_{name}") for name in running}
    )
    return result.drop(
        f"_block_{leading_col}", *(f"_before_{name}" for name in running)
    )
