"""Apply budgets to lines in order. Used for every credit, subsidy and prepayment.

Each line receives the smaller of its amount due and the remaining budget. A refund is negative and
so replenishes the budget, but spending stops permanently once the balance is exactly zero.

No iteration is needed. The *cutoff* is the first line where the running sum of amounts due reaches
the budget: earlier lines are paid in full, it gets the remainder, and later lines get nothing.
For most owners a window function finds the cutoff. For skewed groups it is computed block by block
from the amounts alone, and their lines are then salted across all tasks and settled there. In both
cases the full-width lines are read once and never materialized.

An owner's lines share most of their text, and shuffle files are compressed block by block. Large
jobs therefore co-locate all periods of an owner, unless the owner is a *hot key*, with more lines
in total than one task should process.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import compress, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterbook.functions.money import MONEY_TYPE
from meterbook.operators.crowding import (
    block_bits,
    broadcast_if_small,
    find_skewed_groups,
    repartition_by_row_count,
    fits_one_task,
    group_limit,
)
from meterbook.operators.joins import lookup_join
from meterbook.operators.windows import window_frames, add_window_aggregates
from meterbook.storage.scratch import materialize

# Distributes lines that need no window, such as those without an owner, across many tasks.
_SALT_EXPR = "shiftright(_position, 8)"
_CUTOFF_COLUMNS = ("_stop", "_claimed", "_demand")


@dataclass(frozen=True)
class Budget:
    """An amount available to spend per owner and period.

    Attributes:
        name: Output column for the amount applied to each line; null if the budget was not applied.
        owner: Column that identifies the budget's owner.
        eligible: SQL predicate that selects the lines the budget may pay for.
        amount: SQL expression that is constant across an owner's eligible lines; null is treated
            as 0. If None, the budget equals the total due on those lines.
        left: Optional output column for the budget's final balance, set on eligible lines.
    """

    name: str
    owner: str
    eligible: str
    amount: str | None
    left: str | None = None

    @property
    def _pot(self) -> str:
        """Temporary column for the budget amount: null on ineligible lines, 0 if unfunded."""
        return f"_pot_{self.name}"

    @property
    def _group(self) -> str:
        """Temporary column for the period and owner; null if none of the owner's budgets apply."""
        return f"_group_{self.owner}"

    @property
    def _home(self) -> str:
        """Temporary column for the owner's hash; null if the line can keep its current bucket."""
        return f"_home_{self.owner}"

    @property
    def _end(self) -> str:
        """Temporary column for the ``_CUTOFF_COLUMNS`` of a skewed group."""
        return f"_end_{self.name}"

    @property
    def _size(self) -> str:
        return "_demand" if self.amount is None else self._pot


@dataclass(frozen=True)
class _SkewStats:
    """Skew statistics for one owner column, collected in a pass over the claims.

    Attributes:
        line_count: Total number of lines, or None if there are none.
        busy: The ``_home`` hash of each hot owner, if there are any.
        ends: The result of ``_find_skewed_cutoffs``, if any group is skewed.
    """

    line_count: int | None
    busy: DataFrame | None
    ends: DataFrame | None


def spend_budgets(
    lines: DataFrame,
    budgets: Sequence[Budget],
    due: str,
    period_cols: Sequence[str] = ("invoice_month",),
    order: str = "line_id",
    most_lines: int | None = None,
) -> DataFrame:
    """Apply ``budgets`` in sequence, each to the amount the earlier ones left unpaid.

    Consecutive budgets with the same owner share one shuffle and one sort.

    Args:
        lines: Input lines. All rows and columns are returned, so drop unneeded columns first.
            Unless ``most_lines`` is small, the columns that the budgets need are computed twice.
        budgets: Budgets to apply, in order.
        due: Column that holds each line's amount due; null is treated as 0.
        period_cols: Columns that define a period. Budgets reset for each period.
        order: Integer column that orders an owner's lines without ties.
        most_lines: Known upper bound on the number of lines in a period.
    """
    packed = _pack_lines(lines, budgets, due, period_cols, order)
    budget_batches = [
        list(owner_budgets)
        for _, owner_budgets in groupby(budgets, lambda budget: budget.owner)
    ]
    batch_stats = [None] * len(budget_batches)
    if not fits_one_task(lines.sparkSession, most_lines):
        with _persisted(packed.drop("_line")) as claims:
            batch_stats = _collect_skew_stats(claims, budget_batches)
    for owner_budgets, skew_stats in zip(budget_batches, batch_stats):
        packed = _spend_owner_budgets(packed, owner_budgets, skew_stats)
    output_cols = [
        name for budget in budgets for name in (budget.name, budget.left) if name
    ]
    return packed.selectExpr("inline(array(_line))", *output_cols)


def eligibility_condition(budgets: Sequence[Budget]) -> str:
    """Return a SQL predicate for whether a line can draw on any of ``budgets``; never null."""
    return " OR ".join(
        f"(({budget.eligible}) AND {budget.amount or 1} <> 0) IS TRUE"
        for budget in budgets
    )


def get_ineligible_lines(lines: DataFrame, budgets: Sequence[Budget]) -> DataFrame:
    """Return the lines that cannot draw on ``budgets``, as ``spend_budgets`` would output them."""
    output_exprs = {budget.name: "NULL" for budget in budgets}
    output_exprs |= {
        budget.left: f"IF({budget.eligible}, 0, NULL)"
        for budget in budgets
        if budget.left
    }
    return lines.where(f"NOT ({eligibility_condition(budgets)})").selectExpr(
        "*",
        *(
            f"CAST({amount} AS {MONEY_TYPE}) AS {name}"
            for name, amount in output_exprs.items()
        ),
    )


def _pack_lines(
    lines: DataFrame,
    budgets: Sequence[Budget],
    due: str,
    period_cols: Sequence[str],
    order: str,
) -> DataFrame:
    """Pack each line into a struct, alongside the few columns needed to apply the budgets.

    Window operators copy rows column by column, but copy a struct as one contiguous byte range.
    """

    def has_budget_sql(owner: str | None = None) -> str:
        return " OR ".join(
            f"{budget._pot} <> 0" for budget in budgets if owner in (None, budget.owner)
        )

    amount_exprs = [
        f"IF({budget.eligible}, coalesce({budget.amount or 1}, 0), NULL) AS {budget._pot}"
        for budget in budgets
    ]
    one_per_owner = {budget.owner: budget for budget in budgets}.values()
    group_exprs = [
        f"IF({has_budget_sql(budget.owner)}, struct({', '.join([*period_cols, budget.owner])}), NULL) AS {budget._group}"
        for budget in one_per_owner
    ]
    first, *rest = one_per_owner
    hash_exprs = [f"xxhash64({first.owner}) AS {first._home}"]
    hash_exprs += [
        f"IF({has_budget_sql(budget.owner)}, xxhash64({budget.owner}), NULL) AS {budget._home}"
        for budget in rest
    ]
    return lines.selectExpr("*", "struct(*) AS _line", *amount_exprs).selectExpr(
        *group_exprs,
        *hash_exprs,
        f"{order} AS _position",
        f"IF({has_budget_sql()}, CAST(coalesce({due}, 0) AS {MONEY_TYPE}), NULL) AS _due",
        *(budget._pot for budget in budgets),
        "_line",
    )


@contextmanager
def _persisted(claims: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist narrow rows for a few passes. Spark recomputes any lost partitions."""
    try:
        yield claims.persist()
    finally:
        claims.unpersist()


def _spend_owner_budgets(
    lines: DataFrame, budgets: Sequence[Budget], skew_stats: _SkewStats | None
) -> DataFrame:
    """Apply budgets that share an owner column."""
    lines = _assign_buckets(lines, budgets[0], skew_stats)
    for budget in budgets:
        lines = _settle(_add_cutoff(lines, budget), budget)
    return lines


def _assign_buckets(
    lines: DataFrame, budget: Budget, skew_stats: _SkewStats | None
) -> DataFrame:
    """Add the ``_bucket`` partition key. Only skewed groups are split across tasks.

    Sorting by this hash first also avoids most string comparisons.
    """
    group_bucket = (
        f"IF({budget._group} IS NULL, {_SALT_EXPR}, xxhash64({budget._group}))"
    )
    if skew_stats is None:
        return lines.withColumn("_bucket", expr(group_bucket))
    bucket = (
        f"coalesce({budget._home}, _bucket)"
        if "_bucket" in lines.columns
        else budget._home
    )
    if skew_stats.busy is not None:
        lines = lines.join(skew_stats.busy, budget._home, "left")
        bucket = f"IF(_is_busy, {group_bucket}, {bucket})"
    if skew_stats.ends is not None:
        lines = lines.join(skew_stats.ends, budget._group, "left")
        bucket = f"IF(_is_crowded, {_SALT_EXPR}, {bucket})"
    lines = lines.withColumn("_bucket", expr(bucket)).drop("_is_busy", "_is_crowded")
    return repartition_by_row_count(lines, skew_stats.line_count, "_bucket")


def _collect_skew_stats(
    lines: DataFrame, budget_batches: Sequence[Sequence[Budget]]
) -> list[_SkewStats]:
    """Return the ``_SkewStats`` for each budget batch. Only a hot owner can have a skewed group."""
    hash_cols = list(
        dict.fromkeys(owner_budgets[0]._home for owner_budgets in budget_batches)
    )
    owner_counts = lines.groupingSets(
        [[], *([hash_col] for hash_col in hash_cols)], *hash_cols
    ).count()
    has_no_owner = f"coalesce({', '.join(hash_cols)}) IS NULL"
    large_groups = materialize(
        owner_counts.where(
            f"{has_no_owner} OR count > {group_limit(lines.sparkSession)}"
        )
    )
    line_count, *hot_owner_counts = large_groups.select(
        F.max("count"), *map(F.count, hash_cols)
    ).first()

    batch_stats = []
    claims = lines.where("_due IS NOT NULL")
    for owner_budgets in budget_batches:
        hash_col, group_col, hot_owners, cutoffs = (
            owner_budgets[0]._home,
            owner_budgets[0]._group,
            None,
            None,
        )
        if count := hot_owner_counts[hash_cols.index(hash_col)]:
            hot_owners = broadcast_if_small(
                large_groups.selectExpr(hash_col, "true AS _is_busy").dropna(), count
            )
            hot_lines = lines.where(f"{group_col} IS NOT NULL").join(
                hot_owners, hash_col, "left_semi"
            )
            if (
                skewed_groups := find_skewed_groups(hot_lines, [group_col])
            ) is not None:
                max_groups = line_count // group_limit(lines.sparkSession)
                cutoffs = broadcast_if_small(
                    _find_skewed_cutoffs(claims, skewed_groups, owner_budgets),
                    max_groups,
                )
        batch_stats.append(_SkewStats(line_count, hot_owners, cutoffs))
        claims = _spend_owner_budgets(claims, owner_budgets, batch_stats[-1])
    return batch_stats


def _add_cutoff(lines: DataFrame, budget: Budget) -> DataFrame:
    """Add the group total ``_demand``, cutoff position ``_stop`` and running sum ``_claimed``."""
    running_frame, full_frame = window_frames(["_bucket", budget._group], ["_position"])
    claim = f"IF({budget._pot} <> 0, _due, NULL)"
    is_exhausted = f"{budget._pot} <> 0 AND _claimed >= {budget._size}"
    return lines.selectExpr(
        "*",
        f"sum({claim}) {running_frame} AS _claimed",
        f"sum({claim}) {full_frame} AS _demand",
    ).selectExpr("*", f"min(IF({is_exhausted}, _position, NULL)) {full_frame} AS _stop")


def _add_placeholder_cutoff(lines: DataFrame) -> DataFrame:
    """Add placeholders for the ``_add_cutoff`` columns to lines that bypass the window."""
    return lines.selectExpr(
        "*", "bigint(NULL) AS _stop", "0 AS _claimed", "0 AS _demand"
    )


def _find_skewed_cutoffs(
    lines: DataFrame, skewed_groups: DataFrame, budgets: Sequence[Budget]
) -> DataFrame:
    """Return one row per skewed group, with an ``_end`` cutoff struct for each budget in use."""
    group_col = budgets[0]._group
    amount_cols = [budget._pot for budget in budgets]
    block_expr = f"shiftright(_position, {block_bits(lines.sparkSession)}) AS _block"
    skewed_lines = lines.join(skewed_groups, group_col, "left_semi")
    with _persisted(
        skewed_lines.selectExpr(
            group_col, block_expr, "_position", "_due", *amount_cols
        )
    ) as claims:
        block_count, *in_use = claims.selectExpr(
            f"count(DISTINCT {group_col}, _block)",
            *(f"bool_or({amount_col} <> 0)" for amount_col in amount_cols),
        ).first()
        cutoffs = skewed_groups.selectExpr("*", "true AS _is_crowded")
        for budget in compress(budgets, in_use):
            budget_cutoffs = materialize(
                _find_cutoff_by_blocks(claims, budget, block_count)
            )
            budget_cutoffs = broadcast_if_small(budget_cutoffs, at_most=block_count)
            cutoffs = cutoffs.join(budget_cutoffs, group_col, "left")
            claims = _settle(
                _add_placeholder_cutoff(claims.join(budget_cutoffs, group_col, "left")),
                budget,
            )
    return materialize(cutoffs)


def _find_cutoff_by_blocks(
    claims: DataFrame, budget: Budget, block_count: int
) -> DataFrame:
    """Compute the ``_add_cutoff`` columns as one struct per group, without a full-group window.

    Amounts are first summed per block of consecutive lines. The totals identify the few candidate
    blocks where the budget can run out, and only those are sorted.
    """
    group_col = budget._group
    budget_amount = budget._size
    claims = claims.where(f"{budget._pot} <> 0")
    block_totals = claims.groupBy(group_col, "_block", budget._pot).agg(
        expr("sum(_due) AS _net"), expr("sum(greatest(_due, 0)) AS _rise")
    )
    running_sums = {"_after": "_net"}
    group_aggs = {"_demand": "sum(_net)"}
    blocks = materialize(
        add_window_aggregates(
            block_totals, [group_col], ["_block"], running_sums, group_aggs, block_count
        )
    )
    groups = blocks.groupBy(group_col, "_demand").agg(
        expr(f"min(IF(_after >= {budget_amount}, _block, NULL)) AS _at_the_latest")
    )
    candidate_blocks = (
        lookup_join(blocks, groups.drop("_demand"), [group_col])
        .where(
            f"_after - _net + _rise >= {budget_amount} AND (_block > _at_the_latest) IS NOT TRUE"
        )
        .selectExpr(group_col, "_block", "_after - _net AS _before", "_demand")
    )
    running_frame, _ = window_frames([group_col, "_block"], ["_position"])
    cutoffs = (
        claims.join(
            broadcast_if_small(candidate_blocks, at_most=block_count),
            [group_col, "_block"],
        )
        .selectExpr("*", f"_before + sum(_due) {running_frame} AS _claimed")
        .where(f"_claimed >= {budget_amount}")
        .groupBy(group_col)
        .agg(
            expr("min(_position) AS _stop"),
            expr("min_by(_claimed, _position) AS _claimed"),
        )
    )
    cutoff_struct = f"struct({', '.join(_CUTOFF_COLUMNS)}) AS {budget._end}"
    return groups.join(cutoffs, group_col, "left").selectExpr(group_col, cutoff_struct)


def _settle(lines: DataFrame, budget: Budget) -> DataFrame:
    """Add the amount applied to each line, using its skewed group's cutoff or else its window's."""
    if budget._end in lines.columns:
        cutoff_overrides = {
            name: expr(f"IF({budget._end} IS NULL, {name}, {budget._end}.{name})")
            for name in _CUTOFF_COLUMNS
        }
        lines = lines.withColumns(cutoff_overrides).drop(budget._end)
    budget_amount = budget._size
    applied = f"""CAST(CASE
        WHEN {budget._pot} IS NULL OR {budget_amount} = 0 OR _position > _stop THEN NULL
        WHEN _position = _stop THEN {budget_amount} - (_claimed - _due)
        ELSE _due END AS {MONEY_TYPE})"""
    remaining = f"""CAST(CASE
        WHEN {budget._pot} IS NULL THEN NULL
        WHEN {budget_amount} = 0 OR _stop IS NOT NULL THEN 0
        ELSE {budget_amount} - _demand END AS {MONEY_TYPE})"""
    return lines.selectExpr(
        f"* EXCEPT ({budget._pot}, _due, _stop, _claimed, _demand)",
        f"{applied} AS {budget.name}",
        *([f"{remaining} AS {budget.left}"] if budget.left else []),
        f"coalesce(CAST(_due - {applied} AS {MONEY_TYPE}), _due) AS _due",
    )
