"""Fuzzy-match names within edit distance 1, without a cross join."""

from pyspark.sql import DataFrame

from meterbook.operators.crowding import repartition_for_fanout


def _deletion_variants(names: DataFrame, name_col: str) -> DataFrame:
    """Return the hashes of each name and of all its single-character deletions."""
    deletion_expr = f"concat(left({name_col}, place), substr({name_col}, place + 2))"
    # Deleting any character of a run such as "aaa" gives the same string, so delete only the last.
    is_run_end = f"substr({name_col}, place + 1, 1) <> substr({name_col}, place + 2, 1)"
    return (
        repartition_for_fanout(names, name_col)
        .distinct()
        .selectExpr(name_col, f"explode(sequence(0, length({name_col}))) AS place")
        .where(f"{is_run_end} OR place = length({name_col})")
        .selectExpr(name_col, f"xxhash64({deletion_expr}) AS variant")
    )


def match_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs within one edit from two single-column tables, with their ``distance``.

    Two such names become equal after deleting at most one character from each, so an equi-join on
    the deletion variants finds every pair. Levenshtein distance then filters out false positives.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    return (
        _deletion_variants(left, left_col)
        # Force a sort-merge join: Spark would size a broadcast by the names, not their many variants.
        .join(_deletion_variants(right, right_col).hint("merge"), "variant")
        .selectExpr(
            left_col, right_col, f"levenshtein({left_col}, {right_col}) AS distance"
        )
        .where("distance <= 1")
        .distinct()
    )
