"""Parse the alias file and resolve each researcher's aliases to a canonical account name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.operators.chains import resolve_chain_ends
from meterbook.operators.joins import lookup_join


def split_alias_lines(alias_lines: DataFrame) -> DataFrame:
    """Split each line into ``canonical`` and ``aliases``. Only the ends of the line are trimmed."""
    names_expr = r"split(btrim(alias_line, ' \t\r\n'), ',') AS names"
    return alias_lines.selectExpr("line_no", names_expr).selectExpr(
        "line_no", "names[0] AS canonical", "slice(names, 2, size(names)) AS aliases"
    )


def _build_rename_rules(alias_lines: DataFrame) -> DataFrame:
    """Deduplicate by canonical name, keeping the first line's position and last line's aliases."""
    return (
        split_alias_lines(alias_lines)
        .groupBy("canonical")
        .agg(
            expr("min(line_no) AS position"),
            expr("max_by(aliases, line_no) AS aliases"),
        )
    )


def explode_aliases(alias_lines: DataFrame) -> DataFrame:
    """Explode the deduplicated rules into ``alias`` and ``line`` (position and canonical name)."""
    line_expr = "struct(position, canonical) AS line"
    return _build_rename_rules(alias_lines).selectExpr(
        "explode(aliases) AS alias", line_expr
    )


def resolve_aliases(alias_lines: DataFrame) -> DataFrame:
    """Resolve each ``alias`` to its final ``canonical`` name.

    Rename rules apply in file order, so the result of one rule can be renamed again by a later
    rule but never by an earlier one.
    """
    aliases = explode_aliases(alias_lines)
    canonical_names = _build_rename_rules(alias_lines).selectExpr(
        "canonical AS alias", "position AS source"
    )
    edges = (
        lookup_join(aliases, canonical_names, ["alias"], "inner")
        .where("line.position > source")
        .groupBy("source")
        .agg(expr("min(line) AS target"))
    )
    min_line_no, max_line_no = alias_lines.selectExpr(
        "min(line_no)", "max(line_no)"
    ).first()
    chain_ends = resolve_chain_ends(edges, min_line_no or 0, max_line_no or 0)
    return (
        aliases.groupBy("alias")
        .agg(expr("min(line) AS line"))
        .join(chain_ends, expr("line.position = source"), "left")
        .selectExpr("alias", "coalesce(target.canonical, line.canonical) AS canonical")
    )
