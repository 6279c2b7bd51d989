"""Column expressions for cluster, project and account names."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, from_json, lit, try_element_at


def literal_map(entries: Mapping[str, object], value_type: str = "string") -> Column:
    """Build a constant map from a single JSON literal instead of one literal per key and value."""
    entries_json = json.dumps({key: str(value) for key, value in entries.items()})
    return from_json(lit(entries_json), f"map<string,{value_type}>")


def resolve_cluster_name(
    renames: Mapping[str, str], cluster: str = "cluster_name"
) -> Column:
    """Map a cluster to its current name, leaving names not in ``renames`` unchanged."""
    return coalesce(try_element_at(literal_map(renames), cluster), cluster)


def base_project(project: str = "project") -> Column:
    """Strip the allocation suffix, which starts at the last hyphen, from the project name."""
    prefix_length = (
        f"length({project}) - length(substring_index({project}, '-', -1)) - 1"
    )
    return expr(
        f"IF(contains({project}, '-'), left({project}, {prefix_length}), {project})"
    )


def domain_suffixes(email: str) -> Column:
    """Return the domain of ``email`` and each of its parent domains, longest first."""
    domain = f"substring_index({email}, '@', -1)"
    label_count = f"length({domain}) - length(replace({domain}, '.')) + 1"
    return expr(
        f"transform(sequence({label_count}, 1), n -> substring_index({domain}, '.', -n))"
    )


def is_one_of(column: str, names: Sequence[str]) -> Column:
    """Check whether ``column`` is in ``names``, returning false for null input."""
    return col(column).isin(*names).eqNullSafe(True)


def is_yes(text: str) -> Column:
    """Check whether ``text`` is "yes" (case-insensitive), returning null for null input."""
    return expr(rf"{text} RLIKE r'(?i)\Ayes\z'")
