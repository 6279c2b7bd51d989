"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.operators.crowding import group_limit
from meterbook.operators.joins import lookup_join
from meterbook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in columns ``a`` and ``b`` with a representative of its ``component``.

    Each iteration merges every node into the minimum-hash node within two hops, until no edges
    remain. This shrinks the graph by a constant factor even on long chains. The minimum is a plain
    aggregate, so high-degree nodes do not cause skew.

    This is local contraction, from Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
    via Local Contractions" (2018).
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while (edge_count := edges.count()) or not mappings:
        # The graph shrinks quickly, so coalesce to avoid writing many small files.
        num_files = edge_count // group_limit(edges.sparkSession) + 1
        mappings.append(
            materialize(
                _find_min_hash_neighbors(edges, seed=len(mappings)).coalesce(num_files)
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]).coalesce(num_files))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _find_min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_by_hash(candidates: DataFrame, candidate_expr: str) -> DataFrame:
        candidates = candidates.selectExpr(
            "explode(array(a, b)) AS node", f"{candidate_expr} AS offer"
        )
        return candidates.groupBy("node").agg(
            expr(f"min_by(offer, xxhash64({seed}, offer))")
        )

    one_hop_min = select_min_by_hash(
        edges, f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    )
    endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS via")
    two_hop_candidates = lookup_join(
        endpoints, one_hop_min.toDF("via", "beyond"), ["via"], "inner"
    )
    return select_min_by_hash(two_hop_candidates, "beyond").toDF("node", "component")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "one"), "a")
        .join(mapping.toDF("b", "other"), "b")
        .where("one <> other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
        .distinct()
    )
