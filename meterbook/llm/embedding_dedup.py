"""Cluster near-duplicate embeddings using the links found by sorted projection passes.

A sliding window misses links when a vector has more neighbours than the window size. Links among
such *dense* vectors are therefore recounted exactly, without materializing the pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, sort_array

from meterbook.llm.frames import stored
from meterbook.llm.projection_passes import (
    flag_dense_nodes,
    iter_unit_vectors,
    find_windowed_links,
)
from meterbook.operators.components import connected_components
from meterbook.operators.joins import lookup_join

# Approximate number of vectors per block in a blockwise comparison.
COUNT_BLOCK = 1_024

_IS_VALID_VECTOR = """label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    window: int = 64,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors (vec_id, embedding, label) within each label by cosine similarity.

    Two vectors are linked if their similarity is at least ``min_cosine``. For each integer
    ``vec_id``, returns ``n_links`` (its neighbour count), ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether it has that id). There are no false positive links.
    Each label gets as many passes as needed to reach the target ``recall`` on a sample of it.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have no label are
    never linked, nor are vectors of different lengths. Identical vectors are deduplicated for the
    search but counted individually. Rows that share an id are reduced to their minimum (label,
    vector), and rows with a null id are dropped. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "min_cosine and recall must lie between 0 and 1, and window be positive"
        )
    vectors = stored(
        embeddings.where("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(expr("min(struct(string(label) AS label, embedding AS vector)) AS own"))
        .select("vec_id", "own.*")
    )
    nodes = vectors.where(_IS_VALID_VECTOR).groupBy("label", "vector")
    nodes = stored(nodes.agg(F.min("vec_id").alias("node"), count("*").alias("copies")))
    links = find_windowed_links(nodes, min_cosine, window, recall, seed)
    components = connected_components(links)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    with_min_ids = lookup_join(components, min_ids, ["component"])
    components = stored(with_min_ids.selectExpr("node", "smallest AS component"))
    neighbour_counts = _count_neighbours(nodes, links, components, min_cosine, window)

    members = lookup_join(vectors, nodes, ["label", "vector"])
    members = members.selectExpr(
        "vec_id", "nvl(node, vec_id) AS node", "nvl(copies, 1) AS copies"
    )
    return lookup_join(
        members, components.join(neighbour_counts, "node"), ["node"]
    ).selectExpr(
        "vec_id",
        "copies - 1 + nvl(partners, 0) AS n_links",
        "nvl(component, node) AS component_id",
        "vec_id = component_id AS kept",
    )


def _count_neighbours(
    nodes: DataFrame,
    links: DataFrame,
    components: DataFrame,
    min_cosine: float,
    window: int,
) -> DataFrame:
    """For each linked ``node``, count the vectors in its neighbouring nodes."""
    directed_links = links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    dense_flags = flag_dense_nodes(links, window)
    linked_nodes = stored(
        nodes.drop("label").join(dense_flags, "node").join(components, "node")
    )
    neighbours = linked_nodes.selectExpr("node AS other", "copies", "dense")
    windowed_counts = (
        lookup_join(directed_links, neighbours, ["other"], "inner")
        .groupBy("node")
        .agg(expr("sum(copies) AS found"), expr("sum(IF(dense, 0, copies)) AS sparse"))
        .join(linked_nodes, "node")
    )
    partial_counts = windowed_counts.selectExpr(
        "node", "IF(dense, sparse, found) AS partners"
    )
    if not (dense_nodes := linked_nodes.where("dense")).isEmpty():
        partial_counts = partial_counts.union(
            _count_dense_neighbours(dense_nodes, min_cosine)
        )
    return partial_counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _count_dense_neighbours(dense_nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Return exact partial counts (node, partners) of links among each component's dense vectors.

    Vectors within half the threshold angle of the component's centroid are all linked to each
    other, so this *core* is counted without pairwise comparisons, regardless of its size. Only the
    remaining vectors (the *rim*) are compared blockwise against the core and each other.
    """
    norm_template = "sqrt(aggregate({}, 0D, (total, x) -> total + double(x) * x))"
    dense_nodes = dense_nodes.withColumn("norm", expr(norm_template.format("vector")))
    centroids = (
        dense_nodes.selectExpr("component", "norm", "posexplode(vector)")
        .groupBy("component", "pos")
        .agg(expr("avg(try_divide(col, norm)) AS mean"))
        .groupBy("component")
        .agg(expr("sort_array(collect_list(struct(pos, mean))).mean AS centre"))
    )
    dot_expr = "aggregate(zip_with(vector, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    min_core_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    is_core_expr = f"nvl(try_divide({dot_expr}, norm * {norm_template.format('centre')}) BETWEEN {min_core_cosine}D AND 2, false)"
    flagged_nodes = lookup_join(dense_nodes, centroids, ["component"])
    flagged_nodes = stored(
        flagged_nodes.selectExpr(
            "component", "node", "copies", "vector", f"{is_core_expr} AS core"
        )
    )
    component_sizes = flagged_nodes.groupBy("component").agg(
        expr("sum(if(core, copies, 0)) AS core_copies"),
        expr(f"ceil(count_if(core) / {COUNT_BLOCK}) AS cores"),
        expr(f"ceil(count_if(NOT core) / {COUNT_BLOCK}) AS rims"),
    )
    with_sizes = lookup_join(flagged_nodes, component_sizes, ["component"])
    tiles = with_sizes.where("rims > 0").selectExpr(
        *flagged_nodes.columns,
        "if(core, rims + pmod(xxhash64(node), cores), pmod(xxhash64(node), rims)) AS block",
        "explode(sequence(0, rims + if(core, 0, cores) - 1)) AS facing",
    )
    tiles = tiles.withColumn("tile", sort_array(array("block", "facing")))
    tile_counts = tiles.groupBy("component", "tile").applyInArrow(
        lambda tile: _count_tile_links(tile, min_cosine), "node long, partners long"
    )
    return tile_counts.union(
        with_sizes.where("core").selectExpr("node", "core_copies - copies")
    )


def _count_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Count the links between a tile's two blocks, or within the block for a diagonal tile."""
    ((_, unit_vectors),) = iter_unit_vectors(tile["vector"])
    block, paired_block, copies = (
        tile[name].to_numpy() for name in ("block", "facing", "copies")
    )
    left = np.flatnonzero(block <= paired_block)
    right = np.flatnonzero(block >= paired_block)
    adjacency = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
        left[:, None] != right
    )
    neighbour_counts = np.zeros(len(tile), np.int64)
    neighbour_counts[left], neighbour_counts[right] = (
        adjacency @ copies[right],
        adjacency.T @ copies[left],
    )
    return pa.table({"node": tile["node"], "partners": neighbour_counts})
