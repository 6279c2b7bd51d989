"""Find similar vectors by sorting on random projections (Charikar, 2002).

Each pass builds a sort key from the signs of 64 random projections. Sorting by label and key places
similar vectors close together, and each vector is compared with a sliding window of the following
ones. Pairs that pass the exact cosine similarity check are unioned across passes.

Vectors are centred on their label's centroid before projection, since a shared direction would give
them all nearly the same signs. The number of passes a label needs still depends on its
distribution, so exact links are computed by brute force for a sample of *probe* vectors, and passes
are added until recall on those links reaches the target.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, posexplode

from meterbook.llm.forests import build_spanning_forest
from meterbook.llm.frames import stored
from meterbook.operators.crowding import repartition_for_fanout
from meterbook.operators.joins import absent_from, listed_in, lookup_join

KEY_BITS = 64
# Each sort shuffles one copy of the vectors per pass. Its shuffle is freed before the next sort.
PASSES_PER_SORT = 4
ROWS_PER_TASK = 50_000
# Number of vectors compared with their windows in each matrix multiplication.
BLOCK = 128
# Sample one in this many vectors as a probe, but at least about LEAST_PROBES per label if possible.
PROBE_INTERVAL = 100
LEAST_PROBES = 4_000
# Approximate number of vectors on each side of an all-pairs comparison tile.
TILE_SIDE = 8_192

_LABEL_KEYS = ["size", "label"]
_SORT_COLUMNS = ["size", "pass_no", "label", "key", "node"]


def find_windowed_links(
    nodes_df: DataFrame, min_cosine: float, window: int, recall: float, seed: int
) -> DataFrame:
    """Return the distinct similar pairs a < b found among nodes (node, label, vector).

    A node with at least ``window`` matches in one pass is *dense* and is marked with a self-loop.
    Links between dense nodes are replaced by a smaller set of pairs with the same connectivity.
    Vectors must be finite and non-zero.

    The number of passes for a label is doubled until the links of its non-dense probes reach the
    target ``recall``. If doubling brings no improvement, the label's non-dense vectors fall back to
    a brute-force comparison with the whole label.
    """

    def run_passes(df: DataFrame, passes: range) -> Iterator[DataFrame]:
        if total := df.count():
            for pass_batch in batched(passes, PASSES_PER_SORT):
                seeds = [(seed, pass_no) for pass_no in pass_batch]
                yield _sort_and_compare(df, total, seeds, min_cosine, window)

    def union_distinct(*dfs: DataFrame) -> DataFrame:
        return stored(reduce(DataFrame.union, dfs).distinct())

    def exclude_dense(df: DataFrame, links_df: DataFrame) -> DataFrame:
        return absent_from(
            df, flag_dense_nodes(links_df, window).where("dense"), "node"
        )

    nodes_df = stored(_with_centroids(nodes_df))
    if not (max_peers := nodes_df.agg(F.max("peers")).first()[0]):
        return nodes_df.selectExpr("node AS a", "node AS b")
    num_passes = estimate_required_passes(max_peers, min_cosine, window, recall)
    links_df = union_distinct(*run_passes(nodes_df, range(num_passes)))

    is_probe = f"pmod(xxhash64(node), peers) < greatest(peers / {PROBE_INTERVAL}, {LEAST_PROBES})"
    nodes_df = nodes_df.where(f"peers > {window}")
    ground_truth_df = _find_exact_links(
        exclude_dense(nodes_df.where(is_probe), links_df), nodes_df, min_cosine
    )
    low_recall_df = _find_low_recall_labels(
        exclude_dense(ground_truth_df, links_df), links_df, recall
    )
    while not low_recall_df.isEmpty():
        nodes_df = stored(listed_in(nodes_df, low_recall_df, *_LABEL_KEYS))
        prev_low_recall_df = low_recall_df
        links_df, num_passes = (
            union_distinct(
                links_df, *run_passes(nodes_df, range(num_passes, 2 * num_passes))
            ),
            2 * num_passes,
        )
        low_recall_df = _find_low_recall_labels(
            exclude_dense(
                listed_in(ground_truth_df, prev_low_recall_df, *_LABEL_KEYS), links_df
            ),
            links_df,
            recall,
        )
        if not (stalled_df := low_recall_df.intersect(prev_low_recall_df)).isEmpty():
            fallback_df = exclude_dense(
                listed_in(nodes_df, stalled_df, *_LABEL_KEYS), links_df
            )
            links_df = union_distinct(
                links_df,
                _find_exact_links(fallback_df, nodes_df, min_cosine).select("a", "b"),
            )
            low_recall_df = stored(low_recall_df.subtract(stalled_df))
    return links_df


def flag_dense_nodes(links_df: DataFrame, window: int) -> DataFrame:
    """Flag each linked ``node`` as ``dense`` if it has a self-loop or at least ``window`` links."""
    edges_df = links_df.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    is_dense = expr(f"bool_or(node = other) OR count(*) >= {window} AS dense")
    return edges_df.groupBy("node").agg(is_dense)


def estimate_required_passes(
    num_vectors: int, min_cosine: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to find a pair at the threshold with probability ``recall``.

    A pair is compared if its keys share a prefix long enough to narrow the vectors to one window.
    One extra bit accounts for uneven projection splits. Clustered vectors need more passes.
    """
    bit_match_prob = 1 - math.acos(min_cosine) / math.pi
    collision_prob = min(
        bit_match_prob ** (math.log2(max(num_vectors / window, 1)) + 1), recall
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def iter_unit_vectors(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start index, float64 unit vectors) for each run of vectors with the same dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = np.flatnonzero(np.diff(lengths, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(lengths)]):
        values = pc.list_flatten(vectors[start:end]).to_numpy().reshape(end - start, -1)
        values = values.astype(float) / np.abs(values).max(axis=1, keepdims=True)
        yield start, values / np.linalg.norm(values, axis=1, keepdims=True)


def _with_centroids(nodes_df: DataFrame) -> DataFrame:
    """Add the dimension (``size``), plus the count (``peers``) and centroid per label and size."""
    nodes_df = nodes_df.selectExpr("node", "label", "vector", "size(vector) AS size")
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    centroids_df = (
        nodes_df.withColumn("norm", expr(norm_expr))
        .selectExpr(*_LABEL_KEYS, "norm", "posexplode(vector)")
        .groupBy(*_LABEL_KEYS, "pos")
        .agg(
            expr("float(nvl(avg(try_divide(col, norm)), 0)) AS mean"),
            expr("count(*) AS n"),
        )
        .groupBy(*_LABEL_KEYS)
        .agg(
            expr("max(n) AS peers"),
            expr("sort_array(collect_list(struct(pos, mean))).mean AS centre"),
        )
    )
    return lookup_join(nodes_df, centroids_df, _LABEL_KEYS)


def _find_exact_links(
    probes_df: DataFrame, nodes_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Find all links (a, b) of each probe ``node`` by brute-force comparison within its label."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ((_, unit_vectors),) = iter_unit_vectors(tile["vector"])
        is_probe = tile["asks"].to_numpy()
        node_ids = tile["node"].to_numpy()
        probe_vectors = unit_vectors[is_probe]
        peer_vectors = unit_vectors[~is_probe].T
        matches = [np.zeros((0, 2), int)]
        for offset in range(0, len(probe_vectors), BLOCK):
            is_similar = (
                probe_vectors[offset : offset + BLOCK] @ peer_vectors >= min_cosine
            )
            matches.append(np.argwhere(is_similar) + [offset, 0])
        probe_idx, peer_idx = np.concatenate(matches).T
        pairs = tile.select([*_LABEL_KEYS, "node"]).take(
            np.flatnonzero(is_probe)[probe_idx]
        )
        return pairs.append_column("partner", pa.array(node_ids[~is_probe][peer_idx]))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(df, probe_counts_df, _LABEL_KEYS, "inner").selectExpr(
            *_LABEL_KEYS,
            "node",
            "vector",
            f"{side == 'probes'} AS asks",
            f"pmod(hash(node), ceil({side} / {TILE_SIDE})) AS {side}_block",
            f"explode(sequence(0, ceil({other_side} / {TILE_SIDE}) - 1)) AS {other_side}_block",
        )

    probe_counts_df = probes_df.groupBy(*_LABEL_KEYS).agg(expr("count(*) AS probes"))
    tiles_df = assign_tiles(probes_df, "probes", "peers").unionByName(
        assign_tiles(nodes_df, "peers", "probes")
    )
    tile_keys = [*_LABEL_KEYS, "probes_block", "peers_block"]
    schema = nodes_df.selectExpr(
        *_LABEL_KEYS, "node", "node AS partner"
    ).schema.toNullable()
    pairs_df = (
        repartition_for_fanout(tiles_df, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, schema)
    )
    endpoint_exprs = "least(node, partner) AS a", "greatest(node, partner) AS b"
    return stored(
        pairs_df.where("node <> partner").selectExpr(
            *_LABEL_KEYS, "node", *endpoint_exprs
        )
    )


def _find_low_recall_labels(
    ground_truth_df: DataFrame, links_df: DataFrame, recall: float
) -> DataFrame:
    """Return the labels below the target ``recall``, with their number of ``missed`` links."""
    joined_df = ground_truth_df.join(
        links_df.withColumn("found", lit(True)), ["a", "b"], "left"
    )
    counts_df = joined_df.groupBy(*_LABEL_KEYS).agg(
        expr("count(*) AS n"), expr("count(found) AS found")
    )
    return stored(
        counts_df.where(f"found < n * {recall}D").selectExpr(
            *_LABEL_KEYS, "n - found AS missed"
        )
    )


def _sort_and_compare(
    nodes_df: DataFrame, total: int, seeds: list[tuple], min_cosine: float, window: int
) -> DataFrame:
    """Run one pass per seed and return the similar pairs (a, b).

    Range partitioning splits a label across tasks even if all of its vectors are identical.
    """
    sort_keys_udf = arrow_udf(
        lambda vectors, centroids: _compute_sort_keys(vectors, centroids, seeds),
        "array<long>",
    )
    keyed_df = nodes_df.select(
        "*", posexplode(sort_keys_udf("vector", "centre")).alias("pass_no", "key")
    )
    keyed_df = keyed_df.selectExpr(
        *_SORT_COLUMNS, "vector", "bigint(NULL) AS partner", "bigint(NULL) AS seam"
    )
    compared_df = stored(
        keyed_df.repartitionByRange(
            total * len(seeds) // ROWS_PER_TASK + 1, *_SORT_COLUMNS
        )
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(
            lambda batches: _compare_range(batches, min_cosine, window),
            keyed_df.schema.toNullable(),
        )
    )

    def compare_boundary_rows(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by([(key, "ascending") for key in _SORT_COLUMNS])
        return _find_similar_pairs(sorted_table, min_cosine, window)

    boundary_groups = compared_df.where("seam IS NOT NULL").groupBy("seam")
    boundary_pairs_df = boundary_groups.applyInArrow(
        compare_boundary_rows, "node long, partner long"
    )
    return (
        compared_df.where("seam IS NULL")
        .select("node", "partner")
        .union(boundary_pairs_df)
        .toDF("a", "b")
    )


def _compute_sort_keys(
    vectors: pa.Array, centroids: pa.Array, seeds: list[tuple]
) -> pa.Array:
    keys = np.zeros((len(vectors), len(seeds)), np.int64)
    for start, unit_vectors in iter_unit_vectors(vectors):
        means = pc.list_flatten(centroids[start : start + len(unit_vectors)]).to_numpy()
        centred_vectors = unit_vectors - means.reshape(unit_vectors.shape)
        for pass_idx, seed in enumerate(seeds):
            hyperplanes = np.random.default_rng(seed).normal(
                size=(unit_vectors.shape[1], KEY_BITS)
            )
            sign_bits = np.packbits(centred_vectors @ hyperplanes > 0, axis=1)
            keys[start : start + len(unit_vectors), pass_idx] = sign_bits.view(
                ">i8"
            ).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, keys.size + 1, len(seeds)), keys.ravel()
    )


def _find_similar_pairs(table: pa.Table, min_cosine: float, window: int) -> pa.Table:
    """Return similar (node, partner) pairs among sorted rows at most ``window`` positions apart."""
    labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    pass_numbers = table["pass_no"].to_numpy()
    matches = [np.zeros((0, 2), int)]
    for start, unit_vectors in iter_unit_vectors(table["vector"]):
        for offset in range(0, len(unit_vectors), BLOCK):
            candidates = unit_vectors[offset : offset + BLOCK + window]
            matches.append(
                start
                + offset
                + np.argwhere(candidates[:BLOCK] @ candidates.T >= min_cosine)
            )
    left_idx, right_idx = np.concatenate(matches).T
    in_window = (left_idx < right_idx) & (right_idx <= left_idx + window)
    in_window &= (labels[left_idx] == labels[right_idx]) & (
        pass_numbers[left_idx] == pass_numbers[right_idx]
    )
    pairs = np.column_stack([left_idx[in_window], right_idx[in_window]])
    node_ids = table["node"].to_numpy()

    is_dense = np.bincount(pairs.ravel(), minlength=len(node_ids)) >= window
    both_dense = is_dense[pairs].all(axis=1)
    self_loops = np.column_stack([node_ids[is_dense]] * 2)
    edges = np.concatenate(
        [
            node_ids[pairs[~both_dense]],
            build_spanning_forest(node_ids[pairs[both_dense]]),
            self_loops,
        ]
    )
    return pa.table({"node": edges.min(axis=1), "partner": edges.max(axis=1)})


def _compare_range(
    batches: Iterable, min_cosine: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's similar pairs, then its boundary rows for cross-partition comparison."""
    head = tail = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        head = pa.concat_tables([table] if head is None else [head, table])[:window]
        table = pa.concat_tables([table] if tail is None else [tail, table])
        tail = table[max(len(table) - window, 0) :]
        yield from _align_to_schema(
            _find_similar_pairs(table, min_cosine, window), table.schema
        )
    if head is not None:
        for boundary_id, boundary_rows in enumerate(
            (head, tail), start=TaskContext.get().partitionId()
        ):
            tagged_rows = boundary_rows.drop_columns("seam").append_column(
                "seam", [[boundary_id] * len(boundary_rows)]
            )
            yield from _align_to_schema(tagged_rows, boundary_rows.schema)


def _align_to_schema(table: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Convert ``table`` to record batches matching ``schema``, with nulls for missing columns."""
    null_columns = {field.name: pa.nulls(len(table), field.type) for field in schema}
    return pa.table(
        null_columns | dict(zip(table.column_names, table.columns))
    ).to_batches()
