import numpy as np
import pytest

from meterbook.llm import embedding_dedup, projection_passes
from meterbook.llm.embedding_dedup import cluster_embeddings
from meterbook.llm.queries import embedding_duplicates
from meterbook.session import session_settings
from tests.llm.brute_force import cosine_groups
from tests.llm.support import TINY_BATCHES, sample_rows, with_clashing_columns
from tests.support import make_df, collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vector_clusters(sizes, spread, seed=1):
    """Return rows for Gaussian clusters of the given sizes, alternating clusters between two labels."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.repeat(np.arange(len(sizes)), sizes)
    vectors = rng.normal(size=(len(sizes), 32))[cluster_ids] + rng.normal(
        0, spread, (len(cluster_ids), 32)
    )
    vec_ids = rng.permutation(len(cluster_ids))
    return list(zip(vec_ids.tolist(), vectors.tolist(), (cluster_ids % 2).tolist()))


def test_finds_near_threshold_pairs_without_false_positives(spark):
    rows = make_vector_clusters([2] * 2_000, spread=0.27)
    actual = np.array(
        collect_sorted(
            cluster_embeddings(make_df(spark, VECTOR_SCHEMA, rows)),
            "n_links",
            by="vec_id",
        )
    )
    expected = np.array([n_links for _, n_links, _, _ in cosine_groups(rows)])
    assert 1_000 < expected.sum() < 3_000
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()


def make_topic_pairs(num_pairs):
    """Return unit vectors with cosine similarity 0.935 within pairs and about 0.8 across pairs."""
    rng = np.random.default_rng(4)
    bases = np.linalg.qr(rng.normal(size=(num_pairs, 63, 2)))[0]
    residuals = np.concatenate([bases[:, :, 0], bases @ [0.675, np.sqrt(1 - 0.675**2)]])
    return np.column_stack(
        [np.full(len(residuals), np.sqrt(0.8)), np.sqrt(0.2) * residuals]
    )


def test_finds_pairs_in_large_label_with_anisotropic_vectors(spark):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(make_topic_pairs(3_000).tolist())
    ]
    actual = np.array(
        collect_sorted(
            cluster_embeddings(make_df(spark, VECTOR_SCHEMA, rows)),
            "n_links",
            by="vec_id",
        )
    )
    expected = np.array([n_links for _, n_links, _, _ in cosine_groups(rows)])
    recall = actual.sum() / expected.sum()
    assert expected.sum() >= 6_000 and (actual <= expected).all()
    assert recall >= 0.999


def test_falls_back_to_all_pairs_when_more_passes_do_not_improve_recall(
    spark, monkeypatch
):
    empty_df = make_df(spark, "a long, b long", [])
    monkeypatch.setattr(projection_passes, "_sort_and_compare", lambda *_: empty_df)
    monkeypatch.setattr(projection_passes, "LEAST_PROBES", 30)
    monkeypatch.setattr(projection_passes, "TILE_SIDE", 50)
    rows = make_vector_clusters([3] * 100, spread=0.25)
    assert collect_sorted(
        cluster_embeddings(make_df(spark, VECTOR_SCHEMA, rows))
    ) == cosine_groups(rows)


def test_link_counts_are_exact_for_clusters_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "COUNT_BLOCK", 50)
    rows = make_vector_clusters([400, 200, 5, 1, 1], spread=0.19)
    rows += [(1_000 + i, *rows[i % 2 * 600][1:]) for i in range(300)]
    result_df = cluster_embeddings(make_df(spark, VECTOR_SCHEMA, rows), window=16)
    assert collect_sorted(result_df) == cosine_groups(rows)


def find_links(spark, rows, window):
    nodes_df = make_df(spark, VECTOR_SCHEMA, rows)
    nodes_df = nodes_df.selectExpr(
        "vec_id AS node", "embedding AS vector", "string(label)"
    )
    return collect_sorted(
        projection_passes.find_windowed_links(
            nodes_df, 0.93, window, recall=0.8, seed=0
        )
    )


def test_windows_span_batch_and_partition_boundaries(spark, monkeypatch):
    rows = make_vector_clusters([4] * 100, spread=0.2)
    expected = find_links(spark, rows, window=4)
    monkeypatch.setattr(projection_passes, "ROWS_PER_TASK", 50)
    with session_settings(spark, TINY_BATCHES):
        assert find_links(spark, rows, window=4) == expected


def test_large_cluster_is_not_expanded_into_all_pairs(spark):
    # Each node may emit one marker, plus one edge per pass.
    max_links_per_node = 1 + projection_passes.estimate_required_passes(
        3_000, 0.93, 64, recall=0.8
    )
    links = find_links(spark, make_vector_clusters([3_000], spread=0.02), window=64)
    assert len(links) <= 3_000 * max_links_per_node


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 2),
        (23, [1, 1, 0], 1),
    ]
    rows += [
        *[(30, [1, 1], 1)] * 2,
        (31, [3e38, 3e38], 1),
        (32, [1, 1], 1),
        (None, [1, 1], 1),
    ]
    rows += [(32, [9, -9], 1)]
    df = with_clashing_columns(make_df(spark, VECTOR_SCHEMA, rows))
    assert collect_sorted(cluster_embeddings(df)) == [
        *[(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22, 23]],
        *[(vec_id, 2, 30, vec_id == 30) for vec_id in (30, 31, 32)],
    ]
    assert cluster_embeddings(df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        cluster_embeddings(df, recall=1)


def test_embedding_duplicates_matches_brute_force_on_sample_data(spark, data_dir):
    rows = sample_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    assert collect_sorted(embedding_duplicates(spark, data_dir)) == cosine_groups(rows)
