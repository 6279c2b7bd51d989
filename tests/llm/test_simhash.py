import random

import numpy as np
import pytest

from meterbook.llm import simhash
from meterbook.llm.queries import simhash_duplicates
from meterbook.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_by_simhash,
)
from meterbook.llm.vantage_tree import VantagePointTree
from meterbook.session import session_settings
from tests.llm import brute_force
from tests.llm.support import (
    TEXT_SCHEMA,
    TINY_BATCHES,
    assert_extra_columns_preserved,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted


def fingerprints(count, seed=1):
    """Generate unique fingerprints: random values, near-duplicate chains and a dense cluster."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1]
    while len(values) < count:
        base = rng.choice([rng.getrandbits(64), rng.choice(values), 12345])
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
@pytest.mark.parametrize("leaf_size", [1, 48])
def test_tree_close_pairs_match_brute_force(max_distance, leaf_size):
    points = fingerprints(2_000)
    pair_batches = VantagePointTree(points, leaf_size).close_pairs(points, max_distance)
    distances = np.bitwise_count(points[:, None] ^ points)
    expected = points[np.argwhere((distances > 0) & (distances <= max_distance))]
    assert sorted(np.concatenate(list(pair_batches)).tolist()) == expected.tolist()


def test_tree_prunes_most_leaves():
    points = np.random.default_rng(1).integers(2**64, size=200_000, dtype=np.uint64)
    tree = VantagePointTree(points)
    leaf_visits = sum(
        len(leaf_queries) for _, leaf_queries in tree.reach(points[:100], 4)
    )
    assert leaf_visits / 100 < 0.12 * len(tree.leaves)


def test_sharding_preserves_components_with_far_fewer_edges_than_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "LARGEST_SHARD", 200)
    monkeypatch.setattr(simhash, "BLOCK", 500)
    points = fingerprints(4_000)
    signed = points.view(np.int64).tolist()
    with session_settings(spark, TINY_BATCHES):
        edges = collect_sorted(
            link_fingerprints(make_df(spark, "fingerprint long", zip(signed)), 4)
        )
    expected = brute_force.hamming_groups(dict(zip(signed, points)))
    assert brute_force.component_min_ids(signed, edges) == expected
    assert len(edges) < (np.bitwise_count(points[:, None] ^ points) <= 4).sum() / 10


def test_fingerprints_match_reference_simhash(spark):
    long_text = random_text(random.Random(1), 150_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "a B\tc",
        "a b c d e",
        "É\x0bé\xa0x\x1cy z",
        "a " * 9,
        long_text,
    ]
    actual = collect_sorted(
        cluster_by_simhash(documents(spark, texts)), "fingerprint", by="doc_id"
    )
    assert [value % 2**64 for value in actual] == list(map(brute_force.simhash, texts))


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    text = random_text(random.Random(2), 3_000)
    rows = [(None, text), (1, None), (2, ""), (4, text), (4, text), (5, text + " more")]
    rows = with_clashing_columns(
        make_df(spark, TEXT_SCHEMA, [*rows, (5, "other"), (None, "alone")])
    )
    assert collect_sorted(cluster_by_simhash(rows), "doc_id", "component_id") == [
        *[(None, None), (None, 4), (1, 1), (2, 1)],
        *[(4, 4), (4, 4), (5, 4), (5, 5)],
    ]
    deduped_df = drop_near_duplicates(rows)
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        (1, None),
        (4, text),
        (5, "other"),
    ]
    assert_extra_columns_preserved(deduped_df)
    assert drop_near_duplicates(rows.limit(0)).collect() == []


def test_sample_document_clusters_match_brute_force(spark, data_dir):
    rows = sample_rows(data_dir, "documents", "doc_id", "text")
    doc_fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    component_ids = brute_force.hamming_groups(doc_fingerprints)
    assert collect_sorted(simhash_duplicates(spark, data_dir)) == sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in doc_fingerprints.items()
    )
