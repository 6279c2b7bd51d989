import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from meterbook.llm import mixing
from meterbook.llm.mixing import (
    mix_sources,
    schedule_pfair_period,
    compute_temperature_weights,
)
from meterbook.llm.queries import source_mix
from meterbook.operators.crowding import GROUP_LIMIT_SETTING
from meterbook.session import session_settings
from tests.llm.support import assert_extra_columns_preserved, with_clashing_columns
from tests.support import make_df, collect_sorted

SOURCE_SCHEMA = "doc_id long, source string"


def make_corpus(spark, **source_counts):
    return make_df(spark, SOURCE_SCHEMA, enumerate(Counter(source_counts).elements()))


def max_lag(schedule, shares):
    allocated, lags = Counter(), [0]
    for num_slots, source in enumerate(schedule, start=1):
        allocated[source] += 1
        lags += [
            abs(allocated[name] - share * num_slots) for name, share in shares.items()
        ]
    return max(lags)


def test_pfair_lag_stays_below_one_block():
    rng = random.Random(1)
    for _ in range(200):
        quotas = [1, *(rng.choice([0, 1, 2, 7, 40]) for _ in range(rng.randrange(8)))]
        source_by_slot = {
            slot: source
            for source, slots in enumerate(schedule_pfair_period(quotas))
            for slot in slots
        }
        shares = {
            source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
        }
        assert (
            max_lag([source_by_slot[slot] for slot in range(sum(quotas))] * 2, shares)
            < 1
        )


def test_slot_range_matches_sequential_schedule(monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_SLOTS", 16)
    rng = random.Random(3)
    for _ in range(150):
        quotas = [
            1,
            *(
                rng.randrange(rng.choice([3, 30, 900]))
                for _ in range(rng.randrange(14))
            ),
        ]
        period, allocated, expected = sum(quotas), [0] * len(quotas), []
        for slot in range(400):
            deadline, source, release = min(
                (-(-(block + 1) * period // quota), source, block * period // quota)
                for source, (quota, block) in enumerate(zip(quotas, allocated))
                if quota and block * period // quota <= slot
            )
            expected.append((slot, source, allocated[source], release, deadline))
            allocated[source] += 1
        for start in rng.sample(range(380), 20):
            assert (
                list(mixing.iter_pfair_slots(quotas, start, start + 20))
                == expected[start:][:20]
            )


def test_long_skewed_mix_stays_within_one_block_of_exact_weights(spark):
    source_expr = "string(IF(id % 3 = 0, 19, id % 19)) AS source"
    df = spark.range(210_000).selectExpr("id AS doc_id", source_expr)
    mixed_df = mix_sources(df, compute_temperature_weights(df)).where(
        "position IS NOT NULL"
    )
    samples = (
        mixed_df.selectExpr("position", "int(source) AS source")
        .toArrow()
        .sort_by("position")
    )
    ids = np.arange(210_000)
    sqrt_counts = np.sqrt(np.bincount(np.where(ids % 3 == 0, 19, ids % 19)))
    cumulative_counts = np.cumsum(
        samples["source"].to_numpy()[:, None] == np.arange(20), axis=0
    )
    assert np.array_equal(samples["position"], ids)
    lag = np.abs(
        cumulative_counts - np.outer(ids + 1, sqrt_counts / sqrt_counts.sum())
    ).max()
    assert lag < 1


@pytest.mark.parametrize("block", [1, 4])
def test_mix_follows_weights_and_repeats_only_exhausted_sources(spark, block):
    weights = {"web": 0.5, "books": 0.3, "code": 0.2}
    df = make_corpus(spark, web=700, books=250, code=30, spam=20)
    mixed_df = mix_sources(df, weights, length=800, block_size=block)
    samples = mixed_df.where("position IS NOT NULL").orderBy("position").collect()

    assert [row.position for row in samples] == list(range(800))
    assert all(
        row.release <= row.slot == row.position // block < row.deadline
        for row in samples
    )
    shares = {name: Fraction(str(weight)) for name, weight in weights.items()}
    assert max_lag([row.source for row in samples[::block]], shares) < 1
    assert Counter(row.source for row in samples) == {
        "web": 400,
        "books": 240,
        "code": 160,
    }
    assert {row.source for row in samples if row.epoch} == {"code"}
    assert len({(row.doc_id, row.epoch) for row in samples}) == 800
    assert set(collect_sorted(mixed_df, "doc_id")) == set(range(1_000))


def test_token_weighted_mix_packs_documents_into_full_blocks(spark):
    rng = random.Random(2)
    rows = [(doc_id, "books", rng.randint(200, 900)) for doc_id in range(20)]
    rows += [(doc_id, "chat", rng.randint(1, 9)) for doc_id in range(20, 220)]
    rows += [(220, "chat", None), (221, "chat", -3), (222, "blank", 0)]
    df = make_df(spark, f"{SOURCE_SCHEMA}, size int", rows)
    weights = {"books": 3, "chat": 1, "blank": 4}
    mixed_df = mix_sources(df, weights, length=6_400, block_size=64, measure="size")
    chunks = mixed_df.where("position IS NOT NULL").orderBy("position").collect()

    token_stream = []
    for chunk in chunks:
        assert (
            chunk.position == len(token_stream)
            and chunk.release <= chunk.slot < chunk.deadline
        )
        token_stream += [
            (chunk, offset) for offset in range(chunk.piece_start, chunk.piece_end)
        ]
    assert Counter(chunk.source for chunk, _ in token_stream) == {
        "books": 4_800,
        "chat": 1_600,
    }
    schedule = [chunk.source for chunk, _ in token_stream[::64]]
    assert max_lag(schedule, {"books": 0.75, "chat": 0.25}) < 1
    for source in ("books", "chat"):
        source_tokens = [
            (chunk, offset) for chunk, offset in token_stream if chunk.source == source
        ]
        first_chunks = [chunk for chunk, offset in source_tokens if offset == 0]
        expected = [
            (chunk.doc_id, offset)
            for chunk in first_chunks
            for offset in range(chunk.size)
        ]
        assert [(chunk.doc_id, offset) for chunk, offset in source_tokens] == expected[
            : len(source_tokens)
        ]
    assert {chunk.source for chunk in chunks if chunk.epoch} == {"chat"}
    assert (
        collect_sorted(mixed_df.where("doc_id >= 220"), "position", "piece_start")
        == [(None, None)] * 3
    )

    books_share = sum(size for _, _, size in rows[:20]) / sum(
        size for _, _, size in rows[:220]
    )
    proportional_weights = compute_temperature_weights(df, exponent=1, measure="size")
    assert proportional_weights == pytest.approx(
        {"books": books_share, "chat": 1 - books_share}
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    df = make_corpus(spark, a=200, b=100)
    weights = {"a": 2, "b": 1}

    def get_doc_order(df, seed):
        return collect_sorted(
            mix_sources(df, weights, seed=seed), "doc_id", by="position"
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_order = get_doc_order(df.repartition(3), seed=0)
    assert (
        get_doc_order(df, seed=0) == single_partition_order != get_doc_order(df, seed=1)
    )


@pytest.mark.parametrize("crowded_id", ["NULL", "7"])
def test_skewed_id_is_split_across_partitions_preserving_order(spark, crowded_id):
    df = spark.range(3_000).selectExpr(
        f"IF(id % 2 = 0, {crowded_id}, id) doc_id", "'a' source"
    )
    expected = collect_sorted(mix_sources(df, {"a": 1}), "position", "doc_id")
    settings = {
        GROUP_LIMIT_SETTING: "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        mixed_rows = (
            mix_sources(df, {"a": 1}).withColumn("task", spark_partition_id()).collect()
        )
    assert sorted((row.position, row.doc_id) for row in mixed_rows) == expected
    assert max(Counter(row.task for row in mixed_rows).values()) < 900


def test_small_sources_keep_individual_weights(spark):
    assert compute_temperature_weights(make_corpus(spark, a=9, b=1)) == {
        "a": 0.75,
        "b": 0.25,
    }
    df = spark.range(60_000).selectExpr("IF(id < 30000, 'big', string(id)) AS source")
    weights = compute_temperature_weights(df, exponent=1)
    small_sources = list(map(str, range(30_000, 60_000)))
    assert len(weights) == 30_001
    assert weights == {"big": 0.5} | dict.fromkeys(small_sources, 1 / 60_000)
    mixed_df = mix_sources(
        df.withColumn("doc_id", monotonically_increasing_id()), weights
    )
    sample_counts = Counter(
        collect_sorted(mixed_df.where("position IS NOT NULL"), "source")
    )
    assert sample_counts == {"big": 30_000} | dict.fromkeys(small_sources, 1)


def test_handles_edge_cases(spark):
    docs = [(None, "a"), (1, "a"), (1, "a"), (2, None), (3, "unnamed"), (4, None)]
    docs = with_clashing_columns(make_df(spark, SOURCE_SCHEMA, docs))
    mixed_df = mix_sources(docs, {"a": 1, None: 1, "absent": 5})
    assert [
        source == "a" for source in collect_sorted(mixed_df, "source", by="position")
    ] == [False, True] * 3
    assert collect_sorted(mixed_df, "doc_id") == [None, 1, 1, 2, 3, 4]
    assert_extra_columns_preserved(mixed_df, "position", "epoch", "block")
    assert collect_sorted(mix_sources(docs, {}), "position") == [None] * 6
    assert (
        mix_sources(docs.limit(0), compute_temperature_weights(docs.limit(0))).collect()
        == []
    )
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": -1})


def test_source_mix_follows_target_weights_on_sample_data(spark, data_dir):
    samples = (
        source_mix(spark, data_dir)
        .where("position IS NOT NULL")
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in samples] == list(range(1_000))
    shares = {row.source: row.target_weight for row in samples}
    assert max_lag([row.source for row in samples], shares) < 1
