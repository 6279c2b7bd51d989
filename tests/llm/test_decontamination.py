"""Tests for benchmark decontamination. All inline texts are synthetic."""

import random

import pytest

from meterbook.llm.decontamination import decontaminate
from meterbook.llm.queries import benchmark_overlap
from tests.llm.brute_force import benchmark_hits, sha256
from tests.llm.support import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("automaton_bytes", [10**6, 300])
def test_hits_match_brute_force_ngram_search(spark, automaton_bytes):
    rng = random.Random(1)

    def make_text(max_words):
        return "".join(
            rng.choices(
                ["a ", "A,", "b\n", "c-", "é ", "É "], k=rng.randint(3, max_words)
            )
        )

    items = [(n, make_text(14)) for n in range(40)]
    texts = [make_text(60) for _ in range(300)]
    result_df = decontaminate(
        documents(spark, texts),
        make_df(spark, ITEM_SCHEMA, items),
        5,
        automaton_bytes=automaton_bytes,
    )
    expected = benchmark_hits(dict(enumerate(texts)), items, size=5)
    assert collect_sorted(
        result_df, "n_words", "n_hit", "item_ids", by="doc_id"
    ) == list(expected.values())


def test_removes_spans_meeting_length_or_item_coverage_threshold(spark):
    items_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(1, "one two three four five six seven eight"), (2, "x y z w")],
    )
    texts = ["So: TWO, three (four) é é é.", "two three, and x", "y z!"]
    result_df = decontaminate(
        documents(spark, texts), items_df, min_words=3, item_coverage=0.5
    )
    assert collect_sorted(result_df, "clean_text", "spans", "discard", by="doc_id") == [
        ("So: […]) é é é.", [[1, 4]], False),
        ("two three, and x", [], False),
        ("[…]!", [[0, 2]], True),
    ]


def test_handles_edge_cases(spark):
    items_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(1, None), (2, "?!"), (None, "lost"), (3, "a b"), (3, "a b")],
    )
    long_text = "z " * 500_000 + "a b"
    docs = [(None, "lost"), (1, None), (2, ""), (3, "a b"), (3, "a b"), (4, long_text)]
    docs = with_clashing_columns(make_df(spark, TEXT_SCHEMA, docs))
    result_df = decontaminate(docs, items_df)
    assert collect_sorted(result_df, "n_words", "n_hit", "item_ids", by="doc_id") == [
        (1, 1, []),
        *[(0, 0, [])] * 2,
        *[(2, 2, ["3"])] * 2,
        (500_002, 2, ["3"]),
    ]
    assert collect_sorted(result_df.where("doc_id < 3"), "clean_text", by="doc_id") == [
        None,
        "",
    ]
    assert_extra_columns_preserved(result_df, "spans", "discard")
    assert decontaminate(docs.limit(0), items_df).collect() == []
    assert collect_sorted(decontaminate(docs, items_df.limit(0)), "n_hit") == [0] * 6


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, data_dir):
    texts = dict(sample_rows(data_dir, "documents", "doc_id", "text"))
    hits = benchmark_hits(texts, sample_rows(data_dir, "benchmark", "item_id", "text"))
    assert any(n_hit for _, n_hit, _ in hits.values())
    assert collect_sorted(benchmark_overlap(spark, data_dir)) == sorted(
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, item_ids) in hits.items()
    )
