import os
import random

import numpy as np
import pytest

from meterbook.llm import window_runs
from meterbook.llm.queries import repeated_passages
from meterbook.llm.repeats import (
    compute_longest_previous_factors,
    remove_duplicate_substrings,
)
from meterbook.session import session_settings
from tests.llm.brute_force import sha256, without_repeats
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


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    result_df = remove_duplicate_substrings(
        documents(spark, texts), min_bytes, **options
    )
    expected = without_repeats(dict(enumerate(texts)), min_bytes)
    assert collect_sorted(result_df, "removed", "kept", by="doc_id") == list(
        expected.values()
    )


def test_longest_previous_factors_match_brute_force():
    text = bytes(random.Random(1).choices(b"\x00a\xff", k=400))
    windows = [text[start : start + 8] for start in range(393)]
    expected = [
        max(
            (len(os.path.commonprefix([window, previous])) for previous in windows[:i]),
            default=0,
        )
        for i, window in enumerate(windows)
    ]
    window_matrix = np.array([list(window) for window in windows], np.uint8)
    assert compute_longest_previous_factors(window_matrix).tolist() == expected


@pytest.mark.parametrize("min_bytes", [1, 12, 100])
def test_deduplicates_copied_and_periodic_passages_in_random_texts(
    spark, min_bytes, monkeypatch
):
    monkeypatch.setattr(window_runs, "HASH_BLOCK", 700)
    rng, texts = random.Random(min_bytes), ["é" * 60]
    for _ in range(80):
        source = rng.choice(texts)
        fragments = [
            random_text(rng, rng.randrange(30), "abcdé\x00"),
            source[rng.randrange(len(source) + 1) :][: rng.randrange(300)],
            random_text(rng, rng.randint(1, 4)) * rng.randrange(40),
        ]
        texts.append(rng.choice([source, *["".join(rng.sample(fragments, 3))] * 5]))
    with session_settings(spark, TINY_BATCHES):
        assert_matches_brute_force(spark, rng.sample(texts, len(texts)), min_bytes)


def test_frequent_passage_is_partitioned_by_longer_anchors(spark):
    rng = random.Random(2)
    shared_passages = [random_text(rng, num_words) for num_words in (9, 16, 50)]
    texts = [
        random_text(rng, 20) + rng.choice(shared_passages) + random_text(rng, 20)
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, texts, 100, anchor_fragments=5)


def test_matches_do_not_cross_documents_and_may_overlap(spark):
    result_df = remove_duplicate_substrings(
        documents(spark, ["abc", "def", "abcdef", "xxxxxx", "_bcde_"]), 4
    )
    assert collect_sorted(result_df, "kept", by="doc_id") == [
        b"abc",
        b"def",
        b"abcdef",
        b"x",
        b"__",
    ]


def test_kept_text_has_no_partial_or_spurious_utf8_characters(spark):
    texts = ["ä shared é", "a ö shared ĩ b", None]
    result_df = remove_duplicate_substrings(documents(spark, texts), min_bytes=8)
    assert bytes(collect_sorted(result_df, "kept", by="doc_id")[1]) == "a öĩ b".encode()
    assert collect_sorted(result_df, "kept_text", by="doc_id") == [
        "ä shared é",
        "a öĩ b",
        "",
    ]

    # The shared substring includes the last byte of one UTF-8 character and the first byte of another.
    result_df = remove_duplicate_substrings(
        documents(spark, ["ĩ shared ä", "a é shared ö b"]), min_bytes=8
    )
    assert bytes(collect_sorted(result_df, "kept", by="doc_id")[1]) == "a ö b".encode()
    assert collect_sorted(result_df, "kept_text", by="doc_id") == ["ĩ shared ä", "a  b"]


def test_handles_edge_cases(spark):
    text = random_text(random.Random(3), 40)
    long_text = random_text(random.Random(4), 100_000)
    docs = [(None, text), (1, None), (2, ""), *[(3, text)] * 2, *[(4, text + "!")] * 2]
    docs += [(5, f"{long_text}|{long_text}"), (6, "z" * 1_000_000)]
    docs = with_clashing_columns(make_df(spark, TEXT_SCHEMA, docs))
    result_df = remove_duplicate_substrings(docs)
    expected = [text, "", "", text, text, "!", "!", f"{long_text}|", "z"]
    assert collect_sorted(result_df, "kept", by="doc_id") == [
        text.encode() for text in expected
    ]
    assert_extra_columns_preserved(result_df, "removed", "kept")
    assert remove_duplicate_substrings(docs.limit(0)).collect() == []

    same_id_df = remove_duplicate_substrings(
        make_df(spark, TEXT_SCHEMA, [(1, text + "!"), (1, text + "?")])
    )
    assert sorted(map(len, collect_sorted(same_id_df, "kept"))) == [1, len(text) + 1]


def test_repeated_passages_matches_brute_force_on_sample_data(spark, data_dir):
    texts = dict(sample_rows(data_dir, "documents", "doc_id", "text"))
    byte_counts = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert collect_sorted(repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            byte_counts[doc_id],
            byte_counts[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in without_repeats(texts).items()
    ]
