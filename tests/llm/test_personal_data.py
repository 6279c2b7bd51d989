"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

import random

from pyspark.sql.functions import lit

from meterbook.llm.personal_data import find_personal_data
from meterbook.llm.queries import personal_data_spans
from tests.llm.brute_force import find_pii_spans, sha256
from tests.llm.support import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

CARD = "4111 1111 1111 1111"


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "0",
        "25",
        "256",
        "😀",
        "b.c",
        "1.2.3",
    ]
    fragments += [CARD, "+49 30 12345", "x@y.z"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)]
    actual = collect_sorted(
        find_personal_data(documents(spark, texts), iterations=0), "spans", by="doc_id"
    )
    for text, spans in zip(texts, actual):
        rule_based_spans = [
            (span.kind, span.start, span.end) for span in spans if not span.learned
        ]
        assert sorted(rule_based_spans) == sorted(find_pii_spans(text)), text


def test_bootstrapping_learns_patterns_from_discovered_identifiers(spark):
    local_numbers = [f"555-01{number:02}" for number in range(12)]
    texts = [f"Do call me at +1 202 555 0{number:03}." for number in range(150)]
    texts += [f"Or call me at {number}." for number in local_numbers]
    texts += [f"Our hotline: {number}." for number in [*local_numbers, "0800/77777"]]
    texts += [
        f"See order {number}."
        for number in [*range(700_000, 700_030), "+1 202 555 0000"]
    ]
    corpus_df = documents(spark, texts)

    def redact(iterations):
        result_df = find_personal_data(corpus_df, iterations=iterations)
        return dict(collect_sorted(result_df, "text", "redacted_text"))

    first_pass, converged = redact(1), redact(3)
    assert first_pass["Or call me at 555-0103."] == "Or call me at <PHONE>."
    assert first_pass["Our hotline: 0800/77777."] == "Our hotline: 0800/77777."
    assert converged["Our hotline: 0800/77777."] == "Our hotline: <PHONE>."
    assert converged["See order 700001."] == "See order 700001."


def test_known_identifiers_seed_custom_pii_type(spark):
    corpus_df = documents(
        spark, [f"Staff no. EMP-{number}" for number in range(100, 110)]
    )
    known_ids = [("staff", f"EMP-{number}") for number in range(100, 109)]
    seeds_df = make_df(
        spark, "kind string, value string", [*known_ids, (None, "x"), ("staff", None)]
    )
    assert set(
        collect_sorted(find_personal_data(corpus_df, seeds_df), "redacted_text")
    ) == {"Staff no. <STAFF>"}


def test_redaction_preserves_other_text_and_merges_overlaps(spark):
    texts = [
        "😀 a@b.example\n10.0.0.1",
        "é 1.2.3.4@host.example é",
        f"{CARD}, 999.1.1.1",
    ]
    actual = collect_sorted(
        find_personal_data(documents(spark, texts)), "redacted_text", by="doc_id"
    )
    assert actual == ["😀 <EMAIL>\n<IP>", "é <IP><EMAIL> é", "<CARD>, 999.1.1.1"]


def test_redacts_pii_adjacent_to_other_numbers(spark):
    card_digits = CARD.replace(" ", "")
    expected = {
        "+1 (202) 555-0172 198.51.100.7": "<PHONE> <IP>",
        f"{CARD} 192.0.2.1": "<CARD> <IP>",
        f"1234567890123456 {card_digits}": "1234567890123456 <CARD>",
    }
    assert {kind for text in expected for kind, _, _ in find_pii_spans(text)} == {"ip"}
    result_df = find_personal_data(documents(spark, list(expected)))
    assert dict(collect_sorted(result_df, "text", "redacted_text")) == expected
    assert all(
        span.learned == (span.kind != "ip")
        for row in result_df.collect()
        for span in row.spans
    )


def test_handles_edge_cases(spark):
    long_runs = "a" * 300_000 + " @ " + "1 " * 100_000 + "b " + "1" * 100_000
    many_emails = "é x@y.example " * 20_000
    docs = [
        (None, "x@y.z"),
        (1, None),
        (2, ""),
        *[(3, "x@y.z")] * 2,
        (4, long_runs),
        (5, many_emails),
    ]
    docs = with_clashing_columns(make_df(spark, TEXT_SCHEMA, docs))
    result_df = find_personal_data(docs)
    expected = [
        "<EMAIL>",
        None,
        "",
        "<EMAIL>",
        "<EMAIL>",
        long_runs,
        "é <EMAIL> " * 20_000,
    ]
    assert collect_sorted(result_df, "redacted_text", by="doc_id") == expected
    assert_extra_columns_preserved(result_df.where("doc_id < 4"), "spans")
    assert find_personal_data(docs.where(lit(False))).collect() == []


def test_spans_match_brute_force_on_sample_data_without_python_udfs(
    spark, data_dir, capsys
):
    expected = []
    for doc_id, text in sample_rows(data_dir, "documents", "doc_id", "text"):
        spans = find_pii_spans(text)
        kinds = [kind for kind, _, _ in spans]
        digest = sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))
        expected.append(
            (doc_id, *map(kinds.count, ["email", "ip", "card", "phone"]), digest)
        )
    result_df = personal_data_spans(spark, data_dir)
    assert collect_sorted(result_df, *result_df.columns[:6]) == sorted(expected)
    assert result_df.where(
        "n_learned = 0 AND sha2(spans, 256) <> base_sha256"
    ).isEmpty()
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
