import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from meterbook.llm.frames import read_table
from meterbook.llm.language import fit_language_model, identify_language
from meterbook.llm.queries import document_languages
from tests.llm.support import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    sample_rows,
    unknown_language_texts,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "far": ["研究", "棟"]}


def random_language_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(random_language_text(rng, lang, 40), lang) for lang in [*SYLLABLES] * 20]
    rows += [(None, "void"), ("123", "void"), ("abc", None)]
    return fit_language_model(
        with_clashing_columns(make_df(spark, LABELLED_SCHEMA, rows)), steps=200
    )


def test_distinguishes_languages_by_byte_sequence(spark, model):
    rng, langs = random.Random(2), [*SYLLABLES] * 30
    texts = [
        random_language_text(rng, lang, num_words)
        for num_words, lang in enumerate(langs, start=1)
    ]
    result_df = identify_language(documents(spark, texts), model)
    assert model.languages == sorted(SYLLABLES)
    assert collect_sorted(result_df, "lang_pred", by="doc_id") == langs


def test_scores_long_text_without_truncation(spark, model):
    rng = random.Random(3)
    text = random_language_text(rng, "up", 40_000) + random_language_text(
        rng, "down", 60_000
    )
    prediction = identify_language(documents(spark, [text]), model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "down",
        pytest.approx(0.6, abs=0.01),
    )


def test_handles_edge_cases(spark, model):
    docs = [
        (None, "abcdef"),
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, "棟研究"),
        (4, "棟研究"),
    ]
    docs = with_clashing_columns(make_df(spark, TEXT_SCHEMA, docs))
    result_df = identify_language(docs, model)
    assert collect_sorted(result_df, "lang_pred", by="doc_id") == [
        "up",
        "und",
        "und",
        "und",
        "far",
        "far",
    ]
    assert collect_sorted(result_df.where("lang_pred = 'und'"), "score") == [0, 0, 0]
    assert_extra_columns_preserved(result_df, "score")
    assert identify_language(docs.limit(0), model).collect() == []

    untrained_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("abc", None)])
    )
    assert set(
        collect_sorted(identify_language(docs, untrained_model), "lang_pred")
    ) == {"und"}


def test_unknown_languages_score_low(spark, data_dir):
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    predictions = identify_language(
        documents(spark, unknown_language_texts()), model
    ).collect()
    assert all(
        row.lang_pred in model.languages and row.score < 0.1 for row in predictions
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels = dict(sample_rows(data_dir, "documents", "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    predictions = collect_sorted(document_languages(spark, data_dir))
    assert {
        doc_id for doc_id, is_held_out, _, _ in predictions if is_held_out
    } == held_out_ids
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_held_out, lang, _ in predictions
                if is_held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)

    corrupted_label = when(col("doc_id").isin(held_out_ids), "wrong").otherwise(
        col("lang")
    )
    corpus_df = read_table(spark, data_dir, "documents").withColumn(
        "lang", corrupted_label
    )
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(document_languages(spark, str(tmp_path))) == predictions
