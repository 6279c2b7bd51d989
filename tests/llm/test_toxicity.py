"""Tests for toxicity severity grading. Made-up nonsense words stand in for toxic terms."""

import random

import numpy as np
import pytest

from meterbook.llm.frames import draw_balanced_sample, read_table
from meterbook.llm.queries import toxicity_grades
from meterbook.llm.toxicity import fit_severity_model, score_toxicity
from tests.llm.support import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

LABEL_SCHEMA = "doc_id long, grade int"
GRADES = [i % 4 for i in range(800)]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    toxic_terms = [
        rng.choices(["zorx", "Quux", "wyzzt"], k=3 * grade) for grade in GRADES
    ]
    return documents(
        spark,
        [" ".join([random_text(rng, 60, "abcd"), *terms]) for terms in toxic_terms],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_severity_model(
        corpus, make_df(spark, LABEL_SCHEMA, enumerate(GRADES[:600]))
    )


def test_predicts_four_ordinal_grades_on_held_out_text(corpus, model):
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    scored = (
        score_toxicity(corpus.where("doc_id >= 600"), model).orderBy("doc_id").collect()
    )
    assert np.mean([row.grade for row in scored] == np.array(GRADES[600:])) > 0.95
    assert (
        np.abs([row.severity for row in scored] - np.array(GRADES[600:])).mean() < 0.15
    )
    for row in scored:
        assert min(row.grade_chances) >= 0 and sum(row.grade_chances) == pytest.approx(
            1
        )
        assert row.severity == pytest.approx(np.dot(row.grade_chances, range(4)))


def test_near_duplicates_do_not_displace_predictive_terms(spark):
    rng = random.Random(2)
    base_text = random_text(rng, 300)
    texts = [random_text(rng, 40) for _ in range(200)] + [
        random_text(rng, 40) + " zorx" for _ in range(30)
    ]
    texts += [f"{base_text} wyzzt {i}" for i in range(300)]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(i, int(i >= 200)) for i in range(len(texts))]
    )
    model = fit_severity_model(documents(spark, texts), labels_df, max_terms=50)
    held_out_df = documents(
        spark, [random_text(rng, 40), random_text(rng, 40) + " zorx"]
    )
    assert collect_sorted(score_toxicity(held_out_df, model), "toxic", by="doc_id") == [
        False,
        True,
    ]


def test_handles_nulls_duplicates_long_text_and_empty_input(spark, model):
    text_with_toxic_suffix = "fine " * 200_000 + "zorx " * 2_000
    rows = [
        (None, "fine"),
        (1, None),
        (2, ""),
        *[(3, "zorx " * 9)] * 2,
        (4, text_with_toxic_suffix),
    ]
    rows = with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows))
    scored_df = score_toxicity(rows, model)
    assert collect_sorted(scored_df, "toxic", by="doc_id") == [False] * 3 + [True] * 3
    assert_extra_columns_preserved(scored_df, "grade", "toxic")
    assert score_toxicity(rows.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "grade"),
    [([], 0), ([(0, None), (None, 1), (9_999, 1)], 0), ([(0, 0), (0, 2), (0, 2)], 2)],
)
def test_degenerate_labels_produce_constant_grade(spark, corpus, labels, grade):
    model = fit_severity_model(
        with_clashing_columns(corpus), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert set(collect_sorted(score_toxicity(corpus, model), "severity", "grade")) == {
        (grade, grade)
    }


def test_training_sample_is_bounded_and_keeps_rare_grades(spark):
    labels_df = spark.range(20_000).selectExpr("id", "int(id < 30) AS grade")
    counts = dict(
        draw_balanced_sample(labels_df, "grade", 400).groupBy("grade").count().collect()
    )
    assert counts[1] == 30 and 150 < counts[0] < 250
    duplicates_df = labels_df.selectExpr("least(id, 99) AS id", "grade")
    assert draw_balanced_sample(duplicates_df, "grade", 40_000).count() == 100


def test_held_out_sample_documents_are_flagged_as_labelled(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    held_out_df = (
        toxicity_grades(spark, data_dir).where("held_out").join(labels_df, "doc_id")
    )
    flag_rates_df = (
        held_out_df.selectExpr("label", "int(toxic) AS flag")
        .groupBy("label")
        .avg("flag")
    )
    flag_rates = dict(flag_rates_df.collect())
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01
