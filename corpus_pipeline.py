"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact, interleave.

Every stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the input columns, including extra columns of any name.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from meterbook.llm.decontamination import decontaminate
from meterbook.llm.frames import (
    restore_passthrough_columns,
    read_table,
    stored,
    alias_passthrough_columns,
)
from meterbook.llm.language import fit_language_model, identify_language
from meterbook.llm.mixing import mix_sources, compute_temperature_weights
from meterbook.llm.personal_data import find_personal_data
from meterbook.llm.simhash import drop_near_duplicates

# Text in an unknown language scores near 0; an even mix of four languages scores 0.25.
MIN_LANGUAGE_SCORE = 0.2


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    The model is trained on the input's ``lang`` labels. If there are none, nothing is dropped.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs
    predictions = identify_language(alias_passthrough_columns(docs, "text"), model)
    return restore_passthrough_columns(
        predictions.where(col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the text and drop documents that are mostly contaminated."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    cleaned = decontaminate(
        alias_passthrough_columns(docs, "text", "n_chars"), benchmark, min_words=10
    )
    return restore_passthrough_columns(
        _replace_text(cleaned.where("NOT discard"), "clean_text"), docs
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII match with a placeholder such as ``<EMAIL>``."""
    redacted = find_personal_data(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    return restore_passthrough_columns(_replace_text(redacted, "redacted_text"), docs)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix in read order, with each sample's ``position`` and ``epoch``.

    The result has as many rows as ``docs``. Sources are weighted by the square root of their size,
    so large sources are downsampled and small ones are upsampled by repeating documents.
    """
    mixed = mix_sources(
        alias_passthrough_columns(docs, "doc_id", "source"),
        compute_temperature_weights(docs, exponent=0.5),
    )
    sampled = restore_passthrough_columns(
        mixed.where("position IS NOT NULL"), docs, "position", "epoch"
    )
    return sampled.orderBy("position")


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _replace_text(df: DataFrame, new_text_col: str) -> DataFrame:
    """Replace ``text`` with ``new_text_col``, updating ``n_chars`` (if present) on changed rows."""
    if "n_chars" in df.columns:
        new_length = when(col(new_text_col) != col("text"), length(new_text_col))
        df = df.withColumn("n_chars", coalesce(new_length, "n_chars"))
    return df.withColumn("text", col(new_text_col))
