"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from meterbook.llm.archive import Archive
from meterbook.llm.decontamination import decontaminate
from meterbook.llm.embedding_dedup import cluster_embeddings
from meterbook.llm.extraction import extract_main_text
from meterbook.llm.frames import read_table
from meterbook.llm.language import fit_language_model, identify_language
from meterbook.llm.mixing import mix_sources, compute_temperature_weights
from meterbook.llm.personal_data import SEED_RULES, find_personal_data
from meterbook.llm.repeats import remove_duplicate_substrings
from meterbook.llm.simhash import cluster_by_simhash
from meterbook.llm.toxicity import fit_severity_model, score_toxicity
from meterbook.llm.warc import index_records, read_warc, write_warc
from meterbook.storage.scratch import output_folder


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as a single string, with boilerplate removed."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.selectExpr(
        "page_id",
        "url",
        "array_join(blocks, ' ') AS text",
        "bigint(length(text)) AS n_chars",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with benchmark items.

    Items shorter than ten words must match in full.
    """
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontaminate(
        documents, benchmark, min_words=10, item_coverage=1.0
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 (harmless) through 1 (mild) to 2 (severe).

    The model is trained on the ``toxic`` flags of three quarters of the labels, leaving the
    documents marked ``held_out`` for evaluation.
    """
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    train_labels = train_labels.selectExpr("doc_id", "toxic AS grade")
    model = fit_severity_model(documents, train_labels, split_top_grade=2)
    return score_toxicity(documents, model).select(
        "doc_id",
        "toxic",
        "p_toxic",
        "severity",
        "grade",
        _is_held_out().alias("held_out"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data as ``kind:start:end`` spans.

    The per-kind counts and ``base_sha256`` cover the spans matched by the seed rules, and
    ``n_learned`` counts those added by the learned patterns.
    """
    kinds = array(*map(lit, SEED_RULES))
    seed_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_seed_spans(kind: str) -> Column:
        return size(F.filter(seed_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        ranked_spans = transform(
            spans,
            lambda span: struct(
                array_position(kinds, span["kind"]), span.alias("span")
            ),
        )
        span_strings = transform(
            sort_array(ranked_spans)["span"],
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(span_strings, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_seed_spans(kind).alias(f"n_{kind}") for kind in SEED_RULES),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(seed_spans)).cast("long").alias("n_learned"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its cluster representative."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_by_simhash(documents, shingle_words=4, max_distance=4).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-length read order, weighting each source by the square root of its size."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(documents, compute_temperature_weights(documents, exponent=0.5))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every page, export the archive as WARC files and return an index of their records.

    If ``out_dir`` is given, it must be a new directory; the archive and WARC files are kept there.
    """
    output_path = output_folder(spark, out_dir)
    archive = Archive(output_path / "archive")
    archive.add_pages(read_table(spark, data_dir, "pages"), min_revisit_bytes=100)
    write_warc(archive.records(), output_path / "warc")
    return index_records(read_warc(output_path / "warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing previously seen substrings of at least 100 bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes_expr = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_duplicate_substrings(documents, min_bytes=100).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the ``held_out`` split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(~_is_held_out()))
    return identify_language(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from all model training."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")
