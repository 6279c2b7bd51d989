"""Toxicity grading using cumulative-link ordinal regression on sparse text features.

Each document has one latent score, the weighted sum of its features, and has grade k or higher with
probability sigmoid(score - threshold k). All grades share the weights, and the thresholds are
constrained to be increasing. See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

import re
from collections import Counter
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    sqrt,
    stddev_pop,
    xxhash64,
)

from meterbook.llm.frames import (
    draw_balanced_sample,
    make_batched_udf,
    expand_struct,
    stored,
    encode_utf8,
    with_struct_fields,
)
from meterbook.operators.joins import lookup_join

STEM_LENGTHS = (4, 6)
# Added to the text length when normalising term counts, so a single word cannot dominate.
LENGTH_PRIOR = 50
# Feature selection threshold: standard errors between a term's mean grade and the overall mean.
MIN_ASSOCIATION = 2.0
FIT_STEPS = 400
# Training texts are near-duplicates if their bottom-k sketches of shingle hashes overlap.
SKETCH_SIZE, SHINGLE_WORDS = 3, 5

_WORD_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per term and one threshold per grade above the lowest."""

    terms: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, text: bytes) -> tuple[float, int, list[float], float, bool]:
        """Return the values of the columns that ``score_toxicity`` adds."""
        columns, values = _extract_features(self.terms, text)
        exceedance_probs = _sigmoid(self.weights[columns] @ values - self.thresholds)
        grade_probs = -np.diff([1, *exceedance_probs, 0])
        p_toxic = float(grade_probs[self.grades > 0].sum())
        median = int(self.grades[(exceedance_probs > 0.5).sum()])
        return (
            float(grade_probs @ self.grades),
            median,
            grade_probs.tolist(),
            p_toxic,
            p_toxic > 0.5,
        )


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    split_top_grade: int = 1,
    sample_size: int = 20_000,
    max_terms: int = 4_096,
    l1_penalty: float = 0.3,
) -> SeverityModel:
    """Fit a model on documents (doc_id, text) that have a label (doc_id, grade; 0 is harmless).

    Training uses at most ``sample_size`` labels, balanced across grades. The features are the
    ``max_terms`` words and stems most associated with the grade. ``l1_penalty`` regularises their
    weights, penalising weakly associated terms more heavily. For labels that flag abuse without
    rating its severity, ``split_top_grade`` splits the top grade into that many equal-sized grades
    using the scores from an initial fit.

    Labels containing nulls or lacking a document or text are ignored. A document or text with
    multiple labels counts once, with its highest grade. Near-duplicates within a grade also count
    once. With no labels, the model always predicts grade 0.
    """
    doc_grades = labels.select("doc_id", col("grade").cast("int")).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    examples = stored(
        documents.select("doc_id", encode_utf8("text").alias("text"))
        .where(F.length("text") > 0)
        .join(
            broadcast(draw_balanced_sample(doc_grades, "grade", sample_size)), "doc_id"
        )
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
        .withColumn("id", xxhash64("text"))
    )
    examples = examples.join(
        stored(_find_near_duplicate_ids(examples)), "id", "left_anti"
    )
    associations = _select_discriminative_terms(examples, max_terms)
    vocabulary = {term: column for column, term in enumerate(associations)}
    features_udf = make_batched_udf(
        lambda text: _extract_features(vocabulary, text),
        "at array<int>, value array<float>",
    )
    vectors = examples.select("grade", "id", expand_struct(features_udf("text")))
    sample = vectors.orderBy("id").limit(sample_size).toArrow()
    if not len(sample):
        return SeverityModel({}, np.zeros(0), np.zeros(0), np.zeros(1, int))

    matrix = _SparseMatrix(
        pc.list_parent_indices(sample["at"]).to_numpy(),
        pc.list_flatten(sample["at"]).to_numpy(),
        pc.list_flatten(sample["value"]).to_numpy(),
        (len(sample), len(vocabulary)),
    )
    strengths = np.abs(list(associations.values()))
    scales = 2 * strengths / strengths.max(initial=1)
    grades = sample["grade"].to_numpy().copy()
    weights, thresholds = _fit_ordinal_regression(
        matrix.scaled(scales), grades, l1_penalty
    )
    if split_top_grade > 1 and grades.max() > 0:
        is_top_grade = grades == grades.max()
        scores = matrix.times(weights * scales)[is_top_grade]
        bin_edges = np.quantile(scores, np.arange(1, split_top_grade) / split_top_grade)
        grades[is_top_grade] += np.searchsorted(bin_edges, scores).astype(grades.dtype)
        scales *= weights != 0
        weights, thresholds = _fit_ordinal_regression(
            matrix.scaled(scales), grades, l1_penalty
        )
    return SeverityModel(vocabulary, weights * scales, thresholds, np.unique(grades))


def score_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score the toxicity of each document's full ``text``.

    Adds the expected ``severity``, the median ``grade``, ``grade_chances`` (probabilities in model
    grade order), ``p_toxic`` (the probability of a grade above 0) and ``toxic`` (p_toxic > 0.5).

    Null or empty text is scored as having no vocabulary terms. Rows are scored independently,
    including duplicates. Other columns pass through unless their name collides with an added one.
    """
    schema = "severity double, grade int, grade_chances array<double>, p_toxic double, toxic boolean"
    return with_struct_fields(
        documents, "text", make_batched_udf(model.predict, schema)(encode_utf8("text"))
    )


def _word_to_terms(word: str) -> list[str]:
    return [
        word,
        *[word[:length] + "*" for length in STEM_LENGTHS if len(word) >= length],
    ]


def _tokenise(text: bytes) -> list[str]:
    return _WORD_PATTERN.findall(text.decode(errors="replace").lower())


def _extract_features(
    vocabulary: dict[str, int], text: bytes
) -> tuple[list[int], list[float]]:
    words, counts = _tokenise(text), Counter()
    for word, count in Counter(words).items():
        for term in _word_to_terms(word):
            if term in vocabulary:
                counts[vocabulary[term]] += count
    scale = 10 / (len(words) + LENGTH_PRIOR) ** 0.5
    return list(counts), [count * scale for count in counts.values()]


def _find_near_duplicate_ids(examples: DataFrame) -> DataFrame:
    """Return the ids of redundant near-duplicate examples, which would bias feature selection."""

    def compute_sketch(text: bytes) -> list[int]:
        words = _tokenise(text)
        shingles = zip(*(words[offset:] for offset in range(SHINGLE_WORDS)))
        hashes = {
            xxhash.xxh64_intdigest(" ".join(shingle).encode()) >> 1
            for shingle in shingles
        }
        return nsmallest(SKETCH_SIZE, hashes)

    hash_col = explode(make_batched_udf(compute_sketch, "array<long>")("text")).alias(
        "mark"
    )
    sketch_hashes = stored(examples.select("id", "grade", hash_col))
    min_ids = sketch_hashes.groupBy("mark", "grade").agg(F.min("id").alias("first"))
    return (
        lookup_join(sketch_hashes, min_ids, ["mark", "grade"])
        .where("id <> first")
        .select("id")
    )


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the terms whose documents deviate most from the mean grade, with their z-scores."""
    mean, stddev = examples.agg(avg("grade"), stddev_pop("grade")).first()
    if not stddev:
        return {}
    distinct_terms_udf = make_batched_udf(
        lambda text: list(
            {term for word in set(_tokenise(text)) for term in _word_to_terms(word)}
        ),
        "array<string>",
    )
    z_score = F.round((avg("grade") - mean) * sqrt(F.count("*")) / stddev, 6)
    return dict(
        examples.select(explode(distinct_terms_udf("text")).alias("term"), "grade")
        .groupBy("term")
        .agg(z_score.alias("association"))
        .where(F.abs("association") >= MIN_ASSOCIATION)
        .orderBy(F.abs("association").desc(), "term")
        .take(max_terms)
    )


@dataclass(frozen=True)
class _SparseMatrix:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def scaled(self, factors: np.ndarray) -> "_SparseMatrix":
        values = self.values * factors[self.columns]
        nonzero = values != 0
        return _SparseMatrix(
            self.rows[nonzero], self.columns[nonzero], values[nonzero], self.shape
        )

    def transposed(self) -> "_SparseMatrix":
        return _SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_ordinal_regression(
    matrix: _SparseMatrix, grades: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, ...]:
    """Fit weights and thresholds by maximising the L1-penalised likelihood with proximal Adam."""
    ranks = np.unique(grades, return_inverse=True)[1]
    num_levels = ranks.max() + 1
    num_features = matrix.shape[1]
    parameters = np.concatenate([np.zeros(num_features), np.arange(1.0, num_levels)])
    weights = parameters[:num_features]
    thresholds = parameters[num_features:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(FIT_STEPS):
        scores = matrix.times(weights)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        p_at_least = _sigmoid(scores - bounds[ranks])
        p_above = _sigmoid(scores - bounds[ranks + 1])
        # Derivatives of -log(p_at_least - p_above), rearranged to avoid division by zero.
        gap_term = 1 / np.expm1(np.minimum(np.diff(bounds), 50))[ranks]
        bounds_gradient = np.bincount(ranks, 1 - p_at_least + gap_term, num_levels + 1)
        bounds_gradient -= np.bincount(ranks + 1, p_above + gap_term, num_levels + 1)
        gradient = np.append(
            matrix.transposed().times(p_at_least + p_above - 1), bounds_gradient[1:-1]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_sizes = 0.2 * (1 - step / FIT_STEPS) / (np.sqrt(second_moment) + 0.1)
        parameters -= step_sizes * first_moment
        weights -= np.clip(
            weights,
            -l1_penalty * step_sizes[:num_features],
            l1_penalty * step_sizes[:num_features],
        )
        min_gaps = 1e-3 * np.arange(num_levels - 1)
        thresholds[:] = np.maximum.accumulate(thresholds - min_gaps) + min_gaps
    return weights, thresholds
