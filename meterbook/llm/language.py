"""Language identification with a small convolutional network over bytes.

The network applies a byte embedding, convolution filters of several widths, max pooling and a
softmax. A text is split into overlapping fixed-length windows, and the predicted language is the
one with the highest mean probability across them.

A softmax over languages alone would give confident predictions for arbitrary bytes. The model
therefore has an extra noise class, trained on text scrambled with random substitution ciphers.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from meterbook.llm.frames import draw_balanced_sample, encode_utf8, with_struct_fields

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)
EMBEDDING_SIZE = 8
# Size of the excerpt kept from each sampled document. Training windows are drawn from it.
EXCERPT_BYTES = 1024
BATCH_WINDOWS = 64
# Number and minimum length of the noise windows added to each training batch. The minimum keeps
# the model from classifying one- or two-word texts as noise just because they are short.
NOISE_WINDOWS, SHORTEST_NOISE = 12, 32

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for every filter to be applied once to every byte n-gram.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_ASCII_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_letters + string.digits,
    string.hexdigits,
)
# Code point ranges of the non-Latin scripts that take two and three bytes in UTF-8.
_SCRIPT_RANGES = ((0x370, 0x7C0), (0x900, 0xD780))


@dataclass(frozen=True)
class ByteNetwork:
    """A trained byte-level CNN. Narrow filters are right-padded with zeros to the maximum width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, both indexed by position, then window."""
        ngrams = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(
            _STRIDE * len(windows), -1
        )
        shape = (_STRIDE, len(windows), -1)
        return patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's pooled activations and class probabilities, including noise."""
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and score for each UTF-8 text in a batch."""
        padded = [_pad_text(text.as_py()) for text in texts]
        sizes = np.array([len(text) for text in padded], int)
        text_ends = np.cumsum(sizes) - WINDOW_BYTES
        window_counts = -(-(sizes - WINDOW_BYTES) // _STRIDE)
        text_indices = np.repeat(np.arange(len(padded)), window_counts)
        window_indices = (
            np.arange(len(text_indices))
            - (np.cumsum(window_counts) - window_counts)[text_indices]
        )
        window_starts = (np.cumsum(sizes) - sizes)[
            text_indices
        ] + window_indices * _STRIDE
        window_weights = np.minimum(text_ends[text_indices] - window_starts, _STRIDE)
        buffer = np.frombuffer(b"".join([*padded, _pad_text(b"")]), np.uint8)
        windows = sliding_window_view(buffer, WINDOW_BYTES)

        totals = np.zeros((len(padded), len(self.output_bias)))
        for batch_start in range(0, len(window_starts), BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + BATCH_WINDOWS)
            _, probabilities = self.classify(
                self.convolve(windows[window_starts[batch]])[1]
            )
            np.add.at(
                totals, text_indices[batch], probabilities * window_weights[batch, None]
            )
        predictions = pa.array(self.languages).take(totals[:, :-1].argmax(axis=1))
        scores = pa.array(totals[:, :-1].max(axis=1) / totals.sum(axis=1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 16_000,
    filters_per_width: int = 16,
    steps: int = 1_200,
    seed: int = 0,
) -> ByteNetwork | None:
    """Train on ``text`` and ``lang``, using one excerpt from each of at most ``sample_size`` rows.

    The sample is balanced across languages and depends only on those two columns. Rows with a null
    language or no letters are ignored. Returns None if no rows remain.
    """
    max_offset = greatest(octet_length("text") - EXCERPT_BYTES, lit(0))
    start = (pmod(xxhash64("text"), max_offset + 1) + 1).cast("int")
    excerpts = labelled.where(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        substring(encode_utf8("text"), start, EXCERPT_BYTES).alias("text"),
    )
    sample = draw_balanced_sample(excerpts, "lang", sample_size).collect()
    if not sample:
        return None
    languages, targets = np.unique([row.lang for row in sample], return_inverse=True)
    texts = [bytes(row.text) for row in sample]
    return _train(texts, targets, languages.tolist(), filters_per_width, steps, seed)


def identify_language(documents: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability over all windows, using only ``text``.

    Unknown scripts, encoded data and similar inputs get the closest language with a low score.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if ``model`` is
    None. Ties between languages are broken alphabetically. Each row, including duplicates, is
    processed independently. Other columns pass through unless an added column has the same name.
    """
    result = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model is not None:
        predict_udf = arrow_udf(
            lambda texts: model.predict(texts), "lang_pred string, score double"
        )
        result = when(_has_letter(), predict_udf(encode_utf8("text"))).otherwise(result)
    return with_struct_fields(documents, "text", result)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _pad_text(text: bytes) -> bytes:
    return b" " + text.lower() + b" " * WINDOW_BYTES


def _apply_random_cipher(text: bytes, rng: np.random.Generator) -> bytes:
    """Turn text into noise with a random substitution cipher, usually preserving word boundaries."""
    scripts = [rng.integers(*bounds) + np.arange(32) for bounds in _SCRIPT_RANGES]
    alphabets = [*(list(letters.encode()) for letters in _ASCII_ALPHABETS), *scripts]
    cipher = rng.choice(alphabets[rng.integers(len(alphabets))], 256).astype("<u4")
    if rng.random() < 0.75:
        cipher[ord(" ")] = ord(" ")
    code_points = np.frombuffer(text.decode(errors="ignore").encode("utf-32-le"), "<u4")
    return (
        np.resize(cipher[code_points % 256], 2 * WINDOW_BYTES)
        .tobytes()
        .decode("utf-32-le")
        .encode()
    )


def _sample_training_windows(
    texts: list[bytes], rng: np.random.Generator, min_length: int = 8
) -> np.ndarray:
    """Sample a random window from each text. Many are truncated so the model learns short texts."""
    lengths = np.minimum(
        rng.integers(min_length, 2 * WINDOW_BYTES, len(texts)), WINDOW_BYTES
    )
    starts = rng.integers(np.maximum([len(text) for text in texts] - lengths, 0) + 1)
    segments = (
        text[start : start + length]
        for text, start, length in zip(texts, starts, lengths)
    )
    buffer = b"".join(_pad_text(segment)[:WINDOW_BYTES] for segment in segments)
    return np.frombuffer(buffer, np.uint8).reshape(len(texts), WINDOW_BYTES)


def _train(
    texts: list[bytes],
    targets: np.ndarray,
    languages: list[str],
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Minimise the cross-entropy loss on random windows with Adam."""
    rng = np.random.default_rng(seed)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
    initial_values = [
        rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
        rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
        np.zeros(len(widths)),
        rng.normal(0, 0.1, (len(widths), len(languages) + 1)),
        np.zeros(len(languages) + 1),
    ]
    parameters = [values.astype(np.float32) for values in initial_values]
    network = ByteNetwork(languages, *parameters)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=BATCH_WINDOWS)
        text_windows = _sample_training_windows([texts[i] for i in batch_indices], rng)
        noise_texts = [
            _apply_random_cipher(texts[i], rng) for i in batch_indices[:NOISE_WINDOWS]
        ]
        windows = np.concatenate(
            [text_windows, _sample_training_windows(noise_texts, rng, SHORTEST_NOISE)]
        )
        batch_targets = np.append(
            targets[batch_indices], [len(languages)] * NOISE_WINDOWS
        )
        gradients = _compute_gradients(network, windows, batch_targets)
        gradients[1] *= filter_mask
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _compute_gradients(
    network: ByteNetwork, windows: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss, in the network's parameter order."""
    patches, activations = network.convolve(windows)
    pooled, grad_logits = network.classify(activations)
    grad_logits[np.arange(len(windows)), targets] -= 1
    grad_logits /= len(windows)
    grad_pooled = grad_logits @ network.output.T * (pooled > 0)

    # Max pooling passes the gradient only to the position of each filter's highest activation.
    peak_positions = activations.argmax(axis=0)
    window_indices = np.arange(len(windows))[:, None]
    grad_filters = np.einsum(
        "wfi,wf->if", patches[peak_positions, window_indices], grad_pooled
    )
    grad_patches = (grad_pooled[:, :, None] * network.filters.T).reshape(
        -1, EMBEDDING_SIZE
    )
    peak_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
        window_indices, peak_positions
    ].ravel()
    grad_embedding = np.stack(
        [np.bincount(peak_bytes, grad_column, 256) for grad_column in grad_patches.T],
        axis=1,
    )
    return [
        grad_embedding,
        grad_filters,
        grad_pooled.sum(axis=0),
        pooled.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
