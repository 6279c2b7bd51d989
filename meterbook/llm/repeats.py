"""Exact substring deduplication using longest previous factor (LPF) arrays.

The LPF of a position is the longest substring starting there that also starts at an earlier
position. In suffix order, the best earlier match is the nearest smaller position on either side
(Crochemore and Ilie, 2008). We only need to know whether the LPF reaches a given length, so
suffixes are truncated to *windows* of that length, and the suffix array can be built in shards:

1. Consecutive windows are grouped into *runs*. Runs with identical windows share an *anchor*.
2. Runs whose anchor occurs only once are unique, so their bytes need not be shuffled.
3. The remaining runs are extracted as *fragments*, deduplicated and partitioned by anchor. Each
   shard sorts its suffixes to find the first occurrence of each window.

Hashes are only used for partitioning; every match is verified by comparing bytes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, struct

from meterbook.llm.frames import (
    make_batched_udf,
    restore_passthrough_columns,
    expand_struct,
    stored,
    alias_passthrough_columns,
    encode_utf8,
)
from meterbook.llm.window_runs import flatten_texts, find_window_runs
from meterbook.operators.crowding import repartition_for_fanout
from meterbook.operators.joins import lookup_join
from meterbook.storage.scratch import scratch_folder, scratch_scope

# Approximate number of fragment bytes that a task suffix-sorts at a time.
SORT_BLOCK_SIZE = 2**17

_DOCUMENT_KEYS = ["doc_id", "variant"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, anchor_fragments: int = 2_048
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also starts earlier from documents (doc_id, text).

    Earlier means in a document with a smaller integer id, or at a lower offset in the same one.
    Matches may overlap, never span documents, and are evaluated against the original input. Adds
    ``removed`` (the maximal (start, end) byte ranges removed), ``kept`` (the remaining UTF-8 bytes)
    and ``kept_text`` (the remaining text, excluding partially removed characters). An anchor with
    more than ``anchor_fragments`` distinct fragments is split using longer anchors, which bounds
    task memory without changing the result.

    Null text is treated as empty. Rows with a null id cannot be ordered, so they are left intact
    and never count as a first occurrence. Duplicate rows are treated as one document and get the
    same result; different texts with the same id are ordered by hash. Other columns pass through
    unless their name collides with an added column.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    rows = alias_passthrough_columns(documents, "doc_id", "text").withColumn(
        "variant", F.hash("text")
    )
    texts = rows.select(
        col("doc_id").cast("long"), "variant", encode_utf8("text").alias("content")
    )
    texts = texts.where(col("doc_id").isNotNull() & (length("content") >= min_bytes))
    outer_scratch = scratch_folder(documents.sparkSession)
    with scratch_scope():
        bounds = stored(
            _find_repeats(texts, min_bytes, anchor_fragments), outer_scratch
        )
    remove_ranges_udf = make_batched_udf(
        lambda text, bounds: _remove_ranges(text, bounds or [], min_bytes),
        "removed array<struct<start: int, end: int>>, kept binary",
    )
    result = lookup_join(rows, bounds, _DOCUMENT_KEYS)
    result = result.select(
        "*", expand_struct(remove_ranges_udf(encode_utf8("text"), "bounds"))
    )
    result = result.withColumn(
        "kept_text",
        make_batched_udf(_decode_remaining_text, "string")(
            encode_utf8("text"), "removed"
        ),
    )
    return restore_passthrough_columns(
        result, documents, "removed", "kept", "kept_text"
    )


def compute_longest_previous_factors(windows: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix each row of bytes shares with an earlier row."""
    window_size = windows.shape[1]
    suffix_array = np.argsort(windows.view(f"S{window_size}").ravel())
    factors = np.zeros(len(windows), int)
    for positions in (suffix_array, suffix_array[::-1]):
        prev_smaller = _find_previous_smaller(positions)
        later = positions[prev_smaller >= 0]
        earlier = positions[prev_smaller[prev_smaller >= 0]]
        differs = windows[later] != windows[earlier]
        first_diff = differs.argmax(axis=1)
        lcp = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, window_size
        )
        factors[later] = np.maximum(factors[later], lcp)
    return factors


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1, using pointer jumping."""
    nearest = np.arange(len(values)) - 1
    active = np.arange(len(values))
    while len(active):
        active = active[
            (nearest[active] >= 0) & (values[nearest[active]] > values[active])
        ]
        nearest[active] = nearest[nearest[active]]
    return nearest


def _find_repeats(texts: DataFrame, min_bytes: int, anchor_fragments: int) -> DataFrame:
    anchor_length, *fallback_lengths = sorted(
        {-(-min_bytes * thirds // 3) for thirds in (1, 2, 3)}
    )
    candidates = stored(_find_candidate_runs(texts, min_bytes, anchor_length))
    # Materialise so the full-text shuffle is cleaned up before the fragment shuffle starts.
    candidates = stored(texts.join(candidates, _DOCUMENT_KEYS))
    fragments = candidates.selectExpr(*_DOCUMENT_KEYS, "content", "inline(runs)")
    content_expr = (
        f"substring(content, start + 1, windows + {min_bytes - 1}) AS content"
    )
    fragments = _deduplicate_fragments(
        fragments.selectExpr("anchor", content_expr, *_POSITION_KEYS)
    )
    fragments = _split_skewed_anchors(
        fragments, min_bytes, fallback_lengths, anchor_fragments
    )
    first_occurrences = (
        repartition_for_fanout(fragments, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: (
                _find_first_occurrence_windows(block, min_bytes)
                for block in _rebatch_by_anchor(batches)
            ),
            "doc_id long, variant int, start int, windows int",
        )
    )
    return _compute_repeated_ranges(
        candidates.selectExpr(*_DOCUMENT_KEYS, "inline(runs)"), first_occurrences
    )


def _find_candidate_runs(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each document's ``runs`` whose anchor occurs more than once in the corpus."""
    runs = find_window_runs(
        texts.withColumn("start", lit(0)), min_bytes, anchor_bytes, _DOCUMENT_KEYS
    )
    repeated_anchors = (
        runs.groupBy("anchor").agg(F.sum("sightings").alias("seen")).where("seen > 1")
    )
    candidates = lookup_join(
        runs, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
    ).groupBy(*_DOCUMENT_KEYS)
    return candidates.agg(expr("collect_set(struct(anchor, start, windows)) AS runs"))


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    earliest = fragments.groupBy("anchor", "content").agg(
        F.min(struct(*_POSITION_KEYS)).alias("place")
    )
    return stored(earliest.select("anchor", "content", "place.*"))


def _split_skewed_anchors(
    fragments: DataFrame, min_bytes: int, anchor_lengths: list[int], max_fragments: int
) -> DataFrame:
    """Split skewed anchors using longer ones. At the last length, each window is its own anchor."""
    if not anchor_lengths:
        return fragments
    skewed_anchors = stored(
        fragments.groupBy("anchor")
        .count()
        .where(f"count > {max_fragments}")
        .select("anchor")
    )
    if skewed_anchors.isEmpty():
        return fragments
    skewed_fragments = lookup_join(fragments, skewed_anchors, ["anchor"], "left_semi")
    skewed_fragments = skewed_fragments.withColumn("origin", col("start"))
    runs = find_window_runs(
        skewed_fragments,
        min_bytes,
        anchor_lengths[0],
        [*_DOCUMENT_KEYS, "origin", "content"],
    )
    content_expr = (
        f"substring(content, start - origin + 1, windows + {min_bytes - 1}) AS content"
    )
    split_fragments = _deduplicate_fragments(
        runs.selectExpr("anchor", content_expr, *_POSITION_KEYS)
    )
    unskewed_fragments = lookup_join(fragments, skewed_anchors, ["anchor"], "left_anti")
    return unskewed_fragments.unionByName(
        _split_skewed_anchors(
            split_fragments, min_bytes, anchor_lengths[1:], max_fragments
        )
    )


def _compute_repeated_ranges(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Locate each document's duplicate windows: candidates that are not first occurrences.

    ``bounds`` lists sweep-line events: a position and the change in the count of each run type.
    """

    def to_events(runs: DataFrame, candidate_delta: int, first_delta: int) -> DataFrame:
        stack_expr = f"stack(2, start, {candidate_delta}, {first_delta}, start + windows, {-candidate_delta}, {-first_delta})"
        return runs.selectExpr(*_DOCUMENT_KEYS, f"{stack_expr} AS (at, suspect, new)")

    return (
        to_events(candidates, 1, 0)
        .union(to_events(first_occurrences, 0, 1))
        .groupBy(*_DOCUMENT_KEYS, "at")
        .agg(expr("array(at, int(sum(suspect)), int(sum(new))) AS change"))
        .where("change[1] <> 0 OR change[2] <> 0")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(expr("sort_array(collect_list(change)) AS bounds"))
    )


def _remove_ranges(
    text: bytes, bounds: list[list[int]], min_bytes: int
) -> tuple[list, bytes]:
    removed, candidate_count, first_count = [], 0, 0
    for (start, candidate_delta, first_delta), (stop, _, _) in zip(bounds, bounds[1:]):
        candidate_count = candidate_count + candidate_delta
        first_count = first_count + first_delta
        if candidate_count and not first_count:
            if removed and start <= removed[-1][1]:
                start = removed.pop()[0]
            removed.append((start, stop + min_bytes - 1))
    return removed, b"".join(_iter_segments_between(text, removed))


def _decode_remaining_text(text: bytes, removed: list[dict]) -> str:
    """Decode each remaining segment separately so partial characters cannot form a new one."""
    segments = _iter_segments_between(
        text, [(span["start"], span["end"]) for span in removed]
    )
    return "".join(segment.decode(errors="ignore") for segment in segments)


def _iter_segments_between(
    text: bytes, spans: list[tuple[int, int]]
) -> Iterator[bytes]:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return (text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch anchor-sorted fragments into small blocks, keeping each anchor in one block."""
    buffer, buffered_bytes, last_anchor = [], 0, None
    for batch in batches:
        anchors, start = batch["anchor"].to_numpy(), 0
        offsets = flatten_texts(batch["content"])[1]
        for boundary in np.flatnonzero(
            np.append(anchors[0] != last_anchor, anchors[1:] != anchors[:-1])
        ):
            if buffered_bytes + offsets[boundary] - offsets[start] >= SORT_BLOCK_SIZE:
                yield pa.Table.from_batches([*buffer, batch[start:boundary]])
                buffer, buffered_bytes, start = [], 0, boundary
        buffer.append(batch[start:])
        buffered_bytes = buffered_bytes + offsets[-1] - offsets[start]
        last_anchor = anchors[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_first_occurrence_windows(
    fragments: pa.Table, min_bytes: int
) -> pa.RecordBatch:
    """Return the runs of windows in these fragments that have no full-length earlier match."""
    fragments = fragments.sort_by([(name, "ascending") for name in _POSITION_KEYS])
    (fragments,) = fragments.combine_chunks().to_batches()
    content, offsets = flatten_texts(fragments["content"])
    rows = np.repeat(np.arange(len(fragments)), np.diff(offsets) - min_bytes + 1)
    positions = np.arange(len(rows)) + rows * (min_bytes - 1)
    is_first = (
        compute_longest_previous_factors(
            sliding_window_view(content, min_bytes)[positions]
        )
        < min_bytes
    )

    run_starts = np.flatnonzero(
        np.append(True, (is_first[1:] != is_first[:-1]) | (rows[1:] != rows[:-1]))
    )
    run_starts, run_lengths = (
        run_starts[is_first[run_starts]],
        np.diff(run_starts, append=len(is_first))[is_first[run_starts]],
    )
    doc_offsets = (fragments["start"].to_numpy() - offsets[:-1])[
        rows[run_starts]
    ] + positions[run_starts]
    key_columns = fragments.select(_DOCUMENT_KEYS).take(rows[run_starts]).columns
    columns = [*key_columns, doc_offsets.astype(np.int32), run_lengths.astype(np.int32)]
    return pa.record_batch(columns, [*_POSITION_KEYS, "windows"])
