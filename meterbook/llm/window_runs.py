"""Group fixed-length text windows into runs, so that duplicate windows share a shuffle key.

A window's *anchor* is the minimum hash of its short substrings, so identical windows have the same
anchor wherever they occur. Adjacent windows usually share an anchor and form a *run*. Anchors are
the minimizers of Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison" (2004).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Number of windows a task hashes at a time.
HASH_BLOCK = 2**16
# Repetitive text can keep the same anchor indefinitely, so its runs are split at this interval.
RUN_SPLIT_LENGTH = 128

_BYTE_HASHES = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_RUN_COLUMNS = {"anchor": "long", "start": "int", "windows": "int", "sightings": "int"}


def find_window_runs(
    texts: DataFrame, size: int, anchor_size: int, passthrough_cols: list[str]
) -> DataFrame:
    """Return the runs of ``size``-byte windows in each ``content``, which begins at ``start``.

    Each run has the ``passthrough_cols``, its ``anchor``, the ``start`` of its first window and its
    number of ``windows``. ``sightings`` is 2 if the anchor recurs within the run, otherwise 1.
    """
    output_types = {
        name: dict(texts.dtypes)[name] for name in passthrough_cols
    } | _RUN_COLUMNS

    def split_into_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, offsets = flatten_texts(batch["content"])
            base_positions = batch["start"].to_numpy() - offsets[:-1]
            for row_indices, anchors, starts, *counts in _find_runs(
                content, offsets, size, anchor_size
            ):
                int_arrays = [
                    values.astype(np.int32)
                    for values in (base_positions[row_indices] + starts, *counts)
                ]
                passthrough = batch.select(passthrough_cols).take(row_indices).columns
                yield pa.record_batch(
                    [*passthrough, anchors.view(np.int64), *int_arrays],
                    list(output_types),
                )

    return texts.mapInArrow(
        split_into_runs, ", ".join(map(" ".join, output_types.items()))
    )


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _find_runs(
    content: np.ndarray, offsets: np.ndarray, size: int, anchor_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield blocks of runs as arrays of text index, anchor, start, windows and sightings."""
    boundaries = np.sort(np.append(offsets, offsets - size + 1))
    hashes_per_window = size - anchor_size + 1
    for block_start in range(0, len(content) - size + 1, HASH_BLOCK):
        hashes = _rolling_reduce(
            _BYTE_HASHES.take(
                content[block_start : block_start + HASH_BLOCK + size - 1]
            ),
            anchor_size,
            lambda left, right, width: left
            * np.uint64(pow(_HASH_MULTIPLIER, width, 2**64))
            + right,
        )
        anchors = _rolling_reduce(
            hashes, hashes_per_window, lambda left, right, _: np.minimum(left, right)
        )

        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[RUN_SPLIT_LENGTH::RUN_SPLIT_LENGTH] |= (
            anchors[RUN_SPLIT_LENGTH::RUN_SPLIT_LENGTH]
            == anchors[:-RUN_SPLIT_LENGTH:RUN_SPLIT_LENGTH]
        )
        low, high = np.searchsorted(
            boundaries, [block_start, block_start + len(anchors)]
        )
        is_start[boundaries[low:high] - block_start] = True
        starts = np.flatnonzero(is_start)
        window_counts = np.diff(starts, append=len(anchors))
        # Two windows in the same run can only be identical if the anchor occurs a second time.
        anchor_recurs = np.logical_or.reduceat(
            (hashes[hashes_per_window - 1 :] == anchors) & ~is_start, starts
        )

        row_indices = np.searchsorted(offsets, block_start + starts, side="right") - 1
        in_bounds = block_start + starts + size <= offsets[row_indices + 1]
        yield [
            values[in_bounds]
            for values in (
                row_indices,
                anchors[starts],
                block_start + starts,
                window_counts,
                1 + anchor_recurs,
            )
        ]
