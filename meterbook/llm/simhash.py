"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated, then sharded by the top levels of a tree built from a small sample.
Each fingerprint is indexed in its own shard and also probes shards whose boundary is within the
distance threshold. Each shard builds its own subtree and runs an exact search.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, pmod, row_number, xxhash64

from meterbook.llm.forests import build_spanning_forest
from meterbook.llm.frames import (
    make_batched_udf,
    restore_passthrough_columns,
    stored,
    alias_passthrough_columns,
    encode_utf8,
)
from meterbook.llm.vantage_tree import VantagePointTree
from meterbook.operators.components import connected_components
from meterbook.operators.crowding import shuffle_partitions
from meterbook.operators.joins import lookup_join

HASH_SEED = 42
# Minimum shard size that justifies a task, and the approximate maximum shard size.
SMALLEST_SHARD, LARGEST_SHARD = 512, 2**20
# Sample sizes for choosing shard boundaries. These affect shard balance, never the result.
SAMPLE_PER_SHARD, LARGEST_SAMPLE = 64, 2**21
# Number of hashes, queries or pairs a task processes at a time.
BLOCK = 2**17

_DOCUMENT_KEY_EXPR = "concat_ws(':', doc_id, text_hash)"


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` per (doc_id, text) row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. The component id
    is the smallest ``doc_id`` in the connected component. The search is exact but does not
    materialise the full list of matching pairs.

    Null and blank texts have fingerprint 0 and are linked normally. Duplicate rows are preserved.
    Null ids are clustered but ignored when choosing the component id. Other columns are ignored.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    clustered = lookup_join(members, component_ids, ["component"])
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``cluster_by_simhash`` cluster.

    The row with the smallest id is kept, with nulls last. Ties are broken by row hash.
    """
    first_key = expr(
        f"min(struct(doc_id IS NULL, doc_id, {_DOCUMENT_KEY_EXPR} AS key)).key AS key"
    )
    representatives = (
        _assign_components(documents, shingle_words, max_distance)
        .groupBy("component")
        .agg(first_key)
    )
    rows = alias_passthrough_columns(documents, "doc_id", "text")
    row_hash = xxhash64(*(col(name).cast("string") for name in rows.columns))
    deduplicated = (
        rows.selectExpr(
            "*", "xxhash64(text) AS text_hash", f"{_DOCUMENT_KEY_EXPR} AS key"
        )
        .withColumn(
            "copy", row_number().over(Window.partitionBy("key").orderBy(row_hash))
        )
        .where("copy = 1")
    )
    return restore_passthrough_columns(
        deduplicated.join(representatives.select("key"), "key"), documents
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(hashes, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[start : start + BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) with the same connectivity as all ``fingerprint`` pairs within range."""
    distinct = stored(fingerprints.select("fingerprint").distinct())
    count = distinct.count()
    num_tasks = min(
        shuffle_partitions(distinct.sparkSession), LARGEST_SAMPLE // SAMPLE_PER_SHARD
    )
    num_shards = max(min(num_tasks, count // SMALLEST_SHARD), count // LARGEST_SHARD)
    is_sampled = (
        pmod(xxhash64("fingerprint"), max(count, 1)) < num_shards * SAMPLE_PER_SHARD
    )
    sample = _to_uint64(
        distinct.where(is_sampled).limit(LARGEST_SAMPLE).toArrow()["fingerprint"]
    )
    routing_tree = VantagePointTree(
        sample, leaf_size=3 * len(sample) // max(2 * num_shards, 1) + 1
    )
    return (
        distinct.mapInArrow(
            lambda batches: _route_to_shards(routing_tree, batches, max_distance),
            "shard int, visiting boolean, fingerprints array<long>",
        )
        .repartitionById(len(routing_tree.leaves), "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(
            lambda batches: _search_shards(batches, max_distance), "a long, b long"
        )
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 64"
        )
    fingerprint_udf = make_batched_udf(
        lambda text: fingerprint(text, shingle_words), "long"
    )
    fingerprints = documents.select(
        "doc_id", xxhash64("text"), fingerprint_udf(encode_utf8("text"))
    )
    fingerprints = stored(fingerprints.toDF("doc_id", "text_hash", "fingerprint"))
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    members = lookup_join(
        fingerprints, components.toDF("fingerprint", "component"), ["fingerprint"]
    )
    return members.withColumn("component", coalesce("component", "fingerprint"))


def _to_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into blocks of about ``BLOCK`` rows."""
    buffer, buffered_rows = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_rows += len(array)
        if buffered_rows >= BLOCK:
            yield np.concatenate(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield np.concatenate(buffer)


def _route_to_shards(
    routing_tree: VantagePointTree, batches: Iterable, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's members and probes. A pair only needs comparing in its higher shard."""
    for points in _coalesce_arrays(
        _to_uint64(batch["fingerprint"]) for batch in batches
    ):
        shard_ids = np.empty(len(points), int)
        for shard, member_indices in routing_tree.reach(points, 0):
            shard_ids[member_indices] = shard
        for shard, candidates in routing_tree.reach(points, max_distance):
            members = candidates[shard_ids[candidates] == shard]
            probes = candidates[shard_ids[candidates] < shard]
            if size := len(members) + len(probes):
                values = points[np.append(members, probes)].view(np.int64)
                fingerprint_lists = pa.ListArray.from_arrays(
                    [0, len(members), size], values
                )
                columns = [
                    pa.array([shard, shard], pa.int32()),
                    pa.array([False, True]),
                    fingerprint_lists,
                ]
                yield pa.record_batch(columns, ["shard", "visiting", "fingerprints"])


def _search_shards(batches: Iterable, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Index each shard's members in a tree, then query it with the members and streamed probes."""
    input_rows = (row for batch in batches for row in zip(*batch.columns))
    for (_, is_probe), rows in groupby(
        input_rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        queries = _coalesce_arrays(
            _to_uint64(fingerprints.values) for _, _, fingerprints in rows
        )
        if not is_probe:
            queries = list(queries)
            tree = VantagePointTree(np.concatenate([np.zeros(0, np.uint64), *queries]))
        for block in queries:
            forest = np.zeros((0, 2), np.uint64)
            for pairs in _coalesce_arrays(tree.close_pairs(block, max_distance)):
                forest = build_spanning_forest(np.concatenate([forest, pairs]))
            yield pa.record_batch(list(forest.view(np.int64).T.copy()), ["a", "b"])
