"""Interleave sources according to target weights using a Pfair schedule.

Block k (zero-based) of a source with weight w is released at slot floor(k / w) and has an exclusive
deadline at slot ceil((k + 1) / w). Each slot is assigned to the released block with the earliest
deadline, so each source always deviates from its target share by less than one block (Baruah,
Cohen, Plaxton and Varvel, 1996). The scheduler state at any slot can be derived from the weights,
so tasks compute slot ranges in parallel, using integer arithmetic and without rounding weights.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from heapq import heappop, heappush
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, xxhash64

from meterbook.llm.frames import (
    restore_passthrough_columns,
    stored,
    alias_passthrough_columns,
)
from meterbook.operators.crowding import block_bits, group_limit, shuffle_partitions
from meterbook.operators.joins import lookup_join

RANGE_SLOTS = 50_000
# Slot ranges are sized so that recovering the initial state scans at most this many earlier ranges.
LOOK_BACK_RANGES = 64
BUCKET_ROWS = 20_000
_BUCKET_KEYS = ["lane", "bucket"]
_OUTPUT_COLUMNS = (
    "position",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "target_weight",
)
_PIECE_COLUMNS = ("piece_start", "piece_end")
_SCHEDULE_COLUMNS = ("slot", "lane", "turn", "release", "deadline")


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5, measure: str | None = None
) -> dict[str | None, float]:
    """Return weights proportional to each ``source``'s size raised to ``exponent``.

    Size is the row count, or the sum of the ``measure`` column as in ``mix_sources``. Every source
    gets its own entry, however small. The null source uses the key None.
    """
    sized_df = documents.select(
        col("source").cast("string"), _document_size(measure)
    ).where("units > 0")
    raw_weights = (
        sized_df.groupBy("source").agg(F.pow(F.sum("units"), exponent)).collect()
    )
    total = math.fsum(weight for _, weight in raw_weights) or 1.0
    return {source: weight / total for source, weight in raw_weights}


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    length: int | None = None,
    block_size: int = 1,
    seed: int = 0,
    measure: str | None = None,
) -> DataFrame:
    """Assign each document (doc_id, source) a ``position`` in a mix that follows ``weights``.

    The key None sets one combined weight for all unlisted sources, including null. The mix has
    ``length`` positions (the row count by default), rounded up to whole blocks. Each source is read
    in an order shuffled by ``seed`` and restarts in a new ``epoch`` when exhausted. The output has
    one row per draw, with its ``block`` within the source, the block's ``release``, ``deadline``
    and ``slot``, and the source's ``target_weight``. A document that is never sampled has one row
    with a null position.

    If ``measure`` names a column, such as a token count, then weights, blocks, positions and length
    all use its units. A source's documents are packed contiguously, and each draw has one row per
    block it overlaps, covering the units in [``piece_start``, ``piece_end``). Documents with a null
    or non-positive measure are never sampled.

    The weight of an empty source is redistributed among the others. Duplicate rows count as
    separate documents and ids may be null; rows with the same id are read consecutively. Deadline
    ties are broken by source name. Other columns pass through unless their names collide with an
    added column.
    """
    if block_size < 1 or any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_size must be positive, and weights finite and not negative"
        )
    spark = documents.sparkSession
    row_count = documents.count()
    source_names = [None, *sorted(weights.keys() - {None})]

    def create_broadcast_df(**columns: Sequence) -> DataFrame:
        type_overrides = {"name": pa.string(), "target_weight": pa.float64()}
        column_types = {name: type_overrides.get(name, pa.int64()) for name in columns}
        return broadcast(
            spark.createDataFrame(pa.table(columns, pa.schema(column_types)))
        )

    lanes_df = create_broadcast_df(name=source_names, lane=range(len(source_names)))
    aliased_columns = alias_passthrough_columns(documents, "doc_id", "source").columns
    df = documents.select("*", _document_size(measure)).toDF(*aliased_columns, "units")
    df = df.join(lanes_df, expr("string(source) = name"), "left").fillna({"lane": 0})
    ranked_df, lane_sizes = _rank_in_hash_order(df, row_count, seed)

    quotas = _weights_to_quotas(
        [
            weights.get(name, 0) * (lane in lane_sizes)
            for lane, name in enumerate(source_names)
        ]
    )
    period = max(sum(quotas), 1)
    length = sum(lane_sizes.values()) if length is None else length
    schedule_df = _build_schedule(
        spark, quotas, _ceil_div(length, block_size) if any(quotas) else 0
    )
    block_counts = dict(schedule_df.groupBy("lane").count().collect())
    lane_stats_df = create_broadcast_df(
        lane=range(len(source_names)),
        target_weight=[quota / period for quota in quotas],
        size=[lane_sizes.get(lane, 0) for lane in range(len(source_names))],
        draws=[
            block_counts.get(lane, 0) * block_size for lane in range(len(source_names))
        ],
    )
    # Salt the join key of unsampled rows with non-matching values to avoid skewing a single task.
    salted_turn_expr = "-1 - shiftrightunsigned(xxhash64(rank, shuffled, bucket), 1)"
    draws_expr = "IF(rank < draws AND units > 0, sequence(rank, draws - 1, size), NULL)"
    last_block_expr = (
        f"(IF(draw + units > draws, draws, draw + units) - 1) DIV {block_size}"
    )
    mixed_df = (
        ranked_df.join(lane_stats_df, "lane")
        .selectExpr("*", f"explode_outer({draws_expr}) AS draw")
        .selectExpr(
            "*",
            f"explode_outer(sequence(draw DIV {block_size}, {last_block_expr})) AS block",
        )
        .selectExpr("*", f"nvl(block, {salted_turn_expr}) AS turn")
        .join(schedule_df, ["lane", "turn"], "left")
        .selectExpr(
            "*",
            "draw DIV size AS epoch",
            f"greatest(draw, block * {block_size}) - draw AS piece_start",
            f"least(draw + units, (block + 1) * {block_size}) - draw AS piece_end",
            f"slot * {block_size} + (draw + piece_start) % {block_size} AS position",
        )
    )
    return restore_passthrough_columns(
        mixed_df, documents, *_OUTPUT_COLUMNS, *(_PIECE_COLUMNS if measure else ())
    )


def schedule_pfair_period(quotas: Sequence[int]) -> list[list[int]]:
    """Return each source's slots for one period, in which it receives its full quota of blocks."""
    slots = [[] for _ in quotas]
    for slot, source, *_ in iter_pfair_slots(quotas, 0, sum(quotas)):
        slots[source].append(slot)
    return slots


def iter_pfair_slots(
    quotas: Sequence[int], start: int, stop: int
) -> Iterator[tuple[int, ...]]:
    """Yield (slot, source, block, release, deadline) for each slot in [``start``, ``stop``).

    The results are the same as if the schedule had been run from slot 0.
    """
    if not (period := sum(quotas)):
        return
    block_counts = _count_blocks_before(quotas, start)
    released = []
    unreleased = sorted(
        (block_counts[source] * period // quota, source)
        for source, quota in enumerate(quotas)
        if quota
    )
    for slot in range(start, stop):
        while unreleased and unreleased[0][0] <= slot:
            release, source = heappop(unreleased)
            deadline = _ceil_div((block_counts[source] + 1) * period, quotas[source])
            heappush(released, (deadline, source, release))
        deadline, source, release = heappop(released)
        yield slot, source, block_counts[source], release, deadline
        block_counts[source] += 1
        heappush(unreleased, (block_counts[source] * period // quotas[source], source))


def _count_blocks_before(quotas: Sequence[int], slot: int) -> list[int]:
    """Count the blocks scheduled for each source before ``slot``.

    The count includes every block that was due, plus at most one that is released but not yet due.
    These early blocks have the lowest priority, so one is scheduled only when the backlog becomes
    too small to include it.
    """
    period = sum(quotas)
    block_counts = [slot * quota // period for quota in quotas]
    early_blocks = sorted(
        (block * period // quota, _ceil_div((block + 1) * period, quota), source)
        for source, (quota, block) in enumerate(zip(quotas, block_counts))
        if slot * quota % period
    )
    boundaries = [*(release for release, _, _ in early_blocks), slot]
    backlog_sizes = _iter_backlog_sizes(quotas, boundaries[0], slot)
    pending = []
    for (release, deadline, source), next_boundary in zip(early_blocks, boundaries[1:]):
        heappush(pending, (deadline, source))
        min_backlog = min(
            islice(backlog_sizes, next_boundary - release), default=len(pending)
        )
        while len(pending) > min_backlog:
            block_counts[heappop(pending)[1]] += 1
    return block_counts


def _iter_backlog_sizes(quotas: Sequence[int], start: int, stop: int) -> Iterator[int]:
    """Yield the number of released, unscheduled blocks after each slot in [``start``, ``stop``)."""
    period = sum(quotas)
    chunk_size = max(RANGE_SLOTS, len(quotas))
    for chunk_start in range(start, stop, chunk_size):
        chunk_end = min(chunk_start + chunk_size, stop)
        released_counts = [_ceil_div(chunk_start * quota, period) for quota in quotas]
        release_offsets = (
            block * period // quota - chunk_start
            for quota, count in zip(quotas, released_counts)
            for block in range(count, _ceil_div(chunk_end * quota, period))
        )
        arrivals = np.bincount(
            np.fromiter(release_offsets, np.int64), minlength=chunk_end - chunk_start
        )
        yield from (
            sum(released_counts) - chunk_start + np.cumsum(arrivals - 1)
        ).tolist()


def _build_schedule(
    spark: SparkSession, quotas: Sequence[int], slots: int
) -> DataFrame:
    """Return one row per slot, with its source index (``lane``) and block index (``turn``)."""
    max_lookback = min(sum(quotas) // min(filter(None, quotas), default=1), slots)
    range_size = max(RANGE_SLOTS, len(quotas), max_lookback // LOOK_BACK_RANGES)

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            for chunk in batched(
                iter_pfair_slots(quotas, start, min(start + range_size, slots)),
                RANGE_SLOTS,
            ):
                yield pa.record_batch(
                    list(np.array(chunk, np.int64).T), _SCHEDULE_COLUMNS
                )

    num_partitions = max(
        min(_ceil_div(slots, range_size), shuffle_partitions(spark)), 1
    )
    schema = ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    # Materialise the result, or Spark would estimate its size from the small input and broadcast it.
    return stored(
        spark.range(0, slots, range_size, num_partitions).mapInArrow(
            schedule_ranges, schema
        )
    )


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _document_size(measure: str | None) -> Column:
    """Return a document's size in ``units``: ``measure`` clamped at zero, or 1 by default."""
    units = greatest(col(measure), lit(0)) if measure else lit(1)
    return units.cast("long").alias("units")


def _weights_to_quotas(weights: Sequence[float]) -> list[int]:
    """Convert ``weights`` to arbitrary-precision integers with exactly the same proportions."""
    rational_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in rational_weights))
    return [int(weight * scale) for weight in rational_weights]


def _rank_in_hash_order(
    df: DataFrame, count: int, seed: int
) -> tuple[DataFrame, dict[int, int]]:
    """Rank rows by their lane's preceding units in hash order, and also return the lane sizes.

    Rows are bucketed so that no task processes a whole lane. Rows with duplicate or null ids share
    a hash and can skew a bucket. Skewed buckets are split by hash and then into arbitrary chunks,
    which are materialised so that task retries see the same assignment.
    """
    spark = df.sparkSession
    num_buckets = max(count // BUCKET_ROWS, 4 * shuffle_partitions(spark))
    hash_prefix_expr = f"shiftright(shuffled, {64 - num_buckets.bit_length()})"
    df = df.withColumn("shuffled", xxhash64(lit(seed), "doc_id"))
    df = df.withColumn("bucket", expr(f"array({hash_prefix_expr})"))
    offsets_df = _compute_bucket_offsets(df)

    skewed_df = offsets_df.where(col("count") > group_limit(spark)).select(
        *_BUCKET_KEYS, "count"
    )
    if not skewed_df.isEmpty():
        salt_expr = f"shiftright(monotonically_increasing_id(), {block_bits(spark)})"
        salted_bucket = expr(
            f"IF(count IS NULL, bucket, array({hash_prefix_expr}, shuffled, {salt_expr}))"
        )
        df = stored(
            lookup_join(df, skewed_df, _BUCKET_KEYS)
            .withColumn("bucket", salted_bucket)
            .drop("count")
        )
        offsets_df = _compute_bucket_offsets(df)

    bucket_window = Window.partitionBy(*_BUCKET_KEYS).orderBy(
        "shuffled", "doc_id", "source", "units"
    )
    running_total = F.sum("units").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = df.join(offsets_df.select(*_BUCKET_KEYS, "before"), _BUCKET_KEYS)
    ranked_df = ranked_df.withColumn(
        "rank", col("before") + running_total - col("units")
    )
    return ranked_df, dict(
        offsets_df.where("total > 0").groupBy("lane").sum("total").collect()
    )


def _compute_bucket_offsets(df: DataFrame) -> DataFrame:
    """Compute each bucket's row ``count``, ``total`` units and offset in its lane (``before``)."""
    buckets_df = df.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("count"), F.sum("units").alias("total")
    )
    offset = F.sum("total").over(Window.partitionBy("lane").orderBy("bucket")) - col(
        "total"
    )
    return stored(buckets_df.withColumn("before", offset))
