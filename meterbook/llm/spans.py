"""Locating and replacing parts of a text with built-in functions only.

Positions count code points from 0, and ends are exclusive. Nothing here goes back to the start of
the text for each span, so a long text with very many of them stays cheap.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    concat,
    element_at,
    greatest,
    left,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 48


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often and in whatever loop it is used."""
    return transform(array(value), lambda bound: use(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Every leftmost, non-overlapping match as (start, end, value, before, after).

    ``before`` and ``after`` are the neighbouring text, as far as the next match at most. The
    pattern must not match the empty text.
    """

    def located(values: Column, gaps: Column) -> Column:
        steps = transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return transform(
            _prefix_scan(steps, operator.add),
            lambda end, at: struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                right(gaps[at], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[at + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def if_any(values: Column) -> Column:
        found = let(split(text, pattern), lambda gaps: located(values, gaps))
        return when(size(values) > 0, found).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), if_any)


def replace_spans(
    text: Column, spans: Column, filler: Callable[[Column, Column], Column]
) -> Column:
    """``text`` with ``filler(span, length)`` in place of each of the ``spans``.

    Spans are structs that begin with ``start`` and ``end``. Where they overlap, each replaces what
    the ones before it have left, and ``length`` is the size of that.
    """

    def spliced(characters: Column, ordered: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            picked = transform(sequence(start, end - 1), lambda at: characters[at])
            return when(start < end, array_join(picked, "")).otherwise("")

        def piece(span: Column, at: Column) -> Column:
            length = span["end"] - greatest(span["start"], covered[at])
            lead = between(covered[at], span["start"])
            return when(length > 0, concat(lead, filler(span, length)))

        rest = between(element_at(covered, -1), size(characters))
        return concat(array_join(transform(ordered, piece), ""), rest)

    def in_order(ordered: Column) -> Column:
        ends = _prefix_scan(array_prepend(ordered["end"], 0), greatest)
        return let(
            struct(split(text, "").alias("characters"), ends.alias("covered")),
            lambda known: spliced(known["characters"], ordered, known["covered"]),
        )

    return when(size(spans) > 0, let(sort_array(spans), in_order)).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array, by doubling the reach of each element in turn."""

    def doubled(totals: Column, reach: Column) -> Column:
        return transform(
            totals,
            lambda own, at: when(
                at >= reach, combine(totals[at - reach], own)
            ).otherwise(own),
        )

    def totals(own: Column) -> Column:
        powers = sequence(lit(0), log2(size(own) + 1).cast("int"))
        reaches = transform(powers, lambda power: F.pow(2, power).cast("int"))
        return aggregate(reaches, own, doubled)

    return let(values, totals)
