"""Detect and remove benchmark passages with a generalised suffix automaton.

The automaton accepts every word n-gram of every benchmark item. A document is streamed through it
word by word, which gives the longest match ending at each word in amortised constant time.
"""

import math
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from meterbook.llm.frames import (
    make_batched_udf,
    restore_passthrough_columns,
    expand_struct,
    stored,
    alias_passthrough_columns,
    encode_utf8,
)
from meterbook.operators.joins import lookup_join

# Replaces a removed passage. It counts as a word, so the surrounding words cannot form a new match.
OMISSION_MARKER = "[…]".encode()

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 32 for byte in range(256)
).lower()
_MATCH_SCHEMA = "spans array<array<int>>, item_ids array<string>"
_RESULT_SCHEMA = f"n_words long, n_hit long, {_MATCH_SCHEMA}, cut string"


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    item_coverage: float = 1.0,
    max_hit_ratio: float = 0.5,
    automaton_bytes: int = 2_000_000,
) -> DataFrame:
    """Find and remove passages of ``benchmark`` (item_id, text) from each document's ``text``.

    A word is a sequence of digits, ASCII letters (case-insensitive) and non-ASCII characters. A
    match must span ``min_words`` words or cover ``item_coverage`` of an item. Adds these columns:

    - ``n_words`` and ``n_hit``: the total and matched word counts.
    - ``spans``: the maximal ranges of matched words, as [first, last + 1] word indices.
    - ``item_ids``: the distinct ids of the matching items, as sorted strings.
    - ``clean_text``: the text with each span replaced by ``OMISSION_MARKER``.
    - ``discard``: whether the fraction of matched words exceeds ``max_hit_ratio``.

    In every task, an automaton uses about 60 times the size of its items in memory. A benchmark
    larger than ``automaton_bytes`` is sharded, with one pass per shard; the result is the same.

    Null and empty texts have no words, and such items match nothing. Matches of an item with a null
    id are removed but not listed. Each document row, including duplicates, is processed in full and
    independently. Other columns pass through unless an added column has the same name.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and item_coverage above 0 and at most 1"
        )
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    benchmark_bytes = items.agg(F.sum(F.length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(benchmark_bytes / automaton_bytes)

    def build_automaton(shard: int) -> SuffixAutomaton:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), num_shards) == shard
        )
        return SuffixAutomaton(shard_items.collect(), min_words, item_coverage)

    df, prior_match_columns = alias_passthrough_columns(documents, "text"), []
    if num_shards > 1:
        df = df.withColumn("digest", sha2(encode_utf8("text"), 256))
        shard_matches = [
            _materialize_matches(df, build_automaton(shard))
            for shard in range(1, num_shards)
        ]
        matches_by_digest = reduce(DataFrame.union, shard_matches).groupBy("digest")
        matches_by_digest = matches_by_digest.agg(
            collect_set(struct("spans", "item_ids")).alias("earlier")
        )
        df, prior_match_columns = lookup_join(df, matches_by_digest, ["digest"]), [
            "earlier"
        ]

    final_automaton = build_automaton(0)
    clean_udf = make_batched_udf(
        lambda text, matches=None: _decontaminate_text(
            final_automaton, text, matches or []
        ),
        _RESULT_SCHEMA,
    )
    result = df.select(
        "*", expand_struct(clean_udf(encode_utf8("text"), *prior_match_columns))
    ).withColumns(
        {
            "clean_text": coalesce("cut", "text"),
            "discard": col("n_hit") > max_hit_ratio * col("n_words"),
        }
    )
    added_columns = ("n_words", "n_hit", "spans", "item_ids", "clean_text", "discard")
    return restore_passthrough_columns(result, documents, *added_columns)


def tokenise(text: bytes) -> list[bytes]:
    """Split a text into normalised words."""
    return text.translate(_NORMALISATION_TABLE).split()


class SuffixAutomaton:
    """A word-level suffix automaton over multiple benchmark items.

    A state represents the n-grams that share the same end positions. ``longest`` is the length of
    its longest n-gram, and ``link`` is its suffix link. ``windows`` holds the (length, item ids)
    of every qualifying match that is a suffix of that longest n-gram.
    """

    def __init__(
        self, items: Iterable[tuple[str, bytes]], min_words: int, item_coverage: float
    ):
        self.moves = [{}]
        self.link = [-1]
        self.longest = [0]
        items = [(item_id, tokenise(bytes(text))) for item_id, text in items]
        for _, words in items:
            reduce(self._extend, words, 0)

        matches_by_state = {}
        for item_id, words in items:
            length, state = min(min_words, math.ceil(item_coverage * len(words))), 0
            for prefix_length, word in enumerate(words, start=1):
                state = self.moves[state][word]
                while self.longest[self.link[state]] >= length:
                    state = self.link[state]
                if prefix_length >= length:
                    matches_by_state.setdefault(state, {}).setdefault(
                        length, set()
                    ).add(item_id)

        self.windows = [()] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            state_windows = tuple(
                (length, frozenset(ids))
                for length, ids in matches_by_state.get(state, {}).items()
            )
            self.windows[state] = self.windows[self.link[state]] + state_windows

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        transitions = dict(self.moves[target])
        clone = self._add_state(transitions, self.link[target], self.longest[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def find(self, words: list[bytes]) -> tuple[list[list[int]], list[str]]:
        """Return the matching spans of ``words`` and the ids of the matched items."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        windows = self.windows
        spans = []
        id_sets = set()
        state = 0
        match_length = 0
        for end, word in enumerate(words, start=1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if state := transitions[state].get(word, 0):
                match_length += 1
                for length, ids in windows[state]:
                    if length <= match_length:
                        spans.append([end - length, end])
                        id_sets.add(ids)
        return _merge_spans(spans), sorted(set().union(*id_sets) - {None})


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _materialize_matches(df: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    match_udf = make_batched_udf(
        lambda text: automaton.find(tokenise(text)), _MATCH_SCHEMA
    )
    return stored(
        df.select("digest", expand_struct(match_udf(encode_utf8("text")))).where(
            "size(spans) > 0"
        )
    )


def _decontaminate_text(
    automaton: SuffixAutomaton, text: bytes, prior_matches: list[dict]
) -> tuple:
    words = tokenise(text)
    spans, item_ids = automaton.find(words)
    for match in prior_matches:
        spans, item_ids = _merge_spans(spans + match["spans"]), sorted(
            {*item_ids, *match["item_ids"]}
        )
    clean_text = None
    if spans:
        word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
        starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
        ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
        clean_text = OMISSION_MARKER.join(
            text[a:b] for a, b in zip(starts, ends)
        ).decode(errors="replace")
    return (
        len(words),
        sum(end - start for start, end in spans),
        spans,
        item_ids,
        clean_text,
    )
