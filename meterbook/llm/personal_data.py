"""Finding personal data by bootstrapping from well-formed identifiers, in built-in functions only.

Emails, IP addresses, card numbers and phone numbers that pass their checks are the seeds. The words
around every identifier-like string are its patterns, such as "call me at _". Patterns and strings
form a graph, which is scored in turns: a pattern is as good as the strings it is seen with, and
a string as good as its best pattern. Good patterns so vouch for identifiers that no rule describes,
and those in turn for more patterns. The scheme follows Agichtein and Gravano's Snowball (2000).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    format_string,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from meterbook.llm.frames import (
    restore_passthrough_columns,
    expand_struct,
    stored,
    alias_passthrough_columns,
)
from meterbook.llm.spans import let, find_matches, replace_spans
from meterbook.operators.joins import absent_from, lookup_join


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# Each kind of seed, with its pattern and its check. The look-behinds and possessive repeats change
# no match; they keep long runs of letters or digits from taking quadratic time or the whole stack.
SEED_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}
# What might be an identifier: six or more digits in groups, or a long token with a digit or an @.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}._%+@-])(?:\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){5,30}+(?![\p{L}\p{N}@])"
    r"|(?=[\p{L}._%+-]*+[0-9@])[\p{L}\p{N}](?:[._%+@-]?[\p{L}\p{N}]){5,}+)"
)
_WORD, _GAP = r"\p{L}++", r"[^\p{L}\p{N}\n]{0,4}"
# The patterns of a mention: the last word before it, the last two, and the two after it.
CONTEXT_PATTERNS = (
    ("before", rf"{_WORD}{_GAP}\z"),
    ("before", rf"{_WORD}{_GAP}{_WORD}{_GAP}\z"),
    ("after", rf"\A{_GAP}{_WORD}{_GAP}{_WORD}"),
)
# Every pattern is scored as if it had also been seen with so many harmless strings.
CONFIDENCE_SMOOTHING = 2

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.6,
    iterations: int = 3,
) -> DataFrame:
    """Add ``spans`` of personal data to documents (doc_id, text), and the ``redacted_text``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, and is ``learned``
    unless one of the ``SEED_RULES`` found it. Those may overlap each other; learned spans overlap
    nothing. ``seeds`` (kind, value) adds known identifiers, of any kind. Patterns and strings are
    believed from ``min_confidence`` on, and scored ``iterations`` times, which bounds how far the
    meaning can drift from the seeds. A number that the rules missed because it runs into its
    neighbour is learned if it passes them by itself. Redaction puts the kind in place of each span,
    as in ``<EMAIL>``.

    Null and empty texts have no spans and stay as they are. Evidence is counted by distinct string,
    so repeated rows and copies add none, and ids may be null or repeated. Of kinds that tie, the
    last in the alphabet wins. Other columns pass through unless they have an added one's name.
    """
    rows = alias_passthrough_columns(documents, "doc_id", "text").withColumn(
        "text_hash", xxhash64("text")
    )
    rows = rows.select(
        "*", expand_struct(struct(_find_seed_mentions(col("text")).alias("seeded")))
    )
    mentions = stored(_extract_mentions(rows))

    kind = coalesce("kind", _classify_by_seed_rules(col("value"))).alias("kind")
    certain = mentions.select("value", kind).dropna()
    if seeds is not None:
        certain = certain.union(seeds.select("value", "kind").dropna())
    known = _bootstrap_identifiers(mentions, certain, min_confidence, iterations)
    unruled = mentions.where("kind IS NULL").drop("kind")
    learned = stored(
        lookup_join(unruled, known, ["value"], "inner")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            expr("collect_set(struct(start, end, kind, true AS learned)) AS discovered")
        )
    )

    ruled = "transform(seeded, seed -> struct(seed.start, seed.end, seed.kind, false AS learned))"
    spans = expr(
        f"struct(sort_array(concat({ruled}, nvl(discovered, array()))) AS spans)"
    )
    result = lookup_join(rows, learned, _DOCUMENT_KEYS, match_nulls=True).select(
        "*", expand_struct(spans)
    )
    redacted = replace_spans(
        col("text"), col("spans"), lambda span, _: format_string("<%S>", span["kind"])
    )
    result = result.withColumn("redacted_text", redacted)
    return restore_passthrough_columns(result, documents, "spans", "redacted_text")


def _may_hold_identifier(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _tag_matches(found: Column, kind: str | None) -> Column:
    return transform(
        found, lambda match: match.withField("kind", lit(kind).cast("string"))
    )


def _classify_by_seed_rules(value: Column) -> Column:
    """The kind of the rule that accepts the whole of ``value``, if any does."""
    accepted = [
        when(value.rlike(rf"\A(?:{pattern})\z") & passes(value), kind)
        for kind, (pattern, passes) in SEED_RULES.items()
    ]
    return coalesce(*accepted)


def _find_seed_mentions(text: Column) -> Column:
    def checked(kind: str) -> Column:
        pattern, passes = SEED_RULES[kind]
        return _tag_matches(
            F.filter(find_matches(text, pattern), lambda one: passes(one["value"])),
            kind,
        )

    found = concat(*map(checked, SEED_RULES))
    return when(_may_hold_identifier(text), found).otherwise(array())


def _extract_mentions(rows: DataFrame) -> DataFrame:
    """The seeds and, with a null kind, the candidates between them, each with its patterns."""
    text, seeded = col("text"), col("seeded")
    blanked = replace_spans(text, seeded, lambda _, length: repeat(lit("\n"), length))
    candidates = _tag_matches(
        let(blanked, lambda rest: find_matches(rest, CANDIDATE_PATTERN)), None
    )

    def pattern(side: str, words: str) -> Column:
        context = nullif(regexp_extract(lower(side), words, 0), lit(""))
        return concat(lit(f"{side}:"), context)

    patterns = array_compact(
        array(*(pattern(*context) for context in CONTEXT_PATTERNS))
    )
    return (
        rows.where(_may_hold_identifier(text))
        .select(*_DOCUMENT_KEYS, inline(concat(seeded, candidates)))
        .select(
            *_DOCUMENT_KEYS, "start", "end", "value", "kind", patterns.alias("patterns")
        )
    )


def _bootstrap_identifiers(
    mentions: DataFrame, certain: DataFrame, min_confidence: float, iterations: int
) -> DataFrame:
    """Every ``value`` that is believed to be an identifier, with its kind and confidence."""
    edges = stored(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    seeds = certain.groupBy("value").agg(F.max("kind").alias("kind"))
    seeds = stored(seeds.withColumn("confidence", lit(1.0)))
    likeliest = expr("max(struct(confidence, kind)) AS best")
    known, belief = seeds, 0.0
    for _ in range(iterations):
        patterns = (
            lookup_join(edges, known, ["value"])
            .groupBy("pattern", "kind")
            .agg(
                expr("nvl(sum(confidence), 0) AS confidence"),
                expr("count(*) AS strings"),
            )
            .groupBy("pattern")
            .agg(likeliest, (F.sum("strings") + CONFIDENCE_SMOOTHING).alias("strings"))
            .selectExpr(
                "pattern",
                "best.kind",
                "round(best.confidence / strings, 9) AS confidence",
            )
            .where(col("confidence") >= min_confidence)
        )
        vouched = (
            lookup_join(edges, patterns, ["pattern"], "inner")
            .groupBy("value")
            .agg(likeliest)
        )
        vouched = vouched.select("value", "best.kind", "best.confidence")
        discovered = stored(absent_from(vouched, seeds, "value"))
        known = seeds.union(discovered)
        earlier = belief
        belief = discovered.agg(F.sum("confidence")).first()[0] or 0.0
        if belief - earlier < 1e-6:
            break
    return known
