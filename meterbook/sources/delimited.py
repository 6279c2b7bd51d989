"""Strict CSV field and number parsing with native Spark SQL expressions.

Spark's CSV reader assumes the same column order for all files, provides no line numbers, and
silently repairs malformed quotes. None of this is acceptable for billing, so lines are read as
text and split in the JVM with these expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

BYTE_ORDER_MARK = "\ufeff"

# Spark read and write options for standard, spreadsheet-compatible CSV.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def _quoted_pattern(quote: str) -> str:
    """Return a regex for a quoted string in which quotes are escaped by doubling."""
    return f"[{quote}]([^{quote}]*+(?:[{quote}]{{2}}[^{quote}]*+)*+)[{quote}]"


def header_names(line: str) -> Column:
    """Split a header line into column names, stripping any leading byte order mark."""
    return expr(rf"split(regexp_replace({line}, r'\A{BYTE_ORDER_MARK}', ''), ',')")


def _split_sql(line: str, quote: str) -> str:
    field_pattern = f"(?:{_quoted_pattern(quote)}|(?![{quote}]))[^,]*+"
    return rf"""CASE
        WHEN NOT contains({line}, '{quote}') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A{field_pattern}(?:,{field_pattern})*+\z'
            THEN regexp_extract_all(concat({line}, ','), r'({field_pattern}),', 1) END"""


def split_fields(line: str, quote: str) -> Column:
    """Split ``line`` into fields, preserving quotes. Return null if a quote is unclosed."""
    return expr(_split_sql(line, quote))


def _unquote_sql(field: str, quote: str) -> str:
    quoted_content = rf"regexp_extract({field}, r'\A{_quoted_pattern(quote)}', 1)"
    suffix = rf"regexp_replace({field}, r'\A{_quoted_pattern(quote)}', '')"
    return f"""CASE
        WHEN {field} IN ('', '{quote}{quote}') THEN NULL
        WHEN startswith({field}, '{quote}')
            THEN concat(replace({quoted_content}, '{quote}{quote}', '{quote}'), {suffix})
        ELSE {field} END"""


def field_text(field: str, quote: str) -> Column:
    """Unquote a field from ``split_fields``. Return null if the value is empty."""
    return expr(_unquote_sql(field, quote))


def field_texts(line: str, quote: str) -> Column:
    """Split ``line`` into unquoted field values. Return null if a quote is unclosed."""
    return expr(
        f"transform({_split_sql(line, quote)}, field -> {_unquote_sql('field', quote)})"
    )


def field_map(fields: str, positions: str, quote: str) -> Column:
    """Map names to unquoted ``fields``. ``positions`` is an array of (name, position) structs."""
    text = _unquote_sql(f"get({fields}, place.position)", quote)
    return expr(
        f"map_from_entries(transform({positions}, place -> struct(place.name, {text})))"
    )


def number(text: str, data_type: str) -> Column:
    """Parse ``text`` as a bigint or decimal. Return null if it is malformed or overflows."""
    if data_type == "bigint":
        return expr(
            rf"IF({text} RLIKE r'\A{_INTEGER}\z', try_cast({text} AS bigint), NULL)"
        )
    # Guard against extreme exponents: casting 1e-999999999 to decimal would process every digit.
    return expr(
        rf"""CASE
        WHEN {text} RLIKE r'\A{_DECIMAL}\z' THEN try_cast({text} AS {data_type})
        WHEN NOT {text} RLIKE r'\A{_DECIMAL}[eE]{_INTEGER}\z' THEN NULL
        WHEN abs(try_cast({text} AS double)) < 1e-30 THEN CAST(0 AS {data_type})
        WHEN abs(try_cast({text} AS double)) < 1e30 THEN try_cast({text} AS {data_type}) END"""
    )


def csv_line(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` to a standard CSV ``line``, quoting fields only where required."""

    def format_field(name: str) -> str:
        # try_cast formats decimals in plain notation regardless of the session's ANSI mode.
        text = f"nvl(try_cast({name} AS string), '')"
        quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
        return rf"""IF({text} RLIKE '[,"\r\n]', {quoted}, {text})"""

    return expr(f"concat_ws(',', {', '.join(map(format_field, columns))}) AS line")
