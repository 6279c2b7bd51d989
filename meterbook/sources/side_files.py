"""Definitions and readers for the side files that staff maintain manually.

Readers never raise on malformed input. They return one row per line or entry, with its ``file_id``,
its position in the file (``place``) and a ``status``: "loaded" or the rejection reason. An
unparseable file yields one row, at position 0. Only loaded rows populate the target table's columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    arrow_udf,
    col,
    expr,
    from_json,
    isnull,
    lit,
    size,
    transform,
    when,
)

from meterbook.operators.joins import lookup_join
from meterbook.schemas import TABLES
from meterbook.sources import list_format
from meterbook.sources.delimited import BYTE_ORDER_MARK, CSV_FORMAT, field_texts, number
from meterbook.sources.json_lists import read_json_lists
from meterbook.sources.text_files import TextFiles
from meterbook.storage.locations import Location

QUOTE = '"'
LOADED = "status = 'loaded'"

# Pickle this small module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(list_format)


@dataclass(frozen=True)
class StoredFiles:
    """A ``TextFiles``-style reader for files stored as (file_id, file_text) rows."""

    listing: DataFrame

    def texts(self) -> DataFrame:
        return self.listing.select("file_id", "file_text")

    def lines(self) -> DataFrame:
        lines_expr = r"split(regexp_replace(file_text, r'\r?\n\z', ''), r'\r?\n')"
        exploded = self.listing.where("file_text <> ''").selectExpr(
            "file_id", f"posexplode({lines_expr})"
        )
        return exploded.selectExpr("file_id", "pos + 1L AS line_no", "col AS raw_line")


Files = TextFiles | StoredFiles


@dataclass(frozen=True)
class CsvFile:
    """A CSV format: target table, column-to-header mapping and constant (``implied``) columns."""

    table: str
    headers: Mapping[str, str]
    implied: Mapping[str, str] = field(default_factory=dict)

    def read(self, files: Files, renames: Mapping[str, str]) -> DataFrame:
        without_bom = rf"regexp_replace(raw_line, r'\A{BYTE_ORDER_MARK}', '')"
        lines = files.lines().selectExpr(
            "file_id",
            "line_no AS place",
            f"IF(line_no = 1, {without_bom}, raw_line) AS detail",
        )
        lines = lines.withColumn("fields", field_texts("detail", QUOTE))
        layouts = self._layouts(files, lines, renames)
        invalid_files = layouts.where("missing <> ''").selectExpr(
            "file_id",
            "0L AS place",
            "'bad_file' AS status",
            "'it lacks required columns: ' || missing AS detail",
        )

        types, values, has_parse_error = TABLES[self.table], {}, lit(False)
        for index, name in enumerate(self.headers):
            text = f"get(fields, positions[{index}])"
            values[name] = (
                expr(text) if types[name] == "string" else number(text, types[name])
            )
            has_parse_error |= expr(text).isNotNull() & values[name].isNull()
        values |= {name: lit(value) for name, value in self.implied.items()}
        status = (
            when(isnull("fields"), "open_quote")
            .when(size("fields") != col("width"), "field_count")
            .when(has_parse_error, "bad_amount")
            .otherwise("loaded")
        )
        return (
            lookup_join(lines, layouts.where("missing = ''"), ["file_id"], "inner")
            .where("place > 1 AND detail <> ''")
            .withColumn("status", status)
            .withColumns(
                {name: when(expr(LOADED), value) for name, value in values.items()}
            )
            .select(*invalid_files.columns, *values)
            .unionByName(invalid_files, allowMissingColumns=True)
        )

    def write(self, df: DataFrame, output_dir: Location) -> None:
        """Write ``df`` as CSV to a new directory, preserving ``entry_no`` order if present."""
        sort_cols = ["entry_no"] if "entry_no" in df.columns else list(self.headers)
        fields = [
            f"try_cast({name} AS string) AS `{header}`"
            for name, header in self.headers.items()
        ]
        df.orderBy(*sort_cols).selectExpr(*fields).write.options(**CSV_FORMAT).csv(
            output_dir.path
        )

    def _layouts(
        self, files: Files, lines: DataFrame, renames: Mapping[str, str]
    ) -> DataFrame:
        """Return each file's ``width``, column ``positions`` and ``missing`` headers."""
        source_names = {expected: source for source, expected in renames.items()}
        required_headers = lit(
            [source_names.get(header, header) for header in self.headers.values()]
        )
        actual_headers = expr("nvl(fields, array())")
        return files.listing.join(lines.where("place = 1"), "file_id", "left").select(
            "file_id",
            size(actual_headers).alias("width"),
            transform(
                required_headers,
                lambda header: array_position(actual_headers, header) - 1,
            )
            .cast("array<int>")
            .alias("positions"),
            array_join(array_except(required_headers, actual_headers), ", ").alias(
                "missing"
            ),
        )


@dataclass(frozen=True)
class AliasFile:
    """The account alias file. Lines vary in field count and are kept as raw text."""

    table: str = "account_aliases"

    def read(self, files: Files, renames: Mapping[str, str]) -> DataFrame:
        return files.lines().selectExpr(
            "file_id",
            "line_no AS place",
            "'loaded' AS status",
            "raw_line AS detail",
            "raw_line AS alias_line",
        )


@dataclass(frozen=True)
class RuleList:
    """A list of rules in YAML or JSON (a subset of YAML).

    Attributes:
        table: Name of the target table.
        shape: Entry schema in ``yaml_entries`` format, with keys in the table's column order.
        never_null: Keys that must not be null, because omitting them has a different meaning.
    """

    table: str
    shape: Mapping
    never_null: tuple[str, ...] = ()

    def read(self, files: Files, renames: Mapping[str, str]) -> DataFrame:
        options = {
            "shape": self.shape,
            "never_null": self.never_null,
            "renames": renames,
        }
        entries = _entries(
            _parse_pages(files, partial(list_format.yaml_entries, **options))
        )
        shape = {**self.shape, "extra_keys": [str]}
        types = {**TABLES[self.table], "extra_keys": "array<string>"}
        del types["entry_no"]
        entry = from_json("record_json", _sql_type(shape))
        values = {
            name: entry[key].cast(dtype)
            for key, (name, dtype) in zip(shape, types.items())
        }
        return entries.withColumns(values).drop("record_json")


@dataclass(frozen=True)
class RegistryPage:
    """One page of the registry dump: a JSON array whose elements are kept as raw JSON.

    The dump grows with the site, so a file can be any size and is never loaded whole by one task.
    """

    table: str = "registry_records"

    def read(self, files: Files, renames: Mapping[str, str]) -> DataFrame:
        if isinstance(files, TextFiles) and not files.are_json_lines:
            return _entries(read_json_lists(files))
        return _entries(_parse_pages(files, list_format.json_elements))


# Supported file kinds, with the headers and keys expected in the source files.
FILE_KINDS = {
    "ledger": CsvFile(
        "account_ledger",
        {
            "account": "PI",
            "first_month": "First Invoice Month",
            "initial_credit": "Initial Credits",
            "first_used": "1st Month Used",
            "second_used": "2nd Month Used",
        },
    ),
    "credits": CsvFile(
        "prepay_entries",
        {"entry_month": "Month", "group_name": "Group Name", "amount": "Credit"},
        implied={"kind": "credit"},
    ),
    "debits": CsvFile(
        "prepay_entries",
        {"entry_month": "Month", "group_name": "Group Name", "amount": "Debit"},
        implied={"kind": "debit"},
    ),
    "contacts": CsvFile(
        "prepay_contacts",
        {
            "group_name": "Group Name",
            "contact_email": "Group Contact Email",
            "managed": "Managed",
        },
    ),
    "memberships": CsvFile(
        "prepay_projects",
        {
            "group_name": "Group Name",
            "base_project": "Project",
            "start_month": "Start Date",
            "end_month": "End Date",
        },
    ),
    "rates": CsvFile(
        "billing_rates",
        {
            "rate_name": "Name",
            "from_month": "From",
            "until_month": "Until",
            "rate_value": "Value",
        },
    ),
    "aliases": AliasFile(),
    "account_exclusions": RuleList(
        "account_exclusions",
        {"username": str, "non_billed_su_types": [{"name": str}]},
        never_null=("non_billed_su_types",),
    ),
    "project_exclusions": RuleList(
        "project_exclusions",
        {
            "name": str,
            "start": str,
            "end": str,
            "is_billable": bool,
            "clusters": [{"name": str, "start": str, "end": str}],
        },
    ),
    "institutions": RuleList(
        "institutions",
        {
            "display_name": str,
            "domains": [str],
            "partner_since": str,
            "include_in_total": bool,
            "courses_nonbillable": bool,
        },
    ),
    "registry": RegistryPage(),
}


def _sql_type(shape) -> str:
    if isinstance(shape, Mapping):
        return f"struct<{', '.join(f'`{key}`: {_sql_type(child)}' for key, child in shape.items())}>"
    if isinstance(shape, list):
        return f"array<{_sql_type(*shape)}>"
    return "boolean" if shape is bool else "string"


def _parse_pages(files: Files, parser) -> DataFrame:
    """Parse each file, or each JSON Lines record, into ``entries`` starting at ``first_place``."""

    @arrow_udf("array<string>")
    def parse_entries(pages: pa.Array) -> pa.Array:
        return pa.array([parser(page.as_py()) for page in pages], pa.list_(pa.string()))

    pages = files.texts().selectExpr("*", "1L AS first_place")
    if isinstance(files, TextFiles) and files.are_json_lines:
        lines = files.lines().where("raw_line <> ''")
        json_array_expr = "'[' || raw_line || ']' AS file_text"
        pages = lines.selectExpr("file_id", json_array_expr, "line_no AS first_place")
    return pages.withColumn("entries", parse_entries("file_text"))


def _entries(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one ``record_json`` row per entry and one row per invalid page."""
    return (
        pages.fillna({"first_place": 1})
        .selectExpr("*", "posexplode(nvl(entries, array(NULL))) AS (at, record_json)")
        .selectExpr(
            "file_id",
            "IF(entries IS NULL, 0, first_place + at) AS place",
            """CASE WHEN entries IS NULL THEN 'bad_file'
                WHEN record_json IS NULL THEN 'bad_entry' ELSE 'loaded' END AS status""",
            "IF(entries IS NULL, 'not a list from line ' || first_place || ' on', NULL) AS detail",
            "record_json",
        )
    )
