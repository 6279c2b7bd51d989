"""Select, validate, parse and load the usage CSV files that services upload."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    substring_index,
)

from meterbook.functions.money import total
from meterbook.functions.months import Months, month_to_index
from meterbook.operators.windows import add_window_aggregates
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.schemas import DISPLAY_NAMES, SOURCE_COLUMNS
from meterbook.sources.delimited import (
    field_map,
    field_text,
    header_names,
    number,
    split_fields,
)
from meterbook.sources.text_files import TextFiles
from meterbook.storage.locations import Location
from meterbook.storage.monthly import Staging, month_folder, read_months, replace_months
from meterbook.storage.scratch import materialize

QUOTE = "|"

# Headers required in every service file, keyed by target column name.
REQUIRED_HEADERS = {
    "stated_month": DISPLAY_NAMES["invoice_month"],
    **{column: DISPLAY_NAMES[column] for column in SOURCE_COLUMNS},
}
# Quarantine reason for a line when one of these numeric columns fails to parse.
NUMERIC_ERROR_REASONS = {
    "su_hours": "bad_hours",
    "rate": "bad_rate",
    "cost": "bad_cost",
}

_REQUIRED = f"array({', '.join(map(repr, REQUIRED_HEADERS.values()))})"

# Positions of the required and extra columns, computed once per file from its header.
_LAYOUT = f"""struct(
    size(header) AS width,
    transform({_REQUIRED}, name -> int(array_position(header, name)) - 1) AS required,
    transform(
        array_except(header, {_REQUIRED}),
        name -> struct(name AS name, int(array_position(header, name)) - 1 AS position)
    ) AS others) AS layout"""

# Each month and file has its own line ID range, so ordered IDs can be assigned without a sort.
_IDS_PER_MONTH = 2**46
_IDS_PER_FILE = 10**10
_WITH_LINE_ID = (
    "first_id + IF(line_no < id_count, line_no, raise_error(file_path || ' is too long')) line_id",
    "* EXCEPT (first_id, id_count)",
)
_FIRST_LINE = r"substring_index(substring_index(csv_text, '\r\n', 1), '\n', 1)"
_STATUS = """CASE
    WHEN invoice_month IS NULL THEN 'ignored'
    WHEN is_newest IS NULL THEN 'superseded'
    WHEN missing_columns <> '' THEN 'rejected'
    ELSE 'accepted' END AS status"""


def upload_folder(month: str) -> str:
    """Return the directory where services upload their files for ``month``."""
    return f"Invoices/{month}/Service Invoices/"


def identify_uploads(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Extract ``invoice_month`` and ``service`` from each path, or null if it does not match."""
    month_pattern = "([0-9]{4}-(?:0[1-9]|1[0-2]))"
    service_pattern = f"({'|'.join(map(re.escape, policy.services))})"
    pattern = rf"\A{upload_folder(month_pattern)}{service_pattern} \1 [0-9]+\.csv\z"
    return uploads.withColumns(
        {
            "invoice_month": nullif(regexp_extract("file_path", pattern, 1), lit("")),
            "service": nullif(regexp_extract("file_path", pattern, 2), lit("")),
        }
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return ``file_path``, ``uploaded_at`` and ``upload_id`` of the latest upload per path."""
    latest = expr("max(struct(uploaded_at, upload_id)) AS newest")
    return uploads.groupBy("file_path").agg(latest).selectExpr("file_path", "newest.*")


def _with_status(files: DataFrame, header_expr: str) -> DataFrame:
    missing_expr = (
        f"array_join(array_except({_REQUIRED}, coalesce(header, array())), ', ')"
    )
    return (
        files.withColumn("header", header_names(header_expr))
        .selectExpr("*", f"{missing_expr} AS missing_columns", _STATUS)
        .drop("is_newest")
    )


def check_uploads(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add each upload's month, service, ``header``, ``missing_columns`` and ``status``.

    Only the latest upload to a path can be accepted. An invalid re-upload therefore excludes the
    file from billing rather than falling back to the version it was meant to correct.
    """
    latest = get_latest_uploads(uploads).selectExpr("upload_id", "true AS is_newest")
    flagged = identify_uploads(uploads, policy).join(latest, "upload_id", "left")
    return _with_status(flagged, _FIRST_LINE)


def extract_upload_lines(validated_uploads: DataFrame) -> DataFrame:
    """Explode accepted uploads into raw lines, skipping headers and empty lines.

    Lines are repartitioned so that uneven file sizes do not skew the parsing tasks.
    """
    lines_expr = r"split(replace(csv_text, '\r\n', '\n'), '\n')"
    return (
        validated_uploads.where("status = 'accepted'")
        .selectExpr("* EXCEPT (header, missing_columns, status)", _LAYOUT)
        .selectExpr(
            "* EXCEPT (csv_text)", f"posexplode({lines_expr}) AS (index, raw_line)"
        )
        .where("index > 0 AND raw_line <> ''")
        .selectExpr("* EXCEPT (index)", "index + 1L AS line_no")
        .withColumnRenamed("uploaded_at", "delivered_at")
        .repartition("upload_id", expr("line_no div 1024"))
    )


def assign_line_id_ranges(
    files: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign each file a line ID range, ascending by month, service and ``file_path``."""
    service_rank = array_position(lit(list(policy.services)), col("service"))
    ordered = files.orderBy(service_rank, "file_path")
    ordered = ordered.withColumn("place", monotonically_increasing_id())
    first_id = month_to_index("invoice_month") * _IDS_PER_MONTH + expr(
        "file_no * id_count"
    )
    return (
        add_window_aggregates(
            ordered,
            ["invoice_month"],
            ["place"],
            {"file_no": "1"},
            {"files": "count(*)"},
        )
        .selectExpr(
            "*", f"least({_IDS_PER_FILE}, {_IDS_PER_MONTH} div (files + 1)) AS id_count"
        )
        .select(*files.columns, first_id.alias("first_id"), "id_count")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed columns, setting ``reason`` for invalid lines.

    Fields are matched by header name. Any additional fields are kept in ``extra_columns``.
    """
    passthrough_cols = [name for name in lines.columns if name != "layout"]
    format_error = """CASE
        WHEN fields IS NULL THEN 'open_quote'
        WHEN size(fields) <> layout.width THEN 'field_count' END"""
    field_exprs = [
        f"get(fields, layout.required[{index}]) AS {name}"
        for index, name in enumerate(REQUIRED_HEADERS)
    ]
    numeric_errors = ", ".join(
        f"IF({name} IS NOT NULL AND _{name} IS NULL, '{reason}', NULL)"
        for name, reason in NUMERIC_ERROR_REASONS.items()
    )
    typed_cols = [
        f"_{name} AS {name}" if name in NUMERIC_ERROR_REASONS else name
        for name in REQUIRED_HEADERS
    ]
    return (
        lines.withColumn("fields", split_fields("raw_line", QUOTE))
        .withColumn("extra_columns", field_map("fields", "layout.others", QUOTE))
        .selectExpr(
            *passthrough_cols, *field_exprs, "extra_columns", f"{format_error} AS fault"
        )
        .withColumns({name: field_text(name, QUOTE) for name in REQUIRED_HEADERS})
        .withColumns(
            {
                f"_{name}": number(name, SOURCE_COLUMNS[name])
                for name in NUMERIC_ERROR_REASONS
            }
        )
        .selectExpr(
            *passthrough_cols,
            *typed_cols,
            "extra_columns",
            f"coalesce(fault, {numeric_errors}) AS reason",
        )
    )


@dataclass(frozen=True)
class Delivery:
    """A batch of validated and parsed service files.

    Attributes:
        files: One row per file, with its ``status`` and ``missing_columns``.
        lines: Parsed lines from the accepted files, both valid and invalid.
        names_services: Whether the file names identify the source service.
    """

    files: DataFrame
    lines: DataFrame
    names_services: bool = True

    @classmethod
    def of_uploads(
        cls, uploads: DataFrame, policy: Policy = DEFAULT_POLICY, numbered: bool = True
    ) -> "Delivery":
        """Build a delivery from ``usage_files`` rows, adding ``line_id`` if ``numbered``."""
        # Deduplicate and assign IDs on metadata only, then join the file contents once.
        latest = identify_uploads(get_latest_uploads(uploads), policy).where(
            "service IS NOT NULL"
        )
        latest = assign_line_id_ranges(latest, policy) if numbered else latest
        contents = uploads.select("upload_id", "csv_text")
        latest_contents = contents.join(
            latest.withColumn("is_newest", lit(True)), "upload_id"
        )
        lines = extract_upload_lines(_with_status(latest_contents, _FIRST_LINE))
        lines = lines.selectExpr(*_WITH_LINE_ID) if numbered else lines
        files = check_uploads(uploads, policy).drop("csv_text", "header")
        return cls(files, parse_lines(lines))

    @classmethod
    def of_tree(
        cls, root: Location, month: str, policy: Policy = DEFAULT_POLICY
    ) -> "Delivery":
        """Read the month's upload directory under ``root``, using the ``of_uploads`` rules."""
        source = TextFiles(root / upload_folder(month), ".csv")
        path = concat(lit(upload_folder(month)), substring_index("file_path", "/", -1))
        metadata = identify_uploads(
            source.listing.withColumn("file_path", path), policy
        )
        return cls._of_files(source, metadata, policy)

    @classmethod
    def of_folder(cls, folder: Location, month: str) -> "Delivery":
        """Read every file in ``folder`` in name order, without validating file names."""
        source = TextFiles(folder)
        literal_cols = {"invoice_month": lit(month), "service": expr("string(NULL)")}
        delivery = cls._of_files(
            source, source.listing.withColumns(literal_cols), DEFAULT_POLICY
        )
        return replace(delivery, names_services=False)

    @classmethod
    def _of_files(
        cls, source: TextFiles, metadata: DataFrame, policy: Policy
    ) -> "Delivery":
        lines = source.lines()
        with_headers = metadata.join(lines.where("line_no = 1"), "file_id", "left")
        files = _with_status(
            with_headers.withColumn("is_newest", lit(True)), "raw_line"
        )
        files = materialize(files.drop("line_no", "raw_line"))
        accepted = assign_line_id_ranges(files.where("status = 'accepted'"), policy)
        layouts = accepted.selectExpr(
            "* EXCEPT (header, missing_columns, status)", _LAYOUT
        )
        data_lines = lines.where("line_no > 1 AND raw_line <> ''").join(
            layouts, "file_id"
        )
        data_lines = data_lines.drop("file_id").selectExpr(*_WITH_LINE_ID)
        return cls(files.drop("file_id", "header"), parse_lines(data_lines))

    def stored(self) -> "Delivery":
        """Return a copy with the lines materialized, so they are parsed only once."""
        lines = self.lines.withColumn(
            "raw_line", expr("IF(reason IS NULL, NULL, raw_line)")
        )
        return replace(self, lines=materialize(lines))

    @property
    def usage(self) -> DataFrame:
        """Valid lines, ready for billing."""
        return self.lines.where("reason IS NULL").drop("reason", "raw_line")

    @property
    def quarantine(self) -> DataFrame:
        """Invalid lines, with their rejection reason and raw text."""
        invalid = self.lines.where("reason IS NOT NULL")
        return invalid.select(
            "invoice_month", "file_path", "line_no", "reason", "raw_line"
        )

    def load(self, output_dir: Location, months: Months) -> DataFrame:
        """Overwrite ``months`` in the usage and quarantine tables and return the written usage.

        Lines are parsed and written once, partitioned by validity. To keep valid lines in the usage
        table's schema, invalid lines store their reason and raw text in ``extra_columns``.
        """
        staging = Staging(output_dir / "usage")
        partition_cols = ["loads", "invoice_month"]
        extras_or_error = "IF(reason IS NULL, extra_columns, map(reason, raw_line))"
        staging_cols = {
            "loads": isnull("reason"),
            "extra_columns": expr(extras_or_error),
        }
        lines = self.lines.withColumns(staging_cols).drop("reason", "raw_line")
        writer = lines.sortWithinPartitions(*partition_cols, "line_id").write
        writer.partitionBy(*partition_cols).parquet(staging.folder.path)

        invalid = (
            output_dir.spark.read.schema(lines.schema)
            .parquet(staging.folder.path)
            .where("NOT loads")
        )
        error_expr = "explode(extra_columns) AS (reason, raw_line)"
        quarantine = invalid.selectExpr(
            "invoice_month", "file_path", "line_no", error_expr
        )
        replace_months(quarantine, output_dir / "quarantine", months)
        for partition_dir in map(month_folder, months.names):
            staging.promote(f"loads=true/{partition_dir}", partition_dir)
        return read_months(output_dir / "usage", months, lines.drop("loads").schema)


def pending_months(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> Months:
    """Return the months that have at least one service upload."""
    return Months(
        Months.of(identify_uploads(uploads, policy).where("service IS NOT NULL")).names
    )


def service_coverage(
    files: DataFrame,
    parsed_lines: DataFrame,
    months: Months,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize deliveries by month and service, setting ``is_missing`` if no file was accepted."""
    keys = ["invoice_month", "service"]
    services = explode(lit(list(policy.services))).alias("service")
    statuses = files.where("status <> 'ignored'").select(*keys, "status")
    costs = parsed_lines.selectExpr(*keys, "reason IS NULL AS loads", "cost")
    return (
        months.table(files.sparkSession)
        .select("invoice_month", services)
        .unionByName(statuses, allowMissingColumns=True)
        .unionByName(costs, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            expr("count_if(status = 'accepted') AS accepted_files"),
            expr("count_if(status = 'rejected') AS rejected_files"),
            expr("count_if(status = 'superseded') AS superseded_files"),
            expr("count_if(loads) AS line_count"),
            total("cost", where="loads").alias("cost"),
        )
        .selectExpr("*", "accepted_files = 0 AS is_missing")
    )
