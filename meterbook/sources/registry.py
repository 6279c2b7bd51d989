"""Parse and compare allocation registry records, which hold each allocation's owner and name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
    when,
)

from meterbook.functions.names import resolve_cluster_name, is_yes
from meterbook.policy import DEFAULT_POLICY, Policy

# Attribute names in a registry record.
PROJECT_ID = "Allocated Project ID"
PROJECT_NAME = "Allocated Project Name"
INSTITUTION_CODE = "Institution-Specific Code"
IS_COURSE = "Is Course?"

# Use maps rather than structs to distinguish a missing key from a null value.
_RECORD_SCHEMA = """struct<
    project: map<string, string>, resource: map<string, string>, attributes: map<string, string>>"""
_ENVELOPE_SCHEMA = f"record {_RECORD_SCHEMA}, read_to_end boolean, malformed string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Matches the next number outside a string. Numbers are quoted so the parser does not reformat them.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)
COMPARED_COLUMNS = ("project", "account", "institution_code", "is_course")


def _parse_records(records: DataFrame) -> DataFrame:
    """Add the parsed ``record`` and a rejection ``reason``, which is null for valid records."""
    # The JSON parser ignores trailing content after a complete object. It reaches the envelope's
    # last field only if the record is well formed; the array length check ensures a single value.
    json_with_quoted_numbers = regexp_replace("record_json", _NEXT_NUMBER, '$1"$2"')
    envelope = when(
        expr("json_array_length('[' || record_json || ']') = 1"),
        concat(
            lit('{"record":'), json_with_quoted_numbers, lit(',"read_to_end":true}')
        ),
    )
    reason = f"""CASE
        WHEN record IS NULL OR read_to_end IS NULL OR malformed IS NOT NULL THEN 'unreadable'
        WHEN record.attributes['{PROJECT_ID}'] IS NULL THEN 'no_project_id'
        WHEN record.resource['name'] IS NULL THEN 'no_cluster'
        WHEN NOT map_contains_key(record.attributes, '{PROJECT_NAME}') THEN 'no_project_name'
        WHEN map_contains_key(record.project, 'pi') IS NOT TRUE THEN 'no_account' END"""
    # Unpacking with a generator stops downstream filters from re-parsing the JSON per condition.
    parsed_fields = inline(array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON)))
    return records.select("*", parsed_fields).selectExpr("*", f"{reason} AS reason")


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that ``flatten_registry`` skips, each with its first rejection reason.

    A record is "unreadable" if it, or its project, resource or attributes, is not a JSON object.
    """
    return (
        _parse_records(records)
        .where("reason IS NOT NULL")
        .select("record_no", "reason", "record_json")
    )


def flatten_registry(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the latest valid record for each allocation, keyed by (project_id, cluster_name).

    Records that are not JSON objects or that lack the id, name, owner or cluster are skipped.
    ``stated_course`` is null if the record does not specify whether it is a course.
    """
    valid_records = _parse_records(records).where("reason IS NULL")
    flattened = valid_records.selectExpr(
        "record_no",
        f"record.attributes['{PROJECT_ID}'] AS project_id",
        "record.resource['name'] AS cluster_name",
        f"record.attributes['{PROJECT_NAME}'] AS project",
        "record.project['pi'] AS account",
        f"""IF(map_contains_key(record.attributes, '{INSTITUTION_CODE}'),
            record.attributes['{INSTITUTION_CODE}'], 'N/A') AS institution_code""",
        f"record.attributes['{IS_COURSE}'] AS stated_course",
    ).withColumns(
        {
            "cluster_name": resolve_cluster_name(policy.cluster_renames),
            "stated_course": is_yes("stated_course"),
        }
    )
    latest = "max(struct(record_no, project, account, institution_code, stated_course)) AS latest"
    return (
        flattened.groupBy("project_id", "cluster_name")
        .agg(expr(latest))
        .selectExpr(
            "project_id",
            "cluster_name",
            "latest.project",
            "latest.account",
            "latest.institution_code",
            "coalesce(latest.stated_course, false) AS is_course",
            "latest.record_no",
            "latest.stated_course",
        )
    )


def registry_changes(stored: DataFrame, dump: DataFrame) -> DataFrame:
    """Diff two flattened registries by allocation, returning change types and new/old values."""
    values_struct = f"struct({', '.join(COMPARED_COLUMNS)})"
    change_type = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'absent'
        WHEN old = new THEN 'same' ELSE 'changed' END"""
    join_keys = ["project_id", "cluster_name"]
    return (
        dump.selectExpr(*join_keys, f"{values_struct} AS new", "record_no")
        .join(
            stored.selectExpr(*join_keys, f"{values_struct} AS old"), join_keys, "full"
        )
        .selectExpr(
            *join_keys,
            f"{change_type} AS change",
            "new.*",
            "record_no",
            "old.project AS old_project",
            "old.account AS old_account",
        )
    )
