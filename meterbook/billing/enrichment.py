"""Enrich usage lines, overriding service-reported values with registry and directory data.

The ``join_*`` functions depend only on a line's allocation and account, so they can run on the
distinct values of those keys. The ``apply_*`` functions then apply the results to the full lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.billing.directory import Directory
from meterbook.functions.names import base_project, resolve_cluster_name
from meterbook.operators.joins import lookup_join
from meterbook.policy import Policy


def join_registry(df: DataFrame, registry: DataFrame, policy: Policy) -> DataFrame:
    """Normalize the cluster name, then overwrite project and account from the registry.

    A matching registry record takes precedence even if its values are null.
    """
    records = registry.selectExpr(
        "project_id",
        "cluster_name",
        "struct(project, account, is_course) AS _record",
        "struct(institution_code) AS _registered",
    )
    normalized = df.withColumn(
        "cluster_name", resolve_cluster_name(policy.cluster_renames)
    )
    return (
        lookup_join(normalized, records, ["project_id", "cluster_name"])
        .withColumns(
            {
                "project": expr("IF(_record IS NULL, project, _record.project)"),
                "account": expr("IF(_record IS NULL, account, _record.account)"),
                "is_course": expr("coalesce(_record.is_course, false)"),
            }
        )
        .withColumn("base_project", base_project())
        .drop("_record")
    )


def apply_institution_code(lines: DataFrame) -> DataFrame:
    """Overwrite ``institution_code`` with the registry value on registered lines."""
    code = expr(
        "IF(_registered IS NULL, institution_code, _registered.institution_code)"
    )
    return lines.withColumn("institution_code", code).drop("_registered")


def join_canonical_account(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace account aliases with their canonical names."""
    alias_lookup = aliases.selectExpr("alias AS account", "canonical AS _canonical")
    joined = lookup_join(df, alias_lookup, ["account"])
    return joined.withColumn("account", expr("coalesce(_canonical, account)")).drop(
        "_canonical"
    )


def join_institution(df: DataFrame, directory: Directory) -> DataFrame:
    """Look up each account's institution by email domain."""
    return directory.match(df, "account", into="_home").drop("domain")


def apply_institution(lines: DataFrame, directory: Directory) -> DataFrame:
    """Set each line's institution from its account and add the institution's billing terms.

    Lines with no account keep their original institution.
    """
    institution = expr("IF(account IS NULL, institution, _home)")
    return directory.with_terms(
        lines.withColumn("institution", institution).drop("_home")
    )
