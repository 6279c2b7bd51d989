"""Detect likely duplicate accounts and accounts whose bills depend on each other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.billing.aliases import split_alias_lines
from meterbook.operators.components import connected_components
from meterbook.operators.joins import absent_from, lookup_join
from meterbook.operators.near_matches import match_within_one_edit
from meterbook.storage.scratch import materialize


def find_likely_typos(
    usage: DataFrame, aliases: DataFrame, account_ledger: DataFrame
) -> DataFrame:
    """Return unknown accounts within one edit of a known one, ignoring case and surrounding spaces.

    If uncorrected, each would be treated as a new account and granted a second new-account credit.
    """
    known_accounts = (
        account_ledger.select("account").where("account IS NOT NULL").distinct()
    )
    unknown_accounts = materialize(
        usage.where("account IS NOT NULL")
        .groupBy("account")
        .agg(expr("count(*) AS line_count"))
        .transform(
            absent_from, known_accounts.union(aliases.select("alias")), "account"
        )
        .selectExpr("*", "lower(trim(account)) AS typed")
    )
    known_accounts = known_accounts.selectExpr(
        "account AS known_account", "lower(trim(account)) AS meant"
    )
    return (
        match_within_one_edit(
            unknown_accounts.select("typed"), known_accounts.select("meant")
        )
        .join(unknown_accounts, "typed")
        .join(known_accounts, "meant")
        .select("account", "known_account", "distance", "line_count")
    )


def build_identity_clusters(alias_lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Group names in the alias file into connected components and flag those billed separately.

    Aliases are resolved in file order only, so a cluster ``is_split`` if its lines are out of
    order or override each other.
    """
    edges = split_alias_lines(alias_lines).selectExpr(
        "canonical AS a",
        "explode(IF(size(aliases) = 0, array(canonical), aliases)) AS b",
    )
    accounts = materialize(
        connected_components(edges)
        .join(aliases, expr("node = alias"), "left")
        .selectExpr(
            "node AS account", "component", "coalesce(canonical, node) AS billed_as"
        )
    )
    clusters = accounts.groupBy("component").agg(
        expr("min(account) AS cluster_id"),
        expr("count(*) AS cluster_size"),
        expr("min(billed_as) <> max(billed_as) AS is_split"),
    )
    return accounts.join(materialize(clusters), "component").select(
        "account", "cluster_id", "cluster_size", "billed_as", "is_split"
    )


def compute_rebill_scopes(lines: DataFrame) -> DataFrame:
    """Return the sets of accounts linked by shared prepay groups, directly or transitively.

    Correcting one account's usage changes the group balance available to the others.
    ``lines`` must have ``account`` and ``group_name``, which is null if no group covers the line.
    """
    memberships = lines.select("account", "group_name").where("account IS NOT NULL")
    memberships = materialize(memberships.distinct())
    # Only groups are graph nodes: each account links all of its groups to its first one by name.
    first_groups = memberships.groupBy("account").agg(expr("min(group_name) AS node"))
    prepay_accounts = first_groups.where("node IS NOT NULL")
    edges = lookup_join(
        memberships.where("group_name IS NOT NULL"), prepay_accounts, ["account"]
    )
    edges = materialize(edges.selectExpr("node AS a", "group_name AS b").distinct())
    components = materialize(connected_components(edges))

    members = prepay_accounts.join(components, "node").select("component", "account")
    scopes = (
        members.unionByName(components, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            expr("min(account) AS scope_id"),
            expr("count(account) AS account_count"),
            expr("count(node) AS group_count"),
        )
    )
    singletons = first_groups.where("node IS NULL").selectExpr(
        "account", "account AS scope_id", "1L AS account_count", "0L AS group_count"
    )
    return singletons.unionByName(
        members.join(materialize(scopes), "component").drop("component")
    )
