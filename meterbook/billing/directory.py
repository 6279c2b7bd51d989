"""Institution directory, which maps email domains to institutions and their billing terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    get,
    lit,
    try_element_at,
)

from meterbook.functions.months import normalize_month
from meterbook.functions.names import domain_suffixes, literal_map
from meterbook.operators.joins import lookup_join

INLINE_LIMIT = 1_000


class Directory:
    """Lookups against the ``institutions`` table.

    A directory with at most ``inline_limit`` entry-domain pairs is inlined in the query plan or
    broadcast to avoid a shuffle. Larger directories use a regular lookup join.
    """

    def __init__(self, institutions: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._institutions = institutions
        self._listings = institutions.selectExpr(
            "entry_no", "display_name", "explode_outer(domains) AS domain"
        )
        self._inline_owners: dict[str, str] | None = None
        domain_rows = self._listings.take(inline_limit + 1)
        if len(domain_rows) <= inline_limit:
            domain_rows.sort(key=lambda row: row.entry_no)
            self._inline_owners = {
                domain: name
                for _, name, domain in domain_rows
                if name and domain is not None
            }

    def match(self, df: DataFrame, email_column: str, into: str) -> DataFrame:
        """Add the ``domain`` and institution for ``email_column`` by longest suffix match.

        The institution is written to the column ``into`` and is an empty string if nothing matches.
        If a domain is listed more than once, the last entry takes precedence.
        """
        domain_owners = self._inline_owners
        if domain_owners is None:
            return self._match_by_join(df, email_column, into)
        owner_map = literal_map(domain_owners)
        matching_domains = F.filter(
            domain_suffixes(email_column), lambda suffix: owner_map[suffix].isNotNull()
        )
        matched = df.withColumn("domain", get(matching_domains, 0))
        return matched.withColumn(
            into, coalesce(try_element_at(owner_map, "domain"), lit(""))
        )

    def _match_by_join(self, df: DataFrame, email_column: str, into: str) -> DataFrame:
        suffixes = df.select(email_column).distinct()
        suffixes = suffixes.withColumn("domain", explode(domain_suffixes(email_column)))
        domain_owners = (
            self._listings.where("display_name <> ''")
            .groupBy("domain")
            .agg(expr("max_by(display_name, entry_no) AS name"))
        )
        longest_match = expr("max_by(struct(domain, name), length(domain)) AS _match")
        matches = (
            lookup_join(suffixes, domain_owners, ["domain"], "inner")
            .groupBy(email_column)
            .agg(longest_match)
        )
        return (
            lookup_join(df, matches, [email_column])
            .withColumns(
                {"domain": expr("_match.domain"), into: expr("nvl(_match.name, '')")}
            )
            .drop("_match")
        )

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add the billing terms for each row's ``institution``, or nulls if it is not listed.

        The terms are ``partner_since``, ``include_in_total`` and ``courses_nonbillable``. Entries
        with the same name are merged, taking the earliest partnership month and the OR of each flag.
        """
        terms = self._institutions.groupBy(expr("display_name AS institution")).agg(
            F.min(normalize_month("partner_since")).alias("partner_since"),
            expr("bool_or(include_in_total) AS include_in_total"),
            expr("bool_or(courses_nonbillable) AS courses_nonbillable"),
        )
        if self._inline_owners is None:
            return lookup_join(df, terms, ["institution"])
        return df.join(broadcast(terms), "institution", "left")
