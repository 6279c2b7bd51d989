"""Billing pipeline stages and their input and output columns."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterbook.billing import credits, discounts, enrichment, exclusions, prepay, rates
from meterbook.errors import StageOrderError
from meterbook.operators.joins import lookup_join
from meterbook.plans.rulebook import Rulebook

Step = Callable[[DataFrame, Rulebook], DataFrame]

# Columns available to lookups: the allocation and account as reported by the service.
ALLOCATION_COLUMNS = ("project", "project_id", "cluster_name", "account")


@dataclass(frozen=True)
class Stage:
    """A single stage of the billing pipeline.

    Attributes:
        name: Stage name used in error messages.
        reads: Required input columns, including any that the stage modifies.
        makes: Columns added by the stage.
        uses: Rulebook attributes worth precomputing for the stage.
        look_up: Joins against lookup tables. Runs once per distinct allocation, not per line.
        apply: Remaining transformations, applied to the usage lines.
        figures: Aliased SQL aggregates over each allocation's lines, available to ``look_up``.
    """

    name: str
    reads: tuple[str, ...]
    makes: tuple[str, ...] = ()
    uses: tuple[str, ...] = ()
    look_up: Step | None = None
    apply: Step | None = None
    figures: tuple[str, ...] = ()


def check_order(stages: Sequence[Stage], input_columns: Iterable[str]) -> None:
    """Raise ``StageOrderError`` if a column is produced twice or read before it is produced."""
    producers = dict.fromkeys(input_columns, "the input")
    errors = []
    for stage in stages:
        for column in stage.reads:
            if column not in producers:
                errors.append(f"{stage.name} reads {column} before it is made")
        for column in stage.makes:
            if column in producers:
                errors.append(
                    f"{stage.name} makes {column}, which comes from {producers[column]}"
                )
            producers[column] = stage.name
    if errors:
        raise StageOrderError("; ".join(errors))


def _add_entitlements(lines: DataFrame, rules: Rulebook) -> DataFrame:
    return (
        lines.transform(credits.mark_waived)
        .transform(credits.mark_credit_eligible, rules.rates, rules.policy)
        .transform(credits.add_credit_budget, rules.rates)
        .transform(credits.add_subsidy_budget, rules.rates, rules.policy)
    )


REGISTRATION = Stage(
    "registration",
    reads=(*ALLOCATION_COLUMNS, "institution_code"),
    makes=("base_project", "is_course"),
    uses=("registry",),
    look_up=lambda df, rules: enrichment.join_registry(
        df, rules.registry, rules.policy
    ),
    apply=lambda lines, _: enrichment.apply_institution_code(lines),
)
ALIASES = Stage(
    "aliases",
    reads=("account",),
    uses=("aliases",),
    look_up=lambda df, rules: enrichment.join_canonical_account(df, rules.aliases),
)
INSTITUTIONS = Stage(
    "institutions",
    reads=("account", "institution"),
    makes=("partner_since", "include_in_total", "courses_nonbillable"),
    uses=("directory",),
    look_up=lambda df, rules: enrichment.join_institution(df, rules.directory),
    apply=lambda lines, rules: enrichment.apply_institution(lines, rules.directory),
)
SURCHARGE = Stage(
    "hardware surcharge",
    reads=("invoice_month", "su_type", "su_hours"),
    makes=("su_charge", "charge"),
    uses=("rates",),
    apply=lambda lines, rules: rates.add_surcharge(lines, rules.rates, rules.policy),
)
PROJECT_RULES = Stage(
    "project rules",
    reads=("invoice_month", "project", "cluster_name"),
    makes=("excluded_project", "excluded_cluster", "overridden"),
    look_up=lambda df, rules: exclusions.join_project_rules(
        df, rules.tables.project_exclusions, rules.months
    ),
    apply=lambda lines, rules: exclusions.flag_projects(lines, rules.policy),
)
BILLABILITY = Stage(
    "billability",
    reads=("account", "is_course", "courses_nonbillable", *PROJECT_RULES.makes),
    makes=("excluded_account", "excluded_course", "is_billable", "missing_account"),
    look_up=lambda df, rules: exclusions.join_account_exclusions(
        df, rules.tables.account_exclusions
    ),
    apply=lambda lines, _: exclusions.flag_billable(lines),
)
GROUPS = Stage(
    "prepay groups",
    reads=("invoice_month", "base_project", "invoice_email"),
    makes=("group_name", "group_institution", "managed"),
    uses=("payers",),
    look_up=lambda df, rules: lookup_join(df, rules.payers, ["base_project"]),
    apply=lambda lines, _: prepay.assign_line_payers(lines),
)
FUNDED_GROUPS = Stage(
    "prepay groups and their budgets",
    reads=GROUPS.reads,
    makes=(*GROUPS.makes, "group_budget"),
    uses=("funded_payers",),
    look_up=lambda df, rules: lookup_join(df, rules.funded_payers, ["base_project"]),
    apply=lambda lines, _: prepay.tag_lines_with_budget(lines),
)
ENTITLEMENTS = Stage(
    "entitlements",
    reads=(
        "invoice_month",
        "account",
        "institution",
        "su_type",
        "is_billable",
        "partner_since",
    ),
    makes=(
        "is_waived",
        "credit_eligible",
        "age",
        "credit_budget",
        "subsidy_eligible",
        "subsidy_budget",
    ),
    uses=("rates",),
    look_up=lambda df, rules: credits.join_entitlements(
        df, rules.tables.account_exclusions, rules.tables.account_ledger
    ),
    apply=_add_entitlements,
)
CREDITS = Stage(
    "credits",
    reads=("line_id", "invoice_month", "account", "cost", *ENTITLEMENTS.makes),
    makes=("waived_credit", "new_credit", *discounts.INITIAL_BALANCE_EXPRS),
    apply=lambda lines, rules: discounts.apply_to_months(
        lines, discounts.CREDITS, rules.months
    ),
)
DISCOUNTS = Stage(
    "credits, subsidy and prepayments",
    reads=(*CREDITS.reads, "group_name", "group_budget"),
    makes=(*CREDITS.makes, "subsidy", "prepaid_used", "group_balance"),
    apply=lambda lines, rules: discounts.apply_to_months(
        lines, discounts.ALL_DISCOUNTS, rules.months
    ),
)

IDENTIFIED = (REGISTRATION, ALIASES)
ENRICHED = (*IDENTIFIED, INSTITUTIONS)
FLAGGED = (*ENRICHED, PROJECT_RULES, BILLABILITY)
CREDITED = (*FLAGGED, ENTITLEMENTS, CREDITS)
READY_TO_SPEND = (*FLAGGED, FUNDED_GROUPS, ENTITLEMENTS)
BILLED = (*READY_TO_SPEND, DISCOUNTS, SURCHARGE)
# Every stage except discounts, for jobs that need not carry hours and SU types through that stage.
SURCHARGED = (*READY_TO_SPEND, SURCHARGE)


def only(condition: Column, *reads: str) -> Stage:
    """Return a stage that filters lines by ``condition``, whose input columns are ``reads``."""
    return Stage(
        "choice of lines", reads, apply=lambda lines, _: lines.where(condition)
    )


def billing_stages_for(condition: Column, *reads: str) -> tuple[Stage, ...]:
    """Return ``BILLED`` with an early filter, for a job that later filters by ``condition``.

    ``reads`` lists the columns used by the condition. Non-matching lines reach the discount stage
    only if they may draw from a budget.
    """
    prefilter = condition | expr(discounts.IS_DISCOUNT_ELIGIBLE)
    return (*READY_TO_SPEND, only(prefilter, *reads), DISCOUNTS, SURCHARGE)
