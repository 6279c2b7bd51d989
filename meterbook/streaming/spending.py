"""Streaming jobs that track account and prepay group spending as usage arrives."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros

from meterbook.billing import discounts, prepay
from meterbook.billing.exclusions import IS_CHARGED
from meterbook.functions.money import MONEY_TYPE, round_to_cents, total, sum_columns
from meterbook.functions.months import Months
from meterbook.functions.names import base_project
from meterbook.operators.crowding import is_large
from meterbook.operators.joins import absent_from, split_by_match
from meterbook.operators.windows import add_window_aggregates
from meterbook.plans import stages
from meterbook.plans.billing import BILLED_COLUMNS, run_stages
from meterbook.plans.rulebook import Rulebook
from meterbook.schemas import LINE_COLUMNS
from meterbook.sources.tables import Tables
from meterbook.storage.locations import Location
from meterbook.storage.scratch import materialize
from meterbook.storage.versioned import DEFAULT_BUCKETS, VersionedTable
from meterbook.streaming.job import StreamJob, has_batch

ALERT_THRESHOLDS = (Decimal("500.00"), Decimal("1000.00"), Decimal("5000.00"))

_ACCOUNT_MONTH = ("invoice_month", "account")
_GROUP_MONTH = ("invoice_month", "group_name")
_ENRICHMENT_INPUT = (
    "line_id",
    "invoice_month",
    *stages.REGISTRATION.reads,
    "institution",
)


class _EnrichingJob(StreamJob):
    """A job that enriches usage lines from lookup tables, which stay static while it runs."""

    def __init__(
        self, folder: Location, rules: Rulebook, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(folder, buckets)
        self.rules = rules
        rules.store_lookups()


class AccountTotals(_EnrichingJob):
    """Maintains each account's billable and non-billable cost per month, before discounts."""

    columns = (*_ENRICHMENT_INPUT, "cost", "delivered_at")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        months = Months.of(batch)
        output_cols = [*_ACCOUNT_MONTH, "is_billable", "cost", "delivered_at"]
        lines = run_stages(
            batch, self.rules.revised(months), stages.FLAGGED, output_cols
        ).selectExpr(
            *_ACCOUNT_MONTH,
            "1L AS line_count",
            "IF(is_billable, cost, NULL) AS billable_cost",
            "IF(is_billable, NULL, cost) AS nonbillable_cost",
            "delivered_at AS last_delivered",
        )
        agg_exprs = [
            expr("sum(line_count) AS line_count"),
            *sum_columns("billable_cost", "nonbillable_cost"),
            expr("max(last_delivered) AS last_delivered"),
        ]
        self.accumulate(lines, _ACCOUNT_MONTH, agg_exprs, months, batch_id)


class NewAccounts(_EnrichingJob):
    """Registers accounts that are missing from the ledger, with their earliest usage."""

    columns = (*_ENRICHMENT_INPUT, "delivered_at")
    by_month = False
    bucket_by = "account"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        output_cols = ["account", "institution", "invoice_month", "delivered_at"]
        new_accounts = (
            run_stages(
                batch,
                self.rules.revised(Months.of(batch)),
                stages.ENRICHED,
                output_cols,
            )
            .where("account IS NOT NULL")
            .groupBy("account", "institution", expr("invoice_month AS first_month"))
            .agg(expr("min(delivered_at) AS first_delivered"))
            .transform(absent_from, self.rules.tables.account_ledger, "account")
        )
        min_exprs = [
            F.min(name).alias(name) for name in ("first_month", "first_delivered")
        ]
        new_accounts = materialize(
            new_accounts.groupBy("account", "institution").agg(*min_exprs)
        )
        partitions = self.table.parts_of(new_accounts)
        if self.table.exists():
            existing = self.table.read(partitions).toDF(
                "account", "_", "known_month", "known_delivery"
            )
            is_unchanged = (
                "known_month <= first_month AND known_delivery <= first_delivered"
            )
            upserts = new_accounts.join(existing, "account", "left").where(
                f"({is_unchanged}) IS NOT TRUE"
            )
            partitions = self.table.parts_of(upserts)
            combined = upserts.select(*new_accounts.columns).union(
                self.table.read(partitions)
            )
            new_accounts = combined.groupBy("account", "institution").agg(*min_exprs)
        self.table.replace(new_accounts, batch_id, partitions)


class IncrementalBilling(_EnrichingJob):
    """Maintains a billed table that matches a full billing run over all lines received so far.

    Budgets are allocated in line order, not arrival order, so a late line can take budget from
    lines already billed. Each line is enriched once and stored with its entitlements, so a batch
    only has to reallocate the monthly budgets of its own accounts and their prepay groups.
    """

    columns = tuple(LINE_COLUMNS)
    bucket_by = "account"

    _TERMS = (*stages.ENTITLEMENTS.makes, "group_budget")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        months = Months.of(batch)
        table_cols = (*BILLED_COLUMNS, *self._TERMS)
        pre_discount_cols = [
            name for name in table_cols if name not in stages.DISCOUNTS.makes
        ]
        pipeline = [*stages.READY_TO_SPEND, stages.SURCHARGE]
        new_lines = run_stages(
            batch, self.rules.revised(months), pipeline, pre_discount_cols
        )
        rebalance = not is_large(self.spark, months.line_count)

        if (
            not self.table.exists()
            or (existing := self.table.read(months.names)).isEmpty()
        ):
            billed = discounts.apply_to_months(
                new_lines, discounts.ALL_DISCOUNTS, months
            )
            self.table.append(billed.select(*table_cols), batch_id, rebalance)
            return

        new_lines = materialize(new_lines)
        existing_months = Months.of(existing)
        max_lines = months.most_lines + existing_months.most_lines
        to_rebill, unmatched = split_by_match(
            existing, new_lines.where(existing_months.contain()), *_ACCOUNT_MONTH
        )
        account_lines = new_lines.union(to_rebill.select(*pre_discount_cols))
        account_lines = discounts.apply_discounts_to_materialized(
            account_lines, [*discounts.CREDITS, discounts.SUBSIDY], max_lines
        )
        account_lines = account_lines.select(
            *(name for name in table_cols if name in account_lines.columns)
        )

        balances_before_prepay = {
            name: round_to_cents(f"{name} + nvl(prepaid_used, 0)")
            for name in ("account_balance", "balance")
        }
        prepay_lines = unmatched.where("group_name IS NOT NULL")
        same_group, other_groups = split_by_match(
            prepay_lines, account_lines.where(existing_months.contain()), *_GROUP_MONTH
        )
        affected = account_lines.union(
            same_group.withColumns(balances_before_prepay).select(
                *account_lines.columns
            )
        )
        rebilled = discounts.apply_discounts_to_materialized(
            affected, [discounts.PREPAYMENT], max_lines
        )

        partitions = self.table.parts_of(rebilled)
        unaffected = self.table.within(
            other_groups.union(unmatched.where("group_name IS NULL")), partitions
        )
        billed = rebilled.select(*table_cols).unionByName(unaffected)
        self.table.replace(billed, batch_id, partitions, rebalance)

    def result(self) -> DataFrame:
        """Return total charges by account and month."""
        amounts = sum_columns(
            "credit", "subsidy", "prepaid_used", "account_balance", "balance"
        )
        charged = self.table.read().where(IS_CHARGED)
        return charged.groupBy(*_ACCOUNT_MONTH).agg(
            expr("count(*) AS line_count"), *amounts
        )


class PrepayDrawdown(StreamJob):
    """Tracks each prepay group's gross usage against its monthly budget."""

    columns = ("invoice_month", "project", "cost")

    def __init__(self, folder: Location, tables: Tables):
        super().__init__(folder)
        self.tables = tables

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        months = Months.of(batch)
        contacts = self.tables.prepay_contacts
        groups = prepay.groups(contacts).select("position", "group_name")
        groups = prepay.with_budgets(groups, self.tables.prepay_entries, months)
        keys = ["invoice_month", "group_name"]
        group_usage = (
            batch.groupBy("invoice_month", base_project().alias("base_project"))
            .agg(expr("count(*) AS line_count"), total("cost").alias("demand"))
            .join(
                prepay.payers(self.tables.prepay_projects, groups, months),
                "base_project",
            )
            .transform(prepay.with_payer)
            .where("group_name IS NOT NULL")
            .selectExpr(
                *keys, "line_count", "budgets[invoice_month] AS budget", "demand"
            )
        )
        agg_exprs = [
            expr("sum(line_count) AS line_count"),
            expr("max(budget) AS budget"),
            *sum_columns("demand"),
        ]
        self.accumulate(group_usage, keys, agg_exprs, months, batch_id)

    def result(self) -> DataFrame:
        """Return each group's monthly usage with its ``remaining`` budget and ``shortfall``."""
        return self.table.read().withColumns(
            {
                "remaining": round_to_cents("greatest(budget - demand, 0)"),
                "shortfall": round_to_cents("greatest(demand - budget, 0)"),
            }
        )


class SpendAlerts(StreamJob):
    """Appends an alert the first time an account's monthly cost reaches each threshold.

    The state table stores each account's running ``cost`` and its ``peak``, a high-water mark that
    prevents duplicate alerts even after refunds. Batches must arrive in delivery order.
    """

    columns = ("line_id", *_ACCOUNT_MONTH, "cost", "delivered_at")

    def __init__(
        self, folder: Location, thresholds: Sequence[Decimal] = ALERT_THRESHOLDS
    ):
        super().__init__(folder)
        self.thresholds = sorted(set(thresholds))
        self.alerts = VersionedTable(folder / "alerts")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        months = Months.of(batch)
        totals = materialize(self._progress(batch, months))
        if not has_batch(self.alerts, batch_id):
            new_alerts = (
                totals.selectExpr(*_ACCOUNT_MONTH, "earlier_peak", "inline(reached)")
                .where("line IS NOT NULL AND (earlier_peak >= threshold) IS NOT TRUE")
                .selectExpr(*_ACCOUNT_MONTH, "threshold", "line.*")
                .select(
                    *_ACCOUNT_MONTH,
                    "threshold",
                    "line_id",
                    "delivered_at",
                    "running_cost",
                )
            )
            self.alerts.append(new_alerts, batch_id)
        self.table.replace(
            totals.select(*_ACCOUNT_MONTH, "cost", "peak"), batch_id, months.names
        )

    def result(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()

    def _progress(self, batch: DataFrame, months: Months) -> DataFrame:
        """Return updated monthly account totals, with the first line to reach each threshold."""
        lines = batch.where("account IS NOT NULL").withColumns(
            {"moment": unix_micros("delivered_at"), "peak": round_to_cents("NULL")}
        )
        if self.table.exists():
            # Stored totals have a null ``moment``, so they sort first and seed the running sum.
            lines = lines.unionByName(
                self.table.read(months.names), allowMissingColumns=True
            )
        running_totals = add_window_aggregates(
            lines,
            _ACCOUNT_MONTH,
            order=["moment", "line_id"],
            running={"running_cost": "coalesce(cost, 0)"},
            most_rows=months.most_lines + 1,
        ).withColumn("running_cost", round_to_cents("running_cost"))

        first_crossings_sql = ", ".join(
            f"""struct(
                CAST({threshold:f} AS {MONEY_TYPE}) AS threshold,
                min(struct(delivered_at, line_id, running_cost))
                    FILTER (WHERE running_cost >= {threshold:f}) AS line)"""
            for threshold in self.thresholds
        )
        return running_totals.groupBy(*_ACCOUNT_MONTH).agg(
            *sum_columns("cost"),
            expr("max(peak) AS earlier_peak"),
            expr("max(greatest(peak, running_cost)) AS peak"),
            expr(f"array({first_crossings_sql}) AS reached"),
        )
