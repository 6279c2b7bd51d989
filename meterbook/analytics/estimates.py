"""Usage summaries for which sketch-based approximations are accurate enough."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from meterbook.analytics.trends import monthly_costs
from meterbook.functions.months import month_to_index
from meterbook.storage.scratch import materialize

HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10_000
PERCENTILES = (25, 50, 90, 99)


def estimate_active_counts(usage: DataFrame) -> DataFrame:
    """Estimate distinct accounts, projects and trailing 12-month accounts per service and month.

    A single scan builds HyperLogLog sketches per service and month, with a standard error under 1%.
    These are merged to get the all-service and 12-month counts.
    """
    sketches = usage.groupBy("invoice_month", "service").agg(
        expr("count(*) AS lines"),
        # Add a prefix because the sketch ignores empty strings, which are valid names here.
        expr(f"hll_sketch_agg(':' || account, {HLL_LG_CONFIG_K}) AS account_set"),
        expr(f"hll_sketch_agg(':' || project_id, {HLL_LG_CONFIG_K}) AS project_set"),
    )
    window_12m = "OVER (PARTITION BY service ORDER BY month_no RANGE 11 PRECEDING)"
    return (
        sketches.withColumn("service", expr("explode(array(service, 'all'))"))
        .groupBy("invoice_month", "service")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("hll_union_agg(account_set) AS account_set"),
            expr("hll_union_agg(project_set) AS project_set"),
        )
        .withColumn("month_no", month_to_index("invoice_month"))
        .selectExpr(
            "invoice_month",
            "service",
            "line_count",
            "hll_sketch_estimate(account_set) AS accounts",
            "hll_sketch_estimate(project_set) AS projects",
            f"hll_sketch_estimate(hll_union_agg(account_set) {window_12m}) AS accounts_12m",
        )
    )


def estimate_spend_quantiles(usage: DataFrame) -> DataFrame:
    """Estimate percentiles of monthly account cost, per month and across all months.

    The sketch uses floating point, so each estimate is joined back to recover the exact cost.
    """
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    costs = materialize(monthly_costs(usage).select("invoice_month", "cost"))
    costs = costs.selectExpr(
        "explode(array(invoice_month, 'all')) AS invoice_month", "cost"
    )
    approx_expr = f"approx_percentile(double(cost), array({quantiles}), {QUANTILE_ACCURACY}) AS found"
    estimates = costs.groupBy("invoice_month").agg(expr(approx_expr))
    exact_cost_aggs = [
        expr(f"min(IF(double(cost) = found[{index}], cost, NULL)) AS p{percentile}")
        for index, percentile in enumerate(PERCENTILES)
    ]
    # Safe to broadcast: one row per month, regardless of input size.
    grouped = costs.join(broadcast(estimates), "invoice_month").groupBy("invoice_month")
    return grouped.agg(expr("count(*) AS value_count"), *exact_cost_aggs)


def find_heavy_hitter_accounts(usage: DataFrame, min_share: float) -> DataFrame:
    """Return accounts with at least ``min_share`` of a month's lines.

    Partial aggregation before the shuffle makes exact counts nearly as cheap as a sketch.
    """
    account_usage = usage.where("account IS NOT NULL")
    monthly_counts = account_usage.groupBy("invoice_month").agg(
        expr("count(*) AS month_lines")
    )
    return (
        account_usage.groupBy("invoice_month", "account")
        .agg(expr("count(*) AS line_estimate"))
        # Safe to broadcast: one row per month, regardless of input size.
        .join(broadcast(monthly_counts), "invoice_month")
        .where(expr("line_estimate / month_lines") >= min_share)
    )
