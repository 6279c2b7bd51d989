"""Forecast each account's cost for the next month.

Monthly costs drift and occasionally spike or drop to zero. A linear model predicts the change in
``ln(1 + cost)`` from the last month's deviation from the account's recent levels. It minimizes
absolute error, which makes it robust to those outliers.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log1p, sort_array

from meterbook.analytics.trends import monthly_costs
from meterbook.functions.money import round_to_cents
from meterbook.functions.months import month_to_index
from meterbook.storage.scratch import materialize

MEDIAN_WINDOWS = (3, 6, 12)
FIT_ITERATIONS = 3
MIN_RESIDUAL = 0.05
MAX_COST = 1e19


def _median_sql(values: str) -> str:
    """Return a SQL expression for the median of a sorted array."""
    return f"({values}[int((size({values}) - 1) / 2)] + {values}[int(size({values}) / 2)]) / 2"


def _build_examples(usage: DataFrame) -> DataFrame:
    """Build one row per account and active month, with as-of features and the next month's cost."""
    window_spec = "PARTITION BY account ORDER BY month_no"
    next_cost = (
        f"max(cost) OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"
    )
    trailing_levels = {
        f"last_{span}": sort_array(
            expr(f"collect_list(level) OVER ({window_spec} RANGE {span - 1} PRECEDING)")
        )
        for span in MEDIAN_WINDOWS
    }
    baselines = [
        *map(_median_sql, trailing_levels),
        f"array_max(last_{min(MEDIAN_WINDOWS)})",
    ]
    deviations = ", ".join(f"{baseline} - level" for baseline in baselines)
    return (
        monthly_costs(usage)
        .withColumn("cost", round_to_cents("greatest(cost, 0)"))
        .withColumn("level", log1p("cost"))
        .withColumns(
            {
                "next_cost": round_to_cents(f"coalesce({next_cost}, 0)"),
                **trailing_levels,
            }
        )
        .selectExpr(
            "account",
            "month_no",
            "cost",
            "next_cost",
            f"array({deviations}, level) AS signals",
            "log1p(next_cost) - level AS change",
        )
    )


def _fit(training: DataFrame) -> str:
    """Fit the model and return a SQL expression for the predicted change.

    Uses iteratively reweighted least squares to approximate least absolute error.
    """
    prediction_sql, weight_sql = "0D", "1D"
    if training.isEmpty():
        return prediction_sql
    regression = LinearRegression(
        labelCol="change", weightCol="weight", regParam=1e-3, solver="normal"
    )
    training = training.withColumn("features", array_to_vector(col("signals")))
    for _ in range(FIT_ITERATIONS):
        model = regression.fit(training.withColumn("weight", expr(weight_sql)))
        # Round to six decimals so forecasts do not depend on the order partial sums are merged in.
        terms = [
            f"{coef:.6f}D * signals[{i}]" for i, coef in enumerate(model.coefficients)
        ]
        prediction_sql = " + ".join([f"{model.intercept:.6f}D", *terms])
        weight_sql = f"1 / greatest(abs(change - ({prediction_sql})), {MIN_RESIDUAL}D)"
    return prediction_sql


def forecast_spend(usage: DataFrame, hold_out_latest: bool = False) -> DataFrame:
    """Return each active account's ``previous_cost`` and its ``forecast`` for the next month.

    With ``hold_out_latest``, forecast the latest month instead, using only the earlier months,
    and include its ``actual_cost`` for comparison.
    """
    examples = materialize(_build_examples(usage))
    latest_month = usage.select(month_to_index("max(invoice_month)")).first()[0] or 0
    cutoff_month = latest_month - 1 if hold_out_latest else latest_month
    prediction_sql = _fit(examples.where(f"month_no < {cutoff_month}"))
    return examples.where(f"month_no = {cutoff_month}").selectExpr(
        "account",
        "cost AS previous_cost",
        *(["next_cost AS actual_cost"] if hold_out_latest else []),
        f"greatest(least(expm1(log1p(cost) + {prediction_sql}), {MAX_COST}), 0) AS forecast",
    )


def forecast_errors(backtest: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute log error of the ``model`` and of a no-change ``baseline``."""
    errors = backtest.selectExpr(
        "avg(abs(log1p(forecast) - log1p(actual_cost))) AS model",
        "avg(abs(log1p(previous_cost) - log1p(actual_cost))) AS baseline",
    )
    return errors.first().asDict()
