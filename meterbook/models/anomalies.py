"""Rank usage lines by how anomalous their hours are for their allocation and SU type.

Log hours are modelled as normally distributed around a per-series mean. Most series are short, so
their mean and variance are shrunk toward the estimates for the whole SU type. Each line is scored
against the other lines in its series (leave-one-out), so an outlier cannot mask itself. The model
needs only counts and sums, which are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterbook.analytics.trends import ALLOCATION
from meterbook.functions.months import Months
from meterbook.operators.joins import lookup_join, salted_join
from meterbook.operators.windows import add_window_aggregates
from meterbook.storage.scratch import materialize

SERIES_KEYS = (*ALLOCATION, "su_type")
# Weight of the SU type's prior variance, as an equivalent number of lines in a series.
PRIOR_LINES = 4
MIN_VARIANCE = 0.01


def _fit_usage_baseline(lines: DataFrame) -> DataFrame:
    series_stats = materialize(
        lines.where("su_hours > 0")
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("count(*) AS size"),
            expr("sum(level) AS levels"),
            expr("sum(level * level) AS squares"),
        )
    )
    pooled_variance = "try_divide(sum(squares - levels * levels / size), sum(size - 1))"
    type_stats = series_stats.groupBy("su_type").agg(
        expr("avg(levels / size) AS type_level"),
        expr(f"greatest(var_pop(levels / size), {MIN_VARIANCE}) AS between_series"),
        expr(f"greatest({pooled_variance}, {MIN_VARIANCE}) AS within_series"),
    )
    return lookup_join(series_stats, type_stats, ["su_type"], match_nulls=True)


def score_anomalies(usage: DataFrame, threshold: float) -> DataFrame:
    """Return each line's ``expected_hours``, anomaly ``score`` and monthly rank (``place``).

    The score is the distance from the expected hours in standard deviations, and the highest ranks
    first. A line ``is_unusual`` if it scores at least ``threshold``. Refunds are scored by absolute
    value. A line with no hours or no baseline scores 0.
    """
    months = Months.of(usage)
    output_cols = ["line_id", "invoice_month", *SERIES_KEYS, "su_hours", "cost"]
    lines = usage.selectExpr(*output_cols, "ln(abs(double(su_hours))) AS level")
    scored = (
        salted_join(lines, _fit_usage_baseline(lines), SERIES_KEYS, months.line_count)
        .selectExpr(
            "*",
            "size - int(su_hours > 0 IS TRUE) AS others",
            "levels - IF(su_hours > 0, level, 0) AS other_levels",
            "squares - IF(su_hours > 0, level * level, 0) AS other_squares",
        )
        .selectExpr(
            "*",
            "others / within_series + 1 / between_series AS certainty",
            "greatest(other_squares - try_divide(pow(other_levels, 2), others), 0) AS scatter",
            f"greatest(others - 1, 0) + {PRIOR_LINES} AS freedom",
        )
        .selectExpr(
            *output_cols,
            "level",
            "(other_levels / within_series + type_level / between_series) / certainty AS expected",
            f"(scatter + {PRIOR_LINES} * within_series) / freedom + 1 / certainty AS variance",
        )
        .selectExpr(
            *output_cols,
            "round(exp(expected), 1) AS expected_hours",
            "-bigint(1e4 * nvl(abs(level - expected) / sqrt(variance), 0)) AS sort_key",
        )
    )
    order_cols = ["sort_key", "line_id"]
    running_sums = {"place": "1"}
    ranked = add_window_aggregates(
        scored, ["invoice_month"], order_cols, running_sums, most_rows=months.most_lines
    )
    return ranked.selectExpr(
        *output_cols, "expected_hours", "-sort_key / 1e4 AS score", "place"
    ).withColumn("is_unusual", col("score") >= threshold)
