"""Entry points that run the models on a directory of tables.

Models that can be evaluated log their metrics and write them to a JSON file under ``out_dir``.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from meterbook.models import anomalies, forecast, segments
from meterbook.plans.rulebook import Rulebook
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.sources.tables import Tables
from meterbook.storage.locations import time_stamp
from meterbook.storage.scratch import output_folder

log = logging.getLogger(__name__)


def _write_metrics(
    spark: SparkSession, out_dir: str | None, model_name: str, metrics: dict
) -> None:
    payload = json.dumps(metrics, indent=1)
    log.info("%s: %s", model_name, payload)
    (
        output_folder(spark, out_dir) / "models" / model_name / f"{time_stamp()}.json"
    ).write_text(payload)


def spend_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest on the latest month, returning each account's forecast and actual cost."""
    backtest = forecast.forecast_spend(
        Tables(spark, data_dir).usage_lines, hold_out_latest=True
    )
    _write_metrics(
        spark,
        out_dir,
        "forecast",
        {"mean_log_error": forecast.forecast_errors(backtest)},
    )
    return backtest


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active account's cost in the month after the latest."""
    return forecast.forecast_spend(Tables(spark, data_dir).usage_lines)


def account_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 4
) -> DataFrame:
    """Cluster accounts into ``count`` segments by their shares of GPU, storage and other spend."""
    segmented = segments.segment_accounts(Tables(spark, data_dir).usage_lines, count)
    profiles = sorted(segments.segment_profiles(segmented).collect())
    _write_metrics(
        spark,
        out_dir,
        "segments",
        {"segments": [profile.asDict() for profile in profiles]},
    )
    return segmented
