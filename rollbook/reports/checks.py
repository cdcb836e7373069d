"""Data quality trend reports built from the check results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, to_date, unix_date, when

from rollbook.operators.keys import last_per_key
from rollbook.operators.ordering import OrderedGroups, running_sum

CHECK_KEY = ["table_name", "check_name"]


def compute_quality_trend(results_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Return the latest result per check and day, with daily and rolling ``window_days``-day record failure rates."""
    executed_df = _filter_executed(results_df).withColumn(
        "check_day", to_date("execution_date")
    )
    has_counts = (col("records_checked") > 0) & col("records_failed").isNotNull()
    failed, checked = (
        when(has_counts, col(name).cast("double"))
        for name in ("records_failed", "records_checked")
    )
    rolling_window = (
        Window.partitionBy(*CHECK_KEY)
        .orderBy(unix_date("check_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return last_per_key(
        executed_df, [*CHECK_KEY, "check_day"], struct("execution_date", "id")
    ).select(
        *CHECK_KEY,
        "check_day",
        "passed",
        (failed / checked).alias("failure_rate"),
        (
            F.sum(failed).over(rolling_window) / F.sum(checked).over(rolling_window)
        ).alias("week_failure_rate"),
    )


def find_failure_streaks(results_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures of a check, with its recovery time, if any."""
    passed, failed = col("passed"), ~col("passed")
    executed_at = col("execution_date")
    history = OrderedGroups.of(
        _filter_executed(results_df).drop("records_checked"),
        CHECK_KEY,
        ["execution_date", "id"],
    )
    first_failure = F.min(when(failed, struct(executed_at, "id")))
    return (
        history.with_columns(passes=running_sum(passed.cast("int")))
        .rows.groupBy(
            *CHECK_KEY, (col("passes") - passed.cast("int")).alias("passes_before")
        )
        .agg(
            first_failure["id"].alias("first_id"),
            first_failure["execution_date"].alias("started_at"),
            F.max(when(failed, executed_at)).alias("last_failed_at"),
            count_if(failed).alias("failed_results"),
            F.max(when(failed, col("records_failed"))).alias("worst_records_failed"),
            F.max(when(passed, executed_at)).alias("recovered_at"),
        )
        .where(col("failed_results") > 0)
        .drop("passes_before")
    )


def _filter_executed(results_df: DataFrame) -> DataFrame:
    return results_df.where(col("execution_date").isNotNull()).drop("execution_by")
