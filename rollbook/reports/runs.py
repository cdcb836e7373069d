"""Reports on daily pipeline runs, built from the metrics table.

Window functions here operate on one row per DAG and day, so partition size is independent of log volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    date_sub,
    get,
    isnotnull,
    lead,
    lit,
    regexp_replace,
    regr_intercept,
    regr_slope,
    shiftright,
    size,
    sort_array,
    struct,
    substring_index,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from rollbook.functions.times import timestamp_literal
from rollbook.operators.keys import skew_aware_join
from rollbook.operators.ordering import OrderedGroups, running_sum
from rollbook.schema import ARCHIVE_TASK, FAILED, LOAD_TASK, SUCCESS, TASKS
from rollbook.scratch import materialize


def has_status(task: str, status: str) -> Column:
    """Return a predicate matching metrics rows with the given ``task`` and ``status``."""
    return (col("task_id") == task) & (col("status") == status)


def summarize_run_outcomes(metrics_df: DataFrame) -> DataFrame:
    """Return the outcome of each run and the task a restart would resume from."""
    succeeded = {task: count_if(has_status(task, SUCCESS)) > 0 for task in TASKS}
    failed = {task: count_if(has_status(task, FAILED)) > 0 for task in TASKS}
    blocking_statuses = [
        when(~succeeded[task], when(failed[task], FAILED).otherwise("incomplete"))
        for task in TASKS
    ]
    return (
        metrics_df.where(col("task_id").isin(*TASKS))
        .dropna(subset=["dag_id", "execution_date"])
        .groupBy("dag_id", "execution_date")
        .agg(
            count("*").alias("logged_rows"),
            sum(
                has_succeeded.cast("int") for has_succeeded in succeeded.values()
            ).alias("tasks_done"),
            coalesce(*(when(~succeeded[task], task) for task in TASKS)).alias(
                "resume_task"
            ),
            coalesce(*blocking_statuses, lit(SUCCESS)).alias("outcome"),
            F.sum("execution_time_seconds").alias("total_seconds"),
        )
    )


def find_missed_runs(metrics_df: DataFrame) -> DataFrame:
    """Find date ranges with no completed run, from each DAG's first logged date to the last date in the table."""
    attempts_df = metrics_df.dropna(subset=["dag_id", "execution_date"]).withColumn(
        "day", to_date("execution_date")
    )
    last_logged_day = attempts_df.agg(F.max("day")).scalar()
    dag_window = Window.partitionBy("dag_id").orderBy("day")
    finished_flag = col("finished").cast("int")
    return (
        attempts_df.groupBy("dag_id", "day")
        .agg((count_if(has_status(ARCHIVE_TASK, SUCCESS)) > 0).alias("finished"))
        .withColumns(
            {
                "stretch": F.sum(finished_flag).over(dag_window),
                "next_logged": lead("day").over(dag_window),
            }
        )
        .withColumn(
            "silent_until", coalesce(date_sub("next_logged", 1), last_logged_day)
        )
        .groupBy("dag_id", "stretch")
        .agg(
            F.min(date_add("day", finished_flag)).alias("first_day"),
            F.max("silent_until").alias("last_day"),
            count_if(~col("finished")).cast("int").alias("started_days"),
        )
        .withColumn("day_count", date_diff("last_day", "first_day") + 1)
        .where(col("day_count") > 0)
        .select("dag_id", "first_day", "last_day", "day_count", "started_days")
    )


def compute_task_statistics(metrics_df: DataFrame) -> DataFrame:
    """Compute failure counts, exact median and p95 duration, and throughput per DAG and task."""
    seconds = when(col("status") == SUCCESS, col("execution_time_seconds"))
    histogram_df = metrics_df.groupBy(
        struct("dag_id", "task_id").alias("task"), seconds.alias("seconds")
    ).agg(
        count("*").alias("attempts"),
        count(seconds).alias("timed"),
        count_if(col("status") == FAILED).alias("failures"),
        F.sum(
            when(seconds.isNotNull(), col("records_processed").cast("decimal(20,0)"))
        ).alias("records"),
        F.sum(when(isnotnull("records_processed"), seconds)).alias("busy_seconds"),
    )
    by_duration = OrderedGroups.of(histogram_df, ["task"], ["seconds"])
    totals_df = by_duration.rows.groupBy("task").agg(F.sum("timed").alias("all_timed"))

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(
                col("timed_so_far") * 100 >= col("all_timed") * percent, col("seconds")
            )
        )

    throughput = try_divide(
        F.sum("records").cast("double"), F.sum("busy_seconds").cast("double")
    )
    return (
        skew_aware_join(
            by_duration.with_columns(timed_so_far=running_sum(col("timed"))).rows,
            totals_df,
            ["task"],
        )
        .groupBy("task.dag_id", "task.task_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            compute_percentile(50).alias("median_seconds"),
            compute_percentile(95).alias("p95_seconds"),
            throughput.alias("records_per_second"),
        )
    )


def detect_volume_anomalies(
    metrics_df: DataFrame, window_days: int = 7, min_days: int = 3, factor: float = 2.0
) -> DataFrame:
    """Find days when a successful load's volume was over ``factor`` times higher or lower than its trailing median."""
    trailing_window = (
        Window.partitionBy("dag_id")
        .orderBy(unix_date("run_day"))
        .rangeBetween(-window_days, -1)
    )
    num_days = size("recent")
    middle_values = [
        get("recent", shiftright(index, 1)).cast("double")
        for index in (num_days - 1, num_days)
    ]
    volume = col("volume")
    baseline = col("baseline")
    return (
        metrics_df.where(has_status(LOAD_TASK, SUCCESS))
        .dropna(subset=["dag_id", "execution_date", "records_processed"])
        .groupBy("dag_id", to_date("execution_date").alias("run_day"))
        .agg(F.max("records_processed").alias("volume"))
        .withColumn("recent", sort_array(collect_list("volume").over(trailing_window)))
        .where(num_days >= min_days)
        .select(
            "dag_id",
            "run_day",
            "volume",
            ((middle_values[0] + middle_values[1]) / 2).alias("baseline"),
        )
        .withColumn(
            "direction",
            when(volume < baseline / factor, "low").when(
                volume > baseline * factor, "high"
            ),
        )
        .where(col("direction").isNotNull())
    )


def summarize_error_signatures(metrics_df: DataFrame) -> DataFrame:
    """Count failures and recoveries on retry by task and error signature (first message line, numbers masked)."""
    task_run_key = ["dag_id", "task_id", "execution_date"]
    signature = regexp_replace(substring_index("error_message", "\n", 1), "[0-9]+", "#")
    failures_df = (
        metrics_df.where(col("status") == FAILED)
        .groupBy(*task_run_key, signature.alias("signature"))
        .count()
    )
    successes_df = (
        metrics_df.where(col("status") == SUCCESS)
        .select(*task_run_key)
        .distinct()
        .withColumn("cured", lit(True))
    )
    return (
        skew_aware_join(failures_df, successes_df, task_run_key)
        .groupBy("task_id", "signature")
        .agg(
            F.sum("count").alias("failures"),
            count_distinct("dag_id").alias("dag_count"),
            zeroifnull(F.sum(when(col("cured"), col("count")))).alias("recovered"),
            F.min("execution_date").alias("first_seen"),
            F.max("execution_date").alias("last_seen"),
        )
    )


def fit_load_duration(metrics_df: DataFrame, test_start: datetime) -> DataFrame:
    """Fit a linear regression of load duration on record count per DAG, with holdout MAE from ``test_start`` onward."""
    records = col("records_processed")
    seconds = col("execution_time_seconds").cast("double")
    runs_df = (
        metrics_df.where(has_status(LOAD_TASK, SUCCESS))
        .select(
            "id",
            "dag_id",
            "execution_date",
            "records_processed",
            "execution_time_seconds",
        )
        .dropna()
    )
    is_holdout = col("execution_date") >= timestamp_literal(test_start)
    models_df = (
        runs_df.where(~is_holdout)
        .groupBy("dag_id")
        .agg(
            regr_intercept(seconds, records).alias("base_seconds"),
            regr_slope(seconds, records).alias("seconds_per_record"),
            count("*").alias("training_rows"),
            (F.min(records) < F.max(records)).alias("varied"),
        )
        .where("varied")
        .drop("varied")
    )
    models_df = materialize(models_df, "fitted-lines")
    absolute_error = F.abs(
        seconds - col("base_seconds") - col("seconds_per_record") * records
    )
    evaluation_df = (
        skew_aware_join(runs_df.where(is_holdout), models_df, ["dag_id"], "inner")
        .groupBy("dag_id")
        .agg(
            count("*").alias("test_rows"),
            avg(absolute_error).alias("test_error_seconds"),
        )
    )
    return models_df.join(evaluation_df, "dag_id", "left").fillna({"test_rows": 0})
