"""Monitor daily load metrics for runs that are late or still open."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from rollbook.reports.runs import has_status
from rollbook.schema import (
    ARCHIVE_TASK,
    BIGINT,
    FAILED,
    SUCCESS,
    TIME,
    Field,
    TableSpec,
)
from rollbook.sources.table import Table
from rollbook.streaming.runner import run_stateful_batches

DEADLINE = timedelta(hours=1)
RUN_KEY = ("dag_id", "execution_date")

RUN_STATES = TableSpec(
    "run_states",
    "Each run of a daily load: open, finished on time or finished late",
    (
        Field("dag_id", max_length=100),
        Field("execution_date", TIME),
        Field("last_logged_at", TIME),
        Field("failed_attempts", BIGINT),
        Field("finished_at", TIME),
        Field("run_state"),
    ),
    natural_key=RUN_KEY,
    partition_by="CAST(execution_date AS DATE)",
)


def compute_run_states(metrics: DataFrame, deadline: timedelta = DEADLINE) -> DataFrame:
    """Compute each run's state from batch or streaming metrics. A run is finished once its archive task succeeds."""
    runs_df = (
        metrics.dropna(subset=[*RUN_KEY, "created_at"])
        .groupBy(*RUN_KEY)
        .agg(
            F.max("created_at").alias("last_logged_at"),
            count_if(col("status") == FAILED).alias("failed_attempts"),
            F.min(when(has_status(ARCHIVE_TASK, SUCCESS), col("created_at"))).alias(
                "finished_at"
            ),
        )
    )
    is_on_time = col("finished_at") <= col("execution_date") + lit(deadline)
    return runs_df.withColumn(
        "run_state",
        when(is_on_time, "on_time").when(~is_on_time, "late").otherwise("open"),
    )


def monitor_runs(
    metrics: DataFrame,
    table: Table,
    checkpoint_dir: str,
    deadline: timedelta = DEADLINE,
) -> None:
    """Upsert :func:`compute_run_states` of all metrics so far into ``table``. Late data is never dropped."""
    run_stateful_batches(
        compute_run_states(metrics, deadline), table.merge, checkpoint_dir, "update"
    )
