"""Monitoring queries for the daily loads, based on ETL metrics and data quality results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries import HOLDOUT_START
from rollbook.reports import checks, runs
from rollbook.sources.dataset import read_table


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome and the task to resume from on restart."""
    return runs.summarize_run_outcomes(read_table(spark, data_dir, "etl_metrics"))


RUN_OUTCOMES_SQL = """
WITH logged AS (
    SELECT *, ['check_data_availability', 'run_spark_etl_process', 'validate_imported_data',
               'archive_processed_data'] AS tasks
    FROM etl_metrics WHERE dag_id IS NOT NULL AND execution_date IS NOT NULL AND list_contains(tasks, task_id)),
runs AS (
    SELECT dag_id, execution_date, tasks, count(*) AS logged_rows, sum(execution_time_seconds) AS seconds,
           coalesce(list(DISTINCT task_id) FILTER (status = 'success'), []) AS done,
           list(DISTINCT task_id) FILTER (status = 'failed') AS failed
    FROM logged GROUP BY ALL)
SELECT dag_id, execution_date, logged_rows, len(done)::INT AS tasks_done, resume_task,
       CASE WHEN resume_task IS NULL THEN 'success' WHEN list_contains(failed, resume_task) THEN 'failed'
            ELSE 'incomplete' END AS outcome,
       seconds::DECIMAL(28, 3) AS total_seconds
FROM (SELECT *, [t FOR t IN tasks IF NOT list_contains(done, t)][1] AS resume_task FROM runs)
"""


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a DAG had no completed run. The scheduler does not catch up on missed runs."""
    return runs.find_missed_runs(read_table(spark, data_dir, "etl_metrics"))


MISSED_RUNS_SQL = """
WITH logged AS (
    SELECT dag_id, execution_date::DATE AS day,
           bool_or(task_id = 'archive_processed_data' AND status = 'success') AS covered
    FROM etl_metrics WHERE dag_id IS NOT NULL AND execution_date IS NOT NULL GROUP BY ALL),
expected AS (
    SELECT dag_id, unnest(generate_series(min(day), (SELECT max(day) FROM logged), INTERVAL 1 DAY))::DATE AS day
    FROM logged GROUP BY dag_id),
missed AS (
    SELECT e.dag_id, e.day, l.day AS started,
           e.day - (row_number() OVER (PARTITION BY e.dag_id ORDER BY e.day))::INT AS stretch
    FROM expected e LEFT JOIN logged l USING (dag_id, day) WHERE covered IS NOT TRUE)
SELECT dag_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
       count(started)::INT AS started_days
FROM missed GROUP BY dag_id, stretch
"""


def task_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure counts, median and p95 durations, and throughput per DAG and task."""
    return runs.compute_task_statistics(read_table(spark, data_dir, "etl_metrics"))


TASK_STATISTICS_SQL = """
WITH tasks AS (
    SELECT dag_id, task_id, count(*) AS attempts, count(*) FILTER (status = 'failed') AS failures,
           list(seconds ORDER BY seconds) FILTER (seconds IS NOT NULL) AS times,
           sum(records_processed) FILTER (seconds IS NOT NULL) AS records,
           sum(seconds) FILTER (records_processed IS NOT NULL) AS busy
    FROM (SELECT *, if(status = 'success', execution_time_seconds, NULL) AS seconds FROM etl_metrics)
    GROUP BY ALL)
SELECT dag_id, task_id, attempts, failures, times[(len(times) * 50 + 99) // 100] AS median_seconds,
       times[(len(times) * 95 + 99) // 100] AS p95_seconds,
       records::DOUBLE / nullif(busy, 0)::DOUBLE AS records_per_second
FROM tasks
"""


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful loads with abnormally low or high record counts, which the freshness check misses."""
    return runs.detect_volume_anomalies(read_table(spark, data_dir, "etl_metrics"))


LOAD_VOLUME_ALERTS_SQL = """
WITH volumes AS (
    SELECT dag_id, execution_date::DATE AS run_day, max(records_processed) AS volume
    FROM etl_metrics
    WHERE task_id = 'run_spark_etl_process' AND status = 'success' AND records_processed IS NOT NULL
    GROUP BY ALL)
SELECT *, if(volume < baseline / 2, 'low', 'high') AS direction
FROM (SELECT v.dag_id, v.run_day, v.volume, median(b.volume) AS baseline
      FROM volumes v JOIN volumes b ON b.dag_id = v.dag_id AND v.run_day - b.run_day BETWEEN 1 AND 7
      GROUP BY ALL HAVING count(*) >= 3)
WHERE volume < baseline / 2 OR volume > baseline * 2
"""


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group task failures by error signature and count how many recovered on retry."""
    return runs.summarize_error_signatures(read_table(spark, data_dir, "etl_metrics"))


ERROR_SIGNATURES_SQL = """
SELECT task_id, regexp_replace(string_split(error_message, chr(10))[1], '[0-9]+', '#', 'g') AS signature,
       count(*) AS failures, count(DISTINCT dag_id) AS dag_count, count(*) FILTER (cured) AS recovered,
       min(execution_date) AS first_seen, max(execution_date) AS last_seen
FROM (SELECT *, EXISTS (SELECT 1 FROM etl_metrics s
                        WHERE s.status = 'success' AND s.dag_id = f.dag_id AND s.task_id = f.task_id
                          AND s.execution_date = f.execution_date) AS cured
      FROM etl_metrics f WHERE status = 'failed')
GROUP BY task_id, signature
"""


def learn_load_duration(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Fit a linear regression of load duration on record count per DAG and evaluate it on held-out runs."""
    return runs.fit_load_duration(
        read_table(spark, data_dir, "etl_metrics"), held_out_from
    )


LEARN_LOAD_DURATION_SQL = """
WITH runs AS (
    SELECT dag_id, records_processed AS x, execution_time_seconds::DOUBLE AS y,
           execution_date >= DATE '2024-01-24' AS held_out
    FROM etl_metrics
    WHERE task_id = 'run_spark_etl_process' AND status = 'success' AND dag_id IS NOT NULL
      AND x IS NOT NULL AND y IS NOT NULL),
lines AS (
    SELECT dag_id, regr_intercept(y, x) AS base_seconds, regr_slope(y, x) AS seconds_per_record,
           count(*) AS training_rows
    FROM runs WHERE NOT held_out GROUP BY dag_id HAVING count(DISTINCT x) > 1)
SELECT lines.*, count(x) AS test_rows, avg(abs(base_seconds + seconds_per_record * x - y)) AS test_error_seconds
FROM lines LEFT JOIN (SELECT * FROM runs WHERE held_out) USING (dag_id)
GROUP BY ALL
"""


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each check's daily and rolling 7-day record failure rates."""
    return checks.compute_quality_trend(
        read_table(spark, data_dir, "data_quality_results")
    )


QUALITY_TREND_SQL = """
WITH daily AS (
    SELECT *, execution_date::DATE AS check_day, records_checked > 0 AND records_failed IS NOT NULL AS measured
    FROM data_quality_results WHERE execution_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, check_name, check_day
                               ORDER BY execution_date DESC, id DESC) = 1)
SELECT d.table_name, d.check_name, d.check_day, d.passed,
       if(d.measured, d.records_failed / d.records_checked, NULL) AS failure_rate,
       sum(w.records_failed) / sum(w.records_checked) AS week_failure_rate
FROM daily d LEFT JOIN daily w ON w.table_name = d.table_name AND w.check_name = d.check_name
                              AND d.check_day - w.check_day BETWEEN 0 AND 6 AND w.measured
GROUP BY ALL
"""


def quality_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive check failures into incidents with a start time, failure count and recovery time."""
    return checks.find_failure_streaks(
        read_table(spark, data_dir, "data_quality_results")
    )


QUALITY_FAILURE_STREAKS_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER w AS place, lead(execution_date) OVER w AS next_at
    FROM data_quality_results WHERE execution_date IS NOT NULL
    WINDOW w AS (PARTITION BY table_name, check_name ORDER BY execution_date, id)),
failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY table_name, check_name ORDER BY place) AS incident
    FROM placed WHERE NOT passed)
SELECT table_name, check_name, arg_min(id, place) AS first_id, min(execution_date) AS started_at,
       max(execution_date) AS last_failed_at, count(*) AS failed_results,
       max(records_failed) AS worst_records_failed, last(next_at ORDER BY place) AS recovered_at
FROM failures
GROUP BY table_name, check_name, incident
"""
