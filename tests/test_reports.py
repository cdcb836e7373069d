"""Tests for reports, using small synthetic inputs and manually computed expected results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from rollbook.operators import updates
from rollbook.reports import checks, feed, runs
from rollbook.schema import ARCHIVE_TASK, CHECK_TASK, LOAD_TASK, TASKS
from rollbook.sources.dataset import SCHEMAS
from rollbook.sources.literal import create_local_df
from tests.helpers import collect_rows


def make_timestamp(day, hour=0):
    return datetime(2024, 1, day, hour)


def make_date(day):
    return date(2024, 1, day)


def table(spark, name, columns, rows):
    """Build a DataFrame with the schema of table ``name``, filling ``columns`` from ``rows`` and the rest with null."""
    schema = (
        StructType.fromDDL(SCHEMAS[name])
        if isinstance(SCHEMAS[name], str)
        else SCHEMAS[name]
    )
    return create_local_df(
        spark,
        [list(map(dict(zip(columns.split(), row)).get, schema.names)) for row in rows],
        schema,
    )


def make_metrics(spark, *rows):
    columns = "id dag_id execution_date task_id status records_processed execution_time_seconds error_message"
    return table(
        spark,
        "etl_metrics",
        columns,
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )


def make_quality_results(spark, *rows):
    columns = (
        "table_name check_name id execution_date passed records_checked records_failed"
    )
    return table(
        spark,
        "data_quality_results",
        columns,
        [("t", "c", row_id, *row) for row_id, row in enumerate(rows)],
    )


def test_run_outcomes(spark):
    completed_run_rows = [
        ("a", make_timestamp(1), task, "success", None, Decimal(2)) for task in TASKS
    ]
    other_rows = [
        ("a", make_timestamp(1), LOAD_TASK, "failed"),
        ("b", make_timestamp(1), CHECK_TASK, "failed"),
        ("c", make_timestamp(1), CHECK_TASK, "success"),
    ]
    assert collect_rows(
        runs.summarize_run_outcomes(
            make_metrics(
                spark,
                *completed_run_rows,
                *other_rows,
                ("d", make_timestamp(1), "other", "failed")
            )
        )
    ) == {
        ("a", make_timestamp(1), 5, 4, None, "success", Decimal(8)): 1,
        ("b", make_timestamp(1), 1, 0, CHECK_TASK, "failed", None): 1,
        ("c", make_timestamp(1), 1, 1, LOAD_TASK, "incomplete", None): 1,
    }


def test_missed_runs(spark):
    completed_run_rows = [
        (dag, make_timestamp(day), ARCHIVE_TASK, "success")
        for dag, day in [("a", 1), ("a", 4), ("b", 5)]
    ]
    missed = runs.find_missed_runs(
        make_metrics(
            spark, *completed_run_rows, ("a", make_timestamp(3), ARCHIVE_TASK, "failed")
        )
    )
    assert collect_rows(missed) == Counter(
        [
            ("a", make_date(2), make_date(3), 2, 1),
            ("a", make_date(5), make_date(5), 1, 0),
        ]
    )


def test_task_statistics(spark):
    metric_rows = [
        ("a", make_timestamp(1), "t", "success", records, Decimal(seconds))
        for records, seconds in [(10, 1), (20, 2), (30, 3), (None, 50)]
    ]
    statistics = runs.compute_task_statistics(
        make_metrics(
            spark, *metric_rows, ("a", make_timestamp(1), "t", "failed", 5, Decimal(99))
        )
    )
    assert collect_rows(statistics) == {
        ("a", "t", 5, 1, Decimal(2), Decimal(50), 10.0): 1
    }


def test_volume_alerts(spark):
    volumes = [
        (1, 100),
        (2, 5),
        (3, 120),
        (4, 49),
        (5, 149),
        (6, 201),
        (6, 1),
        (20, 9999),
    ]
    alerts = runs.detect_volume_anomalies(
        make_metrics(
            spark,
            *(
                ("a", make_timestamp(day), LOAD_TASK, "success", records)
                for day, records in volumes
            )
        )
    )
    assert collect_rows(alerts) == Counter(
        [("a", make_date(4), 49, 100.0, "low"), ("a", make_date(6), 201, 100.0, "high")]
    )


def test_error_signatures(spark):
    failures = [
        (
            "a",
            make_timestamp(1),
            "t",
            "failed",
            None,
            None,
            "Timeout after 30s\nline 2",
        ),
        ("b", make_timestamp(3), "t", "failed", None, None, "Timeout after 5s"),
    ]
    signatures = runs.summarize_error_signatures(
        make_metrics(
            spark,
            *failures,
            ("a", make_timestamp(1), "t", "success"),
            ("b", make_timestamp(4), "t", "success")
        )
    )
    assert collect_rows(signatures) == {
        ("t", "Timeout after #s", 2, 2, 1, make_timestamp(1), make_timestamp(3)): 1
    }


def test_load_duration(spark):
    timings = [
        ("a", 1, 100, 12),
        ("a", 2, 300, 32),
        ("a", 25, 200, 25),
        ("b", 1, 5, 1),
        ("b", 2, 5, 2),
    ]
    metric_rows = [
        (dag, make_timestamp(day), LOAD_TASK, "success", records, Decimal(seconds))
        for dag, day, records, seconds in timings
    ]
    ((dag, *fit_stats),) = runs.fit_load_duration(
        make_metrics(spark, *metric_rows), make_timestamp(24)
    ).collect()
    assert (dag, fit_stats) == ("a", pytest.approx([2.0, 0.1, 2, 1, 3.0]))


def test_quality_trend(spark):
    check_results = [
        (make_timestamp(1), False, 10, 9),
        (make_timestamp(1, 5), True, 10, 1),
        (make_timestamp(7), False, 30, 15),
        (make_timestamp(8), True, 0, 0),
    ]
    trend = collect_rows(
        checks.compute_quality_trend(make_quality_results(spark, *check_results)),
        "check_day",
        "passed",
        "failure_rate",
        "week_failure_rate",
    )
    assert trend == Counter(
        [
            (make_date(1), True, 0.1, 0.1),
            (make_date(7), False, 0.5, 0.4),
            (make_date(8), True, None, 0.5),
        ]
    )


def test_failure_streaks(spark):
    check_results = [
        (make_timestamp(1), False, 9, 3),
        (make_timestamp(5), False, 9, 2),
        (make_timestamp(6), True),
        (None, False),
        (make_timestamp(6), False),
    ]
    assert collect_rows(
        checks.find_failure_streaks(make_quality_results(spark, *check_results))
    ) == {
        ("t", "c", 0, make_timestamp(1), make_timestamp(5), 2, 3, make_timestamp(6)): 1,
        ("t", "c", 4, make_timestamp(6), make_timestamp(6), 1, None, None): 1,
    }


def test_request_audit(spark):
    users = table(spark, "users", "id email", [(1, "one"), (2, "two")])
    cases = {
        (9, "owner", "x"): "unknown_user",
        (1, "id", "x"): "unknown_column",
        (1, "email", None): "null_email",
        (1, "owner", "x" * 51): "too_long",
        (1, "owner", None): "no_change",
        (1, "email", "two"): "email_taken",
        (1, "owner", "x".ljust(60)): "ok",
    }
    request_rows = [(change_id, *case) for change_id, case in enumerate(cases)]
    audit = updates.audit_requests(
        users,
        table(
            spark,
            "user_updates",
            "change_id user_id column_name new_value",
            request_rows * 2,
        ),
    )
    assert collect_rows(audit) == Counter(
        (change_id, 2, verdict) for change_id, verdict in enumerate(cases.values())
    )


def test_attribute_history(spark):
    request_rows = [
        (change_id, 1, "owner", make_timestamp(day), value)
        for change_id, (day, value) in enumerate(
            [(5, None), (2, "old"), (3, "new"), (4, "new")]
        )
    ]
    requests = table(
        spark,
        "user_updates",
        "change_id user_id column_name changed_at new_value",
        request_rows,
    )
    history = updates.build_attribute_history(
        table(spark, "users", "id owner", [(1, "old")]), requests
    )
    assert collect_rows(
        history, "version_no", "column_value", "valid_from", "valid_to"
    ) == Counter(
        [
            (1, "old", None, make_timestamp(3)),
            (2, "new", make_timestamp(3), make_timestamp(5)),
            (3, None, make_timestamp(5), None),
        ]
    )


def test_change_feed(spark):
    rows = [
        (1, make_date(3), "e", "2"),
        (2, make_date(1), "e", "0"),
        (3, make_date(1), "e", "1"),
        (4, make_date(2), "e", "1"),
        (5, make_date(2), "", "9"),
    ]
    changes = feed.build_change_feed(
        table(spark, "people_raw", "row_id delivery_date email phone", rows)
    )
    assert collect_rows(changes) == Counter(
        [
            ("e", make_date(1), 3, "new", None, None),
            ("e", make_date(3), 1, "changed", make_date(2), "phone"),
        ]
    )


def test_resent_files(spark):
    rows = [
        (name, email)
        for name, emails in [("z", "aab"), ("y", "aba"), ("x", "ab"), ("w", "bc")]
        for email in emails
    ]
    people = table(
        spark,
        "people_raw",
        "row_id file_name email",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )
    assert collect_rows(feed.find_resent_files(people)) == Counter(
        [("z", 3, 0, None), ("y", 3, 3, "z"), ("x", 2, 2, None), ("w", 2, 1, None)]
    )
