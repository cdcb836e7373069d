"""Helpers for building test inputs and comparing results."""

from collections import Counter
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, raise_error

from rollbook.plans.writes import insert_records
from rollbook.schema import USERS
from rollbook.sources.dataset import SCHEMAS

RUN_TS = datetime(2024, 1, 30, 12)
OLD_TS = datetime(2023, 6, 1)


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples, optionally selecting ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_values(df, column):
    """Collect a column's values as a sorted list."""
    return sorted(row[0] for row in df.select(column).collect())


def read_table_rows(data_dir, table_name):
    """Read a dataset table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(df, sql, data_dir):
    """Assert that columns and rows match the DuckDB result, with a tolerance for floats, and return the row count."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        expected = result.fetchall()

    def separate_floats(rows):
        row_keys = [
            repr([float if isinstance(value, float) else value for value in row])
            for row in rows
        ]
        sorted_rows = sorted(
            zip(
                row_keys,
                ([value for value in row if isinstance(value, float)] for row in rows),
            )
        )
        return Counter(row_keys), [
            value for _, floats in sorted_rows for value in floats
        ]

    (actual_rows, actual_floats), (expected_rows, expected_floats) = separate_floats(
        df.collect()
    ), separate_floats(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-9)
    return len(expected)


def write_file(path, *lines):
    """Write ``lines`` to a UTF-8 file and return its path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_people(path, *lines):
    """Write an input CSV file with a ``first_name,last_name,email`` header."""
    return write_file(path, "first_name,last_name,email", *lines)


def add_users(store, *accounts, created_at=OLD_TS):
    """Insert ``(username, email)`` pairs into the users table."""
    insert_records(
        store(USERS),
        [{"username": name, "email": email} for name, email in accounts],
        created_at,
    )


def with_failing_task(df):
    """Append a partition whose task raises an error, so that writing the result fails partway through."""
    error_expr = raise_error(concat(lit("stopped on purpose "), col("id")))
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return df.union(
        single_row_df.select(*(error_expr.cast(field.dataType) for field in df.schema))
    )


def inject_write_failure(store, table_name, failure_point):
    """Wrap ``store`` to raise an error ``"during"`` or immediately ``"after"`` a write to ``table_name``."""

    def open_table(spec):
        table = store(spec)
        original_write = table._write

        def write_and_fail(df, label, mode):
            original_write(
                with_failing_task(df) if failure_point == "during" else df, label, mode
            )
            raise RuntimeError("stopped on purpose")

        if spec.name == table_name:
            table._write = write_and_fail
        return table

    return open_table


def get_physical_plan(df):
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_total_shuffle_bytes(spark):
    """Return the cumulative shuffle bytes written by the local session's tasks."""
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter("shuffleBytesWritten").getCount()


def measure_shuffle_bytes(df):
    """Measure the bytes written by a single shuffle of ``df``."""
    bytes_before = get_total_shuffle_bytes(df.sparkSession)
    df.repartition(8).write.format("noop").mode("append").save()
    return get_total_shuffle_bytes(df.sparkSession) - bytes_before
