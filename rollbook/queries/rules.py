"""Queries that validate the feed and stored tables against the users table's constraints."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.operators import constraints, quality
from rollbook.operators.transform import with_username
from rollbook.plans.writes import record_checks
from rollbook.queries import AS_OF
from rollbook.queries import sql_parts as sql
from rollbook.schema import QUALITY_RESULTS, USERS
from rollbook.sources.dataset import read_table, create_scratch_store


def users_created_since(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users created since the start of the day before ``as_of``."""
    recent_users = quality.filter_created_since(
        read_table(spark, data_dir, "users"), as_of.date() - timedelta(days=1)
    )
    return recent_users.select("id", "username", "email", "created_at")


USERS_CREATED_SINCE_SQL = "SELECT id, username, email, created_at FROM users WHERE created_at >= DATE '2024-01-29'"


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check each target table's freshness for the ``as_of`` date and the following day."""
    check_dates = [as_of.date(), as_of.date() + timedelta(days=1)]
    checks = [
        quality.freshness_check(read_table(spark, data_dir, name), check_dates).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("users", "users_transformed")
    ]
    return reduce(DataFrame.unionByName, checks)


FRESHNESS_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, DATE '{day}' AS as_of,
           count(*) FILTER (created_at >= DATE '{day}') AS fresh_rows, (fresh_rows > 0)::INT AS has_data,
           max(created_at) AS latest_created_at
    FROM {table}"""
    for table in ("users", "users_transformed")
    for day in ("2024-01-30", "2024-01-31")
)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the keyless table that violate a NOT NULL constraint on users."""
    return constraints.not_null_violations(
        read_table(spark, data_dir, "users_transformed"), USERS.required
    )


NOT_NULL_VIOLATIONS_SQL = """
SELECT 'username' AS column_name, * FROM users_transformed WHERE username IS NULL
UNION ALL
SELECT 'email', * FROM users_transformed WHERE email IS NULL
"""


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values and derived usernames that exceed the users table's column length limits."""
    batch = with_username(read_table(spark, data_dir, "people_raw"))
    return constraints.length_violations(batch, USERS.only(batch.columns).limits)


LENGTH_VIOLATIONS_SQL = f"""
SELECT row_id, column_name, length(rtrim(value, ' '))::INT AS value_length,
       if(column_name = 'email', 100, 50) AS max_length
FROM {sql.PEOPLE} UNPIVOT (value FOR column_name IN (username, email, first_name, last_name))
WHERE value_length > max_length
"""


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames and emails that are duplicated in the feed or already exist in users."""
    batch = with_username(read_table(spark, data_dir, "people_raw"))
    return constraints.unique_violations(
        batch, read_table(spark, data_dir, "users"), USERS
    )


UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT * FROM (
        SELECT '{key}' AS key_name, {key} AS key_value, count(*) AS batch_rows, min(row_id) AS first_row_id,
               (SELECT min(id) FROM users u WHERE u.{key} = p.{key}) AS existing_id
        FROM {sql.PEOPLE} p WHERE {key} IS NOT NULL GROUP BY {key})
    WHERE batch_rows > 1 OR existing_id IS NOT NULL""" for key in ("username", "email"))


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run all constraint and freshness checks and record one result each in a quality table. No data is loaded."""
    batch = with_username(read_table(spark, data_dir, "people_raw"))
    results = quality.build_quality_report(
        batch, "people_raw", read_table(spark, data_dir, "users"), USERS, as_of.date()
    )
    store = create_scratch_store(spark, data_dir)
    record_checks(store, results, as_of)
    return store(QUALITY_RESULTS).read().drop("id")


# Omits execution_by, which depends on who runs the query.
QUALITY_REPORT_SQL = f"""
WITH checked AS (
    SELECT username IS NULL AS username_not_null, email IS NULL AS email_not_null,
           length(rtrim(username, ' ')) > 50 AS username_length, length(rtrim(email, ' ')) > 100 AS email_length,
           length(rtrim(first_name, ' ')) > 50 AS first_name_length,
           length(rtrim(last_name, ' ')) > 50 AS last_name_length,
           username IN (SELECT username FROM users)
               OR row_id > min(row_id) OVER (PARTITION BY username) AS username_unique,
           email IS NOT NULL AND (email IN (SELECT email FROM users)
               OR row_id > min(row_id) OVER (PARTITION BY email)) AS email_unique
    FROM {sql.PEOPLE}),
totals AS (SELECT count(nullif(COLUMNS(*), false)) FROM checked)
SELECT 'people_raw' AS table_name, check_name, records_failed = 0 AS passed,
       (SELECT count(*) FROM people_raw) AS records_checked, records_failed, {sql.AS_OF_TIMESTAMP} AS execution_date
FROM totals UNPIVOT (records_failed FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'users', 'has_data', count(*) FILTER (created_at >= DATE '2024-01-30') > 0, count(*), NULL, {sql.AS_OF_TIMESTAMP}
FROM users
"""
