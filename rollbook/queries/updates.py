"""Queries that preview the effect of pending update requests on the users table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import updates
from rollbook.operators.email_waves import plan_email_changes
from rollbook.plans import maintenance
from rollbook.queries import AS_OF
from rollbook.queries import sql_parts as sql
from rollbook.schema import USERS
from rollbook.sources.dataset import read_table, create_scratch_store

_LIMIT_SQL = """CASE WHEN column_name = 'email' THEN 100
    WHEN column_name IN ('first_name', 'last_name', 'owner') THEN 50
    WHEN column_name IN ('sensitivity_level', 'retention_period') THEN 20 END"""
_STORED_VALUE_SQL = """CASE column_name WHEN 'email' THEN email WHEN 'first_name' THEN first_name
    WHEN 'last_name' THEN last_name WHEN 'owner' THEN owner WHEN 'sensitivity_level' THEN sensitivity_level
    WHEN 'retention_period' THEN retention_period END"""


def update_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each update request against the current users table and report any rejection reason."""
    return updates.audit_requests(
        read_table(spark, data_dir, "users"),
        read_table(spark, data_dir, "user_updates"),
    )


UPDATE_REQUEST_AUDIT_SQL = f"""
SELECT change_id, deliveries, CASE
    WHEN id IS NULL THEN 'unknown_user'
    WHEN max_length IS NULL THEN 'unknown_column'
    WHEN column_name = 'email' AND new_value IS NULL THEN 'null_email'
    WHEN length(rtrim(new_value, ' ')) > max_length THEN 'too_long'
    WHEN new_value[:max_length] IS NOT DISTINCT FROM {_STORED_VALUE_SQL} THEN 'no_change'
    WHEN column_name = 'email' AND new_value[:100] IN (SELECT email FROM users) THEN 'email_taken'
    ELSE 'ok' END AS verdict
FROM (SELECT *, {_LIMIT_SQL} AS max_length, count(*) AS deliveries FROM user_updates GROUP BY ALL)
LEFT JOIN users ON id = user_id
"""


def update_with_touch(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the users table after applying the updates that need no unique constraint check."""
    store = create_scratch_store(spark, data_dir, USERS)
    maintenance.apply_updates(store, read_table(spark, data_dir, "user_updates"), as_of)
    return store(USERS).read()


# Users with the latest valid non-email update per column applied, plus the most recent received_at per user.
UPDATED_USERS_SQL = f"""
WITH winners AS (
    SELECT user_id, column_name, new_value[:max_length] AS new_value,
           max(received_at) OVER (PARTITION BY user_id) AS received_at
    FROM (SELECT *, {_LIMIT_SQL} AS max_length FROM user_updates)
    WHERE column_name <> 'email' AND coalesce(length(rtrim(new_value, ' ')), 0) <= max_length
    QUALIFY row_number() OVER (PARTITION BY user_id, column_name ORDER BY changed_at DESC, change_id DESC) = 1),
changes AS (
    SELECT user_id AS id, received_at, map(list(column_name), list(new_value)) AS new FROM winners GROUP BY ALL)
SELECT users.* REPLACE (
           if(map_contains(new, 'first_name'), new['first_name'], first_name) AS first_name,
           if(map_contains(new, 'last_name'), new['last_name'], last_name) AS last_name,
           if(map_contains(new, 'owner'), new['owner'], owner) AS owner,
           if(map_contains(new, 'sensitivity_level'), new['sensitivity_level'], sensitivity_level)
               AS sensitivity_level,
           if(map_contains(new, 'retention_period'), new['retention_period'], retention_period) AS retention_period),
       received_at
FROM users LEFT JOIN changes USING (id)
"""
UPDATE_WITH_TOUCH_SQL = f"""
SELECT * EXCLUDE (received_at) REPLACE (if(received_at IS NULL, updated_at, {sql.AS_OF_TIMESTAMP}) AS updated_at)
FROM ({UPDATED_USERS_SQL})
"""


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of user attributes, with a validity interval for each value."""
    store = create_scratch_store(spark, data_dir, USERS)
    maintenance.record_history(store, read_table(spark, data_dir, "user_updates"))
    return store(maintenance.USER_HISTORY).read()


USER_ATTRIBUTE_HISTORY_SQL = f"""
WITH asked AS (SELECT * FROM user_updates JOIN users ON id = user_id WHERE {_LIMIT_SQL} IS NOT NULL),
entries AS (
    SELECT user_id, column_name, changed_at, change_id, new_value AS column_value FROM asked
    UNION
    SELECT user_id, column_name, NULL, NULL, {_STORED_VALUE_SQL} FROM asked),
versions AS (
    SELECT * FROM entries
    QUALIFY changed_at IS NULL OR column_value IS DISTINCT FROM
        lag(column_value) OVER (PARTITION BY user_id, column_name ORDER BY changed_at NULLS FIRST, change_id))
SELECT user_id, column_name, row_number() OVER w AS version_no, column_value, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to
FROM versions
WINDOW w AS (PARTITION BY user_id, column_name ORDER BY changed_at NULLS FIRST, change_id)
"""


def email_change_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the order of email changes so that no step violates the unique constraint."""
    return plan_email_changes(
        read_table(spark, data_dir, "users"),
        read_table(spark, data_dir, "user_updates"),
    )


def apply_email_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the users table after applying all email changes that satisfy the unique constraint."""
    store = create_scratch_store(spark, data_dir, USERS)
    maintenance.apply_email_changes(
        store, read_table(spark, data_dir, "user_updates"), as_of
    )
    return store(USERS).read()
