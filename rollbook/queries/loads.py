"""Dry runs of each load and merge strategy for the users table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from rollbook.errors import ConstraintError
from rollbook.operators import admission
from rollbook.operators.ordering import assign_ids
from rollbook.operators.transform import with_username
from rollbook.plans import maintenance, store_setup, user_load
from rollbook.plans.writes import quarantine_rows
from rollbook.queries import AS_OF
from rollbook.queries import sql_parts as sql
from rollbook.schema import QUARANTINE, USERS, USERS_TRANSFORMED
from rollbook.sources.dataset import read_table, create_scratch_store
from rollbook.sources.literal import create_local_df

log = logging.getLogger(__name__)


def user_store_init(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users after initializing the store twice, showing that initialization is idempotent."""
    store = create_scratch_store(spark, data_dir, USERS)
    for _ in range(2):
        try:
            store_setup.init_store(store, as_of)
        except ConstraintError as error:
            log.error("%s", error)
    return store(USERS).read()


USER_STORE_INIT_SQL = f"""
WITH seeds AS (
    SELECT * FROM (VALUES (1, 'admin_user', 'admin@example.com', 'Admin', 'User'),
                          (2, 'test_user', 'test@example.com', 'Test', 'User'))
        s (place, username, email, first_name, last_name)
    WHERE username NOT IN (SELECT username FROM users))
SELECT * FROM users
UNION ALL
SELECT {sql.MAX_USER_ID} + row_number() OVER (ORDER BY place), username, email, first_name, last_name,
       {sql.AS_OF_TIMESTAMP}, {sql.AS_OF_TIMESTAMP}, {sql.DEFAULT_COLUMNS}
FROM seeds WHERE NOT EXISTS (SELECT 1 FROM seeds JOIN users USING (email))
"""


def assign_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next sequential user ids to incoming rows in arrival order, as if all were inserted."""
    last_id = read_table(spark, data_dir, "users").agg(zeroifnull(F.max("id"))).scalar()
    return assign_ids(
        read_table(spark, data_dir, "people_raw").select("row_id", "email"),
        last_id,
        ["row_id"],
    )


ASSIGN_USER_IDS_SQL = f"SELECT row_id, email, {sql.MAX_USER_ID} + row_number() OVER (ORDER BY row_id) AS id FROM people_raw"


def load_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming row's load outcome: inserted or a rejection reason. Rejected rows are quarantined."""
    store = create_scratch_store(spark, data_dir)
    batch = with_username(read_table(spark, data_dir, "people_raw"))
    classified = admission.insert_if_absent(
        read_table(spark, data_dir, "users"), batch, col("row_id")
    )
    quarantine_rows(store, classified.rejected(), "dry-run")
    accepted = classified.accepted.select(
        col("position").alias("row_id"), "username", lit(admission.INSERTED)
    )
    return (
        store(QUARANTINE).read().select("row_id", "username", "outcome").union(accepted)
    )


LOAD_DISPOSITIONS_SQL = f"""
WITH screened AS (
    SELECT row_id, username, email[:100] AS mail, CASE
        WHEN email IS NULL THEN 'null_email'
        WHEN NOT {sql.WITHIN_LENGTH_LIMITS} THEN 'too_long'
        WHEN username IN (SELECT username FROM users) THEN 'username_exists' END AS early
    FROM {sql.PEOPLE}),
named AS (
    SELECT *, coalesce(early, CASE
        WHEN row_id > min(row_id) OVER (PARTITION BY username, early) THEN 'username_repeated'
        WHEN mail IN (SELECT email FROM users) THEN 'email_exists' END) AS later
    FROM screened)
SELECT row_id, username,
       coalesce(later, if(row_id > min(row_id) OVER (PARTITION BY mail, later), 'email_repeated', 'inserted'))
           AS outcome
FROM named
"""


def insert_if_absent(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Promote the keyless table's rows into users and return the newly inserted users as stored."""
    store = create_scratch_store(spark, data_dir, USERS)
    last_id = store(USERS).last_id()
    user_load.promote_transformed(
        store, read_table(spark, data_dir, "users_transformed"), as_of
    )
    return (
        store(USERS)
        .read()
        .where(col("id") > last_id)
        .select(*USERS_TRANSFORMED.columns)
    )


INSERT_IF_ABSENT_SQL = f"""
SELECT * FROM {sql.build_inserted_rows_sql("users_transformed", "created_at, updated_at, username, email, first_name, last_name")}
"""


def two_key_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows that a database would accept with row-by-row inserts."""
    batch = with_username(read_table(spark, data_dir, "people_raw"))
    return admission.insert_one_by_one(read_table(spark, data_dir, "users"), batch)


def daily_load_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill the entire feed in delivery order and report the number of users inserted per day."""
    people = read_table(spark, data_dir, "people_raw")
    start_date, end_date = people.agg(
        F.min("delivery_date"), F.max("delivery_date")
    ).first()
    if start_date is None:
        return create_local_df(spark, [], user_load.BACKFILL_REPORT_SCHEMA)
    return user_load.backfill(
        create_scratch_store(spark, data_dir, USERS),
        people,
        start_date,
        end_date,
        as_of,
    )


DAILY_LOAD_BACKFILL_SQL = f"""
WITH new AS {sql.build_inserted_rows_sql(sql.PEOPLE, "delivery_date, row_id")}
SELECT delivery_date,
       (SELECT count(*) FROM people_raw p WHERE p.delivery_date = d.delivery_date) AS rows_read,
       (SELECT count(*) FROM new WHERE new.delivery_date = d.delivery_date) AS inserted,
       (SELECT count(*) FROM new WHERE new.delivery_date <= d.delivery_date) + (SELECT count(*) FROM users)
           AS users_after
FROM {sql.build_date_spine_sql("people_raw")} d
"""


def upsert_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users after upserting the feed's latest row for each username."""
    store = create_scratch_store(spark, data_dir, USERS)
    maintenance.upsert_users(store, read_table(spark, data_dir, "people_raw"), as_of)
    return store(USERS).read()


UPSERT_USERS_SQL = f"""
WITH lasts AS (
    SELECT * FROM {sql.build_valid_rows_sql(sql.PEOPLE)} QUALIFY row_id = max(row_id) OVER (PARTITION BY username)),
kept AS (
    SELECT * FROM lasts l
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.email = l.email AND u.username <> l.username)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY email))
SELECT * FROM users WHERE username NOT IN (SELECT username FROM kept)
UNION ALL
SELECT id, username, k.email, k.first_name, k.last_name, created_at, {sql.AS_OF_TIMESTAMP},
       owner, sensitivity_level, retention_period
FROM users JOIN kept k USING (username)
UNION ALL
SELECT {sql.MAX_USER_ID} + row_number() OVER (ORDER BY row_id), username, email, first_name, last_name,
       {sql.AS_OF_TIMESTAMP}, {sql.AS_OF_TIMESTAMP}, {sql.DEFAULT_COLUMNS}
FROM kept WHERE username NOT IN (SELECT username FROM users)
"""


def merge_narrow_store(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the legacy store into users and return each legacy account's outcome and id mapping."""
    store = create_scratch_store(spark, data_dir, USERS)
    maintenance.merge_store(store, read_table(spark, data_dir, "users_narrow"), as_of)
    return store(maintenance.MERGED_ID_MAPPING).read()


MERGE_NARROW_STORE_SQL = f"""
WITH matched AS (
    SELECT id AS old_id, username, email, (SELECT min(id) FROM users u WHERE u.username = n.username) AS holder
    FROM users_narrow n),
judged AS (
    SELECT *, CASE
        WHEN holder IS NOT NULL THEN 'exists'
        WHEN email IN (SELECT email FROM users) OR old_id > min(old_id) OVER (PARTITION BY email, holder)
            THEN 'email_clash'
        ELSE 'inserted' END AS outcome
    FROM matched)
SELECT old_id, username, outcome,
       if(outcome = 'inserted', {sql.MAX_USER_ID} + row_number() OVER (PARTITION BY outcome ORDER BY old_id), holder)
           AS user_id
FROM judged
"""


def widen_with_defaults(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Migrate the legacy store to the current schema, applying defaults only to the added columns."""
    users = create_scratch_store(spark, data_dir)(USERS)
    maintenance.migrate_legacy_users(
        users, read_table(spark, data_dir, "users_narrow"), as_of
    )
    return users.read()


WIDEN_WITH_DEFAULTS_SQL = f"SELECT *, {sql.DEFAULT_COLUMNS} FROM users_narrow"


def compact_transformed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the keyless table by merging the duplicate rows left by repeated appends."""
    return maintenance.deduplicate_table(
        create_scratch_store(spark, data_dir, USERS_TRANSFORMED)(USERS_TRANSFORMED)
    )


COMPACT_TRANSFORMED_TABLE_SQL = """
SELECT first_name, last_name, email, username, min(created_at) AS created_at, max(updated_at) AS updated_at,
       count(*) AS copies
FROM users_transformed
GROUP BY ALL
"""
