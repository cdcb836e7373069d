"""Queries that run the user transform and analyze its username generation rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.transform import preview, row_count, transform_users
from rollbook.queries import AS_OF
from rollbook.queries import sql_parts as sql
from rollbook.reports import usernames
from rollbook.sources.dataset import read_table


def transform_people(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Transform every source row into contact columns, a username and audit timestamps."""
    return transform_users(
        read_table(spark, data_dir, "people_raw"), as_of, keep=["row_id"]
    )


TRANSFORM_PEOPLE_SQL = f"""
SELECT row_id, first_name, last_name, email, username, {sql.AS_OF_TIMESTAMP} AS created_at, {sql.AS_OF_TIMESTAMP} AS updated_at
FROM {sql.PEOPLE}
"""


def transform_preview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dry-run the transform, returning the first 20 rows with the total source row count."""
    people_df = read_table(spark, data_dir, "people_raw")
    preview_df = transform_users(
        preview(people_df, order_by=["row_id"]), as_of, keep=["row_id"]
    )
    return preview_df.withColumn("rows_read", row_count(people_df).scalar())


TRANSFORM_PREVIEW_SQL = f"""
SELECT *, count(*) OVER () AS rows_read FROM ({TRANSFORM_PEOPLE_SQL}) ORDER BY row_id LIMIT 20
"""


def fold_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct name with the output of each normalization rule."""
    return usernames.compare_name_normalizations(
        read_table(spark, data_dir, "people_raw")
    )


FOLD_NAME_FORMS_SQL = f"""
SELECT raw_name, count(*) AS occurrences, lower(raw_name) AS lowered,
       lower(translate(raw_name, {sql.LETTER_MAP})) AS folded,
       translate(lower(raw_name), {sql.CZECH_LETTER_MAP}) AS folded_lower_first,
       regexp_replace(raw_name, {sql.ASCII_SPACE}, '_', 'g') AS underscored
FROM (SELECT first_name AS raw_name FROM people_raw UNION ALL SELECT last_name FROM people_raw)
WHERE raw_name IS NOT NULL
GROUP BY raw_name
"""


def username_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows for which the two rules generate different usernames."""
    return usernames.compare_username_rules(read_table(spark, data_dir, "people_raw"))


USERNAME_RULE_DIFF_SQL = f"""
SELECT row_id, first_name, last_name, username, {sql.USERNAME_LOWER_FIRST} AS username_lower_first
FROM {sql.PEOPLE}
WHERE username IS DISTINCT FROM username_lower_first
"""


def unfolded_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find special characters that remain in usernames after accent folding."""
    return usernames.find_unmapped_characters(read_table(spark, data_dir, "people_raw"))


UNFOLDED_CHARACTERS_SQL = f"""
SELECT unicode(letter) AS code_point, count(*) AS occurrences, count(DISTINCT row_id) AS row_count,
       count(DISTINCT username) AS username_count, min(row_id) AS first_row_id
FROM (SELECT row_id, username, unnest(regexp_extract_all(username, '[^a-z0-9_]')) AS letter FROM {sql.PEOPLE})
GROUP BY code_point
"""


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames shared by multiple normalized emails. A load inserts at most one row per username."""
    return usernames.find_username_collisions(
        read_table(spark, data_dir, "people_raw"), read_table(spark, data_dir, "users")
    )


NAMESAKE_GROUPS_SQL = f"""
SELECT username, count(*) AS row_count, count(DISTINCT nullif(lower(trim(email, ' ')), '')) AS email_count,
       count(DISTINCT [first_name, last_name]) AS spelling_count, min(row_id) AS first_row_id,
       (SELECT min(id) FROM users u WHERE u.username = p.username) AS user_id
FROM {sql.PEOPLE} p
GROUP BY username
HAVING email_count > 1
"""


def username_rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the allowed and blocked renames if stored usernames were regenerated with the lowercase-first rule."""
    return usernames.plan_username_rebuild(read_table(spark, data_dir, "users"))


USERNAME_REBUILD_PLAN_SQL = f"""
WITH planned AS (SELECT id, username, {sql.USERNAME_LOWER_FIRST} AS new_username FROM users)
SELECT *, CASE
    WHEN new_username IS NULL THEN 'no_name'
    WHEN length(new_username) > 50 THEN 'too_long'
    WHEN EXISTS (SELECT 1 FROM planned o WHERE o.id <> p.id AND o.username = p.new_username) THEN 'taken'
    WHEN count(*) OVER (PARTITION BY new_username) > 1 THEN 'contested'
    ELSE 'rename' END AS verdict
FROM planned p
QUALIFY new_username IS DISTINCT FROM username
"""


def near_duplicate_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose usernames have an edit distance of 1, e.g. due to unmapped accents or typos."""
    return usernames.find_near_duplicates(read_table(spark, data_dir, "users"))


NEAR_DUPLICATE_USERNAMES_SQL = """
WITH cut AS (
    SELECT id, username, username[:i - 1] AS head, username[i + 1:] AS tail
    FROM (SELECT id, username, unnest(generate_series(1, length(username))) AS i FROM users)),
pairs AS (
    SELECT a.id AS left_id, b.id AS right_id, 'replace' AS edit_kind
    FROM cut a JOIN cut b USING (head, tail) WHERE a.id < b.id AND a.username <> b.username
    UNION
    SELECT least(a.id, b.id), greatest(a.id, b.id), 'insert' FROM cut a JOIN users b ON head || tail = b.username)
SELECT left_id, right_id, l.username AS left_username, r.username AS right_username, edit_kind
FROM pairs JOIN users l ON l.id = left_id JOIN users r ON r.id = right_id
"""
