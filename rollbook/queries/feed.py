"""Profiling, timeliness and duplicate detection queries for the main feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.operators.bloom import BloomFilter
from rollbook.operators.transform import with_username
from rollbook.queries import sql_parts as sql
from rollbook.reports import estimates, feed
from rollbook.schema import USERS
from rollbook.scratch import scratch_path
from rollbook.sources.dataset import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column per delivery date: null, blank and distinct counts, and value lengths."""
    return feed.profile_columns(read_table(spark, data_dir, "people_raw"))


COLUMN_PROFILE_SQL = r"""
SELECT delivery_date, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(*) FILTER (regexp_full_match(v, ' *')) AS blank_count, count(DISTINCT v) AS distinct_count,
       count(*) FILTER (regexp_matches(v, '[^\x00-\x7F]')) AS non_ascii_count,
       min(length(v))::INT AS min_length, max(length(v))::INT AS max_length
FROM people_raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (first_name, last_name, email, phone, address))
GROUP BY delivery_date, column_name
"""


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's delivery status: missing, empty, late or ok."""
    return feed.build_delivery_calendar(
        read_table(spark, data_dir, "input_files"),
        read_table(spark, data_dir, "people_raw"),
    )


DELIVERY_CALENDAR_SQL = f"""
SELECT delivery_date, count(file_name) AS file_count,
       count(*) FILTER (arrived_at::DATE > delivery_date) AS late_files, coalesce(sum(n), 0)::BIGINT AS row_count,
       CASE WHEN file_count = 0 THEN 'missing' WHEN row_count = 0 THEN 'empty'
            WHEN late_files = file_count THEN 'late' ELSE 'ok' END AS status
FROM {sql.build_date_spine_sql("input_files")}
LEFT JOIN input_files USING (delivery_date)
LEFT JOIN (SELECT file_name, count(*) AS n FROM people_raw GROUP BY file_name) USING (file_name)
GROUP BY delivery_date
"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of person records that are new or have changed since their previous delivery."""
    return feed.build_change_feed(read_table(spark, data_dir, "people_raw"))


DELIVERY_CHANGES_SQL = """
WITH versions AS (
    SELECT * FROM people_raw WHERE email <> '' QUALIFY row_id = max(row_id) OVER (PARTITION BY email, delivery_date)),
compared AS (
    SELECT email, delivery_date, row_id, lag(delivery_date) OVER w AS previous_date,
           concat_ws(',', if(first_name IS DISTINCT FROM lag(first_name) OVER w, 'first_name', NULL),
                          if(last_name IS DISTINCT FROM lag(last_name) OVER w, 'last_name', NULL),
                          if(phone IS DISTINCT FROM lag(phone) OVER w, 'phone', NULL),
                          if(address IS DISTINCT FROM lag(address) OVER w, 'address', NULL)) AS differences
    FROM versions WINDOW w AS (PARTITION BY email ORDER BY delivery_date))
SELECT email, delivery_date, row_id, if(previous_date IS NULL, 'new', 'changed') AS change_type, previous_date,
       if(previous_date IS NULL, NULL, differences) AS changed_columns
FROM compared
WHERE previous_date IS NULL OR differences <> ''
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files that were fully or partially resent under a different name."""
    return feed.find_resent_files(read_table(spark, data_dir, "people_raw"))


RESENT_FILES_SQL = """
WITH placed AS (
    SELECT file_name, [first_name, last_name, email, phone, address] AS content,
           min(row_id) OVER (PARTITION BY file_name) AS place
    FROM people_raw),
files AS (
    SELECT file_name, place, count(*) AS row_count, count(*) FILTER (place > first_place) AS seen_rows,
           list(content ORDER BY content) AS contents
    FROM (SELECT *, min(place) OVER (PARTITION BY content) AS first_place FROM placed)
    GROUP BY file_name, place)
SELECT file_name, row_count, seen_rows,
       nullif(first(file_name) OVER (PARTITION BY contents ORDER BY place), file_name) AS copy_of
FROM files
"""


def slipped_email_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row ranges in each file where emails are shifted by one row, which no users constraint catches."""
    return feed.find_shifted_emails(read_table(spark, data_dir, "people_raw"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 rows per file for manual review."""
    return feed.sample_per_file(read_table(spark, data_dir, "people_raw"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of usernames and emails in the feed."""
    return estimates.estimate_distinct_keys_by_day(
        with_username(read_table(spark, data_dir, "people_raw")), USERS.unique_keys
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hot keys: placeholders and other very frequent usernames and emails that will collide on load."""
    return estimates.estimate_hot_keys(
        with_username(read_table(spark, data_dir, "people_raw")), USERS.unique_keys
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value length quantiles for each loaded column, along with its length limit in users."""
    batch = with_username(read_table(spark, data_dir, "people_raw"))
    return estimates.compute_length_quantiles(batch, USERS.only(batch.columns).limits)


APPROX_LENGTH_QUANTILES_SQL = f"""
WITH ranked AS (
    SELECT column_name, length(rtrim(v, ' '))::INT AS size, count(*) OVER (PARTITION BY column_name) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY size) AS place
    FROM {sql.PEOPLE} UNPIVOT (v FOR column_name IN (username, email, first_name, last_name))),
asked AS (
    SELECT *, unnest([500, 900, 990, 999]) AS permille
    FROM (VALUES ('username', 50), ('email', 100), ('first_name', 50), ('last_name', 50)) c (column_name, max_length))
SELECT column_name, permille, count(size) AS value_count,
       min(size) FILTER (place * 1000 >= n * permille) AS estimated_length, max_length
FROM asked LEFT JOIN ranked USING (column_name)
GROUP BY column_name, permille, max_length
"""


def approx_known_email_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which incoming emails may already exist in users, using only a persisted Bloom filter."""
    bloom_filter_path = scratch_path(spark, "email-summary")
    BloomFilter.of(read_table(spark, data_dir, "users"), "email").save(
        bloom_filter_path
    )
    incoming_emails = (
        read_table(spark, data_dir, "people_raw")
        .where(col("email").isNotNull())
        .select("row_id", "email")
    )
    return BloomFilter.load(spark, bloom_filter_path).screen(incoming_emails, "email")
