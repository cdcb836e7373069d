"""Core transformations from raw person records to user rows that are ready to load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollbook.functions.names import UsernameRule, username
from rollbook.functions.times import timestamp_literal, utc_now
from rollbook.schema import CONTACT_COLUMNS, USERS_TRANSFORMED

PREVIEW_ROWS = 20


def project_contact(people: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the name and email columns."""
    return people.select(*keep, *CONTACT_COLUMNS)


def with_username(people: DataFrame, rule: UsernameRule = username) -> DataFrame:
    """Add a ``username`` column derived from the first and last name using ``rule``."""
    return people.withColumn("username", rule("first_name", "last_name"))


def with_audit_timestamps(
    df: DataFrame, run_ts: datetime | Column | None = None
) -> DataFrame:
    """Set ``created_at`` and ``updated_at``. Defaults to the current time, captured once so it is stable across actions."""
    audit_ts = timestamp_literal(utc_now() if run_ts is None else run_ts)
    return df.withColumns({"created_at": audit_ts, "updated_at": audit_ts})


def transform_users(
    people: DataFrame,
    run_ts: datetime | Column | None = None,
    rule: UsernameRule = username,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the contact columns, username and audit timestamps for a batch or streaming DataFrame."""
    return with_audit_timestamps(with_username(people, rule), run_ts).select(
        *keep, *USERS_TRANSFORMED.columns
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count as ``rows_read``."""
    return df.agg(count("*").alias("rows_read"))


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order_by``, or arbitrary rows if no ordering is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def compact(transformed_df: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring timestamps, keeping the earliest ``created_at``, latest ``updated_at`` and a count."""
    return transformed_df.groupBy(*CONTACT_COLUMNS, "username").agg(
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        count("*").alias("copies"),
    )
