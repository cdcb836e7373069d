"""Validate and apply single-column user update requests, and build their change history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from rollbook.functions.times import timestamp_literal
from rollbook.functions.values import trim_excess_padding, stored_length
from rollbook.operators.constraints import TOO_LONG
from rollbook.operators.keys import (
    distinct_keys_with_flag,
    skew_aware_join,
    sample_key_counts,
)
from rollbook.operators.ordering import (
    OrderedGroups,
    group_lead,
    group_lag,
    running_sum,
)
from rollbook.schema import USERS

# Columns without a unique constraint, so updating them cannot conflict with another user.
PLAIN_COLUMNS = (
    "first_name",
    "last_name",
    "owner",
    "sensitivity_level",
    "retention_period",
)
EDITABLE_COLUMNS = ("email", *PLAIN_COLUMNS)

UNKNOWN_USER = "unknown_user"
UNKNOWN_COLUMN = "unknown_column"


def request_too_long() -> Column:
    """Return whether the requested value exceeds the target column's length limit."""
    return coalesce(stored_length("new_value") > _requested_limit(), lit(False))


def requested_value() -> Column:
    """Return the requested value with any padding beyond the target column's length limit trimmed."""
    return trim_excess_padding("new_value", _requested_limit())


def get_latest_changes(requests: DataFrame) -> DataFrame:
    """Aggregate a batch or stream of requests to one row per user ``id``, ready for :func:`update_with_touch`.

    Each of ``PLAIN_COLUMNS`` holds its latest valid request by ``changed_at`` and then ``change_id``, or
    null if there is none. Duplicate and out-of-order requests do not affect the result.
    """
    request = struct("changed_at", "change_id", requested_value().alias("value"))
    latest_exprs = [
        F.max(when(col("column_name") == name, request)).alias(name)
        for name in PLAIN_COLUMNS
    ]
    is_valid = (
        col("user_id").isNotNull()
        & col("column_name").isin(*PLAIN_COLUMNS)
        & ~request_too_long()
    )
    requests_by_user = requests.where(is_valid).groupBy(col("user_id").alias("id"))
    return requests_by_user.agg(
        *latest_exprs, F.max("received_at").alias("received_at")
    )


def build_overwrite_changes(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build changes for :func:`update_with_touch` that overwrite all ``columns`` with the values in ``df``."""
    return df.select(
        key, *(struct(col(name).alias("value")).alias(name) for name in columns)
    )


def update_with_touch(
    target: DataFrame, changes: DataFrame, key: str, touched_at: datetime | str
) -> DataFrame:
    """Return the matching target rows with ``changes`` applied and ``updated_at`` refreshed, ready to merge.

    Each non-key column shared with the target holds a struct with the new, nullable ``value``. A null
    struct leaves the target value unchanged. ``touched_at`` is a timestamp or a column name in ``changes``.
    """
    change_cols = [name for name in changes.columns if name != key]
    change = col("_change")
    updated_at = (
        change[touched_at]
        if isinstance(touched_at, str)
        else timestamp_literal(touched_at)
    )
    update_exprs = {
        name: when(change[name].isNotNull(), change[name]["value"]).otherwise(col(name))
        for name in change_cols
        if name in target.columns
    }
    matched_df = target.join(
        changes.select(key, struct(*change_cols).alias("_change")), key
    )
    return matched_df.withColumns(update_exprs | {"updated_at": updated_at}).select(
        *target.columns
    )


def find_skipped_requests(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct requests that cannot be applied through :func:`get_latest_changes`, with a ``reason``."""
    existing_ids = users.select(col("id").alias("user_id"), lit(True).alias("_known"))
    reason = (
        when(col("_known").isNull(), UNKNOWN_USER)
        .when(col("column_name") == "email", "unique_column")
        .when(~col("column_name").isin(*PLAIN_COLUMNS), UNKNOWN_COLUMN)
        .when(request_too_long(), TOO_LONG)
    )
    joined_df = skew_aware_join(
        requests.distinct(),
        existing_ids,
        ["user_id"],
        counts=sample_key_counts(requests),
    )
    return joined_df.select(*requests.columns, reason.alias("reason")).where(
        col("reason").isNotNull()
    )


def audit_requests(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate each request independently against ``users``, returning its ``deliveries`` count and ``verdict``."""
    deduped_df = requests.groupBy(
        "change_id", "user_id", "column_name", "new_value"
    ).agg(count("*").alias("deliveries"))
    is_email_update = col("column_name") == "email"
    existing_emails = distinct_keys_with_flag(
        users.select(col("email").alias("_email")), "_email", "_held"
    )
    existing_users = users.select(
        col("id").alias("user_id"), struct(*EDITABLE_COLUMNS).alias("_user")
    )
    requested_email = when(is_email_update, requested_value())
    key_counts = sample_key_counts(requests).withColumn("_email", requested_email)
    flagged_df = skew_aware_join(
        deduped_df.withColumn("_email", requested_email),
        existing_emails,
        ["_email"],
        counts=key_counts,
    )
    current_value = _by_requested_column(
        {name: col("_user")[name] for name in EDITABLE_COLUMNS}
    )
    verdict = (
        when(col("_user").isNull(), UNKNOWN_USER)
        .when(~col("column_name").isin(*EDITABLE_COLUMNS), UNKNOWN_COLUMN)
        .when(is_email_update & col("new_value").isNull(), "null_email")
        .when(request_too_long(), TOO_LONG)
        .when(requested_value().eqNullSafe(current_value), "no_change")
        .when(col("_held"), "email_taken")
        .otherwise("ok")
    )
    joined_df = skew_aware_join(
        flagged_df, existing_users, ["user_id"], counts=key_counts
    )
    return joined_df.select("change_id", "deliveries", verdict.alias("verdict"))


def build_attribute_history(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each requested user attribute, with version numbers and validity periods."""
    keys = ["user_id", "column_name"]
    existing_users = users.select(col("id").alias("user_id"), *EDITABLE_COLUMNS)
    edits = requests.where(col("column_name").isin(*EDITABLE_COLUMNS)).select(
        *keys, "changed_at", "change_id", col("new_value").alias("column_value")
    )
    current_value = _by_requested_column({name: col(name) for name in EDITABLE_COLUMNS})
    initial_values = (
        edits.select(*keys)
        .distinct()
        .join(existing_users, "user_id")
        .select(*keys, current_value.alias("column_value"))
    )
    changes = skew_aware_join(
        edits.distinct(),
        existing_users.select("user_id"),
        ["user_id"],
        "left_semi",
        counts=sample_key_counts(edits),
    )

    value = struct("column_value")
    versions = (
        OrderedGroups.of(
            changes.unionByName(initial_values, allowMissingColumns=True),
            keys,
            ["changed_at", "change_id"],
        )
        .with_columns(before=group_lag(value))
        .where(~col("before").eqNullSafe(value))
        .with_columns(
            version_no=running_sum(lit(1)), after=group_lead(struct("changed_at"))
        )
    )
    return versions.rows.select(
        *keys,
        "version_no",
        "column_value",
        col("changed_at").alias("valid_from"),
        col("after.changed_at").alias("valid_to"),
    )


def _requested_limit() -> Column:
    return _by_requested_column(
        {name: lit(USERS.limits[name]) for name in EDITABLE_COLUMNS}
    )


def _by_requested_column(values: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("column_name") == name, value) for name, value in values.items())
    )
