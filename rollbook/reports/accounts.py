"""Account reports: source reconciliation, duplicate detection, retention and governance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    grouping_id,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from rollbook.functions.names import normalize_email, username
from rollbook.functions.times import expiry_timestamp, timestamp_literal
from rollbook.functions.values import differing_fields
from rollbook.operators.components import link_by_keys
from rollbook.operators.keys import first_per_key, skew_aware_join
from rollbook.schema import USERS
from rollbook.scratch import materialize

PURGE = "purge"


def reconcile(people_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Reconcile the first source row per username with its account: source-only, target-only, same or different."""
    compare_columns = ("email", "first_name", "last_name")
    source_df = people_df.select(
        username().alias("username"), "row_id", struct(*compare_columns).alias("sent")
    )
    target_df = users_df.select(
        "username", col("id").alias("user_id"), struct(*compare_columns).alias("kept")
    )
    is_matched = col("row_id").isNotNull() & col("user_id").isNotNull()
    differences = nullif(
        differing_fields(col("sent"), col("kept"), compare_columns), lit("")
    )
    status = (
        when(col("user_id").isNull(), "source_only")
        .when(col("row_id").isNull(), "target_only")
        .when(col("differing_columns").isNull(), "same")
        .otherwise("different")
    )
    return (
        first_per_key(source_df, ["username"], "row_id")
        .join(target_df, "username", "full")
        .withColumn("differing_columns", when(is_matched, differences))
        .select(
            "username", "row_id", "user_id", status.alias("status"), "differing_columns"
        )
    )


def find_conflict_groups(people_df: DataFrame) -> DataFrame:
    """Group rows into connected components by shared username or email, ignoring empty values."""
    keys_df = people_df.select(
        "row_id",
        nullif(username(), lit("")).alias("username"),
        nullif("email", lit("")).alias("email"),
    )
    components_df = link_by_keys(
        materialize(keys_df, "keys"), "row_id", "username", "email"
    ).select("row_id", "group_id")
    components_df = materialize(components_df, "groups")
    sizes_df = components_df.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return skew_aware_join(components_df, sizes_df, ["group_id"]).select(
        "row_id", "group_id", "group_size"
    )


def find_duplicate_mailboxes(users_df: DataFrame) -> DataFrame:
    """Find accounts with the same normalized email, which the case-sensitive unique constraint allows."""
    accounts_df = users_df.select(
        "id", "email", normalize_email("email").alias("mailbox"), "created_at"
    )
    creation_order = struct(isnull("created_at"), "created_at", "id")
    duplicates_df = (
        accounts_df.groupBy("mailbox")
        .agg(
            F.count("*").alias("account_count"),
            F.min(creation_order)["id"].alias("oldest_id"),
        )
        .where(col("account_count") > 1)
    )
    duplicate_accounts_df = skew_aware_join(
        accounts_df.drop("created_at"), duplicates_df, ["mailbox"], "inner"
    )
    return duplicate_accounts_df.select(
        "id", "email", "mailbox", "account_count", "oldest_id"
    )


def with_retention_decision(users_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``expires_at`` and a retention ``decision``: purge, keep, or review if the expiry is unknown."""
    expires_at = col("expires_at")
    decision = (
        when(expires_at.isNull(), "review")
        .when(expires_at <= timestamp_literal(as_of), PURGE)
        .otherwise("keep")
    )
    expiry_df = users_df.withColumn(
        "expires_at", expiry_timestamp(col("created_at"), col("retention_period"))
    )
    return expiry_df.withColumn("decision", decision)


def summarize_governance(users_df: DataFrame) -> DataFrame:
    """Count users by owner and sensitivity level, with subtotals and a grand total labeled in ``grouped_by``."""
    dimensions = ["owner", "sensitivity_level"]
    counts = {
        "user_count": F.count("*"),
        "custom_retention": count_if(
            col("retention_period") != USERS.defaults["retention_period"]
        ),
        "missing_retention": count_if(isnull("retention_period")),
    }
    aggregated_df = users_df.groupBy(*dimensions).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("created_at").alias("oldest_created_at"),
    )
    # cube() returns no grand total for empty input, so always add a zero-count row.
    zero_row_df = users_df.sparkSession.range(1, numPartitions=1).select(
        *(lit(0).alias(name) for name in counts)
    )
    grouped_by = get(
        lit(["both", "owner", "sensitivity", "total"]), grouping_id().cast("int")
    )
    return (
        aggregated_df.unionByName(zero_row_df, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            grouped_by.alias("grouped_by"),
            *(F.sum(name).alias(name) for name in counts),
            F.min("oldest_created_at").alias("oldest_created_at"),
        )
        .where((col("user_count") > 0) | (col("grouped_by") == "total"))
        .select("grouped_by", *dimensions, *counts, "oldest_created_at")
    )
