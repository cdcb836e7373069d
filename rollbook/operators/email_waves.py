"""Order email updates so that addresses stay unique, even between statements.

An address can be assigned to a user only after all of its current owners have released it. Updates are grouped
into waves; those in the same wave are independent and can be applied together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rollbook.operators.keys import skew_aware_join
from rollbook.operators.updates import request_too_long, requested_value
from rollbook.scratch import materialize, materialize_with_metrics

APPLIED = "applied"


def plan_email_changes(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``user_id``, ``new_email``, ``outcome`` and ``wave`` for each user's latest valid email request.

    The outcome is ``unchanged`` if the user already has the address, ``lost`` if another user requested it
    earlier, ``applied`` in the given wave, or ``blocked`` if a current owner never releases it, as in a swap.
    """
    current_emails = users.select(col("id").alias("user_id"), "email")
    resolved_requests = materialize(
        _resolve_conflicts(_get_latest_requests(current_emails, requests)),
        "email-wishes",
    )
    pending = resolved_requests.where(col("outcome").isNull())

    requested_emails = pending.select(
        col("new_email").alias("email"), col("user_id").alias("waiter")
    )
    owners = skew_aware_join(current_emails, requested_emails, ["email"], "inner")
    dependencies = owners.join(pending, "user_id", "full").select(
        "user_id", "waiter", isnull("new_email").alias("blocked")
    )

    outcome = coalesce("outcome", when(col("blocked"), "blocked").otherwise(APPLIED))
    return resolved_requests.join(
        _resolve_dependencies(dependencies), "user_id", "left"
    ).select(
        "user_id",
        "new_email",
        outcome.alias("outcome"),
        when(outcome == APPLIED, col("wave").cast("int")).alias("wave"),
    )


def _get_latest_requests(current_emails: DataFrame, requests: DataFrame) -> DataFrame:
    is_valid = (
        (col("column_name") == "email")
        & col("new_value").isNotNull()
        & ~request_too_long()
    )
    request = struct(
        struct("changed_at", "change_id").alias("asked"),
        requested_value().alias("new_email"),
    )
    latest = (
        requests.where(is_valid).groupBy("user_id").agg(F.max(request).alias("last"))
    )
    return materialize(
        latest.join(current_emails, "user_id").select("user_id", "email", "last.*"),
        "email-wishes",
    )


def _resolve_conflicts(requests: DataFrame) -> DataFrame:
    is_unchanged = col("email") == col("new_email")
    earliest = (
        requests.where(~is_unchanged)
        .groupBy("new_email")
        .agg(F.min("asked").alias("earliest"))
    )
    outcome = when(is_unchanged, "unchanged").when(
        col("asked") != col("earliest"), "lost"
    )
    return skew_aware_join(requests, earliest, ["new_email"]).select(
        "user_id", "new_email", outcome.alias("outcome")
    )


def _resolve_dependencies(dependencies: DataFrame) -> DataFrame:
    """Propagate ``blocked`` and the wave number along ``waiter``, the single user waiting for each user's address.

    Uses pointer jumping: each iteration doubles the distance that ``waiter`` spans, so a chain of n users takes
    log n iterations. The set of users reachable at that distance shrinks each iteration until only cycles remain.
    """
    active = materialize(
        dependencies.withColumn("wave", lit(1).cast("bigint")), "email-chain"
    )
    resolved_dfs = []
    distance = 1
    prev_reached_count = None
    while True:
        updates = (
            active.where(col("waiter").isNotNull())
            .groupBy(col("waiter").alias("user_id"))
            .agg(
                (F.max("wave") + distance).alias("_wave"),
                F.max("blocked").alias("_blocked"),
            )
        )
        next_hops = active.select(
            col("user_id").alias("waiter"), col("waiter").alias("_next")
        )
        next_state, metrics = materialize_with_metrics(
            skew_aware_join(active, next_hops, ["waiter"])
            .join(updates, "user_id", "left")
            .select(
                "user_id",
                col("_next").alias("waiter"),
                greatest("blocked", "_blocked").alias("blocked"),
                greatest("wave", "_wave").alias("wave"),
                isnotnull("_wave").alias("reached"),
            ),
            "email-chain",
            reached=count_if("reached"),
        )
        if metrics["reached"] in (0, prev_reached_count):
            resolved_dfs.append(
                next_state.withColumn("blocked", col("blocked") | col("reached"))
            )
            return reduce(DataFrame.unionByName, resolved_dfs).select(
                "user_id", "blocked", "wave"
            )
        is_active = col("reached") | col("waiter").isNotNull()
        resolved_dfs.append(next_state.where(~is_active))
        active = next_state.where(is_active)
        distance = 2 * distance
        prev_reached_count = metrics["reached"]
