"""Table maintenance jobs: merges, updates, purges and migrations. Each is atomic."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from rollbook.operators import updates
from rollbook.operators.admission import INSERTED, arrival_order, latest_wins
from rollbook.operators.constraints import apply_defaults, with_violation
from rollbook.operators.email_waves import APPLIED, plan_email_changes
from rollbook.operators.keys import (
    prefilter_by_batch_keys,
    first_per_key,
    skew_aware_join,
)
from rollbook.operators.ordering import assign_ids
from rollbook.operators.transform import compact, with_username
from rollbook.plans.writes import quarantine_rows, make_rows_label
from rollbook.reports.accounts import PURGE, with_retention_decision
from rollbook.schema import (
    BIGINT,
    CONTACT_COLUMNS,
    INT,
    TIME,
    USERS,
    Field,
    TableSpec,
    text_fields,
)
from rollbook.scratch import materialize
from rollbook.sources.table import Store, Table

log = logging.getLogger(__name__)

SKIPPED_REQUESTS = TableSpec(
    "requests_left_aside",
    "Update requests that were not applied, with the reason",
    (
        Field("change_id", BIGINT),
        Field("user_id", BIGINT),
        *text_fields("column_name", "new_value", "reason"),
    ),
)
EMAIL_CHANGES = TableSpec(
    "email_changes",
    "Each user's last request for a new email, and what became of it",
    (
        Field("user_id", BIGINT),
        *text_fields("new_email", "outcome"),
        Field("wave", INT),
    ),
)
USER_HISTORY = TableSpec(
    "user_history",
    "Every value that a user's column has had, with the period in which it held",
    (
        Field("user_id", BIGINT),
        Field("column_name"),
        Field("version_no", BIGINT),
        Field("column_value"),
        Field("valid_from", TIME),
        Field("valid_to", TIME),
    ),
)
MERGED_ID_MAPPING = TableSpec(
    "merged_ids",
    "For each account of a store that was merged into users, the account that it became",
    (
        Field("old_id", BIGINT),
        *text_fields("username", "outcome"),
        Field("user_id", BIGINT),
    ),
)


def upsert_users(store: Store, people: DataFrame, run_ts: datetime) -> None:
    """Upsert a batch into the users table, using the latest record for each username.

    Invalid rows and rows that would violate email uniqueness are quarantined.
    """
    users_table = store(USERS)
    label = make_rows_label("upsert", run_ts, people)
    existing_users = users_table.read()
    batch = with_username(people.drop("delivery_date", "arrived_at"))
    order_col = arrival_order(people)
    latest_df = latest_wins(existing_users, batch)
    accepted_df = latest_df.where(col("clash").isNull()).select(
        order_col, "username", *CONTACT_COLUMNS
    )

    validated_df = with_violation(batch, USERS).withColumnRenamed("fault", "outcome")
    rejected_df = validated_df.unionByName(
        latest_df.withColumnRenamed("clash", "outcome")
    ).where(col("outcome").isNotNull())
    quarantined_count = quarantine_rows(store, rejected_df, label)

    candidate_users = prefilter_by_batch_keys(existing_users, batch, "username")
    changes = updates.build_overwrite_changes(accepted_df, "username", CONTACT_COLUMNS)
    updated_users = updates.update_with_touch(
        candidate_users, changes, "username", run_ts
    )
    unmatched_df = accepted_df.join(
        candidate_users.select("username").distinct(), "username", "left_anti"
    )
    new_users = assign_ids(unmatched_df, users_table.last_id(), [order_col])
    merged_count = users_table.merge(
        updated_users.unionByName(apply_defaults(new_users, USERS, run_ts)), label
    )
    log.info(
        "%s: updated or inserted %d users, quarantined %d rows",
        label,
        merged_count,
        quarantined_count,
    )


def apply_updates(store: Store, requests: DataFrame, run_ts: datetime) -> None:
    """Apply valid requests that need no uniqueness check, and record the rest in ``requests_left_aside``."""
    users_table = store(USERS)
    label = make_rows_label("update", run_ts, requests)
    existing_users = users_table.read()
    skipped_count = store(SKIPPED_REQUESTS).append(
        updates.find_skipped_requests(existing_users, requests), label
    )
    changes = materialize(updates.get_latest_changes(requests), "changes")
    updated_count = users_table.merge(
        updates.update_with_touch(existing_users, changes, "id", run_ts), label
    )
    log.info(
        "%s: updated %d users, left %d requests aside",
        label,
        updated_count,
        skipped_count,
    )


def apply_email_changes(store: Store, requests: DataFrame, run_ts: datetime) -> None:
    """Apply the email changes that preserve uniqueness, and record every outcome in ``email_changes``.

    All rounds of dependent changes are committed in one write, so readers never see an intermediate state.
    """
    users_table = store(USERS)
    label = make_rows_label("change-emails", run_ts, requests)
    existing_users = users_table.read()
    plan = materialize(plan_email_changes(existing_users, requests), "email-plan")
    planned_count = store(EMAIL_CHANGES).append(plan, label)
    email_updates = plan.where(col("outcome") == APPLIED).withColumnsRenamed(
        {"user_id": "id", "new_email": "email"}
    )
    changes = updates.build_overwrite_changes(email_updates, "id", ["email"])
    applied_count = users_table.merge(
        updates.update_with_touch(existing_users, changes, "id", run_ts), label
    )
    log.info("%s: applied %d of %d changes", label, applied_count, planned_count)


def record_history(store: Store, requests: DataFrame) -> int:
    """Rebuild ``user_history`` from the existing users and their pending update requests."""
    return store(USER_HISTORY).replace(
        updates.build_attribute_history(store(USERS).read(), requests)
    )


def purge_expired(users_table: Table, as_of: datetime) -> DataFrame:
    """Delete users whose retention period has expired, and return every user's expiry time and retention decision."""
    retention_df = with_retention_decision(users_table.read(), as_of)
    decisions = materialize(
        retention_df.select("id", "expires_at", "decision"), "retention"
    )
    log.info(
        "Kept %d users",
        users_table.replace(retention_df.where(col("decision") != PURGE)),
    )
    return decisions


def deduplicate_table(transformed_table: Table) -> DataFrame:
    """Deduplicate a keyless table in place, and return the resulting rows with their original occurrence counts."""
    deduped_df = materialize(compact(transformed_table.read()), "compacted")
    log.info(
        "Compacted %s to %d rows",
        transformed_table.spec.name,
        transformed_table.replace(deduped_df),
    )
    return deduped_df


def migrate_legacy_users(
    users_table: Table, legacy_users: DataFrame, run_ts: datetime
) -> int:
    """Backfill a new users table from a legacy table with fewer columns, preserving ids and timestamps."""
    users_table.create()
    if users_table.rows_written("widen") is None and not users_table.read().isEmpty():
        raise ValueError(
            f"{users_table.spec.name} already has accounts; merge the older store into it instead"
        )
    return users_table.append(
        apply_defaults(legacy_users, users_table.spec, run_ts), "widen"
    )


def merge_store(store: Store, legacy_users: DataFrame, run_ts: datetime) -> None:
    """Merge legacy accounts into the users table with new ids, and record the id mapping in ``merged_ids``."""
    users_table = store(USERS)
    label = make_rows_label("merge", run_ts, legacy_users)
    existing_users = users_table.read()
    existing_ids = existing_users.groupBy("username").agg(
        F.min("id").alias("holder_id")
    )
    accounts = materialize(
        skew_aware_join(
            legacy_users.withColumnRenamed("id", "old_id"), existing_ids, ["username"]
        ),
        "older-accounts",
    )

    deduped_df = first_per_key(
        accounts.where(col("holder_id").isNull()), ["email"], "old_id"
    )
    new_users = assign_ids(
        deduped_df.join(
            existing_users.select("email").distinct(), "email", "left_anti"
        ),
        users_table.last_id(),
        ["old_id"],
    )
    outcome = (
        when(isnotnull("holder_id"), "exists")
        .when(isnotnull("id"), INSERTED)
        .otherwise("email_clash")
    )
    id_mapping = accounts.join(
        new_users.select("old_id", "id"), "old_id", "left"
    ).select(
        "old_id",
        "username",
        outcome.alias("outcome"),
        coalesce("holder_id", "id").alias("user_id"),
    )
    # Write the id mapping first: once the accounts are inserted, a retry would classify them all as existing.
    store(MERGED_ID_MAPPING).append(id_mapping, label)
    log.info(
        "%s: added %d accounts",
        label,
        users_table.append(apply_defaults(new_users, USERS, run_ts), label),
    )
