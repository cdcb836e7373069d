"""Insert-only loads into the users table that skip existing users and quarantine rejected rows."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from rollbook.functions.values import nulls_last_sort_key
from rollbook.operators.admission import Admission, arrival_order, insert_if_absent
from rollbook.operators.constraints import trim_to_column_limits
from rollbook.operators.transform import with_username
from rollbook.plans.writes import (
    reconcile_row_counts,
    insert_rows,
    quarantine_rows,
    make_rows_label,
)
from rollbook.schema import USERS, TableSpec
from rollbook.sources.literal import create_local_df
from rollbook.sources.table import Store, Table

log = logging.getLogger(__name__)

BACKFILL_REPORT_SCHEMA = (
    "delivery_date date, rows_read bigint, inserted bigint, users_after bigint"
)


def load_users(
    store: Store,
    batch: DataFrame,
    sort_key: Column,
    label: str,
    run_ts: datetime,
    spec: TableSpec = USERS,
) -> int:
    """Insert the batch's new users, quarantine the remaining rows, and return the inserted row count.

    Idempotent: rerunning with the same ``label`` changes nothing and returns the same count.
    """
    users = store(spec)
    inserted_count = users.rows_written(label)
    if inserted_count is None:
        inserted_count = write_classified_batch(
            store, users, insert_if_absent(users.read(), batch, sort_key), label, run_ts
        )
    return inserted_count


def promote_transformed(store: Store, transformed: DataFrame, run_ts: datetime) -> int:
    """Load a keyless table into users, oldest rows first, preserving their usernames and timestamps."""
    sort_key = nulls_last_sort_key(
        "created_at", "updated_at", "username", "email", "first_name", "last_name"
    )
    batch = trim_to_column_limits(transformed, USERS).distinct()
    return load_users(
        store, batch, sort_key, make_rows_label("promote", run_ts, transformed), run_ts
    )


def backfill(
    store: Store, people: DataFrame, start_date: date, end_date: date, run_ts: datetime
) -> DataFrame:
    """Load a delivery date range as one batch. Earlier dates take precedence, regardless of file arrival time.

    Returns each day's ``rows_read``, ``inserted`` and ``users_after``.
    """
    users = store(USERS)
    in_range = people.where(col("delivery_date").between(start_date, end_date))
    batch = with_username(in_range)
    label = make_rows_label(f"backfill/{start_date}/{end_date}", run_ts, in_range)
    user_count = users.read().count()
    rows_read_by_day = dict(batch.groupBy("delivery_date").count().collect())
    inserted_by_day = {}
    if users.rows_written(label) is None:
        classified = insert_if_absent(
            users.read(), batch, struct("delivery_date", arrival_order(batch))
        )
        write_classified_batch(store, users, classified, label, run_ts)
        inserted_by_day = dict(
            classified.accepted.groupBy("position.delivery_date").count().collect()
        )

    report_rows = []
    for day in map(
        date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
    ):
        if day not in rows_read_by_day:
            log.warning("No input for %s", day)
        user_count += inserted_by_day.get(day, 0)
        report_rows.append(
            (day, rows_read_by_day.get(day, 0), inserted_by_day.get(day, 0), user_count)
        )
    return create_local_df(users.spark, report_rows, BACKFILL_REPORT_SCHEMA)


def write_classified_batch(
    store: Store, users: Table, classified: Admission, label: str, run_ts: datetime
) -> int:
    """Quarantine rejected rows, reconcile row counts, then insert accepted rows and return the inserted count."""
    # Quarantine first: once the users are inserted, the batch would be classified differently.
    rejected_count = quarantine_rows(store, classified.rejected(), label)
    reconcile_row_counts(
        label, classified.rows_read, classified.rows_accepted, rejected_count
    )
    inserted_count = insert_rows(
        users, classified.accepted, ["position"], run_ts, label
    )
    log.info(
        "%s: read %d rows, inserted %d, quarantined %d",
        label,
        classified.rows_read,
        inserted_count,
        rejected_count,
    )
    return inserted_count
