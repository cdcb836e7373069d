"""Shared write helpers for inserting rows with ids and defaults, quarantining rejected rows, and auditing."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from rollbook.errors import RowCountMismatchError
from rollbook.functions.times import RUN_TIMESTAMP_FORMAT
from rollbook.operators.constraints import apply_defaults
from rollbook.operators.ordering import assign_ids
from rollbook.schema import PLACE, QUALITY_RESULTS, QUARANTINE
from rollbook.sources import files
from rollbook.sources.literal import create_local_df
from rollbook.sources.table import Store, Table


def make_files_label(
    job_name: str, run_ts: datetime, input_files: Sequence[files.FileEntry]
) -> str:
    """Build a write label (idempotency key) that is stable across restarts and changes with the input files."""
    listing = repr([(entry.path, entry.size, entry.modified) for entry in input_files])
    return f"{job_name}/{run_ts:{RUN_TIMESTAMP_FORMAT}}/{hashlib.sha256(listing.encode()).hexdigest()[:16]}"


def make_rows_label(job_name: str, run_ts: datetime, df: DataFrame) -> str:
    """Like :func:`make_files_label`, but for a DataFrame. Requires one scan and is independent of row order."""
    hash_inputs = [
        expr
        for name in df.columns
        if name != PLACE
        for expr in (isnull(name), col(name))
    ]
    checksum = df.agg(F.sum(xxhash64(*hash_inputs).cast("decimal(28)"))).first()[0] or 0
    return f"{job_name}/{run_ts:{RUN_TIMESTAMP_FORMAT}}/{int(checksum) % 2**64:016x}"


def reconcile_row_counts(
    label: str, rows_read: int, rows_accepted: int, rows_quarantined: int
) -> None:
    """Raise ``RowCountMismatchError`` unless the accepted and quarantined counts sum to the number of rows read."""
    if rows_read != rows_accepted + rows_quarantined:
        raise RowCountMismatchError(
            f"{label}: read {rows_read} rows, but accepted {rows_accepted} and quarantined {rows_quarantined}"
        )


def insert_rows(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    run_ts: datetime,
    label: str | None = None,
) -> int:
    """Append rows like a SQL ``INSERT``, assigning auto-increment ids in the given order and applying defaults."""
    rows_written = table.rows_written(label) if label else None
    if rows_written is not None:
        return rows_written
    rows_with_ids = assign_ids(df, table.last_id(), order_by, table.spec.id_column)
    return table.append(apply_defaults(rows_with_ids, table.spec, run_ts), label)


def insert_records(
    table: Table, records: Sequence[dict], run_ts: datetime, label: str | None = None
) -> int:
    """Like :func:`insert_rows`, but for a small list of dicts with identical keys. Runs as a single task."""
    columns = [table.spec.id_column, *records[0]]
    rows_with_ids = [
        (record_id, *record.values())
        for record_id, record in enumerate(records, start=table.last_id() + 1)
    ]
    df = create_local_df(
        table.spark,
        rows_with_ids,
        StructType([table.spec.schema[name] for name in columns]),
    )
    return table.append(apply_defaults(df.coalesce(1), table.spec, run_ts), label)


def quarantine_rows(store: Store, rejected: DataFrame, label: str) -> int:
    """Append rejected rows and their ``outcome`` to the quarantine table. Each batch is written only once."""
    return store(QUARANTINE).append(
        apply_defaults(rejected.withColumn("batch", lit(label)), QUARANTINE), label
    )


def record_checks(
    store: Store, results: DataFrame, run_ts: datetime, label: str | None = None
) -> list[Row]:
    """Append check results, one row per check, to the quality table, and return them."""
    checks = results.collect()
    insert_records(
        store(QUALITY_RESULTS), [check.asDict() for check in checks], run_ts, label
    )
    return checks
