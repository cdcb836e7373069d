"""Streaming jobs for incoming person records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    min_by,
)

from rollbook.functions.times import is_late_arrival
from rollbook.functions.values import any_of, exceeds_length
from rollbook.operators.admission import insert_if_absent
from rollbook.operators.transform import (
    with_audit_timestamps,
    transform_users,
    with_username,
)
from rollbook.plans.user_load import write_classified_batch
from rollbook.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    PERSON_COLUMNS,
    PLACE,
    USERS,
    USERS_TRANSFORMED,
    Field,
    TableSpec,
    text_fields,
)
from rollbook.sources import files
from rollbook.sources.archive import PART_BYTES, archive_snapshot
from rollbook.sources.csv import CsvOptions, read_people, spans_lines
from rollbook.sources.table import Store, Table
from rollbook.streaming.runner import (
    run_stateful_batches,
    run_available_batches,
    stream_paths,
)

BLOCKED_USERNAMES = TableSpec(
    "closed_usernames",
    "Usernames whose first row in a stream was refused for its email, and which later rows may not take",
    (Field("batch", required=True, max_length=400), Field("username")),
)
TRANSFORMED_ROWS = TableSpec(
    "transformed_rows",
    "Every delivered row with its username, stamped with the time of its arrival",
    (Field("row_id", BIGINT), *USERS_TRANSFORMED.fields),
)
FIRST_SEEN = TableSpec(
    "first_seen",
    "The first delivery of each distinct row",
    (Field("row_id", BIGINT), *text_fields("file_name", *PERSON_COLUMNS)),
)
_DAILY_COUNT_COLUMNS = (
    "row_count",
    "late_rows",
    "null_emails",
    "long_emails",
    "long_names",
    "failed_rows",
)
QUALITY_BY_DAY = TableSpec(
    "quality_by_day",
    "Running quality counts for each delivery day",
    (
        Field("delivery_date", DATE),
        *(Field(name, BIGINT) for name in _DAILY_COUNT_COLUMNS),
        Field("passed", BOOLEAN),
    ),
)


def load_new_files(
    spark: SparkSession,
    input_dir: str,
    store: Store,
    archive_dir: str,
    checkpoint_dir: str,
    run_ts: datetime,
    csv_options: CsvOptions = None,
) -> None:
    """Run the incremental daily load: insert new CSV files into the users table, then archive them.

    The result matches loading all files at once. To guarantee this, a username whose first row was rejected
    because of its email is recorded in ``closed_usernames`` and stays blocked in later batches. Each
    micro-batch is a list of file paths, so it archives exactly the files it has loaded.
    """
    files.list_input(spark, input_dir)

    def load_batch(paths_df: DataFrame, batch_label: str) -> None:
        batch_paths = {row.path for row in paths_df.collect()}
        input_files = [
            entry
            for entry in files.list_input(spark, input_dir)
            if entry.path in batch_paths
        ]
        users = store(USERS)
        blocked_usernames = store(BLOCKED_USERNAMES)
        if input_files and users.rows_written(batch_label) is None:
            batch_df = with_audit_timestamps(
                read_people(spark, input_files, csv_options, with_username),
                col("arrived_at"),
            )
            previously_blocked_df = blocked_usernames.read().where(
                col("batch").startswith(batch_label.rpartition("/")[0])
                & (col("batch") != batch_label)
            )
            insert_result = insert_if_absent(
                users.read(),
                batch_df,
                col(PLACE),
                previously_blocked_df.select("username"),
            )
            blocked_usernames.append(
                insert_result.closed_usernames.withColumn("batch", lit(batch_label)),
                batch_label,
            )
            write_classified_batch(store, users, insert_result, batch_label, run_ts)
        archive_snapshot(
            spark,
            input_files,
            archive_dir,
            run_ts,
            None if spans_lines(csv_options) else PART_BYTES,
        )

    run_available_batches(stream_paths(spark, input_dir), load_batch, checkpoint_dir)


def append_transformed(people: DataFrame, table: Table, checkpoint_dir: str) -> None:
    """Transform incoming person records and append each row exactly once."""
    run_available_batches(
        transform_users(people, col("arrived_at"), keep=["row_id"]),
        table.append,
        checkpoint_dir,
    )


def get_first_seen_rows(people: DataFrame) -> DataFrame:
    """Deduplicate in update mode, emitting each distinct record's smallest ``row_id`` in its first batch.

    ``dropDuplicates`` would keep an arbitrary row of the batch. An aggregation picks the first and combines
    duplicates before the shuffle. ``current_timestamp`` is constant within a batch and its replays,
    so a record is new if and only if all its occurrences have the same batch timestamp.
    """
    return (
        people.withColumn("batch_time", current_timestamp())
        .groupBy(*PERSON_COLUMNS)
        .agg(
            F.min("row_id").alias("row_id"),
            min_by("file_name", "row_id").alias("file_name"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .where("is_new")
        .select(*FIRST_SEEN.columns)
    )


def drop_resent_rows(people: DataFrame, table: Table, checkpoint_dir: str) -> None:
    """Append the first occurrence of each distinct record. The deduplication state never expires."""
    run_stateful_batches(
        get_first_seen_rows(people), table.append, checkpoint_dir, "update"
    )


def aggregate_quality_by_day(people: DataFrame) -> DataFrame:
    """Count late and invalid rows per delivery date in a batch or streaming DataFrame."""
    limits = USERS.limits
    failure_conditions = {
        "null_emails": isnull("email"),
        "long_emails": exceeds_length("email", limits["email"]),
        "long_names": any_of(
            exceeds_length(name, limits[name]) for name in ("first_name", "last_name")
        ),
    }
    daily_counts_df = people.groupBy("delivery_date").agg(
        count("*").alias("row_count"),
        count_if(is_late_arrival()).alias("late_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        count_if(any_of(failure_conditions.values())).alias("failed_rows"),
    )
    return daily_counts_df.withColumn("passed", col("failed_rows") == 0)


def track_quality(people: DataFrame, table: Table, checkpoint_dir: str) -> None:
    """Overwrite ``table`` with running :func:`aggregate_quality_by_day` totals. No watermark is set, so late files count."""
    run_stateful_batches(
        aggregate_quality_by_day(people), table.replace, checkpoint_dir, "complete"
    )
