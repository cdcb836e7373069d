"""Daily load job: check for input files, load them, validate freshness and archive the input."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, when

from rollbook.errors import InputChangedError, StaleDataError
from rollbook.functions.times import RUN_TIMESTAMP_FORMAT, timestamp_literal, utc_now
from rollbook.operators import admission
from rollbook.operators.constraints import (
    MALFORMED,
    TOO_LONG,
    trim_to_column_limits,
    with_violation,
)
from rollbook.operators.keys import skew_aware_join
from rollbook.operators.quality import (
    FRESHNESS_CHECK,
    unpivot_check_results,
    freshness_result,
)
from rollbook.operators.transform import with_username
from rollbook.plans.user_load import load_users
from rollbook.plans.writes import insert_records
from rollbook.reports.runs import has_status
from rollbook.schema import (
    BIGINT,
    CONTACT_COLUMNS,
    FAILED,
    METRICS,
    PLACE,
    QUALITY_RESULTS,
    QUARANTINE,
    SUCCESS,
    TASKS,
    USERS,
    Field,
    TableSpec,
    text_fields,
)
from rollbook.scratch import materialize
from rollbook.sources import files
from rollbook.sources.archive import (
    PART_BYTES,
    ArchivedFile,
    archive_snapshot,
    list_archive,
    build_part_manifest,
)
from rollbook.sources.csv import CsvOptions, read_people, read_records, spans_lines
from rollbook.sources.literal import create_local_df
from rollbook.sources.table import Store

log = logging.getLogger(__name__)

# Maps each input quality check to the quarantine outcomes that count as failures.
DELIVERY_CHECKS = {
    "well_formed": [MALFORMED],
    "email_not_null": ["null_email"],
    "within_limits": [TOO_LONG],
    "username_unique": [admission.USERNAME_EXISTS, admission.USERNAME_REPEATED],
    "email_unique": [admission.EMAIL_EXISTS, admission.EMAIL_REPEATED],
}

RUN_INPUTS = TableSpec(
    "run_inputs",
    "The files that each attempt at a daily load set out to read",
    (
        Field("batch", required=True, max_length=400),
        *text_fields("path", "name"),
        Field("size", BIGINT),
        Field("modified", BIGINT),
    ),
)


@dataclass(frozen=True)
class DailyLoad:
    """One run of the daily job, identified by ``dag_id`` and ``run_ts``.

    Every task attempt is recorded in the metrics table, and a failure ends the run. Rerunning with
    the same ``run_ts`` resumes at the first task without a recorded success. Writes use labels as
    idempotency keys, so retrying a partially completed task creates no duplicates.

    The input manifest is fixed once the run writes its first data row. Late-arriving files are
    neither loaded nor archived until the next run.
    """

    spark: SparkSession
    input_path: str
    store: Store
    archive_dir: str
    run_ts: datetime
    target: TableSpec = USERS
    dag_id: str = "users_daily"
    csv_options: CsvOptions = None

    @property
    def label(self) -> str:
        """The idempotency key for this run's writes, also used as its quarantine batch name."""
        return f"{self.dag_id}/{self.target.name}/{self.run_ts:{RUN_TIMESTAMP_FORMAT}}"

    def run(self) -> None:
        """Run the pending tasks, raising on the first failure.

        Raises ``InputChangedError`` if the run has finished and the input has files that it did not load.
        """
        task_fns = dict(
            zip(
                TASKS,
                (self.check_input, self.load, self.validate, self.archive),
                strict=True,
            )
        )
        metrics_table = self.store(METRICS)
        pending_tasks = [
            task
            for task in TASKS
            if metrics_table.rows_written(f"{self.label}/{task}") is None
        ]
        if not pending_tasks and set(self._present()) - set(self.inputs()):
            raise InputChangedError(
                f"{self.label} has loaded other files; give these a run time of their own"
            )
        if 0 < len(pending_tasks) < len(TASKS):
            log.info("%s: resuming at %s", self.label, pending_tasks[0])
            self._record_interruption(pending_tasks[0])
        for task in pending_tasks:
            self._attempt(task, task_fns[task])

    def inputs(self) -> list[files.FileEntry]:
        """Return the files in the manifest of the run's latest load attempt."""
        labels = self._listings()
        manifest_rows = (
            self.store(RUN_INPUTS).read_batch(labels[-1]).drop("batch").collect()
            if labels
            else []
        )
        return sorted(files.FileEntry(*row) for row in manifest_rows)

    def check_input(self) -> None:
        """Raise ``FileNotFoundError`` if there are no input files."""
        inputs = files.list_input(self.spark, self.input_path)
        log.info("%s: found %d input files", self.label, len(inputs))

    def load(self) -> int:
        """Insert new users, quarantine rejected rows and return the inserted row count."""
        inserted_count = self.store(self.target).rows_written(self.label)
        if inserted_count is not None:
            return inserted_count
        has_started = self.store(QUARANTINE).rows_written(self.label) is not None
        inputs = self._unchanged_inputs() if has_started else self._list_inputs()
        batch = read_people(self.spark, inputs, self.csv_options, with_username)
        return load_users(
            self.store, batch, col(PLACE), self.label, self.run_ts, self.target
        )

    def validate(self) -> None:
        """Record the input quality and freshness results. Raise ``StaleDataError`` if the freshness check fails."""
        users_table = self.store(self.target)
        rejected_df = self.store(QUARANTINE).read_batch(self.label)
        totals = rejected_df.agg(
            (F.count("*") + (users_table.rows_written(self.label) or 0)).alias("rows"),
            *(
                count_if(col("outcome").isin(outcomes)).alias(name)
                for name, outcomes in DELIVERY_CHECKS.items()
            ),
        )
        input_checks_df = unpivot_check_results(
            totals, "input", col("rows"), {name: col(name) for name in DELIVERY_CHECKS}
        )
        freshness_df = freshness_result(
            users_table.read(),
            self.target.name,
            self.run_ts.date(),
            users_table.row_count(),
        )
        checks = input_checks_df.unionByName(freshness_df).collect()

        is_fresh = any(
            check.passed for check in checks if check.check_name == FRESHNESS_CHECK
        )
        label = f"{self.label}/{'fresh' if is_fresh else 'stale'}"
        insert_records(
            self.store(QUALITY_RESULTS),
            [check.asDict() for check in checks],
            self.run_ts,
            label,
        )
        if not is_fresh:
            raise StaleDataError(
                f"No row of {self.target.name} was created on or after {self.run_ts.date()}"
            )

    def archive(self) -> None:
        """Archive a timestamped copy of each loaded file."""
        part_bytes = None if spans_lines(self.csv_options) else PART_BYTES
        archive_snapshot(
            self.spark,
            self._unchanged_inputs(),
            self.archive_dir,
            self.run_ts,
            part_bytes,
        )

    def _present(self) -> list[files.FileEntry]:
        return [
            entry
            for entry in files.list_entries(self.spark, self.input_path)
            if not entry.is_folder
        ]

    def _listings(self) -> list[str]:
        table = self.store(RUN_INPUTS)
        labels = (f"{self.label}/{attempt}" for attempt in count())
        return list(takewhile(table.rows_written, labels))

    def _list_inputs(self) -> list[files.FileEntry]:
        inputs = files.list_input(self.spark, self.input_path)
        label = f"{self.label}/{len(self._listings())}"
        manifest_rows = [
            (label, entry.path, entry.name, entry.size, entry.modified)
            for entry in inputs
        ]
        self.store(RUN_INPUTS).append(
            create_local_df(self.spark, manifest_rows, RUN_INPUTS.schema).coalesce(1),
            label,
        )
        return inputs

    def _unchanged_inputs(self) -> list[files.FileEntry]:
        inputs = self.inputs()
        if changed_files := sorted(
            entry.name for entry in set(inputs) - set(self._present())
        ):
            raise InputChangedError(
                f"{', '.join(changed_files)} changed or went missing after {self.label} began to load"
            )
        return inputs

    def _attempt(self, task: str, task_fn: Callable[[], int | None]) -> None:
        start_time = time.monotonic()
        try:
            record_count = task_fn()
        except Exception as error:
            self._record(
                task,
                FAILED,
                time.monotonic() - start_time,
                error=f"{type(error).__name__}: {error}",
            )
            raise
        self._record(task, SUCCESS, time.monotonic() - start_time, record_count)

    def _record_interruption(self, task: str) -> None:
        """Record a failure for ``task`` if none exists, since a killed process cannot record its own."""
        is_current_run = (col("dag_id") == self.dag_id) & (
            col("execution_date") == timestamp_literal(self.run_ts)
        )
        if (
            self.store(METRICS)
            .read()
            .where(is_current_run & has_status(task, FAILED))
            .isEmpty()
        ):
            self._record(task, FAILED, error="The attempt ended without a result")

    def _record(
        self,
        task: str,
        status: str,
        elapsed_seconds: float | None = None,
        record_count: int | None = None,
        error: str | None = None,
    ) -> None:
        attempt = {
            "dag_id": self.dag_id,
            "task_id": task,
            "execution_date": self.run_ts,
            "records_processed": record_count,
            "execution_time_seconds": (
                None if elapsed_seconds is None else Decimal(f"{elapsed_seconds:.3f}")
            ),
            "status": status,
            "error_message": error,
        }
        label = f"{self.label}/{task}" if status == SUCCESS else None
        insert_records(self.store(METRICS), [attempt], utc_now(), label)
        log.info("%s: %s ended with %s", self.label, task, status)


def audit_run(job: DailyLoad) -> DataFrame:
    """Return the ``inserted`` and ``archived_rows`` counts for each input file of a run.

    Counts are recomputed independently of the run's metrics. Archived parts are parsed in place, and a valid row
    counts as inserted if it is not quarantined and its username exists in the target. Raises ``FileNotFoundError``
    if a file is missing from the archive, unless the run recorded a failed freshness check.
    """
    spark = job.spark
    inputs = set(job.inputs())
    quality_table = job.store(QUALITY_RESULTS)
    archived_files = [
        file
        for file in list_archive(spark, job.archive_dir, job.run_ts)
        if file.source in inputs
    ]
    was_stale = quality_table.rows_written(
        f"{job.label}/stale"
    ) and not quality_table.rows_written(f"{job.label}/fresh")
    if not inputs or (len(archived_files) < len(inputs) and not was_stale):
        raise FileNotFoundError(f"{job.archive_dir} lacks input of {job.label}")

    columns = ["file_name", *CONTACT_COLUMNS]
    rejected_df = (
        job.store(QUARANTINE)
        .read_batch(job.label)
        .select(*columns, lit(-1).alias("sign"))
    )
    signed_df = with_username(
        _read_archived_records(job, archived_files)
        .select(*columns, lit(1).alias("sign"))
        .union(rejected_df)
    )
    valid_username = when(isnull("fault"), col("username")).alias("username")
    record_counts = trim_to_column_limits(
        with_violation(signed_df, USERS), USERS
    ).groupBy("file_name", valid_username)
    record_counts = record_counts.agg(
        count_if(col("sign") > 0).alias("records"), F.sum("sign").alias("not_refused")
    )
    record_counts = materialize(record_counts, "balances")

    inserted_df = record_counts.where(col("not_refused") > 0).join(
        job.store(job.target).read(), "username", "left_semi"
    )
    inserted_df = inserted_df.select("file_name", "not_refused")
    input_files_df = create_local_df(
        spark,
        [(entry.name, 0, 0) for entry in inputs],
        "file_name string, records long, not_refused long",
    )
    combined_df = input_files_df.unionByName(inserted_df, True).unionByName(
        record_counts.select("file_name", "records"), True
    )
    data_row_count = greatest(F.sum("records") - 1, lit(0))
    return combined_df.groupBy("file_name").agg(
        F.sum("not_refused").alias("inserted"), data_row_count.alias("archived_rows")
    )


def _read_archived_records(
    job: DailyLoad, archived_files: Sequence[ArchivedFile]
) -> DataFrame:
    """Read all archived records with their ``file_name``. Each file's header is included as a malformed record."""
    part_manifest = build_part_manifest(job.spark, archived_files)
    header_path = next(
        (file.parts[0] for file in archived_files if file.source.size), None
    )
    if header_path is None:
        return create_local_df(job.spark, [], QUARANTINE.schema)
    part_paths = [part for file in archived_files for part in file.parts]
    records = read_records(
        job.spark, part_paths, header_path, job.csv_options, skip_headers=False
    )
    return skew_aware_join(records.drop("file_name"), part_manifest, ["path"], "inner")
