"""Strict, all-or-nothing load into users: reject a whole file if any line is malformed or violates a constraint."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from rollbook.operators.admission import whole_files
from rollbook.operators.constraints import trim_to_column_limits
from rollbook.operators.keys import skew_aware_join
from rollbook.operators.transform import with_username
from rollbook.plans.writes import insert_rows
from rollbook.schema import PLACE
from rollbook.scratch import materialize_with_metrics
from rollbook.sources.csv import CsvOptions, read_people
from rollbook.sources.table import Table

log = logging.getLogger(__name__)


def append_strict(
    users: Table, input_path: str, run_ts: datetime, csv_options: CsvOptions = None
) -> DataFrame:
    """Load a file, or each file in a directory as if in a separate run, and report on every file that has rows.

    The report contains ``rows_read``, ``rows_written``, ``exit_code`` (1 if rejected), ``users_after`` and
    ``error``. All files are validated together, so a directory takes one pass rather than one per file.
    """
    batch = with_username(read_people(users.spark, input_path, csv_options))
    is_accepted = col("error").isNull()
    # This unpartitioned window only processes one row per file.
    users_after = users.row_count() + F.sum("rows_written").over(
        Window.orderBy("first_row")
    )
    report, metrics = materialize_with_metrics(
        whole_files(users.read(), batch)
        .withColumn("rows_written", when(is_accepted, col("rows_read")).otherwise(0))
        .withColumns(
            {"exit_code": (~is_accepted).cast("int"), "users_after": users_after}
        ),
        "file-report",
        rows_read=zeroifnull(F.sum("rows_read")),
    )
    log.info("Read %d rows from %s", metrics["rows_read"], input_path)
    for rejected_file in (
        report.where(~is_accepted).select("file_name", "error").toLocalIterator()
    ):
        log.error("Refused %s: %s", rejected_file.file_name, rejected_file.error)

    accepted = skew_aware_join(
        batch,
        report.where(is_accepted).select("file_name", "first_row"),
        ["file_name"],
        "inner",
    )
    rows_written = insert_rows(
        users, trim_to_column_limits(accepted, users.spec), ["first_row", PLACE], run_ts
    )
    log.info("Appended %d rows to %s", rows_written, users.spec.name)
    return report.select(
        "file_name", "rows_read", "rows_written", "exit_code", "users_after", "error"
    )
