"""Load third-party CSV files with varying layouts into users and report the outcome of every line."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rollbook.operators import admission, csv_lines
from rollbook.operators.constraints import trim_to_column_limits
from rollbook.operators.transform import with_username
from rollbook.plans.writes import reconcile_row_counts, make_files_label, insert_rows
from rollbook.schema import (
    BIGINT,
    CONTACT_COLUMNS,
    USERS,
    Field,
    TableSpec,
    text_fields,
)
from rollbook.scratch import materialize_with_count
from rollbook.sources import files
from rollbook.sources.csv import read_lines
from rollbook.sources.table import Store

log = logging.getLogger(__name__)

REJECTED_LINES = TableSpec(
    "refused_lines",
    "Lines of senders' files that did not become users, as they were sent, with the reason",
    (
        Field("batch", required=True, max_length=400),
        Field("file_name"),
        Field("line_no", BIGINT),
        *text_fields("line_text", "outcome"),
    ),
)

_LINE_KEY = ["file_name", "line_no"]


def load_sender_files(
    spark: SparkSession, input_path: str, store: Store, run_ts: datetime
) -> DataFrame:
    """Insert new users in file name and line order, and write all rejected lines to ``refused_lines``.

    Returns each data line's ``outcome``: the first match among ``missing_columns``, ``malformed``, ``invalid``,
    ``username_taken``, ``email_taken`` and ``inserted``. Inserted lines also include the stored ``username``, ``email``
    and ``id``. Reloading the same files adds no users. Raises ``FileNotFoundError`` if there is no input.
    """
    input_files = files.list_input(spark, input_path)
    users = store(USERS)
    label = make_files_label("senders", run_ts, input_files)
    lines = read_lines(spark, input_files)
    parsed = csv_lines.parse_strictly(
        lines, csv_lines.extract_file_headers(lines), CONTACT_COLUMNS
    )
    batch, lines_read = materialize_with_count(with_username(parsed), "lines")

    if users.rows_written(label) is None:
        classified = admission.insert_if_absent(users.read(), batch, struct(*_LINE_KEY))
        outcome = coalesce(
            "unreadable",
            when(
                col("outcome").isin(
                    admission.USERNAME_EXISTS, admission.USERNAME_REPEATED
                ),
                "username_taken",
            ),
            when(
                col("outcome").isin(admission.EMAIL_EXISTS, admission.EMAIL_REPEATED),
                "email_taken",
            ),
            lit("invalid"),
        )
        rejected = classified.rejected().withColumns(
            {"outcome": outcome, "batch": lit(label)}
        )
        rejected_count = store(REJECTED_LINES).append(rejected, label)
        reconcile_row_counts(
            label, lines_read, classified.rows_accepted, rejected_count
        )
        inserted_count = insert_rows(
            users, classified.accepted, ["position"], run_ts, label
        )
        log.info(
            "%s: read %d lines, inserted %d, refused %d",
            label,
            lines_read,
            inserted_count,
            rejected_count,
        )

    quarantined = store(REJECTED_LINES).read_batch(label).select(*_LINE_KEY, "outcome")
    inserted = trim_to_column_limits(batch.select(*_LINE_KEY, "username"), USERS).join(
        quarantined, _LINE_KEY, "left_anti"
    )
    inserted = inserted.join(users.read(), "username").withColumn(
        "outcome", lit(admission.INSERTED)
    )
    return inserted.select(
        *_LINE_KEY, "outcome", "username", "email", "id"
    ).unionByName(quarantined, allowMissingColumns=True)
