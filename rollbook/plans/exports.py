"""Exports of the users table for downstream systems."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    substring_index,
    when,
)

from rollbook.functions.times import timestamp_literal
from rollbook.operators.quality import filter_created_since
from rollbook.schema import BIGINT, INT, TIME, USERS, Field, TableSpec, text_fields
from rollbook.sources.parquet_table import ParquetTable

UNKNOWN_MONTH = "unknown"

CHANGED_USERS = TableSpec(
    "changed_users",
    "The users that each export run found changed since the run before",
    (
        Field("id", BIGINT),
        Field("run_no", INT),
        *text_fields("username", "email"),
        Field("changed_at", TIME),
    ),
)
USERS_BY_MONTH = TableSpec(
    "users_by_month",
    "All users, in one folder per month of creation",
    (
        *(Field(field.name, field.type) for field in USERS.fields),
        Field("created_month"),
    ),
    partition_by="created_month",
)


def export_changes(users: DataFrame, export_dir: str, cutoff: datetime) -> int:
    """Incrementally export users changed from the last watermark up to ``cutoff`` (exclusive) and return the count.

    The first run also includes users with no timestamps. The watermark is stored as the write's label, so it
    is committed atomically with the rows: a failed run does not advance it, and reruns are idempotent.
    """
    export_table = ParquetTable(users.sparkSession, export_dir, CHANGED_USERS)
    watermarks = [datetime.fromisoformat(label) for label in export_table.labels]
    if watermarks and cutoff <= watermarks[-1]:
        return 0

    def in_export_interval(column: str) -> Column:
        before_cutoff = col(column) < timestamp_literal(cutoff)
        return (
            before_cutoff & (col(column) >= timestamp_literal(watermarks[-1]))
            if watermarks
            else before_cutoff
        )

    # Filter directly on the source columns to allow predicate pushdown.
    created_filter = (
        in_export_interval("created_at")
        if watermarks
        else in_export_interval("created_at") | isnull("created_at")
    )
    changed_users = users.where(
        in_export_interval("updated_at") | (isnull("updated_at") & created_filter)
    )
    metadata_cols = {
        "run_no": lit(len(watermarks) + 1),
        "changed_at": coalesce("updated_at", "created_at"),
    }
    return export_table.append(
        changed_users.withColumns(metadata_cols), cutoff.isoformat()
    )


def read_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all rows written by :func:`export_changes`."""
    return ParquetTable(spark, export_dir, CHANGED_USERS).read()


def export_by_month(
    users: DataFrame, export_dir: str, months: Collection[str] | None = None
) -> None:
    """Export users partitioned by creation month, overwriting the whole export or only the ``months`` partitions.

    Overwritten partitions that no longer have any users, such as after a purge, are dropped.
    """
    created_month = coalesce(
        substring_index(col("created_at").cast("string"), "-", 2), lit(UNKNOWN_MONTH)
    )
    export_table = ParquetTable(users.sparkSession, export_dir, USERS_BY_MONTH)
    if months is None:
        export_table.replace(users.withColumn("created_month", created_month))
    else:
        export_table.replace_partitions(
            users.withColumn("created_month", created_month), months
        )


def read_by_month(
    spark: SparkSession, export_dir: str, since: date | None = None
) -> DataFrame:
    """Read all exported users, or only those created on or after ``since``, pruning earlier partitions."""
    export_table = ParquetTable(spark, export_dir, USERS_BY_MONTH)
    if since is None:
        return export_table.read()
    months = [
        month
        for month in export_table.partitions
        if month != UNKNOWN_MONTH and month >= f"{since:%Y-%m}"
    ]
    return filter_created_since(export_table.read_partitions(months), since)


def monthly_growth(exported_users: DataFrame) -> DataFrame:
    """Return user counts, the id range and the running total for each creation month."""
    is_known_month = col("created_month") != UNKNOWN_MONTH
    monthly_stats = exported_users.groupBy("created_month").agg(
        count("*").alias("user_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        count_if(col("updated_at") > col("created_at")).alias("updated_count"),
    )
    running_total = F.sum("user_count").over(
        Window.partitionBy(is_known_month).orderBy("created_month")
    )
    return monthly_stats.withColumn("users_so_far", when(is_known_month, running_total))
