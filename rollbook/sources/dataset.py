"""Read and write datasets: directories of Parquet extracts of the feed, the store and the audit tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.operators.keys import estimate_size_bytes
from rollbook.schema import (
    METRICS,
    QUALITY_RESULTS,
    USERS,
    USERS_TRANSFORMED,
    TableSpec,
)
from rollbook.scratch import materialize, scratch_path
from rollbook.sources import files
from rollbook.sources.parquet_table import FolderStore

SCHEMAS: dict[str, StructType | str] = {
    "input_files": "file_name string, delivery_date date, arrived_at timestamp_ntz",
    "people_raw": (
        "row_id bigint, file_name string, delivery_date date, arrived_at timestamp_ntz, "
        "first_name string, last_name string, email string, phone string, address string"
    ),
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "users": USERS.schema,
    "users_narrow": (
        "id bigint, username string, email string, first_name string, last_name string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "users_transformed": USERS_TRANSFORMED.schema,
    "user_updates": (
        "change_id bigint, user_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        "column_name string, new_value string"
    ),
    "reviewed_pairs": (
        "pair_id bigint, left_row_id bigint, right_row_id bigint, same_person boolean, reviewed_at timestamp_ntz"
    ),
    "etl_metrics": METRICS.schema,
    "data_quality_results": QUALITY_RESULTS.schema,
}

# The default size of a Parquet row group, which cannot be split across tasks, and the minimum bytes per task.
_ROW_GROUP_BYTES = 128 << 20
_PART_BYTES = 512 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_get_table_path(data_dir, name))


def split_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small single-file table ahead of compute-heavy transformations.

    A single small file would leave all but one core idle, so it is materialized as multiple files.
    Any other table is returned unchanged.
    """
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _PART_BYTES
    )
    if num_partitions < 2 or size_bytes > _ROW_GROUP_BYTES or len(df.inputFiles()) != 1:
        return df
    return materialize(df.repartition(num_partitions), "spread")


def write_dataset(
    spark: SparkSession, tables: Mapping[str, DataFrame], data_dir: str
) -> None:
    """Atomically write ``tables``, keyed by name, as a new dataset."""
    with files.published_folder(spark, data_dir) as staging_dir:
        for name, df in tables.items():
            df.write.parquet(_get_table_path(staging_dir, name))


def create_scratch_store(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> FolderStore:
    """Create a scratch store seeded from the dataset's tables, so a job can run without modifying them."""
    store = FolderStore(spark, scratch_path(spark, "store"))
    for spec in specs:
        store(spec).adopt(_get_table_path(data_dir, spec.name))
    return store


def _get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
