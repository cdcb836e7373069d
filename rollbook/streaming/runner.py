"""Helpers for running checkpointed streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook.scratch import materialize, scratch_scope
from rollbook.sources import files
from rollbook.sources.dataset import SCHEMAS

BatchWriter = Callable[[DataFrame, str], object]

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 256 << 30


def stream_extracts(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of the dataset table ``table_name``."""
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.schema(SCHEMAS[table_name]).parquet(files.escape_glob(input_dir))


def stream_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the ``path`` of each non-empty file that lands in ``input_dir``, without opening the file."""
    reader = spark.readStream.format("binaryFile").options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge="36500d"
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.schema(schema).load(files.escape_glob(input_dir)).select("path")


def run_available_batches(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the checkpoint, then stop.

    Each micro-batch is passed to ``write_batch`` with a unique label that is stable across replays. The label
    includes the checkpoint's query ID because batch IDs restart at 0 with every new checkpoint. Scratch
    space is released after each batch is written.
    """

    def write_labelled_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(stream_df.sparkSession, f"{checkpoint_dir}/metadata")
        )["id"]
        with scratch_scope(stream_df.sparkSession):
            write_batch(batch_df, f"stream/{query_id}/{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_labelled_batch
    )
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def run_stateful_batches(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    output_mode: str,
) -> None:
    """Run a stateful streaming query with :func:`run_available_batches`.

    Spark commits a batch's state only when the batch is evaluated. Each batch is therefore materialized exactly
    once, whether ``write_batch`` then reads it twice or skips it on a replay.
    """

    def write_materialized_batch(batch_df: DataFrame, batch_label: str) -> None:
        write_batch(materialize(batch_df, "stream-batch"), batch_label)

    run_available_batches(
        stream_df, write_materialized_batch, checkpoint_dir, output_mode
    )
