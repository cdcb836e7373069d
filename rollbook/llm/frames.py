"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rollbook.llm.arrays import slice_text_batches
from rollbook.scratch import materialize_with_metrics

# Annotations up to this measured size are broadcast; larger ones use a sort-merge join, which shuffles the texts.
BROADCAST_BYTES = 32 << 20

# Names of the columns returned by :func:`row_key`.
ROW_KEY = ["id", "tag"]

_BUCKETS_PER_STRIPE = 1 << 12
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def encode_utf8(text: Column | str) -> Column:
    """Encode a column as UTF-8 bytes, aliased to ``text``. Nulls are treated as empty strings."""
    return coalesce(text, lit("")).cast("binary").alias("text")


def row_key(id_col: str, *content_cols: str) -> list[Column]:
    """Build a non-null, two-column key that distinguishes rows even if an id is null or reused for different content."""
    return [
        coalesce(col(id_col).cast("long"), xxhash64(*content_cols)).alias("id"),
        F.hash(*content_cols).alias("tag"),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if lambdas in ``body`` read it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def map_texts(
    texts_df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to text rows with a smaller default Arrow batch size.

    Spark's default 64 MB batch is buffered several times during transfer to each worker, so this sets the
    session's batch size to 4 MB unless it is already configured.
    """
    conf = texts_df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return texts_df.mapInArrow(func, schema)


def join_annotations(
    texts_df: DataFrame,
    annotations_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join wide text rows to narrow annotations, broadcasting small annotations to avoid shuffling the texts.

    The annotations are materialized once, and their JSON-serialized size is measured during the write.
    """
    size_bytes = zeroifnull(
        F.sum(octet_length(to_json(struct(*annotations_df.columns))))
    )
    materialized_df, metrics = materialize_with_metrics(
        annotations_df, "findings", size=size_bytes
    )
    return texts_df.join(
        materialized_df.hint(
            "broadcast" if metrics["size"] <= BROADCAST_BYTES else "merge"
        ),
        list(join_keys),
        how,
    )


def drop_rows_by_key(
    docs: DataFrame, drop_keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`row_key` appears in ``drop_keys_df``, preserving all columns."""
    keyed_df = docs.select(*row_key(id_col, text_col), struct("*").alias("row"))
    return join_annotations(
        keyed_df, drop_keys_df.select(*ROW_KEY), ROW_KEY, "left_anti"
    ).select("row.*")


def count_hash_buckets(
    texts_df: DataFrame,
    bucket_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each bucket index across all rows of ``texts_df``.

    Each task computes partial counts, which are then summed across the cluster by stripe (a contiguous range
    of buckets). The driver collects at most ``num_buckets`` counts, regardless of corpus size.
    """

    def serialize_stripes(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if stripes:
            yield pa.record_batch(
                {
                    "first": list(stripes),
                    "counts": [stripe.tobytes() for stripe in stripes.values()],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.uint32)
        for batch in slice_text_batches(batches):
            np.add.at(counts, bucket_fn(batch), np.uint32(1))
        stripes = (
            (start, counts[start : start + _BUCKETS_PER_STRIPE])
            for start in range(0, num_buckets, _BUCKETS_PER_STRIPE)
        )
        yield from serialize_stripes(
            {start: stripe for start, stripe in stripes if stripe.any()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(batch["first"].to_pylist(), batch["counts"]):
                sums[start] = sums.get(start, np.int64(0)) + np.frombuffer(
                    counts.as_buffer(), np.uint32
                )
        yield from serialize_stripes(sums)

    schema = "first bigint, counts binary"
    merged = (
        map_texts(texts_df, count_partition, schema)
        .repartition("first")
        .mapInArrow(merge_counts, schema)
        .toArrow()
    )
    totals = np.zeros(num_buckets, np.int64)
    for start, counts in zip(merged["first"].to_pylist(), merged["counts"]):
        totals[start : start + _BUCKETS_PER_STRIPE] = np.frombuffer(
            counts.as_buffer(), np.int64
        )
    return totals
