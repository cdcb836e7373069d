"""Aggregations and joins on skewed keys, where one key may account for a large share of all rows.

Skew is common in feeds: placeholder names, shared mailboxes, one very large file.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rollbook.scratch import materialize
from rollbook.sources.literal import create_local_df

# A key is hot if its row count exceeds the average rows per shuffle partition divided by this factor.
_HOT_KEY_FACTOR = 4
_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 16
_SALT = "_salt"
# Operators that make a query plan too expensive to recompute.
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Window|Repartition|MapIn|FlatMap)", re.MULTILINE
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the smallest ``order_by`` for each key. Each task shuffles only one row per key."""
    return _deduplicate_by_key(df, keys, min_by(_non_key_struct(df, keys), order_by))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the largest ``order_by`` for each key. Each task shuffles only one row per key."""
    return _deduplicate_by_key(df, keys, max_by(_non_key_struct(df, keys), order_by))


def distinct_keys_with_flag(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Return the distinct values of ``key`` with ``flag_col`` set to true, to mark matches in an outer join."""
    return df.select(key).distinct().withColumn(flag_col, lit(True))


def unpivot_keys(
    df: DataFrame, keys: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Unpivot several key columns to ``key_name`` and ``key_value`` so they can share a single shuffle.

    Nulls are dropped because they never conflict.
    """
    pairs = array(
        *(
            struct(lit(key).alias("key_name"), col(key).alias("key_value"))
            for key in keys
        )
    )
    return df.select(*passthrough_cols, inline(pairs)).where(
        col("key_value").isNotNull()
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, without sending a hot key to a single task.

    If ``lookup_df`` is within Spark's broadcast threshold, it is broadcast. Otherwise hot keys are salted, and
    only their rows in ``lookup_df`` are replicated. The salt is a hash of the whole row, so collapse exact
    duplicates first. Hot keys are detected from ``counts``, which holds each key's row ``count``, either exact or
    from :func:`sample_key_counts`. If it is omitted, ``df`` is sampled, and is materialized first unless it is a
    simple scan, so no join or aggregation runs twice. Hot key detection never affects the result.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if is_broadcastable(df):
        return df.join(lookup_df, list(keys), how)
    if counts is None and _EXPENSIVE_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().optimizedPlan().toString()
    ):
        df = materialize(df, "lookup")
    key_hash = xxhash64(*keys)
    salt_counts = _compute_salt_counts(
        sample_key_counts(df) if counts is None else counts, key_hash
    )
    if not salt_counts:
        return df.join(lookup_df, list(keys), how)
    hot_keys = broadcast(
        create_local_df(
            df.sparkSession, salt_counts.items(), "_hot_hash bigint, _salts int"
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == col("_hot_hash"), "left")
            .withColumn(_SALT, salt)
            .drop(*hot_keys.columns)
        )

    salted_df = add_salt(df, pmod(F.hash(*df.columns), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, each with its ``count``, materialized to scratch storage."""
    return materialize(df.groupBy(*keys).count().where(col("count") > 1), "repeated")


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that are safe to shuffle by ``keys`` and rows with hot keys.

    Hot keys are detected from ``counts`` as in :func:`skew_aware_join`. There are few enough to broadcast one row each.
    """
    key_hash = xxhash64(*keys)
    is_hot = key_hash.isin(list(_compute_salt_counts(counts, key_hash)))
    return df.where(~is_hot), df.where(is_hot)


def prefilter_by_batch_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``target`` to the rows whose ``key`` is in ``batch``, using a broadcast semi join.

    A daily batch is tiny compared with the target table, so the table is only scanned and very little of it is
    shuffled for the next join. ``target`` is returned unfiltered if it is broadcastable or the batch keys are not.
    """
    batch_keys = batch.select(key)
    if is_broadcastable(target.select(key)) or not is_broadcastable(batch_keys):
        return target
    return target.join(broadcast(batch_keys), key, "left_semi").select(*target.columns)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which tends to be too high after filters and joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def sample_key_counts(df: DataFrame) -> DataFrame:
    """Return a sample of ``df`` for use as the ``counts`` argument of :func:`skew_aware_join`."""
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / (estimate_size_bytes(df) + 1))
    )
    return df.sample(fraction, seed=0).withColumn("count", lit(1))


def _compute_salt_counts(counts: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to its salt count. There are fewer than ``_HOT_KEY_FACTOR`` hot keys per partition."""
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_totals = (
        counts.select(key_hash.alias("key"), "count")
        .rollup("key")
        .agg(F.sum("count").alias("rows"))
    )
    top_key_counts = dict(
        key_totals.orderBy(desc("rows"), "key").take(
            _HOT_KEY_FACTOR * num_partitions + 1
        )
    )
    rows_per_partition = top_key_counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(_SALTS_PER_PARTITION * row_count / rows_per_partition)
        for key, row_count in top_key_counts.items()
        if row_count > max(1, rows_per_partition / _HOT_KEY_FACTOR)
    }


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
