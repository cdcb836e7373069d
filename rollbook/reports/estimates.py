"""Single-pass statistics for large feeds, using fixed-size sketches and histograms to minimize shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.functions.values import stored_length
from rollbook.sources.literal import create_local_df

# Pre-merge per-partition sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_distinct_keys_by_day(
    batch_df: DataFrame, keys: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct counts for each key column.

    Builds a HyperLogLog sketch with ``2 ** precision`` buckets per delivery date (0.8% error by default)
    and merges them for the cumulative count. Values are hashed first because the sketch ignores empty strings.
    """
    sketches = [
        hll_sketch_agg(when(isnotnull(key), xxhash64(key)), precision).alias(key)
        for key in keys
    ]
    running_window = Window.orderBy("delivery_date")
    return (
        batch_df.groupBy("delivery_date")
        .agg(count("*").alias("row_count"), *sketches)
        .select(
            "delivery_date",
            "row_count",
            *(hll_sketch_estimate(key).alias(f"{key}s") for key in keys),
            *(
                hll_sketch_estimate(hll_union_agg(key).over(running_window)).alias(
                    f"{key}s_so_far"
                )
                for key in keys
            ),
        )
    )


def estimate_hot_keys(
    batch_df: DataFrame, keys: Sequence[str], min_fraction: float = 0.003
) -> DataFrame:
    """Return key values estimated to occur in at least ``min_fraction`` of rows, with their estimated counts.

    A frequent-items sketch with n counters has an error of at most 3.5/n of the row count; n is chosen to
    keep that error within a tenth of ``min_fraction``.
    """
    num_counters = lit(math.ceil(35 / min_fraction))
    top_k = lit(math.ceil(2 / min_fraction))
    sketches = [
        call_function("approx_top_k_accumulate", col(key), num_counters).alias(key)
        for key in keys
    ]
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        batch_df.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(keys), "key_name", "sketch")
        .groupBy("key_name")
        .agg(F.sum("rows").alias("total_rows"), top_items.alias("top"))
        .select(
            "key_name", inline("top").alias("key_value", "estimated_rows"), "total_rows"
        )
        .where(
            col("key_value").isNotNull()
            & (col("estimated_rows") >= min_fraction * col("total_rows"))
        )
    )


def compute_length_quantiles(
    batch_df: DataFrame,
    limits: Mapping[str, int],
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute string length quantiles for each column in ``limits``, alongside its length limit.

    Lengths have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram_df = (
        batch_df.select(*(stored_length(name).alias(name) for name in limits))
        .unpivot([], list(limits), "column_name", "length")
        .groupBy("column_name", "length")
        .agg(count("length").alias("values"))
    )
    limits_df = create_local_df(
        batch_df.sparkSession, limits.items(), "column_name string, max_length int"
    )
    column_window = Window.partitionBy("column_name")
    reaches_quantile = col("values_so_far") * 1000 >= col("value_count") * col(
        "permille"
    )
    return (
        limits_df.join(histogram_df, "column_name", "left")
        .withColumn("value_count", zeroifnull(F.sum("values").over(column_window)))
        .withColumn(
            "values_so_far", F.sum("values").over(column_window.orderBy("length"))
        )
        .withColumn("permille", explode(lit(list(permilles))))
        .groupBy("column_name", "permille", "value_count", "max_length")
        .agg(F.min(when(reaches_quantile, col("length"))).alias("estimated_length"))
        .select(
            "column_name", "permille", "value_count", "estimated_length", "max_length"
        )
    )
