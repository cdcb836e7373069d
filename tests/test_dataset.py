"""Test splitting dataset tables for parallel reads across all cores."""

from pyspark.sql.functions import col, sha2

from rollbook.scratch import materialize
from rollbook.sources.dataset import split_for_parallelism
from tests.helpers import collect_rows


def make_materialized_table(spark, n_rows, files):
    digest = sha2(col("id").cast("string"), 512).alias("digest")
    return materialize(
        spark.range(n_rows, numPartitions=files).select("id", digest), "table"
    )


def test_splits_single_small_file_and_preserves_rows(spark):
    df = make_materialized_table(spark, 12_000, files=1)
    split_df = split_for_parallelism(df)
    assert len(split_df.inputFiles()) >= min(2, spark.sparkContext.defaultParallelism)
    assert collect_rows(split_df) == collect_rows(df)


def test_does_not_split_tiny_or_multi_file_tables(spark):
    for df in (
        make_materialized_table(spark, 0, files=1),
        make_materialized_table(spark, 10, files=1),
        make_materialized_table(spark, 12_000, files=2),
    ):
        assert split_for_parallelism(df) is df
