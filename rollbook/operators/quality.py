"""Data quality checks for freshness and table constraints, aggregated to one result per check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from rollbook.functions.times import timestamp_literal
from rollbook.functions.values import exceeds_length
from rollbook.operators.constraints import unique_violations
from rollbook.schema import TableSpec

FRESHNESS_CHECK = "has_data"


def filter_created_since(
    df: DataFrame, start_date: date, timestamp_col: str = "created_at"
) -> DataFrame:
    """Return rows created on or after ``start_date``. The predicate is pushed down to the scan."""
    return df.where(col(timestamp_col) >= timestamp_literal(start_date))


def freshness_check(
    df: DataFrame, as_of_dates: Sequence[date], timestamp_col: str = "created_at"
) -> DataFrame:
    """Check in a single pass whether any rows exist on or after each of ``as_of_dates``, reported as ``as_of``."""
    count_exprs = [
        struct(
            lit(as_of).alias("as_of"),
            count_if(col(timestamp_col) >= timestamp_literal(as_of)).alias(
                "fresh_rows"
            ),
        )
        for as_of in as_of_dates
    ]
    latest_col = f"latest_{timestamp_col}"
    return (
        df.agg(
            array(*count_exprs).alias("counts"), F.max(timestamp_col).alias(latest_col)
        )
        .select(inline("counts"), latest_col)
        .select(
            "as_of",
            "fresh_rows",
            (col("fresh_rows") > 0).cast("int").alias("has_data"),
            latest_col,
        )
    )


def freshness_result(
    df: DataFrame, table_name: str, as_of: date, row_count: int | Column
) -> DataFrame:
    """Return the freshness check for a table of ``row_count`` rows as a quality result row.

    The date predicate is pushed down to the scan or database, and one fresh row is enough to pass.
    """
    result_df = (
        filter_created_since(df, as_of).limit(1).agg((F.count("*") > 0).alias("passed"))
    )
    return result_df.select(
        lit(table_name).alias("table_name"),
        lit(FRESHNESS_CHECK).alias("check_name"),
        "passed",
        lit(row_count).cast("bigint").alias("records_checked"),
        lit(None).cast("bigint").alias("records_failed"),
    )


def unpivot_check_results(
    totals: DataFrame,
    table_name: str,
    checked_count: Column,
    failure_counts: Mapping[str, Column],
) -> DataFrame:
    """Unpivot the single row of ``totals`` into one quality result row per check in ``failure_counts``."""
    results = [
        struct(
            lit(name).alias("check_name"),
            (count == 0).alias("passed"),
            checked_count.alias("records_checked"),
            count.alias("records_failed"),
        )
        for name, count in failure_counts.items()
    ]
    return totals.select(lit(table_name).alias("table_name"), inline(array(*results)))


def build_quality_report(
    batch: DataFrame, batch_name: str, target: DataFrame, spec: TableSpec, as_of: date
) -> DataFrame:
    """Check the batch against the constraints in ``spec`` and the target for freshness, with one row per check."""
    batch_spec = spec.only(batch.columns)
    row_checks = {f"{name}_not_null": isnull(name) for name in batch_spec.required}
    row_checks |= {
        f"{name}_length": exceeds_length(name, limit)
        for name, limit in batch_spec.limits.items()
    }
    failure_counts = [
        count_if(is_violation).alias(name) for name, is_violation in row_checks.items()
    ]
    row_totals = batch.agg(F.count("*").alias("rows"), *failure_counts)

    # The first row with a given key passes, unless that key already exists in the target.
    duplicate_count = col("batch_rows") - isnull("existing_id").cast("int")
    key_totals = unique_violations(batch, target, spec).agg(
        *(
            F.sum(when(col("key_name") == key, duplicate_count)).alias(f"{key}_unique")
            for key in spec.unique_keys
        )
    )

    combined_df = row_totals.unionByName(key_totals, allowMissingColumns=True)
    totals = combined_df.agg(
        *(zeroifnull(F.max(name)).alias(name) for name in combined_df.columns)
    )
    results = unpivot_check_results(
        totals,
        batch_name,
        col("rows"),
        {name: col(name) for name in combined_df.columns[1:]},
    )
    return results.unionByName(
        freshness_result(target, spec.name, as_of, target.agg(F.count("*")).scalar())
    )
