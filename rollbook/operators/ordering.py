"""Row numbering and window functions that avoid moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from rollbook.operators.keys import skew_aware_join
from rollbook.scratch import materialize

_SLICE = "_slice"


def number_rows(
    df: DataFrame,
    output_col: str,
    block_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers to already sorted rows without shuffling them.

    ``within`` and ``block_cols`` together identify a sorted block of rows in a single partition, such as
    a file split. Numbering is ordered by ``block_cols`` and restarts for each value of ``within``. The
    rows are materialized so that task retries cannot renumber them.
    """
    indexed_df = materialize(
        df.withColumn("_serial", monotonically_increasing_id()), "numbered"
    )
    block_keys = [*within, *block_cols]
    block_stats = indexed_df.groupBy(*block_keys).agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    # The window input is small: one row per block, or roughly one per write task.
    running_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy(*block_cols)
    )
    offsets = materialize(
        block_stats.select(*block_keys, (running_count - col("_last")).alias("_shift")),
        "block-offsets",
    )
    return skew_aware_join(indexed_df, offsets, block_keys).select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def assign_ids(
    df: DataFrame, start: Column | int, order_by: Sequence[str], output_col: str = "id"
) -> DataFrame:
    """Assign consecutive ids from ``start + 1``, ordered by ``order_by``."""
    sorted_df = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    return (
        number_rows(sorted_df, output_col, [_SLICE])
        .withColumn(output_col, col(output_col) + start)
        .drop(_SLICE)
    )


class GroupWindowFunction(NamedTuple):
    """A two-phase window function: compute each partition's carry-over from the others, then each row's result."""

    carried: Callable[[Column, WindowSpec], Column]
    result: Callable[[WindowSpec, Column], Column]


def group_lag(value: Column) -> GroupWindowFunction:
    """Return ``value`` from the group's previous row, or null for its first row. ``value`` must not be null."""
    return GroupWindowFunction(
        carried=lambda sort_key, carry_window: lag(max_by(value, sort_key)).over(
            carry_window
        ),
        result=lambda local_window, carry: coalesce(
            lag(value).over(local_window), carry
        ),
    )


def group_lead(value: Column) -> GroupWindowFunction:
    """Return ``value`` from the group's next row, or null for its last row. ``value`` must not be null."""
    return GroupWindowFunction(
        carried=lambda sort_key, carry_window: lead(min_by(value, sort_key)).over(
            carry_window
        ),
        result=lambda local_window, carry: coalesce(
            lead(value).over(local_window), carry
        ),
    )


def last_non_null(value: Column) -> GroupWindowFunction:
    """Return the group's last non-null ``value`` up to and including the current row (forward fill)."""
    return GroupWindowFunction(
        carried=lambda sort_key, carry_window: last(
            max_by(value, when(value.isNotNull(), sort_key)), True
        ).over(carry_window.rowsBetween(Window.unboundedPreceding, -1)),
        result=lambda local_window, carry: coalesce(
            last(value, True).over(local_window), carry
        ),
    )


def running_sum(value: Column) -> GroupWindowFunction:
    """Return the cumulative sum of ``value`` within the group. ``value`` must not be null."""
    return GroupWindowFunction(
        carried=lambda _, carry_window: F.sum(F.sum(value)).over(
            carry_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        result=lambda local_window, carry: F.sum(value).over(local_window)
        + zeroifnull(carry),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-resistant window functions over groups of any size.

    Rows are range-partitioned by key and sort order, so a large group spans several partitions. Each
    function is evaluated per partition, then combined with a carry-over from the group's other partitions.
    Only one group can cross each boundary, so there are at most two carry-over rows per shuffle partition.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group by ``keys`` (null-safe). ``order_by`` sorts ascending, nulls first, and must have no ties."""
        return cls(
            materialize(_range_partition(df, [*keys, *order_by]), "slices"),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter by ``condition``. Subsequent window functions see only the matching rows."""
        return replace(self, sliced=materialize(self.sliced.where(condition), "slices"))

    def with_columns(self, **functions: GroupWindowFunction) -> OrderedGroups:
        """Add a column for each function. They share one shuffle, so none can use another's result."""
        local_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        carry_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        sort_key = struct(*self.order)
        join_key = struct(*self.keys, _SLICE)
        carry_df = (
            self.sliced.groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    function.carried(sort_key, carry_window).alias(name)
                    for name, function in functions.items()
                )
            )
            .dropna(how="all", subset=list(functions))
            .select(join_key.alias("_part"), struct(*functions).alias("_carried"))
        )
        result_cols = {
            name: function.result(local_window, col("_carried")[name])
            for name, function in functions.items()
        }
        joined_df = self.sliced.withColumn("_part", join_key).join(
            broadcast(carry_df), "_part", "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(result_cols).drop("_part", "_carried")
        )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(_SLICE, spark_partition_id())
