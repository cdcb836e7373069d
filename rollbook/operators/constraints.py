"""Table constraints as DataFrame operators: NOT NULL columns, length limits, unique keys and defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    current_user,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from rollbook.functions.times import timestamp_literal, utc_now
from rollbook.functions.values import (
    any_of,
    trim_excess_padding,
    exceeds_length,
    stored_length,
)
from rollbook.operators.keys import unpivot_keys
from rollbook.schema import MALFORMED_LINE, ComputedDefault, Field, TableSpec

MALFORMED = "malformed"
TOO_LONG = "too_long"


def row_violation(spec: TableSpec) -> Column:
    """Return the first row-level constraint violation: ``null_<column>``, ``too_long``, or null if there is none."""
    null_checks = [when(col(name).isNull(), f"null_{name}") for name in spec.required]
    too_long = any_of(
        exceeds_length(name, limit) for name, limit in spec.limits.items()
    )
    return coalesce(*null_checks, when(too_long, TOO_LONG))


def with_violation(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``fault`` by validating the table columns present in ``df``. Missing columns get defaults later.

    Rows from unparseable lines are marked ``malformed``.
    """
    is_malformed = (
        isnotnull(MALFORMED_LINE) if MALFORMED_LINE in df.columns else lit(False)
    )
    return df.withColumn(
        "fault",
        when(is_malformed, MALFORMED).otherwise(row_violation(spec.only(df.columns))),
    )


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that satisfy the row-level constraints, with values trimmed as the table would store them."""
    return trim_to_column_limits(
        df.where(row_violation(spec.only(df.columns)).isNull()), spec
    )


def trim_to_column_limits(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim space padding that exceeds each column's length limit."""
    limits = spec.only(df.columns).limits
    return df.withColumns(
        {name: trim_excess_padding(name, limit) for name, limit in limits.items()}
    )


def not_null_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return one copy of each row per required column that is null, identified by ``column_name``."""
    null_cols = array_compact(
        array(*(when(col(name).isNull(), name) for name in required_cols))
    )
    invalid_df = df.where(any_of(col(name).isNull() for name in required_cols))
    return invalid_df.select(explode(null_cols).alias("column_name"), "*")


def length_violations(
    df: DataFrame, limits: Mapping[str, int], row_key: str = "row_id"
) -> DataFrame:
    """Return one row per value that exceeds its length limit, with the actual and maximum lengths."""
    lengths = [
        struct(
            lit(name).alias("column_name"),
            stored_length(name).alias("value_length"),
            lit(limit).alias("max_length"),
        )
        for name, limit in limits.items()
    ]
    return df.select(row_key, inline(array(*lengths))).where(
        col("value_length") > col("max_length")
    )


def unique_violations(
    batch: DataFrame, target: DataFrame, spec: TableSpec, row_key: str = "row_id"
) -> DataFrame:
    """Return the unique key values that are duplicated in the batch or already exist in the target."""
    join_keys = ["key_name", "key_value"]
    batch_keys = (
        unpivot_keys(batch, spec.unique_keys, row_key)
        .groupBy(*join_keys)
        .agg(count("*").alias("batch_rows"), F.min(row_key).alias("first_row_id"))
    )
    target_keys = (
        unpivot_keys(target, spec.unique_keys, spec.id_column)
        .groupBy(*join_keys)
        .agg(F.min(spec.id_column).alias("existing_id"))
    )
    return batch_keys.join(target_keys, join_keys, "left").where(
        (col("batch_rows") > 1) | col("existing_id").isNotNull()
    )


def apply_defaults(
    df: DataFrame, spec: TableSpec, run_ts: datetime | None = None
) -> DataFrame:
    """Select the table's columns from ``df``, filling missing columns with defaults. Explicit nulls are preserved."""
    input_cols = set(df.columns)
    return df.select(
        *(
            field.name if field.name in input_cols else _default_value(field, run_ts)
            for field in spec.fields
        )
    )


def _default_value(field: Field, run_ts: datetime | None) -> Column:
    if field.default is ComputedDefault.RUN_TIME:
        value = timestamp_literal(run_ts or utc_now())
    elif field.default is ComputedDefault.ACCOUNT:
        value = current_user()
    else:
        value = lit(field.default)
    return value.cast(field.type.simpleString()).alias(field.name)
