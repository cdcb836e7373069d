"""Length, comparison and ordering helpers that follow SQL semantics for length-limited columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    octet_length,
    rtrim,
    struct,
    substring,
    when,
)


def stored_length(value: Column | str) -> Column:
    """Return the length used for limit checks: code points, excluding trailing spaces."""
    return length(rtrim(value))


def exceeds_length(value: Column | str, max_length: int) -> Column:
    """Return whether the value exceeds ``max_length`` characters, ignoring trailing spaces. False for null."""
    return coalesce(
        (octet_length(value) > max_length) & (stored_length(value) > max_length),
        lit(False),
    )


def trim_excess_padding(value: Column | str, max_length: Column | int) -> Column:
    """Trim trailing spaces beyond ``max_length``. Other characters are never truncated."""
    trimmed = substring(value, 1, greatest(stored_length(value), lit(max_length)))
    return coalesce(when(octet_length(value) > max_length, trimmed), value)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct sort key that orders rows by ``columns``, each ascending with nulls last."""
    fields = []
    for name in columns:
        fields += [col(name).isNull().alias(f"no_{name}"), col(name)]
    return struct(*fields)


def differing_fields(left: Column, right: Column, field_names: Iterable[str]) -> Column:
    """Return the comma-separated ``field_names`` that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",", *(when(~left[name].eqNullSafe(right[name]), name) for name in field_names)
    )
