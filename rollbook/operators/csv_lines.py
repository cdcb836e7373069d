"""CSV files held as lines (``file_name``, ``line_no``, ``line_text``), each read by its own header.

Headers are found by aggregation and joined to the lines, so no file has to pass through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    when,
    zeroifnull,
)

from rollbook.functions.csv_fields import (
    field_value,
    header_names,
    is_blank,
    is_broken,
    split_fields,
    without_mark,
)
from rollbook.functions.names import lowercase
from rollbook.operators.constraints import MALFORMED
from rollbook.operators.keys import skew_aware_join
from rollbook.schema import CONTACT_COLUMNS
from rollbook.scratch import materialize

BROKEN_QUOTES = "broken_quotes"

# The types that a column can be inferred as, narrowest first. One that fits none is a string.
INFERRED_TYPES = ("int", "bigint", "double", "date", "boolean")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``header_no``, ``header`` and the number of ``data_lines`` after it.

    The result is written out. That shows how small it is, so the lines need no shuffle to meet it.
    """
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
        (count("*") - 1).alias("data_lines"),
    )
    return materialize(headers, "headers")


def missing_columns(needed: Sequence[str] = CONTACT_COLUMNS) -> Column:
    """The ``needed`` columns that a file's ``header`` lacks, joined by commas."""
    return concat_ws(
        ",",
        *(
            when(~array_contains(_lowercase_header_names(), name), name)
            for name in needed
        ),
    )


def check_headers(
    headers: DataFrame, needed: Sequence[str] = CONTACT_COLUMNS
) -> DataFrame:
    """For each file in :func:`file_headers`, the ``needed`` columns it lacks and the others it has."""
    names = _lowercase_header_names()
    missing = missing_columns(needed)
    return headers.select(
        "file_name",
        size(names).alias("column_count"),
        missing.alias("missing_columns"),
        array_join(F.filter(names, lambda name: ~name.isin(*needed)), ",").alias(
            "ignored_columns"
        ),
        (missing == "").alias("loadable"),
        "data_lines",
    )


def scan_by_header(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """The named columns, as text, of every readable line of the files in ``headers``.

    Names match in any case. A value is null if its column is missing, its line too short or it is empty.
    """
    rows = _split_parseable_lines(
        _select_data_lines(lines, headers, **_column_positions(columns))
    )
    return rows.select("file_name", "line_no", *map(_column_value, columns))


def parse_strictly(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Every line after a header, with the named columns or with why it is ``unreadable``.

    That is ``missing_columns`` if its header lacks one of them, and ``malformed`` if it has broken quotes, has
    more or fewer fields than the header, or repeats it. A leading byte-order mark is ignored.
    """
    header = without_mark(col("header"))
    line = without_mark(col("line_text"))
    per_file = {
        "header": header,
        "width": size(_lowercase_header_names()),
        "loadable": missing_columns(columns) == "",
    }
    rows = _select_data_lines(lines, headers, **per_file, **_column_positions(columns))
    rows = rows.withColumn(
        "fields",
        when(
            col("loadable") & (line != col("header")) & ~is_broken(line),
            split_fields(line),
        ),
    )
    rows = rows.withColumn(
        "fields", when(size("fields") == col("width"), col("fields"))
    )
    unreadable = when(~col("loadable"), "missing_columns").when(
        isnull("fields"), MALFORMED
    )
    return rows.select(
        "file_name",
        "line_no",
        "line_text",
        unreadable.alias("unreadable"),
        *map(_column_value, columns),
    )


def find_malformed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The lines that a lenient reader would drop, pad or shift, each with its ``reason``."""
    line, header = col("line_text"), col("header")
    rows = _select_data_lines(
        lines,
        headers,
        header=without_mark(header),
        expected_fields=size(header_names(header)),
    )
    unreadable = (
        when(is_blank(line), "blank")
        .when(without_mark(line) == header, "repeated_header")
        .when(is_broken(line), BROKEN_QUOTES)
    )
    found = col("found_fields")
    expected = col("expected_fields")
    miscounted = when(found < expected, "too_few_fields").when(
        found > expected, "too_many_fields"
    )
    return (
        rows.withColumn("reason", unreadable)
        .withColumn("found_fields", when(isnull("reason"), size(split_fields(line))))
        .where(~found.eqNullSafe(expected))
        .select(
            "file_name",
            "line_no",
            coalesce("reason", miscounted).alias("reason"),
            line,
            expected,
            found,
        )
    )


def infer_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each file's columns with the narrowest type that fits all of their values, not just a sample."""
    names = header_names(col("header"))
    rows = _select_data_lines(lines, headers, header=col("header"), width=size(names))
    cells = (
        _split_parseable_lines(rows.where(col("line_text") != col("header")))
        .select(
            "file_name", posexplode(when(size("fields") == col("width"), col("fields")))
        )
        .select("file_name", "pos", field_value(col("col")).alias("value"))
        .where(col("value").isNotNull())
    )
    evidence = cells.groupBy("file_name", "pos").agg(
        count("*").alias("value_count"),
        bit_and(_compatible_type_flags(col("value"))).alias("fitting"),
    )
    fitting = [
        when(col("fitting").bitwiseAND(_type_bitmask(name)) != 0, name)
        for name in INFERRED_TYPES
    ]
    inferred = coalesce(*fitting, lit("string"))
    return (
        headers.select("file_name", posexplode(names).alias("pos", "column_name"))
        .join(evidence, ["file_name", "pos"], "left")
        .select(
            "file_name",
            (col("pos") + 1).alias("column_position"),
            "column_name",
            zeroifnull("value_count").alias("value_count"),
            inferred.alias("inferred_type"),
        )
    )


def _compatible_type_flags(value: Column) -> Column:
    """The types that a value fits, as flags. The patterns keep out what a cast would forgive."""
    number = value.try_cast("bigint")
    integer = (
        when(
            number.between(-(2**31), 2**31 - 1),
            _type_bitmask("int", "bigint", "double"),
        )
        .when(number.isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    is_date = (
        value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & value.try_cast("date").isNotNull()
    )
    return (
        when(value.rlike(r"\A[+-]?[0-9]+\z"), integer)
        .when(value.rlike(r"\A[+-]?[0-9]+\.[0-9]+\z"), _type_bitmask("double"))
        .when(is_date, _type_bitmask("date"))
        .when(value.rlike(r"\A(?i:true|false)\z"), _type_bitmask("boolean"))
        .otherwise(0)
    )


def _type_bitmask(*types: str) -> int:
    return sum(1 << INFERRED_TYPES.index(name) for name in types)


def _column_positions(columns: Sequence[str]) -> dict[str, Column]:
    return {
        f"_{name}_at": array_position(_lowercase_header_names(), name).cast("int") - 1
        for name in columns
    }


def _column_value(name: str) -> Column:
    return field_value(get("fields", f"_{name}_at")).alias(name)


def _lowercase_header_names() -> Column:
    return header_names(lowercase("header"))


def _select_data_lines(
    lines: DataFrame, headers: DataFrame, **per_file: Column
) -> DataFrame:
    """The lines after each header, with the ``per_file`` values, which are worked out once for each file."""
    described = headers.select(
        "file_name",
        "header_no",
        *(value.alias(name) for name, value in per_file.items()),
    )
    return skew_aware_join(lines, described, ["file_name"], "inner").where(
        col("line_no") > col("header_no")
    )


def _split_parseable_lines(rows: DataFrame) -> DataFrame:
    line = col("line_text")
    return rows.where(~is_blank(line) & ~is_broken(line)).withColumn(
        "fields", split_fields(line)
    )
