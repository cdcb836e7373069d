"""Queries over third-party CSV files, which the dataset stores as unparsed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import csv_lines
from rollbook.plans.keyless_load import BAD_LINES
from rollbook.schema import PERSON_COLUMNS
from rollbook.sources.dataset import read_table, create_scratch_store

_HEADERS_SQL = r"""(
    SELECT file_name, min(line_no) AS header_no, arg_min(line_text, line_no) AS header, count(*) - 1 AS data_lines,
           string_split(regexp_replace(header, '^\x{FEFF}', ''), ',') AS names,
           string_split(lower(regexp_replace(header, '^\x{FEFF}', '')), ',') AS lowered
    FROM csv_lines GROUP BY file_name)"""

# Each data line joined to its file's header, with fields unquoted and empty fields converted to null.
PARSED_LINES_SQL = f"""(
    SELECT *, trim(line_text, ' ') = '' AS blank,
           NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS broken,
           [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM csv_lines JOIN {_HEADERS_SQL} USING (file_name)
    WHERE line_no > header_no)"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's header has the columns required by the transform."""
    return csv_lines.check_headers(
        csv_lines.extract_file_headers(read_table(spark, data_dir, "csv_lines"))
    )


CSV_HEADER_CHECK_SQL = f"""
SELECT file_name, len(names)::INT AS column_count,
       array_to_string([n FOR n IN ['first_name', 'last_name', 'email'] IF NOT list_contains(lowered, n)], ',')
           AS missing_columns,
       array_to_string([n FOR n IN lowered IF n NOT IN ('first_name', 'last_name', 'email')], ',') AS ignored_columns,
       list_has_all(lowered, ['first_name', 'last_name', 'email']) AS loadable, data_lines
FROM {_HEADERS_SQL}
"""


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five person columns from every file as strings, resolving them by header name."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_lines.scan_by_header(
        lines, csv_lines.extract_file_headers(lines), PERSON_COLUMNS
    )


CSV_SCAN_BY_HEADER_SQL = f"""
SELECT file_name, line_no,
       fields[list_position(lowered, 'first_name')] AS first_name,
       fields[list_position(lowered, 'last_name')] AS last_name,
       fields[list_position(lowered, 'email')] AS email,
       fields[list_position(lowered, 'phone')] AS phone,
       fields[list_position(lowered, 'address')] AS address
FROM {PARSED_LINES_SQL}
WHERE NOT blank AND NOT broken
"""


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed lines that a permissive parser would silently drop, pad or shift."""
    lines = read_table(spark, data_dir, "csv_lines")
    quarantine = create_scratch_store(spark, data_dir)(BAD_LINES)
    quarantine.append(
        csv_lines.find_malformed_lines(lines, csv_lines.extract_file_headers(lines))
    )
    return quarantine.read()


CSV_BAD_LINES_SQL = rf"""
SELECT file_name, line_no, reason, line_text, len(names)::INT AS expected_fields,
       if(reason LIKE 'too_%', len(fields), NULL)::INT AS found_fields
FROM (
    SELECT *, CASE
        WHEN blank THEN 'blank'
        WHEN regexp_replace(line_text, '^\x{{FEFF}}', '') = array_to_string(names, ',') THEN 'repeated_header'
        WHEN broken THEN 'broken_quotes'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
    FROM {PARSED_LINES_SQL})
WHERE reason IS NOT NULL
"""


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, showing that schema inference treats phone numbers as numeric."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_lines.infer_types(lines, csv_lines.extract_file_headers(lines))


CSV_INFER_TYPES_SQL = rf"""
WITH cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS v
    FROM {PARSED_LINES_SQL}
    WHERE NOT blank AND NOT broken AND line_text <> header AND len(fields) = len(names))
SELECT file_name, column_position::INT AS column_position, column_name, count(v) AS value_count, CASE
    WHEN count(v) = 0 THEN 'string'
    WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INT) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
    WHEN bool_and(length(v) = 10 AND TRY_CAST(v AS DATE)::VARCHAR IS NOT DISTINCT FROM v) THEN 'date'
    WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
    ELSE 'string' END AS inferred_type
FROM (SELECT file_name, generate_subscripts(names, 1) AS column_position, unnest(names) AS column_name
      FROM {_HEADERS_SQL})
LEFT JOIN (SELECT * FROM cells WHERE v IS NOT NULL) USING (file_name, column_position)
GROUP BY file_name, column_position, column_name
"""
