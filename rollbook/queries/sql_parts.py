"""Pieces of DuckDB SQL that the cross-checks of several queries share."""

AS_OF_TIMESTAMP = "TIMESTAMP '2024-01-30 12:00:00'"
DEFAULT_COLUMNS = (
    "'data_team' AS owner, 'low' AS sensitivity_level, '1 year' AS retention_period"
)
MAX_USER_ID = "(SELECT coalesce(max(id), 0) FROM users)"

ASCII_SPACE = r"'[ \t\n\x0B\f\r]+'"
UNICODE_SPACE = r"'[\t\n\x0B\f\r\x85\p{Z}]+'"
LETTER_MAP = "'áčćďđéěèíìňóôřŕšśťúůüýžź', 'accddeeeiinoorrsstuuuyzz'"
CZECH_LETTER_MAP = "'áčďéěíňóřšťúůýž', 'acdeeinorstuuyz'"

USERNAME = f"regexp_replace(lower(translate(concat_ws('_', first_name, last_name), {LETTER_MAP})), {ASCII_SPACE}, '_', 'g')"
USERNAME_LOWER_FIRST = f"regexp_replace(translate(lower(first_name || '_' || last_name), {CZECH_LETTER_MAP}), {UNICODE_SPACE}, '_', 'g')"

# The feed with usernames: as it is, and as it reads back from CSV, where an empty value is null.
PEOPLE = f"(SELECT *, {USERNAME} AS username FROM people_raw)"
PEOPLE_FROM_CSV = f"""(
    SELECT *, {USERNAME} AS username
    FROM (SELECT * REPLACE (nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
                            nullif(email, '') AS email)
          FROM people_raw))"""

WITHIN_LENGTH_LIMITS = """(
    coalesce(length(rtrim(email, ' ')), 0) <= 100 AND coalesce(length(rtrim(username, ' ')), 0) <= 50
    AND coalesce(length(rtrim(first_name, ' ')), 0) <= 50 AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50)"""


def build_valid_rows_sql(batch: str) -> str:
    """The rows of ``batch`` that fit the users table, with their values as stored."""
    return f"""(
        SELECT * REPLACE (email[:100] AS email, username[:50] AS username,
                          first_name[:50] AS first_name, last_name[:50] AS last_name)
        FROM {batch}
        WHERE username IS NOT NULL AND email IS NOT NULL AND {WITHIN_LENGTH_LIMITS})"""


def build_inserted_rows_sql(batch: str, order: str = "row_id") -> str:
    """The rows of ``batch`` that a load inserts: the first per new username, then the first per new email."""
    return f"""(
        SELECT * FROM (
            SELECT * FROM {build_valid_rows_sql(batch)}
            WHERE username NOT IN (SELECT username FROM users)
            QUALIFY row_number() OVER (PARTITION BY username ORDER BY {order}) = 1)
        WHERE email NOT IN (SELECT email FROM users)
        QUALIFY row_number() OVER (PARTITION BY email ORDER BY {order}) = 1)"""


def build_date_spine_sql(table: str) -> str:
    """Every ``delivery_date`` from the table's first to its last."""
    days = "generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY)"
    return f"(SELECT unnest({days})::DATE AS delivery_date FROM {table})"
