"""Unit tests for column expressions."""

import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rollbook.functions import names, times, values
from rollbook.sources.literal import create_local_df
from tests import by_hand

# First name, last name, standard username, lower-first username.
USERNAME_CASES = [
    ("Jiří", "Dvořák", "jiri_dvorak", "jiri_dvorak"),
    ("Marie", "Svobodová", "marie_svobodova", "marie_svobodova"),
    ("František", "Němec", "frantisek_nemec", "frantisek_nemec"),
    ("Jan", "Novák", "jan_novak", "jan_novak"),
    ("Petra", "Svobodová", "petra_svobodova", "petra_svobodova"),
    ("Petr", "Černý", "petr_černy", "petr_cerny"),
    ("Jürgen", "Köhler", "jurgen_köhler", "jürgen_köhler"),
    ("Anna Marie", "Malá", "anna_marie_mala", "anna_marie_mala"),
    (" Eva ", "Malá", "_eva__mala", "_eva__mala"),
    (
        "Eva\N{NO-BREAK SPACE}Anna",
        "Malá",
        "eva\N{NO-BREAK SPACE}anna_mala",
        "eva_anna_mala",
    ),
    ("a \t\n\v\f\rb", "c", "a_b_c", "a_b_c"),
    ("Zoë", "O'Neil-Ray", "zoë_o'neil-ray", "zoë_o'neil-ray"),
    (
        "ΝΙΚΟΣ",
        "İz",
        "νικος_i\N{COMBINING DOT ABOVE}z",
        "νικος_i\N{COMBINING DOT ABOVE}z",
    ),
    ("Mala\u0301", "🌻", "mala\u0301_🌻", "mala\u0301_🌻"),
    ("", "Malá", "_mala", "_mala"),
    (None, "Malá", "mala", None),
    (None, None, "", None),
]


def evaluate(spark, schema, rows, *columns):
    return [
        tuple(row)
        for row in create_local_df(spark, rows, schema).select(*columns).collect()
    ]


def test_known_usernames(spark):
    username_exprs = names.username(), names.username_lower_first()
    actual = evaluate(
        spark,
        "first_name string, last_name string",
        [row[:2] for row in USERNAME_CASES],
        "*",
        *username_exprs,
    )
    assert actual == USERNAME_CASES


NAME_STRATEGY = st.none() | st.text(
    "aZáČřŘüÜßćĐ_- \t\n\v\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}🌻", max_size=8
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(NAME_STRATEGY, NAME_STRATEGY), min_size=20, max_size=40))
def test_username_matches_reference_for_arbitrary_names(spark, people):
    actual = evaluate(
        spark, "first_name string, last_name string", people, names.username()
    )
    assert actual == [(by_hand.username(*person),) for person in people]


def test_only_trailing_spaces_may_exceed_length_limit(spark):
    cases = [
        (None, False, None),
        ("ab ", False, "ab "),
        ("ab    ", False, "ab "),
        ("ř🌻ž", False, "ř🌻ž"),
        ("abc\t", True, "abc\t"),
        (" abc", True, " abc"),
        ("abcd  ", True, "abcd"),
    ]
    rows = [case[:1] for case in cases]
    assert (
        evaluate(
            spark,
            "v string",
            rows,
            "v",
            values.exceeds_length("v", 3),
            values.trim_excess_padding("v", 3),
        )
        == cases
    )


def test_run_timestamp_ignores_daylight_saving_time(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Prague"})
    timestamps = [
        (datetime(2024, 3, 31, 2, 30, 5, 999999),),
        (datetime(2024, 1, 2, 23),),
    ]
    formatted = evaluate(
        spark, "t timestamp_ntz", timestamps, times.format_run_timestamp(col("t"))
    )
    assert formatted == [("20240331_023005",), ("20240102_230000",)]


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        ("1 month", datetime(2024, 2, 29, 8)),
        (" 13 MONTHS ", datetime(2025, 2, 28, 8)),
        ("0 days", datetime(2024, 1, 31, 8)),
        ("2 year", datetime(2026, 1, 31, 8)),
        *(
            (period, None)
            for period in (
                None,
                "",
                "1000 days",
                "1  day",
                "1 week",
                "1 day\n",
                "٣ days",
                "-1 day",
            )
        ),
    ],
)
def test_expiry_timestamp(spark, period, expected):
    rows = [(datetime(2024, 1, 31, 8), period)]
    assert evaluate(
        spark,
        "t timestamp_ntz, p string",
        rows,
        times.expiry_timestamp(col("t"), col("p")),
    ) == [(expected,)]


@pytest.mark.parametrize("language", ["tr", "lt"])
def test_usernames_are_locale_independent(language):
    """Test each locale in a separate process, because the JVM locale is fixed at startup."""
    script = f"""
from rollbook.functions.names import username
from rollbook.session import build_session
spark = build_session(settings={{"spark.driver.extraJavaOptions": "-Duser.language={language}"}})
people = spark.sql("SELECT 'IVÁN İÍJ\\u0301' AS first_name, 'Novák' AS last_name")
print(ascii(people.select(username()).first()[0]))
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        capture_output=True,
        text=True,
        cwd=Path(__file__).parents[1],
    )
    assert result.stdout.strip() == ascii("iván_i̇íj́_novak")
