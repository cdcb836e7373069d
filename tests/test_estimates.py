"""Tests for the error bounds of approximate queries and for per-file sampling."""

from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, when
from rollbook.queries import feed
from rollbook.reports.estimates import estimate_hot_keys
from rollbook.reports.feed import sample_per_file
from rollbook.sources.dataset import read_table
from tests import by_hand
from tests.helpers import collect_rows, read_table_rows


def read_people(data_dir):
    rows = read_table_rows(data_dir, "people_raw")
    return [
        {**row, "username": by_hand.username(row["first_name"], row["last_name"])}
        for row in rows
    ]


def test_approx_distinct_keys(spark, data_dir):
    people = read_people(data_dir)
    daily_estimates = feed.approx_distinct_keys(spark, data_dir).collect()
    assert {day.delivery_date: day.row_count for day in daily_estimates} == Counter(
        row["delivery_date"] for row in people
    )
    for day in daily_estimates:
        for key in ("username", "email"):
            daily_keys = {
                row[key] for row in people if row["delivery_date"] == day.delivery_date
            } - {None}
            cumulative_keys = {
                row[key] for row in people if row["delivery_date"] <= day.delivery_date
            } - {None}
            assert (day[f"{key}s"], day[f"{key}s_so_far"]) == pytest.approx(
                (len(daily_keys), len(cumulative_keys)), rel=0.03
            )


def test_approx_hot_keys(spark, data_dir):
    people = read_people(data_dir)
    counts = Counter(
        (key, row[key])
        for row in people
        for key in ("username", "email")
        if row[key] is not None
    )
    reported = {
        (row.key_name, row.key_value): row
        for row in feed.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.004 * len(people)
    } <= reported.keys()
    for key, row in reported.items():
        assert row.total_rows == len(people)
        assert counts[key] >= 0.002 * len(people)
        assert abs(row.estimated_rows - counts[key]) <= 0.0003 * len(people)


def test_hot_keys_when_sketch_overflows(spark):
    id_col = col("id")
    key = (
        when(id_col % 250 == 0, "hot")
        .when(id_col % 520 == 1, "warm")
        .otherwise(id_col.cast("string"))
    )
    (hot_key,) = estimate_hot_keys(
        spark.range(500_000).select(key.alias("k")), ["k"]
    ).collect()
    assert (hot_key.key_value, hot_key.estimated_rows) == (
        "hot",
        pytest.approx(2000, abs=150),
    )


def test_email_screen_has_no_false_negatives(spark, data_dir):
    known_emails = {user["email"] for user in read_table_rows(data_dir, "users")}
    screened = feed.approx_known_email_screen(spark, data_dir).collect()
    assert Counter(row[:2] for row in screened) == Counter(
        (row["row_id"], row["email"])
        for row in read_people(data_dir)
        if row["email"] is not None
    )
    assert all(row.maybe_known for row in screened if row.email in known_emails)
    unknown_email_flags = {
        (row.email, row.maybe_known)
        for row in screened
        if row.email not in known_emails
    }
    assert sum(flagged for _, flagged in unknown_email_flags) <= 0.01 * len(
        unknown_email_flags
    )


def test_sample_takes_up_to_25_rows_per_file(spark, data_dir):
    people = {row["row_id"]: row for row in read_people(data_dir)}
    file_row_counts = Counter(row["file_name"] for row in people.values())
    sample = feed.review_sample(spark, data_dir).collect()
    assert len({row.row_id for row in sample}) == len(sample)
    assert Counter(row.file_name for row in sample) == {
        name: min(25, count) for name, count in file_row_counts.items()
    }
    for row in sample:
        assert (
            row.asDict().items()
            <= {
                **people[row.row_id],
                "file_rows": file_row_counts[row.file_name],
            }.items()
        )


def test_sample_is_deterministic_and_unbiased(spark, typical_dir):
    people = read_table(spark, typical_dir, "people_raw")
    sample = collect_rows(sample_per_file(people))
    assert collect_rows(sample_per_file(people.repartition(5, "email"))) == sample
    assert collect_rows(sample_per_file(people, seed=7)) != sample

    ids_by_file = defaultdict(list)
    for row in sorted(people.select("row_id", "file_name").collect()):
        ids_by_file[row.file_name].append(row.row_id)
    assert (
        0.46
        < mean(
            (ids_by_file[name].index(row_id) + 0.5) / len(ids_by_file[name])
            for row_id, name, *_ in sample
        )
        < 0.54
    )
