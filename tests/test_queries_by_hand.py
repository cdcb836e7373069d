"""Tests that queries with no SQL equivalent match row-by-row Python reference implementations."""

from collections import Counter
from itertools import combinations
from rollbook.queries import feed, loads, updates, usernames
from rollbook.reports.feed import find_shifted_emails
from rollbook.sources.dataset import read_table
from rollbook.sources.literal import create_local_df
from tests import by_hand
from tests.helpers import RUN_TS, collect_rows, read_table_rows


def test_two_key_insert(spark, data_dir):
    expected = by_hand.insert_one_by_one(
        read_table_rows(data_dir, "people_raw"), read_table_rows(data_dir, "users")
    )
    assert collect_rows(loads.two_key_insert(spark, data_dir)) == Counter(expected)


def test_email_change_waves(spark, data_dir):
    expected = by_hand.simulate_email_changes(
        read_table_rows(data_dir, "users"), read_table_rows(data_dir, "user_updates")
    )
    assert collect_rows(updates.email_change_waves(spark, data_dir)) == Counter(
        expected
    )


def test_apply_email_changes(spark, data_dir):
    users = {user["id"]: user for user in read_table_rows(data_dir, "users")}
    for user_id, email, outcome, _ in by_hand.simulate_email_changes(
        users.values(), read_table_rows(data_dir, "user_updates")
    ):
        if outcome == "applied":
            users[user_id] |= {"email": email, "updated_at": RUN_TS}
    expected = Counter(tuple(user.values()) for user in users.values())
    assert collect_rows(updates.apply_email_changes(spark, data_dir)) == expected


def test_detects_known_email_shifts_among_duplicate_people(spark, typical_dir):
    shifted_ranges = collect_rows(feed.slipped_email_stretches(spark, typical_dir))
    assert (
        "people_20240122_1.csv",
        35000000083,
        35000000099,
        9,
        "next_row",
    ) in shifted_ranges
    assert (
        "people_20240130_1.csv",
        42000000607,
        42000000609,
        2,
        "next_row",
    ) in shifted_ranges
    emails = {
        row["row_id"]: row["email"]
        for row in read_table_rows(typical_dir, "people_raw")
    }
    for _, first_row_id, last_row_id, _, _ in shifted_ranges:
        assert (
            sum(
                emails[row_id] == emails.get(row_id + 1)
                for row_id in range(first_row_id, last_row_id + 1)
            )
            >= 2
        )


def test_detects_no_shifts_when_emails_contain_no_names(spark, odd_dir, empty_dir):
    assert [
        feed.slipped_email_stretches(spark, dataset_dir).count()
        for dataset_dir in (odd_dir, empty_dir)
    ] == [0, 0]


def test_detects_both_shift_directions_across_slices_and_ignores_household_emails(
    spark, as_if_large
):
    # All personal data in this test is synthetic.
    offsets = (
        dict.fromkeys(range(10, 150), -1) | dict.fromkeys(range(150, 220), 1) | {250: 1}
    )
    emails = [
        None if n == 200 else f"zak{n + offsets.get(n, 0)}x@x.test" for n in range(300)
    ]
    rows = [
        ("a.csv", 7 * n, None, f"Žák-{n}x", email) for n, email in enumerate(emails)
    ]
    households = [
        (first, last, f"ota.{last}@x.test")
        for last in ("Vlk", "Sova", "Rys")
        for first in ("Ota", "Ida", "Eva")
    ]
    rows += [("b.csv", 5000 + n, *person) for n, person in enumerate(households)]
    people = create_local_df(
        spark,
        rows,
        "file_name string, row_id bigint, first_name string, last_name string, email string",
    )
    assert set(collect_rows(find_shifted_emails(people))) == {
        ("a.csv", 70, 1043, 140, "previous_row"),
        ("a.csv", 1050, 1533, 69, "next_row"),
    }


def test_near_duplicate_usernames(spark, odd_dir):
    users = sorted(
        (user["id"], user["username"]) for user in read_table_rows(odd_dir, "users")
    )
    expected = Counter(
        (a[0], b[0])
        for a, b in combinations(users, 2)
        if by_hand.is_one_edit_apart(a[1], b[1])
    )
    assert expected
    assert (
        collect_rows(
            usernames.near_duplicate_usernames(spark, odd_dir), "left_id", "right_id"
        )
        == expected
    )
