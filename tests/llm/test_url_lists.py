"""Test point-in-time matching of captures against URL blocklists and allowlists. All URLs are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

from rollbook.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.helpers import collect_rows
from tests.llm.made_up import table


def day_to_timestamp(day_offset):
    return None if day_offset is None else datetime(2024, 1, 1) + timedelta(day_offset)


def make_url_list_entries(spark, rows):
    entries = [
        (pattern, action, day_to_timestamp(listed_day), day_to_timestamp(expiry_day))
        for pattern, action, listed_day, expiry_day in rows
    ]
    return table(
        spark,
        entries,
        "pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz",
    )


def make_captures(spark, rows):
    return table(
        spark,
        [
            (page_id, url, day_to_timestamp(fetch_day))
            for page_id, url, fetch_day in rows
        ],
        "page_id bigint, url string, fetched_at timestamp_ntz",
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example", "block", 1, None),
        ("a.example.", "remove", 5, None),
        ("a.example", "allow", 9, 12),
    ]
    entries += [
        ("http://b.example/x/", "allow", 2, None),
        *[("b.example/x", "block", 2, None)] * 2,
    ]
    entries += [
        (None, "block", 1, None),
        ("c", None, 1, None),
        ("c", "ban", 1, None),
        ("c", "block", None, None),
        ("c", "block", 3, 3),
    ]
    assert collect_rows(
        build_validity_intervals(make_url_list_entries(spark, entries))
    ) == Counter(
        [
            ("a.example", "block", day_to_timestamp(1), day_to_timestamp(5)),
            ("a.example", "allow", day_to_timestamp(9), day_to_timestamp(12)),
            ("b.example/x", "block", day_to_timestamp(2), None),
        ]
    )


def test_match_boundaries_and_edge_case_rows(spark):
    entries_df = make_url_list_entries(
        spark, [("bad.example", "block", 10, 20), ("bad.example/ok", "allow", 0, None)]
    )
    blocked = [
        ("https://u:p@WWW.Bad.example.:8080/a?b#c", 10),
        ("bad.example/okay", 19),
        ("//" + "x." * 50_000 + "bad.example", 15),
    ]
    allowed = [
        ("http://bad.example/", 9),
        ("http://bad.example/", 20),
        ("http://bad.example//ok/a", 15),
        ("http://notbad.example", 15),
    ]
    allowed += [
        ("http://bad.example@good.example/bad.example", 15),
        (None, 15),
        ("", 15),
        (":::", 15),
        ("bad.example", None),
    ]
    rows = [(None, *row) for row in blocked * 2] + [(1, *row) for row in allowed]
    flagged_df = flag_blocked_captures(make_captures(spark, rows), entries_df)
    assert collect_rows(flagged_df, "page_id", "blocked") == {
        (None, True): 2 * len(blocked),
        (1, False): len(allowed),
    }
    assert flagged_df.columns == [
        *make_captures(spark, []).columns,
        "blocked",
        "pattern",
        "action",
        "valid_from",
    ]


def test_blocked_flags_match_list_history_replay(spark, either_plan):
    rng = random.Random(1)
    patterns = ["b.org", "b.org/x", "b.org/x/y", "a.b.org", "a.b.org/x"]
    entries = [
        (rng.choice(patterns), rng.choice(ACTIONS), rng.randrange(100), None)
        for _ in range(120)
    ]
    rows = [
        (
            page_id,
            rng.choice([*patterns, "c.b.org/x/z", "c.org"]),
            rng.randrange(-5, 105),
        )
        for page_id in range(1500)
    ]

    def get_expected_match(url, fetch_day):
        for pattern in reversed(patterns):
            history = [
                (listed_day, ACTIONS.index(action))
                for entry_pattern, action, listed_day, _ in entries
                if entry_pattern == pattern and listed_day <= fetch_day
            ]
            if (
                pattern in url
                and history
                and (action := ACTIONS[max(history)[1]]) != "remove"
            ):
                return pattern, action == "block"
        return None, False

    flagged_df = flag_blocked_captures(
        make_captures(spark, rows), make_url_list_entries(spark, entries)
    )
    assert collect_rows(flagged_df, "page_id", "pattern", "blocked") == Counter(
        (page_id, *get_expected_match(url, fetch_day))
        for page_id, url, fetch_day in rows
    )


def test_empty_tables(spark):
    assert (
        flag_blocked_captures(
            make_captures(spark, []),
            make_url_list_entries(spark, [("a", "block", 0, None)]),
        ).count()
        == 0
    )
    assert collect_rows(
        flag_blocked_captures(
            make_captures(spark, [(1, "a", 1)]), make_url_list_entries(spark, [])
        ),
        "blocked",
    ) == {(False,): 1}
