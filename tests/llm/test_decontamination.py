"""Tests for benchmark decontamination, checked against a brute-force scan."""

import random
from collections import Counter

import pytest

from rollbook.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.made_up import make_documents, generate_text, table


def make_benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("width", [10, 2])
def test_contamination_matches_brute_force(spark, either_plan, width):
    rng = random.Random(1)
    questions = [generate_text(rng, rng.randint(10, 30)) for _ in range(12)]
    items = [
        *enumerate(questions),
        (2, questions[2]),
        (20, questions[2]),
        (None, questions[3] + " tail"),
    ]
    items += [
        (21, None),
        (22, "?!"),
        (23, "Zebra"),
        (24, "red, FOX"),
        (25, "one two three four"),
        (26, "go " * 12),
    ]
    texts = [
        None,
        "",
        "ZEBRA",
        "a Red-fox!",
        "red",
        "one two three",
        "go " * 9,
        "go " * 3000,
        "ÉÉ zebras",
    ]
    for question in questions:
        words = question.split()
        texts += [
            f"{generate_text(rng, 5)} {' ,'.join(words[:size])} {generate_text(rng, 3)}"
            for size in (9, 10, 30)
        ]
        texts += [" ".join(words[:5]), " ".join(words[5:]), question]
    texts.append(
        f"{questions[0]} {generate_text(rng, 60_000)} {questions[10]} {questions[2]}"
    )
    rows = [
        *enumerate(texts),
        (None, questions[1]),
        (None, "clean"),
        (2, "ZEBRA"),
        (2, "clean"),
    ]

    actual = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), window_words=width
    ).collect()
    expected = Counter(
        (key, *brute_force.measure_contamination(text, items, width))
        for key, text in rows
    )
    assert Counter((*row[:3], tuple(row["items"])) for row in actual) == expected


def test_lower_containment_threshold_matches_window_with_changed_word(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "x a b c d e ? g h i j y"),
            (2, "x a b c d e z g h i j y"),
            (3, "a b z d e f z h i j"),
        ],
    )
    contamination_df = find_contamination(
        docs_df, make_benchmark(spark, [(1, "a b c d e f g h i j")]), containment=0.6
    )
    assert collect_rows(contamination_df, "doc_id", "n_hit") == Counter(
        [(1, 0), (2, 10), (3, 0)]
    )


def test_drops_contaminated_documents_and_preserves_columns(spark):
    docs_df = make_documents(
        spark, [(1, "what is two and two?"), (2, "two and three"), (3, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [(1, "Two and two")]))
    assert (clean_df.columns, collect_values(clean_df, "doc_id")) == (
        docs_df.columns,
        [2, 3],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert collect_rows(
        find_contamination(
            make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        ),
        "n_hit",
    ) == {(0,): 1}


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    docs_df = make_documents(
        spark,
        [
            (None, "so red fox ran"),
            (None, "clean"),
            (1, "Red fox"),
            (1, "also clean"),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [(7, "red fox")]))
    assert clean_df.columns == docs_df.columns
    assert collect_rows(clean_df, "doc_id", "text") == {
        (None, "clean"): 1,
        (1, "also clean"): 1,
        (2, None): 1,
    }
