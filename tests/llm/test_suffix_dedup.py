"""Test repeated span detection against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.suffix_dedup import (
    bucket_pointers,
    find_repeated_spans,
    remove_repeated_spans,
)
from tests.helpers import collect_rows
from tests.llm import brute_force
from tests.llm.made_up import make_documents, replace_random_words, generate_text


def make_corpus():
    """Build a corpus of exact and near duplicates, spans near the minimum length, a common line and periodic texts."""
    rng = random.Random(1)
    original = generate_text(rng, 400)
    shared_line = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        "short",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "ab" * 3000,
        original,
        original,
    ]
    texts += [replace_random_words(rng, original, 6) for _ in range(8)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 40))} {shared_line} {generate_text(rng, rng.randint(0, 40))}"
        for _ in range(150)
    ]
    for size in (199, 200, 201):
        passage = "".join(rng.choices("xyz", k=size))
        texts += [f"1{passage}2", f"3{passage}4", passage[:100], passage[100:]]
    texts += [long_text + long_text[60_000:70_000], long_text[1000:1300]]
    duplicate_text = generate_text(rng, 50)
    return [
        *enumerate(texts),
        (None, generate_text(rng, 50)),
        (None, original[:250]),
        (7, generate_text(rng, 60)),
        (-1, duplicate_text),
        (-1, duplicate_text),
    ]


@pytest.mark.parametrize(
    ("either_plan", "min_bytes", "bucket_snippets"),
    [("small", 200, 4096), ("small", 200, 3), ("large", 23, 8)],
    indirect=["either_plan"],
)
def test_spans_match_brute_force(spark, either_plan, min_bytes, bucket_snippets):
    doc_ids, texts = zip(*make_corpus())
    docs = make_documents(spark, make_corpus())
    spans_df = find_repeated_spans(docs, min_bytes, bucket_snippets=bucket_snippets)
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in spans_df.collect()
    )
    assert actual == Counter(zip(doc_ids, brute_force.repeated_spans(texts, min_bytes)))
    assert spans_df.columns == [*docs.columns, "spans"]


def test_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    # In UTF-8, é and ũ share their last byte, and á and í share their first byte.
    docs = make_documents(
        spark,
        [
            (1, "one é-0123456789-á two"),
            (2, "ũ-0123456789-í"),
            (3, None),
            (4, "left alone"),
        ],
    )
    deduped_df = remove_repeated_spans(docs, min_bytes=10)
    assert collect_rows(deduped_df, "doc_id", "text") == Counter(
        [(1, "one  two"), (2, ""), (3, None), (4, "left alone")]
    )
    assert deduped_df.columns == docs.columns


def test_empty_table(spark):
    assert find_repeated_spans(make_documents(spark, [])).count() == 0


@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"]), max_size=40).map(
        b"".join
    ),
    st.integers(1, 70),
)
def test_pointers_order_suffixes_by_prefix(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    sorted_pairs = sorted(set(zip(bucket_pointers(data, depth).tolist(), windows)))
    assert [window for _, window in sorted_pairs] == sorted(set(windows))
    assert len({pointer for pointer, _ in sorted_pairs}) == len(sorted_pairs)
