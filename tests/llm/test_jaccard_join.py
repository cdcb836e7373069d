"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    hamming_lower_bound,
)
from tests.helpers import collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.made_up import make_documents, replace_random_words, generate_text


def make_corpus():
    """Build near-threshold clusters, a chain of successive edits, a cluster large enough to split, and edge cases."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "A",
        "a b",
        "a\vB",
        "É",
        "é",
        "a b",
        "go " * 5000,
        "go go go go go",
    ]
    for _ in range(15):
        original = generate_text(rng, rng.randint(20, 200))
        texts += [
            replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(6)
        ]
    texts.append(generate_text(rng, 150))
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    cluster_base_text = generate_text(rng, 90)
    long_text = generate_text(rng, 60_000)
    texts += [
        replace_random_words(rng, cluster_base_text, rng.choice([1, 1, 2, 3]))
        for _ in range(400)
    ]
    texts += [long_text, replace_random_words(rng, long_text, 500)]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


@pytest.mark.parametrize(
    ("either_plan", "width", "percent"),
    [("small", 4, 85), ("large", 5, 80)],
    indirect=["either_plan"],
)
def test_clusters_and_pairs_match_brute_force(spark, either_plan, width, percent):
    texts = make_corpus()
    shingle_sets = {
        key: brute_force.make_shingles(text, width) for key, text in texts.items()
    }
    edges = brute_force.find_jaccard_pairs(shingle_sets, percent)
    expected_components = brute_force.find_connected_components(texts, edges)

    join = JaccardJoin(make_documents(spark, texts.items()), width, percent / 100)
    assert collect_rows(join.classes()) == Counter(
        (key, len(shingle_sets[key]), expected_components[key]) for key in texts
    )
    set_id_by_doc = dict(collect_rows(join.members(), "doc_id", "set_id").keys())
    expected_pairs = {
        tuple(sorted((set_id_by_doc[a], set_id_by_doc[b])))
        for a, b in edges
        if shingle_sets[a] != shingle_sets[b]
    }
    assert collect_rows(join.pairs(), "a", "b") == Counter(expected_pairs)


def test_threshold_is_inclusive_regardless_of_frequency_table(spark):
    docs_df = make_documents(spark, [(1, "a b c d e"), (2, "a b c d"), (3, "a b c x")])
    assert collect_rows(
        JaccardJoin(docs_df, shingle_words=1, threshold=0.8, counters=1).pairs()
    ) == {(1, 2, 0.8): 1}


def test_null_and_duplicate_ids(spark):
    docs_df = make_documents(
        spark, [(None, "p q"), (5, "p q"), (5, "p q"), (7, "P q"), (8, None), (9, None)]
    )
    clusters = collect_rows(JaccardJoin(docs_df).classes(), "doc_id", "component_id")
    assert clusters == {(None, None): 1, (5, 5): 2, (7, 5): 1, (8, 8): 1, (9, 9): 1}


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(random.Random(2), 100)
    docs_df = make_documents(
        spark,
        [
            *[(3, text), (1, text + " more")] * 2,
            (2, "other"),
            (2, "else"),
            (4, None),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (deduplicated_df.columns, collect_values(deduplicated_df, "doc_id")) == (
        docs_df.columns,
        [1, 2, 2, 4, 5],
    )


def test_empty_table(spark):
    assert JaccardJoin(make_documents(spark, [])).classes().count() == 0


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 6))
def test_suffix_filter_never_overestimates_hamming_distance(x, y, depth):
    assert hamming_lower_bound(np.array(sorted(x)), np.array(sorted(y)), depth) <= len(
        x ^ y
    )
