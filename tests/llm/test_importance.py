"""Tests for importance resampling, evaluated on held-out documents."""

import random

import numpy as np
import pytest

from rollbook.llm.importance import (
    WeightingConfig,
    importance_resample,
    filter_by_importance,
)
from tests.helpers import collect_rows, collect_values
from tests.llm.made_up import make_documents, generate_text, table


def make_examples(spark, rows):
    return table(spark, rows, "doc_id bigint, wanted boolean")


def test_drops_junk_and_abuse_and_keeps_clean_documents(spark, either_plan):
    # The junk text and insults are synthetic test data.
    rng = random.Random(1)
    labels = {
        key: rng.choices(["clean", "junk", "abuse"], [6, 1, 1])[0]
        for key in range(2400)
    }
    text_generators = {
        "clean": lambda: generate_text(rng, 150),
        "junk": lambda: generate_text(rng, 150).upper().replace(" ", "!! "),
        "abuse": lambda: f"{generate_text(rng, 70)} numbskull {generate_text(rng, 40)} nitwit {generate_text(rng, 40)} dolt",
    }
    docs_df = make_documents(
        spark, [(key, text_generators[label]()) for key, label in labels.items()]
    )
    filtered_df = filter_by_importance(
        docs_df,
        make_examples(spark, [(key, labels[key] == "clean") for key in range(1200)]),
    )
    assert filtered_df.columns == docs_df.columns
    retained_ids = set(collect_values(filtered_df, "doc_id"))
    retention_rates = {
        label: np.mean(
            [key in retained_ids for key in range(1200, 2400) if labels[key] == label]
        )
        for label in text_generators
    }
    assert (
        retention_rates["clean"] >= 0.99
        and retention_rates["junk"] <= 0.03
        and retention_rates["abuse"] <= 0.05
    )


def test_detects_unseen_variants_of_abusive_words(spark):
    # The insult and its suffixes are synthetic test data.
    rng = random.Random(2)
    is_abusive = {key: rng.random() < 0.15 for key in range(1600)}
    texts = [
        (key, generate_text(rng, 100) + f" numbskull{key}ish" * is_abusive[key])
        for key in is_abusive
    ]
    filtered_df = filter_by_importance(
        make_documents(spark, texts),
        make_examples(spark, [(key, not is_abusive[key]) for key in range(800)]),
    )
    retained_ids = set(collect_values(filtered_df, "doc_id"))
    assert (
        np.mean([(key in retained_ids) != is_abusive[key] for key in range(800, 1600)])
        >= 0.99
    )


def test_top_k_sampling_is_proportional_to_weights(spark):
    texts = ["left", "right"] * 10_000
    target_examples = [
        (key, True) for key in range(8000) if key % 2 == 0 or key % 8 == 1
    ]
    sample_df = importance_resample(
        make_documents(spark, enumerate(texts)),
        make_examples(spark, target_examples),
        1000,
        [WeightingConfig(1.0)],
    )
    sampled_ids = collect_values(sample_df.where("kept"), "doc_id")
    assert len(sampled_ids) == 1000
    assert np.mean([texts[key] == "left" for key in sampled_ids]) == pytest.approx(
        0.8, abs=0.04
    )


def test_handles_edge_case_rows_regardless_of_partitioning(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, "c"),
        (5, "d " * 300_000),
        (6, "a b"),
    ]
    examples_df = make_examples(
        spark, [(4, True), (4, True), (None, True), (99, False), (6, None)]
    )
    sample_df = importance_resample(make_documents(spark, rows), examples_df)
    assert collect_rows(sample_df.where("not kept"), "doc_id", "log_weight") == {
        (1, None): 1,
        (2, None): 1,
        (3, None): 1,
    }
    assert collect_values(sample_df, "rank") == list(range(1, 9))
    assert collect_rows(
        importance_resample(make_documents(spark, rows).repartition(5), examples_df)
    ) == collect_rows(sample_df)


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    docs_df = make_documents(spark, [(None, "a b"), (None, " "), (1, "a b"), (1, None)])
    filtered_df = filter_by_importance(docs_df, make_examples(spark, [(1, True)]))
    assert collect_rows(filtered_df, "doc_id", "text") == {
        (None, "a b"): 1,
        (1, "a b"): 1,
    }


def test_empty_tables(spark):
    assert (
        importance_resample(
            make_documents(spark, []), make_examples(spark, [(1, True)])
        ).count()
        == 0
    )
    assert collect_values(
        importance_resample(
            make_documents(spark, [(1, "a")]), make_examples(spark, [])
        ),
        "kept",
    ) == [True]
