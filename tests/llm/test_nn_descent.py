"""Tests for NN-descent, checked against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollbook.llm.nn_descent import _best_lists, nn_descent
from tests.helpers import collect_rows
from tests.llm import brute_force
from tests.llm.made_up import table


def make_vectors(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<float>, label int")


def compute_expected_clusters(rows, threshold):
    edges = brute_force.find_cosine_pairs(rows, threshold)
    degrees = Counter(key for edge in edges for key in edge)
    component_ids = brute_force.find_connected_components(
        [row[0] for row in rows], edges
    )
    return Counter(
        (key, degrees[key], component_ids[key], key == component_ids[key])
        for key, _, _ in rows
    )


def make_near_duplicate_vectors():
    """Build four clusters of 40 vectors from two independent offsets. A vector's weakest edges all go to the opposite cluster."""
    centres = np.zeros((4, 24))
    centres[:, :3] = [[1, 0, 0], [1, 0.15, 0], [1, 0, 0.15], [1, 0.15, 0.15]]
    points = np.repeat(centres, 40, axis=0) + 0.001 * np.random.default_rng(
        4
    ).standard_normal((160, 24))
    return [(key, vector, 0) for key, vector in enumerate(points.tolist())]


def test_edges_match_brute_force(spark, either_plan):
    """Cover near-threshold pairs, a chain, a cluster larger than any leaf or neighbour list, and exact duplicates."""
    rng = np.random.default_rng(1)
    points = rng.standard_normal((700, 24))
    near_duplicates = points[:150] + 0.35 * rng.standard_normal((150, 24))
    chain = points[200] + np.cumsum(0.25 * rng.standard_normal((30, 24)), axis=0)
    dense_cluster = points[201] + 0.22 * rng.standard_normal((400, 24))
    vectors = np.vstack(
        [points, near_duplicates, chain, dense_cluster, points[[0] * 20]]
    ).tolist()
    rows = [
        (int(key), vector, int(key % 7 == 0))
        for key, vector in zip(rng.permutation(len(vectors)), vectors)
    ]

    graph = nn_descent(make_vectors(spark, rows), 0.93, label_col="label")
    assert collect_rows(graph.classes()) == compute_expected_clusters(rows, 0.93)
    assert (
        graph.recall == 1
        and graph.links().where("cosine < 0.93 OR a >= b").count() == 0
    )


def test_merges_barely_connected_dense_clusters_without_storing_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr("rollbook.llm.nn_descent._CROWD_BLOCK", 150)
    centres = np.zeros((2, 24))
    centres[:, :2] = [[1, 0], [0.915, np.sqrt(1 - 0.915**2)]]
    points = np.repeat(centres, 300, axis=0) + 0.012 * np.random.default_rng(
        3
    ).standard_normal((600, 24))
    rows = [
        (key, vector, 0)
        for key, vector in enumerate([*points.tolist(), *points[:40].tolist()])
    ]
    graph = nn_descent(make_vectors(spark, rows), 0.93)
    actual = collect_rows(graph.classes())
    assert actual == compute_expected_clusters(rows, 0.93) and {
        component for _, _, component, _ in actual
    } == {0}
    assert graph.edges.count() <= 32 * 600


def test_near_duplicates_with_full_neighbour_lists_form_one_component(spark):
    rows = make_near_duplicate_vectors()
    clusters_df = nn_descent(make_vectors(spark, rows), 0.93).classes()
    assert collect_rows(clusters_df, "n_links", "component_id") == {(159, 0): 160}
    assert collect_rows(clusters_df) == compute_expected_clusters(rows, 0.93)


def test_strong_edge_pruned_from_both_neighbour_lists_still_merges_clusters(
    spark, monkeypatch, as_if_large
):
    """Cover two clusters joined by one edge, an isolated cluster, exact duplicates, and a cluster with another label."""
    monkeypatch.setattr("rollbook.llm.nn_descent._CROWD_BLOCK", 7)
    angles = np.radians([*[0] * 40, 20, 25, *[45] * 40, *[120] * 40])
    points = 0.001 * np.random.default_rng(5).standard_normal((len(angles), 24))
    points[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    rows = [
        (key, vector, 0)
        for key, vector in enumerate([*points.tolist(), *points[39:42].tolist()])
    ]
    rows += [(200 + key, vector, 1) for key, vector, _ in rows[:40]]
    clusters_df = nn_descent(
        make_vectors(spark, rows), 0.93, label_col="label"
    ).classes()
    assert collect_rows(clusters_df, "component_id") == {
        (0,): 85,
        (82,): 40,
        (200,): 40,
    }
    assert collect_rows(clusters_df) == compute_expected_clusters(rows, 0.93)


def test_recall_audit_reports_search_stopped_early(spark, caplog):
    vectors = np.random.default_rng(2).standard_normal((4000, 32)).tolist()
    graph = nn_descent(
        make_vectors(spark, [(key, vector, 0) for key, vector in enumerate(vectors)]),
        0.6,
        1,
        1,
        max_iterations=1,
    )
    assert 0 < graph.recall < 1 and "audited recall" in caplog.text


def test_recall_audit_detects_edges_lost_to_neighbour_list_truncation(
    spark, monkeypatch, caplog
):
    def get_lists_with_crowded_flag_cleared(candidates, config):
        return _best_lists(candidates, config).withColumn("crowded", lit(False))

    monkeypatch.setattr(
        "rollbook.llm.nn_descent._best_lists", get_lists_with_crowded_flag_cleared
    )
    graph = nn_descent(
        make_vectors(spark, make_near_duplicate_vectors()), 0.93, max_iterations=1
    )
    assert graph.recall == pytest.approx(32 / 159) and "audited recall" in caplog.text


def test_recall_audit_detects_neighbours_in_different_components(spark, monkeypatch):
    monkeypatch.setattr(
        "rollbook.llm.nn_descent.connected_components",
        lambda _: table(spark, [(1, 0)], "node long, component long"),
    )
    rows = [(key, [1.0, key / 100], 0) for key in range(3)]
    assert nn_descent(
        make_vectors(spark, rows), 0.93, max_iterations=1
    ).recall == pytest.approx(1 / 3)


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(key, vector, 1) for key, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (23, [1.0, 0.0], 1),
        (24, [3e38, 1e30], 1),
        (25, [1.0, -0.0], 1),
        (26, [1.0, 0.0], 2),
    ]
    assert collect_rows(
        nn_descent(make_vectors(spark, rows), 0.93, label_col="label").classes()
    ) == compute_expected_clusters(rows, 0.93)


def test_duplicate_rows_and_empty_table(spark):
    assert collect_rows(
        nn_descent(make_vectors(spark, [(1, [1.0], None)] * 2), 0.9).classes()
    ) == {(1, 1, 1, True): 2}
    assert nn_descent(make_vectors(spark, []), 0.9).classes().count() == 0
