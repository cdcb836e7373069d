"""Tests for query plan properties that determine scalability on a large cluster."""

import pytest

from rollbook import scratch
from rollbook.operators.quality import freshness_result
from rollbook.queries import feed, rules, usernames
from rollbook.queries.catalog import QUERIES
from rollbook.sources import files
from rollbook.sources.dataset import read_table
from tests.helpers import RUN_TS, get_physical_plan

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("usernames", "feed", "monitoring"))
]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_cross_joins_and_python_udfs(spark, odd_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def test_transform_prunes_columns_and_does_not_shuffle(spark, odd_dir):
    plan = get_physical_plan(usernames.transform_people(spark, odd_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,first_name:string,last_name:string,email:string>"
        in plan
    )
    assert "Exchange" not in plan


def test_date_filter_is_pushed_down(spark, odd_dir):
    assert "GreaterThanOrEqual(created_at,2024-01-29T00:00)" in get_physical_plan(
        rules.users_created_since(spark, odd_dir)
    )


def test_freshness_filter_is_pushed_down(spark, odd_dir):
    check = freshness_result(
        read_table(spark, odd_dir, "users"), "users", RUN_TS.date(), 60
    )
    assert "GreaterThanOrEqual(created_at,2024-01-30T00:00)" in get_physical_plan(check)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_path, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    with scratch.scratch_scope(spark):
        scoped_path, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert (files.exists(spark, unscoped_path), files.exists(spark, scoped_path)) == (
        True,
        False,
    )


def test_sample_is_limited_before_shuffle(spark, odd_dir):
    assert "row_number(), 25, Partial" in get_physical_plan(
        feed.review_sample(spark, odd_dir)
    )


def test_materialize_writes_to_shared_scratch_dir(spark):
    path, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None) or "rollbook-"
    ).removeprefix("file:") in path


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.rollbook.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.scratch_path(spark, "anything")
