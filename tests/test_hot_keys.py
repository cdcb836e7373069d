"""Tests that core operators return exact results and mitigate skew when one key has a third of all rows."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, pmod, spark_partition_id, when
from rollbook.operators.components import connected_components
from rollbook.operators.email_waves import plan_email_changes
from rollbook.operators.keys import skew_aware_join
from rollbook.operators.ordering import (
    OrderedGroups,
    assign_ids,
    group_lead,
    last_non_null,
    group_lag,
    running_sum,
)
from rollbook.sources.dataset import SCHEMAS
from rollbook.sources.literal import create_local_df
from tests import by_hand
from tests.helpers import RUN_TS, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(ROW_COUNT).select(
        "id", key.alias("key"), pmod(F.hash("id"), 3).alias("value")
    )


def get_max_task_share(df, partition_col):
    return max(collect_rows(df, partition_col).values()) / ROW_COUNT


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, skewed, how):
    lookup = spark.range(0, 600, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    assert collect_rows(skew_aware_join(skewed, lookup, ["key"], how)) == collect_rows(
        skewed.join(lookup, "key", how)
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup = spark.range(600).select(col("id").alias("key"), col("id").alias("found"))
    assert (
        get_max_task_share(skewed.join(lookup, "key", "left"), spark_partition_id())
        > 1 / 3
    )
    assert (
        get_max_task_share(
            skew_aware_join(skewed, lookup, ["key"]), spark_partition_id()
        )
        < 1 / 5
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_assign_ids_follows_sort_order_regardless_of_partitioning(spark, partitions):
    df = (
        spark.range(ROW_COUNT)
        .select((col("id") ** 4).cast("bigint").alias("place"))
        .repartition(partitions)
    )
    assert collect_rows(assign_ids(df, 2**40, ["place"])) == Counter(
        (n**4, 2**40 + n + 1) for n in range(ROW_COUNT)
    )


def test_ordered_groups_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("id")
    value = col("value")
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    actual = groups.with_columns(
        before=group_lag(value), after=group_lead(value), total=running_sum(value)
    )
    expected = skewed.select(
        "id", *(function(value).over(window) for function in (lag, lead, F.sum))
    )
    assert collect_rows(actual.rows, "id", "before", "after", "total") == collect_rows(
        expected
    )
    assert get_max_task_share(groups.sliced, "_slice") < 1 / 5


def test_last_non_null_forward_fills_across_slices(skewed):
    sparse_value = when(col("id") % 1100 == 3, col("id"))
    actual = (
        OrderedGroups.of(skewed, ["key"], ["id"])
        .with_columns(last=last_non_null(sparse_value))
        .rows
    )
    assert collect_rows(actual, "id", "last") == collect_rows(
        skewed,
        "id",
        last(sparse_value, True).over(Window.partitionBy("key").orderBy("id")),
    )


def test_group_lead_skips_slices_emptied_by_filter(skewed):
    endpoints = OrderedGroups.of(skewed, ["key"], ["id"]).where(
        col("id").isin(0, ROW_COUNT - 3)
    )
    actual = endpoints.with_columns(after=group_lead(col("id")))
    assert collect_rows(actual.rows, "id", "after") == {
        (0, ROW_COUNT - 3): 1,
        (ROW_COUNT - 3, None): 1,
    }


def test_connected_components_with_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-(2**62), -(2**62) + 1000), 200)
    edges = [*zip(chain, chain[1:]), *((9000, leaf) for leaf in range(8000, 8300))]
    edges += [tuple(rng.sample(range(400), 2)) for _ in range(220)]
    actual = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert collect_rows(actual) == Counter(
        pair
        for pair in by_hand.find_connected_components(edges).items()
        if pair[0] != pair[1]
    )


def test_plan_email_changes_with_long_chains_cycles_and_shared_emails(spark):
    current_emails = {user_id: f"a{user_id}" for user_id in range(400)}
    requested_emails = {
        user_id: f"a{user_id + 1}"
        for user_id in [
            *range(150),
            *range(200, 240),
            *range(300, 320),
            *range(350, 390),
        ]
    }
    requested_emails |= {150: "free", 240: "a200", 390: "also free"}
    current_emails |= {350: "a205", 100: "a101", 395: "a30"}
    requested_emails |= {100: "free too", 395: "free as well"}
    users = create_local_df(spark, current_emails.items(), "id bigint, email string")
    request_rows = [
        (user_id, user_id, RUN_TS - timedelta(seconds=user_id), RUN_TS, "email", email)
        for user_id, email in requested_emails.items()
    ]
    requests = create_local_df(spark, request_rows, SCHEMAS["user_updates"])

    expected = by_hand.simulate_email_changes(users.collect(), requests.collect())
    assert max(wave or 0 for *_, wave in expected) == 100
    assert collect_rows(plan_email_changes(users, requests)) == Counter(expected)
