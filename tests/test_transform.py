"""Tests for the user transform and column defaults."""

import getpass

from rollbook.operators.constraints import apply_defaults
from rollbook.operators.transform import compact, preview, transform_users
from rollbook.schema import QUALITY_RESULTS, USERS, USERS_TRANSFORMED
from rollbook.sources.dataset import read_table
from rollbook.sources.literal import create_local_df
from tests.helpers import RUN_TS, collect_rows

PEOPLE_SCHEMA = "country string, email string, last_name string, first_name string"


def test_transform_preserves_all_rows_and_selects_target_columns(spark):
    people = create_local_df(
        spark, [("CZ", " V@x.test", "Říha", "Vít")] * 2 + [(None,) * 4], PEOPLE_SCHEMA
    )
    transformed = transform_users(people, RUN_TS)
    assert transformed.columns == USERS_TRANSFORMED.columns
    assert collect_rows(transformed) == {
        ("Vít", "Říha", " V@x.test", "vit_řiha", RUN_TS, RUN_TS): 2,
        (None, None, None, "", RUN_TS, RUN_TS): 1,
    }


def test_transform_returns_no_rows_for_empty_input(spark):
    assert transform_users(create_local_df(spark, [], PEOPLE_SCHEMA)).count() == 0


def test_preview_timestamps_match_full_output(spark):
    transformed = transform_users(
        create_local_df(spark, [("CZ", "e", "l", "f")] * 30, PEOPLE_SCHEMA)
    )
    preview_rows = preview(transformed).collect()
    assert len(preview_rows) == 20
    assert set(preview_rows) == set(transformed.collect())


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    input_schema = (
        "username string, email string, owner string, updated_at timestamp_ntz"
    )
    filled = apply_defaults(
        create_local_df(spark, [("u", "e", None, None)], input_schema), USERS, RUN_TS
    )
    assert collect_rows(filled) == {
        (None, "u", "e", None, None, RUN_TS, None, None, "low", "1 year"): 1
    }


def test_execution_by_defaults_to_current_os_user(spark):
    filled = apply_defaults(
        create_local_df(spark, [("t",)], "table_name string"), QUALITY_RESULTS, RUN_TS
    )
    assert collect_rows(filled, "execution_date", "execution_by") == {
        (RUN_TS, getpass.getuser()): 1
    }


def test_compact_is_idempotent(spark, odd_dir):
    deduplicated = compact(read_table(spark, odd_dir, "users_transformed")).drop(
        "copies"
    )
    assert collect_rows(compact(deduplicated).drop("copies")) == collect_rows(
        deduplicated
    )
