"""Tests for the output of the promotion, maintenance, erasure and export jobs. All test data is synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import coalesce, col, lit, year
from rollbook.functions.names import username_lower_first
from rollbook.plans import erasure, exports, maintenance, user_load
from rollbook.schema import QUARANTINE, USERS, USERS_TRANSFORMED
from rollbook.sources.dataset import read_table, create_scratch_store, write_dataset
from tests.helpers import (
    RUN_TS,
    with_failing_task,
    collect_rows,
    inject_write_failure,
    collect_values,
)

LATER_RUN_TS = RUN_TS + timedelta(hours=1)


@pytest.fixture
def odd_store(spark, odd_dir):
    return create_scratch_store(spark, odd_dir, USERS, USERS_TRANSFORMED)


def test_promote_transformed_is_idempotent(odd_store):
    transformed = odd_store(USERS_TRANSFORMED).read()
    before = collect_rows(odd_store(USERS).read())
    inserted_count = user_load.promote_transformed(odd_store, transformed, RUN_TS)
    outcomes = set(collect_values(odd_store(QUARANTINE).read(), "outcome"))
    assert {
        "null_username",
        "null_email",
        "too_long",
        "email_exists",
        "email_repeated",
    } <= outcomes
    assert user_load.promote_transformed(odd_store, transformed, LATER_RUN_TS) == 0
    after = collect_rows(odd_store(USERS).read())
    assert before < after and after.total() == before.total() + inserted_count


def test_apply_updates_reports_skipped_requests(spark, odd_dir, odd_store):
    requests = read_table(spark, odd_dir, "user_updates")
    existing_ids = set(collect_values(odd_store(USERS).read(), "id"))
    maintenance.apply_updates(odd_store, requests, RUN_TS)
    max_lengths = {
        "first_name": 50,
        "last_name": 50,
        "owner": 50,
        "retention_period": 20,
    }
    invalid_change_ids = {
        row.change_id
        for row in requests.collect()
        if row.user_id not in existing_ids
        or len((row.new_value or "").rstrip(" ")) > max_lengths.get(row.column_name, -1)
    }
    assert collect_values(
        odd_store(maintenance.SKIPPED_REQUESTS).read(), "change_id"
    ) == sorted(invalid_change_ids)


def test_purge_removes_only_expired_users(odd_store):
    before = odd_store(USERS).read()
    purged_ids = collect_values(
        maintenance.purge_expired(odd_store(USERS), RUN_TS).where("decision = 'purge'"),
        "id",
    )
    assert purged_ids
    assert collect_rows(odd_store(USERS).read()) == collect_rows(
        before.where(~col("id").isin(purged_ids))
    )


def test_erased_rows_match_receipts(spark, odd_dir, tmp_path):
    target_dir = str(tmp_path / "erased")
    receipts = erasure.erase_expired(spark, odd_dir, target_dir, RUN_TS)
    erased_counts = {
        name: sum(collect_values(receipts, count_col))
        for name, (_, count_col) in erasure.PERSONAL_DATA_TABLES.items()
    }
    for name, count in {"users": receipts.count(), **erased_counts}.items():
        before, after = (
            collect_rows(read_table(spark, dataset_dir, name))
            for dataset_dir in (odd_dir, target_dir)
        )
        assert after < before and before.total() - after.total() == count
    assert not set(collect_values(receipts, "id")) & set(
        collect_values(read_table(spark, target_dir, "users"), "id")
    )


def test_write_dataset_is_atomic(spark, tmp_path):
    with pytest.raises(Exception, match="stopped on purpose"):
        write_dataset(
            spark,
            {"first": spark.range(2), "second": with_failing_task(spark.range(2))},
            str(tmp_path / "new"),
        )
    assert not (tmp_path / "new").exists()
    with pytest.raises(FileExistsError):
        write_dataset(spark, {"first": spark.range(2)}, str(tmp_path))


def test_deduplicate_table_replaces_stored_rows(odd_store):
    deduplicated = maintenance.deduplicate_table(odd_store(USERS_TRANSFORMED))
    assert collect_rows(odd_store(USERS_TRANSFORMED).read()) == collect_rows(
        deduplicated.drop("copies")
    )


def test_legacy_migration_requires_empty_target_table(spark, odd_dir, odd_store):
    with pytest.raises(ValueError, match="already has accounts"):
        maintenance.migrate_legacy_users(
            odd_store(USERS), read_table(spark, odd_dir, "users_narrow"), RUN_TS
        )


def test_restarted_merge_is_consistent_with_id_mapping(spark, odd_dir, odd_store):
    legacy_users = read_table(spark, odd_dir, "users_narrow")
    last_id = odd_store(USERS).last_id()
    for failure_point in ("during", "after"):
        with pytest.raises(Exception, match="stopped on purpose"):
            maintenance.merge_store(
                inject_write_failure(odd_store, "users", failure_point),
                legacy_users,
                RUN_TS,
            )
    maintenance.merge_store(odd_store, legacy_users, RUN_TS)

    inserted_mapping = (
        odd_store(maintenance.MERGED_ID_MAPPING)
        .read()
        .where("outcome = 'inserted'")
        .drop("username")
    )
    expected = legacy_users.join(inserted_mapping, col("id") == col("old_id"))
    new_users = odd_store(USERS).read().where(col("id") > last_id)
    assert (
        collect_rows(new_users, *legacy_users.columns)
        == collect_rows(expected, "user_id", *legacy_users.columns[1:])
        != {}
    )
    assert set(collect_values(new_users, "owner")) == {"data_team"}


def test_failed_export_does_not_advance_watermark(spark, odd_dir, tmp_path):
    users = read_table(spark, odd_dir, "users")
    export_dir = str(tmp_path / "export")
    first_count = exports.export_changes(users, export_dir, datetime(2024, 1, 15))
    with pytest.raises(Exception, match="stopped on purpose"):
        exports.export_changes(with_failing_task(users), export_dir, RUN_TS)
    second_count = exports.export_changes(users, export_dir, RUN_TS)
    assert (
        first_count
        and second_count
        and exports.export_changes(users, export_dir, RUN_TS) == 0
    )
    exports.export_changes(users, export_dir, RUN_TS + timedelta(days=1))
    assert collect_values(
        exports.read_changes(spark, export_dir), "id"
    ) == collect_values(users, "id")


def test_monthly_reexport_overwrites_partition(spark, odd_dir, tmp_path):
    users = read_table(spark, odd_dir, "users")
    export_dir = str(tmp_path / "export")
    is_recent = coalesce(year("created_at") == 2024, lit(False))
    changed = users.where(is_recent).withColumn("owner", lit("someone else"))
    exports.export_by_month(users, export_dir)
    exports.export_by_month(changed, export_dir, months=["2024-01"])
    assert collect_rows(
        exports.read_by_month(spark, export_dir), *USERS.columns
    ) == collect_rows(users.where(~is_recent).union(changed))

    recent_export = exports.read_by_month(spark, export_dir, since=date(2024, 1, 1))
    assert collect_rows(recent_export, *USERS.columns) == collect_rows(changed)
    assert all("=2024-01/" in path for path in recent_export.inputFiles())


def test_monthly_export_drops_fully_purged_partitions(spark, odd_store, tmp_path):
    export_dir = str(tmp_path / "export")
    exports.export_by_month(odd_store(USERS).read(), export_dir)
    remaining = odd_store(USERS).read().where(year("created_at") == 2024)
    exports.export_by_month(remaining, export_dir)
    assert collect_rows(
        exports.read_by_month(spark, export_dir), *USERS.columns
    ) == collect_rows(remaining)
