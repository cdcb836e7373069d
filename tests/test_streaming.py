"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and failure points."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from rollbook.operators.keys import first_per_key
from rollbook.operators.transform import transform_users
from rollbook.operators.updates import get_latest_changes, update_with_touch
from rollbook.schema import PERSON_COLUMNS, QUARANTINE, USERS
from rollbook.sources.archive import list_archive
from rollbook.sources.dataset import read_table, create_scratch_store
from rollbook.streaming import monitor, people, updates
from rollbook.streaming.runner import stream_extracts
from tests.helpers import (
    OLD_TS,
    RUN_TS,
    add_users,
    collect_rows,
    inject_write_failure,
    collect_values,
    write_people,
)


def updated_at_once(requests, users):
    changed = update_with_touch(
        users, get_latest_changes(requests), "id", "received_at"
    )
    return changed.unionByName(users.join(changed.select("id"), "id", "left_anti"))


# Stream name -> (source table, streaming job, target table spec, equivalent batch computation).
STREAMS = {
    "transform": (
        "people_raw",
        people.append_transformed,
        people.TRANSFORMED_ROWS,
        lambda df, _: transform_users(df, col("arrived_at"), keep=["row_id"]),
    ),
    "first_seen": (
        "people_raw",
        people.drop_resent_rows,
        people.FIRST_SEEN,
        lambda df, _: first_per_key(df, PERSON_COLUMNS, "row_id"),
    ),
    "quality": (
        "people_raw",
        people.track_quality,
        people.QUALITY_BY_DAY,
        lambda df, _: people.aggregate_quality_by_day(df),
    ),
    "updates": ("user_updates", updates.keep_users_current, USERS, updated_at_once),
    "runs": (
        "etl_metrics",
        monitor.monitor_runs,
        monitor.RUN_STATES,
        lambda df, _: monitor.compute_run_states(df),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_failures_and_replays(
    spark, odd_dir, tmp_path, name
):
    source, job, spec, batch_fn = STREAMS[name]
    df = read_table(spark, odd_dir, source)
    store = create_scratch_store(spark, odd_dir, USERS)
    expected = collect_rows(batch_fn(df, store(USERS).read()), *spec.columns)
    landing_dir = str(tmp_path / "landing")
    key = col(df.columns[0])

    def run_stream(store):
        job(
            stream_extracts(spark, landing_dir, source),
            store(spec),
            str(tmp_path / "checkpoint"),
        )

    for batch_filter, failure_point in [
        (key < 400, "during"),
        (key.between(400, 899), "after"),
    ]:
        df.where(batch_filter).write.mode("append").parquet(landing_dir)
        with pytest.raises(Exception, match="stopped on purpose"):
            run_stream(inject_write_failure(store, spec.name, failure_point))
        run_stream(store)
    df.where(key >= 900).write.mode("append").parquet(landing_dir)
    run_stream(store)
    run_stream(store)
    assert collect_rows(store(spec).read()) == expected


def test_second_stream_to_same_table_is_not_treated_as_replay(
    spark, odd_dir, store, tmp_path
):
    df = read_table(spark, odd_dir, "people_raw")
    df.write.parquet(str(tmp_path / "landing"))
    for checkpoint in ("first", "second"):
        stream = stream_extracts(spark, str(tmp_path / "landing"), "people_raw")
        people.append_transformed(
            stream, store(people.TRANSFORMED_ROWS), str(tmp_path / checkpoint)
        )
    assert store(people.TRANSFORMED_ROWS).read().count() == 2 * df.count()


def test_incremental_file_load_matches_batch_load(spark, store, tmp_path):
    dirs = [str(tmp_path / name) for name in ("input", "archive", "checkpoint")]
    add_users(store, ("old_hand", "old@x.test"))

    def run_stream(store):
        people.load_new_files(spark, dirs[0], store, *dirs[1:], RUN_TS)

    # All personal data in this test is synthetic.
    first_file = write_people(
        tmp_path / "input" / "1.csv", "Ida,Malá,old@x.test", "Ota,Vlk,ota@x.test"
    )
    for failure_point in ("during", "after"):
        with pytest.raises(Exception, match="stopped on purpose"):
            run_stream(inject_write_failure(store, "users", failure_point))
    run_stream(store)

    write_people(Path(first_file), "Not,Read,again@x.test")
    write_people(
        tmp_path / "input" / "2.csv",
        "Ida,Malá,ida@x.test",
        "Eva,Bílá,ota@x.test",
        "Vít,Sova,vit@x.test",
    )
    write_people(tmp_path / "input" / "3.csv")
    run_stream(store)

    assert collect_rows(store(USERS).read(), "id", "username") == {
        (1, "old_hand"): 1,
        (2, "ota_vlk"): 1,
        (3, "vit_sova"): 1,
    }
    assert collect_rows(
        store(QUARANTINE).read(), "file_name", "username", "outcome"
    ) == {
        ("1.csv", "ida_mala", "email_exists"): 1,
        ("2.csv", "ida_mala", "username_repeated"): 1,
        ("2.csv", "eva_bila", "email_exists"): 1,
    }
    assert [entry.file_name for entry in list_archive(spark, dirs[1])] == [
        "1.csv",
        "2.csv",
        "3.csv",
    ]
    assert RUN_TS not in collect_values(store(USERS).read(), "created_at")


def test_archives_file_with_same_name_as_in_earlier_run(spark, store, tmp_path):
    for sender, run_ts in (("first", OLD_TS), ("second", RUN_TS)):
        write_people(tmp_path / sender / "a.csv", f"Made,Up {sender},{sender}@x.test")
        dirs = (str(tmp_path / name) for name in ("archive", f"{sender}-checkpoint"))
        people.load_new_files(spark, str(tmp_path / sender), store, *dirs, run_ts)
    assert [
        entry.run_ts for entry in list_archive(spark, str(tmp_path / "archive"))
    ] == [OLD_TS, RUN_TS]
