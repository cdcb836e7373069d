"""Test the daily load job end to end. All personal data is synthetic."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from rollbook.errors import InputChangedError, StaleDataError
from rollbook.plans.daily_load import DailyLoad, audit_run
from rollbook.schema import (
    ARCHIVE_TASK,
    CHECK_TASK,
    LOAD_TASK,
    METRICS,
    QUALITY_RESULTS,
    QUARANTINE,
    USERS,
    VALIDATE_TASK,
)
from rollbook.sources.archive import list_archive
from tests.helpers import (
    OLD_TS,
    RUN_TS,
    add_users,
    collect_rows,
    inject_write_failure,
    collect_values,
    write_file,
    write_people,
)

DELIVERY = {
    "Vít,Říha,vit@x.test": "inserted",
    "Ota,Vlk,": "null_email",
    f"Ota,{'V' * 51},long@x.test": "too_long",
    "Old,Hand,new@x.test": "username_exists",
    "Vit,Říha,other@x.test": "username_repeated",
    "Ida,Malá,old@x.test": "email_exists",
    "Eva,Říhová,vit@x.test": "email_repeated",
    "Eva,Říhová,eva@x.test": "username_repeated",
    f"Ota,Vlk,ota@x.test{' ' * 100}": "inserted",
}
DEFAULTS = ("data_team", "low", "1 year")
EXPECTED_USERS = {
    (1, "old_hand", "old@x.test", None, None, OLD_TS, OLD_TS, *DEFAULTS): 1,
    (2, "vit_řiha", "vit@x.test", "Vít", "Říha", RUN_TS, RUN_TS, *DEFAULTS): 1,
    (3, "ota_vlk", "ota@x.test".ljust(100), "Ota", "Vlk", RUN_TS, RUN_TS, *DEFAULTS): 1,
}
EXPECTED_REJECTED = {
    (row_id, outcome): 1
    for row_id, outcome in enumerate(DELIVERY.values(), start=1)
    if outcome != "inserted"
}


def make_daily_job(spark, store, tmp_path):
    add_users(store, ("old_hand", "old@x.test"))
    write_people(tmp_path / "input" / "people.csv", *DELIVERY)
    return DailyLoad(
        spark, str(tmp_path / "input"), store, str(tmp_path / "archive"), RUN_TS
    )


@pytest.fixture
def job(spark, store, tmp_path):
    return make_daily_job(spark, store, tmp_path)


def collect_task_attempts(store):
    return [
        (row.task_id, row.status, row.records_processed)
        for row in store(METRICS).read().orderBy("id").collect()
    ]


def test_missing_input_fails_before_load(job, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        replace(job, input_path=str(tmp_path / "nowhere")).run()
    assert collect_task_attempts(store) == [(CHECK_TASK, "failed", None)]
    assert "nowhere" in store(METRICS).read().first().error_message
    assert sorted(path.name for path in Path(store.path).iterdir()) == [
        "etl_metrics",
        "users",
    ]


def test_stale_input_leaves_users_unchanged_and_is_not_archived(spark, job, store):
    job.run()
    with pytest.raises(StaleDataError):
        replace(job, run_ts=RUN_TS + timedelta(days=1)).run()
    assert collect_rows(store(USERS).read()) == EXPECTED_USERS
    assert collect_task_attempts(store)[4:] == [
        (CHECK_TASK, "success", None),
        (LOAD_TASK, "success", 0),
        (VALIDATE_TASK, "failed", None),
    ]
    assert collect_values(
        store(QUALITY_RESULTS).read().where("check_name = 'has_data'"), "passed"
    ) == [False, True]
    assert [entry.run_ts for entry in list_archive(spark, job.archive_dir)] == [RUN_TS]
    assert collect_rows(audit_run(replace(job, run_ts=RUN_TS + timedelta(days=1)))) == {
        ("people.csv", 0, 0): 1
    }


def test_retries_after_each_write_failure_match_uninterrupted_run(spark, job, store):
    failure_points = [
        (table, phase)
        for table in ("quarantine", "users", "data_quality_results")
        for phase in ("during", "after")
    ]
    for table, phase in failure_points:
        with pytest.raises(Exception, match="stopped on purpose"):
            replace(job, store=inject_write_failure(store, table, phase)).run()
        assert store(USERS).read().count() == (
            1 if failure_points.index((table, phase)) < 3 else 3
        )
        assert list_archive(spark, job.archive_dir) == []
    job.run()
    job.run()

    assert collect_rows(store(USERS).read()) == EXPECTED_USERS
    assert (
        collect_rows(store(QUARANTINE).read(), "row_id", "outcome") == EXPECTED_REJECTED
    )
    assert collect_values(store(QUALITY_RESULTS).read(), "id") == [1, 2, 3, 4, 5, 6]
    assert len(list_archive(spark, job.archive_dir)) == 1
    assert collect_rows(audit_run(job)) == {("people.csv", 2, len(DELIVERY)): 1}
    assert collect_task_attempts(store) == [
        (CHECK_TASK, "success", None),
        *[(LOAD_TASK, "failed", None)] * 4,
        (LOAD_TASK, "success", 2),
        *[(VALIDATE_TASK, "failed", None)] * 2,
        (VALIDATE_TASK, "success", None),
        (ARCHIVE_TASK, "success", None),
    ]


def test_restart_records_killed_attempt_and_archives_only_loaded_files(
    spark, job, store, tmp_path
):
    class KilledBeforeArchiving(DailyLoad):
        def archive(self):
            raise SystemExit

    with pytest.raises(SystemExit):
        KilledBeforeArchiving(**vars(job)).run()
    with pytest.raises(FileNotFoundError, match="lacks input"):
        audit_run(job)
    write_people(tmp_path / "input" / "late.csv", "Too,Late,late@x.test")
    job.run()
    assert collect_task_attempts(store)[3:] == [
        (ARCHIVE_TASK, "failed", None),
        (ARCHIVE_TASK, "success", None),
    ]
    assert [entry.file_name for entry in list_archive(spark, job.archive_dir)] == [
        "people.csv"
    ]
    with pytest.raises(InputChangedError, match="run time of their own"):
        job.run()


def test_input_can_be_corrected_until_rows_are_written(job, store, tmp_path):
    write_file(tmp_path / "input" / "people.csv", "wrong,header")
    with pytest.raises(ValueError, match="lacks the columns"):
        job.run()
    write_people(tmp_path / "input" / "people.csv", *DELIVERY)
    with pytest.raises(Exception, match="stopped on purpose"):
        replace(job, store=inject_write_failure(store, "quarantine", "after")).run()
    write_people(tmp_path / "input" / "people.csv", "Someone,Else,else@x.test")
    with pytest.raises(InputChangedError, match="people.csv changed"):
        job.run()


def test_malformed_lines_are_quarantined_and_not_inserted(job, store, tmp_path):
    # Intentionally malformed: an extra comma, a newline inside quotes, a repeated header and a missing field.
    malformed_lines = [
        "Jan,Novák, Jr.,jan@x.test",
        'Ida,Malá,"ida@',
        'byt 2, Brno,x.test"',
        "First_Name,last_name,email",
        "Eva,e@x.test",
    ]
    write_people(
        tmp_path / "input" / "people.csv",
        *malformed_lines,
        '"Ota ""O"", ml.",Vlk,ota@x.test',
    )
    job.run()
    assert collect_values(store(USERS).read(), "username") == [
        "old_hand",
        'ota_"o",_ml._vlk',
    ]
    assert collect_rows(store(QUARANTINE).read(), "malformed_line", "outcome") == {
        (line, "malformed"): 1 for line in malformed_lines
    }
    assert collect_rows(audit_run(job)) == {("people.csv", 1, 6): 1}


def test_colliding_and_missing_row_ids_do_not_duplicate_emails_or_drop_rows(
    job, store, tmp_path
):
    header = "row_id,first_name,last_name,email"
    write_file(
        tmp_path / "input" / "people.csv",
        header,
        "1,A,A,same",
        "2,C,C,c",
        ",D,D,d",
        "2,C,C,c",
    )
    write_file(
        tmp_path / "input" / "second.csv",
        header,
        "1,B,B,same",
        "2,C,C,other",
        "x,E,E,e",
    )
    job.load()
    assert collect_rows(store(USERS).read().where("id > 1"), "id", "email") == {
        (2, "same"): 1,
        (3, "c"): 1,
        (4, "d"): 1,
    }
    assert collect_rows(store(QUARANTINE).read(), "file_name", "outcome") == {
        ("people.csv", "username_repeated"): 1,
        ("second.csv", "email_repeated"): 1,
        ("second.csv", "username_repeated"): 1,
        ("second.csv", "malformed"): 1,
    }
