"""Test CLI commands, defaults and exit codes. All personal data is synthetic."""

import pytest

from rollbook.cli import build_parser, main
from rollbook.plans import exports
from rollbook.schema import USERS
from rollbook.sources.dataset import read_table
from rollbook.streaming.monitor import RUN_STATES
from tests.helpers import RUN_TS, collect_values, write_people


@pytest.fixture
def run(spark, store, tmp_path):
    environ = {
        "STORE_PATH": store.path,
        "ARCHIVE_PATH": str(tmp_path / "archive"),
        "INPUT_PATH": str(tmp_path / "input"),
    }
    write_people(
        tmp_path / "input" / "people.csv", "Ota,Čech,ota@x.test", "Ida,Malá,ida@x.test"
    )
    return lambda command, *argv: main(
        [command, "--run-time", RUN_TS.isoformat(), *map(str, argv)], environ
    )


def test_config_precedence_is_args_then_env_then_defaults():
    def parse_input_and_table(argv, environ):
        args = build_parser(environ).parse_args(argv)
        return args.input, args.table

    environ = {"INPUT_PATH": "from-env", "OUTPUT_TABLE": "env_table"}
    assert parse_input_and_table(["strict-append"], {}) == ("data/input", "users")
    assert parse_input_and_table(["append-transformed"], {}) == (
        "data/input",
        "users_transformed",
    )
    assert parse_input_and_table(["strict-append"], environ) == (
        "from-env",
        "env_table",
    )
    assert parse_input_and_table(["strict-append", "given"], environ) == (
        "given",
        "env_table",
    )
    assert parse_input_and_table(
        ["strict-append", "given", "given_table"], environ
    ) == ("given", "given_table")


@pytest.mark.parametrize(
    "command",
    ["manifest", "daily-load", "strict-append", "append-transformed", "load-mixed"],
)
def test_missing_input_exits_with_1(run, tmp_path, caplog, command):
    assert run(command, tmp_path / "nowhere.csv") == 1
    assert "nowhere.csv" in caplog.text


def test_strict_append_rejects_duplicate_load(run, store, caplog):
    assert [run("strict-append") for _ in range(2)] == [0, 1]
    assert "Read 2 rows" in caplog.text and "Refused people.csv" in caplog.text
    assert collect_values(store(USERS).read(), "username") == ["ida_mala", "ota_čech"]


def test_init_load_export_restore_and_purge(spark, run, store, tmp_path):
    assert run("init-store", "--samples") == run("daily-load") == run("upsert") == 0
    assert (
        run("export-months", tmp_path / "months")
        == run("restore", tmp_path / "restored")
        == 0
    )
    assert (
        run(
            "export-changes",
            tmp_path / "changes",
            "--run-time",
            "2024-01-31T00:00+01:00",
        )
        == 0
    )
    assert exports.read_by_month(spark, str(tmp_path / "months")).count() == 7
    assert exports.read_changes(spark, str(tmp_path / "changes")).count() == 7
    assert (tmp_path / "restored" / "people.csv").read_bytes() == (
        tmp_path / "input" / "people.csv"
    ).read_bytes()
    assert run("purge", "--run-time", "2025-01-30T12:00") == 0
    assert store(USERS).read().count() == 0


def test_migration_commands(run, store, odd_dir):
    legacy_path = f"{odd_dir}/users_narrow.parquet"
    assert run("widen", legacy_path) == run("merge-store", legacy_path) == 0
    for command in ("record-history", "apply-updates", "change-emails"):
        assert run(command, f"{odd_dir}/user_updates.parquet") == 0
    assert run("backfill", "--first-day", "2024-01-01", "--last-day", "2024-01-02") == 0
    assert store(USERS).read().count() == 80


def test_stream_commands(spark, run, store, odd_dir, tmp_path):
    read_table(spark, odd_dir, "etl_metrics").write.parquet(str(tmp_path / "landing"))
    assert (
        run("stream", "runs", tmp_path / "landing", "--checkpoint", tmp_path / "runs")
        == 0
    )
    assert run("stream-load", "--checkpoint", tmp_path / "load") == 0
    assert store(RUN_STATES).read().count() > 0
    assert store(USERS).read().count() == 2


def test_query_uses_run_time_and_writes_output(spark, run, odd_dir, tmp_path):
    assert (
        run(
            "query",
            "freshness_check",
            odd_dir,
            "--run-time",
            "2030-01-01",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert collect_values(spark.read.parquet(str(tmp_path / "out")), "has_data") == [
        0,
        0,
        0,
        0,
    ]
