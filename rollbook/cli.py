"""The command line: one command per job. It exits with 0 on success and with 1 on any failure."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import ConstraintError
from rollbook.functions.names import USERNAME_RULES
from rollbook.functions.times import utc_now
from rollbook.plans import (
    erasure,
    exports,
    keyless_load,
    maintenance,
    store_setup,
    user_load,
)
from rollbook.plans.daily_load import DailyLoad, audit_run
from rollbook.plans.database_load import load_into_database
from rollbook.plans.sender_load import load_sender_files
from rollbook.plans.strict_append import append_strict
from rollbook.queries.catalog import QUERIES
from rollbook.schema import USERS, USERS_TRANSFORMED, TableSpec
from rollbook.session import build_session
from rollbook.sources.archive import restore_snapshot
from rollbook.sources.csv import input_manifest, read_people
from rollbook.sources.database_table import DatabaseStore, DatabaseTable
from rollbook.sources.jdbc import Database
from rollbook.sources.parquet_table import FolderStore
from rollbook.sources.table import Store
from rollbook.streaming import monitor, people, updates
from rollbook.streaming.runner import stream_extracts

log = logging.getLogger(__name__)

DEFAULT_INPUT = "data/input"
DEFAULT_ARCHIVE = "data/archive"

# For each stream over Parquet files: the columns it reads, its job and the table it keeps.
STREAMING_JOBS = {
    "transform": ("people_raw", people.append_transformed, people.TRANSFORMED_ROWS),
    "first-seen": ("people_raw", people.drop_resent_rows, people.FIRST_SEEN),
    "quality": ("people_raw", people.track_quality, people.QUALITY_BY_DAY),
    "updates": ("user_updates", updates.keep_users_current, USERS),
    "runs": ("etl_metrics", monitor.monitor_runs, monitor.RUN_STATES),
}


def main(
    argv: Sequence[str] | None = None, environ: Mapping[str, str] = os.environ
) -> int:
    """Run one command and return its exit code."""
    args = build_parser(environ).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except Exception:
        log.exception("The job failed")
        return 1
    return 0


def init_store(spark: SparkSession, args: Namespace) -> None:
    """Create the users and audit tables if absent, and add the seed accounts."""
    accounts = store_setup.SEED_ACCOUNTS + (
        store_setup.SAMPLE_ACCOUNTS if args.samples else ()
    )
    store_setup.init_store(_create_store(spark, args), args.run_time, accounts)


def manifest(spark: SparkSession, args: Namespace) -> None:
    """List the input files with their sizes and row counts."""
    _print_file_report(input_manifest(spark, args.input, dict(args.csv_option)))


def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Check, load, validate and archive the input. Give the same --run-time again to resume."""
    _create_daily_job(spark, args).run()


def audit(spark: SparkSession, args: Namespace) -> None:
    """Count, from what is stored, each file's users and archived rows of the daily load at --run-time."""
    _print_file_report(audit_run(_create_daily_job(spark, args)))


def strict_append(spark: SparkSession, args: Namespace) -> None:
    """Append each input file to users whole, and fail if any breaks a rule."""
    users = _create_store(spark, args)(USERS.named(args.table))
    report = append_strict(users, args.input, args.run_time, dict(args.csv_option))
    if refused := report.where("exit_code <> 0").count():
        raise ConstraintError(f"{refused} of the files at {args.input} were refused")


def append_transformed(spark: SparkSession, args: Namespace) -> None:
    """Transform every input row, show the first ones, and append all of them to a keyless table."""
    table = _create_store(spark, args)(USERS_TRANSFORMED.named(args.table))
    rule = USERNAME_RULES[args.rule]
    keyless_load.append_transformed(
        table,
        args.input,
        args.run_time,
        rule,
        not args.no_preview,
        dict(args.csv_option),
    )
    if args.read_back:
        stored = table.read()
        stored.show(truncate=False)
        log.info("%s now holds %d rows", args.table, stored.count())


def load_mixed(spark: SparkSession, args: Namespace) -> None:
    """Transform and append a folder of files whose headers differ."""
    target = keyless_load.PEOPLE_BY_FILE.named(args.table)
    keyless_load.load_mixed_layouts(
        spark, args.input, _create_store(spark, args), args.run_time, target
    )


def load_senders(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of files whose headers differ into users, keeping every other line in refused_lines."""
    load_sender_files(
        spark, args.input, _create_store(spark, args), args.run_time
    ).groupBy("outcome").count().show()


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Insert the input's new people into the database, which gives them their ids and defaults."""
    users = DatabaseTable(spark, args.database, USERS.named(args.table))
    load_into_database(users, args.input, args.run_time, dict(args.csv_option))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a range of delivery days in their own order."""
    report = user_load.backfill(
        _create_store(spark, args),
        _read_people_input(spark, args),
        args.first_day,
        args.last_day,
        args.run_time,
    )
    report.show(report.count())


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge the input into users by username."""
    maintenance.upsert_users(
        _create_store(spark, args), _read_people_input(spark, args), args.run_time
    )


def promote(spark: SparkSession, args: Namespace) -> None:
    """Insert the keyless table's rows into users where their username is new."""
    store = _create_store(spark, args)
    user_load.promote_transformed(store, store(USERS_TRANSFORMED).read(), args.run_time)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Remove the copies from the keyless table."""
    maintenance.deduplicate_table(_create_store(spark, args)(USERS_TRANSFORMED))


def apply_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply update requests, given as Parquet, to users."""
    maintenance.apply_updates(
        _create_store(spark, args), spark.read.parquet(args.requests), args.run_time
    )


def change_emails(spark: SparkSession, args: Namespace) -> None:
    """Apply the email requests, given as Parquet, that keep every address unique."""
    maintenance.apply_email_changes(
        _create_store(spark, args), spark.read.parquet(args.requests), args.run_time
    )


def record_history(spark: SparkSession, args: Namespace) -> None:
    """Write the history of the values that update requests, given as Parquet, are about to replace."""
    maintenance.record_history(
        _create_store(spark, args), spark.read.parquet(args.requests)
    )


def purge(spark: SparkSession, args: Namespace) -> None:
    """Remove the users whose retention period is over."""
    maintenance.purge_expired(_create_store(spark, args)(USERS), args.run_time).groupBy(
        "decision"
    ).count().show()


def erase(spark: SparkSession, args: Namespace) -> None:
    """Write a dataset anew without the people whose retention period is over, with a receipt for each."""
    log.info(
        "Erased %d people",
        erasure.erase_expired(
            spark, args.data_dir, args.target_dir, args.run_time
        ).count(),
    )


def widen(spark: SparkSession, args: Namespace) -> None:
    """Fill an empty users table from an older store, given as Parquet, keeping its ids."""
    maintenance.migrate_legacy_users(
        _create_store(spark, args)(USERS), spark.read.parquet(args.older), args.run_time
    )


def merge_store(spark: SparkSession, args: Namespace) -> None:
    """Merge an older store, given as Parquet, into users under new ids."""
    maintenance.merge_store(
        _create_store(spark, args), spark.read.parquet(args.older), args.run_time
    )


def export_changes(spark: SparkSession, args: Namespace) -> None:
    """Export the users changed between the last export and --run-time."""
    exported = exports.export_changes(
        _create_store(spark, args)(USERS).read(), args.export_dir, args.run_time
    )
    log.info("Exported %d users", exported)


def export_months(spark: SparkSession, args: Namespace) -> None:
    """Export users to one folder per month of creation."""
    exports.export_by_month(_create_store(spark, args)(USERS).read(), args.export_dir)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Put the input of the run at --run-time back from the archive."""
    _print_file_report(
        restore_snapshot(spark, args.archive, args.run_time, args.target_dir)
    )


def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Load and archive the CSV files that have arrived since the last call."""
    store = _create_store(spark, args)
    options = dict(args.csv_option)
    people.load_new_files(
        spark, args.input, store, args.archive, args.checkpoint, args.run_time, options
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Bring a table up to date with the Parquet files that have landed since the last call."""
    source, job, spec = STREAMING_JOBS[args.name]
    job(
        stream_extracts(spark, args.landing_dir, source),
        _create_store(spark, args)(spec),
        args.checkpoint,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Answer a ready-made question about a dataset folder."""
    question = QUERIES[args.name]
    timed = "as_of" in inspect.signature(question).parameters
    result = question(
        spark, args.data_dir, **({"as_of": args.run_time} if timed else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser(environ: Mapping[str, str]) -> ArgumentParser:
    """The parser. An argument beats its environment variable, which beats the default."""
    parser = ArgumentParser(prog="rollbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        function: Callable, reads_input: bool = False, table: TableSpec | None = None
    ) -> ArgumentParser:
        summary = function.__doc__
        command = commands.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(
            command=function, database=Database.from_environment(environ)
        )
        command.add_argument(
            "--store",
            default=environ.get("STORE_PATH"),
            help="a folder; default: the database",
        )
        command.add_argument(
            "--run-time",
            type=_utc_time,
            default=utc_now(),
            help="ISO format; default: now",
        )
        if reads_input:
            command.add_argument(
                "input", nargs="?", default=environ.get("INPUT_PATH", DEFAULT_INPUT)
            )
            command.add_argument(
                "--csv-option",
                action="append",
                type=_option,
                default=[],
                metavar="NAME=VALUE",
            )
        if table:
            command.add_argument(
                "table", nargs="?", default=environ.get("OUTPUT_TABLE", table.name)
            )
        if function in (daily_load, audit, stream_load, restore):
            command.add_argument(
                "--archive", default=environ.get("ARCHIVE_PATH", DEFAULT_ARCHIVE)
            )
        if function in (stream_load, stream):
            command.add_argument(
                "--checkpoint",
                required=True,
                help="where the stream keeps its progress",
            )
        return command

    add(init_store).add_argument(
        "--samples", action="store_true", help="add three sample accounts too"
    )
    add(manifest, reads_input=True)
    for function in (daily_load, audit):
        add(function, reads_input=True, table=USERS).add_argument(
            "--dag-id", default=DailyLoad.dag_id
        )
    add(strict_append, reads_input=True, table=USERS)

    command = add(append_transformed, reads_input=True, table=USERS_TRANSFORMED)
    command.add_argument("--rule", choices=USERNAME_RULES, default="standard")
    command.add_argument("--no-preview", action="store_true")
    command.add_argument(
        "--read-back",
        action="store_true",
        help="count the stored rows afterwards and show some",
    )

    add(load_mixed, reads_input=True, table=keyless_load.PEOPLE_BY_FILE)
    add(load_senders, reads_input=True)
    add(load_database, reads_input=True, table=USERS)

    command = add(backfill, reads_input=True)
    command.add_argument("--first-day", type=date.fromisoformat, required=True)
    command.add_argument("--last-day", type=date.fromisoformat, required=True)

    add(upsert, reads_input=True)
    add(promote)
    add(compact)
    add(apply_updates).add_argument("requests")
    add(change_emails).add_argument("requests")
    add(record_history).add_argument("requests")
    add(purge)
    add(widen).add_argument("older")
    add(merge_store).add_argument("older")
    add(export_changes).add_argument("export_dir")
    add(export_months).add_argument("export_dir")
    add(restore).add_argument("target_dir")
    add(stream_load, reads_input=True)

    command = add(erase)
    command.add_argument("data_dir")
    command.add_argument(
        "target_dir", help="a new folder for the dataset without those people"
    )

    command = add(stream)
    command.add_argument("name", choices=STREAMING_JOBS)
    command.add_argument("landing_dir")

    command = add(query)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output",
        help="a new folder for the whole result; default: show its first rows",
    )
    return parser


def _create_store(spark: SparkSession, args: Namespace) -> Store:
    return (
        FolderStore(spark, args.store)
        if args.store
        else DatabaseStore(spark, args.database)
    )


def _create_daily_job(spark: SparkSession, args: Namespace) -> DailyLoad:
    store = _create_store(spark, args)
    target = USERS.named(args.table)
    return DailyLoad(
        spark,
        args.input,
        store,
        args.archive,
        args.run_time,
        target,
        args.dag_id,
        dict(args.csv_option),
    )


def _print_file_report(report: DataFrame) -> None:
    for line in (report.columns, *sorted(report.collect())):
        print(*line, sep="\t")


def _read_people_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_people(spark, args.input, dict(args.csv_option))


def _option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment
