"""Input archive that stores a timestamped, byte-exact copy of every file loaded by a run.

For example, the 2024-01-30 12:00 run archives ``people.csv`` as the directory
``20240130_120000/people_20240130_120000.csv``. Regardless of size, each file is stored as numbered part files,
split on line boundaries so that tasks can write and read them in parallel.
A file is only considered archived once it is listed in a manifest in the run directory.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, regexp_replace, size, split

from rollbook.functions.times import RUN_TIMESTAMP_FORMAT
from rollbook.operators.keys import skew_aware_join
from rollbook.scratch import materialize
from rollbook.sources import files
from rollbook.sources.copying import Piece, checksums, copy_pieces
from rollbook.sources.literal import create_local_df

PART_BYTES = 32 << 20

_SUFFIX = ".csv"
_STAMP = re.compile(r"\d{8}_\d{6}")
_LINES = "file_name string, archive_name string, line_position bigint, line_text string"

# Files without a .csv suffix are stored separately because "people" and "people.csv" map to the same archive name.
_NO_SUFFIX_FOLDER = "without_suffix"


class ArchivedFile(NamedTuple):
    """A complete archived copy of ``source``. Concatenating ``parts`` in order reproduces the source bytes."""

    source: files.FileEntry
    archive_name: str
    run_ts: datetime
    parts: list[str]

    @property
    def file_name(self) -> str:
        return self.source.name


def archive_snapshot(
    spark: SparkSession,
    inputs: Sequence[files.FileEntry],
    archive_dir: str,
    run_ts: datetime,
    part_bytes: int | None = PART_BYTES,
) -> None:
    """Copy ``inputs`` to the archive. For files with multiline records, pass ``part_bytes=None`` to disable splitting.

    Source files and existing copies are left in place, and files already archived by this run are skipped. Raises
    ``FileExistsError`` if the run has archived a different file under the same name.
    """
    existing = {
        archived.file_name: archived.source
        for archived in list_archive(spark, archive_dir, run_ts)
    }
    if conflicts := [
        entry.name for entry in inputs if existing.get(entry.name, entry) != entry
    ]:
        raise FileExistsError(
            f"{archive_dir} holds other copies of {', '.join(conflicts)} from {run_ts}"
        )
    run_dir = _get_run_dir(spark, archive_dir, run_ts)
    copy_tasks = []
    manifest = []
    for entry in inputs:
        if entry.name not in existing:
            part_size = part_bytes or entry.size + 1
            offsets = range(0, max(entry.size, 1), part_size)
            parts = _build_archived_file(run_dir, entry, run_ts, len(offsets)).parts
            copy_tasks += [
                Piece(part, [entry.path], start, start + part_size)
                for part, start in zip(parts, offsets)
            ]
            manifest.append({"source": entry._asdict(), "parts": len(parts)})
    if manifest:
        copy_pieces(spark, copy_tasks)
        files.write_text_atomically(
            spark, f"{run_dir}/manifests/{uuid.uuid4().hex}.json", json.dumps(manifest)
        )


def list_archive(
    spark: SparkSession, archive_dir: str, run_ts: datetime | None = None
) -> list[ArchivedFile]:
    """List the fully archived files for all runs, or read only one run's directory if ``run_ts`` is given."""
    if run_ts is None:
        dir_names = [
            entry.name
            for entry in files.list_entries(spark, archive_dir)
            if _STAMP.fullmatch(entry.name)
        ]
        run_timestamps = (
            datetime.strptime(dir_name, RUN_TIMESTAMP_FORMAT) for dir_name in dir_names
        )
        return [
            archived
            for ts in run_timestamps
            for archived in list_archive(spark, archive_dir, ts)
        ]
    run_dir = _get_run_dir(spark, archive_dir, run_ts)
    return sorted(
        _build_archived_file(
            run_dir, files.FileEntry(**entry["source"]), run_ts, entry["parts"]
        )
        for manifest in files.list_entries(spark, f"{run_dir}/manifests")
        for entry in json.loads(files.read_text(spark, manifest.path))
    )


def restore_snapshot(
    spark: SparkSession, archive_dir: str, run_ts: datetime, target_dir: str
) -> DataFrame:
    """Restore a run's input files to ``target_dir`` under their original names.

    Returns ``file_name``, ``byte_count`` and CRC-32 ``checksum``, computed from each restored file. The restore is
    idempotent: rerunning it copies missing files and leaves existing ones unchanged. Raises ``FileNotFoundError``
    for an unknown run and ``FileExistsError`` if a target file already exists with different content.
    """
    archived_files = list_archive(spark, archive_dir, run_ts)
    if not archived_files:
        raise FileNotFoundError(f"{archive_dir} holds no copies from {run_ts}")
    target_path = files.qualify_path(spark, target_dir)
    existing_names = {entry.name for entry in files.list_entries(spark, target_path)}

    def checksum_targets(selected_files: Sequence[ArchivedFile]) -> DataFrame:
        return checksums(
            spark,
            {f.file_name: [f"{target_path}/{f.file_name}"] for f in selected_files},
        )

    if existing := [f for f in archived_files if f.file_name in existing_names]:
        mismatch = (
            checksum_targets(existing)
            .subtract(checksums(spark, {f.file_name: f.parts for f in existing}))
            .first()
        )
        if mismatch:
            raise FileExistsError(
                f"{target_dir} already holds another {mismatch.file_name}"
            )
    missing = [f for f in archived_files if f.file_name not in existing_names]
    copy_pieces(
        spark, [Piece(f"{target_path}/{f.file_name}", f.parts) for f in missing]
    )
    return checksum_targets(archived_files)


def build_part_manifest(
    spark: SparkSession, copies: Sequence[ArchivedFile]
) -> DataFrame:
    """Return a DataFrame mapping each part file's ``path`` to its source ``file_name`` and ``archive_name``."""
    rows = [
        (part, archived.file_name, archived.archive_name)
        for archived in copies
        for part in archived.parts
    ]
    return create_local_df(
        spark, rows, "path string, file_name string, archive_name string"
    )


def read_archive(
    spark: SparkSession, archive_dir: str, run_ts: datetime | None = None
) -> DataFrame:
    """Return each raw archived line with its source file name, archive name and 1-based line number."""
    archived_files = list_archive(spark, archive_dir, run_ts)
    if not archived_files:
        return create_local_df(spark, [], _LINES)
    # Part files are at most roughly PART_BYTES, so each can be read whole, which preserves the byte-order mark (BOM).
    run_dirs = [
        files.escape_glob(_get_run_dir(spark, archive_dir, ts))
        for ts in {f.run_ts for f in archived_files}
    ]
    text = regexp_replace(col("content").cast("string"), r"\r?\n\z", "")
    parts_df = (
        spark.read.format("binaryFile")
        .load(run_dirs, pathGlobFilter="part-*", recursiveFileLookup=True)
        .select("path", split(text, r"\r?\n").alias("lines"))
    )
    file_window = Window.partitionBy("file_name", "archive_name").orderBy("path")
    offsets_df = (
        parts_df.select("path", size("lines").alias("line_count"))
        .join(build_part_manifest(spark, archived_files), "path")
        .withColumn(
            "lines_before", F.sum("line_count").over(file_window) - col("line_count")
        )
    )
    return (
        skew_aware_join(
            parts_df, materialize(offsets_df, "part-offsets"), ["path"], "inner"
        )
        .select(
            "file_name",
            "archive_name",
            "lines_before",
            posexplode("lines").alias("index", "line_text"),
        )
        .withColumn("line_position", col("lines_before") + col("index") + 1)
        .select("file_name", "archive_name", "line_position", "line_text")
    )


def _get_run_dir(spark: SparkSession, archive_dir: str, run_ts: datetime) -> str:
    return files.qualify_path(spark, f"{archive_dir}/{run_ts:{RUN_TIMESTAMP_FORMAT}}")


def _build_archived_file(
    run_dir: str, source: files.FileEntry, run_ts: datetime, parts: int
) -> ArchivedFile:
    name = (
        f"{source.name.removesuffix(_SUFFIX)}_{run_ts:{RUN_TIMESTAMP_FORMAT}}{_SUFFIX}"
    )
    parent_dir = (
        run_dir if source.name.endswith(_SUFFIX) else f"{run_dir}/{_NO_SUFFIX_FOLDER}"
    )
    return ArchivedFile(
        source,
        name,
        run_ts,
        [f"{parent_dir}/{name}/part-{i:07d}" for i in range(1, parts + 1)],
    )
