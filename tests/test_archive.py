"""Test that archived files are restored byte for byte."""

import zlib
from datetime import timedelta

import pytest

from rollbook.sources import archive, files
from tests.helpers import RUN_TS, collect_rows

# Synthetic test data, including the invalid UTF-8.
CONTENTS = {
    "people.csv": "\N{BOM}first_name\r\nŽofie \r\n\r\nno line end".encode(),
    "people": b"same archive name\n",
    "empty.csv": b"",
    "blank line.csv": b"\n",
    "large [1].csv": b"".join(b"line %d\n" % number for number in range(1, 300))
    + b"x" * 1200
    + b"\nlast\n",
    "latin.csv": b"\xff\xfe\xe9\n",
}


@pytest.fixture
def inputs(spark, tmp_path):
    (tmp_path / "input").mkdir()
    for name, content in CONTENTS.items():
        (tmp_path / "input" / name).write_bytes(content)
    return files.list_input(spark, str(tmp_path / "input"))


@pytest.fixture
def folder(spark, inputs, tmp_path):
    archive.archive_snapshot(
        spark, inputs, str(tmp_path / "archive"), RUN_TS, part_bytes=500
    )
    return tmp_path / "archive"


def read_file_contents(directory):
    return {path.name: path.read_bytes() for path in directory.iterdir()}


def get_modification_times(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_restore_matches_source_files_and_is_idempotent(spark, folder, tmp_path):
    for _ in range(2):
        checksums_df = archive.restore_snapshot(
            spark, str(folder), RUN_TS, str(tmp_path / "restored")
        )
        assert (
            read_file_contents(tmp_path / "restored")
            == read_file_contents(tmp_path / "input")
            == CONTENTS
        )
    assert collect_rows(checksums_df) == {
        (name, len(content), zlib.crc32(content)): 1
        for name, content in CONTENTS.items()
    }


def test_small_and_large_files_use_same_layout(folder):
    folder /= "20240130_120000"
    assert read_file_contents(folder / "people_20240130_120000.csv") == {
        "part-0000001": CONTENTS["people.csv"]
    }
    parts = read_file_contents(folder / "large [1]_20240130_120000.csv").values()
    assert len(parts) > 5
    assert all(part.endswith(b"\n") for part in parts if part)


def test_read_archive_preserves_line_order(spark, folder):
    lines_df = archive.read_archive(spark, str(folder)).where(
        "file_name <> 'latin.csv'"
    )
    assert collect_rows(lines_df, "file_name", "line_position", "line_text") == {
        (name, position, text): 1
        for name, content in CONTENTS.items()
        if name != "latin.csv"
        for position, text in enumerate(content.decode().splitlines(), start=1)
    }


def test_archiving_is_idempotent_and_preserves_earlier_snapshots(spark, inputs, folder):
    initial_mtimes = get_modification_times(folder)
    archive.archive_snapshot(spark, inputs, str(folder), RUN_TS, part_bytes=500)
    assert get_modification_times(folder) == initial_mtimes

    next_run_ts = RUN_TS + timedelta(days=1)
    archive.archive_snapshot(spark, inputs[:1], str(folder), next_run_ts)
    assert get_modification_times(folder).items() > initial_mtimes.items()
    assert collect_rows(
        archive.read_archive(spark, str(folder), next_run_ts), "file_name"
    ) == {(inputs[0].name,): 1}


def test_partial_copy_is_not_listed_until_retry_completes(
    spark, inputs, tmp_path, monkeypatch
):
    archive_dir = str(tmp_path / "archive")
    copy_pieces = archive.copy_pieces
    large_files = [entry for entry in inputs if entry.name.startswith("large")]

    def fail_before_last_part(session, parts):
        copy_pieces(session, parts[:-1])
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(archive, "copy_pieces", fail_before_last_part)
        archive.archive_snapshot(
            spark, large_files, archive_dir, RUN_TS, part_bytes=500
        )
    assert archive.list_archive(spark, archive_dir) == []
    archive.archive_snapshot(spark, large_files, archive_dir, RUN_TS, part_bytes=500)
    assert [entry.file_name for entry in archive.list_archive(spark, archive_dir)] == [
        "large [1].csv"
    ]


def test_rejects_different_file_with_archived_name_in_same_run(spark, folder, tmp_path):
    (tmp_path / "input" / "people.csv").write_text("other")
    with pytest.raises(FileExistsError, match="people.csv"):
        archive.archive_snapshot(
            spark, files.list_input(spark, str(tmp_path / "input")), str(folder), RUN_TS
        )


def test_restore_rejects_overwrite_and_unknown_run(spark, folder, tmp_path):
    (tmp_path / "input" / "people.csv").write_text("other")
    with pytest.raises(FileExistsError):
        archive.restore_snapshot(spark, str(folder), RUN_TS, str(tmp_path / "input"))
    with pytest.raises(FileNotFoundError):
        archive.restore_snapshot(
            spark, str(folder), RUN_TS - timedelta(days=1), str(tmp_path / "restored")
        )
