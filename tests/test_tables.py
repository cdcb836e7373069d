"""Tests for atomic, exactly-once writes to stored tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from rollbook.errors import ConcurrentWriteError
from rollbook.schema import BIGINT, Field, TableSpec
from rollbook.sources.literal import create_local_df
from tests.helpers import get_physical_plan, collect_values

NOTES = TableSpec(
    "notes",
    "A test table",
    (Field("id", BIGINT, serial=True), Field("note")),
    partition_by="id div 3",
)


@pytest.fixture
def notes(spark):
    return lambda *ids: create_local_df(
        spark, [(f"note {n}", n) for n in ids], "note string, id int"
    )


def test_merge_rewrites_only_affected_partitions(spark, store, notes):
    store(NOTES).append(notes(*range(9)))
    unaffected_files = set(store(NOTES).read_partitions(["0", "2"]).inputFiles())
    store(NOTES).merge(notes(4))
    assert set(store(NOTES).read().inputFiles()) > unaffected_files != set()
    (superseded_dir,) = store(NOTES).unused_folders()
    assert collect_values(spark.read.parquet(superseded_dir), "id") == [3, 4, 5]
    assert "Join" not in get_physical_plan(store(NOTES).read())


def test_stale_writer_raises_concurrent_write_error(store, notes):
    first_writer = store(NOTES)
    stale_writer = store(NOTES)
    first_writer.append(notes(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(notes(1))
    assert collect_values(store(NOTES).read(), "id") == [1]


def test_adopted_source_files_are_not_modified(store, notes, tmp_path):
    source_dir = tmp_path / "existing"
    notes(5).withColumn("id", col("id").cast("bigint")).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    table = store(NOTES).adopt(str(source_dir))
    table.append(notes(table.last_id() + 1))
    table.replace(table.read())
    assert collect_values(store(NOTES).read(), "id") == [5, 6]
    assert sorted(source_dir.iterdir()) == original_files
    with pytest.raises(FileExistsError):
        store(NOTES).adopt(str(source_dir))


def test_only_superseded_folders_are_reported_as_unused(spark, store, notes):
    table = store(NOTES)
    table.append(notes(1))
    assert table.unused_folders() == []
    table.replace(notes(2))
    (unused_dir,) = table.unused_folders()
    assert collect_values(spark.read.parquet(unused_dir), "id") == [1]


def test_store_is_relocatable(spark, store, notes, tmp_path):
    store(NOTES).append(notes(1))
    new_path = Path(store.path).rename(tmp_path / "moved")
    assert collect_values(type(store)(spark, str(new_path))(NOTES).read(), "id") == [1]
