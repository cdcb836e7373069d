"""Versioned Parquet tables with atomic writes.

Spark writes each batch to new directories under ``data/``. The batch is committed only when a
metadata file under ``_versions/`` references those directories, so failed writes are never visible
to readers, and a table can be overwritten by a query that reads from it. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    zeroifnull,
)

from rollbook.errors import ConcurrentWriteError
from rollbook.schema import TableSpec
from rollbook.scratch import materialize_with_metrics
from rollbook.sources import files
from rollbook.sources.literal import create_local_df
from rollbook.sources.table import Table, WriteMode

_PARTITION = "part"


class FileGroup(NamedTuple):
    """Data files from one write, with its ``label``. If ``partition`` is None, they may span any partitions."""

    path: str
    partition: str | None = None
    label: str | None = None


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``last_id`` and ``row_count`` are None when they must be computed from the data."""

    number: int = 0
    folders: Sequence[FileGroup] = ()
    labels: dict[str, int] = field(default_factory=dict)
    last_id: int | None = 0
    row_count: int | None = 0


class ParquetTable(Table):
    """A directory-backed table. Reads see the version that was current when it was opened, plus its own writes.

    Data is partitioned by the spec's ``partition_by`` expression. Merges are copy-on-write and rewrite only
    the affected partitions, so a read is always a plain scan.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, spec)
        self.path = files.qualify_path(spark, path)
        version = TableVersion(**self._latest_record().get("version", {}))
        self._version = replace(
            version, folders=[FileGroup(*group) for group in version.folders]
        )

    @property
    def labels(self) -> list[str]:
        """The labels of all committed writes, oldest first."""
        return list(self._version.labels)

    @property
    def partitions(self) -> list[str]:
        """The partition values that have their own directories."""
        return sorted({group.partition for group in self._version.folders} - {None})

    def description(self) -> dict | None:
        """Return the table's stored comment, columns and constraints, or None if it does not exist."""
        return self._latest_record().get("table")

    def create(self) -> bool:
        if self._version.number:
            return False
        self._publish()
        return True

    def adopt(self, parquet_path: str) -> ParquetTable:
        """Create the table as a shallow clone of existing Parquet data, which is never copied or modified."""
        if self._version.number:
            raise FileExistsError(
                f"Table {self.spec.name} already exists at {self.path}"
            )
        self._publish(
            folders=[FileGroup(files.qualify_path(self.spark, parquet_path))],
            last_id=None,
            row_count=None,
        )
        return self

    def read(self) -> DataFrame:
        return self._read_folders(self._version.folders)

    def read_batch(self, label: str) -> DataFrame:
        """Read the batch written under ``label`` without listing the directories of other labelled writes."""
        groups = [
            group for group in self._version.folders if group.label in (label, None)
        ]
        return self._read_folders(groups).where(col("batch") == label)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions. Other partitions are pruned before file listing."""
        return self._read_folders(self._folders_of(partitions)).where(
            self._partition().isin(*partitions)
        )

    def last_id(self) -> int:
        """Return the highest id ever stored. It is tracked in the version metadata, so purged ids are not reused."""
        if self._version.last_id is None:
            max_id, count = (
                self.read()
                .agg(zeroifnull(F.max(self.spec.id_column)), F.count("*"))
                .first()
            )
            self._version = replace(self._version, last_id=max_id, row_count=count)
        return self._version.last_id

    def row_count(self) -> int:
        if self._version.row_count is None:
            self._version = replace(self._version, row_count=self.read().count())
        return self._version.row_count

    def rows_written(self, label: str) -> int | None:
        return self._version.labels.get(label)

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite only ``partitions`` with the matching rows of ``df``, emptying any that have no matching rows."""
        stale_groups = self._folders_of(partitions)
        is_replaced = self._partition().isin(*partitions)
        self._rewrite(
            stale_groups,
            self._conform(df)
            .where(is_replaced)
            .union(self._read_folders(stale_groups).where(~is_replaced)),
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by failed or superseded writes, for storage-level cleanup to expire."""
        referenced, candidates = {
            self._resolve(group.path) for group in self._version.folders
        }, []
        for write_dir in files.list_entries(self.spark, f"{self.path}/data"):
            if any(path.startswith(f"{write_dir.path}/") for path in referenced):
                candidates += [
                    entry.path
                    for entry in files.list_entries(self.spark, write_dir.path)
                ]
            else:
                candidates.append(write_dir.path)
        return [path for path in candidates if path not in referenced]

    def _write(self, df: DataFrame, label: str | None, mode: WriteMode) -> int:
        if mode is WriteMode.MERGE:
            return self._merge(df, label)
        new_groups, count, last_id = self._write_folders(
            df, label, gather=mode is WriteMode.REPLACE
        )
        retained, prior_count = (
            (self._version.folders, self.row_count())
            if mode is WriteMode.APPEND
            else ((), 0)
        )
        labels = self._labels_with(label, count)
        self._publish(
            folders=[*retained, *new_groups],
            labels=labels,
            last_id=last_id,
            row_count=prior_count + count,
        )
        return count

    def _merge(self, df: DataFrame, label: str | None) -> int:
        metric_exprs = {
            "count": F.count("*"),
            "touched": collect_set(self._partition()),
        }
        batch_df, metrics = materialize_with_metrics(df, "merge", **metric_exprs)
        stale = self._folders_of(metrics["touched"])
        unchanged_df = self._read_folders(stale).join(
            batch_df, self.spec.primary_key, "left_anti"
        )
        self._rewrite(
            stale,
            batch_df.unionByName(unchanged_df),
            labels=self._labels_with(label, metrics["count"]),
        )
        return metrics["count"]

    def _rewrite(
        self, stale_groups: Collection[FileGroup], df: DataFrame, **changes
    ) -> None:
        new_groups, count, last_id = self._write_folders(df, None, gather=True)
        retained = [
            group for group in self._version.folders if group not in stale_groups
        ]
        self._publish(
            folders=retained + new_groups,
            last_id=last_id,
            row_count=None if retained else count,
            **changes,
        )

    def _write_folders(
        self, df: DataFrame, label: str | None, gather: bool
    ) -> tuple[list[FileGroup], int, int]:
        """Write ``df`` to new file groups. Return the groups, their row count and the table's last id after commit.

        With ``gather``, rows are first rebalanced by partition, so that not every task writes to every directory.
        """
        path = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        metric_exprs = [F.count("*").alias("rows")]
        if self.spec.id_column:
            metric_exprs.append(
                greatest(F.max(self.spec.id_column), lit(self.last_id())).alias(
                    "last_id"
                )
            )
        if self.spec.partition_by:
            df = df.withColumn(_PARTITION, self._partition())
            df = df.hint("rebalance", _PARTITION) if gather else df
        partition_by = _PARTITION if self.spec.partition_by else None
        df.observe(observation, *metric_exprs).write.parquet(
            self._resolve(path), partitionBy=partition_by
        )
        metrics = observation.get
        if partition_by:
            dir_names = [
                entry.name
                for entry in files.list_entries(self.spark, self._resolve(path))
            ]
            groups = [
                FileGroup(f"{path}/{name}", unquote(name.partition("=")[2]), label)
                for name in dir_names
            ]
        else:
            groups = [FileGroup(path, None, label)] if metrics["rows"] else []
        return groups, metrics["rows"], metrics.get("last_id", 0)

    def _partition(self) -> Column:
        return coalesce(
            expr(self.spec.partition_by or "NULL").cast("string"), lit("none")
        )

    def _folders_of(self, partitions: Collection[str]) -> list[FileGroup]:
        target_partitions = {None, *partitions} if partitions else ()
        return [
            group
            for group in self._version.folders
            if group.partition in target_partitions
        ]

    def _read_folders(self, groups: Iterable[FileGroup]) -> DataFrame:
        paths = [files.escape_glob(self._resolve(group.path)) for group in groups]
        if not paths:
            return create_local_df(self.spark, [], self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(*paths)

    def _labels_with(self, label: str | None, count: int) -> dict[str, int]:
        return self._version.labels | ({label: count} if label else {})

    def _publish(self, **changes) -> None:
        version = replace(self._version, number=self._version.number + 1, **changes)
        metadata_json = json.dumps(
            {"table": self.spec.describe(), "version": asdict(version)}
        )
        try:
            files.write_text_atomically(
                self.spark, self._version_path(version.number), metadata_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.spec.name} was changed by another writer"
            ) from error
        self._version = version

    def _latest_record(self) -> dict:
        """Read the latest version's metadata. Version numbers are contiguous, so exponential search finds it."""

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._version_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return (
            json.loads(files.read_text(self.spark, self._version_path(latest)))
            if latest
            else {}
        )

    def _version_path(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:010d}.json"

    def _resolve(self, path: str) -> str:
        return f"{self.path}/{path}" if path.startswith("data/") else path


@dataclass(frozen=True)
class FolderStore:
    """A store that keeps each table in a subdirectory of ``path``."""

    spark: SparkSession
    path: str

    def __call__(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{spec.name}", spec)
