"""The table interface used by jobs, common to file-based and database storage."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.schema import TableSpec


class WriteMode(Enum):
    APPEND = auto()
    MERGE = auto()
    REPLACE = auto()


class Table(ABC):
    """A table with atomic writes. Writes resolve columns by name and may read from the table itself.

    A write may carry a ``label``, an idempotency key committed atomically with its rows. A second write
    with that label is a no-op that returns the original row count, so a job can be restarted or a
    micro-batch replayed without creating duplicates.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def create(self) -> bool:
        """Create the table with its constraints and comment if it does not exist. Return True if it was created."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if the table does not exist yet."""

    @abstractmethod
    def last_id(self) -> int:
        """Return the high-water mark after which new ids are assigned, or 0 for a new table."""

    @abstractmethod
    def row_count(self) -> int:
        """Return the number of stored rows without reading them."""

    @abstractmethod
    def rows_written(self, label: str) -> int | None:
        """Return the number of rows written under ``label``, or None if there was no such write."""

    @abstractmethod
    def _write(self, df: DataFrame, label: str | None, mode: WriteMode) -> int:
        """Write ``df`` atomically, creating the table if needed, and return the number of rows written."""

    def read_batch(self, label: str) -> DataFrame:
        """Return the rows written under ``label``. Requires a ``batch`` column, as in the quarantine table."""
        return self.read().where(col("batch") == label)

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append ``df`` and return the number of rows written."""
        return self._write_once(df, label, WriteMode.APPEND)

    def merge(self, df: DataFrame, label: str | None = None) -> int:
        """Upsert ``df`` by primary key and return the number of rows upserted."""
        if not self.spec.primary_key:
            raise ValueError(f"{self.spec.name} has no key to merge by")
        return self._write_once(df, label, WriteMode.MERGE)

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self._write_once(df, label, WriteMode.REPLACE)

    def _write_once(self, df: DataFrame, label: str | None, mode: WriteMode) -> int:
        committed_count = self.rows_written(label) if label else None
        return (
            self._write(self._conform(df), label, mode)
            if committed_count is None
            else committed_count
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                col(field.name).cast(field.type.simpleString())
                for field in self.spec.fields
            )
        )


# A store is a table factory: given a spec, it opens the current version of that table.
Store = Callable[[TableSpec], Table]
