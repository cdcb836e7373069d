"""Table definitions for the store: schemas and the constraints that every write must satisfy."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
SECONDS = DecimalType(18, 3)


class ComputedDefault(StrEnum):
    """Column defaults that are evaluated at write time."""

    RUN_TIME = "CURRENT_TIMESTAMP"
    ACCOUNT = "CURRENT_USER"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` counts code points; ``serial`` marks the surrogate key."""

    name: str
    type: DataType = TEXT
    required: bool = False
    unique: bool = False
    serial: bool = False
    max_length: int | None = None
    default: str | ComputedDefault | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name, comment and columns. ``natural_key`` identifies rows when there is no surrogate key.

    ``partition_by`` is the SQL expression that a ``FolderStore`` partitions rows by. For a table that receives
    upserts, it must depend only on the primary key.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def id_column(self) -> str | None:
        return next((field.name for field in self.fields if field.serial), None)

    @property
    def primary_key(self) -> list[str]:
        return [self.id_column] if self.id_column else list(self.natural_key)

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def unique_keys(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def defaults(self) -> dict[str, str | ComputedDefault]:
        return {
            field.name: field.default
            for field in self.fields
            if field.default is not None
        }

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def only(self, columns: Collection[str]) -> TableSpec:
        """Return a copy of this spec with only the fields listed in ``columns``."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in columns)
        )

    def describe(self) -> dict:
        """Return the spec as a JSON-serializable dict, to be stored as table metadata."""
        return {
            "name": self.name,
            "comment": self.comment,
            "columns": {field.name: field.type.simpleString() for field in self.fields},
            "primary_key": self.primary_key,
            "required": self.required,
            "unique_keys": self.unique_keys,
            "limits": self.limits,
            "defaults": self.defaults,
        }


def text_fields(*names: str) -> tuple[Field, ...]:
    """Build an unconstrained string field for each name."""
    return tuple(Field(name) for name in names)


CONTACT_COLUMNS = ("first_name", "last_name", "email")
PERSON_COLUMNS = (*CONTACT_COLUMNS, "phone", "address")

# Columns added at ingestion: the raw text of a malformed record, and a unique sort key for each row.
MALFORMED_LINE = "malformed_line"
PLACE = "place"

# Task ids of the daily load, in execution order, and their statuses, as recorded in the metrics table.
CHECK_TASK = "check_data_availability"
LOAD_TASK = "run_spark_etl_process"
VALIDATE_TASK = "validate_imported_data"
ARCHIVE_TASK = "archive_processed_data"
TASKS = (CHECK_TASK, LOAD_TASK, VALIDATE_TASK, ARCHIVE_TASK)
SUCCESS = "success"
FAILED = "failed"

USERS = TableSpec(
    "users",
    "One account per person, unique by username and by email",
    (
        Field("id", BIGINT, serial=True),
        Field("username", required=True, unique=True, max_length=50),
        Field("email", required=True, unique=True, max_length=100),
        Field("first_name", max_length=50),
        Field("last_name", max_length=50),
        Field("created_at", TIME, default=ComputedDefault.RUN_TIME),
        Field("updated_at", TIME, default=ComputedDefault.RUN_TIME),
        Field("owner", max_length=50, default="data_team"),
        Field("sensitivity_level", max_length=20, default="low"),
        Field("retention_period", max_length=20, default="1 year"),
    ),
    # Partition by id range. The modulo caps the partition count, so sparse ids cannot each create a directory.
    partition_by="pmod(id div 50000000, 1024)",
)

USERS_TRANSFORMED = TableSpec(
    "users_transformed",
    "Every transformed input row, without keys or limits",
    (
        *text_fields(*CONTACT_COLUMNS, "username"),
        Field("created_at", TIME),
        Field("updated_at", TIME),
    ),
)

QUALITY_RESULTS = TableSpec(
    "data_quality_results",
    "One result per table, check and execution",
    (
        Field("id", BIGINT, serial=True),
        Field("table_name", required=True, max_length=100),
        Field("check_name", required=True, max_length=100),
        Field("passed", BOOLEAN, required=True),
        Field("records_checked", BIGINT),
        Field("records_failed", BIGINT),
        Field("execution_date", TIME, default=ComputedDefault.RUN_TIME),
        Field("execution_by", max_length=50, default=ComputedDefault.ACCOUNT),
    ),
)

METRICS = TableSpec(
    "etl_metrics",
    "One row per attempt at a task of a load",
    (
        Field("id", BIGINT, serial=True),
        Field("dag_id", max_length=100),
        Field("task_id", max_length=100),
        Field("execution_date", TIME),
        Field("records_processed", BIGINT),
        Field("execution_time_seconds", SECONDS),
        Field("status", max_length=20),
        Field("error_message"),
        Field("created_at", TIME, default=ComputedDefault.RUN_TIME),
    ),
)

QUARANTINE = TableSpec(
    "quarantine",
    "Input rows that a load did not store, with the batch they came in and the reason",
    (
        Field("batch", required=True, max_length=400),
        Field("file_name"),
        Field("row_id", BIGINT),
        *text_fields(*PERSON_COLUMNS, "username", MALFORMED_LINE),
        Field("outcome", required=True, max_length=50),
    ),
)
