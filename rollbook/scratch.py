"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rollbook.session import is_local
from rollbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each checkpoint directory to the scratch subdirectory that this process created in it.
_app_scratch_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new path under ``spark.checkpoint.dir``, valid until its :func:`scratch_scope` or the app exits."""
    return f"{_scope_dir.get() or _get_app_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch paths allocated inside the block when it exits."""
    with files.temporary_folder(
        spark, _get_app_scratch_dir(spark), "scope"
    ) as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def materialize(
    df: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, fixes any partition-dependent values, and gives the optimizer
    accurate size statistics. ``compression`` overrides the session's Parquet codec.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, purpose), compression)


def materialize_and_release(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate results that it created."""
    path = scratch_path(spark, purpose)
    with scratch_scope(spark):
        return _write_and_read_back(build(), path)


def materialize_with_metrics(
    df: DataFrame, purpose: str, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the ``metric_exprs`` aggregates observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    return materialize(observed_df, purpose), observation.get


def materialize_with_count(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    materialized_df, metrics = materialize_with_metrics(
        df, purpose, rows_written=count("*")
    )
    return materialized_df, metrics["rows_written"]


def _write_and_read_back(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def _get_app_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_dirs:
        _app_scratch_dirs[checkpoint_dir] = files.make_temporary_folder(
            spark, checkpoint_dir, "rollbook"
        )
    return _app_scratch_dirs[checkpoint_dir]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return context.getCheckpointDir()
