"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``, where they outlive any executor."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pitchmart.sources import files

_materialization_folder: ContextVar[str | None] = ContextVar("pin_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It is required except in local mode, which defaults to a temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = (
        f"{get_checkpoint_root(spark).rstrip('/')}/pitchmart-{purpose}-{uuid4().hex}"
    )
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_pins(spark: SparkSession) -> Iterator[None]:
    """Store data materialized in this block in its own folder, deleted on exit so that no scratch files remain."""
    folder = f"{get_checkpoint_root(spark).rstrip('/')}/pitchmart-pins-{uuid4().hex}"
    token = _materialization_folder.set(folder)
    try:
        yield
    finally:
        _materialization_folder.reset(token)
        fs, hadoop_path = files.get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def write_with_metrics(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
    **metric_exprs: str,
) -> dict[str, Any]:
    """Write rows to a new Parquet folder and evaluate SQL aggregates over them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()]
    )
    observed.write.parquet(path, partitionBy=partition_by, compression=compression)
    return observation.get


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute rows once and read them back from shared storage.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer accurate size statistics,
    so it broadcasts the rows only when they are small and can otherwise apply skew join optimization.
    """
    path = _new_materialization_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    partition_by: str | None = None,
    compression: str | None = None,
    **metric_exprs: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the values of SQL aggregates over the rows."""
    path = _new_materialization_path(rows.sparkSession)
    metrics = write_with_metrics(rows, path, partition_by, compression, **metric_exprs)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def checkpoint(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint. Faster than :func:`materialize` for small inputs, but gives no size statistics."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


def _new_materialization_path(spark: SparkSession) -> str:
    return f"{_materialization_folder.get() or create_scratch_folder(spark, 'pin')}/{uuid4().hex}"
