"""Intermediate results, materialized as Parquet in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapsync.sources.filesystem import FileSystem, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame read back from scratch space, with the row count and metrics observed during the write."""

    rows: DataFrame
    n_rows: int
    metrics: dict[str, Any]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapsync-"))
    return sc.getCheckpointDir()


@cache
def _get_run_dir(spark: SparkSession, shared: str) -> str:
    run_dir = f"{shared.rstrip('/')}/snapsync-{uuid.uuid4().hex}"
    FileSystem(spark, run_dir).make_temporary_folder(run_dir)
    return run_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in this run's scratch directory, which is deleted when the run ends."""
    return f"{_scope_folder.get() or _get_run_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that a stream or loop does not fill the disk."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystem(spark, scope_dir).remove(scope_dir)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to scratch space and read them back, truncating lineage and avoiding recomputation on reuse."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def save(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize `rows`, collecting the row count and the aggregate `metrics` during the write."""
    observation = Observation()
    metric_exprs = (
        metric.alias(name)
        for name, metric in {"n_rows": F.count("*"), **metrics}.items()
    )
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    observed_metrics = observation.get
    return MaterializedResult(
        materialized_df, observed_metrics.pop("n_rows"), observed_metrics
    )
