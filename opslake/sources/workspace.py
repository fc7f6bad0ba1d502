"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
any executor, and tells the planner their real size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from opslake.errors import OpslakeError
from opslake.sources.files import OwnedFolder

Stager = Callable[[DataFrame], DataFrame]

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise OpslakeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="opslake-"))
    return sc.getCheckpointDir()


def resolve_work_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return the job's working directory: `chosen` if given, otherwise a new shared directory."""
    return chosen or OwnedFolder(spark, shared_folder(spark), "job").path


def _stage_as_parquet(spark: SparkSession, rows: DataFrame, parent: str) -> DataFrame:
    path = f"{parent}/stage-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back. See also `scratch_space`."""
    spark = rows.sparkSession
    return _stage_as_parquet(spark, rows, _scratch_folder.get() or shared_folder(spark))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like `stage` whose output is deleted when the context exits."""
    scratch_dir = OwnedFolder(spark, shared_folder(spark), "scratch")
    try:
        yield lambda rows: _stage_as_parquet(spark, rows, scratch_dir.path)
    finally:
        scratch_dir.remove()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Stager]:
    """Redirect `stage` output to a scratch directory that is deleted when the context exits.

    Yields a staging function for results that must outlive the context.
    """
    outer_dir = _scratch_folder.get() or shared_folder(spark)
    scratch_dir = OwnedFolder(spark, shared_folder(spark), "scratch")
    token = _scratch_folder.set(scratch_dir.path)
    try:
        yield lambda rows: _stage_as_parquet(spark, rows, outer_dir)
    finally:
        _scratch_folder.reset(token)
        scratch_dir.remove()


def leaves_no_stages(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in a `scratch_space`. Its result must read only exports and persisted tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_space(spark):
            return job(spark, *args, **kwargs)

    return wrapper
