"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of loops, and tells Spark its true size,
so that a later join broadcasts it only if it is small and can split skewed keys if it is not.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dealwright.sources.files import TemporaryFolder

# This Parquet codec compresses IDs and names better than Spark's default.
HIGH_COMPRESSION_CODEC = "zstd"

_active_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def materialize(
    df: DataFrame, target_session: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, in ``target_session`` if given."""
    spark = target_session or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the active scope (or, if none, the application) ends."""
    return f"{_get_current_folder(spark).path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running jobs."""
    folder = TemporaryFolder(spark, _get_current_folder(spark).path)
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _active_scope.get() or _get_session_folder(spark, get_shared_folder(spark))


@lru_cache(maxsize=8)
def _get_session_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
