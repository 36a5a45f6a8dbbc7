"""Intermediate tables for the corpus operators, and the hash key used to match identical texts."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.sources.scratch import new_scratch_path, scratch_scope


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as zstd-compressed Parquet in the shared scratch directory."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession))


def stored_alone(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform to materialize its result and release its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return _write_and_reload(step(df, *args, **kwargs), path)

    return wrapper


def fingerprint(content: str) -> Column:
    """Hash text or bytes with SHA-256, truncated to 128 bits. Null hashes as the empty string."""
    return F.expr(f"unhex(left(sha2(coalesce(binary({content}), X''), 256), 32))")


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
