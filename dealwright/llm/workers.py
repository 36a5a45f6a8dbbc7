"""Limit the on-heap and off-heap executor memory used by text processing tasks."""

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22
SCAN_ROWS_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
SCAN_ROWS = 2**7

Task = Callable[[Iterator], Iterator]


def lean(task: Task) -> Task:
    """Decorate a task to use small Arrow batches and release freed memory when it finishes.

    Spark's default batch of 10,000 documents is copied several times, into buffers retained by the
    executor and its idle workers. This sets a batch byte limit on the active session unless one is
    already configured. The limit does not affect results.
    """
    _set_conf_if_unset(SparkSession.active(), BATCH_BYTES_SETTING, BATCH_BYTES)

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        _release_freed_memory()

    return wrapper


def limit_scan_batches(spark: SparkSession) -> None:
    """Set a small Parquet reader batch size unless one is already configured.

    Spark's default batch of 4,096 documents is stored in a single array that each task grows by
    doubling, which forces the heap to expand. The limit does not affect results.
    """
    _set_conf_if_unset(spark, SCAN_ROWS_SETTING, SCAN_ROWS)


def _set_conf_if_unset(spark: SparkSession, key: str, value: int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy and tokenizers allocate through the C library. malloc_trim is only available in glibc.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))
