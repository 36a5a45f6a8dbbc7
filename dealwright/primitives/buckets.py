"""Bucketed joins between a large fact table and a large dimension.

Shuffled rows take several times as much space as they do in Parquet, and that doubles if the join's
sort spills. Bucketing the facts by the join key avoids both shuffling and sorting them: only the
dimension is shuffled to match the buckets.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.functions.expressions import to_sql_literal, quoted
from dealwright.primitives.frames import (
    replicate_for_salting,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from dealwright.sources.files import Folder
from dealwright.sources.scratch import HIGH_COMPRESSION_CODEC, new_scratch_path

# Smaller fact tables don't justify a file per task and bucket. The session config overrides this.
MIN_BUCKETED_BYTES = 2**24
MIN_BUCKETED_BYTES_SETTING = "spark.dealwright.minBucketedBytes"

# Each task streams its bucket's fact rows but holds the dimension rows in memory.
_FACT_BYTES_PER_BUCKET = 2**27
_DIMENSION_BYTES_PER_BUCKET = 2**23

# A task keeps up to this many files open, and falls back to sorting by bucket if it needs more.
_MAX_OPEN_FILES = 128
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_open_files_lock = Lock()


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec for a fact table joined on ``key``.

    ``parts`` is a SQL expression for the number of salt values per key.
    """

    key: str
    count: int
    parts: str

    @classmethod
    def of(
        cls,
        facts: DataFrame,
        dimension: DataFrame,
        key: str,
        salt_count_expr: str | None,
    ) -> "Buckets | None":
        """Choose a spec from both tables' sizes, or return None if the fact table is too small."""
        spark = facts.sparkSession
        fact_bytes = estimate_size_bytes(facts)
        if fact_bytes < int(
            spark.conf.get(MIN_BUCKETED_BYTES_SETTING, str(MIN_BUCKETED_BYTES))
        ):
            return None
        num_tasks = max(
            fact_bytes // _FACT_BYTES_PER_BUCKET, spark.sparkContext.defaultParallelism
        )
        min_buckets = estimate_size_bytes(dimension) // _DIMENSION_BYTES_PER_BUCKET
        return cls(
            key,
            max(min(num_tasks, get_shuffle_partitions(spark)), min_buckets),
            salt_count_expr or "1",
        )

    def write(self, facts: DataFrame, path: str) -> None:
        """Write bucketed facts to a new directory, which can also be read as plain Parquet."""
        spark = facts.sparkSession
        salt = F.expr(f"int(pmod(monotonically_increasing_id(), {self.parts}))")
        writer = facts.withColumn("_part", salt).write.bucketBy(
            self.count, self.key, "_part"
        )
        location = Folder(spark, path).uri()
        with _temporary_table_name(spark) as table_name, _allow_concurrent_writers(
            spark
        ):
            writer.saveAsTable(
                table_name, "parquet", path=location, compression=HIGH_COMPRESSION_CODEC
            )

    def attach(
        self, facts: DataFrame, dimension: DataFrame, bucketed_path: str | None = None
    ) -> DataFrame:
        """Left join the facts to the dimension. Null keys never match.

        The facts are written eagerly to scratch, unless :meth:`write` saved them to ``bucketed_path``.
        """
        spark = facts.sparkSession
        path = bucketed_path or new_scratch_path(spark)
        if not bucketed_path:
            self.write(facts, path)
        columns_ddl = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in facts.dtypes
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}, _part int) USING parquet"
                f" CLUSTERED BY ({self.key}, _part) INTO {self.count} BUCKETS"
                f" LOCATION {to_sql_literal(Folder(spark, path).uri())}"
            )
            bucketed_facts = spark.table(table_name)
        salted_dimension = replicate_for_salting(dimension, self.key, self.parts).hint(
            "shuffle_hash"
        )
        return bucketed_facts.join(salted_dimension, [self.key, "_part"], "left").drop(
            "_part"
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. These are external, so their files remain.
    """
    table_name = f"dealwright_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers.

    Holds a lock because this can only be set on the session, which other threads share.
    """
    with _open_files_lock:
        previous_value = spark.conf.get(_MAX_OPEN_FILES_SETTING)
        spark.conf.set(_MAX_OPEN_FILES_SETTING, int(previous_value) or _MAX_OPEN_FILES)
        try:
            yield
        finally:
            spark.conf.set(_MAX_OPEN_FILES_SETTING, previous_value)
