"""Input tables in Parquet: ``<data_dir>/<table>.parquet``, a single file or a folder of files."""

import re

from pyspark.sql import DataFrame, SparkSession

from dealwright.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table's existing and newly arriving files with its declared schema."""
    # The file source requires a folder or a glob; a one-entry glob also matches a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{escaped_dir}/{{{table}.parquet}}")
    )
