"""Batch processing of a stored change feed, for scheduled runs instead of streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.dates import MICROS_PER_DAY
from dealwright.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    new_scratch_path,
    scratch_scope,
)
from dealwright.sources.warehouse import Warehouse
from dealwright.streaming.runner import BatchStep


def run_in_batches(
    feed: DataFrame, warehouse: Warehouse, step: BatchStep, batch_days: int
) -> None:
    """Run ``step`` on each ``batch_days`` period of ``received_at``, committing them in order.

    A fingerprint of each period's update IDs is committed with its changes. Later runs skip
    unchanged periods and reprocess those with new updates, so ``step`` must be idempotent.
    """
    spark = warehouse.spark
    period_micros = batch_days * MICROS_PER_DAY
    received = "unix_micros(received_at)"
    df = feed.withColumn(
        "start", F.expr(f"{received} - pmod({received}, {period_micros})")
    )
    fingerprint_sql = (
        "count(*) || ':' || sum(CAST(xxhash64(update_id) AS DECIMAL(20, 0)))"
    )
    pending_periods = {}
    for start, fingerprint in sorted(
        df.groupBy("start").agg(F.expr(fingerprint_sql)).collect()
    ):
        marker_key = f"received:{start}+{period_micros}"
        if warehouse.current.marks.get(marker_key) != fingerprint:
            pending_periods[start] = {marker_key: fingerprint}
    if not pending_periods:
        return
    with scratch_scope(spark):
        staging_path = new_scratch_path(spark)
        df.filter(F.col("start").isin(list(pending_periods))).write.parquet(
            staging_path, partitionBy="start", compression=HIGH_COMPRESSION_CODEC
        )
        for start, markers in pending_periods.items():
            batch_df = spark.read.schema(feed.schema).parquet(
                f"{staging_path}/start={start}"
            )
            with scratch_scope(spark):
                warehouse.commit(step(warehouse, batch_df), markers)
