"""Write a stream to a warehouse with exactly-once semantics per micro-batch."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealwright.primitives.frames import create_empty_df
from dealwright.sources.scratch import scratch_scope
from dealwright.sources.warehouse import Change, Warehouse

# Takes the warehouse and one micro-batch, and returns the changes to commit, keyed by table name.
BatchStep = Callable[[Warehouse, DataFrame], Mapping[str, Change]]

_LAST_BATCH_MARKER = "last_micro_batch"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available files and stops. With a ``poll_interval``, such as
    ``"1 minute"``, it keeps polling for new files.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None

    @property
    def trigger(self) -> dict[str, str | bool]:
        """The keyword arguments for ``DataStreamWriter.trigger``."""
        if self.poll_interval:
            return {"processingTime": self.poll_interval}
        return {"availableNow": True}


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    step: BatchStep,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    output_mode: str = "append",
) -> None:
    """Commit ``step``'s changes for every micro-batch, resuming from the last checkpoint.

    The batch ID is committed with its changes, so a batch that Spark replays after a failure is
    detected. The checkpoint is stored inside the warehouse because the two must stay in sync.
    """
    spark = warehouse.spark

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.current.marks.get(_LAST_BATCH_MARKER, -1):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            warehouse.commit(step(warehouse, batch_df), {_LAST_BATCH_MARKER: batch_id})

    query = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_stream")
        .trigger(**trigger_config.trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if _LAST_BATCH_MARKER not in warehouse.current.marks:
        # No files have arrived yet; commit an empty batch so that the output tables exist.
        warehouse.commit(
            step(warehouse, create_empty_df(spark, stream.schema)),
            {_LAST_BATCH_MARKER: -1},
        )
