"""Build equal-sized shards by sample-based range partitioning, using only DataFrame functions.

Keys are sampled in proportion to record size, and the sample quantiles become the range bounds.
Range sizes are computed over all records, and oversized ranges are resampled and split again. One
task then sorts each range, giving every record the cumulative size of all preceding records, so a
range that spans two shards is split at the exact record where the first shard is full.

Only a few dozen sampled keys and one total per range are collected, never the records.
"""

import json
from dataclasses import dataclass
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.tables import materialize_compressed, row_as_struct
from dealwright.primitives.frames import get_shuffle_partitions

SAMPLES_PER_RANGE = 32
# Split a range again if its weight, excluding its largest record, exceeds this times the target.
MAX_SKEW_FACTOR = 2


@dataclass(frozen=True)
class OrderedRecords:
    """``records`` in key order, with ``row``, ``size``, zero-based ``position`` and ``size_before``.

    ``unordered`` reads the same rows from storage, with their original columns and no shuffle.
    """

    records: DataFrame
    unordered: DataFrame
    total_size: int


def text_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length (0 for null) plus a separator."""
    return F.expr("coalesce(octet_length(text), 0) + 1L")


def text_sort_key() -> list[Column]:
    """Return a deterministic pseudo-random sort key that keeps identical texts adjacent."""
    return [F.xxhash64("text"), F.xxhash64("doc_id")]


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``. Identical texts are separated only at shard boundaries."""
    return assign_shards(docs, num_shards, text_sort_key(), text_size())


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard, in slot order. The path must not already exist."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def assign_shards(
    df: DataFrame, num_shards: int, sort_key: list[Column], size: Column
) -> DataFrame:
    """Add ``shard``, ascending in key order, and ``slot``, consecutive from 0 within a shard.

    Each shard's size differs from the mean by at most the largest record's size. Shards may be
    empty if there are fewer records than shards or a record is larger than a shard. Duplicate rows
    each get a slot. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    ordered = sort_globally(df, sort_key, size)
    doubled_midpoint = "CAST(2 * size_before + size AS DECIMAL(20))"
    shard = (
        f"int({doubled_midpoint} * {num_shards} DIV {max(2 * ordered.total_size, 1)})"
    )
    sharded = ordered.records.withColumn("shard", F.expr(shard))
    shard_starts = sharded.groupBy("shard").agg(*alias_columns(opening="min(position)"))
    slot = F.expr("position - opening")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        sharded.join(F.broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def sort_globally(
    df: DataFrame, sort_key: list[Column], size: Column
) -> OrderedRecords:
    """Sort all rows by integer key columns, treating nulls as 0. Sizes are clamped to at least 1.

    A materialized unique id breaks ties, so a range bound can fall within any run of equal keys
    and a retried task produces the same order.
    """
    key_columns = [F.coalesce(column.cast("long"), F.lit(0)) for column in sort_key]
    records = materialize_compressed(
        df.select(
            row_as_struct(),
            F.array(*key_columns, F.monotonically_increasing_id()).alias("key"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        )
    )
    bounds, range_stats = _compute_range_bounds(
        records, get_shuffle_partitions(df.sparkSession)
    )
    preceding_rows = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(metric: str, value: Column) -> Column:
        range_offsets = list(
            accumulate((stats[metric] for stats in range_stats), initial=0)
        )
        local_offset = F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
        return (
            _array_literal(range_offsets, "array<bigint>")[F.col("range")]
            + local_offset
        )

    with_offsets = (
        _with_range(records, bounds)
        .repartitionById(len(bounds) + 1, "range")
        .select(
            "row",
            "size",
            *alias_columns(
                position=sum_preceding("rows", F.lit(1)),
                size_before=sum_preceding("size", F.col("size")),
            ),
        )
    )
    return OrderedRecords(
        with_offsets,
        records.select("row.*"),
        sum(stats["size"] for stats in range_stats),
    )


def _compute_range_bounds(
    records: DataFrame, num_partitions: int
) -> tuple[list[list[int]], list[Row]]:
    """Return bounds that leave no range oversized, and per-range statistics in key order."""
    bounds: list[list[int]] = []
    for seed in count():
        with_range = _with_range(records, bounds)
        aggregates = alias_columns(
            rows="count(*)", size="sum(size)", largest="max(size)"
        )
        range_stats = sorted(with_range.groupBy("range").agg(*aggregates).collect())
        total_size = sum(stats["size"] for stats in range_stats)
        # Add the mean size to each record's weight so that many empty texts cannot overload a task.
        overhead = total_size / max(sum(stats["rows"] for stats in range_stats), 1)
        target_weight = 2 * total_size / num_partitions
        oversized_ranges = [
            stats["range"]
            for stats in range_stats
            if stats["size"] - stats["largest"] + overhead * (stats["rows"] - 1)
            > MAX_SKEW_FACTOR * target_weight
        ]
        if not oversized_ranges:
            return bounds, range_stats
        skewed_records = with_range.filter(F.col("range").isin(oversized_ranges))
        weighted = skewed_records.select(
            "range", "key", (F.col("size") + overhead).alias("weight")
        )
        bounds = sorted(bounds + _sample_quantiles(weighted, target_weight, seed))


def _sample_quantiles(
    weighted: DataFrame, target_weight: float, seed: int
) -> list[list[int]]:
    """Return sampled keys that split each range into subranges of about ``target_weight``."""
    sample_interval = target_weight / SAMPLES_PER_RANGE
    uniform_hash = F.expr(f"pmod(xxhash64({seed}, key), {2**52}) / {2**52}")
    sample = sorted(
        weighted.filter(uniform_hash * sample_interval < F.col("weight")).collect()
    )
    quantiles = []
    for _, range_sample in groupby(sample, key=lambda record: record["range"]):
        cumulative_weight = 0.0
        for record in range_sample:
            if cumulative_weight >= target_weight:
                quantiles.append(record["key"])
                cumulative_weight = 0.0
            cumulative_weight += max(record["weight"], sample_interval)
    return quantiles


def _with_range(records: DataFrame, bounds: list[list[int]]) -> DataFrame:
    """Add ``range``, the number of bounds at or below the record's key, using binary search."""
    bounds_array = _array_literal(bounds, "array<array<bigint>>")
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(bounds_array, index + stride - 1) <= F.col("key")
        return F.when(can_advance, index + stride).otherwise(index)

    range_id = F.aggregate(_array_literal(strides, "array<int>"), F.lit(0), advance)
    return records.withColumn("range", range_id)


def _array_literal(values: list, data_type: str) -> Column:
    """Encode a list as a single literal, keeping the query plan small regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
