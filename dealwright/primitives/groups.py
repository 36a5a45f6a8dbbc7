"""Skew-tolerant ranks, medians and running aggregates within groups.

A window sorts each group in one task, which fails when one account or deal ID holds a large share
of the rows, or when a ranking spans the whole table. :class:`Groups` counts rows to detect skew.
Groups that fit in one task use a regular window. Skewed groups are range-partitioned into slices;
each slice is windowed independently, then combined with aggregates from the group's other slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.expressions import to_sql_list, alias_columns
from dealwright.primitives.frames import join_null_safe, get_shuffle_partitions
from dealwright.sources.scratch import materialize

# A group is skewed if its row count exceeds both this minimum and the average per shuffle
# partition. The session config overrides that rule with a fixed threshold.
SMALL_GROUP_ROWS = 100_000
MAX_GROUP_ROWS_SETTING = "spark.dealwright.maxGroupRows"

# Size buckets and slices well below the skew threshold, since neither is perfectly balanced.
_BUCKETS_PER_PARTITION = 4
_SLICES_PER_LIMIT = 4

# Salted join keys are hash-partitioned, so an even load requires many salt values per task.
_PARTS_PER_LIMIT = 16


@dataclass(frozen=True)
class Scan:
    """A running aggregate over the preceding or following rows of a group (an exclusive scan)."""

    value: str
    adds: bool
    looks_ahead: bool

    def over(self, value: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Build the window expression that applies this scan to ``value``."""
        # Spark only evaluates a frame incrementally from its start, so reverse the sort to look ahead.
        sort_columns = (
            [F.desc(column) for column in order_by] if self.looks_ahead else order_by
        )
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.adds:
            return F.coalesce(F.expr(f"sum({value})").over(window), F.lit(0))
        return F.expr(f"last({value}, true)").over(window)

    def summary(self, order_by: Sequence[str]) -> str:
        """Return the SQL aggregate that summarizes one slice."""
        if self.adds:
            return f"sum({self.value})"
        agg_function = "min_by" if self.looks_ahead else "max_by"
        sort_key = f"if(({self.value}) IS NULL, NULL, struct({', '.join(order_by)}))"
        return f"{agg_function}({self.value}, {sort_key})"

    def combine(self, local_column: str, carry_column: str) -> Column:
        """Combine a row's slice-local result with the value carried over from other slices."""
        if self.adds:
            return F.expr(f"{local_column} + coalesce({carry_column}, 0)")
        return F.expr(f"coalesce({local_column}, {carry_column})")


def sum_before(value: str) -> Scan:
    """Build a scan that sums all preceding rows, or yields 0 if there are none."""
    return Scan(value, adds=True, looks_ahead=False)


def sum_after(value: str) -> Scan:
    """Build a scan that sums all following rows, or yields 0 if there are none."""
    return Scan(value, adds=True, looks_ahead=True)


def last_before(value: str) -> Scan:
    """Build a scan for the last non-null value in the preceding rows."""
    return Scan(value, adds=False, looks_ahead=False)


def first_after(value: str) -> Scan:
    """Build a scan for the first non-null value in the following rows."""
    return Scan(value, adds=False, looks_ahead=True)


@dataclass(frozen=True)
class Groups:
    """A grouping checked for skew. Null keys form groups; with no keys, the table is one group.

    The check also applies to any derived DataFrame with similar or smaller group sizes, so one
    check on a cheap input can be reused across steps. ``crowded`` is the SQL predicate for skewed
    rows that must be split into ``slices`` range partitions, or None if there is no skew.
    """

    keys: tuple[str, ...]
    crowded: str | None = None
    slices: int = 1

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Groups":
        """Detect skewed groups by counting rows in a fixed number of hash buckets."""
        bucket_expr, skewed_sizes, threshold = _find_skewed_buckets(df, keys)
        if not skewed_sizes:
            return cls(keys)
        num_slices = _SLICES_PER_LIMIT * sum(skewed_sizes.values()) // threshold
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return cls(
            keys,
            f"{bucket_expr} IN ({to_sql_list(skewed_sizes)})",
            min(num_slices, num_partitions),
        )

    def split_by(self, df: DataFrame, *extra_keys: str) -> "Groups":
        """Add grouping keys, rechecking for skew only if the current grouping is skewed."""
        keys = (*self.keys, *extra_keys)
        return Groups.of(df, *keys) if self.crowded else Groups(keys)

    def scan(self, df: DataFrame, order_by: Sequence[str], **scans: Scan) -> DataFrame:
        """Add a column per scan, ascending by ``order_by``, nulls first. Tie order is arbitrary."""
        if not self.crowded:
            return _apply_window_scans(df, self.keys, order_by, scans)
        unskewed_df = _apply_window_scans(
            df.filter(f"NOT {self.crowded}"), self.keys, order_by, scans
        )
        sliced_df = _assign_slices(
            df.filter(self.crowded), [*self.keys, *order_by], self.slices
        )
        skewed_df = _apply_window_scans_by_slice(
            sliced_df, self.slices, self.keys, [*order_by, "_serial"], scans
        )
        return unskewed_df.union(skewed_df.select(*unskewed_df.columns))

    def rank(self, df: DataFrame, **rank_columns: str) -> DataFrame:
        """Add a descending rank for each ``name=column``. Nulls rank last and ties share a rank."""
        if not self.crowded:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {
                    name: F.rank().over(window.orderBy(F.desc(column))).cast("long")
                    for name, column in rank_columns.items()
                }
            )
        ranked_df = df
        for name, column in rank_columns.items():
            value_counts = self.scan(
                self._tally(df, column), [column], _higher=sum_after("_rows")
            )
            ranks = materialize(
                value_counts.select(
                    *self.keys, column, *alias_columns(**{name: "_higher + 1"})
                )
            )
            ranked_df = join_null_safe(ranked_df, ranks, [*self.keys, column])
        return ranked_df

    def median(
        self, df: DataFrame, column: str, output_column: str, weight: str = "1"
    ) -> DataFrame:
        """Compute the exact median of a non-null column per group, weighting rows by ``weight``."""
        value_counts = self._tally(df, column, weight)
        return (
            self.scan(
                value_counts,
                [column],
                _lower=sum_before("_rows"),
                _higher=sum_after("_rows"),
            )
            .filter("abs(_lower - _higher) <= _rows")
            .groupBy(*self.keys)
            .agg(F.avg(column).alias(output_column))
        )

    def _tally(self, df: DataFrame, column: str, weight: str = "1") -> DataFrame:
        return df.groupBy(*self.keys, column).agg(
            *alias_columns(_rows=f"sum({weight})")
        )


def build_salt_count_expr(df: DataFrame, key: str) -> str | None:
    """Return a SQL expression for each key's salt count, or None if no key is skewed."""
    bucket_expr, skewed_sizes, threshold = _find_skewed_buckets(df, [key])
    max_salt_count = _PARTS_PER_LIMIT * get_shuffle_partitions(df.sparkSession)
    map_entries = ", ".join(
        f"{bucket_id}L, {min(_PARTS_PER_LIMIT * size // threshold, max_salt_count)}"
        for bucket_id, size in skewed_sizes.items()
    )
    return (
        f"coalesce(try_element_at(map({map_entries}), {bucket_expr}), 1)"
        if skewed_sizes
        else None
    )


def _find_skewed_buckets(
    df: DataFrame, keys: Sequence[str]
) -> tuple[str, dict[int, int], int]:
    """Return the hash bucket SQL expression, skewed bucket row counts and skew threshold."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_expr = f"pmod(xxhash64({', '.join(keys) or 0}), {num_partitions * _BUCKETS_PER_PARTITION})"
    sizes = dict(sorted(df.groupBy(F.expr(bucket_expr)).count().collect()))
    default_threshold = max(SMALL_GROUP_ROWS, sum(sizes.values()) // num_partitions)
    threshold = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(default_threshold))
    )
    return (
        bucket_expr,
        {bucket_id: size for bucket_id, size in sizes.items() if size > threshold},
        max(threshold, 1),
    )


def _apply_window_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    return df.withColumns(
        {name: scan.over(scan.value, keys, order_by) for name, scan in scans.items()}
    )


def _assign_slices(
    df: DataFrame, order_by: Sequence[str], num_slices: int
) -> DataFrame:
    """Range-partition by ``order_by``, adding partition ID ``_slice`` and tiebreaker ``_serial``.

    The tiebreaker lets identical rows span slices. Both columns are materialized before use, so
    they stay stable across task retries.
    """
    indexed_df = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    partitioned_df = indexed_df.repartitionByRange(num_slices, *order_by, "_serial")
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _apply_window_scans_by_slice(
    sliced_df: DataFrame,
    num_slices: int,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Scan each slice in its own task, then merge in aggregates from the group's other slices."""
    slice_keys = [*keys, "_slice"]
    carry_columns = {name: f"_carried_{name}" for name in scans}
    slice_aggregates = sliced_df.groupBy(*slice_keys).agg(
        *alias_columns(**{name: scan.summary(order_by) for name, scan in scans.items()})
    )
    carry_exprs = {
        carry_columns[name]: scan.over(name, keys, ["_slice"])
        for name, scan in scans.items()
    }
    # Only a slice's first and last groups can span slices: at most two rows per shuffle partition.
    boundary_df = (
        slice_aggregates.withColumns(
            {**carry_exprs, "_slices": F.count("*").over(Window.partitionBy(*keys))}
        )
        .filter("_slices > 1")
        .select(*slice_keys, *carry_columns.values())
    )
    local_df = _apply_window_scans(
        sliced_df.repartitionById(num_slices, "_slice"), slice_keys, order_by, scans
    )
    return join_null_safe(
        local_df, F.broadcast(boundary_df), slice_keys, "left"
    ).withColumns(
        {name: scan.combine(name, carry_columns[name]) for name, scan in scans.items()}
    )
