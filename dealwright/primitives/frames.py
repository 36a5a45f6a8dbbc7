"""Common join, union and aggregation helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealwright.functions.expressions import Constant, to_sql_list, alias_columns

# Maximum size of the key hash bitmap in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 2**22

# Each broadcast row has several words of overhead, so pack this many bitmap words per row.
_WORDS_PER_ROW = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = alias_columns(
        **{field.name: F.lit(None).cast(field.dataType) for field in schema}
    )
    return spark.range(1).select(*null_columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Constant]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals that Spark can read without a Python worker."""
    fields = StructType.fromDDL(schema)
    values = ", ".join(f"({to_sql_list(row)})" for row in rows)
    if not values:
        return create_empty_df(spark, fields)
    columns = ", ".join(
        f"CAST(col{position} AS {field.dataType.simpleString()}) AS {field.name}"
        for position, field in enumerate(fields, 1)
    )
    return spark.sql(f"SELECT {columns} FROM VALUES {values}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the keys with an explicit partition count, before a compute-heavy step.

    AQE sizes partitions by bytes and would otherwise coalesce the small ones.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the size estimated from input files is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the keys using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined_df.drop(*right_keys.values())


def attach(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join a large fact table to a dimension of any size. Null keys never match.

    Spark broadcasts the dimension if it is small. Otherwise AQE splits skewed partitions, but by
    default only if no downstream operator reuses the partitioning. A null-safe join partitions on
    a derived key, which prevents that reuse.
    """
    return join_null_safe(facts, dimension.filter(f"{key} IS NOT NULL"), [key], "left")


def attach_salted(
    facts: DataFrame, dimension: DataFrame, key: str, salt_count_expr: str, salt_by: str
) -> DataFrame:
    """Left join like :func:`attach`, salting the join key with a hash of the ``salt_by`` column.

    ``salt_count_expr`` is SQL for each key's salt count. Dimension rows are replicated per salt.
    """
    salted_facts = facts.withColumn(
        "_part", F.expr(f"int(pmod(xxhash64({salt_by}), {salt_count_expr}))")
    )
    salted_dimension = replicate_for_salting(dimension, key, salt_count_expr)
    return join_null_safe(salted_facts, salted_dimension, [key, "_part"], "left").drop(
        "_part"
    )


def replicate_for_salting(
    dimension: DataFrame, key: str, salt_count_expr: str
) -> DataFrame:
    """Replicate each row with a non-null key once per salt value, stored in ``_part``."""
    return dimension.filter(f"{key} IS NOT NULL").withColumn(
        "_part", F.expr(f"explode(sequence(0, {salt_count_expr} - 1))")
    )


def semi_join_null_safe(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all its columns, using null-safe equality.

    If ``keys_df`` is too large to broadcast, a fixed-size bitmap of key hashes is broadcast instead.
    For up to tens of millions of keys, it drops most unmatched rows before the exact join's shuffle.
    """
    if not fits_broadcast(keys_df):
        rows = rows.join(*_build_bitmap_filter(keys_df), "semi")
    return join_null_safe(rows, keys_df, keys_df.columns, "semi")


def anti_join_null_safe(
    rows: DataFrame, keys_df: DataFrame, many: bool = False
) -> DataFrame:
    """Return the complement of :func:`semi_join_null_safe`. Bitmap misses skip the shuffle.

    ``many`` forces the bitmap filter regardless of Spark's size estimate for ``keys_df``, which is
    too low for IDs projected from a wider table.
    """
    if not many and fits_broadcast(keys_df):
        return join_null_safe(rows, keys_df, keys_df.columns, "anti")
    bitmap, is_bit_set = _build_bitmap_filter(keys_df)
    candidates = rows.join(bitmap, is_bit_set, "semi")
    false_positives = join_null_safe(
        candidates, keys_df.hint("merge"), keys_df.columns, "anti"
    )
    return rows.join(bitmap, is_bit_set, "anti").union(false_positives)


def _build_bitmap_filter(keys_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of key hashes and a join condition that tests a row's bit."""
    position = f"pmod(xxhash64({', '.join(keys_df.columns)}), {64 * _BITMAP_WORDS})"

    def locate_bit(position_expr: str) -> tuple[str, str, str]:
        word_index = f"int({position_expr} DIV 64 % {_WORDS_PER_ROW})"
        return (
            f"{position_expr} DIV {64 * _WORDS_PER_ROW}",
            word_index,
            f"shiftleft(1L, int({position_expr} % 64))",
        )

    block_index, word_index, bit_mask = locate_bit("_position")
    words = ", ".join(
        f"bit_or(if({word_index} = {n}, {bit_mask}, 0))" for n in range(_WORDS_PER_ROW)
    )
    bitmap = (
        keys_df.select(*alias_columns(_position=position))
        .withColumn("_block", F.expr(block_index))
        .repartition("_block")
        .groupBy("_block")
        .agg(*alias_columns(_words=f"array({words})"))
    )
    block_index, word_index, bit_mask = locate_bit(position)
    return F.broadcast(bitmap), F.expr(
        f"{block_index} = _block AND ({bit_mask} & _words[{word_index}]) != 0"
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Spark deduplicates map-side first."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked_df = rows.withColumn("_place", F.row_number().over(latest_first))
    return ranked_df.filter("_place = 1").drop("_place")


def exclude_duplicated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return rows whose key occurs exactly once. Duplicates are aggregated before the shuffle."""
    value_columns = ", ".join(column for column in rows.columns if column != key)
    return (
        rows.groupBy(key)
        .agg(*alias_columns(_copies="count(*)", _row=f"first(struct({value_columns}))"))
        .filter("_copies = 1")
        .select(key, "_row.*")
    )


def merge_totals(keys: Sequence[str], *totals: DataFrame) -> DataFrame:
    """Merge DataFrames of additive totals by summing every non-key column per key."""
    sum_exprs = {
        field.name: f"CAST(sum({field.name}) AS {field.dataType.simpleString()})"
        for field in totals[0].schema
        if field.name not in keys
    }
    return union_all(totals).groupBy(*keys).agg(*alias_columns(**sum_exprs))


def negate_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate additive totals so that :func:`merge_totals` subtracts them."""
    return totals.withColumns(
        {c: F.expr(f"-{c}") for c in totals.columns if c not in keys}
    )


def fill_gaps(
    totals: DataFrame,
    keys: Sequence[str],
    period_column: str,
    through: str,
    start: str | None = None,
) -> DataFrame:
    """Return one row per key and period up to ``through``, zero-filling missing periods.

    ``period_column`` holds integers or dates, unique per key. Each series begins at ``start``, or
    at its first period by default. Both bounds are SQL expressions and may reference the keys.
    """
    window = Window.partitionBy(*keys).orderBy(period_column)
    measures = {
        column: f"if(_period = {period_column}, {column}, 0)"
        for column in totals.columns
        if column not in (*keys, period_column)
    }
    range_start = f"if(_previous IS NULL, {start or period_column}, {period_column})"
    range_end = f"coalesce(_next - 1, {through})"
    return (
        totals.filter(f"{period_column} <= {through}")
        .withColumns(
            {
                "_previous": F.lag(period_column).over(window),
                "_next": F.lead(period_column).over(window),
            }
        )
        .withColumn("_period", F.expr(f"explode(sequence({range_start}, {range_end}))"))
        .select(*keys, *alias_columns(**{period_column: "_period"}, **measures))
    )
