"""Key-level and column-level diffs between two versions of a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.primitives.frames import merge_totals, attach, repartition_by_keys
from dealwright.primitives.groups import Groups
from dealwright.sources.scratch import HIGH_COMPRESSION_CODEC, materialize


@dataclass(frozen=True)
class TableDiff:
    """The diff of two table versions, with keys serialized as JSON and values cast to strings.

    ``keys`` lists every ``key`` with its ``status``: ``added``, ``removed`` or ``shared``. For
    shared keys, ``cells`` lists each ``column_name`` and ``value`` whose occurrence count differs
    between versions, with the counts in ``old_copies`` and ``new_copies``.
    """

    keys: DataFrame
    cells: DataFrame


def compare(old: DataFrame, new: DataFrame, key: Sequence[str]) -> TableDiff:
    """Diff two tables by key using null-safe equality. Keys need not be unique.

    Unchanged rows are dropped before the rest are unpivoted. Rows are partitioned by key, so values
    can be compared without another shuffle. Only skewed keys, which have too many rows for one
    task, are partitioned by value.
    """
    value_columns = [name for name in old.columns if name not in key]
    key_expr = (
        f"to_json(struct({', '.join(key)}), map('ignoreNullFields', 'false')) AS key"
    )
    old = old.selectExpr(
        key_expr, *value_columns, "1L AS old_copies", "0L AS new_copies"
    )
    all_rows = materialize(
        old.union(new.selectExpr(key_expr, *value_columns, "0L", "1L")),
        codec=HIGH_COMPRESSION_CODEC,
    )
    status_cases = (
        "CASE 0 WHEN sum(old_copies) THEN 'added' WHEN sum(new_copies) THEN 'removed'"
    )
    key_statuses = materialize(
        all_rows.groupBy("key").agg(
            *alias_columns(status=f"{status_cases} ELSE 'shared' END")
        )
    )
    stack_args = ", ".join(
        f"{to_sql_literal(name)}, string({name})" for name in value_columns
    )

    def find_changed_cells(
        df: DataFrame, join_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        changed_rows = merge_totals(["key", *value_columns], df).filter(
            "old_copies != new_copies"
        )
        # Hint a sort-merge join: JSON keys compress so well that Spark would broadcast millions.
        cells = (
            join_fn(changed_rows, key_statuses.hint("merge"), "key")
            .filter("status = 'shared'")
            .selectExpr(
                "key",
                f"stack({len(value_columns)}, {stack_args}) AS (column_name, value)",
                "old_copies",
                "new_copies",
            )
        )
        return merge_totals(["key", "column_name", "value"], cells).filter(
            "old_copies != new_copies"
        )

    skew_predicate = Groups.of(all_rows, "key").crowded
    non_skewed_rows = (
        all_rows.filter(f"NOT {skew_predicate}") if skew_predicate else all_rows
    )
    changed_cells = find_changed_cells(
        repartition_by_keys(non_skewed_rows, "key"), DataFrame.join
    )
    if skew_predicate:
        changed_cells = changed_cells.union(
            find_changed_cells(all_rows.filter(skew_predicate), attach)
        )
    return TableDiff(key_statuses, changed_cells)


def checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    hash_sum = f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(20)))"
    return tuple(df.selectExpr("count(*)", hash_sum).first())
