"""Compare two builds of the marts to find which published metrics a refresh would change."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.operators.differences import compare
from dealwright.plans.marts.models import MARTS
from dealwright.primitives.concurrency import run_in_parallel
from dealwright.primitives.frames import create_literal_df, union_all
from dealwright.sources.warehouse import Replace, Warehouse


def diff_builds(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Count added, removed, shared and changed keys per mart and column.

    Overwrites ``added_or_removed_keys`` and ``changed_values`` with the row-level differences.
    """
    diffs = run_in_parallel(
        warehouse.spark,
        {
            name: partial(compare, old[name], new[name], mart.key)
            for name, mart in MARTS.items()
        },
    )
    keys = union_all(
        diff.keys.withColumn("mart", F.lit(name)) for name, diff in diffs.items()
    )
    cells = union_all(
        diff.cells.withColumn("mart", F.lit(name)) for name, diff in diffs.items()
    )
    warehouse.commit(
        {
            "added_or_removed_keys": Replace(keys.filter("status != 'shared'")),
            "changed_values": Replace(cells),
        }
    )

    status_aggs = {
        f"{s}_keys": f"count_if(status = '{s}')" for s in ("added", "removed", "shared")
    }
    changed_counts = (
        warehouse.read("changed_values")
        .groupBy("mart", "column_name")
        .agg(*alias_columns(changed_keys="count(DISTINCT key)"))
    )
    columns = [
        (name, c)
        for name in MARTS
        for c in old[name].columns
        if c not in MARTS[name].key
    ]
    return (
        create_literal_df(warehouse.spark, columns, "mart string, column_name string")
        .join(keys.groupBy("mart").agg(*alias_columns(**status_aggs)), "mart", "left")
        .join(changed_counts, ["mart", "column_name"], "left")
        .fillna(0)
    )
