"""Test ranks, medians and scans against brute force, with and without splitting skewed groups."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from dealwright.primitives.frames import create_literal_df
from dealwright.primitives.groups import (
    MAX_GROUP_ROWS_SETTING,
    SMALL_GROUP_ROWS,
    Groups,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from tests.support.compare import assert_same_rows, rows

_rng = random.Random(0)
ROWS = [
    (_rng.choice(["hot"] * 5 + [None] * 3 + ["a", "b"]), position, value)
    for position, value in enumerate(
        _rng.choices([None] * 40 + [-4, 1, 1, 2, 7, 9], k=300)
    )
] + [("alone", 300, 5)]


@pytest.fixture(
    params=[10_000, 60, 0], ids=["none sliced", "some sliced", "all sliced"]
)
def table(request, spark, settings):
    settings({MAX_GROUP_ROWS_SETTING: str(request.param)})
    return create_literal_df(spark, ROWS, "key string, position int, value int")


def get_non_null_values(key, positions=range(len(ROWS))):
    return [v for k, p, v in ROWS if k == key and p in positions and v is not None]


def test_scans(table):
    scanned_df = Groups.of(table, "key").scan(
        table,
        ["position"],
        before=sum_before("value"),
        after=sum_after("value"),
        previous=last_before("value"),
        following=first_after("value"),
    )
    expected = []
    for key, position, value in ROWS:
        before = get_non_null_values(key, range(position))
        after = get_non_null_values(key, range(position + 1, 999))
        neighbours = (before[-1] if before else None, after[0] if after else None)
        expected.append((key, position, value, sum(before), sum(after), *neighbours))
    assert_same_rows(rows(scanned_df), expected)


def test_ties_share_a_rank_and_nulls_rank_last(table):
    expected = [
        (
            key,
            position,
            value,
            1 + sum(value is None or v > value for v in get_non_null_values(key)),
        )
        for key, position, value in ROWS
    ]
    assert_same_rows(rows(Groups.of(table, "key").rank(table, rank="value")), expected)


def test_global_rank_without_group_keys(table):
    ranked_df = Groups.of(table).rank(table, rank="position")
    assert dict(rows(ranked_df, "position", "rank")) == {
        p: len(ROWS) - p for _, p, _ in ROWS
    }


def test_medians(table):
    groups = Groups.of(table, "key")
    keys = {key for key, _, _ in ROWS}
    medians_df = groups.median(table.filter("value IS NOT NULL"), "value", "median")
    assert dict(rows(medians_df)) == {
        key: statistics.median(get_non_null_values(key)) for key in keys
    }
    assert dict(rows(groups.median(table, "position", "median"))) == {
        key: statistics.median(p for k, p, _ in ROWS if k == key) for key in keys
    }


def test_detects_skewed_key_automatically(spark):
    df = spark.range(4 * SMALL_GROUP_ROWS).selectExpr("if(id % 3 = 0, -1, id) AS key")
    groups = Groups.of(df, "key")
    assert df.filter(f"key = -1 AND NOT {groups.crowded}").isEmpty()
    assert df.filter(f"key != -1 AND {groups.crowded}").count() < df.count() / 20
    assert Groups.of(df.filter("key != -1"), "key").crowded is None


def test_duplicate_rows_are_distributed_across_partitions(spark, all_groups_crowded):
    df = spark.range(8000).selectExpr("'hot' AS key", "0 AS position")
    numbered_df = Groups.of(df, "key").scan(df, ["position"], number=sum_before("1"))
    numbers, partition_ids = zip(
        *rows(numbered_df, "number", F.spark_partition_id()), strict=True
    )
    assert sorted(numbers) == list(range(8000))
    assert max(map(partition_ids.count, set(partition_ids))) < 1500
