"""Test physical plans for column pruning, filter pushdown, shuffle counts and skew handling."""

import re

import pytest

from dealwright.operators import funnel, history, point_in_time, sampling, scoring
from dealwright.operators.changes import clean_updates
from dealwright.plans.crm import Crm, read_crm
from dealwright.plans.marts.jobs import build_marts
from dealwright.plans.quality.jobs import quality_report
from dealwright.primitives.frames import semi_join_null_safe
from dealwright.sources.tables import read_table
from tests.support.compare import assert_matches_sql, column
from tests.support.tables import TODAY


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def crm(spark, sample_dir):
    return read_crm(spark, sample_dir)


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def test_funnel_prunes_columns_pushes_down_filters_and_shuffles_once(crm, plan):
    plan_text = plan(funnel.funnel_analysis(crm.transitions))
    assert "ReadSchema: struct<account:string,employees:int>" in plan_text
    assert "IsNotNull(opportunity_id), IsNotNull(engage_date)" in plan_text
    assert count_shuffles(plan_text) == 1


def test_history_and_point_in_time_operators_shuffle_once(spark, sample_dir, crm, plan):
    updates = clean_updates(read_table(spark, sample_dir, "opportunity_updates"))
    assert count_shuffles(plan(history.opportunity_history(updates))) == 1
    assert count_shuffles(plan(point_in_time.prior_account_record(crm.deals))) == 1
    assert count_shuffles(plan(point_in_time.contested_deals(crm.deals, TODAY))) == 1


def test_top_n_applies_window_group_limit_before_shuffle(crm, plan):
    top_deals = scoring.top_deals_per_rep(scoring.deal_scoring(crm.enriched))
    for df in (top_deals, sampling.audit_sample(crm.enriched)):
        assert re.search(r"WindowGroupLimit .* Partial", plan(df))


def test_large_dimension_uses_sort_merge_join_with_skew_handling(crm, plan, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "3k",
            "spark.sql.shuffle.partitions": "100",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    enriched = Crm.from_clean(crm.deals.repartition(8), crm.dimensions, TODAY).enriched
    # Group by the join key: by default, AQE skips skew handling here to avoid an extra shuffle.
    per_account = enriched.groupBy("account", "sector").agg({"opportunity_id": "max"})
    per_account.toArrow()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[coalesce\(account", plan(per_account)
    )


def test_semi_join_with_large_key_set_filters_before_shuffle(spark, plan, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_df = semi_join_null_safe(
        spark.range(100_000), spark.range(0, 200_000, 1000)
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*BroadcastHashJoin", plan(matched_df)
    )
    assert sorted(column(matched_df, "id")) == list(range(0, 100_000, 1000))


def test_joins_are_materialized_only_if_they_shuffle(crm, plan, settings):
    assert crm.joined_once() is crm
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Join" not in plan(crm.joined_once().enriched)


def test_quality_report_on_stored_marts_scans_deals_twice(
    spark, awkward_dir, plan, tmp_path
):
    build_marts(spark, awkward_dir, tmp_path)
    report = quality_report(spark, awkward_dir, marts_dir=tmp_path)
    assert plan(report).count("opportunities.parquet") == 2
    assert_matches_sql(report, "quality_report", awkward_dir)
