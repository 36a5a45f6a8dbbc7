"""Test that jobs with exact results match their reference SQL and that query plans scale."""

from dataclasses import dataclass, replace
from functools import cache, partial

import pytest
from pyspark.sql import DataFrame

from dealwright.plans.catalog import all_jobs
from dealwright.plans.expected import build_expected_sql, sql_files
from dealwright.plans.marts.models import MARTS
from dealwright.primitives.concurrency import run_in_parallel
from dealwright.primitives.groups import MAX_GROUP_ROWS_SETTING
from tests.support.compare import assert_same_rows, rows, run_sql
from tests.support.plans import plan_of, find_unscalable_operators, written_plans
from tests.support.tables import write_tables

JOBS_WITH_SQL = sorted(all_jobs().keys() & sql_files().keys())

# Jobs that switch code paths when a group, dimension table or batch is large.
JOBS_WITH_SIZE_CHECKS = [
    "account_revenue_concentration",
    "account_tier_at_engagement",
    "build_marts",
    "consolidate_accounts",
    "contested_deals",
    "deal_handoffs",
    "deal_value_outliers",
    "incremental_funnel_refresh",
    "manager_scorecard",
    "merge_opportunity_updates",
    "observed_stage_moves",
    "opportunity_history",
    "price_realization",
    "prior_account_record",
    "publish_checked_marts",
    "quality_report",
    "quota_attainment",
    "reconcile_marts",
    "rep_index_adjusted_revenue",
    "rep_performance",
    "stage_win_probability",
    "stream_engage_to_close",
    "stream_rep_leaderboard",
    "stream_stalled_alerts",
]

# Size-dependent jobs with no reference SQL; their two code paths are compared to each other.
SIZE_CHECKS_WITHOUT_SQL = [
    "next_product_recommendations",
    "rebalance_territories",
    "rep_rank_intervals",
]

# Reports whose row count does not depend on the input data.
FIXED_ROW_COUNTS = {
    "build_marts": 4,
    "describe_models": 150,
    "diff_mart_builds": 61,
    "export_dashboard_extracts": 75,
    "profile_raw_tables": 21,
    "publish_checked_marts": 4,
    "publish_model_catalog": 10,
    "quality_report": 25,
    "reconcile_marts": 8,
    "score_weight_sensitivity": 969,
}

# Settings that force the large-data code paths on small tables.
LARGE_DATA_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@dataclass(frozen=True)
class Run:
    data_dir: str
    frame: DataFrame
    rows: list
    written: list

    def assert_matches_sql(self, name):
        columns, expected = run_sql(build_expected_sql(name), self.data_dir)
        assert self.frame.columns == columns
        assert_same_rows(self.rows, expected)


@pytest.fixture(scope="module")
def runs_of(spark, awkward_dir, sample_dir, tmp_path_factory):
    """Return a cached job runner. Cases run in parallel, as one small run leaves cores idle."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    data_dirs = dict(
        awkward=awkward_dir, sample=sample_dir, empty=empty_dir, huge=awkward_dir
    )
    sessions = {case: spark.newSession() for case in data_dirs}
    for setting, value in LARGE_DATA_SETTINGS.items():
        sessions["huge"].conf.set(setting, value)

    def run_case(name, case, plans):
        df = all_jobs()[name](sessions[case], data_dirs[case])
        return Run(data_dirs[case], df, rows(df), plans)

    @cache
    def run_all_cases(name):
        cases = ["empty"]
        if name in JOBS_WITH_SQL:
            cases += ["awkward", "sample"]
        if name in JOBS_WITH_SIZE_CHECKS:
            cases += ["huge"]
        if name in SIZE_CHECKS_WITHOUT_SQL:
            cases += ["awkward", "huge"]
        with written_plans() as plans:
            return run_in_parallel(
                spark, {case: partial(run_case, name, case, plans) for case in cases}
            )

    return run_all_cases


@pytest.mark.parametrize("export", ["awkward", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs_of, name, export):
    runs_of(name)[export].assert_matches_sql(name)


@pytest.mark.parametrize("name", JOBS_WITH_SIZE_CHECKS)
def test_large_data_path_matches_reference_sql(runs_of, name):
    runs_of(name)["huge"].assert_matches_sql(name)


@pytest.mark.parametrize("name", SIZE_CHECKS_WITHOUT_SQL)
def test_large_data_path_matches_default_path(runs_of, name):
    assert_same_rows(runs_of(name)["huge"].rows, runs_of(name)["awkward"].rows)


@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_job_handles_empty_input(runs_of, name):
    assert len(runs_of(name)["empty"].rows) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_plans_have_no_cross_joins_or_row_wise_python_udfs(runs_of, name):
    for run in runs_of(name).values():
        assert not find_unscalable_operators([plan_of(run.frame), *run.written])


def test_detects_cross_join_in_materialized_mart(spark, awkward_dir, monkeypatch):
    cross_join_mart = replace(
        MARTS["funnel_analysis"], build=lambda crm: crm.deals.join(spark.range(2))
    )
    monkeypatch.setitem(MARTS, "funnel_analysis", cross_join_mart)
    with written_plans() as plans:
        all_jobs()["funnel_analysis"](spark, awkward_dir)
    assert find_unscalable_operators(plans) == ["BroadcastNestedLoopJoin"]
