"""Test marts for seven deals against values computed by hand, independently of the code and SQL."""

from datetime import date
from decimal import Decimal

import pytest

from dealwright.operators import cohorts, funnel, reps, scoring
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import account, make_crm, deal, rep


@pytest.fixture(scope="module")
def crm(spark):
    return make_crm(
        spark,
        [
            deal(
                "d1",
                "Won",
                "2020-01-10",
                "2020-02-09",
                1000.0,
                sales_agent="r1",
                account="a1",
            ),
            deal(
                "d2",
                "Lost",
                "2020-01-15",
                "2020-02-15",
                0.0,
                sales_agent="r1",
                account="a1",
            ),
            deal(
                "d3",
                "Won",
                "2020-01-20",
                "2020-04-19",
                3000.0,
                sales_agent="r2",
                account="a2",
            ),
            deal(
                "d4",
                "Won",
                "2020-02-01",
                "2020-02-11",
                1000.0,
                sales_agent="r3",
                account="a1",
            ),
            deal(
                "d5",
                "Engaging",
                "2020-06-16",
                value=None,
                sales_agent="r2",
                account="a2",
            ),
            deal(
                "d6",
                "Engaging",
                "2020-05-30",
                value=None,
                sales_agent="r3",
                account="a1",
            ),
            deal("d7", "Prospecting", None, value=None, sales_agent="r1", account=None),
        ],
        as_of=date(2020, 6, 30),
        accounts=[
            account("a1"),
            account("a2", sector="finance", revenue=2e8, employees=2000),
        ],
        sales_teams=[
            rep("r1"),
            rep("r2"),
            rep("r3", "m2", "West"),
            rep("r4", "m2", "West"),
        ],
    )


def test_deal_scores(crm):
    scored = scoring.sort_by_score(scoring.deal_scoring(crm.enriched))
    assert rows(scored, "opportunity_id", *scored.columns[-9:]) == [
        ("d5", 14, False, 100.0, 70, 100, 100, 100.0, 89.5, "Hot"),
        ("d6", 31, True, 66.7, 70, 40, 30, 67.0, 52.6, "Warm"),
        ("d7", None, False, 0.0, 30, 0, 0, 0.0, 10.5, "Cold"),
    ]


def test_rep_performance(crm):
    mart = reps.rep_performance(crm.enriched, crm.as_of)
    columns = (
        "sales_agent",
        "tenure_years",
        "win_rate_pct",
        "total_revenue",
        *mart.columns[-6:],
    )
    assert sorted(rows(mart, *columns)) == [
        ("r1", Decimal("0.5"), 50.0, 1000.0, 2000.0, 0.049, 2, 2, 682.93, 3),
        ("r2", Decimal("0.4"), 100.0, 3000.0, 2000.0, 1.951, 1, 1, 2048.78, 2),
        ("r3", Decimal("0.4"), 100.0, 1000.0, 1000.0, 1.0, 1, 2, 14000.0, 1),
    ]


def test_funnel(crm):
    mart = funnel.funnel_analysis(crm.transitions)
    columns = ("total_deals_entered", "overall_win_rate_pct", "avg_days_to_close_won")
    assert_same_rows(
        rows(
            mart,
            "engage_cohort_month",
            "account_size_tier",
            *columns,
            "leak_engaging_to_won"
        ),
        [
            ("2020-01", "SMB", 2, 50.0, 30.0, 1),
            ("2020-02", "SMB", 1, 100.0, 10.0, 0),
            ("2020-05", "SMB", 1, 0.0, None, 1),
            ("2020-01", "Enterprise", 1, 100.0, 90.0, 0),
            ("2020-06", "Enterprise", 1, 0.0, None, 1),
        ],
    )
    assert set(rows(mart, "biggest_leak_stage")) == {("Engaging → Won",)}


def test_cohorts_use_row_based_rolling_window_and_are_sorted(crm):
    mart = cohorts.cohort_analysis(crm.enriched, reps.rep_tenure(crm.deals, crm.as_of))
    columns = ("win_rate_pct", "cohort_closure_rate_pct", "rolling_3m_win_rate_pct")
    assert rows(cohorts.sort_cohorts(mart), *mart.columns[:2], *columns) == [
        ("2020-01", "Enterprise", 100.0, 100.0, 100.0),
        ("2020-01", "SMB", 50.0, 100.0, 50.0),
        ("2020-02", "SMB", 100.0, 100.0, 75.0),
        ("2020-05", "SMB", None, 0.0, 75.0),
        ("2020-06", "Enterprise", None, 0.0, 100.0),
    ]


def test_calendar_rolling_win_rate_excludes_months_outside_window(crm):
    rolling_df = cohorts.calendar_rolling_win_rate(crm.enriched).filter(
        "account_size_tier = 'SMB'"
    )
    assert dict(rows(rolling_df, "engage_cohort_month", "rolling_win_rate_pct")) == {
        "2020-01": 50.0,
        "2020-02": 75.0,
        "2020-05": None,
    }
