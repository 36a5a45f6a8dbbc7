"""Test analyses on small datasets with manually calculated expected results."""

from datetime import date

import pytest

from dealwright.operators import accounts, history, open_deals, scoring, segments
from tests.support.compare import rows
from tests.support.tables import (
    TODAY,
    account,
    make_crm,
    deal,
    update,
    make_clean_updates,
)


def test_handoffs_start_from_the_exported_owner(spark):
    owners = [("first", "Ana"), ("copied", "Ana"), ("copied", "Ana"), ("copied", None)]
    owners += [
        ("disputed", "Ana"),
        ("disputed", "Bo"),
        ("revived", "Cy"),
        ("kept", "Bo"),
    ]
    crm = make_crm(
        spark, [deal(deal_id, "Engaging", sales_agent=rep) for deal_id, rep in owners]
    )
    updates = [
        update(1, "2025-07-01", "first", "Won", sales_agent="Bo", value=70.0),
        update(1, "2025-07-01", "first", "Won", sales_agent="Bo", value=70.0),
        update(2, "2025-07-01", "copied", sales_agent="Cy"),
        update(3, "2025-07-01", "disputed", sales_agent="Cy"),
        update(4, "2025-07-01", "new", sales_agent="Di"),
        update(5, "2025-07-02", "new", sales_agent="Bo"),
        update(6, "2025-07-01", "revived", "delete"),
        update(7, "2025-07-02", "revived", sales_agent="Di"),
        update(8, "2025-07-01", "kept", "Won", sales_agent="Bo"),
    ]
    assert sorted(
        rows(history.deal_handoffs(crm.deals, make_clean_updates(spark, updates)))
    ) == [
        ("Ana", 0, 2, 0.0, 70.0),
        ("Bo", 2, 0, 70.0, 0.0),
        ("Cy", 1, 1, 0.0, 0.0),
        ("Di", 1, 1, 0.0, 0.0),
    ]


def test_win_rates_velocity_and_stalled_deals(spark):
    enriched_df = make_crm(
        spark,
        [
            deal("quick", "Won", "2025-01-01", "2025-01-11", 100.0),
            deal("slow", "Won", "2025-01-01", "2025-01-31", 500.0),
            deal("lost", "Lost", "2025-01-01", "2025-02-01"),
            deal("long ago", "Lost", "2024-01-01", "2024-06-30"),
            deal("thirty days", "Engaging", "2025-05-31"),
            deal("one more", "Engaging", "2025-05-30"),
        ],
    ).enriched
    assert rows(scoring.historical_win_rates(enriched_df)) == [
        ("series", "SMB", 4, 2, 50.0)
    ]
    stalled_df = open_deals.stalled_deals(enriched_df)
    assert rows(stalled_df, "opportunity_id", "open_deal_age_days") == [
        ("one more", 31)
    ]
    # 2 open deals * 2/3 win rate * $300 average deal / 20-day sales cycle = $20 per day.
    (velocity,) = rows(open_deals.sales_velocity(enriched_df, TODAY))
    assert velocity[2:] == pytest.approx((2, 3, 200 / 3, 300, 20, 20))


def test_account_lapses_after_three_typical_purchase_intervals(spark):
    def make_wins(name, *days):
        return [deal(account=name, closed=f"2025-{day}") for day in days]

    deals = make_wins("lapsed", "04-30", "05-10", "05-20", "05-30", "05-30")
    deals += make_wins("borderline", "05-01", "05-11", "05-21", "05-31")
    deals += make_wins("rare", "01-01", "01-02", "01-03") + [
        deal(stage="Engaging", account="lapsed")
    ]
    assert rows(accounts.lapsed_accounts(make_crm(spark, deals).deals, TODAY)) == [
        ("lapsed", 4, 500.0, date(2025, 5, 30), 10.0, 31, 1)
    ]


def test_win_rate_change_decomposes_into_mix_and_performance(spark):
    def make_deals(name, day, won, lost):
        return [
            deal(stage=s, account=name, closed=day)
            for s in ["Won"] * won + ["Lost"] * lost
        ]

    # Small accounts win 100% and grow from 25% to 50% of deals; large ones win 0%, then 50%.
    deals = make_deals("small", "2025-03-01", 1, 0) + make_deals(
        "large", "2025-03-01", 0, 3
    )
    deals += make_deals("small", "2025-06-01", 2, 0) + make_deals(
        "large", "2025-06-01", 1, 1
    )
    crm = make_crm(
        spark, deals, accounts=[account("small"), account("large", employees=5000)]
    )
    assert rows(segments.win_rate_mix_shift(crm.enriched)) == [
        ("East", "2025-Q2", 4, 75.0, 25.0, 18.75, 31.25)
    ]
