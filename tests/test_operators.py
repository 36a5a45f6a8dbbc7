"""Test operator options and edge cases not covered by the jobs' default arguments."""

from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dealwright.functions.numbers import scale_money
from dealwright.functions.scores import ScoringRules
from dealwright.operators import checks, cleaning, reps, scoring, segments
from dealwright.operators.enrichment import enrich_deals
from dealwright.plans.marts.models import CHECKS
from dealwright.plans.quality.jobs import describe_models
from dealwright.primitives.frames import create_literal_df
from tests.support.compare import assert_same_rows, column, expected_table, rows
from tests.support.tables import TODAY, account, make_crm, deal, frame, rep


def test_win_rates_accept_any_dataframe_and_segment_expression(spark):
    outcomes = [(True, True, 1), (True, False, 2), (True, True, 4), (False, False, 3)]
    df = create_literal_df(
        spark, outcomes, "is_closed boolean, is_won boolean, calls int"
    )
    for segment in ("calls % 2 AS parity", (F.col("calls") % 2).alias("parity")):
        rates = segments.win_rate_by_segment(df, segment)
        assert rates.columns == ["parity", "total_closed", "won", "win_rate_pct"]
        assert rows(rates) == [(1, 1, 1, 100.0), (0, 2, 1, 50.0)]
    multi_segment_rates = segments.win_rate_by_segments(
        df, {"parity": "calls % 2", "all": "1"}
    )
    assert rows(multi_segment_rates, "segment_name", "win_rate_pct") == [
        ("all", 66.7),
        ("parity", 100.0),
        ("parity", 50.0),
    ]


def test_historical_score_is_computed_from_rounded_win_rate(spark):
    deals = [deal()] * 47 + [deal(stage="Lost")] * 48 + [deal(stage="Engaging")]
    scored = scoring.deal_scoring(make_crm(spark, deals).enriched)
    assert rows(scored, "segment_win_rate_pct", "historical_win_rate_score") == [
        (49.5, 50.0)
    ]


def test_weights_and_tier_thresholds_are_configurable(spark):
    enriched = make_crm(spark, [deal(stage="Engaging")]).enriched
    rules = ScoringRules(50, 0, 50, 0, hot_from=50, warm_from=10)
    assert rows(scoring.deal_scoring(enriched, rules), "deal_score", "deal_tier") == [
        (50.0, "Hot")
    ]


def test_as_of_date_and_stall_threshold_are_configurable(spark):
    crm = make_crm(spark, [deal(stage="Engaging", engaged="2025-01-01")])
    enriched = enrich_deals(
        crm.deals, *crm.dimensions.by_key().values(), date(2025, 1, 9), 7
    )
    assert rows(enriched, "open_deal_age_days", "is_stalled") == [(8, True)]


def test_revenue_unit_of_one_disables_scaling(spark):
    raw_df = frame(spark, "accounts", [account(revenue=50.0)])
    assert column(cleaning.revenue_tier_scaled(raw_df), "revenue_tier") == ["Medium"]
    assert column(
        cleaning.revenue_tier_scaled(raw_df, revenue_unit=1), "revenue_tier"
    ) == ["Small"]


def adjusted_revenues(spark, revenues, value):
    """Return adjusted revenues and ranks, with one rep, office, account and win per revenue."""
    names = [str(n) for n in range(len(revenues))]
    crm = make_crm(
        spark,
        [deal(sales_agent=name, account=name, value=value) for name in names],
        sales_teams=[rep(name, office=name) for name in names],
        accounts=[
            account(name, revenue=r) for name, r in zip(names, revenues, strict=True)
        ],
    )
    mart = reps.rep_performance(crm.enriched, TODAY).orderBy("sales_agent")
    return rows(mart, "territory_adjusted_revenue", "global_rank_normalized")


def test_adjusted_revenue_rounds_half_up_and_ranks_zero_revenue_territories_last(spark):
    assert adjusted_revenues(spark, [1e6, 0.0], value=2.01) == [(1.01, 1), (None, 2)]


def test_adjusted_revenue_does_not_overflow(spark):
    schema = "regional_office string, total_revenue double, avg_territory_account_revenue double"
    stats = create_literal_df(
        spark, [("East", 4e16, 3e18), ("West", 4e16, 1e18)], schema
    )
    adjusted = reps.adjust_for_territory(stats).orderBy("regional_office")
    assert column(adjusted, "territory_adjusted_revenue")[1] == 8e16


@pytest.mark.parametrize("magnitude", [10**3, 10**18, 10**35])
def test_scaled_money_is_exact_at_any_magnitude(spark, magnitude):
    cents = [2 * 7**power + 1 for power in range(20)] + [0, -3]
    ratios = [
        (magnitude + 1, 2 * magnitude + 2),
        (magnitude, 2 * magnitude + 1),
        (-7, 3),
    ]
    cases = [(amount, *ratio) for amount in cents for ratio in ratios]
    df = create_literal_df(
        spark, cases, "cents long, above decimal(38), below decimal(38)"
    )
    scaled = scale_money("CAST(cents * 0.01 AS DECIMAL(22, 2))", "above", "below")
    exact = [
        Fraction(amount * numerator, denominator)
        for amount, numerator, denominator in cases
    ]
    assert rows(df.select(scaled)) == [
        (float(int(2 * x) - int(x)) / 100,) for x in exact
    ]


def test_individual_checks_return_failing_values(spark):
    df = create_literal_df(
        spark, [("a",), ("a",), ("z",), (None,), (None,)], "code string"
    )
    assert rows(checks.check_unique(df, "code")) == [("a", 2)]
    assert rows(checks.check_accepted_values(df, "code", ["a"])) == [("z", 1)]


def test_checks_can_be_declared_for_any_relation(spark):
    df = create_literal_df(
        spark, [("a",), ("a",), ("z",), (None,), (None,)], "code string"
    )
    declared_checks = [
        checks.not_null("t", "code"),
        checks.unique("t", "code"),
        checks.accepted_values("t", "code", ["a", "z"]),
        checks.accepted_values("u", "code", ["b"]),
    ]
    assert sorted(rows(checks.quality_report({"t": df, "u": df}, declared_checks))) == [
        ("t", "code", "accepted_values", 0, True),
        ("t", "code", "not_null", 2, False),
        ("t", "code", "unique", 1, False),
        ("u", "code", "accepted_values", 2, False),
    ]


def test_model_catalog_profiles_every_column(spark, awkward_dir):
    catalog = rows(describe_models(spark, awkward_dir))
    expected = []
    for relation in {check.relation for check in CHECKS}:
        table = expected_table(relation, awkward_dir)
        for position, name in enumerate(table, 1):
            expected.append(
                (relation, position, name, len(table), table[name].isna().sum())
            )
    assert_same_rows([(*row[:3], *row[5:7]) for row in catalog], expected)
    assert len({row[7] for row in catalog}) == 10
    assert all(
        row[8].startswith("Hot from") for row in catalog if row[2] == "deal_tier"
    )
    assert {row[2:5] for row in catalog if row[0] == "clean_products"} == {
        ("product", "string", "not_null, unique"),
        ("series", "string", None),
        ("sales_price", "decimal(12,2)", None),
    }
