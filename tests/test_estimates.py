"""Test that sketches, samples and territory assignments stay within their error bounds."""

from collections import Counter

import numpy as np
import pandas as pd

from dealwright.operators import quotas, sampling
from dealwright.plans.accounts import jobs as accounts
from dealwright.plans.conversion import jobs as conversion
from dealwright.plans.crm import read_crm
from dealwright.plans.reps import jobs as reps
from dealwright.plans.revenue import jobs as revenue
from tests.support.compare import assert_same_rows, expected_table, rows
from tests.support.tables import make_crm, deal, rep


def group_rows_by_key(pdf, *keys):
    """Map each group key to its rows, normalizing null key values to None."""
    return {
        tuple(None if pd.isna(value) else value for value in key): group
        for key, group in pdf.groupby(list(keys), dropna=False)
    }


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    deals = expected_table("enrich_deals", data_dir).dropna(
        subset=["account", "engage_date"]
    )
    groups = group_rows_by_key(
        deals, "regional_office", "product_series", "engage_cohort_month"
    )
    account_sets = {key: set(group.account) for key, group in groups.items()}
    result = rows(accounts.approx_active_accounts(spark, data_dir))
    assert {row[:3]: row[3] for row in result} == {
        key: len(group) for key, group in groups.items()
    }
    for office, series, month, _, monthly, trailing in result:
        window = [
            account_sets.get((office, series, str(pd.Period(month) - n)), set())
            for n in range(12)
        ]
        for estimate, exact in [
            (monthly, len(window[0])),
            (trailing, len(set().union(*window))),
        ]:
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_deal_quantiles_are_within_rank_error(spark, data_dir):
    wins = expected_table("enrich_deals", data_dir).query("is_won")
    groups = group_rows_by_key(
        wins, "regional_office", "product_series", "account_size_tier"
    )
    result = rows(revenue.approx_deal_quantiles(spark, data_dir))
    assert {row[:3]: row[3] for row in result} == {
        key: len(group) for key, group in groups.items()
    }
    for row in result:
        values = groups[row[:3]].close_value.astype(float).to_numpy()
        for quantile, estimate in zip([0.5, 0.9, 0.99], row[4:], strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_heavy_hitter_accounts_match_exact_counts(spark, data_dir):
    deals = expected_table("enrich_deals", data_dir).dropna(
        subset=["account", "regional_office"]
    )
    totals = Counter(deals.regional_office)
    counts = Counter(zip(deals.regional_office, deals.account, strict=True))
    assert_same_rows(
        rows(accounts.approx_heavy_accounts(spark, data_dir)),
        [
            (*key, totals[key[0]], n)
            for key, n in counts.items()
            if n * 500 >= totals[key[0]]
        ],
    )


def test_audit_sample_is_stratified_and_unbiased(spark, data_dir):
    deals = expected_table("enrich_deals", data_dir)
    candidates = deals.drop_duplicates("opportunity_id", keep=False).query("is_closed")
    sample_df = sampling.audit_sample(read_crm(spark, data_dir).enriched, per_stratum=5)
    sampled = {
        row[0]: row[1:]
        for row in rows(sample_df, "opportunity_id", "stratum_deals", "weight")
    }
    assert sampled.keys() <= set(candidates.opportunity_id)
    percentiles = []
    for stratum in group_rows_by_key(
        candidates, "regional_office", "product_series", "is_won"
    ).values():
        size, is_sampled = len(stratum), stratum.opportunity_id.isin(sampled)
        actual = [sampled[deal_id] for deal_id in stratum.opportunity_id[is_sampled]]
        assert actual == [(size, size / min(size, 5))] * min(size, 5)
        if size > 5:
            ranks = stratum[["opportunity_id", "close_value"]].rank()
            percentiles.append((ranks[is_sampled] - 0.5) / size)
    percentiles = pd.concat(percentiles)
    assert ((percentiles.mean() - 0.5).abs() <= 1.5 / np.sqrt(len(percentiles))).all()


def test_audit_job_samples_up_to_twenty_per_stratum(spark, sample_dir):
    strata = ("regional_office", "product_series", "is_won", "stratum_deals")
    counts = Counter(rows(conversion.audit_sample(spark, sample_dir), *strata))
    assert max(counts.values()) == 20 and all(
        n == min(key[3], 20) for key, n in counts.items()
    )


def test_quota_cover_matches_monte_carlo_simulation(spark, data_dir):
    targets = expected_table("quota_attainment", data_dir).dropna(subset=["quota"])
    targets = targets.query("quarter == '2025-Q3' and quota > 0")
    scored = expected_table("scored_deals", data_dir)
    rng = np.random.default_rng(0)
    result = rows(reps.quota_cover_probability(spark, data_dir))
    assert {row[:2] for row in result} == set(
        zip(targets.sales_agent, targets.quota, strict=True)
    )
    for agent, quota, count, amount, _, probability in result:
        deals = scored[scored.sales_agent == agent]
        dollars = deals.close_value.where(
            deals.close_value > 0, deals.product_list_price
        )
        cents = np.array(
            [0 if pd.isna(value) else int(value * 100) for value in dollars]
        )
        won = (
            rng.random((20_000, len(deals))) * 100
            < deals.segment_win_rate_pct.to_numpy()
        )
        assert (count, amount) == (len(deals), cents.sum() / 100)
        assert abs(probability - np.mean(won @ cents >= int(quota * 100))) < 0.025
        assert probability == 0 or cents.sum() >= quota * 100


def test_quota_cover_combines_partial_sums_for_high_volume_rep(spark):
    # At a 50% win rate, the simulated total is symmetric around half the pipeline value.
    scored_df = spark.range(1, 3001).selectExpr(
        "'busy' AS sales_agent",
        "CAST(id AS DECIMAL(12, 2)) AS close_value",
        "0 AS product_list_price",
        "50D AS segment_win_rate_pct",
    )
    quota_df = spark.sql(
        "SELECT 'busy' AS sales_agent, 'next' AS quarter, 2250750.00 AS quota"
    )
    (row,) = rows(quotas.quota_cover_probability(scored_df, quota_df, "next"))
    assert abs(row[-1] - 0.5) < 0.02
    assert rows(
        quotas.quota_cover_probability(scored_df.repartition(5), quota_df, "next")
    ) == [row]


def test_samples_depend_on_seed_but_not_row_order(spark, awkward_dir):
    enriched_df = read_crm(spark, awkward_dir).enriched
    shuffled_df = enriched_df.repartition(5)
    baseline = rows(sampling.audit_sample(enriched_df, 2))
    assert_same_rows(rows(sampling.audit_sample(shuffled_df, 2)), baseline)
    assert set(rows(sampling.audit_sample(enriched_df, 2, seed=1))) != set(baseline)
    assert_same_rows(
        rows(sampling.rep_rank_intervals(shuffled_df)),
        rows(sampling.rep_rank_intervals(enriched_df)),
    )


def test_rank_intervals_match_poisson_bootstrap(spark, data_dir):
    keys = ("sales_agent", "manager", "regional_office")
    trials = 2000
    rng = np.random.default_rng(0)
    revenues = {}
    for key, deals in group_rows_by_key(
        expected_table("enrich_deals", data_dir), *keys
    ).items():
        cents = (deals.close_value[deals.is_won] * 100).to_numpy(dtype=np.int64)
        revenues[key] = rng.poisson(1, (trials, len(cents))) @ cents
    mart = group_rows_by_key(expected_table("rep_performance", data_dir), *keys)
    result = rows(reps.rep_rank_intervals(spark, data_dir))
    assert {row[:3]: row[3:5] for row in result} == {
        key: (row.total_revenue.item(), row.rank_in_region.item())
        for key, row in mart.items()
    }
    within_bounds = []
    for row in result:
        peer_revenues = np.array(
            [revenue for key, revenue in revenues.items() if key[2] == row[2]]
        )
        ranks = 1 + (peer_revenues > revenues[row[:3]]).sum(axis=0)
        q1, q10, q90, q99 = np.quantile(
            ranks, [0.01, 0.1, 0.9, 0.99], method="inverted_cdf"
        )
        within_bounds.append(q1 <= row[5] <= q10 and q90 <= row[6] <= q99)
    assert np.mean(within_bounds) >= 0.9


def test_duplicate_wins_are_resampled_independently(spark):
    # If the 5,000 duplicates shared one weight, about a third of resamples would omit them all.
    deals = [deal(sales_agent="many", value=1.0)] * 5000 + [
        deal(sales_agent="one", value=500.0)
    ]
    crm = make_crm(spark, deals, sales_teams=[rep("many"), rep("one")])
    intervals_df = sampling.rep_rank_intervals(crm.enriched)
    assert sorted(rows(intervals_df, "sales_agent", "best_rank", "worst_rank")) == [
        ("many", 1, 1),
        ("one", 2, 2),
    ]


def test_territory_revenue_is_balanced_within_one_account(spark, data_dir):
    teams = expected_table("clean_sales_teams", data_dir).dropna(
        subset=["regional_office"]
    )
    rep_offices = teams.groupby("sales_agent").regional_office.min()
    accounts_with_revenue = expected_table("clean_accounts", data_dir).dropna(
        subset=["revenue"]
    )
    revenues = accounts_with_revenue.groupby("account").revenue.max()
    deals = expected_table("clean_opportunities", data_dir)
    deals = deals.assign(office=deals.sales_agent.map(rep_offices)).dropna(
        subset=["office"]
    )
    home_offices = deals.groupby("account").office.agg(
        lambda offices: offices.mode().min()
    )

    result = rows(reps.rebalance_territories(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [
            (name, office, revenues[name])
            for name, office in home_offices.items()
            if revenues.get(name, 0) > 0
        ],
    )
    territories = {
        agent: [row[2] for row in result if row[3] == agent]
        for agent in rep_offices.index
    }
    for _, office, _, agent in result:
        assert rep_offices[agent] == office
        min_total = min(
            sum(territories[peer]) for peer in rep_offices.index[rep_offices == office]
        )
        assert sum(territories[agent]) - max(territories[agent]) <= min_total
