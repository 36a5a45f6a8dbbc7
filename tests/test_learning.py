"""Validate models against closed-form solutions and against baselines on held-out deals."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealwright.functions.scores import COMPONENTS
from dealwright.learning import clusters, outcomes, recommendations, score_weights
from dealwright.operators.scoring import replay_scores
from dealwright.plans.crm import read_crm
from dealwright.plans.predictions import jobs
from dealwright.plans.reps.jobs import rep_skill_effects
from dealwright.settings import TRAINING_CUTOFF
from dealwright.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, column, expected_table, rows
from tests.support.tables import account, make_crm, deal, product


def split(deals):
    """Split deals at the training cutoff into a training set and a holdout (test and open) set."""
    close_dates = pd.to_datetime(deals.close_date)
    cutoff = pd.Timestamp(TRAINING_CUTOFF)
    return (
        deals[deals.is_closed & (close_dates <= cutoff)],
        deals[~deals.is_closed | (close_dates > cutoff)],
    )


def load_deals_with_unique_ids(data_dir):
    deals = expected_table("clean_opportunities", data_dir)
    return deals.drop_duplicates("opportunity_id", keep=False).set_index(
        "opportunity_id"
    )


def read_reported_metrics(spark, output_dir, job_name):
    quality_df = Warehouse(spark, output_dir).read(f"{job_name}_quality")
    return {predictor: metrics for predictor, *metrics in rows(quality_df)}


def compute_auc_and_log_loss(is_won, win_probs):
    wins, losses = is_won.sum(), (~is_won).sum()
    auc = (win_probs.rank()[is_won].sum() - wins * (wins + 1) / 2) / (wins * losses)
    return auc, -np.log(win_probs.where(is_won, 1 - win_probs)).mean()


def test_win_probability_predictions_and_metrics(spark, data_dir, tmp_path):
    train, holdout = split(
        load_deals_with_unique_ids(data_dir).fillna({"product": "(none)"})
    )
    result = jobs.win_probability_model(spark, data_dir, tmp_path)
    assert_same_rows(
        rows(result, "opportunity_id", "deal_set", "won"),
        [
            (row.Index, *(("test", row.is_won) if row.is_closed else ("open", None)))
            for row in holdout.itertuples()
        ],
    )
    win_probs = pd.Series(dict(rows(result, "opportunity_id", "win_probability")))
    assert win_probs.between(0, 1, inclusive="neither").all()

    test = holdout[holdout.is_closed]
    rates = train.groupby("product").is_won.agg(
        lambda won: (won.sum() + 1) / (len(won) + 2)
    )
    model_metrics = compute_auc_and_log_loss(test.is_won, win_probs[test.index])
    baseline_metrics = compute_auc_and_log_loss(
        test.is_won, test["product"].map(rates).fillna(0.5)
    )
    assert read_reported_metrics(spark, tmp_path, "win_probability_model") == {
        "model": pytest.approx([len(test), *model_metrics], abs=0.002),
        "baseline": pytest.approx([len(test), *baseline_metrics], abs=0.002),
    }
    if len(test) >= 1000:
        assert (
            model_metrics[0] > baseline_metrics[0]
            and model_metrics[1] < baseline_metrics[1]
        )


def test_sales_cycle_predictions_and_metrics(spark, data_dir, tmp_path):
    deals = load_deals_with_unique_ids(data_dir).dropna(subset=["engage_date"])
    train, holdout = split(deals[~deals.is_closed | (deals.days_to_close >= 0)])
    result = rows(jobs.sales_cycle_model(spark, data_dir, tmp_path))
    assert sorted(row[0] for row in result) == sorted(holdout.index)
    for opportunity_id, _, _, days, expected_close in result:
        assert days >= 0
        assert expected_close == holdout.engage_date[opportunity_id] + timedelta(
            math.ceil(days)
        )

    test = holdout[holdout.is_closed]
    means = test["product"].map(train.groupby("product").days_to_close.mean())
    baseline_mae = (
        (means.fillna(train.days_to_close.mean()) - test.days_to_close).abs().mean()
    )
    mae = np.mean(
        [
            abs(days - actual)
            for _, subset, actual, days, _ in result
            if subset == "test"
        ]
    )
    assert read_reported_metrics(spark, tmp_path, "sales_cycle_model") == {
        "model": pytest.approx([len(test), mae]),
        "baseline": pytest.approx([len(test), baseline_mae]),
    }
    if len(test) >= 1000:
        assert mae < baseline_mae


def test_recommendation_rankings_and_hit_counts(spark, data_dir, tmp_path):
    wins = expected_table("clean_opportunities", data_dir).query(
        "is_won and close_date.notna()"
    )
    wins = wins[wins.account.isin(expected_table("clean_accounts", data_dir).account)]
    wins = wins[
        wins["product"].isin(expected_table("clean_products", data_dir)["product"])
    ]
    train, holdout = (
        set(zip(part.account, part["product"], strict=True)) for part in split(wins)
    )
    buyer_counts = Counter(product for _, product in train)
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs = defaultdict(list)
    for name, *rec in sorted(
        rows(jobs.next_product_recommendations(spark, data_dir, tmp_path))
    ):
        recs[name].append(rec)
    assert recs.keys() <= {name for name, _ in train}
    hits = Counter()
    for name in {name for name, _ in train}:
        candidates = [
            product for product in by_popularity if (name, product) not in train
        ]
        priorities, products, scores = (
            [rec[n] for rec in recs[name]] for n in range(3)
        )
        assert priorities == [1, 2, 3][: len(candidates)]
        assert len(set(products) & set(candidates)) == len(products)
        assert scores == sorted(scores, reverse=True)
        hits["model"] += sum((name, product) in holdout for product in products)
        hits["baseline"] += sum(
            (name, product) in holdout for product in candidates[:3]
        )
    reported = read_reported_metrics(spark, tmp_path, "next_product_recommendations")
    assert {predictor: metrics[1] for predictor, metrics in reported.items()} == hits
    if len(recs) >= 500:
        assert hits["model"] > hits["baseline"]


def test_recommendations_handle_large_catalog_and_account_owning_most_products(spark):
    product_names = [f"p{n}" for n in range(5000)]
    buyers = [f"a{n}" for n in range(1000)]
    wins = [(buyers[n % 1000], name) for n, name in enumerate(product_names)]
    wins += [("whale", name) for name in product_names[2:]]
    crm = make_crm(
        spark,
        [
            deal(closed="2024-01-01", account=buyer, product=name)
            for buyer, name in wins
        ],
        accounts=[account(buyer) for buyer in (*buyers, "whale")],
        products=[product(name) for name in product_names],
    )
    recs = recommendations.next_product_recommendations(
        crm.deals, crm.dimensions.accounts, crm.dimensions.products, TRAINING_CUTOFF
    )
    recommended = set(rows(recs.rows, "account", "product"))
    assert Counter(buyer for buyer, _ in recommended) == {
        **dict.fromkeys(buyers, 3),
        "whale": 2,
    }
    assert not recommended & set(wins)


def test_recommendations_correct_for_popularity_bias(spark):
    baskets = [
        ["pen"],
        *[["pen", "ink"]] * 2,
        *[["pen", "paper"]] * 3,
        *[["paper", "tape"]] * 20,
    ]
    crm = make_crm(
        spark,
        [
            deal(closed="2024-01-01", account=f"a{n}", product=name)
            for n, basket in enumerate(baskets)
            for name in basket
        ],
        accounts=[account(f"a{n}") for n in range(len(baskets))],
        products=[product(name) for name in ("pen", "ink", "paper", "tape")],
    )
    recs = recommendations.next_product_recommendations(
        crm.deals, crm.dimensions.accounts, crm.dimensions.products, TRAINING_CUTOFF
    )
    # Co-occurrence share with pen vs. overall: ink is 2/5 vs. 2/50, paper is 3/5 vs. 23/50.
    assert sorted(
        rows(recs.rows.where("account = 'a0'"), "priority", "product", "score")
    ) == [
        (1, "ink", pytest.approx(2 / 5 - 2 / 50, abs=1e-5)),
        (2, "paper", pytest.approx(3 / 5 - 23 / 50, abs=1e-5)),
        (3, "tape", 0),
    ]


def test_post_cutoff_labels_do_not_leak_into_predictions(spark, sample_dir):
    crm = read_crm(spark, sample_dir)
    is_test = F.col("is_closed") & (F.col("close_date") > TRAINING_CUTOFF)
    flipped_df = crm.deals.withColumn(
        "is_won", F.col("is_won") != is_test.eqNullSafe(True)
    )
    accounts = crm.dimensions.accounts
    products = crm.dimensions.products

    def predict(deals):
        win_probs = outcomes.win_probability_model(deals, accounts, TRAINING_CUTOFF)
        recs = recommendations.next_product_recommendations(
            deals, accounts, products, TRAINING_CUTOFF
        )
        return rows(win_probs.rows.drop("won")), rows(recs.rows)

    for expected, actual in zip(predict(crm.deals), predict(flipped_df), strict=True):
        assert_same_rows(actual, expected)


def test_rep_effects_match_closed_form_ridge_solution(spark, data_dir):
    deals = expected_table("clean_opportunities", data_dir).query("is_closed")
    deals = deals.dropna(subset=["sales_agent", "account"])
    rep_index, reps = pd.factorize(deals.sales_agent)
    account_index = pd.factorize(deals.account)[0] + len(reps)
    gram_matrix = 10.0 * np.eye(account_index.max() + 1)
    rhs = np.zeros(account_index.max() + 1)
    for row_index in (rep_index, account_index):
        np.add.at(rhs, row_index, deals.is_won - deals.is_won.mean())
        for col_index in (rep_index, account_index):
            np.add.at(gram_matrix, (row_index, col_index), 1)
    adjusted = deals.is_won.mean() + np.linalg.solve(gram_matrix, rhs)
    stats = deals.groupby("sales_agent").is_won.agg(["size", "mean"])
    assert {row[0]: row[1:] for row in rows(rep_skill_effects(spark, data_dir))} == {
        rep: (*stats.loc[rep], pytest.approx(adjusted[n], rel=5e-4))
        for n, rep in enumerate(reps)
    }


def test_loss_gradient_is_zero_at_learned_score_weights(spark, data_dir):
    result = rows(jobs.learned_score_weights(spark, data_dir))
    assert [row[0] for row in result] == ["intercept", *COMPONENTS]
    assert [row[2] for row in result] == [None, 0.35, 0.30, 0.20, 0.15]
    scores_df = replay_scores(read_crm(spark, data_dir).enriched, [TRAINING_CUTOFF])
    train = np.array(rows(scores_df, F.lit(100), *COMPONENTS, "live_deals", "won_soon"))
    features = train[:, :5] / 100
    deal_counts = train[:, 5]
    win_counts = train[:, 6]
    coefficients = np.log([row[1] for row in result])
    residuals = deal_counts / (1 + np.exp(-features @ coefficients)) - win_counts
    gradient = features.T @ residuals / deal_counts.sum() + 0.001 * coefficients * [
        0,
        1,
        1,
        1,
        1,
    ]
    assert np.abs(gradient).max() < 1e-7
    assert {row[3] for row in result} == {deal_counts.sum()}


def test_score_weights_are_empty_for_single_class_input(spark):
    enriched = make_crm(spark, [deal(stage="Engaging", engaged="2024-12-01")]).enriched
    assert rows(score_weights.learned_score_weights(enriched, TRAINING_CUTOFF)) == []


def test_segments_converge_with_inertia_no_worse_than_size_tiers(spark, data_dir):
    accounts = expected_table("clean_accounts", data_dir).drop_duplicates(
        "account", keep=False
    )
    accounts = accounts.set_index("account").astype({"revenue": float})
    accounts = accounts.query(
        "employees > 0 and revenue > 0 and year_established.notna()"
    )
    dollars = accounts.revenue.where(accounts.revenue >= 1e5, accounts.revenue * 1e6)
    points = pd.concat(
        [np.log(accounts.employees), np.log(dollars), accounts.year_established], axis=1
    )
    points = (points - points.mean()) / points.std(ddof=0)

    labels = pd.Series(
        dict(rows(jobs.account_segments(spark, data_dir), "account", "segment"))
    )
    assert set(labels.index) == set(points.index)
    means = points.groupby(labels).mean()
    assert (
        list(means.index) == [1, 2, 3, 4]
        and means.employees.round(9).is_monotonic_increasing
    )
    distances = pd.DataFrame(
        {n: ((points - m) ** 2).sum(axis=1) for n, m in means.iterrows()}
    )
    assert (distances.idxmin(axis=1) == labels[points.index]).mean() >= 0.99

    def compute_inertia(groups):
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(labels) <= compute_inertia(accounts.account_size_tier)


@pytest.mark.parametrize("sizes", [[5, 5], [5, 5, 7], [5, 6, 7, 8, 8]])
def test_small_inputs_get_one_segment_per_distinct_feature_vector(spark, sizes):
    accounts = [account(f"a{n}", employees=size) for n, size in enumerate(sizes)]
    segments = clusters.account_segments(
        make_crm(spark, [], accounts=accounts).dimensions.accounts
    )
    expected = [sorted(set(sizes)).index(size) + 1 for size in sizes]
    assert column(segments.orderBy("account"), "segment") == expected


def test_forecasts_match_least_squares(spark, data_dir):
    wins = expected_table("enrich_deals", data_dir).dropna(
        subset=["close_cohort_month"]
    )
    months = [str(month) for month in pd.period_range("2021-01", "2025-12", freq="M")]
    t = np.arange(60)
    design = np.column_stack(
        [t**0, t, np.sin(2 * np.pi * t / 12), np.cos(2 * np.pi * t / 12)]
    )
    expected = {}
    for manager, team_wins in wins[wins.close_cohort_month.isin(months[:54])].groupby(
        "manager"
    ):
        bookings = (
            team_wins.groupby("close_cohort_month").close_value.sum().astype(float)
        )
        start = months.index(bookings.index.min())
        if start <= 42:
            series = bookings.reindex(months[start:54], fill_value=0)
            fitted = design @ np.linalg.lstsq(design[start:54], series)[0]
            expected |= {
                (manager, months[n], 54 - start): pytest.approx(fitted[n], rel=1e-9)
                for n in range(54, 60)
            }
    assert expected
    assert {
        row[:3]: row[3] for row in rows(jobs.bookings_forecast(spark, data_dir))
    } == expected
