"""Fit deal score weights to observed outcomes."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from dealwright.functions.scores import COMPONENTS, DEFAULT_RULES, ScoringRules
from dealwright.operators.scoring import replay_scores
from dealwright.primitives.frames import merge_totals, create_literal_df

_SCHEMA = "term string, odds_ratio double, current_weight double, training_rows bigint"


def learned_score_weights(
    enriched_deals: DataFrame,
    cutoff: date,
    penalty: float = 0.0005,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each score component's fitted odds ratio alongside its current weight.

    Odds ratios are for a win within 90 days, per 100 points of the component. The logistic model
    minimises mean log loss plus ``penalty`` times the squared coefficients. It is trained on deal
    and win counts per combination of component scores; the scoring rules allow about 6,000
    combinations. The result is empty unless some deals were won and some were not.
    """
    live_scores = replay_scores(enriched_deals, [cutoff], rules).select(
        *COMPONENTS, "live_deals", "won_soon"
    )
    training_data = np.array(
        sorted(merge_totals(COMPONENTS, live_scores).collect()), dtype=float
    )
    training_data = training_data.reshape(-1, len(live_scores.columns))
    scores = training_data[:, :-2]
    deal_counts = training_data[:, -2]
    win_counts = training_data[:, -1]
    rows = []
    if 0 < win_counts.sum() < deal_counts.sum():
        odds_ratios = np.exp(
            fit_logistic(scores / 100, deal_counts, win_counts, penalty)
        )
        weights = (None, *(weight / 100 for weight in rules.weights))
        terms = zip(("intercept", *COMPONENTS), odds_ratios, weights, strict=True)
        rows = [(*term, int(deal_counts.sum())) for term in terms]
    return create_literal_df(enriched_deals.sparkSession, rows, _SCHEMA)


def fit_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with step halving.

    Returns the unpenalised intercept followed by the feature coefficients.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])
    trials, successes = trials / trials.sum(), successes / trials.sum()
    l2_penalties = np.array([0.0] + [penalty] * features.shape[1])

    def compute_loss(beta: np.ndarray) -> float:
        log_odds = design_matrix @ beta
        return (
            trials @ np.logaddexp(0, log_odds)
            - successes @ log_odds
            + l2_penalties @ beta**2
        )

    coefficients = np.zeros(design_matrix.shape[1])
    while True:
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (trials * probabilities - successes)
            + 2 * l2_penalties * coefficients
        )
        hessian = (
            design_matrix.T * (trials * probabilities * (1 - probabilities))
        ) @ design_matrix + np.diag(2 * l2_penalties)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(coefficients - step) >= compute_loss(coefficients):
            step /= 2
            if np.abs(step).max() < 1e-10:
                return coefficients
        coefficients = coefficients - step
