"""Scoring rules that map an open deal's attributes to a score and a tier."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealwright.functions.expressions import bucketize, map_with_default

# Points out of 100 by stage, age in days (inclusive upper bounds) and revenue tier.
STAGE_POINTS = {"Prospecting": 30, "Engaging": 70}
RECENCY_POINTS = {14: 100, 30: 75, 60: 40, 90: 15}
ACCOUNT_POINTS = {"Small": 30, "Medium": 60, "Large": 100}

COMPONENTS = (
    "stage_score",
    "recency_score",
    "account_quality_score",
    "historical_win_rate_score",
)
DEAL_TIERS = ("Hot", "Warm", "Cold")


@dataclass(frozen=True)
class ScoringRules:
    """The four component weights as integer percentages, and the minimum Hot and Warm scores."""

    stage_weight: int = 35
    recency_weight: int = 30
    account_weight: int = 20
    history_weight: int = 15
    hot_from: float = 70
    warm_from: float = 45

    def __post_init__(self) -> None:
        if sum(self.weights) != 100 or min(self.weights) < 0:
            raise ValueError(
                f"Weights must be non-negative and add up to 100: {self.weights}"
            )
        if self.warm_from > self.hot_from:
            raise ValueError("Warm must not start above Hot")

    @property
    def weights(self) -> tuple[int, int, int, int]:
        """The weights in the order of ``COMPONENTS``."""
        return (
            self.stage_weight,
            self.recency_weight,
            self.account_weight,
            self.history_weight,
        )


DEFAULT_RULES = ScoringRules()


def stage_score(stage: str = "deal_stage") -> Column:
    """Score a deal by its funnel stage."""
    return map_with_default(stage, STAGE_POINTS, 0)


def recency_score(age: str = "open_deal_age_days") -> Column:
    """Score a deal by recency; undated deals score 0."""
    return bucketize(age, RECENCY_POINTS, 0)


def account_quality_score(tier: str = "revenue_tier") -> Column:
    """Score a deal by its account's revenue tier; unknown accounts score 0."""
    return map_with_default(tier, ACCOUNT_POINTS, 0)


def history_score(win_rate_pct: str = "segment_win_rate_pct") -> Column:
    """Score a deal by its segment's one-decimal win rate, rounded to the nearest integer."""
    return F.expr(f"double(floor({win_rate_pct} + 0.5D))")


def composite_score(weights: tuple[int | str, ...] = DEFAULT_RULES.weights) -> Column:
    """Return the weighted mean of ``COMPONENTS``, rounded to one decimal place.

    Weights are numbers or column names. The sum is computed in integer hundredths of a point,
    because half of all scores fall on a rounding tie.
    """
    hundredths = " + ".join(
        f"int({component}) * {weight}"
        for component, weight in zip(COMPONENTS, weights, strict=True)
    )
    return F.expr(f"(({hundredths} + 5) DIV 10) / 10")


def deal_tier(score: str = "deal_score", rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Classify a deal score as Hot, Warm or Cold."""
    return F.expr(
        f"if({score} >= {rules.hot_from}, 'Hot', if({score} >= {rules.warm_from}, 'Warm', 'Cold'))"
    )
