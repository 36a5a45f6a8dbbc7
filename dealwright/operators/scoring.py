"""Open deal scoring, backtesting and weight sensitivity analysis."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions import scores
from dealwright.functions.expressions import to_sql_list, alias_columns
from dealwright.functions.numbers import percent, ratio
from dealwright.functions.scores import COMPONENTS, DEFAULT_RULES, ScoringRules
from dealwright.operators.segments import win_rates
from dealwright.sources.scratch import materialize

SEGMENT_KEYS = ("product_series", "account_size_tier")

# A deal that was open at a past cutoff counts as a success if it was won within this many days.
BACKTEST_HORIZON_DAYS = 90

_MART_COLUMNS = (
    "opportunity_id",
    "sales_agent",
    "manager",
    "regional_office",
    "account",
    "product",
    "product_series",
    "deal_stage",
    "engage_date",
    "account_size_tier",
    "revenue_tier",
    "account_revenue",
    "open_deal_age_days",
    "is_stalled",
    "segment_win_rate_pct",
    *COMPONENTS,
    "deal_score",
    "deal_tier",
)
_WEIGHT_FIELDS = ("stage_weight", "recency_weight", "account_weight", "history_weight")


def deal_scoring(enriched: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Return all open deals with their four component scores, total score and tier, unsorted."""
    return score_open_deals(enriched, rules=rules).selectExpr(*_MART_COLUMNS)


def sort_by_score(scored: DataFrame) -> DataFrame:
    """Sort by descending score, then by ID to avoid partition skew from low-cardinality scores."""
    return scored.orderBy(F.desc("deal_score"), "opportunity_id")


def historical_win_rates(enriched: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute closed-deal win rates by product series, account size tier and ``extra_keys``."""
    return win_rates(enriched, *SEGMENT_KEYS, *extra_keys).withColumnsRenamed(
        {"won": "total_won", "win_rate_pct": "segment_win_rate_pct"}
    )


def score_open_deals(
    enriched: DataFrame,
    rates: DataFrame | None = None,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Filter to open deals and add their scores, keeping all input columns.

    ``rates`` is the output of :func:`historical_win_rates`, computed from ``enriched`` by default.
    Segments with no history or a null key get a win rate of 0.
    """
    if rates is None:
        rates = materialize(historical_win_rates(enriched))
    return (
        enriched.filter("NOT is_closed")
        .join(
            rates.select(*SEGMENT_KEYS, "segment_win_rate_pct"),
            list(SEGMENT_KEYS),
            "left",
        )
        .withColumns(
            {
                "stage_score": scores.stage_score(),
                "recency_score": scores.recency_score(),
                "account_quality_score": scores.account_quality_score(),
            }
        )
        .transform(_add_history_and_total_scores, rules)
    )


def _add_history_and_total_scores(deals: DataFrame, rules: ScoringRules) -> DataFrame:
    return (
        deals.withColumn(
            "segment_win_rate_pct", F.expr("coalesce(segment_win_rate_pct, 0)")
        )
        .withColumn("historical_win_rate_score", scores.history_score())
        .withColumn("deal_score", scores.composite_score(rules.weights))
        .withColumn("deal_tier", scores.deal_tier(rules=rules))
    )


def top_deals_per_rep(
    scored: DataFrame, top_n: int = 10, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return each rep's ``top_n`` open deals by score, deduplicated to each deal's highest score.

    Spark applies the limit in each task before the shuffle, so this scales to any number of deals
    per rep.
    """
    rep_window = Window.partitionBy("sales_agent").orderBy(
        F.desc("deal_score"), "opportunity_id"
    )
    return (
        scored.filter("sales_agent IS NOT NULL")
        .groupBy("sales_agent", "opportunity_id")
        .agg(
            *alias_columns(
                deal_score="max(deal_score)", is_stalled="bool_or(is_stalled)"
            )
        )
        .withColumn("priority", F.row_number().over(rep_window))
        .filter(f"priority <= {top_n}")
        .withColumn("deal_tier", scores.deal_tier(rules=rules))
        .select(
            "sales_agent",
            "priority",
            "opportunity_id",
            "deal_score",
            "deal_tier",
            "is_stalled",
        )
    )


def replay_scores(
    enriched: DataFrame, cutoffs: Sequence[date], rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute point-in-time scores for the deals that were open at each past cutoff.

    Deals are grouped by cutoff, segment and component scores. ``live_deals`` counts the open deals
    and ``won_soon`` those won within the horizon. Deals that have since closed are assumed to have
    been in the Engaging stage. A single pass aggregates both the open deals and the closed deals
    used for segment win rates.
    """
    deal_counts = (
        enriched.filter("NOT is_closed OR close_date IS NOT NULL")
        .withColumn("cutoff", F.expr(f"explode(array({to_sql_list(cutoffs)}))"))
        .withColumn("decided", F.expr("is_closed AND close_date <= cutoff"))
        .filter("decided OR engage_date <= cutoff")
        .groupBy(
            "cutoff",
            *SEGMENT_KEYS,
            *alias_columns(
                stage_score=scores.stage_score("if(is_closed, 'Engaging', deal_stage)"),
                recency_score=scores.recency_score("datediff(cutoff, engage_date)"),
                account_quality_score=scores.account_quality_score(),
            ),
        )
        .agg(
            *alias_columns(
                closed_then="count_if(decided)",
                won_then="count_if(decided AND is_won)",
                live_deals="count_if(NOT decided)",
                won_soon="count_if(NOT decided AND is_won"
                f" AND datediff(close_date, cutoff) <= {BACKTEST_HORIZON_DAYS})",
            )
        )
    )
    segment_window = Window.partitionBy("cutoff", *SEGMENT_KEYS)
    keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in SEGMENT_KEYS))
    return (
        deal_counts.withColumns(
            {
                name: F.sum(name).over(segment_window)
                for name in ("closed_then", "won_then")
            }
        )
        .filter("live_deals > 0")
        .withColumn(
            "segment_win_rate_pct",
            F.when(keys_not_null, percent("won_then", "closed_then")),
        )
        .transform(_add_history_and_total_scores, rules)
        .select(
            "cutoff", *COMPONENTS, "deal_score", "deal_tier", "live_deals", "won_soon"
        )
    )


def score_backtest(
    enriched: DataFrame, cutoffs: Sequence[date], rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count open deals by past cutoff and tier, and how many of them were won within 90 days."""
    return (
        replay_scores(enriched, cutoffs, rules)
        .groupBy("cutoff", "deal_tier")
        .agg(
            *alias_columns(
                live_deals="sum(live_deals)",
                avg_score=ratio(
                    "sum(bigint(rint(deal_score * 10)) * live_deals)",
                    "10 * sum(live_deals)",
                ),
                won_in_90_days="sum(won_soon)",
                won_pct=ratio("100 * sum(won_soon)", "sum(live_deals)"),
            )
        )
    )


def score_weight_sensitivity(
    scored: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count deals per tier for all weight combinations of positive multiples of 5 summing to 100.

    Deals are pre-aggregated by component scores, which have only a few thousand possible
    combinations, so the cost of evaluating the weight grid is independent of the number of deals.
    """
    component_counts = scored.groupBy(*COMPONENTS, "deal_tier").agg(
        *alias_columns(deals="count(*)")
    )
    # A zero-count placeholder row keeps every weight combination in the output if no deal is open.
    placeholder = scored.sparkSession.range(1).select(*alias_columns(deals="0L"))
    weight_grid = ", ".join(
        f"({to_sql_list(weights)}, {100 - sum(weights)})"
        for weights in product(range(5, 100, 5), repeat=len(_WEIGHT_FIELDS) - 1)
        if sum(weights) < 100
    )
    return (
        component_counts.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            "*", f"inline(array({weight_grid})) AS ({', '.join(_WEIGHT_FIELDS)})"
        )
        .withColumn("new_score", scores.composite_score(_WEIGHT_FIELDS))
        .withColumn("new_tier", scores.deal_tier("new_score", rules))
        .groupBy(*_WEIGHT_FIELDS)
        .agg(
            *alias_columns(
                hot_deals="sum(if(new_tier = 'Hot', deals, 0))",
                warm_deals="sum(if(new_tier = 'Warm', deals, 0))",
                cold_deals="sum(if(new_tier = 'Cold', deals, 0))",
                changed_deals="sum(if(new_tier != deal_tier, deals, 0))",
            )
        )
    )
