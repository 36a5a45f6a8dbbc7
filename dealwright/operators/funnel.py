"""Funnel analysis: stage counts, conversion rates, velocity and drop-off."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions import measures
from dealwright.functions.expressions import to_sql_list, alias_columns
from dealwright.functions.numbers import percent, rounded_ratio
from dealwright.primitives.frames import (
    merge_totals,
    join_null_safe,
    repartition_by_keys,
)
from dealwright.sources.scratch import materialize

FUNNEL_KEYS = (
    "engage_cohort_month",
    "account_size_tier",
    "product_series",
    "regional_office",
)

# Base aggregates for all report columns. They are additive across batches and drill-down levels.
FUNNEL_SUMS = {
    "entered": "sum(reached_prospecting)",
    "engaged": "sum(reached_engaging)",
    "closed": "sum(reached_terminal)",
    "won": "sum(reached_won)",
    "won_value": measures.WON_VALUE,
    "won_days": measures.TOTAL_DAYS_TO_WIN,
    "timed_wins": measures.WON_DEALS_WITH_DURATION,
}

# Labels for the two transitions at which deals drop out of the funnel.
DROP_OFF_LABELS = ("Prospecting → Engaging", "Engaging → Won")

_CUBE_MEASURES = (
    "total_deals_entered",
    "deals_engaging",
    "deals_won",
    "deals_lost",
    "overall_win_rate_pct",
    "avg_days_to_close_won",
    "total_revenue_won",
)


def funnel_analysis(transitions: DataFrame) -> DataFrame:
    """Build the funnel report for dated deals by cohort month, size tier, series and office."""
    return funnel_report(funnel_totals(filter_dated_deals(transitions)))


def funnel_with_undated(transitions: DataFrame) -> DataFrame:
    """Build the funnel report, including never-engaged prospects under a null cohort month."""
    return funnel_report(funnel_totals(transitions))


def filter_dated_deals(deals: DataFrame) -> DataFrame:
    """Keep deals that have an engage date. The predicate is pushed down to the file scan."""
    return deals.filter("engage_date IS NOT NULL")


def funnel_totals(
    transitions: DataFrame, keys: Sequence[str] = FUNNEL_KEYS
) -> DataFrame:
    """Aggregate ``FUNNEL_SUMS`` by ``keys``."""
    return transitions.groupBy(*keys).agg(*alias_columns(**FUNNEL_SUMS))


def funnel_report(totals: DataFrame, keys: Sequence[str] = FUNNEL_KEYS) -> DataFrame:
    """Derive the report columns from the output of :func:`funnel_totals`."""
    return totals.select(
        *keys,
        *funnel_stage_counts(),
        *funnel_conversion(),
        *funnel_velocity_revenue(),
        *funnel_drop_offs(),
    )


def funnel_stage_counts() -> list[Column]:
    """Return columns counting the deals that reached each stage."""
    return alias_columns(
        total_deals_entered="entered",
        deals_prospecting="entered",
        deals_engaging="engaged",
        deals_won="won",
        deals_lost="closed - won",
    )


def funnel_conversion() -> list[Column]:
    """Return conversion rate columns. The denominators include open deals."""
    return alias_columns(
        prospecting_to_engaging_pct=percent("engaged", "entered"),
        engaging_to_won_pct=percent("won", "engaged"),
        overall_win_rate_pct=percent("won", "entered"),
    )


def funnel_velocity_revenue() -> list[Column]:
    """Return sales cycle, revenue and deal size columns for won deals."""
    return alias_columns(
        avg_days_to_close_won=rounded_ratio("won_days", "timed_wins", 1),
        total_revenue_won="double(won_value)",
        avg_deal_size_won=rounded_ratio("won_value", "won", 2),
    )


def funnel_drop_offs() -> list[Column]:
    """Return drop-off counts per transition and label the largest; ties go to the later one."""
    return alias_columns(
        leak_prospecting_to_engaging="entered - engaged",
        leak_engaging_to_won="engaged - won",
        biggest_leak_stage=f"if(entered - engaged > engaged - won, {to_sql_list(DROP_OFF_LABELS)})",
    )


def funnel_cube(transitions: DataFrame) -> DataFrame:
    """Compute funnel metrics and exact distinct account counts for every subset of the four keys.

    ``rolled_up`` is a bitmask of the rolled-up keys, from 8 for the month down to 1 for the
    office. It distinguishes subtotals from groups whose key is actually null.
    """
    keys = ("rolled_up", *FUNNEL_KEYS)
    account_totals = materialize(
        funnel_totals(filter_dated_deals(transitions), (*FUNNEL_KEYS, "account"))
    )
    totals = merge_totals(
        keys,
        _expand_grouping_sets(
            merge_totals(FUNNEL_KEYS, account_totals.drop("account"))
        ),
    )
    # An account has at most one row per funnel cell, regardless of its deal count. Partitioning by
    # account lets the sixteen copies of each row be deduplicated locally, without shuffling them.
    account_cells = account_totals.filter("account IS NOT NULL").select(
        *FUNNEL_KEYS, "account"
    )
    account_counts = (
        _expand_grouping_sets(repartition_by_keys(account_cells, "account"))
        .distinct()
        .groupBy(*keys)
        .count()
    )
    return join_null_safe(
        funnel_report(totals, keys), account_counts, keys, "left"
    ).selectExpr(*keys, *_CUBE_MEASURES, "coalesce(count, 0) AS distinct_accounts")


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    key_bits = {
        key: 1 << position for position, key in enumerate(reversed(FUNNEL_KEYS))
    }
    grouping_ids = F.expr(
        f"explode(array({to_sql_list(range(2 ** len(FUNNEL_KEYS)))}))"
    )
    return df.withColumn("rolled_up", grouping_ids).withColumns(
        {
            key: F.expr(f"if((rolled_up & {bit}) = 0, {key}, NULL)")
            for key, bit in key_bits.items()
        }
    )
