"""Win rates of closed deals by any segment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions import dates, measures
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.functions.numbers import percent
from dealwright.primitives.frames import merge_totals


def win_rates(deals: DataFrame, *segments: str | Column) -> DataFrame:
    """Compute ``total_closed``, ``won`` and ``win_rate_pct`` per segment, unsorted.

    ``deals`` must have ``is_closed`` and ``is_won`` columns. Each segment is a column name, SQL
    expression or Column, and keeps its name in the output. Nulls form their own group.
    """
    keys = [
        F.expr(segment) if isinstance(segment, str) else segment for segment in segments
    ]
    return (
        deals.filter("is_closed")
        .groupBy(*keys)
        .agg(*alias_columns(total_closed=measures.DEALS, won=measures.WON_DEALS))
        .withColumn("win_rate_pct", percent("won", "total_closed"))
    )


def win_rate_by_segment(deals: DataFrame, segment: str | Column) -> DataFrame:
    """Compute :func:`win_rates` for one segmentation, sorted by descending win rate."""
    return win_rates(deals, segment).orderBy(F.desc("win_rate_pct"), 1)


def win_rate_by_segments(deals: DataFrame, segments: Mapping[str, str]) -> DataFrame:
    """Compute win rates for several segmentations in one pass, each sorted by descending win rate.

    ``segments`` maps each segmentation's name to its SQL expression.
    """
    stack_args = ", ".join(
        f"{to_sql_literal(name)}, string({sql})" for name, sql in segments.items()
    )
    unpivoted = deals.filter("is_closed").selectExpr(
        "is_closed",
        "is_won",
        f"stack({len(segments)}, {stack_args}) AS (segment_name, segment_value)",
    )
    return win_rates(unpivoted, "segment_name", "segment_value").orderBy(
        "segment_name", F.desc("win_rate_pct"), "segment_value"
    )


def win_rate_by_age(transitions: DataFrame) -> DataFrame:
    """Compute win rates by time-to-close bucket."""
    return win_rates(transitions, "deal_age_bucket").withColumnsRenamed(
        {"total_closed": "closed_deals", "won": "won_deals"}
    )


def win_rate_mix_shift(enriched: DataFrame) -> DataFrame:
    """Decompose each office's quarter-over-quarter win rate change into mix and performance.

    The mix effect comes from changes in deal share across series and size tiers, and the
    performance effect from changes in win rate within those segments. Each change is weighted by
    the two-quarter mean of the other quantity, so the effects sum exactly to the total change.
    A segment present in only one quarter is attributed entirely to mix.
    """
    office_quarter_keys = ("regional_office", "quarter")
    keys = (*office_quarter_keys, "product_series", "account_size_tier")
    quarterly = (
        enriched.filter("is_closed AND close_date IS NOT NULL")
        .withColumn("quarter", dates.quarter_index("close_date"))
        .groupBy(*keys)
        .agg(*alias_columns(closed=measures.DEALS, won=measures.WON_DEALS))
    )
    prior_quarter = quarterly.withColumn(
        "quarter", F.expr("quarter + 1")
    ).withColumnsRenamed({"closed": "prior_closed", "won": "prior_won"})
    with_prior = merge_totals(
        keys, quarterly.unionByName(prior_quarter, allowMissingColumns=True)
    )
    office_quarter_window = Window.partitionBy(*office_quarter_keys)
    share, prior_share = (
        F.expr(f"coalesce({count_col}, 0)")
        / F.sum(count_col).over(office_quarter_window)
        for count_col in ("closed", "prior_closed")
    )
    segment_stats = with_prior.select(
        "*",
        *alias_columns(
            share=share,
            prior_share=prior_share,
            rate="coalesce(won / closed, prior_won / prior_closed)",
            prior_rate="coalesce(prior_won / prior_closed, won / closed)",
        ),
    )
    return (
        segment_stats.groupBy(
            "regional_office",
            *alias_columns(close_quarter=dates.format_quarter_index("quarter")),
        )
        .agg(
            *alias_columns(
                closed_deals="sum(closed)",
                win_rate_pct="100 * sum(won) / sum(closed)",
                prior_win_rate_pct="100 * sum(prior_won) / sum(prior_closed)",
                mix_points="50 * sum((share - prior_share) * (rate + prior_rate))",
                performance_points="50 * sum((rate - prior_rate) * (share + prior_share))",
            )
        )
        .filter("win_rate_pct IS NOT NULL AND prior_win_rate_pct IS NOT NULL")
    )
