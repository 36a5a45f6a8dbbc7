"""Rep and team performance metrics, with rankings adjusted for territory quality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions import measures, rules
from dealwright.functions.expressions import alias_columns
from dealwright.functions.numbers import (
    to_exact_decimal,
    percent,
    ratio,
    rounded_ratio,
    scale_money,
)
from dealwright.primitives.frames import attach, join_null_safe
from dealwright.primitives.groups import Groups
from dealwright.sources.scratch import materialize

REP_KEYS = ("sales_agent", "manager", "regional_office")
TEAM_KEYS = ("manager", "regional_office")


def rep_performance(enriched: DataFrame, as_of: date) -> DataFrame:
    """Compute each rep's results, tenure, territory quality, and raw and adjusted revenue ranks."""
    stats = materialize(rep_stats(enriched, as_of))
    return rep_revenue_ranks(stats).selectExpr(
        *stats.columns,
        "region_avg_revenue",
        "territory_quality_index",
        "rank_in_region",
        "global_rank_raw",
        "territory_adjusted_revenue",
        "global_rank_normalized",
    )


def rep_tenure(deals: DataFrame, as_of: date) -> DataFrame:
    """Compute tenure per non-null rep, using the earliest engagement as a proxy for hire date."""
    return (
        deals.filter("sales_agent IS NOT NULL")
        .groupBy("sales_agent")
        .agg(*alias_columns(first_deal_date="min(engage_date)"))
        .withColumns(rules.tenure_columns("first_deal_date", as_of))
    )


def rep_stats(enriched: DataFrame, as_of: date) -> DataFrame:
    """Compute tenure, deal counts and sales metrics per rep, manager and office.

    Each of a rep's roster rows is joined to all their deals, so tenure needs no separate pass.
    Deals without a rep are grouped into a row with null tenure.
    """
    totals = enriched.groupBy(*REP_KEYS).agg(
        *alias_columns(
            first_deal_date="min(engage_date)",
            deals=measures.DEALS,
            closed=measures.CLOSED_DEALS,
            won=measures.WON_DEALS,
            won_value=measures.WON_VALUE,
            won_days=measures.TOTAL_DAYS_TO_WIN,
            timed_wins=measures.WON_DEALS_WITH_DURATION,
            territory_value="sum(account_revenue)",
            territory_deals="count(account_revenue)",
        )
    )
    has_rep = F.expr("sales_agent IS NOT NULL")
    tenure = rules.tenure_columns("first_deal_date", as_of)
    return totals.select(
        *REP_KEYS,
        *alias_columns(
            **{name: F.when(has_rep, column) for name, column in tenure.items()},
            total_deals="deals",
            deals_won="won",
            deals_lost="closed - won",
            deals_open="deals - closed",
            win_rate_pct=percent("won", "closed"),
            total_revenue="double(won_value)",
            avg_deal_size=rounded_ratio("won_value", "won", 2),
            avg_days_to_close=rounded_ratio("won_days", "timed_wins", 1),
            avg_territory_account_revenue=rounded_ratio(
                "territory_value", "territory_deals", 2
            ),
        ),
    )


def adjust_for_territory(stats: DataFrame) -> DataFrame:
    """Add office mean revenue, territory index and adjusted revenue to :func:`rep_stats` output.

    A rep's territory value is the mean revenue of the accounts on their deals. Office and company
    means are unweighted averages over reps.
    """
    return add_office_totals(stats).select(
        *stats.columns,
        *alias_columns(
            region_avg_revenue=region_avg_revenue(),
            territory_quality_index=territory_quality_index(),
            territory_adjusted_revenue=territory_adjusted_revenue(),
        ),
    )


def add_office_totals(stats: DataFrame) -> DataFrame:
    """Add the exact office and company totals required by the column expressions below."""
    reps = stats.withColumns(
        {
            "revenue": to_exact_decimal("total_revenue"),
            "territory": to_exact_decimal("avg_territory_account_revenue"),
        }
    )
    office_totals = reps.groupBy("regional_office").agg(
        *alias_columns(
            office_reps="count(*)",
            office_revenue="sum(revenue)",
            office_territories="count(territory)",
            office_territory="sum(territory)",
        )
    )
    global_totals = reps.selectExpr(
        "struct(count(territory) AS territories, sum(territory) AS territory)"
    )
    return join_null_safe(reps, office_totals, ["regional_office"]).withColumn(
        "firm", global_totals.scalar()
    )


def region_avg_revenue() -> Column:
    """Return the mean revenue per rep in the office."""
    return rounded_ratio("office_revenue", "office_reps", 2)


def territory_quality_index() -> Column:
    """Return the ratio of the rep's territory value to the office mean."""
    return rounded_ratio("territory * office_territories", "office_territory", 3)


def territory_adjusted_revenue() -> Column:
    """Scale revenue by a per-office factor: the company's mean territory value over the office's."""
    return scale_money(
        "revenue",
        "office_territories * CAST(nullif(firm.territory, 0) * 100 AS DECIMAL(38, 0))",
        "firm.territories * CAST(office_territory * 100 AS DECIMAL(38, 0))",
    )


def rep_revenue_ranks(stats: DataFrame) -> DataFrame:
    """Rank reps by revenue per office and globally, and by territory-adjusted revenue globally.

    Values are ranked in descending order with nulls last. Ties share a rank and leave gaps.
    """
    global_group = Groups.of(stats)
    office_groups = global_group.split_by(stats, "regional_office")
    return global_group.rank(
        office_groups.rank(adjust_for_territory(stats), rank_in_region="total_revenue"),
        global_rank_raw="total_revenue",
        global_rank_normalized="territory_adjusted_revenue",
    )


def rep_index_adjusted_revenue(rep_mart: DataFrame) -> DataFrame:
    """Rank the stored rep mart on revenue divided by each rep's own territory index.

    Unlike the mart's adjustment, this can reorder reps within an office.
    """
    adjusted = rep_mart.withColumns(
        {
            "revenue": to_exact_decimal("total_revenue"),
            "index": to_exact_decimal("territory_quality_index", scale=3),
        }
    ).select(
        *REP_KEYS,
        "total_revenue",
        "territory_quality_index",
        "global_rank_raw",
        *alias_columns(index_adjusted_revenue=rounded_ratio("revenue", "index", 2)),
    )
    return Groups.of(rep_mart).rank(
        adjusted, index_adjusted_rank="index_adjusted_revenue"
    )


def manager_scorecard(rep_mart: DataFrame) -> DataFrame:
    """Aggregate the stored rep mart by team and rank teams by revenue within their office.

    ``avg_rank_gain`` is the mean number of places the team's reps gain from territory adjustment.
    """
    members = rep_mart.filter("manager IS NOT NULL").withColumn(
        "revenue", to_exact_decimal("total_revenue")
    )
    office_groups = Groups.of(members, "regional_office")
    medians = office_groups.split_by(members, "manager").median(
        members, "revenue", "median_revenue"
    )
    totals = members.groupBy(*TEAM_KEYS).agg(
        *alias_columns(
            reps="count(*)",
            total_deals="sum(total_deals)",
            deals_won="sum(deals_won)",
            total_revenue="double(sum(revenue))",
            win_rate_pct=ratio("100 * sum(deals_won)", "sum(deals_won + deals_lost)"),
            top_rep="min_by(sales_agent, struct(-revenue, sales_agent))",
            avg_rank_gain=ratio(
                "sum(global_rank_raw - global_rank_normalized)", "count(*)"
            ),
        )
    )
    teams = join_null_safe(totals, medians, TEAM_KEYS).selectExpr(
        *TEAM_KEYS,
        "reps",
        "total_deals",
        "deals_won",
        "total_revenue",
        "win_rate_pct",
        "double(median_revenue) AS median_rep_revenue",
        "top_rep",
        "avg_rank_gain",
    )
    return office_groups.rank(teams, rank_in_region="total_revenue")


def rep_ramp_curve(deals: DataFrame, period_days: int = 90) -> DataFrame:
    """Aggregate deal metrics by rep start year and tenure period at the time of engagement."""
    engaged_deals = deals.filter("sales_agent IS NOT NULL AND engage_date IS NOT NULL")
    start_dates = materialize(
        engaged_deals.groupBy("sales_agent").agg(
            *alias_columns(start="min(engage_date)")
        )
    )
    return (
        attach(engaged_deals, start_dates, "sales_agent")
        .groupBy(
            *alias_columns(
                start_year="year(start)",
                ramp_period=f"int(datediff(engage_date, start) DIV {period_days})",
            )
        )
        .agg(
            *alias_columns(
                active_reps="count(DISTINCT sales_agent)",
                total_deals=measures.DEALS,
                closed_deals=measures.CLOSED_DEALS,
                won_deals=measures.WON_DEALS,
                win_rate_pct=ratio(
                    f"100 * {measures.WON_DEALS}", measures.CLOSED_DEALS
                ),
                revenue_per_rep=ratio(
                    measures.WON_VALUE, "count(DISTINCT sales_agent)"
                ),
            )
        )
    )


def rep_totals(deals: DataFrame) -> DataFrame:
    """Compute additive deal counts and won revenue per non-null rep."""
    return (
        deals.filter("sales_agent IS NOT NULL")
        .groupBy("sales_agent")
        .agg(
            *alias_columns(
                deals_open=measures.OPEN_DEALS,
                deals_won=measures.WON_DEALS,
                deals_lost=measures.LOST_DEALS,
                total_revenue=measures.WON_VALUE,
            )
        )
    )


def leaderboard(totals: DataFrame) -> DataFrame:
    """Rank the output of :func:`rep_totals` by revenue."""
    ranked = Groups.of(totals).rank(totals, global_rank_raw="total_revenue")
    return ranked.withColumn("total_revenue", F.expr("double(total_revenue)"))
