"""Point-in-time account lookups and overlap detection for deals.

Joining deals to all other rows for their account would be quadratic for large accounts. Instead,
deals and related events are combined into one timeline per account, and running aggregates over
it compute the results for all deals at once.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.primitives.frames import exclude_duplicated_keys
from dealwright.primitives.groups import Groups, last_before, sum_before
from dealwright.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

_DEAL_IDENTITY_COLUMNS = ("opportunity_id", "sales_agent", "account", "product")


def prior_account_record(deals: DataFrame) -> DataFrame:
    """For each dated deal, aggregate the account's deals that closed before its engagement date."""
    dated_deals = deals.filter("account IS NOT NULL AND engage_date IS NOT NULL")
    # Engagements sort before closes on the same day, so only strictly earlier closes are counted.
    close_flags = (
        "if(is_closed AND close_date >= engage_date, array(false, true), array(false))"
    )
    events = dated_deals.withColumn(
        "is_close", F.expr(f"explode({close_flags})")
    ).selectExpr(
        "account",
        "if(is_close, close_date, engage_date) AS day",
        "is_close",
        "if(is_close, NULL, opportunity_id) AS opportunity_id",
        "if(is_close AND is_won, close_value, NULL) AS won_value",
    )
    timeline = Groups.of(dated_deals, "account").scan(
        events,
        ["day", "is_close"],
        prior_closed=sum_before("int(is_close)"),
        prior_won=sum_before("int(won_value IS NOT NULL)"),
        prior_revenue=sum_before("won_value"),
        last_win=last_before("if(won_value IS NULL, NULL, day)"),
    )
    return timeline.filter("NOT is_close").selectExpr(
        "opportunity_id",
        "account",
        "day AS engage_date",
        "prior_closed",
        "prior_won",
        "double(prior_revenue) AS prior_revenue",
        "datediff(day, last_win) AS days_since_last_win",
        "if(prior_won > 0, 'repeat', 'new') AS business_type",
    )


def account_tier_at_engagement(deals: DataFrame, revisions: DataFrame) -> DataFrame:
    """As-of join each deal to the cleaned account revision in effect on its engagement date."""
    engagements = deals.selectExpr(
        "account", "engage_date AS day", "true AS is_deal", "opportunity_id", "is_won"
    )
    changes = revisions.selectExpr(
        "account",
        "valid_from AS day",
        "false AS is_deal",
        "revision_id",
        "struct(revision_id, sector, account_size_tier, revenue_tier) AS revision",
    )
    events = engagements.unionByName(changes, allowMissingColumns=True)
    # Deals with a null engagement date sort before every revision, so they match none.
    timeline = Groups.of(events, "account").scan(
        events, ["day", "is_deal", "revision_id"], in_force=last_before("revision")
    )
    return timeline.filter("is_deal").selectExpr(
        "opportunity_id", "account", "day AS engage_date", "is_won", "in_force.*"
    )


def contested_deals(deals: DataFrame, as_of: date) -> DataFrame:
    """Find deals that overlap in time with another rep's deal for the same account and product.

    A deal's overlap count is the number of deals started by its end date, minus those that ended
    before its start date. Subtracting the rep's own count from the total gives the competing deals.
    """
    end_date = f"if(is_closed, close_date, {to_sql_literal(as_of)}) AS end_date"
    intervals = deals.selectExpr(
        *_DEAL_IDENTITY_COLUMNS, "is_won", "engage_date", end_date
    )
    intervals = materialize(
        exclude_duplicated_keys(intervals, "opportunity_id")
        .dropna()
        .filter("engage_date <= end_date"),
        codec=HIGH_COMPRESSION_CODEC,
    )
    groups = Groups.of(intervals, "account", "product")
    if not groups.crowded:
        return _count_competing_deals(intervals, groups)
    # Process skewed groups separately so the rest need only one shuffle for all three steps.
    unskewed_counts = _count_competing_deals(
        intervals.filter(f"NOT {groups.crowded}"), Groups(groups.keys)
    )
    return unskewed_counts.union(
        _count_competing_deals(intervals.filter(groups.crowded), groups)
    )


def _count_competing_deals(intervals: DataFrame, groups: Groups) -> DataFrame:
    events = intervals.selectExpr(
        *_DEAL_IDENTITY_COLUMNS,
        "is_won",
        "stack(2, engage_date, false, end_date, true) AS (day, is_end)",
    )
    events = _count_overlaps(events, groups, "all")
    events = _count_overlaps(events, groups.split_by(intervals, "sales_agent"), "own")
    return (
        events.groupBy(*_DEAL_IDENTITY_COLUMNS)
        .agg(
            *alias_columns(
                rival_deals="sum(all_deals - own_deals)",
                rivals_won="sum(all_won - own_won)",
            )
        )
        .filter("rival_deals > 0")
    )


def _count_overlaps(events: DataFrame, groups: Groups, prefix: str) -> DataFrame:
    """Add partial overlap counts that sum to a deal's total across its start and end events."""
    running_counts = groups.scan(
        events,
        ["day", "is_end"],
        started=sum_before("int(NOT is_end)"),
        ended=sum_before("int(is_end)"),
        started_won=sum_before("int(is_won AND NOT is_end)"),
        ended_won=sum_before("int(is_won AND is_end)"),
    )
    return running_counts.selectExpr(
        *events.columns,
        f"if(is_end, started, -ended) AS {prefix}_deals",
        f"if(is_end, started_won, -ended_won) AS {prefix}_won",
    )
