"""Open deal metrics: stalled deals, expected revenue, sales velocity and daily history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions import measures, rules
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.functions.numbers import ratio
from dealwright.primitives.frames import merge_totals, fill_gaps

# A scored open deal's value if won, and its win probability as an integer per mille.
OPEN_AMOUNT = "if(close_value > 0, close_value, coalesce(product_list_price, 0))"
WIN_PER_MILLE = "int(rint(segment_win_rate_pct * 10))"


def stalled_deals(enriched: DataFrame) -> DataFrame:
    """Return stalled deals with their owner, age and value."""
    return enriched.filter("is_stalled").select(
        "regional_office",
        "manager",
        "sales_agent",
        "opportunity_id",
        "account",
        "product",
        "deal_stage",
        "open_deal_age_days",
        "close_value",
        "product_list_price",
    )


def stalled_deal_aging(enriched: DataFrame) -> DataFrame:
    """Aggregate each team's stalled deals by age band, with value and share of its open deals."""
    team_keys = ("regional_office", "manager")
    age_band = F.when(F.col("is_stalled"), rules.age_bucket("open_deal_age_days"))
    return (
        enriched.filter("NOT is_closed")
        .groupBy(*team_keys, age_band.alias("age_band"))
        .agg(
            *alias_columns(
                stalled_deals=measures.DEALS,
                stalled_value="double(sum(close_value))",
                list_value="double(coalesce(sum(product_list_price), 0))",
                oldest_age_days="max(open_deal_age_days)",
            )
        )
        .withColumn(
            "open_deals", F.sum("stalled_deals").over(Window.partitionBy(*team_keys))
        )
        .filter("age_band IS NOT NULL")
        .withColumn("share_of_open_pct", ratio("100 * stalled_deals", "open_deals"))
        .drop("open_deals")
    )


def expected_open_revenue(scored: DataFrame) -> DataFrame:
    """Compute expected revenue from ``score_open_deals`` output, weighted by segment win rate.

    A deal without an estimate of its own is valued at its product's list price.
    """
    weighted_amount = f"{OPEN_AMOUNT} * {WIN_PER_MILLE}"
    return scored.groupBy("regional_office", "product_series", "deal_tier").agg(
        *alias_columns(
            open_deals=measures.DEALS,
            valued_deals="count_if(close_value > 0)",
            open_amount=f"double(sum({OPEN_AMOUNT}))",
            expected_revenue=ratio(f"sum({weighted_amount})", "1000"),
            stalled_expected_revenue=ratio(
                f"sum(if(is_stalled, {weighted_amount}, 0))", "1000"
            ),
        )
    )


def sales_velocity(
    enriched: DataFrame, as_of: date, lookback_days: int = 365
) -> DataFrame:
    """Compute expected daily revenue from open deals per office and product series.

    Velocity is open deal count times win rate times mean won value, divided by mean days to win.
    The last three come from deals closed in the ``lookback_days`` up to ``as_of``.
    """
    is_recent = f"datediff({to_sql_literal(as_of)}, close_date) BETWEEN 0 AND {lookback_days - 1}"
    expected_revenue = "open_deals * win_rate_pct / 100 * avg_deal_size"
    return (
        enriched.filter(f"NOT is_closed OR ({is_recent} AND days_to_close >= 0)")
        .groupBy("regional_office", "product_series")
        .agg(
            *alias_columns(
                open_deals=measures.OPEN_DEALS,
                closed_deals=measures.CLOSED_DEALS,
                win_rate_pct=ratio(
                    f"100 * {measures.WON_DEALS}", measures.CLOSED_DEALS
                ),
                avg_deal_size=ratio(measures.WON_VALUE, measures.WON_DEALS),
                avg_days_to_close=ratio(measures.TOTAL_DAYS_TO_WIN, measures.WON_DEALS),
            )
        )
        .withColumn("revenue_per_day", ratio(expected_revenue, "avg_days_to_close"))
    )


def daily_open_deals(enriched: DataFrame, as_of: date) -> DataFrame:
    """Count open and stalled deals per office for every day up to ``as_of``.

    To avoid exploding deals into one row per day, each deal emits deltas on the days it opens,
    stalls and closes. The counts are running sums of those deltas.
    """
    stall_date = f"date_add(engage_date, {rules.STALLED_AFTER_DAYS + 1})"
    stall_flag = f"int(NOT is_closed OR close_date > {stall_date})"
    deltas = (
        enriched.filter(f"engage_date <= {to_sql_literal(as_of)}")
        .filter("NOT is_closed OR close_date >= engage_date")
        .selectExpr(
            "regional_office",
            f"""stack(3,
                engage_date,                     1L, 0L, 0L,
                {stall_date},                     0L, 0L, bigint({stall_flag}),
                if(is_closed, close_date, NULL), 0L, 1L, bigint(-{stall_flag})
            ) AS (calendar_day, opened, closed, stalled)""",
        )
        .filter(f"calendar_day <= {to_sql_literal(as_of)}")
    )
    daily_deltas = merge_totals(["regional_office", "calendar_day"], deltas)
    running_window = Window.partitionBy("regional_office").orderBy("calendar_day")
    return (
        fill_gaps(
            daily_deltas,
            ["regional_office"],
            "calendar_day",
            through=to_sql_literal(as_of),
        )
        .withColumns(
            {
                "open_deals": F.expr("sum(opened - closed)").over(running_window),
                "stalled_deals": F.sum("stalled").over(running_window),
            }
        )
        .drop("stalled")
    )
