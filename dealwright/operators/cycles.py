"""Sales cycle metrics. Deals are pre-aggregated by duration, so windows process one row per day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions import measures
from dealwright.functions.expressions import alias_columns
from dealwright.functions.numbers import ratio


def sales_cycle_percentiles(enriched: DataFrame) -> DataFrame:
    """Compute exact days-to-win percentiles per size tier and series, ranking series by median."""
    keys = ("account_size_tier", "product_series")

    def weighted_percentile(fraction: float) -> Column:
        return F.expr(f"percentile(days_to_close, {fraction}, deals)")

    rank_window = Window.partitionBy("account_size_tier").orderBy("median_days")
    return (
        enriched.filter("is_won AND days_to_close >= 0")
        .groupBy(*keys, "days_to_close")
        .agg(*alias_columns(deals=measures.DEALS))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                won_deals="sum(deals)",
                avg_days=ratio("sum(days_to_close * deals)", "sum(deals)"),
                p25_days=weighted_percentile(0.25),
                median_days=weighted_percentile(0.5),
                p75_days=weighted_percentile(0.75),
                p90_days=weighted_percentile(0.9),
            )
        )
        .withColumn("speed_rank", F.rank().over(rank_window).cast("long"))
    )


def deal_survival_curve(enriched: DataFrame) -> DataFrame:
    """Estimate the probabilities that a deal is still open or has been won, by series and age.

    Uses the Kaplan-Meier and Aalen-Johansen estimators: open deals are right-censored, and losing
    is a competing risk.
    """
    series_window = Window.partitionBy("product_series")
    cumulative_window = series_window.orderBy("age_days")
    return (
        enriched.withColumn(
            "age_days", F.expr("if(is_closed, days_to_close, open_deal_age_days)")
        )
        .filter("age_days >= 0")
        .groupBy("product_series", "age_days")
        .agg(
            *alias_columns(
                at_risk=measures.DEALS, won=measures.WON_DEALS, lost=measures.LOST_DEALS
            )
        )
        .withColumn(
            "at_risk", F.sum("at_risk").over(series_window.orderBy(F.desc("age_days")))
        )
        .filter("won + lost > 0")
        .withColumn(
            "still_open",
            F.product(F.expr("1 - (won + lost) / at_risk")).over(cumulative_window),
        )
        .withColumn(
            "open_before", F.lag("still_open", default=1.0).over(cumulative_window)
        )
        .withColumn(
            "won_by_now",
            F.expr("sum(open_before * won / at_risk)").over(cumulative_window),
        )
        .withColumn("won_by_now", F.expr("least(won_by_now, 1)"))
        .drop("open_before")
    )
