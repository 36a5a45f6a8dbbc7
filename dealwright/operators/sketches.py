"""Dashboard metrics computed from mergeable sketches and aggregates to avoid a full sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions import dates, measures
from dealwright.functions.expressions import alias_columns
from dealwright.sources.scratch import materialize


def approx_active_accounts(enriched: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct engaged accounts per office and series.

    The 12-month estimate merges the monthly HyperLogLog sketches, so deals are scanned once. With
    14 bits the standard error is 0.8 percent.
    """
    keys = ("regional_office", "product_series")
    # Hash the account name because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(account), {sketch_bits})"
    trailing_window = Window.partitionBy(*keys).orderBy("month").rangeBetween(-11, 0)
    return (
        enriched.filter("account IS NOT NULL AND engage_date IS NOT NULL")
        .groupBy(*keys, *alias_columns(month=dates.month_index("engage_date")))
        .agg(*alias_columns(deals=measures.DEALS, sketch=sketch_expr))
        .select(
            *keys,
            *alias_columns(
                engage_cohort_month=dates.format_month_index("month"),
                deals="deals",
                accounts_in_month="hll_sketch_estimate(sketch)",
                accounts_in_12_months=F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(trailing_window)
                ),
            ),
        )
    )


def approx_deal_quantiles(enriched: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 of won deal values per office, series and size tier."""
    keys = ("regional_office", "product_series", "account_size_tier")
    quantiles = F.percentile_approx(
        F.expr("double(close_value)"), [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        enriched.filter("is_won")
        .groupBy(*keys)
        .agg(*alias_columns(won_deals=measures.DEALS, quantiles=quantiles))
        .select(
            *keys,
            "won_deals",
            *alias_columns(
                p50_value="quantiles[0]",
                p90_value="quantiles[1]",
                p99_value="quantiles[2]",
            ),
        )
    )


def heavy_accounts(enriched: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: accounts with at least ``min_share`` of an office's deals.

    Map-side partial aggregation collapses the most frequent accounts before the shuffle, so exact
    counts are cheap.
    """
    account_counts = materialize(
        enriched.filter("account IS NOT NULL AND regional_office IS NOT NULL")
        .groupBy("regional_office", "account")
        .agg(*alias_columns(estimated_deals=measures.DEALS))
    )
    office_totals = account_counts.groupBy("regional_office").agg(
        *alias_columns(office_deals="sum(estimated_deals)")
    )
    return (
        account_counts.join(office_totals, "regional_office")
        .filter(f"estimated_deals >= {min_share} * office_deals")
        .select("regional_office", "account", "office_deals", "estimated_deals")
    )
