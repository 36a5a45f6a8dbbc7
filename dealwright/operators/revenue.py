"""Won revenue analysis: monthly bookings, price realization and deal value outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions import dates, measures
from dealwright.functions.expressions import alias_columns
from dealwright.functions.numbers import ratio
from dealwright.primitives.frames import fill_gaps, join_null_safe
from dealwright.primitives.groups import Groups
from dealwright.sources.scratch import materialize


def monthly_bookings(enriched: DataFrame) -> DataFrame:
    """Aggregate won revenue by office, series and month, with YTD totals and year-over-year growth.

    Gaps are filled so that each office and series covers every month from the first to the last
    won deal in the dataset.
    """
    keys = ("regional_office", "product_series")
    monthly = materialize(
        enriched.filter("is_won AND close_date IS NOT NULL")
        .groupBy(*keys, *alias_columns(month=dates.month_index("close_date")))
        .agg(*alias_columns(won_deals=measures.DEALS, revenue="sum(close_value)"))
    )
    min_month, max_month = monthly.selectExpr(
        "coalesce(min(month), 0)", "coalesce(max(month), 0)"
    ).first()
    series_window = Window.partitionBy(*keys).orderBy("month")
    ytd_window = Window.partitionBy(*keys, F.expr("month DIV 12")).orderBy("month")
    return (
        fill_gaps(monthly, keys, "month", start=str(min_month), through=str(max_month))
        .withColumn("prior", F.lag("revenue", 12).over(series_window))
        .withColumn("ytd", F.sum("revenue").over(ytd_window))
        .select(
            *keys,
            *alias_columns(
                close_cohort_month=dates.format_month_index("month"),
                won_deals="won_deals",
                revenue="double(revenue)",
                ytd_revenue="double(ytd)",
                prior_year_revenue="double(prior)",
                growth_pct=ratio(
                    "100 * (revenue - prior)", "if(prior > 0, prior, NULL)"
                ),
            ),
        )
    )


def price_realization(enriched: DataFrame) -> DataFrame:
    """Compute the ratio of won revenue to list price per rep and series, and per series overall."""
    keys = ("sales_agent", "product_series")
    won_deals = materialize(
        enriched.filter("is_won AND close_value > 0 AND product_list_price > 0").select(
            *keys, "close_value", "product_list_price"
        )
    )
    realization = ratio("sum(close_value)", "sum(product_list_price)")
    totals = won_deals.groupBy(*keys).agg(
        *alias_columns(
            won_deals=measures.DEALS,
            below_list_deals="count_if(close_value < product_list_price)",
            revenue="double(sum(close_value))",
            list_value="double(sum(product_list_price))",
            realization=realization,
        )
    )
    ratios = won_deals.withColumn("ratio", ratio("close_value", "product_list_price"))
    medians = Groups.of(won_deals, *keys).median(ratios, "ratio", "median_ratio")
    baselines = won_deals.groupBy("product_series").agg(
        *alias_columns(series_realization=realization)
    )
    return join_null_safe(
        join_null_safe(totals, medians, keys), baselines, ["product_series"]
    )


def deal_value_outliers(deals: DataFrame, threshold: int = 10) -> DataFrame:
    """Find won deals more than ``threshold`` median absolute deviations from the product median.

    Both medians are exact and are computed from one frequency table of values per product.
    """
    won_deals = deals.filter("is_won AND product IS NOT NULL AND close_value > 0")
    value_counts = materialize(
        won_deals.groupBy("product", "close_value").agg(
            *alias_columns(deals=measures.DEALS)
        )
    )
    product_groups = Groups.of(value_counts, "product")
    medians = materialize(
        product_groups.median(value_counts, "close_value", "centre", weight="deals")
    )
    abs_deviations = value_counts.join(medians, "product").withColumn(
        "distance", F.expr("abs(close_value - centre)")
    )
    median_deviations = product_groups.median(
        abs_deviations, "distance", "spread", weight="deals"
    )
    product_stats = materialize(
        medians.join(median_deviations, "product").filter("spread > 0")
    )
    return (
        won_deals.join(product_stats, "product")
        .filter(f"abs(close_value - centre) > {threshold} * spread")
        .select(
            "opportunity_id",
            "sales_agent",
            "product",
            "close_value",
            *alias_columns(
                median_value="double(centre)",
                median_deviation="double(spread)",
                deviations=ratio("close_value - centre", "spread"),
            ),
        )
    )
