"""Account analytics: revenue concentration, retention and product affinity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions import dates, measures
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.functions.numbers import ratio
from dealwright.primitives.frames import fill_gaps
from dealwright.primitives.groups import Groups, sum_before
from dealwright.sources.scratch import materialize


def account_revenue_concentration(deals: DataFrame, core_pct: int = 80) -> DataFrame:
    """Rank accounts by won revenue, with their individual and cumulative shares of the total.

    ``is_core`` flags the smallest set of top accounts that covers ``core_pct`` percent of revenue.
    """
    accounts = materialize(
        deals.filter("is_won AND account IS NOT NULL")
        .groupBy("account")
        .agg(*alias_columns(won_deals=measures.DEALS, revenue="sum(close_value)"))
        .filter("revenue > 0")
    )
    ranked = Groups.of(accounts).scan(
        accounts.withColumn("highest_first", F.expr("-revenue")),
        ["highest_first", "account"],
        accounts_ahead=sum_before("1"),
        revenue_ahead=sum_before("revenue"),
    )
    return ranked.withColumn(
        "total", accounts.select(F.sum("revenue")).scalar()
    ).select(
        "account",
        "won_deals",
        *alias_columns(
            revenue="double(revenue)",
            revenue_rank="accounts_ahead + 1",
            share_pct=ratio("revenue", "total") * 100,
            cumulative_pct=ratio("revenue_ahead + revenue", "total") * 100,
            is_core=f"revenue_ahead * 100 < total * {core_pct}",
        ),
    )


def account_retention_cohorts(deals: DataFrame, as_of: date) -> DataFrame:
    """Compute quarterly retention and revenue for account cohorts defined by first-win quarter."""
    quarterly = (
        deals.filter(
            f"is_won AND account IS NOT NULL AND close_date <= {to_sql_literal(as_of)}"
        )
        .groupBy("account", *alias_columns(quarter=dates.quarter_index("close_date")))
        .agg(*alias_columns(revenue="sum(close_value)"))
        .withColumn("first", F.min("quarter").over(Window.partitionBy("account")))
        .groupBy("first", *alias_columns(quarters_since="quarter - first"))
        .agg(*alias_columns(buying_accounts="count(*)", revenue="sum(revenue)"))
    )
    last_quarter = dates.quarter_index_from_date(as_of)
    cohort_window = Window.partitionBy("first").orderBy("quarters_since")
    return (
        fill_gaps(
            quarterly, ["first"], "quarters_since", through=f"{last_quarter} - first"
        )
        .select(
            *alias_columns(
                first_win_quarter=dates.format_quarter_index("first"),
                quarters_since="quarters_since",
                cohort_accounts=F.first("buying_accounts").over(cohort_window),
                buying_accounts="buying_accounts",
                revenue="double(revenue)",
            )
        )
        .withColumn("retention_pct", ratio("100 * buying_accounts", "cohort_accounts"))
    )


def lapsed_accounts(
    deals: DataFrame, as_of: date, min_buying_days: int = 4, gap_multiplier: int = 3
) -> DataFrame:
    """Find regular buyers inactive for over ``gap_multiplier`` times their mean gap between wins.

    Multiple wins on the same day count as one purchase. ``open_deals`` shows whether the account
    is still being pursued.
    """
    is_purchase = f"is_won AND close_date <= {to_sql_literal(as_of)}"
    return (
        deals.filter(f"account IS NOT NULL AND (NOT is_closed OR {is_purchase})")
        .withColumn("bought_on", F.expr("if(is_won, close_date, NULL)"))
        .groupBy("account")
        .agg(
            *alias_columns(
                buying_days="count(DISTINCT bought_on)",
                revenue=f"double({measures.WON_VALUE})",
                last_win_date="max(bought_on)",
                mean_gap_days=ratio(
                    "datediff(max(bought_on), min(bought_on))",
                    "count(DISTINCT bought_on) - 1",
                ),
                silent_days=f"datediff({to_sql_literal(as_of)}, max(bought_on))",
                open_deals=measures.OPEN_DEALS,
            )
        )
        .filter(
            f"buying_days >= {min_buying_days} AND silent_days > {gap_multiplier} * mean_gap_days"
        )
    )


def product_baskets(won_deals: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each account's catalog products into a sorted ``basket``, bounded by catalog size."""
    return (
        won_deals.filter("account IS NOT NULL")
        .join(products, "product", "semi")
        .groupBy("account")
        .agg(*alias_columns(basket="sort_array(collect_set(product))"))
    )


def shared_owners(baskets: DataFrame) -> DataFrame:
    """Count basket co-occurrences for each pair of products, including self-pairs.

    The row count is at most the catalog size squared. Identical baskets are grouped first, and
    each task partially aggregates its pairs before they are shuffled.
    """
    return (
        baskets.groupBy("basket")
        .count()
        .withColumn("product", F.explode("basket"))
        .withColumn("other_product", F.explode("basket"))
        .groupBy("product", "other_product")
        .agg(*alias_columns(shared_owners="sum(count)"))
    )


def product_affinity(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute confidence, lift and cross-sell prospects for products bought by the same account."""
    baskets = materialize(product_baskets(deals.filter("is_won"), products))
    # A product's self-pair has its highest co-occurrence count, so the max is its owner count.
    max_shared_owners = F.max("shared_owners")
    return (
        shared_owners(baskets)
        .withColumns(
            {
                "owners": max_shared_owners.over(Window.partitionBy("product")),
                "other_owners": max_shared_owners.over(
                    Window.partitionBy("other_product")
                ),
                "buyers": baskets.selectExpr("count(*)").scalar(),
            }
        )
        .filter("product != other_product")
        .selectExpr(
            "product",
            "other_product",
            "owners",
            "shared_owners",
            "owners - shared_owners AS prospects",
            "shared_owners / owners AS confidence",
            "double(shared_owners) * buyers / (double(owners) * other_owners) AS lift",
        )
    )
