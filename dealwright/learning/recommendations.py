"""Next-product recommendations for each account.

Uses a sparse item-based nearest-neighbour model (Deshpande and Karypis, "Item-based top-N
recommendation algorithms", 2004). Two products are neighbours when their first purchases are close
together in accounts' purchase sequences more often than popularity alone explains. Each won deal
adds to the scores of its product's top neighbours, and unscored products are ranked by popularity.
All steps are linear in the number of purchases, so catalog and basket sizes are not capped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.learning.outcomes import Predictions
from dealwright.primitives.frames import attach, union_all
from dealwright.primitives.groups import Groups, last_before, sum_before
from dealwright.sources.scratch import materialize

# Votes are fixed-point integers with this scale, so their sums do not depend on row order.
_VOTE_SCALE = 2**20


def next_product_recommendations(
    deals: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    cutoff: date,
    offers: int = 3,
    neighbours: int = 10,
) -> Predictions:
    """Recommend the top products that each purchasing account had not bought by the cutoff.

    Quality is measured by the number of recommendations the account later bought. The baseline
    recommends the products with the most buyers.
    """
    purchases = materialize(
        deals.filter(f"is_won AND close_date <= {to_sql_literal(cutoff)}")
        .groupBy("account", "product")
        .agg(*alias_columns(since="min(close_date)", wins="count(*)"))
        .join(products, "product", "semi")
        .join(accounts, "account", "semi")
    )
    popularity = materialize(_rank_by_popularity(purchases))
    neighbour_candidates = purchases.join(
        materialize(_find_item_neighbours(purchases, neighbours)), "product"
    ).select("account", *alias_columns(product="companion", votes="wins * votes"))
    # Take the top (purchased + offers) products so enough remain after excluding past purchases.
    popular_candidates = (
        purchases.groupBy("account")
        .count()
        .select(
            "account",
            *alias_columns(place=f"explode(sequence(0, count + {offers - 1}))"),
        )
        .join(popularity, "place")
        .select("account", "product", *alias_columns(votes="0L"))
    )
    candidates = materialize(
        union_all([neighbour_candidates, popular_candidates])
        .groupBy("account", "product")
        .agg(*alias_columns(score=f"sum(votes) / {_VOTE_SCALE}"))
        .join(purchases, ["account", "product"], "anti")
        .transform(attach, popularity, "product")
    )

    def select_top_candidates(*order_by: Column) -> DataFrame:
        priority = F.row_number().over(Window.partitionBy("account").orderBy(*order_by))
        return candidates.withColumn("priority", priority).filter(
            f"priority <= {offers}"
        )

    recommendations = {
        "model": select_top_candidates(F.desc("score"), F.asc("place")),
        "baseline": select_top_candidates(F.asc("place")),
    }
    holdout_deals = deals.filter(f"is_won AND close_date > {to_sql_literal(cutoff)}")
    holdout_purchases = holdout_deals.selectExpr(
        "account", "product", "true AS hit"
    ).distinct()
    return Predictions(
        recommendations["model"].select("account", "priority", "product", "score"),
        union_all(
            df.withColumn("predictor", F.lit(name))
            for name, df in recommendations.items()
        )
        .join(holdout_purchases, ["account", "product"], "left")
        .groupBy("predictor")
        .agg(*alias_columns(offers="count(*)", hits="count(hit)")),
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank sold products by descending buyer count, then by name, as a zero-based ``place``."""
    buyer_counts = purchases.groupBy("product").agg(
        *alias_columns(fewer_buyers="-count(*)")
    )
    ranked = Groups.of(buyer_counts).scan(
        buyer_counts, ["fewer_buyers", "product"], place=sum_before("1")
    )
    return ranked.select("product", "place")


def _find_item_neighbours(purchases: DataFrame, neighbours: int) -> DataFrame:
    """Return each product's top neighbours, with their similarity score in ``votes``.

    Each purchase is paired with the account's two previous and two next purchases. The score is
    the neighbour's share of the product's co-occurrences minus its share of all co-occurrences.
    """
    account_groups = Groups.of(purchases, "account")
    order_by = ["since", "product"]
    with_previous = account_groups.scan(
        purchases, order_by, last=last_before("product")
    )
    symmetric_pairs = "product, last, last, product, product, earlier, earlier, product"
    cooccurrences = materialize(
        account_groups.scan(with_previous, order_by, earlier=last_before("last"))
        .selectExpr(f"stack(4, {symmetric_pairs}) AS (product, companion)")
        .dropna()
        .groupBy("product", "companion")
        .count()
    )
    totals = cooccurrences.groupBy("product").agg(*alias_columns(total="sum(count)"))
    expected_shares = totals.withColumn(
        "overall", cooccurrences.select(F.sum("count")).scalar()
    ).select(
        *alias_columns(companion="product", usual=f"total * {_VOTE_SCALE} DIV overall")
    )
    rank_window = Window.partitionBy("product").orderBy(F.desc("votes"), "companion")
    return (
        cooccurrences.join(expected_shares, "companion")
        .join(totals, "product")
        .select(
            "product",
            "companion",
            *alias_columns(votes=f"count * {_VOTE_SCALE} DIV total - usual"),
        )
        .filter("votes > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {neighbours}")
        .drop("place")
    )
