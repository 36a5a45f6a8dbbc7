"""Corporate account hierarchies, built from parent-subsidiary links."""

from pyspark.sql import DataFrame

from dealwright.functions import measures
from dealwright.functions.expressions import alias_columns
from dealwright.primitives.graphs import Forest
from dealwright.sources.scratch import materialize


def account_ultimate_parent(accounts: DataFrame) -> DataFrame:
    """Resolve each account's parent, root and depth; set ``in_loop`` if it leads into a cycle."""
    parent_links = build_parent_links(accounts)
    return parent_links.join(
        Forest.trace(parent_links).rooted, "node", "left"
    ).selectExpr(
        "node AS account",
        "parent",
        "root AS ultimate_parent",
        "depth",
        "root IS NULL AS in_loop",
    )


def account_family_revenue(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up deals and revenue over each account's subtree, excluding ownership cycles."""
    forest = Forest.trace(build_parent_links(accounts))
    deal_totals = deals.groupBy(*alias_columns(node="account")).agg(
        *alias_columns(
            deals=measures.DEALS,
            open_deals=measures.OPEN_DEALS,
            revenue=measures.WON_VALUE,
        )
    )
    node_totals = materialize(forest.rooted.join(deal_totals, "node", "left").fillna(0))
    family_totals = forest.subtree_totals(
        node_totals.selectExpr(
            "node",
            "1L AS family_accounts",
            "deals AS family_deals",
            "open_deals AS family_open_deals",
            "revenue AS family_revenue",
        )
    )
    return node_totals.join(family_totals, "node").selectExpr(
        "node AS account",
        "root AS ultimate_parent",
        "depth",
        "family_accounts",
        "double(revenue) AS own_revenue",
        "family_deals",
        "family_open_deals",
        "double(family_revenue) AS family_revenue",
    )


def build_parent_links(accounts: DataFrame) -> DataFrame:
    """Materialize one (``node``, ``parent``) row per account, taking the first parent by name.

    Self-references and parents missing from ``accounts`` are ignored.
    """
    valid_links = (
        accounts.filter("subsidiary_of != account")
        .join(accounts.selectExpr("account AS subsidiary_of"), "subsidiary_of", "semi")
        .selectExpr("account AS node", "subsidiary_of AS parent")
    )
    all_nodes = accounts.selectExpr("account AS node", "string(NULL) AS parent")
    return materialize(
        all_nodes.union(valid_links)
        .groupBy("node")
        .agg(*alias_columns(parent="min(parent)"))
    )
