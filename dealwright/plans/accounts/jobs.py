"""Jobs for account revenue, history, ownership hierarchies and entity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import (
    accounts,
    cleaning,
    hierarchy,
    matching,
    point_in_time,
    sketches,
)
from dealwright.operators.consolidation import master_accounts, with_deal_totals
from dealwright.plans.crm import read_accounts, read_crm, read_deals
from dealwright.primitives.frames import attach
from dealwright.settings import EXPORT_DATE
from dealwright.sources.scratch import materialize, scratch_scope
from dealwright.sources.tables import read_table
from dealwright.sources.warehouse import Replace, Warehouse


def account_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by won revenue and flag the top accounts that make up 80 percent of it."""
    return accounts.account_revenue_concentration(read_deals(spark, data_dir))


def account_retention_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Count the accounts that buy again in each quarter after their first purchase."""
    return accounts.account_retention_cohorts(read_deals(spark, data_dir), as_of)


def lapsed_accounts(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Find repeat buyers that have been inactive much longer than their usual purchase interval."""
    return accounts.lapsed_accounts(read_deals(spark, data_dir), as_of)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products bought by the same accounts and count the remaining cross-sell candidates."""
    products = cleaning.clean_products(read_table(spark, data_dir, "products"))
    return accounts.product_affinity(read_deals(spark, data_dir), products)


def prior_account_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time account history to each deal to distinguish new from repeat business."""
    return point_in_time.prior_account_record(read_deals(spark, data_dir))


def account_tier_at_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deal to its account's sector and tiers as of the engagement date."""
    revisions = cleaning.clean_accounts(
        read_table(spark, data_dir, "account_revisions"),
        carry=["revision_id", "valid_from"],
    )
    return point_in_time.account_tier_at_engagement(
        read_deals(spark, data_dir), revisions
    )


def account_ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's ultimate parent and flag ownership cycles."""
    return hierarchy.account_ultimate_parent(read_accounts(spark, data_dir))


def account_family_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up deals and revenue for each account and all its direct and indirect subsidiaries."""
    return hierarchy.account_family_revenue(
        read_deals(spark, data_dir), read_accounts(spark, data_dir)
    )


def match_orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each misspelled account name on a deal to the most likely known account."""
    return matching.match_orphan_accounts(
        read_deals(spark, data_dir), read_accounts(spark, data_dir)
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate account names under a canonical name."""
    return matching.duplicate_account_clusters(read_accounts(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct accounts per office and series."""
    return sketches.approx_active_accounts(read_crm(spark, data_dir).enriched)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose share of an office's deals is large enough to skew territory metrics."""
    return sketches.heavy_accounts(read_crm(spark, data_dir).enriched)


def consolidate_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one master record per company and map the deals of all its name variants to it.

    Writes ``master_accounts``, ``master_names`` (the name mapping), ``consolidated_deals`` (all
    deals with their master account) and ``unresolved_names`` (unmatched names for review).
    """
    warehouse = Warehouse(spark, output_dir)
    deals = read_deals(spark, data_dir)
    known_accounts = read_accounts(spark, data_dir)
    with scratch_scope(spark):
        name_mapping = materialize(matching.master_names(deals, known_accounts))
        deal_counts = (
            deals.groupBy("account").count().withColumnRenamed("count", "deals")
        )
        warehouse.commit(
            {
                "master_accounts": Replace(
                    master_accounts(known_accounts, name_mapping)
                ),
                "master_names": Replace(name_mapping),
                "consolidated_deals": Replace(attach(deals, name_mapping, "account")),
                "unresolved_names": Replace(
                    deal_counts.join(name_mapping, "account", "anti")
                ),
            }
        )
    return with_deal_totals(
        warehouse.read("master_accounts"), warehouse.read("consolidated_deals")
    )
