"""Consolidation of duplicate accounts into one master record per company, by majority value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions import measures, rules
from dealwright.functions.expressions import alias_columns
from dealwright.primitives.frames import attach

_ATTRIBUTE_COLUMNS = (
    "sector",
    "year_established",
    "revenue",
    "employees",
    "office_location",
    "subsidiary_of",
)


def master_accounts(accounts: DataFrame, master_mapping: DataFrame) -> DataFrame:
    """Merge cleaned accounts by ``master_account`` and recompute their tiers.

    Each attribute takes its most frequent non-null value; ties resolve to the greatest value.
    """
    mapped_accounts = attach(accounts, master_mapping, "account")
    # Each grouping set counts the values of one attribute and leaves the others null.
    grouping_sets = [["master_account", attribute] for attribute in _ATTRIBUTE_COLUMNS]
    value_counts = mapped_accounts.groupingSets(
        grouping_sets, "master_account", *_ATTRIBUTE_COLUMNS
    ).count()
    mode_exprs = {
        name: f"max(if({name} IS NULL, NULL, struct(count, {name}))).{name}"
        for name in _ATTRIBUTE_COLUMNS
    }
    tier_columns = {
        "account_size_tier": rules.account_size_tier(),
        "revenue_tier": rules.revenue_tier(),
    }
    return (
        value_counts.groupBy(F.col("master_account").alias("account"))
        .agg(
            *alias_columns(
                records=f"sum(count) DIV {len(_ATTRIBUTE_COLUMNS)}", **mode_exprs
            )
        )
        .withColumns(tier_columns)
    )


def with_deal_totals(master_records: DataFrame, deals: DataFrame) -> DataFrame:
    """Add deal counts and won revenue, aggregated by the ``master_account`` column of ``deals``."""
    totals = deals.groupBy(F.col("master_account").alias("account")).agg(
        *alias_columns(
            deals=measures.DEALS,
            recovered_deals="count_if(recovered)",
            won_revenue=f"double({measures.WON_VALUE})",
        )
    )
    return attach(master_records, totals, "account").fillna(0, totals.columns[1:])
