"""Assignment of accounts to reps to balance account revenue across territories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.primitives.groups import Groups, sum_before
from dealwright.sources.scratch import materialize


def rebalance_territories(
    deals: DataFrame, teams: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Propose an owner for each account with revenue, from the office with the most of its deals.

    Within an office, accounts are assigned round-robin by descending revenue, reversing the rep
    order after each round (a snake draft). No rep's total then exceeds that of another rep in the
    office by more than their own largest account.
    """
    reps = materialize(
        teams.filter("regional_office IS NOT NULL")
        .groupBy("sales_agent")
        .agg(*alias_columns(regional_office="min(regional_office)"))
    )
    revenues = (
        accounts.groupBy("account")
        .agg(*alias_columns(account_revenue="max(revenue)"))
        .filter("account_revenue > 0")
    )
    accounts_with_office = materialize(
        deals.join(reps, "sales_agent")
        .groupBy("account", "regional_office")
        .count()
        .groupBy("account")
        .agg(
            *alias_columns(
                regional_office="min_by(regional_office, struct(-count, regional_office))"
            )
        )
        .join(revenues, "account")
    )
    indexed_reps = Groups.of(reps, "regional_office").scan(
        reps, ["sales_agent"], seat=sum_before("1")
    )
    ranked_accounts = Groups.of(accounts_with_office, "regional_office").scan(
        accounts_with_office.withColumn("richest_first", F.expr("-account_revenue")),
        ["richest_first", "account"],
        pick=sum_before("1"),
    )
    office_sizes = reps.groupBy("regional_office").agg(*alias_columns(size="count(*)"))
    rep_index_expr = "if(pick DIV size % 2 = 0, pick % size, size - 1 - pick % size)"
    return (
        ranked_accounts.join(office_sizes, "regional_office")
        .withColumn("seat", F.expr(rep_index_expr))
        .join(indexed_reps, ["regional_office", "seat"])
        .selectExpr(*accounts_with_office.columns, "sales_agent AS assigned_agent")
    )
