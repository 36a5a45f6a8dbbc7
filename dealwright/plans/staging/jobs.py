"""Jobs that return or query the cleaned and intermediate relations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import cleaning
from dealwright.plans.crm import read_accounts, read_crm, read_deals
from dealwright.settings import EXPORT_DATE
from dealwright.sources.tables import read_table

_NEVER_WON_SQL = """
    WITH listed AS (
        SELECT 'sales_agent' AS dimension, sales_agent AS name FROM clean_sales_teams
        UNION SELECT 'account', account FROM clean_accounts
        UNION SELECT 'product', product FROM clean_products
    ), results AS (
        SELECT dimension, name, count(*) AS deals, count_if(is_closed) AS closed,
               count_if(is_won) AS won
        FROM clean_opportunities UNPIVOT (name FOR dimension IN (sales_agent, account, product))
        GROUP BY dimension, name
    )
    SELECT dimension, name, coalesce(deals - closed, 0) AS open_deals,
           coalesce(closed, 0) AS lost_deals
    FROM listed LEFT JOIN results USING (dimension, name)
    WHERE coalesce(won, 0) = 0
"""


def clean_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals with trimmed names, cent values, outcome flags, days to close and stage order."""
    return read_deals(spark, data_dir)


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with trimmed names, a size tier and a revenue tier."""
    return read_accounts(spark, data_dir)


def clean_sales_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales team roster with trimmed rep, manager and office names."""
    return cleaning.clean_sales_teams(read_table(spark, data_dir, "sales_teams"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalog with trimmed names and list prices in cents."""
    return cleaning.clean_products(read_table(spark, data_dir, "products"))


def enrich_deals(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Enrich deals with team, account and product attributes, deal age and cohort months."""
    return read_crm(spark, data_dir, as_of).enriched


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal with the funnel stages it reached and its age bucket at close."""
    return read_crm(spark, data_dir).transitions


def revenue_tier_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue tiers before and after converting revenue from millions to dollars."""
    return cleaning.revenue_tier_scaled(read_table(spark, data_dir, "accounts"))


def query_registered_views(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXPORT_DATE,
    sql: str = _NEVER_WON_SQL,
) -> DataFrame:
    """Run SQL on the six views; by default, list the reps, accounts and products without a win."""
    read_crm(spark, data_dir, as_of).register_views()
    return spark.sql(sql)
