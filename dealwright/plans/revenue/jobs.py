"""Jobs for won revenue analysis."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import revenue, sketches
from dealwright.plans.crm import read_crm, read_deals


def monthly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly won revenue by office and series, with YTD totals and YoY growth."""
    return revenue.monthly_bookings(read_crm(spark, data_dir).enriched)


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's sale prices with list prices to show who relies on discounting."""
    return revenue.price_realization(read_crm(spark, data_dir).enriched)


def deal_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find won deals whose value is an outlier for their product and would distort rankings."""
    return revenue.deal_value_outliers(read_deals(spark, data_dir))


def approx_deal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of won deal value by office, series and size tier."""
    return sketches.approx_deal_quantiles(read_crm(spark, data_dir).enriched)
