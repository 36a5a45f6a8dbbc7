"""Jobs for open deal reporting and scoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import open_deals, scoring
from dealwright.plans.crm import read_crm
from dealwright.settings import BACKTEST_CUTOFFS, EXPORT_DATE


def top_deals_per_rep(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return the ten highest-scoring open deals for each rep."""
    return scoring.top_deals_per_rep(_load_scored_deals(spark, data_dir, as_of))


def stalled_deals(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return open deals older than 30 days, with their rep and manager."""
    return open_deals.stalled_deals(read_crm(spark, data_dir, as_of).enriched)


def stalled_deal_aging(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Summarize each manager's stalled deals by age and value for follow-up or write-off."""
    return open_deals.stalled_deal_aging(read_crm(spark, data_dir, as_of).enriched)


def expected_open_revenue(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compute expected revenue from open deals by office, series and score tier."""
    return open_deals.expected_open_revenue(_load_scored_deals(spark, data_dir, as_of))


def sales_velocity(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compute sales velocity (revenue per day) and its four factors by office and series."""
    return open_deals.sales_velocity(read_crm(spark, data_dir, as_of).enriched, as_of)


def daily_open_deals(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compute historical daily counts of open and stalled deals for each office."""
    return open_deals.daily_open_deals(read_crm(spark, data_dir, as_of).enriched, as_of)


def score_backtest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Backtest whether deals scored Hot as of past quarter ends had a higher win rate."""
    return scoring.score_backtest(read_crm(spark, data_dir).enriched, cutoffs)


def score_weight_sensitivity(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Count the deals that would change tier under each alternative score weighting."""
    return scoring.score_weight_sensitivity(_load_scored_deals(spark, data_dir, as_of))


def _load_scored_deals(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return scoring.score_open_deals(read_crm(spark, data_dir, as_of).enriched)
