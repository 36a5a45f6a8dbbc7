"""Jobs that analyze conversion rates and sales cycle length by segment."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import cohorts, cycles, funnel, sampling, scoring, segments
from dealwright.plans.crm import read_crm
from dealwright.settings import EXPORT_DATE

# Standard segmentations of enriched deals, mapping each name to its SQL expression.
STANDARD_SEGMENTS = {
    "regional_office": "regional_office",
    "sales_agent": "sales_agent",
    "account": "account",
    "sector": "sector",
    "account_size_tier": "account_size_tier",
    "product_series": "product_series",
    "engage_year": "date_format(engage_date, 'yyyy')",
}


def win_rate_by_segment(
    spark: SparkSession, data_dir: str, by: Mapping[str, str] = STANDARD_SEGMENTS
) -> DataFrame:
    """Compute win rates by office, rep, account, sector, size, series and year, highest first."""
    return segments.win_rate_by_segments(read_crm(spark, data_dir).enriched, by)


def win_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates by time-to-close bucket."""
    return segments.win_rate_by_age(read_crm(spark, data_dir).transitions)


def win_rate_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each office's quarterly win rate change into mix and performance effects."""
    return segments.win_rate_mix_shift(read_crm(spark, data_dir).enriched)


def historical_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rates used in deal scoring, with deal counts, per series and size tier."""
    return scoring.historical_win_rates(read_crm(spark, data_dir).enriched)


def funnel_with_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel including prospects that never engaged, which the mart excludes."""
    return funnel.funnel_with_undated(read_crm(spark, data_dir).transitions)


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics and distinct account counts at all 16 dashboard drill-down levels."""
    return funnel.funnel_cube(read_crm(spark, data_dir).transitions)


def calendar_rolling_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly win rates per size tier and series over a rolling three calendar months."""
    return cohorts.calendar_rolling_win_rate(read_crm(spark, data_dir).enriched)


def quarterly_cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of (quarter, size tier) cohorts for a significant difference in win rate."""
    return cohorts.quarterly_cohort_comparison(read_crm(spark, data_dir).enriched)


def cohort_closure_curve(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compute each monthly cohort's closure curve, for comparing cohorts at the same age."""
    return cohorts.cohort_closure_curve(
        read_crm(spark, data_dir, as_of).enriched, as_of
    )


def sales_cycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days-to-win percentiles per size tier and series, and identify the fastest series."""
    return cycles.sales_cycle_percentiles(read_crm(spark, data_dir).enriched)


def deal_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Estimate the probability that a deal is still open, or won, by series and age in days."""
    return cycles.deal_survival_curve(read_crm(spark, data_dir, as_of).enriched)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample up to 20 closed deals per office, series and outcome for win/loss interviews."""
    return sampling.audit_sample(read_crm(spark, data_dir).enriched, seed=seed)
