"""Jobs for rep, team and territory analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.functions.dates import quarter_index_from_date
from dealwright.learning import skill
from dealwright.operators import (
    point_in_time,
    quotas,
    reps,
    sampling,
    scoring,
    territories,
)
from dealwright.plans.crm import read_crm, read_deals, read_dimensions
from dealwright.plans.marts.jobs import rep_performance
from dealwright.settings import EXPORT_DATE
from dealwright.sources.tables import read_table


def rep_tenure(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compute each rep's tenure, measured from their first deal."""
    return reps.rep_tenure(read_deals(spark, data_dir), as_of)


def rep_index_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reps by revenue adjusted for their own territory rather than their office's."""
    return reps.rep_index_adjusted_revenue(rep_performance(spark, data_dir))


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's results, median and top rep, and territory-adjusted rank changes."""
    return reps.manager_scorecard(rep_performance(spark, data_dir))


def rep_ramp_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and revenue per rep by 90-day tenure period and start-year cohort."""
    return reps.rep_ramp_curve(read_deals(spark, data_dir))


def contested_deals(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Find deals that overlap in time with another rep's deal for the same account and product."""
    return point_in_time.contested_deals(read_deals(spark, data_dir), as_of)


def rep_skill_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rep's win rate, controlling for account effects."""
    return skill.rep_skill_effects(read_deals(spark, data_dir))


def rep_rank_intervals(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate an uncertainty interval for each rep's rank within their office."""
    return sampling.rep_rank_intervals(read_crm(spark, data_dir).enriched, seed=seed)


def rebalance_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an owner to every account, balancing revenue across each office's reps."""
    dimensions = read_dimensions(spark, data_dir)
    return territories.rebalance_territories(
        read_deals(spark, data_dir), dimensions.teams, dimensions.accounts
    )


def quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's quarterly won revenue to quota, with their territory-adjusted rank."""
    return quotas.quota_attainment(
        read_deals(spark, data_dir),
        _read_clean_quotas(spark, data_dir),
        rep_performance(spark, data_dir),
    )


def quota_cover_probability(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Estimate the probability each rep's pipeline covers quota for the quarter after ``as_of``."""
    year, quarter = divmod(quarter_index_from_date(as_of) + 1, 4)
    scored_deals = scoring.score_open_deals(read_crm(spark, data_dir, as_of).enriched)
    next_quarter = f"{year}-Q{quarter + 1}"
    return quotas.quota_cover_probability(
        scored_deals, _read_clean_quotas(spark, data_dir), next_quarter
    )


def _read_clean_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotas.clean_quotas(read_table(spark, data_dir, "rep_quotas"))
