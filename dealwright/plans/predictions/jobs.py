"""Model training jobs.

Jobs with a holdout set write their predictions to a table named after the job. They also write the
model and baseline evaluation metrics to ``<name>_quality`` and log them.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.learning import (
    clusters,
    forecast,
    outcomes,
    recommendations,
    score_weights,
)
from dealwright.plans.crm import read_accounts, read_crm, read_deals, read_dimensions
from dealwright.settings import EXPORT_DATE, HISTORY_START, TRAINING_CUTOFF
from dealwright.sources.scratch import scratch_scope
from dealwright.sources.warehouse import Replace, Warehouse

logger = logging.getLogger(__name__)


def win_probability_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each open deal's win probability, evaluating on deals closed after the cutoff."""
    inputs = read_deals(spark, data_dir), read_accounts(spark, data_dir), cutoff
    return _store_model_outputs(
        outcomes.win_probability_model, inputs, Warehouse(spark, output_dir)
    )


def sales_cycle_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each open deal's close date, evaluating on deals closed after the cutoff."""
    inputs = read_deals(spark, data_dir), read_accounts(spark, data_dir), cutoff
    return _store_model_outputs(
        outcomes.sales_cycle_model, inputs, Warehouse(spark, output_dir)
    )


def next_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend three products per account, evaluating on purchases after the cutoff."""
    dimensions = read_dimensions(spark, data_dir)
    inputs = (
        read_deals(spark, data_dir),
        dimensions.accounts,
        dimensions.products,
        cutoff,
    )
    model_fn = recommendations.next_product_recommendations
    return _store_model_outputs(model_fn, inputs, Warehouse(spark, output_dir))


def learned_score_weights(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit score component weights to deal outcomes and compare them with the manual weights."""
    return score_weights.learned_score_weights(
        read_crm(spark, data_dir).enriched, cutoff
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by size, revenue and age, alongside fixed size tiers."""
    return clusters.account_segments(read_accounts(spark, data_dir))


def bookings_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXPORT_DATE,
    first_day: date = HISTORY_START,
) -> DataFrame:
    """Forecast each team's next six months of won revenue from trend and yearly seasonality."""
    return forecast.bookings_forecast(
        read_crm(spark, data_dir, as_of).enriched, first_day, as_of
    )


def _store_model_outputs(
    model_fn: Callable[..., outcomes.Predictions], inputs: tuple, warehouse: Warehouse
) -> DataFrame:
    output_table = model_fn.__name__
    quality_table = f"{model_fn.__name__}_quality"
    with scratch_scope(warehouse.spark):
        predictions = model_fn(*inputs)
        warehouse.commit(
            {
                output_table: Replace(predictions.rows),
                quality_table: Replace(predictions.quality),
            }
        )
    for row in warehouse.read(quality_table).collect():
        logger.info("%s: %s", quality_table, row.asDict())
    return warehouse.read(output_table)
