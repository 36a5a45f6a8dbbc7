"""Batch jobs that apply or analyze the change feed."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import changes, history
from dealwright.operators.funnel import FUNNEL_SUMS
from dealwright.plans.crm import read_deals, read_dimensions
from dealwright.settings import EXPORT_DATE
from dealwright.sources.scratch import scratch_scope
from dealwright.sources.tables import read_table
from dealwright.sources.warehouse import Warehouse
from dealwright.streaming import merging
from dealwright.streaming.backfill import run_in_batches

FEED_START = EXPORT_DATE + timedelta(days=1)


def merge_opportunity_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_days: int = 90,
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes, and return the current raw deals.

    The first run initializes ``deals`` from the export; later runs merge only new changes.
    """
    warehouse = Warehouse(spark, output_dir, owner="merge_opportunity_updates")
    merging.initialize_from_export(
        warehouse, read_table(spark, data_dir, "opportunities")
    )
    run_in_batches(
        _read_change_feed(spark, data_dir), warehouse, merging.merge_updates, batch_days
    )
    return changes.live_deals(warehouse.read("deals"))


def incremental_funnel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_days: int = 90,
) -> DataFrame:
    """Incrementally refresh the funnel mart, rewriting only the groups affected by changes.

    The first run writes the export and its funnel. The dimensions must not change after that run.
    """
    warehouse = Warehouse(spark, output_dir, owner="incremental_funnel_refresh")
    mart = merging.funnel_mart(read_dimensions(spark, data_dir))
    merging.initialize_from_export(
        warehouse, read_table(spark, data_dir, "opportunities"), mart
    )
    process_batch = partial(merging.merge_and_correct, totals=mart)
    run_in_batches(
        _read_change_feed(spark, data_dir), warehouse, process_batch, batch_days
    )
    return warehouse.read(mart.table).drop(*FUNNEL_SUMS)


def opportunity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each deal's stage, owner and value, which the export lacks."""
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        versions = history.opportunity_history(_read_clean_updates(spark, data_dir))
        return warehouse.store("opportunity_history", versions)


def deal_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the deals and won value that each rep gained or lost through reassignment."""
    return history.deal_handoffs(
        read_deals(spark, data_dir), _read_clean_updates(spark, data_dir)
    )


def observed_stage_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize observed stage transitions and the time in stage before each."""
    return history.observed_stage_moves(_read_clean_updates(spark, data_dir))


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate win probability by product and open stage, for comparison with stage scores."""
    return history.stage_win_probability(_read_clean_updates(spark, data_dir))


def open_value_waterfall(
    spark: SparkSession, data_dir: str, first_month: date = FEED_START, months: int = 6
) -> DataFrame:
    """Report the open deal value created, reopened, repriced, won, lost or deleted each month."""
    return history.open_value_waterfall(
        read_deals(spark, data_dir),
        _read_clean_updates(spark, data_dir),
        first_month,
        months,
    )


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "opportunity_updates")


def _read_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.clean_updates(_read_change_feed(spark, data_dir))
