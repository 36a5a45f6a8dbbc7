"""Streaming jobs. Each maintains tables in its own ``output_dir`` and returns the main table.

When restarted with the same ``output_dir``, a job resumes and reads only unprocessed files. Results
do not depend on file order, micro-batch boundaries or restarts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.operators import reps, scoring
from dealwright.operators.funnel import FUNNEL_KEYS
from dealwright.plans.crm import read_accounts, read_crm, read_dimensions
from dealwright.sources.scratch import materialize
from dealwright.sources.tables import read_table, stream_table
from dealwright.sources.warehouse import Warehouse
from dealwright.streaming import deals, merging, totals
from dealwright.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_enrich_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate, clean and enrich updates as they arrive."""
    warehouse = Warehouse(spark, output_dir, owner="stream_enrich_updates")
    batch_fn = partial(
        deals.append_enriched, dimensions=read_dimensions(spark, data_dir)
    )
    run_stream(
        _stream_change_feed(spark, data_dir, trigger),
        warehouse,
        deals.with_deduplicated_updates(batch_fn),
        trigger,
    )
    return warehouse.read("enriched_updates")


def stream_current_deals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest cleaned state of each deal in the change feed, excluding deleted ones."""
    warehouse = Warehouse(spark, output_dir, owner="stream_current_deals")
    states = deals.aggregate_latest_states(
        _stream_change_feed(spark, data_dir, trigger)
    )
    run_stream(states, warehouse, deals.store_states, trigger, output_mode="update")
    return warehouse.read("current_deals")


def stream_deal_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score each open deal whenever it changes, using win rates from the latest export."""
    warehouse = Warehouse(spark, output_dir, owner="stream_deal_scores")
    crm = read_crm(spark, data_dir)
    win_rates = materialize(scoring.historical_win_rates(crm.enriched))
    batch_fn = partial(deals.append_scores, dimensions=crm.dimensions, rates=win_rates)
    run_stream(
        _stream_change_feed(spark, data_dir, trigger),
        warehouse,
        deals.with_deduplicated_updates(batch_fn),
        trigger,
    )
    return warehouse.read("update_scores")


def stream_stalled_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert when an open deal's age exceeds 30 days, even if it receives no updates."""
    warehouse = Warehouse(spark, output_dir, owner="stream_stalled_alerts")
    run_stream(
        _stream_change_feed(spark, data_dir, trigger),
        warehouse,
        deals.watch_stalls,
        trigger,
    )
    return warehouse.read("stalled_alerts")


def stream_engage_to_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track sales velocity as hours from engagement to close, for deals closed within 90 days."""
    warehouse = Warehouse(spark, output_dir, owner="stream_engage_to_close")
    batch_fn = deals.with_deduplicated_updates(deals.pair_closes)
    run_stream(
        _stream_change_feed(spark, data_dir, trigger), warehouse, batch_fn, trigger
    )
    return warehouse.read("engage_to_close")


def stream_funnel_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update funnel counts incrementally as new deal export files arrive."""
    warehouse = Warehouse(spark, output_dir, owner="stream_funnel_counts")
    exports = stream_table(spark, data_dir, "opportunities", trigger.files_per_batch)
    mart = merging.funnel_mart(read_dimensions(spark, data_dir))
    run_stream(
        exports, warehouse, partial(totals.count_new_deals, totals=mart), trigger
    )
    return warehouse.read(mart.table).select(
        *FUNNEL_KEYS,
        "total_deals_entered",
        "deals_engaging",
        "deals_won",
        "deals_lost",
        "overall_win_rate_pct",
        "total_revenue_won",
    )


def stream_rep_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Rank reps by revenue, retracting it when a won deal is corrected, reassigned or deleted."""
    warehouse = Warehouse(spark, output_dir, owner="stream_rep_leaderboard")
    export = read_table(spark, data_dir, "opportunities")
    merging.initialize_from_export(warehouse, export, merging.REP_TOTALS)
    batch_fn = partial(merging.merge_and_correct, totals=merging.REP_TOTALS)
    run_stream(
        _stream_change_feed(spark, data_dir, trigger), warehouse, batch_fn, trigger
    )
    return reps.leaderboard(materialize(warehouse.read(merging.REP_TOTALS.table)))


def stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count updates, wins and losses per product in sliding 7-day windows, excluding late data."""
    warehouse = Warehouse(spark, output_dir, owner="stream_weekly_activity")
    batch_fn = deals.with_deduplicated_updates(totals.count_weekly_activity)
    run_stream(
        _stream_change_feed(spark, data_dir, trigger), warehouse, batch_fn, trigger
    )
    return warehouse.read("weekly_activity").withColumn(
        "won_value", F.expr("double(won_value)")
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count the feed's missing IDs, late rows and invalid stages and values per arrival date."""
    warehouse = Warehouse(spark, output_dir, owner="stream_quality_monitor")
    batch_fn = partial(totals.count_faults, accounts=read_accounts(spark, data_dir))
    run_stream(
        _stream_change_feed(spark, data_dir, trigger), warehouse, batch_fn, trigger
    )
    return warehouse.read("feed_quality")


def _stream_change_feed(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig
) -> DataFrame:
    return stream_table(spark, data_dir, "opportunity_updates", trigger.files_per_batch)
