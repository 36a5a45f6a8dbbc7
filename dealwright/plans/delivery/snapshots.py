"""Snapshots of open deal scores, one per run date.

Each snapshot is a separate table with no dependency on other runs, so any date can be rerun or
backfilled without affecting the rest.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions import scores
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.operators.changes import apply_updates
from dealwright.operators.cleaning import clean_opportunities
from dealwright.operators.enrichment import aged
from dealwright.operators.scoring import (
    SEGMENT_KEYS,
    historical_win_rates,
    score_open_deals,
)
from dealwright.plans.crm import Crm, read_dimensions
from dealwright.primitives.frames import union_all
from dealwright.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    scratch_scope,
)
from dealwright.sources.tables import read_table
from dealwright.sources.warehouse import Replace, Warehouse

_SNAPSHOT_TABLE_PREFIX = "deal_scores_"
_VALIDITY_COLUMNS = ("since", "until")
_SCORING_INPUT_COLUMNS = (
    "deal_stage",
    "engage_date",
    "is_closed",
    "revenue_tier",
    *SEGMENT_KEYS,
)


def list_run_dates(warehouse: Warehouse) -> list[date]:
    """Return the run dates of the stored snapshots in ascending order."""
    names = (
        name
        for name in warehouse.current.tables
        if name.startswith(_SNAPSHOT_TABLE_PREFIX)
    )
    return sorted(
        date.fromisoformat(name.removeprefix(_SNAPSHOT_TABLE_PREFIX)) for name in names
    )


def record_scores(
    data_dir: str, warehouse: Warehouse, run_dates: Sequence[date] | None = None
) -> None:
    """Store each open deal's highest point-in-time score for each run date (default: today).

    Each deal version is joined to its dimensions once, regardless of how many run dates it spans.
    """
    spark, run_dates = warehouse.spark, sorted(set(run_dates or [date.today()]))

    def build_snapshot(run_index: int, run_date: date) -> Replace:
        deals_as_of = aged(
            open_deals.filter(f"since <= {run_index} AND {run_index} < until"), run_date
        )
        max_scores = (
            score_open_deals(deals_as_of, win_rates.filter(f"run = {run_index}"))
            .groupBy("opportunity_id")
            .agg(
                *alias_columns(
                    deal_score="max(deal_score)", is_stalled="bool_or(is_stalled)"
                )
            )
        )
        snapshot = max_scores.select(
            "*",
            *alias_columns(
                deal_tier=scores.deal_tier(), run_date=to_sql_literal(run_date)
            ),
        )
        return Replace(snapshot)

    with scratch_scope(spark):
        read = partial(read_table, spark, data_dir)
        raw_deals = apply_updates(
            read("opportunities"), read("opportunity_updates"), received_by=run_dates
        )
        deals = materialize(
            clean_opportunities(raw_deals, carry=_VALIDITY_COLUMNS),
            codec=HIGH_COMPRESSION_CODEC,
        )
        versions = Crm.from_clean(
            deals, read_dimensions(spark, data_dir), run_dates[-1]
        ).enriched
        deals_by_run = versions.withColumn(
            "run", F.expr("explode(sequence(since, until - 1))")
        )
        win_rates = materialize(historical_win_rates(deals_by_run, "run"))
        open_deals = materialize(
            versions.filter("NOT is_closed").select(
                "opportunity_id", *_VALIDITY_COLUMNS, *_SCORING_INPUT_COLUMNS
            )
        )
        warehouse.commit(
            {
                f"{_SNAPSHOT_TABLE_PREFIX}{run_date}": partial(
                    build_snapshot, i, run_date
                )
                for i, run_date in enumerate(run_dates)
            }
        )


def score_history(warehouse: Warehouse) -> DataFrame:
    """Return all snapshots with each deal's previous-run tier and consecutive Cold run count."""
    snapshots = union_all(
        warehouse.read(f"{_SNAPSHOT_TABLE_PREFIX}{run_date}").withColumn(
            "run", F.lit(run_index)
        )
        for run_index, run_date in enumerate(list_run_dates(warehouse))
    )
    # Each deal has at most one row per run, so window partitions stay small.
    deal_window = Window.partitionBy("opportunity_id").orderBy("run")
    is_consecutive = F.lag("run").over(deal_window) == F.col("run") - 1
    cold_since = F.expr("max(if(previous_tier <=> 'Cold', NULL, run))").over(
        deal_window
    )
    cold_runs = F.when(
        F.col("deal_tier") == "Cold", F.col("run") - cold_since + 1
    ).otherwise(0)
    previous_tier = F.when(is_consecutive, F.lag("deal_tier").over(deal_window))
    return snapshots.withColumn("previous_tier", previous_tier).select(
        "run_date",
        "opportunity_id",
        "deal_score",
        "deal_tier",
        "is_stalled",
        "previous_tier",
        cold_runs.alias("cold_runs"),
    )
