"""Micro-batch steps that merge updates into the ``deals`` table and keep its totals in sync.

Totals are maintained incrementally: the contributions of superseded rows are subtracted and those
of the new versions are added. Merging is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.operators import changes, funnel, reps
from dealwright.operators.cleaning import clean_opportunities
from dealwright.operators.enrichment import Dimensions, stage_transitions
from dealwright.primitives.frames import (
    merge_totals,
    estimate_size_bytes,
    join_null_safe,
    negate_totals,
)
from dealwright.sources.scratch import materialize
from dealwright.sources.warehouse import Change, Replace, Upsert, Warehouse

_DEAL_KEY = ["opportunity_id"]


@dataclass(frozen=True)
class DealTotals:
    """Definition of a table of additive aggregates over raw deals.

    ``sums`` aggregates deals by ``keys``, ``deal_count`` is a SQL expression for the number of
    deals in a group, and ``report`` adds any columns derived from the aggregates.
    """

    table: str
    keys: Sequence[str]
    sums: Callable[[DataFrame], DataFrame]
    deal_count: str
    report: Callable[[DataFrame], DataFrame] = lambda df: df


REP_TOTALS = DealTotals(
    "rep_totals",
    ["sales_agent"],
    lambda raw_deals: reps.rep_totals(clean_opportunities(raw_deals)),
    deal_count="deals_open + deals_won + deals_lost",
)


def funnel_mart(dimensions: Dimensions) -> DealTotals:
    """Define the funnel mart, which stores the report alongside its underlying aggregates."""

    def aggregate_funnel(raw_deals: DataFrame) -> DataFrame:
        # The funnel uses no age columns, so the as-of date is arbitrary.
        enriched = dimensions.enrich(
            clean_opportunities(raw_deals), as_of="engage_date"
        )
        return funnel.funnel_totals(
            funnel.filter_dated_deals(stage_transitions(enriched))
        )

    return DealTotals(
        "funnel_analysis",
        funnel.FUNNEL_KEYS,
        aggregate_funnel,
        deal_count="entered",
        report=lambda totals: funnel.funnel_report(totals, totals.columns),
    )


def initialize_from_export(
    warehouse: Warehouse, export: DataFrame, totals: DealTotals | None = None
) -> None:
    """Load the exported deals and their totals, unless the ``deals`` table already exists."""
    if "deals" in warehouse:
        return
    tables = {
        "deals": Replace(
            changes.to_versioned_export(export), _DEAL_KEY, estimate_size_bytes(export)
        )
    }
    if totals:
        tables[totals.table] = Replace(totals.report(totals.sums(export)), totals.keys)
    warehouse.commit(tables)


def merge_updates(warehouse: Warehouse, updates: DataFrame) -> dict[str, Change]:
    """Insert, update and delete deals."""
    latest_updates = materialize(changes.get_latest_updates(updates))
    existing_deals = warehouse.look_up("deals", latest_updates.select(*_DEAL_KEY))
    return {
        "deals": Upsert(
            changes.filter_newer_versions(latest_updates, existing_deals), _DEAL_KEY
        )
    }


def merge_and_correct(
    warehouse: Warehouse, updates: DataFrame, totals: DealTotals
) -> dict[str, Change]:
    """Merge updates as in :func:`merge_updates` and upsert totals for the affected groups only."""
    latest_updates = materialize(changes.get_latest_updates(updates))
    existing_deals = materialize(
        warehouse.look_up("deals", latest_updates.select(*_DEAL_KEY))
    )
    new_versions = materialize(
        changes.filter_newer_versions(latest_updates, existing_deals)
    )
    additions = totals.sums(changes.live_deals(new_versions))
    retractions = totals.sums(
        changes.live_deals(
            join_null_safe(existing_deals, new_versions, _DEAL_KEY, "semi")
        )
    )
    deltas = materialize(
        merge_totals(totals.keys, additions, negate_totals(retractions, totals.keys))
    )

    old_totals = warehouse.look_up(totals.table, deltas.select(*totals.keys))
    new_totals = totals.report(
        merge_totals(totals.keys, old_totals.select(*additions.columns), deltas)
    )
    new_totals = new_totals.withColumn("is_empty", F.expr(f"{totals.deal_count} = 0"))
    return {
        "deals": Upsert(new_versions, _DEAL_KEY),
        totals.table: Upsert(new_totals, totals.keys, removed="is_empty"),
    }
