"""Mart definitions, build helpers and the data quality checks for all ten models."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from dealwright.functions.expressions import to_sql_literal
from dealwright.functions.rules import SIZE_TIERS, STAGES
from dealwright.functions.scores import DEAL_TIERS
from dealwright.operators import cohorts, funnel, reps, scoring
from dealwright.operators.checks import (
    Check,
    accepted_values,
    not_null,
    unique,
    won_value_positive,
)
from dealwright.plans.crm import Crm
from dealwright.primitives.concurrency import run_in_parallel
from dealwright.primitives.frames import union_all
from dealwright.sources.scratch import scratch_scope
from dealwright.sources.warehouse import Commit, Replace, Warehouse


@dataclass(frozen=True)
class Mart:
    """A mart's build function, key, and the expressions summed for deal count and control total."""

    build: Callable[[Crm], DataFrame]
    key: tuple[str, ...]
    deals: str
    control: str


MARTS = {
    "funnel_analysis": Mart(
        lambda crm: funnel.funnel_analysis(crm.transitions),
        key=funnel.FUNNEL_KEYS,
        deals="total_deals_entered",
        control="total_revenue_won",
    ),
    "rep_performance": Mart(
        lambda crm: reps.rep_performance(crm.enriched, crm.as_of),
        key=reps.REP_KEYS,
        deals="total_deals",
        control="total_revenue",
    ),
    "deal_scoring": Mart(
        lambda crm: scoring.deal_scoring(crm.enriched),
        key=("opportunity_id",),
        deals="1",
        control="deal_score",
    ),
    "cohort_analysis": Mart(
        lambda crm: cohorts.cohort_analysis(
            crm.enriched,
            reps.rep_tenure(crm.deals, crm.as_of),
            crm.dimensions.buckets.get("sales_agent"),
        ),
        key=cohorts.COHORT_KEYS,
        deals="total_deals",
        control="total_revenue",
    ),
}

_PRIMARY_KEYS = {
    "clean_opportunities": "opportunity_id",
    "clean_sales_teams": "sales_agent",
    "clean_products": "product",
    "enrich_deals": "opportunity_id",
    "stage_transitions": "opportunity_id",
    "rep_performance": "sales_agent",
    "deal_scoring": "opportunity_id",
}
# Relations that map one-to-one to a source relation and share its key.
_KEY_CHECK_SOURCES = {"stage_transitions": "enrich_deals"}


def _build_key_checks(check_factory: Callable[[str, str], Check]) -> tuple[Check, ...]:
    return tuple(
        replace(check_factory(relation, key), source=_KEY_CHECK_SOURCES.get(relation))
        for relation, key in _PRIMARY_KEYS.items()
    )


UNIQUE_CHECKS = _build_key_checks(unique)
ACCEPTED_VALUE_CHECKS = (
    accepted_values("clean_opportunities", "deal_stage", STAGES),
    accepted_values("clean_accounts", "account_size_tier", SIZE_TIERS),
    accepted_values("deal_scoring", "deal_tier", DEAL_TIERS),
)
CHECKS = (
    *UNIQUE_CHECKS,
    *ACCEPTED_VALUE_CHECKS,
    *_build_key_checks(not_null),
    not_null("clean_opportunities", "close_value"),
    not_null("clean_opportunities", "is_won"),
    not_null("clean_opportunities", "is_closed"),
    not_null("clean_accounts", "account"),
    not_null("enrich_deals", "is_stalled"),
    not_null("funnel_analysis", "engage_cohort_month"),
    not_null("cohort_analysis", "engage_cohort_month"),
    won_value_positive("clean_opportunities"),
)
CHECKED_ENRICHED_COLUMNS = frozenset(
    check.column for check in CHECKS if check.at_source().relation == "enrich_deals"
)


def compute_marts(crm: Crm, names: Iterable[str] = MARTS) -> dict[str, DataFrame]:
    """Build the named marts without storing them. Their intermediate steps run in parallel."""
    builds = {name: partial(MARTS[name].build, crm) for name in names}
    return run_in_parallel(crm.deals.sparkSession, builds)


def stage_marts(crm: Crm, warehouse: Warehouse, names: Iterable[str] = MARTS) -> Commit:
    """Stage the named marts; they replace the previous versions once the commit is published.

    Scratch tables created while building the marts are released afterwards.
    """

    def build_mart(name: str) -> Replace:
        return Replace(MARTS[name].build(crm))

    changes = {name: partial(build_mart, name) for name in names}
    with scratch_scope(warehouse.spark):
        return warehouse.stage(changes, {"as_of": crm.as_of.isoformat()})


def replace_marts(
    crm: Crm, warehouse: Warehouse, keep_cols: Collection[str] = ()
) -> DataFrame:
    """Register the views, publish all four marts and return the enriched deals used to build them.

    The result has ``keep_cols`` fully populated and is valid until the current scratch scope exits.
    """
    crm.register_views()
    joined_crm = crm.joined_for_marts(keep_cols)
    warehouse.publish(stage_marts(joined_crm, warehouse))
    return joined_crm.enriched


def read_stored_marts(
    warehouse: Warehouse, commit: Commit | None = None
) -> dict[str, DataFrame]:
    """Read the four published marts, or their staged versions if ``commit`` is given."""
    return {name: warehouse.read(name, commit) for name in MARTS}


def summarize_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count, deal count and an exact control total for comparing builds."""
    return union_all(
        df.selectExpr(
            f"{to_sql_literal(name)} AS mart",
            "count(*) AS row_count",
            f"coalesce(sum({MARTS[name].deals}), 0) AS deal_count",
            f"double(coalesce(sum(CAST({MARTS[name].control} AS DECIMAL(22, 2))), 0))"
            " AS control_total",
        )
        for name, df in marts.items()
    )
