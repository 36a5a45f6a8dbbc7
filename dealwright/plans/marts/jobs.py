"""Jobs that build and store the marts. Each overwrites the previous output in ``output_dir``."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.operators import cohorts, quarantine, scoring
from dealwright.operators.checks import Check, quality_report
from dealwright.operators.cleaning import clean_opportunities
from dealwright.operators.enrichment import Dimensions
from dealwright.plans.crm import Crm, read_crm, read_dimensions
from dealwright.plans.marts.models import (
    CHECKS,
    replace_marts,
    stage_marts,
    read_stored_marts,
    summarize_marts,
)
from dealwright.primitives.concurrency import run_in_parallel
from dealwright.settings import EXPORT_DATE
from dealwright.sources.scratch import scratch_scope
from dealwright.sources.tables import read_table
from dealwright.sources.warehouse import Replace, Warehouse


class DataQualityError(Exception):
    """Raised when failed data quality checks prevent the new marts from being published."""


def funnel_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the funnel mart: conversion, velocity and drop-off.

    Metrics are grouped by month, size tier, series and office.
    """
    return _store_mart("funnel_analysis", read_crm(spark, data_dir), output_dir)


def rep_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Build the rep mart: sales results, tenure, and raw and territory-adjusted ranks."""
    return _store_mart("rep_performance", read_crm(spark, data_dir, as_of), output_dir)


def deal_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Build the scoring mart: open deals tiered Hot, Warm or Cold, highest score first."""
    crm = read_crm(spark, data_dir, as_of)
    return scoring.sort_by_score(_store_mart("deal_scoring", crm, output_dir))


def cohort_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Build the cohort mart: results and maturity by month, segment and rep tenure, oldest first."""
    crm = read_crm(spark, data_dir, as_of)
    return cohorts.sort_cohorts(_store_mart("cohort_analysis", crm, output_dir))


def build_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Register the six views, store all four marts atomically and return their control totals."""
    return write_marts(read_crm(spark, data_dir, as_of), Warehouse(spark, output_dir))


def write_marts(crm: Crm, warehouse: Warehouse) -> DataFrame:
    """Write the marts like :func:`build_marts`, using CRM data from any source."""
    with scratch_scope(warehouse.spark):
        replace_marts(crm, warehouse)
    return summarize_marts(read_stored_marts(warehouse))


def publish_checked_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
    checks: Sequence[Check] = CHECKS,
) -> DataFrame:
    """Build the marts from valid rows and publish them only if every check passes.

    The inputs are first split into ``trusted_<table>`` and ``quarantined_<table>``. If a check
    fails, the job raises :class:`DataQualityError` and the previous marts remain published.
    """
    warehouse = Warehouse(spark, output_dir)
    trusted = _quarantine_inputs(spark, data_dir, warehouse)
    dimensions = Dimensions(
        trusted["sales_teams"], trusted["accounts"], trusted["products"]
    )
    crm = Crm.from_clean(
        clean_opportunities(trusted["deals"]), dimensions, as_of
    ).joined_once()

    staged = stage_marts(crm, warehouse)
    report = quality_report(
        {**crm.views(), **read_stored_marts(warehouse, staged)}, checks
    ).collect()
    failed_checks = [
        f"{row.relation}.{row.column_name} {row.check_name}"
        for row in report
        if not row.passed
    ]
    if failed_checks:
        raise DataQualityError(", ".join(failed_checks))
    warehouse.publish(staged)
    return summarize_marts(read_stored_marts(warehouse)).withColumn(
        "checks_passed", F.lit(len(report))
    )


def _quarantine_inputs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Write each input's valid and rejected rows to separate tables and return the valid rows."""
    raw_deals = read_table(spark, data_dir, "opportunities")
    dimensions = read_dimensions(spark, data_dir)
    validated = run_in_parallel(
        spark,
        {
            "deals": partial(quarantine.screen_deals, raw_deals, require_owner=True),
            "sales_teams": partial(
                quarantine.screen_dimension, dimensions.teams, "sales_agent"
            ),
            "accounts": partial(
                quarantine.screen_dimension, dimensions.accounts, "account"
            ),
            "products": partial(
                quarantine.screen_dimension, dimensions.products, "product"
            ),
        },
    )
    changes = {}
    for name, df in validated.items():
        changes[f"trusted_{name}"] = Replace(quarantine.accepted(df))
        changes[f"quarantined_{name}"] = Replace(quarantine.filter_rejected(df))
    warehouse.commit(changes)
    return {
        name: warehouse.read(f"trusted_{name}").drop("copies", "verdict")
        for name in validated
    }


def _store_mart(name: str, crm: Crm, output_dir: str | None) -> DataFrame:
    warehouse = Warehouse(crm.deals.sparkSession, output_dir)
    warehouse.publish(stage_marts(crm, warehouse, [name]))
    return warehouse.read(name)
