"""Jobs that detect and diagnose data quality issues."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.functions.expressions import map_with_default
from dealwright.operators import checks, profiling, quarantine, reconciliation
from dealwright.plans.crm import Crm, read_crm, read_deals, read_dimensions
from dealwright.plans.marts import models
from dealwright.plans.marts.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from dealwright.settings import EXPORT_DATE
from dealwright.sources.schemas import CORE_TABLES
from dealwright.sources.scratch import scratch_scope
from dealwright.sources.tables import read_table
from dealwright.sources.warehouse import Replace, Warehouse

REQUIRED_DEAL_COLUMNS = (
    "sales_agent",
    "product",
    "account",
    "deal_stage",
    "engage_date",
)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXPORT_DATE,
    marts_dir: str | None = None,
) -> DataFrame:
    """Count failures for each of the 25 checks on the ten models.

    Marts are read from ``marts_dir`` if provided, and computed otherwise.
    """
    crm = read_crm(spark, data_dir, as_of)
    if marts_dir:
        relations = {
            **crm.views(),
            **models.read_stored_marts(Warehouse(spark, marts_dir)),
        }
    else:
        joined_crm = crm.joined_for_marts(keep=models.CHECKED_ENRICHED_COLUMNS)
        relations = _get_relations_for_checks(joined_crm, models.CHECKS)
    return checks.quality_report(relations, models.CHECKS)


def check_not_null(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = REQUIRED_DEAL_COLUMNS
) -> DataFrame:
    """Return one row per deal and null required column, for the deal's owner to correct."""
    return checks.check_not_null(read_deals(spark, data_dir), *columns)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each model, with their row counts."""
    relations = _get_relations_for_checks(
        read_crm(spark, data_dir), models.UNIQUE_CHECKS
    )
    return checks.find_failing_values(relations, models.UNIQUE_CHECKS)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stages and tiers outside the accepted values, with their row counts."""
    relations = _get_relations_for_checks(
        read_crm(spark, data_dir), models.ACCEPTED_VALUE_CHECKS
    )
    return checks.find_failing_values(relations, models.ACCEPTED_VALUE_CHECKS)


def check_won_value_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won deals whose value is zero, negative or null."""
    return checks.check_won_value_positive(read_deals(spark, data_dir))


def quarantine_bad_deals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw deals, write ``trusted_deals`` and ``quarantined_deals``, and return both."""
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        validated_df = quarantine.screen_deals(
            read_table(spark, data_dir, "opportunities")
        )
        warehouse.commit(
            {
                "trusted_deals": Replace(quarantine.accepted(validated_df)),
                "quarantined_deals": Replace(quarantine.filter_rejected(validated_df)),
            }
        )
    return warehouse.read("trusted_deals").union(warehouse.read("quarantined_deals"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rep, account and product keys on deals with missing or duplicate dimension rows."""
    dimensions = read_dimensions(spark, data_dir).by_key()
    return reconciliation.orphan_references(read_deals(spark, data_dir), dimensions)


def reconcile_marts(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Reconcile deal counts and won revenue between the raw export and the stored marts.

    Marts are read from ``marts_dir`` if provided, and built otherwise.
    """
    crm = read_crm(spark, data_dir)
    warehouse = Warehouse(spark, marts_dir)
    if not marts_dir:
        crm = crm.joined_for_marts()
        warehouse.publish(
            models.stage_marts(crm, warehouse, reconciliation.RECONCILED_MARTS)
        )
    return reconciliation.reconcile_marts(
        read_table(spark, data_dir, "opportunities"),
        crm.dimensions.by_key(),
        crm.enriched,
        {name: warehouse.read(name) for name in reconciliation.RECONCILED_MARTS},
    )


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns for missing values, skew, padding and data dictionary coverage."""
    profile = profiling.profile_columns(
        {table: read_table(spark, data_dir, table) for table in CORE_TABLES}
    )
    data_dictionary = read_table(spark, data_dir, "data_dictionary")
    return profiling.flag_documented(
        profile.drop("data_type", "text_length"), data_dictionary
    )


def describe_models(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Catalog the ten models' columns with their types, missing values, checks and descriptions."""
    crm = read_crm(spark, data_dir, as_of).joined_once(all_columns=True)
    relations = {**crm.views(), **models.compute_marts(crm)}
    return profiling.describe_relations(relations, models.CHECKS).withColumns(
        {
            "model_description": map_with_default("relation", MODEL_DESCRIPTIONS, None),
            "description": map_with_default("column_name", COLUMN_DESCRIPTIONS, None),
        }
    )


def _get_relations_for_checks(
    crm: Crm, selected_checks: Sequence[checks.Check]
) -> dict[str, DataFrame]:
    """Return all views plus the marts referenced by the given checks."""
    mart_names = sorted(
        {check.relation for check in selected_checks} & set(models.MARTS)
    )
    return {**crm.views(), **models.compute_marts(crm, mart_names)}
