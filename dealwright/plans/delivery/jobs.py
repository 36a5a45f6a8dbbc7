"""Jobs that deliver the marts and track changes between runs."""

from collections.abc import Callable
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dealwright.functions.dates import month_ends
from dealwright.plans.crm import Crm, read_crm, read_updated_crm
from dealwright.plans.delivery import snapshots
from dealwright.plans.delivery.builds import diff_builds
from dealwright.plans.delivery.catalog import publish_models, describe_published_models
from dealwright.plans.delivery.extracts import write_extracts
from dealwright.plans.marts.models import compute_marts, stage_marts, read_stored_marts
from dealwright.primitives.concurrency import run_in_parallel
from dealwright.settings import EXPORT_DATE, FEED_END
from dealwright.sources.scratch import materialize, new_scratch_path
from dealwright.sources.warehouse import Warehouse


def publish_model_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    as_of: date = FEED_END,
) -> DataFrame:
    """Publish the export's ten models to the catalog, then republish with deal updates applied.

    Returns a summary of the models as seen from a new session. Generates a unique namespace if
    none is given.
    """
    warehouse = Warehouse(spark, output_dir)
    namespace = namespace or f"crm_{uuid4().hex}"
    publish_models(read_crm(spark, data_dir), warehouse, namespace)
    publish_models(
        read_updated_crm(spark, data_dir, as_of, store=False), warehouse, namespace
    )
    return materialize(describe_published_models(spark.newSession(), namespace), spark)


def export_dashboard_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Export the four marts as verified CSV, in one folder per mart, and return the manifest."""
    warehouse = Warehouse(spark)
    crm = read_crm(spark, data_dir, as_of).joined_for_marts()
    marts = read_stored_marts(warehouse, stage_marts(crm, warehouse))
    return write_extracts(spark, marts, str(output_dir or new_scratch_path(spark)))


def diff_mart_builds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = FEED_END,
) -> DataFrame:
    """Count the keys and values in each mart that the change feed would add, remove or update."""

    def build(read_fn: Callable[..., Crm]) -> dict[str, DataFrame]:
        return compute_marts(read_fn(spark, data_dir, as_of).joined_for_marts())

    builds = {"old": partial(build, read_crm), "new": partial(build, read_updated_crm)}
    return diff_builds(
        **run_in_parallel(spark, builds), warehouse=Warehouse(spark, output_dir)
    )


def score_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = FEED_END,
) -> DataFrame:
    """Score open deals for ``as_of``, backfill missing month ends and return the full history."""
    warehouse = Warehouse(spark, output_dir, owner="score_snapshot_history")
    missing_dates = set(month_ends(EXPORT_DATE, as_of)) - set(
        snapshots.list_run_dates(warehouse)
    )
    snapshots.record_scores(data_dir, warehouse, sorted({*missing_dates, as_of}))
    return snapshots.score_history(warehouse)
