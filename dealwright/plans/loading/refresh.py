"""Full refresh: load a CSV export, build the models and run the data quality checks.

Raw tables are stored under ``<output_dir>/raw`` and marts under ``<output_dir>/marts``. Each phase
reads the previous phase's stored output and publishes its tables atomically, so phases can run
independently and an interrupted refresh is safe to rerun.
"""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.operators.checks import quality_report
from dealwright.operators.profiling import profile_columns
from dealwright.plans.crm import Crm
from dealwright.plans.delivery.catalog import publish_models
from dealwright.plans.marts.models import (
    CHECKED_ENRICHED_COLUMNS,
    CHECKS,
    replace_marts,
    read_stored_marts,
    summarize_marts,
)
from dealwright.primitives.frames import union_all
from dealwright.sources.csv_files import read_inferred_csv, read_typed_csv
from dealwright.sources.schemas import CORE_TABLES
from dealwright.sources.scratch import scratch_scope
from dealwright.sources.warehouse import Replace, Warehouse

RAW_TABLES = (*CORE_TABLES, "data_dictionary")


def full_refresh(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    as_of: date | None = None,
    file_names: Mapping[str, str] | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run all three phases; return row counts per table and mart, and failure counts per model.

    ``as_of`` defaults to today. Failed checks are reported but do not abort or roll back the run.
    """
    raw_tables = _store_raw_tables(spark, export_dir, output_dir, file_names)
    with scratch_scope(spark):
        enriched_df = _store_models(
            spark, output_dir, as_of, namespace, CHECKED_ENRICHED_COLUMNS
        )
        report = run_checks(spark, output_dir, enriched_df)
    mart_summary = summarize_marts(
        read_stored_marts(_open_marts_warehouse(spark, output_dir))
    )
    failures = report.groupBy("relation").agg(*alias_columns(n="sum(failures)"))
    return union_all(
        [
            *(
                _build_phase_report(df, "load", to_sql_literal(name), "count(*)")
                for name, df in raw_tables.items()
            ),
            _build_phase_report(mart_summary, "build", "mart", "row_count"),
            _build_phase_report(
                failures, "test", "relation", "n", status="if(n > 0, 'failed', 'ok')"
            ),
        ]
    )


def load_raw_tables(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the five raw tables from the export and return a profile of each stored column.

    Each table is read from ``<table>.csv`` (a file or folder) unless overridden in ``file_names``.
    A header or type mismatch fails the load and leaves the existing tables unchanged.
    """
    return profile_columns(
        _store_raw_tables(spark, export_dir, output_dir, file_names)
    ).select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        "distinct_count",
        "text_length",
    )


def build_models(
    spark: SparkSession,
    output_dir: str,
    as_of: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Build the models from the stored raw tables, overwrite the marts and return their totals.

    With a namespace, all ten are persisted in the catalog. Otherwise the views are temporary.
    """
    with scratch_scope(spark):
        _store_models(spark, output_dir, as_of, namespace)
    return summarize_marts(read_stored_marts(_open_marts_warehouse(spark, output_dir)))


def load_built_models(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Return the stored marts and the views over the raw tables, using the marts' as-of date."""
    warehouse = _open_marts_warehouse(spark, output_dir)
    marts = read_stored_marts(warehouse)
    as_of = date.fromisoformat(warehouse.current.marks["as_of"])
    return {
        **Crm.from_raw(_open_raw_warehouse(spark, output_dir).read, as_of).views(),
        **marts,
    }


def run_checks(
    spark: SparkSession, output_dir: str, enriched_df: DataFrame | None = None
) -> DataFrame:
    """Validate the views and stored marts, then store and return the ``quality_report`` table.

    Pass the ``enriched_df`` that the marts were just built from to avoid repeating its joins.
    """
    models = load_built_models(spark, output_dir)
    if enriched_df is not None:
        models["enrich_deals"] = enriched_df
    return _open_marts_warehouse(spark, output_dir).store(
        "quality_report", quality_report(models, CHECKS)
    )


def _store_models(
    spark: SparkSession,
    output_dir: str,
    as_of: date | None,
    namespace: str | None,
    keep_cols: Collection[str] = (),
) -> DataFrame:
    """Build from the stored raw tables; return enriched deals with ``keep_cols`` fully populated."""
    crm = Crm.from_raw(
        _open_raw_warehouse(spark, output_dir).read, as_of or date.today()
    )
    warehouse = _open_marts_warehouse(spark, output_dir)
    if not namespace:
        return replace_marts(crm, warehouse, keep_cols)
    publish_models(crm, warehouse, namespace)
    return spark.table(f"{namespace}.enrich_deals")


def _store_raw_tables(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    file_names: Mapping[str, str] | None,
) -> dict[str, DataFrame]:
    def load_table(table: str) -> Replace:
        path = f"{export_dir}/{(file_names or {}).get(table, f'{table}.csv')}"
        if table in CORE_TABLES:
            return Replace(read_typed_csv(spark, path, table))
        return Replace(read_inferred_csv(spark, path))

    warehouse = _open_raw_warehouse(spark, output_dir)
    with scratch_scope(spark):
        warehouse.commit({table: partial(load_table, table) for table in RAW_TABLES})
    return {table: warehouse.read(table) for table in RAW_TABLES}


def _build_phase_report(
    df: DataFrame, phase: str, name_expr: str, count_expr: str, status: str = "'ok'"
) -> DataFrame:
    return df.select(
        *alias_columns(
            phase=to_sql_literal(phase),
            name=name_expr,
            row_count=count_expr,
            status=status,
        )
    )


def _open_raw_warehouse(spark: SparkSession, output_dir: str) -> Warehouse:
    return Warehouse(spark, f"{output_dir}/raw")


def _open_marts_warehouse(spark: SparkSession, output_dir: str) -> Warehouse:
    return Warehouse(spark, f"{output_dir}/marts")
