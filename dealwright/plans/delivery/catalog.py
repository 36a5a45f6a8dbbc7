"""Publish the ten models to the catalog under names that are stable across builds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.operators.enrichment import stage_transitions
from dealwright.plans.crm import Crm
from dealwright.plans.marts.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from dealwright.plans.marts.models import MARTS, stage_marts
from dealwright.primitives.frames import union_all
from dealwright.sources.catalog_tables import point_table, point_view
from dealwright.sources.files import Folder
from dealwright.sources.warehouse import Commit, Replace, Warehouse

_CLEAN_MODELS = (
    "clean_opportunities",
    "clean_accounts",
    "clean_sales_teams",
    "clean_products",
)

# Views that map one-to-one to another model are stored as extra columns in that model's table.
_BACKING_TABLES = {"stage_transitions": "enrich_deals"}


def publish_models(crm: Crm, warehouse: Warehouse, namespace: str) -> None:
    """Build the models and register them in a namespace: marts as tables, the rest as views.

    The views read data stored with the marts, so they persist across sessions and stay consistent
    with the marts even if the export changes. The catalog is updated only after all ten models
    are written.
    """
    spark, views = warehouse.spark, crm.views()
    warehouse.publish(_stage_models(crm, warehouse))
    location = Folder(spark, f"{warehouse.root}/_namespace").uri()
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {to_sql_literal(location)}"
    )
    for model, description in MODEL_DESCRIPTIONS.items():
        (path,) = warehouse.locations(_BACKING_TABLES.get(model, model))
        register = point_table if model in MARTS else point_view
        df = warehouse.read(model) if model in MARTS else views[model]
        name, schema = f"{namespace}.{model}", df.schema
        register(
            spark,
            name,
            Folder(spark, path).uri(),
            schema,
            description,
            COLUMN_DESCRIPTIONS,
        )


def _stage_models(crm: Crm, warehouse: Warehouse) -> Commit:
    """Stage the clean models, enriched deals and marts, building each layer from earlier ones."""
    clean_commit = _stage_clean(crm, warehouse)
    (path,) = warehouse.locations("clean_opportunities", clean_commit)
    crm = replace(
        crm, deals=warehouse.read("clean_opportunities", clean_commit)
    ).joined_wide(path)

    transition_cols = crm.transitions.columns
    extra_cols = [name for name in crm.enriched.columns if name not in transition_cols]
    enriched_commit = warehouse.stage(
        {"enrich_deals": Replace(stage_transitions(crm.enriched, extra_cols))}
    )
    enriched_df = warehouse.read("enrich_deals", enriched_commit).select(
        *crm.enriched.columns
    )
    marts_commit = stage_marts(replace(crm, enriched=enriched_df), warehouse)

    view_tables = {name: clean_commit.tables[name] for name in _CLEAN_MODELS}
    view_tables["enrich_deals"] = enriched_commit.tables["enrich_deals"]
    return replace(marts_commit, tables={**marts_commit.tables, **view_tables})


def _stage_clean(crm: Crm, warehouse: Warehouse) -> Commit:
    """Stage the clean models, bucketing the deals to avoid rewriting them for their first join."""
    views = crm.views()
    layouts = {"clean_opportunities": crm.dimensions.first_buckets()}
    changes = {
        name: Replace(views[name], layout=layouts.get(name)) for name in _CLEAN_MODELS
    }
    return warehouse.stage(changes)


def describe_published_models(spark: SparkSession, namespace: str) -> DataFrame:
    """Look up each model in the session's catalog and return its type, size and descriptions."""

    def describe_model(model: str) -> DataFrame:
        name = f"{namespace}.{model}"
        table_info = spark.catalog.getTable(name)
        df = spark.table(name)
        described_cols = [
            column.name for column in df.schema if column.metadata.get("comment")
        ]
        stalled_expr = (
            "count_if(is_stalled)" if "is_stalled" in df.columns else "bigint(NULL)"
        )
        return df.select(
            *alias_columns(
                model=to_sql_literal(model),
                kind=to_sql_literal(
                    "view" if table_info.tableType == "VIEW" else "table"
                ),
                row_count="count(*)",
                column_count=to_sql_literal(len(df.columns)),
                stalled_rows=stalled_expr,
                description=to_sql_literal(table_info.description),
                described_columns=to_sql_literal(",".join(described_cols)),
            )
        )

    return union_all(map(describe_model, MODEL_DESCRIPTIONS))
