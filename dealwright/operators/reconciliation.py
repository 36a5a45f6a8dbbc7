"""Reconciliation of deals dropped or duplicated between the raw data and the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions import measures
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.operators.cleaning import clean_opportunities
from dealwright.primitives.frames import attach, union_all
from dealwright.sources.scratch import materialize

# The deal count and won revenue columns of each mart.
_MART_TOTALS = {
    "rep_performance": ("total_deals", "total_revenue"),
    "cohort_analysis": ("total_deals", "total_revenue"),
    "funnel_analysis": ("total_deals_entered", "total_revenue_won"),
}
RECONCILED_MARTS = tuple(_MART_TOTALS)


def orphan_references(
    deals: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign keys matching zero or multiple dimension rows, with deal count and won revenue.

    ``dimensions`` maps each join key column to its cleaned dimension table.
    """
    stack_args = ", ".join(f"{to_sql_literal(key)}, {key}" for key in dimensions)
    references = (
        deals.selectExpr(
            "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, name)"
        )
        .filter("name IS NOT NULL")
        .groupBy("dimension", "name")
        .agg(
            *alias_columns(
                deals=measures.DEALS, won_revenue=f"double({measures.WON_VALUE})"
            )
        )
    )
    return (
        references.join(
            _count_dimension_matches(dimensions), ["dimension", "name"], "left"
        )
        .filter("matches IS DISTINCT FROM 1")
        .selectExpr(
            "dimension",
            "name",
            "if(matches IS NULL, 'missing', 'repeated') AS problem",
            "coalesce(matches, 0) AS matches",
            "deals",
            "won_revenue",
        )
    )


def reconcile_marts(
    raw: DataFrame,
    dimensions: Mapping[str, DataFrame],
    enriched: DataFrame,
    marts: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute deal counts and won revenue at each step from the raw deals to the marts.

    Each line is computed independently so the totals can be cross-checked:
    ``raw - no_id + extra_matches`` must equal ``enriched`` and the rep mart, and the other marts
    must equal ``enriched - undated``.
    """
    # Cleaning drops deals with a null id, so fill it with an empty string to keep them counted.
    flagged = raw.selectExpr(
        "*", "opportunity_id IS NOT NULL AS has_id", "1L AS copies"
    )
    deals = clean_opportunities(
        flagged.fillna({"opportunity_id": ""}), carry=["has_id", "copies"]
    )
    duplicate_keys = materialize(
        _count_dimension_matches(dimensions).filter("matches > 1")
    )
    for key in dimensions:
        match_counts = duplicate_keys.filter(f"dimension = {to_sql_literal(key)}")
        deals = (
            attach(deals, match_counts.selectExpr(f"name AS {key}", "matches"), key)
            .withColumn("copies", F.expr("copies * coalesce(matches, 1)"))
            .drop("matches")
        )
    lines = [
        _aggregate_weighted_lines(
            deals,
            raw="1",
            no_id="int(NOT has_id)",
            extra_matches="if(has_id, copies - 1, 0)",
        ),
        _aggregate_weighted_lines(
            enriched, enriched="1", undated="int(engage_date IS NULL)"
        ),
    ]
    for name, (count_col, revenue_col) in _MART_TOTALS.items():
        revenue_expr = f"sum(CAST({revenue_col} AS DECIMAL(22, 2)))"
        lines.append(
            marts[name].selectExpr(
                *_build_line_exprs(name, f"sum({count_col})", revenue_expr)
            )
        )
    return union_all(lines)


def _count_dimension_matches(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    key_dfs = (
        df.selectExpr(f"{to_sql_literal(key)} AS dimension", f"{key} AS name")
        for key, df in dimensions.items()
    )
    return (
        union_all(key_dfs)
        .groupBy("dimension", "name")
        .agg(*alias_columns(matches="count(*)"))
    )


def _aggregate_weighted_lines(deals: DataFrame, **weights: str) -> DataFrame:
    """Compute a weighted deal count and won revenue for each weight expression in a single pass."""
    line_exprs = (
        _build_line_exprs(
            name, f"sum({weight})", f"sum(if(is_won, close_value, 0) * {weight})"
        )
        for name, weight in weights.items()
    )
    structs = ", ".join(f"struct({', '.join(exprs)})" for exprs in line_exprs)
    return deals.selectExpr(f"array({structs}) AS lines").selectExpr("inline(lines)")


def _build_line_exprs(name: str, count_expr: str, revenue_expr: str) -> list[str]:
    return [
        f"{to_sql_literal(name)} AS line_name",
        f"coalesce({count_expr}, 0) AS deals",
        f"double(coalesce({revenue_expr}, 0)) AS won_revenue",
    ]
