"""Row validation that separates accepted rows from those quarantined for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import to_sql_literal, to_sql_list, alias_columns
from dealwright.functions.rules import CLOSED_STAGES, STAGES
from dealwright.primitives.frames import (
    attach,
    fits_broadcast,
    semi_join_null_safe,
    anti_join_null_safe,
)
from dealwright.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

ACCEPTED = "accepted"

# Rejection rules for raw deals, evaluated in order. The first match sets the verdict.
_DEAL_REJECTION_RULES = {
    "no_id": "opportunity_id IS NULL",
    "conflicting_id": "conflicting",
    "bad_stage": f"deal_stage IS NULL OR deal_stage NOT IN ({to_sql_list(STAGES)})",
    "bad_value": "isnan(close_value) OR abs(close_value) > 9999999999.99D"
    " OR (deal_stage = 'Won' AND coalesce(close_value, 0) < 0.01D)",
    "bad_dates": f"deal_stage IN ({to_sql_list(CLOSED_STAGES)})"
    " AND (close_date >= engage_date) IS NOT TRUE",
}


def screen_deals(raw: DataFrame, require_owner: bool = False) -> DataFrame:
    """Deduplicate raw deals and add a ``copies`` count and ``verdict``, leaving values unchanged.

    With ``require_owner``, an otherwise valid deal that has no rep is rejected as ``no_owner``.
    """
    rules = _DEAL_REJECTION_RULES | (
        {"no_owner": "sales_agent IS NULL"} if require_owner else {}
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {to_sql_literal(reason)}"
        for reason, condition in rules.items()
    )
    return (
        _deduplicate_and_flag_conflicts(raw, "opportunity_id")
        .withColumn(
            "verdict",
            F.expr(f"CASE {when_clauses} ELSE {to_sql_literal(ACCEPTED)} END"),
        )
        .drop("conflicting")
    )


def screen_dimension(clean: DataFrame, key: str) -> DataFrame:
    """Deduplicate dimension rows and add a ``copies`` count and ``verdict``.

    Conflicting rows for the same key are all rejected, since the correct one cannot be determined.
    """
    return (
        _deduplicate_and_flag_conflicts(clean, key)
        .withColumn(
            "verdict",
            F.expr(f"if(conflicting, 'conflicting_name', {to_sql_literal(ACCEPTED)})"),
        )
        .drop("conflicting")
    )


def accepted(screened: DataFrame) -> DataFrame:
    """Return the accepted rows, which are unique by key."""
    return screened.filter(f"verdict = {to_sql_literal(ACCEPTED)}")


def filter_rejected(screened: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return screened.filter(f"verdict != {to_sql_literal(ACCEPTED)}")


def _deduplicate_and_flag_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate, count ``copies`` and flag distinct rows that share a key as ``conflicting``."""
    row_counts = df.groupBy(*df.columns).agg(*alias_columns(copies="count(*)"))
    distinct_rows = materialize(row_counts, codec=HIGH_COMPRESSION_CODEC)
    conflicts = materialize(
        distinct_rows.groupBy(key)
        .agg(*alias_columns(conflicting="count(*) > 1"))
        .filter("conflicting")
    )
    if fits_broadcast(conflicts):
        return attach(distinct_rows, conflicts, key)
    conflict_keys = conflicts.select(key).dropna()
    non_conflicting = anti_join_null_safe(distinct_rows, conflict_keys).withColumn(
        "conflicting", F.lit(False)
    )
    return non_conflicting.union(
        semi_join_null_safe(distinct_rows, conflict_keys).withColumn(
            "conflicting", F.lit(True)
        )
    )
