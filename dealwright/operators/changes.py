"""Apply the change feed to a table of deals.

A deal's latest update is determined by ``updated_at``, then ``update_id``. A versioned deal table
stores both on each row and keeps deleted deals as tombstones, so stale updates are detected even
when they arrive late or are redelivered.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.dates import utc_midnight
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.operators.cleaning import clean_opportunities
from dealwright.primitives.frames import (
    attach,
    get_latest_per_key,
    union_all,
    semi_join_null_safe,
    anti_join_null_safe,
)
from dealwright.sources.schemas import DEAL_COLUMNS
from dealwright.sources.scratch import materialize

UPDATE_ORDER_COLUMNS = ("updated_at", "update_id")

_IS_DELETE = "change_type = 'delete' AS is_delete"


def clean_updates(updates: DataFrame) -> DataFrame:
    """Clean updates that have a deal id, keeping the ordering columns and adding ``is_delete``."""
    flagged = updates.selectExpr("*", _IS_DELETE)
    return clean_opportunities(flagged, carry=["update_id", "updated_at", "is_delete"])


def to_versioned_export(raw_df: DataFrame) -> DataFrame:
    """Convert exported deals with a non-null id to versioned rows that any update supersedes."""
    return raw_df.filter("opportunity_id IS NOT NULL").selectExpr(
        *DEAL_COLUMNS,
        "timestamp_micros(NULL) AS updated_at",
        "bigint(NULL) AS update_id",
        "false AS is_delete",
    )


def live_deals(versioned_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the non-deleted raw deals in a versioned table, with their ``last_update_id``."""
    live_df = versioned_df.filter("NOT is_delete")
    return live_df.selectExpr(*DEAL_COLUMNS, "update_id AS last_update_id", *carry)


def get_latest_updates(updates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest raw update for each deal and ``per`` group, as a versioned row."""
    versioned_df = updates.filter("opportunity_id IS NOT NULL").selectExpr(
        *DEAL_COLUMNS, *UPDATE_ORDER_COLUMNS, _IS_DELETE, *per
    )
    return get_latest_per_key(
        versioned_df, ["opportunity_id", *per], UPDATE_ORDER_COLUMNS
    )


def apply_updates(
    raw_df: DataFrame, updates: DataFrame, received_by: Sequence[date] = ()
) -> DataFrame:
    """Apply all raw updates to the raw deals in a single batch.

    If ``received_by`` lists ascending UTC days, return the deals as known at the end of each day.
    Each row is then valid for ``received_by[since:until]``, so an unchanged deal appears only once.
    """
    export = to_versioned_export(raw_df)
    if received_by:
        return live_deals(
            _build_daily_versions(export, updates, received_by), ["since", "until"]
        )
    changed_ids = materialize(updates.select("opportunity_id").distinct())
    return live_deals(
        anti_join_null_safe(export, changed_ids).unionByName(
            get_latest_updates(updates)
        )
    )


def _build_daily_versions(
    export: DataFrame, updates: DataFrame, days: Sequence[date]
) -> DataFrame:
    received_flags = (
        F.col("received_at") < utc_midnight(f"date_add({to_sql_literal(d)}, 1)")
        for d in days
    )
    first_day_index = F.coalesce(
        *(F.when(is_received, i) for i, is_received in enumerate(received_flags))
    )
    received_updates = updates.withColumn("since", first_day_index).filter(
        "since IS NOT NULL"
    )
    # An update is valid until a newer one arrives. The window has at most one per deal per day.
    newer_updates_window = (
        Window.partitionBy("opportunity_id")
        .orderBy(*map(F.desc, UPDATE_ORDER_COLUMNS), "since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = materialize(
        get_latest_updates(received_updates, per=["since"])
        .withColumn(
            "until",
            F.coalesce(F.min("since").over(newer_updates_window), F.lit(len(days))),
        )
        .filter("since < until")
    )
    export_end_days = materialize(
        versions.groupBy("opportunity_id").agg(*alias_columns(until="min(since)"))
    )
    export = export.withColumn("since", F.lit(0))
    changed_ids = export_end_days.select("opportunity_id")
    return union_all(
        [
            anti_join_null_safe(export, changed_ids).withColumn(
                "until", F.lit(len(days))
            ),
            attach(
                semi_join_null_safe(export, changed_ids),
                export_end_days,
                "opportunity_id",
            ).filter("until > 0"),
            versions,
        ]
    )


def filter_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop incoming rows whose deal already exists at the same or a newer version."""
    version = f"struct({', '.join(UPDATE_ORDER_COLUMNS)})"
    # Exported rows never supersede an update, and this filter lets the scan skip their files.
    existing_versions = existing_df.filter("update_id IS NOT NULL").select(
        *alias_columns(held_id="opportunity_id", held_version=version)
    )
    return incoming_df.join(
        existing_versions,
        F.expr(f"opportunity_id = held_id AND {version} <= held_version"),
        "anti",
    )
