"""Micro-batch steps that update additive totals incrementally, without rereading earlier input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions import dates, measures, rules
from dealwright.functions.expressions import to_sql_list, alias_columns
from dealwright.functions.text import trim_unicode_spaces
from dealwright.operators.changes import clean_updates
from dealwright.primitives.frames import merge_totals
from dealwright.sources.warehouse import Append, Change, Replace, Warehouse
from dealwright.streaming.merging import DealTotals

# An update is late if it was received more than this many hours after its event time.
LATE_AFTER_HOURS = 72

_IS_LATE = (
    "unix_micros(received_at) - unix_micros(updated_at)"
    f" > {LATE_AFTER_HOURS * dates.MICROS_PER_HOUR}"
)


def count_new_deals(
    warehouse: Warehouse, deals: DataFrame, totals: DealTotals
) -> dict[str, Change]:
    """Add newly exported raw deals to a totals table. Every row counts as a new deal."""
    updated_totals = _add_stored_counts(
        warehouse, totals.table, totals.keys, totals.sums(deals)
    )
    return {totals.table: Replace(totals.report(updated_totals))}


def count_faults(
    warehouse: Warehouse, updates: DataFrame, accounts: DataFrame
) -> dict[str, Change]:
    """Add the batch's data quality violation counts to ``feed_quality``, by UTC arrival date.

    Values are validated without a cast to the money type, so a bad row cannot fail the stream.
    """
    is_deal = "change_type != 'delete' AND opportunity_id IS NOT NULL"
    below_one_cent = "coalesce(close_value, 0) * 100 < 0.5"
    account_counts = (
        updates.withColumns(
            {"stage": trim_unicode_spaces("deal_stage"), **rules.outcome_flags()}
        )
        .groupBy(
            *alias_columns(
                received_day=dates.utc_date("received_at"),
                account=trim_unicode_spaces("account"),
            )
        )
        .agg(
            *alias_columns(
                delivered_rows="count(*)",
                null_ids="count_if(opportunity_id IS NULL)",
                late_rows=f"count_if({_IS_LATE})",
                bad_stages=f"count_if({is_deal} AND stage NOT IN ({to_sql_list(rules.STAGES)}))",
                bad_won_values=f"count_if({is_deal} AND is_won AND {below_one_cent})",
                with_account=f"count_if({is_deal} AND account IS NOT NULL)",
            )
        )
    )
    known_accounts = accounts.selectExpr("account", "true AS listed").distinct()
    quality_counts = (
        account_counts.join(known_accounts, "account", "left")
        .withColumn("unknown_accounts", F.expr("if(listed, 0, with_account)"))
        .drop("account", "listed", "with_account")
    )
    totals = _add_stored_counts(
        warehouse, "feed_quality", ["received_day"], quality_counts
    )
    passed = F.expr("null_ids + bad_stages + bad_won_values = 0")
    return {"feed_quality": Replace(totals.withColumn("passed", passed))}


def count_weekly_activity(
    warehouse: Warehouse, updates: DataFrame
) -> dict[str, Change]:
    """Add deduplicated updates to ``weekly_activity``, routing late ones to ``late_updates``.

    Lateness is computed from each update's event and arrival times; a watermark would make it depend
    on batch boundaries. Updates are pre-aggregated by day before expanding to seven sliding windows.
    """
    daily = (
        clean_updates(updates.filter(f"NOT ({_IS_LATE})"))
        .filter("NOT is_delete")
        .groupBy("product", *alias_columns(day=dates.utc_date("updated_at")))
        .agg(
            *alias_columns(
                updates=measures.DEALS,
                won_updates=measures.WON_DEALS,
                lost_updates=measures.LOST_DEALS,
                won_value=measures.WON_VALUE,
            )
        )
    )
    sliding_window = F.window(dates.utc_midnight("day"), "7 days", "1 day")
    weekly = daily.withColumn("window_start", sliding_window.start).drop("day")
    totals = _add_stored_counts(
        warehouse, "weekly_activity", ["window_start", "product"], weekly
    )
    return {
        "weekly_activity": Replace(totals),
        "late_updates": Append(updates.filter(_IS_LATE)),
    }


def _add_stored_counts(
    warehouse: Warehouse, table: str, keys: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Sum ``counts`` and the table's existing counts, if any, by key."""
    stored = (
        [warehouse.read(table).select(*counts.columns)] if table in warehouse else []
    )
    return merge_totals(keys, counts, *stored)
