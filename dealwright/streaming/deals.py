"""Micro-batch steps that maintain tables with one row per deal or per update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions import dates, scores
from dealwright.functions.expressions import alias_columns
from dealwright.operators import history, scoring
from dealwright.operators.changes import UPDATE_ORDER_COLUMNS, clean_updates
from dealwright.operators.enrichment import Dimensions
from dealwright.primitives.frames import union_all
from dealwright.sources.scratch import materialize
from dealwright.sources.warehouse import Append, Change, Replace, Upsert, Warehouse
from dealwright.streaming.runner import BatchStep

_DEAL_KEY = ["opportunity_id"]
_UPDATE_KEY = ["update_id"]
_PAIRING_DAYS = 90


def with_deduplicated_updates(step: BatchStep) -> BatchStep:
    """Wrap a step so that it receives materialized updates, deduplicated by ``update_id``.

    Duplicates within a batch are dropped map-side. An update can also be redelivered in any later
    batch, so IDs are retained indefinitely in ``seen_updates``, committed with the step's changes.
    """

    def wrapper(warehouse: Warehouse, batch_df: DataFrame) -> dict[str, Change]:
        updates = materialize(batch_df.dropDuplicates(_UPDATE_KEY), warehouse.spark)
        if "seen_updates" in warehouse:
            seen_ids = warehouse.look_up("seen_updates", updates.select(*_UPDATE_KEY))
            updates = materialize(updates.join(seen_ids, _UPDATE_KEY, "anti"))
        new_ids = Append(updates.select(*_UPDATE_KEY), _UPDATE_KEY)
        return {**step(warehouse, updates), "seen_updates": new_ids}

    return wrapper


def aggregate_latest_states(feed: DataFrame) -> DataFrame:
    """Aggregate the stream to the latest update per deal, for the ``update`` output mode.

    Deleted deals stay in the state as tombstones, so an out-of-order update cannot restore them.
    """
    updates = clean_updates(feed)
    value_columns = [
        name
        for name in updates.columns
        if name not in (*_DEAL_KEY, *UPDATE_ORDER_COLUMNS)
    ]
    state_fields = ", ".join(
        [*value_columns, "update_id AS last_update_id", "updated_at AS last_updated_at"]
    )
    return (
        updates.groupBy(*_DEAL_KEY)
        .agg(
            *alias_columns(
                latest=f"max_by(struct({state_fields}), struct({', '.join(UPDATE_ORDER_COLUMNS)}))",
                first_updated_at="min(updated_at)",
            )
        )
        .select(*_DEAL_KEY, "latest.*", "first_updated_at")
    )


def store_states(warehouse: Warehouse, changed: DataFrame) -> dict[str, Change]:
    """Upsert a batch's changed rows from :func:`aggregate_latest_states` into ``current_deals``."""
    return {"current_deals": Upsert(changed, _DEAL_KEY, removed="is_delete")}


def append_enriched(
    warehouse: Warehouse, updates: DataFrame, dimensions: Dimensions
) -> dict[str, Change]:
    """Append deduplicated updates to ``enriched_updates``, with ages as of each update's date."""
    return {"enriched_updates": Append(_enrich_updates(updates, dimensions))}


def append_scores(
    warehouse: Warehouse, updates: DataFrame, dimensions: Dimensions, rates: DataFrame
) -> dict[str, Change]:
    """Append the maximum score of each deduplicated open-deal update to ``update_scores``."""
    max_scores = (
        scoring.score_open_deals(_enrich_updates(updates, dimensions), rates)
        .groupBy(
            "update_id",
            "opportunity_id",
            "updated_at",
            "sales_agent",
            "open_deal_age_days",
        )
        .agg(*alias_columns(deal_score="max(deal_score)"))
    )
    return {
        "update_scores": Append(max_scores.withColumn("deal_tier", scores.deal_tier()))
    }


def pair_closes(warehouse: Warehouse, updates: DataFrame) -> dict[str, Change]:
    """Log deduplicated updates and recompute the affected pairs in ``engage_to_close``.

    Only closes of the batch's deals at or after its earliest update can be affected, so the log
    lookback is limited to one pairing window before that update.
    """
    new_updates = clean_updates(updates).select(
        *_DEAL_KEY,
        *UPDATE_ORDER_COLUMNS,
        "is_delete",
        "is_closed",
        "is_won",
        "stage_order",
        "sales_agent",
    )
    (start_micros,) = new_updates.selectExpr(
        "coalesce(min(unix_micros(updated_at)), 0)"
    ).first()
    lookback_filter = f"unix_micros(updated_at) >= {start_micros - _PAIRING_DAYS * dates.MICROS_PER_DAY}"
    pairs = history.engage_to_close(
        _with_earlier_updates(warehouse, new_updates, lookback_filter), _PAIRING_DAYS
    )
    return {
        "update_log": Append(new_updates, _DEAL_KEY),
        "engage_to_close": Upsert(
            pairs.filter(f"unix_micros(closed_at) >= {start_micros}"), _UPDATE_KEY
        ),
    }


def watch_stalls(warehouse: Warehouse, updates: DataFrame) -> dict[str, Change]:
    """Insert, update and retract alerts in ``stalled_alerts``.

    The event-time clock is the maximum ``updated_at`` seen. ``stall_schedule`` stores when each
    deal will stall without further updates, and ``stall_calendar`` indexes those deals by day, so
    a deal with no new updates still triggers an alert when the clock passes its stall time.
    """
    updates = materialize(updates, warehouse.spark)
    new_updates = clean_updates(updates).select(*_DEAL_KEY, *history.STALL_COLUMNS)
    rescheduled = materialize(
        history.stall_schedule(_with_stall_history(warehouse, new_updates))
    )
    event_times = updates.select("updated_at")
    if "clock" in warehouse:
        clock = _get_max_updated_at(event_times.union(warehouse.read("clock")))
        affected = rescheduled.union(
            _read_due_schedules(warehouse, clock).join(rescheduled, _DEAL_KEY, "anti")
        )
    else:
        clock = _get_max_updated_at(event_times)
        affected = rescheduled
    alerts = affected.withColumn("now", clock.scalar()).selectExpr(
        *_DEAL_KEY,
        "stalled_at",
        "sales_agent",
        "engage_date",
        "(stalled_for_good_at <= now) IS TRUE AS still_stalled",
        "(stalled_at <= now) IS NOT TRUE AS withdrawn",
    )
    return {
        "update_log": Append(new_updates, _DEAL_KEY),
        "stall_calendar": Append(_get_upcoming_stalls(rescheduled, clock), ["due_day"]),
        "clock": Replace(clock),
        "stall_schedule": Upsert(rescheduled, _DEAL_KEY),
        "stalled_alerts": Upsert(alerts, _DEAL_KEY, removed="withdrawn"),
    }


def _with_stall_history(warehouse: Warehouse, new_updates: DataFrame) -> DataFrame:
    """Union the new updates with the history needed to compute their deals' stall times.

    A deal's stored schedule serves as its compacted history. The log is read only for deals with
    an update late enough to change or invalidate the first stall.
    """
    if "stall_schedule" not in warehouse:
        return new_updates
    updated_deals = materialize(
        new_updates.groupBy(*_DEAL_KEY).agg(*alias_columns(since="min(updated_at)"))
    )
    schedules = warehouse.look_up("stall_schedule", updated_deals.select(*_DEAL_KEY))
    matched_schedules = materialize(schedules.join(updated_deals, _DEAL_KEY))
    is_on_time = F.expr("(since > least(stalled_at, last_update.updated_at)) IS TRUE")
    logged_updates = warehouse.look_up(
        "update_log", matched_schedules.filter(~is_on_time).select(*_DEAL_KEY)
    )
    return materialize(
        union_all(
            [
                new_updates,
                history.compact_update_history(matched_schedules.filter(is_on_time)),
                logged_updates,
            ]
        )
    )


def _get_max_updated_at(event_times: DataFrame) -> DataFrame:
    return event_times.agg(*alias_columns(updated_at="max(updated_at)"))


def _get_upcoming_stalls(schedules: DataFrame, clock: DataFrame) -> DataFrame:
    """Return the distinct (due day, deal) pairs for stalls scheduled after ``clock``."""
    stalls = schedules.selectExpr(
        *_DEAL_KEY, "stack(2, stalled_at, stalled_for_good_at) AS due_at"
    )
    upcoming = stalls.filter(F.col("due_at") > clock.scalar())
    return upcoming.select(
        dates.utc_date("due_at").alias("due_day"), *_DEAL_KEY
    ).distinct()


def _read_due_schedules(warehouse: Warehouse, clock: DataFrame) -> DataFrame:
    """Read the stored schedules with a stall time in the interval (stored clock, ``clock``]."""
    stored_clock = warehouse.read("clock")
    clock_date = dates.utc_date("updated_at")
    date_range = stored_clock.union(clock).agg(
        F.sequence(F.min(clock_date), F.max(clock_date)).alias("days")
    )
    candidates = warehouse.look_up(
        "stall_calendar", date_range.select(F.explode("days").alias("due_day"))
    )
    start, end = stored_clock.scalar(), clock.scalar()
    first_stall = F.col("stalled_at")
    last_stall = F.col("stalled_for_good_at")
    return warehouse.look_up(
        "stall_schedule", materialize(candidates.select(*_DEAL_KEY))
    ).filter(
        ((first_stall > start) & (first_stall <= end))
        | ((last_stall > start) & (last_stall <= end))
    )


def _enrich_updates(updates: DataFrame, dimensions: Dimensions) -> DataFrame:
    deals = clean_updates(updates).filter("NOT is_delete").drop("is_delete")
    dated_deals = deals.withColumn("updated_on", dates.utc_date("updated_at"))
    return dimensions.enrich(dated_deals, as_of="updated_on").drop("updated_on")


def _with_earlier_updates(
    warehouse: Warehouse, new_updates: DataFrame, lookback_filter: str
) -> DataFrame:
    """Union the new updates with their deals' logged updates that match ``lookback_filter``."""
    if "update_log" not in warehouse:
        return new_updates
    logged_updates = warehouse.look_up(
        "update_log", new_updates.select(*_DEAL_KEY).distinct()
    )
    return materialize(new_updates.unionByName(logged_updates.filter(lookback_filter)))
