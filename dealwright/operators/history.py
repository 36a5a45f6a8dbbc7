"""Deal history derived from the change feed. Inputs come from ``clean_updates``.

A redelivered update sorts next to its original and has no effect, so most steps need no separate
deduplication pass.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions import dates, measures, rules
from dealwright.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR
from dealwright.functions.expressions import to_sql_list, alias_columns
from dealwright.functions.numbers import ratio
from dealwright.operators.changes import UPDATE_ORDER_COLUMNS
from dealwright.primitives.groups import Groups, first_after, last_before, sum_before
from dealwright.sources.scratch import materialize

# Update columns needed for the stall schedule, with the ordering columns first.
STALL_COLUMNS = (
    *UPDATE_ORDER_COLUMNS,
    "is_delete",
    "is_closed",
    "sales_agent",
    "engage_date",
)


def opportunity_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each deal's owner, stage and value.

    A version is valid until a tracked column changes or the deal is deleted.
    """
    tracked_columns = ("sales_agent", "deal_stage", "close_value")
    state_expr = f"struct(is_delete, {', '.join(tracked_columns)})"
    deal_groups = Groups.of(updates, "opportunity_id")
    tracked_updates = updates.select(
        "opportunity_id", *UPDATE_ORDER_COLUMNS, "is_delete", *tracked_columns
    )
    state_changes = (
        deal_groups.scan(
            tracked_updates, UPDATE_ORDER_COLUMNS, previous=last_before(state_expr)
        )
        .filter(f"previous IS DISTINCT FROM {state_expr}")
        .drop("previous")
    )
    return (
        deal_groups.scan(
            state_changes,
            UPDATE_ORDER_COLUMNS,
            earlier_versions=sum_before("int(NOT is_delete)"),
            valid_to=first_after("updated_at"),
        )
        .filter("NOT is_delete")
        .selectExpr(
            "opportunity_id",
            "int(earlier_versions + 1) AS version_no",
            *tracked_columns,
            "updated_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def deal_handoffs(deals: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each rep's incoming and outgoing handoffs and sum the won value transferred.

    A deal's initial owner comes from the export, and is null if the deal is new or its exported
    rows conflict. A handoff in an update that shows the deal as won transfers revenue between reps,
    which affects their rank. Deletes and rows without an owner are ignored.
    """
    owner_updates = updates.filter(
        "NOT is_delete AND sales_agent IS NOT NULL"
    ).selectExpr(
        "opportunity_id",
        *UPDATE_ORDER_COLUMNS,
        "sales_agent",
        "if(is_won, close_value, 0) AS won_value",
    )
    unique_owner_expr = (
        "if(min(sales_agent) = max(sales_agent), min(sales_agent), NULL)"
    )
    initial_owners = deals.groupBy("opportunity_id").agg(
        *alias_columns(sales_agent=unique_owner_expr)
    )
    # Exported rows have a null timestamp, so they sort before all updates.
    timeline = owner_updates.unionByName(initial_owners, allowMissingColumns=True)
    return (
        Groups.of(owner_updates, "opportunity_id")
        .scan(timeline, UPDATE_ORDER_COLUMNS, giver=last_before("sales_agent"))
        .filter("giver != sales_agent")
        .selectExpr(
            "won_value", "stack(2, sales_agent, true, giver, false) AS (rep, takes)"
        )
        .groupBy(*alias_columns(sales_agent="rep"))
        .agg(
            *alias_columns(
                taken_over="count_if(takes)",
                given_away="count_if(NOT takes)",
                won_value_taken="double(sum(if(takes, won_value, 0)))",
                won_value_given="double(sum(if(takes, 0, won_value)))",
            )
        )
    )


def get_stage_changes(updates: DataFrame) -> DataFrame:
    """Return each transition between known stages, with the ``micros`` spent in the prior stage.

    ``product`` is the deal's product at the time it entered ``from_stage``.
    """
    stage_updates = updates.filter(
        f"NOT is_delete AND deal_stage IN ({to_sql_list(rules.STAGES)})"
    ).select("opportunity_id", *UPDATE_ORDER_COLUMNS, "deal_stage", "product")
    deal_groups = Groups.of(stage_updates, "opportunity_id")
    stage_entries = deal_groups.scan(
        stage_updates, UPDATE_ORDER_COLUMNS, from_stage=last_before("deal_stage")
    ).filter("from_stage IS DISTINCT FROM deal_stage")
    return (
        deal_groups.scan(
            stage_entries,
            UPDATE_ORDER_COLUMNS,
            entered=last_before("struct(updated_at, product)"),
        )
        .filter("from_stage IS NOT NULL")
        .selectExpr(
            "opportunity_id",
            "entered.product",
            "from_stage",
            "deal_stage AS to_stage",
            "unix_micros(updated_at) - unix_micros(entered.updated_at) AS micros",
        )
    )


def observed_stage_moves(updates: DataFrame) -> DataFrame:
    """Compute frequency and days in stage for each transition, including skips and reopenings."""
    keys = ["from_stage", "to_stage"]
    transitions = materialize(get_stage_changes(updates).drop("product"))
    totals = transitions.groupBy(*keys).agg(
        *alias_columns(
            moves="count(*)",
            deals="count(DISTINCT opportunity_id)",
            mean=ratio("sum(CAST(micros AS DECIMAL(20, 0)))", "count(*)"),
        )
    )
    return (
        totals.join(
            Groups.of(transitions, *keys).median(transitions, "micros", "median"), keys
        )
        .withColumn("leaving", F.sum("moves").over(Window.partitionBy("from_stage")))
        .selectExpr(
            *keys,
            "moves",
            "deals",
            "100 * moves / leaving AS share_pct",
            f"mean / {MICROS_PER_DAY} AS avg_days",
            f"median / {MICROS_PER_DAY} AS median_days",
        )
    )


def stage_win_probability(updates: DataFrame) -> DataFrame:
    """Estimate the win probability per product and open stage from observed transitions.

    With two open stages the absorbing Markov chain has a closed form: a deal is won directly, is
    won from the other open stage, or returns to its starting stage and repeats.
    """
    product_window = Window.partitionBy("product")

    def get_other_stage_rate(rate_column: str) -> Column:
        prospecting_rate, engaging_rate = (
            F.expr(f"max(if(from_stage = '{stage}', {rate_column}, 0))").over(
                product_window
            )
            for stage in ("Prospecting", "Engaging")
        )
        return F.when(F.expr("from_stage = 'Engaging'"), prospecting_rate).otherwise(
            engaging_rate
        )

    probability_expr = (
        "try_divide(wins + switches * other_wins, 1 - switches * other_switches)"
    )
    return (
        get_stage_changes(updates)
        .filter(
            f"product IS NOT NULL AND from_stage NOT IN ({to_sql_list(rules.CLOSED_STAGES)})"
        )
        .groupBy("product", "from_stage")
        .agg(
            *alias_columns(
                moves="count(*)",
                wins="count_if(to_stage = 'Won') / count(*)",
                switches=f"count_if(to_stage NOT IN ({to_sql_list(rules.CLOSED_STAGES)})) / count(*)",
            )
        )
        .withColumns(
            {
                "other_wins": get_other_stage_rate("wins"),
                "other_switches": get_other_stage_rate("switches"),
            }
        )
        .selectExpr(
            "product",
            "from_stage",
            "moves",
            f"least(coalesce({probability_expr}, 0), 1) AS win_probability",
        )
    )


def engage_to_close(updates: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Match each closing update to its deal's earliest Engaging update in the lookback window.

    Each close is sorted at the start of its lookback window and matched to the next Engaging
    update, which avoids a range join. Updates must already be deduplicated.
    """
    lookback_micros = f"if(is_closed, {lookback_days * MICROS_PER_DAY}, 0)"
    events = updates.filter(
        f"NOT is_delete AND (is_closed OR stage_order = {rules.STAGE_ORDER['Engaging']})"
    ).selectExpr(
        "update_id",
        "opportunity_id",
        "sales_agent",
        "is_won",
        "updated_at",
        f"unix_micros(updated_at) - {lookback_micros} AS position",
        "NOT is_closed AS is_engaging",
    )
    return (
        Groups.of(events, "opportunity_id")
        .scan(
            events,
            ["position", "is_engaging"],
            engaged_at=first_after("if(is_engaging, updated_at, NULL)"),
        )
        .filter("NOT is_engaging AND engaged_at <= updated_at")
        .selectExpr(
            "update_id",
            "opportunity_id",
            "sales_agent",
            "is_won",
            "engaged_at",
            "updated_at AS closed_at",
            f"(unix_micros(updated_at) - unix_micros(engaged_at)) / {MICROS_PER_HOUR}"
            " AS hours_to_close",
        )
    )


def stall_schedule(
    updates: DataFrame, stalled_after_days: int = rules.STALLED_AFTER_DAYS
) -> DataFrame:
    """Compute when each deal stalls, assuming no further updates. Times may be in the future.

    ``stalled_at`` is the first stall, with the owner and engage date in effect at that time.
    ``stalled_for_good_at`` is the stall based on ``last_update``. Each is null if there is none.
    """
    updates_with_due_at = updates.select(
        "opportunity_id",
        *STALL_COLUMNS,
        *alias_columns(
            due_at=dates.utc_midnight(
                f"if(is_closed OR is_delete, NULL, date_add(engage_date, {stalled_after_days + 1}))"
            )
        ),
    )
    stall_start = "greatest(updated_at, due_at)"
    stalls_before_next_update = f"due_at IS NOT NULL AND (superseded_at IS NULL OR {stall_start} < superseded_at)"
    return (
        Groups.of(updates_with_due_at, "opportunity_id")
        .scan(
            updates_with_due_at,
            UPDATE_ORDER_COLUMNS,
            superseded_at=first_after("updated_at"),
        )
        .withColumn(
            "stalled_at",
            F.expr(f"if({stalls_before_next_update}, {stall_start}, NULL)"),
        )
        .groupBy("opportunity_id")
        .agg(
            *alias_columns(
                first="min_by(struct(stalled_at, sales_agent, engage_date), stalled_at)",
                stalled_for_good_at="max(if(superseded_at IS NULL, stalled_at, NULL))",
                last_update=f"max(struct({', '.join(STALL_COLUMNS)}))",
            )
        )
        .select("opportunity_id", "first.*", "stalled_for_good_at", "last_update")
    )


def compact_update_history(schedule: DataFrame) -> DataFrame:
    """Compact each deal's history to at most two updates that reproduce its :func:`stall_schedule`.

    Keeps the last update and, if the deal stalled before it, a synthetic update for that stall.
    New updates later than the earlier of the two give the same result as with the full history.
    """
    first_stalls = schedule.filter("stalled_at < last_update.updated_at").select(
        "opportunity_id",
        "sales_agent",
        "engage_date",
        *alias_columns(updated_at="stalled_at", is_delete="false", is_closed="false"),
    )
    last_updates = schedule.select("opportunity_id", "last_update.*")
    return last_updates.unionByName(first_stalls, allowMissingColumns=True)


def open_value_waterfall(
    deals: DataFrame, updates: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Break down changes in open deal value per UTC month, starting from the cleaned export.

    A single aggregation by opportunity ID computes each deal's state at every month boundary.
    """
    start_index = dates.month_index_from_date(first_month)
    month_boundaries = range(start_index, start_index + months + 1)
    exported_deals = deals.select("opportunity_id", "is_closed", "close_value")
    state_updates = updates.withColumn("day", dates.utc_date("updated_at")).select(
        "opportunity_id",
        *alias_columns(
            month=dates.month_index("day"),
            version=f"struct({', '.join(UPDATE_ORDER_COLUMNS)})",
            state=_deal_state_sql(
                "CASE WHEN is_delete THEN 'absent' WHEN is_won THEN 'won'"
                " WHEN is_closed THEN 'lost' ELSE 'open' END",
                "if(is_delete OR is_closed, 0, close_value)",
            ),
        ),
    )
    initial_state_expr = _deal_state_sql(
        "CASE bool_and(is_closed) WHEN false THEN 'open' WHEN true THEN 'closed' ELSE 'absent' END",
        f"coalesce({measures.OPEN_VALUE}, 0)",
    )
    snapshots = (
        exported_deals.unionByName(state_updates, allowMissingColumns=True)
        .groupBy("opportunity_id")
        .agg(
            *alias_columns(
                **{
                    f"at_{boundary}": f"coalesce(max_by(state, if(month < {boundary}, version, NULL)),"
                    f" {initial_state_expr})"
                    for boundary in month_boundaries
                }
            )
        )
    )
    stack_args = ", ".join(
        f"{month}, at_{month}, at_{month + 1}" for month in month_boundaries[:-1]
    )
    movement_expr = """
        CASE WHEN before.status = 'absent' THEN 'created'
             WHEN before.status != 'open' THEN 'reopened'
             WHEN after.status = 'absent' THEN 'deleted'
             WHEN after.status != 'open' THEN after.status
             WHEN after.value > before.value THEN 'increased'
             WHEN after.value < before.value THEN 'decreased'
             ELSE 'unchanged' END"""
    return (
        snapshots.selectExpr(
            f"stack({months}, {stack_args}) AS (report_month, before, after)"
        )
        .filter("'open' IN (before.status, after.status)")
        .groupBy("report_month", *alias_columns(movement=movement_expr))
        .agg(
            *alias_columns(
                deals="count(*)",
                opening_value="double(sum(before.value))",
                closing_value="double(sum(after.value))",
            )
        )
        .withColumn("report_month", dates.format_month_index("report_month"))
    )


def _deal_state_sql(status: str, open_value: str) -> str:
    """Build a SQL struct of a deal's status and open value at a point in time."""
    return f"struct({status} AS status, CAST({open_value} AS DECIMAL(22, 2)) AS value)"
