"""Cohort analysis of deals, grouped by the period in which they entered the funnel."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealwright.functions import dates, measures
from dealwright.functions.expressions import to_sql_literal, to_sql_list, alias_columns
from dealwright.functions.numbers import percent, ratio, rounded_ratio
from dealwright.functions.rules import SIZE_TIERS
from dealwright.operators.funnel import filter_dated_deals
from dealwright.primitives.buckets import Buckets
from dealwright.primitives.frames import attach, fill_gaps, fits_broadcast
from dealwright.sources.scratch import materialize

COHORT_KEYS = (
    "engage_cohort_month",
    "account_size_tier",
    "product_series",
    "sector",
    "regional_office",
    "tenure_bucket",
)
_SEGMENT_KEYS = ("account_size_tier", "product_series")
_METRIC_INPUT_COLUMNS = ("is_closed", "is_won", "close_value", "days_to_close")

# Critical value for a two-sided z-test at the 5% significance level.
_Z_CRITICAL_VALUE = 1.96


def cohort_analysis(
    enriched: DataFrame, tenure: DataFrame, layout: Buckets | None = None
) -> DataFrame:
    """Compute cohort metrics, maturity and rolling win rate by month, segment and rep tenure."""
    keys = (key for key in COHORT_KEYS if key != "tenure_bucket")
    deals = filter_dated_deals(enriched).select(
        "sales_agent", *keys, *_METRIC_INPUT_COLUMNS
    )
    return rolling_win_rate(cohort_metrics(attach_rep_tenure(deals, tenure, layout)))


def sort_cohorts(cohorts: DataFrame) -> DataFrame:
    """Sort by month, size tier and series, then by the other keys, with nulls last."""
    return cohorts.orderBy(*(F.asc_nulls_last(key) for key in COHORT_KEYS))


def attach_rep_tenure(
    enriched: DataFrame, tenure: DataFrame, layout: Buckets | None = None
) -> DataFrame:
    """Join each rep's current ``tenure_bucket`` from ``rep_tenure`` to their deals.

    If the lookup is too large to broadcast and ``layout`` is given, the deals are bucketed in that
    layout to avoid a shuffle.
    """
    tenure_lookup = materialize(tenure.select("sales_agent", "tenure_bucket"))
    if layout and not fits_broadcast(tenure_lookup):
        return layout.attach(enriched, tenure_lookup)
    return attach(enriched, tenure_lookup, "sales_agent")


def cohort_metrics(deals_with_tenure: DataFrame) -> DataFrame:
    """Aggregate performance and maturity metrics for each cohort."""
    totals = deals_with_tenure.groupBy(*COHORT_KEYS).agg(
        *alias_columns(
            total_deals=measures.DEALS,
            closed_deals=measures.CLOSED_DEALS,
            won_deals=measures.WON_DEALS,
            won_value=measures.WON_VALUE,
            open_value=measures.OPEN_VALUE,
            won_days=measures.TOTAL_DAYS_TO_WIN,
            timed_wins=measures.WON_DEALS_WITH_DURATION,
        )
    )
    return totals.select(
        *COHORT_KEYS,
        "total_deals",
        "closed_deals",
        "won_deals",
        *alias_columns(
            win_rate_pct=percent("won_deals", "closed_deals"),
            avg_deal_size_won=rounded_ratio("won_value", "won_deals", 2),
            avg_sales_cycle_days=rounded_ratio("won_days", "timed_wins", 1),
            total_revenue="double(won_value)",
        ),
        *cohort_maturity(),
    )


def cohort_maturity() -> list[Column]:
    """Return open value and closure rate columns, which show how final a cohort's metrics are."""
    return alias_columns(
        open_pipeline_value="double(open_value)",
        cohort_closure_rate_pct=percent("closed_deals", "total_deals"),
    )


def rolling_win_rate(metrics: DataFrame) -> DataFrame:
    """Add the mean win rate over each cohort row and the two preceding rows in its segment.

    The window is row-based; see :func:`calendar_rolling_win_rate` for calendar months. The keys
    after the month act as tiebreakers to keep the result deterministic.
    """
    sort_columns = (
        F.asc_nulls_last(key) for key in COHORT_KEYS if key not in _SEGMENT_KEYS
    )
    window = (
        Window.partitionBy(*_SEGMENT_KEYS).orderBy(*sort_columns).rowsBetween(-2, 0)
    )
    return _add_mean_win_rate(metrics, window, "rolling_3m_win_rate_pct")


def calendar_rolling_win_rate(enriched: DataFrame, months: int = 3) -> DataFrame:
    """Compute monthly win rate per segment and its rolling mean over ``months`` calendar months."""
    monthly_rates = (
        filter_dated_deals(enriched)
        .groupBy(*_SEGMENT_KEYS, *alias_columns(month=dates.month_index("engage_date")))
        .agg(
            *alias_columns(
                win_rate_pct=percent(measures.WON_DEALS, measures.CLOSED_DEALS)
            )
        )
    )
    window = (
        Window.partitionBy(*_SEGMENT_KEYS).orderBy("month").rangeBetween(1 - months, 0)
    )
    return _add_mean_win_rate(monthly_rates, window, "rolling_win_rate_pct").select(
        *_SEGMENT_KEYS,
        *alias_columns(engage_cohort_month=dates.format_month_index("month")),
        "win_rate_pct",
        "rolling_win_rate_pct",
    )


def _add_mean_win_rate(
    rates: DataFrame, window: WindowSpec, output_column: str
) -> DataFrame:
    # Sum integer tenths instead of doubles so floating-point error cannot affect rounding ties.
    sum_tenths = F.expr("sum(bigint(rint(win_rate_pct * 10)))").over(window)
    return (
        rates.withColumns(
            {"_tenths": sum_tenths, "_rates": F.count("win_rate_pct").over(window)}
        )
        .withColumn(output_column, rounded_ratio("_tenths", "_rates * 10", 1))
        .drop("_tenths", "_rates")
    )


def cohort_closure_curve(enriched: DataFrame, as_of: date) -> DataFrame:
    """Compute cumulative closures per cohort and series by elapsed month, filling any gaps."""
    keys = ("month", "product_series")
    last_month = dates.month_index_from_date(as_of)
    monthly_totals = (
        enriched.filter(f"engage_date <= {to_sql_literal(as_of)}")
        .withColumns(
            {
                "month": dates.month_index("engage_date"),
                "close_month": dates.month_index("close_date"),
            }
        )
        .withColumn("counted", F.expr(f"is_closed AND close_month <= {last_month}"))
        .groupBy(
            *keys,
            *alias_columns(
                months_since="if(counted, greatest(close_month - month, 0), 0)"
            ),
        )
        .agg(
            *alias_columns(
                deals=measures.DEALS,
                closed="count_if(counted)",
                won="count_if(counted AND is_won)",
                revenue="sum(if(counted AND is_won, close_value, 0))",
            )
        )
    )
    cohort_window = Window.partitionBy(*keys)
    cumulative_window = cohort_window.orderBy("months_since")
    return (
        fill_gaps(
            monthly_totals,
            keys,
            "months_since",
            start="0",
            through=f"{last_month} - month",
        )
        .select(
            *alias_columns(
                engage_cohort_month=dates.format_month_index("month"),
                product_series="product_series",
                months_since="months_since",
                cohort_deals=F.sum("deals").over(cohort_window),
                closed_to_date=F.sum("closed").over(cumulative_window),
                won_to_date=F.sum("won").over(cumulative_window),
                revenue_to_date=F.sum("revenue").over(cumulative_window).cast("double"),
            )
        )
        .withColumn("closure_rate_pct", ratio("100 * closed_to_date", "cohort_deals"))
    )


def quarterly_cohort_comparison(enriched: DataFrame) -> DataFrame:
    """Run a two-proportion z-test on win rates for each pair of (quarter, size tier) cohorts.

    Deals are first aggregated into cohorts, twelve per calendar year. Pairs are then built by
    exploding the keys of all later cohorts and equi-joining on them.
    """
    cohorts = materialize(
        filter_dated_deals(enriched)
        .filter("is_closed AND account_size_tier IS NOT NULL")
        .groupBy(
            *alias_columns(
                quarter=dates.quarter_index("engage_date"), tier="account_size_tier"
            )
        )
        .agg(*alias_columns(closed=measures.DEALS, won=measures.WON_DEALS))
    )
    cohorts_a = cohorts.toDF("quarter_a", "tier_a", "closed_a", "won_a")
    cohorts_b = cohorts.toDF("quarter_b", "tier_b", "closed_b", "won_b")
    standard_error = "sqrt(pooled * (1 - pooled) * (1 / closed_a + 1 / closed_b))"
    return (
        cohorts_a.withColumn("last_quarter", cohorts.select(F.max("quarter")).scalar())
        .withColumn("quarter_b", F.expr("explode(sequence(quarter_a, last_quarter))"))
        .withColumn("tier_b", F.expr(f"explode(array({to_sql_list(SIZE_TIERS)}))"))
        .filter("quarter_a < quarter_b OR tier_a < tier_b")
        .join(cohorts_b, ["quarter_b", "tier_b"])
        .withColumn("pooled", ratio("won_a + won_b", "closed_a + closed_b"))
        .select(
            *alias_columns(
                quarter_a=dates.format_quarter_index("quarter_a"),
                tier_a="tier_a",
                quarter_b=dates.format_quarter_index("quarter_b"),
                tier_b="tier_b",
                closed_a="closed_a",
                closed_b="closed_b",
                win_rate_a="won_a / closed_a",
                win_rate_b="won_b / closed_b",
                z_score=ratio("won_a / closed_a - won_b / closed_b", standard_error),
            )
        )
        .withColumn(
            "differs", F.expr(f"coalesce(abs(z_score) > {_Z_CRITICAL_VALUE}, false)")
        )
    )
