"""Single source of truth for the business rules that classify a deal, account or rep."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealwright.functions.expressions import (
    bucketize,
    to_sql_literal,
    to_sql_list,
    map_with_default,
)

# Funnel stages and their positions. Any other stage is treated as open, with position 0.
STAGE_ORDER = {"Prospecting": 1, "Engaging": 2, "Won": 3, "Lost": 3}
STAGES = tuple(STAGE_ORDER)
CLOSED_STAGES = ("Won", "Lost")

# An open deal is stalled once it is older than this.
STALLED_AFTER_DAYS = 30

# Account tier thresholds: maximum headcount per size tier, and annual revenue range in dollars.
SIZE_TIER_BY_EMPLOYEES = {99: "SMB", 999: "Mid-Market"}
TOP_SIZE_TIER = "Enterprise"
SIZE_TIERS = (*SIZE_TIER_BY_EMPLOYEES.values(), TOP_SIZE_TIER)
MEDIUM_REVENUE = (10_000_000, 100_000_000)

# Some accounts record revenue in millions; values below the limit are assumed to use that unit.
REVENUE_UNIT = 1_000_000
SCALED_REVENUE_LIMIT = 100_000

# Deal age and rep tenure buckets, keyed by inclusive upper bound in days.
AGE_BUCKETS = {30: "0-30 days", 60: "31-60 days", 90: "61-90 days", 180: "91-180 days"}
TOP_AGE_BUCKET = "180+ days"
TENURE_BUCKETS = {364: "0-1 year", 729: "1-2 years", 1094: "2-3 years"}
TOP_TENURE_BUCKET = "3+ years"


def outcome_flags(stage: str = "deal_stage") -> dict[str, Column]:
    """Return non-null ``is_closed`` and ``is_won`` flags. Stages match exactly, untrimmed."""
    return {
        "is_closed": F.expr(
            f"{stage} IS NOT NULL AND {stage} IN ({to_sql_list(CLOSED_STAGES)})"
        ),
        "is_won": F.expr(f"{stage} <=> 'Won'"),
    }


def days_to_close(stage: str = "deal_stage") -> Column:
    """Return days from engagement to close, possibly negative; null for open or undated deals."""
    is_closed = f"{stage} IN ({to_sql_list(CLOSED_STAGES)})"
    return F.expr(f"if({is_closed}, datediff(close_date, engage_date), NULL)")


def stage_order(stage: str = "deal_stage") -> Column:
    """Return the stage's position in the funnel."""
    return map_with_default(stage, STAGE_ORDER, 0)


def account_size_tier(employees: str = "employees") -> Column:
    """Map headcount to a size tier; null maps to the top tier."""
    return bucketize(employees, SIZE_TIER_BY_EMPLOYEES, TOP_SIZE_TIER)


def revenue_tier(revenue: str = "revenue") -> Column:
    """Classify revenue as Small, Medium or Large; null maps to the top tier."""
    low, high = MEDIUM_REVENUE
    return F.expr(
        f"if({revenue} < {low}, 'Small', if({revenue} <= {high}, 'Medium', 'Large'))"
    )


def normalize_revenue(revenue: str = "revenue", unit: int = REVENUE_UNIT) -> Column:
    """Scale up revenue values that were recorded in multiples of ``unit``."""
    needs_scaling = f"{revenue} >= 0 AND {revenue} < {SCALED_REVENUE_LIMIT}"
    return F.expr(f"if({needs_scaling}, {revenue} * {unit}, {revenue})")


def open_deal_age(as_of: date | str) -> Column:
    """Return days since an open deal was engaged. ``as_of`` is a date or a date column name."""
    as_of_sql = to_sql_literal(as_of) if isinstance(as_of, date) else as_of
    return F.expr(f"if(is_closed, NULL, datediff({as_of_sql}, engage_date))")


def is_stalled(
    age: str = "open_deal_age_days", days: int = STALLED_AFTER_DAYS
) -> Column:
    """Check whether the age exceeds ``days``; false for closed and undated deals (null age)."""
    return F.expr(f"{age} IS NOT NULL AND {age} > {days}")


def age_bucket(days: str) -> Column:
    """Bucket a deal age; negative ages map to the first bucket and nulls to the last."""
    return bucketize(days, AGE_BUCKETS, TOP_AGE_BUCKET)


def deal_age_bucket() -> Column:
    """Bucket a closed deal by its age at close; null for open deals."""
    return F.when(F.col("is_closed"), age_bucket("days_to_close"))


def tenure_columns(first_deal_date: str, as_of: date) -> dict[str, Column]:
    """Return a rep's ``tenure_years`` and ``tenure_bucket``, measured from their first deal."""
    days = f"datediff({to_sql_literal(as_of)}, {first_deal_date})"
    return {
        "tenure_years": F.expr(f"CAST({days} / 365 AS DECIMAL(5, 1))"),
        "tenure_bucket": bucketize(days, TENURE_BUCKETS, TOP_TENURE_BUCKET),
    }
