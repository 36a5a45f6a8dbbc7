"""SQL aggregates over cleaned deals, shared across reports and used with ``alias_columns``."""

DEALS = "count(*)"
OPEN_DEALS = "count_if(NOT is_closed)"
CLOSED_DEALS = "count_if(is_closed)"
WON_DEALS = "count_if(is_won)"
LOST_DEALS = "count_if(is_closed AND NOT is_won)"

# Monetary amounts are summed as decimals and cast to double only in the final report.
WON_VALUE = "sum(if(is_won, close_value, 0))"
OPEN_VALUE = "sum(if(is_closed, 0, close_value))"

# Numerator and denominator of the mean sales cycle length for won deals.
TOTAL_DAYS_TO_WIN = "sum(if(is_won, coalesce(days_to_close, 0), 0))"
WON_DEALS_WITH_DURATION = "count_if(is_won AND days_to_close IS NOT NULL)"
