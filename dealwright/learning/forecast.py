"""Per-team bookings forecasts based on a linear trend and annual seasonality."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from dealwright.functions import dates
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.primitives.frames import create_literal_df

# A team needs a full year of history to separate seasonality from trend.
MIN_MONTHS = 12

# Regressors as SQL in t, the offset from the last observed month; see also _build_design_matrix.
_REGRESSOR_EXPRESSIONS = {
    "level": "1",
    "trend": "t",
    "sine": "sin(pi() * t / 6)",
    "cosine": "cos(pi() * t / 6)",
}


def bookings_forecast(
    enriched_deals: DataFrame, start_date: date, as_of: date, months_ahead: int = 6
) -> DataFrame:
    """Forecast monthly won revenue per manager after the month of ``as_of``, using least squares.

    A team's series starts at its first win, with zeros for empty months. The fit needs only four
    sums and the series length, and the forecast weights for those sums depend only on that length.
    One aggregation and a small lookup table keyed by length therefore fit all teams at once.
    """
    last_month = dates.month_index_from_date(as_of)
    regressor_sums = (
        enriched_deals.filter("is_won AND manager IS NOT NULL")
        .filter(
            f"close_date BETWEEN {to_sql_literal(start_date)} AND {to_sql_literal(as_of)}"
        )
        .groupBy(
            "manager", *alias_columns(t=dates.month_index("close_date") - last_month)
        )
        .agg(*alias_columns(revenue="double(sum(close_value))"))
        .groupBy("manager")
        .agg(
            *alias_columns(
                months_observed="1 - min(t)",
                **{
                    name: f"sum(revenue * {term})"
                    for name, term in _REGRESSOR_EXPRESSIONS.items()
                },
            )
        )
    )
    max_months = last_month - dates.month_index_from_date(start_date) + 1
    weights = create_literal_df(
        enriched_deals.sparkSession,
        (
            (num_months, last_month + horizon, *row)
            for num_months in range(MIN_MONTHS, max_months + 1)
            for horizon, row in enumerate(
                _forecast_weights(num_months, months_ahead).tolist(), 1
            )
        ),
        "months_observed int, month int, "
        + ", ".join(f"{name}_weight double" for name in _REGRESSOR_EXPRESSIONS),
    )
    return regressor_sums.join(weights, "months_observed").select(
        *alias_columns(
            manager="manager",
            forecast_month=dates.format_month_index("month"),
            months_observed="months_observed",
            forecast_revenue=" + ".join(
                f"{name} * {name}_weight" for name in _REGRESSOR_EXPRESSIONS
            ),
        )
    )


def _forecast_weights(months_observed: int, months_ahead: int) -> np.ndarray:
    x_train = _build_design_matrix(np.arange(1 - months_observed, 1))
    return _build_design_matrix(np.arange(1, months_ahead + 1)) @ np.linalg.inv(
        x_train.T @ x_train
    )


def _build_design_matrix(t: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(t)), t, np.sin(np.pi * t / 6), np.cos(np.pi * t / 6)]
    )
