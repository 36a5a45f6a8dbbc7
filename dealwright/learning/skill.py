"""Estimate sales rep skill while controlling for account effects.

A win is modelled as the overall win rate plus a rep effect and an account effect, fitted jointly by
ridge regression. Account effects have a closed form given the rep effects, which leaves a linear
system in the rep effects alone. It is solved by preconditioned conjugate gradients, with vectors
stored as DataFrames and each matrix-vector product computed as a pass over the rep-account pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions import measures
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.sources.scratch import materialize

_MAX_ITERATIONS = 500

# Floor for the relative tolerance check: rates closer to zero use this rate's error threshold.
_MIN_RATE = 1e-6


def rep_skill_effects(
    deals: DataFrame, penalty: float = 10, tolerance: float = 5e-4
) -> DataFrame:
    """Return each rep's raw win rate and their expected win rate on an average account.

    ``penalty`` acts like that many extra deals at the overall rate. The solver stops when every
    adjusted rate is guaranteed to be within the relative ``tolerance`` of the exact solution.
    """
    pairs = _aggregate_rep_account_pairs(deals, penalty)
    overall_win_rate = pairs.selectExpr("coalesce(sum(won) / sum(closed), 0)").first()[
        0
    ]
    excess_wins = f"won - closed * {to_sql_literal(overall_win_rate)}"
    account_excess_wins = (
        f"account_won - account_closed * {to_sql_literal(overall_win_rate)}"
    )
    reps = materialize(
        pairs.groupBy("sales_agent").agg(
            *alias_columns(
                closed_deals="sum(closed)",
                raw_win_rate="sum(won) / sum(closed)",
                diagonal=f"{penalty} + sum(closed * (1 - share))",
                row_sum=f"{penalty} * (1 + sum(share))",
                residual=f"sum({excess_wins} - share * ({account_excess_wins}))",
                adjusted_win_rate=to_sql_literal(overall_win_rate),
                direction="0D",
            )
        )
    )
    prev_residual_norm_sq = None
    for _ in range(_MAX_ITERATIONS):
        # The matrix is diagonally dominant, so max(|residual| / row_sum) bounds the error.
        residual_norm_sq, error_bound, lowest_rate = reps.selectExpr(
            "sum(residual * residual / diagonal)",
            "coalesce(max(abs(residual) / row_sum), 0)",
            f"greatest(min(abs(adjusted_win_rate)), {to_sql_literal(_MIN_RATE)})",
        ).first()
        if error_bound <= tolerance * lowest_rate:
            return reps.select(
                "sales_agent", "closed_deals", "raw_win_rate", "adjusted_win_rate"
            )
        beta = (
            residual_norm_sq / prev_residual_norm_sq if prev_residual_norm_sq else 0.0
        )
        direction = F.expr(f"residual / diagonal + {to_sql_literal(beta)} * direction")
        reps = _with_matrix_vector_product(
            reps.withColumn("direction", direction), pairs, penalty
        )
        step_size = to_sql_literal(
            residual_norm_sq / reps.selectExpr("sum(direction * response)").first()[0]
        )
        reps = reps.withColumns(
            {
                "adjusted_win_rate": F.expr(
                    f"adjusted_win_rate + {step_size} * direction"
                ),
                "residual": F.expr(f"residual - {step_size} * response"),
            }
        )
        prev_residual_norm_sq = residual_norm_sq
    raise ArithmeticError(f"Rep effects did not settle within {_MAX_ITERATIONS} steps")


def _aggregate_rep_account_pairs(deals: DataFrame, penalty: float) -> DataFrame:
    """Count closed and won deals per rep and account.

    ``share`` is the rep's fraction of the account's closed deals, with ``penalty`` added to the
    denominator.
    """
    pairs = materialize(
        deals.filter("is_closed AND sales_agent IS NOT NULL AND account IS NOT NULL")
        .groupBy("sales_agent", "account")
        .agg(*alias_columns(closed=measures.DEALS, won=measures.WON_DEALS))
    )
    account_totals = materialize(
        pairs.groupBy("account").agg(
            *alias_columns(account_closed="sum(closed)", account_won="sum(won)")
        )
    )
    share = F.expr(f"closed / (account_closed + {to_sql_literal(float(penalty))})")
    return materialize(pairs.join(account_totals, "account").withColumn("share", share))


def _with_matrix_vector_product(
    reps: DataFrame, pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the system matrix times ``direction``, and materialize the result."""
    account_sums = materialize(
        pairs.join(reps.select("sales_agent", "direction"), "sales_agent")
        .groupBy("account")
        .agg(*alias_columns(push="sum(closed * direction)"))
    )
    rep_corrections = (
        pairs.join(account_sums, "account")
        .groupBy("sales_agent")
        .agg(*alias_columns(absorbed="sum(share * push)"))
    )
    matvec = F.expr(
        f"(closed_deals + {to_sql_literal(float(penalty))}) * direction - absorbed"
    )
    return materialize(
        reps.join(rep_corrections, "sales_agent")
        .withColumn("response", matvec)
        .drop("absorbed")
    )
