"""An additive model for high-cardinality categorical features, such as reps and accounts.

A prediction is an intercept plus one effect per factor. Effects are DataFrames joined to the input,
so unlike a coefficient vector they do not need to fit on a single machine.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.primitives.frames import join_null_safe
from dealwright.sources.scratch import materialize

# Clip log-odds to this bound to keep every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 15


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts a number or, if ``logistic``, a probability. Unseen levels have no effect."""

    logistic: bool
    intercept: float
    effects: tuple[tuple[Sequence[str], DataFrame], ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        factors: Sequence[Sequence[str]],
        logistic: bool,
    ) -> "AdditiveModel":
        """Fit each factor (a sequence of columns) to the residuals of the preceding factors."""
        count, total = df.selectExpr("count(*)", f"coalesce(sum({target}), 0)").first()
        intercept = (
            math.log((total + 1) / (count - total + 1))
            if logistic
            else total / max(count, 1)
        )
        model = cls(logistic, intercept)
        for factor in factors:
            model = model._with_factor(df, target, factor)
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as the column ``output_col``."""
        terms = [to_sql_literal(float(self.intercept))]
        joined_df = df
        for index, (factor, effects) in enumerate(self.effects):
            renamed_effects = effects.withColumnRenamed("effect", f"_effect_{index}")
            joined_df = join_null_safe(joined_df, renamed_effects, factor, "left")
            terms.append(f"coalesce(_effect_{index}, 0)")
        prediction = " + ".join(terms)
        if self.logistic:
            log_odds = (
                f"greatest(-{_MAX_LOG_ODDS}, least({_MAX_LOG_ODDS}, {prediction}))"
            )
            prediction = f"1 / (1 + exp(-{log_odds}))"
        return joined_df.select(*df.columns, *alias_columns(**{output_col: prediction}))

    def _with_factor(
        self, df: DataFrame, target: str, factor: Sequence[str]
    ) -> "AdditiveModel":
        """Add a factor using one Newton step per level, with empirical Bayes shrinkage to zero.

        Shrinkage weakens as the variance between levels grows beyond what noise explains. The
        factor is skipped if noise explains all of that variance.
        """
        level_stats = materialize(
            self.predict(df, "fitted")
            .groupBy(*factor)
            .agg(
                *alias_columns(
                    residual=f"sum({target} - fitted)",
                    squared=f"sum(pow({target} - fitted, 2))",
                    weight=(
                        "sum(fitted * (1 - fitted))"
                        if self.logistic
                        else "double(count(*))"
                    ),
                )
            )
        )
        noise_var, signal_var = level_stats.selectExpr(
            "sum(squared) / sum(weight)",
            "(sum(residual * residual / weight) - count(*) * sum(squared) / sum(weight))"
            " / sum(weight)",
        ).first()
        if signal_var is None or signal_var <= 0:
            return self
        effect = F.expr(
            f"residual / (weight + {to_sql_literal(noise_var / signal_var)})"
        )
        effects = level_stats.select(*factor, effect.alias("effect"))
        return replace(self, effects=(*self.effects, (factor, effects)))
