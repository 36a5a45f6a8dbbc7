"""Models that predict a deal's win probability and sales cycle length.

Both models train on deals closed on or before a cutoff and are tested on those closed later.
Features come only from a deal's product, rep and account, never its stage, close date or value.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.learning.additive import AdditiveModel
from dealwright.primitives.frames import attach, join_null_safe, exclude_duplicated_keys
from dealwright.sources.scratch import materialize

# Low-cardinality factors come first, so the large effect tables are joined least often. Product is
# fitted twice because a single Newton step underestimates a strong effect on the log-odds.
_SEGMENT_KEYS = ("account_size_tier", "sector")
_WIN_FACTORS = (
    ("product",),
    ("product",),
    _SEGMENT_KEYS,
    ("sales_agent",),
    ("account",),
)
_CYCLE_FACTORS = (("product",), _SEGMENT_KEYS, ("sales_agent",))

# Number of probability bins used to compute ROC AUC.
_ROC_BINS = 10_000


@dataclass(frozen=True)
class Predictions:
    """Materialized predictions, with holdout ``quality`` metrics for the model and a baseline."""

    rows: DataFrame
    quality: DataFrame


def win_probability_model(
    deals: DataFrame, accounts: DataFrame, cutoff: date
) -> Predictions:
    """Predict the win probability of each open deal and each deal closed after the cutoff.

    The baseline is the product's smoothed win rate; the metrics are ROC AUC and log loss.
    """
    train_df, scoring_df = _train_test_split(deals, accounts, cutoff)
    model = AdditiveModel.fit(train_df, "int(is_won)", _WIN_FACTORS, logistic=True)
    predictions = materialize(model.predict(scoring_df, "model"))
    baseline_df = train_df.groupBy("product").agg(
        *alias_columns(baseline="(count_if(is_won) + 1) / (count(*) + 2)")
    )
    test_df = join_null_safe(
        predictions.filter("deal_set = 'test'"), baseline_df, ["product"], "left"
    )
    return Predictions(
        predictions.selectExpr(
            "opportunity_id",
            "deal_set",
            "if(deal_set = 'test', is_won, NULL) AS won",
            "model AS win_probability",
        ),
        _evaluate_classifier(
            _unpivot_predictions(test_df.fillna({"baseline": 0.5}), "is_won")
        ),
    )


def sales_cycle_model(
    deals: DataFrame, accounts: DataFrame, cutoff: date
) -> Predictions:
    """Predict days to close and the close date for dated deals open or closed after the cutoff.

    Cycle lengths are long-tailed, so the model is fitted on a log scale and then shifted by the
    median residual, which minimizes absolute error. The baseline is the mean per product.
    """
    has_valid_dates = (
        "engage_date IS NOT NULL AND (deal_set = 'open' OR days_to_close >= 0)"
    )
    train_df, scoring_df = (
        df.filter(has_valid_dates) for df in _train_test_split(deals, accounts, cutoff)
    )
    model = AdditiveModel.fit(
        train_df, "log1p(days_to_close)", _CYCLE_FACTORS, logistic=False
    )
    median_residual, mean_days = (
        model.predict(train_df, "log_days")
        .selectExpr(
            "coalesce(percentile_approx(log1p(days_to_close) - log_days, 0.5, 1000), 0)",
            "coalesce(avg(days_to_close), 0)",
        )
        .first()
    )
    predictions = materialize(
        model.predict(scoring_df, "log_days").withColumn(
            "model",
            F.expr(f"greatest(expm1(log_days + {to_sql_literal(median_residual)}), 0)"),
        )
    )
    baseline_df = train_df.groupBy("product").agg(
        *alias_columns(baseline="avg(days_to_close)")
    )
    test_df = predictions.filter("deal_set = 'test'").join(
        baseline_df, "product", "left"
    )
    return Predictions(
        predictions.selectExpr(
            "opportunity_id",
            "deal_set",
            "days_to_close AS actual_days",
            "model AS predicted_days",
            "date_add(engage_date, int(ceil(model))) AS expected_close_date",
        ),
        _unpivot_predictions(test_df.fillna({"baseline": mean_days}), "days_to_close")
        .groupBy("predictor")
        .agg(
            *alias_columns(
                test_rows="count(*)", mean_absolute_error="avg(abs(predicted - actual))"
            )
        ),
    )


def _train_test_split(
    deals: DataFrame, accounts: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split deals into training and scoring (test and open) sets. Drop ambiguous duplicate ids."""
    deal_set = f"""
        CASE WHEN NOT is_closed THEN 'open'
             WHEN close_date <= {to_sql_literal(cutoff)} THEN 'training'
             WHEN close_date > {to_sql_literal(cutoff)} THEN 'test' END"""
    facts = deals.select(
        "opportunity_id",
        "sales_agent",
        "product",
        "account",
        "engage_date",
        "is_won",
        "days_to_close",
        *alias_columns(deal_set=deal_set),
    )
    segments = materialize(
        accounts.groupBy("account").agg(
            *alias_columns(**{name: f"min({name})" for name in _SEGMENT_KEYS})
        )
    )
    examples = materialize(
        attach(exclude_duplicated_keys(facts, "opportunity_id"), segments, "account")
    )
    return examples.filter("deal_set = 'training'"), examples.filter(
        "deal_set != 'training'"
    )


def _unpivot_predictions(test_df: DataFrame, label_col: str) -> DataFrame:
    return test_df.selectExpr(
        f"{label_col} AS actual",
        "stack(2, 'model', model, 'baseline', baseline) AS (predictor, predicted)",
    )


def _evaluate_classifier(predictions: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("predictor").orderBy("bin")
    return (
        predictions.groupBy(
            "predictor", *alias_columns(bin=f"int(predicted * {_ROC_BINS})")
        )
        .agg(
            *alias_columns(
                wins="double(count_if(actual))",
                losses="double(count_if(NOT actual))",
                surprise="-sum(ln(if(actual, predicted, 1 - predicted)))",
            )
        )
        .withColumn("losses_so_far", F.sum("losses").over(cumulative_window))
        .groupBy("predictor")
        .agg(
            *alias_columns(
                test_rows="bigint(sum(wins + losses))",
                roc_area="try_divide(sum(wins * (losses_so_far - losses / 2)),"
                " sum(wins) * sum(losses))",
                log_loss="sum(surprise) / sum(wins + losses)",
            )
        )
    )
