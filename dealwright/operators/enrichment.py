"""Intermediate layer: deals enriched with dimension attributes and stage transition flags."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

from dealwright.functions import rules
from dealwright.functions.dates import month_label
from dealwright.primitives.buckets import Buckets
from dealwright.primitives.frames import attach, attach_salted, fits_broadcast
from dealwright.primitives.groups import build_salt_count_expr

_DIMENSION_COLUMNS = (
    "manager",
    "regional_office",
    "sector",
    "year_established",
    "revenue AS account_revenue",
    "employees",
    "account_size_tier",
    "revenue_tier",
    "office_location",
    "series AS product_series",
    "sales_price AS product_list_price",
)


@dataclass(frozen=True)
class Dimensions:
    """Cleaned team, account and product dimensions, with join settings for :func:`enrich_deals`."""

    teams: DataFrame
    accounts: DataFrame
    products: DataFrame
    parts: Mapping[str, str | None] | None = None
    buckets: Mapping[str, Buckets] = field(default_factory=dict)

    def by_key(self) -> dict[str, DataFrame]:
        """Return a mapping from join key to dimension table."""
        return {
            "sales_agent": self.teams,
            "account": self.accounts,
            "product": self.products,
        }

    def balanced_for(self, deals: DataFrame) -> "Dimensions":
        """Measure key skew in ``deals`` to plan salting and bucketing for non-broadcast joins."""
        large_dimensions = {
            key: df for key, df in self.by_key().items() if not fits_broadcast(df)
        }
        salt_counts = {
            key: build_salt_count_expr(deals, key) for key in large_dimensions
        }
        layouts = (
            Buckets.of(deals, df, key, salt_counts[key])
            for key, df in large_dimensions.items()
        )
        return replace(
            self,
            parts=salt_counts,
            buckets={layout.key: layout for layout in layouts if layout},
        )

    def first_buckets(self) -> Buckets | None:
        """Return the bucket layout of the first large dimension join, if any."""
        return next(iter(self.buckets.values()), None)

    def enrich(
        self,
        deals: DataFrame,
        as_of: date | str,
        large_first: bool = False,
        stored_in: str | None = None,
    ) -> DataFrame:
        """Call :func:`enrich_deals` with these dimensions."""
        return enrich_deals(
            deals,
            *self.by_key().values(),
            as_of,
            large_first=large_first,
            parts=self.parts,
            buckets=self.buckets,
            stored_in=stored_in,
        )


def enrich_deals(
    deals: DataFrame,
    teams: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    as_of: date | str,
    stalled_after_days: int = rules.STALLED_AFTER_DAYS,
    large_first: bool = False,
    parts: Mapping[str, str | None] | None = None,
    buckets: Mapping[str, Buckets] | None = None,
    stored_in: str | None = None,
) -> DataFrame:
    """Enrich cleaned deals with dimension attributes, age, a stalled flag and cohort months.

    Unmatched deals get null attributes, and duplicate dimension keys duplicate the matching deals.
    ``as_of``, a date or the name of a date column, is the reference date and does not filter rows.

    Use ``large_first`` when most columns are read downstream. It runs shuffle joins first, so that
    columns from broadcast dimensions are not shuffled, and joins listed in ``buckets`` eagerly
    write the deals to buckets instead of shuffling. ``stored_in`` is a directory of deals already
    bucketed for the first join. ``parts`` maps each join key to the result of
    ``build_salt_count_expr``. None of these options affects the output rows.
    """
    dimensions = list(Dimensions(teams, accounts, products).by_key().items())
    if large_first:
        dimensions.sort(key=lambda entry: fits_broadcast(entry[1]))
    joined = deals
    for key, dimension in dimensions:
        if large_first and buckets and key in buckets:
            joined = buckets[key].attach(
                joined, dimension, stored_in if joined is deals else None
            )
        elif parts and parts.get(key):
            joined = attach_salted(joined, dimension, key, parts[key], "opportunity_id")
        else:
            joined = attach(joined, dimension, key)
    return (
        joined.selectExpr(*deals.columns, *_DIMENSION_COLUMNS)
        .transform(aged, as_of, stalled_after_days)
        .transform(cohort_months)
    )


def aged(
    deals: DataFrame,
    as_of: date | str,
    stalled_after_days: int = rules.STALLED_AFTER_DAYS,
) -> DataFrame:
    """Compute each deal's age and stalled flag relative to ``as_of``."""
    with_age = deals.withColumn("open_deal_age_days", rules.open_deal_age(as_of))
    return with_age.withColumn("is_stalled", rules.is_stalled(days=stalled_after_days))


def cohort_months(deals: DataFrame) -> DataFrame:
    """Add each deal's engage month and, for won deals only, its close month."""
    return deals.withColumns(
        {
            "engage_cohort_month": month_label("engage_date"),
            "close_cohort_month": month_label("if(is_won, close_date, NULL)"),
        }
    )


def stage_transitions(
    enriched: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per deal, with 0/1 flags for the stages reached and its age at closing.

    The export contains only the current stage, so deals are assumed to have passed all earlier
    stages. Columns in ``extra_columns`` are passed through.
    """
    return enriched.selectExpr(
        "opportunity_id",
        "sales_agent",
        "account",
        "product",
        "regional_office",
        "account_size_tier",
        "product_series",
        "engage_date",
        "close_date",
        "close_value",
        "is_won",
        "is_closed",
        "days_to_close",
        "engage_cohort_month",
        "stage_order AS final_stage_order",
        "deal_stage AS final_stage",
        "1 AS reached_prospecting",
        f"int(stage_order >= {rules.STAGE_ORDER['Engaging']}) AS reached_engaging",
        "int(is_closed) AS reached_terminal",
        "int(is_won) AS reached_won",
        *extra_columns,
    ).withColumn("deal_age_bucket", rules.deal_age_bucket())
