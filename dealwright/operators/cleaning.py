"""Staging: trim names, round money to cents and classify each row. Duplicates are preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealwright.functions import rules
from dealwright.functions.expressions import alias_columns
from dealwright.functions.numbers import to_money
from dealwright.functions.text import trim_unicode_spaces


def clean_opportunities(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean deals with a non-null id. The ``carry`` columns are passed through and come first.

    A null ``close_value`` becomes 0. Derived columns use the untrimmed stage, so a deal stored as
    ``' Won'`` is output as ``'Won'`` but still counts as open.
    """
    return raw_df.filter("opportunity_id IS NOT NULL").select(
        *carry,
        "opportunity_id",
        *alias_columns(
            sales_agent=trim_unicode_spaces("sales_agent"),
            product=trim_unicode_spaces("product"),
            account=trim_unicode_spaces("account"),
            deal_stage=trim_unicode_spaces("deal_stage"),
            engage_date="engage_date",
            close_date="close_date",
            close_value=to_money("coalesce(close_value, 0)"),
            **rules.outcome_flags(),
            days_to_close=rules.days_to_close(),
            stage_order=rules.stage_order(),
        ),
    )


def clean_accounts(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean accounts with a non-null name, adding size and revenue tiers from unrounded values."""
    return raw_df.filter("account IS NOT NULL").select(
        *carry,
        *alias_columns(
            account=trim_unicode_spaces("account"),
            sector=trim_unicode_spaces("sector"),
            year_established="year_established",
            revenue=to_money("revenue", precision=15),
            employees="employees",
            office_location=trim_unicode_spaces("office_location"),
            subsidiary_of=trim_unicode_spaces("subsidiary_of"),
            account_size_tier=rules.account_size_tier(),
            revenue_tier=rules.revenue_tier(),
        ),
    )


def clean_sales_teams(raw_df: DataFrame) -> DataFrame:
    """Trim agent, manager and office names, dropping rows with a null ``sales_agent``."""
    return raw_df.filter("sales_agent IS NOT NULL").select(
        *alias_columns(
            sales_agent=trim_unicode_spaces("sales_agent"),
            manager=trim_unicode_spaces("manager"),
            regional_office=trim_unicode_spaces("regional_office"),
        )
    )


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Clean product names, series and list prices, dropping rows with a null ``product``."""
    return raw_df.filter("product IS NOT NULL").select(
        *alias_columns(
            product=trim_unicode_spaces("product"),
            series=trim_unicode_spaces("series"),
            sales_price=to_money("sales_price"),
        )
    )


def revenue_tier_scaled(
    raw_df: DataFrame, revenue_unit: int = rules.REVENUE_UNIT
) -> DataFrame:
    """Return each raw account's revenue tier before and after scaling its revenue to dollars."""
    return (
        raw_df.filter("account IS NOT NULL")
        .select(
            *alias_columns(
                account=trim_unicode_spaces("account"),
                revenue_dollars=rules.normalize_revenue(unit=revenue_unit),
                unscaled_tier=rules.revenue_tier(),
            )
        )
        .withColumn("revenue_tier", rules.revenue_tier("revenue_dollars"))
    )
