"""Test row-level rules at boundary values and verify rounding against exact fractions."""

import math
import random
import sys
import unicodedata
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dealwright.functions import csv_fields, dates, numbers, rules, scores, text
from dealwright.functions.expressions import to_sql_literal
from dealwright.primitives.frames import create_literal_df
from tests.support.compare import column
from tests.support.tables import TODAY, utc


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on column ``x`` against {input: expected} cases."""

    def assert_cases(expression, data_type, cases):
        input_df = create_literal_df(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        results = column(input_df.select(expression.alias("y")), "y")
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def round_half_away_from_zero(value: Fraction) -> int:
    return int(math.copysign(math.floor(abs(value) + Fraction(1, 2)), value))


def test_space_separators_match_unicode_zs_category():
    all_chars = map(chr, range(sys.maxunicode + 1))
    assert set(text.SPACE_SEPARATORS) == {
        c for c in all_chars if unicodedata.category(c) == "Zs"
    }


def test_trimming_keeps_tabs_and_inner_spaces(check):
    padded = f"{text.SPACE_SEPARATORS}é b{text.SPACE_SEPARATORS}"
    cases = {
        padded: "é b",
        "  a  b ": "a  b",
        " a\t": "a\t",
        "\nÅ ": "\nÅ",
        "  ": "",
        None: None,
    }
    check(text.trim_unicode_spaces("x"), "string", cases)


def test_normalize_name_keeps_letters_digits_and_accents(check):
    check(
        text.normalize_name("x"),
        "string",
        {"É. & Co_2": "éco2", "Торг 𠮷": "торг𠮷", "²!": ""},
    )


def test_sql_literals_escape_quotes_and_backslashes(check):
    value = 'it\'s \\ "so"\n'
    check(F.expr(f"x = {to_sql_literal(value)}"), "string", {value: True})
    check(F.length("x"), "string", {value: len(value)})


def test_to_money_rounds_after_scaling_to_cents(check):
    rng = random.Random(0)
    values = [1.005, 0.125, -0.125, 2.675, 0.004999999999999999, 9_999_999_999.99]
    values += [rng.randint(-(10**9), 10**9) / 1000 for _ in range(300)]
    expected = {
        value: Decimal(round_half_away_from_zero(Fraction(value * 100))) / 100
        for value in values
    }
    check(numbers.to_money("x"), "double", expected | {None: None})


@pytest.mark.parametrize("value", [1e10, -9_999_999_999.995, math.nan, math.inf])
def test_to_money_rejects_out_of_range_values_without_ansi_mode(check, settings, value):
    settings({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(Exception, match="does not fit"):
        check(numbers.to_money("x"), "double", {value: None})


@pytest.mark.parametrize("divisor", [-8, 3, 20, 400])
def test_rounded_ratio_matches_exact_arithmetic(check, divisor):
    expected = {
        value: round_half_away_from_zero(Fraction(10 * value, divisor)) / 10
        for value in range(-60, 61)
    }
    check(numbers.rounded_ratio("x", str(divisor), 1), "bigint", expected)


def test_division_by_zero_returns_null(check):
    check(numbers.percent("1", "x"), "int", {0: None, None: None, 3: 33.3, 2000: 0.1})


def test_stage_rules_require_exact_match(check):
    stages = ["Won", "Lost", "Engaging", "Prospecting", " Won", "won", None]
    flags = rules.outcome_flags("x")
    check(
        flags["is_closed"],
        "string",
        {stage: stage in ("Won", "Lost") for stage in stages},
    )
    check(flags["is_won"], "string", {stage: stage == "Won" for stage in stages})
    check(
        rules.stage_order("x"),
        "string",
        dict(zip(stages, [3, 3, 2, 1, 0, 0, 0], strict=True)),
    )


def test_account_tiers(check):
    sizes = {99: "SMB", 100: "Mid-Market", 999: "Mid-Market", 1000: "Enterprise"}
    check(rules.account_size_tier("x"), "int", sizes | {None: "Enterprise"})
    revenues = {9999999.999: "Small", 1e7: "Medium", 1e8: "Medium", 1e8 + 0.01: "Large"}
    check(rules.revenue_tier("x"), "double", revenues | {None: "Large"})
    check(
        rules.normalize_revenue("x"),
        "double",
        {-1.0: -1.0, 2.5: 2.5e6, 1e5: 1e5, None: None},
    )


def test_age_rules(check):
    check(rules.is_stalled("x"), "int", {30: False, 31: True, None: False})
    buckets = {
        -1: "0-30",
        30: "0-30",
        31: "31-60",
        60: "31-60",
        61: "61-90",
        90: "61-90",
    }
    buckets |= {91: "91-180", 180: "91-180", 181: "180+", None: "180+"}
    check(
        rules.age_bucket("x"),
        "int",
        {days: f"{label} days" for days, label in buckets.items()},
    )


def test_tenure_buckets(check):
    buckets = {-1: "0-1 year", 364: "0-1 year", 365: "1-2 years", 729: "1-2 years"}
    buckets |= {730: "2-3 years", 1094: "2-3 years", 1095: "3+ years"}
    cases = {TODAY - timedelta(days): label for days, label in buckets.items()}
    check(
        rules.tenure_columns("x", TODAY)["tenure_bucket"],
        "date",
        cases | {None: "3+ years"},
    )


def test_score_components_and_tiers(check):
    recency = {
        -1: 100,
        14: 100,
        15: 75,
        30: 75,
        31: 40,
        60: 40,
        61: 15,
        90: 15,
        91: 0,
        None: 0,
    }
    check(scores.recency_score("x"), "int", recency)
    check(
        scores.stage_score("x"),
        "string",
        {"Engaging": 70, "Prospecting": 30, "Won": 0, None: 0},
    )
    accounts = {"Large": 100, "Medium": 60, "Small": 30, None: 0}
    check(scores.account_quality_score("x"), "string", accounts)
    check(scores.history_score("x"), "double", {49.4: 49.0, 49.5: 50.0, 50.5: 51.0})
    check(
        scores.deal_tier("x"),
        "double",
        {44.9: "Cold", 45.0: "Warm", 69.9: "Warm", 70.0: "Hot"},
    )


@pytest.mark.parametrize("change", [{"stage_weight": 40}, {"warm_from": 80}])
def test_rejects_inconsistent_scoring_rules(change):
    with pytest.raises(ValueError):
        scores.ScoringRules(**change)


def test_day_boundaries_use_utc(check):
    days = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        dates.MICROS_PER_DAY - 1: date(1970, 1, 1),
    }
    check(dates.utc_date("timestamp_micros(x)"), "bigint", days)
    check(dates.utc_midnight("x"), "date", {TODAY: utc("2025-06-30")})


def test_formats_period_indexes_as_labels(check):
    new_year = date(2025, 1, 1)
    month = dates.month_index_from_date(new_year)
    quarter = dates.quarter_index_from_date(new_year)
    check(
        dates.format_month_index("x"),
        "int",
        {month: "2025-01", month - 1: "2024-12", None: None},
    )
    check(
        dates.format_quarter_index("x"),
        "int",
        {quarter: "2025-Q1", quarter - 1: "2024-Q4"},
    )


def test_split_fields_enforces_strict_csv_quoting(check):
    cases = {
        'a,"b,""c""",': ["a", 'b,"c"', None],
        '"", x ': [None, " x "],
        '"' + '""x' * 20_000 + '"': ['"x' * 20_000],
        'a"b': None,
        '"a': None,
        '"a" ,b': None,
    }
    check(csv_fields.split_fields("x"), "string", cases)


def test_strict_date_accepts_only_valid_iso_dates(check):
    invalid = ["2023-02-29", "2024-2-29", "2024-02-29 ", "0000-01-01", "２０２４-02-29"]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    check(csv_fields.strict_date("x"), "string", cases)
