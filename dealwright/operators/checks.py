"""Data quality checks. Each check returns its violations and passes if there are none."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.functions.expressions import (
    to_sql_literal,
    to_sql_list,
    alias_columns,
    quoted,
)
from dealwright.primitives.frames import create_literal_df, union_all

_WON_WITHOUT_VALUE = "is_won AND close_value <= 0"


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in ``columns``, with that column's name in ``column_name``."""
    null_column_exprs = ", ".join(
        f"if({quoted(name)} IS NULL, {to_sql_literal(name)}, NULL)" for name in columns
    )
    return (
        df.filter(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))
        .selectExpr(f"stack({len(columns)}, {null_column_exprs}) AS column_name", "*")
        .filter("column_name IS NOT NULL")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values as a string ``value`` and ``n_records``."""
    return _run_single_check(df, unique("rows", column))


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return non-null values that are not in ``values``, as ``value`` and ``n_records``."""
    return _run_single_check(df, accepted_values("rows", column, values))


def check_won_value_positive(deals: DataFrame) -> DataFrame:
    """Return cleaned won deals with a non-positive value, including nulls cleaned to zero."""
    return deals.filter(_WON_WITHOUT_VALUE)


@dataclass(frozen=True)
class Check:
    """A declarative check on one column of a named relation.

    Rows matching the ``suspect`` predicate are counted per column value, and the ``failures``
    expression converts each value's ``n_records`` to a failure count. If the column is copied row
    for row from an upstream relation, set ``source`` to read that relation instead.
    """

    relation: str
    column: str
    name: str
    suspect: str
    failures: str = "n_records"
    source: str | None = None

    def at_source(self) -> "Check":
        """Resolve the check to its source relation. Checks that resolve identically run once."""
        return replace(self, relation=self.source or self.relation, source=None)


def not_null(relation: str, column: str) -> Check:
    """Build a not-null check that counts one failure per null row."""
    return Check(relation, column, "not_null", f"{quoted(column)} IS NULL")


def unique(relation: str, column: str) -> Check:
    """Build a uniqueness check that counts one failure per duplicated value."""
    return Check(
        relation,
        column,
        "unique",
        f"{quoted(column)} IS NOT NULL",
        "int(n_records > 1)",
    )


def accepted_values(relation: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct value not in ``values``."""
    is_invalid = f"{quoted(column)} NOT IN ({to_sql_list(values)})"
    return Check(relation, column, "accepted_values", is_invalid, failures="1")


def won_value_positive(relation: str) -> Check:
    """Build a check that counts one failure per won deal with a non-positive value."""
    return Check(relation, "close_value", "won_value_positive", _WON_WITHOUT_VALUE)


def find_failing_values(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return the values that fail the checks, with their relation, column and row count."""
    violations = _evaluate_checks(relations, checks)
    return violations.join(
        _build_check_lookup(violations.sparkSession, checks), "check_no"
    ).select("relation", "column_name", "value", "n_records")


def quality_report(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its pass/fail status and failure count."""
    totals = (
        _evaluate_checks(relations, checks)
        .groupBy("check_no")
        .agg(*alias_columns(failures="sum(failures)"))
    )
    return (
        _build_check_lookup(totals.sparkSession, checks)
        .join(totals, "check_no", "left")
        .fillna({"failures": 0})
        .withColumn("passed", F.expr("failures = 0"))
        .drop("check_no")
    )


def _run_single_check(df: DataFrame, check: Check) -> DataFrame:
    return _evaluate_checks({check.relation: df}, [check]).select("value", "n_records")


def _deduplicate_checks(checks: Sequence[Check]) -> list[Check]:
    return list(dict.fromkeys(check.at_source() for check in checks))


def _evaluate_checks(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Compute the failing values of all checks with one scan per relation and a single shuffle."""
    checks = _deduplicate_checks(checks)
    exprs_by_relation = defaultdict(list)
    for check_no, check in enumerate(checks):
        exprs_by_relation[check.relation].append(
            f"if({check.suspect}, {check_no}, NULL),"
            f" if({check.suspect}, string({quoted(check.column)}), NULL)"
        )
    candidates = union_all(
        relations[name].selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (check_no, value)"
        )
        for name, pairs in exprs_by_relation.items()
    )
    failure_cases = " ".join(
        f"WHEN {n} THEN {check.failures}" for n, check in enumerate(checks)
    )
    return (
        candidates.filter("check_no IS NOT NULL")
        .groupBy("check_no", "value")
        .agg(*alias_columns(n_records="count(*)"))
        .withColumn("failures", F.expr(f"CASE check_no {failure_cases} END"))
        .filter("failures > 0")
    )


def _build_check_lookup(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    distinct_checks = _deduplicate_checks(checks)
    return create_literal_df(
        spark,
        [
            (distinct_checks.index(c.at_source()), c.relation, c.column, c.name)
            for c in checks
        ],
        "check_no int, relation string, column_name string, check_name string",
    )
