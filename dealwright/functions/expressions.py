"""Helpers for building column lists, SQL literals and CASE expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | float | date | None


def alias_columns(**columns: str | Column) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name=Column`` or ``name="SQL"``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: Constant) -> str:
    """Format a Python constant as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def to_sql_list(values: Iterable[Constant]) -> str:
    """Format Python constants as a comma-separated list of SQL literals."""
    return ", ".join(to_sql_literal(value) for value in values)


def bucketize(
    value: str, upper_bounds: Mapping[int, Constant], default: Constant
) -> Column:
    """Label a value by its first matching inclusive upper bound, or ``default`` if none or null."""
    cases = " ".join(
        f"WHEN {value} <= {bound} THEN {to_sql_literal(label)}"
        for bound, label in upper_bounds.items()
    )
    return F.expr(f"CASE {cases} ELSE {to_sql_literal(default)} END")


def map_with_default(
    value: str, mapping: Mapping[str, Constant], default: Constant
) -> Column:
    """Look up a value in ``mapping``, returning ``default`` for unmapped values and nulls."""
    cases = " ".join(
        f"WHEN {to_sql_literal(key)} THEN {to_sql_literal(entry)}"
        for key, entry in mapping.items()
    )
    return F.expr(f"CASE {value} {cases} ELSE {to_sql_literal(default)} END")
