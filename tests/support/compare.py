"""Reading results into Python and holding them against DuckDB."""

import math
from pathlib import Path

import duckdb
import pandas as pd

from dealwright.plans.expected import build_expected_sql
from dealwright.sources.schemas import SCHEMAS


def rows(frame, *columns):
    """The frame's rows as tuples, in its own order. Timestamps are aware of their zone."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def column(frame, name):
    """One column's values, in the frame's order."""
    return [value for (value,) in rows(frame, name)]


def run_sql(sql, data_dir):
    """The column names and rows of a DuckDB query over the tables in ``data_dir``."""
    connection = duckdb.connect()
    try:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.execute(sql)
        return [entry[0] for entry in result.description], result.fetchall()
    finally:
        connection.close()


def expected_table(name, data_dir):
    """The relation of the named SQL file, as a pandas table."""
    names, values = run_sql(build_expected_sql(name), data_dir)
    return pd.DataFrame(values, columns=names)


def assert_matches_sql(frame, name, data_dir):
    """The frame has the columns and the rows of the named SQL file."""
    names, wanted = run_sql(build_expected_sql(name), data_dir)
    assert frame.columns == names
    assert_same_rows(rows(frame), wanted)


def assert_same_rows(actual, wanted):
    """Both hold the same rows equally often, with doubles equal to twelve digits."""
    assert len(actual) == len(wanted)
    for got, want in zip(
        sorted(actual, key=_row_sort_key),
        sorted(wanted, key=_row_sort_key),
        strict=True,
    ):
        assert all(map(_values_match, got, want)) and len(got) == len(
            want
        ), f"{got} != {want}"


def _values_match(got, want):
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-12)
    return got == want


def _row_sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
