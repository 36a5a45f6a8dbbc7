"""Verified CSV extracts of tables, for tools that can only read files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealwright.functions.expressions import to_sql_literal, to_sql_list
from dealwright.operators.differences import checksum
from dealwright.primitives.concurrency import run_in_parallel
from dealwright.primitives.frames import union_all
from dealwright.sources.csv_files import read_csv, write_csv
from dealwright.sources.files import Folder
from dealwright.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

MANIFEST = "manifest"


class ExtractMismatchError(Exception):
    """Raised when an extract's checksum does not match that of its source table."""


def write_extracts(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write each table to ``<folder>/<name>``, then write the manifest once all are verified.

    Extracts are never overwritten or appended to, so the target folders must not already exist.
    """
    if existing := [
        name for name in (*tables, MANIFEST) if Folder(spark, folder).exists(name)
    ]:
        raise FileExistsError(
            f"Clear {', '.join(existing)} from {folder} before exporting again"
        )

    def write_and_verify(name: str) -> DataFrame:
        source_df, path = tables[name], f"{folder}/{name}"
        write_csv(source_df, path)
        parsed_df = read_csv(spark, path, source_df.schema, keep_empty_text=True)
        extract_df = materialize(parsed_df, codec=HIGH_COMPRESSION_CODEC)
        if checksum(extract_df) != checksum(source_df):
            raise ExtractMismatchError(path)
        return _compute_control_totals(name, extract_df)

    totals = run_in_parallel(
        spark, {name: partial(write_and_verify, name) for name in tables}
    )
    manifest = materialize(union_all(totals.values()))
    write_csv(manifest.coalesce(1), f"{folder}/{MANIFEST}")
    return manifest


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    """Compute per-column control totals that consumers can use to reconcile their loads."""
    stack_rows = []
    for position, (column, dtype) in enumerate(df.dtypes, 1):
        length_expr, total_expr = "NULL", "NULL"
        if dtype == "string":
            length_expr = f"coalesce(sum(length({column})), 0)"
        elif dtype != "date":
            total_expr = f"coalesce(sum(CAST({column} AS DECIMAL(28, 6))), 0)"
        stack_rows.append(
            f"{to_sql_list([column, position])}, count(*), count_if({column} IS NULL),"
            f" bigint({length_expr}), double({total_expr})"
        )
    aliases = "column_name, column_no, row_count, null_count, text_length, value_total"
    return df.selectExpr(
        f"{to_sql_literal(name)} AS mart",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({aliases})",
    )
