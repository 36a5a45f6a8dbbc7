"""Data profiling with exact per-column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField

from dealwright.functions.expressions import to_sql_list, alias_columns, quoted
from dealwright.functions.text import trim_unicode_spaces
from dealwright.operators.checks import Check
from dealwright.primitives.frames import create_literal_df, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's nulls, cardinality, skew and string statistics in one pass per table.

    ``top_count`` is how often the most frequent value occurs. ``padded_count``, ``max_length`` and
    ``text_length`` are null for columns that are not strings. Lengths are in code points.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_exprs = []
        for field in df.schema:
            stack_exprs.append(f"{len(column_metadata)}, {_as_text_or_number(field)}")
            column_metadata.append(
                (
                    len(column_metadata),
                    table_name,
                    field.name,
                    field.dataType.simpleString(),
                )
            )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (id, text, number)"
            )
        )
    statistics = (
        union_all(unpivoted_dfs)
        .groupBy("id", "text", "number")
        .count()
        .withColumns(
            {
                "filled": F.expr("text IS NOT NULL OR number IS NOT NULL"),
                "core": trim_unicode_spaces("text"),
            }
        )
        .groupBy("id")
        .agg(
            *alias_columns(
                row_count="sum(count)",
                null_count="sum(if(filled, 0, count))",
                distinct_count="count_if(filled)",
                top_count="max(if(filled, count, 0))",
                padded_count="sum(if(core != text, count, 0))",
                max_length="max(length(text))",
                text_length="sum(length(text) * count)",
            )
        )
    )
    metadata_df = create_literal_df(
        statistics.sparkSession,
        column_metadata,
        "id int, table_name string, column_name string, data_type string",
    )
    string_metrics = {
        name: F.expr(f"if(data_type = 'string', {name}, NULL)")
        for name in ("padded_count", "max_length", "text_length")
    }
    return (
        metadata_df.join(statistics, "id", "left")
        .fillna(0)
        .withColumns(string_metrics)
        .drop("id")
    )


def flag_documented(profile: DataFrame, data_dictionary: DataFrame) -> DataFrame:
    """Flag whether each profiled column has a description in the data dictionary."""
    documented_columns = (
        data_dictionary.filter("description IS NOT NULL")
        .selectExpr("table_name", "field_name AS column_name", "true AS documented")
        .distinct()
    )
    return profile.join(
        documented_columns, ["table_name", "column_name"], "left"
    ).fillna({"documented": False})


def describe_relations(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each column's position, type, row and null counts, and the names of its checks."""

    def build_stack_expr(
        relation: str, position: int, column: str, data_type: str
    ) -> str:
        check_names = sorted(
            c.name for c in checks if (c.relation, c.column) == (relation, column)
        )
        literals = to_sql_list(
            [relation, position, column, data_type, ", ".join(check_names) or None]
        )
        return f"{literals}, total, total - filled[{position - 1}]"

    summaries = []
    for relation, df in relations.items():
        non_null_counts = ", ".join(f"count({quoted(column)})" for column in df.columns)
        stack_exprs = [
            build_stack_expr(relation, n, *column)
            for n, column in enumerate(df.dtypes, 1)
        ]
        summaries.append(
            df.selectExpr(
                "count(*) AS total", f"array({non_null_counts}) AS filled"
            ).selectExpr(
                f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS"
                " (relation, column_no, column_name, data_type, checks, row_count, null_count)"
            )
        )
    return union_all(summaries)


def _as_text_or_number(field: StructField) -> str:
    """Build SQL that encodes a field as a (string, double) pair.

    Dates, integers and doubles fit a double exactly, so they skip string formatting.
    """
    column = quoted(field.name)
    if isinstance(field.dataType, DateType):
        return f"string(NULL), double(unix_date({column}))"
    if isinstance(field.dataType, IntegerType | DoubleType):
        return f"string(NULL), double({column})"
    return f"string({column}), double(NULL)"
