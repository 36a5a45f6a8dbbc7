"""Register Parquet folders as persistent tables and views in the session catalog.

These are metadata-only operations: folders are fully written before they are registered, and no
statement here drops a table or modifies a file.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from dealwright.functions.expressions import to_sql_literal, quoted


def point_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    description: str,
    column_descriptions: Mapping[str, str],
) -> None:
    """Create an external table over ``folder``, or atomically update its location if it exists.

    Other sessions that have already read the table need ``REFRESH TABLE`` to see the change.
    """
    if spark.catalog.tableExists(name):
        is_external = spark.catalog.getTable(name).tableType == "EXTERNAL"
        columns = [
            (column.name, column.dataType) for column in spark.catalog.listColumns(name)
        ]
        if not is_external or columns != [
            (c.name, c.dataType.simpleString()) for c in schema
        ]:
            raise ValueError(
                f"{name} exists and is not an external table with these columns"
            )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(folder)}")
        return
    column_ddl = ", ".join(
        f"{quoted(c.name)} {c.dataType.simpleString()}{_build_comment_clause(column_descriptions.get(c.name))}"
        for c in schema
    )
    options = f"USING parquet{_build_comment_clause(description)} LOCATION {to_sql_literal(folder)}"
    spark.sql(f"CREATE TABLE {name} ({column_ddl}) {options}")


def point_view(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    description: str,
    column_descriptions: Mapping[str, str],
) -> None:
    """Create or replace a permanent view that selects the schema's columns from ``folder``."""
    column_ddl = ", ".join(
        quoted(c) + _build_comment_clause(column_descriptions.get(c))
        for c in schema.names
    )
    query = (
        f"SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{quoted(folder)}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({column_ddl}){_build_comment_clause(description)} AS {query}"
    )


def _build_comment_clause(comment: str | None) -> str:
    return f" COMMENT {to_sql_literal(comment)}" if comment else ""
