"""Parsing of CSV files stored as a table of lines, so even one file can be parsed in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.csv_fields import (
    split_fields,
    strict_bigint,
    strict_date,
    strict_double,
)
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.primitives.frames import attach
from dealwright.sources.schemas import DEAL_COLUMNS
from dealwright.sources.scratch import materialize

LINE_KEYS = ("line_id", "file_name", "line_no")
STATUS_LOADED = "loaded"

_PARSERS = {
    "engage_date": strict_date,
    "close_date": strict_date,
    "close_value": strict_double,
}


def parse_deal_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into a ``status`` and, if ``loaded``, typed deal columns.

    The error statuses, in order of precedence: ``bad_header`` if the header does not exactly match
    the declared columns, ``bad_shape`` if the line does not have eight well-formed fields, and
    ``bad_value`` if a date or the close value fails to parse. Whitespace is not trimmed.
    """
    valid_header_files = materialize(
        lines.filter(
            f"line_no = 1 AND line_text = {to_sql_literal(','.join(DEAL_COLUMNS))}"
        )
        .selectExpr("file_name", "true AS sound_header")
        .distinct()
    )
    field_exprs = {
        name: f"get(fields, {position})" for position, name in enumerate(DEAL_COLUMNS)
    }
    has_parse_error = " OR ".join(
        f"({field_exprs[name]} IS NOT NULL AND {name} IS NULL)" for name in _PARSERS
    )
    status_expr = f"""
        CASE WHEN sound_header IS NULL THEN 'bad_header'
             WHEN array_size(fields) IS DISTINCT FROM {len(DEAL_COLUMNS)} THEN 'bad_shape'
             WHEN {has_parse_error} THEN 'bad_value'
             ELSE {to_sql_literal(STATUS_LOADED)} END"""
    return (
        lines.filter("line_no > 1")
        .transform(attach, valid_header_files, "file_name")
        .withColumn("fields", split_fields("line_text"))
        .withColumns(
            {
                name: _PARSERS.get(name, F.expr)(field_exprs[name])
                for name in DEAL_COLUMNS
            }
        )
        .withColumn("status", F.expr(status_expr))
        .selectExpr(
            *LINE_KEYS,
            "line_text",
            "status",
            *(
                f"if(status = {to_sql_literal(STATUS_LOADED)}, {name}, NULL) AS {name}"
                for name in DEAL_COLUMNS
            ),
        )
    )


def infer_csv_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, date or string) for each column of each file.

    Only well-formed lines with the same field count as the header are considered. Empty fields are
    compatible with any type.
    """
    parsed_lines = lines.withColumn("fields", split_fields("line_text"))
    header_columns = (
        parsed_lines.filter("line_no = 1 AND fields IS NOT NULL")
        .groupBy("file_name")
        .agg(*alias_columns(fields="min_by(fields, line_id)"))
        .selectExpr(
            "file_name",
            "size(fields) AS width",
            "posexplode(fields) AS (position, name)",
        )
    )
    # Pre-aggregate for each field count so that only the aggregates are joined to the headers.
    type_counts = (
        parsed_lines.filter("line_no > 1")
        .selectExpr(
            "file_name",
            "size(fields) AS width",
            "posexplode(fields) AS (position, field)",
        )
        .filter("field IS NOT NULL")
        .groupBy("file_name", "width", "position")
        .agg(
            *alias_columns(
                filled="count(*)",
                bigints=F.count(strict_bigint("field")),
                doubles=F.count(strict_double("field")),
                dates=F.count(strict_date("field")),
            )
        )
    )
    return header_columns.join(
        type_counts, ["file_name", "width", "position"], "left"
    ).selectExpr(
        "file_name",
        "position + 1 AS column_no",
        "coalesce(name, '') AS column_name",
        """CASE filled WHEN bigints THEN 'bigint' WHEN doubles THEN 'double' WHEN dates THEN 'date'
                       ELSE 'string' END AS inferred_type""",
        "coalesce(filled, 0) AS filled",
    )
