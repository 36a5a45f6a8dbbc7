"""CSV files with headers: UTF-8, ``yyyy-MM-dd`` dates, quotes escaped by doubling, CRLF or LF.

Spark's built-in reader uses one task per file in multiline mode and is lenient about numbers and
headers. This module reads files as plain text lines, which can be split across tasks. A line break
is inside a field if and only if an odd number of quotes precedes it, so only the few lines with an
odd quote count are sorted, and only multiline records are shuffled. Files with one record per line
need no sorting: they are scanned twice, without being materialized or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dealwright.functions.csv_fields import (
    UNCLOSED_QUOTE_PATTERN,
    to_csv_field_sql,
    extract_leading_fields,
    split_fields,
    cast_field,
    unquote_field,
)
from dealwright.functions.expressions import to_sql_literal, alias_columns, quoted
from dealwright.primitives.groups import Groups, first_after, sum_before
from dealwright.sources.files import Folder
from dealwright.sources.schemas import SCHEMAS
from dealwright.sources.scratch import materialize

CRLF = "\r\n"

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = ("int", "bigint", "double", "date", "boolean")
_LINE_KEYS = ["file", "line_no"]
_TEXT_WITHOUT_TRAILING_CR = (
    r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
)
# Errors identify a line by its number, or by a text prefix if the lines were never numbered.
_LINE_NUMBER = "string(line_no + 1)"
_LINE_LABEL = f"coalesce({_LINE_NUMBER}, '<' || left(text, 60) || '>')"
# Filtering on the split lets the scan prune all but the first split of each file.
_IS_HEADER = "split = 0 AND line_no = 0"


def read_typed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Call :func:`read_csv` with the declared schema of an input table."""
    return read_csv(spark, path, SCHEMAS[table])


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Read a CSV file or folder, failing on a header mismatch, malformed record or invalid value.

    Empty fields become null, unless they are quoted and ``keep_empty_text`` is set. All other
    values are preserved exactly. Blank lines are skipped.
    """
    lines = _read_lines(spark, path)
    records = _try_single_line_records(lines, schema.names)
    if records is None:
        records = _validate_headers_and_flag_data(
            _assemble_records(lines), schema.names
        )
    return _cast_to_schema(_parse_fields(records, len(schema), keep_empty_text), schema)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files and infer their schema, which costs an extra pass over the data."""
    records = _assemble_records(_read_lines(spark, path))
    (names,) = records.filter(_IS_HEADER).agg(F.min(split_fields("text"))).first()
    if not names or not all(names):
        raise ValueError(f"{path} has no header that names every column")
    parsed_df = _parse_fields(
        _validate_headers_and_flag_data(records, names),
        len(names),
        keep_empty_text=False,
    )

    def infer_type(field: str) -> Column:
        num_values = F.count(F.expr(field))
        candidates = (
            F.when(
                (num_values > 0) & (F.count(cast_field(field, dtype)) == num_values),
                dtype,
            )
            for dtype in _INFERRED_TYPES
        )
        return F.coalesce(*candidates, F.lit("string"))

    dtypes = parsed_df.select(
        *(infer_type(f"field_{n}") for n in range(len(names)))
    ).first()
    columns = (
        f"{quoted(name)} {dtype}" for name, dtype in zip(names, dtypes, strict=True)
    )
    return _cast_to_schema(parsed_df, StructType.fromDDL(", ".join(columns)))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. Strings are always quoted; nulls never are."""
    # Spark's CSV writer rewrites line breaks inside quotes, so build the lines manually.
    fields = ", ".join(
        to_csv_field_sql(quoted(name), dtype) for name, dtype in df.dtypes
    )
    header = ",".join(df.columns)
    is_first_row = f"(monotonically_increasing_id() & {2**33 - 1}) = 0"
    line = f"if({is_first_row}, {to_sql_literal(header + CRLF)}, '') || concat_ws(',', {fields})"
    if df.isEmpty():
        df, line = df.sparkSession.range(0, 1, numPartitions=1), to_sql_literal(header)
    df.selectExpr(line).write.option("maxRecordsPerFile", 0).text(path, lineSep=CRLF)
    Folder(df.sparkSession, path).change_suffix(".txt", ".csv")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines. ``toggles`` flags an odd quote count; ``serial`` increases within a split."""
    return spark.read.text(path, lineSep="\n").select(
        *alias_columns(
            file="_metadata.file_path",
            split="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
            text="value",
            toggles="""(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1""",
        )
    )


def _try_single_line_records(
    lines: DataFrame, names: Sequence[str]
) -> DataFrame | None:
    """Return records flagged with ``is_data``, or None if the single-line fast path does not apply.

    It applies when every record is one line and only each file's first line matches the header.
    """
    headers = (",".join(names), ",".join(f'"{name}"' for name in names))
    is_header = F.col("text").isin(
        [header + end for header in headers for end in ("", "\r")]
    )
    first_split_serial = F.when(F.col("split") == 0, F.col("serial"))
    needs_order = (
        F.bool_or("toggles")
        | (F.count_if(is_header) != 1)
        | ~F.min(first_split_serial).eqNullSafe(
            F.min(F.when(is_header, first_split_serial))
        )
    )
    files = lines.groupBy("file").agg(needs_order.alias("needs_order"))
    if not files.filter("needs_order").isEmpty():
        return None
    is_data = ~is_header & ~F.col("text").isin("", "\r")
    return lines.select(
        "file",
        *alias_columns(
            line_no="bigint(NULL)", text=_TEXT_WITHOUT_TRAILING_CR, is_data=is_data
        ),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Set ``text`` to the full record on its first line and to null on its continuation lines."""
    lines, has_multiline = _add_line_numbers(lines)
    if has_multiline:
        joined = lines.join(_merge_multiline_records(lines), _LINE_KEYS, "left")
        lines = joined.withColumn("text", F.expr("if(first IS NULL, text, record)"))
    return lines.withColumn("text", F.expr(_TEXT_WITHOUT_TRAILING_CR))


def _add_line_numbers(lines: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lines numbered from 0 per file, and whether any has an odd quote count."""
    # The serial numbers depend on how the files were split, so materialize them before use.
    lines = materialize(lines)
    running_count = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    splits = materialize(
        lines.groupBy("file", "split")
        .agg(
            *alias_columns(
                lines="count(*)", last="max(serial)", has_breaks="bool_or(toggles)"
            )
        )
        .select(
            "file",
            "split",
            "has_breaks",
            (running_count - 1 - F.col("last")).alias("shift"),
        )
    )
    numbered = lines.join(splits, ["file", "split"]).withColumn(
        "line_no", F.expr("serial + shift")
    )
    return numbered, not splits.filter("has_breaks").isEmpty()


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to its ``first`` line, which has the full ``record``."""
    opens_quote = F.col("text").rlike(UNCLOSED_QUOTE_PATTERN)
    boundaries = materialize(
        lines.filter("toggles").select(*_LINE_KEYS, opens_quote.alias("opens"))
    )
    is_balanced = F.expr("opens AND last IS NOT NULL")
    last_line_no = F.when(is_balanced, F.col("last")).otherwise(
        _build_parse_error("an unmatched quote", _LINE_NUMBER)
    )
    record_lines = materialize(
        Groups.of(boundaries, "file")
        .scan(
            boundaries,
            ["line_no"],
            earlier=sum_before("1"),
            last=first_after("line_no"),
        )
        .filter("earlier % 2 = 0")
        .select("file", "line_no", F.explode(F.sequence("line_no", last_line_no)))
        .toDF("file", "first", "line_no")
    )
    merged_text = (
        r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n')"
    )
    records = (
        lines.join(record_lines, _LINE_KEYS)
        .groupBy("file", "first")
        .agg(*alias_columns(record=merged_text))
    )
    first_lines = records.withColumn("line_no", F.col("first"))
    continuations = record_lines.filter("line_no > first")
    return materialize(first_lines.unionByName(continuations, allowMissingColumns=True))


def _validate_headers_and_flag_data(
    records: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Validate each file's header and flag the non-empty records after it with ``is_data``."""
    matches_header = split_fields("text").eqNullSafe(F.lit(list(names)))
    if (
        invalid_file := records.filter(F.expr(_IS_HEADER) & ~matches_header)
        .agg(F.min("file"))
        .first()[0]
    ):
        raise ValueError(f"The header of {invalid_file} is not {','.join(names)}")
    return records.withColumn("is_data", F.expr("line_no > 0 AND text != ''"))


def _parse_fields(
    records: DataFrame, num_fields: int, keep_empty_text: bool
) -> DataFrame:
    """Parse the data records into string columns ``field_0``, ``field_1`` and so on."""
    # Spark may reorder filters, so the validation expression must also skip non-data lines.
    is_data = F.col("is_data")
    parse_error = _build_parse_error(
        f"something other than {num_fields} well-formed fields"
    )
    is_well_formed = f"size(written) = {num_fields} AND concat_ws(',', written) = text"
    validated = F.when(F.expr(is_well_formed), F.col("written")).otherwise(parse_error)
    # Extracting each field once keeps the generated code small enough for the JVM to compile.
    fields = {
        f"field_{n}": F.try_element_at("written", F.lit(n + 1))
        for n in range(num_fields)
    }
    return (
        records.filter(is_data)
        .withColumn("written", extract_leading_fields("text"))
        .select(*_LINE_KEYS, "text", F.when(is_data, validated).alias("written"))
        .select(*_LINE_KEYS, "text", *alias_columns(**fields))
        .withColumns(
            {name: unquote_field(F.col(name), keep_empty_text) for name in fields}
        )
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    def cast_or_fail(field: str, column: StructField) -> Column:
        if column.dataType == StringType():
            return F.expr(field)
        cast_error = F.when(
            F.expr(field).isNotNull(), _build_parse_error(f"an unfit {column.name}")
        )
        return F.coalesce(cast_field(field, column.dataType.simpleString()), cast_error)

    return df.select(
        *(
            cast_or_fail(f"field_{n}", column).alias(column.name)
            for n, column in enumerate(schema)
        )
    )


def _build_parse_error(reason: str, line_label: str = _LINE_LABEL) -> Column:
    location = F.expr(line_label), F.col("file")
    return F.raise_error(
        F.format_string("Line %s of %s has %s", *location, F.lit(reason))
    )
