"""Strict parsing and lossless serialization of single CSV lines.

Spark's CSV reader repairs stray quotes and parses dates and numbers leniently. A loader that must
report why a line is invalid needs strict parsing, so these helpers accept exactly one format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or has no quotes or commas. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z'

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Accepted formats for machine-generated values of each declared type.
_TYPE_PATTERNS = {
    "int": r"\A[+-]?[0-9]++\z",
    "bigint": r"\A[+-]?[0-9]++\z",
    "decimal": _DECIMAL_PATTERN,
    "double": r"\A(?:NaN|[+-]?(?:Infinity|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?))\z",
    "date": _DATE_PATTERN,
    "boolean": r"\A(?:true|false)\z",
}


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields (null when empty); return null for a malformed line."""
    text = F.expr(line)
    fields = F.when(
        ~text.contains('"') | text.rlike(_LINE_PATTERN), extract_leading_fields(line)
    )
    return F.transform(fields, lambda field: unquote_field(field))


def extract_leading_fields(line: str) -> Column:
    """Extract a line's raw fields, stopping before the first malformed one."""
    text = F.expr(line)
    matches = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(text.contains('"'), matches).otherwise(F.split(text, ","))


def unquote_field(field: Column, keep_empty_text: bool = False) -> Column:
    """Unquote a field. Empty fields become null unless quoted and ``keep_empty_text`` is set."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    has_value = ~field.isin([""] if keep_empty_text else ["", '""'])
    return F.when(has_value, F.when(field.startswith('"'), unquoted).otherwise(field))


def strict_bigint(field: str) -> Column:
    """Parse an optional minus sign and 1 to 18 digits as a bigint; otherwise return null."""
    return _cast_if_matches(field, _INTEGER_PATTERN, "bigint")


def strict_double(field: str) -> Column:
    """Parse a plain decimal number as a double; otherwise return null."""
    return _cast_if_matches(field, _DECIMAL_PATTERN, "double")


def strict_date(field: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date; otherwise return null."""
    return _cast_if_matches(field, _DATE_PATTERN, "date")


def cast_field(field: str, data_type: str) -> Column:
    """Cast the field to ``data_type``, or return null if it is not valid for that type."""
    return _cast_if_matches(
        field, _TYPE_PATTERNS[data_type.partition("(")[0]], data_type
    )


def to_csv_field_sql(value: str, data_type: str) -> str:
    """Build SQL to format a CSV field: strings quoted, numbers without exponents, nulls empty."""
    sql = f"string({value})"
    if data_type == "string":
        sql = f"""'"' || replace({value}, '"', '""') || '"'"""
    elif data_type == "double":
        sql = f"if(contains({sql}, 'E'), {_expand_scientific_notation(value)}, {sql})"
    return f"coalesce({sql}, '')"


def _expand_scientific_notation(value: str) -> str:
    """Build SQL to format a double such as ``1.25E7`` in plain notation, keeping all digits."""
    digits = f"rtrim('0', replace(substring_index(string(abs({value})), 'E', 1), '.'))"
    point_pos = f"(int(substring_index(string({value}), 'E', -1)) + 1)"
    large_sql = f"rtrim('.', rpad({digits}, {point_pos}, '0') || '.' || substr({digits}, {point_pos} + 1))"
    small_sql = f"'0.' || repeat('0', -{point_pos}) || {digits}"
    return f"if({value} < 0, '-', '') || if({point_pos} > 0, {large_sql}, {small_sql})"


def _cast_if_matches(field: str, pattern: str, data_type: str) -> Column:
    text = F.expr(field)
    return F.when(text.rlike(pattern), text.try_cast(data_type))
