"""Text normalization for manually entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealwright.functions.expressions import to_sql_literal

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, (0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)


def trim_unicode_spaces(text: str) -> Column:
    """Trim leading and trailing Unicode space separators."""
    # Trimming a character set is five times slower than a plain trim, which suffices for ASCII.
    is_ascii = f"length({text}) = octet_length({text})"
    return F.expr(
        f"if({is_ascii}, trim({text}), btrim({text}, {to_sql_literal(SPACE_SEPARATORS)}))"
    )


def normalize_name(name: str) -> Column:
    """Lowercase a name and keep only its letters and decimal digits, preserving accents."""
    return F.regexp_replace(F.expr(f"lower({name})"), r"[^\p{L}\p{Nd}]+", "")
