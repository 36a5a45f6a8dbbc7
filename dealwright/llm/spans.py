"""Column functions for arrays of spans: structs with a 0-based ``start`` and exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    # Sorting starts and ends independently preserves coverage and eliminates nested spans.
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return evaluate_once(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def replace_spans(
    data: Column, spans: Column, replacement: bytes = b"", unit: int = 1
) -> Column:
    """Replace sorted, disjoint spans in binary data. Offsets are in units of ``unit`` bytes."""

    def splice(inputs: Column) -> Column:
        def slice_data(start: Column, end: Column) -> Column:
            return (
                inputs["data"]
                .substr(start * unit + 1, (end - start) * unit)
                .cast("string")
            )

        starts = F.concat(F.array(F.lit(0)), inputs["runs"]["end"])
        ends = F.concat(
            inputs["runs"]["start"], F.array(F.floor(F.length(inputs["data"]) / unit))
        )
        # Casts between binary and string skip UTF-8 validation, so slicing mid-character is safe.
        return F.array_join(
            F.zip_with(starts, ends, slice_data), replacement.decode()
        ).cast("binary")

    replaced = evaluate_once(F.struct(data.alias("data"), spans.alias("runs")), splice)
    return F.when(F.size(spans) > 0, replaced).otherwise(data)


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct with new text, updating any ``n_chars`` where the text changed."""
    with_text_df = packed_df.select("row", text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.expr("if(text <=> row.text, row.n_chars, length(text))")
        row = row.withField("n_chars", length.cast(row_schema["n_chars"].dataType))
    return with_text_df.select(row.alias("row")).select("row.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), func)[0]
