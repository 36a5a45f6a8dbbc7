"""Jobs that process raw deal CSV files line by line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.operators import csv_lines
from dealwright.operators.csv_lines import LINE_KEYS, STATUS_LOADED
from dealwright.primitives.frames import join_null_safe, union_all
from dealwright.sources.schemas import DEAL_COLUMNS
from dealwright.sources.scratch import materialize
from dealwright.sources.tables import read_table
from dealwright.sources.warehouse import Upsert, Warehouse

_LINE_KEYS = ["file_name", "line_no"]


def load_opportunity_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and load deal CSV lines, quarantine invalid ones and return each line's status.

    Valid lines are upserted into ``loaded_deals`` and invalid ones into ``quarantined_lines``, with
    their raw text and rejection reason. Lines already stored with the same text and status are
    skipped. Correcting a line or its header replaces the record for that file and line number.
    """
    warehouse = Warehouse(spark, output_dir)
    lines = materialize(
        csv_lines.parse_deal_lines(
            read_table(spark, data_dir, "opportunity_csv")
        ).withColumn("line_digest", F.xxhash64("line_text", "status"))
    )
    changed_lines = _find_changed_lines(lines, warehouse)

    def build_upsert(delete_condition: Column, *columns: str) -> Upsert:
        updates = changed_lines.filter(~delete_condition | F.col("supersedes")).select(
            *LINE_KEYS, *columns, "line_digest", delete_condition.alias("elsewhere")
        )
        return Upsert(updates, _LINE_KEYS, removed="elsewhere")

    is_valid = F.col("status") == STATUS_LOADED
    warehouse.commit(
        {
            "loaded_deals": build_upsert(~is_valid, *DEAL_COLUMNS),
            "quarantined_lines": build_upsert(is_valid, "line_text", "status"),
        }
    )
    return lines.select(*LINE_KEYS, "status", *DEAL_COLUMNS)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to help detect schema drift."""
    return csv_lines.infer_csv_schema(read_table(spark, data_dir, "opportunity_csv"))


def _find_changed_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return new and changed lines; ``supersedes`` flags those that replace a stored line."""
    if "loaded_deals" not in warehouse:
        return lines.withColumn("supersedes", F.lit(False))

    def sum_digests(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*_LINE_KEYS).agg(
            *alias_columns(**{alias: "sum(CAST(line_digest AS DECIMAL(20)))"})
        )

    stored_lines = union_all(
        warehouse.look_up(table, lines.select(*_LINE_KEYS)).select(
            *_LINE_KEYS, "line_digest"
        )
        for table in ("loaded_deals", "quarantined_lines")
    )
    changed_keys = (
        join_null_safe(
            sum_digests(lines, "delivered"),
            sum_digests(stored_lines, "held"),
            _LINE_KEYS,
            "left",
        )
        .filter("delivered IS DISTINCT FROM held")
        .select(*_LINE_KEYS, *alias_columns(supersedes="held IS NOT NULL"))
    )
    return materialize(join_null_safe(lines, changed_keys, _LINE_KEYS))
