"""Helpers for building input rows and converting them to DataFrames and Parquet files."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dealwright.operators.changes import clean_updates
from dealwright.plans.crm import Crm
from dealwright.sources.schemas import SCHEMAS

TODAY = date(2025, 6, 30)


def deal(
    opportunity_id="d",
    stage="Won",
    engaged="2025-01-01",
    closed=None,
    value=100.0,
    **fields,
):
    """Build a raw deal row. Dates may be passed as ISO strings."""
    return {
        "opportunity_id": opportunity_id,
        "sales_agent": "rep",
        "product": "product",
        "account": "account",
        "deal_stage": stage,
        "engage_date": (
            date.fromisoformat(engaged) if isinstance(engaged, str) else engaged
        ),
        "close_date": date.fromisoformat(closed) if isinstance(closed, str) else closed,
        "close_value": value,
        **fields,
    }


def update(
    update_id, event_time, opportunity_id="d", stage="Engaging", received=None, **fields
):
    """Build a raw change record: a delete if ``stage`` is ``"delete"``, otherwise an upsert.

    Timestamps are passed as ISO strings in UTC.
    """
    is_delete = stage == "delete"
    payload = {} if is_delete else deal(opportunity_id, stage, **fields)
    return {
        "update_id": update_id,
        "updated_at": utc(event_time),
        "received_at": utc(received or event_time),
        "change_type": "delete" if is_delete else "upsert",
        "opportunity_id": opportunity_id,
        **payload,
    }


def account(name="account", **fields):
    """Build a raw account row."""
    defaults = {
        "sector": "retail",
        "year_established": 2000,
        "revenue": 5e6,
        "employees": 50,
    }
    return {"account": name, **defaults, **fields}


def rep(name="rep", manager="manager", office="East"):
    """Build a raw sales team row."""
    return {"sales_agent": name, "manager": manager, "regional_office": office}


def product(name="product", series="series", price=100.0):
    """Build a raw product row."""
    return {"product": name, "series": series, "sales_price": price}


def utc(text):
    """Parse an ISO string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, table, rows):
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def make_crm(spark, deals, as_of=TODAY, **tables):
    """Build a ``Crm`` from raw deals. Each omitted dimension table gets one default row."""
    defaults = {
        "sales_teams": [rep()],
        "accounts": [account()],
        "products": [product()],
    }
    raw_tables = {"opportunities": deals, **defaults, **tables}
    return Crm.from_raw(lambda table: frame(spark, table, raw_tables[table]), as_of)


def make_clean_updates(spark, rows):
    """Build a cleaned updates DataFrame from raw change records."""
    return clean_updates(frame(spark, "opportunity_updates", rows))


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def append_table_file(data_dir, table, rows):
    """Append the rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
