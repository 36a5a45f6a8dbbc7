"""Declared schemas of the input tables. Every column is nullable and no key is enforced."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()

_DEAL = {
    "opportunity_id": _STRING,
    "sales_agent": _STRING,
    "product": _STRING,
    "account": _STRING,
    "deal_stage": _STRING,
    "engage_date": _DATE,
    "close_date": _DATE,
    "close_value": _DOUBLE,
}
_ACCOUNT = {
    "account": _STRING,
    "sector": _STRING,
    "year_established": _INT,
    "revenue": _DOUBLE,
    "employees": _INT,
    "office_location": _STRING,
    "subsidiary_of": _STRING,
}

DEAL_COLUMNS = tuple(_DEAL)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "opportunities": _build_schema(**_DEAL),
    "accounts": _build_schema(**_ACCOUNT),
    "sales_teams": _build_schema(
        sales_agent=_STRING, manager=_STRING, regional_office=_STRING
    ),
    "products": _build_schema(product=_STRING, series=_STRING, sales_price=_DOUBLE),
    "data_dictionary": _build_schema(
        table_name=_STRING, field_name=_STRING, description=_STRING
    ),
    "opportunity_updates": _build_schema(
        update_id=_BIGINT,
        updated_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
        change_type=_STRING,
        **_DEAL,
    ),
    "account_revisions": _build_schema(
        revision_id=_BIGINT, valid_from=_DATE, **_ACCOUNT
    ),
    "opportunity_csv": _build_schema(
        line_id=_BIGINT, file_name=_STRING, line_no=_INT, line_text=_STRING
    ),
    "rep_quotas": _build_schema(
        quota_id=_BIGINT, sales_agent=_STRING, quarter=_STRING, quota=_DOUBLE
    ),
}

# The four tables that the marts are built from.
CORE_TABLES = ("opportunities", "accounts", "sales_teams", "products")
