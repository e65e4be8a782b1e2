"""Builders for small test tables. Rows are dicts, and omitted columns are null."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokewise.curation.tables import Curated
from spokewise.sources import schemas
from spokewise.sources.csv_records import RECORD_SCHEMA
from spokewise.sources.extracts import DataFrameExtracts

TABLE_SCHEMAS = {
    "raw_users": schemas.USERS,
    "raw_trips": schemas.NUMBERED_TRIPS,
    "raw_passes": schemas.PASSES,
    "raw_feedback": schemas.FEEDBACK,
    "market_map": schemas.MARKET_SHEET,
    "csv_records": RECORD_SCHEMA,
    "coupon_offers": schemas.COUPON_OFFERS,
    "campaign_trips": schemas.NUMBERED_TRIPS,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    schemas.TIMESTAMP_TYPE: pa.timestamp("us"),
    schemas.MONEY_TYPE: pa.decimal128(18, 2),
}


def parse_timestamp(text: str) -> datetime:
    """Parse a timestamp such as '08-13 09:00'. The year defaults to 2018."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2018-{text}")


def parse_date(text: str) -> date:
    return parse_timestamp(text).date()


def make_arrow_table(schema: schemas.Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Timestamps may be ``parse_timestamp`` strings, and money values may be plain numbers."""

    def coerce_value(value, data_type: str):
        if data_type == schemas.TIMESTAMP_TYPE and isinstance(value, str):
            return parse_timestamp(value)
        return (
            Decimal(str(value))
            if data_type == schemas.MONEY_TYPE and value is not None
            else value
        )

    arrow_schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    return pa.Table.from_pylist(
        [{name: coerce_value(row[name], schema[name]) for name in row} for row in rows],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_curated(
    spark: SparkSession, users=(), trips=(), passes=(), feedback=(), markets=()
) -> Curated:
    """Build curated tables from raw rows. ``markets`` holds (city, market) pairs."""
    extracts = DataFrameExtracts(
        make_df(spark, schemas.USERS, users),
        make_df(spark, schemas.TRIPS, trips),
        make_df(spark, schemas.PASSES, passes),
        make_df(spark, schemas.FEEDBACK, feedback),
        make_df(
            spark,
            schemas.MARKET_SHEET,
            [{"city": city, "market": market} for city, market in markets],
        ),
    )
    return Curated(extracts)


def make_user(userid, joined: str, **columns) -> dict:
    """Build a row for a registered user who signed up at local midnight on the date ``joined``."""
    return {"userid": userid, "createtime": f"{joined} 12:00", "state": 1, **columns}


def make_trip(user_id, local_time, **columns) -> dict:
    return {"user_id": user_id, "local_time": local_time, **columns}


def make_monthly_pass(user_id, **columns) -> dict:
    return {
        "user_id": user_id,
        "title": "Monthly Pass",
        "content": "Standard",
        **columns,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
