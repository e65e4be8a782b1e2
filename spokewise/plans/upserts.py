"""Upserts that maintain one current row per account or order, even when deliveries arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.curation.markets import attach_market
from spokewise.curation.users import (
    TIE_BREAKER_COLUMNS,
    enrich_accounts,
    get_latest_records,
)
from spokewise.plans.merging import PARTITION_COLUMN, KeyedTable, partition_by_id_range
from spokewise.sources import schemas
from spokewise.sources.store import Transaction, Table, Version

# Curated users, each stored with its raw source record for comparison with incoming records.
ACCOUNTS = KeyedTable("accounts", ("user_id",), partition_by_id_range("user_id"))
# The raw columns of each order's current version, and the first extract that contained the order.
ORDERS = KeyedTable("orders", ("order_id",), partition_by_id_range("order_id"))
ROWS_WITHOUT_ORDER_ID = Table("rows_without_order")

# An order's current version is the one that ranks highest on these columns; nulls rank lowest.
VERSION_PRECEDENCE = (
    "extract_no",
    *[name for name in schemas.TRIPS if name != "order_id"],
)


def upsert_users(
    draft: Transaction, raw_users: DataFrame, markets: DataFrame
) -> DataFrame:
    """Upsert a user delivery and return the ``KeyedTable.upsert`` changes. Older records never overwrite newer ones."""
    latest_records = get_latest_records(raw_users).withColumn(
        "record", F.struct(*TIE_BREAKER_COLUMNS)
    )
    incoming = attach_market(
        enrich_accounts(latest_records, keep=["record"]), markets, "user_city"
    )

    def resolve_conflict(new: Column, old: Column) -> Column:
        return F.when(new["record"] > old["record"], new).otherwise(old)

    return ACCOUNTS.upsert(draft, incoming, resolve_conflict)


def read_users(version: Version) -> DataFrame:
    """Read the upserted users with the schema of the curated users table."""
    return ACCOUNTS.read(version).drop("record")


def upsert_orders(draft: Transaction, numbered_trips: DataFrame) -> DataFrame:
    """Upsert trip extracts into the current orders table and return the changes.

    Rows without an order ID cannot be matched and are appended to ``ROWS_WITHOUT_ORDER_ID`` unless already present.
    """
    null_key_rows = numbered_trips.filter(F.isnull("order_id"))
    if draft.has(ROWS_WITHOUT_ORDER_ID):
        null_key_rows = null_key_rows.exceptAll(
            draft.read(ROWS_WITHOUT_ORDER_ID).select(*null_key_rows.columns)
        )
    draft.append(ROWS_WITHOUT_ORDER_ID, null_key_rows)

    versions = numbered_trips.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        F.struct(*VERSION_PRECEDENCE).alias("current"),
        F.col("extract_no").alias("first_extract"),
    )
    incoming = (
        ORDERS.condense(
            versions,
            F.max("current").alias("current"),
            F.min("first_extract").alias("first_extract"),
        )
        .select("order_id", "current.*", "first_extract", PARTITION_COLUMN)
        .select(*schemas.NUMBERED_TRIPS, "first_extract", PARTITION_COLUMN)
    )

    def resolve_conflict(new: Column, old: Column) -> Column:
        new_rank, old_rank = (
            F.struct(*[row[name].alias(name) for name in VERSION_PRECEDENCE])
            for row in (new, old)
        )
        first_extract = F.least(new["first_extract"], old["first_extract"])
        # Setting the field on the selected row instead would make Spark repeat the version comparison for every column.
        new, old = (row.withField("first_extract", first_extract) for row in (new, old))
        return F.when(new_rank > old_rank, new).otherwise(old)

    return ORDERS.upsert(draft, incoming, resolve_conflict)


def read_orders(version: Version) -> DataFrame:
    """Read the current version of each order with its raw column names and the ``first_extract`` that contained it."""
    return ORDERS.read(version)
