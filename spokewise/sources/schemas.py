"""Schemas of the raw extracts, with columns in table order. All columns are nullable."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

TIMESTAMP_TYPE = "timestamp_ntz"
MONEY_TYPE = "decimal(18,2)"

USERS: Schema = {
    "userid": "bigint",
    "createtime": TIMESTAMP_TYPE,
    "state": "int",
    "is_bind_card": "int",
    "user_city": "string",
    "total_trips": "int",
    "first_trip": TIMESTAMP_TYPE,
    "last_trip": TIMESTAMP_TYPE,
    "bindtime": TIMESTAMP_TYPE,
    "lasttime": TIMESTAMP_TYPE,
    "last_usedtime": TIMESTAMP_TYPE,
}

TRIPS: Schema = {
    "order_id": "bigint",
    "user_id": "bigint",
    "local_time": TIMESTAMP_TYPE,
    "start_city": "string",
    "startlat": "double",
    "startlng": "double",
    "price": MONEY_TYPE,
    "payment_method": "int",
    "balance": MONEY_TYPE,
    "credit_balance": MONEY_TYPE,
    "receipts": MONEY_TYPE,
    "coupon_id": "bigint",
    "coupon_type": "int",
    "coupon_name": "string",
    "coupon_amount": MONEY_TYPE,
}

# Trips plus the sequence number of the delivery they arrived in.
NUMBERED_TRIPS: Schema = {**TRIPS, "extract_no": "int"}

PASSES: Schema = {
    "user_id": "bigint",
    "title": "string",
    "content": "string",
    "auto_type": "int",
    "freeweek": "int",
    "status": "int",
    "create_time": TIMESTAMP_TYPE,
    "start_time": TIMESTAMP_TYPE,
    "end_time": TIMESTAMP_TYPE,
    "update_time": TIMESTAMP_TYPE,
    "payment_time": TIMESTAMP_TYPE,
    "price": MONEY_TYPE,
    "discount_price": MONEY_TYPE,
    "money": MONEY_TYPE,
    "arw_pass_id": "bigint",
    "arw_policy_id": "bigint",
    "arw_run_count": "int",
    "arw_status": "int",
}

FEEDBACK: Schema = {
    "id": "bigint",
    "userid": "bigint",
    "orderno": "bigint",
    "grade": "int",
    "feedback_options": "string",
    "feedback_comment": "string",
    "feedback_time": TIMESTAMP_TYPE,
}

MARKET_SHEET: Schema = {"city": "string", "market": "string"}

# One row per coupon and account in its random assignment. Holdout accounts also have the validity period set.
COUPON_OFFERS: Schema = {
    "coupon_id": "bigint",
    "user_id": "bigint",
    "valid_from": "date",
    "valid_to": "date",
    "offered": "boolean",
}

SCHEMAS_BY_EXTRACT = {
    "users": USERS,
    "trips": TRIPS,
    "passes": PASSES,
    "feedback": FEEDBACK,
}


class SchemaError(ValueError):
    """Raised when a required column is missing from a source or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def validate_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Validate ``df`` and select the ``schema`` columns. Raises ``SchemaError`` listing every mismatched column."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in schema.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.select(*schema)
