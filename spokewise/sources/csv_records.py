"""Parse CSV records from files with varying column layouts into typed extracts.

The input is a table of ``RECORD_SCHEMA`` rows, either staged in the delivery or produced by
``csv_files.read_records``. Columns are matched by header name, which Spark's CSV reader does not do when
given a schema. Each distinct header is resolved once, and fields are then selected by position.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.parsing import (
    field_text,
    is_plain_record,
    parse_iso_timestamp,
    parse_value,
    split_fields,
)
from spokewise.operators.joins import broadcast_if_small
from spokewise.sources import schemas

RECORD_SCHEMA: schemas.Schema = {
    "record_id": "bigint",
    "kind": "string",
    "file_name": "string",
    "header_line": "string",
    "record_text": "string",
}


@dataclass(frozen=True)
class CsvExtract:
    """An extract's schema, its source file kinds, and which of those kinds use ISO 8601 timestamps."""

    name: str
    schema: schemas.Schema
    kinds: tuple[str, ...]
    iso_kinds: tuple[str, ...] = ()

    def names(self) -> Column:
        """Return the column names as a constant array."""
        return F.split(F.lit(",".join(self.schema)), ",")


USERS = CsvExtract("users", schemas.USERS, ("users",))
TRIPS = CsvExtract(
    "trips",
    schemas.TRIPS,
    ("trips_quarterly", "trips_recent"),
    iso_kinds=("trips_quarterly",),
)
PASSES = CsvExtract("passes", schemas.PASSES, ("passes",))
FEEDBACK = CsvExtract("feedback", schemas.FEEDBACK, ("feedback",))
EXTRACTS = (USERS, TRIPS, PASSES, FEEDBACK)
KINDS = tuple(kind for extract in EXTRACTS for kind in extract.kinds)


def read_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged CSV records from a delivery folder."""
    return spark.read.schema(schemas.to_ddl(RECORD_SCHEMA)).parquet(
        f"{folder}/csv_records.parquet"
    )


def header_column_names() -> Column:
    """Parse ``header_line`` into normalized column names, in file order.

    Source table aliases are stripped, so 'ord.price' becomes 'price'. The renewal table's alias is kept as
    a prefix, because its 'status' column would otherwise collide with the pass record's.
    """
    kind = F.col("kind")

    def normalize_name(field: Column) -> Column:
        raw_name = field_text(field)
        name = F.regexp_replace(raw_name, r"\A[^.]*\.", "")
        return (
            F.when(
                (kind == "passes") & raw_name.startswith("arw."),
                F.concat(F.lit("arw_"), name),
            )
            .when(
                (kind == "feedback") & name.isin("options", "comment", "time"),
                F.concat(F.lit("feedback_"), name),
            )
            .otherwise(name)
        )

    return F.transform(split_fields("header_line"), normalize_name)


def expected_column_names() -> Column:
    """Return the expected column names for a record's ``kind``, or an empty array if the kind is unknown."""
    cases = [
        F.when(F.col("kind").isin(*extract.kinds), extract.names())
        for extract in EXTRACTS
    ]
    return F.coalesce(*cases, F.array())


class CsvDelivery:
    """Reads any of the four extracts from a table of CSV records."""

    def __init__(self, records: DataFrame):
        self.records = records

    def read(self, extract: CsvExtract) -> DataFrame:
        """Return ``record_id`` and the typed columns for every record of ``extract``. No records are dropped."""
        return self.parse(extract).select("record_id", *extract.schema)

    def parse(self, extract: CsvExtract) -> DataFrame:
        """Return each raw record with its typed columns, ``surplus_fields`` count and unparsed values (``texts``)."""
        records = self.records.filter(F.col("kind").isin(*extract.kinds))
        raw_fields = F.transform(
            "positions", lambda position: F.get("fields", position)
        )
        texts = F.when(is_plain_record("record_text"), raw_fields).otherwise(
            F.transform(raw_fields, field_text)
        )
        return (
            records.join(self._layouts, ["kind", "header_line"])
            .select("*", split_fields("record_text").alias("fields"))
            # Use a generator so that texts is evaluated once instead of being inlined into each downstream filter.
            .select("*", F.explode(F.array(texts)).alias("texts"))
            .select(
                *RECORD_SCHEMA,
                *[
                    _parse_field(extract, i, dtype).alias(name)
                    for i, (name, dtype) in enumerate(extract.schema.items())
                ],
                (F.size("fields") - F.col("width")).alias("surplus_fields"),
                "texts",
            )
        )

    @cached_property
    def _layouts(self) -> DataFrame:
        """Each distinct header's field count (``width``) and the ``positions`` of its expected columns (-1 if absent)."""
        headers = (
            self.records.select("kind", "header_line")
            .distinct()
            .withColumn("names", header_column_names())
        )
        positions = F.transform(
            expected_column_names(),
            lambda name: F.array_position("names", name).cast("int") - 1,
        )
        layouts = headers.select(
            "kind",
            "header_line",
            F.size("names").alias("width"),
            positions.alias("positions"),
        )
        return broadcast_if_small(layouts)


def _parse_field(extract: CsvExtract, index: int, dtype: str) -> Column:
    text = F.expr(f"texts[{index}]")
    if dtype == schemas.TIMESTAMP_TYPE and extract.iso_kinds:
        return F.when(
            F.col("kind").isin(*extract.iso_kinds), parse_iso_timestamp(text)
        ).otherwise(parse_value(text, dtype))
    return parse_value(text, dtype)
