"""The five input extracts of a refresh and their Parquet readers."""

from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources import schemas


class Extracts(Protocol):
    """Source-independent interface for raw inputs with the columns declared in ``schemas``."""

    def users(self) -> DataFrame: ...

    def trips(self) -> DataFrame: ...

    def passes(self) -> DataFrame: ...

    def feedback(self) -> DataFrame: ...

    def market_sheet(self) -> DataFrame: ...


@dataclass(frozen=True)
class DataFrameExtracts:
    """Extracts backed by existing DataFrames, such as catalog tables. Extra columns are ignored."""

    raw_users: DataFrame
    raw_trips: DataFrame
    raw_passes: DataFrame
    raw_feedback: DataFrame
    sheet: DataFrame

    def users(self) -> DataFrame:
        return schemas.validate_schema(self.raw_users, schemas.USERS, "users")

    def trips(self) -> DataFrame:
        return schemas.validate_schema(self.raw_trips, schemas.TRIPS, "trips")

    def passes(self) -> DataFrame:
        return schemas.validate_schema(self.raw_passes, schemas.PASSES, "passes")

    def feedback(self) -> DataFrame:
        return schemas.validate_schema(self.raw_feedback, schemas.FEEDBACK, "feedback")

    def market_sheet(self) -> DataFrame:
        return schemas.validate_schema(self.sheet, schemas.MARKET_SHEET, "market sheet")


@dataclass(frozen=True)
class Locations:
    """The path of each extract: a file, folder or glob."""

    users: str
    trips: str
    passes: str
    feedback: str
    market_sheet: str

    @classmethod
    def in_folder(cls, folder: str) -> Self:
        """Return the default extract paths for a delivery folder."""
        names = ("raw_users", "raw_trips", "raw_passes", "raw_feedback", "market_map")
        return cls(*[f"{folder}/{name}.parquet" for name in names])


@dataclass(frozen=True)
class ParquetExtracts:
    """Extracts backed by Parquet files.

    If ``checked`` is true, each source's schema is validated against the declared schema. Otherwise the
    declared schema is applied directly, which saves one Spark job per source.
    """

    spark: SparkSession
    locations: Locations
    checked: bool = True

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Return the extracts in a delivery folder whose schemas are known to be correct, skipping validation."""
        return cls(spark, Locations.in_folder(folder), checked=False)

    def users(self) -> DataFrame:
        return self._read(self.locations.users, schemas.USERS)

    def trips(self) -> DataFrame:
        return self._read(self.locations.trips, schemas.TRIPS)

    def numbered_trips(self) -> DataFrame:
        return self._read(self.locations.trips, schemas.NUMBERED_TRIPS)

    def passes(self) -> DataFrame:
        return self._read(self.locations.passes, schemas.PASSES)

    def feedback(self) -> DataFrame:
        return self._read(self.locations.feedback, schemas.FEEDBACK)

    def market_sheet(self) -> DataFrame:
        if self.checked:
            return read_market_sheet(self.spark, self.locations.market_sheet)
        return self._read(self.locations.market_sheet, schemas.MARKET_SHEET)

    def _read(self, path: str, schema: schemas.Schema) -> DataFrame:
        if self.checked:
            return read_parquet(self.spark, path, schema)
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read the ``schema`` columns from a Parquet source, validating that they exist with the declared types."""
    return schemas.validate_schema(spark.read.parquet(path), schema, path)


def read_market_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of the manually maintained city-to-market sheet: CSV if ``path`` ends in .csv, else Parquet.

    Column names are case-insensitive. Empty CSV cells are read as null.
    """
    if path.lower().endswith(".csv"):
        sheet = spark.read.csv(path, header=True, escape='"', multiLine=True)
    else:
        sheet = spark.read.parquet(path)
    return schemas.validate_schema(
        sheet.toDF(*[name.strip().lower() for name in sheet.columns]),
        schemas.MARKET_SHEET,
        path,
    )
