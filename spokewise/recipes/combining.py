"""Recipes for joins, unions and reshaping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.curation import markets
from spokewise.curation.tables import Curated
from spokewise.curation.trips import select_rider_details
from spokewise.functions.periods import seconds_between
from spokewise.operators.joins import join_null_safe
from spokewise.operators.reshape import union_by_name
from spokewise.reports import activity, cohorts, funnel, headline
from spokewise.reports.scope import PERIOD_COLUMN, WEEKLY_PER_MARKET
from spokewise.sources.extracts import ParquetExtracts
from spokewise.sources.queries import read_trips_csv


def join_trip_users(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each trip with its rider's signup date and home location."""
    tables = Curated.in_folder(spark, folder)
    orders = tables.rides.select("order_id", "user_id")
    return join_null_safe(
        orders, select_rider_details(tables.accounts), ["user_id"], "left"
    )


def join_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Count pass records and ratings by the user's home city."""
    tables = Curated.in_folder(spark, folder)
    combined = union_by_name(
        tables.passes.select("user_city", "pass_type"),
        tables.feedback.select("user_city"),
    )
    return combined.groupBy("user_city").agg(
        F.count("pass_type").alias("pass_records"),
        F.count_if(F.isnull("pass_type")).alias("ratings"),
    )


def join_market(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by start city and the market it maps to."""
    rides = Curated.in_folder(spark, folder).located_rides
    return rides.groupBy("start_city", "market").agg(F.count("*").alias("trips"))


def attach_market(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each account's home market, defaulting to "Unknown" when there is no match."""
    tables = Curated.in_folder(spark, folder)
    return markets.attach_market(
        tables.accounts.select("user_id", "user_city"),
        tables.markets,
        "user_city",
        "Unknown",
    )


def join_cohort_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per cohort member, keeping members who never rode with a null count."""
    tables = Curated.in_folder(spark, folder)
    members = cohorts.get_cohort_members(tables.accounts).select(
        "user_id", "start_week"
    )
    return cohorts.add_order_counts(members, tables.trip_log)


def join_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Join each market's weekly rider count to its registered user count."""
    tables = Curated.in_folder(spark, folder)
    return activity.user_base(tables.users, tables.located_log, WEEKLY_PER_MARKET)


def join_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips within seven days of the latest trip, with their offset from it in seconds."""
    recent = headline.filter_recent_weeks(
        Curated.in_folder(spark, folder).rides, "trip_time", weeks=0
    )
    return recent.select(
        "order_id",
        "trip_time",
        seconds_between("anchor", "trip_time").alias("seconds_before_latest"),
    )


def union_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Union the Parquet and CSV trip extracts by column name. Each has a column that the other lacks."""
    return union_by_name(
        ParquetExtracts.in_folder(spark, folder).numbered_trips(),
        read_trips_csv(spark, folder),
    )


def stack_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return last week's downloads, trips and revenue over a half-open seven-day interval, one row per measure."""
    tables = Curated.in_folder(spark, folder)
    last_week = {"week": headline.PREVIOUS_WEEK, "half_open": True}
    kpis = {
        "Downloads": headline.kpi_downloads(tables.downloads, **last_week),
        "Trips": headline.kpi_trips(tables.rides, **last_week),
        "Revenue": headline.kpi_revenue(tables.rides, tables.pass_records, **last_week),
    }
    value = F.col("value").cast("double")
    return union_by_name(
        *[
            df.toDF("value").select(F.lit(name).alias("measure"), value)
            for name, df in kpis.items()
        ]
    )


def unpivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the weekly funnel to one row per week and stage for charting."""
    weekly = funnel.conversion_funnel(Curated.in_folder(spark, folder).users)
    return weekly.unpivot(PERIOD_COLUMN, list(funnel.STAGES), "stage", "users")
