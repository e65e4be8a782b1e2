"""Streaming join of complaints (low ratings) to their trips, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokewise.curation.trips import REPORTING_YEAR
from spokewise.functions.measures import COMPLAINT_GRADES
from spokewise.functions.periods import shift_time
from spokewise.operators.reshape import distinct_except, union_by_name
from spokewise.plans.landing import (
    LANDED_TRIPS,
    collect_distinct_dates,
    land_trips,
    read_trips_for_dates,
)
from spokewise.sources.store import Transaction, Store, Table
from spokewise.streaming.runner import build_store_writer

# Each complaint is stored under both of its candidate trip dates, so it can be partitioned and looked up like a trip.
COMPLAINTS = Table("complaints", partition_by="trip_month")
MATCHED_COMPLAINTS = Table("matched_complaints")


def match_complaints(
    raw_feedback: DataFrame,
    raw_trips: DataFrame,
    markets: DataFrame,
    store: Store,
    year: int = REPORTING_YEAR,
) -> DataStreamWriter:
    """Join each complaint to the trip with the same order ID that started up to 24 hours earlier.

    Both sides are stored, so a match is appended to ``MATCHED_COMPLAINTS`` once, when its later record arrives.
    """

    def process_batch(txn: Transaction, feedback: DataFrame, trips: DataFrame) -> None:
        snapshot = store.current()
        complaints = _get_complaints_by_trip_date(feedback, year)
        if snapshot.has(COMPLAINTS):
            complaints = distinct_except(
                complaints,
                read_trips_for_dates(
                    snapshot, COMPLAINTS, collect_distinct_dates(complaints)
                ),
            )
        new_complaints = txn.append(COMPLAINTS, complaints)
        new_trips = land_trips(txn, trips, markets, year)

        matches = [_join_complaints_to_trips(new_complaints, new_trips)]
        if snapshot.has(COMPLAINTS):
            matches.append(
                _join_complaints_to_trips(
                    new_complaints,
                    read_trips_for_dates(
                        snapshot, LANDED_TRIPS, collect_distinct_dates(new_complaints)
                    ),
                )
            )
            matches.append(
                _join_complaints_to_trips(
                    read_trips_for_dates(
                        snapshot, COMPLAINTS, collect_distinct_dates(new_trips)
                    ),
                    new_trips,
                )
            )
        txn.append(MATCHED_COMPLAINTS, union_by_name(*matches))

    return build_store_writer(
        store, process_batch, feedback=raw_feedback, trips=raw_trips
    )


def _get_complaints_by_trip_date(feedback: DataFrame, year: int) -> DataFrame:
    feedback_date = F.to_date("feedback_time")
    return (
        feedback.filter(
            F.col("grade").isin(*COMPLAINT_GRADES) & F.col("orderno").isNotNull()
        )
        .distinct()
        .withColumn(
            "trip_date", F.explode(F.array(feedback_date, F.date_sub(feedback_date, 1)))
        )
        .filter(F.year("trip_date") == year)
        .withColumn("trip_month", F.trunc("trip_date", "month"))
    )


def _join_complaints_to_trips(complaints: DataFrame, trips: DataFrame) -> DataFrame:
    complaint_cols = ["id", "grade", "feedback_options", "feedback_time"]
    return (
        complaints.select(
            *complaint_cols, F.col("orderno").alias("order_id"), "trip_date"
        )
        .join(trips, ["order_id", "trip_date"])
        .filter(
            F.col("feedback_time").between(
                F.col("trip_time"), shift_time("trip_time", days=1)
            )
        )
        .select(
            *complaint_cols, "order_id", "trip_time", "market", "startlat", "startlng"
        )
    )
