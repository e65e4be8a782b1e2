"""Entry points that run each estimate and model on a delivery folder. Artifacts are written to the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.curation.tables import Curated
from spokewise.curation.trips import deduplicate_trips
from spokewise.models import (
    clusters,
    demand,
    experiments,
    lapse,
    projection,
    sketches,
    topics,
    trials,
    uplift,
)
from spokewise.session import new_work_folder
from spokewise.sources import schemas
from spokewise.sources.extracts import read_parquet
from spokewise.sources.store import Store


def approx_active_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct riders per period and market from persisted daily sketches."""
    tables = Curated.in_folder(spark, folder)
    store = Store.scratch(spark, "sketches")
    with store.commit() as txn:
        sketches.update_rider_sketches(txn, tables.located_log)
    return sketches.approx_active_riders(sketches.RIDER_SKETCHES.read(store.current()))


def approx_ride_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the time between trips per market and month."""
    tables = Curated.in_folder(spark, folder)
    return sketches.approx_ride_gap_quantiles(tables.located_rides, tables.trip_log)


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with an outsized share of a market's trips."""
    return sketches.approx_heavy_accounts(
        Curated.in_folder(spark, folder).located_rides
    )


def activity_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each home market's active, idle and lapsed riders 13 weeks ahead."""
    tables = Curated.in_folder(spark, folder)
    return projection.activity_projection(tables.trip_log, tables.users)


def parking_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Find up to 20 drop-off hubs per city."""
    return clusters.parking_hubs(Curated.in_folder(spark, folder).rides)


def rider_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster riders into five segments by frequency, recency, weekend riding and pass use."""
    return clusters.cluster_riders(Curated.in_folder(spark, folder).rides)


def lapse_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest lapse risk: score recent riders as of 28 days ago and include their actual outcomes."""
    tables = Curated.in_folder(spark, folder)
    return lapse.predict_lapse_risk(
        tables.trip_log, tables.accounts, new_work_folder(spark, "lapse-model")
    )


def lapse_risk_today(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each rider active in the latest 28 days will not ride in the next 28."""
    tables = Curated.in_folder(spark, folder)
    model_folder = new_work_folder(spark, "lapse-model")
    return lapse.predict_lapse_risk(
        tables.trip_log, tables.accounts, model_folder, days_back=0
    ).drop("lapsed")


def trial_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each free trial's probability of converting to a paid pass and include the actual outcome."""
    tables = Curated.in_folder(spark, folder)
    model_folder = new_work_folder(spark, "trial-model")
    return trials.predict_trial_conversion(
        tables.pass_records, tables.rides, tables.accounts, model_folder
    )


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the daily trip forecast per market against actuals for the latest two complete weeks."""
    return demand.backtest_demand(Curated.in_folder(spark, folder).located_rides)


def demand_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily trips per market for the next two weeks."""
    return demand.forecast_demand(Curated.in_folder(spark, folder).located_rides)


def feedback_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ride comment topics per home market and month."""
    return topics.feedback_topics(Curated.in_folder(spark, folder).feedback)


def coupon_uplift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the incremental trips and revenue caused by each coupon."""
    tables = Curated.in_folder(spark, folder)
    return uplift.estimate_coupon_uplift(tables.rides, tables.users)


def coupon_offer_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each coupon offer's incremental trips and revenue against its randomized holdout group."""
    offers = read_parquet(
        spark, f"{folder}/coupon_offers.parquet", schemas.COUPON_OFFERS
    )
    trips = deduplicate_trips(
        read_parquet(spark, f"{folder}/campaign_trips.parquet", schemas.TRIPS)
    )
    return experiments.estimate_offer_lift(offers, trips)
