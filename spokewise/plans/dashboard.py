"""Build the datasets for every dashboard page, for a given market and time grain."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.choices import WILDCARD, FilterValue, matches
from spokewise.functions.labels import has_coupon
from spokewise.functions.measures import to_decimal, sum_dollars
from spokewise.operators.reshape import union_by_name
from spokewise.plans.snapshot import Snapshot
from spokewise.reports import (
    activity,
    cohorts,
    coupons,
    funnel,
    headline,
    heatmaps,
    revenue,
    selectors,
    subscriptions,
    usage,
)
from spokewise.reports.scope import DEFAULT_OPTIONS, Options, Scope
from spokewise.session import run_concurrently
from spokewise.sources.store import Store, Table

# The column summed to compute each dataset's control total.
CONTROL_COLUMNS = {
    "topline_tiles": "value",
    "conversion_funnel": "registrations",
    "cohort_retention": "riders",
    "trip_distribution": "riders",
    "active_users": "users",
    "trip_mix": "users",
    "recency_segments": "trips",
    "revenue_breakdown": "revenue",
    "coupon_usage": "coupons_used",
    "coupon_riders": "riders",
    "pass_sales": "revenue",
    "trial_conversion": "converted",
}


def build_dashboard(
    snapshot: Snapshot,
    market: FilterValue = WILDCARD,
    grain: str = "week",
    options: Options = DEFAULT_OPTIONS,
) -> dict[str, DataFrame]:
    """Build the fourteen dashboard datasets, keyed by name, from a single snapshot and for its reporting year.

    The heat map has no all-markets view, so it falls back to its default market when all are selected. Raises
    ``ValueError`` if the grain is unknown, or if the market is empty or matches no user or trip.
    """
    scope = Scope(grain, market)
    users = snapshot.users
    trips = snapshot.trips
    passes = snapshot.passes
    if not market or (
        market != WILDCARD
        and scope.select(users).isEmpty()
        and scope.select(trips).isEmpty()
    ):
        raise ValueError(
            f"there is no market {market!r}; choose one from the selectors, or {WILDCARD!r} for all"
        )
    heatmap_market = heatmaps.DEFAULT_MARKET if market == WILDCARD else market
    start_date = snapshot.rules.first_day
    latest_coupon_trips = snapshot.latest_trips(
        has_coupon() & matches("market", market), grain=grain
    )
    dataset_builders = {
        "topline_tiles": lambda: headline.topline_tiles(
            snapshot.topline, snapshot.latest_trips(F.lit(True))
        ),
        "conversion_funnel": lambda: funnel.conversion_funnel(
            users, scope, snapshot.rules.year
        ),
        "cohort_retention": lambda: cohorts.cohort_retention(
            users, trips, scope, start_date
        ),
        "trip_distribution": lambda: cohorts.trip_distribution(
            users, trips, scope, start_date, None, options.zero_bucket
        ),
        "active_users": lambda: activity.active_users(
            users, trips, scope, options.keep_gaps
        ),
        "trip_mix": lambda: usage.trip_mix(trips, scope),
        "recency_segments": lambda: usage.recency_segments(trips, scope),
        "revenue_breakdown": lambda: revenue.revenue_breakdown(trips, scope),
        "coupon_usage": lambda: coupons.coupon_usage(latest_coupon_trips, scope),
        "coupon_riders": lambda: coupons.coupon_riders(latest_coupon_trips, scope),
        "pass_sales": lambda: subscriptions.pass_sales(passes, scope),
        "trial_conversion": lambda: subscriptions.trial_conversion(passes, scope),
        "recent_trip_points": lambda: get_heatmap_points(
            snapshot, heatmap_market, options
        ),
        "selector_values": lambda: selectors.selector_values(users, trips),
    }
    return run_concurrently(users.sparkSession, dataset_builders)


def get_heatmap_points(
    snapshot: Snapshot, market: FilterValue, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the heat map points, scanning only the months that contain the market's latest trips."""
    trips = snapshot.latest_trips(matches("market", market), heatmaps.RECENT_TRIP_LIMIT)
    return heatmaps.recent_trip_points(
        trips, market, options.coupon, options.payment_type
    )


def save_datasets(datasets: Mapping[str, DataFrame], store: Store) -> None:
    """Atomically publish all datasets for a front end to render, each as a table with the same name."""
    with store.commit() as draft:
        run_concurrently(
            store.spark,
            {
                name: partial(draft.replace, Table(name), df)
                for name, df in datasets.items()
            },
        )


def summarize_datasets(store: Store) -> DataFrame:
    """Return the row count of each saved dataset, and its control total if it has one."""
    version = store.current()

    def summarize_dataset(name: str, df: DataFrame) -> DataFrame:
        control_aggs = (
            [sum_dollars(to_decimal(CONTROL_COLUMNS[name])).alias("total")]
            if name in CONTROL_COLUMNS
            else []
        )
        return df.agg(
            F.lit(name).alias("dataset"), F.count("*").alias("row_count"), *control_aggs
        )

    return union_by_name(
        *[
            summarize_dataset(table.name, version.read(table))
            for table in version.tables()
        ]
    )
