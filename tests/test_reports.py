"""Test reports against hand-computed results and check cross-report invariants at every grain."""

import re
from functools import partial

import pytest

from spokewise.curation.tables import Curated
from spokewise.functions.choices import matches
from spokewise.functions.labels import lifecycle_segment
from spokewise.reports import (
    cohorts,
    coupons,
    funnel,
    headline,
    heatmaps,
    memberships,
    revenue,
    subscriptions,
    usage,
)
from spokewise.reports.scope import PERIOD_COLUMN, WEEKLY_PER_MARKET, Scope
from spokewise.session import stash
from tests.building import (
    make_curated,
    parse_date,
    make_df,
    make_monthly_pass,
    make_trip,
    make_user,
    values,
)

ALL_MARKETS = Scope(market=None)


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        ("York", ["New York", "York"]),
        ("york", []),
        ("Kent (Metro)", ["Kent (Metro)"]),
        (re.compile("^York|Metro"), ["Kent (Metro)", "York"]),
        (re.compile("^york", re.IGNORECASE), ["York"]),
        (re.compile("New . York", re.VERBOSE), ["New York"]),
        ("*", ["Kent (Metro)", "New York", "York"]),
        (None, [None, "Kent (Metro)", "New York", "York"]),
    ],
)
def test_market_filters(spark, choice, expected):
    names = ("York", "New York", "Kent (Metro)", None)
    markets = make_df(spark, {"market": "string"}, [{"market": name} for name in names])
    assert values(markets.filter(matches("market", choice)), "market") == expected


def test_unknown_grain_is_rejected():
    with pytest.raises(ValueError, match="unknown grain"):
        Scope("quarter")


def test_lifecycle_segment_boundaries(spark):
    cases = [
        (None, None, "Other"),
        (7, None, "New User"),
        (8, None, "First Time User"),
        (8, 28, "Returning User"),
        (40, 29, "Lapsed User"),
    ]
    schema = {"time_since_join": "int", "time_since_last_trip": "int"}
    trips = make_df(spark, schema, [dict(zip(schema, case)) for case in cases])
    assert (
        values(trips.withColumn("segment", lifecycle_segment()), *schema, "segment")
        == cases
    )


def get_measure_values(tables: Curated, measure: str, **options) -> dict:
    rows = headline.topline(
        tables.accounts, tables.rides, tables.pass_records, **options
    ).collect()
    return {row.time_frame: row.value for row in rows if row.measure == measure}


def test_previous_week_includes_upper_bound_unless_half_open(spark):
    times = ["08-06 00:00", "08-08 12:00", "08-10 09:00", "08-13 00:00", "08-15 12:00"]
    tables = make_curated(spark, trips=[make_trip(1, time) for time in times])
    assert get_measure_values(tables, "Trips") == {"WTD": 2, "PWTD": 2, "PW": 4}
    assert get_measure_values(tables, "Trips", half_open=True)["PW"] == 3


def test_previous_week_pass_revenue_includes_all_of_current_monday(spark):
    payments = [
        ("08-06 10:00", 10),
        ("08-13 18:00", 20),
        ("08-15 09:00", 40),
        (None, 80),
    ]
    tables = make_curated(
        spark,
        passes=[
            make_monthly_pass(1, payment_time=time, money=amount)
            for time, amount in payments
        ],
    )
    assert get_measure_values(tables, "Revenue") == {"WTD": 60, "PWTD": 10, "PW": 30}
    assert get_measure_values(tables, "Revenue", half_open=True)["PW"] == 10


def test_monday_midnight_anchor_extends_date_ranges_but_not_timestamp_ranges(spark):
    times = ["08-06 00:00", "08-08 12:00", "08-13 00:00"]
    payments = [make_monthly_pass(1, payment_time=time, money=1) for time in times]
    tables = make_curated(
        spark, trips=[make_trip(1, time) for time in times], passes=payments
    )
    history = headline.kpi_history(tables.accounts, tables.rides, tables.pass_records)
    expected = [(0, False, 1, 1), (0, True, 1, 1), (1, False, 1, 1), (1, True, 1, 3)]
    assert values(history, "prior_weeks", "full_week", "trips", "revenue") == expected


def test_tile_labels_are_formatted_and_missing_measure_defaults_to_zero(spark):
    schema = {"time_frame": "string", "measure": "string", "value": "double"}
    rows = [
        ("WTD", "Trips", 12345.0),
        ("WTD", "Revenue", 1234.5),
        ("PW", "Revenue", -3.0),
    ]
    topline_df = make_df(spark, schema, [dict(zip(schema, row)) for row in rows])
    tiles = headline.topline_tiles(
        topline_df, make_curated(spark, trips=[make_trip(1, "03-11 02:30:05.9")]).rides
    )
    assert values(tiles, "label") == [
        "$-3.00",
        "$1,234.50",
        "12,345",
        "2018-03-11 02:30:05",
    ]
    assert values(headline.topline_value(topline_df, "Downloads", "PW"), "value") == [0]


def test_funnel_rates_may_exceed_one_and_are_null_without_registrations(spark):
    trip_fields = {"first_trip": "01-01 18:00", "total_trips": 1}
    records = [
        make_user(1, "01-01", **trip_fields),
        make_user(2, "01-01", state=0, **trip_fields),
        make_user(3, "01-08", state=0),
    ]
    users = make_curated(spark, users=records).users
    rate_columns = [
        "overall_conversion",
        "same_day_conversion",
        "three_day_conversion",
        "ride_conversion",
    ]
    assert values(funnel.conversion_funnel(users, ALL_MARKETS), *rate_columns) == [
        (0, None, None, None),
        (0.5, 2, 2, 2),
    ]


@pytest.fixture(scope="module")
def cohort(spark) -> Curated:
    rides = [
        make_trip(1, "01-02", order_id=1),
        make_trip(1, "01-16", order_id=2),
        make_trip(2, "01-03", order_id=3),
    ]
    return make_curated(
        spark, users=[make_user(user_id, "01-01") for user_id in (1, 2, 3)], trips=rides
    )


def test_retention_counts_users_without_trips_and_skips_empty_offsets(cohort):
    retention = cohorts.cohort_retention(cohort.users, cohort.trip_log, ALL_MARKETS)
    assert values(retention, "period_offset", "riders", "users") == [
        (0, 2, 3),
        (2, 1, 3),
    ]


def test_monthly_offsets_span_year_boundary(spark):
    tables = make_curated(
        spark, users=[make_user(1, "2017-11-20")], trips=[make_trip(1, "02-01")]
    )
    retention = cohorts.cohort_retention(
        tables.users,
        tables.trip_log,
        Scope("month", None),
        since=parse_date("2017-01-01"),
    )
    assert values(retention, "period_offset") == [3]


def test_users_without_trips_fall_in_bucket_one_unless_zero_bucket_is_enabled(cohort):
    build_histogram = partial(
        cohorts.trip_distribution, cohort.users, cohort.trip_log, ALL_MARKETS
    )
    assert values(build_histogram(), "total_trips", "riders") == [(1, 2), (2, 1)]
    capped = build_histogram(zero_bucket=True, horizon=1)
    assert values(capped, "total_trips", "riders", "total_riders") == [
        (0, 1, 3),
        (1, 1, 3),
    ]


def test_first_trip_of_week_determines_recency_segment(spark):
    trips = make_curated(
        spark,
        users=[make_user(1, "01-01")],
        trips=[make_trip(1, "01-08"), make_trip(1, "01-10")],
    ).trips
    assert values(usage.recency_segments(trips, ALL_MARKETS), "trip_type", "trips") == [
        ("New User", 2)
    ]
    strict_segments = usage.recency_segments(trips, ALL_MARKETS, new_days=6)
    assert values(strict_segments, "trip_type", "trips") == [("First Time User", 2)]


def test_null_amounts_count_as_zero(spark):
    trips = make_curated(
        spark,
        trips=[make_trip(1, "01-08", payment_method=1, balance=0.1, receipts=0.2)],
    ).located_rides
    revenue_by_type = dict(
        values(revenue.revenue_breakdown(trips, ALL_MARKETS), "payment_type", "revenue")
    )
    assert revenue_by_type == {"collected": 0.3, "coupons": 0, "free": 0, "pass": 0}


def test_latest_coupon_period_is_selected_after_market_filter(spark):
    rides = [
        make_trip(1, "01-02", start_city="Aston", coupon_name="A"),
        make_trip(2, "01-09", start_city="Brae", coupon_name="B"),
    ]
    trips = stash(
        make_curated(spark, trips=rides, markets=[("Aston", "X"), ("Brae", "Y")]).trips
    )
    assert values(
        coupons.coupon_usage(trips, WEEKLY_PER_MARKET), "market", PERIOD_COLUMN
    ) == [("Y", parse_date("01-08"))]
    assert values(
        coupons.coupon_usage(trips, Scope(market="X")), "coupon_name", PERIOD_COLUMN
    ) == [("A", parse_date("01-01"))]
    assert values(coupons.coupon_riders(trips, Scope("month")), "coupon_name") == [
        "A",
        "B",
    ]


def test_renewals_are_attributed_to_trial_month(spark):
    periods = [
        ("01-20", 1, 4, None),
        ("02-01", 2, 1, 10),
        ("03-01", 2, 1, 10),
        (None, None, None, None),
    ]
    columns = ("start_time", "freeweek", "arw_status", "money")
    passes = make_curated(
        spark,
        passes=[
            make_monthly_pass(1, auto_type=1, **dict(zip(columns, row)))
            for row in periods
        ],
    ).passes
    monthly_scope = Scope("month", None)
    subscriptions_df = subscriptions.pass_subscriptions(passes)
    assert values(subscriptions_df, "current_status", "free_week", "paid_passes") == [
        ("Cancelled", "Yes", 2)
    ]
    sales = subscriptions.pass_sales(passes, monthly_scope)
    assert values(sales, PERIOD_COLUMN, "passes", "converted", "revenue") == [
        (parse_date("01-01"), 1, 1, 20)
    ]
    assert values(
        subscriptions.trial_conversion(passes, monthly_scope), "conversion_rate"
    ) == [1]


def test_nested_and_adjacent_passes_merge_into_one_interval(spark):
    intervals = [
        ("01-01", "01-10"),
        ("01-02", "01-03"),
        ("01-11", "01-12"),
        ("01-14", "01-14"),
        ("01-16", "01-13"),
    ]
    passes = [
        make_monthly_pass(1, start_time=start, end_time=end) for start, end in intervals
    ]
    tables = make_curated(
        spark,
        passes=passes,
        trips=[make_trip(1, time) for time in ("01-05", "01-12 23:00", "01-13")],
    )
    merged_intervals = memberships.pass_membership_spells(
        tables.pass_records, tables.rides
    )
    assert values(
        merged_intervals, "spell_start", "spell_end", "pass_records", "trips"
    ) == [
        (parse_date("01-01"), parse_date("01-12"), 3, 2),
        (parse_date("01-14"), parse_date("01-14"), 1, 0),
    ]


def test_recent_trip_points_keeps_ties_and_applies_coupon_filter_after_limit(spark):
    rides = [
        ("12:00", "NULL", 0),
        ("11:00", "NULL", 1),
        ("11:00", "NULL", 4),
        ("10:00", "PROMO", 1),
    ]
    rows = [
        make_trip(1, f"05-05 {time}", coupon_name=coupon, payment_method=method)
        for time, coupon, method in rides
    ]
    get_points = partial(
        heatmaps.recent_trip_points,
        make_curated(spark, trips=rows).located_rides,
        market=None,
        count=2,
    )
    assert [
        get_points().count(),
        get_points(coupon="PROMO").count(),
        get_points(payment_type="Pa").count(),
    ] == [3, 0, 2]


@pytest.fixture(scope="module")
def saved(spark, awkward_folder):
    tables = Curated.in_folder(spark, awkward_folder)
    return stash(tables.users), stash(tables.trips), stash(tables.passes)
