"""Tests for the cleaning rules, using hand-calculated examples."""

from decimal import Decimal

from pyspark.sql import functions as F

from spokewise.curation.markets import attach_market, find_market_conflicts
from spokewise.curation.rules import Rules
from spokewise.curation.tables import Curated
from spokewise.curation.users import enrich_accounts
from tests.building import (
    parse_timestamp,
    make_curated,
    parse_date,
    make_monthly_pass,
    make_trip,
    make_user,
    values,
)
from tests.comparing import assert_tables_equal


def test_keeps_latest_user_record_and_corrects_clock_offset(spark):
    records = [
        {"userid": 1, "createtime": "01-03 15:00"},
        {"userid": 1, "createtime": "01-08 06:00"},
        {"userid": 1},
    ]
    (account,) = make_curated(spark, users=records).users.collect()
    assert account.download_date == parse_timestamp("01-07 18:00")
    assert (account.join_date, account.start_week) == (
        parse_date("01-07"),
        parse_date("01-01"),
    )
    assert (
        account.has_registered,
        account.total_trips,
        account.has_trip,
        account.has_cc,
    ) == (0, 0, 0, None)


def test_user_deduplication_breaks_ties_by_greatest_value(spark):
    records = [
        make_user(1, "01-03", user_city=city) for city in ("Aston", None, "Brae")
    ]
    assert values(make_curated(spark, users=records).users, "user_city") == ["Brae"]


def test_clock_offset_and_registered_states_are_configurable(spark):
    raw_users = make_curated(
        spark, users=[make_user(1, "01-03", state=5)]
    ).extracts.users()
    accounts = enrich_accounts(raw_users, clock_ahead_hours=13, registered_states=[5])
    assert values(accounts, "join_date", "has_registered") == [(parse_date("01-02"), 1)]


def test_removes_exact_duplicates_but_keeps_restated_orders(spark):
    rows = [
        make_trip(1, "02-01", order_id=9, receipts=receipts) for receipts in (1, 1, 2)
    ]
    assert values(make_curated(spark, trips=rows).trips, "receipts") == [1, 2]


def test_time_since_last_trip_resets_each_reporting_year(spark):
    tables = make_curated(
        spark,
        trips=[
            make_trip(1, "2017-12-31 23:59"),
            make_trip(1, "01-02"),
            make_trip(1, "2019-01-01"),
        ],
    )
    assert values(tables.trips, "trip_date", "time_since_last_trip") == [
        (parse_date("01-02"), None)
    ]
    assert values(Curated(tables.extracts, Rules(year=2019)).trips, "trip_date") == [
        parse_date("2019-01-01")
    ]


def test_trips_with_same_timestamp_are_ordered_by_id_nulls_last(spark):
    rows = [make_trip(1, "02-01 09:00", order_id=order_id) for order_id in (2, None, 1)]
    trips = make_curated(spark, trips=rows).trips
    assert values(trips, "order_id", "time_since_last_trip") == [
        (None, 0),
        (1, None),
        (2, 0),
    ]


def test_user_id_matching_is_null_safe_and_distinguishes_null_from_zero(spark):
    rows = [make_trip(None, "01-04"), make_trip(0, "01-09"), make_trip(None, "01-10")]
    tables = make_curated(spark, users=[make_user(None, "01-05")], trips=rows)
    assert values(
        tables.trips,
        "trip_date",
        "user_city",
        "time_since_join",
        "time_since_last_trip",
    ) == [
        (parse_date("01-04"), "None", -1, None),
        (parse_date("01-09"), None, None, None),
        (parse_date("01-10"), "None", 5, 6),
    ]


def test_trips_since_matches_date_filter_on_full_table(spark, awkward_folder):
    tables = Curated.in_folder(spark, awkward_folder)
    assert_tables_equal(
        tables.trips_since(parse_date("07-01")),
        tables.trips.filter(F.col("trip_date") >= parse_date("07-01")),
    )


def test_pass_user_ids_are_normalized_and_only_allowed_types_kept(spark):
    rows = [
        make_monthly_pass(-5, title=" Monthly Pass\t\n", content="Campus Pass"),
        make_monthly_pass(6, title="Yearly Pass", content="Campus Pass"),
        make_monthly_pass(7, content=None),
        make_monthly_pass(8, title="Monthly Pass\u00a0"),
        make_monthly_pass(-(2**63), auto_type=2, money=9.99),
    ]
    assert values(
        make_curated(spark, passes=rows).passes,
        "user_id",
        "pass_type",
        "auto_renew",
        "money",
    ) == [
        (None, "Monthly Pass", "No", Decimal("9.99")),
        (5, "Monthly Pass:Campus Pass", None, 0),
    ]


def test_trips_use_start_market_and_other_tables_use_home_market(spark):
    tables = make_curated(
        spark,
        users=[make_user(1, "01-01", user_city="Aston")],
        trips=[make_trip(1, "01-02", start_city="Brae")],
        passes=[make_monthly_pass(1)],
        feedback=[{"userid": 1}, {"userid": 1}],
        markets=[("Aston", "Home"), ("Brae", "Away")],
    )
    assert values(tables.trips, "market") == ["Away"]
    assert values(tables.passes, "market") == ["Home"]
    assert values(tables.feedback, "market") == ["Home", "Home"]


def test_market_conflict_is_reported_without_join_fan_out(spark):
    sheet = [
        ("Aston", "York"),
        ("Aston", "Kent"),
        ("Aston", "Kent"),
        ("Brae", None),
        (None, "York"),
    ]
    users = [
        make_user(1, "01-01", user_city="Aston"),
        make_user(2, "01-01", user_city="Brae"),
    ]
    tables = make_curated(spark, users=users, markets=sheet)
    assert find_market_conflicts(tables.markets).collect() == [("Aston", "Kent", 2, 3)]
    assert values(tables.users, "market") == [None, "Kent"]
    accounts_with_market = attach_market(
        tables.accounts, tables.markets, "user_city", unknown="Unknown"
    )
    assert values(accounts_with_market, "market") == ["Kent", "Unknown"]
