"""A small synthetic dataset and query tests with hand-computed expected results.

Ann (1) lives in York, rides there twice on 2 January and once on the 9th, and in Kent on 6 February; her second ride
was restated. Bob (2) lives in York and never rides. An unknown rider (3) starts in a misspelt city on 14 February.
"""

import pytest
from pyspark.sql import functions as F

from spokewise.catalog import QUERIES
from spokewise.quality.volume import trip_volume_alerts
from tests.building import (
    parse_timestamp,
    parse_date,
    make_monthly_pass,
    make_trip,
    make_user,
    values,
    write_tables,
)

JANUARY = parse_date("01-01")
FEBRUARY = parse_date("02-01")
AUTO_RENEW_FIELDS = {"auto_type": 1, "freeweek": 2, "arw_status": 1}
GIFT_COUPON_FIELDS = {"coupon_name": "Gift", "coupon_amount": 1}
INPUT_TABLES = {
    "market_map": [
        {"city": "Aston", "market": "York"},
        {"city": "Brae", "market": "Kent"},
    ],
    "raw_users": [
        make_user(
            1,
            "01-01",
            user_city="Aston",
            total_trips=3,
            first_trip="01-02 08:00",
            last_trip="01-09 08:30",
        ),
        make_user(2, "01-03", user_city="Aston"),
    ],
    "raw_trips": [
        {"start_city": "Aston", "payment_method": 1, "extract_no": 1, **trip}
        for trip in (
            make_trip(
                1,
                "01-02 08:00",
                order_id=10,
                price=1,
                **GIFT_COUPON_FIELDS,
                startlat=0.0001,
                startlng=0.0003
            ),
            make_trip(
                1,
                "01-02 08:40",
                order_id=11,
                price=2,
                receipts=2,
                startlat=0.0002,
                startlng=0.0004,
            ),
            make_trip(
                1,
                "01-02 08:40",
                order_id=11,
                price=2,
                receipts=3,
                startlat=0.0002,
                startlng=0.0004,
            ),
            make_trip(
                1,
                "01-09 08:30",
                order_id=12,
                price=4,
                balance=4,
                startlat=-0.0001,
                startlng=-0.0003,
            ),
            make_trip(
                1,
                "02-06 17:00",
                order_id=13,
                price=8,
                receipts=8,
                start_city="Brae",
                startlat=0.0,
                startlng=0.0,
            ),
            make_trip(
                3,
                "02-14 12:00",
                order_id=14,
                price=16,
                start_city=" ASTON",
                payment_method=0,
                coupon_name="NULL",
            ),
        )
    ],
    "raw_passes": [
        make_monthly_pass(
            user_id,
            **AUTO_RENEW_FIELDS,
            create_time=start,
            payment_time=start,
            start_time=start,
            end_time=end,
            money=amount
        )
        for user_id, start, end, amount in (
            (1, "01-05", "02-04", 10),
            (-1, "02-07", "03-07", 20),
        )
    ],
    "raw_feedback": [
        {
            "userid": 1,
            "orderno": 10,
            "grade": 1,
            "feedback_options": "Lock, seat,lock",
            "feedback_time": "01-02 09:00",
        },
        {
            "userid": 1,
            "orderno": 11,
            "grade": 4,
            "feedback_options": "lock",
            "feedback_time": "01-02 09:00",
        },
        {
            "userid": 2,
            "orderno": 99,
            "grade": 0,
            "feedback_options": "NULL",
            "feedback_time": "01-04 09:00",
        },
    ],
}


def test_sort_rows_orders_newest_first_with_nulls_last(spark, tmp_path):
    records = [
        make_user(1, "01-02"),
        {"userid": 2},
        *[make_user(user_id, "01-09") for user_id in (None, 4, 3)],
        make_user(5, "01-05"),
    ]
    rows = QUERIES["sort_rows"](
        spark, write_tables(tmp_path, {"raw_users": records})
    ).collect()
    assert [row.user_id for row in rows] == [3, 4, None, 5, 1, 2]


def test_volume_alerts_use_trailing_four_week_median(spark):
    monday_counts_df = spark.createDataFrame(
        enumerate([10, 20, 30, 90, 50, 81, 32, 0, 1]), "week int, trips int"
    )
    daily_counts_df = monday_counts_df.withColumn(
        "trip_date", F.date_add(F.lit(JANUARY), 7 * F.col("week"))
    )
    trips_df = daily_counts_df.select(
        "trip_date", F.explode(F.array_repeat(F.lit("York"), "trips")).alias("market")
    )
    alerts_df = trip_volume_alerts(trips_df)
    assert alerts_df.count() == 56
    assert values(
        alerts_df.filter("volume_state <> 'unrated'"),
        "ride_date",
        "trips",
        "usual_trips",
        "volume_state",
    ) == [
        (parse_date("01-29"), 50, 25, "normal"),
        (parse_date("02-05"), 81, 40, "spike"),
        (parse_date("02-12"), 32, 65.5, "drop"),
        (parse_date("02-19"), 0, 65.5, "drop"),
    ]
