"""Synthetic extracts covering the edge cases that the schemas allow.

Values are sampled from small pools, so ties, duplicates, nulls and boundary values are common.
"""

import csv
import io
import random
from datetime import timedelta

from spokewise.sources import csv_records
from tests.building import parse_timestamp

GUEST_USER_ID = 7
CITIES = [
    "Aston",
    "ASTON",
    " Aston ",
    "Brae",
    "Calder",
    "Peña",
    "PEÑA",
    "Pen\u0303a",
    "Dun, East",
    "Elm",
    "Fen",
]
CITIES += ["", None]
MARKET_SHEET = [
    ("Aston", "Miami"),
    ("Aston", "Miami"),
    ("Brae", "Miami Campuses"),
    ("Brae", "York"),
    ("Calder", "York"),
    ("Peña", ' New York, "Upper"\r\n(Metro) \\ '),
    ("Dun, East", "NA"),
    ("Elm", "*"),
    ("", ""),
    ("Fen", None),
    (None, "Lost"),
]
COUPONS = [
    "NULL",
    "NULL",
    None,
    "null",
    "",
    "First Spin",
    'Say "hi", ride',
    "\uff5e wave",
    "\U0001f6b2 back",
]
TITLES = ["Monthly Pass"] * 4 + [
    " Monthly Pass\t\r\n",
    "Monthly Pass\u00a0",
    "Yearly Pass",
    "2-day Pass",
    "Test",
    None,
]
AMOUNTS = [None, None, 0, 0.1, 0.2, 1.5, -1, 1234.56]
POINTS = [
    (25.7751 + 0.0002 * lat_step, -80.1902 + 0.0004 * lng_step)
    for lat_step in range(4)
    for lng_step in (0, 1, 4)
]
POINTS += [
    (0.0, 0.0),
    (0.0, 5.0),
    (90.0, 180.0),
    (-80.19, 25.77),
    (91.0, 0.0),
    (float("nan"), 1.0),
    (None, 1.0),
]
EDGE_CASE_CSV_FIELDS = [
    "",
    "NA",
    "NULL",
    " 7\t",
    "+3",
    "-0.005",
    ".5",
    "1,5",
    "$1",
    "9" * 20,
    "\u0663",
]
EDGE_CASE_CSV_FIELDS += [
    "2018-02-30 10:00:00",
    "2018-03-04",
    "2018-03-11T02:30:00Z",
    "2018-01-01T01:00:00+05:30",
]
EDGE_CASE_CSV_FIELDS += ["2018-12-31 20:00:00-05:00", "2018-03-04 24:00:00"]
# Year boundaries, Monday midnights, and New York's DST gap and overlap.
BOUNDARY_TIMESTAMPS = [
    "2017-12-31 23:59:59.999999",
    "01-01 00:00",
    "01-01 12:00",
    "03-11 02:30",
    "03-11 14:30",
    "06-30 23:59:59.5",
    "07-01 00:00",
    "10-29 00:00",
    "11-04 01:30",
    "11-05 00:00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for the input tables, keyed by table name."""
    choice = random.Random(seed).choice
    rider_ids = [None, None, 0, *range(1, 45), *[GUEST_USER_ID] * 20]

    def random_timestamp():
        start = parse_timestamp(
            choice(["2017-12-20", "03-05", "05-25", "06-20", "07-24", "10-25", "10-25"])
        )
        timestamp = start + timedelta(
            days=choice(range(15)), minutes=choice([0, 0, 30, 90, 150, 151, 1439])
        )
        return choice(
            [
                None,
                parse_timestamp(choice(BOUNDARY_TIMESTAMPS)),
                timestamp + timedelta(microseconds=750_000),
                *[timestamp] * 9,
            ]
        )

    def shift_timestamp(timestamp, **offsets):
        return timestamp and timestamp + timedelta(**offsets)

    users = [
        {
            "userid": choice(
                rider_ids[:-26] + [GUEST_USER_ID] * 5 + list(range(100, 110))
            ),
            "createtime": (
                created_at := choice(
                    [
                        random_timestamp(),
                        random_timestamp(),
                        parse_timestamp("03-05 12:00"),
                    ]
                )
            ),
            "state": choice([None, 0, 1, 1, 1, 2, 11]),
            "is_bind_card": choice([None, 0, 1]),
            "user_city": choice(CITIES),
            "total_trips": choice([None, 0, 1, 2]),
            "first_trip": choice(
                [None, shift_timestamp(created_at, days=choice([-2, 0, 3, 4]))]
            ),
            "last_trip": random_timestamp(),
            "lasttime": random_timestamp(),
        }
        for _ in range(90)
    ]
    trips = [
        {
            "order_id": choice([None, 1, *[choice(range(700))] * 8]),
            "user_id": choice(rider_ids),
            "local_time": choice(
                [random_timestamp()] * 30 + [parse_timestamp("2019-01-01")]
            ),
            "start_city": choice(CITIES + ["Aston"] * 4),
            **dict(zip(("startlat", "startlng"), choice(POINTS))),
            **{
                name: choice(AMOUNTS)
                for name in (
                    "price",
                    "balance",
                    "credit_balance",
                    "receipts",
                    "coupon_amount",
                )
            },
            "payment_method": choice([None, 0, 1, 4, 5]),
            "coupon_name": choice(COUPONS),
        }
        for _ in range(900)
    ]
    trips += [
        {**choice(trips), "receipts": choice(AMOUNTS), "start_city": choice(CITIES)}
        for _ in range(100)
    ]
    trips += [choice(trips) for _ in range(150)] + [trips[0]] * 50 + [{}]
    passes = [
        {
            "user_id": (buyer_id := choice(rider_ids))
            and buyer_id * choice([1, 1, -1]),
            "title": choice(TITLES),
            "content": choice(
                ["Standard", "Standard", "Campus Pass", "campus pass", None]
            ),
            "auto_type": choice([None, 0, 1, 1, 1]),
            "freeweek": choice([None, 0, 1, 1, 1, 2, 2]),
            "status": choice([None, 1]),
            "create_time": (start := random_timestamp()),
            "start_time": start,
            "end_time": choice(
                [None, *[shift_timestamp(start, days=choice([-1, 0, 1, 2, 30]))] * 9]
            ),
            "payment_time": random_timestamp(),
            **{name: choice(AMOUNTS) for name in ("price", "discount_price", "money")},
            "arw_policy_id": choice([None, 21]),
            "arw_status": choice([None, 1, 2, 3, 4]),
        }
        for _ in range(250)
    ]
    feedback = [
        {
            "id": choice([None, feedback_id]),
            "userid": choice(rider_ids),
            "orderno": (rated_trip := choice(trips)).get("order_id"),
            "grade": choice([None, 0, 1, 2, 2, 3, 5, 6]),
            "feedback_options": choice(
                [
                    None,
                    "NULL",
                    "",
                    "lock",
                    "Lock, lock ,,BRAKES",
                    "brakes,\tSEÑAL",
                    "null",
                ]
            ),
            "feedback_comment": choice(
                [
                    None,
                    "NULL",
                    "NA",
                    "",
                    "lock jammed",
                    'flat tire,\r\n"again" \\',
                    "lock broke",
                ]
            ),
            "feedback_time": shift_timestamp(
                rated_trip.get("local_time"), minutes=choice([-1, 0, 5, 1440, 1441])
            ),
        }
        for feedback_id in range(200)
    ]
    extracts = {
        "users": users + users[:9],
        "trips": trips,
        "passes": passes + passes[:20],
        "feedback": feedback + feedback[:20],
    }
    return {
        **{f"raw_{name}": rows for name, rows in extracts.items()},
        "raw_trips": [{**row, "extract_no": choice([1, 2, 5])} for row in trips],
        "market_map": [
            {"city": city, "market": market} for city, market in MARKET_SHEET
        ],
        "csv_records": _to_csv_records(extracts, random.Random(seed)),
    }


def _to_csv_records(extracts: dict[str, list[dict]], rng: random.Random) -> list[dict]:
    """Serialize rows as CSV records across files with differing headers, randomly corrupting some of them."""

    def to_csv_line(fields) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def to_header_name(name: str) -> str:
        return (
            name.replace("arw_", "arw.")
            if "arw_" in name
            else f"src.{name.removeprefix('feedback_')}"
        )

    records = [
        {
            "kind": "docks",
            "file_name": "docks.csv",
            "header_line": "d.id,id,name",
            "record_text": "1,1,Pier",
        }
    ]
    for extract in csv_records.EXTRACTS:
        files = []
        for file_index, kind in enumerate(extract.kinds * 2):
            columns = rng.sample(
                list(extract.schema), len(extract.schema) - file_index % 2
            )
            columns += ["channel", columns[0]][: file_index % 3]
            header = to_csv_line([to_header_name(name) for name in columns])
            files.append(
                (
                    {
                        "kind": kind,
                        "file_name": f"{kind}_{file_index}.csv",
                        "header_line": header,
                    },
                    columns,
                )
            )
        for row in extracts[extract.name]:
            file_metadata, columns = rng.choice(files)
            fields = [
                (
                    rng.choice(EDGE_CASE_CSV_FIELDS)
                    if rng.random() < 0.08
                    else row.get(name)
                )
                for name in columns
            ]
            records.append(
                {
                    **file_metadata,
                    "record_text": to_csv_line(
                        rng.choice([fields] * 18 + [fields[:-2], [*fields, "x"]])
                    ),
                }
            )
    return [
        {"record_id": record_id, **record} for record_id, record in enumerate(records)
    ]
