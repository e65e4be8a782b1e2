"""Tests for reading CSV records and files. All inputs are synthetic, and many are intentionally malformed."""

import csv
import gzip
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokewise.functions.parsing import parse_iso_timestamp, parse_value
from spokewise.quality import csv_checks
from spokewise.sources import csv_records, schemas
from spokewise.sources.csv_files import read_records
from spokewise.sources.csv_records import RECORD_SCHEMA, CsvDelivery
from spokewise.sources.extracts import read_market_sheet
from tests.awkward import generate_edge_case_tables
from tests.building import parse_timestamp, make_df, values
from tests.comparing import assert_tables_equal
from tests.plans import settings


def records(spark, kind: str, header: str, *record_texts: str):
    file_metadata = {"kind": kind, "file_name": "a.csv", "header_line": header}
    return make_df(
        spark,
        RECORD_SCHEMA,
        [
            {**file_metadata, "record_id": n, "record_text": text}
            for n, text in enumerate(record_texts)
        ],
    )


def collect_parsed_records(raw_records, extract: csv_records.CsvExtract):
    """Parse the records and return a DataFrame of their file, header, typed values and parsing problems."""
    parsed = csv_checks.parse_with_problems(CsvDelivery(raw_records), extract)
    return parsed.withColumn("problems", F.to_json("problems")).drop(
        "record_id", "record_text"
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"+7": 7, "-007": -7, "2147483647": 2147483647},
            ["2147483648", "1.0", "1e3", "7\n", "\u0663", "NULL"],
        ),
        (
            schemas.MONEY_TYPE,
            {"1.005": Decimal("1.01"), "-.005": Decimal("-0.01"), "3.": 3},
            ["9" * 17, "$1", "1,5", "."],
        ),
        ("double", {"-80.5": -80.5}, ["1d", "0x10", "NaN"]),
        ("string", {"NULL": "NULL", "na": "na"}, ["", "NA"]),
        (
            schemas.TIMESTAMP_TYPE,
            {"2018-03-11 02:30:00": parse_timestamp("03-11 02:30")},
            [
                "2018-02-30 10:00:00",
                "2018-01-01 24:00:00",
                "2018-01-01 23:59:60",
                "2018-01-01",
                "2018-01-01T10:00:00",
            ],
        ),
        (
            "iso",
            {
                "2018-03-11": parse_timestamp("03-11"),
                "2018-03-11T02:30:00Z": parse_timestamp("03-11 02:30"),
                "2018-12-31 22:00:00-05:00": parse_timestamp("2019-01-01 03:00"),
                "2018-01-01T00:00:00-00:30": parse_timestamp("01-01 00:30"),
            },
            ["2018-03", "2018-13-01", "2018-01-01T10:00:00+25:00", "2018-01-01Z"],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, kind, readable, unreadable):
    expected = {**readable, **dict.fromkeys(unreadable)}
    df = make_df(spark, {"text": "string"}, [{"text": text} for text in expected])
    parsed_col = (
        parse_iso_timestamp("text") if kind == "iso" else parse_value("text", kind)
    )
    assert dict(df.select("text", parsed_col).collect()) == expected


def test_columns_resolve_by_name_without_status_collision(spark):
    header = 'arw.status,price," pr.status ",extra,pp.price'
    passes = CsvDelivery(records(spark, "passes", header, "4,9.99,1,x,5", "3")).read(
        csv_records.PASSES
    )
    assert values(passes, "arw_status", "status", "price") == [
        (3, None, None),
        (4, 1, Decimal("9.99")),
    ]
    assert values(passes, "title") == [None, None]


def test_long_comment_is_not_truncated(spark):
    comment = 'a "b", \\c\r\n\U0001f6b2' * 20_000
    escaped = comment.replace('"', '""')
    delivery = CsvDelivery(
        records(spark, "feedback", "f.comment,f.grade", f'"{escaped}",2')
    )
    assert values(delivery.read(csv_records.FEEDBACK), "feedback_comment", "grade") == [
        (comment, 2)
    ]


def test_malformed_records_are_reported_and_quarantined_unchanged(spark, store):
    delivery = CsvDelivery(
        records(spark, "users", "userid,state", "1,NULL", '"x ",1,', "2")
    )
    with store.commit() as txn:
        faulty_records = csv_checks.quarantine_faulty_records(txn, delivery)
    assert values(store.current().read(csv_checks.FAULTY_RECORDS), "record_text") == [
        '"x ",1,',
        "2",
    ]
    assert values(
        csv_checks.explode_problems(faulty_records),
        "record_id",
        "problem",
        "column_name",
        "field_text",
    ) == [
        (1, "bad_value", "userid", "x"),
        (1, "too_many_fields", None, None),
        (2, "too_few_fields", None, None),
    ]


def test_header_drift(spark):
    drift = csv_checks.detect_header_drift(
        records(
            spark, "feedback", "a.id,b.id,userid,orderno,Grade,time,comment", "", ""
        )
    )
    columns = [
        "record_count",
        "column_count",
        "missing_columns",
        "extra_columns",
        "clashing_columns",
    ]
    assert values(drift, *columns) == [(2, 7, "feedback_options,grade", "Grade", "id")]


@pytest.mark.parametrize(
    ("line_end", "split_bytes"), [("\n", "128m"), ("\r\n", "3000")]
)
def test_file_round_trip_preserves_values_and_problems(
    spark, tmp_path, line_end, split_bytes
):
    kinds = ("users", "passes", "feedback")
    staged_records = [
        record
        for record in generate_edge_case_tables(seed=2)["csv_records"]
        if record["kind"] in kinds
    ]
    staged_records.append(
        {
            **staged_records[-1],
            "record_text": '1,"' + 'a long, ""wordy"" comment\n\n' * 400 + '","b\n",2',
        }
    )
    lines_by_file = {
        record["file_name"]: [record["header_line"]] for record in staged_records
    }
    for record in staged_records:
        lines_by_file[record["file_name"]].append(record["record_text"])
    for file_name, lines in lines_by_file.items():
        (tmp_path / file_name).write_text(
            line_end.join([*lines, "", ""]), newline="", encoding="utf-8"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        raw_records = read_records(
            spark, [(kind, f"{tmp_path}/{kind}_*.csv") for kind in kinds]
        )
    # Input splits have changed since the read was planned, as they do when executors are added or removed.
    assert raw_records.select("record_id").distinct().count() == len(staged_records)
    for extract in (csv_records.USERS, csv_records.PASSES, csv_records.FEEDBACK):
        assert_tables_equal(
            collect_parsed_records(raw_records, extract),
            collect_parsed_records(
                make_df(spark, RECORD_SCHEMA, staged_records), extract
            ),
        )


def test_csv_writer_quoting_round_trips(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, *["".join(rng.choices('"",,\n\ra\\', k=1 + n % 5)) for _ in range(2)])
        for n in range(2000)
    ]
    with (tmp_path / "feedback.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "options", "comment"), *rows])
    feedback = CsvDelivery(read_records(spark, [("feedback", str(tmp_path))])).read(
        csv_records.FEEDBACK
    )
    assert values(feedback, "id", "feedback_options", "feedback_comment") == rows


@pytest.mark.parametrize(
    "third",
    ['3,wheel is 26",2018-05-03 10:00:00', '3,"cut o', '3, "a\nb",2018-05-03 10:00:00'],
)
def test_malformed_record_does_not_corrupt_multiline_records(spark, tmp_path, third):
    valid_texts = [f'{n},"two\r\nlines",2018-05-0{n} 10:00:00' for n in (1, 2)]
    (tmp_path / "feedback.csv").write_text(
        "\n".join(["id,comment,time", *valid_texts, third]), newline=""
    )
    feedback = CsvDelivery(read_records(spark, [("feedback", str(tmp_path))])).read(
        csv_records.FEEDBACK
    )
    *valid_rows, malformed_row = values(
        feedback, "id", "feedback_comment", "feedback_time"
    )
    assert valid_rows == [
        (n, "two\r\nlines", parse_timestamp(f"05-0{n} 10:00")) for n in (1, 2)
    ]
    assert malformed_row[0] == 3


def test_repeated_header_and_malformed_records_are_reported_verbatim(spark, tmp_path):
    (tmp_path / "users.csv").write_text(
        'userid,state\n1,2\nuserid,state\n"3", 4 ,5\n6\n'
    )
    delivery = CsvDelivery(read_records(spark, [("users", str(tmp_path))]))
    faulty_records = csv_checks.filter_faulty_records(
        csv_checks.parse_with_problems(delivery, csv_records.USERS)
    )
    assert values(faulty_records, "record_text") == ['"3", 4 ,5', "6", "userid,state"]


@pytest.mark.parametrize(
    ("stray", "single_line"),
    [('a 26" wheel', []), ('wheel 26"', []), ('"unclosed', ["feedback"])],
)
def test_unbalanced_quote_does_not_merge_records(spark, tmp_path, stray, single_line):
    lines = [f"1,{stray},5", "2,fine,4", f"3,{stray},5", "4,fine,4", f"5,{stray},5"]
    (tmp_path / "odd.csv").write_text("\n".join(["id,comment,grade", *lines]))
    (tmp_path / "even.csv").write_text("\n".join(["id,comment,grade", *lines[:4]]))
    feedback = CsvDelivery(
        read_records(spark, [("feedback", str(tmp_path))], single_line)
    ).read(csv_records.FEEDBACK)
    assert values(feedback, "id") == [1, 1, 2, 2, 3, 3, 4, 4, 5]
    assert set(values(feedback.filter("id % 2 = 0"), "feedback_comment", "grade")) == {
        ("fine", 4)
    }
    assert single_line or set(
        values(feedback.filter("id % 2 = 1"), "feedback_comment", "grade")
    ) == {(stray, 5)}


def test_large_file_is_split_and_special_characters_in_file_names_are_literal(
    spark, tmp_path
):
    text = "userid\n" + "".join(f"{n}\n" for n in range(3000))
    (tmp_path / "users [new] 100%.csv").write_text(text, encoding="utf-8-sig")
    (tmp_path / "more.csv.gz").write_bytes(gzip.compress(b"state,userid\n1,3000"))
    (tmp_path / "nothing.csv").write_text("")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        raw_records = read_records(
            spark, [("users", str(tmp_path))], single_line=["users"]
        )
        assert raw_records.select(F.spark_partition_id()).distinct().count() > 5
        assert values(
            CsvDelivery(raw_records).read(csv_records.USERS), "userid"
        ) == list(range(3001))


def test_market_sheet_as_csv(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        'Market,Note,City\n"York, Upper",x,Aston \n,,Brae\n'
    )
    sheet = read_market_sheet(spark, f"{tmp_path}/sheet.csv")
    assert values(sheet, "city", "market") == [
        ("Aston ", "York, Upper"),
        ("Brae", None),
    ]
