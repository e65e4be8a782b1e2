"""End-to-end CLI tests, from source extracts to exported reports."""

import pytest

from spokewise.cli import main
from spokewise.plans.snapshot import Snapshot
from spokewise.sources.extracts import Locations
from spokewise.sources.store import Store
from spokewise.streaming.riders import RIDER_RECENCY
from tests.building import make_trip, make_user, values, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_cli(command: str) -> str:
        main(command.split(), spark)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def paths(tmp_path) -> Locations:
    tables = {
        "raw_users": [make_user(1, "06-01", user_city="Aston")],
        "raw_trips": [
            make_trip(1, "06-02", order_id=5, start_city="Aston", extract_no=1)
        ],
        "market_map": [{"city": "Aston", "market": "York"}],
    }
    return Locations.in_folder(write_tables(tmp_path, tables))


def test_refresh_then_dashboard_and_export(run, paths, store, tmp_path):
    source_args = f"--users {paths.users} --trips {paths.trips} --passes {paths.passes} --feedback {paths.feedback}"
    assert "topline" in run(
        f"refresh {source_args} --markets {paths.market_sheet} --out {store.root}"
    )
    dashboard_output = run(
        f"dashboard --snapshot {store.root} --out {tmp_path}/pages --market ^Yo --regex --grain day"
    )
    assert len(dashboard_output.splitlines()) == 14
    export_output = run(
        f"export --snapshot {store.root} --out {tmp_path}/csv --reports trip_mix_by_market"
    )
    assert export_output.startswith(
        f"trip_mix_by_market {tmp_path}/csv/trip_mix_by_market/"
    )


def test_compare_rules_then_remap_and_publish(run, paths, store, tmp_path):
    source_args = f"--users {paths.users} --trips {paths.trips} --passes {paths.passes} --feedback {paths.feedback}"
    refresh_command = (
        f"refresh {source_args} --markets {paths.market_sheet} --out {store.root}"
    )
    run(refresh_command)
    run(f"{refresh_command}-strict --registered-states 2 11")
    compare_output = run(
        f"compare --snapshot {store.root} --proposed {store.root}-strict"
    )
    assert "registrations" in compare_output
    assert "downloads" not in compare_output
    (tmp_path / "sheet.csv").write_text("City,Market\nAston,Kent\n")
    assert "Kent" in run(
        f"remap --snapshot {store.root} --markets {tmp_path}/sheet.csv"
    )
    assert (
        len(
            run(
                f"publish --snapshot {store.root} --out {tmp_path}/lists --market Kent"
            ).splitlines()
        )
        == 3
    )


def test_refresh_from_csv_files_then_merge_and_backfill(
    run, paths, store, tmp_path, caplog
):
    # Synthetic extracts, one with an unparseable price.
    (tmp_path / "q2.csv").write_text(
        "ord.user_id,ord.local_time,ord.price\n1,2018-05-30T10:00:00-04:00,1.5\n"
    )
    recent_lines = [
        "price,local_time,user_id",
        "1.50,2018-05-30 14:00:00,1",
        "free,2018-05-31 08:00:00,1",
    ]
    (tmp_path / "new.csv").write_text("\n".join(recent_lines))
    csv_args = (
        f"--csv trips_quarterly={tmp_path}/q2.csv trips_recent={tmp_path}/new.csv"
    )
    market_args = f"--markets {paths.market_sheet}"
    assert "start_city" in run(f"check-csv {csv_args}")
    with pytest.raises(SystemExit, match="no files for users, passes, feedback"):
        run(f"refresh-csv {csv_args} {market_args} --out {store.root}")
    (tmp_path / "none.csv").write_text("id\n")
    empty_csv_args = " ".join(
        f"{kind}={tmp_path}/none.csv" for kind in ("users", "passes", "feedback")
    )
    run(
        f"refresh-csv {csv_args} {empty_csv_args} {market_args} --out {store.root} --single-line trips_recent"
    )
    assert "1 CSV records could not be read" in caplog.text
    assert "inserted" in run(
        f"merge-trips --snapshot {store.root} --trips {paths.trips} {market_args}"
    )
    assert values(Snapshot.load(store).trips, "time_since_last_trip") == [None, 1, 2]
    run(
        f"backfill --snapshot {store.root} --trips {paths.trips} {market_args} --month 2018-05"
    )
    assert values(Snapshot.load(store).trips, "order_id") == [5]


def test_upserts_report_their_changes(run, paths, store):
    assert "inserted" in run(
        f"upsert-users --users {paths.users} --markets {paths.market_sheet} --out {store.root}"
    )
    assert "inserted" in run(f"upsert-orders --trips {paths.trips} --out {store.root}")
    assert "York" in run(
        f"restate --trips {paths.trips} --markets {paths.market_sheet} --out {store.root}"
    )
    assert run(f"compact --out {store.root}").strip() == ""


def test_stream_requires_job_specific_inputs(spark, run, paths, tmp_path):
    command = f"stream --job rider-recency --trips {paths.trips} --out {tmp_path}/live"
    with pytest.raises(SystemExit, match="--users"):
        run(command)
    run(f"{command} --users {paths.users}")
    assert values(
        RIDER_RECENCY.read(Store(spark, f"{tmp_path}/live").current()), "trip_type"
    ) == ["New User"]


def test_query_by_name(run, paths, tmp_path):
    assert "2018-06-02" in run(f"query --name last_updated --folder {tmp_path}")
