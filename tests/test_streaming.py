"""Tests that streaming job output is independent of arrival order, micro-batch boundaries and restarts."""

import random
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokewise.curation.tables import Curated
from spokewise.definitions import render_sql
from spokewise.plans.landing import read_landed_trips
from spokewise.plans.snapshot import TOPLINE
from spokewise.sources import schemas
from spokewise.sources.files import HadoopFileSystem
from spokewise.sources.store import Store, Table, Version
from spokewise.streaming import figures, riders, trips
from spokewise.streaming.complaints import MATCHED_COMPLAINTS, match_complaints
from spokewise.streaming.runner import (
    run_available_now,
    build_store_writer,
    read_parquet_stream,
)
from tests.awkward import generate_edge_case_tables
from tests.building import (
    TABLE_SCHEMAS,
    make_arrow_table,
    parse_timestamp,
    make_curated,
    parse_date,
    make_trip,
    make_user,
    values,
)
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.concurrency import submit_test_cases

# Job name -> (job function, input streams, static tables, output table or reader function).
JOBS = {
    "stream_trip_ingest": (
        trips.ingest_trips,
        ["trips"],
        ["markets"],
        read_landed_trips,
    ),
    "stream_market_hours": (
        trips.market_hours,
        ["trips"],
        ["markets"],
        trips.MARKET_HOURS.read,
    ),
    "stream_rider_recency": (
        riders.rider_recency,
        ["trips"],
        ["accounts"],
        riders.RIDER_RECENCY.read,
    ),
    "stream_ride_sessions": (
        riders.ride_sessions,
        ["trips"],
        [],
        riders.read_ride_sessions,
    ),
    "stream_topline": (figures.topline, ["users", "trips", "passes"], [], TOPLINE),
    "stream_signup_funnel": (
        figures.signup_funnel,
        ["users"],
        ["markets"],
        figures.SIGNUP_FUNNEL,
    ),
    "stream_feedback_match": (
        match_complaints,
        ["feedback", "trips"],
        ["markets"],
        MATCHED_COMPLAINTS,
    ),
}


class LandingZone:
    """Input directories, one per extract, where tests write files for the streams to read."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        for extract in schemas.SCHEMAS_BY_EXTRACT:
            (root / extract).mkdir(parents=True)

    def deliver(self, extract: str, rows: list[dict]) -> None:
        folder = self.root / extract
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[f"raw_{extract}"], rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    def stream(self, extract: str):
        return read_parquet_stream(
            self.spark,
            str(self.root / extract),
            schemas.SCHEMAS_BY_EXTRACT[extract],
            files_per_batch=1,
        )


@pytest.fixture
def inbox(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture(scope="module")
def replays(request, spark, tmp_path_factory, awkward_folder):
    """Yield futures for each job's final store version after three out-of-order micro-batches, restarting after the first."""
    root = tmp_path_factory.mktemp("replays")

    def replay_job(name: str) -> Version:
        job, streams, static_tables, _ = JOBS[name]
        inbox = LandingZone(spark, root / name)
        store = Store(spark, f"{root}/{name}/store")
        rows = generate_edge_case_tables(seed=1)
        tables = Curated.in_folder(spark, awkward_folder)
        for extract in streams:
            random.Random(extract).shuffle(rows[f"raw_{extract}"])
        for batch_ids in ([0], [1, 2]):
            for extract, batch_id in product(streams, batch_ids):
                inbox.deliver(extract, rows[f"raw_{extract}"][batch_id::3])
            run_available_now(
                job(
                    *map(inbox.stream, streams),
                    *[getattr(tables, table) for table in static_tables],
                    store,
                )
            )
        return store.current()

    yield from submit_test_cases(
        request, test_shuffled_arrivals_and_a_restart_give_the_batch_result, replay_job
    )


@pytest.mark.parametrize("name", JOBS)
def test_shuffled_arrivals_and_a_restart_give_the_batch_result(
    request, replays, awkward_folder, name
):
    version = replays[request.node.nodeid].result()
    output = JOBS[name][-1]
    assert version.number == 3
    actual_df = version.read(output) if isinstance(output, Table) else output(version)
    assert_tables_equal(
        actual_df, connect_duckdb(awkward_folder).sql(render_sql(name)).to_arrow_table()
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before its commit", "after its commit"]
)
def test_interrupted_batch_is_written_exactly_once(store, inbox, published):
    seen_table = Table("seen")
    original_publish = HadoopFileSystem.publish_text

    def run_query():
        run_available_now(
            build_store_writer(
                store,
                lambda draft, trips: draft.append(seen_table, trips),
                trips=inbox.stream("trips"),
            )
        )

    def inject_failure(*args):
        if published:
            original_publish(*args)
        raise OSError("stopped for the test")

    inbox.deliver("trips", [make_trip(1, "05-05")])
    with patch.object(HadoopFileSystem, "publish_text", inject_failure), pytest.raises(
        StreamingQueryException
    ):
        run_query()
    inbox.deliver("trips", [make_trip(2, "05-05")])
    run_query()
    assert values(store.current().read(seen_table), "user_id") == [1, 2]


def test_late_arriving_trip_merges_two_sessions(store, inbox):
    sessions_by_batch = []
    for times in (
        ["05-31 23:00", "06-01 01:00", "06-01 02:00:01"],
        ["06-01 00:00"],
        ["06-01 00:00"],
    ):
        inbox.deliver("trips", [make_trip(1, time) for time in times])
        run_available_now(riders.ride_sessions(inbox.stream("trips"), store))
        sessions_by_batch.append(
            values(riders.read_ride_sessions(store.current()), "session_start", "trips")
        )
    assert len(sessions_by_batch[0]) == 3
    assert (
        sessions_by_batch[1]
        == sessions_by_batch[2]
        == [(parse_timestamp("05-31 23:00"), 3), (parse_timestamp("06-01 02:00:01"), 1)]
    )


def test_subsequent_batches_do_not_use_shared_folder_or_leak_cached_data(
    spark, store, inbox, tmp_path
):
    for time in ("05-05 10:00", "05-05 10:30"):
        inbox.deliver("trips", [make_trip(1, time)])
    with patch(
        "spokewise.session.shared_folder",
        side_effect=AssertionError("the shared folder was used"),
    ):
        run_available_now(riders.ride_sessions(inbox.stream("trips"), store))
        run_available_now(
            trips.market_hours(
                inbox.stream("trips"),
                make_curated(spark).markets,
                Store(spark, f"{tmp_path}/hours"),
            )
        )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_newer_user_record_retracts_earlier_signup(spark, store, inbox):
    for join_date in ("03-01", "04-01", "02-01"):
        inbox.deliver("users", [make_user(None, join_date)])
    run_available_now(
        figures.signup_funnel(inbox.stream("users"), make_curated(spark).markets, store)
    )
    assert values(
        store.current().read(figures.SIGNUP_FUNNEL), "join_date", "downloads"
    ) == [(parse_date("04-01"), 1)]
