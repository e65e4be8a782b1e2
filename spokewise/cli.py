"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spokewise.catalog import QUERIES
from spokewise.curation.markets import clean_market_map
from spokewise.curation.passes import PASS_TYPES
from spokewise.curation.rules import Rules
from spokewise.curation.trips import REPORTING_YEAR
from spokewise.curation.users import (
    CLOCK_OFFSET_HOURS,
    REGISTERED_STATES,
    enrich_accounts,
    get_latest_records,
)
from spokewise.functions.choices import WILDCARD
from spokewise.functions.periods import GRAINS
from spokewise.plans import exports, revisions, trip_updates, upserts
from spokewise.plans.dashboard import build_dashboard, save_datasets
from spokewise.plans.merging import get_merge_actions
from spokewise.plans.refresh import refresh_from_csv, refresh_snapshot
from spokewise.plans.snapshot import USERS, Snapshot
from spokewise.quality.csv_checks import detect_header_drift
from spokewise.reports.heatmaps import DEFAULT_MARKET
from spokewise.reports.scope import Options
from spokewise.session import build_session
from spokewise.sources import schemas
from spokewise.sources.csv_files import read_records
from spokewise.sources.csv_records import EXTRACTS, KINDS
from spokewise.sources.extracts import (
    Locations,
    ParquetExtracts,
    read_market_sheet,
    read_parquet,
)
from spokewise.sources.store import Store
from spokewise.streaming.complaints import match_complaints
from spokewise.streaming.figures import signup_funnel, topline
from spokewise.streaming.riders import ride_sessions, rider_recency
from spokewise.streaming.runner import run_available_now, read_parquet_stream
from spokewise.streaming.trips import ingest_trips, market_hours

MAX_DISPLAY_ROWS = 50

# Streaming job name -> (job function, streaming inputs, static inputs).
STREAMS = {
    "trip-ingest": (ingest_trips, ["trips"], ["markets"]),
    "market-hours": (market_hours, ["trips"], ["markets"]),
    "rider-recency": (rider_recency, ["trips"], ["users"]),
    "ride-sessions": (ride_sessions, ["trips"], []),
    "topline": (topline, ["users", "trips", "passes"], []),
    "signup-funnel": (signup_funnel, ["users"], ["markets"]),
    "feedback-match": (match_complaints, ["feedback", "trips"], ["markets"]),
}


def refresh(
    spark: SparkSession,
    users: str,
    trips: str,
    passes: str,
    feedback: str,
    markets: str,
    out: str,
    year: int = REPORTING_YEAR,
    clock_ahead_hours: int = CLOCK_OFFSET_HOURS,
    registered_states: Sequence[int] = REGISTERED_STATES,
    pass_types: Sequence[str] = PASS_TYPES,
    half_open: bool = False,
) -> None:
    """Rebuild the snapshot from Parquet extracts."""
    extracts = ParquetExtracts(
        spark, Locations(users, trips, passes, feedback, markets)
    )
    rules = Rules(year, clock_ahead_hours, registered_states, pass_types, half_open)
    _show(refresh_snapshot(extracts, Store(spark, out), rules).summary())


def refresh_csv(
    spark: SparkSession,
    csv: list[tuple[str, str]],
    markets: str,
    out: str,
    single_line: Sequence[str] = (),
    year: int = REPORTING_YEAR,
    clock_ahead_hours: int = CLOCK_OFFSET_HOURS,
    registered_states: Sequence[int] = REGISTERED_STATES,
    pass_types: Sequence[str] = PASS_TYPES,
    half_open: bool = False,
) -> None:
    """Rebuild the snapshot from CSV extracts."""
    if missing := [
        extract.name
        for extract in EXTRACTS
        if not any(kind in extract.kinds for kind, _ in csv)
    ]:
        raise ValueError(
            f"--csv names no files for {', '.join(missing)}, which would leave those tables empty"
        )
    records = read_records(spark, csv, single_line)
    sheet = read_market_sheet(spark, markets)
    rules = Rules(year, clock_ahead_hours, registered_states, pass_types, half_open)
    _show(refresh_from_csv(records, sheet, Store(spark, out), rules).summary())


def check_csv(spark: SparkSession, csv: list[tuple[str, str]]) -> None:
    """Compare the headers of CSV extracts with the expected columns."""
    drift = detect_header_drift(read_records(spark, csv))
    _show(
        drift.groupBy(
            "kind", "missing_columns", "extra_columns", "clashing_columns"
        ).count()
    )


def compare(
    spark: SparkSession, snapshot: str, proposed: str, out: str | None = None
) -> None:
    """Diff weekly metrics against a snapshot built with different rules, and show the result or write it as Parquet."""
    _show_or_write(
        revisions.diff_weekly_metrics(
            *[Snapshot.load(Store(spark, root)) for root in (snapshot, proposed)]
        ),
        out,
    )


def remap(spark: SparkSession, snapshot: str, markets: str) -> None:
    """Apply a corrected market sheet to the snapshot and show the market reassignments."""
    reassignments = revisions.remap_markets(
        Store(spark, snapshot), read_market_sheet(spark, markets)
    )
    _show(reassignments.filter("old_market IS DISTINCT FROM new_market"))


def dashboard(
    spark: SparkSession,
    snapshot: str,
    out: str,
    market: str = WILDCARD,
    regex: bool = False,
    grain: str = "week",
    coupon: str = WILDCARD,
    payment_type: str = WILDCARD,
    zero_bucket: bool = False,
    keep_gaps: bool = False,
) -> None:
    """Save the datasets behind every dashboard page for one market and grain."""
    tables = Snapshot.load(Store(spark, snapshot))
    store = Store(spark, out)
    options = Options(coupon, payment_type, zero_bucket, keep_gaps)
    save_datasets(
        build_dashboard(
            tables, re.compile(market) if regex else market, grain, options
        ),
        store,
    )
    _list_tables(store)


def export(
    spark: SparkSession,
    snapshot: str,
    out: str,
    reports: Sequence[str] = tuple(exports.EXPORT_SPECS),
    grain: str = "week",
    zero_bucket: bool = False,
    keep_gaps: bool = False,
) -> None:
    """Export the selected per-market reports as CSV (all nine by default)."""
    tables = Snapshot.load(Store(spark, snapshot))
    store = Store(spark, out)
    options = Options(zero_bucket=zero_bucket, keep_gaps=keep_gaps)
    exports.export_reports(
        tables.users,
        tables.trips,
        tables.passes,
        store,
        reports,
        grain,
        tables.rules,
        options,
    )
    _list_tables(store)


def publish(
    spark: SparkSession,
    snapshot: str,
    out: str,
    grain: str = "week",
    market: str = DEFAULT_MARKET,
    coupon: str = WILDCARD,
    payment_type: str = WILDCARD,
) -> None:
    """Write the trip mix, coupon usage and one market's heat map points as CSV, in display order."""
    tables = Snapshot.load(Store(spark, snapshot))
    store = Store(spark, out)
    exports.publish_sorted_exports(
        tables, store, grain, market, Options(coupon, payment_type)
    )
    _list_tables(store)


def merge_trips(spark: SparkSession, snapshot: str, trips: str, markets: str) -> None:
    """Merge a new trip extract into the snapshot."""
    raw_trips = read_parquet(spark, trips, schemas.TRIPS)
    with Store(spark, snapshot).commit() as txn:
        merged = trip_updates.merge_trips(
            txn, raw_trips, txn.read(USERS), _lookup(spark, markets)
        )
    _show(merged.groupBy("merge_action").count())


def backfill(
    spark: SparkSession, snapshot: str, trips: str, markets: str, month: date
) -> None:
    """Rebuild one month of the snapshot's trips from all trip extracts."""
    raw_trips = read_parquet(spark, trips, schemas.TRIPS)
    with Store(spark, snapshot).commit() as txn:
        trip_updates.backfill_month(
            txn, raw_trips, txn.read(USERS), _lookup(spark, markets), month
        )


def upsert_users(spark: SparkSession, users: str, markets: str, out: str) -> None:
    """Upsert a user extract into a saved users table."""
    with Store(spark, out).commit() as txn:
        changes = upserts.upsert_users(
            txn, read_parquet(spark, users, schemas.USERS), _lookup(spark, markets)
        )
    _show(get_merge_actions(changes).groupBy("merge_action").count())


def upsert_orders(spark: SparkSession, trips: str, out: str) -> None:
    """Upsert numbered trip extracts into a saved table of current orders."""
    with Store(spark, out).commit() as txn:
        changes = upserts.upsert_orders(
            txn, read_parquet(spark, trips, schemas.NUMBERED_TRIPS)
        )
    _show(get_merge_actions(changes).groupBy("merge_action").count())


def restate(
    spark: SparkSession, trips: str, markets: str, out: str, year: int = REPORTING_YEAR
) -> None:
    """Apply a trip extract to the saved weekly metrics and show those that changed."""
    raw_trips = read_parquet(spark, trips, schemas.TRIPS)
    with Store(spark, out).commit() as txn:
        changes = trip_updates.restate_weekly_revenue(
            txn, raw_trips, _lookup(spark, markets), year
        )
    _show(changes.orderBy("trip_week", "market"))


def stream(
    spark: SparkSession,
    job: str,
    out: str,
    users: str | None = None,
    trips: str | None = None,
    passes: str | None = None,
    feedback: str | None = None,
    markets: str | None = None,
    year: int = REPORTING_YEAR,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job once on the available files, or keep it running on a processing-time trigger."""
    build_writer, stream_inputs, static_inputs = STREAMS[job]
    paths = {
        "users": users,
        "trips": trips,
        "passes": passes,
        "feedback": feedback,
        "markets": markets,
    }
    if missing := [
        f"--{name}" for name in (*stream_inputs, *static_inputs) if paths[name] is None
    ]:
        raise ValueError(f"{job} needs {', '.join(missing)}")
    readers = {"markets": _lookup, "users": _accounts}
    streams = [
        read_parquet_stream(
            spark, paths[name], schemas.SCHEMAS_BY_EXTRACT[name], files_per_batch
        )
        for name in stream_inputs
    ]
    writer = build_writer(
        *streams,
        *[readers[name](spark, paths[name]) for name in static_inputs],
        Store(spark, out),
        year,
    )
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        run_available_now(writer)


def compact(spark: SparkSession, out: str) -> None:
    """Compact the partitions of a table store and list the folders it no longer uses."""
    store = Store(spark, out)
    store.compact()
    print(*store.unused_folders(), sep="\n")


def query(spark: SparkSession, name: str, folder: str, out: str | None = None) -> None:
    """Run a built-in query on a delivery folder, and show the first rows or write the full result as Parquet."""
    _show_or_write(QUERIES[name](spark, folder), out)


def _show_or_write(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        _show(df)


def _lookup(spark: SparkSession, path: str) -> DataFrame:
    return clean_market_map(read_market_sheet(spark, path))


def _accounts(spark: SparkSession, path: str) -> DataFrame:
    return enrich_accounts(get_latest_records(read_parquet(spark, path, schemas.USERS)))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _list_tables(store: Store) -> None:
    version = store.current()
    for table in version.tables():
        print(table.name, *version.folders(table))


def _month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise argparse.ArgumentTypeError("write the month as YYYY-MM") from None


def _kind_and_path(text: str) -> tuple[str, str]:
    kind, _, path = text.partition("=")
    if kind not in KINDS or not path:
        raise argparse.ArgumentTypeError(
            f"write KIND=PATH, where KIND is one of {', '.join(KINDS)}"
        )
    return kind, path


COMMANDS: Sequence[Callable[..., None]] = (
    refresh,
    refresh_csv,
    check_csv,
    compare,
    remap,
    dashboard,
    export,
    publish,
    merge_trips,
    backfill,
    upsert_users,
    upsert_orders,
    restate,
    stream,
    compact,
    query,
)

# argparse settings for each command parameter, keyed by parameter name.
OPTIONS = {
    **{
        name: {"help": f"the {name} extract: a Parquet file, folder or glob"}
        for name in schemas.SCHEMAS_BY_EXTRACT
    },
    "csv": {
        "type": _kind_and_path,
        "nargs": "+",
        "metavar": "KIND=PATH",
        "help": f"kinds: {', '.join(KINDS)}",
    },
    "markets": {"help": "an export of the market sheet, as CSV or Parquet"},
    "snapshot": {"help": "the folder of a saved snapshot"},
    "out": {"help": "the folder that receives the results"},
    "year": {"type": int, "help": "the reporting year (default: %(default)s)"},
    "clock_ahead_hours": {
        "type": int,
        "help": "how far the account clock runs ahead (default: %(default)s)",
    },
    "registered_states": {
        "type": int,
        "nargs": "+",
        "help": "states of registered accounts (default: %(default)s)",
    },
    "pass_types": {
        "nargs": "+",
        "help": "the pass products to keep (default: %(default)s)",
    },
    "half_open": {
        "action": "store_true",
        "help": "end a full week of the headline figures before the next Monday",
    },
    "single_line": {
        "choices": KINDS,
        "nargs": "+",
        "help": "kinds without line breaks in fields; their files split",
    },
    "proposed": {"help": "the folder of the snapshot to compare with"},
    "coupon": {
        "help": "text that the coupon of a heat map point contains, or * for any"
    },
    "payment_type": {
        "help": "text that the payment type of a heat map point contains, or * for any"
    },
    "zero_bucket": {
        "action": "store_true",
        "help": "count users who never rode at 0 trips instead of 1",
    },
    "keep_gaps": {
        "action": "store_true",
        "help": "keep periods without signups in the active users",
    },
    "month": {"type": _month, "metavar": "YYYY-MM"},
    "market": {
        "help": "text that the market's name contains, or * for all (default: %(default)s)"
    },
    "regex": {"action": "store_true", "help": "take --market as a regular expression"},
    "grain": {"choices": GRAINS},
    "reports": {
        "choices": list(exports.EXPORT_SPECS),
        "nargs": "+",
        "metavar": "REPORT",
        "help": "any of: %(choices)s",
    },
    "job": {"choices": list(STREAMS)},
    "every": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files of each stream to take in one micro-batch",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "folder": {
        "help": "a delivery folder with raw_users.parquet, raw_trips.parquet and the other tables"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS`` and one option per parameter."""
    parser = argparse.ArgumentParser(
        "spokewise", description="Marketing analytics for shared-bike services."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using ``spark``, or a new session if none is given."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        arguments.pop("command")(spark or build_session(), **arguments)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        raise SystemExit(f"spokewise: {error}") from error
