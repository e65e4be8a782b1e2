"""Streaming updates for dashboard metrics: the headline metrics and the daily signup funnel."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokewise.curation.passes import enrich_passes
from spokewise.curation.trips import REPORTING_YEAR, filter_trips_by_year
from spokewise.curation.users import enrich_accounts, latest_downloads
from spokewise.operators.reshape import union_by_name
from spokewise.plans.snapshot import TOPLINE
from spokewise.plans.upserts import upsert_users
from spokewise.reports import headline
from spokewise.reports.funnel import STAGES
from spokewise.session import run_concurrently
from spokewise.sources.store import Transaction, Store, Table
from spokewise.streaming.runner import build_store_writer

SIGNUP_FUNNEL = Table("signup_funnel")


def topline(
    raw_users: DataFrame,
    raw_trips: DataFrame,
    raw_passes: DataFrame,
    store: Store,
    year: int = REPORTING_YEAR,
) -> DataStreamWriter:
    """Incrementally update the nine headline metrics in ``TOPLINE``.

    A source's anchor time never decreases, so rows more than two weeks older than it cannot affect the metrics.
    State is therefore bounded to the last two weeks of each source, however long the job runs.
    """

    def sum_daily_payments(df: DataFrame) -> DataFrame:
        return df.groupBy("pay_date").agg(F.sum("money").alias("money"))

    def process_batch(
        draft: Transaction, users: DataFrame, trips: DataFrame, passes: DataFrame
    ) -> None:
        sources = {
            "users": (
                enrich_accounts(users).select("user_id", "download_date"),
                "download_date",
                latest_downloads,
            ),
            "trips": (
                filter_trips_by_year(trips, year),
                "trip_time",
                DataFrame.distinct,
            ),
            "passes": (
                enrich_passes(passes).select("pay_date", "money"),
                "pay_date",
                sum_daily_payments,
            ),
        }
        jobs = {
            name: partial(_update_state, draft, Table(f"recent_{name}"), *source)
            for name, source in sources.items()
        }
        draft.replace(TOPLINE, headline.topline(**run_concurrently(draft.spark, jobs)))

    return build_store_writer(
        store, process_batch, users=raw_users, trips=raw_trips, passes=raw_passes
    )


def _update_state(
    draft: Transaction,
    state: Table,
    arrived: DataFrame,
    time: str,
    condense: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge incoming rows into a source's state table, evict expired rows, and return the updated state."""
    combined = (
        union_by_name(draft.read(state), arrived) if draft.has(state) else arrived
    )
    return draft.replace(
        state,
        condense(headline.filter_recent_weeks(combined, time, weeks=1).drop("anchor")),
    )


def signup_funnel(
    raw_users: DataFrame, markets: DataFrame, store: Store, year: int = REPORTING_YEAR
) -> DataStreamWriter:
    """Incrementally update the funnel counts by home market and join date in ``SIGNUP_FUNNEL``.

    When an upsert replaces a record, the old record's counts are retracted.
    """
    keys = ["market", "join_date"]

    def get_count_deltas(changes: DataFrame, struct_col: str, sign: int) -> DataFrame:
        users = changes.select(f"{struct_col}.*").filter(F.year("join_date") == year)
        return users.select(
            *keys,
            *[
                (F.col(flag_col) * sign).alias(stage)
                for stage, flag_col in STAGES.items()
            ],
        )

    def process_batch(draft: Transaction, users: DataFrame) -> None:
        changes = upsert_users(draft, users, markets)
        existing = [draft.read(SIGNUP_FUNNEL)] if draft.has(SIGNUP_FUNNEL) else []
        combined = union_by_name(
            *existing,
            get_count_deltas(changes, "new", 1),
            get_count_deltas(changes, "old", -1),
        )
        funnel = combined.groupBy(*keys).agg(
            *[F.sum(stage).alias(stage) for stage in STAGES]
        )
        draft.replace(SIGNUP_FUNNEL, funnel.filter(F.col("downloads") > 0))

    return build_store_writer(store, process_batch, users=raw_users)
