"""Batch refresh that builds a new snapshot from raw Parquet or CSV extracts."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.feedback import clean_feedback
from spokewise.curation.markets import clean_market_map, find_market_conflicts
from spokewise.curation.passes import clean_passes
from spokewise.curation.rules import DEFAULT_RULES, Rules
from spokewise.curation.trips import (
    clean_trips_partitioned_by_day,
    explode_clock_offsets,
)
from spokewise.curation.users import clean_users, enrich_accounts, get_latest_records
from spokewise.plans.snapshot import (
    FEEDBACK,
    PASSES,
    USERS,
    Snapshot,
    save_prepartitioned_trips,
    save_rules,
    stage_prepartitioned_trips,
    update_topline,
)
from spokewise.quality.csv_checks import (
    FAULTY_RECORDS,
    filter_faulty_records,
    is_faulty,
    parse_with_problems,
)
from spokewise.session import kept_on_disk, run_concurrently, stash
from spokewise.sources.csv_records import EXTRACTS, CsvDelivery, CsvExtract
from spokewise.sources.extracts import Extracts, DataFrameExtracts
from spokewise.sources.store import (
    VARIANT_COLUMN,
    Transaction,
    StagedWrite,
    Store,
    Table,
)

log = logging.getLogger(__name__)

MARKET_CONFLICTS = Table("market_conflicts")


def refresh_snapshot(
    extracts: Extracts,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    trips: StagedWrite | None = None,
) -> Snapshot:
    """Rebuild the store's snapshot from ``extracts`` and return it, read back from the store.

    Readers see the previous snapshot until all five tables are written. ``trips`` is the optional staged
    write from ``shared_trips`` for the same extracts and rules.
    """
    with store.commit() as draft:
        write_snapshot(draft, extracts, rules, trips)
        draft.forget(FAULTY_RECORDS)
    return Snapshot.load(store)


@contextmanager
def shared_trips(
    extracts: Extracts, variants: Mapping[str, Rules]
) -> Iterator[dict[str, StagedWrite]]:
    """Clean and stage trips for all named rule sets in a single job, for use by refreshes within the context.

    For a given year, the rules affect a trip only through its rider's join time. Yields an empty dict if years differ.
    """
    years = {rules.year for rules in variants.values()}
    if len(years) != 1:
        yield {}
        return
    markets = clean_market_map(extracts.market_sheet())
    offsets = [rules.clock_ahead_hours for rules in variants.values()]
    # Spark also reuses the persisted records in each refresh's users plan, so they are deduplicated only once.
    with kept_on_disk(get_latest_records(extracts.users())) as latest_records:
        accounts = enrich_accounts(latest_records, keep=["createtime"])
        trips = clean_trips_partitioned_by_day(
            extracts.trips(),
            accounts,
            markets,
            years.pop(),
            ["createtime"],
            len(offsets),
        )
        staged = stage_prepartitioned_trips(
            explode_clock_offsets(trips, offsets, VARIANT_COLUMN), len(offsets)
        )
        yield dict(zip(variants, staged, strict=True))


def refresh_from_csv(
    records: DataFrame,
    market_sheet: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
) -> Snapshot:
    """Refresh the snapshot like ``refresh_snapshot``, but from a table of CSV records.

    Unparseable values become null. Their records are also saved unchanged to the ``FAULTY_RECORDS`` table.
    """
    delivery = CsvDelivery(records)
    parsed = {
        extract.name: _parse_for_staging(delivery, extract) for extract in EXTRACTS
    }
    staged = run_concurrently(
        store.spark, {name: partial(stash, df) for name, df in parsed.items()}
    )
    with store.commit() as draft:
        jobs = {
            "snapshot": partial(
                write_snapshot,
                draft,
                DataFrameExtracts(*staged.values(), market_sheet),
                rules,
            ),
            "faults": partial(
                _report_faulty_records, draft, filter_faulty_records(*staged.values())
            ),
        }
        run_concurrently(store.spark, jobs)
    return Snapshot.load(store)


def write_snapshot(
    draft: Transaction,
    extracts: Extracts,
    rules: Rules = DEFAULT_RULES,
    trips: StagedWrite | None = None,
) -> None:
    """Write the five snapshot tables. Users are written first so that the other tables join against the saved files."""
    raw_trips = extracts.trips()
    raw_passes = extracts.passes()
    raw_feedback = extracts.feedback()
    markets = clean_market_map(extracts.market_sheet())
    save_rules(draft, rules)
    users = clean_users(
        extracts.users(), markets, rules.clock_ahead_hours, rules.registered_states
    )
    users = draft.replace(USERS, users)
    jobs = {
        "trips": lambda: save_prepartitioned_trips(
            draft,
            trips
            or clean_trips_partitioned_by_day(raw_trips, users, markets, rules.year),
        ),
        "passes": lambda: draft.replace(
            PASSES, clean_passes(raw_passes, users, rules.pass_types)
        ),
        "feedback": lambda: draft.replace(
            FEEDBACK, clean_feedback(raw_feedback, users)
        ),
        "conflicts": lambda: report_market_conflicts(draft, markets),
    }
    run_concurrently(draft.spark, jobs)
    update_topline(draft)


def report_market_conflicts(draft: Transaction, markets: DataFrame) -> None:
    """Save all cities that the sheet lists with several markets as ``MARKET_CONFLICTS``, and log how many they are."""
    if count := draft.replace(MARKET_CONFLICTS, find_market_conflicts(markets)).count():
        log.warning(
            "%d cities are listed with several markets; see %s",
            count,
            *draft.folders(MARKET_CONFLICTS),
        )


def _report_faulty_records(draft: Transaction, faulty: DataFrame) -> None:
    if count := draft.replace(FAULTY_RECORDS, faulty).count():
        log.warning(
            "%d CSV records could not be read as declared; see %s",
            count,
            *draft.folders(FAULTY_RECORDS),
        )


def _parse_for_staging(delivery: CsvDelivery, extract: CsvExtract) -> DataFrame:
    """Parse typed rows for staging so that later steps don't reparse them. Only faulty records keep their raw text."""
    return parse_with_problems(delivery, extract).withColumn(
        "record_text", F.when(is_faulty(), F.col("record_text"))
    )
