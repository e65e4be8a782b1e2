"""Lazy curated views of one set of extracts."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spokewise.curation.feedback import clean_feedback, enrich_feedback
from spokewise.curation.markets import attach_market, clean_market_map
from spokewise.curation.passes import clean_passes, enrich_passes
from spokewise.curation.rules import DEFAULT_RULES, Rules
from spokewise.curation.trips import (
    clean_trips,
    enrich_trips,
    deduplicate_trips,
    get_trips_with_market,
    rider_days,
    filter_trips_by_year,
)
from spokewise.curation.users import (
    enrich_accounts,
    latest_downloads,
    get_latest_records,
)
from spokewise.operators.joins import broadcast_if_small, join_null_safe
from spokewise.sources.extracts import Extracts, ParquetExtracts


@dataclass
class Curated:
    """The curated tables, plus cheaper views for reports that need fewer columns.

    Every report accepts the full table. A cheaper view gives the same result if it has the required columns.
    ``trip_log`` and ``located_log`` only suit reports unaffected by duplicates, such as a distinct rider count.
    """

    extracts: Extracts
    rules: Rules = DEFAULT_RULES

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create views over the Parquet extracts in a delivery folder."""
        return cls(ParquetExtracts.in_folder(spark, folder))

    @cached_property
    def markets(self) -> DataFrame:
        return clean_market_map(self.extracts.market_sheet())

    @cached_property
    def users(self) -> DataFrame:
        return attach_market(self.accounts, self.markets, "user_city")

    @cached_property
    def trips(self) -> DataFrame:
        return clean_trips(
            self.extracts.trips(), self.accounts, self.markets, self.rules.year
        )

    @cached_property
    def passes(self) -> DataFrame:
        return clean_passes(self.extracts.passes(), self.users, self.rules.pass_types)

    @cached_property
    def feedback(self) -> DataFrame:
        return clean_feedback(self.extracts.feedback(), self.users)

    def trips_since(
        self, start_date: date | None, riders: DataFrame | None = None
    ) -> DataFrame:
        """Return ``trips`` on or after ``start_date``, optionally limited to the user ids in ``riders``.

        Earlier rows are read only to compute the time since each rider's previous trip.
        """
        raw_trips = self.extracts.trips()
        accounts = self.accounts
        if riders is not None:
            user_ids = broadcast_if_small(riders.select("user_id").distinct())
            raw_trips = join_null_safe(raw_trips, user_ids, ["user_id"], "left_semi")
            raw_users = join_null_safe(
                self.extracts.users(), user_ids.toDF("userid"), ["userid"], "left_semi"
            )
            accounts = self._described(get_latest_records(raw_users))
        return clean_trips(
            raw_trips, accounts, self.markets, self.rules.year, start_date
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """``users`` without the market."""
        return self._described(get_latest_records(self.extracts.users()))

    @cached_property
    def downloads(self) -> DataFrame:
        """``users`` with only the user id and download time."""
        return latest_downloads(self._described(self.extracts.users()))

    @cached_property
    def located_rides(self) -> DataFrame:
        """``trips`` without rider history. Requires one shuffle."""
        return get_trips_with_market(
            self.extracts.trips(), self.markets, self.rules.year
        )

    @cached_property
    def rider_days(self) -> DataFrame:
        """``trips`` aggregated by rider, date and market, with the first trip's days since signup and previous trip."""
        return rider_days(self.located_rides, self.accounts)

    @cached_property
    def rides(self) -> DataFrame:
        """``trips`` without rider history or market."""
        return deduplicate_trips(self.extracts.trips(), self.rules.year)

    @cached_property
    def trip_log(self) -> DataFrame:
        """``rides`` without deduplication, which avoids a shuffle and allows column pruning."""
        return enrich_trips(
            filter_trips_by_year(self.extracts.trips(), self.rules.year)
        )

    @cached_property
    def located_log(self) -> DataFrame:
        """``trip_log`` with the start market."""
        return attach_market(self.trip_log, self.markets, "start_city")

    @cached_property
    def pass_records(self) -> DataFrame:
        """``passes`` without the buyer's city and market."""
        return enrich_passes(self.extracts.passes(), self.rules.pass_types)

    @cached_property
    def ratings(self) -> DataFrame:
        """``feedback`` without the author's city and market."""
        return enrich_feedback(self.extracts.feedback())

    def _described(self, records: DataFrame) -> DataFrame:
        return enrich_accounts(
            records, self.rules.clock_ahead_hours, self.rules.registered_states
        )
