"""Stored tables with one row per key, updated incrementally by rewriting only the affected partitions."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import null_to_zero
from spokewise.functions.periods import floor_period
from spokewise.operators.joins import (
    join_null_safe,
    prefilter_by_key_hash,
    without_keys,
)
from spokewise.operators.partitions import aggregate_per_key
from spokewise.operators.reshape import union_by_name
from spokewise.session import cached
from spokewise.sources.store import Transaction, Table, Version, get_partition_values

PARTITION_COLUMN = "key_range"
# Each range of 2**16 consecutive IDs maps to one of this many partitions.
ID_PARTITIONS = 4096
ID_RANGE_BITS = 16


def partition_by_id_range(key: str) -> Callable[[], Column]:
    """Return a partitioner for monotonically increasing IDs, so that one batch touches few partitions."""
    return lambda: F.pmod(
        F.shiftright(null_to_zero(key), ID_RANGE_BITS), ID_PARTITIONS
    ).cast("int")


def partition_by_period(key: str, grain: str) -> Callable[[], Column]:
    """Return a partitioner that truncates a date or timestamp key to ``grain``."""
    return lambda: floor_period(key, grain)


@dataclass(frozen=True)
class KeyedTable:
    """A table with primary key ``keys``, from which ``place`` derives the partition. Null is treated as a single key.

    Updates are copy-on-write and rewrite only the affected partitions. The current directories therefore always
    contain exactly the current rows, and any Parquet reader can read them.
    """

    name: str
    keys: tuple[str, ...]
    place: Callable[[], Column]

    @property
    def table(self) -> Table:
        return Table(self.name, partition_by=PARTITION_COLUMN)

    def read(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``."""
        return version.read(self.table, partitions).drop(PARTITION_COLUMN)

    def look_up(self, version: Version, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``, scanning only the partitions for those keys."""
        candidates_df = prefilter_by_key_hash(
            self.read(version, self._partitions_of(keys_df)), keys_df, self.keys
        )
        return join_null_safe(
            candidates_df, keys_df.select(*self.keys), self.keys, "left_semi"
        )

    def condense(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate to one row per key with ``aggregate_per_key``, repartitioned by the added ``PARTITION_COLUMN``."""
        return aggregate_per_key(
            df.withColumn(PARTITION_COLUMN, self.place()),
            [*self.keys, PARTITION_COLUMN],
            agg_exprs,
            [PARTITION_COLUMN],
        )

    def upsert(
        self,
        draft: Transaction,
        source_df: DataFrame,
        resolve: Callable[[Column, Column], Column] = lambda new, old: new,
    ) -> DataFrame:
        """Insert or update one row per key, and return the changed rows as ``new`` and ``old`` structs.

        When a key already exists, ``resolve`` builds the merged row from the incoming and existing rows.
        In the result, ``old`` is null for an inserted row. The first upsert creates the table, and skips the shuffle
        if ``source_df`` still has the ``PARTITION_COLUMN`` that ``condense`` repartitioned it by.
        """
        original_df = source_df
        source_df = source_df.drop(PARTITION_COLUMN)
        row_struct = F.struct(*source_df.columns)
        new = F.col("new")
        old = F.col("old")
        if not draft.has(self.table):
            inserted_df = self._write(draft, original_df, None)
            return inserted_df.select(
                row_struct.alias("new"), F.when(F.lit(False), row_struct).alias("old")
            )

        with cached(source_df):
            existing_df = self.look_up(draft, source_df).select(
                *self.keys, row_struct.alias("old")
            )
            changes_df = (
                join_null_safe(
                    source_df.select(*self.keys, row_struct.alias("new")),
                    existing_df,
                    self.keys,
                    "left",
                )
                .select(
                    F.when(old.isNull(), new).otherwise(resolve(new, old)).alias("new"),
                    old,
                )
                .filter(~new.eqNullSafe(old))
            )
            with cached(
                changes_df.select("new.*", old.isNotNull().alias("_was_saved"))
            ) as upserts_df:
                self.swap(
                    draft,
                    removed=upserts_df.filter("_was_saved"),
                    added=upserts_df.drop("_was_saved"),
                )
        return changes_df

    def swap(self, draft: Transaction, removed: DataFrame, added: DataFrame) -> None:
        """Delete the rows whose keys are in ``removed``, then insert ``added``, whose keys must not exist after the delete.

        Both are read more than once, so they should be cached. Insert-only partitions are not searched for deleted keys.
        """
        delete_partitions = set(self._partitions_of(removed))
        insert_partitions = set(self._partitions_of(added))
        if affected_partitions := delete_partitions | insert_partitions:
            retained_df = without_keys(
                self.read(draft, delete_partitions), removed, self.keys
            )
            self._write(
                draft,
                retained_df.unionByName(
                    self.read(draft, insert_partitions - delete_partitions)
                ).unionByName(added),
                affected_partitions,
            )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return get_partition_values(
            df.select(self.place().alias(PARTITION_COLUMN)), self.table
        )

    def _write(
        self, draft: Transaction, df: DataFrame, replaced: Collection[str] | None
    ) -> DataFrame:
        if PARTITION_COLUMN not in df.columns:
            df = df.withColumn(PARTITION_COLUMN, self.place()).hint(
                "rebalance", PARTITION_COLUMN
            )
        return draft.replace(self.table, df, replaced)


def get_merge_actions(changes_df: DataFrame) -> DataFrame:
    """Return the new rows of an ``upsert`` with a ``merge_action`` of 'inserted' or 'updated'."""
    return changes_df.select(
        "new.*",
        F.when(F.isnull("old"), "inserted").otherwise("updated").alias("merge_action"),
    )
