"""Row count reconciliation for the refresh: which input rows were kept, and why the others were dropped."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.curation.passes import PASS_TYPES
from spokewise.curation.trips import REPORTING_YEAR
from spokewise.curation.users import TIE_BREAKER_COLUMNS
from spokewise.functions.labels import pass_type
from spokewise.functions.periods import in_year
from spokewise.operators.joins import join_null_safe
from spokewise.operators.partitions import aggregate_per_key
from spokewise.operators.reshape import union_by_name
from spokewise.session import run_concurrently
from spokewise.sources.extracts import Extracts
from spokewise.sources.store import Store, Table

OUTCOME_KEPT = "kept"


def classify_row_outcomes(
    extracts: Extracts, year: int = REPORTING_YEAR
) -> dict[str, DataFrame]:
    """Label each source's raw rows with an ``outcome`` and the number of ``copies`` with that outcome.

    Duplicates are counted rather than numbered, so even billions of identical rows collapse to one row per outcome.
    """
    market_sheet = extracts.market_sheet()
    trips = extracts.trips()
    passes = extracts.passes()
    trip_outcome = (
        F.when(F.isnull("local_time"), "no_time")
        .when(in_year("local_time", year), OUTCOME_KEPT)
        .otherwise("other_year")
    )
    pass_outcome = (
        F.when(pass_type().isNull(), "no_type")
        .when(pass_type().isin(*PASS_TYPES), OUTCOME_KEPT)
        .otherwise("unlisted_type")
    )
    is_complete = F.col("city").isNotNull() & F.col("market").isNotNull()
    return {
        "users": _mark_superseded_rows(
            extracts.users(), "userid", F.struct(*TIE_BREAKER_COLUMNS), F.max
        ),
        "trips": _assign_duplicate_outcomes(
            _count_duplicates(trips), trip_outcome, "repeat"
        ),
        "passes": _assign_outcome(passes, pass_outcome),
        "feedback": _assign_outcome(extracts.feedback(), F.lit(OUTCOME_KEPT)),
        "markets": union_by_name(
            _assign_outcome(market_sheet.filter(~is_complete), F.lit("incomplete")),
            _mark_superseded_rows(
                market_sheet.filter(is_complete), "city", F.col("market"), F.min
            ),
        ),
    }


def get_quarantine_table(source: str) -> Table:
    """Return the quarantine table for rows dropped from ``source``."""
    return Table(f"dropped_{source}")


def reconcile_row_counts(
    extracts: Extracts, quarantine: Store, year: int = REPORTING_YEAR
) -> DataFrame:
    """Save the dropped rows to ``quarantine`` and count the input rows by source and outcome.

    Counts are derived from the quarantined rows and each source's row count, so the sources are shuffled only once.
    """
    classified = classify_row_outcomes(extracts, year)
    with quarantine.commit() as draft:
        write_jobs = {
            source: partial(
                draft.replace,
                get_quarantine_table(source),
                df.filter(F.col("outcome") != OUTCOME_KEPT),
            )
            for source, df in classified.items()
        }
        dropped = run_concurrently(quarantine.spark, write_jobs)
    inputs = (
        extracts.users(),
        extracts.trips(),
        extracts.passes(),
        extracts.feedback(),
        extracts.market_sheet(),
    )
    count_deltas = [
        _build_outcome_ledger(df, dropped[source]).withColumn(
            "source_name", F.lit(source)
        )
        for source, df in zip(classified, inputs, strict=True)
    ]
    totals = (
        union_by_name(*count_deltas)
        .groupBy("source_name", "outcome")
        .agg(F.sum("copies").alias("row_count"))
    )
    return totals.filter(F.col("row_count") > 0)


def _build_outcome_ledger(raw: DataFrame, dropped: DataFrame) -> DataFrame:
    """Build signed counts that treat every raw row as kept, then reassign each dropped row to its own outcome."""
    kept_decrement = F.struct(
        F.lit(OUTCOME_KEPT).alias("outcome"), (-F.col("copies")).alias("copies")
    )
    adjustments = dropped.select(
        F.inline(F.array(kept_decrement, F.struct("outcome", "copies")))
    )
    return union_by_name(
        _assign_outcome(raw.select(), F.lit(OUTCOME_KEPT)), adjustments
    )


def _assign_outcome(df: DataFrame, outcome: Column) -> DataFrame:
    return df.withColumns({"outcome": outcome, "copies": F.lit(1).cast("long")})


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence ``count``."""
    return aggregate_per_key(
        df.withColumn("count", F.lit(1).cast("long")),
        df.columns,
        [F.sum("count").alias("count")],
    )


def _assign_duplicate_outcomes(
    row_counts: DataFrame, first_outcome: Column, duplicate_outcome: str
) -> DataFrame:
    """Assign ``first_outcome`` to one copy of each distinct row and ``duplicate_outcome`` to the remaining copies."""
    outcome_counts = F.array(
        F.struct(first_outcome.alias("outcome"), F.lit(1).cast("long").alias("copies")),
        F.struct(
            F.lit(duplicate_outcome).alias("outcome"),
            (F.col("count") - 1).alias("copies"),
        ),
    )
    return (
        row_counts.select("*", F.inline(outcome_counts))
        .filter(F.col("copies") > 0)
        .drop("count")
    )


def _mark_superseded_rows(
    df: DataFrame, key: str, rank: Column, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """For each key, mark one copy of the row whose rank ``agg_func`` selects as kept, and the rest as superseded."""
    row_counts = _count_duplicates(df)
    best_ranks = df.groupBy(key).agg(agg_func(rank).alias("_best"))
    outcome = F.when(rank == F.col("_best"), OUTCOME_KEPT).otherwise("superseded")
    return _assign_duplicate_outcomes(
        join_null_safe(row_counts, best_ranks, [key]), outcome, "superseded"
    ).drop("_best")
