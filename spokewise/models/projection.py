"""Project weekly active, idle and lapsed rider counts with a Markov chain fitted per home market."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import safe_divide, sum_or_zero
from spokewise.functions.periods import weeks_between
from spokewise.operators.joins import scalar_aggregate

STATES = ("active", "idle", "lapsed")
# A rider is idle for up to this many weeks after their last ride, and lapsed from then on.
IDLE_WEEKS = 4
WEEKS_AHEAD = 13


def count_state_transitions(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Count riders by state in the last complete week, and transitions such as ``idle_active``, per home market.

    States between two ride weeks are derived from the gap length, so weeks without a ride are never materialized.
    """
    last_week = scalar_aggregate(trips, F.date_sub(F.max("trip_week"), 7))
    next_week = F.lead("trip_week").over(
        Window.partitionBy("user_id").orderBy("trip_week")
    )
    ride_weeks = (
        trips.filter(F.col("user_id").isNotNull() & (F.col("trip_week") <= last_week))
        .select("user_id", "trip_week")
        .distinct()
        .withColumns({"next_week": next_week, "last_week": last_week})
        .withColumn(
            "away",
            weeks_between(
                F.coalesce(F.date_sub("next_week", 7), "last_week"), "trip_week"
            ),
        )
        .join(users.select("user_id", "market"), "user_id", "left")
    )
    gap_weeks = F.col("away")
    has_next_ride = F.col("next_week").isNotNull()
    ends_in_state = {
        "active": gap_weeks == 0,
        "idle": gap_weeks.between(1, IDLE_WEEKS),
        "lapsed": gap_weeks > IDLE_WEEKS,
    }
    return ride_weeks.groupBy("market").agg(
        *[
            F.count_if(~has_next_ride & ends_in_state[state]).alias(state)
            for state in STATES
        ],
        *[
            F.count_if(has_next_ride & ends_in_state[state]).alias(f"{state}_active")
            for state in STATES
        ],
        F.count_if(gap_weeks > 0).alias("active_idle"),
        sum_or_zero(
            F.least(gap_weeks, F.lit(IDLE_WEEKS)) - 1, where=gap_weeks > 0
        ).alias("idle_idle"),
        F.count_if(ends_in_state["lapsed"]).alias("idle_lapsed"),
        sum_or_zero(gap_weeks - IDLE_WEEKS - 1, where=ends_in_state["lapsed"]).alias(
            "lapsed_lapsed"
        ),
    )


def activity_projection(
    trips: DataFrame, users: DataFrame, weeks_ahead: int = WEEKS_AHEAD
) -> DataFrame:
    """Project expected riders per market and state, from the last complete week to ``weeks_ahead`` weeks later.

    No new riders are added. A state with no observed transitions is treated as absorbing.
    """
    transitions = count_state_transitions(trips, users)
    next_states = {
        state: [dst for dst in STATES if f"{state}_{dst}" in transitions.columns]
        for state in STATES
    }

    def transition_prob(src: str, dst: str) -> Column:
        total = reduce(add, [F.col(f"{src}_{state}") for state in next_states[src]])
        return F.coalesce(safe_divide(f"{src}_{dst}", total), F.lit(float(src == dst)))

    def append_next_week(acc: Column, _: Column) -> Column:
        current = F.element_at(acc, -1)
        inflows = {
            dst: [
                current[src] * transition_prob(src, dst)
                for src in STATES
                if dst in next_states[src]
            ]
            for dst in STATES
        }
        return F.concat(
            acc,
            F.array(
                F.struct(
                    *[reduce(add, flows).alias(dst) for dst, flows in inflows.items()]
                )
            ),
        )

    initial_counts = F.array(
        F.struct(*[F.col(state).cast("double").alias(state) for state in STATES])
    )
    weekly_counts = F.aggregate(
        F.array_repeat(F.lit(0), weeks_ahead), initial_counts, append_next_week
    )
    return (
        transitions.select(
            "market", F.posexplode(weekly_counts).alias("weeks_ahead", "riders")
        )
        .select("market", "weeks_ahead", "riders.*")
        .unpivot(["market", "weeks_ahead"], list(STATES), "rider_state", "riders")
    )
