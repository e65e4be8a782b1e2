"""Estimates against exact figures, and models against held-out outcomes or effects planted in made-up rows."""

import random
from collections import Counter
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokewise.catalog import QUERIES
from spokewise.curation.tables import Curated
from spokewise.definitions import render_sql
from spokewise.models import (
    clusters,
    demand,
    experiments,
    lapse,
    queries,
    sketches,
    topics,
    trials,
    uplift,
)
from spokewise.reports.satisfaction import parse_selected_tags
from spokewise.session import run_concurrently, stash
from spokewise.sources.schemas import COUPON_OFFERS
from tests.building import (
    parse_timestamp,
    make_curated,
    parse_date,
    make_df,
    make_monthly_pass,
    make_trip,
    values,
)
from tests.comparing import connect_duckdb


@pytest.fixture(scope="module", params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(folder: str, name: str) -> pd.DataFrame:
    return connect_duckdb(folder).sql(render_sql(name)).to_arrow_table().to_pandas()


def join_estimates_to_exact(
    estimates, facts: pd.DataFrame, keys: list[str]
) -> pd.DataFrame:
    """Both tables side by side, which must have the same keys. Shared columns of ``facts`` end in _exact."""
    ours = estimates.toArrow().to_pandas()
    both = ours.merge(
        facts, "outer", keys, suffixes=("", "_exact"), indicator=True, validate="1:1"
    )
    assert (both["_merge"] == "both").all()
    return both


def roc_auc(scores: pd.Series, outcomes: pd.Series) -> float:
    return (scores.rank()[outcomes].mean() - (outcomes.sum() + 1) / 2) / (
        ~outcomes
    ).sum()


def log_loss(chances, outcomes: pd.Series) -> float:
    return -np.log(np.where(outcomes, chances, 1 - chances)).mean()


def test_rider_estimates_are_close(spark, folder):
    keys = ["grain", "time_dimension", "all_markets", "market"]
    both = join_estimates_to_exact(
        queries.approx_active_riders(spark, folder),
        run_reference_sql(folder, "exact_active_riders"),
        keys,
    )
    assert (
        (both.riders - both.riders_exact).abs()
        <= np.maximum(2, 0.05 * both.riders_exact)
    ).all()


def test_sketches_grow_with_overlapping_extracts(spark, store):
    for riders in (range(0, 30), range(20, 50)):
        with store.commit() as draft:
            sketches.update_rider_sketches(
                draft,
                make_curated(
                    spark, trips=[make_trip(n, "05-05") for n in riders]
                ).located_log,
            )
    assert set(
        values(
            sketches.approx_active_riders(
                sketches.RIDER_SKETCHES.read(store.current())
            ),
            "riders",
        )
    ) == {50}


def test_gap_quantiles_hold_their_rank(spark, folder):
    gaps = run_reference_sql(folder, "sorted_ride_gaps")
    both = join_estimates_to_exact(
        queries.approx_ride_gap_quantiles(spark, folder), gaps, ["market", "trip_month"]
    )
    for group in both.itertuples():
        assert group.gaps == len(group.seconds)
        for quantile, value in (
            (0.5, group.p50_seconds),
            (0.9, group.p90_seconds),
            (0.99, group.p99_seconds),
        ):
            places = np.flatnonzero(group.seconds == value) + 1
            assert (
                np.abs(places - quantile * group.gaps).min() <= 0.005 * group.gaps + 1
            )


@pytest.mark.parametrize("data", ["large_folder", "awkward_folder"])
def test_heavy_accounts_are_found_and_light_ones_left_out(request, spark, data):
    folder = request.getfixturevalue(data)
    found = queries.approx_heavy_accounts(spark, folder).toArrow().to_pandas()
    keys = ["market", "user_id", "market_trips"]
    both = found.merge(
        run_reference_sql(folder, "account_shares"),
        "outer",
        keys,
        suffixes=("", "_exact"),
    )
    share = both.trips_exact / both.market_trips
    named = both.trips.notna()
    assert named[share >= 0.01].all()
    assert (share[named] >= 0.005).all()
    assert ((both.trips - both.trips_exact).abs() <= 0.005 * both.market_trips)[
        named
    ].all()


def test_hubs_are_settled_and_count_their_nearest_trips(spark, folder):
    hubs = dict(
        list(
            queries.parking_hubs(spark, folder)
            .toPandas()
            .sort_values("hub_no")
            .groupby("start_city")
        )
    )
    cities = dict(
        list(run_reference_sql(folder, "city_start_points").groupby("start_city"))
    )
    assert hubs.keys() == cities.keys()
    for city, placed in hubs.items():
        points = cities[city][["startlat", "startlng"]].to_numpy()
        centres = placed[["hub_lat", "hub_lng"]].to_numpy()
        scale = np.array([1, np.cos(np.radians(points[:, 0].mean()))])
        distances = (((points[:, None] - centres) * scale) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        means = pd.DataFrame(points).groupby(nearest).transform("mean").to_numpy()
        assert list(placed.hub_no) == list(
            range(1, min(20, len(np.unique(points, axis=0))) + 1)
        )
        assert centres.tolist() == sorted(centres.tolist())
        assert list(placed.trips) == list(np.bincount(nearest))
        assert set(placed.city_trips) == {len(points)}
        assert (((points - means) * scale) ** 2).sum() >= 0.99 * distances.min(
            axis=1
        ).sum()


def test_rider_segments_are_settled_and_numbered_by_size(spark, folder):
    keys = ["user_id", "trips", "idle_days"]
    shares = ["weekend_share", "pass_share"]
    riders = join_estimates_to_exact(
        queries.rider_clusters(spark, folder),
        run_reference_sql(folder, "rider_habits"),
        keys,
    )
    np.testing.assert_allclose(
        riders[shares], riders[[f"{name}_exact" for name in shares]]
    )
    points = riders[shares].assign(
        frequency=np.log(riders.trips), idleness=np.log1p(riders.idle_days)
    )
    points = (points - points.mean()) / points.std()
    distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(riders.cluster_no).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    sizes = riders.groupby("cluster_no").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5]
    assert sizes.is_monotonic_decreasing
    assert (
        distances.min(axis=1).sum()
        >= 0.99 * distances[riders.index, riders.cluster_no - 1].sum()
    )


def test_riders_with_two_distinct_habits_form_two_segments(spark):
    rides = make_curated(
        spark,
        trips=[
            make_trip(1, "05-01"),
            make_trip(2, "05-02"),
            make_trip(3, "05-02"),
            make_trip(None, "05-02"),
        ],
    ).rides
    assert values(clusters.cluster_riders(rides), "user_id", "cluster_no") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_lapse_risk_beats_idle_days_and_is_calibrated(spark, large_folder):
    keys = ["user_id", "idle_days", "lapsed"]
    riders = join_estimates_to_exact(
        queries.lapse_risk_model(spark, large_folder),
        run_reference_sql(large_folder, "lapse_outcomes"),
        keys,
    )
    assert roc_auc(riders.risk, riders.lapsed) > roc_auc(
        riders.idle_days, riders.lapsed
    )
    assert riders.risk.mean() == pytest.approx(riders.lapsed.mean(), abs=0.05)


def test_todays_risk_covers_the_latest_riders_and_rises_with_idleness(
    spark, sample_folder
):
    recent = run_reference_sql(sample_folder, "rider_habits").query("idle_days < 28")
    riders = join_estimates_to_exact(
        queries.lapse_risk_today(spark, sample_folder), recent, ["user_id", "idle_days"]
    )
    assert (
        0
        < riders.risk[riders.idle_days < 7].mean()
        < riders.risk[riders.idle_days >= 21].mean()
        < 1
    )


def test_trial_chances_beat_the_base_rate_on_later_trials(spark, large_folder):
    outcomes = run_reference_sql(large_folder, "trial_outcomes")
    scored = join_estimates_to_exact(
        queries.trial_conversion_model(spark, large_folder),
        outcomes,
        list(outcomes.columns),
    )
    learned, tested = (scored[scored.split_name == name] for name in ("train", "test"))
    base_rate = learned.converted.mean()
    assert (
        log_loss(tested.probability, tested.converted)
        < log_loss(base_rate, tested.converted) - 0.02
    )


@pytest.mark.parametrize(
    ("start", "low", "high"), [("06-01", 0.5, 0.5), ("05-31", 0.51, 0.99)]
)
def test_trial_chances_with_no_or_one_sided_examples(spark, tmp_path, start, low, high):
    periods = [
        make_monthly_pass(1, auto_type=1, start_time=start, freeweek=period)
        for period in (1, 2)
    ]
    tables = make_curated(spark, passes=periods)
    scored = trials.predict_trial_conversion(
        tables.pass_records, tables.rides, tables.accounts, f"{tmp_path}/model"
    )
    assert low <= scored.first().probability <= high


def test_forecast_beats_last_weeks_counts(spark, large_folder):
    days = run_reference_sql(large_folder, "forecast_days")
    both = join_estimates_to_exact(
        queries.demand_forecast(spark, large_folder), days, list(days.columns)
    )
    errors = (
        both[["forecast_trips", "naive_trips"]]
        .sub(both.actual_trips, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_trips < 0.9 * errors.naive_trips


def test_outlook_continues_a_trend_with_busy_weekends(spark):
    def trips_on(days_later: int) -> float:
        return (200 + 2 * days_later) * (1.5 if days_later % 7 >= 5 else 1)

    counts = [
        (
            parse_date("01-01") + timedelta(later),
            int(trips_on(later)) if later < 112 else 1,
        )
        for later in range(113)
    ]
    days = spark.createDataFrame(counts, "trip_date date, trips int")
    trips = days.select(
        "trip_date", F.explode(F.array_repeat(F.lit("York"), "trips")).alias("market")
    )
    expected = {
        parse_date("01-01") + timedelta(later): trips_on(later)
        for later in range(112, 126)
    }
    outlook = dict(values(demand.forecast_demand(trips), "ride_date", "forecast_trips"))
    assert outlook == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize(
    ("query", "facts", "column", "highest"),
    [
        (queries.lapse_risk_model, "lapse_outcomes", "risk", 1),
        (queries.trial_conversion_model, "trial_outcomes", "probability", 1),
        (queries.demand_forecast, "forecast_days", "forecast_trips", 1000),
    ],
)
def test_predictions_cover_the_right_rows_of_awkward_data(
    spark, awkward_folder, query, facts, column, highest
):
    expected = run_reference_sql(awkward_folder, facts)
    assert (
        join_estimates_to_exact(
            query(spark, awkward_folder), expected, list(expected.columns)
        )[column]
        .between(0, highest)
        .all()
    )


def test_predictions_do_not_see_the_days_they_predict(spark, sample_folder, tmp_path):
    tables = Curated.in_folder(spark, sample_folder)
    rides = stash(tables.located_rides)
    thinned = rides.where(
        ~F.col("trip_date").between("2018-08-01", "2018-08-14")
        | (F.col("user_id") % 2 == 0)
    )
    forecasts, risks = [], []
    for name, trips in (("all", rides), ("thinned", thinned)):
        days = values(
            demand.backtest_demand(trips), "market", "ride_date", "forecast_trips"
        )
        forecasts.append([forecast for *_, forecast in days])
        risks.append(
            dict(
                values(
                    lapse.predict_lapse_risk(
                        trips, tables.accounts, f"{tmp_path}/{name}"
                    ),
                    "user_id",
                    "risk",
                )
            )
        )
    assert forecasts[0] == pytest.approx(forecasts[1])
    assert risks[0] == pytest.approx(risks[1], abs=1e-6)


def test_topics_tell_planted_themes_apart_and_lose_no_comment(spark):
    chance = random.Random(0)
    themes = {
        1: "brake lever cable squeal",
        2: "lock code jammed timer",
        5: "smooth sunny beach lovely",
    }
    ratings = [
        {
            "grade": grade,
            "feedback_comment": "The " + " and ".join(chance.sample(words.split(), 3)),
        }
        for grade, words in themes.items()
        for _ in range(30)
    ]
    ratings += [
        {"grade": 3, "feedback_comment": text}
        for text in ("unique", "NULL", "the", "", None)
    ]
    found = topics.feedback_topics(
        make_curated(spark, feedback=ratings).feedback
    ).collect()
    assert {
        row.mean_grade: (row.comments, row.terms and set(row.terms.split()))
        for row in found
    } == {
        **{grade: (30, set(words.split())) for grade, words in themes.items()},
        3: (1, None),
    }


def test_a_comment_with_two_issues_has_both_topics_and_filler_has_none(spark):
    phrases = {"seat": "saddle torn", "lock": "code jammed", "tire": "went flat"}
    ratings = [
        {
            "feedback_options": tag,
            "feedback_comment": f"Honestly {phrases[tag]}, thanks",
        }
        for tag in phrases
    ]
    asked = {
        "id": 1,
        "feedback_comment": "Honestly, the saddle hurts and it went flat. Thanks",
    }
    found = topics.assign_comment_topics(
        make_curated(spark, feedback=[*ratings * 20, asked]).ratings
    )
    expected = [("seat", ["saddle"]), ("tire", ["flat", "went"])]
    assert values(found.where("id = 1"), "topic", F.sort_array("words")) == expected


def test_no_vocabulary_is_too_large_for_every_comment_to_get_a_topic(spark):
    word = F.translate(
        F.lpad((F.col("id") % 21_000).cast("string"), 6, "0"),
        "0123456789",
        "qzxjkvbpfg",
    )
    ratings = spark.range(42_000).select(
        word.alias("feedback_comment"), F.lit("").alias("feedback_options")
    )
    found = topics.assign_comment_topics(ratings).agg(
        F.count("topic"), F.count_distinct("topic")
    )
    assert tuple(found.first()) == (42_000, 21_000)


def test_topics_agree_with_ticked_tags_that_were_hidden(spark, large_folder):
    ratings = Curated.in_folder(spark, large_folder).ratings.withColumn(
        "tags", parse_selected_tags()
    )
    is_hidden = F.col("id") % 2 == 0
    found = topics.assign_comment_topics(
        ratings.withColumn(
            "feedback_options", F.when(~is_hidden, F.col("feedback_options"))
        )
    )
    hidden = (
        found.where(is_hidden & (F.size("tags") > 0))
        .groupBy("id", "tags")
        .agg(F.collect_set("topic"))
        .collect()
    )
    for issue in ("lock", "seat", "brakes", "tire", "chain", "billing", "smooth"):
        outcomes = Counter((issue in tags, issue in named) for _, tags, named in hidden)
        assert outcomes[True, True] > 10 * (
            outcomes[True, False] + outcomes[False, True]
        ), (issue, outcomes)


def test_uplift_finds_a_planted_effect_although_keen_riders_get_more_coupons(spark):
    chance = np.random.default_rng(0)
    rides, changes = [], []
    for rider in range(1500):
        usual = chance.choice([1, 4])
        coupon = (
            chance.choice(["Works", "Idle"]).item()
            if chance.random() < usual / 6
            else "NULL"
        )
        # Keen riders take off on their own after week 4, which a plain before-and-after would credit to the coupon.
        gain = (usual == 4) + 0.5 * (coupon == "Works")
        weekly = [usual + chance.poisson(gain * (week > 4)) for week in range(10)]
        changes.append(
            {
                "usual": usual,
                "coupon": coupon,
                "change": sum(weekly[5:9]) - sum(weekly[:4]),
            }
        )
        for week, count in enumerate(weekly):
            times = [
                parse_timestamp("01-01") + timedelta(weeks=week, hours=hour)
                for hour in range(count)
            ]
            rides += [
                make_trip(
                    rider, time, receipts=2, coupon_name=coupon if week == 4 else None
                )
                for time in times
            ]
    tables = make_curated(spark, trips=rides)
    riders = pd.DataFrame(changes)
    found = {
        row.coupon_name: row
        for row in uplift.estimate_coupon_uplift(
            stash(tables.rides), tables.users
        ).collect()
    }

    excess = riders.change - riders.usual.map(
        riders[riders.coupon == "NULL"].groupby("usual").change.mean()
    )
    for coupon, planted in (("Works", 2), ("Idle", 0)):
        estimate = found[coupon]
        assert estimate.extra_trips_per_rider == pytest.approx(
            excess[riders.coupon == coupon].mean()
        )
        assert estimate.extra_revenue_per_rider == pytest.approx(
            2 * estimate.extra_trips_per_rider
        )
        assert (estimate.estimate_status, estimate.matched_redeemers) == (
            "estimated",
            estimate.redeemers,
        )
        assert (
            abs(estimate.extra_trips_per_rider - planted)
            < 3 * estimate.trips_standard_error
            < 0.6
        )


def test_coupons_put_on_arbitrary_trips_show_no_uplift(spark, large_folder):
    tables = Curated.in_folder(spark, large_folder)
    lot = F.pmod(F.hash("order_id"), 800)
    placebos = tables.rides.withColumn(
        "coupon_name", F.when(lot < 80, lot.cast("string"))
    )
    found = uplift.estimate_coupon_uplift(placebos, tables.users).toPandas()
    deviations = found.extra_trips_per_rider / found.trips_standard_error
    assert deviations.count() == 80
    assert 0.8 < deviations.std() < 1.2
    assert deviations.abs().max() < 3
    assert abs(deviations.mean()) < 3 / np.sqrt(len(found))


def test_uplift_sets_cost_and_effect_on_the_same_riders_and_explains_gaps(spark):
    rides = [
        make_trip(rider, parse_timestamp("01-01") + timedelta(weeks=week))
        for rider in (1, 2)
        for week in range(12)
    ]
    uses = [
        (1, "02-06", "Mixed"),
        (3, "01-02", "Mixed"),
        (3, "01-03", "Early"),
        (4, "02-13", "Lonely"),
    ]
    rides.append(make_trip(2, "02-06"))
    rides += [
        make_trip(rider, time, coupon_name=name, coupon_amount=rider)
        for rider, time, name in uses
    ]
    tables = make_curated(spark, trips=rides)
    columns = [
        "coupon_name",
        "redeemers",
        "coupon_cost",
        "matched_cost",
        "extra_trips",
        "estimate_status",
    ]
    assert values(
        uplift.estimate_coupon_uplift(stash(tables.rides), tables.users), *columns
    ) == [
        ("Early", 1, 3, 0, None, "weeks before or after are missing"),
        ("Lonely", 1, 4, 0, None, "no comparable riders"),
        ("Mixed", 2, 4, 1, 0, "estimated"),
    ]


def test_offer_lift_compares_all_offered_accounts_with_those_held_out(spark):
    period = {
        "coupon_id": 7,
        "valid_from": parse_date("03-01"),
        "valid_to": parse_date("03-28"),
    }
    entries = [
        {**period, "user_id": account, "offered": account < 3}
        for account in (1, 1, 2, 3, 4)
    ]
    entries += [
        {**entries[0], "valid_to": parse_date("04-30")},
        {**entries[0], "user_id": None},
    ]
    entries += [{**entries[0], "user_id": 5, "valid_to": parse_date("02-01")}]
    rides = [
        make_trip(1, f"03-{n:02}", receipts=2, coupon_id=7, coupon_amount=1)
        for n in (1, 10, 20, 28, 29)
    ]
    trips = make_curated(
        spark,
        trips=[
            *rides,
            make_trip(3, "03-05"),
            make_trip(4, "03-06"),
            make_trip(9, "03-06"),
        ],
    ).rides
    (found,) = experiments.estimate_offer_lift(
        make_df(spark, COUPON_OFFERS, entries), trips
    ).collect()
    assert tuple(found) == pytest.approx((7, 2, 2, 1, 4, 1, 2, 2, 4, 4, 8))


def test_models_run_on_empty_tables(spark, empty_folder):
    def count(query) -> int:
        return query(spark, empty_folder).count()

    jobs = {
        name: partial(count, query)
        for name, query in QUERIES.items()
        if query.__module__ == queries.__name__
    }
    assert set(run_concurrently(spark, jobs).values()) == {0}
