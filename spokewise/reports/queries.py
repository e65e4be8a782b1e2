"""Entry points that compute each report with default options directly from the extracts in a delivery folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokewise.curation.tables import Curated
from spokewise.reports import (
    cohorts,
    coupons,
    funnel,
    headline,
    heatmaps,
    memberships,
    overviews,
    revenue,
    satisfaction,
    selectors,
    subscriptions,
    usage,
)
from spokewise.reports.scope import WEEKLY, WEEKLY_PER_MARKET, Scope


def topline(spark: SparkSession, folder: str) -> DataFrame:
    """Return downloads, trips and revenue for the week to date, previous week to date and full previous week."""
    tables = Curated.in_folder(spark, folder)
    return headline.topline(tables.downloads, tables.rides, tables.pass_records)


def topline_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's ten headline tiles with their display labels."""
    return headline.topline_tiles(
        topline(spark, folder), Curated.in_folder(spark, folder).trip_log
    )


def topline_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline KPI for week-to-date revenue."""
    return headline.topline_value(topline(spark, folder), "Revenue", "WTD")


def last_updated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest trip timestamp."""
    return headline.last_updated(Curated.in_folder(spark, folder).trip_log)


def kpi_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the week-to-date download count."""
    return headline.kpi_downloads(Curated.in_folder(spark, folder).downloads)


def kpi_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the week-to-date trip count."""
    return headline.kpi_trips(Curated.in_folder(spark, folder).rides)


def kpi_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return week-to-date revenue from trips and passes."""
    tables = Curated.in_folder(spark, folder)
    return headline.kpi_revenue(tables.rides, tables.pass_records)


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return week-to-date and full-week headline KPIs for every week since the first trip."""
    tables = Curated.in_folder(spark, folder)
    return headline.kpi_history(tables.downloads, tables.rides, tables.pass_records)


def selector_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted options for the market, payment type and coupon selectors."""
    tables = Curated.in_folder(spark, folder)
    return selectors.selector_values(tables.users, tables.located_log)


def dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct trip start markets with their sort order."""
    return selectors.dimension_values(
        Curated.in_folder(spark, folder).located_log, "market"
    )


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly conversion funnel from download to registration to first ride."""
    return funnel.conversion_funnel(Curated.in_folder(spark, folder).users)


def conversion_funnel_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly conversion funnel by home market."""
    return funnel.conversion_funnel(
        Curated.in_folder(spark, folder).users, WEEKLY_PER_MARKET
    )


def funnel_all_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversion funnel for every market filter and grain available on the dashboard."""
    return funnel.funnel_all_selections(Curated.in_folder(spark, folder).users)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each weekly cohort that rides in each subsequent week."""
    tables = Curated.in_folder(spark, folder)
    return cohorts.cohort_retention(tables.users, tables.trip_log)


def cohort_retention_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly cohort retention by home market."""
    tables = Curated.in_folder(spark, folder)
    return cohorts.cohort_retention(tables.users, tables.trip_log, WEEKLY_PER_MARKET)


def retention_all_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, weekly, monthly and yearly cohort retention, limited to the periods shown in the charts."""
    tables = Curated.in_folder(spark, folder)
    return cohorts.retention_all_grains(tables.users, tables.trip_log)


def trip_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips-per-user histogram by weekly cohort."""
    tables = Curated.in_folder(spark, folder)
    return cohorts.trip_distribution(tables.users, tables.trip_log)


def trip_distribution_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips-per-user histogram by home market and weekly cohort."""
    tables = Curated.in_folder(spark, folder)
    return cohorts.trip_distribution(tables.users, tables.trip_log, WEEKLY_PER_MARKET)


def trip_distribution_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips-per-user chart data by monthly cohort, with a zero bucket for users with no trips."""
    tables = Curated.in_folder(spark, folder)
    return cohorts.trip_distribution(
        tables.users,
        tables.trip_log,
        Scope("month"),
        horizon=cohorts.CHART_TRIPS,
        zero_bucket=True,
    )


def cohort_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative revenue per registered user by monthly cohort and home market."""
    tables = Curated.in_folder(spark, folder)
    return cohorts.cohort_lifetime_value(
        tables.users, tables.rides, tables.pass_records
    )


def trip_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly trips, riders and trip share by payment type."""
    return usage.trip_mix(Curated.in_folder(spark, folder).located_rides)


def trip_mix_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly payment type shares by start market."""
    return usage.trip_mix(
        Curated.in_folder(spark, folder).located_rides, WEEKLY_PER_MARKET
    )


def recency_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly trip counts for new, returning, lapsed and first-time riders."""
    return usage.recency_segments(Curated.in_folder(spark, folder).rider_days)


def recency_segments_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly trip counts by lifecycle segment and start market."""
    return usage.recency_segments(
        Curated.in_folder(spark, folder).rider_days, WEEKLY_PER_MARKET
    )


def usage_all_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips, exact distinct rider counts and revenue at every grain, per market and overall."""
    return usage.usage_all_grains(Curated.in_folder(spark, folder).located_rides)


def hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip and rider counts by market, weekday and hour."""
    return usage.hour_of_week_profile(Curated.in_folder(spark, folder).located_rides)


def home_away_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly trip activity by the user's home market and the trip's start market."""
    tables = Curated.in_folder(spark, folder)
    return usage.home_away_flows(tables.located_rides, tables.users)


def revenue_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly trip value broken down into coupons, pass rides, free rides and collected revenue."""
    return revenue.revenue_breakdown(Curated.in_folder(spark, folder).located_rides)


def revenue_breakdown_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four weekly revenue components by start market, in wide format."""
    return revenue.revenue_by_period(
        Curated.in_folder(spark, folder).located_rides, WEEKLY_PER_MARKET
    )


def coupon_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest week's redemptions by coupon and lifecycle segment."""
    return _build_latest_coupon_report(
        coupons.coupon_usage, Curated.in_folder(spark, folder), WEEKLY
    )


def coupon_usage_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest week's coupon redemptions by start market."""
    return _build_latest_coupon_report(
        coupons.coupon_usage, Curated.in_folder(spark, folder), WEEKLY_PER_MARKET
    )


def coupon_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest week's rider counts by coupon."""
    return _build_latest_coupon_report(
        coupons.coupon_riders, Curated.in_folder(spark, folder), WEEKLY
    )


def coupon_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rider repeat rate and subsequent spend for each first-ride coupon."""
    tables = Curated.in_folder(spark, folder)
    return coupons.coupon_repeat_rate(tables.rides, tables.trip_log)


def pass_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscriptions with their start date, renewal status, free-week flag and revenue."""
    return subscriptions.pass_subscriptions(Curated.in_folder(spark, folder).passes)


def pass_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscription counts and revenue by pass type and subscription start week."""
    return subscriptions.pass_sales(Curated.in_folder(spark, folder).passes)


def pass_sales_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly pass sales by home market."""
    return subscriptions.pass_sales(
        Curated.in_folder(spark, folder).passes, WEEKLY_PER_MARKET
    )


def trial_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return trial-to-paid conversion by subscription start week."""
    return subscriptions.trial_conversion(Curated.in_folder(spark, folder).passes)


def subscription_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscription counts by pass type, renewal flag, free-week flag, period count and renewal status."""
    return subscriptions.subscription_status_mix(
        Curated.in_folder(spark, folder).pass_records
    )


def pass_revenue_received(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and renewal pass revenue by payment week."""
    return subscriptions.pass_revenue_received(Curated.in_folder(spark, folder).passes)


def pass_trip_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and pass-covered trip counts by market, month and payment type."""
    tables = Curated.in_folder(spark, folder)
    return memberships.pass_trip_coverage(tables.located_rides, tables.pass_records)


def pass_membership_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return continuous membership periods with their revenue and trip counts."""
    tables = Curated.in_folder(spark, folder)
    return memberships.pass_membership_spells(tables.pass_records, tables.rides)


def recent_trip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start points of the latest trips in the map's default market."""
    return heatmaps.recent_trip_points(Curated.in_folder(spark, folder).located_rides)


def trip_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full year's trip start counts per 25-metre grid cell."""
    return heatmaps.trip_density_grid(Curated.in_folder(spark, folder).rides)


def recent_heatmaps_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return heat maps of recent trips by market and payment type."""
    return heatmaps.recent_heatmaps_by_market(
        Curated.in_folder(spark, folder).located_rides
    )


def hot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return zones of adjacent busy cells, which indicate where bikes and parking are needed."""
    return heatmaps.hot_zones(trip_density_grid(spark, folder))


def feedback_by_trip_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly grades by the rated trip's start market and payment type."""
    tables = Curated.in_folder(spark, folder)
    return satisfaction.feedback_by_trip_market(tables.ratings, tables.located_log)


def feedback_issue_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of rider-selected issue tags by home market and month."""
    return satisfaction.feedback_issue_tags(Curated.in_folder(spark, folder).feedback)


def market_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return signups, trips, revenue and grades by market and week."""
    tables = Curated.in_folder(spark, folder)
    return overviews.market_scorecard(
        tables.users, tables.located_rides, tables.passes, tables.feedback
    )


def rider_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one marketing profile per account."""
    tables = Curated.in_folder(spark, folder)
    return overviews.rider_profiles(
        tables.users, tables.located_rides, tables.pass_records, tables.ratings
    )


def _build_latest_coupon_report(
    report: Callable[..., DataFrame], tables: Curated, scope: Scope
) -> DataFrame:
    """Run ``report`` for the latest coupon period, resolved first so that only its redeemers' trips need curating."""
    period = coupons.get_latest_coupon_period(tables.located_log, scope)
    return report(
        tables.trips_since(
            period, coupons.filter_coupon_trips(tables.located_log, scope, period)
        ),
        scope,
        period,
    )
