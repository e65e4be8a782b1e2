"""CSV exports of the per-market reports and the dashboard's sorted lists."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.rules import DEFAULT_RULES, Rules
from spokewise.functions.choices import FilterValue
from spokewise.functions.labels import has_coupon
from spokewise.functions.measures import to_decimal, sum_dollars
from spokewise.operators.joins import scalar_aggregate
from spokewise.operators.ranking import with_dense_rank
from spokewise.operators.reshape import union_by_name
from spokewise.plans.dashboard import get_heatmap_points
from spokewise.plans.snapshot import Snapshot
from spokewise.reports import (
    activity,
    cohorts,
    coupons,
    funnel,
    revenue,
    subscriptions,
    usage,
)
from spokewise.reports.heatmaps import DEFAULT_MARKET
from spokewise.reports.scope import DEFAULT_OPTIONS, Options, Scope
from spokewise.session import run_concurrently
from spokewise.sources.csv_files import read_header_lines
from spokewise.sources.files import escape_glob
from spokewise.sources.store import Transaction, Store, Table


@dataclass(frozen=True)
class ExportSpec:
    """An export's report function, curated input tables, control total column and supported settings."""

    report: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    control_column: str
    settings: tuple[str, ...] = ()


EXPORT_SPECS = {
    "conversion_funnel_by_market": ExportSpec(
        funnel.conversion_funnel, ("users",), "registrations", ("year",)
    ),
    "cohort_retention_by_market": ExportSpec(
        cohorts.cohort_retention, ("users", "trips"), "riders", ("since",)
    ),
    "trip_distribution_by_market": ExportSpec(
        cohorts.trip_distribution,
        ("users", "trips"),
        "riders",
        ("since", "zero_bucket"),
    ),
    "active_users_by_market": ExportSpec(
        activity.active_users, ("users", "trips"), "users", ("keep_gaps",)
    ),
    "trip_mix_by_market": ExportSpec(usage.trip_mix, ("trips",), "users"),
    "recency_segments_by_market": ExportSpec(
        usage.recency_segments, ("trips",), "trips"
    ),
    "revenue_breakdown_by_market": ExportSpec(
        revenue.revenue_by_period, ("trips",), "collected"
    ),
    "coupon_usage_by_market": ExportSpec(
        coupons.coupon_usage, ("trips",), "coupons_used"
    ),
    "pass_sales_by_market": ExportSpec(
        subscriptions.pass_sales, ("passes",), "revenue"
    ),
}

# Sort direction and column for the reports that the dashboard displays as sorted lists.
DISPLAY_ORDERS = {
    "trip_mix_by_market": (F.desc, "total_trips"),
    "coupon_usage_by_market": (F.asc, "total_coupons"),
    "recent_trip_points": (F.desc, "trip_time"),
}

# The columns of the trips table that the exports read.
TRIP_COLUMNS = (
    "order_id",
    "user_id",
    "market",
    "trip_time",
    "trip_date",
    "time_since_join",
    "time_since_last_trip",
    "trip_payment_type",
    "price",
    "balance",
    "credit_balance",
    "receipts",
    "coupon_name",
    "coupon_amount",
)


def get_export_table(name: str) -> Table:
    """Return the CSV table that the report ``name`` is exported to."""
    return Table(name, format="csv")


def export_report(draft: Transaction, name: str, report: DataFrame) -> str:
    """Write a report as CSV, globally sorted across its files, and return the output directory.

    Rows are sorted by the report's ``DISPLAY_ORDERS`` entry, if any, and then by all of its columns.
    """
    sort_exprs = [F.asc_nulls_last(column) for column in report.columns]
    if name in DISPLAY_ORDERS:
        direction, column = DISPLAY_ORDERS[name]
        sort_exprs.insert(0, direction(column))
    draft.replace(get_export_table(name), report.orderBy(*sort_exprs))
    return draft.folders(get_export_table(name))[0]


def export_reports(
    users: DataFrame,
    trips: DataFrame,
    passes: DataFrame,
    store: Store,
    names: Iterable[str] = EXPORT_SPECS,
    grain: str = "week",
    rules: Rules = DEFAULT_RULES,
    options: Options = DEFAULT_OPTIONS,
) -> dict[str, str]:
    """Atomically overwrite the named ``EXPORT_SPECS`` exports in ``store`` and return their output directories."""
    names, scope = list(names), Scope.per_market(grain)
    if unknown_names := [name for name in names if name not in EXPORT_SPECS]:
        raise ValueError(
            f"unknown reports {unknown_names}; choose from {', '.join(EXPORT_SPECS)}"
        )
    tables = {"users": users, "trips": trips, "passes": passes}
    settings = {"year": rules.year, "since": rules.first_day, **vars(options)}

    def run_export(draft: Transaction, name: str) -> str:
        spec = EXPORT_SPECS[name]
        inputs = [tables[table] for table in spec.inputs]
        report_kwargs = {key: settings[key] for key in spec.settings}
        return export_report(draft, name, spec.report(*inputs, scope, **report_kwargs))

    with store.commit() as draft:
        return run_concurrently(
            store.spark, {name: partial(run_export, draft, name) for name in names}
        )


def publish_sorted_exports(
    snapshot: Snapshot,
    store: Store,
    grain: str = "week",
    market: FilterValue = DEFAULT_MARKET,
    options: Options = DEFAULT_OPTIONS,
) -> dict[str, str]:
    """Atomically overwrite the three sorted exports in ``store`` and return their output directories.

    ``market`` applies only to the heat map.
    """
    scope = Scope.per_market(grain)
    reports = {
        "trip_mix_by_market": usage.trip_mix(snapshot.trips, scope),
        "coupon_usage_by_market": coupons.coupon_usage(
            snapshot.latest_trips(has_coupon(), grain=grain), scope
        ),
        "recent_trip_points": get_heatmap_points(snapshot, market, options),
    }
    with store.commit() as draft:
        jobs = {
            name: partial(export_report, draft, name, df)
            for name, df in reports.items()
        }
        return run_concurrently(store.spark, jobs)


def read_in_file_order(
    store: Store, names: Iterable[str] = DISPLAY_ORDERS
) -> DataFrame:
    """Read the named exports, adding the ``report`` name and a per-report ``record_no`` in file order."""
    version = store.current()
    position_cols = {
        "_file": F.input_file_name(),
        "_line": F.monotonically_increasing_id(),
    }
    records_df = union_by_name(
        *[
            version.read(get_export_table(name)).withColumns(
                {"report": F.lit(name), **position_cols}
            )
            for name in names
        ]
    )
    numbered_df = with_dense_rank(
        records_df, "record_no", list(position_cols), by=["report"]
    )
    return numbered_df.withColumn("record_no", F.col("record_no").cast("long")).drop(
        *position_cols
    )


def summarize_exports(store: Store, names: Iterable[str] = EXPORT_SPECS) -> DataFrame:
    """Return the header, row count, market count and control total of each export, computed from the written files."""
    version = store.current()

    def summarize_export(name: str) -> DataFrame:
        headers_df = read_header_lines(
            store.spark,
            [escape_glob(folder) for folder in version.folders(get_export_table(name))],
        )
        metrics_df = version.read(get_export_table(name)).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("market").alias("market_count"),
            sum_dollars(to_decimal(EXPORT_SPECS[name].control_column)).alias("total"),
        )
        header = scalar_aggregate(headers_df, F.min("header_line"))
        return metrics_df.select(
            F.lit(name).alias("report"), header.alias("header_line"), "*"
        )

    return union_by_name(*map(summarize_export, names))
