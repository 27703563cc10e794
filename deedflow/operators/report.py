"""The per-property report and its grouped, pivot and trend views.

Grouped views sum every measure, even ``best_offer`` and ``days_to_sell``. A row's month is the local month in which
the property was listed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    grouping_id,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from deedflow.clock import Clock
from deedflow.functions import rules
from deedflow.functions.dates import local_month, month_label, month_range
from deedflow.operators.co_located import compute_by_listing
from deedflow.scaling.joins import (
    select_with_foreign_key,
    prefilter_by_key,
    salted_lookup,
)
from deedflow.sources.scratch import materialize
from deedflow.tables import Tables, union_all

MEASURES = (
    "selling_price",
    "expected_price",
    "best_offer",
    "offer_count",
    "days_to_sell",
)
REPORT_COLUMNS = (
    "id",
    "property_id",
    "name",
    "create_date",
    "state",
    "property_type_id",
    "expected_price",
    "selling_price",
    "best_offer",
    "offer_count",
    "days_to_sell",
)


def with_offer_measures(
    df: DataFrame, offers: DataFrame, **counts: Column
) -> DataFrame:
    """Add ``best_offer`` and ``offer_count`` over offers of any status, and a count for each named condition.

    Offers are pre-aggregated to one row per listing, so listings with many offers don't skew the join.
    """
    measures = {"best_offer": F.max("price"), "offer_count": count("*")}
    measures |= {name: count_if(condition) for name, condition in counts.items()}
    per_listing = (
        offers.groupBy("property_id").agg(*measures.values()).toDF("id", *measures)
    )
    return df.join(per_listing, "id", "left").withColumns(
        {name: coalesce(name, lit(0)) for name in measures}
    )


def with_measures(
    listings: DataFrame, offers: DataFrame, **counts: Column
) -> DataFrame:
    return with_offer_measures(listings, offers, **counts).withColumn(
        "days_to_sell", rules.days_to_sell()
    )


def property_report(
    listings: DataFrame, offers: DataFrame, **counts: Column
) -> DataFrame:
    """Return one row per listing with its best offer, offer count and days to sell."""
    enriched = with_measures(listings, offers, **counts)
    return enriched.withColumn("property_id", col("id")).select(
        *REPORT_COLUMNS, *counts
    )


def get_report(tables: Tables) -> DataFrame:
    """Return the snapshot's materialized ``report`` table if present, or compute it from listings and offers."""
    return (
        tables.report
        if "report" in tables
        else compute_by_listing(tables, property_report)
    )


def build_filtered_report(
    tables: Tables, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the report rows for the listings selected by ``filter_fn``, which may only use listing columns.

    Listings are filtered first, and their ids are used to prefilter the offers before aggregation.
    """
    if "report" in tables:
        return filter_fn(tables.report)

    def build_report(listings: DataFrame, offers: DataFrame) -> DataFrame:
        filtered_listings = filter_fn(listings)
        if filtered_listings is not listings:
            offers = prefilter_by_key(
                offers, "property_id", filtered_listings.select("id")
            )
        return property_report(filtered_listings, offers)

    return compute_by_listing(tables, build_report)


def offers_on(offers: DataFrame, listings: DataFrame) -> DataFrame:
    """Semi-join offers to the given listings, so a report on a few listings doesn't aggregate all offers."""
    return salted_lookup(
        offers,
        select_with_foreign_key(listings, "property_id"),
        "property_id",
        "left_semi",
    )


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def group_properties(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group listings for the property list, with a row count and the sums of both prices and of bedrooms."""
    totals = _sums(["expected_price", "selling_price", "bedrooms"])
    return listings.groupBy(*by).agg(count("*").alias("row_count"), *totals)


def group_report(
    report: DataFrame, clock: Clock, by: Sequence[str] = ("property_type_id",)
) -> DataFrame:
    """Count rows and sum each measure, grouped by any of ``property_type_id``, ``state`` and ``month``."""
    with_month = report.withColumn("month", local_month(col("create_date"), clock.zone))
    groups = with_month.groupBy(*by).agg(
        count("*").alias("row_count"), *_sums(MEASURES)
    )
    return groups.withColumn("month", month_label("month")) if "month" in by else groups


def report_pivot(report: DataFrame, clock: Clock) -> DataFrame:
    """Pivot type and state against month in long format, with subtotals on both axes identified by ``grouping_id``.

    Subtotals are rolled up from the leaf cells, which avoids expanding each report row across the six grouping sets.
    """
    dimensions = ["property_type_id", "state", "month"]
    grouping_sets = [
        rows + columns
        for rows in (dimensions[:2], dimensions[:1], [])
        for columns in (["month"], [])
    ]
    return (
        group_report(report, clock, dimensions)
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_id"),
            *_sums(["row_count", *MEASURES]),
        )
        .select("grouping_id", *dimensions, "row_count", *MEASURES)
    )


def prefilter_by_months(df: DataFrame, months: Sequence[str]) -> DataFrame:
    """Filter ``create_date`` to the UTC range spanning the given ``yyyy-MM`` months, padded by a day on each side.

    UTC offsets are under a day, so no row in those local months is lost. Unlike a local-month filter, it prunes files.
    """
    first, last = (
        lit(f"{month}-01").cast("date") for month in (min(months), max(months))
    )
    start = date_sub(first, 1)
    end = date_add(add_months(last, 1), 1)
    return df.where(
        col("create_date").between(
            start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
        )
    )


def report_crosstab(
    report: DataFrame,
    clock: Clock,
    months: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Pivot the given ``yyyy-MM`` months into wide format, with columns such as ``m2024_01_best_offer``."""
    pivot_columns = [
        F.sum(when(col("month") == month, col(measure))).alias(
            f"m{month.replace('-', '_')}_{measure}"
        )
        for month in months
        for measure in measures
    ]
    leaf_cells = group_report(report, clock, ["property_type_id", "state", "month"])
    return (
        leaf_cells.where(col("month").isin(*months))
        .groupBy("property_type_id", "state")
        .agg(*pivot_columns)
    )


def monthly_trend(report: DataFrame, clock: Clock) -> DataFrame:
    """Sum selling prices and offer counts per month from the first listing to the last, filling gaps with zero."""
    measures = ["selling_price", "offer_count"]
    monthly = (
        report.where(col("create_date").isNotNull())
        .groupBy(local_month(col("create_date"), clock.zone).alias("month"))
        .agg(struct(*_sums(measures)).alias("sums"))
    )
    # One entry per calendar month is small enough for a single row, and saves a second pass to find the range.
    calendar = monthly.agg(
        month_range(F.min("month"), F.max("month")).alias("months"),
        map_from_entries(collect_list(struct("month", "sums"))).alias("sums"),
    )
    filled = transform(
        "months", lambda month: struct(month, try_element_at("sums", month))
    )
    return calendar.select(inline(filled).alias("month", "sums")).select(
        month_label("month").alias("month"),
        *(coalesce(f"sums.{name}", lit(0)).alias(name) for name in measures),
    )


def pivot_and_trend(report: DataFrame, clock: Clock) -> DataFrame:
    """Union the pivot and trend views, labeled by ``view_name``. The report is computed only once."""
    report = materialize(
        report.select("property_type_id", "state", "create_date", *MEASURES)
    )
    views = {
        "pivot": report_pivot(report, clock),
        "trend": monthly_trend(report, clock),
    }
    return union_all(
        *(df.select(lit(name).alias("view_name"), "*") for name, df in views.items())
    )
