"""Jobs that build the per-property report and its views."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedflow.clock import EXTRACT_CLOCK, Clock
from deedflow.model import CANCELED, NEW, SOLD
from deedflow.operators import paging, report
from deedflow.operators.list_views import get_stored_marks
from deedflow.operators.relations import with_type_name
from deedflow.operators.search import SearchFilters
from deedflow.plans.loading import REPORT_VIEW, publish_views
from deedflow.scaling.joins import prefilter_by_key
from deedflow.sources.scratch import materialize
from deedflow.sources.snapshots import load_tables
from deedflow.tables import union_all

SAVED_SEARCHES = {
    "sunny_villas": SearchFilters(
        names=["SUNNY"], types=["villa"], states=[SOLD, CANCELED]
    ),
    "this_month": SearchFilters(this_month=True),
}

_GROUP_TOTALS = (
    "row_count",
    "expected_price",
    "selling_price",
    "best_offer",
    "offer_count",
    "days_to_sell",
)


def _load_filtered_report(
    spark: SparkSession, source: str, wanted: SearchFilters, clock: Clock
) -> DataFrame:
    tables = load_tables(spark, source)
    return report.build_filtered_report(
        tables, lambda df: wanted.apply(df, tables, clock)
    )


def property_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the report and register the ``property_report``, ``listings`` and ``offers`` SQL views."""
    publish_views(load_tables(spark, source), ["listings", "offers"])
    return spark.table(REPORT_VIEW)


def report_this_month(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return the report rows for properties listed this month."""
    return _load_filtered_report(
        spark, source, SearchFilters(this_month=True), clock
    ).drop("property_id")


def report_page(
    spark: SparkSession,
    source: str,
    offset: int = paging.PAGE_SIZE,
    limit: int = paging.PAGE_SIZE,
) -> DataFrame:
    """Return one page of the report, newest first. Pagination runs first, so only that page's offers are aggregated."""
    tables = load_tables(spark, source)
    page_df = materialize(
        paging.page(
            tables.listings, "report", offset, limit, get_stored_marks(tables, "report")
        )
    )
    df = report.with_measures(
        page_df,
        prefilter_by_key(tables.offers, "property_id", page_df.select("id"), limit),
    )
    return with_type_name(df, tables.property_types).select(
        *("position", "id", "name", "type_name", "state", "expected_price"),
        *("best_offer", "selling_price", "offer_count", "days_to_sell", "create_date"),
    )


def group_properties(
    spark: SparkSession, source: str, by: Sequence[str] = ("property_type_id", "state")
) -> DataFrame:
    """Return property counts and totals grouped by the ``by`` columns."""
    return report.group_properties(load_tables(spark, source).listings, by)


def group_report(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("property_type_id",),
    clock: Clock = EXTRACT_CLOCK,
) -> DataFrame:
    """Aggregate the report by any of ``property_type_id`` (the default), ``state`` and ``month``."""
    tables = load_tables(spark, source)
    grouped_df = report.group_report(report.get_report(tables), clock, by)
    if "property_type_id" not in by:
        return grouped_df.select(*by, *_GROUP_TOTALS)
    return with_type_name(grouped_df, tables.property_types).select(
        *by, "type_name", *_GROUP_TOTALS
    )


def report_drilldown(
    spark: SparkSession,
    source: str,
    names: Sequence[str] = ("quiet",),
    types: Sequence[str] = ("house",),
    states: Sequence[str] = (NEW, SOLD),
    by: Sequence[str] = ("state", "month"),
    clock: Clock = EXTRACT_CLOCK,
) -> DataFrame:
    """Filter the report by name, type name and state, then aggregate the matching rows."""
    filtered_df = _load_filtered_report(
        spark, source, SearchFilters(names, types, states), clock
    )
    return report.group_report(filtered_df, clock, by).select(*by, *_GROUP_TOTALS)


def report_pivot(
    spark: SparkSession,
    source: str,
    clock: Clock = EXTRACT_CLOCK,
    names: Sequence[str] = (),
    types: Sequence[str] = (),
    states: Sequence[str] = (),
    this_month: bool = False,
) -> DataFrame:
    """Pivot the optionally filtered report by type and state against creation month, with subtotals."""
    return report.report_pivot(
        _load_filtered_report(
            spark, source, SearchFilters(names, types, states, this_month), clock
        ),
        clock,
    )


def report_crosstab(
    spark: SparkSession,
    source: str,
    months: Sequence[str] = (),
    measures: Sequence[str] = report.MEASURES,
    clock: Clock = EXTRACT_CLOCK,
    names: Sequence[str] = (),
    types: Sequence[str] = (),
    states: Sequence[str] = (),
    this_month: bool = False,
) -> DataFrame:
    """Return the pivot in wide format, one column per ``yyyy-MM`` month and measure. Defaults to the year to date."""
    months = months or [
        f"{clock.today.year}-{month:02d}" for month in range(1, clock.today.month + 1)
    ]
    tables = load_tables(spark, source)
    filters = SearchFilters(names, types, states, this_month)
    filtered_df = report.build_filtered_report(
        tables,
        lambda df: filters.apply(report.prefilter_by_months(df, months), tables, clock),
    )
    return report.report_crosstab(filtered_df, clock, months, measures)


def monthly_trend(
    spark: SparkSession,
    source: str,
    clock: Clock = EXTRACT_CLOCK,
    names: Sequence[str] = (),
    types: Sequence[str] = (),
    states: Sequence[str] = (),
    this_month: bool = False,
) -> DataFrame:
    """Sum selling prices and offer counts by listing month after applying any filters, filling in missing months."""
    return report.monthly_trend(
        _load_filtered_report(
            spark, source, SearchFilters(names, types, states, this_month), clock
        ),
        clock,
    )


def report_search(
    spark: SparkSession,
    source: str,
    clock: Clock = EXTRACT_CLOCK,
    names: Sequence[str] = (),
    types: Sequence[str] = (),
    states: Sequence[str] = (),
    this_month: bool = False,
) -> DataFrame:
    """Return the pivot and trend for the given filters, labeled ``search``. With no filters, run the saved searches."""
    user_filters = SearchFilters(names, types, states, this_month)

    def run_search(search_name: str, wanted: SearchFilters) -> DataFrame:
        result_df = report.pivot_and_trend(
            _load_filtered_report(spark, source, wanted, clock), clock
        )
        return result_df.select(lit(search_name).alias("search_name"), "*")

    return union_all(
        *starmap(
            run_search,
            ({"search": user_filters} if user_filters else SAVED_SEARCHES).items(),
        )
    )
