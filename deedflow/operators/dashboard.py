"""Dashboard metrics: five KPIs, twelve months of revenue, and offer counts per property type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from deedflow.clock import Clock
from deedflow.functions import rules
from deedflow.functions.dates import (
    day,
    timestamp_literal,
    month_label,
    month_start,
    month_range,
)
from deedflow.functions.text import dotted_thousands, type_label
from deedflow.model import NEW
from deedflow.operators.paging import descending_key
from deedflow.operators.relations import sale_invoices, with_type_name
from deedflow.scaling.joins import select_with_foreign_key
from deedflow.scaling.running import row_number, running
from deedflow.sources.scratch import materialize
from deedflow.tables import Tables, union_all

REVENUE_MONTHS = 12

# Decimal sums support addition and subtraction without accumulating rounding error.
EXACT_SUM_TYPE = "decimal(38, 10)"

KPI_COUNTS = ("total_properties", "for_sale", "sold_this_month")
KPI_AVERAGES = ("avg_selling_price_all", "avg_selling_price_month")
KPIS = KPI_COUNTS + KPI_AVERAGES


def kpi_totals(
    listings: DataFrame, clock: Clock, sum_type: str = "double"
) -> DataFrame:
    """Compute KPI counts and sums in one scan. The current month starts at local midnight and has no upper bound."""
    is_this_month = col("write_date") >= timestamp_literal(clock.month_start)
    is_priced_sale = rules.is_priced_sale()
    price = col("selling_price").cast(sum_type)
    return listings.agg(
        count("*").alias("total_properties"),
        count_if(col("state") == NEW).alias("for_sale"),
        count_if(rules.is_sold() & is_this_month).alias("sold_this_month"),
        count_if(is_priced_sale).alias("sales_all"),
        count_if(is_priced_sale & is_this_month).alias("sales_month"),
        F.sum(when(is_priced_sale, price)).alias("proceeds_all"),
        F.sum(when(is_priced_sale & is_this_month, price)).alias("proceeds_month"),
    )


def kpis_from_totals(totals: DataFrame, *keys: str) -> DataFrame:
    def rounded_average(period: str) -> Column:
        mean = try_divide(f"proceeds_{period}", f"sales_{period}")
        return coalesce(F.round(mean).cast("bigint"), lit(0)).alias(
            f"avg_selling_price_{period}"
        )

    return totals.select(
        *keys, *KPI_COUNTS, rounded_average("all"), rounded_average("month")
    )


def kpis(listings: DataFrame, clock: Clock) -> DataFrame:
    """Return the five KPIs as one row. Averages are rounded half up to integers, and are zero if there are no sales."""
    return kpis_from_totals(kpi_totals(listings, clock))


def dashboard_kpis(listings: DataFrame, clock: Clock) -> DataFrame:
    """Return the five KPIs, each with its formatted value in a ``_fmt`` column."""
    return kpis(listings, clock).withColumns(
        {f"{name}_fmt": dotted_thousands(col(name)) for name in KPIS}
    )


def _revenue_month_range(clock: Clock) -> tuple[Column, Column]:
    end_month = day(clock.first_of_month)
    return add_months(end_month, 1 - REVENUE_MONTHS), end_month


def _recent_or_null_filter(column: str, start: Column) -> Column:
    """Build a pushdown filter that drops rows before ``start``. Nulls are kept, as they may have a fallback date."""
    return col(column).isNull() | (col(column) >= start)


def _invoice_amounts(
    invoices: DataFrame, listings: DataFrame, clock: Clock, by: Sequence[str] = ()
) -> DataFrame:
    start_month, _ = _revenue_month_range(clock)
    postings = sale_invoices(
        invoices.where(_recent_or_null_filter("invoice_date", start_month)),
        listings,
        by,
    )
    month = month_start(col("revenue_date"))
    return postings.select(
        *by, month.alias("month"), col("amount").alias("invoice_revenue")
    )


def _sale_amounts(
    listings: DataFrame, clock: Clock, by: Sequence[str] = ()
) -> DataFrame:
    """Return sale amounts with their UTC month. When grouping, other listings are kept so that no group is dropped."""
    start_month, _ = _revenue_month_range(clock)
    is_eligible_sale = rules.is_priced_sale() & _recent_or_null_filter(
        "write_date", start_month.cast("timestamp_ntz")
    )
    amount = when(is_eligible_sale, col("selling_price")).alias("sales_revenue")
    return (listings if by else listings.where(is_eligible_sale)).select(
        *by, month_start(rules.sale_time()).alias("month"), amount
    )


def _build_monthly_series(
    amounts: DataFrame, columns: Sequence[str], clock: Clock, by: Sequence[str]
) -> DataFrame:
    """Return one row per group, with ``month`` and each amount column as arrays over the last twelve months."""
    start_month, end_month = _revenue_month_range(clock)
    months = month_range(start_month, end_month)
    month_in_range = when(
        col("month").between(start_month, end_month), col("month")
    ).alias("month")
    monthly_totals = amounts.groupBy(*by, month_in_range).agg(
        struct(*(F.sum(c).alias(c) for c in columns)).alias("sums")
    )
    entries = collect_list(when(col("month").isNotNull(), struct("month", "sums")))

    def fill_missing_months(column: str) -> Column:
        return transform(
            months,
            lambda month: coalesce(try_element_at("sums", month)[column], lit(0.0)),
        )

    return (
        monthly_totals.groupBy(*by)
        .agg(map_from_entries(entries).alias("sums"))
        .select(
            *by,
            transform(months, month_label).alias("month"),
            *(fill_missing_months(c).alias(c) for c in columns),
        )
    )


def _build_revenue_series(amounts: DataFrame, column: str, clock: Clock) -> DataFrame:
    series = _build_monthly_series(amounts, [column], clock, ())
    return series.select(inline(arrays_zip("month", column))).toDF("month", "revenue")


def invoice_revenue(
    invoices: DataFrame, listings: DataFrame, clock: Clock
) -> DataFrame:
    """Return ``month`` and ``revenue`` from invoices of sold listings, for the twelve months ending with this one."""
    return _build_revenue_series(
        _invoice_amounts(invoices, listings, clock), "invoice_revenue", clock
    )


def sales_revenue(listings: DataFrame, clock: Clock) -> DataFrame:
    """Return ``month`` and ``revenue`` from selling prices, for the twelve months ending with this one."""
    return _build_revenue_series(_sale_amounts(listings, clock), "sales_revenue", clock)


def monthly_revenue(
    invoices: DataFrame, listings: DataFrame, clock: Clock, by: Sequence[str] = ()
) -> DataFrame:
    """Return invoice and sales revenue plus the displayed ``revenue`` and ``source``, overall or per listing group.

    The whole series uses one source: it falls back to selling prices only if invoices sum to zero in all twelve months.
    """
    columns = ["invoice_revenue", "sales_revenue"]
    amounts = union_all(
        _invoice_amounts(invoices, listings, clock, by),
        _sale_amounts(listings, clock, by),
    )
    series = _build_monthly_series(amounts, columns, clock, by)
    has_invoice_revenue = exists("invoice_revenue", lambda amount: amount != 0).alias(
        "invoiced"
    )
    return series.select(
        *by, has_invoice_revenue, inline(arrays_zip("month", *columns))
    ).select(
        *by,
        "month",
        *columns,
        when(col("invoiced"), col("invoice_revenue"))
        .otherwise(col("sales_revenue"))
        .alias("revenue"),
        when(col("invoiced"), "invoices").otherwise("sales").alias("source"),
    )


def _offer_counts(offers: DataFrame) -> DataFrame:
    return offers.groupBy("property_id").agg(count("*").alias("offer_count"))


def offers_per_property(offers: DataFrame) -> DataFrame:
    """Count offers for each property that has any, with ``position`` ranked by descending count."""
    counts = materialize(_offer_counts(offers))
    return running(
        counts,
        [],
        [descending_key("offer_count"), "property_id"],
        position=row_number(),
    )


def with_type_label(
    property_stats: DataFrame, listings: DataFrame, property_types: DataFrame
) -> DataFrame:
    """Add the property type's chart label as ``type_name`` to rows already aggregated by property."""
    with_type_id = property_stats.join(
        select_with_foreign_key(listings, "property_id", "property_type_id"),
        "property_id",
        "left",
    )
    return with_type_name(with_type_id, property_types).withColumn(
        "type_name", type_label(col("type_name"))
    )


def offers_by_type(
    offers: DataFrame, listings: DataFrame, property_types: DataFrame
) -> DataFrame:
    """Count offers per type name, merging types that share a name, and rank by the highest per-property count."""
    type_counts = (
        with_type_label(_offer_counts(offers), listings, property_types)
        .groupBy("type_name")
        .agg(
            F.sum("offer_count").alias("offer_count"),
            F.max("offer_count").alias("busiest_count"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per type name.
    return type_counts.withColumn(
        "position",
        F.row_number().over(Window.orderBy(desc("busiest_count"), "type_name")),
    )


def build_dashboard(tables: Tables, clock: Clock) -> DataFrame:
    """Return all dashboard metrics in long format: ``section``, ``label`` and ``value``."""
    type_counts = offers_by_type(tables.offers, tables.listings, tables.property_types)
    sections = {
        "kpi": kpis(tables.listings, clock).unpivot([], list(KPIS), "label", "value"),
        "revenue": monthly_revenue(tables.invoices, tables.listings, clock).select(
            "month", "revenue"
        ),
        "offers": type_counts.select("type_name", "offer_count"),
    }
    return union_all(
        *(
            df.toDF("label", "value").select(
                lit(name).alias("section"), "label", col("value").cast("double")
            )
            for name, df in sections.items()
        )
    )
