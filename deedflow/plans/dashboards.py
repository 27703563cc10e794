"""Jobs that compute the full dashboard or its individual metrics."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.clock import BUSINESS_ZONE, EXTRACT_CLOCK, Clock
from deedflow.operators import dashboard, hindsight
from deedflow.sources.snapshots import load_tables


def dashboard_load(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return the KPIs, revenue series and offer counts per property type, all from the same snapshot."""
    return dashboard.build_dashboard(load_tables(spark, source), clock)


def dashboard_kpis(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return the five KPIs and their display strings."""
    return dashboard.dashboard_kpis(load_tables(spark, source).listings, clock)


def dashboard_backfill(
    spark: SparkSession, source: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Return the five KPIs as of the end of each day in the listing change log."""
    tables = load_tables(spark, source)
    return hindsight.dashboard_backfill(tables.listings, tables.listing_changes, zone)


def kpi_counts(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return the counts of all listings, listings for sale and listings sold this month."""
    return dashboard.kpis(load_tables(spark, source).listings, clock).select(
        *dashboard.KPI_COUNTS
    )


def avg_selling_price(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return the all-time and current-month average selling prices, rounded to integers. Excludes unpriced sales."""
    return dashboard.kpis(load_tables(spark, source).listings, clock).select(
        *dashboard.KPI_AVERAGES
    )


def invoice_revenue(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return twelve months of revenue from the invoices of sold listings."""
    tables = load_tables(spark, source)
    return dashboard.invoice_revenue(tables.invoices, tables.listings, clock)


def sales_revenue(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return twelve months of revenue from selling prices."""
    return dashboard.sales_revenue(load_tables(spark, source).listings, clock)


def monthly_revenue(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return twelve months of revenue from both invoices and selling prices, plus the series the dashboard shows."""
    tables = load_tables(spark, source)
    return dashboard.monthly_revenue(tables.invoices, tables.listings, clock)


def monthly_revenue_by_type(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return monthly revenue per property type. Each type falls back to selling prices independently."""
    tables = load_tables(spark, source)
    series = dashboard.monthly_revenue(
        tables.invoices, tables.listings, clock, by=["property_type_id"]
    )
    return series.select("property_type_id", "month", "revenue", "source")


def offers_per_property(spark: SparkSession, source: str) -> DataFrame:
    """Return the offer count per property, ranked in descending order."""
    return dashboard.offers_per_property(load_tables(spark, source).offers)


def offers_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the offer count per property type name, ordered as in the dashboard's bar chart."""
    tables = load_tables(spark, source)
    return dashboard.offers_by_type(
        tables.offers, tables.listings, tables.property_types
    )
