"""Jobs that audit sales and analyse bidding and the market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sort_array

from deedflow.clock import EXTRACT_CLOCK, Clock
from deedflow.operators import audit, bidding, hindsight, market, sketches
from deedflow.sources.snapshots import load_tables
from deedflow.workflow import offers as offer_workflow


def sale_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find listings whose state, offers and invoice are inconsistent, with one row per finding."""
    tables = load_tables(spark, source)
    return audit.sale_audit(tables.listings, tables.offers, tables.invoices)


def audit_change_logs(spark: SparkSession, source: str) -> DataFrame:
    """Find logged changes to listings and offers that violated a sales workflow rule, with one row per finding."""
    return hindsight.audit_change_logs(load_tables(spark, source))


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Break down the monthly difference between revenue from selling prices and revenue from invoices."""
    tables = load_tables(spark, source)
    return audit.revenue_reconciliation(tables.listings, tables.invoices)


def unlinked_postings(spark: SparkSession, source: str) -> DataFrame:
    """Report, by month, the customer invoices and refunds excluded from the dashboard's revenue."""
    tables = load_tables(spark, source)
    return audit.unlinked_postings(tables.invoices, tables.listings)


def repeated_offers(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate offers from resubmitted forms, which inflate every offer count."""
    duplicates = audit.find_duplicate_offers(load_tables(spark, source).offers)
    return duplicates.select(
        "id", "first_id", "times_sent", "property_id", "partner_id", "price", "status"
    )


def edits_of_others_offers(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Find queued edits by one buyer to another buyer's offer, which the access policy doesn't prevent."""
    edits = offer_workflow.edits_of_others_offers(load_tables(spark, source), clock)
    edited_columns = concat_ws(",", sort_array("set_cols")).alias("edited_columns")
    return edits.select(
        "cmd_id", "user_id", "offer_id", "property_id", "partner_id", edited_columns
    )


def best_acceptable_offers(
    spark: SparkSession, source: str, places: int = 3, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return the top-ranked active offers that meet the price floor, for each property for sale."""
    tables = load_tables(spark, source)
    return bidding.best_acceptable_offers(
        tables.offers, tables.listings, clock, places
    ).select(
        "property_id",
        "place",
        col("id").alias("offer_id"),
        "partner_id",
        "price",
        "deadline",
        "qualifying_offers",
    )


def offer_outcomes(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Summarize offer outcomes by property type and month, as they will be after today's offer expiry run."""
    tables = load_tables(spark, source)
    return bidding.offer_outcomes(tables.offers, tables.listings, clock)


def bid_progression(spark: SparkSession, source: str) -> DataFrame:
    """Compute each property's running best offer and offer count, with one row per offer."""
    return bidding.bid_progression(load_tables(spark, source).offers).select(
        "id",
        "property_id",
        "partner_id",
        "price",
        "offer_number",
        "best_before",
        "is_new_best",
        "own_previous_price",
    )


def buyer_activity(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each buyer's offers, wins, open bids and billed amount."""
    tables = load_tables(spark, source)
    return bidding.buyer_activity(tables.partners, tables.offers, tables.invoices)


def buyer_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Return each buyer's peak number of concurrently open offers and when it occurred."""
    return bidding.buyer_exposure(load_tables(spark, source).offers)


def bidding_pools(spark: SparkSession, source: str) -> DataFrame:
    """Group properties that compete for the same buyers, so that their offers can be decided together."""
    tables = load_tables(spark, source)
    return bidding.bidding_pools(tables.offers, tables.listings)


def daily_stock(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Compute daily inventory by property type, with each day's new listings, sales and cancellations."""
    return market.daily_stock(load_tables(spark, source).listings, clock)


def time_on_market(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Compute the share of listings still unsold by type and days on market, including open and canceled listings."""
    return market.time_on_market(load_tables(spark, source).listings, clock)


def comparable_sales(spark: SparkSession, source: str, days: int = 180) -> DataFrame:
    """Compare each asking price with sales of similar properties within ``days`` days before the listing date."""
    return market.comparable_sales(load_tables(spark, source).listings, days)


def relisted_properties(spark: SparkSession, source: str) -> DataFrame:
    """Match each relisted property to its previous canceled listing, with the time gap and both asking prices."""
    return market.relisted_properties(load_tables(spark, source).listings)


def approx_distinct_buyers(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Estimate the number of distinct buyers who bid, by property type and month, with subtotals."""
    tables = load_tables(spark, source)
    return sketches.approx_distinct_buyers(tables.offers, tables.listings, clock)


def approx_sale_quantiles(
    spark: SparkSession, source: str, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate percentiles of selling price and days to sell, per property type."""
    return sketches.approx_sale_quantiles(load_tables(spark, source).listings, percents)


def approx_busiest_keys(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: the buyers and properties that account for at least ``share`` of all offers."""
    return sketches.approx_busiest_keys(load_tables(spark, source).offers, share)
