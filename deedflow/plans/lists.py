"""Jobs that back the list views: searches, joined lists, nested lists and default sort orders.

Parameter defaults match the views' predefined filters and can all be overridden.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedflow.clock import EXTRACT_CLOCK, Clock
from deedflow.functions.rules import PRICE_FLOOR_RATIO
from deedflow.model import ACCEPTED, CANCELED, NEW
from deedflow.operators import list_views, name_index, paging, relations, report, search
from deedflow.operators.co_located import compute_by_listing
from deedflow.sources.snapshots import load_tables
from deedflow.workflow import offers as offer_workflow

_OPEN_OFFER = ("id", "property_id", "partner_id", "price", "deadline")


def read_by_ids(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = ("name", "state", "expected_price", "property_type_id"),
) -> DataFrame:
    """Return the listings referenced by any queued command."""
    tables = load_tables(spark, source)
    return search.read_by_ids(
        tables.listings, tables.commands.select("property_id"), columns
    )


def search_read(
    spark: SparkSession,
    source: str,
    table: str = "listings",
    where: Sequence[str] = ("state = 'sold'", "invoice_id IS NOT NULL"),
    columns: Sequence[str] = ("invoice_id",),
) -> DataFrame:
    """Select ``columns`` from the rows matching all predicates. Defaults to the invoice ids of sold listings."""
    return search.search_read(load_tables(spark, source)[table], where, columns)


def filter_by_state(
    spark: SparkSession, source: str, states: Sequence[str] = (NEW, CANCELED)
) -> DataFrame:
    """Return the listings in any of the given states."""
    matched_df = search.filter_by_state(load_tables(spark, source).listings, states)
    return matched_df.select("id", "name", "state", "expected_price", "selling_price")


def search_by_name(
    spark: SparkSession, source: str, texts: Sequence[str] = ("VILLA", "CĂN HỘ")
) -> DataFrame:
    """Return the listings whose name contains any of ``texts``, ignoring case. ``index_names`` speeds this up."""
    tables = load_tables(spark, source)
    matched_df = search.search_by_name(
        name_index.narrowed(tables.listings, tables, texts), texts
    )
    return matched_df.select("id", "name", "state", "expected_price")


def filter_by_type(
    spark: SparkSession,
    source: str,
    type_ids: Sequence[int] = (4, 9),
    texts: Sequence[str] = ("HOUSE",),
) -> DataFrame:
    """Return the listings whose property type matches by id or by name substring."""
    tables = load_tables(spark, source)
    matched_df = search.filter_by_type(
        tables.listings, tables.property_types, type_ids, texts
    )
    return matched_df.select(
        "id", "name", "state", "property_type_id", "expected_price"
    )


def priced_sales(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return this month's sales with a positive selling price, as used in the dashboard's monthly average."""
    sales_df = search.priced_sales(
        load_tables(spark, source).listings, since=clock.month_start
    )
    return sales_df.select("id", "name", "selling_price", "create_date", "write_date")


def overdue_offers(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Return the pending offers past their deadline, which the next expiry run will mark as expired."""
    return search.overdue_offers(
        load_tables(spark, source).maybe_overdue(clock.today), clock
    ).select(*_OPEN_OFFER)


def price_floor_violations(
    spark: SparkSession, source: str, ratio: float = PRICE_FLOOR_RATIO
) -> DataFrame:
    """Return the listings whose selling price is below ``ratio`` times the expected price."""
    violations_df = search.price_floor_violations(
        load_tables(spark, source).listings, ratio
    )
    return violations_df.select(
        "id", "state", "expected_price", "selling_price", "floor_price"
    )


def actionable_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return the managers' work queue: offers that can still be accepted or refused."""
    tables = load_tables(spark, source)
    return search.actionable_offers(tables.offers, tables.listings).select(*_OPEN_OFFER)


def property_actions(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether the sell and cancel actions are available for each listing."""
    return search.property_actions(
        load_tables(spark, source).listings.select("id", "state")
    )


def property_listing(spark: SparkSession, source: str) -> DataFrame:
    """Return all listings with their property type name."""
    tables = load_tables(spark, source)
    return relations.with_type_name(tables.listings, tables.property_types).select(
        *("id", "name", "expected_price", "selling_price", "state"),
        *("property_type_id", "type_name", "bedrooms", "garden", "invoice_id"),
    )


def offer_listing(spark: SparkSession, source: str) -> DataFrame:
    """Return all offers with their property and buyer names."""
    tables = load_tables(spark, source)
    enriched_df = relations.offer_listing(
        tables.offers, tables.listings, tables.partners
    )
    return enriched_df.select(
        "id",
        "property_id",
        "property_name",
        "partner_id",
        "buyer_name",
        "price",
        "status",
        "deadline",
    )


def property_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per listing with an array of its offers, sorted by price descending."""
    return compute_by_listing(
        load_tables(spark, source), relations.property_offers
    ).select("id", "name", "state", "offers")


def property_offer_pages(
    spark: SparkSession, source: str, page_size: int = paging.PAGE_SIZE
) -> DataFrame:
    """Return each listing's offers as paginated arrays, keeping row size bounded for any number of offers."""
    tables = load_tables(spark, source)
    return relations.property_offer_pages(tables.listings, tables.offers, page_size)


def type_properties(
    spark: SparkSession, source: str, page_size: int = paging.PAGE_SIZE
) -> DataFrame:
    """Return each property type's listings as paginated arrays, sorted by id descending."""
    tables = load_tables(spark, source)
    return relations.type_properties(tables.property_types, tables.listings, page_size)


def sale_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Return the posted customer invoices and refunds that count as sales revenue."""
    tables = load_tables(spark, source)
    invoices_df = relations.sale_invoices(tables.invoices, tables.listings)
    return invoices_df.select("id", "partner_id", "move_type", "revenue_date", "amount")


def competing_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return the pending offers on properties that already have an accepted offer."""

    def find_competing_offers(offers_df: DataFrame) -> DataFrame:
        return relations.competing_offers(
            offers_df, offers_df.where(col("status") == ACCEPTED)
        )

    competing_df = compute_by_listing(
        load_tables(spark, source), find_competing_offers, "offers", key="property_id"
    )
    return competing_df.select(*_OPEN_OFFER, "winner_id")


def ordered(
    spark: SparkSession,
    source: str,
    table: str = "listings",
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Return all rows or one page of the listings, offers, types or report, numbered in the default sort order."""
    tables = load_tables(spark, source)
    df = report.get_report(tables) if table == "report" else tables[table]
    page_marks = list_views.get_stored_marks(tables, table)
    numbered_df = (
        paging.with_position(df, table)
        if limit is None
        else paging.page(df, table, offset, limit, page_marks)
    )
    return numbered_df.where(col("position") > offset).select("position", *df.columns)


def list_page(
    spark: SparkSession,
    source: str,
    list_name: str = "offer",
    offset: int = 0,
    limit: int = paging.PAGE_SIZE,
) -> DataFrame:
    """Return one page of the property, offer, property_type or report list, including display names."""
    return list_views.page(load_tables(spark, source), list_name, offset, limit)


def list_pages(
    spark: SparkSession, source: str, page_size: int = paging.PAGE_SIZE
) -> DataFrame:
    """Paginate all four lists in their default sort orders, so that any page can be looked up by key."""
    return list_views.build_all_pages(load_tables(spark, source), page_size)


def ordered_offers(spark: SparkSession, source: str) -> DataFrame:
    """Number all offers by price descending, for pagination."""
    return ordered(spark, source, "offers").select(
        "position", "id", "property_id", "partner_id", "price", "status"
    )


def compute_deadlines(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Recompute each offer's deadline as today plus its validity, keeping the stored value as ``old_deadline``."""
    offers_df = load_tables(spark, source).offers.select(
        "id", "validity", col("deadline").alias("old_deadline")
    )
    return offer_workflow.compute_deadlines(offers_df, clock)


def validity_from_deadline(
    spark: SparkSession, source: str, clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Recompute each offer's validity as the days until its deadline, keeping the stored value as ``old_validity``."""
    offers_df = load_tables(spark, source).offers.select(
        "id", "deadline", col("validity").alias("old_validity"), "validity"
    )
    return offer_workflow.validity_from_deadline(offers_df, clock)
