"""Foreign key joins: name lookups, nested child rows, and invoices matched to sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from deedflow.functions import rules
from deedflow.operators.paging import PAGE_SIZE, default_order
from deedflow.operators.report import offers_on
from deedflow.scaling.joins import select_with_foreign_key, lookup, salted_lookup
from deedflow.scaling.running import row_number, running

_NESTED_OFFER_COLUMNS = ("id", "partner_id", "price", "validity", "deadline", "status")
_NESTED_LISTING_COLUMNS = ("id", "name", "state", "expected_price")


def type_names(types: DataFrame) -> DataFrame:
    return select_with_foreign_key(
        types, "property_type_id", col("name").alias("type_name")
    )


def with_type_name(df: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``type_name``, which is null for a null or unknown ``property_type_id``."""
    return lookup(df, type_names(types), "property_type_id")


def offer_listing(
    offers: DataFrame, listings: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return offers whose listing and buyer both exist, with ``property_name`` and ``buyer_name``."""
    buyers = select_with_foreign_key(
        partners, "partner_id", col("name").alias("buyer_name")
    )
    property_names = select_with_foreign_key(
        listings, "property_id", col("name").alias("property_name")
    )
    offers_with_buyer = salted_lookup(offers, buyers, "partner_id", "inner")
    # Property names can be long, so join them last to avoid shuffling them with the offers.
    return salted_lookup(
        offers_with_buyer, property_names, "property_id", "inner", source=offers
    )


def _collect_sorted_structs(table: str, columns: Sequence[str]) -> Column:
    """Aggregate a group's rows into an array of structs, in the table's default sort order."""
    entry = struct(*default_order(table), struct(*columns).alias("row"))
    return sort_array(collect_list(entry))["row"]


def property_offers(listings: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each listing with all its ``offers`` in one array, highest price first.

    A listing's offers must fit into a single row. ``property_offer_pages`` has no such limit.
    """
    by_listing = offers_on(offers, listings).groupBy("property_id")
    nested = by_listing.agg(
        _collect_sorted_structs("offers", _NESTED_OFFER_COLUMNS)
    ).toDF("id", "offers")
    return listings.join(nested, "id", "left").withColumn(
        "offers", coalesce("offers", array())
    )


def _paginate_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    table: str,
    columns: Sequence[str],
    page_size: int,
) -> DataFrame:
    """Return ``parents`` with ``page``, ``total`` and ``children``. A parent without children gets one empty page."""
    numbered = running(
        children.select(key, *columns),
        [key],
        default_order(table),
        position=row_number(),
    )
    pages = numbered.groupBy(key, ceil(col("position") / page_size).alias("page")).agg(
        _collect_sorted_structs(table, columns).alias("children")
    )
    parents = parents.join(
        children.groupBy(key).agg(count("*").alias("total")), key, "left"
    )
    empty_pages = parents.where(col("total").isNull()).withColumns(
        {"page": lit(1), "total": lit(0), "children": array()}
    )
    return lookup(pages, parents, key, "inner").unionByName(empty_pages)


def property_offer_pages(
    listings: DataFrame, offers: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each listing with all its offers, highest price first, in pages of at most ``page_size``."""
    parents = select_with_foreign_key(listings, "property_id", "name", "state")
    return _paginate_children(
        parents, offers, "property_id", "offers", _NESTED_OFFER_COLUMNS, page_size
    ).select(
        *parents.columns,
        "page",
        col("total").alias("offer_count"),
        col("children").alias("offers")
    )


def type_properties(
    types: DataFrame, listings: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each property type with all its listings, highest id first, in pages of at most ``page_size``."""
    parents = type_names(types)
    children = listings.where(col("property_type_id").isNotNull())
    return _paginate_children(
        parents,
        children,
        "property_type_id",
        "listings",
        _NESTED_LISTING_COLUMNS,
        page_size,
    ).select(
        *parents.columns,
        "page",
        col("total").alias("property_count"),
        col("children").alias("properties")
    )


def sale_invoices(
    invoices: DataFrame, listings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the dated customer postings referenced by a sold listing, with ``revenue_date`` and ``amount``.

    An invoice shared by several listings appears once, or once per distinct combination of their ``by`` columns.
    """
    invoice_keys = (
        listings.where(rules.is_sold())
        .select(col("invoice_id").alias("id"), *by)
        .distinct()
    )
    return (
        invoices.where(rules.is_customer_posting())
        .withColumns(
            {"revenue_date": rules.revenue_date(), "amount": rules.invoice_amount()}
        )
        .where(col("revenue_date").isNotNull())
        .join(invoice_keys, "id")
    )


def competing_offers(offers: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the other pending offers on listings with a winning offer. ``winner_id`` is the lowest winning id."""
    winner_ids = winners.groupBy("property_id").agg(F.min("id").alias("winner_id"))
    pending_offers = salted_lookup(
        offers.where(rules.is_pending()), winner_ids, "property_id", "inner"
    )
    return pending_offers.where(col("id") != col("winner_id"))
