"""Consistency checks and reconciliation across listings, offers and invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from deedflow.functions import rules
from deedflow.functions.dates import month_label, month_start
from deedflow.model import ACCEPTED, POSTED
from deedflow.scaling.joins import select_with_foreign_key, lookup, salted_lookup


def sale_audit(
    listings: DataFrame, offers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Check listings against the expected result of accepting an offer, returning one ``finding`` per violation."""
    is_accepted = col("status") == ACCEPTED
    offer_summary = (
        offers.where(is_accepted | rules.is_pending())
        .groupBy("property_id")
        .agg(
            count_if(is_accepted).alias("accepted"),
            count_if(rules.is_pending()).alias("pending"),
            F.max(when(is_accepted, col("price"))).alias("accepted_price"),
            F.max(when(is_accepted, col("partner_id"))).alias("accepted_buyer"),
        )
    )
    invoice_summary = (
        listings.where(rules.is_sold())
        .groupBy("invoice_id")
        .agg(count("*").alias("sales_billed"))
        .join(
            select_with_foreign_key(
                invoices, "invoice_id", struct("state", "partner_id").alias("invoice")
            ),
            "invoice_id",
            "left",
        )
    )
    enriched = select_with_foreign_key(
        listings, "property_id", "state", "selling_price", "invoice_id"
    )
    enriched = enriched.join(offer_summary, "property_id", "left")
    enriched = salted_lookup(
        enriched, invoice_summary, "invoice_id", row_id="property_id", source=listings
    )

    is_sold = rules.is_sold()
    accepted_count = coalesce("accepted", lit(0))
    has_single_buyer = is_sold & (accepted_count == 1)
    is_billed_to_buyer = col("invoice.partner_id").eqNullSafe(col("accepted_buyer"))
    checks = {
        "accepted_not_sold": ~is_sold & (accepted_count > 0),
        "unpriced": is_sold & (coalesce("selling_price", lit(0)) <= 0),
        "no_accepted_offer": is_sold & (accepted_count == 0),
        "several_accepted_offers": is_sold & (accepted_count > 1),
        "pending_offers": is_sold & (col("pending") > 0),
        "price_mismatch": has_single_buyer
        & ~col("selling_price").eqNullSafe(col("accepted_price")),
        "no_posted_invoice": is_sold & ~col("invoice.state").eqNullSafe(POSTED),
        "shared_invoice": is_sold & (col("sales_billed") > 1),
        "buyer_mismatch": has_single_buyer
        & col("invoice").isNotNull()
        & ~is_billed_to_buyer,
    }
    finding = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return enriched.select("property_id", finding.alias("finding")).where(
        col("finding").isNotNull()
    )


def revenue_reconciliation(listings: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile priced sales with their invoices, aggregated by month and ``outcome``.

    The outcome is ``matched`` if the invoice posts the same amount in the same month, or else the mismatch reason.
    """
    sales = listings.where(rules.is_priced_sale()).withColumn(
        "month", month_start(rules.sale_time())
    )
    postings = select_with_foreign_key(
        invoices,
        "invoice_id",
        when(rules.is_customer_posting(), month_start(rules.revenue_date())).alias(
            "counted_in"
        ),
        rules.invoice_amount().alias("amount"),
    )
    linked_postings = (
        sales.groupBy("invoice_id")
        .agg(F.min("id").alias("first_sale"))
        .join(postings, "invoice_id")
    )
    uninvoiced_reason = rules.first_failure_reason(
        (col("first_sale").isNull(), "no_invoice"),
        (col("counted_in").isNull(), "not_counted"),
        (col("first_sale") < col("id"), "shared"),
    )
    mismatch_reason = rules.first_failure_reason(
        (~col("month").eqNullSafe(col("counted_in")), "other_month"),
        (col("amount") != col("selling_price"), "other_amount"),
    )
    return (
        salted_lookup(sales, linked_postings, "invoice_id")
        .groupBy(
            "month",
            coalesce(uninvoiced_reason, mismatch_reason, lit("matched")).alias(
                "outcome"
            ),
        )
        .agg(
            count("*").alias("sale_count"),
            F.sum("selling_price").alias("selling_total"),
            F.sum(when(uninvoiced_reason.isNull(), col("amount")).otherwise(0.0)).alias(
                "invoiced_total"
            ),
        )
        .withColumn("month", month_label("month"))
    )


def unlinked_postings(invoices: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate posted customer invoices and refunds that no sold listing references, by month and ``move_type``.

    These are excluded from dashboard revenue. A sale references only its own invoice, so most credit notes appear here.
    """
    linked_ids = (
        listings.where(rules.is_sold()).select(col("invoice_id").alias("id")).distinct()
    )
    return (
        invoices.where(rules.is_customer_posting())
        .join(linked_ids, "id", "left_anti")
        .groupBy(month_start(rules.revenue_date()).alias("month"), "move_type")
        .agg(
            count("*").alias("invoice_count"),
            F.sum(rules.invoice_amount()).alias("amount"),
        )
        .withColumn("month", month_label("month"))
    )


def find_duplicate_offers(offers: DataFrame) -> DataFrame:
    """Return offers that match a lower-id offer on all other columns, with its ``first_id`` and ``times_sent``."""
    keyed_offers = offers.withColumn("form", struct(offers.drop("id").columns))
    duplicate_groups = (
        keyed_offers.groupBy("form")
        .agg(F.min("id").alias("first_id"), count("*").alias("times_sent"))
        .where(col("times_sent") > 1)
    )
    return (
        lookup(keyed_offers, duplicate_groups, "form", "inner")
        .where(col("id") > col("first_id"))
        .drop("form")
    )
