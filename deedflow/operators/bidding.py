"""Offer analytics: top offers, outcomes, bid progression and buyer exposure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from deedflow.clock import Clock
from deedflow.functions import rules
from deedflow.functions.dates import day, epoch_micros, local_month, month_label
from deedflow.model import ACCEPTED, EXPIRED, NEW, REFUSED, STATUSES
from deedflow.scaling.graphs import connected_components
from deedflow.scaling.joins import select_with_foreign_key, lookup, salted_lookup
from deedflow.scaling.running import (
    SlicedWindow,
    highest,
    running_last,
    row_number,
    running,
    total,
)
from deedflow.sources.scratch import materialize


def best_acceptable_offers(
    offers: DataFrame, listings: DataFrame, clock: Clock, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` highest qualifying offers and the total qualifying count for each listing for sale.

    An offer qualifies if it is pending, unexpired and has a positive price that meets the price floor.
    """
    within_deadline = col("deadline").isNull() | (col("deadline") >= day(clock.today))
    active_offers = offers.where(
        rules.is_pending() & within_deadline & (col("price") > 0)
    )
    for_sale = select_with_foreign_key(
        listings.where(col("state") == NEW), "property_id", "expected_price"
    )
    bids = salted_lookup(
        active_offers.drop("validity", "create_date", "write_date"),
        for_sale,
        "property_id",
        "inner",
    )
    qualifying = materialize(
        bids.where(~rules.is_below_price_floor(col("price"), col("expected_price")))
    )
    # Spark also applies the row number limit before the shuffle, so each task emits at most `top_n` rows per listing.
    price_rank = F.row_number().over(
        Window.partitionBy("property_id").orderBy(desc("price"), "id")
    )
    top_offers = qualifying.withColumn("place", price_rank).where(col("place") <= top_n)
    return top_offers.join(
        qualifying.groupBy("property_id").agg(count("*").alias("qualifying_offers")),
        "property_id",
    )


def with_type_and_month(
    offers: DataFrame, listings: DataFrame, clock: Clock
) -> DataFrame:
    """Add the listing's ``property_type_id`` and the offer's local ``month``, dropping offers without a listing."""
    offers_with_month = offers.withColumn(
        "month", local_month(col("create_date"), clock.zone)
    )
    return salted_lookup(
        offers_with_month,
        select_with_foreign_key(listings, "property_id", "property_type_id"),
        "property_id",
        "inner",
    )


def offer_outcomes(offers: DataFrame, listings: DataFrame, clock: Clock) -> DataFrame:
    """Aggregate offer outcomes by property type and month.

    Overdue offers count as expired, since today's expiry run will mark them as such.
    """
    updated_offers = offers.withColumn(
        "status",
        when(rules.is_overdue(day(clock.today)), EXPIRED).otherwise(col("status")),
    )
    return (
        with_type_and_month(updated_offers, listings, clock)
        .groupBy("property_type_id", "month")
        .agg(
            count("*").alias("offer_count"),
            *(count_if(col("status") == status).alias(status) for status in STATUSES),
            count_if(rules.is_pending()).alias("pending"),
            count_if(~col("status").isin(*STATUSES)).alias("other_status"),
        )
        .withColumn("month", month_label("month"))
        .withColumn(
            "acceptance_rate",
            try_divide(ACCEPTED, col(ACCEPTED) + col(REFUSED) + col(EXPIRED)),
        )
    )


def bid_progression(offers: DataFrame) -> DataFrame:
    """Add each offer's sequence number, the prior best price and the buyer's previous price, per property.

    Offers without a ``create_date`` are dropped.
    """
    dated_offers = offers.where(col("create_date").isNotNull()).withColumn(
        "made_at", epoch_micros(col("create_date"))
    )
    price = col("price")
    order_by = ["made_at", "id"]
    property_window = SlicedWindow(dated_offers, ["property_id"], order_by)
    bidder_window = SlicedWindow(dated_offers, ["property_id", "partner_id"], order_by)
    progression = property_window.running(
        dated_offers, offer_number=row_number(), best_before=highest(price).before()
    )
    progression = bidder_window.running(
        progression, own_previous_price=running_last(price).before()
    )
    return progression.withColumn(
        "is_new_best", coalesce(price > col("best_before"), lit(True))
    ).drop("made_at")


def buyer_activity(
    partners: DataFrame, offers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return every partner with their offer counts, pending offer amount and invoiced amount."""
    offer_stats = offers.groupBy("partner_id").agg(
        count("*").alias("offer_count"),
        count_distinct("property_id").alias("property_count"),
        count_if(col("status") == ACCEPTED).alias("accepted_count"),
        F.sum(when(rules.is_pending(), col("price"))).alias("pending_amount"),
        F.max("create_date").alias("last_offer_at"),
    )
    postings = invoices.where(rules.is_customer_posting())
    invoice_totals = postings.groupBy("partner_id").agg(
        F.sum(rules.invoice_amount()).alias("invoiced_amount")
    )
    return (
        select_with_foreign_key(partners, "partner_id", "name")
        .join(offer_stats, "partner_id", "left")
        .join(invoice_totals, "partner_id", "left")
        .fillna(
            0,
            [
                "offer_count",
                "property_count",
                "accepted_count",
                "pending_amount",
                "invoiced_amount",
            ],
        )
    )


def buyer_exposure(offers: DataFrame) -> DataFrame:
    """Return each buyer's peak number of concurrently open offers and when it was first reached.

    An offer is open from creation until it is decided, or indefinitely while pending. Open events count +1 and close
    events -1. Close events sort first on ties, so an offer that ends as another starts doesn't overlap it.
    """
    opened_at = col("create_date")
    closed_at = col("write_date")
    delta = col("step")
    intervals = offers.where(
        opened_at.isNotNull() & (rules.is_pending() | (closed_at > opened_at))
    )
    deltas = explode(when(rules.is_pending(), lit([1])).otherwise(lit([1, -1])))
    events = intervals.withColumn("step", deltas).select(
        "partner_id",
        "id",
        "step",
        when(delta > 0, opened_at).otherwise(closed_at).alias("at"),
    )
    events = running(
        events,
        ["partner_id"],
        [epoch_micros(col("at")), "step", "id"],
        open=total(delta),
    )
    return events.groupBy("partner_id").agg(
        count_if(delta > 0).alias("offer_count"),
        F.max("open").alias("peak_open"),
        F.min(struct(-col("open"), "at"))["at"].alias("peak_at"),
        F.sum(delta).alias("still_open"),
    )


def bidding_pools(offers: DataFrame, listings: DataFrame) -> DataFrame:
    """Group unsold listings into connected components linked by shared pending bidders.

    Each buyer's listings are linked to a hub, the one with the lowest id. This gives the same components as linking
    every pair, but needs only one edge per bid.
    """
    unsold = select_with_foreign_key(listings.where(~rules.is_sold()), "property_id")
    bids = (
        offers.where(rules.is_pending()).select("property_id", "partner_id").distinct()
    )
    bids = materialize(lookup(bids, unsold, "property_id", "left_semi"))
    hubs = bids.groupBy("partner_id").agg(F.min("property_id").alias("hub"))
    edges = (
        lookup(bids, hubs, "partner_id").select("property_id", "hub").toDF("src", "dst")
    )

    # Each buyer is counted only at their hub, so summing gives the pool's distinct buyer count.
    nodes = edges.groupBy(col("src").alias("node")).agg(
        count_if(col("src") == col("dst")).alias("buyers")
    )
    members = nodes.join(connected_components(edges), "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    pools = members.groupBy("component").agg(
        F.min("node").alias("pool_id"),
        count("*").alias("pool_properties"),
        F.sum("buyers").alias("pool_buyers"),
    )
    return lookup(members, pools, "component").select(
        col("node").alias("property_id"), "pool_id", "pool_properties", "pool_buyers"
    )
