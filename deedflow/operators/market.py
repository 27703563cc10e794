"""Listing analytics over time: daily inventory, time on market, comparable sales and relisted properties."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    pmod,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from deedflow.clock import Clock
from deedflow.functions import rules
from deedflow.functions.dates import (
    MICROS_PER_DAY,
    days_between,
    epoch_micros,
    timestamp_literal,
    local_day,
    micros_between,
)
from deedflow.model import CANCELED, NEW, SOLD
from deedflow.scaling.running import SlicedWindow, running_last, running, total
from deedflow.tables import union_all


def daily_stock(listings: DataFrame, clock: Clock) -> DataFrame:
    """Count new, sold and canceled listings per type and local day, with end-of-day inventory in ``on_market``."""
    listed_date = local_day(col("create_date"), clock.zone)
    closed_date = greatest(listed_date, local_day(col("write_date"), clock.zone))
    listed_event = struct(listed_date.alias("day"), lit("listed").alias("move"))
    closed_event = struct(closed_date.alias("day"), col("state").alias("move"))
    events = when(
        col("state").isin(SOLD, CANCELED), array(listed_event, closed_event)
    ).otherwise(array(listed_event))
    event_types = ("listed", SOLD, CANCELED)
    daily_counts = (
        listings.where(col("create_date").isNotNull())
        .select("property_type_id", inline(events))
        .groupBy("property_type_id", col("day").alias("busy_day"))
        .agg(
            *(
                count_if(col("move") == event_type).alias(event_type)
                for event_type in event_types
            )
        )
    )
    # After aggregation, each window partition has at most one row per calendar day, regardless of listing count.
    type_window = Window.partitionBy("property_type_id").orderBy("busy_day")
    inventory = daily_counts.withColumns(
        {
            "on_market": F.sum(col("listed") - col(SOLD) - col(CANCELED)).over(
                type_window
            ),
            "quiet_until": coalesce(
                date_sub(lead("busy_day").over(type_window), 1), "busy_day"
            ),
        }
    )
    return inventory.withColumn(
        "later", explode(sequence(lit(0), datediff("quiet_until", "busy_day")))
    ).select(
        "property_type_id",
        date_add("busy_day", "later").alias("day"),
        *(
            when(col("later") == 0, col(event_type)).otherwise(0).alias(event_type)
            for event_type in event_types
        ),
        "on_market",
    )


def time_on_market(listings: DataFrame, clock: Clock) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the unsold share per property type and whole number of ``days_listed``.

    Canceled listings stay in the risk set until cancellation, and open listings until now. Both count as ``censored``.
    """
    end_time = when(col("state").isin(SOLD, CANCELED), col("write_date")).otherwise(
        timestamp_literal(clock.now)
    )
    durations = listings.withColumn(
        "micros", micros_between(col("create_date"), end_time)
    ).where("micros >= 0")
    days_listed = expr(f"micros div {MICROS_PER_DAY}").cast("int").alias("days_listed")
    event_counts = durations.groupBy("property_type_id", days_listed).agg(
        count_if(rules.is_sold()).alias("sold"),
        count_if(~rules.is_sold()).alias("censored"),
    )
    # After aggregation, each window partition has at most one row per `days_listed`, regardless of listing count.
    type_window = Window.partitionBy("property_type_id")
    at_risk = F.sum(col("sold") + col("censored")).over(
        type_window.orderBy(desc("days_listed"))
    )
    unsold_share = product(1 - col("sold") / col("at_risk")).over(
        type_window.orderBy("days_listed")
    )
    event_counts = event_counts.select(
        "property_type_id", "days_listed", at_risk.alias("at_risk"), "sold", "censored"
    )
    return event_counts.withColumn("unsold_share", unsold_share)


def comparable_sales(listings: DataFrame, lookback_days: int = 180) -> DataFrame:
    """Compare each listing for sale with sales of the same type and bedrooms in the ``lookback_days`` before listing.

    To avoid a range join, time is split into periods as long as the lookback window, so each window covers the start
    of one period and the end of the previous one. These parts are computed as forward and backward running sums.
    Nothing is subtracted, so an outlier such as a price in the wrong unit can't affect averages that don't include it.
    """
    lookback_micros = lookback_days * MICROS_PER_DAY
    match_keys = ["property_type_id", "bedrooms"]
    for_sale = listings.where(col("state") == NEW)
    events = union_all(
        listings.where(rules.is_priced_sale()).select(
            "id",
            *match_keys,
            "selling_price",
            epoch_micros(col("write_date")).alias("at"),
        ),
        for_sale.select(
            "id", *match_keys, epoch_micros(col("create_date")).alias("at")
        ),
    ).dropna(subset=[*match_keys, "at"])

    event_time = col("at")
    is_sale = col("selling_price").isNotNull()
    is_forward = col("forwards")
    offset = pmod(event_time, lit(lookback_micros))
    events = events.withColumn("forwards", explode(lit([True, False]))).withColumn(
        "period",
        event_time - offset - when(is_sale | is_forward, 0).otherwise(lookback_micros),
    )
    # Break ties to exclude sales at the listing time and include sales exactly at the start of the lookback window.
    order_by = [
        when(is_forward, offset).otherwise(-offset),
        (is_sale == is_forward).cast("int"),
        "id",
    ]
    partial_sums = running(
        events,
        [*match_keys, "period", "forwards"],
        order_by,
        sales=total(is_sale.cast("int")),
        proceeds=total(col("selling_price")),
    )
    comparable_totals = (
        partial_sums.where(~is_sale)
        .groupBy("id")
        .agg(F.sum("sales").alias("sales"), F.sum("proceeds").alias("proceeds"))
    )
    avg_price = try_divide("proceeds", "sales")
    return for_sale.join(comparable_totals, "id", "left").select(
        "id",
        "expected_price",
        coalesce("sales", lit(0)).alias("comparable_count"),
        avg_price.alias("avg_selling_price"),
        (col("expected_price") / avg_price).alias("price_ratio"),
    )


def relisted_properties(listings: DataFrame) -> DataFrame:
    """Match each listing, as of its creation, to the latest cancellation of another with the same name and type."""
    match_keys = ["name", "property_type_id"]
    named_listings = listings.where(col("name") != "")

    def build_events(
        df: DataFrame, time_column: str, *columns: Column | str
    ) -> DataFrame:
        return df.where(col(time_column).isNotNull()).select(
            *match_keys, "id", epoch_micros(col(time_column)).alias("at"), *columns
        )

    cancellation = col("canceled")
    timeline = union_all(
        build_events(
            named_listings.where(col("state") == CANCELED),
            "write_date",
            struct("id", "expected_price", "write_date").alias("canceled"),
        ),
        build_events(named_listings, "create_date", "expected_price", "create_date"),
    )
    window = SlicedWindow(
        timeline, match_keys, ["at", cancellation.isNull().cast("int"), "id"]
    )
    timeline = window.running(timeline, last=running_last(cancellation).before())
    # A listing with equal or reversed timestamps can match its own cancellation, so fall back to the one before it.
    timeline = window.running(
        timeline, last_but_one=running_last(when(cancellation.isNotNull(), col("last")))
    )
    previous = when(col("last.id") == col("id"), col("last_but_one")).otherwise(
        col("last")
    )
    return timeline.where(cancellation.isNull() & previous.isNotNull()).select(
        "id",
        previous["id"].alias("previous_id"),
        "expected_price",
        previous["expected_price"].alias("previous_price"),
        days_between(previous["write_date"], col("create_date")).alias(
            "days_off_market"
        ),
    )
