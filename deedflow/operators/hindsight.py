"""Replay change logs to audit business rule violations and backfill historical dashboard KPIs."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    stack,
    struct,
    unix_date,
    when,
)

from deedflow import reasons
from deedflow.functions import rules
from deedflow.functions.dates import epoch_micros, local_day, local_month
from deedflow.model import CHANGE_COLUMNS, NEW, SOLD
from deedflow.operators import dashboard
from deedflow.scaling.joins import left_lookup, select_with_foreign_key
from deedflow.scaling.running import highest, running_last, running
from deedflow.sources.scratch import materialize
from deedflow.tables import Tables, union_all

_PRICE_COLUMNS = ("expected_price", "selling_price")
_OFFER_TERMS = ("property_id", "partner_id", "price", "status", "validity", "deadline")
_KPI_INPUTS = ("state", "selling_price", "write_date")


def _distinct_changes(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate changes and store each after-image in the ``after`` struct, which is null for deletes."""
    after = when(col("op") != "delete", struct(*columns)).alias("after")
    return materialize(log.select(*CHANGE_COLUMNS, "id", after).distinct())


def _with_before_image(changes: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``before``: the after-image of the ``previous`` change, or the stored row if there is no previous change."""
    stored = table.select(
        "id", struct(*changes.select("after.*").columns).alias("stored")
    )
    before = when(col("previous").isNull(), col("stored")).otherwise(
        col("previous.after")
    )
    return (
        left_lookup(changes, stored, "id")
        .withColumn("before", before)
        .drop("previous", "stored")
    )


def _with_before_image_in_log_order(changes: DataFrame, table: DataFrame) -> DataFrame:
    return _with_before_image(
        running(
            changes,
            ["id"],
            ["change_id"],
            previous=running_last(struct("after")).before(),
        ),
        table,
    )


def _is_new_or_changed(columns: Sequence[str]) -> Column:
    """Check whether the row is new or any of ``columns`` has changed."""
    change_flags = (
        ~col("before")[column].eqNullSafe(col("after")[column]) for column in columns
    )
    return reduce(or_, change_flags, col("before").isNull())


def _run_checks(
    changes: DataFrame, log_name: str, checks: dict[str, Column]
) -> DataFrame:
    findings = array_compact(
        array(*(when(is_violated, name) for name, is_violated in checks.items()))
    )
    return changes.where(col("after").isNotNull()).select(
        lit(log_name).alias("log_name"),
        "change_id",
        explode(findings).alias("finding"),
        "id",
        "changed_at",
    )


def _with_listing_as_of(
    offer_changes: DataFrame, listing_changes: DataFrame, listings: DataFrame
) -> DataFrame:
    """As-of join each offer change to its ``listing``, using the stored row if the listing has no change by then."""
    state = when(col("after").isNotNull(), struct("after.state")).alias("listing")
    versions = select_with_foreign_key(
        listing_changes,
        "property_id",
        "changed_at",
        struct("change_id", state).alias("version"),
    )
    timeline = materialize(
        union_all(
            offer_changes.withColumn("property_id", col("after.property_id")), versions
        )
    )
    is_offer = col("version").isNull()
    order_by = [
        epoch_micros(col("changed_at")),
        is_offer.cast("int"),
        coalesce("change_id", "version.change_id"),
    ]
    timeline = running(
        timeline, ["property_id"], order_by, newest=highest(col("version"))
    ).where(is_offer)
    stored = select_with_foreign_key(
        listings, "property_id", struct("state").alias("listing")
    )
    listing_as_of = when(col("newest").isNull(), col("listing")).otherwise(
        col("newest.listing")
    )
    return left_lookup(timeline, stored, "property_id").withColumn(
        "listing", listing_as_of
    )


def audit_change_logs(tables: Tables) -> DataFrame:
    """Return one ``finding`` per sales workflow rule that a change violated, evaluated as of that change."""
    listing_changes = _distinct_changes(
        tables.listing_changes, ("state", *_PRICE_COLUMNS)
    )
    is_below_floor = rules.is_below_price_floor(
        col("after.selling_price"), col("after.expected_price")
    )
    listing_checks = {
        "sale_undone": (col("before.state") == SOLD) & _is_new_or_changed(["state"]),
        reasons.BELOW_PRICE_FLOOR: _is_new_or_changed(_PRICE_COLUMNS) & is_below_floor,
    }
    offer_changes = _with_before_image_in_log_order(
        _distinct_changes(tables.offer_changes, _OFFER_TERMS), tables.offers
    )
    offer_changes = _with_listing_as_of(
        offer_changes.dropna(subset="after"), listing_changes, tables.listings
    )
    offer_checks = {
        reasons.OFFER_ON_SOLD: col("before").isNull() & (col("listing.state") == SOLD),
        "unknown_listing": _is_new_or_changed(["property_id"])
        & col("listing").isNull(),
        "decided_changed": col("before.status").isNotNull()
        & _is_new_or_changed(_OFFER_TERMS),
    }
    listing_changes = _with_before_image_in_log_order(listing_changes, tables.listings)
    return _run_checks(listing_changes, "listing", listing_checks).union(
        _run_checks(offer_changes, "offer", offer_checks)
    )


def dashboard_backfill(listings: DataFrame, log: DataFrame, zone: str) -> DataFrame:
    """Compute the five KPIs as of the end of each local day on which a listing changed.

    To avoid cross joining listings with days, the KPIs are running sums of deltas. Each change subtracts the old row
    and adds the new one, and each sale is subtracted from the monthly totals when its month ends.
    """
    entries = _distinct_changes(log, _KPI_INPUTS).withColumn(
        "day", local_day(col("changed_at"), zone)
    )
    order_by = [unix_date("day"), "change_id"]
    changes = running(
        entries,
        ["id"],
        order_by,
        previous=highest(struct("change_id", "after")).before(),
    )
    is_newer = col("previous").isNull() | (col("change_id") > col("previous.change_id"))
    signed_images = stack(lit(2), lit(-1), "before", lit(1), "after").alias(
        "sign", "row"
    )
    change_deltas = (
        _with_before_image(changes.where(is_newer), listings)
        .select("day", signed_images)
        .where(col("row").isNotNull())
    )
    deltas = union_all(
        change_deltas.select("day", "sign", "row.*"),
        listings.select(lit(1).alias("sign"), *_KPI_INPUTS),
    )
    return dashboard.kpis_from_totals(
        _totals_by_day(deltas, entries.select("day"), zone), "day"
    )


def _totals_by_day(deltas: DataFrame, days: DataFrame, zone: str) -> DataFrame:
    """Compute running totals of the signed ``deltas`` for each of ``days``. Rows with a null day form the baseline."""

    def signed_sum(condition: Column, value: Column | int = 1) -> Column:
        return F.sum(when(condition, when(col("sign") > 0, value).otherwise(-value)))

    sales = signed_sum(rules.is_priced_sale())
    proceeds = signed_sum(
        rules.is_priced_sale(), col("selling_price").cast(dashboard.EXACT_SUM_TYPE)
    )
    all_time_aggs = {
        "total_properties": F.sum("sign"),
        "for_sale": signed_sum(col("state") == NEW),
        "sales_all": sales,
        "proceeds_all": proceeds,
    }
    monthly_aggs = {
        "sold_this_month": signed_sum(rules.is_sold()),
        "sales_month": sales,
        "proceeds_month": proceeds,
    }
    month_end = add_months(local_month(col("write_date"), zone), 1).alias("month_end")
    agg_exprs = (
        expr.alias(name) for name, expr in (all_time_aggs | monthly_aggs).items()
    )
    deltas = materialize(deltas.groupBy("day", month_end).agg(*agg_exprs))

    monthly_deltas = deltas.where(
        col("month_end") > coalesce("day", date_sub("month_end", 1))
    )
    daily_deltas = union_all(
        deltas.select("day", *all_time_aggs),
        monthly_deltas.select("day", *monthly_aggs),
        monthly_deltas.select(
            col("month_end").alias("day"),
            *((-col(name)).alias(name) for name in monthly_aggs)
        ),
        days.withColumn("shown", lit(True)),
    )
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of listing count.
    cumulative_window = Window.orderBy("day")
    totals = (
        coalesce(F.sum(F.sum(name)).over(cumulative_window), lit(0)).alias(name)
        for name in all_time_aggs | monthly_aggs
    )
    return (
        daily_deltas.groupBy("day")
        .agg(bool_or("shown").alias("shown"), *totals)
        .where("shown")
    )
