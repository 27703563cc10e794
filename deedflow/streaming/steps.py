"""Steps that apply one micro-batch to the published tables. Each step also creates its tables if they don't exist yet."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    min_by,
    struct,
)

from deedflow.clock import Clock
from deedflow.functions import rules
from deedflow.functions.dates import day, local_day, month_label, month_start
from deedflow.model import CHANGE_COLUMNS, OFFER
from deedflow.operators import changelog, dashboard, relations
from deedflow.operators.co_located import compute_by_listing
from deedflow.operators.report import property_report
from deedflow.operators.search import read_by_ids
from deedflow.scaling.joins import is_large, prepare_join
from deedflow.sources.scratch import materialize
from deedflow.tables import Changes, Patch, Tables, union_all
from deedflow.workflow import commands as cmd
from deedflow.workflow import offers, sales


def take_in_offers(tables: Tables, commands: DataFrame, zone: str) -> Changes:
    """Validate each new offer as of its issue date and append the valid ones to ``offers``."""
    queue = cmd.without_handled_commands(tables.after({"commands": commands}))
    create_commands = offers.with_listing(
        cmd.get_checked_calls(queue, OFFER, "create"), tables.listings
    )
    validated = offers.judge_creates(
        create_commands, tables, local_day(col("issued_at"), zone)
    )
    # Store the maximum id so that only the first batch has to scan the offers for it.
    max_id = tables.get("highest_offer_id")
    outcome = offers.add_offers(validated, tables, col("issued_at"), max_id)
    new_ids = outcome.verdicts.select(col("id").alias("used"))
    used_ids = union_all(
        cmd.ids_in_use(tables, "offers") if max_id is None else max_id, new_ids
    )
    return {
        **outcome.changes,
        **outcome.journal,
        "verdicts": Patch(inserts=outcome.verdicts),
        "highest_offer_id": used_ids.agg(F.max("used").alias("used")),
    }


def revise_sale_winners(tables: Tables, commands: DataFrame) -> Changes:
    """Compare each listing's current winner with the batch's eligible acceptances and keep the lowest ``cmd_id``."""
    new_commands = cmd.exclude_seen_commands(commands, tables.get("counted_commands"))
    acceptances = sales.screen_acceptances(tables.after({"commands": new_commands}))
    sale_columns = ["cmd_id", "issued_at", "offer_id", "partner_id", "selling_price"]
    candidates = (
        acceptances.where(cmd.succeeded() & ~col("too_cheap"))
        .withColumnRenamed("price", "selling_price")
        .select("property_id", *sale_columns, lit(0).alias("outrun_commands"))
    )
    if "sale_winners" in tables:
        candidates, current_winners = prepare_join(
            candidates, tables.sale_winners, "property_id"
        )
        affected_ids = candidates.select("property_id").distinct()
        candidates = candidates.unionByName(
            current_winners.join(affected_ids, "property_id", "left_semi")
        )
    superseded_count = F.sum(col("outrun_commands") + 1) - 1
    winners = (
        candidates.groupBy("property_id")
        .agg(
            min_by(struct(*sale_columns), "cmd_id").alias("first"),
            superseded_count.alias("outrun_commands"),
        )
        .select("property_id", "first.*", "outrun_commands")
    )
    return {
        "sale_winners": Patch(upserts=winners, key="property_id"),
        "counted_commands": Patch(inserts=acceptances.select("cmd_id")),
    }


def track_overdue_offers(tables: Tables, log: DataFrame, clock: Clock) -> Changes:
    """Maintain the offers that can still expire and the subset that is overdue as of the latest change date.

    Each batch patches both tables with its changed offers. Other deadlines are rechecked only when the date changes.
    """

    def filter_expiring(df: DataFrame) -> DataFrame:
        can_expire = rules.is_pending() & col("deadline").isNotNull()
        return df.where(can_expire).select(
            "id", "property_id", "partner_id", "deadline"
        )

    def build_patch(changed: DataFrame, upserts: DataFrame) -> Patch:
        return Patch(upserts=upserts, deletes=changed.join(upserts, "id", "left_anti"))

    latest_changes = materialize(
        changelog.get_latest_changes(log, tables.get("seen_offer_changes"))
    )
    patch = build_patch(
        latest_changes, filter_expiring(changelog.as_patch(latest_changes).upserts)
    )
    event_times = union_all(log.select("changed_at"), tables.get("latest_change"))
    as_of = event_times.agg(F.max("changed_at").alias("changed_at"))
    as_of = as_of.withColumn(
        "today", coalesce(local_day(col("changed_at"), clock.zone), day(clock.today))
    )
    today = day(as_of.first().today)
    deadline = col("deadline")
    changes = {
        "seen_offer_changes": Patch(
            upserts=latest_changes.select(*CHANGE_COLUMNS, "id")
        ),
        "latest_change": as_of,
    }
    if "expiring_offers" not in tables:
        return changes | {
            "expiring_offers": patch.apply(filter_expiring(tables.offers)),
            "overdue_offers": lambda updated: updated.expiring_offers.where(
                deadline < today
            ),
        }

    prev_day = day(tables.latest_change.first().today)
    to_check = tables.expiring_offers.where(
        (deadline >= least(prev_day, today)) & (deadline < greatest(prev_day, today))
    )
    changed_ids = latest_changes.select("id").union(to_check.select("id")).distinct()
    overdue_patch = build_patch(
        changed_ids, materialize(patch.apply(to_check).where(deadline < today))
    )
    return changes | {"expiring_offers": patch, "overdue_offers": overdue_patch}


def overdue_offers(tables: Tables) -> DataFrame:
    """Return the overdue offers with ``days_overdue``, which is computed on read to avoid rewriting every row daily."""
    today = tables.latest_change.select("today").scalar()
    return tables.overdue_offers.withColumn("days_overdue", datediff(today, "deadline"))


def refresh_kpis(tables: Tables, log: DataFrame, clock: Clock) -> Changes:
    """Update the running totals by subtracting the changed listings' old values and adding their new ones.

    Sums use decimals, so later price corrections leave no rounding error. Totals are tied to a month and are fully
    recomputed when the month changes. The stored listings are never rewritten.
    """
    prior_changes = tables.get("last_listing_changes")
    latest = materialize(changelog.get_latest_changes(log, prior_changes))
    compute_totals = partial(
        dashboard.kpi_totals, clock=clock, sum_type=dashboard.EXACT_SUM_TYPE
    )
    patch = Patch(upserts=latest)
    if (
        "kpi_totals" in tables
        and tables.kpi_totals.first().month == clock.first_of_month
    ):
        stored, applied = (
            read_by_ids(df, latest.select("id"), df.columns)
            for df in (tables.listings, prior_changes)
        )
        old_totals = compute_totals(changelog.as_patch(applied).apply(stored))
        negated = old_totals.withColumns(
            {column: -col(column) for column in old_totals.columns}
        )
        subtotals = union_all(
            tables.kpi_totals.drop("month"),
            negated,
            compute_totals(changelog.as_patch(latest).upserts),
        )
        totals = subtotals.agg(
            *(F.sum(column).alias(column) for column in subtotals.columns)
        )
    else:
        totals = compute_totals(
            changelog.as_patch(patch.apply(prior_changes)).apply(tables.listings)
        )
    return {
        "last_listing_changes": patch,
        "kpi_totals": totals.withColumn("month", day(clock.first_of_month)),
        "kpis": lambda updated: dashboard.kpis_from_totals(updated.kpi_totals),
    }


def refresh_report(
    tables: Tables, listing_log: DataFrame, offer_log: DataFrame
) -> Changes:
    """Merge both change logs and recompute the report rows of the affected listings.

    The first batch needs a full scan of both tables. It rewrites any large table that lacks Bloom filters on its keys,
    so that later batches avoid the full scan.
    """
    changes = changelog.merge_listing_changes(
        tables, listing_log
    ) | changelog.merge_offer_changes(tables, offer_log)
    if "report" in tables:
        return changes | {
            "report": changelog.build_report_patch(
                tables, changes["listings"], changes["offers"]
            )
        }
    for name in ("listings", "offers"):
        if is_large(tables[name]) and not tables.has_key_filters(name):
            changes[name] = changes[name].apply(tables[name])
    return changes | {
        "report": lambda updated: compute_by_listing(updated, property_report)
    }


def _merge_totals(
    tables: Tables, name: str, df: DataFrame, keys: list[str], **aggregations: Column
) -> Changes:
    merged = union_all(df.select(*keys, *aggregations), tables.get(name))
    return {
        name: merged.groupBy(*keys).agg(
            *(expr.alias(column) for column, expr in aggregations.items())
        )
    }


def add_invoice_revenue(tables: Tables, invoices: DataFrame) -> Changes:
    """Add the batch's sale invoices to the monthly totals, however far they are backdated."""
    _, listings = prepare_join(
        invoices.select(col("id").alias("invoice_id")), tables.listings, "invoice_id"
    )
    monthly_totals = (
        relations.sale_invoices(invoices, listings)
        .groupBy(month_start(col("revenue_date")).alias("month"))
        .agg(count("*").alias("invoice_count"), F.sum("amount").alias("revenue"))
        .withColumn("month", month_label("month"))
    )
    aggregations = {
        "invoice_count": F.sum("invoice_count"),
        "revenue": F.sum("revenue"),
    }
    return _merge_totals(tables, "revenue", monthly_totals, ["month"], **aggregations)


def add_daily_offers(tables: Tables, new_offers: DataFrame, zone: str) -> Changes:
    """Merge the batch's offers into the count and maximum price per local date and property type name."""
    per_property = new_offers.groupBy(
        "property_id", local_day(col("create_date"), zone).alias("day")
    ).agg(count("*").alias("offer_count"), F.max("price").alias("best_offer"))
    _, listings = prepare_join(
        new_offers.select(col("property_id").alias("id")), tables.listings, "id"
    )
    labelled = dashboard.with_type_label(per_property, listings, tables.property_types)
    aggregations = {
        "offer_count": F.sum("offer_count"),
        "best_offer": F.max("best_offer"),
    }
    return _merge_totals(
        tables, "daily_offers", labelled, ["day", "type_name"], **aggregations
    )
