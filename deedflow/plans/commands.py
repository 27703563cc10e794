"""Jobs that apply queued commands and publish the resulting tables.

Each publishes one snapshot in ``output``: the changed tables, its ``verdicts``, and the ``applied_commands`` and
``rejected_commands`` journals, all at once or not at all. That folder can be the next job's ``source``, and no job
applies a command that the journals already hold. With ``strict``, one rejected command fails the run and nothing is
published.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from deedflow.clock import EXTRACT_CLOCK, Clock
from deedflow.model import LISTING_COLUMNS, STATUSES
from deedflow.scaling.joins import left_lookup, select_with_foreign_key, lookup
from deedflow.sources.snapshots import load_tables, publish_once
from deedflow.tables import Changes, Tables
from deedflow.workflow import (
    batches,
    invoicing,
    listings,
    offers,
    property_types,
    requests,
    sales,
)
from deedflow.workflow.commands import (
    Outcome,
    is_verb,
    succeeded,
    without_handled_commands,
)
from deedflow.workflow.mixed_queue import apply as mixed_queue
from deedflow.workflow.mixed_queue import transactions


def _run_commands(
    decide: Callable[..., Outcome],
    spark: SparkSession,
    source: str,
    output: str | None,
    strict: bool,
    *parameters: object,
) -> Tables:
    def work(tables: Tables) -> Changes:
        outcome = decide(without_handled_commands(tables), *parameters)
        if strict:
            outcome.raise_if_rejected()
        return {**outcome.changes, **outcome.journal, "verdicts": outcome.verdicts}

    return publish_once(
        spark, decide.__name__, source, output, work, *parameters, {"strict": strict}
    )


def _with_effect_count(
    verdicts: DataFrame, affected: DataFrame, key: str, name: str
) -> DataFrame:
    """Add how many of the ``affected`` rows each successful unlink accounts for; zero on all other verdicts."""
    counted = lookup(verdicts, affected.groupBy(key).count(), key)
    return counted.withColumn(
        name, coalesce(when(succeeded() & is_verb("unlink"), col("count")), lit(0))
    )


def create_properties(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Create listings. Returns each command's reason, or the new listing."""
    verdicts = _run_commands(
        listings.create_properties, spark, source, output, strict, clock
    ).verdicts
    return verdicts.select("cmd_id", "reason", *LISTING_COLUMNS).drop("invoice_id")


def duplicate_properties(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Relist properties by copying them. Returns each command's reason, or the copy."""
    verdicts = _run_commands(
        listings.duplicate_properties, spark, source, output, strict, clock
    ).verdicts
    return verdicts.select("cmd_id", "source_id", "reason", *LISTING_COLUMNS)


def update_properties(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Edit listings. Returns each command's reason, or the listing just after it."""
    verdicts = _run_commands(
        listings.update_properties, spark, source, output, strict, clock
    ).verdicts
    return verdicts.select(
        "cmd_id", "property_id", "reason", *listings.EDITABLE_FIELDS, "write_date"
    )


def mark_sold(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Mark listings as sold by hand. Returns each command's reason, and its listing after the whole batch."""
    after = _run_commands(listings.mark_sold, spark, source, output, strict, clock)
    shown = ("state", "selling_price", "invoice_id", "write_date")
    verdicts = left_lookup(
        after.verdicts,
        select_with_foreign_key(after.listings, "property_id", *shown),
        "property_id",
    )
    return verdicts.select("cmd_id", "property_id", "reason", *shown)


def cancel_properties(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Take listings off the market. Returns all listings, with how many commands on each were applied and rejected."""
    after = _run_commands(
        listings.cancel_properties, spark, source, output, strict, clock
    )
    tally = after.verdicts.groupBy("property_id").agg(
        count_if(succeeded()), count("reason")
    )
    return after.listings.join(
        tally.toDF("id", "applied", "rejected"), "id", "left"
    ).fillna(0, ["applied", "rejected"])


def delete_properties(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Delete listings with their offers. Returns each command's reason, offers deleted and invoice kept."""
    after = _run_commands(listings.delete_properties, spark, source, output, strict)
    verdicts = _with_effect_count(
        after.verdicts, after.deleted_offers, "property_id", "offers_deleted"
    )
    return verdicts.select(
        "cmd_id", "property_id", "reason", "offers_deleted", "kept_invoice_id"
    )


def maintain_types(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Create, rename and delete types. Returns each command's reason, the type's name and the listings it cleared."""
    verdicts = _run_commands(
        property_types.maintain_types, spark, source, output, strict
    ).verdicts
    verdicts = _with_effect_count(
        verdicts,
        load_tables(spark, source).listings,
        "property_type_id",
        "listings_cleared",
    )
    return verdicts.select(
        "cmd_id",
        "verb",
        "property_type_id",
        "reason",
        "new_id",
        "name",
        "listings_cleared",
    )


def create_offers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Take in new offers. Returns each command's reason, or the new offer."""
    verdicts = _run_commands(
        offers.create_offers, spark, source, output, strict, clock
    ).verdicts
    return verdicts.select("cmd_id", "reason", "id", *offers.EDITABLE_FIELDS)


def duplicate_offers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Renew offers by copying them. Returns each command's reason, or the copy."""
    verdicts = _run_commands(
        offers.duplicate_offers, spark, source, output, strict, clock
    ).verdicts
    return verdicts.select(
        "cmd_id", "source_id", "reason", "id", *offers.EDITABLE_FIELDS
    )


def duplicate_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Copy listings and offers in one run. Returns each command's reason, or the id of the copy."""
    verdicts = _run_commands(
        batches.duplicate_records, spark, source, output, strict, clock
    ).verdicts
    return verdicts.select("cmd_id", "model", "source_id", "reason", "id")


def update_offers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Edit offers. Returns each command's reason, or the offer just after it."""
    verdicts = _run_commands(
        offers.update_offers, spark, source, output, strict, clock
    ).verdicts
    return verdicts.select("cmd_id", "offer_id", "reason", *offers.EDITABLE_FIELDS)


def refuse_offers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Apply managers' refusals. Returns each command's reason, and its offer's status before and after the batch."""
    after = _run_commands(offers.refuse_offers, spark, source, output, strict, clock)
    verdicts = left_lookup(
        after.verdicts,
        select_with_foreign_key(after.offers, "offer_id", "status"),
        "offer_id",
    )
    return verdicts.select("cmd_id", "offer_id", "reason", "old_status", "status")


def delete_offers(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Delete offers. Returns the offers that remain."""
    return _run_commands(offers.delete_offers, spark, source, output, strict).offers


def accept_offers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Apply managers' acceptances. Returns each command's reason, or the rivals refused and invoice raised."""
    after = _run_commands(sales.accept_offers, spark, source, output, strict, clock)
    refused = when(succeeded(), col("refused_offers")).alias("refused_offers")
    verdicts = lookup(after.verdicts, after.refusals, "property_id")
    return verdicts.select(
        "cmd_id", "offer_id", *sales.OFFER_TERMS, "reason", refused, "invoice_id"
    )


def accept_requests_atomic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Apply acceptances as all-or-nothing requests. Returns each request's amount, or its first failure."""
    verdicts = _run_commands(
        requests.accept_requests, spark, source, output, strict, clock
    ).verdicts
    return requests.request_summary(
        verdicts, F.sum(when(succeeded(), col("price")).otherwise(0.0)).alias("amount")
    )


def sell_requests_atomic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Mark listings as sold in all-or-nothing requests. Returns whether each committed, or its first failure."""
    return requests.request_summary(
        _run_commands(
            listings.sell_requests, spark, source, output, strict, clock
        ).verdicts
    )


def cancel_requests_atomic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Cancel listings in all-or-nothing requests. Returns whether each committed, or its first failure."""
    return requests.request_summary(
        _run_commands(
            listings.cancel_requests, spark, source, output, strict, clock
        ).verdicts
    )


def replay_sale_commands(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Apply interleaved accept, sell and cancel calls. Returns each one's reason, and its listing just after it."""
    verdicts = _run_commands(
        sales.replay_sale_commands, spark, source, output, strict, clock
    ).verdicts
    return verdicts.select(
        "cmd_id", "verb", "property_id", "reason", "state", "selling_price"
    )


def apply_command_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Apply the whole mixed queue in order. Returns each command's reason, its record, and the invoice of a sale."""
    verdicts = _run_commands(
        mixed_queue.apply_command_log, spark, source, output, strict, clock
    ).verdicts
    return verdicts.select(
        "cmd_id", "model", "verb", "reason", "record_id", "invoice_id"
    )


def apply_requests_atomic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Apply the whole mixed queue as all-or-nothing requests. Returns whether each committed, or its first failure."""
    return requests.request_summary(
        _run_commands(
            transactions.apply_requests, spark, source, output, strict, clock
        ).verdicts
    )


def sales_day_close(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Close a day: take in offers, expire overdue ones and apply acceptances. Returns the report of the result."""
    report = _run_commands(
        batches.close_sales_day, spark, source, output, strict, clock
    ).day_report
    report.createOrReplaceTempView("day_report")
    return report.select(
        "id",
        "state",
        "selling_price",
        "sold_now",
        "best_offer",
        "offer_count",
        "pending",
        *STATUSES,
        "days_to_sell",
    )


def expire_offers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
) -> DataFrame:
    """The daily sweep that expires overdue offers. Returns all offers, with ``expired_now`` on those it changed."""
    sweep = offers.expiry(clock)
    publish_once(
        spark, "expire_offers", source, output, lambda _: {"offers": sweep}, clock
    )
    return sweep.apply(sweep.flag(load_tables(spark, source).offers, "expired_now"))


def issue_invoices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
) -> DataFrame:
    """Bill every accepted offer that has no invoice line yet. Returns each new invoice beside its line."""

    def work(tables: Tables) -> Changes:
        bills = invoicing.bill_accepted_offers(tables, clock)
        return {**invoicing.post(bills), "bills": bills}

    return publish_once(spark, "issue_invoices", source, output, work, clock).bills
