"""Batch jobs that process several command types in sequence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from deedflow.clock import Clock
from deedflow.functions.rules import is_pending
from deedflow.model import COMMAND_COLUMNS, OFFER, STATUSES
from deedflow.operators.report import property_report
from deedflow.tables import EditSequence, Tables, union_all
from deedflow.workflow import listings, offers, sales
from deedflow.workflow.commands import Outcome, preauthorize_calls


def close_sales_day(tables: Tables, clock: Clock) -> Outcome:
    """Create new offers, expire overdue ones, apply acceptances, and build ``day_report`` from the result.

    Expiry runs before acceptance, so an overdue competing offer is marked expired rather than refused. New offers can
    expire or be refused, but can't be accepted yet because no queued command can reference their ids.
    """
    tables = preauthorize_calls(tables, OFFER, "create", "accept")
    creation = offers.create_offers(tables, clock)
    pre_acceptance_edits = EditSequence(
        creation.changes["offers"], offers.expiry(clock)
    )
    acceptance = sales.accept_offers(
        tables.after({"offers": pre_acceptance_edits}), clock
    )

    def build_day_report(updated_tables: Tables) -> DataFrame:
        count_conditions = {"pending": is_pending()} | {
            status: col("status") == status for status in STATUSES
        }
        sold_now = (
            acceptance.verdicts.where(sales.is_sale())
            .select("property_id", lit(True))
            .toDF("id", "sold_now")
        )
        report = property_report(
            updated_tables.listings, updated_tables.offers, **count_conditions
        )
        return report.join(sold_now, "id", "left").fillna({"sold_now": False})

    verdicts = union_all(
        *(
            stage.verdicts.select(*COMMAND_COLUMNS, "reason")
            for stage in (creation, acceptance)
        )
    )
    offer_edits = EditSequence(pre_acceptance_edits, acceptance.changes["offers"])
    return Outcome(
        verdicts,
        {**acceptance.changes, "offers": offer_edits, "day_report": build_day_report},
    )


def duplicate_records(tables: Tables, clock: Clock) -> Outcome:
    """Apply listing and offer copy commands as one batch. The two command types are independent."""
    stages = listings.duplicate_properties(tables, clock), offers.duplicate_offers(
        tables, clock
    )
    verdicts = union_all(
        *(
            stage.verdicts.select(*COMMAND_COLUMNS, "reason", "source_id", "id")
            for stage in stages
        )
    )
    return Outcome(
        verdicts,
        {name: patch for stage in stages for name, patch in stage.changes.items()},
    )
