"""Streaming job entry points.

Each job streams one or two tables from ``source`` and publishes a new version of its tables to ``output`` after every
batch. ``load_tables`` reads the latest version. A job restarted with the same ``output`` resumes where it stopped.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from deedflow.clock import BUSINESS_ZONE, EXTRACT_CLOCK, Clock
from deedflow.model import COMMAND_COLUMNS, CHANGE_COLUMNS, OFFER
from deedflow.operators import changelog
from deedflow.streaming import steps, sweeps
from deedflow.streaming.follow import CATCH_UP, OpenStream, Pace, run_stream
from deedflow.tables import Changes, Tables, union_all
from deedflow.workflow import offers

# Default clock for Python callers: the daily sweeps run from the date of the current extract up to this time.
END_OF_NEXT_MONTH = Clock(datetime(2024, 4, 30, 3))


def _listing_log(open_stream: OpenStream) -> DataFrame:
    return open_stream("listing_changes")


def _offer_log(open_stream: OpenStream) -> DataFrame:
    return open_stream("offer_changes")


def _offer_commands(
    open_stream: OpenStream, verb: str, values: Sequence[str] = ()
) -> DataFrame:
    commands = open_stream("commands").where(
        (col("model") == OFFER) & (col("verb") == verb)
    )
    return commands.select(*COMMAND_COLUMNS, "offer_id", *values)


def stream_offer_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Ingest new offers from the command stream, creating each exactly once. Return all validation results so far."""
    read = partial(_offer_commands, verb="create", values=offers.EDITABLE_FIELDS)
    step = partial(steps.take_in_offers, zone=zone)
    published = run_stream(
        spark, "stream_offer_intake", source, output, pace, read, step, zone
    )
    return published.verdicts.select("cmd_id", "reason", *offers.EDITABLE_FIELDS)


def stream_sale_winners(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain each listing's winning acceptance. A late command with a lower ``cmd_id`` replaces the current winner."""
    read = partial(_offer_commands, verb="accept")
    return run_stream(
        spark,
        "stream_sale_winners",
        source,
        output,
        pace,
        read,
        steps.revise_sale_winners,
    ).sale_winners


def stream_offer_expiry(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    clock: Clock = EXTRACT_CLOCK,
) -> DataFrame:
    """Track overdue offers by the change log's event time, falling back to ``clock`` until the first change arrives."""
    step = partial(steps.track_overdue_offers, clock=clock)
    published = run_stream(
        spark, "stream_offer_expiry", source, output, pace, _offer_log, step, clock.zone
    )
    return steps.overdue_offers(published)


def daily_expiry_sweeps(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    clock: Clock = END_OF_NEXT_MONTH,
    first_day: date = EXTRACT_CLOCK.today,
) -> DataFrame:
    """Run an expiry sweep at the start of each day from ``first_day``, even if no offers change. Return all expiries.

    Either schedule the job daily with the same ``output``, or set an interval so the clock advances automatically.
    Missed days are backfilled, and a late-arriving change corrects the sweeps that should have included it.
    """
    now = clock.ticking() if pace.interval else lambda: clock

    def step(tables: Tables, log: DataFrame) -> Changes:
        return sweeps.sweep_up_to(tables, log, now(), first_day)

    def get_today() -> str:
        return now().today.isoformat()

    params = clock.zone, first_day
    published = run_stream(
        spark,
        "daily_expiry_sweeps",
        source,
        output,
        pace,
        _offer_log,
        step,
        *params,
        period=get_today,
    )
    return published.expiries.select(*sweeps.EXPIRY_COLUMNS)


def merge_listing_changes(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally merge the listing change log into the stored listings and return the updated listings."""
    step = changelog.merge_listing_changes
    return run_stream(
        spark, "merge_listing_changes", source, output, pace, _listing_log, step
    ).listings


def stream_report(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally update listings, offers and the per-property report from both change logs."""
    logs = ("listing_changes", "offer_changes")

    def read(open_stream: OpenStream) -> DataFrame:
        return union_all(
            *(open_stream(log).select(struct("*").alias(log)) for log in logs)
        )

    def step(tables: Tables, batch: DataFrame) -> Changes:
        return steps.refresh_report(
            tables,
            *(batch.where(col(log).isNotNull()).select(f"{log}.*") for log in logs),
        )

    return run_stream(
        spark, "stream_report", source, output, pace, read, step
    ).report.select(
        *(
            "id",
            "name",
            "state",
            "property_type_id",
            "expected_price",
            "selling_price",
            "create_date",
        ),
        *("best_offer", "offer_count", "days_to_sell"),
    )


def stream_dashboard_kpis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    clock: Clock = EXTRACT_CLOCK,
) -> DataFrame:
    """Publish the five dashboard KPIs after every batch of listing changes.

    The current month comes from ``clock``, which advances while the job runs with an interval. KPIs for a new month
    are published as soon as it begins, or the job is started in it, even if no listings change.
    """
    now = clock.ticking() if pace.interval else lambda: clock

    def read(open_stream: OpenStream) -> DataFrame:
        return open_stream("listing_changes").select(
            *CHANGE_COLUMNS, "id", "state", "selling_price", "write_date"
        )

    def step(tables: Tables, log: DataFrame) -> Changes:
        return steps.refresh_kpis(tables, log, now())

    def get_month() -> str:
        return f"{now().today:%Y-%m}"

    return run_stream(
        spark,
        "stream_dashboard_kpis",
        source,
        output,
        pace,
        read,
        step,
        clock.zone,
        period=get_month,
    ).kpis


def stream_invoice_revenue(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Update monthly sales revenue as invoices arrive, including backdated ones."""
    step = steps.add_invoice_revenue
    return run_stream(
        spark,
        "stream_invoice_revenue",
        source,
        output,
        pace,
        lambda read: read("invoices"),
        step,
    ).revenue


def stream_offers_by_type(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Update daily offer counts and maximum prices per property type name as offers arrive."""

    def read(open_stream: OpenStream) -> DataFrame:
        return open_stream("offers").select("property_id", "price", "create_date")

    step = partial(steps.add_daily_offers, zone=zone)
    return run_stream(
        spark, "stream_offers_by_type", source, output, pace, read, step, zone
    ).daily_offers
