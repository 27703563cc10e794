"""Batch jobs that process the change logs. Each publishes a snapshot to ``output``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedflow.clock import EXTRACT_CLOCK, Clock
from deedflow.model import CHANGE_LOGS
from deedflow.operators import changelog, differences
from deedflow.operators.report import REPORT_COLUMNS, property_report
from deedflow.plans.loading import inventory
from deedflow.sources.scratch import materialize, output_folder
from deedflow.sources.snapshots import Snapshot, load_tables, publish_once
from deedflow.tables import Changes, Patch, Tables, union_all


def merge_offer_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the offer change log and cascade listing deletes to offers. Returns the merged offers."""

    def build_changes(tables: Tables) -> Changes:
        return changelog.merge_offers_and_cascade(
            tables, tables.offer_changes, tables.listing_changes
        )

    return publish_once(
        spark, "merge_offer_changes", source, output, build_changes
    ).offers


def merge_change_logs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge both change logs in one step and cascade listing deletes to offers. Returns both tables' inventory."""
    merged = publish_once(
        spark, "merge_change_logs", source, output, changelog.merge_both_logs
    )
    return inventory({name: merged[name] for name in CHANGE_LOGS})


def derive_change_log(
    spark: SparkSession,
    source: str,
    later: str,
    output: str | None = None,
    clock: Clock = EXTRACT_CLOCK,
) -> DataFrame:
    """Derive change logs by diffing ``source`` against a ``later`` extract, taken at the time given by ``clock``.

    Publishes the source tables and the derived logs to ``output``, ready for the merge and streaming jobs. Returns one
    row per changed listing or offer, with its ``op`` and ``changed_columns``.
    """
    later_snapshot = Snapshot.open(spark, later)

    def build_changes(tables: Tables) -> Changes:
        diffs = {
            name: materialize(
                differences.diff_tables(tables[name], later_snapshot[name])
            )
            for name in CHANGE_LOGS
        }
        change_logs = {
            log: differences.as_change_log(
                diffs[name], clock, tables.get(f"merged_{log}")
            )
            for name, log in CHANGE_LOGS.items()
        }
        summaries = (
            df.select(lit(name).alias("table_name"), *differences.SUMMARY_COLUMNS)
            for name, df in diffs.items()
        )
        return change_logs | {"differences": union_all(*summaries)}

    return publish_once(
        spark,
        "derive_change_log",
        source,
        output,
        build_changes,
        later,
        later_snapshot.fingerprint(),
        clock,
    ).differences


def refresh_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the offer change log into the offers and the stored ``report``. Returns only the changed report rows.

    If the source has no stored report, as on the first run, one is built and stored in ``output/before``.
    """
    output = output_folder(spark, "refresh_report", output)

    def build_initial_report(tables: Tables) -> Changes:
        return {"report": property_report(tables.listings, tables.offers)}

    def build_changes(tables: Tables) -> Changes:
        merged = changelog.merge_offer_changes(tables, tables.offer_changes)
        changed_df = materialize(
            changelog.changed_offer_measures(
                tables.report, tables.offers, merged["offers"]
            )
        )
        measures_df = changed_df.select(
            "id", "old_best_offer", "best_offer", "old_offer_count", "offer_count"
        )
        return merged | {
            "report": Patch(upserts=changed_df.select(*REPORT_COLUMNS)),
            "report_differences": measures_df,
        }

    if "report" not in load_tables(spark, source):
        publish_once(
            spark, "store_report", source, f"{output}/before", build_initial_report
        )
        source = f"{output}/before"
    return publish_once(
        spark, "refresh_report", source, output, build_changes
    ).report_differences


def _publish_history(
    spark: SparkSession,
    name: str,
    source: str,
    output: str | None,
    table: str,
    log: str,
    columns: Sequence[str],
) -> DataFrame:
    def build_changes(tables: Tables) -> Changes:
        return {
            name: changelog.build_version_history(tables[table], tables[log], columns)
        }

    return publish_once(spark, name, source, output, build_changes, *columns)[name]


def listing_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    columns: Sequence[str] = ("state", "expected_price", "selling_price"),
) -> DataFrame:
    """Write the SCD Type 2 history of each listing, preserving when it was sold or repriced despite later updates."""
    return _publish_history(
        spark, "listing_history", source, output, "listings", "listing_changes", columns
    )


def offer_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    columns: Sequence[str] = ("property_id", "price", "status", "deadline"),
) -> DataFrame:
    """Write the SCD Type 2 history of each offer, by default tracking its property, price, status and deadline."""
    return _publish_history(
        spark, "offer_history", source, output, "offers", "offer_changes", columns
    )
