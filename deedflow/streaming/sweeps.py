"""Daily offer expiry sweeps over a change stream, for any interleaving of sweeps and changes.

Sweeps do not scan the offers table. Each offer version stores the day on which a sweep will expire it, if any: the first
day it is both visible and overdue, unless a later change has superseded it by then. A batch recomputes that day only for
the offers it changes, and each new day picks up only the versions scheduled for it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, greatest, lit, struct, when

from deedflow.clock import Clock
from deedflow.functions import rules
from deedflow.functions.dates import day, local_day
from deedflow.operators.search import read_by_ids
from deedflow.sources.scratch import materialize
from deedflow.tables import Changes, Patch, Tables, union_all

EXPIRY_COLUMNS = (
    "sweep_day",
    "id",
    "property_id",
    "partner_id",
    "deadline",
    "change_id",
)

# Composite key: the offer id and the first sweep day on which the version is visible.
_KEY = "version"
_VERSION_COLUMNS = ("change_id", "property_id", "partner_id", "deadline")


def sweep_up_to(
    tables: Tables, log: DataFrame, clock: Clock, first_day: date
) -> Changes:
    """Apply a batch of changes and run the sweeps through ``clock.today``. A lagging clock never rolls back a sweep."""
    seen_from = greatest(
        date_add(local_day(col("changed_at"), clock.zone), 1), day(first_day)
    )
    incoming = _build_versions(
        log, seen_from, rules.is_pending() & (col("op") != "delete")
    )
    prev_day = tables.last_sweep.first().day if "last_sweep" in tables else None
    today = max(clock.today, prev_day or date.min)
    is_due = col("sweep_day") <= day(today)
    last_sweep = log.sparkSession.range(1).select(day(today).alias("day"))
    if prev_day is None:
        initial = _build_versions(
            tables.offers.withColumn("change_id", lit(None)),
            day(first_day),
            rules.is_pending(),
        )
        return {
            "offer_versions": _assign_sweep_day(
                union_all(incoming, initial.where(col("deadline").isNotNull()))
            ),
            "expiries": lambda updated: updated.offer_versions.where(is_due).select(
                _KEY, *EXPIRY_COLUMNS
            ),
            "last_sweep": last_sweep,
        }

    versions = tables.offer_versions
    changed_ids = log.select("id")
    existing = materialize(read_by_ids(versions, changed_ids, versions.columns))
    recomputed = materialize(_assign_sweep_day(union_all(incoming, existing)))
    newly_due = versions.where(is_due & (col("sweep_day") > day(prev_day))).join(
        changed_ids.distinct(), "id", "left_anti"
    )
    expired = materialize(
        union_all(recomputed.where(is_due), newly_due).select(_KEY, *EXPIRY_COLUMNS)
    )
    retracted = existing.where(is_due).join(expired, _KEY, "left_anti")
    return {
        "offer_versions": Patch(upserts=recomputed, key=_KEY),
        "expiries": Patch(upserts=expired, deletes=retracted, key=_KEY),
        "last_sweep": last_sweep,
    }


def _build_versions(df: DataFrame, seen_from: Column, can_expire: Column) -> DataFrame:
    """Build offer versions. A version that cannot expire gets a null deadline but still supersedes earlier ones."""
    df = df.withColumn("deadline", when(can_expire, col("deadline")))
    return df.select("id", seen_from.alias("seen_from"), *_VERSION_COLUMNS)


def _assign_sweep_day(versions: DataFrame) -> DataFrame:
    """Add each version's key and ``sweep_day``.

    Changes that first become visible in the same sweep are deduplicated to the latest. That leaves one version per offer
    and day, however often the offer changes or its changes are redelivered, so window partitions stay small.
    """
    latest = F.max(struct(*_VERSION_COLUMNS)).alias("last")
    versions = (
        versions.groupBy("id", "seen_from")
        .agg(latest)
        .select("id", "seen_from", "last.*")
    )
    later_changes = (
        Window.partitionBy("id")
        .orderBy(desc("change_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_from = F.min("seen_from").over(later_changes)
    overdue_from = when(
        col("deadline").isNotNull(), greatest("seen_from", date_add("deadline", 1))
    )
    sweep_day = when(
        superseded_from.isNull() | (overdue_from < superseded_from), overdue_from
    )
    return versions.withColumns(
        {_KEY: struct("id", "seen_from"), "sweep_day": sweep_day}
    )
