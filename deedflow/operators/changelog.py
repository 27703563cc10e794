"""Merge change logs with late-arriving and duplicate rows, refresh the report, and build version history.

Only the change with the highest ``change_id`` is applied for each id. The ``merged_*_changes`` tables store that
high-water mark per id, including deleted ids, so batches can arrive in any order and a stale change never restores a
deleted row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from deedflow.model import CHANGE_COLUMNS
from deedflow.operators.report import offers_on, property_report, with_offer_measures
from deedflow.operators.search import read_by_ids
from deedflow.scaling.joins import (
    left_lookup,
    is_large,
    prefilter_by_key,
    approximate_semi_join,
)
from deedflow.scaling.running import SlicedWindow, running_last, total
from deedflow.sources.scratch import materialize
from deedflow.tables import Changes, EditSequence, Patch, Tables, union_all


def _is_delete() -> Column:
    return col("op") == "delete"


def get_latest_changes(
    log: DataFrame, merged_changes: DataFrame | None = None
) -> DataFrame:
    """Return the latest change per id in ``log``, unless that change or a later one has already been merged."""
    non_key_columns = [column for column in log.columns if column != "id"]
    latest = (
        log.groupBy("id")
        .agg(max_by(struct(*non_key_columns), "change_id").alias("change"))
        .select("id", "change.*")
    )
    if merged_changes is not None:
        latest = left_lookup(
            latest,
            merged_changes.select("id", col("change_id").alias("merged_id")),
            "id",
        )
        latest = latest.where(
            col("merged_id").isNull() | (col("change_id") > col("merged_id"))
        )
    return latest.select(log.columns)


def as_patch(newest: DataFrame) -> Patch:
    """Convert the latest changes to a patch. Any operation other than a delete is a full-row upsert."""
    return Patch(
        upserts=newest.where(~_is_delete()).drop(*CHANGE_COLUMNS),
        deletes=newest.where(_is_delete()).select("id"),
    )


def _merge(
    tables: Tables, batch: DataFrame, table_name: str, record: str
) -> dict[str, Patch]:
    latest = materialize(get_latest_changes(batch, tables.get(record)))
    return {
        table_name: as_patch(latest),
        record: Patch(upserts=latest.select(*CHANGE_COLUMNS, "id")),
    }


def merge_listing_changes(tables: Tables, batch: DataFrame) -> dict[str, Patch]:
    return _merge(tables, batch, "listings", "merged_listing_changes")


def merge_offer_changes(tables: Tables, batch: DataFrame) -> dict[str, Patch]:
    return _merge(tables, batch, "offers", "merged_offer_changes")


def merge_offers_and_cascade(
    tables: Tables, offer_log: DataFrame, listing_log: DataFrame
) -> Changes:
    """Merge the offer log, then cascade-delete offers on listings whose latest change is a delete."""
    changes = merge_offer_changes(tables, offer_log)
    listing_changes = union_all(
        listing_log.select(*CHANGE_COLUMNS, "id"), tables.get("merged_listing_changes")
    )
    deleted_listings = materialize(
        get_latest_changes(listing_changes).where(_is_delete()).select("id")
    )
    candidate_offers = approximate_semi_join(
        tables.offers, deleted_listings.toDF("property_id")
    )
    orphan_ids = materialize(
        offers_on(changes["offers"].apply(candidate_offers), deleted_listings).select(
            "id"
        )
    )
    return changes | {
        "offers": EditSequence(changes["offers"], Patch(deletes=orphan_ids))
    }


def merge_both_logs(tables: Tables) -> Changes:
    listing_patches = merge_listing_changes(tables, tables.listing_changes)
    return listing_patches | merge_offers_and_cascade(
        tables, tables.offer_changes, tables.listing_changes
    )


def _listings_of_changed_offers(offers: DataFrame, patch: Patch) -> DataFrame:
    """Return the old and new listing ``id`` of each changed offer, since a reassigned offer affects both."""
    old_offers = read_by_ids(offers, patch.touched_keys, ["property_id"])
    return (
        old_offers.select("property_id")
        .union(patch.upserts.select("property_id"))
        .toDF("id")
    )


def _patched_offers_for_listings(
    offers: DataFrame, patch: Patch, listings: DataFrame
) -> DataFrame:
    candidate_offers = (
        prefilter_by_key(offers, "property_id", listings)
        if is_large(offers)
        else offers
    )
    return offers_on(patch.apply(candidate_offers), listings)


def changed_offer_measures(
    report: DataFrame, offers: DataFrame, patch: Patch
) -> DataFrame:
    """Return the report rows changed by an offer patch, with their ``old_best_offer`` and ``old_offer_count``.

    A maximum is not an invertible aggregate, so the measures are recomputed, but only for the affected listings.
    """
    affected_ids = materialize(_listings_of_changed_offers(offers, patch).distinct())
    old_report = report.join(affected_ids, "id", "left_semi").withColumnsRenamed(
        {"best_offer": "old_best_offer", "offer_count": "old_offer_count"}
    )
    return with_offer_measures(
        old_report, _patched_offers_for_listings(offers, patch, affected_ids)
    ).where(
        (col("best_offer") != col("old_best_offer"))
        | (col("offer_count") != col("old_offer_count"))
    )


def build_report_patch(tables: Tables, listings: Patch, offers: Patch) -> Patch:
    """Build the incremental update to the report of ``tables`` from the listing and offer patches."""
    affected_ids = _listings_of_changed_offers(tables.offers, offers).union(
        listings.upserts.select("id")
    )
    affected_ids = materialize(affected_ids.distinct())
    affected_listings = read_by_ids(
        listings.apply(tables.listings), affected_ids, tables.listings.columns
    )
    report_rows = property_report(
        affected_listings,
        _patched_offers_for_listings(tables.offers, offers, affected_ids),
    )
    return Patch(upserts=materialize(report_rows), deletes=listings.deletes)


def build_version_history(
    table: DataFrame, log: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with ``version``, ``valid_from``, ``valid_to`` and ``is_current``.

    The stored row comes first, followed by changes in ``change_id`` order regardless of timestamp. A version is valid
    until one of ``tracked_columns`` changes or the row is deleted.
    """
    values = struct(*tracked_columns)
    changes = materialize(
        log.dropDuplicates(["change_id"]).select(
            "id",
            "change_id",
            col("changed_at").alias("time"),
            when(~_is_delete(), values).alias("values"),
        )
    )
    stored = table.select("id", col("write_date").alias("time"), values.alias("values"))
    changed_ids = changes.select("id").distinct()
    # Most rows never change and have a single version, so skip sorting them.
    unchanged = stored.join(changed_ids, "id", "left_anti").withColumns(
        {"version": lit(1), "valid_from": col("time")}
    )
    entries = union_all(
        materialize(stored.join(changed_ids, "id", "left_semi")), changes
    )
    return (
        union_all(_build_versions(entries), unchanged)
        .select("id", col("version").cast("int"), "values.*", "valid_from", "valid_to")
        .withColumn("is_current", col("valid_to").isNull())
    )


def _build_versions(entries: DataFrame) -> DataFrame:
    """Collapse entries into versions. Stored rows have a null ``change_id``, and deletes have null ``values``."""
    timestamp = col("time")
    is_change = col("change_id").isNotNull().cast("int")
    window = SlicedWindow(entries, ["id"], [is_change, coalesce("change_id", lit(0))])
    entries = window.running(entries, previous=running_last(struct("values")).before())
    is_deleted = col("values").isNull()
    boundaries = entries.where(
        is_deleted | ~col("values").eqNullSafe(col("previous.values"))
    )
    boundaries = window.running(boundaries, number=total((~is_deleted).cast("int")))

    # A delete can only close the preceding version; any other boundary opens a version and may close the previous one.
    affected_versions = when(is_deleted, array("number")).otherwise(
        array("number", col("number") - 1)
    )
    is_version_start = ~is_deleted & (col("version") == col("number"))
    return (
        boundaries.withColumn("version", explode(affected_versions))
        .where(col("version") > 0)
        .groupBy("id", "version")
        .agg(
            first(when(is_version_start, col("values")), ignorenulls=True).alias(
                "values"
            ),
            F.max(when(is_version_start, timestamp)).alias("valid_from"),
            min_by(timestamp, when(~is_version_start, col("change_id"))).alias(
                "valid_to"
            ),
        )
    )
