"""Test change logs derived by diffing two extracts, and daily expiry sweeps over a change log."""

from datetime import date

from deedflow import Clock, load_tables
from deedflow.plans import merges
from deedflow.streaming import jobs
from tests import samples
from tests.samples import at
from tests.support import collect_tuples, write_extract, write_table


def test_merging_derived_log_reproduces_target_extract(
    spark, village, large_tables, tmp_path
):
    tables = samples.village()
    listings = tables["listings"]
    offers = tables["offers"]
    listings[0] |= {"name": "River Villa ", "garden": None}
    listings[1] |= {"write_date": at("2024-02-01 12:00:00.000001")}
    listings[3] |= {"property_type_id": 4}
    listings[4] |= {"property_type_id": None, "invoice_id": 2}
    offers[0] |= {"status": ""}
    offers[1] |= {"id": 20}
    offers[7] |= {"price": -0.0}
    target_dir = write_extract(tmp_path / "later", tables)
    log_dir = str(tmp_path / "log")
    merged_dir = str(tmp_path / "merged")

    assert collect_tuples(
        merges.derive_change_log(spark, village, target_dir, log_dir)
    ) == [
        ("listings", 1, "update", ["name", "garden"]),
        ("listings", 2, "update", ["write_date"]),
        ("listings", 4, "update", ["property_type_id"]),
        ("listings", 5, "update", ["property_type_id", "invoice_id"]),
        ("offers", 1, "update", ["status"]),
        ("offers", 2, "delete", []),
        ("offers", 20, "insert", []),
    ]
    deletes_df = (
        load_tables(spark, log_dir)
        .offer_changes.where("op = 'delete'")
        .drop("change_id")
    )
    assert collect_tuples(deletes_df) == [("delete", samples.NOW, 2, *[None] * 8)]
    merges.merge_change_logs(spark, log_dir, merged_dir)
    for name in ("listings", "offers"):
        assert collect_tuples(load_tables(spark, merged_dir)[name]) == collect_tuples(
            load_tables(spark, target_dir)[name]
        )

    # The reverse log is derived at the same clock time, but must still supersede the changes already merged.
    merges.derive_change_log(spark, merged_dir, village, str(tmp_path / "back"))
    restored_df = jobs.merge_listing_changes(spark, str(tmp_path / "back"))
    assert collect_tuples(restored_df) == collect_tuples(
        load_tables(spark, village).listings
    )


def test_derive_change_log_handles_identical_and_empty_extracts(
    spark, village, tmp_path
):
    empty_dir = write_extract(tmp_path, {"listings": [], "offers": []})
    assert merges.derive_change_log(spark, village, village).count() == 0
    assert collect_tuples(
        merges.derive_change_log(spark, empty_dir, village).groupBy("op").count()
    ) == [("insert", 14)]


def test_expiry_sweeps_cover_days_without_changes_and_apply_late_changes(
    spark, tmp_path
):
    offers = samples.village()["offers"]
    log_dir = tmp_path / "in" / "offer_changes.parquet"
    source = write_extract(tmp_path / "in", {"offers": offers})
    log_dir.mkdir()

    def run_sweeps(now: str, *changes: tuple[int, str, dict]) -> list[tuple]:
        rows = [
            {"change_id": id_, "op": "update", "changed_at": at(time)} | row
            for id_, time, row in changes
        ]
        if rows:
            write_table(
                log_dir / f"{len(list(log_dir.iterdir()))}.parquet",
                "offer_changes",
                rows,
            )
        expired_df = jobs.daily_expiry_sweeps(
            spark, source, str(tmp_path / "out"), clock=Clock(at(now))
        )
        return [
            (day.day, id_, change_id)
            for day, id_, change_id in collect_tuples(
                expired_df, "sweep_day", "id", "change_id"
            )
        ]

    assert run_sweeps("2024-03-15 16:59") == [(15, 2, None)]
    assert run_sweeps("2024-03-22 03:00") == [
        (15, 2, None),
        (16, 1, None),
        (21, 8, None),
    ]

    # Offer 1 is extended just before its sweep, offer 8 is deleted exactly at its sweep, and offer 2 is reopened.
    extended = (
        1,
        "2024-03-15 16:59:59.999999",
        offers[0] | {"deadline": date(2024, 3, 24)},
    )
    deleted = (2, "2024-03-20 17:00", {"id": 8, "op": "delete"})
    reopened = (4, "2024-03-17 03:00", offers[1])
    assert run_sweeps("2024-03-16 03:00", extended, deleted, reopened) == [
        (15, 2, None),
        (18, 2, 4),
        (21, 8, None),
    ]

    # A change with a lower change_id but a later timestamp is ignored, and a duplicate change is a no-op.
    superseded = (3, "2024-03-19 03:00", offers[1])
    assert run_sweeps("2024-03-24 17:00", superseded, reopened) == [
        (15, 2, None),
        (18, 2, 4),
        (21, 8, None),
        (25, 1, 1),
    ]
