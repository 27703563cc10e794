"""The overhead of small streaming deltas on later jobs and micro-batches scales only with the affected rows."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from deedflow import Patch, load_tables
from deedflow.catalog import JOBS
from deedflow.operators import search
from deedflow.plans import commands, lists, loading
from deedflow.sources import stored
from deedflow.sources.snapshots import Snapshot
from deedflow.sources.stored import StoredTable
from deedflow.streaming import jobs, jobs_sql
from tests import samples
from tests.support import (
    assert_matches_sql,
    scan_metric,
    settings,
    count_shuffled_rows,
    run_cases_concurrently,
    collect_tuples,
    write_extract,
    write_table,
)
from tests.test_layout import NO_BROADCAST_CONF, STATEMENTS

BY_LISTING = (
    "property_report",
    "report_this_month",
    "property_offers",
    "competing_offers",
)


def change(change_id: int, op: str, **row) -> dict:
    return {"change_id": change_id, "op": op, "changed_at": samples.NOW, **row}


def offer(
    id_: int,
    listing_id: int,
    status: str | None = "refused",
    deadline: date | None = None,
) -> dict:
    return dict(
        id=id_,
        property_id=listing_id,
        partner_id=1,
        price=float(id_),
        status=status,
        deadline=deadline,
    )


def write_low_churn_market(folder: Path, num_listings: int) -> str:
    """Write an extract with four refused offers per listing (with unordered ids) and three overdue offers. Its
    changelogs accept one overdue offer, insert another, move an offer, delete one, and rename and delete a listing.
    """
    past_deadline = date(2024, 3, 1)
    defaults = {"name": "house", "expected_price": 9.0, "state": "new"}
    refused_offers = [
        offer(n * 7_919 % 1_000_003, n // 4) for n in range(4 * num_listings)
    ]
    tables = {
        "listings": [{"id": n, **defaults} for n in range(num_listings)],
        "offers": refused_offers
        + [offer(-n, n, None, past_deadline) for n in (1, 2, 3)],
        "listing_changes": [
            change(1, "update", id=7, **defaults | {"name": "villa"}),
            change(2, "delete", id=8),
        ],
        "offer_changes": [
            change(1, "update", **offer(0, 5)),
            change(2, "delete", id=16 * 7_919),
            change(3, "insert", **offer(-9, 1, None, past_deadline)),
            change(4, "update", **offer(-1, 1, "accepted", past_deadline)),
        ],
    }
    return write_extract(
        folder, tables | dict.fromkeys(["property_types", "partners", "invoices"], [])
    )


def build_layout_with_deltas(
    spark, extract: str, folder: Path, **layout_options
) -> str:
    """Write a bucketed snapshot, stream its changelogs into it, and publish it without the report table."""
    bucketed_dir, streamed_dir, output_dir = (
        str(folder / step) for step in ("laid-out", "streamed", "tables")
    )
    loading.write_snapshot(spark, extract, bucketed_dir, **layout_options)
    assert_matches_sql(
        jobs.stream_report(spark, bucketed_dir, streamed_dir),
        extract,
        jobs_sql.STREAM_REPORT,
    )
    snapshot = Snapshot.open(spark, streamed_dir)
    assert snapshot.stored["offers"].deltas and snapshot.stored["listings"].deltas
    snapshot.only(set(snapshot) - {"report"}).publish({}, output_dir, "the test")
    return output_dir


def export_extract(spark, source: str, folder: Path) -> str:
    for name in ("listings", "offers", "property_types"):
        load_tables(spark, source)[name].write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def streamed_crowd(spark, crowded_extract, tmp_path_factory) -> tuple[str, str]:
    folder = tmp_path_factory.mktemp("streamed")
    source = build_layout_with_deltas(
        spark, crowded_extract, folder, buckets=3, crowd=40
    )
    return source, export_extract(spark, source, folder / "plain")


@pytest.mark.parametrize("name", BY_LISTING)
def test_results_with_deltas_match_merged_tables(
    request, spark, streamed_crowd, large_tables, name
):
    source, merged = streamed_crowd
    assert load_tables(spark, source).bucketed("offers") is not None
    run_cases_concurrently(
        request,
        lambda name: assert_matches_sql(
            JOBS[name](spark, source), merged, STATEMENTS[name]
        ),
    )


def test_falls_back_to_unbucketed_read_when_deltas_exceed_limit(
    spark, streamed_crowd, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_ROWS_OVER_BUCKETS", 1)
    source, merged = streamed_crowd
    assert load_tables(spark, source).bucketed("offers") is None
    assert_matches_sql(
        JOBS["property_report"](spark, source), merged, STATEMENTS["property_report"]
    )


def test_only_changed_listings_are_shuffled(spark, tmp_path):
    source = build_layout_with_deltas(
        spark, write_low_churn_market(tmp_path / "extract", 2_000), tmp_path, buckets=4
    )
    merged = export_extract(spark, source, tmp_path / "plain")
    with settings(spark, NO_BROADCAST_CONF):
        assert count_shuffled_rows(JOBS["property_report"](spark, merged)) > 3_000
        for name in ("property_report", "property_offers", "competing_offers"):
            result_df = JOBS[name](spark, source)
            assert count_shuffled_rows(result_df) < 100
            assert_matches_sql(result_df, merged, STATEMENTS[name])


def test_expire_offers_io_with_deltas_is_independent_of_history_size(spark, tmp_path):
    def measure_expiry(num_listings: int) -> tuple[int, int]:
        folder = tmp_path / str(num_listings)
        source = build_layout_with_deltas(
            spark,
            write_low_churn_market(folder / "extract", num_listings),
            folder,
            buckets=2,
        )
        commands.expire_offers(spark, source, str(folder / "swept"))
        offers = load_tables(spark, str(folder / "swept")).offers
        statuses = collect_tuples(
            offers.where("NOT status <=> 'refused'"), "id", "status"
        )
        assert statuses == [
            (-9, "expired"),
            (-3, "expired"),
            (-2, "expired"),
            (-1, "accepted"),
        ]
        assert offers.count() == 4 * num_listings + 3
        bytes_written = sum(
            file.stat().st_size for file in (folder / "swept").rglob("part-*")
        )
        return (
            scan_metric(lists.overdue_offers(spark, source), "filesSize"),
            bytes_written,
        )

    assert measure_expiry(2_000) == measure_expiry(20_000)


def test_stream_over_plain_extract_writes_tables_with_row_group_skipping(
    spark, large_tables, monkeypatch, tmp_path
):
    monkeypatch.setattr(stored, "ROWS_PER_GROUP", 100)
    extract = write_low_churn_market(tmp_path / "extract", 10_000)
    output = str(tmp_path / "live")
    updates = [
        change(n, "update", **offer(n * 7_919 % 1_000_003, n // 4, None))
        for n in range(20_000)
    ]
    write_table(Path(extract, "offer_changes.parquet"), "offer_changes", updates)
    assert_matches_sql(
        jobs.stream_report(spark, extract, output), extract, jobs_sql.STREAM_REPORT
    )

    ids_df = spark.range(0, 20_000, 2_000).select(
        (col("id") * 7_919 % 1_000_003).alias("id")
    )
    assert (
        scan_metric(
            search.read_by_ids(load_tables(spark, extract).offers, ids_df, ["id"]),
            "numOutputRows",
        )
        > 39_000
    )
    for name in ("offers", "merged_offer_changes"):
        df = search.read_by_ids(load_tables(spark, output)[name], ids_df, ["id"])
        assert scan_metric(df, "numOutputRows") <= 1_200 and collect_tuples(
            df, "id"
        ) == collect_tuples(ids_df)


def test_compaction_bounds_directory_count_and_preserves_bloom_filters(
    spark, large_tables, monkeypatch, tmp_path
):
    def make_batch(index: int):
        return spark.range(50 * index, 50 * index + 50, 1, 1).select(
            (col("id") * 7_919 % 1_000_003).alias("id")
        )

    monkeypatch.setattr(stored, "ROWS_PER_GROUP", 100)
    table = StoredTable.write(make_batch(0), str(tmp_path / "0"), searched=True)
    for index in range(1, 201):
        table = table.edited(
            spark,
            Patch(inserts=make_batch(index)),
            str(tmp_path / str(index)),
            as_delta=True,
        )
        table = StoredTable.from_json(table.to_json())
        assert len(table.paths) <= 1 + 3 * (stored.APPENDS_PER_TIER - 1)
    assert (
        len(table.paths) == 5
        and table.read(spark).count()
        == table.read(spark).distinct().count()
        == 50 * 201
    )
    result_df = search.read_by_ids(table.read(spark), make_batch(77).limit(1), ["id"])
    # The scan reads one row group plus the materialized lookup keys.
    assert scan_metric(result_df, "numOutputRows") <= 100 + 1 and result_df.count() == 1
