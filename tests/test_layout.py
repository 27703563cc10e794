"""Bucketed snapshots return the same rows as plain extracts, with fewer shuffles and smaller scans."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_add, floor, lit, pmod, when

from deedflow import Clock, Patch, load_tables
from deedflow.catalog import JOBS
from deedflow.operators import changelog, search
from deedflow.plans import commands, lists, lists_sql, loading, reports, reports_sql
from deedflow.scaling import joins
from deedflow.sources import stored
from deedflow.sources.layout import Layout
from deedflow.sources.snapshots import Snapshot
from deedflow.sources.stored import StoredTable
from deedflow.streaming import jobs_sql
from tests import samples
from tests.support import (
    assert_matches_sql,
    final_plan,
    scan_metric,
    settings,
    run_cases_concurrently,
    collect_tuples,
    write_extract,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
STATEMENTS = {
    "property_report": reports_sql.PROPERTY_REPORT,
    "report_this_month": reports_sql.REPORT_THIS_MONTH,
    "report_pivot": reports_sql.REPORT_PIVOT,
    "property_offers": lists_sql.PROPERTY_OFFERS,
    "competing_offers": lists_sql.COMPETING_OFFERS,
    "overdue_offers": lists_sql.OVERDUE_OFFERS,
    "read_by_ids": lists_sql.READ_BY_IDS,
    "stream_report": jobs_sql.STREAM_REPORT,
}


@pytest.fixture(scope="module")
def with_a_crowd(spark, crowded_extract, tmp_path_factory) -> str:
    """Write a snapshot of the skewed extract (one listing has a third of the offers) to a path that needs quoting."""
    snapshot_dir = str(tmp_path_factory.mktemp("crowd") / "it's [a] copy")
    loading.write_snapshot(spark, crowded_extract, snapshot_dir, buckets=3, crowd=40)
    return snapshot_dir


def make_offers(spark, settled: int, pending: int = 0):
    """Generate offers with ids uncorrelated with their listings and deadlines spread over 90 days around today."""
    n = col("id")
    return spark.range(-pending, settled).select(
        pmod(n * 7_919, lit(1_000_003)).alias("id"),
        floor(n / 4).alias("property_id"),
        lit(1).cast("bigint").alias("partner_id"),
        (n * 1.5).alias("price"),
        when(n >= 0, "refused").alias("status"),
        lit(7).alias("validity"),
        date_add(lit(date(2024, 2, 1)), pmod(n, lit(90)).cast("int")).alias("deadline"),
        *(
            lit(None).cast("timestamp_ntz").alias(name)
            for name in ("create_date", "write_date")
        ),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_snapshot_results_match_extract(
    request, spark, crowded_extract, with_a_crowd, large_tables, name
):
    def check(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, with_a_crowd), crowded_extract, STATEMENTS[name]
        )

    run_cases_concurrently(request, check)


def test_hot_key_is_excluded_from_buckets(spark, with_a_crowd):
    tables = load_tables(spark, with_a_crowd)
    assert tables.layout("offers").crowded == (2,)
    assert (
        tables.bucketed("offers").count()
        == tables.offers.where("property_id <> 2").count()
        < tables.offers.count()
    )


def test_bucketing_avoids_shuffles_before_and_after_updates(
    spark, crowded_extract, large_tables, tmp_path
):
    source = str(tmp_path / "copy")
    loading.write_snapshot(spark, crowded_extract, source, buckets=4)
    for job in (
        commands.create_offers,
        commands.cancel_properties,
        commands.expire_offers,
    ):
        job(spark, source, source := str(tmp_path / job.__name__))
    tables = load_tables(spark, source)
    for name in ("listings", "offers"):
        tables[name].write.parquet(str(tmp_path / "plain" / f"{name}.parquet"))
    assert Snapshot.open(spark, source).stored["listings"].replaced

    with settings(spark, NO_BROADCAST_CONF):
        for name in ("property_report", "property_offers", "competing_offers"):
            assert "Exchange" in final_plan(JOBS[name](spark, crowded_extract))
            assert "Exchange" not in final_plan(
                JOBS[name](spark, str(tmp_path / "copy"))
            )
            assert "Exchange" not in final_plan(JOBS[name](spark, source))
            assert_matches_sql(
                JOBS[name](spark, source), str(tmp_path / "plain"), STATEMENTS[name]
            )


def test_key_lookups_skip_most_row_groups(spark, large_tables, tmp_path):
    offers = make_offers(spark, 800_000)
    layout = Layout("property_id", 8, rows_per_group=100)
    table = StoredTable.write(
        offers.select("id", "property_id", "price"), str(tmp_path), layout
    ).read(spark)
    ids_df = offers.where("property_id % 200 = 0 AND price % 6 = 0").select("id")
    result_df = search.read_by_ids(table, ids_df, ["price"])
    assert (
        collect_tuples(result_df, "id") == collect_tuples(ids_df)
        and ids_df.count() == 1_000
    )
    assert scan_metric(result_df, "numOutputRows") < 0.2 * 800_000

    # The stream runs two lookups: the previous listings of the changed offers, then all offers on those listings.
    patch = Patch(upserts=table.limit(0), deletes=ids_df.orderBy("id").limit(20))
    affected_df = changelog._listings_of_changed_offers(table, patch)
    assert scan_metric(affected_df, "numOutputRows") < 0.01 * 800_000
    remaining_df = changelog._patched_offers_for_listings(
        table, patch, spark.createDataFrame(affected_df.toArrow())
    )
    assert (
        scan_metric(remaining_df, "numOutputRows") < 0.01 * 800_000
        and remaining_df.count() == 60
    )


def test_small_file_has_small_bloom_filters(spark, tmp_path):
    StoredTable.write(make_offers(spark, 10), str(tmp_path), Layout("property_id", 1))
    assert sum(file.stat().st_size for file in tmp_path.rglob("part-*")) < 10_000


def test_expire_offers_io_is_independent_of_history_size(spark, tmp_path):
    def measure_expiry(num_settled: int) -> tuple[int, int, list]:
        extract, snapshot, output = (
            str(tmp_path / f"{step}-{num_settled}")
            for step in ("extract", "copy", "swept")
        )
        make_offers(spark, num_settled, pending=900).write.parquet(
            f"{extract}/offers.parquet"
        )
        write_extract(
            Path(extract),
            dict.fromkeys(["listings", "property_types", "partners", "invoices"], []),
        )
        loading.write_snapshot(spark, extract, snapshot, buckets=2)
        expected_df = commands.expire_offers(spark, snapshot, output).drop(
            "expired_now"
        )
        assert load_tables(spark, output).offers.exceptAll(expected_df).count() == 0
        assert load_tables(spark, output).offers.count() == num_settled + 900
        assert lists.overdue_offers(spark, output).count() == 0
        next_day = lists.overdue_offers(
            spark, output, Clock(samples.at("2024-03-16 03:00"))
        )
        bytes_written = sum(
            file.stat().st_size for file in Path(output).rglob("part-*")
        )
        return (
            scan_metric(lists.overdue_offers(spark, snapshot), "filesSize"),
            bytes_written,
            collect_tuples(next_day),
        )

    small_run = measure_expiry(5_000)
    large_run = measure_expiry(50_000)
    assert small_run == large_run and len(small_run[2]) == 10


def test_appends_are_compacted_in_tiers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "APPENDS_PER_TIER", 3)
    table = StoredTable.write(spark.range(-5, 0), str(tmp_path / "base"))
    for batch_id in range(28):
        patch = Patch(inserts=spark.range(batch_id, batch_id + 1, numPartitions=1))
        previous = table
        table = table.edited(spark, patch, str(tmp_path / str(batch_id)), as_delta=True)
        assert (
            len(table.paths) <= 1 + 2 * 3
            and StoredTable.from_json(table.to_json()) == table
        )
        if batch_id in (7, 8, 26):
            added = table.added_since(spark, previous)
            assert collect_tuples(added) == [(batch_id,)] and not any(
                "/base/" in file for file in added.inputFiles()
            )
    assert len(table.paths) == 3 and collect_tuples(table.read(spark)) == [
        (row_id,) for row_id in range(-5, 28)
    ]


@pytest.mark.parametrize("bounds", [{}, {"PUSHED_KEYS": 0}, {"BROADCAST_KEYS": 0}])
def test_key_prefilters_keep_all_matches_with_few_false_positives(
    spark, monkeypatch, bounds
):
    for name, value in bounds.items():
        monkeypatch.setattr(joins, name, value)
    expected_ids = [-(2**63), 2**63 - 1, *range(-999, 30_000, 13)]
    table = spark.range(-5_000, 60_000).union(
        spark.createDataFrame([(None,), *zip(expected_ids[:2])], "id bigint")
    )
    keys_df = spark.createDataFrame(
        [(None,), (10**9,), *zip(expected_ids + expected_ids[:9])], "key bigint"
    )
    actual_ids = {
        id_ for (id_,) in joins.prefilter_by_key(table, "id", keys_df).collect()
    }
    assert (
        actual_ids >= set(expected_ids)
        and len(actual_ids) - len(expected_ids) < 0.02 * 65_000
    )


def test_offers_are_prefiltered_before_aggregation_above_broadcast_limit(
    spark, extract, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    report_df = reports.report_this_month(spark, extract)
    assert_matches_sql(report_df, extract, reports_sql.REPORT_THIS_MONTH)
    pre_aggregation_plan = (
        final_plan(report_df).partition("partial_max(price")[2].partition("FileScan")[0]
    )
    assert "LeftSemi" in pre_aggregation_plan and "_words" in pre_aggregation_plan
