"""Streams must end at the batch answer, however their rows are cut up, repeated or interrupted."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from shutil import copytree
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from deedflow import Clock, load_tables
from deedflow.sources.snapshots import Snapshot
from deedflow.streaming import jobs, jobs_sql
from deedflow.streaming.follow import Pace
from tests import samples
from tests.support import (
    assert_matches_sql,
    read_extract,
    run_cases_concurrently,
    collect_tuples,
    write_extract,
    write_table,
)

SOURCE_TABLES_BY_JOB = {
    jobs.stream_offer_intake: ["commands"],
    jobs.stream_sale_winners: ["commands"],
    jobs.stream_offer_expiry: ["offer_changes"],
    jobs.daily_expiry_sweeps: ["offer_changes"],
    jobs.merge_listing_changes: ["listing_changes"],
    jobs.stream_report: ["listing_changes", "offer_changes"],
    jobs.stream_dashboard_kpis: ["listing_changes"],
    jobs.stream_invoice_revenue: ["invoices"],
    jobs.stream_offers_by_type: ["offers"],
}
FILE_BY_FILE = Pace(files_per_batch=1)


@pytest.fixture
def stops(monkeypatch) -> dict[str, bool]:
    """The output folders whose next batch is to be stopped, and whether that happens after it is published."""
    planned, publish = {}, Snapshot.publish

    def publish_or_stop(snapshot, changes, path, *arguments):
        after_publishing = planned.pop(path, None)
        published = (
            None
            if after_publishing is False
            else publish(snapshot, changes, path, *arguments)
        )
        if after_publishing is not None:
            raise InterruptedError("stopped by the test")
        return published

    monkeypatch.setattr(Snapshot, "publish", publish_or_stop)
    return planned


def test_a_stream_without_files_publishes_the_stored_state(spark, tmp_path):
    source = write_extract(tmp_path / "in", {"listings": samples.village()["listings"]})
    (tmp_path / "in" / "listing_changes.parquet").mkdir()
    assert collect_tuples(
        jobs.stream_dashboard_kpis(spark, source, tmp_path / "out")
    ) == [(6, 2, 2, 1401, 901)]

    deletion = samples.table("listing_changes", (1, "delete", samples.NOW, 2))
    write_table(
        tmp_path / "in" / "listing_changes.parquet" / "first.parquet",
        "listing_changes",
        deletion,
    )
    assert collect_tuples(
        jobs.stream_dashboard_kpis(spark, source, tmp_path / "out")
    ) == [(5, 2, 2, 901, 901)]


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_JOB)
def test_late_files_and_stops_change_nothing(
    request, spark, crowded_extract, large_tables, stops, tmp_path, job
):
    run_cases_concurrently(
        request,
        lambda job: _check_interrupted(
            spark, job, crowded_extract, stops, tmp_path / job.__name__
        ),
    )


def _check_interrupted(spark, job, crowded_extract, stops, tmp_path):
    tables = read_extract(crowded_extract)
    output = tmp_path / "out"
    logs = {
        name: random.Random(0).sample(tables[name], len(tables[name]))
        for name in SOURCE_TABLES_BY_JOB[job]
    }
    source = write_extract(
        tmp_path / "in",
        {name: rows for name, rows in tables.items() if name not in logs},
    )

    def deliver(part: int) -> None:
        for name, rows in logs.items():
            file = tmp_path / "in" / f"{name}.parquet" / f"part-{part}.parquet"
            write_table(file, name, rows[part::3])

    for part, after_publishing in enumerate([True, False]):
        deliver(part)
        stops[str(output)] = after_publishing
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, source, output, FILE_BY_FILE)
    deliver(2)
    assert_matches_sql(
        job(spark, source, output, FILE_BY_FILE),
        crowded_extract,
        getattr(jobs_sql, job.__name__.upper()),
    )
    assert Snapshot.open(spark, output).version == 3

    if job is jobs.stream_offer_intake:
        published = load_tables(spark, output)
        offer_ids = collect_tuples(published.offers, "id")
        assert (
            len(set(offer_ids))
            == len(offer_ids)
            == len(tables["offers"]) + published.applied_commands.count()
        )


def test_corrected_prices_leave_no_trace_and_a_new_month_starts_afresh(spark, tmp_path):
    listings = samples.village()["listings"]
    source = write_extract(tmp_path / "in", {"listings": listings})

    def figures_after(change_id: int, price: float, clock: Clock) -> tuple:
        change = listings[2] | {
            "change_id": change_id,
            "op": "update",
            "selling_price": price,
        }
        write_table(
            tmp_path / "in" / "listing_changes.parquet" / f"{change_id}.parquet",
            "listing_changes",
            [change],
        )
        return tuple(
            jobs.stream_dashboard_kpis(
                spark, source, tmp_path / "out", clock=clock
            ).first()
        )

    march = Clock(samples.NOW)
    april = Clock(samples.at("2024-04-02"))
    assert figures_after(1, 4e18, march)[-1] == 4 * 10**18
    assert figures_after(2, 901.0, march) == (6, 2, 2, 1401, 901)
    assert collect_tuples(
        jobs.stream_dashboard_kpis(spark, source, tmp_path / "out", clock=april)
    ) == [(6, 2, 0, 1401, 0)]
    assert figures_after(3, 1100.0, april) == (6, 2, 0, 1500, 0)


def test_a_running_stream_turns_the_month_without_new_rows(
    spark, village, tmp_path, monkeypatch
):
    def shown() -> list[tuple]:
        published = Snapshot.published(spark, tmp_path)
        return collect_tuples(published["kpis"]) if published else []

    monkeypatch.setattr("deedflow.clock.monotonic", lambda: 0)
    with ThreadPoolExecutor() as pool:
        run = pool.submit(
            jobs.stream_dashboard_kpis,
            spark,
            village,
            tmp_path,
            Pace(interval="1 second"),
        )
        deadline, seen = monotonic() + 120, []
        while len(seen) < 2 and not run.done() and monotonic() < deadline:
            seen += [figures for figures in shown() if figures not in seen]
            monkeypatch.setattr(
                "deedflow.clock.monotonic", lambda: 20 * 86_400 * bool(seen)
            )
            sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert (
        seen == [(6, 2, 2, 1401, 901), (6, 2, 0, 1401, 0)]
        and collect_tuples(run.result()) == seen[1:]
    )


def test_one_stream_follows_the_growing_output_of_another(
    spark, large_tables, tmp_path
):
    source = write_extract(
        tmp_path / "in",
        {name: rows for name, rows in samples.village().items() if rows},
    )
    for n in range(1, 4):
        offer = samples.command(n, "offer", "create", property_id=6, price=float(n))
        write_table(
            tmp_path / "in" / "commands.parquet" / f"{n}.parquet",
            "commands",
            [offer, offer],
        )
        jobs.stream_offer_intake(spark, source, tmp_path / "intake")
        daily = jobs.stream_offers_by_type(
            spark, str(tmp_path / "intake"), tmp_path / "daily"
        )
        assert collect_tuples(daily.where("day IS NOT NULL")) == [
            (samples.TODAY, "Apartment", n, n)
        ]
        assert sum(count for (count,) in collect_tuples(daily, "offer_count")) == 8 + n


def test_a_batch_writes_no_more_into_a_table_ten_times_as_large(spark, tmp_path):
    def bytes_of_second_batch(size: int) -> int:
        folder = tmp_path / str(size)
        changed = range(0, size, size // 1_000)
        listings = samples.table(
            "listings",
            *((n, f"House {n**3}", n * 1.1, None, "new") for n in range(size)),
        )
        offers = samples.table("offers", *((n, n, 1, n * 0.7) for n in range(size)))
        source = write_extract(folder / "in", {"listings": listings, "offers": offers})
        for part, ids in enumerate([[1], changed]):
            for log, rows in (("listing_changes", listings), ("offer_changes", offers)):
                entries = [
                    rows[n] | {"change_id": part * size + n, "op": "update"}
                    for n in ids
                ]
                write_table(
                    folder / "in" / f"{log}.parquet" / f"{part}.parquet", log, entries
                )
            assert jobs.stream_report(spark, source, folder / "out").count() == size
        return sum(
            file.stat().st_size
            for file in (folder / "out").glob("data/*02-*/*/*.parquet")
        )

    with ThreadPoolExecutor() as pool:
        small, large = pool.map(bytes_of_second_batch, [10_000, 100_000])
    assert 0 < large < 1.3 * small


def test_a_run_removes_its_own_files_once_no_kept_version_needs_them(spark, tmp_path):
    listings = samples.village()["listings"]
    source = write_extract(tmp_path / "in", {"listings": listings})

    def deliver(*parts: int) -> None:
        for n in parts:
            change = listings[0] | {"change_id": n, "op": "update", "bedrooms": n}
            write_table(
                tmp_path / "in" / "listing_changes.parquet" / f"{n}.parquet",
                "listing_changes",
                [change],
            )

    deliver(1)
    jobs.merge_listing_changes(spark, source, tmp_path / "out")
    [of_earlier_run] = (tmp_path / "out" / "data").iterdir()
    deliver(2, 3, 4, 5, 6)
    merged = jobs.merge_listing_changes(
        spark, source, tmp_path / "out", Pace(files_per_batch=1, keep_versions=1)
    )
    assert collect_tuples(merged, "id", "bedrooms") == [
        (1, 6),
        (2, 2),
        (3, 3),
        (4, 0),
        (5, 1),
        (6, 1),
    ]
    assert of_earlier_run.exists() and len(list(of_earlier_run.parent.iterdir())) <= 3


def test_a_file_with_an_old_date_still_counts(spark, tmp_path):
    tables = samples.village()
    source = write_extract(tmp_path / "in", {"listings": tables["listings"]})
    for invoice, modified in zip(tables["invoices"], [1_700_000_000, 1_000_000_000]):
        file = tmp_path / "in" / "invoices.parquet" / f"{invoice['id']}.parquet"
        write_table(file, "invoices", [invoice])
        os.utime(file, (modified, modified))
        assert (
            jobs.stream_invoice_revenue(spark, source, tmp_path / "out").count()
            == invoice["id"]
        )


def test_a_stream_does_not_resume_without_its_checkpoint(spark, village, tmp_path):
    jobs.stream_invoice_revenue(spark, village, tmp_path / "out")
    copytree(tmp_path / "out" / "manifests", tmp_path / "restored" / "manifests")
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        jobs.stream_invoice_revenue(spark, village, tmp_path / "restored")


def test_a_stream_with_an_interval_runs_until_it_is_stopped(spark, village, tmp_path):
    with ThreadPoolExecutor() as pool:
        run = pool.submit(
            jobs.stream_invoice_revenue,
            spark,
            village,
            tmp_path,
            Pace(interval="1 second"),
        )
        deadline = monotonic() + 120
        while (
            Snapshot.published(spark, tmp_path) is None
            and not run.done()
            and monotonic() < deadline
        ):
            sleep(0.2)
        was_running = not run.done()
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert collect_tuples(run.result()) == [("2024-02", 1, 1900), ("2024-03", 1, 901)]
    assert was_running
