"""Tests for snapshot loading, publishing and recovery from interrupted runs."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, lit, rand

from deedflow import Clock, Patch, load_tables
from deedflow.model import ENTITY_TABLES
from deedflow.operators.report import property_report
from deedflow.operators.validation import InvalidExtractError
from deedflow.plans import commands, loading, merges, reports
from deedflow.sources import stored
from deedflow.sources.files import Folder
from deedflow.sources.scratch import materialize, scratch_scope, shared_folder
from deedflow.sources.snapshots import Snapshot
from deedflow.tables import EditSequence, ConditionalUpdate
from deedflow.workflow.commands import CommandsRejected
from tests import samples
from tests.samples import at, command
from tests.support import (
    assert_same_rows,
    read_extract,
    collect_rows,
    collect_tuples,
    write_extract,
    write_table,
)

ACCEPT_FIRST = command(1, "offer", "accept", offer_id=1)


def files_read(df) -> list[str]:
    return [file for (file,) in collect_tuples(df.select(input_file_name()).distinct())]


def test_every_row_is_loaded_or_quarantined(spark, crowded_extract, tmp_path):
    loading.load_snapshot(spark, crowded_extract, tmp_path)
    loaded = load_tables(spark, tmp_path)
    extracted = read_extract(crowded_extract)
    for name in ENTITY_TABLES:
        quarantined = (
            collect_rows(loaded[f"quarantined_{name}"].drop("reason"))
            if f"quarantined_{name}" in loaded
            else []
        )
        assert_same_rows(collect_rows(loaded[name]) + quarantined, extracted[name])
    assert (
        loading.load_snapshot(spark, str(tmp_path)).where("reason IS NOT NULL").count()
        == 0
    )


def test_fully_quarantined_table_loads_as_empty(spark, tmp_path):
    source = write_extract(tmp_path / "in", samples.village() | {"partners": []})
    loading.load_snapshot(spark, source, tmp_path / "out")
    loaded = load_tables(spark, tmp_path / "out")
    assert (loaded.offers.count(), loaded.quarantined_offers.count()) == (0, 8)
    assert (
        loading.load_snapshot(spark, str(tmp_path / "out"))
        .where("reason IS NOT NULL")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            lambda offers: offers.drop_columns("status"),
            "offers.status should be string but is missing",
        ),
        (
            lambda offers: offers.set_column(3, "price", offers["validity"]),
            "offers.price should be double but is int",
        ),
        (
            lambda offers: offers.set_column(3, "price", pa.nulls(8, pa.float64())),
            "offers.price is null",
        ),
        (
            lambda offers: offers.set_column(0, "id", pa.nulls(8, pa.int64())),
            "offers.id is null",
        ),
        (
            lambda offers: pa.concat_tables([offers, offers.slice(0, 1)]),
            "offers.id is repeated",
        ),
    ],
)
def test_invalid_extract_is_not_loaded(spark, tmp_path, damage, message):
    source = write_extract(tmp_path / "in", samples.village())
    pq.write_table(
        damage(pq.read_table(f"{source}/offers.parquet")), f"{source}/offers.parquet"
    )
    with pytest.raises(InvalidExtractError, match=message):
        loading.load_snapshot(spark, source, tmp_path / "out")
    assert Snapshot.published(spark, tmp_path / "out") is None


@pytest.mark.parametrize("job", [commands.accept_offers, commands.sales_day_close])
def test_interrupted_run_publishes_nothing_and_reruns_invoice_once(
    spark, tmp_path, monkeypatch, job
):
    source = write_extract(tmp_path / "in", samples.village(ACCEPT_FIRST))
    output = tmp_path / "out"

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "create_text", interrupt)
        job(spark, source, output)
    with pytest.raises(FileNotFoundError):
        load_tables(spark, output)

    assert collect_tuples(job(spark, source, output)) == collect_tuples(
        job(spark, source, output)
    )
    assert collect_tuples(load_tables(spark, output).invoices, "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_output_directory_cannot_be_reused_by_different_run(spark, village, tmp_path):
    commands.expire_offers(spark, village, tmp_path)
    with pytest.raises(FileExistsError):
        commands.expire_offers(spark, village, tmp_path, Clock(at("2024-03-16")))


def test_output_is_not_reused_when_strict_mode_or_queue_changes(spark, tmp_path):
    source = write_extract(
        tmp_path / "in",
        {name: rows for name, rows in samples.village().items() if rows},
    )
    write_table(
        tmp_path / "in/commands.parquet/1.parquet",
        "commands",
        [command(1, "offer", "refuse", offer_id=404)],
    )
    assert collect_tuples(
        commands.refuse_offers(spark, source, tmp_path / "out"), "reason"
    ) == [("not_found",)]
    with pytest.raises(FileExistsError, match="another run"):
        commands.refuse_offers(spark, source, tmp_path / "out", strict=True)
    write_table(
        tmp_path / "in/commands.parquet/2.parquet",
        "commands",
        [command(2, "offer", "refuse", offer_id=1)],
    )
    with pytest.raises(FileExistsError, match="has changed"):
        commands.refuse_offers(spark, source, tmp_path / "out")


@pytest.mark.parametrize(
    ("share", "deltas"), [(100, [1, 2, 3, 1, 2]), (0, [1, 0, 0, 1, 0])]
)
def test_deltas_are_merged_on_read_and_compacted(
    spark, village, tmp_path, monkeypatch, share, deltas
):
    def make_df(name, *ids):
        return spark.createDataFrame(
            [(n, name) for n in ids], "id bigint, name string"
        ).coalesce(1)

    monkeypatch.setattr(stored, "MAX_DELTAS", 3)
    monkeypatch.setattr(stored, "MAX_DELTA_SHARE", share)
    steps = [
        (Patch(upserts=make_df("a", 1, 3), deletes=make_df("", 2)), {1: "a", 3: "a"}),
        (Patch(upserts=make_df(None, 1), deletes=make_df("", 3)), {1: None}),
        (Patch(inserts=make_df("b", 2, 3)), {1: None, 2: "b", 3: "b"}),
        (Patch(deletes=make_df("", 1, 9)), {2: "b", 3: "b"}),
        (Patch(upserts=make_df("c", 3, 4)), {2: "b", 3: "c", 4: "c"}),
    ]
    table = initial_table = Snapshot.open(spark, village).stored["partners"]
    for step, (patch, expected) in enumerate(steps):
        table = table.edited(spark, patch, str(tmp_path / str(step)), as_delta=True)
        assert (
            collect_tuples(table.read(spark)) == sorted(expected.items())
            and len(table.deltas) == deltas[step]
        )
    assert collect_tuples(table.added_since(spark, initial_table)) == [
        (3, "c"),
        (4, "c"),
    ]


def test_chained_jobs_skip_already_processed_records(spark, tmp_path):
    queue = (
        ACCEPT_FIRST,
        command(2, "offer", "create", property_id=6, price=1.0),
        command(3, "offer", "create"),
    )
    source = write_extract(tmp_path / "0", samples.village(*queue))
    steps = [
        (commands.create_offers, 2),
        (commands.accept_offers, 1),
        (commands.create_offers, 0),
    ]
    for step, (job, expected_count) in enumerate(
        [*steps, (commands.issue_invoices, 2), (commands.issue_invoices, 0)], 1
    ):
        assert job(spark, source, tmp_path / str(step)).count() == expected_count
        source = str(tmp_path / str(step))
    assert collect_tuples(load_tables(spark, source).invoice_lines, "offer_id") == [
        (1,),
        (4,),
        (6,),
    ]


def test_next_command_batch_is_read_from_snapshot_directory(spark, tmp_path):
    first, second = (command(n, "offer", "refuse", offer_id=n) for n in (1, 2))
    commands.refuse_offers(
        spark, write_extract(tmp_path / "in", samples.village(first)), tmp_path / "out"
    )
    source = write_extract(tmp_path / "out", {"commands": [first, second]})
    assert collect_tuples(
        commands.refuse_offers(spark, source), "cmd_id", "reason"
    ) == [(2, None)]


def test_job_cannot_publish_to_its_source_directory(spark, village):
    with pytest.raises(ValueError, match="its own source"):
        commands.expire_offers(spark, village, f"{village}/")


def test_expire_offers_is_idempotent(spark, village, tmp_path):
    assert collect_tuples(
        commands.expire_offers(spark, village, tmp_path).where("expired_now"), "id"
    ) == [(2,)]
    assert (
        commands.expire_offers(spark, str(tmp_path)).where("expired_now").count() == 0
    )


def test_strict_batch_fails_atomically(spark, tmp_path):
    source = write_extract(
        tmp_path / "in",
        samples.village(ACCEPT_FIRST, command(2, "offer", "accept", offer_id=5)),
    )
    with pytest.raises(CommandsRejected, match="command 2 .*already_sold"):
        commands.accept_offers(spark, source, tmp_path / "out", strict=True)
    assert Snapshot.published(spark, tmp_path / "out") is None


@pytest.mark.parametrize("cmd_ids", [(5, 6), (-(2**63), 2**63 - 1)])
def test_new_listings_skip_ids_referenced_by_orphaned_offers(spark, tmp_path, cmd_ids):
    tables = samples.village(
        *(
            command(n, "property", "create", name="Hut", expected_price=1.0)
            for n in cmd_ids
        )
    )
    tables["offers"] += samples.table("offers", (9, 7, 1, 1.0))
    assert collect_tuples(
        commands.create_properties(spark, write_extract(tmp_path, tables)), "id"
    ) == [(8,), (9,)]


def test_expire_offers_rewrites_only_files_with_overdue_offers(
    spark, large_tables, tmp_path
):
    for offer in samples.village()["offers"]:
        write_table(
            tmp_path / "in" / "offers.parquet" / f"{offer['id']}.parquet",
            "offers",
            [offer],
        )
    result_df = commands.expire_offers(spark, str(tmp_path / "in"), tmp_path / "out")
    published_df = load_tables(spark, tmp_path / "out").offers
    assert collect_tuples(published_df) == collect_tuples(result_df.drop("expired_now"))
    assert sum("/in/" in file for file in files_read(published_df)) == 7


def test_patch_rewrites_only_affected_files(spark, large_tables, tmp_path):
    source = tmp_path / "odd [name] 100%"
    for part in range(20):
        partners = samples.table(
            "partners", *((part * 10 + n, "old") for n in range(10))
        )
        write_table(
            source / "partners.parquet" / f"part-{part}.parquet", "partners", partners
        )
    partners = spark.createDataFrame(
        [(5, "new"), (500, "new"), (600, "new"), (77, None)], "id bigint, name string"
    )
    patch = Patch(
        upserts=partners.where("id IN (5, 500)"),
        inserts=partners.where("id = 600"),
        deletes=partners.where("id = 77"),
    )
    Snapshot.open(spark, source).publish(
        {"partners": patch}, tmp_path / "out {1}", "test"
    )

    published_df = load_tables(spark, tmp_path / "out {1}").partners
    expected = {n: "old" for n in range(200) if n != 77} | dict.fromkeys(
        [5, 500, 600], "new"
    )
    assert collect_tuples(published_df) == sorted(expected.items())
    assert sum("/data/" not in file for file in files_read(published_df)) == 18


def test_manifest_file_count_is_bounded(spark, large_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_REPLACED_FILES", 3)
    for n in range(10):
        write_table(
            tmp_path / f"0/partners.parquet/{n}.parquet",
            "partners",
            samples.table("partners", (n, "old")),
        )
    remaining_ids = set(range(10))
    for step, (deleted_ids, path_count, replaced_count) in enumerate(
        [({0, 1}, 2, 2), ({1, 2}, 3, 3), ({3}, 1, 0)], 1
    ):
        patch = Patch(
            deletes=spark.createDataFrame([(n,) for n in deleted_ids], "id bigint")
        )
        Snapshot.open(spark, tmp_path / str(step - 1)).publish(
            {"partners": patch}, tmp_path / str(step), "test"
        )
        # Corrupt a replaced file to verify that readers never open it.
        (tmp_path / "0/partners.parquet/0.parquet").write_text("not Parquet")
        table, remaining_ids = (
            Snapshot.open(spark, tmp_path / str(step)).stored["partners"],
            remaining_ids - deleted_ids,
        )
        assert collect_tuples(table.read(spark)) == [
            (n, "old") for n in sorted(remaining_ids)
        ]
        assert (len(table.paths), len(table.replaced)) == (path_count, replaced_count)


def test_edits_apply_in_order_and_flag_affected_rows(spark):
    def make_df(label, *ids):
        return spark.createDataFrame([(n, label) for n in ids], "id int, label string")

    edits = EditSequence(
        Patch(inserts=make_df("first", 6, 7)),
        Patch(upserts=make_df("first", 1, 2), deletes=make_df("", 3, 4)),
        Patch(
            inserts=make_df("second", 3),
            updates=make_df(None, 1, 6, 99),
            deletes=make_df("", 2),
        ),
        ConditionalUpdate(
            (col("label") == "first") | (col("id") == 5), {"label": lit("swept")}
        ),
    )
    base_df = make_df("stored", *range(6))
    assert dict(collect_tuples(edits.apply(base_df))) == {
        0: "stored",
        1: None,
        3: "second",
        5: "swept",
        6: None,
        7: "swept",
    }
    assert collect_tuples(edits.flag(base_df, "hit").where("NOT hit"), "id") == [(0,)]


def test_written_snapshot_is_self_contained(spark, village, tmp_path):
    commands.expire_offers(spark, village, tmp_path / "swept")
    loading.write_snapshot(spark, str(tmp_path / "swept"), tmp_path / "compact")
    files = [
        file
        for df in Snapshot.open(spark, tmp_path / "compact").values()
        for file in df.inputFiles()
    ]
    assert files and all("/compact/" in file for file in files)


def test_incremental_report_refresh_matches_full_rebuild(
    spark, crowded_extract, tmp_path
):
    assert merges.refresh_report(spark, crowded_extract, tmp_path).count() > 0
    published = load_tables(spark, tmp_path)
    report_df = reports.property_report(spark, str(tmp_path))
    assert collect_tuples(report_df) == collect_tuples(
        property_report(published.listings, published.offers)
    )
    assert set(report_df.inputFiles()) == set(published.report.inputFiles())
    assert merges.refresh_report(spark, str(tmp_path)).count() == 0


def test_merge_offer_changes_is_idempotent(spark, crowded_extract, tmp_path):
    merged_df = merges.merge_offer_changes(spark, crowded_extract, tmp_path)
    assert collect_tuples(
        merges.merge_offer_changes(spark, str(tmp_path))
    ) == collect_tuples(merged_df)


def test_materialized_results_persist_in_shared_directory_until_scope_exits(spark):
    shared_dir = Path(shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    with scratch_scope(spark):
        df = materialize(spark.range(3).withColumn("noise", rand()))
        assert all(str(shared_dir) in file for file in df.inputFiles())
        assert collect_tuples(df) == collect_tuples(df.repartition(2))
    assert set(shared_dir.iterdir()) == initial_paths
