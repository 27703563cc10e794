import os
import runpy
import sys

import pytest

import corpus_pipeline
from deedflow import cli
from deedflow.llm import jobs, token_store
from deedflow.llm.documents import read_table
from deedflow.llm.mixing import Recipe
from deedflow.sources.scratch import materialize
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder"
)


def write_source(spark, folder, docs, labels, items) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@needs_vocabulary
def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, make_prose(n, 200), "en", "src0" if n % 8 else "src1") for n in range(40)
    ]
    # Synthetic low-quality documents, duplicates, and a document contaminated with a benchmark item.
    junk_rows = [
        (n, make_prose(n, 200).replace(" ", "### "), "en", "src0")
        for n in range(40, 60)
    ]
    duplicate_rows = [
        (60, clean_rows[1][1], "en", "src0"),
        (61, clean_rows[2][1].replace(" ", "\n"), "en", "src0"),
    ]
    contaminated_row = (
        62,
        f"{make_prose(62, 100)} {make_prose('item', 30)}",
        "en",
        "src0",
    )
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [
                *clean_rows,
                *junk_rows,
                *duplicate_rows,
                contaminated_row,
                *edge_case_rows(),
            ],
        )
    )
    labels = [(n, int(n < 40)) for n in range(10, 55)]
    source_dir = write_source(
        spark, tmp_path / "in", docs, labels, [(1, make_prose("item", 30))]
    )
    output_dir = tmp_path / "out"

    result = corpus_pipeline.run(spark, source_dir, output_dir)
    tables = [read_table(spark, output_dir, name) for name, _ in corpus_pipeline.STAGES]
    assert all(table.columns == docs.columns for table in tables[:-1])
    filtered, deduped, decontaminated, mixed, stored = (
        row_multiset(table, "doc_id") for table in tables
    )
    assert {n for n in range(63) if (n,) not in filtered} == set(range(40, 60))
    assert filtered - deduped == {
        (60,): 1,
        (61,): 1,
        (9002,): 1,
        (9003,): 1,
        (9004,): 1,
    }
    assert deduped - decontaminated == {(62,): 1}
    assert set(mixed) < set(decontaminated) and mixed[8,] == 2
    assert stored == mixed == row_multiset(result, "doc_id")
    assert (
        row_multiset(
            token_store.read_tokens(spark, output_dir / "token_store"), "doc_id"
        )
        == mixed
    )


@needs_vocabulary
def test_token_store_matches_host_budgets_and_is_ordered_by_epoch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "DEFAULT_RECIPE", Recipe(tokens=5_000))
    rows = [
        (n, make_prose(n, 1_000 if n % 2 else 36).replace("é", "e"), "en", f"host {n}")
        for n in range(50)
    ]
    mixed = materialize(
        corpus_pipeline.mix_sources(spark, make_documents_df(spark, rows), "")
    )
    corpus_pipeline.export_tokens(spark, mixed, "", str(tmp_path))
    stored = token_store.read_tokens(spark, tmp_path).select(
        "start", "n_tokens", "metadata.*"
    )
    assert row_multiset(stored.groupBy("source").sum("n_tokens")) == {
        (f"host {n}", 100): 1 for n in range(50)
    }
    assert [row.epoch for row in stored.orderBy("start").collect()] == [0] * 50 + [
        1
    ] * 25


@needs_vocabulary
def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_source(spark, tmp_path, make_documents_df(spark, []), [], [])
        ).collect()
        == []
    )


def test_cli_runs_job(spark, tmp_path, monkeypatch):
    source_dir = write_source(
        spark,
        tmp_path / "in",
        make_documents_df(spark, [(1, "same line"), (2, "same line")]),
        [],
        [],
    )
    options = [
        "--min-length",
        "4",
        "--min-documents",
        "2",
        "--save",
        str(tmp_path / "result.parquet"),
    ]
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(
        sys, "argv", ["deedflow.llm", "deduplicate_lines", source_dir, *options]
    )
    runpy.run_module("deedflow.llm", run_name="__main__")
    assert row_multiset(
        read_table(spark, tmp_path, "result"), "doc_id", "n_dropped"
    ) == {(1, 1): 1, (2, 0): 1}
