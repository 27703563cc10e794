"""Prefiltering keeps rows unaffected by a join out of its shuffle without changing the results."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from deedflow import load_tables
from deedflow.operators.access import AccessPolicy
from deedflow.plans import commands as jobs
from deedflow.scaling.joins import lookup, sparse_lookup
from deedflow.sources.scratch import materialize
from deedflow.sources.stored import StoredTable
from deedflow.tables import EditSequence, Patch, ConditionalUpdate
from tests import samples
from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    count_shuffled_rows,
    run_cases_concurrently,
    collect_tuples,
    write_extract,
)
from tests.test_commands_one_by_one import check_job, check_transactions

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

pytestmark = pytest.mark.usefixtures("sieved_tables")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_regular_lookup(spark, how):
    df = materialize(
        spark.range(5_000).withColumn("key", nullif(col("id") % 2_000, lit(7)))
    )
    table = spark.createDataFrame(
        [(3, "a"), (3, "b"), (1_999, "c"), (None, "d"), (-1, "e")],
        "key int, value string",
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = sparse_lookup(df, table, "key", how)
        assert count_shuffled_rows(joined_df) < 250
        assert collect_tuples(joined_df) == collect_tuples(
            lookup(df, table, "key", how)
        )


@pytest.mark.parametrize("by_file", [False, True])
def test_edit_shuffles_only_candidate_rows(
    request, spark, tmp_path, monkeypatch, by_file
):
    if by_file:
        request.getfixturevalue("large_tables")
    table = StoredTable.write(
        spark.range(5_000).withColumn("size", col("id")), str(tmp_path / "before")
    )
    edit = EditSequence(
        EditSequence(
            Patch(
                updates=spark.range(10).withColumn("size", lit(4_000)),
                deletes=spark.range(20, 30),
            )
        ),
        Patch(upserts=spark.range(4_995, 5_005).withColumn("size", lit(1))),
        ConditionalUpdate(col("size") == 4_000, {"size": lit(None)}),
    )
    shuffled_row_counts = []
    original_write = StoredTable.write

    def write_spy(_, df, *args):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_write(df, *args)

    monkeypatch.setattr(StoredTable, "write", write_spy)
    with settings(spark, NO_BROADCAST_CONF):
        edited_table = table.edited(
            spark, edit, str(tmp_path / "after"), as_delta=False
        )
    assert collect_tuples(edited_table.read(spark)) == collect_tuples(
        edit.apply(table.read(spark))
    )
    assert 0 < sum(shuffled_row_counts) < 500


def test_only_duplicate_and_rejected_commands_are_shuffled(spark, tmp_path):
    queue = [samples.command(n, "offer", "accept", offer_id=1) for n in range(3_000)]
    queue += [*queue[:5], samples.command(-1, "offer", "accept", user_id=samples.BUYER)]
    queue += [
        samples.command(-2, "offer", None),
        samples.command(-3, "offer", "create", user_id=None),
    ]
    tables = load_tables(spark, write_extract(tmp_path, samples.village(*queue)))
    with settings(spark, NO_BROADCAST_CONF):
        result_df = AccessPolicy(tables).authorize_queue(tables.commands)
        assert count_shuffled_rows(result_df) < 1_000
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(AccessPolicy(tables).authorize(tables.commands)),
    )


@pytest.mark.parametrize("whole_requests", [False, True])
def test_mixed_command_queue_with_prefiltering(
    request, spark, tmp_path, whole_requests
):
    def check(whole_requests: bool) -> None:
        folder = tmp_path / str(whole_requests)
        source = write_extract(
            folder / "in", samples.make_dense_market(seed=3, commands=150)
        )
        if whole_requests:
            check_transactions(spark, source, folder / "out")
        else:
            check_job(spark, jobs.apply_command_log, source, folder / "out")

    run_cases_concurrently(request, check)
