"""New ids must be unique, unused and deterministic, even when the maximum bigint id is already in use."""

import pytest
from pyspark.sql.functions import array, col, explode

from deedflow import load_tables
from deedflow.model import ID_COLUMNS
from deedflow.plans import commands as jobs
from deedflow.streaming.jobs import stream_offer_intake
from deedflow.workflow import commands
from tests import samples
from tests.samples import STRANGER, command, table
from tests.support import (
    read_extract,
    run_cases_concurrently,
    collect_tuples,
    write_extract,
)

MAX_ID = 2**63 - 1
ID_ASSIGNING_JOBS = [
    *(
        jobs.create_properties,
        jobs.duplicate_properties,
        jobs.create_offers,
        jobs.duplicate_offers,
    ),
    *(
        jobs.duplicate_records,
        jobs.maintain_types,
        jobs.accept_offers,
        jobs.accept_requests_atomic,
    ),
    *(
        jobs.replay_sale_commands,
        jobs.issue_invoices,
        jobs.sales_day_close,
        jobs.apply_command_log,
    ),
    stream_offer_intake,
]


@pytest.fixture(scope="module")
def exhausted(tmp_path_factory) -> str:
    """Write an extract with MAX_ID as a primary key, a dangling foreign key and an unauthorized command's target."""
    tables = samples.village(
        command(1, "offer", "refuse", STRANGER, offer_id=MAX_ID),
        *(
            command(n, "property", "create", name="Hut", expected_price=1.0)
            for n in (2, 3)
        ),
        *(command(n, "offer", "create", property_id=4, price=1.0) for n in (4, 5)),
        command(6, "property", "copy", property_id=1),
        command(7, "offer", "copy", offer_id=7),
        command(8, "property_type", "create", name="Tent"),
        command(9, "offer", "accept", offer_id=1),
        command(MAX_ID, "offer", "accept", offer_id=8),
    )
    tables["property_types"] += table("property_types", (MAX_ID, "Last"))
    tables["offers"] += table("offers", (9, MAX_ID, 1, 1.0))
    tables["listings"][4]["invoice_id"] = MAX_ID
    return write_extract(tmp_path_factory.mktemp("exhausted"), tables)


@pytest.mark.parametrize("job", ID_ASSIGNING_JOBS)
def test_jobs_assign_unused_ids_when_max_id_is_taken(
    request, spark, exhausted, tmp_path, job
):
    def check(job) -> None:
        job(spark, exhausted, tmp_path / job.__name__)
        before = read_extract(exhausted)
        after = load_tables(spark, tmp_path / job.__name__)
        num_inserted = 0
        for name, id_columns in ID_COLUMNS.items():
            used_ids = {
                row[column]
                for table_name, column in id_columns
                for row in before.get(table_name, [])
            }
            ids = [row_id for (row_id,) in collect_tuples(after[name], "id")]
            assert len(set(ids) - used_ids - {None}) == len(ids) - len(before[name])
            num_inserted += len(ids) - len(before[name])
        assert num_inserted

    run_cases_concurrently(request, check)


def test_id_assignment_is_deterministic(spark, exhausted):
    assert collect_tuples(jobs.create_offers(spark, exhausted)) == collect_tuples(
        jobs.create_offers(spark, exhausted)
    )


def test_finds_free_ids_in_gaps_between_used_ids(spark):
    used_df = spark.range(2048).select(
        explode(array(*(col("id") * 2**52 + n for n in (1, 2, 4)))).alias("used")
    )
    assert collect_tuples(commands._find_free_ids(used_df, 3), "_rank", "_free") == [
        (1, 3),
        (2, 5),
        (3, 6),
    ]
