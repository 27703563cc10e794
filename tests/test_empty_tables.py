"""Every job must run on empty tables."""

import pytest

from deedflow.catalog import JOBS
from tests import samples
from tests.support import run_cases_concurrently, write_extract

# Expected row counts for jobs that always return a fixed number of rows.
FIXED_ROW_COUNTS = {
    "table_inventory": 5,
    "write_snapshot": 5,
    "register_views": 6,
    "export_csv": 5,
    "store_tables": 2,
    "merge_change_logs": 2,
    "dashboard_load": 17,
    "dashboard_kpis": 1,
    "kpi_counts": 1,
    "avg_selling_price": 1,
    "stream_dashboard_kpis": 1,
    "invoice_revenue": 12,
    "sales_revenue": 12,
    "monthly_revenue": 12,
}

# These jobs need more input than a single extract; their own tests cover empty tables.
JOBS_NEEDING_EXTRA_INPUT = (
    "import_csv_export",
    "derive_change_log",
    "install_report_view",
)


@pytest.fixture(scope="module")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("empty"), {name: [] for name in samples.village()}
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_NEEDING_EXTRA_INPUT]
)
def test_job_on_empty_tables(request, spark, empty_extract, name):
    def check(name: str) -> None:
        assert len(JOBS[name](spark, empty_extract).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )

    run_cases_concurrently(request, check)
