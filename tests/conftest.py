import os
from pathlib import Path

import pytest

from deedflow.scaling import joins
from deedflow.session import build_session
from tests import samples
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[8]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "ERROR",
        # Use a DST zone far from the business time zone to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("deedflow-tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def large_tables(monkeypatch) -> None:
    """Treat every table as large: joins are pre-filtered and salted, and edits rewrite only the affected files."""
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "TINY_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "SAMPLES_PER_SALT", 4)


@pytest.fixture
def sieved_tables(monkeypatch) -> None:
    """Make unmatched rows bypass joins regardless of table size."""
    monkeypatch.setattr(joins, "SIEVED_TABLE_BYTES", 0)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample extracts")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extract(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def crowded_extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("crowded"), samples.make_dense_market(seed=1)
    )


@pytest.fixture(scope="session")
def village(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("village"), samples.village())
