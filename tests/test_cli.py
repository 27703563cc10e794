from datetime import UTC, date, datetime, timedelta

import pytest

from deedflow import cli, load_tables
from deedflow.catalog import JOBS
from deedflow.streaming.follow import Pace
from tests.support import collect_tuples


def parse_job_arguments(command_line: str) -> dict:
    return cli.job_arguments(cli.build_parser().parse_args(command_line.split()))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_parameters_map_to_cli_options():
    assert parse_job_arguments("filter_by_type in --type-ids 1 2 --texts") == {
        "type_ids": [1, 2],
        "texts": [],
    }
    assert parse_job_arguments("visible_rows in --user-id 7")["user_id"] == 7
    assert parse_job_arguments("stream_report in --output out --files-per-batch 5")[
        "pace"
    ] == Pace(None, 5)
    assert (
        parse_job_arguments("accept_offers in --output out --strict")["strict"] is True
    )


def test_clock_defaults_to_current_time_unless_overridden():
    assert abs(
        parse_job_arguments("dashboard_load in")["clock"].now.replace(tzinfo=UTC)
        - datetime.now(UTC)
    ) < timedelta(minutes=1)
    clock = parse_job_arguments(
        "dashboard_load in --now 2024-04-01T01:00+02:00 --zone Europe/Berlin"
    )["clock"]
    assert (clock.now, clock.today) == (datetime(2024, 3, 31, 23), date(2024, 4, 1))
    assert clock.month_start == datetime(2024, 3, 31, 22)


def test_publishing_jobs_require_output_option():
    with pytest.raises(SystemExit):
        parse_job_arguments("expire_offers in")


def test_expire_offers_runs_from_cli(spark, village, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "expire_offers",
            village,
            "--output",
            f"{tmp_path}/out",
            "--now",
            "2024-03-15T17:00",
            "--save",
            f"{tmp_path}/rows",
        ]
    )
    assert collect_tuples(
        load_tables(spark, tmp_path / "out").offers.where("status = 'expired'"), "id"
    ) == [(1,), (2,), (3,)]
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 8
