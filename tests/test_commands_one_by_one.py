"""Each command job's verdicts and published tables must match a reference model that applies commands sequentially."""

from collections import defaultdict

import pytest

from deedflow import load_tables
from deedflow.plans import commands as jobs
from tests import samples
from tests.one_by_one import FIELDS, Market, distinct_commands
from tests.samples import NOW, command, table
from tests.support import (
    assert_same_rows,
    read_extract,
    collect_rows,
    settings,
    run_cases_concurrently,
    write_extract,
)

ACCEPT = ("offer", "accept")
KINDS = {
    jobs.create_properties: [("property", "create")],
    jobs.duplicate_properties: [("property", "copy")],
    jobs.update_properties: [("property", "write")],
    jobs.mark_sold: [("property", "sell")],
    jobs.cancel_properties: [("property", "cancel")],
    jobs.delete_properties: [("property", "unlink")],
    jobs.maintain_types: [
        ("property_type", verb) for verb in ("create", "write", "unlink")
    ],
    jobs.create_offers: [("offer", "create")],
    jobs.duplicate_offers: [("offer", "copy")],
    jobs.duplicate_records: [("offer", "copy"), ("property", "copy")],
    jobs.update_offers: [("offer", "write")],
    jobs.refuse_offers: [("offer", "refuse")],
    jobs.delete_offers: [("offer", "unlink")],
    jobs.accept_offers: [ACCEPT],
    jobs.replay_sale_commands: [ACCEPT, ("property", "sell"), ("property", "cancel")],
    jobs.apply_command_log: None,
}

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _select_fields(record: dict | None, fields) -> dict:
    return {field: record[field] if record else None for field in fields}


def _expected_details(
    job, market: Market, cmd: dict, reason: str | None, untyped_before: int
) -> dict:
    """Return the expected job-specific result columns, based on the state immediately after a command."""
    if job is jobs.update_properties:
        return _select_fields(
            None if reason else market.listings[cmd["property_id"]],
            [*FIELDS["property"], "write_date"],
        )
    if job is jobs.update_offers:
        return _select_fields(
            None if reason else market.offers[cmd["offer_id"]], FIELDS["offer"]
        )
    if job is jobs.replay_sale_commands:
        target = (
            market.offers.get(cmd["offer_id"], {}) if cmd["verb"] == "accept" else cmd
        )
        listing = market.listings.get(target.get("property_id"))
        return {"property_id": target.get("property_id")} | _select_fields(
            listing, ["state", "selling_price"]
        )
    if job is jobs.maintain_types:
        type_id = (
            market.new_ids[cmd["cmd_id"]]
            if cmd["verb"] == "create"
            else cmd["property_type_id"]
        )
        cleared_count = _count_untyped_listings(market) - untyped_before
        return _select_fields(
            None if reason else market.types.get(type_id), ["name"]
        ) | {"listings_cleared": cleared_count}
    return {}


def _count_untyped_listings(market: Market) -> int:
    return sum(
        listing["property_type_id"] is None for listing in market.listings.values()
    )


def _build_reference_market(source: str, published) -> Market:
    id_columns = ("invoice_id", "new_id", "record_id", "id")
    new_ids = {
        row["cmd_id"]: next(
            (row[c] for c in id_columns if row.get(c) is not None), None
        )
        for row in collect_rows(published.verdicts)
    }
    return Market(read_extract(source), new_ids)


def _assert_published(
    published, market: Market, reasons: dict[int, str | None]
) -> None:
    for name, rows in market.rows.items():
        assert_same_rows(
            collect_rows(published[name]) if name in published else [], rows.values()
        )
    journal = [
        (row["cmd_id"], row.get("reason"))
        for row in collect_rows(published.applied_commands)
        + collect_rows(published.rejected_commands)
    ]
    assert sorted(journal) == sorted(reasons.items())


def check_job(spark, job, source: str, output) -> None:
    actual = collect_rows(job(spark, source, str(output)))
    published = load_tables(spark, output)
    market = _build_reference_market(source, published)
    reasons = {}
    expected = []
    for cmd in distinct_commands(market.source, KINDS[job]):
        untyped_before = (
            _count_untyped_listings(market) if job is jobs.maintain_types else 0
        )
        reason = reasons[cmd["cmd_id"]] = market.apply(cmd)
        expected.append(
            {"cmd_id": cmd["cmd_id"], "reason": reason}
            | _expected_details(job, market, cmd, reason, untyped_before)
        )
    if expected and "cmd_id" in actual[0]:
        assert_same_rows(
            [{column: row[column] for column in expected[0]} for row in actual],
            expected,
        )
    _assert_published(published, market, reasons)


def _group_by_request(commands: list[dict]) -> dict[int, list[dict]]:
    requests = defaultdict(list)
    for cmd in commands:
        requests[cmd["request_id"]].append(cmd)
    return requests


def check_transactions(spark, source: str, output) -> dict[int, str | None]:
    actual = collect_rows(jobs.apply_requests_atomic(spark, source, str(output)))
    published = load_tables(spark, output)
    market = _build_reference_market(source, published)
    reasons = {}
    expected = []
    # Use placeholder IDs for rows created by a failed request, since they only exist until the rollback.
    market.new_ids = {
        cmd_id: new_id or 2**64 + cmd_id for cmd_id, new_id in market.new_ids.items()
    }
    for request_id, request in _group_by_request(
        distinct_commands(market.source)
    ).items():
        failed_cmd_id, reason = market.apply_transaction(request)
        reasons |= {cmd["cmd_id"]: reason for cmd in request}
        summary = {
            "request_id": request_id,
            "command_count": len(request),
            "committed": reason is None,
        }
        expected.append(summary | {"failed_cmd_id": failed_cmd_id, "reason": reason})
    assert_same_rows(actual, expected)
    _assert_published(published, market, reasons)
    return {request["request_id"]: request["reason"] for request in expected}


def check_requests(spark, source: str, output) -> list[dict]:
    actual = collect_rows(jobs.accept_requests_atomic(spark, source, str(output)))
    published = load_tables(spark, output)
    market = _build_reference_market(source, published)
    reasons = {}
    expected = []
    for request_id, request in _group_by_request(
        distinct_commands(market.source, [ACCEPT])
    ).items():
        failed_cmd_id, reason = market.apply_request(request)
        reasons |= {cmd["cmd_id"]: reason for cmd in request}
        amount = (
            0.0
            if reason
            else sum(market.offers[cmd["offer_id"]]["price"] for cmd in request)
        )
        summary = {
            "request_id": request_id,
            "command_count": len(request),
            "committed": reason is None,
        }
        expected.append(
            summary
            | {"failed_cmd_id": failed_cmd_id, "reason": reason, "amount": amount}
        )
    assert_same_rows(actual, expected)
    _assert_published(published, market, reasons)
    return expected


def _make_job_check(spark, source: str, tmp_path):
    return lambda job: check_job(spark, job, source, tmp_path / job.__name__)


@pytest.mark.parametrize("job", KINDS)
def test_job_matches_reference_on_extract(request, spark, extract, tmp_path, job):
    run_cases_concurrently(request, _make_job_check(spark, extract, tmp_path))


@pytest.mark.parametrize("job", KINDS)
def test_job_matches_reference_under_contention_on_large_tables(
    request, spark, crowded_extract, large_tables, tmp_path, job
):
    run_cases_concurrently(request, _make_job_check(spark, crowded_extract, tmp_path))


def test_sale_affects_other_listings_through_offers(spark, tmp_path):
    """The first sale refuses offer 2, so its buyer cannot reassign it and accepting it targets the sold listing."""
    reassign_args = {"set_cols": ["property_id"], "user_id": samples.BUYER}
    queue = [
        command(1, *ACCEPT, offer_id=1),
        command(2, "offer", "write", offer_id=2, property_id=6, **reassign_args),
        command(3, *ACCEPT, offer_id=2),
        command(4, "offer", "write", offer_id=8, property_id=4, **reassign_args),
        command(5, "offer", "create", property_id=4, price=1.0),
        command(6, *ACCEPT, offer_id=8),
        command(
            7,
            "property",
            "write",
            property_id=4,
            set_cols=["state", "name"],
            state="new",
            name="Hill",
        ),
        command(8, "offer", "copy", offer_id=8),
        command(9, "property", "unlink", property_id=1),
        command(
            10, "offer", "write", offer_id=3, property_id=6, set_cols=["property_id"]
        ),
        command(11, "property", "copy", property_id=6),
        command(12, "property_type", "unlink", property_type_id=2),
    ]
    check_job(
        spark,
        jobs.apply_command_log,
        write_extract(tmp_path / "in", samples.village(*queue)),
        tmp_path / "out",
    )
    rejected = {
        row["cmd_id"]: row["reason"]
        for row in collect_rows(load_tables(spark, tmp_path / "out").rejected_commands)
    }
    assert rejected == {2: "offer_decided", 3: "already_sold", 10: "not_found"}


def _make_accept_scenario(num_listings: int, requests: list[list[int]]) -> dict:
    """Build open listings with one acceptable offer each, and requests that accept the offers on the given listings."""
    targets = [
        (request_id, listing_id)
        for request_id, request in enumerate(requests)
        for listing_id in request
    ]
    queue = [
        command(cmd_id, *ACCEPT, offer_id=listing_id, request_id=request_id)
        for cmd_id, (request_id, listing_id) in enumerate(targets)
    ]
    return samples.village(*queue) | {
        "listings": table(
            "listings",
            *(
                (n, "House", 10.0, None, "new", 1, 2, False, None, NOW)
                for n in range(num_listings)
            )
        ),
        "offers": table("offers", *((n, n, 1, 10.0) for n in range(num_listings))),
    }


def test_accept_requests_match_reference_on_extract(spark, extract, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        check_requests(spark, extract, tmp_path)


def test_accept_requests_match_reference_under_contention(
    spark, crowded_extract, tmp_path
):
    check_requests(spark, crowded_extract, tmp_path)


def _spy_on_row_counts(monkeypatch, module, name: str) -> list[int]:
    """Patch a function and return a list that records the row count of its first argument on each call."""
    row_counts, original = [], getattr(module, name)

    def spy(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, name, spy)
    return row_counts


def test_failed_command_rolls_back_entire_request(spark, tmp_path):
    buyer_edit_args = {"user_id": samples.BUYER, "set_cols": ["price"], "price": 1.0}
    queue = [
        command(1, "offer", "write", offer_id=1, request_id=1, **buyer_edit_args),
        command(2, "property", "unlink", property_id=1, request_id=2),
        command(3, *ACCEPT, offer_id=1, request_id=3),
        command(
            4,
            "offer",
            "write",
            offer_id=2,
            set_cols=["property_id"],
            property_id=6,
            request_id=4,
        ),
        command(5, "offer", "write", offer_id=2, request_id=5, **buyer_edit_args),
        command(6, "property_type", "unlink", property_type_id=2, request_id=6),
        command(
            7,
            "property",
            "write",
            property_id=2,
            set_cols=["expected_price"],
            expected_price=9e9,
            request_id=6,
        ),
        command(
            8,
            "property",
            "create",
            name="Flat",
            expected_price=1.0,
            property_type_id=2,
            request_id=8,
        ),
        command(9, "offer", "write", offer_id=4, request_id=1, **buyer_edit_args),
        command(10, "offer", "refuse", offer_id=3, request_id=2),
    ]
    reasons = check_transactions(
        spark, write_extract(tmp_path / "in", samples.village(*queue)), tmp_path / "out"
    )
    rollback_reasons = {
        1: "offer_decided",
        2: "not_found",
        5: "offer_decided",
        6: "below_price_floor",
    }
    assert reasons == rollback_reasons | dict.fromkeys([3, 4, 8])


@pytest.mark.parametrize("queue", ["extract", "crowded", "pairs", "singles"])
def test_mixed_command_transactions_match_reference(
    request, spark, extract, tmp_path, queue
):
    def check(queue: str) -> None:
        tables = samples.make_dense_market(seed=2, commands=600)
        for cmd in tables["commands"]:
            request_ids = {
                "pairs": cmd["cmd_id"] // 4 * 2 + cmd["cmd_id"] % 2,
                "singles": cmd["cmd_id"],
            }
            cmd["request_id"] = request_ids.get(queue, cmd["request_id"])
        source = (
            extract
            if queue == "extract"
            else write_extract(tmp_path / queue / "in", tables)
        )
        check_transactions(spark, source, tmp_path / queue / "out")

    run_cases_concurrently(request, check)
