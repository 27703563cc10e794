"""Check list, aggregation and entitlement jobs against hand-calculated results for the six-listing sample dataset."""

from datetime import date

import pytest

from deedflow.catalog import JOBS
from tests import samples
from tests.samples import ACCOUNTANT, BUYER, DIRECTOR, GUEST, MANAGER, STRANGER, command
from tests.support import run_cases_concurrently, collect_tuples, write_extract

QUEUE = [
    command(1, "offer", "accept", DIRECTOR, offer_id=1),
    command(2, "offer", "accept", BUYER, offer_id=1),
    command(3, "offer", "create", BUYER, property_id=6),
    command(3, "offer", "create", BUYER, property_id=6),
    command(4, "offer", "unlink", BUYER, offer_id=2),
    command(5, "property", "sell", STRANGER, property_id=99),
    command(6, "property", "Sell", property_id=2),
]

# Job name -> (filter condition, semicolon-separated select expressions, expected rows).
EXPECTED = {
    "read_by_ids": ("true", "id; name", [(2, "City Flat"), (6, "Studio")]),
    "filter_by_state": ("true", "id; state", [(1, "new"), (4, "canceled"), (6, "new")]),
    "priced_sales": ("true", "id; selling_price", [(3, 901.0)]),
    "property_actions": (
        "id IN (1, 4, 5)",
        "show_sell; show_cancel",
        [(False, False), (True, False), (True, True)],
    ),
    "property_listing": (
        "id <= 4",
        "id; type_name",
        [(1, "House"), (2, "Apartment"), (3, "House"), (4, None)],
    ),
    "offer_listing": (
        "id IN (5, 7)",
        "property_name; buyer_name",
        [("City Flat", "Second Buyer"), ("Hill Plot", "First Buyer")],
    ),
    "property_offers": (
        "id IN (1, 2, 5)",
        "id; offers.id AS ids",
        [(1, [3, 1, 2]), (2, [5, 4]), (5, [])],
    ),
    "sale_invoices": (
        "true",
        "revenue_date; amount",
        [(date(2024, 2, 1), 1900.0), (date(2024, 3, 1), 901.0)],
    ),
    "competing_offers": ("true", "id; winner_id", [(9, 6)]),
    "group_properties": (
        "state <> 'new'",
        "property_type_id; row_count; expected_price; selling_price; bedrooms",
        [
            (None, 1, 500.0, None, 0),
            (2, 2, 2800.0, 1900.0, 3),
            (3, 1, 1000.0, 901.0, 3),
        ],
    ),
    "group_report": (
        "true",
        "type_name; row_count; best_offer; offer_count; days_to_sell",
        [(None, 1, 500.0, 1, None), ("Apartment", 3, 2100.0, 3, 12.5)]
        + [("House", 1, 901.0, 2, 9.0), ("House", 1, 1200.0, 3, None)],
    ),
    "offers_per_property": (
        "true",
        "position; property_id; offer_count",
        [(1, 1, 3), (2, 2, 2), (3, 3, 2), (4, 4, 1), (5, 6, 1)],
    ),
    "compute_deadlines": (
        "id IN (7, 9)",
        "id; deadline",
        [(7, date(2024, 3, 22)), (9, date(2024, 3, 15))],
    ),
    "validity_from_deadline": (
        "id IN (1, 2, 7, 8)",
        "id; validity",
        [(1, 0), (2, -1), (7, 7), (8, 5)],
    ),
    "effective_groups": (
        f"user_id = {DIRECTOR}",
        "group_name; direct",
        [("director", True), ("head", False), ("manager", False), ("user", False)],
    ),
    "effective_permissions": (
        f"user_id = {BUYER} AND model IN ('offer', 'report')",
        "model; perm_read; perm_write; perm_create; perm_unlink",
        [("offer", True, True, True, False), ("report", False, False, False, False)],
    ),
    "authorize_commands": (
        "true",
        "cmd_id; reason",
        [
            (1, None),
            (2, "not_manager"),
            (3, None),
            (4, "access_denied"),
            (5, "access_denied"),
            (6, "unknown_action"),
        ],
    ),
    "visible_row_counts": (
        "true",
        "user_id; visible_listings",
        [(MANAGER, 6), (BUYER, 6), (DIRECTOR, 6), (ACCOUNTANT, 4), (GUEST, 0)],
    ),
    "list_pages": (
        "list_name <> 'property'",
        "list_name; page; total_rows; entries.id",
        [
            ("offer", 1, 9, [5, 4, 3, 6, 1, 2, 7, 9, 8]),
            ("property_type", 1, 4, [1, 2, 3, 4]),
        ]
        + [("report", 1, 6, [6, 5, 4, 3, 2, 1])],
    ),
    "buyer_activity": (
        "true",
        "partner_id; offer_count; property_count; accepted_count; pending_amount; invoiced_amount",
        [(1, 5, 5, 1, 1410.0, 1900.0), (2, 4, 3, 1, 899.0, 901.0)],
    ),
    "offer_outcomes": (
        "true",
        "property_type_id; accepted; refused; expired; pending; acceptance_rate",
        [
            (None, 0, 0, 0, 1, None),
            (1, 0, 0, 2, 1, 0.0),
            (2, 1, 1, 0, 1, 0.5),
            (3, 1, 0, 0, 1, 1.0),
        ],
    ),
    "monthly_revenue_by_type": (
        "revenue > 0 OR month = '2024-03' AND property_type_id = 1",
        "property_type_id; month; revenue; source",
        [
            (1, "2024-03", 0.0, "sales"),
            (2, "2024-02", 1900.0, "invoices"),
            (3, "2024-03", 901.0, "invoices"),
        ],
    ),
    "approx_busiest_keys": (
        "estimated_offers > 2",
        "kind; key_id; estimated_offers; total_offers",
        [("buyer", 1, 5, 9), ("buyer", 2, 4, 9), ("property", 1, 3, 9)],
    ),
}


@pytest.fixture(scope="module")
def busy_village(tmp_path_factory) -> str:
    """Write the sample dataset with a command queue and a ninth offer that is still pending on a sold listing."""
    tables = samples.village(*QUEUE)
    tables["offers"] += samples.table("offers", (9, 3, 1, 10.0))
    return write_extract(tmp_path_factory.mktemp("busy"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(request, spark, busy_village, name):
    def check_job(name: str) -> None:
        condition, select_exprs, expected = EXPECTED[name]
        assert (
            collect_tuples(
                JOBS[name](spark, busy_village)
                .where(condition)
                .selectExpr(*select_exprs.split(";"))
            )
            == expected
        )

    run_cases_concurrently(request, check_job)
