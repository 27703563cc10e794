"""Test the analyses on small synthetic datasets against hand-computed results."""

from datetime import date

import pytest

from deedflow.plans import (
    analyses,
    commands,
    dashboards,
    entitlements,
    lists,
    merges,
    reports,
)
from tests import samples
from tests.samples import ACCOUNTANT, BUYER, DIRECTOR, STRANGER, at, command, table
from tests.support import collect_tuples, write_extract


def march(day: int, time: str = "00:00"):
    return at(f"2024-03-{day:02d} {time}")


@pytest.fixture
def village_with(tmp_path):
    """Return a factory that writes the village sample extract with a command queue and extra table rows."""

    def write_village(*queue, **extra_rows) -> str:
        tables = samples.village(*queue)
        for name, rows in extra_rows.items():
            tables[name] += table(name, *rows)
        return write_extract(tmp_path, tables)

    return write_village


def test_reports_only_edits_that_would_change_another_buyers_offer(spark, village_with):
    def make_edit(cmd_id: int, offer_id: int, user: int = BUYER, **values) -> dict:
        return command(
            cmd_id,
            "offer",
            "write",
            user,
            offer_id=offer_id,
            set_cols=list(values),
            **values,
        )

    source = village_with(
        make_edit(1, 1, price=950.0),
        make_edit(2, 4, price=1.0),
        make_edit(3, 7, DIRECTOR, status="refused"),
        make_edit(4, 7, price=1.0),
        make_edit(5, 8),
        make_edit(6, 8, price=0.0),
        make_edit(7, 8, price=None),
        make_edit(8, 8, partner_id=2),
        make_edit(9, 8, price=5.0),
        make_edit(10, 2, partner_id=1),
        make_edit(11, 2, price=1.0),
    )
    edits = collect_tuples(
        analyses.edits_of_others_offers(spark, source),
        "cmd_id",
        "partner_id",
        "edited_columns",
    )
    assert edits == [(1, 1, "price"), (8, 1, "partner_id"), (11, 1, "price")]


def test_unlinked_postings_include_credit_notes_and_exclude_drafts(spark, village_with):
    refund = 3, 1, "out_refund", "posted", None, date(2024, 2, 9), -50.0, 50.0
    draft = 4, 1, "out_invoice", "draft", date(2024, 2, 9), None, 70.0
    unlinked_df = analyses.unlinked_postings(
        spark, village_with(invoices=[refund, draft])
    )
    assert collect_tuples(unlinked_df) == [("2024-02", "out_refund", 1, -50)]


def test_audit_and_reconciliation_flag_manual_sales_and_shared_invoices(
    spark, village_with
):
    shared_invoice_sale = (
        7,
        "Twin",
        2000.0,
        1950.0,
        "sold",
        2,
        2,
        False,
        1,
        march(1),
        march(2),
    )
    source = village_with(
        listings=[shared_invoice_sale],
        offers=[(9, 7, 2, 1900.0, "accepted"), (10, 7, 1, 5.0)],
    )
    assert collect_tuples(analyses.sale_audit(spark, source)) == [
        (2, "shared_invoice"),
        *(
            (5, finding)
            for finding in ("no_accepted_offer", "no_posted_invoice", "unpriced")
        ),
        *(
            (7, finding)
            for finding in (
                "buyer_mismatch",
                "pending_offers",
                "price_mismatch",
                "shared_invoice",
            )
        ),
    ]
    assert collect_tuples(analyses.revenue_reconciliation(spark, source)) == [
        ("2024-02", "matched", 1, 1900, 1900),
        ("2024-02", "other_month", 1, 901, 901),
        ("2024-03", "shared", 1, 1950, 0),
    ]


def test_history_closes_versions_on_tracked_change_or_delete(spark, village_with):
    source = village_with(
        listing_changes=[
            (1, "update", march(16), 1, "Renamed", 1000.0, None, "new"),
            (2, "update", march(17), 1, "Renamed", 1000.0, 950.0, "sold"),
            (3, "delete", march(18), 1),
        ],
        offer_changes=[
            (2, "update", march(16), 7, 6, 1, 500.0),
            (1, "update", march(17), 7, 4, 1, 550.0),
        ],
    )
    assert collect_tuples(merges.listing_history(spark, source).where("id = 1")) == [
        (1, 1, "new", 1000, None, at("2024-01-10"), march(17), False),
        (1, 2, "sold", 1000, 950, march(17), march(18), False),
    ]
    history_df = merges.offer_history(spark, source).where("id = 7")
    assert collect_tuples(
        history_df, "version", "property_id", "price", "is_current"
    ) == [
        (1, 4, 500, False),
        (2, 4, 550, False),
        (3, 6, 500, True),
    ]


def test_canceled_listing_rolls_back_entire_sell_request(spark, village_with):
    targets = enumerate([1, 4, 6, 6])
    queue = [
        command(n, "property", "sell", property_id=listing_id, request_id=n // 3)
        for n, listing_id in targets
    ]
    assert collect_tuples(
        commands.sell_requests_atomic(spark, village_with(*queue))
    ) == [
        (0, 3, False, 1, "canceled_cannot_sell"),
        (1, 1, True, None, None),
    ]


def test_offer_pages_are_sorted_by_price_descending(spark, village):
    pages_df = lists.property_offer_pages(spark, village, page_size=2).where(
        "property_id IN (1, 5)"
    )
    assert collect_tuples(
        pages_df, "property_id", "page", "offer_count", "offers.id"
    ) == [
        (1, 1, 3, [3, 1]),
        (1, 2, 3, [2]),
        (5, 1, 0, []),
    ]


def test_daily_stock_uses_local_dates_and_fills_gaps(spark, village):
    stock_df = analyses.daily_stock(spark, village)
    assert collect_tuples(stock_df.where("property_type_id IS NULL")) == [
        (None, date(2024, 3, 1), 1, 0, 0, 1),
        (None, date(2024, 3, 2), 0, 0, 1, 0),
    ]
    assert [
        n
        for _, n in collect_tuples(
            stock_df.where("property_type_id = 3"), "day", "on_market"
        )
    ] == [1] * 9 + [0]


def test_comparable_sales_are_earlier_sales_of_similar_listings(spark, village_with):
    sale = 7, "Flat", 2000.0, 2100.0, "sold", 2, 2, False, None, march(1), march(5)
    unsold = [
        (n, "Flat", 3000.0, None, "new", 2, 2, False, None, march(day))
        for n, day in ((8, 5), (9, 6))
    ]
    result_df = analyses.comparable_sales(
        spark, village_with(listings=[sale, *unsold])
    ).where("id >= 6")
    assert collect_tuples(result_df) == [
        (6, 600, 0, None, None),
        (8, 3000, 1, 1900, 3000 / 1900),
        (9, 3000, 2, 2000, 1.5),
    ]


def test_relisting_must_be_created_after_cancellation(spark, village_with):
    plot_fields = "Hill Plot", 450.0, None, "new", None, 0, False, None
    candidates = [
        (7, *plot_fields, march(1, "12:00")),
        (8, *plot_fields, march(4, "12:00")),
    ]
    assert collect_tuples(
        analyses.relisted_properties(spark, village_with(listings=candidates))
    ) == [(8, 4, 450, 500, 2.5)]


def test_bid_progression_and_buyer_exposure_use_chronological_order(
    spark, village_with
):
    source = village_with(
        offers=[
            (11, 6, 1, 500.0, "refused", 7, None, march(1), march(3)),
            (10, 6, 2, 480.0, None, 7, None, march(2)),
            (12, 6, 1, 550.0, None, 7, None, march(3)),
            (13, 1, 1, 700.0, "expired", 7, None, march(4), march(5)),
        ]
    )
    bids_df = analyses.bid_progression(spark, source).where("property_id = 6")
    assert collect_tuples(
        bids_df,
        "offer_number",
        "id",
        "best_before",
        "is_new_best",
        "own_previous_price",
    ) == [
        (1, 11, None, True, None),
        (2, 10, 500, False, None),
        (3, 12, 500, True, 500),
    ]
    assert collect_tuples(analyses.buyer_exposure(spark, source)) == [
        (1, 3, 2, march(4), 1),
        (2, 1, 1, march(2), 1),
    ]


def test_time_on_market_treats_open_listings_as_censored(spark, village):
    assert collect_tuples(
        analyses.time_on_market(spark, village).where("property_type_id = 2")
    ) == [
        (2, 4, 3, 1, 0, pytest.approx(2 / 3)),
        (2, 5, 2, 0, 1, pytest.approx(2 / 3)),
        (2, 12, 1, 1, 0, 0),
    ]


def test_change_log_audit_uses_point_in_time_state(spark, village_with):
    source = village_with(
        listing_changes=[
            (1, "update", march(17), 1, "River Villa", 1000.0, 800.0, "sold"),
            (2, "update", march(19), 1, "River Villa", 1000.0, 800.0, "new"),
            (3, "delete", march(20), 1),
        ],
        offer_changes=[
            *(
                (n, "insert", march(day), 20 + n, 1, 1, 5.0)
                for n, day in enumerate([16, 17, 19, 20], 1)
            ),
            (5, "update", march(21), 5, 2, 2, 2100.0, None, 7, date(2024, 2, 3)),
            (6, "update", march(22), 5, 2, 2, 2200.0, None, 7, date(2024, 2, 3)),
        ],
    )
    assert collect_tuples(
        analyses.audit_change_logs(spark, source), "log_name", "change_id", "finding"
    ) == [
        ("listing", 1, "below_price_floor"),
        ("listing", 2, "sale_undone"),
        ("offer", 2, "offer_on_sold"),
        ("offer", 4, "unknown_listing"),
        ("offer", 5, "decided_changed"),
    ]


def test_dashboard_backfill_handles_month_rollover_and_ignores_superseded_changes(
    spark, village_with
):
    changes = [
        (
            5,
            "update",
            march(31, "16:59"),
            1,
            "River Villa",
            1000.0,
            1000.0,
            "sold",
            1,
            4,
            True,
            None,
            None,
            march(31),
        ),
        (4, "delete", march(31, "17:00"), 1),
        (6, "delete", at("2024-04-02"), 2),
    ]
    assert collect_tuples(
        dashboards.dashboard_backfill(spark, village_with(listing_changes=changes))
    ) == [
        (date(2024, 3, 31), 6, 1, 3, 1267, 951),
        (date(2024, 4, 1), 6, 1, 0, 1267, 0),
        (date(2024, 4, 2), 5, 1, 0, 951, 0),
    ]


def test_row_rules_apply_to_new_and_existing_rows(spark, village_with):
    source = village_with(
        command(1, "property", "write", DIRECTOR, property_id=1),
        command(2, "property", "sell", DIRECTOR, property_id=2),
        command(3, "property", "copy", DIRECTOR, property_id=2),
        command(4, "property", "create", DIRECTOR, property_id=1, state="sold"),
        command(5, "property", "unlink", DIRECTOR, property_id=2),
        command(6, "offer", "write", BUYER, offer_id=1),
        command(7, "offer", "refuse", offer_id=404),
        *(
            command(8 + n, "property", "write", ACCOUNTANT, property_id=1 + n)
            for n in range(2)
        ),
        command(10, "offer", "write", STRANGER, offer_id=1),
        record_rules=[
            ("property", "head", "state = 'new'", False, True, True),
            ("offer", "user", "state = 'new'", False, True),
        ],
    )
    assert collect_tuples(entitlements.enforce_row_rules(spark, source)) == [
        (1, None, "head", True),
        (2, "rule_denied", None, True),
        (3, None, "head", True),
        (4, "rule_denied", None, None),
        (5, None, None, True),
        (6, "rule_denied", None, True),
        (7, "not_found", None, None),
        (8, "access_denied", None, False),
        (9, "access_denied", None, True),
        (10, "access_denied", None, False),
    ]


def test_search_filters_apply_to_pivot_crosstab_and_trend(spark, village):
    filters = {"names": ["VILLA"], "types": ["house"], "states": ["sold"]}
    assert collect_tuples(reports.monthly_trend(spark, village, **filters)) == [
        ("2024-02", 901, 1)
    ]
    assert collect_tuples(
        reports.report_crosstab(spark, village, **filters),
        "state",
        "m2024_02_best_offer",
    ) == [("sold", 901)]
    search_df = reports.report_search(spark, village, **filters).where(
        "search_name = 'search'"
    )
    assert collect_tuples(
        search_df.where("view_name = 'pivot'").drop("search_name", "view_name")
    ) == collect_tuples(reports.report_pivot(spark, village, **filters))


@pytest.mark.parametrize(
    ("name", "list_name", "ids"),
    [
        ("listings", "property", [5, 4]),
        ("offers", "offer", [4, 3]),
        ("property_types", "property_type", [2, 3]),
        ("report", "report", [5, 4]),
    ],
)
def test_every_list_supports_pagination(spark, village, name, list_name, ids):
    pages = lists.ordered(spark, village, name, 1, 2), lists.list_page(
        spark, village, list_name, 1, 2
    )
    assert [collect_tuples(page_df, "position", "id") for page_df in pages] == [
        list(enumerate(ids, 2))
    ] * 2
