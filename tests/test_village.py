"""Check error-prone business rules against hand-calculated results for the six-listing sample dataset."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from deedflow import Clock, load_tables
from deedflow.clock import EXTRACT_CLOCK
from deedflow.operators import dashboard, paging
from deedflow.plans import analyses, commands, dashboards, entitlements, lists, reports
from tests import samples
from tests.samples import BUYER, command
from tests.support import collect_tuples, write_extract


def ids(df) -> list[int]:
    return [id_ for (id_,) in collect_tuples(df, "id")]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the sample dataset with the given command queue; return its result and the published tables."""

    def run_job(job, *queue):
        result_df = job(
            spark,
            write_extract(tmp_path / "in", samples.village(*queue)),
            tmp_path / "out",
        )
        return result_df, load_tables(spark, tmp_path / "out")

    return run_job


def test_report_counts_inactive_offers_and_sets_days_to_sell_only_for_priced_sales(
    spark, village
):
    assert collect_tuples(
        reports.property_report(spark, village),
        "id",
        "best_offer",
        "offer_count",
        "days_to_sell",
    ) == [
        (1, 1200, 3, None),
        (2, 2100, 2, 12.5),
        (3, 901, 1, 9.0),
        (4, 500, 1, None),
        (5, 0, 0, None),
        (6, 0, 1, None),
    ]


def test_republishing_report_replaces_views(spark, village, crowded_extract):
    reports.property_report(spark, crowded_extract)
    reports.property_report(spark, village)
    counts_df = spark.sql(
        "SELECT sum(offer_count), (SELECT count(*) FROM offers) FROM property_report"
    )
    assert tuple(counts_df.first()) == (8, 8)


def test_trend_uses_local_months_but_this_month_starts_at_utc_midnight(spark, village):
    assert collect_tuples(reports.monthly_trend(spark, village)) == [
        ("2024-01", 1900, 5),
        ("2024-02", 901, 1),
        ("2024-03", 0, 2),
    ]
    assert ids(reports.report_this_month(spark, village)) == [5, 6]


def test_kpis_start_month_at_local_midnight_and_round_half_up(spark, village):
    kpis = tuple(dashboards.dashboard_kpis(spark, village).first())
    assert kpis == (6, 2, 2, 1401, 901, "6", "2", "2", "1.401", "901")


def test_kpis_use_clock_timezone(spark, village):
    utc_clock = Clock(datetime(2024, 3, 15, tzinfo=UTC), "UTC")
    assert tuple(dashboards.dashboard_kpis(spark, village, utc_clock).first())[:5] == (
        6,
        2,
        1,
        1401,
        0,
    )


def test_revenue_falls_back_to_prices_only_when_no_month_is_invoiced(spark, village):
    tables = load_tables(spark, village)

    def collect_revenue(invoices_df):
        revenue_df = dashboard.monthly_revenue(
            invoices_df, tables.listings, EXTRACT_CLOCK
        )
        return collect_tuples(
            revenue_df.where("revenue <> 0"), "month", "revenue", "source"
        )

    assert collect_revenue(tables.invoices) == [
        ("2024-02", 1900, "invoices"),
        ("2024-03", 901, "invoices"),
    ]
    assert collect_revenue(tables.invoices.where("id = 2")) == [
        ("2024-03", 901, "invoices")
    ]
    assert collect_revenue(tables.invoices.withColumn("state", lit("draft"))) == [
        ("2024-02", 2801, "sales")
    ]
    net_zero_columns = {
        "invoice_date": lit(date(2024, 1, 5)),
        "amount_total_signed": col("id") * 20.0 - 30,
    }
    assert collect_revenue(tables.invoices.withColumns(net_zero_columns)) == [
        ("2024-02", 2801, "sales")
    ]


def test_offers_by_type_groups_by_type_name(spark, village):
    assert collect_tuples(
        dashboards.offers_by_type(spark, village),
        "position",
        "type_name",
        "offer_count",
    ) == [
        (1, "House", 4),
        (2, "Apartment", 3),
        (3, "Unknown", 1),
    ]


def test_searches_and_filters_return_matching_rows(spark, village):
    assert ids(lists.search_by_name(spark, village, ["VILLA"])) == [1, 3]
    assert ids(lists.search_by_name(spark, village, ["%", "_"])) == []
    assert ids(lists.filter_by_type(spark, village, [1], ["PART"])) == [1, 2, 5, 6]
    assert ids(lists.overdue_offers(spark, village)) == [2]
    assert ids(lists.actionable_offers(spark, village)) == [1, 2, 7, 8]
    assert ids(lists.price_floor_violations(spark, village, ratio=0.95)) == [3]
    assert collect_tuples(
        lists.search_read(
            spark, village, "offers", ["price > 1000", "partner_id = 1"], ["price"]
        )
    ) == [(4, 1900)]


@pytest.mark.parametrize("top_k_rows", [0, 100])
def test_top_k_and_deep_pagination_return_same_page(
    spark, village, monkeypatch, top_k_rows
):
    monkeypatch.setattr(paging, "TOP_K_ROWS", top_k_rows)
    page_df = reports.report_page(spark, village, offset=4, limit=3)
    assert collect_tuples(page_df, "position", "id", "offer_count") == [
        (5, 2, 2),
        (6, 1, 3),
    ]


def test_nested_pagination_preserves_all_parents_and_children(spark, village):
    pages_df = lists.type_properties(spark, village, page_size=2)
    assert collect_tuples(
        pages_df, "property_type_id", "page", "property_count", "properties.id"
    ) == [
        (1, 1, 1, [1]),
        (2, 1, 3, [6, 5]),
        (2, 2, 3, [2]),
        (3, 1, 1, [3]),
        (4, 1, 0, []),
    ]


@pytest.mark.parametrize(
    ("user", "visible"),
    [
        (samples.DIRECTOR, [1, 2, 3, 4, 5, 6]),
        (samples.BUYER, [1, 2, 3, 4, 5, 6]),
        (samples.ACCOUNTANT, [2, 3, 4, 5]),
        (samples.GUEST, []),
        (samples.STRANGER, []),
    ],
)
def test_visible_rows(spark, village, user, visible):
    assert ids(entitlements.visible_rows(spark, village, user)) == visible


def test_duplicate_offer_detection_is_null_safe(spark, tmp_path):
    offers = samples.village()["offers"]
    offers += [
        offers[6] | {"id": 20},
        offers[6] | {"id": -1},
        offers[6] | {"id": 21, "validity": None},
    ]
    duplicates_df = analyses.repeated_offers(
        spark, write_extract(tmp_path, {"offers": offers})
    )
    assert collect_tuples(duplicates_df, "id", "first_id", "times_sent") == [
        (7, -1, 3),
        (20, -1, 3),
    ]


def test_accepts_first_eligible_offer_rather_than_highest(run):
    queue = [
        command(n, "offer", "accept", offer_id=offer_id)
        for n, offer_id in enumerate([2, 1, 3, 2], 1)
    ]
    result_df, published = run(
        commands.accept_offers, *queue, command(0, "offer", "accept", BUYER, offer_id=3)
    )
    assert collect_tuples(result_df, "cmd_id", "reason", "refused_offers") == [
        (0, "not_manager", None),
        (1, "below_price_floor", None),
        (2, None, 1),
        (3, "already_sold", None),
        (4, "already_sold", None),
    ]
    assert collect_tuples(
        published.offers.where("property_id = 1"), "id", "status"
    ) == [
        (1, "accepted"),
        (2, "refused"),
        (3, "expired"),
    ]
    assert collect_tuples(
        published.listings.where("id = 1"), "state", "selling_price", "invoice_id"
    ) == [("sold", 900, 3)]
    assert collect_tuples(published.invoice_lines, "move_id", "name", "price_unit") == [
        (3, "Sale of River Villa", 900)
    ]


def test_expired_offers_canceled_listings_and_zero_prices_can_be_accepted(run):
    result_df, _ = run(
        commands.accept_offers,
        *(command(n, "offer", "accept", offer_id=n) for n in (3, 7, 8))
    )
    assert collect_tuples(result_df, "reason") == [(None,)] * 3


def test_cancel_request_fails_atomically_if_any_listing_is_sold(run):
    queue = [
        command(n, "property", "cancel", property_id=n, request_id=r)
        for n, r in [(1, 7), (2, 7), (6, 8)]
    ]
    requests_df, published = run(commands.cancel_requests_atomic, *queue)
    assert collect_tuples(requests_df) == [
        (7, 2, False, 2, "sold_cannot_cancel"),
        (8, 1, True, None, None),
    ]
    assert ids(published.listings.where("state = 'canceled'")) == [4, 6]


def test_create_offers_sets_buyer_and_deadline(run):
    queue = [
        command(n, "offer", "create", BUYER, property_id=n, price=1.0) for n in (2, 4)
    ]
    result_df, published = run(commands.create_offers, *queue)
    assert collect_tuples(
        result_df, "cmd_id", "reason", "partner_id", "validity", "deadline"
    ) == [
        (2, "offer_on_sold", None, None, None),
        (4, None, 2, 7, date(2024, 3, 22)),
    ]
    assert collect_tuples(published.rejected_commands, "cmd_id", "message") == [
        (2, "The listing is sold and takes no more offers.")
    ]


def test_day_close_expires_overdue_and_refuses_new_competing_offers(run):
    report_df, published = run(
        commands.sales_day_close,
        command(1, "offer", "accept", offer_id=1),
        command(2, "offer", "create", BUYER, property_id=1, price=5000.0),
        command(3, "offer", "create", BUYER, property_id=6, price=600.0),
        command(4, "offer", "accept", offer_id=10),
    )
    changed_df = report_df.where("id IN (1, 6)")
    assert collect_tuples(
        changed_df,
        "id",
        "sold_now",
        "best_offer",
        "pending",
        "accepted",
        "refused",
        "expired",
    ) == [
        (1, True, 5000, 0, 1, 1, 2),
        (6, False, 600, 2, 0, 0, 0),
    ]
    assert collect_tuples(published.rejected_commands, "cmd_id", "reason") == [
        (4, "not_found")
    ]
    assert (
        published.offers.count(),
        published.invoices.count(),
        published.invoice_lines.count(),
    ) == (10, 3, 1)
