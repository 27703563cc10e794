"""Test that the report view and sales rule SQL functions can be queried by name without per-session setup."""

import pytest
from pyspark.sql.functions import col, expr, lit

from deedflow import Clock, load_tables
from deedflow.clock import BUSINESS_ZONE
from deedflow.functions import dates, rules, text
from deedflow.functions.sql_functions import FUNCTIONS
from deedflow.plans import commands, loading, reports, reports_sql, warehouse
from tests import samples
from tests.support import assert_matches_sql, final_plan, collect_tuples, write_extract


def test_report_view_and_updates_are_visible_across_sessions(
    spark, large_tables, tmp_path
):
    source = write_extract(
        tmp_path / "in",
        samples.village(samples.command(1, "offer", "accept", offer_id=1)),
    )
    stored_path = str(tmp_path / "stored")
    sold_path = str(tmp_path / "sold")
    installed_df = warehouse.install_report_view(spark, source, stored_path, "village")
    assert_matches_sql(installed_df, source, reports_sql.PROPERTY_REPORT)

    other_session = spark.newSession()
    query = "SELECT state, selling_price FROM village.property_report WHERE id = 1"
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_tuples(other_session.sql(query)) == [("new", None)]
    assert "Exchange" not in final_plan(other_session.table("village.property_report"))
    floor_checks_df = other_session.sql(
        "SELECT village.below_price_floor(11.7, 13), village.below_price_floor(0, 13)"
    )
    assert collect_tuples(
        floor_checks_df.toDF("by_a_rounding_step", "without_price")
    ) == [(True, False)]

    commands.accept_offers(spark, stored_path, sold_path)
    warehouse.store_tables(spark, sold_path, str(tmp_path / "unused"), "village")
    assert not list((tmp_path / "unused").rglob("part-*"))
    assert (
        collect_tuples(other_session.sql(query))
        == collect_tuples(spark.newSession().sql(query))
        == [("sold", 900.0)]
    )

    spark.sql("ALTER VIEW village.property_report AS SELECT 1 AS broken")
    reinstalled_df = warehouse.install_report_view(
        spark, source, stored_path, "village"
    )
    assert collect_tuples(reinstalled_df) == collect_tuples(
        reports.property_report(spark, sold_path)
    )


def test_report_view_handles_empty_tables(spark, tmp_path):
    source = write_extract(tmp_path, {"listings": [], "offers": []})
    assert (
        warehouse.install_report_view(spark, source, database="nothing_yet").count()
        == 0
    )


def _sql_function_equivalents() -> dict[str, tuple[str, str, object]]:
    today = col("today")
    create_date = col("create_date")
    selling_price = col("selling_price")
    expected_price = col("expected_price")
    return {
        "below_price_floor": (
            "listings",
            "selling_price, expected_price",
            rules.is_below_price_floor(selling_price, expected_price),
        ),
        "days_to_sell": (
            "listings",
            "state, selling_price, create_date, write_date",
            rules.days_to_sell(),
        ),
        "is_overdue": ("offers", "status, deadline, today", rules.is_overdue(today)),
        "deadline_after": (
            "offers",
            "today, validity",
            rules.deadline_after(today, col("validity")),
        ),
        "validity_until": (
            "offers",
            "today, deadline, 3",
            rules.validity_until(today, col("deadline"), lit(3)),
        ),
        "invoice_amount": (
            "invoices",
            "amount_total_signed, amount_total",
            rules.invoice_amount(),
        ),
        "local_day": (
            "listings",
            "create_date, 'Europe/Paris'",
            dates.local_day(create_date, "Europe/Paris"),
        ),
        "local_month": (
            "listings",
            "create_date",
            dates.month_label(dates.local_month(create_date, BUSINESS_ZONE)),
        ),
        "month_start": (
            "partners",
            f"TIMESTAMP_NTZ '{samples.NOW}'",
            dates.timestamp_literal(Clock(samples.NOW).month_start),
        ),
        "type_label": ("listings", "name", text.type_label(col("name"))),
        "dotted_thousands": (
            "offers",
            "id * -99991",
            text.dotted_thousands(col("id") * -99_991),
        ),
    }


@pytest.fixture(scope="module")
def with_functions(spark, crowded_extract):
    loading.register_views(spark, crowded_extract)
    return load_tables(spark, crowded_extract)


@pytest.mark.parametrize("name", FUNCTIONS)
def test_sql_function_matches_column_expression(with_functions, name):
    table_name, sql_args, column_expr = _sql_function_equivalents()[name]
    df = with_functions[table_name].withColumn("today", dates.day(samples.TODAY))
    assert (
        df.select(expr(f"{name}({sql_args})")).collect()
        == df.select(column_expr).collect()
    )
