"""Pagination and search must return the same results with and without an index. All names are synthetic."""

import random
from datetime import timedelta

import pytest

from deedflow import load_tables
from deedflow.operators import list_views, name_index, paging
from deedflow.plans import commands, indexes, lists, reports
from tests import samples
from tests.support import (
    final_plan,
    collect_rows,
    run_cases_concurrently,
    collect_tuples,
    write_extract,
)

NUM_LISTINGS = 5_000
RARE_NAMES = [
    "CĂN HỘ 50%",
    "Căn hộ",
    "İstanbul Loft",
    "x\ny_z",
    "😀🏠 end",
    "ΟΔΟΣ",
    "",
    "q",
    "Zq",
    "abcXbcd",
]
SEARCH_TERMS = [
    "căn HỘ",
    "că",
    "50%",
    "İS",
    "\ny_",
    "🏠",
    "😀🏠 ",
    "ΟΔΟΣ",
    "Q",
    "zq",
    "abcd",
    "nowhere",
    "No. 49",
]


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    """Write an extract where pages start within long runs of tied sort keys.

    Half the listings have a null date and a third of the offers share the same price.
    """
    rng = random.Random(3)
    ids = rng.sample(range(-(2**62), 2**62 - 1), NUM_LISTINGS)
    names = [
        *RARE_NAMES,
        "long " * 2_000 + "Zq",
        *(f"Villa No. {n}" for n in range(NUM_LISTINGS)),
    ]
    create_dates = [None] * 9 + [
        samples.NOW + timedelta(microseconds=n) for n in range(9)
    ]
    listings = [
        {
            "id": id_,
            "name": name,
            "expected_price": 1.0,
            "state": "new",
            "create_date": rng.choice(create_dates),
        }
        for id_, name in zip(ids, names)
    ]
    prices = [
        rng.choice([7.0, rng.choice([0.0, -0.0]), rng.uniform(-9, 9)]) for _ in ids
    ]
    offers = samples.table(
        "offers", *((id_, rng.choice(ids), 1, price) for id_, price in zip(ids, prices))
    )
    return write_extract(
        tmp_path_factory.mktemp("town"),
        samples.village() | {"listings": listings, "offers": offers},
    )


@pytest.fixture(scope="module")
def indexed(spark, town, tmp_path_factory) -> str:
    page_index_dir, name_index_dir = (
        str(tmp_path_factory.mktemp(step)) for step in ("paged", "named")
    )
    indexes.index_pages(spark, town, page_index_dir)
    indexes.index_names(spark, page_index_dir, name_index_dir, block_listings=500)
    return name_index_dir


@pytest.fixture(scope="module")
def all_entries(spark, town) -> dict[str, list[dict]]:
    entries = {name: [] for name in list_views.LIST_SOURCES}
    for page in collect_rows(lists.list_pages(spark, town).orderBy("page")):
        entries[page["list_name"]] += page["entries"]
    return entries


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.parametrize(
    "list_name, offset, limit",
    [
        *(
            (name, offset, 80)
            for name in ("property", "offer", "report")
            for offset in (2_400, 3_160)
        ),
        *[
            ("report", 4_990, 80),
            ("offer", 5_000, 80),
            ("offer", 10**12, 1),
            ("report", 900, 2_500),
        ],
        ("property_type", 2_000, 80),
    ],
)
def test_deep_pagination_matches_slice_of_full_list(
    request, spark, town, indexed, all_entries, list_name, offset, limit, stored
):
    def check(list_name: str, offset: int, limit: int, stored: bool) -> None:
        page_df = lists.list_page(
            spark, indexed if stored else town, list_name, offset, limit
        )
        expected = enumerate(
            all_entries[list_name][offset : offset + limit], offset + 1
        )
        assert collect_rows(page_df.orderBy("position")) == [
            {"position": position} | entry for position, entry in expected
        ]

    run_cases_concurrently(request, check)


@pytest.mark.parametrize("stored", [True, False])
def test_deep_pagination_pushes_down_filter_without_shuffle(
    spark, indexed, monkeypatch, stored
):
    monkeypatch.setattr(paging, "SAMPLED_KEYS", 6)
    tables = load_tables(spark, indexed)
    page_df = paging.page(
        tables.offers,
        "offers",
        4_100,
        marks=tables.offer_page_marks if stored else None,
    )
    assert "Exchange" not in final_plan(
        page_df
    ) and "LessThan(price" in page_df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert collect_tuples(page_df) == collect_tuples(
        paging.with_position(tables.offers, "offers").where(
            "position BETWEEN 4101 AND 4180"
        )
    )


def test_deep_report_page_matches_full_sort(spark, town, indexed):
    columns = ("position", "id", "best_offer", "offer_count")
    expected_df = lists.ordered(spark, town, "report").where(
        "position BETWEEN 3001 AND 3080"
    )
    assert collect_tuples(
        reports.report_page(spark, indexed, 3_000), *columns
    ) == collect_tuples(expected_df, *columns)


@pytest.mark.parametrize(
    "texts", [*zip(SEARCH_TERMS), ("q", "50%", "nowhere"), ("villa",), ("",), ()]
)
def test_indexed_search_matches_full_scan(request, spark, town, indexed, texts):
    def check(texts: tuple[str, ...]) -> None:
        assert collect_tuples(
            lists.search_by_name(spark, indexed, texts)
        ) == collect_tuples(lists.search_by_name(spark, town, texts))

    run_cases_concurrently(request, check)


def test_index_prunes_candidates_and_falls_back_to_scan_for_common_terms(
    spark, indexed
):
    tables = load_tables(spark, indexed)
    assert name_index.candidates(tables, ["ZQ"]).count() == 2
    assert name_index.candidates(tables, ["abcd"]).count() == 1
    assert name_index.candidates(tables, ["villa"]) is None
    assert collect_tuples(
        reports.report_drilldown(spark, indexed, ["zq"], [], [], ["state"]), "row_count"
    ) == [(2,)]


def test_common_trigram_posting_list_is_split_into_blocks(spark, indexed):
    block_sizes = [
        len(row.ids)
        for row in load_tables(spark, indexed)
        .name_trigrams.where("gram = 'vil'")
        .collect()
    ]
    assert (
        sum(block_sizes) == NUM_LISTINGS - len(RARE_NAMES) - 1
        and max(block_sizes) < 600
    )


def test_index_is_retained_until_its_table_changes(spark, indexed, tmp_path):
    commands.expire_offers(spark, indexed, str(tmp_path))
    published = load_tables(spark, str(tmp_path))
    assert (
        "name_trigrams" in published
        and "report_page_marks" in published
        and "offer_page_marks" not in published
    )
