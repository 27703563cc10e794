"""Test jobs that have no exact SQL equivalent against brute-force implementations."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from deedflow.plans import analyses
from tests.support import read_extract, collect_rows, collect_tuples


@pytest.fixture(params=["extract", "crowded_extract"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_within_five_percent(spark, source):
    tables = read_extract(source)
    buyers_by_group = defaultdict(list)
    type_by_listing = {
        listing["id"]: listing["property_type_id"] for listing in tables["listings"]
    }
    for offer in tables["offers"]:
        if offer["property_id"] in type_by_listing:
            type_id = type_by_listing[offer["property_id"]]
            created_at = offer["create_date"]
            month = created_at and f"{created_at + timedelta(hours=7):%Y-%m}"
            for group_key in (
                (0, type_id, month),
                (1, type_id, None),
                (2, None, month),
                (3, None, None),
            ):
                buyers_by_group[group_key].append(offer["partner_id"])

    for *group_key, offer_count, estimate in collect_tuples(
        analyses.approx_distinct_buyers(spark, source)
    ):
        buyer_ids = buyers_by_group.pop(tuple(group_key))
        assert offer_count == len(buyer_ids)
        assert abs(estimate - len(set(buyer_ids))) <= max(2, 0.05 * len(set(buyer_ids)))
    assert not buyers_by_group


def test_approx_quantile_rank_error_is_within_one_percent(spark, source):
    groups = defaultdict(list)
    for listing in read_extract(source)["listings"]:
        if listing["state"] == "sold" and (listing["selling_price"] or 0) > 0:
            groups[listing["property_type_id"], "selling_price"].append(
                listing["selling_price"]
            )
            if listing["create_date"] and listing["write_date"]:
                days_to_sell = (
                    listing["write_date"] - listing["create_date"]
                ) / timedelta(days=1)
                groups[listing["property_type_id"], "days_to_sell"].append(days_to_sell)

    rows = collect_rows(analyses.approx_sale_quantiles(spark, source))
    assert len(rows) == 5 * len(groups)
    for row in rows:
        values = sorted(groups[row["property_type_id"], row["measure"]])
        target_rank = len(values) * row["percent"] / 100
        tolerance = 1 + len(values) / 100
        assert row["value_count"] == len(values)
        assert bisect_left(values, row["estimate"]) <= target_rank + tolerance
        assert bisect_right(values, row["estimate"]) >= target_rank - tolerance


def test_bidding_pools_are_connected_components_of_listings_sharing_bidders(
    spark, source
):
    tables = read_extract(source)
    listings_by_buyer = defaultdict(set)
    unsold_ids = {
        listing["id"] for listing in tables["listings"] if listing["state"] != "sold"
    }
    for offer in tables["offers"]:
        if offer["status"] is None and offer["property_id"] in unsold_ids:
            listings_by_buyer[offer["partner_id"]].add(offer["property_id"])

    pools = []
    for listing_ids in listings_by_buyer.values():
        overlapping = [pool for pool in pools if pool[0] & listing_ids]
        pools = [pool for pool in pools if not pool[0] & listing_ids]
        pools.append(
            (
                listing_ids.union(*(members for members, _ in overlapping)),
                1 + sum(num_buyers for _, num_buyers in overlapping),
            )
        )
    expected = [
        (id_, min(members), len(members), num_buyers)
        for members, num_buyers in pools
        for id_ in members
    ]
    assert collect_tuples(analyses.bidding_pools(spark, source)) == sorted(expected)
