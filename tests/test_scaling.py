"""Compare skew-safe operators with brute-force results and check the query plan shapes needed to scale."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from deedflow.catalog import JOBS
from deedflow.scaling import graphs, joins
from deedflow.scaling.joins import lookup
from deedflow.scaling.running import (
    as_of_join,
    highest,
    running_last,
    row_number,
    running,
    total,
)
from tests.support import final_plan, settings, collect_tuples

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows, a third of which share one hot key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 10_000)
    return spark.range(90_000, numPartitions=16).withColumn("key", key)


@examples(max_examples=12, deadline=None, derandomize=True)
@given(size=st.integers(0, 600), seed=st.integers())
def test_running_aggregates_match_brute_force(spark, size, seed):
    rng = random.Random(seed)
    keys = ["hot", "hot", "hot", None, None, "rare", ""]
    times = [-0.0, 0.0, 0.1, -1e300, 7.0]
    rows = [
        (
            rng.choice(keys),
            rng.choice(times),
            n * 2**53 + 1,
            rng.choice([None] * 9 + [-n, n]),
        )
        for n in range(size)
    ]

    expected, values_by_key = [], defaultdict(list)
    for key, _, id_, value in sorted(rows, key=lambda row: row[1:3]):
        preceding = [v for v in values_by_key[key] if v is not None]
        values_by_key[key].append(value)
        window = preceding + [value] * (value is not None)
        last = preceding[-1] if preceding else None
        expected.append(
            (
                id_,
                len(values_by_key[key]),
                sum(window) if window else None,
                max(window, default=None),
                last,
            )
        )

    value = col("value")
    measures = {
        "number": row_number(),
        "sum": total(value),
        "max": highest(value),
        "previous": running_last(value).before(),
    }
    df = spark.createDataFrame(rows, "key string, time double, id bigint, value bigint")
    assert collect_tuples(
        running(df, ["key"], ["time", "id"], **measures), "id", *measures
    ) == sorted(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_group_is_spread_across_partitions(spark, skewed, keys):
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        numbered_df = running(skewed, keys, ["id"], number=row_number())
        partition_counts = (
            numbered_df.groupBy(spark_partition_id()).agg(F.count("number")).collect()
        )
    assert max(count for _, count in partition_counts) < 90_000 / 7


def test_as_of_join_matches_latest_strictly_earlier_version(spark):
    events_df = spark.createDataFrame(
        [(1, 5), (1, 10), (1, 11), (2, 50)], "key int, time int"
    )
    versions_df = spark.createDataFrame(
        [(1, 5, "a"), (1, 10, "b"), (3, 1, "c")], "key int, time int, value string"
    )
    assert collect_tuples(
        as_of_join(events_df, versions_df, "key", "time", "value")
    ) == [
        (1, 5, None),
        (1, 10, "a"),
        (1, 11, "b"),
        (2, 50, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, skewed, how):
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        even_keys_df = (
            skewed.where("key % 2 = 0").groupBy("key").agg(F.min("id").alias("first"))
        )
        joined_df = lookup(skewed, even_keys_df, "key", how)
        assert "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        )


@pytest.mark.parametrize(("limit", "narrowed"), [(3, True), (2, False)])
def test_left_lookup_prefilters_large_table_only_within_key_limit(
    spark, skewed, large_tables, monkeypatch, limit, narrowed
):
    for name, threshold in {
        "PUSHED_KEYS": 0,
        "BROADCAST_KEYS": limit,
        "BLOOM_KEYS": limit,
    }.items():
        monkeypatch.setattr(joins, name, threshold)
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.left_lookup(
            spark.createDataFrame([(4,), (4,), (-1,)], "id bigint"), skewed, "id"
        )
        assert ("BroadcastHashJoin" in final_plan(joined_df)) == narrowed
    assert collect_tuples(joined_df) == [(-1, None), (4, 4), (4, 4)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_spreads_hot_and_null_keys_without_adaptive_execution(
    spark, skewed, large_tables, how
):
    df = skewed.withColumn("key", when(col("id") % 3 != 1, col("key")))
    lookup_df = spark.range(0, 10_000, 2).select(
        col("id").alias("key"), (col("id") * 7).alias("value")
    )
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_lookup(df, lookup_df, "key", how)
        assert (
            max(
                count
                for _, count in joined_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 90_000 / 16
        )
    assert collect_tuples(joined_df) == collect_tuples(
        df.join(lookup_df, "key", how), *joined_df.columns
    )


def test_null_join_keys_do_not_match(spark):
    df = spark.createDataFrame([(None,), (1,)], "key int")
    assert collect_tuples(lookup(df, df.withColumn("found", lit(True)), "key")) == [
        (None, None),
        (1, True),
    ]


@pytest.mark.parametrize("small", [0, 100])
def test_transitive_closure_of_chain_ending_in_cycle(spark, small):
    edges = spark.createDataFrame(
        [(n, n + 1) for n in range(12)] + [(12, 10)], "src bigint, dst bigint"
    )
    expected = [(a, b) for a in range(13) for b in range(13) if b > a or b >= 10]
    assert collect_tuples(graphs.transitive_closure(edges, small)) == expected


@pytest.mark.parametrize("last_pass", [0, 100, 10_000])
def test_connected_components_of_long_chain_star_and_pair(spark, last_pass):
    expected = [range(2000), range(5000, 8000), range(9000, 9002)]
    edges = (
        [(n, n + 1) for n in expected[0][:-1]]
        + [(n, 6000) for n in expected[1]]
        + [(9001, 9000), (9000, 9001), (-1, -1)]
    )
    nodes_by_component = defaultdict(list)
    components = graphs.connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint"), last_pass
    )
    for node, component in collect_tuples(components):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]


def test_report_aggregates_offers_before_join_and_pushes_down_filters(spark, extract):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            JOBS["property_report"](spark, extract).where("state = 'sold'")
        )
    assert "EqualTo(state,sold)" in plan
    assert "struct<property_id:bigint,price:double>" in plan
    assert plan.index("Join") < plan.index("partial_max")


@pytest.mark.parametrize(
    "name", ["report_this_month", "report_crosstab", "report_drilldown"]
)
@pytest.mark.parametrize(
    ("pushed_keys", "reduction"), [(0, "LeftSemi"), (joins.PUSHED_KEYS, " INSET ")]
)
def test_search_prefilters_offers_before_aggregation(
    spark, extract, monkeypatch, name, pushed_keys, reduction
):
    monkeypatch.setattr(joins, "PUSHED_KEYS", pushed_keys)
    with settings(spark, NO_BROADCAST_CONF):
        pre_aggregation_plan = final_plan(JOBS[name](spark, extract)).partition(
            "partial_max(price"
        )[2]
    assert reduction in pre_aggregation_plan.partition("FileScan")[0]


def test_kpis_use_single_scan(spark, extract):
    assert final_plan(JOBS["dashboard_kpis"](spark, extract)).count("FileScan") == 1


def test_best_offers_apply_window_group_limit_before_shuffle(spark, extract):
    with settings(spark, NO_BROADCAST_CONF):
        assert "row_number(), 3, Partial" in final_plan(
            JOBS["best_acceptable_offers"](spark, extract)
        )


@pytest.mark.parametrize(
    "name",
    [
        "ordered_offers",
        "type_properties",
        "comparable_sales",
        "relisted_properties",
        "buyer_exposure",
        "report_pivot",
    ],
)
def test_large_results_avoid_single_partition_cross_joins_and_python_udfs(
    spark, extract, name
):
    plan = final_plan(JOBS[name](spark, extract))
    main_branch = plan.split("BroadcastExchange")[0]
    assert "SinglePartition" not in main_branch
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "Python", "InPandas")
    )
