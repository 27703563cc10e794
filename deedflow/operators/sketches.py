"""Approximate aggregations that shuffle compact sketches instead of every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    try_divide,
    xxhash64,
)

from deedflow.clock import Clock
from deedflow.functions import rules
from deedflow.functions.dates import month_label
from deedflow.operators.bidding import with_type_and_month

# 2^14 HyperLogLog registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

_HASH_BUCKETS = 16_384


def approx_distinct_buyers(
    offers: DataFrame, listings: DataFrame, clock: Clock
) -> DataFrame:
    """Return exact offer counts and estimated distinct ``buyers`` by type and month, with subtotals for both.

    One HyperLogLog sketch is built per type and month, and subtotals are computed by merging those sketches.
    """
    dimensions = ["property_type_id", "month"]
    group_sketches = (
        with_type_and_month(offers, listings, clock)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("offer_count"),
            hll_sketch_agg("partner_id", _LOG_REGISTERS).alias("sketch"),
        )
        .withColumn("month", month_label("month"))
    )
    return (
        group_sketches.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_id"),
            F.sum("offer_count").alias("offer_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select("grouping_id", *dimensions, "offer_count", "buyers")
    )


def approx_sale_quantiles(
    listings: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate percentiles of ``selling_price`` and ``days_to_sell`` over the priced sales of each property type."""
    sales = listings.where(rules.is_priced_sale()).withColumn(
        "days_to_sell", rules.days_to_sell()
    )
    unpivoted = sales.unpivot(
        "property_type_id", ["selling_price", "days_to_sell"], "measure", "value"
    )
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], _RANK_ACCURACY
    )
    return (
        unpivoted.where(col("value").isNotNull())
        .groupBy("property_type_id", "measure")
        .agg(
            count("*").alias("value_count"),
            arrays_zip(lit(list(percents)), estimates).alias("points"),
        )
        .select("*", inline("points").alias("percent", "estimate"))
        .select("property_type_id", "measure", "percent", "value_count", "estimate")
    )


def approx_busiest_keys(offers: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: the buyers and properties that account for at least ``share`` of all offers.

    The first pass counts offers in a fixed number of hash buckets. A key can only reach the threshold if its bucket
    does, so the second pass groups just the keys in those buckets. No heavy hitter is missed, and the counts are exact.
    """
    keys = (
        offers.select(
            col("partner_id").alias("buyer"), col("property_id").alias("property")
        )
        .unpivot([], ["buyer", "property"], "kind", "key_id")
        .withColumn("bucket", pmod(xxhash64("kind", "key_id"), lit(_HASH_BUCKETS)))
    )
    bucket_sizes = dict(keys.groupBy("bucket").count().collect())
    total_offers = sum(bucket_sizes.values()) // 2
    return (
        keys.where(
            col("bucket").isin(
                [
                    bucket
                    for bucket, size in bucket_sizes.items()
                    if size / total_offers >= share
                ]
            )
        )
        .groupBy("kind", "key_id")
        .agg(count("*").alias("estimated_offers"))
        .withColumn("total_offers", lit(total_offers).cast("bigint"))
        .where(try_divide("estimated_offers", "total_offers") >= share)
    )
