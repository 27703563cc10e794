"""Buyer segmentation by bid frequency, price level and win rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from deedflow.model import ACCEPTED
from deedflow.sources.scratch import materialize, materialize_and_count

FEATURES = ("log_offers", "mean_log_price", "win_rate")

# A smaller standard deviation is floating-point rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def buyer_features(offers: DataFrame) -> DataFrame:
    return (
        offers.where(col("price") > 0)
        .groupBy("partner_id")
        .agg(
            log(count("*")),
            avg(log("price")),
            count_if(col("status") == ACCEPTED) / count("*"),
        )
        .toDF("partner_id", *FEATURES)
    )


def buyer_segments(offers: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each buyer's features and ``segment``, assigned by k-means on the standardized features."""
    buyers, buyer_count = materialize_and_count(buyer_features(offers))
    if buyer_count < 2:
        return buyers.withColumn("segment", lit(0))
    stats = buyers.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()

    def standardize(name: str) -> Column:
        mean, stddev = stats[name]
        return (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)

    features_df = buyers.withColumn(
        "features", array_to_vector(array(*map(standardize, FEATURES)))
    )
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=0
    ).fit(features_df)
    return materialize(model.transform(features_df).drop("features"))


def segment_profiles(segmented_buyers: DataFrame) -> DataFrame:
    """Return the buyer count and feature means for each segment."""
    return segmented_buyers.groupBy("segment").agg(
        count("*").alias("buyers"), *(avg(name).alias(name) for name in FEATURES)
    )
