"""Predict the probability that an offer is accepted."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from deedflow.functions.dates import days_between
from deedflow.learning.training import (
    TEST,
    TEST_FROM,
    TRAIN,
    Scored,
    in_split,
    save_and_reload,
    split_by_time,
)
from deedflow.model import ACCEPTED, STATUSES
from deedflow.scaling.joins import select_with_foreign_key, salted_lookup
from deedflow.sources.scratch import materialize

# Trees split on thresholds, so a sentinel below all real values lets them treat missing values as a separate case.
_MISSING_VALUE = -1e9


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, using only data available when the offer is made."""
    return {
        "share_of_asking": try_divide("price", "expected_price"),
        "days_listed": days_between(col("listed_at"), col("create_date")),
        "asking": col("expected_price"),
        "days_valid": col("validity"),
        "rooms": col("bedrooms"),
    }


def offer_acceptance_model(
    offers: DataFrame, listings: DataFrame, path: str, test_from: datetime = TEST_FROM
) -> Scored:
    """Train on past offer decisions and predict a ``probability`` for every offer on an existing listing.

    The probability jumps at the price floor and falls again for implausibly high bids, which suits a tree. The model is
    a regression tree on the 0/1 label, so its leaves are acceptance rates; a classification tree would merge all leaves
    where acceptance is the minority class.
    """
    listing_features = select_with_foreign_key(
        listings,
        "property_id",
        "expected_price",
        "bedrooms",
        col("create_date").alias("listed_at"),
    )
    label = when(col("status").isin(*STATUSES), (col("status") == ACCEPTED).cast("int"))
    feature_cols = _feature_columns()
    dataset = salted_lookup(offers, listing_features, "property_id", "inner").select(
        "id",
        split_by_time(label, col("create_date"), test_from).alias("split"),
        label.alias("label"),
        *(
            coalesce(value.cast("double"), lit(_MISSING_VALUE)).alias(name)
            for name, value in feature_cols.items()
        ),
    )
    dataset = materialize(dataset)
    counts = {
        (split, value): count
        for split, value, count in dataset.groupBy("split", "label").count().collect()
    }

    def has_both_labels(split: str) -> bool:
        return (split, 0) in counts and (split, 1) in counts

    auc = None
    if has_both_labels(TRAIN):
        tree = DecisionTreeRegressor(
            predictionCol="probability",
            maxDepth=7,
            maxBins=64,
            minInstancesPerNode=50,
            seed=0,
        )
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
                tree,
            ]
        )
        scored = save_and_reload(
            pipeline.fit(dataset.where(in_split(TRAIN))), path
        ).transform(dataset)
        if has_both_labels(TEST):
            auc = BinaryClassificationEvaluator(
                rawPredictionCol="probability"
            ).evaluate(scored.where(in_split(TEST)))
    else:
        scored = dataset.withColumn("probability", lit(None).cast("double"))

    metrics = dataset.agg(
        count_if(in_split(TRAIN)).alias("train_rows"),
        count_if(in_split(TEST)).alias("test_rows"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
    return Scored(
        scored.select("id", "split", "label", "probability"),
        metrics,
        fitted=has_both_labels(TRAIN),
    )
