"""Predict a listing's selling price and days to sell.

Both models are log-linear, so title words, property type, bedrooms and garden have multiplicative effects. All training
rows and words are used. Words are hashed, categories are one-hot encoded, and the Huber loss limits the influence of
outliers such as amounts entered in the wrong unit.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from deedflow.functions import rules
from deedflow.functions.dates import days_between, timestamp_literal
from deedflow.functions.text import title_words
from deedflow.learning.training import (
    TEST,
    TEST_FROM,
    TRAIN,
    Scored,
    in_split,
    save_and_reload,
    split_by_time,
)
from deedflow.sources.scratch import materialize

# The ridge penalty, in rows per unit of the Huber threshold. It shrinks the coefficients of rare title words.
PRIOR_STRENGTH = 4.0
IRLS_ITERATIONS = 4

# Huber threshold: residuals up to twice the median residual or 1%, whichever is larger, get full weight.
_FULL_WEIGHT_MEDIANS = 2.0
_FULL_WEIGHT_MISS = 0.01

_CATEGORICAL_COLUMNS = ["property_type_id", "bedrooms", "garden", "number_known"]
_MIN_HASH_BITS = 12

# Log predictions are clamped to this magnitude so that exp() returns a positive, finite double.
_LOG_RANGE = 700.0


@dataclass(frozen=True)
class Limits:
    """Upper bounds on feature hash bits (colliding words share a weight) and on solver iterations per fit."""

    hash_bits: int = 18
    passes: int = 20


def selling_price_model(
    listings: DataFrame,
    path: str,
    test_from: datetime = TEST_FROM,
    limits: Limits = Limits(),
) -> Scored:
    """Predict the selling price from the description and listing date; the asking price is deliberately excluded."""
    target = when(rules.is_priced_sale(), col("selling_price"))
    years = days_between(timestamp_literal(test_from), col("create_date")) / 365.25
    return _fit_log_linear(
        listings,
        "selling_price",
        target,
        years,
        "predicted_price",
        path,
        test_from,
        limits,
    )


def days_to_sell_model(
    listings: DataFrame,
    path: str,
    test_from: datetime = TEST_FROM,
    limits: Limits = Limits(),
) -> Scored:
    """Predict days to sell, as defined in the report, from the description and the asking price."""
    labeled = listings.withColumn("days_to_sell", rules.days_to_sell())
    target = when(col("days_to_sell") > 0, col("days_to_sell"))
    log_price = log("expected_price")
    return _fit_log_linear(
        labeled,
        "days_to_sell",
        target,
        log_price,
        "predicted_days",
        path,
        test_from,
        limits,
    )


def _fit_log_linear(
    listings: DataFrame,
    actual_col: str,
    target: Column,
    numeric_feature: Column,
    prediction_col: str,
    path: str,
    test_from: datetime,
    limits: Limits,
) -> Scored:
    dataset = listings.withColumn("number_known", numeric_feature.isNotNull()).select(
        "id",
        split_by_time(target, col("write_date"), test_from).alias("split"),
        actual_col,
        log(target).alias("label"),
        title_words(coalesce("name", lit(""))).alias("words"),
        *(
            concat_ws("=", lit(name), col(name).cast("string")).alias(name)
            for name in _CATEGORICAL_COLUMNS
        ),
        coalesce(numeric_feature, lit(0.0)).alias("number"),
    )
    train_df = dataset.where(in_split(TRAIN))
    train_count, median_label = train_df.agg(
        count("*"), percentile_approx("label", 0.5)
    ).first()
    converged = False
    if train_count:
        encoder = _fit_encoder(train_df, limits.hash_bits)
        examples = materialize(encoder.transform(train_df).select("label", "features"))
        regression = _fit_huber(examples, median_label, limits.passes)
        converged = regression.summary.totalIterations < limits.passes
        exp_sql = f"SELECT *, exp(least(greatest(prediction, -{_LOG_RANGE}), {_LOG_RANGE})) AS estimate FROM __THIS__"
        model = PipelineModel(
            [*encoder.stages, regression, SQLTransformer(statement=exp_sql)]
        )
        scored = save_and_reload(model, path).transform(dataset)
    else:
        scored = dataset.withColumn("estimate", lit(None).cast("double"))

    predictions = materialize(
        scored.select("id", "split", actual_col, col("estimate").alias(prediction_col))
    )

    def median_error(log_prediction: Column) -> Column:
        return percentile_approx(
            when(in_split(TEST), F.abs(log_prediction - log(actual_col))), 0.5
        )

    metrics = predictions.agg(
        count_if(in_split(TRAIN)).alias("train_rows"),
        count_if(in_split(TEST)).alias("test_rows"),
        median_error(log(prediction_col)).alias("median_log_error"),
        median_error(lit(median_label)).alias("baseline_log_error"),
        lit(converged).alias("converged"),
    )
    return Scored(predictions, metrics, fitted=train_count > 0)


def _fit_encoder(train_df: DataFrame, max_hash_bits: int) -> PipelineModel:
    """Fit the feature pipeline: the numeric feature, one-hot categories and about one hash bucket per distinct word."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_COLUMNS]
        for suffix in ("index", "columns")
    )
    vocab_size = (
        train_df.select(explode("words").alias("word"))
        .agg(approx_count_distinct("word"))
        .first()[0]
    )
    num_buckets = 2 ** min(max(vocab_size.bit_length(), _MIN_HASH_BITS), max_hash_bits)
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_COLUMNS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=num_buckets, binary=True
        ),
        VectorAssembler(
            inputCols=["number", *one_hot_cols, "present"], outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def _fit_huber(
    examples: DataFrame, median: float, max_iter: int
) -> LinearRegressionModel:
    """Fit a Huber regression by iteratively reweighted least squares (IRLS), capping the influence of large residuals.

    The initial prediction is the median. MLlib's own Huber solver initializes every coefficient to 1, and with this
    many features it needs hundreds of iterations to approach the optimum.
    """
    residual = F.abs(col("label") - col("prediction"))
    scored = examples.withColumn("prediction", lit(median))
    for _ in range(IRLS_ITERATIONS):
        row_count, median_residual = scored.agg(
            count("*"), percentile_approx(residual, 0.5)
        ).first()
        threshold = max(_FULL_WEIGHT_MEDIANS * median_residual, _FULL_WEIGHT_MISS)
        weighted = scored.withColumn(
            "weight", threshold / greatest(residual, lit(threshold))
        ).drop("prediction")
        ridge_params = {
            "regParam": PRIOR_STRENGTH * threshold / row_count,
            "standardization": False,
        }
        model = LinearRegression(
            weightCol="weight", solver="l-bfgs", maxIter=max_iter, **ridge_params
        ).fit(weighted)
        scored = model.transform(examples)
    return model
