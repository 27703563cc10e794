"""Shared helpers for the supervised models: time-based train/test splits and model persistence."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from deedflow.functions.dates import timestamp_literal

TRAIN, TEST, SCORE = "train", "test", "score"

# Labelled rows at or after this UTC timestamp are held out for evaluation.
TEST_FROM = datetime(2023, 10, 1)


@dataclass(frozen=True)
class Scored:
    """Predictions for every row, and a single row of evaluation metrics on the test set.

    Without usable training data, ``fitted`` is false and the predictions are null.
    """

    predictions: DataFrame
    quality: DataFrame
    fitted: bool


def split_by_time(label: Column, time: Column, test_from: datetime) -> Column:
    """Assign rows to the train or test split by time. Rows with a null label or time are only scored."""
    return (
        when(label.isNull() | time.isNull(), SCORE)
        .when(time < timestamp_literal(test_from), TRAIN)
        .otherwise(TEST)
    )


def in_split(split: str) -> Column:
    return col("split") == split


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save and reload the model. Scoring with the saved copy ensures later jobs get the same scores from ``path``."""
    model.save(path)
    return PipelineModel.load(path)
