"""Jobs that fit models and score with them.

A supervised job publishes ``predictions`` and a one-row ``quality`` table in ``output``; the latter also names the
folder of the saved model.
"""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from deedflow.learning import acceptance, listing_models, recommendations, segments
from deedflow.learning.listing_models import Limits
from deedflow.learning.training import TEST_FROM, Scored
from deedflow.sources.scratch import output_folder
from deedflow.sources.snapshots import load_tables, publish_once
from deedflow.tables import Changes, Tables

log = logging.getLogger(__name__)


def _train_and_score(
    fit: Callable[..., Scored],
    inputs: list[str],
    spark: SparkSession,
    source: str,
    output: str | None,
    test_from: datetime,
    *options: object,
) -> DataFrame:
    output = output_folder(spark, fit.__name__, output)

    def work(tables: Tables) -> Changes:
        path = f"{output}/models/{uuid.uuid4().hex}"
        scored = fit(*(tables[name] for name in inputs), path, test_from, *options)
        quality = scored.quality.withColumn(
            "model_path", when(lit(scored.fitted), path)
        )
        return {"predictions": scored.predictions, "quality": quality}

    published = publish_once(
        spark, fit.__name__, source, output, work, test_from, *options
    )
    log.info(
        "held-out quality of %s: %s", fit.__name__, published.quality.first().asDict()
    )
    return published.predictions


def selling_price_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_from: datetime = TEST_FROM,
    hash_bits: int = Limits.hash_bits,
    passes: int = Limits.passes,
) -> DataFrame:
    """Learn what properties sell for, and value every listing independently of its asking price."""
    fit = listing_models.selling_price_model
    limits = Limits(hash_bits, passes)
    return _train_and_score(fit, ["listings"], spark, source, output, test_from, limits)


def days_to_sell_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_from: datetime = TEST_FROM,
    hash_bits: int = Limits.hash_bits,
    passes: int = Limits.passes,
) -> DataFrame:
    """Learn how long properties take to sell, and predict it for every listing."""
    fit = listing_models.days_to_sell_model
    limits = Limits(hash_bits, passes)
    return _train_and_score(fit, ["listings"], spark, source, output, test_from, limits)


def offer_acceptance_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Learn which offers get accepted, and give every offer a probability by which managers can sort their queue."""
    return _train_and_score(
        acceptance.offer_acceptance_model,
        ["offers", "listings"],
        spark,
        source,
        output,
        test_from,
    )


def buyer_segments(
    spark: SparkSession, source: str, output: str | None = None, count: int = 6
) -> DataFrame:
    """Sort buyers into segments, and publish each segment's size and mean features as ``segment_profiles``."""

    def work(tables: Tables) -> Changes:
        buyers = segments.buyer_segments(tables.offers, count)
        return {
            "buyer_segments": buyers,
            "segment_profiles": segments.segment_profiles(buyers),
        }

    return publish_once(
        spark, "buyer_segments", source, output, work, count
    ).buyer_segments


def recommend_properties(
    spark: SparkSession, source: str, places: int = 5
) -> DataFrame:
    """Suggest to each buyer a few properties for sale that they haven't bid on but similar buyers have."""
    tables = load_tables(spark, source)
    return recommendations.recommend_properties(tables.offers, tables.listings, places)
