"""Evaluate models on held-out data and check that they handle little or no training data."""

import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, pmod, xxhash64

from deedflow import load_tables
from deedflow.learning import recommendations, segments
from deedflow.plans import models
from tests import samples
from tests.samples import at
from tests.support import read_extract, collect_rows, collect_tuples, write_extract

REGRESSIONS = [
    (models.selling_price_model, "selling_price", "predicted_price", 0.7),
    (models.days_to_sell_model, "days_to_sell", "predicted_days", 0.85),
]


@pytest.mark.parametrize(
    ("job", "actual", "predicted", "share_of_baseline"), REGRESSIONS
)
def test_regression_beats_median_baseline(
    spark, extract, tmp_path, job, actual, predicted, share_of_baseline
):
    predictions = pd.DataFrame(collect_rows(job(spark, extract, tmp_path)))
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    error = np.log(test[predicted] / test[actual]).abs().median()
    baseline = np.log(train[actual].median() / test[actual]).abs().median()
    assert error <= share_of_baseline * baseline
    assert (
        np.isfinite(predictions[predicted]).all() and (predictions[predicted] > 0).all()
    )

    metrics = load_tables(spark, tmp_path).quality.first()
    assert (metrics.train_rows, metrics.test_rows) == (len(train), len(test))
    assert (metrics.median_log_error, metrics.baseline_log_error) == pytest.approx(
        (error, baseline), rel=0.03
    )
    assert PipelineModel.load(metrics.model_path).stages


def test_held_out_prices_do_not_leak_into_predictions(spark, crowded_extract, tmp_path):
    tables = read_extract(crowded_extract)
    before = {
        row["id"]: row
        for row in collect_rows(models.selling_price_model(spark, crowded_extract))
    }
    for listing in tables["listings"]:
        listing["expected_price"] += 1000
        if before[listing["id"]]["split"] == "test":
            listing["selling_price"] *= 50
    after = collect_rows(
        models.selling_price_model(spark, write_extract(tmp_path, tables))
    )
    assert [row["predicted_price"] for row in after] == pytest.approx(
        [before[row["id"]]["predicted_price"] for row in after]
    )


def test_learns_rare_type_and_district_number_despite_noisy_titles_and_outliers(
    spark, tmp_path
):
    def make_listing(n: int) -> tuple:
        type_id = 2 if n % 500 == 0 else 1
        district = 7 if n % 3 else 1
        price = (
            100.0 * {1: 1, 2: 3}[type_id] * {1: 2, 7: 1}[district] * (1 + n % 11 / 500)
        )
        name = f"District {district} " + " ".join(
            f"w{(n * step + step) % 6007}" for step in range(1, 15)
        )
        sale = (
            (price * (1e6 if n % 97 == 1 else 1), "sold")
            if n < 10_000
            else (None, "new")
        )
        return (
            n,
            name,
            1.0,
            *sale,
            type_id,
            2,
            False,
            None,
            at("2023-01-01"),
            at("2023-02-01"),
        )

    source = write_extract(
        tmp_path,
        {"listings": samples.table("listings", *map(make_listing, range(10_003)))},
    )
    unsold = collect_tuples(
        models.selling_price_model(spark, source).where("split = 'score'"),
        "id",
        "predicted_price",
    )
    assert [price for _, price in unsold] == pytest.approx([300, 100, 200], rel=0.1)


def test_predictions_are_null_without_training_data(spark, village):
    assert (
        collect_tuples(models.selling_price_model(spark, village), "predicted_price")
        == [(None,)] * 6
    )
    assert (
        collect_tuples(
            models.offer_acceptance_model(spark, village), "split", "probability"
        )
        == [("score", None)] * 8
    )


def test_single_training_row_gives_predictions_for_all_listings(spark, village):
    predictions = models.selling_price_model(spark, village, test_from=at("2024-02-15"))
    assert [
        price for (price,) in collect_tuples(predictions, "predicted_price")
    ] == pytest.approx([1900.0] * 6)


def test_accepted_offers_get_higher_probabilities(spark, extract, tmp_path):
    predictions = pd.DataFrame(
        collect_rows(models.offer_acceptance_model(spark, extract, tmp_path))
    )
    test = predictions[predictions.split == "test"]
    accepted = test.label == 1
    auc = (test.probability.rank()[accepted].mean() - (accepted.sum() + 1) / 2) / (
        ~accepted
    ).sum()
    assert auc >= 0.75
    assert predictions.probability.between(0, 1).all()
    assert load_tables(spark, tmp_path).quality.first().area_under_roc == pytest.approx(
        auc
    )


def test_segments_converge_with_low_within_cluster_variance(spark, extract, tmp_path):
    buyers = pd.DataFrame(collect_rows(models.buyer_segments(spark, extract, tmp_path)))
    features = buyers[list(segments.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(buyers)), buyers.segment]
    assert list(centroids.index) == list(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    assert collect_tuples(
        load_tables(spark, tmp_path).segment_profiles, "segment", "buyers"
    ) == sorted(Counter(buyers.segment).items())


def test_identical_buyers_share_a_segment(spark, tmp_path):
    offers = samples.table(
        "offers", *((n, 1, n, 100.0) for n in range(10)), (10, 1, 10, 0.0)
    )
    assert (
        collect_tuples(
            models.buyer_segments(spark, write_extract(tmp_path, {"offers": offers})),
            "segment",
        )
        == [(0,)] * 10
    )


@pytest.mark.parametrize("source", ["extract", "crowded_extract"])
def test_recommends_top_listings_per_keyword_excluding_own_bids(spark, request, source):
    folder = request.getfixturevalue(source)
    tables = load_tables(spark, folder)
    tokenized_df = tables.listings.select(
        "id", "state", recommendations.title_words(col("name")).alias("words")
    )
    words = {row["id"]: row["words"] for row in collect_rows(tokenized_df)}
    for_sale = {
        row["id"] for row in collect_rows(tokenized_df) if row["state"] == "new"
    }
    doc_freq, for_sale_freq = (
        Counter(word for listing in ids for word in words[listing])
        for ids in (words, for_sale)
    )
    bids = defaultdict(set)
    scores = defaultdict(Counter)
    keywords = {}
    for offer in collect_rows(tables.offers):
        bids[offer["partner_id"]].add(offer["property_id"])
    for buyer, own_bids in bids.items():
        tf = Counter(
            word
            for listing in own_bids
            for word in words.get(listing, [])
            if for_sale_freq[word] >= 3
        )
        keywords[buyer] = max(
            tf,
            key=lambda word: (tf[word] * math.log(len(words) / doc_freq[word]), word),
            default="",
        )
        for keyword in {keywords[buyer], ""}:
            scores[keyword].update(own_bids & for_sale)

    expected = []
    popular = sorted(for_sale, key=lambda listing: (-scores[""][listing], listing))
    for buyer, keyword in keywords.items():
        top = sorted(
            set(scores[keyword]) - bids[buyer],
            key=lambda listing: (-scores[keyword][listing], listing),
        )[:3]
        fallbacks = islice(
            (
                listing
                for listing in popular
                if listing not in bids[buyer] and listing not in top
            ),
            3,
        )
        recs = [
            *((listing, keyword) for listing in top),
            *((listing, "") for listing in fallbacks),
        ][:3]
        expected += [
            (buyer, rank, listing, word, scores[word][listing])
            for rank, (listing, word) in enumerate(recs, 1)
        ]
        assert len(recs) == min(3, len(for_sale - bids[buyer]))
    assert collect_tuples(
        models.recommend_properties(spark, folder, places=3)
    ) == sorted(expected)


def test_recommendations_beat_popularity_baseline_on_held_out_bids(spark, extract):
    tables = load_tables(spark, extract)
    is_holdout = pmod(xxhash64("partner_id", "property_id"), lit(5)) == 0
    train, holdout = (
        set(collect_tuples(tables.offers.where(split), "partner_id", "property_id"))
        for split in (~is_holdout, is_holdout)
    )
    recs_df = recommendations.recommend_properties(
        tables.offers.where(~is_holdout), tables.listings
    )

    for_sale = {
        listing
        for (listing,) in collect_tuples(tables.listings.where("state = 'new'"), "id")
    }
    popular = [
        listing
        for listing, _ in Counter(
            listing for _, listing in train if listing in for_sale
        ).most_common()
    ]
    baseline = {
        pair
        for buyer in {buyer for buyer, _ in train}
        for pair in [
            (buyer, listing) for listing in popular if (buyer, listing) not in train
        ][:5]
    }
    assert len(
        holdout & set(collect_tuples(recs_df, "partner_id", "property_id"))
    ) > 1.5 * len(holdout & baseline)
