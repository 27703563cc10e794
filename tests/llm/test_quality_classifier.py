import math
import zlib
from functools import reduce

import pytest
from pyspark.sql.functions import col, when

from deedflow.llm import documents, jobs, quality_classifier
from deedflow.llm.quality_classifier import SubwordClassifier, TrainingConfig
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)

SMALL_TRAINING = TrainingConfig(bucket_bits=16, max_updates=600)


def make_junk_text(seed: int) -> str:
    """Generate low-quality text: prose with symbols between words, or a few heavily repeated words."""
    words = make_prose(seed, 40).split()
    return (
        "### ".join(words)
        if seed % 4
        else " ".join(word for word in words[:4] for _ in range(10))
    )


def make_examples(ids: range) -> list[tuple[int, str, int]]:
    return [
        (n, make_prose(n, 40), 1) if n % 2 else (n, make_junk_text(n), 0) for n in ids
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def fitted(spark, config=SMALL_TRAINING):
    rows = make_examples(range(60))
    docs = make_documents_df(spark, [row[:2] for row in rows])
    labels = make_labels_df(spark, [row[::2] for row in rows])
    return quality_classifier.fit(docs, labels, "quality", config)


def test_classifies_held_out_documents_without_label_leakage(spark, extract):
    docs, labels = (
        documents.read_table(spark, extract, name) for name in ("documents", "labels")
    )
    scored = jobs.score_quality(spark, extract)
    held_out = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(held_out) > 50 and {row.quality for row in held_out} == {0, 1}
    assert sum(row.predicted == row.quality for row in held_out) >= 0.97 * len(held_out)

    flipped_label = when(documents.in_fold(0, 5), 1 - col("quality")).otherwise(
        col("quality")
    )
    model = jobs.fit_quality(
        docs.repartition(3), labels.withColumn("quality", flipped_label)
    )
    assert row_multiset(docs.select("doc_id", model.score())) == row_multiset(
        scored, "doc_id", "score"
    )


def test_reloaded_model_rejects_unseen_junk_and_preserves_columns(spark, tmp_path):
    rows = make_examples(range(100, 140))
    docs = with_clashing_columns(make_documents_df(spark, [row[:2] for row in rows]))
    fitted(spark).save(spark, tmp_path)
    accepted = SubwordClassifier.load(spark, tmp_path).keep_accepted(docs)
    assert accepted.columns == docs.columns
    assert sorted(row_multiset(accepted, "doc_id", "score")) == [
        (n, "score") for n, _, label in rows if label
    ]


def test_score_is_softmax_of_projected_mean_embedding(spark):
    model = quality_classifier.fit_examples(
        [(text.encode(), label) for _, text, label in make_examples(range(20))],
        SMALL_TRAINING,
    )
    text = make_prose("mixed", 60_000) + make_junk_text(1) * 1_200
    words = text.split()
    hashes = []
    multiplier = 0x9E3779B1
    for prev_word, word in zip([None, *words], words):
        padded = " \N{DITTO MARK}\N{DITTO MARK} " if word == prev_word else f" {word} "
        ngrams = (
            padded[start : start + size]
            for size in (3, 4, 5)
            for start in range(len(padded) - size + 1)
        )
        hashes.append(zlib.crc32(padded.strip().encode()))
        hashes.extend(
            reduce(lambda acc, char: acc * multiplier + ord(char), ngram, 0)
            for ngram in ngrams
        )
    buckets = [
        value * multiplier % 2**32 >> 32 - SMALL_TRAINING.bucket_bits
        for value in hashes
    ]
    negative_logit, positive_logit = (
        model.output @ model.embeddings[buckets].astype(float).mean(axis=0) + model.bias
    )
    expected = 1 / (1 + math.exp(negative_logit - positive_logit))
    assert make_documents_df(spark, [(1, text)]).select(model.score()).first()[
        0
    ] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    ("bounds", "size"), [({"max_examples": 7}, 7), ({"max_bytes": 450}, 4)]
)
def test_sample_respects_limits_without_truncating_texts(spark, bounds, size):
    docs = make_documents_df(spark, [(n, "x" * 100) for n in range(30)])
    labels = make_labels_df(spark, [(n, 1) for n in range(30)])
    assert (
        quality_classifier._sample_examples(
            docs, labels, "quality", TrainingConfig(**bounds)
        )
        == [(b"x" * 100, 1)] * size
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    invalid_labels = [
        (None, 1),
        (9002, None),
        (9003, 7),
        (9005, 0),
        (9005, 1),
        (404, 0),
    ]
    labels = make_labels_df(
        spark, [(9001, 0), (9004, 1), (9004, 1), (9006, 1), *invalid_labels]
    )
    scores = docs.select(
        "text", quality_classifier.fit(docs, labels, "quality", SMALL_TRAINING).score()
    ).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for text, score in scores if not text] == pytest.approx([3 / 5] * 2)


def test_empty_training_set(spark):
    model = quality_classifier.fit(
        make_documents_df(spark, []),
        make_labels_df(spark, []),
        "quality",
        SMALL_TRAINING,
    )
    assert (
        make_documents_df(spark, [(1, "any text")]).select(model.score()).first()[0]
        == 0.5
    )
    assert model.keep_accepted(make_documents_df(spark, [])).collect() == []
