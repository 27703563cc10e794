"""A supervised text classifier over subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A document is represented by the mean embedding of its hashed words and their character n-grams, which a softmax layer
maps to class probabilities. Both layers are trained by stochastic gradient descent (SGD) on a bounded sample of
labelled documents. Scoring is a single pass over the full texts with no shuffle, and uses only the text.

A null or empty text has no features and is scored with the sample's prior for label 1. With no labels every text
scores 0.5, and with a single class every text gets the smoothed prior. Labels that are null, conflicting or not
0 or 1 are ignored. Duplicate rows count as one training example, but each is scored.
Other columns are neither read nor changed.
"""

import io
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from deedflow.llm import documents
from deedflow.llm.batches import make_row_udf
from deedflow.sources.files import Folder

THRESHOLD = 0.3

_MODEL_FILE = "subword-classifier.npz"
_NGRAM_SIZES = range(3, 6)
_WORDS_PER_STEP = 50_000
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)

# Special token for a word that repeats the previous one. A mean embedding could not otherwise detect such repetition.
_DITTO = "\N{DITTO MARK}\N{DITTO MARK}".encode()


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training.

    The sample is the labelled documents with the lowest seeded hash, untruncated, within ``max_examples`` and ``max_bytes``.
    Training runs as many full epochs as ``max_updates`` SGD steps allow, but at least one and at most ``max_epochs``.
    By default a small sample gets 25 epochs and a full one 3, and every sampled document is used.
    """

    max_examples: int = 4_000
    max_bytes: int = 32 * 2**20
    bucket_bits: int = 20
    dimensions: int = 8
    max_epochs: int = 25
    max_updates: int = 12_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SubwordClassifier":
        return cls(**np.load(io.BytesIO(Folder(spark, folder).read(_MODEL_FILE))))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model on any file system the session can access. ``folder`` must not already contain a model."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        Folder(spark, folder).create(_MODEL_FILE, buffer.getvalue())

    def score(self, column: str = "text") -> Column:
        """Return the probability of label 1 for each text in ``column``.

        The output layer is linear, so it is applied to each bucket's embedding in advance. Only one number per bucket
        is broadcast to the executors: 4 MB by default, regardless of corpus size.
        """
        margins = SparkSession.active().sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )
        bucket_bits = len(self.embeddings).bit_length() - 1
        bias = float(self.bias[1] - self.bias[0])

        def predict_probability(text: bytes) -> float:
            total = count = 0
            for buckets in _hash_features(text, bucket_bits):
                total = total + margins.value.take(buckets).sum(dtype=float)
                count = count + len(buckets)
            return float(_softmax(np.array([0, bias + total / max(count, 1)]))[1])

        return make_row_udf(predict_probability, "double", pa.float64())(
            documents.utf8(column)
        )

    def keep_accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving all columns."""
        return docs.where(self.score() >= threshold)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier on the 0/1 column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``."""
    return fit_examples(_sample_examples(docs, labels, label_col, config), config)


def fit_examples(
    examples: Sequence[tuple[bytes, int]], config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Minimise cross-entropy with SGD, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions)).astype(
        np.float32
    )
    class_counts = np.bincount([label for _, label in examples], minlength=2)
    bias = np.log((class_counts + 1) / (class_counts.sum() + 2)).astype(np.float32)

    bags = [
        (*_bag_of_features(text, config.bucket_bits), label)
        for text, label in examples
        if text.strip() and class_counts.all()
    ]
    epochs = max(1, min(config.max_epochs, config.max_updates // max(len(bags), 1)))
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_index in enumerate(example_order):
        buckets, frequencies, label = bags[example_index]
        learning_rate = config.learning_rate * (1 - step / len(example_order))
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(output @ hidden + bias)
        error[label] -= 1
        # Divide by the squared norm of the frequencies so the mean embedding's step size is independent of document length.
        embeddings[buckets] = vectors - np.outer(
            frequencies * (learning_rate / (frequencies @ frequencies)), error @ output
        )
        output -= np.outer(error, hidden) * (learning_rate / (1 + hidden @ hidden))
    return SubwordClassifier(embeddings, output, bias)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, config: TrainingConfig
) -> list[tuple[bytes, int]]:
    """Sample training examples by id and size alone, so that only the sampled texts are shuffled and collected."""
    valid_labels = labels.select(
        documents.doc_id(), col(label_col).try_cast("int").alias("label")
    ).where("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sizes = docs.select(
        documents.doc_id(),
        documents.document_key(),
        octet_length(documents.text()).alias("size"),
    )
    sample_key = xxhash64(lit(config.seed), "document").alias("draw")
    candidates = (
        sizes.distinct()
        .join(valid_labels.where("label = highest"), "doc_id")
        .select(sample_key, "size", "label")
    )
    sampled_rows = (
        candidates.where(col("size") <= config.max_bytes)
        .orderBy("draw")
        .take(config.max_examples)
    )
    cumulative_bytes = accumulate(row["size"] for row in sampled_rows)
    labels_by_key = {
        row["draw"]: row["label"]
        for row, total in zip(sampled_rows, cumulative_bytes)
        if total <= config.max_bytes
    }

    selected_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(labels_by_key, pa.int64())})
    )
    texts = docs.select(documents.document_key(), documents.utf8()).select(
        sample_key, "text"
    )
    texts = (
        texts.join(broadcast(selected_keys), "draw", "left_semi")
        .dropDuplicates(["draw"])
        .collect()
    )
    return [(bytes(row["text"]), labels_by_key[row["draw"]]) for row in sorted(texts)]


def _hash_features(text: bytes, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word and of the character n-grams of its space-padded form, in chunks of words."""
    words = text.split()
    words[1:] = [
        _DITTO if word == previous else word for previous, word in zip(words, words[1:])
    ]
    for start in range(0, len(words), _WORDS_PER_STEP):
        chunk = words[start : start + _WORDS_PER_STEP]
        hashes = [np.fromiter(map(zlib.crc32, chunk), np.uint32, len(chunk))]
        code_points = np.frombuffer(
            b" ".join([b"", *chunk, b""]).decode(errors="replace").encode("utf-32-le"),
            np.uint32,
        )
        rolling_hashes = code_points[:-1] * _MULTIPLIER + code_points[1:]
        within_word = np.ones(len(code_points) - 1, bool)
        for size in _NGRAM_SIZES:
            rolling_hashes = rolling_hashes[:-1] * _MULTIPLIER + code_points[size - 1 :]
            within_word = within_word[:-1] & (code_points[size - 2 : -1] != _SPACE)
            hashes.append(rolling_hashes[within_word])
        yield np.concatenate(hashes) * _MULTIPLIER >> np.uint32(32 - bucket_bits)


def _bag_of_features(text: bytes, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    buckets, counts = np.unique(
        np.concatenate(list(_hash_features(text, bucket_bits))), return_counts=True
    )
    return buckets, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()
