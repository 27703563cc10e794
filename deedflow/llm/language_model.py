"""Likelihood scoring with a byte-level context-tree model and a unigram baseline, both trained on the corpus.

Both models are fit on the full training set and then frozen, so scores are independent of row order and partitioning.
Both lowercase A-Z and predict an end-of-text marker. Words are counted by their 64-bit hash.

Null text is treated as empty and consists of only the end-of-text marker. Every row is scored and counted in training
regardless of its id, including duplicates. With no training rows, each byte costs eight bits and the baseline is 0.
Texts are never truncated, other columns are ignored, and empty input produces empty output.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from deedflow.llm import context_tree, documents, lexicons
from deedflow.llm.batches import lengths_to_offsets
from deedflow.llm.lexicons import Lexicon
from deedflow.scaling.joins import BROADCAST_KEYS
from deedflow.sources.scratch import materialize

DEPTH = 4

# This byte never occurs in valid UTF-8. It pads the initial context and serves as the end-of-text marker.
BOUNDARY = b"\xff"


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    smoothing: float = 1.0,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    ``score`` is the text's log10 probability under context trees of ``depth`` bytes. ``bits_per_byte`` is its average
    code length, counting the end-of-text marker as a byte. ``base_score`` is the log10 probability of its ``n_tokens``
    tokens (words plus the marker) under additive ``smoothing``; ``n_known`` of them occur among the ``train_tokens``.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(documents.doc_id(), held_out, documents.utf8())
    flagged_texts = texts.select("text", (~col("held_out")).alias("counted"))

    vocabulary = materialize(
        lexicons.count_units(flagged_texts.where("counted"), _token_hashes).drop(
            "count"
        )
    )
    train_tokens, vocab_size = vocabulary.agg(
        coalesce(F.sum("frequency"), lit(0)), count("*")
    ).first()
    log_prob_gain = log10(col("frequency") / smoothing + 1)
    oov_log_prob = -math.log10(train_tokens / smoothing + vocab_size + 1)

    extract_ngrams = partial(_byte_ngrams, depth=depth)
    model = materialize(
        context_tree.log_probabilities(
            materialize(lexicons.count_units(flagged_texts, extract_ngrams)), depth
        )
    )

    model_lexicons = {
        "words": Lexicon(vocabulary.withColumn("value", log_prob_gain), _token_hashes),
        "bytes": Lexicon(model, extract_ngrams),
    }
    return lexicons.sum_values(texts, model_lexicons, broadcast_keys).select(
        "doc_id",
        "held_out",
        col("words.units").alias("n_tokens"),
        col("words.found").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("words.total") + col("words.units") * oov_log_prob).alias("base_score"),
        col("bytes.total").alias("score"),
        (col("bytes.total") / col("bytes.units") / -math.log10(2)).alias(
            "bits_per_byte"
        ),
    )


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, appending an empty word to each text as its end-of-text marker."""
    tokens = ([*text.lower().split(), b""] for text in texts.to_pylist())
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        for words in tokens
    ]
    return np.concatenate(hashes).view(np.int64), lengths_to_offsets(
        [len(text_hashes) for text_hashes in hashes]
    )


def _byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram for each byte and end-of-text marker, along with per-text offsets.

    Each n-gram is packed into an integer, with the predicted byte in the lowest byte and its context above it.
    """
    padded = [BOUNDARY * 7 + text.lower() + BOUNDARY for text in texts.to_pylist()]
    sliding_windows = [
        np.ndarray(len(text) - 7, ">u8", text, strides=1) for text in padded
    ]
    ngrams = np.concatenate(sliding_windows, dtype=np.uint64)
    ngrams &= np.uint64(2 ** (8 * depth + 8) - 1)
    return ngrams.view(np.int64), lengths_to_offsets(
        [len(text_windows) for text_windows in sliding_windows]
    )
