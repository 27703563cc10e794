"""Prefilter a corpus to the segments that may be duplicated in another document, with no false negatives.

A window's *minimizer* is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken, 2003). It depends only on the
window's bytes, so if a minimizer is unique to one document, the window is too. Adjacent windows usually share a
minimizer, which leaves about one hash to sort for every sixteen bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from deedflow.llm import pair_sort, text_blocks
from deedflow.llm.batches import merge_intervals, map_batches, run_start_mask
from deedflow.llm.pair_sort import PairRanks, Pairs
from deedflow.llm.text_blocks import CONTENTS_FIELD, SEGMENTS_SCHEMA, Contents
from deedflow.session import get_shuffle_parallelism
from deedflow.sources.scratch import Relay

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_STEP = 2**15
_HASH_BITS = 63


def find_candidate_segments(
    texts: DataFrame, window: int, block_bytes: int, relay: Relay
) -> DataFrame:
    """Return segments of ``texts`` covering all ``window``-byte substrings shared by two ids, with few false positives.

    ``likeness`` is the segment's smallest minimizer, which exact and near duplicates usually share.
    """
    blocks = map_batches(
        texts,
        partial(text_blocks.pack, size=block_bytes, window=window),
        f"{CONTENTS_FIELD}, text binary",
    )
    blocks = relay.store(
        blocks.withColumn("block", monotonically_increasing_id()),
        wave=pair_sort.block_wave_id(),
    )
    n_ranges = min(
        max(blocks.count(), 4 * get_shuffle_parallelism(texts.sparkSession)),
        pair_sort.MAX_RANGES,
    )
    splitters = np.arange(n_ranges)[:, None] * [2**_HASH_BITS // n_ranges, 0]
    rank_relay = relay.beside()
    # Use a single wave: minimizers are smaller than their text, and each extra wave would recompute all of them.
    ranks = pair_sort.rank_in_waves(
        blocks,
        lambda block, *_: _distinct_minimizers(block, window),
        splitters,
        rank_relay,
        waves=1,
    )
    extract_segments = partial(_extract_segments, window=window)
    schema = f"{SEGMENTS_SCHEMA}, likeness bigint"
    segments = relay.store_parts(
        pair_sort.map_with_ranks_in_waves(
            blocks, ranks, extract_segments, schema, (relay, rank_relay)
        )
    )
    rank_relay.clear()
    return segments


def window_minimizers(text: bytes, window: int) -> np.ndarray:
    """Return the minimum k-gram hash in each sliding window of ``text``, where k is two fifths of ``window``."""
    kgram_length = max(2 * window // 5, 1)
    words = text_blocks.uint64_windows(text).copy()
    if kgram_length < 8:
        words <<= np.uint64(64 - 8 * kgram_length)
    hashes = np.zeros(len(text) - kgram_length + 1, np.uint64)
    for shift in [*range(0, kgram_length - 8, 8), max(kgram_length - 8, 0)]:
        hashes ^= hashes >> np.uint64(29)
        hashes += words[shift : shift + len(hashes)]
        hashes *= _GOLDEN_RATIO_64
    n_compared = 1
    kgrams_per_window = window - kgram_length + 1
    while shift := min(n_compared, kgrams_per_window - n_compared):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        n_compared = n_compared + shift
    return hashes


def _minimizer_runs(
    block: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, end offset and a well-distributed hash for each run of windows sharing a minimizer."""
    text = text_blocks.get_block_text(block)
    window_fits = Contents.of(block).fits(window)
    is_boundary = run_start_mask(window_fits)
    starts = []
    run_minimizers = []
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_STEP):
        minimizers = window_minimizers(
            text[offset : offset + _WINDOWS_PER_STEP + window - 1], window
        )
        change_indices = np.flatnonzero(
            run_start_mask(minimizers) | is_boundary[offset : offset + len(minimizers)]
        )
        starts.append(offset + change_indices)
        run_minimizers.append(minimizers[change_indices])
    starts = np.concatenate(starts)
    hashes = np.concatenate(run_minimizers) * _GOLDEN_RATIO_64 >> np.uint64(
        64 - _HASH_BITS
    )
    valid_runs = np.flatnonzero(window_fits[starts])
    return (
        starts[valid_runs],
        starts[valid_runs + 1] + window - 1,
        hashes[valid_runs].view(np.int64),
    )


def _distinct_minimizers(block: pa.RecordBatch, window: int) -> Pairs:
    hashes = np.sort(_minimizer_runs(block, window)[2])
    hashes = hashes[run_start_mask(hashes)]
    return Pairs(hashes, np.zeros_like(hashes))


def _extract_segments(
    block: pa.RecordBatch, answers: PairRanks, window: int
) -> pa.Table:
    contents = Contents.of(block)
    text = text_blocks.get_block_text(block)
    run_starts, run_ends, hashes = _minimizer_runs(block, window)
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(run_start_mask(hashes[order]))
    doc_ids = contents.doc_ids(run_starts)[order]
    is_shared = answers.shared | (
        np.minimum.reduceat(doc_ids, group_starts)
        < np.maximum.reduceat(doc_ids, group_starts)
    )
    shared_runs = np.sort(
        order[np.repeat(is_shared, np.diff(group_starts, append=len(order)))]
    )

    segment_starts, segment_ends = merge_intervals(
        run_starts[shared_runs], run_ends[shared_runs]
    )
    texts = pa.array(
        [
            text[start:end]
            for start, end in zip(segment_starts.tolist(), segment_ends.tolist())
        ],
        pa.binary(),
    )
    min_hashes = np.minimum.reduceat(
        hashes[shared_runs], np.searchsorted(run_starts[shared_runs], segment_starts)
    )
    return pa.table(
        contents.locate(segment_starts) | {"text": texts, "likeness": min_hashes}
    )
