"""Suffix sorting by distributed prefix doubling (Manber and Myers, 1993), up to a given depth.

A position's initial rank is its first few bytes, read as an integer. Each round pairs the rank at every position with
the rank at a fixed offset, sorts the pairs globally, and uses each pair's sort position as the new rank, which
represents a prefix about twice as long. A position becomes inactive once its prefix is unique or would extend past the
end of its segment. At full depth, equal ranks identify the suffix array intervals that share a prefix of that length.

Between rounds, each block is dictionary-encoded: sorted distinct ``ranks``, plus a code per position that indexes them.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, monotonically_increasing_id

from deedflow.llm import pair_sort, text_blocks
from deedflow.llm.batches import (
    Batches,
    merge_intervals,
    lists,
    map_batches,
    run_start_mask,
)
from deedflow.llm.pair_sort import PairRanks, Pairs
from deedflow.llm.text_blocks import CONTENTS_FIELD, DOCUMENT_FIELD, Contents
from deedflow.sources.scratch import Relay

# Pack two codes and a block position into one integer, which sorts several times faster than three separate keys.
_CODE_BITS = 21
MAX_BLOCK_BYTES = 2**_CODE_BITS

_INACTIVE = -1
_FIRST_WIDTH = 7
_SAMPLES_PER_RANGE = 32

# Spark assigns files to tasks by size. A block of duplicates is tiny on disk but takes as long to process as any other.
_BLOCKS_PER_FILE = 4

_SAMPLE_FIELD = "sample array<struct<left: bigint, right: bigint>>"
_PACKED_SCHEMA = f"{CONTENTS_FIELD}, text binary"
_ENCODED_SCHEMA = f"{CONTENTS_FIELD}, codes binary, ranks binary, {_SAMPLE_FIELD}"
_RANKED_SCHEMA = f"block bigint, {_ENCODED_SCHEMA}"
_SPANS_SCHEMA = f"{DOCUMENT_FIELD}, start bigint, stop bigint"


def prefix_widths(depth: int) -> list[int]:
    """Return the prefix width in bytes for the initial ranks and each round, e.g. ``[7, 13, 25, 50]`` for depth 50."""
    widths = [(depth + 1) // 2, depth]
    while widths[0] > _FIRST_WIDTH:
        widths.insert(0, (widths[0] + 1) // 2)
    return widths


def find_later_occurrences(
    segments: DataFrame, depth: int, block_bytes: int, relay: Relay
) -> DataFrame:
    """Return ``(document, start, stop)`` spans covering ``depth``-byte substrings that also occur under a smaller id.

    Co-locating ``segments`` with matching content reduces the number of pairs shuffled. Spans may overlap.
    """
    widths = prefix_widths(depth)
    offsets = [next_width - width for width, next_width in pairwise(widths)]
    texts = map_batches(
        segments,
        partial(text_blocks.pack, size=block_bytes, window=depth),
        _PACKED_SCHEMA,
    )
    # Rebalance before ranking to avoid skew: a task with the duplicates of a long text packs far more blocks.
    init_blocks = partial(
        _build_initial_blocks, size=block_bytes, width=widths[0], offset=offsets[0]
    )
    blocks = map_batches(
        texts.hint("rebalance"), init_blocks, _ENCODED_SCHEMA
    ).withColumn("block", monotonically_increasing_id())
    blocks = relay.store(blocks, _BLOCKS_PER_FILE, pair_sort.block_wave_id())
    rank_relay = relay.beside()
    for width, offset, next_offset in zip(widths, offsets, [*offsets[1:], None]):
        splitters = pair_sort.choose_splitters(
            blocks.select(inline("sample")), _SAMPLES_PER_RANGE
        )
        step = _DoublingRound(width, offset, next_offset, block_bytes)
        blocks = blocks.drop("sample")
        sort_input = blocks if next_offset is None else blocks.drop("contents")
        pair_ranks = pair_sort.rank_in_waves(
            sort_input, step.pairs, splitters, rank_relay
        )
        map_args = (
            (step.spans, _SPANS_SCHEMA)
            if next_offset is None
            else (step.rerank, _RANKED_SCHEMA)
        )
        store_args = (
            () if next_offset is None else (_BLOCKS_PER_FILE, pair_sort.block_wave_id())
        )
        blocks = relay.store_parts(
            pair_sort.map_with_ranks_in_waves(
                blocks, pair_ranks, *map_args, (relay, rank_relay)
            ),
            *store_args,
        )
        rank_relay.clear()
    return blocks


def _initial_ranks(block: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions with a full ``width``-byte prefix, and those prefixes as integers."""
    positions = np.flatnonzero(Contents.of(block).fits(width))
    prefixes = text_blocks.uint64_windows(
        text_blocks.get_block_text(block), ">"
    ) >> np.uint64(64 - 8 * width)
    return positions, prefixes.view(np.int64)[positions]


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle (lowest bytes first) and compress with zstd. Bytes of equal significance tend to be similar."""
    return zstandard.compress(
        np.concatenate([*values.view(np.uint8).reshape(-1, values.itemsize).T]), 1
    )


def _decompress(compressed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    planes = np.frombuffer(
        zstandard.decompress(compressed.as_buffer()), np.uint8
    ).reshape(np.dtype(dtype).itemsize, -1)
    return np.column_stack(planes).view(dtype).ravel()


def _scatter(codes: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    dense_codes = np.full(size, _INACTIVE, np.int32)
    dense_codes[positions] = codes
    return dense_codes


def _paired_positions(
    codes: np.ndarray, offset: int, first: int = 0, stop: int = MAX_BLOCK_BYTES
) -> np.ndarray:
    """Return the positions with a code in ``[first, stop)`` for which ``position + offset`` is also active."""
    left = codes[: len(codes) - offset]
    return np.flatnonzero(
        (left >= first) & (left < stop) & (codes[offset:] != _INACTIVE)
    )


def _sample_pairs(
    codes: np.ndarray, ranks: np.ndarray, offset: int, block_bytes: int
) -> pa.ListArray:
    """Sample the next round's pairs at a rate that gives each sort range about one block's worth of pairs."""
    positions = _paired_positions(codes, offset)
    sample_size = -(-len(positions) * _SAMPLES_PER_RANGE // block_bytes)
    sampled = np.random.default_rng(len(positions)).choice(positions, sample_size)
    pairs = pa.StructArray.from_arrays(
        [ranks[codes[sampled]], ranks[codes[sampled + offset]]], ["left", "right"]
    )
    return lists(np.array([0, sample_size]), pairs)


def _build_initial_blocks(
    texts: Batches, size: int, width: int, offset: int
) -> Batches:
    for block in (batch.slice(row, 1) for batch in texts for row in range(len(batch))):
        positions, initial_ranks = _initial_ranks(block, width)
        ranks, codes = np.unique(initial_ranks, return_inverse=True)
        codes = _scatter(codes, positions, Contents.of(block).offsets[-1])
        yield pa.record_batch(
            {"contents": block["contents"], **_encode_block(codes, ranks, offset, size)}
        )


def _encode_block(
    codes: np.ndarray, ranks: np.ndarray, offset: int, block_bytes: int
) -> dict[str, list | pa.Array]:
    return {
        "codes": [_compress(codes - _INACTIVE)],
        "ranks": [_compress(np.diff(ranks, prepend=0))],
        "sample": _sample_pairs(codes, ranks, offset, block_bytes),
    }


def _decode_codes(block: pa.RecordBatch) -> np.ndarray:
    codes = _decompress(block["codes"][0], np.int32)
    codes += _INACTIVE
    return codes


class _DoublingRound:
    """Per-block operations for one prefix-doubling round, run before and after the global sort."""

    def __init__(
        self, width: int, offset: int, next_offset: int | None, block_bytes: int
    ) -> None:
        self._width = width
        self._offset = offset
        self._next_offset = next_offset
        self._block_bytes = block_bytes

    def pairs(self, block: pa.RecordBatch, min_rank: int, max_rank: int) -> Pairs:
        """Return the distinct pairs with a left rank in ``[min_rank, max_rank]``, filtering before the sort.

        In the final round, a pair's value is the minimum id of the documents that contain it.
        """
        codes = _decode_codes(block)
        ranks = np.cumsum(_decompress(block["ranks"][0], np.int64))
        first = int(ranks.searchsorted(min_rank))
        stop = int(ranks.searchsorted(max_rank, "right"))
        positions = _paired_positions(codes, self._offset, first, stop)
        order, is_run_start = self._sort(codes, positions)
        first_positions = positions[order[is_run_start]]
        min_doc_ids = np.empty(0, np.int64)
        if self._next_offset is None:
            min_doc_ids = np.minimum.reduceat(
                Contents.of(block).doc_ids(positions)[order],
                np.flatnonzero(is_run_start),
            )
        return Pairs(
            ranks[codes[first_positions]],
            ranks[codes[first_positions + self._offset]],
            min_doc_ids,
        )

    def rerank(self, block: pa.RecordBatch, pair_ranks: PairRanks) -> pa.Table:
        """Return the block with updated ranks for its non-unique prefixes, or an empty table if none remain."""
        codes = _decode_codes(block)
        positions = _paired_positions(codes, self._offset)
        order, is_run_start = self._sort(codes, positions)
        counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        is_duplicate = pair_ranks.shared | (counts > 1)
        new_codes = np.where(
            is_duplicate, np.cumsum(is_duplicate, dtype=np.int32) - 1, _INACTIVE
        )
        codes = _scatter(np.repeat(new_codes, counts), positions[order], len(codes))
        ranks = pair_ranks.rank[is_duplicate]
        encoded = _encode_block(codes, ranks, self._next_offset, self._block_bytes)
        return pa.table(
            {"block": block["block"], "contents": block["contents"], **encoded}
        )[: min(len(ranks), 1)]

    def spans(self, block: pa.RecordBatch, pair_ranks: PairRanks) -> pa.Table:
        contents = Contents.of(block)
        codes = _decode_codes(block)
        positions = _paired_positions(codes, self._offset)
        order, is_run_start = self._sort(codes, positions)
        min_doc_ids = np.empty(len(positions), np.int64)
        min_doc_ids[order] = pair_ranks.least[np.cumsum(is_run_start) - 1]
        duplicate_positions = positions[min_doc_ids < contents.doc_ids(positions)]
        starts, stops = merge_intervals(
            duplicate_positions, duplicate_positions + self._width + self._offset
        )
        locations = contents.locate(starts)
        return pa.table(locations | {"stop": locations["start"] + stops - starts})

    def _sort(
        self, codes: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort positions by pair, and a mask marking the start of each run of equal pairs."""
        keys = codes.take(positions).astype(np.int64)
        for key_part in (
            codes[self._offset :].take(positions),
            np.arange(len(positions), dtype=np.int32),
        ):
            keys <<= _CODE_BITS
            keys |= key_part
        keys.sort()
        return keys & (MAX_BLOCK_BYTES - 1), run_start_mask(keys >> _CODE_BITS)
