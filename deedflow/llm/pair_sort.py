"""Distributed sort that ranks integer pairs, used for one round of prefix doubling.

Pairs are grouped into *blocks*: rows that each represent a bounded number of pairs. Each block is sorted and
deduplicated locally, so even a pair that makes up a third of the corpus is sent only once per block. Splitters
range-partition each sorted run into pieces. Spark shuffles the pieces to one group per range to be merged, then
shuffles the ranks back in request order. Positions are not shuffled in either direction, and each Spark row holds a
whole piece, which is much cheaper than one row per pair.

The numbers of blocks and ranges both grow with the corpus, so pieces would eventually shrink to single pairs. Large
sorts therefore use two levels. Blocks are partitioned into coarse ranges only, and a *hub* merges the pieces from a
subset of blocks within one coarse range. The hub then acts as a block, requesting ranks from the fine ranges inside it
and forwarding the responses. This also deduplicates pairs that occur in many blocks.

Shuffled pairs take several times the space of their source text, so they are processed in *waves*: a subset of ranges
at a time for requests, and a subset of blocks for responses. Each wave's files are deleted before the next one starts.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from deedflow.llm.batches import (
    Batches,
    to_binary_array,
    flatten,
    map_batches,
    run_start_mask,
)
from deedflow.scaling.joins import get_size_in_bytes
from deedflow.sources.scratch import Relay

# Maximum number of ranges per sort, which keeps the broadcast splitters within 16 MB.
MAX_RANGES = 2**20

# Sorts with more ranges than this use hubs. At this threshold a piece still holds a few hundred pairs.
DIRECT_RANGES = 4_096

# Blocks are processed in WAVES waves once their files reach WAVE_BYTES.
WAVES = 3
WAVE_BYTES = 32 * 2**20

# With hubs, each pair is in three shuffles at once, so the sort needs three times as many waves.
_HUB_SHUFFLES = 3

_PLACE_BITS = 32
_QUESTIONS = "range int, block bigint, left binary, right binary, value binary"
_ANSWERS = "range int, block bigint, wide boolean, steps binary, least binary"


class Pairs(NamedTuple):
    """A block's distinct pairs in ascending order, with optional values. All arrays hold 64-bit integers."""

    left: np.ndarray
    right: np.ndarray
    value: np.ndarray = np.empty(0, np.int64)


class PairRanks(NamedTuple):
    """Sort results for each pair in a block: an order-preserving rank, whether the pair also occurs in another block,
    and its minimum value across all blocks."""

    rank: np.ndarray
    shared: np.ndarray
    least: np.ndarray


# Returns a block's pairs whose left element is within the inclusive bounds. May also return pairs outside them.
PairExtractor = Callable[[pa.RecordBatch, int, int], Pairs]


def choose_splitters(sample: DataFrame, interval: int) -> np.ndarray:
    """Select one splitter per ``interval`` sampled ``(left, right)`` pairs, or fewer to stay within ``MAX_RANGES``."""
    interval = max(interval, 2 * sample.count() // MAX_RANGES)
    selected = (
        sample.orderBy("left", "right")
        .where(monotonically_increasing_id() % 2**33 % interval == 0)
        .toArrow()
    )
    return np.unique(
        np.column_stack([selected["left"], selected["right"]]).astype(np.int64), axis=0
    )[:MAX_RANGES]


def rank_pairs(
    blocks: DataFrame,
    extract_pairs: Callable[[pa.RecordBatch], Pairs],
    splitters: np.ndarray,
) -> DataFrame:
    """Rank the pairs of all blocks in a single wave. Materialize the result before passing it to ``map_with_ranks``."""
    [ranks] = _iter_ranked_waves(
        blocks, lambda block, *_: extract_pairs(block), splitters, 1
    )
    return ranks


def rank_in_waves(
    blocks: DataFrame,
    pairs_within: PairExtractor,
    splitters: np.ndarray,
    relay: Relay,
    waves: int = WAVES,
) -> DataFrame:
    """Rank the pairs of all blocks and store the ranks in ``relay``, partitioned by each block's wave."""
    waves *= _HUB_SHUFFLES if _stride(splitters) > 1 else 1
    parts = _iter_ranked_waves(
        blocks, pairs_within, splitters, waves if needs_waves(blocks) else 1
    )
    return relay.store_parts(parts, wave=block_wave_id())


def needs_waves(df: DataFrame) -> bool:
    return get_size_in_bytes(df) >= WAVE_BYTES


def block_wave_id() -> Column:
    """Return a wave ID that evenly distributes blocks numbered by ``monotonically_increasing_id``."""
    return pmod(col("block") + shiftright("block", 33), lit(WAVES))


def map_with_ranks_in_waves(
    blocks: DataFrame,
    ranks: DataFrame,
    func: Callable[[pa.RecordBatch, PairRanks], pa.Table],
    schema: str,
    relays: tuple[Relay, Relay],
) -> Iterator[DataFrame]:
    """Yield the output of ``map_with_ranks`` wave by wave. Materialize each part before requesting the next.

    ``relays`` hold the blocks and ranks partitioned by ``block_wave_id``. Each wave is released once it completes.
    """
    if not needs_waves(blocks):
        yield map_with_ranks(blocks, ranks, func, schema)
        return
    for wave in range(WAVES):
        yield map_with_ranks(
            *(df.where(col("wave") == wave) for df in (blocks, ranks)), func, schema
        )
        for relay in relays:
            relay.release(wave)


def map_with_ranks(
    blocks: DataFrame,
    ranks: DataFrame,
    func: Callable[[pa.RecordBatch, PairRanks], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and the ranks of its pairs."""

    def apply_to_block(block: pa.Table, pieces: pa.Table) -> pa.Table:
        return func(
            block.combine_chunks().to_batches()[0],
            _decode_ranks(pieces.sort_by("range")),
        )

    return (
        blocks.groupBy("block")
        .cogroup(ranks.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _stride(splitters: np.ndarray) -> int:
    """Return the number of fine ranges per coarse range, or 1 for a sort without hubs."""
    return 1 if len(splitters) < DIRECT_RANGES else math.isqrt(len(splitters)) + 1


def _iter_ranked_waves(
    blocks: DataFrame, pairs_within: PairExtractor, splitters: np.ndarray, waves: int
) -> Iterator[DataFrame]:
    stride = _stride(splitters)
    splitters_bc = blocks.sparkSession.sparkContext.broadcast(splitters)
    n_ranges = len(splitters) // stride + 1
    for first, stop in pairwise(
        sorted({n_ranges * wave // waves for wave in range(waves + 1)})
    ):
        emit_requests = partial(
            _emit_rank_requests,
            pairs_within=pairs_within,
            splitters=splitters_bc,
            stride=stride,
            first=first,
            stop=stop,
        )
        requests = map_batches(blocks, emit_requests, _QUESTIONS)
        yield (
            _rank_requests(requests)
            if stride == 1
            else _rank_via_hubs(requests, splitters_bc, stride)
        )


def _rank_requests(requests: DataFrame) -> DataFrame:
    return requests.groupBy("range").applyInArrow(_merge_range, _ANSWERS)


def _rank_via_hubs(requests: DataFrame, splitters: Broadcast, stride: int) -> DataFrame:
    """Rank pairs in two levels. Each coarse range has ``stride`` fine ranges and ``stride`` hubs, so a hub receives as
    many pairs as a fine range."""

    def forward_requests(pieces: pa.Table) -> pa.Table:
        first = pieces["range"][0].as_py() * stride
        fine_splitters = splitters.value[first : first + stride - 1]
        return pa.Table.from_batches(
            [
                _partition_pairs(
                    _MergedPairs(pieces).distinct(),
                    fine_splitters,
                    pieces["hub"][0],
                    first,
                )
            ]
        )

    def forward_responses(pieces: pa.Table, responses: pa.Table) -> pa.Table:
        first = pieces["range"][0].as_py() * stride
        merged = _MergedPairs(pieces)
        rank, is_shared, min_values = _decode_ranks(responses.sort_by("range"))
        return merged.answers(
            first,
            rank[merged.places] - (first << _PLACE_BITS),
            is_shared | merged.shared,
            min_values,
        )

    hub_id = col("range").cast("bigint") * stride + pmod(xxhash64("block"), lit(stride))
    hubs = requests.withColumn("hub", hub_id).groupBy("hub")
    responses = _rank_requests(hubs.applyInArrow(forward_requests, _QUESTIONS))
    return hubs.cogroup(responses.groupBy("block")).applyInArrow(
        forward_responses, _ANSWERS
    )


def _emit_rank_requests(
    batches: Batches,
    pairs_within: PairExtractor,
    splitters: Broadcast,
    stride: int,
    first: int,
    stop: int,
) -> Batches:
    """Yield each block's pieces for the ranges ``first:stop``."""
    coarse_splitters = splitters.value[stride - 1 :: stride]
    base_range = max(first - 1, 0)
    left_bounds = np.concatenate([[-(2**63)], coarse_splitters[:, 0], [2**63 - 1]])
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        pieces = _partition_pairs(
            pairs_within(block, left_bounds[first], left_bounds[stop]),
            coarse_splitters[base_range:stop],
            block["block"][0],
            base_range,
        )
        start, end = np.searchsorted(pieces["range"].to_numpy(), [first, stop])
        if start < end:
            yield pieces[start:end]


def _partition_pairs(
    pairs: Pairs, splitters: np.ndarray, sender_id: pa.Scalar, first_range: int = 0
) -> pa.RecordBatch:
    bounds = np.concatenate([[0], _count_below(pairs, splitters), [len(pairs.left)]])
    ranges = np.flatnonzero(np.diff(bounds))
    offsets = np.append(bounds[ranges], bounds[-1])
    pieces = {
        name: to_binary_array(offsets * (len(values) > 0), values)
        for name, values in pairs._asdict().items()
    }
    ranges = (first_range + ranges).astype(np.int32)
    return pa.record_batch(
        {"range": ranges, "block": pa.repeat(sender_id, len(ranges)), **pieces}
    )


def _count_below(pairs: Pairs, splitters: np.ndarray) -> np.ndarray:
    """Count the pairs below each splitter, using a vectorized binary search among pairs with the same left element."""
    low, high = (
        np.searchsorted(pairs.left, splitters[:, 0], side) for side in ("left", "right")
    )
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_below = pairs.right[mid] < splitters[active, 1]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
    return low


def _binary_to_numpy(
    column: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(column.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _narrow_ranks(ranks: np.ndarray) -> np.ndarray:
    """Compress ranks to 31 bits, preserving order. Within one range, subtracting the minimum is usually enough."""
    min_rank = ranks.min()
    if int(ranks.max()) - int(min_rank) < 2**31:
        return ranks - min_rank
    run_starts = np.flatnonzero(run_start_mask(ranks))
    return np.repeat(
        np.unique(ranks[run_starts], return_inverse=True)[1],
        np.diff(run_starts, append=len(ranks)),
    )


class _MergedPairs:
    """Pairs from several pieces, merged in sorted order. ``places`` holds each input pair's dense rank. For each
    distinct pair, ``shared`` flags whether it occurs in multiple pieces and ``least`` holds its minimum value.
    """

    def __init__(self, pieces: pa.Table) -> None:
        (left, offsets), (right, _), (value, _) = (
            _binary_to_numpy(pieces[name], np.int64) for name in Pairs._fields
        )
        right_order = np.argsort(right)
        sorted_keys = np.sort(
            _narrow_ranks(left)[right_order] << _PLACE_BITS | np.arange(len(left))
        )
        order = right_order[sorted_keys & (2**_PLACE_BITS - 1)]
        is_run_start = run_start_mask(sorted_keys >> _PLACE_BITS) | run_start_mask(
            right[order]
        )
        self.places = np.empty(len(left), np.int32)
        self.places[order] = np.cumsum(is_run_start, dtype=np.int32) - 1

        run_starts = np.flatnonzero(is_run_start)
        self.shared = np.diff(run_starts, append=len(left)) > 1
        self.least = (
            np.minimum.reduceat(value[order], run_starts) if len(value) else value
        )
        self._senders = pieces["block"]
        self._offsets = offsets
        self._left = left
        self._right = right
        self._order = order
        self._new = is_run_start

    def distinct(self) -> Pairs:
        unique_indices = self._order[self._new]
        return Pairs(
            self._left[unique_indices], self._right[unique_indices], self.least
        )

    def answers(
        self,
        first_range: int,
        places: np.ndarray,
        is_shared: np.ndarray,
        least: np.ndarray,
    ) -> pa.Table:
        """Encode one response per piece. ``places`` are ranks relative to the start of ``first_range``. They increase
        within a piece, so they are delta-encoded as ``steps``, shifted left with the shared flag in the low bit.
        """
        deltas = np.diff(places, prepend=places.dtype.type(0))
        starts = self._offsets[:-1]
        deltas[starts] = places[starts]
        deltas = to_binary_array(self._offsets, deltas * 2 + is_shared[self.places])
        least = (
            to_binary_array(self._offsets, least[self.places])
            if len(least)
            else to_binary_array(self._offsets * 0, least)
        )
        ranges = np.full(len(starts), first_range, np.int32)
        is_wide = np.full(len(starts), places.dtype == np.int64)
        return pa.table(
            {
                "range": ranges,
                "block": self._senders,
                "wide": is_wide,
                "steps": deltas,
                "least": least,
            }
        )


def _merge_range(pieces: pa.Table) -> pa.Table:
    merged = _MergedPairs(pieces)
    return merged.answers(
        pieces["range"][0].as_py(), merged.places, merged.shared, merged.least
    )


def _decode_ranks(pieces: pa.Table) -> PairRanks:
    # Deltas from a hub cross fine range boundaries, so they need 64 bits instead of 32.
    dtype = np.int64 if pieces["wide"].to_numpy().any() else np.int32
    (deltas, offsets), (min_values, _) = _binary_to_numpy(
        pieces["steps"], dtype
    ), _binary_to_numpy(pieces["least"], np.int64)
    prefix_sums = np.cumsum(deltas >> 1, dtype=np.int64)
    preceding_sums = prefix_sums[offsets[:-1]] - (deltas[offsets[:-1]] >> 1)
    bases = (
        pieces["range"].to_numpy().astype(np.int64) << _PLACE_BITS
    ) - preceding_sums
    return PairRanks(
        prefix_sums + np.repeat(bases, np.diff(offsets)),
        (deltas & 1).astype(bool),
        min_values,
    )
