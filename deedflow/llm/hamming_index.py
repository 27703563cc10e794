"""Multi-index hashing over 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012)."""

from functools import cache

import numpy as np

from deedflow.llm.batches import lengths_to_offsets, expand_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16
_PROBES_PER_STEP = 128


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` of a probe.

    Each of the four 16-bit blocks has its own radius, chosen so that a pair exceeding all four differs in at least
    ``radius + 1`` bits. Each block's table stores every fingerprint once, and a probe looks up all buckets within that
    block's radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block_idx, block in enumerate(_split_blocks(fingerprints)):
            counts = np.bincount(block, minlength=_BLOCK_VALUES)
            masks = _flip_masks(max(radius - block_idx, 0) // _NUM_BLOCKS)
            self._tables.append(
                (
                    masks,
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    np.argsort(block),
                )
            )

    def search(self, probes: np.ndarray) -> set[tuple[int, int]]:
        """Return the ``(probe, fingerprint)`` indexes of all pairs within the radius."""
        pairs = set()
        for batch_start in range(0, len(probes), _PROBES_PER_STEP):
            blocks = _split_blocks(probes[batch_start : batch_start + _PROBES_PER_STEP])
            for block, (masks, occupied, offsets, postings) in zip(
                blocks, self._tables, strict=True
            ):
                buckets = (block[:, None] ^ masks).ravel()
                hits = np.flatnonzero(occupied.take(buckets))
                hit_idx, posting_idx = expand_ranges(
                    offsets[buckets[hits]], offsets[1:][buckets[hits]]
                )
                probe_idx = batch_start + hits[hit_idx] // len(masks)
                candidate_idx = postings[posting_idx]
                in_radius = (
                    np.bitwise_count(
                        probes[probe_idx] ^ self._fingerprints[candidate_idx]
                    )
                    <= self._radius
                )
                pairs.update(
                    zip(
                        probe_idx[in_radius].tolist(),
                        candidate_idx[in_radius].tolist(),
                        strict=True,
                    )
                )
        return pairs


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


@cache
def _flip_masks(bits: int) -> np.ndarray:
    values = np.arange(_BLOCK_VALUES).astype(np.uint16)
    return values[np.bitwise_count(values) <= bits]
