"""An ordered forest as balanced parentheses, with a range min-max tree over the excess (Navarro and Sadakane, 2014).

A depth-first traversal writes a 1 bit on entering a node and a 0 bit on leaving it. The *excess* at a position is the
number of nodes still open after it. All queries are vectorized over an array of positions.
"""

import numpy as np

# Branching factor of the min-max tree. Each block at the bottom level is one byte of parentheses.
_FAN_OUT = 8

_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int8)
_EXCESS_IN_BLOCK = np.cumsum(2 * _BITS - 1, axis=1, dtype=np.int8)


class _RankBitVector:
    """A packed bit vector that stores the number of set bits before each block to support rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self.blocks = np.append(np.packbits(bits, bitorder="little"), np.uint8(0))
        counts = np.bitwise_count(self.blocks)
        self.before = np.cumsum(counts, dtype=np.int32) - counts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block, bit = np.divmod(positions, 8)
        return self.before[block] + np.bitwise_count(
            self.blocks[block] & ((1 << bit) - 1)
        )


class BalancedParentheses:
    """A succinct forest built from node depths in preorder. Roots have depth 0."""

    def __init__(self, depths: np.ndarray) -> None:
        self.opens = 2 * np.arange(len(depths)) - depths
        bits = np.zeros(2 * len(depths) + 1, bool)
        bits[self.opens] = True
        self._nodes = _RankBitVector(bits[:-1])
        self._leaves = _RankBitVector(bits[:-1] & ~bits[1:])

        min_excess = max_excess = self._excess_in(np.arange(len(self._nodes.blocks)))
        self._levels = []
        while len(min_excess) > 1:
            min_excess, max_excess = (
                _group_by_fan_out(bounds)
                for bounds in (min_excess.min(axis=1), max_excess.max(axis=1))
            )
            self._levels.append((min_excess, max_excess))

    def nodes_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the rank of ``(``. This is a node's preorder index at its ``(``, and its subtree's end at its ``)``."""
        return self._nodes.rank(positions)

    def leaves_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of leaves before each position, i.e. the rank of ``()``."""
        return self._leaves.rank(positions)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        return 2 * self.nodes_before(positions + 1) - (positions + 1)

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Find the ``)`` of the innermost node open after each position: the node itself at a ``(``, else its parent."""
        return self._search(0, positions, self.excess(positions) - 1)

    def _excess_in(self, blocks: np.ndarray) -> np.ndarray:
        start_excess = 2 * self._nodes.before[blocks] - 8 * blocks.astype(np.int32)
        return start_excess[:, None] + _EXCESS_IN_BLOCK[self._nodes.blocks[blocks]]

    def _holds(self, level: int, groups: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Return a mask of the entries in each group that contain the target excess. Excess changes in steps of one, so
        it takes every value between an entry's minimum and maximum."""
        if level == 0:
            return self._excess_in(groups) == excess[:, None]
        min_excess, max_excess = self._levels[level - 1]
        return (min_excess[groups] <= excess[:, None]) & (
            excess[:, None] <= max_excess[groups]
        )

    def _search(
        self, level: int, positions: np.ndarray, excess: np.ndarray
    ) -> np.ndarray:
        """Find the next entry at ``level`` that contains the target excess. Check siblings first, then go up a level."""
        groups, offsets = np.divmod(positions, _FAN_OUT)
        matches = self._holds(level, groups, excess) & (
            np.arange(_FAN_OUT) > offsets[:, None]
        )
        if len(unmatched := np.flatnonzero(~matches.any(axis=1))):
            groups[unmatched] = self._search(
                level + 1, groups[unmatched], excess[unmatched]
            )
            matches[unmatched] = self._holds(
                level, groups[unmatched], excess[unmatched]
            )
        return groups * _FAN_OUT + matches.argmax(axis=1)


def _group_by_fan_out(bounds: np.ndarray) -> np.ndarray:
    return np.pad(bounds, (0, -len(bounds) % _FAN_OUT), constant_values=-1).reshape(
        -1, _FAN_OUT
    )
