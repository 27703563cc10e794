"""An index over a block of benchmark items, with search cost roughly independent of the number of items.

A window can only be similar to an item if most of its weight comes from indexed shingles. A prefilter finds the spans
where this holds with one lookup per word. Windows are fingerprinted only within those spans, and only at the sizes of
the items containing those shingles. The prefilter has no false negatives. Items too short to have a shingle are looked
up as exact word sequences.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np

from deedflow.llm import passages
from deedflow.llm.batches import merge_intervals, expand_ranges
from deedflow.llm.hamming_index import HammingIndex
from deedflow.llm.passages import Words

_ITEMS_PER_STEP = 2_000
_SHARE_UNITS = 1_024

# Maps each matching (text index, item index) to the best window's (similarity, first word, length).
Matches = dict[tuple[int, int], tuple[float, int, int]]


def window_size(item_words: int) -> int:
    """Round the word count down to its four most significant bits."""
    low_bits = max(item_words.bit_length() - 4, 0)
    return item_words >> low_bits << low_bits


class _HashTable:
    """A multimap keyed by 64-bit hash, with a sparse bitmap of hash prefixes that rejects most misses early."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.lexsort((values, hashes))
        hashes, values = hashes[order], values[order]
        is_first = np.append(
            True, (hashes[1:] != hashes[:-1]) | (values[1:] != values[:-1])
        )[: len(hashes)]
        self._hashes = hashes[is_first]
        self._values = values[is_first].astype(np.int32)
        prefix_bits = len(hashes).bit_length() + 3
        self._shift = np.uint64(64 - prefix_bits)
        self._filled = np.zeros(2**prefix_bits, bool)
        self._filled[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of matching hashes, in order and repeated once per stored value, along with those values."""
        candidates = np.flatnonzero(
            self._filled.take((hashes >> self._shift).view(np.int64))
        )
        hits, entries = expand_ranges(
            *(
                np.searchsorted(self._hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
        )
        return candidates[hits], self._values[entries]


class ItemIndex:
    def __init__(
        self,
        texts: Sequence[bytes],
        radius: int,
        shingle_words: int,
        min_similarity: float,
    ) -> None:
        self._radius = radius
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._words = words = Words.joined(
            [Words.of(batch) for batch in batched(texts, _ITEMS_PER_STEP)]
        )
        self._lengths = np.diff(words.offsets)
        self._shortest = max(shingle_words, 2)
        self._sizes = np.array(
            [
                window_size(n) if n >= self._shortest else 0
                for n in self._lengths.tolist()
            ],
            int,
        )

        start_limits = np.where(
            self._sizes > 0, words.offsets[1:] - shingle_words + 1, words.offsets[:-1]
        )
        items, starts = expand_ranges(words.offsets[:-1], start_limits)
        self._sizes_by_shingle = _HashTable(
            words.run_hashes(shingle_words)[starts], self._sizes[items]
        )
        self._short_items = {
            length: _HashTable(words.run_hashes(length)[words.offsets[items]], items)
            for length in range(1, self._shortest)
            if len(items := np.flatnonzero(self._lengths == length))
        }
        self._by_size: dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]] = {}

    def matches(self, words: Words) -> Matches:
        best_matches = self._short_matches(words)
        shingle_cache = {}
        for text_idx, item_idx, start, stop in sorted(set(self._candidates(words))):
            if (
                best_similarity := best_matches.get((text_idx, item_idx), (-1,))[0]
            ) < 1:
                shingle_cache[item_idx] = shingle_cache.get(item_idx) or self._shingles(
                    item_idx
                )
                similarity = passages.similarity(
                    words.shingles(start, stop, self._shingle_words),
                    shingle_cache[item_idx],
                )
                if similarity >= self._min_similarity and similarity > best_similarity:
                    best_matches[text_idx, item_idx] = (
                        similarity,
                        start - int(words.offsets[text_idx]),
                        stop - start,
                    )
        return best_matches

    def _shingles(self, item_idx: int) -> Counter:
        return self._words.shingles(
            *self._words.offsets[item_idx : item_idx + 2], self._shingle_words
        )

    def _short_matches(self, words: Words) -> Matches:
        matches = {}
        for length, table in self._short_items.items():
            starts, items = table.find(words.run_hashes(length))
            texts = words.text_at(starts)
            in_bounds = starts + length <= words.offsets[texts + 1]
            for text_idx, item_idx, first_word in np.column_stack(
                [texts, items, starts - words.offsets[texts]]
            )[in_bounds].tolist():
                matches.setdefault((text_idx, item_idx), (1.0, first_word, length))
        return matches

    def _suspects(self, words: Words) -> list[list[int]]:
        """Return candidate word spans as ``(start, stop, size)``. No window outside them matches an item of that size.

        A Dice coefficient of t requires a fraction t / (2 - t) of the window's weight to come from indexed shingles. After
        subtracting that fraction of every weight, the cumulative sum at such a window's end is no lower than at its start.
        """
        hashes = words.run_hashes(self._shingle_words)
        hits, sizes = self._sizes_by_shingle.find(hashes)
        if not len(hits):
            return []
        weights = np.convolve(words.sizes, np.ones(self._shingle_words, int), "valid")
        scores = (
            -int(_SHARE_UNITS * self._min_similarity / (2 - self._min_similarity))
            * weights
        )
        scores[hits] += _SHARE_UNITS * weights[hits]
        prefix_sums = np.append(0, np.cumsum(scores))
        covered = np.flatnonzero(
            np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
            >= np.minimum.accumulate(prefix_sums)[:-1]
        )
        starts, stops = merge_intervals(covered, covered + self._shingle_words)
        span_idx = np.searchsorted(starts, hits, "right") - 1
        return np.unique(
            np.column_stack([starts[span_idx], stops[span_idx], sizes]), axis=0
        ).tolist()

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_idx, item_idx, start, stop)`` for each window within the Hamming radius of an item fingerprint."""
        for span_start, span_stop, size in self._suspects(words):
            for text_idx in range(
                words.text_at(span_start), words.text_at(span_stop - 1) + 1
            ):
                text_start, text_stop = words.offsets[text_idx : text_idx + 2].tolist()
                start = max(span_start, text_start)
                stop = min(span_stop, text_stop)
                width = min(size, text_stop - text_start)
                if stop - start < max(width, self._shortest):
                    continue
                index, items, offsets = self._indexed(size)
                [fingerprints] = passages.window_fingerprints(
                    words.pair_hashes(start, stop), [width - 1], stop
                ).values()
                for window_idx, entry_idx in index.search(fingerprints):
                    match_start = (
                        start + window_idx - int(offsets[entry_idx]) * (width == size)
                    )
                    item_idx = int(items[entry_idx])
                    yield text_idx, item_idx, max(match_start, text_start), min(
                        match_start + int(self._lengths[item_idx]), text_stop
                    )

    def _indexed(self, size: int) -> tuple[HammingIndex, np.ndarray, np.ndarray]:
        """Return a cached index of the first and last windows of items of this size, with each window's item and offset."""
        if size not in self._by_size:
            items = np.flatnonzero(self._sizes == size)
            longer_items = items[self._lengths[items] > size]
            items, offsets = np.append(items, longer_items), np.append(
                np.zeros_like(items), self._lengths[longer_items] - size
            )
            starts = self._words.offsets[items] + offsets
            fingerprints = [
                passages.fingerprint(self._words.pair_hashes(start, start + size))
                for start in starts
            ]
            self._by_size[size] = (
                HammingIndex(np.array(fingerprints), self._radius),
                items,
                offsets,
            )
        return self._by_size[size]
