"""Tokenize texts into hashed words and compute SimHash fingerprints over sliding windows."""

import sys
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

from deedflow.llm.batches import lengths_to_offsets

_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_STEP = 4_096


@dataclass(frozen=True)
class Words:
    """The concatenated words of several texts. A word is a case-folded run of letters and digits.

    In scripts that are written without spaces, every character counts as a word.
    """

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        casefolded = [text.decode(errors="replace").casefold() for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *casefolded, ""]).encode("utf-32-le"), np.uint32
        )
        kinds = _character_kinds().take(code_points)
        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == _IDEOGRAPH)) + 1
        )
        sizes = np.diff(boundaries)
        starts = boundaries[:-1]
        is_word = kinds[starts] != _SEPARATOR
        offsets = starts[is_word].searchsorted(
            lengths_to_offsets([len(text) + 1 for text in casefolded])
        )
        if not len(starts):
            return cls(np.zeros(0, np.uint64), sizes, offsets)
        # Hash each character with its position in the word, then sum the results to get the word's hash.
        char_positions = np.arange(boundaries[0], boundaries[-1]) - np.repeat(
            starts, sizes
        )
        char_hashes = _mix64(
            (char_positions << 21).view(np.uint64)
            | code_points[boundaries[0] : boundaries[-1]]
        )
        return cls(
            np.add.reduceat(char_hashes, starts - boundaries[0])[is_word],
            sizes[is_word],
            offsets,
        )

    @classmethod
    def joined(cls, parts: Sequence["Words"]) -> "Words":
        columns = zip(
            *(
                (part.hashes, part.sizes, np.diff(part.offsets))
                for part in parts or [cls.of([])]
            )
        )
        hashes, sizes, lengths = map(np.concatenate, columns)
        return cls(hashes, sizes.astype(np.int32), lengths_to_offsets(lengths))

    def text_at(self, positions: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def pair_hashes(self, start: int, stop: int) -> np.ndarray:
        """Hash each word bigram in ``start:stop``. These hashes are the SimHash features."""
        return _mix64(
            self.hashes[start : stop - 1] * _GOLDEN_RATIO_64
            + self.hashes[start + 1 : stop]
        )

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
        hashes = np.zeros(max(len(self.hashes) - length + 1, 0), np.uint64)
        for shift in range(length):
            hashes *= _GOLDEN_RATIO_64
            hashes += self.hashes[shift : shift + len(hashes)]
        return _mix64(hashes)

    def shingles(self, start: int, stop: int, length: int) -> Counter:
        """Return a window's shingles of ``length`` words, weighted by character count summed over all occurrences."""
        hashes = self.hashes[start:stop].tolist()
        sizes = self.sizes[start:stop].tolist()
        weights = Counter()
        for offset in range(len(hashes) - length + 1):
            weights[tuple(hashes[offset : offset + length])] += sum(
                sizes[offset : offset + length]
            )
        return weights


def window_fingerprints(
    hashes: np.ndarray, lengths: Collection[int], max_windows: int
) -> dict[int, np.ndarray]:
    """For each window length, compute the SimHash of up to the first ``max_windows`` sliding windows over ``hashes``.

    Per-bit prefix sums give any window's bit counts in one subtraction. The 64 counters are packed into machine words
    and may overflow into each other. Differences are still exact because each counter is wide enough for any window.
    """
    counter_dtype = np.min_scalar_type(max(lengths))
    fingerprints_by_length = {length: [] for length in lengths}
    for start in range(0, min(max_windows, len(hashes)), _WINDOWS_PER_STEP):
        batch_size = min(_WINDOWS_PER_STEP, max_windows - start)
        bits = np.unpackbits(
            hashes[start : start + batch_size + max(lengths)].view(np.uint8),
            bitorder="little",
        )
        bits = bits.reshape(-1, 64).astype(counter_dtype, copy=False).view(np.uint64)
        prefix_sums = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=prefix_sums[1:])
        for length, fingerprints in fingerprints_by_length.items():
            end_sums = prefix_sums[length : length + batch_size]
            bit_counts = (end_sums - prefix_sums[: len(end_sums)]).view(counter_dtype)
            fingerprints.append(
                np.packbits(bit_counts > length // 2, bitorder="little").view(np.uint64)
            )
    return {
        length: np.concatenate(fingerprints)
        for length, fingerprints in fingerprints_by_length.items()
    }


def fingerprint(hashes: np.ndarray) -> np.uint64:
    """Compute the SimHash of ``hashes``: each bit is set if it is set in more than half of them."""
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0)
    )
    return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").view(
        np.uint64
    )[0]


def similarity(left: Counter, right: Counter) -> float:
    """Return the weighted Dice coefficient: twice the shared weight divided by the total weight."""
    return 2 * (left & right).total() / (left.total() + right.total())


def _mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values in place."""
    for shift in (32, 29):
        values *= _GOLDEN_RATIO_64
        values ^= values >> np.uint64(shift)
    return values


@cache
def _character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, _SEPARATOR, np.uint8)
    characters = (
        np.arange(len(kinds), dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    letters = r"[\p{L}\p{M}\p{N}]"
    unspaced = "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS)
    for kind, pattern in (
        (_LETTER, f"{letters}+"),
        (_IDEOGRAPH, f"(?V1)[{letters}&&[{unspaced}]]+"),
    ):
        for match in regex.finditer(pattern, characters):
            kinds[match.start() : match.end()] = kind
    return kinds
