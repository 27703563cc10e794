"""Predicate pushdown and Bloom filters for dropping unneeded keys before a shuffle."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
)

# Maximum number of key ranges pushed down to Parquet, which checks each against row group min/max statistics.
_MAX_RANGES = 32

# These settings give a Bloom filter false positive rate of about 1 in 200.
BITS_PER_KEY = 16
_NUM_HASHES = 5
_WORDS_PER_PAGE = 64


def pushdown_isin(key: str, values: Iterable[int]) -> Column:
    """Build an IN predicate on the integer column ``key`` that is pushed down to Parquet. Nulls evaluate to false.

    The IN list is checked against each row group's Bloom filter. The values are also split into ranges at the widest
    gaps, so min/max statistics can skip row groups and pages even when there is no Bloom filter.
    """
    values = sorted({int(value) for value in values})
    if not values:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(values)), key=lambda i: values[i - 1] - values[i]
    )
    ranges = pairwise([0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(values)])
    range_sql = " OR ".join(
        f"`{key}` >= {values[start]} AND `{key}` <= {values[stop - 1]}"
        for start, stop in ranges
    )
    # Use a SQL string because ``isin`` would make one Python-to-JVM call per literal.
    return expr(
        f"`{key}` IS NOT NULL AND `{key}` IN ({', '.join(map(str, values))}) AND ({range_sql})"
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over key ``columns``, with a low false positive rate. Null is treated as a regular value.

    Each key sets a few bits in one 64-bit word. Executors aggregate the words into ``pages``, which are broadcast at
    two bytes per key, compared with about 40 bytes for the keys themselves.
    """

    columns: list[str]
    n_words: int
    pages: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, num_keys: int) -> "BloomFilter":
        """Build a filter sized for ``num_keys`` keys. Column names and types must match the DataFrame to be probed."""
        n_words = max(num_keys * BITS_PER_KEY // 64, 1)
        positions_df = keys_df.withColumns(_bloom_position(keys_df.columns, n_words))
        words_df = positions_df.groupBy("_page", "_slot").agg(
            bit_or("_mask").alias("_bits")
        )
        words_by_slot = map_from_entries(collect_list(struct("_slot", "_bits"))).alias(
            "_set"
        )
        slots = sequence(lit(0), lit(_WORDS_PER_PAGE - 1))
        dense_words = transform(slots, lambda slot: try_element_at("_set", slot)).alias(
            "_words"
        )
        pages = (
            words_df.groupBy("_page")
            .agg(words_by_slot)
            .select(col("_page").alias("_filter_page"), dense_words)
        )
        return cls(keys_df.columns, n_words, pages)

    def passing(self, df: DataFrame) -> DataFrame:
        return self._probed(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        return self._probed(df, "left_anti")

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        position_cols = _bloom_position(self.columns, self.n_words)
        has_all_bits = get("_words", col("_slot")).bitwiseAND(col("_mask")) == col(
            "_mask"
        )
        join_condition = (col("_page") == col("_filter_page")) & has_all_bits
        return (
            df.withColumns(position_cols)
            .join(broadcast(self.pages), join_condition, how)
            .drop(*position_cols)
        )


def _bloom_position(columns: list[str], n_words: int) -> dict[str, Column]:
    hash_sql = f"xxhash64({', '.join(f'`{column}`' for column in columns)})"
    word_idx = shiftrightunsigned(expr(hash_sql), 6 * _NUM_HASHES) % n_words
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_sql} >> {6 * i} & 63))"
            for i in range(_NUM_HASHES)
        )
    )
    return {
        "_page": floor(word_idx / _WORDS_PER_PAGE),
        "_slot": (word_idx % _WORDS_PER_PAGE).cast("int"),
        "_mask": mask,
    }


def bloom_semi_join(
    df: DataFrame, key: str, keys_df: DataFrame, num_keys: int
) -> DataFrame:
    """Return rows of ``df`` whose ``key`` is among the ``num_keys`` rows of ``keys_df``, plus rare false positives."""
    return BloomFilter.of(keys_df.select(key), num_keys).passing(df)
