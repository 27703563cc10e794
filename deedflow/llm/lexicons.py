"""Count text units, such as words or byte n-grams, and sum lookup table values over each text's units.

The lookup tables grow with the corpus and are heavily skewed: a few hot keys occur in nearly every text. The most
frequent keys (the head), up to a fixed limit, are therefore broadcast and looked up during the scan. Only the remaining
keys, which are rare by construction, are joined. Texts are never shuffled, and the cutoff does not affect the results.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from deedflow.llm.batches import Batches, iter_chunks, lists, map_batches
from deedflow.scaling.joins import BROADCAST_KEYS, lookup
from deedflow.sources.scratch import materialize

# Maps an array of texts to the 64-bit keys of all their units and the offsets that delimit each text's keys.
# Every text must have at least one unit.
UnitExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_CHUNK_BYTES = 2**21
_MAX_BUFFERED_COUNTS = 1_500_000


@dataclass(frozen=True)
class Lexicon:
    """A materialized ``table`` of ``(key, frequency, value)`` and the ``units`` extractor that produces its keys."""

    table: DataFrame
    units: UnitExtractor


def count_units(texts: DataFrame, units: UnitExtractor) -> DataFrame:
    """Aggregate ``(text, counted)`` rows into ``(key, frequency, count)``.

    ``frequency`` is the number of occurrences in all texts; ``count`` includes only texts where ``counted`` is true.
    """
    partial_counts = map_batches(
        texts,
        partial(_count_partition, units=units),
        "key bigint, frequency bigint, count bigint",
    )
    return partial_counts.groupBy("key").agg(
        F.sum("frequency").alias("frequency"), F.sum("count").alias("count")
    )


def sum_values(
    texts: DataFrame,
    lexicons: Mapping[str, Lexicon],
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Replace the binary ``text`` column with one struct per lexicon.

    Each struct holds the number of ``units``, the number ``found`` in the lexicon, and the ``total`` of their values.
    """
    cutoffs = {
        name: _frequency_cutoff(lexicon.table, broadcast_keys)
        for name, lexicon in lexicons.items()
    }
    heads = {}
    for name, lexicon in lexicons.items():
        head = (
            lexicon.table.where(col("frequency") >= cutoffs[name])
            .select("key", "value")
            .toArrow()
        )
        heads[name] = lexicon.units, head["key"].to_numpy(), head["value"].to_numpy()
    heads = texts.sparkSession.sparkContext.broadcast(heads)

    passthrough = texts.drop("text")
    sums_ddl = ", ".join(
        f"{name} struct<units: bigint, total: double, missed: array<bigint>>"
        for name in lexicons
    )
    scanned = map_batches(
        texts,
        partial(_lookup_batches, heads=heads),
        f"{passthrough.schema.toDDL()}, {sums_ddl}",
    )
    scanned = materialize(scanned.withColumn("serial", monotonically_increasing_id()))
    heads.destroy()

    result = scanned.withColumns(
        {
            name: col(name).withField("missed", size(f"{name}.missed"))
            for name in lexicons
        }
    )
    for name, lexicon in lexicons.items():
        n_found = col(f"{name}.units") - col(f"{name}.missed")
        total = col(f"{name}.total")
        if cutoffs[name] > 1:
            unmatched_keys = scanned.select(
                "serial", explode(f"{name}.missed").alias("key")
            )
            rare_matches = lookup(
                unmatched_keys,
                lexicon.table.where(col("frequency") < cutoffs[name]),
                "key",
                "inner",
            )
            rare_matches = rare_matches.groupBy("serial").agg(
                F.count("*").alias("rare_found"), F.sum("value").alias("rare_total")
            )
            result = result.join(rare_matches, "serial", "left")
            n_found = n_found + coalesce("rare_found", lit(0))
            total = total + coalesce("rare_total", lit(0))
        summary = struct(
            col(f"{name}.units").alias("units"),
            n_found.alias("found"),
            total.alias("total"),
        )
        result = result.withColumn(name, summary).drop("rare_found", "rare_total")
    return result.drop("serial")


def _frequency_cutoff(table: DataFrame, max_keys: int) -> int:
    """Return the smallest power of two such that at most ``max_keys`` keys have that frequency or higher."""
    histogram = (
        table.groupBy(length(F.bin("frequency")).alias("bits")).count().collect()
    )
    n_keys = 0
    for bits, count in sorted(histogram, reverse=True):
        if (n_keys := n_keys + count) > max_keys:
            return 2**bits
    return 1


def _count_partition(batches: Batches, units: UnitExtractor) -> Batches:
    """Pre-aggregate counts within a partition, flushing when the distinct keys exceed a fixed memory budget."""
    buffered_counts = []
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        for counted in (True, False):
            if len(texts := chunk["text"].filter(pc.equal(chunk["counted"], counted))):
                keys, counts = np.unique(units(texts)[0], return_counts=True)
                buffered_counts.append(
                    pa.table(
                        {"key": keys, "frequency": counts, "count": counts * counted}
                    )
                )
        if sum(map(len, buffered_counts)) > _MAX_BUFFERED_COUNTS:
            buffered_counts = [_merge_counts(buffered_counts)]
            if len(buffered_counts[0]) > _MAX_BUFFERED_COUNTS // 2:
                yield from buffered_counts.pop().to_batches()
    if buffered_counts:
        yield from _merge_counts(buffered_counts).to_batches()


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    by_key = pa.concat_tables(counts).group_by("key", use_threads=False)
    sums = by_key.aggregate([("frequency", "sum"), ("count", "sum")])
    return sums.select(["key", "frequency_sum", "count_sum"]).rename_columns(
        ["key", "frequency", "count"]
    )


def _lookup_batches(batches: Batches, heads: Broadcast) -> Batches:
    # Unmatched keys get index -1, which selects the appended default value of 0.
    lookup_tables = {
        name: (units, pd.Index(keys), np.append(values, 0))
        for name, (units, keys, values) in heads.value.items()
    }
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        result = chunk.drop_columns("text")
        for name, (units, index, values) in lookup_tables.items():
            keys, offsets = units(chunk["text"])
            positions = index.get_indexer(keys)
            unmatched_indices = np.flatnonzero(positions < 0)
            totals = np.add.reduceat(values[positions], offsets[:-1])
            field_arrays = [
                np.diff(offsets),
                totals,
                lists(unmatched_indices.searchsorted(offsets), keys[unmatched_indices]),
            ]
            result = result.append_column(
                name,
                pa.StructArray.from_arrays(field_arrays, ["units", "total", "missed"]),
            )
        yield result
