"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is encoded as eight binary decisions. Each of the 255 possible decisions has a context tree, in which a node
at depth ``d`` represents the preceding ``d`` bytes. A node has the Krichevsky-Trofimov probability ``Pe`` of its observed
bits and the weighted probability ``Pw = (Pe + product of its children's Pw) / 2``. Both depend only on counts, not on
order, so the trees can be weighted in parallel. Given the training text, a node predicts a new bit by mixing its own
estimate, with weight ``Pe / 2 Pw``, with the prediction of the child that matches the context.

An n-gram is packed into an integer: the lowest byte is the target and the higher bytes are the context, most recent
first. Subtrees rooted at depth 2 or deeper are independent and are distributed across tasks. A subtree with too many
distinct n-grams for one task is recursively split into its children. The nodes above the subtrees are aggregated from
them and broadcast. There are at most 255 such nodes for each of the 257 shortest contexts and for each split context,
regardless of corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from deedflow.session import ship_library

DEPTHS = range(2, 8)

# Subtrees with more than SUBTREE_GRAMS n-grams are split, largest first, up to MAX_SPLIT_CONTEXTS per depth.
SUBTREE_GRAMS = 500_000
MAX_SPLIT_CONTEXTS = 4_096

_SUBTREE_DEPTH = 2
_GRAMS_PER_TASK = 200_000
_SUMS = ("zeros", "ones", "log_weighted")


@dataclass(frozen=True)
class _Level:
    """The tree nodes at one depth. A node ID holds the decision in its lowest byte and the context in the rest."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def weigh(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> "_Level":
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(
            nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def parents(self, depth: int) -> tuple["_Level", np.ndarray]:
        """Return the parent level at ``depth`` and the index of each node's parent within it."""
        nodes, parent_idx = np.unique(
            _ancestors(self.nodes, depth), return_inverse=True
        )
        return (
            _Level.weigh(
                nodes, *(np.bincount(parent_idx, getattr(self, name)) for name in _SUMS)
            ),
            parent_idx,
        )

    def predict(
        self, node_idx: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each bit, mixing the estimate at ``node_idx`` with its child's prediction."""
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        weight = self.own_weight[node_idx]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probs
        )


def log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return ``(key, frequency, value)`` with the log10 probability of each n-gram's last byte given its context.
    Expects materialized ``(key, frequency, count)`` rows, where ``key`` is the n-gram and ``count`` its training count.
    """
    if depth not in DEPTHS:
        raise ValueError(
            f"the depth must lie between {DEPTHS[0]} and {DEPTHS[-1]} bytes"
        )
    spark = ngrams.sparkSession
    ship_library(spark)
    n_partitions = max(
        ngrams.count() // _GRAMS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    ngrams = _with_root_depth(ngrams, depth)
    shard = pmod(xxhash64(_context(col("root_depth"))), lit(4 * n_partitions))
    shards = (
        ngrams.withColumn("shard", shard)
        .repartition(n_partitions, "shard")
        .groupBy("shard", "root_depth")
    )

    schema = "depth bigint, node bigint, zeros double, ones double, log_weighted double"
    sums = shards.applyInArrow(lambda shard: _sum_subtrees(shard, depth), schema)
    top = _weight_upper_levels(
        sums.groupBy("depth", "node")
        .agg(*(F.sum(name).alias(name) for name in _SUMS))
        .toArrow()
    )
    predict = partial(_predict, depth=depth, top=spark.sparkContext.broadcast(top))
    return shards.applyInArrow(
        lambda shard: predict(shard), "key bigint, frequency bigint, value double"
    )


def _context(length: Column) -> Column:
    """Extract the ``length`` most recent bytes of an n-gram's context."""
    return shiftright("key", 8).bitwiseAND(
        call_function("shiftleft", lit(1).cast("bigint"), 8 * length) - 1
    )


def _with_root_depth(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add the depth of each n-gram's subtree root, splitting oversized subtrees to limit skew."""
    ngrams = ngrams.withColumn("root_depth", lit(_SUBTREE_DEPTH))
    root_depth = col("root_depth")
    for level in range(_SUBTREE_DEPTH, depth):
        sizes = (
            ngrams.where(root_depth == level)
            .groupBy(_context(root_depth).alias("context"))
            .count()
        )
        oversized = (
            sizes.where(col("count") > SUBTREE_GRAMS)
            .orderBy(desc("count"))
            .take(MAX_SPLIT_CONTEXTS)
        )
        if not oversized:
            break
        is_split = (root_depth == level) & _context(root_depth).isin(
            [row.context for row in oversized]
        )
        ngrams = ngrams.withColumn("root_depth", root_depth + is_split.cast("int"))
    return ngrams


def _weight_upper_levels(sums: pa.Table) -> list[_Level]:
    """Build the levels above the subtrees, indexed by depth. Children are subtree roots or nodes of the next level."""
    columns = {name: sums[name].to_numpy() for name in sums.column_names}
    levels = []
    for depth in range(columns["depth"].max(initial=0), -1, -1):
        at_depth = columns["depth"] == depth
        children = [
            (
                columns["node"][at_depth].view(np.uint64),
                *(columns[name][at_depth] for name in _SUMS),
            )
        ]
        if levels:
            children.append(
                (
                    _ancestors(levels[0].nodes, depth),
                    *(getattr(levels[0], name) for name in _SUMS),
                )
            )
        nodes, *stats = map(np.concatenate, zip(*children))
        nodes, parent_idx = np.unique(nodes, return_inverse=True)
        levels.insert(
            0, _Level.weigh(nodes, *(np.bincount(parent_idx, stat) for stat in stats))
        )
    return levels


def _ancestors(nodes: np.ndarray, depth: int) -> np.ndarray:
    return nodes & np.uint64(2 ** (8 * depth + 8) - 1)


def _root_depth(shard: pa.Table) -> int:
    return shard["root_depth"][0].as_py()


def _subtrees(
    shard: pa.Table, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits, yield the subtree roots and each n-gram's root index, bit and probability at the root."""
    ngrams = shard["key"].to_numpy().view(np.uint64)
    counts = shard["count"].to_numpy()
    last_byte = ngrams & np.uint64(255)
    for remaining_bits in map(np.uint64, range(8, 0, -1)):
        decision = (last_byte | np.uint64(256)) >> remaining_bits
        bits = (last_byte >> remaining_bits - np.uint64(1) & np.uint64(1)).astype(bool)
        nodes, node_idx = np.unique(ngrams - last_byte + decision, return_inverse=True)
        level = _Level.weigh(
            nodes,
            np.bincount(node_idx, counts * ~bits),
            np.bincount(node_idx, counts * bits),
            None,
        )
        probabilities = level.predict(node_idx, bits, 0.0)
        for parent_depth in range(depth - 1, _root_depth(shard) - 1, -1):
            level, parent_idx = level.parents(parent_depth)
            node_idx = parent_idx[node_idx]
            probabilities = level.predict(node_idx, bits, probabilities)
        yield level, node_idx, bits, probabilities


def _sum_subtrees(shard: pa.Table, depth: int) -> pa.Table:
    """Aggregate this shard's subtree roots into partial sums per parent node."""
    sums, parent_depth = [], _root_depth(shard) - 1
    for roots, *_ in _subtrees(shard, depth):
        nodes, parent_idx = np.unique(
            _ancestors(roots.nodes, parent_depth), return_inverse=True
        )
        key_columns = {
            "depth": np.full(len(nodes), parent_depth),
            "node": nodes.view(np.int64),
        }
        sums.append(
            pa.table(
                key_columns
                | {
                    name: np.bincount(parent_idx, getattr(roots, name))
                    for name in _SUMS
                }
            )
        )
    return pa.concat_tables(sums)


def _predict(shard: pa.Table, depth: int, top: Broadcast) -> pa.Table:
    log_probs = np.zeros(len(shard))
    for roots, root_idx, bits, probabilities in _subtrees(shard, depth):
        for ancestor_depth in reversed(range(_root_depth(shard))):
            level = top.value[ancestor_depth]
            ancestor_idx = np.searchsorted(
                level.nodes, _ancestors(roots.nodes, ancestor_depth)
            )
            probabilities = level.predict(ancestor_idx[root_idx], bits, probabilities)
        log_probs += np.log10(probabilities)
    return shard.select(["key", "frequency"]).append_column(
        "value", pa.array(log_probs)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]
