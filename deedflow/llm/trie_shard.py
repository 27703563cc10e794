"""Compute prefix trie statistics for one shard of sorted paths using a balanced-parentheses representation.

A *path* is a sequence of fixed-size labels: one for the node it is rooted at, then one per turn. A label consists of a
digest and the turn's token count. Only nodes on a shard's first and last paths, its *boundary paths*, can also appear
in other shards, so only those nodes are assigned a key.
"""

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa

from deedflow.llm.batches import flatten, lists, lengths_to_offsets, expand_ranges
from deedflow.llm.parentheses import BalancedParentheses

DIGEST_BYTES, COUNT_BYTES = 16, 4
_LABEL_DTYPE = np.dtype(
    [("digest", f"V{DIGEST_BYTES}"), ("tokens", f">u{COUNT_BYTES}")]
)

NODES_SCHEMA = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,"
    " saved_tokens bigint, n_tokens bigint, is_leaf boolean, ending array<bigint>, key binary, parent_key binary,"
    " shard bigint"
)


def measure(paths: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    """Return statistics for the shard's nodes in preorder. ``paths`` must be sorted by ``path`` and ``conv_id``.

    Each path starts at depth ``top_depth``. If its conversation continues (``goes_on``), it may carry precomputed
    counts for the subtree below it.
    """
    data, offsets = flatten(paths["path"])
    labels = data.view(_LABEL_DTYPE)
    offsets = offsets // _LABEL_DTYPE.itemsize
    lengths = np.diff(offsets)
    columns = {
        name: paths[name].to_numpy(zero_copy_only=False)
        for name in paths.column_names
        if name != "path"
    }

    # Each path adds the nodes past its common prefix with the previous path, and ends at the most recently added node.
    lcp_lengths = _common_prefix_lengths(labels["digest"], offsets)
    path_indices, levels = expand_ranges(lcp_lengths, lengths)
    terminal_nodes = np.cumsum(lengths - lcp_lengths) - 1
    nodes = np.arange(len(levels))
    token_counts = labels["tokens"][offsets[path_indices] + levels].astype(np.int64)

    tree = BalancedParentheses(levels)
    closes = tree.find_close(tree.opens)
    subtree_ends = tree.nodes_before(closes)
    has_parent = levels > 0
    node_by_close = np.zeros(2 * len(nodes), np.int64)
    node_by_close[closes] = nodes
    parents = nodes.copy()
    parents[has_parent] = node_by_close[tree.find_close(closes[has_parent])]

    # Paths are ordered by terminal node, so each subtree covers a contiguous range of paths.
    path_offsets = np.searchsorted(terminal_nodes, np.arange(len(nodes) + 1))
    starts = path_offsets[:-1]
    stops = path_offsets[subtree_ends]
    min_conv_ids = np.minimum.reduceat(
        np.append(columns["conv_id"], 0), np.column_stack([starts, stops]).ravel()
    )[::2]
    cum_node_savings = lengths_to_offsets((stops - starts - 1) * token_counts)
    cum_children, cum_leaves, cum_saved = (
        lengths_to_offsets(columns[f"{name}_below"])
        for name in ("children", "leaves", "saved")
    )

    keys = np.full(len(nodes), None)
    for path_index in (0, len(paths) - 1):
        boundary_nodes = np.flatnonzero((starts <= path_index) & (path_index < stops))
        keys[boundary_nodes] = np.array(
            _prefix_keys(labels[offsets[path_index] : offsets[path_index + 1]]), object
        )
    ends_conversation = ~columns["goes_on"]
    return pa.record_batch(
        {
            "conv_id": min_conv_ids,
            "depth": columns["top_depth"][path_indices] + levels,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=~has_parent),
            "n_convs": stops - starts,
            "n_children": np.bincount(parents[has_parent], minlength=len(nodes))
            + np.diff(cum_children[path_offsets]),
            "n_leaves": tree.leaves_before(closes)
            - tree.leaves_before(tree.opens)
            + cum_leaves[stops]
            - cum_leaves[starts],
            "saved_tokens": cum_node_savings[subtree_ends]
            - cum_node_savings[nodes]
            + cum_saved[stops]
            - cum_saved[starts],
            "n_tokens": token_counts,
            "is_leaf": closes == tree.opens + 1,
            "ending": lists(
                lengths_to_offsets(ends_conversation)[path_offsets],
                columns["conv_id"][ends_conversation],
            ),
            "key": pa.array(keys, pa.binary()),
            "parent_key": pa.array(keys[parents], pa.binary(), mask=~has_parent),
            "shard": np.full(len(nodes), shard),
        }
    )


def _common_prefix_lengths(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length, in labels, of each path's longest common prefix (LCP) with the previous path."""
    lengths = np.diff(offsets)
    prev_lengths = np.append(0, lengths[:-1])
    path_indices, levels = expand_ranges(np.zeros_like(lengths), lengths)
    matches_prev = (levels < prev_lengths[path_indices]) & (
        digests == digests[np.arange(len(digests)) - prev_lengths[path_indices]]
    )
    return np.minimum.reduceat(
        np.where(matches_prev, lengths[path_indices], levels), offsets[:-1]
    )


def _prefix_keys(labels: np.ndarray) -> list[bytes]:
    def chain_hash(parent_key: bytes, label: np.void) -> bytes:
        return hashlib.sha256(parent_key + label.tobytes()).digest()[:DIGEST_BYTES]

    return list(accumulate(labels, chain_hash, initial=b""))[1:]
