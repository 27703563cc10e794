"""A prefix trie over conversations, used to find shared leading turns and count the tokens saved by reusing them.

A node is a distinct prefix of ``(role, text)`` turns, and its members are the conversations with that prefix. Texts are
hashed map-side and never shuffled. Each conversation becomes a path of digests. Paths are range-partitioned, sorted and
split into shards, so a prefix shared by a third of the conversations is spread over a third of the tasks.
``trie_shard`` computes the metrics of each shard, and the few nodes that span multiple shards are merged.

Path length is bounded. Longer conversations are split into *tiers*, with one segment per tier. Each segment's path
starts at a tier root (``top``), a digest of all preceding turns. The subtrees of these roots are aggregated first, and
their metrics are propagated upwards through the member with the smallest ``conv_id``.

A null role or text is treated as empty. Null turns sort first, and ties on ``turn`` are broken by digest, so the order
is consistent across conversations. Duplicate rows count as separate turns. Rows with a null ``conv_id`` and extra
columns are ignored. If there are no conversations, the trie has no nodes, not even the root.
"""

from dataclasses import dataclass
from functools import partial

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    lit,
    lpad,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from deedflow.llm import documents, trie_shard
from deedflow.llm.batches import Batches, iter_chunks, map_batches
from deedflow.llm.conversations import turn_order, select_turns
from deedflow.llm.trie_shard import COUNT_BYTES, DIGEST_BYTES
from deedflow.scaling.joins import lookup
from deedflow.scaling.running import (
    running_last,
    running_xor,
    row_number,
    running,
    total,
)
from deedflow.sources.scratch import materialize, materialize_and_count
from deedflow.tables import union_all

TIER_TURNS = 4_096
SHARD_BYTES = 4 * 2**20

MEASURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_DESCENDANT_COLUMNS = ("children_below", "leaves_below", "saved_below")


@dataclass(frozen=True)
class Trie:
    """A prefix trie whose ``nodes`` are keyed by their smallest member ``conv_id`` and their ``depth`` (0 for the root).

    Each node has a ``parent_conv_id``, a member count ``n_convs``, ``n_children`` and the ``n_tokens`` of its last turn.
    ``n_leaves`` and ``saved_tokens`` cover its subtree; the latter counts the tokens saved by reading each node only once.
    ``ends`` maps each conversation (``member``) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    conversations: DataFrame,
    members: DataFrame | None = None,
    n_tokens: Column | None = None,
    tier_turns: int = TIER_TURNS,
    shard_bytes: int = SHARD_BYTES,
) -> Trie:
    """Build the prefix trie of ``conversations``.

    ``members`` optionally adds the ``conv_id`` of conversations without turns. ``n_tokens`` counts the tokens in ``text``
    and defaults to the word count. ``tier_turns`` and ``shard_bytes`` limit task memory and do not affect the result.
    """
    n_tokens = size(documents.words(col("text"))) if n_tokens is None else n_tokens
    segments, n_deep_segments = materialize_and_count(
        _pieces(conversations, members, n_tokens, tier_turns), col("top_depth") > 0
    )
    segments = segments.withColumns(
        {"top": lit(""), "goes_on": lit(False)}
        | dict.fromkeys(_DESCENDANT_COLUMNS, lit(0))
    )
    if n_deep_segments:
        segments = _with_prefix_hashes(segments)
        segments = _with_descendant_counts(
            segments, _build_forest(segments.where("top_depth > 0"), shard_bytes).nodes
        )
    forest = _build_forest(segments, shard_bytes)
    return Trie(
        forest.nodes.where("depth = 0 OR parent_conv_id IS NOT NULL"), forest.ends
    )


def _turn_label(content: Column, n_tokens: Column) -> Column:
    digest = substring(sha2(content, 256), 1, 2 * DIGEST_BYTES)
    return concat(digest, lpad(F.hex(n_tokens), 2 * COUNT_BYTES, "0"))


def _pieces(
    conversations: DataFrame,
    members: DataFrame | None,
    n_tokens: Column,
    tier_turns: int,
) -> DataFrame:
    """Return a ``(conv_id, top_depth, labels)`` segment for each tier root a conversation reaches, even if it ends there."""
    label = _turn_label(concat_ws(":", octet_length("role"), "role", "text"), n_tokens)
    turns = materialize(
        select_turns(conversations).select("conv_id", "turn", label.alias("label"))
    )
    turns = running(
        turns, ["conv_id"], [*turn_order(), xxhash64("label")], depth=row_number()
    )
    depth = col("depth")
    root_depths = sequence(depth - 1 - (depth - 1) % tier_turns, depth, lit(tier_turns))
    turns = turns.withColumn("top_depth", explode(root_depths))
    if members is not None:
        turns = union_all(
            turns,
            members.select(
                col("conv_id").cast("bigint"), lit(0).alias("top_depth")
            ).dropna(),
        )
    ordered_labels = sort_array(
        collect_list(when(depth > col("top_depth"), struct("depth", "label")))
    )["label"]
    return turns.groupBy("conv_id", "top_depth").agg(
        unhex(array_join(ordered_labels, "")).alias("labels")
    )


def _with_prefix_hashes(segments: DataFrame) -> DataFrame:
    """Set each segment's ``top`` to a 128-bit hash of all preceding segments and their positions."""
    digest = sha2(concat(col("top_depth").cast("string").cast("binary"), "labels"), 256)
    hash_halves = {
        f"half_{n}": running_xor(xxhash64(lit(n), digest)).before() for n in range(2)
    }
    hashed = running(segments, ["conv_id"], ["top_depth"], **hash_halves)
    return materialize(
        hashed.withColumn("top", concat_ws(":", *hash_halves)).drop(*hash_halves)
    )


def _with_descendant_counts(segments: DataFrame, deep_nodes: DataFrame) -> DataFrame:
    """Add to each segment the totals of the deeper tier roots whose smallest member is its conversation.

    Each tier root's subtree replaces one leaf of the tier above.
    """
    tier_roots = deep_nodes.where("parent_conv_id IS NULL").withColumnRenamed(
        "depth", "top_depth"
    )
    segments = segments.join(
        tier_roots.select("conv_id", "top_depth", *MEASURES),
        ["conv_id", "top_depth"],
        "left",
    )
    rolled_up = running(
        materialize(segments.fillna(0, MEASURES[1])),
        ["conv_id"],
        [-col("top_depth")],
        children_below=running_last(col("n_children")).before(),
        leaves_below=total(col("n_leaves") - 1).before(),
        saved_below=total(col("saved_tokens")).before(),
    )
    return materialize(
        rolled_up.withColumn("goes_on", col("children_below").isNotNull()).fillna(
            0, _DESCENDANT_COLUMNS
        )
    )


def _measure_shards(batches: Batches, shard_bytes: int) -> Batches:
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, paths in enumerate(
        iter_chunks(batches, shard_bytes, "path"), first_shard_id
    ):
        yield trie_shard.measure(paths, shard_id)


def _build_forest(segments: DataFrame, shard_bytes: int) -> Trie:
    """Build one trie per tier root. Tier roots appear as nodes without a parent."""
    path = concat(unhex(_turn_label(col("top"), lit(0))), "labels").alias("path")
    paths = segments.select(
        path, "conv_id", "top_depth", "goes_on", *_DESCENDANT_COLUMNS
    )
    paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    shard_nodes = materialize(
        map_batches(
            paths,
            partial(_measure_shards, shard_bytes=shard_bytes),
            trie_shard.NODES_SCHEMA,
        )
    )
    local_nodes = shard_nodes.where("key IS NULL")
    boundary_nodes = shard_nodes.where("key IS NOT NULL")

    merged = materialize(_merge_partial_nodes(boundary_nodes))
    node_ids = documents.broadcast_if_small(
        merged.select("key", col("conv_id").alias("name"))
    )
    nodes = union_all(local_nodes, merged)
    boundary_children = lookup(
        nodes, node_ids.withColumnRenamed("key", "parent_key"), "parent_key", "inner"
    )
    nodes = union_all(
        nodes.where("parent_key IS NULL"),
        boundary_children.withColumn("parent_conv_id", col("name")),
    )
    ends = union_all(
        local_nodes,
        lookup(boundary_nodes, node_ids, "key").withColumn("conv_id", col("name")),
    )
    return Trie(
        nodes.select("conv_id", "depth", "parent_conv_id", *MEASURES, "n_tokens"),
        ends.select("conv_id", "depth", explode("ending").alias("member")),
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Sum each node's per-shard metrics after correcting for overlap between shards.

    A node that also appears in an earlier shard counts as a child there, and all its members in this shard save its
    tokens. A leaf that also appears in a later shard does not count as a leaf in this one. Each of these two groups lies
    on a single path, so a node's ancestors are the shallower nodes in its group.
    """
    shard_ranges = materialize(
        partial_nodes.groupBy("key").agg(
            F.min("shard").alias("first"), F.max("shard").alias("last")
        )
    )
    partial_nodes = lookup(
        partial_nodes, documents.broadcast_if_small(shard_ranges), "key"
    )
    in_earlier_shard = col("shard") > col("first")
    in_later_shard = col("shard") < col("last")
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))

    def sum_along_path(on_path: Column, value: Column) -> Column:
        return when(
            on_path, F.sum(when(on_path, value.cast("bigint"))).over(bottom_up_window)
        ).otherwise(0)

    partial_nodes = partial_nodes.withColumns(
        {
            "n_children": col("n_children")
            - (sum_along_path(in_earlier_shard, lit(1)) > 1).cast("bigint"),
            "n_leaves": col("n_leaves")
            - sum_along_path(in_later_shard, col("is_leaf")),
            "saved_tokens": col("saved_tokens")
            + sum_along_path(in_earlier_shard, col("n_tokens")),
        }
    )
    sums = (F.sum(name).alias(name) for name in MEASURES)
    return partial_nodes.groupBy("key", "parent_key", "depth", "n_tokens").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )
