"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints, using BK-trees.

Fingerprints are deduplicated first, so exact copies cost as much as one document. They are then sharded so that any two
within the radius share a shard (Manku, Jain and Das Sarma, 2007), and each shard is searched with a BK-tree. An
oversized shard is split into several trees of bounded size, which are broadcast and probed with one another's
fingerprints. Each task reduces its edges to a spanning forest, so the full list of pairs is never materialised.

Null and empty texts have fingerprint zero and are matched like any other. Every row gets a result, including
duplicates. A null id represents a group only if the group has no other id. Texts are never truncated, other columns
are unchanged, and empty input produces empty output.
"""

from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from deedflow.llm import bk_forest, documents
from deedflow.llm.batches import (
    Batches,
    lists,
    map_batches,
    lengths_to_offsets,
    make_row_udf,
)
from deedflow.scaling import running
from deedflow.scaling.graphs import connected_components, union_find
from deedflow.scaling.joins import BROADCAST_KEYS, lookup, salted_lookup
from deedflow.sources.scratch import materialize, materialize_and_count

SHINGLE_WORDS = 3
RADIUS = 3
TREE_NODES = 1_024

_SEED = 42
_SHINGLES_PER_STEP = 2**15
_MEAN_SHARD_SIZE = 64
_MAX_SHARDS_PER_FINGERPRINT = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return ``(document, fingerprint, first)`` for each row.

    ``first`` is the document with the smallest id in the row's connected component, where edges join fingerprints that
    differ by at most ``radius`` bits. ``max_tree_nodes`` limits the size of each BK-tree and does not affect the result.
    """
    simhash_udf = make_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint", pa.int64()
    )
    fingerprinted = materialize(
        docs.select(
            documents.document_key(), simhash_udf(documents.utf8()).alias("fingerprint")
        )
    )
    min_document = F.min(
        struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    ).alias("first")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            min_document, F.count("*").alias("copies")
        )
    )

    components = connected_components(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), radius, max_tree_nodes
        )
    )
    members = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.where("component IS NOT NULL OR copies > 1")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min("first").document.alias("first")
    )
    grouped = salted_lookup(
        members.drop("first"), representatives, "component", row_id="fingerprint"
    )
    labelled = salted_lookup(
        fingerprinted,
        grouped.select("fingerprint", "first"),
        "fingerprint",
        row_id="document",
    )
    return labelled.select(
        "document", "fingerprint", coalesce("first", "document").alias("first")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each near-duplicate group, preserving all columns."""
    grouped = group_near_duplicates(docs, shingle_words, radius)
    row_counts = grouped.groupBy(
        "document", (col("document") == col("first")).alias("is_first")
    ).count()
    duplicates, n_repeated_representatives = materialize_and_count(
        row_counts.where("NOT is_first OR count > 1"), col("is_first")
    )
    unique_docs = documents.exclude_documents(docs, duplicates)
    if not n_repeated_representatives:
        return unique_docs
    deduplicated = (
        documents.pack(docs)
        .join(duplicates.where("is_first"), "document", "left_semi")
        .dropDuplicates(["document"])
    )
    return unique_docs.union(documents.unpack_rows(deduplicated))


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = RADIUS, max_tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Return ``(src, dst)`` edges between distinct fingerprints, with the same connectivity as all pairs within ``radius``."""
    masks = _shard_masks(radius, fingerprints.count())
    shard_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    sharded = fingerprints.select(
        "fingerprint", explode(array(*shard_keys)).alias("shard")
    )
    oversized_shards, n_oversized = materialize_and_count(
        sharded.groupBy("shard").count().where(col("count") > max_tree_nodes)
    )

    search = partial(
        _search_trees, radius=radius, trees_per_step=max(1, 2**18 // max_tree_nodes)
    )
    small_shards = (
        lookup(sharded, oversized_shards, "shard", "left_anti")
        .groupBy("shard")
        .agg(_sorted_fingerprints())
    )
    edges = map_batches(
        small_shards.where(size("nodes") > 1).select("nodes"),
        search,
        "src bigint, dst bigint",
    )
    if not n_oversized:
        return edges
    pairs = _trees_with_probes(
        lookup(sharded, oversized_shards, "shard", "left_semi"), radius, max_tree_nodes
    )
    return edges.union(map_batches(pairs, search, "src bigint, dst bigint"))


def _shard_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    When split into blocks, such fingerprints differ in at most ``radius`` blocks. More blocks produce more masks, but
    wider ones, so the block count grows with ``n_fingerprints`` to keep the shards small.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must lie between 0 and 31 bits")
    masks = []
    for n_blocks in count(radius + 1):
        blocks = [
            (1 << 64 * (n + 1) // n_blocks) - (1 << 64 * n // n_blocks)
            for n in range(n_blocks)
        ]
        candidate_masks = [
            sum(matching_blocks)
            for matching_blocks in combinations(blocks, n_blocks - radius)
        ]
        if len(candidate_masks) > _MAX_SHARDS_PER_FINGERPRINT:
            break
        masks = candidate_masks
        if n_fingerprints >> min(map(int.bit_count, masks)) <= _MEAN_SHARD_SIZE:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _sorted_fingerprints() -> Column:
    return sort_array(collect_list("fingerprint")).alias("nodes")


def _trees_with_probes(
    sharded: DataFrame, radius: int, max_tree_nodes: int
) -> DataFrame:
    """Split oversized shards into trees, and pair each tree with the chunks of its shard that may be within ``radius``.

    Chunks are sorted ranges, so the fingerprints in each share their leading bits. Two chunks are never compared if
    their constant bits already differ by more than ``radius``. Uses shuffle joins if the trees exceed the broadcast limit.
    """
    ranked = running.running(
        materialize(sharded), ["shard"], ["fingerprint"], rank=running.row_number()
    )
    chunks = ranked.groupBy(
        "shard", expr(f"(rank - 1) div {max_tree_nodes}").alias("piece")
    ).agg(
        _sorted_fingerprints(),
        bit_and("fingerprint").alias("ones"),
        bitwise_not(bit_or("fingerprint")).alias("zeros"),
    )
    trees = map_batches(
        chunks, _build_tree_batches, f"{chunks.schema.toDDL()}, parents array<int>"
    )
    trees, n_trees = materialize_and_count(trees)

    probes = trees.select(
        *(col(name).alias(f"probe_{name}") for name in chunks.columns)
    )
    min_distance = bit_count(expr("ones & probe_zeros | zeros & probe_ones"))
    join_condition = expr("shard = probe_shard AND piece <= probe_piece") & (
        min_distance <= radius
    )
    if n_trees * max_tree_nodes <= BROADCAST_KEYS:
        pairs = probes.repartition(n_trees).join(broadcast(trees), join_condition)
    else:
        candidates = probes.drop("probe_nodes").join(
            trees.drop("nodes", "parents"), join_condition
        )
        candidates = candidates.join(
            trees.select("shard", "piece", "nodes", "parents"), ["shard", "piece"]
        )
        pairs = candidates.join(
            probes.drop("probe_ones", "probe_zeros"), ["probe_shard", "probe_piece"]
        )
    return pairs.select("nodes", "parents", col("probe_nodes").alias("probes"))


def _flatten_fingerprints(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy().view(np.uint64), lengths_to_offsets(
        column.value_lengths()
    )


def _build_tree_batches(batches: Batches) -> Batches:
    for batch in batches:
        nodes, offsets = _flatten_fingerprints(batch["nodes"])
        yield batch.append_column(
            "parents", lists(offsets, bk_forest.build_trees(nodes, offsets))
        )


def _search_trees(batches: Batches, radius: int, trees_per_step: int) -> Batches:
    """Search each row's tree with its probes, and yield the edges of a spanning forest of the matches.

    For rows that have only ``nodes``, the tree is built here and probed with its own nodes.
    """
    for batch in batches:
        for start in range(0, len(batch), trees_per_step):
            rows = batch.slice(start, trees_per_step)
            if "probes" not in rows.column_names:
                rows = next(_build_tree_batches([rows])).append_column(
                    "probes", rows["nodes"]
                )
            (nodes, offsets), (probes, probe_offsets) = _flatten_fingerprints(
                rows["nodes"]
            ), _flatten_fingerprints(rows["probes"])
            forest = bk_forest.BKForest(
                nodes, offsets, rows["parents"].flatten().to_numpy()
            )
            values, vertex_ids = np.unique(
                np.concatenate([probes, nodes]).view(np.int64), return_inverse=True
            )
            roots = np.arange(len(values))
            for probe, node in forest.search(
                probes, np.repeat(np.arange(len(rows)), np.diff(probe_offsets)), radius
            ):
                roots = union_find(
                    roots, vertex_ids[probe], vertex_ids[len(probes) + node]
                )
            is_non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"src": values[roots[is_non_root]], "dst": values[is_non_root]}
            )
