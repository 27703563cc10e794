"""Reachability and connected components over tables of ``(src, dst)`` edges."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from deedflow.scaling.joins import lookup
from deedflow.session import ship_library
from deedflow.sources.scratch import materialize, materialize_and_count

SMALL_GRAPH_MAX_EDGES = 500

# Contract the graph until at most this many edges remain; a single task can then resolve them in a few megabytes.
FINAL_PASS_MAX_EDGES = 250_000


def transitive_closure(
    edges: DataFrame, max_driver_edges: int = SMALL_GRAPH_MAX_EDGES
) -> DataFrame:
    """Return every distinct ``(src, dst)`` pair connected by a path of one or more edges. Cycles are supported.

    Graphs with at most ``max_driver_edges`` edges are processed on the driver to avoid a series of tiny Spark jobs.
    Larger graphs use repeated self-joins, doubling the covered path length each time, until no new pairs are found.
    """
    local_edges = edges.select("src", "dst").limit(max_driver_edges + 1).collect()
    if len(local_edges) <= max_driver_edges:
        pairs = _reachable_pairs(local_edges)
        columns = {"src": [src for src, _ in pairs], "dst": [dst for _, dst in pairs]}
        return edges.sparkSession.createDataFrame(
            pa.table(columns), edges.select("src", "dst").schema
        )

    paths, path_count = materialize_and_count(edges.select("src", "dst").distinct())
    while True:
        extended_paths = (
            paths.toDF("src", "via")
            .join(paths.toDF("via", "dst"), "via")
            .select("src", "dst")
        )
        paths, new_path_count = materialize_and_count(
            paths.union(extended_paths).distinct()
        )
        if new_path_count == path_count:
            return paths
        path_count = new_path_count


def _reachable_pairs(edges: list[tuple]) -> list[tuple]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    for via in list(adjacency):
        for reachable in adjacency.values():
            if via in reachable:
                reachable |= adjacency[via]
    return [(src, dst) for src, reachable in adjacency.items() for dst in reachable]


def connected_components(
    edges: DataFrame, final_pass_max_edges: int = FINAL_PASS_MAX_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge to another node. A component's ID is one of its nodes.

    Each pass contracts neighbouring nodes and keeps only the edges between the merged nodes, so the graph shrinks
    geometrically and even a long chain takes a logarithmic number of passes. A node's neighbours are never collected
    in one place, so nodes can have any degree. Node IDs are 64-bit integers.
    """
    edges, edge_count = materialize_and_count(_to_undirected(edges))
    mappings = []
    for seed in count():
        if edge_count <= final_pass_max_edges:
            break
        mapping = materialize(_merge_neighbours(edges, seed))
        mappings.append(mapping)
        for column in ("src", "dst"):
            edges = (
                lookup(edges, mapping.toDF(column, "merged"), column)
                .drop(column)
                .withColumnRenamed("merged", column)
            )
        edges, edge_count = materialize_and_count(_to_undirected(edges))

    ship_library(edges.sparkSession)
    components = materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_components, "node bigint, component bigint"
        )
    )
    for mapping in reversed(mappings):
        components = lookup(
            mapping, components.toDF("component", "final"), "component"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the sets at both endpoints of every edge using vectorized union-find. Both ``roots`` and the returned
    array map each index to the lowest index in its set."""
    roots = roots.copy()
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _resolve_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack([batch["src"], batch["dst"]]) for batch in batches]:
        nodes, endpoint_indices = np.unique(np.concatenate(edges), return_inverse=True)
        roots = union_find(np.arange(len(nodes)), *endpoint_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.where(col("src") != col("dst")).select(*endpoints).distinct()


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's own choice, whichever has the lower hash."""

    def priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    neighbours = edges.toDF("node", "pick").unionByName(edges.toDF("pick", "node"))
    min_neighbours = neighbours.groupBy("node").agg(
        min_by("pick", priority("pick").draw).alias("pick")
    )
    return lookup(
        min_neighbours, min_neighbours.toDF("pick", "next_pick"), "pick"
    ).select(
        "node", least(priority("pick"), priority("next_pick")).node.alias("component")
    )
