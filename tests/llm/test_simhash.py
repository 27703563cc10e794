import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from deedflow.llm import bk_forest, documents, jobs, simhash
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate fingerprints by flipping 1-5 bits of earlier ones, so many pairs lie just inside or outside the Hamming radius."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(list(dict.fromkeys(values)), np.uint64)


def test_job_matches_all_pairs_comparison(spark, extract):
    rows = documents.read_table(spark, extract, "documents").collect()
    ids = np.array([row.doc_id for row in rows])
    fingerprints = np.array([reference_fingerprint(row.text) for row in rows], "u8")
    component_ids = reference_components(
        ids.tolist(),
        ids[
            np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3)
        ].tolist(),
    )
    expected = Counter(
        (n, f"{value:016x}", component_ids[n])
        for n, value in zip(ids.tolist(), fingerprints.tolist())
    )
    assert row_multiset(jobs.group_near_duplicates(spark, extract)) == expected


@pytest.mark.parametrize("radius", [0, 3, 10])
def test_bk_forest_finds_exactly_the_nodes_within_radius(radius):
    nodes = clustered_fingerprints(1, 600)
    queries = clustered_fingerprints(1, 900)
    offsets = np.array([0, 1, 3, 200, len(nodes)])
    tree_ids = np.arange(len(queries)) % 4
    forest = bk_forest.BKForest(nodes, offsets, bk_forest.build_trees(nodes, offsets))
    matches = [
        pair
        for hits in forest.search(queries, tree_ids, radius)
        for pair in np.column_stack(hits).tolist()
    ]
    in_same_tree = tree_ids[:, None] == np.repeat(np.arange(4), np.diff(offsets))
    assert (
        sorted(matches)
        == np.argwhere(
            in_same_tree & (np.bitwise_count(queries[:, None] ^ nodes) <= radius)
        ).tolist()
    )


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10**5, 4), (10**8, 10), (10**11, 20)]
)
def test_fingerprints_at_hamming_distance_three_share_a_shard(fingerprints, masks):
    rng = random.Random(0)
    shard_masks = simhash._shard_masks(3, fingerprints)
    bit_flips = [
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(3_000)
    ]
    assert len(shard_masks) == masks and all(
        any(not mask & flipped for mask in shard_masks) for flipped in bit_flips
    )


@pytest.mark.parametrize(
    ("tree_nodes", "broadcast_keys"), [(1_024, 10**6), (8, 10**6), (8, 0)]
)
def test_skewed_shards_preserve_connected_components(
    spark, monkeypatch, tree_nodes, broadcast_keys
):
    monkeypatch.setattr(simhash, "BROADCAST_KEYS", broadcast_keys)
    fingerprints = clustered_fingerprints(2, 500)
    signed = fingerprints.view(np.int64)
    reference_edges = signed[
        np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3)
    ].tolist()
    df = spark.createDataFrame(
        [(value,) for value in signed.tolist()], "fingerprint bigint"
    )
    edges = simhash.find_near_duplicate_edges(df, 3, tree_nodes).collect()
    assert reference_components(signed.tolist(), edges) == reference_components(
        signed.tolist(), reference_edges
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark, large_tables):
    rows = edge_case_rows() + [
        (n, make_prose("no id", 30).upper().replace("É", "é")) for n in range(40, 80)
    ]
    grouped = simhash.group_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    canonical_ids = {9002: 9001, 9003: 9001} | dict.fromkeys([None, *range(40, 80)], 40)
    assert Counter(
        (row.document.doc_id, row.fingerprint % 2**64, row.first.doc_id)
        for row in grouped
    ) == Counter(
        (doc_id, reference_fingerprint(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text, *_ in rows
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    original = make_prose("original", 3_000)
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*edge_case_rows(), (2, original + " more"), (1, original)]
        )
    )
    expected = set(
        row_multiset(docs.where("doc_id IS NULL OR doc_id NOT IN (2, 9002, 9003)"))
    )
    assert row_multiset(simhash.drop_near_duplicates(docs)) == Counter(expected)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
