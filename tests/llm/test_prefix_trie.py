"""Test the prefix trie against a brute-force enumeration of prefixes. All turns are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from deedflow.llm import jobs
from deedflow.llm.conversations import joined_sha256
from deedflow.llm.parentheses import BalancedParentheses
from deedflow.llm.prefix_trie import build_trie
from deedflow.scaling.running import SlicedWindow
from tests.llm.chats import make_chat_df, group_turns_by_conversation, brute_force_trie
from tests.llm.corpus import SMALL_PARTITIONS_CONF, with_clashing_columns
from tests.support import settings, collect_tuples

TURNS = [
    ("user", "Hi there."),
    ("assistant", "Hi there."),
    ("user", "a b\tc\n"),
    ("user:", "x"),
    ("user", ":x"),
]


def make_branching_chats(n_chats: int, max_prefix_turns: int) -> list[tuple]:
    """Generate chats from one base chat: about a third are identical, and the rest diverge or end at random depths."""
    rng, rows = random.Random(n_chats), []
    base_chat = rng.choices(TURNS, k=max_prefix_turns)
    for conv_id in rng.sample(range(-n_chats, n_chats), n_chats):
        chat = base_chat[: rng.randint(0, max_prefix_turns)] + rng.choices(
            [*TURNS, (None, None)], k=rng.randint(0, 4)
        )
        rows += [
            (conv_id, 2 * n or None, *turn)
            for n, turn in enumerate(base_chat[:6] if conv_id % 3 == 0 else chat)
        ]
    return rows


def assert_matches_brute_force(trie, rows, empty_conv_ids=()):
    chats = dict.fromkeys(empty_conv_ids, []) | {
        key: [row[1:] for row in chat]
        for key, chat in group_turns_by_conversation(rows).items()
    }
    expected = brute_force_trie(chats)
    assert sorted(collect_tuples(trie.nodes.drop("n_tokens")), key=str) == sorted(
        expected, key=str
    )
    assert collect_tuples(trie.ends) == sorted(
        (*node[:2], conv_id)
        for node, conv_ids in expected.items()
        for conv_id in conv_ids
    )


@given(st.lists(st.integers(0, 9), max_size=700), st.integers(1, 9))
def test_balanced_parentheses_match_brute_force(depth_drops, bias):
    depths = [0]
    for drop in depth_drops:
        depths.append(max(0, depths[-1] + 1 - max(0, drop - bias)))
    tree = BalancedParentheses(np.array(depths))
    closes = tree.find_close(tree.opens)
    subtree_ends = [
        next(n for n, d in enumerate([*depths, 0]) if n > node and d <= depth)
        for node, depth in enumerate(depths)
    ]
    assert tree.nodes_before(closes).tolist() == subtree_ends
    leaf_counts = [
        sum(subtree_ends[n] == n + 1 for n in range(node, end))
        for node, end in enumerate(subtree_ends)
    ]
    assert (
        tree.leaves_before(closes) - tree.leaves_before(tree.opens)
    ).tolist() == leaf_counts


def test_balanced_parentheses_handle_deep_nesting():
    tree = BalancedParentheses(np.arange(100_000))
    assert np.array_equal(tree.find_close(tree.opens), 199_999 - np.arange(100_000))


def test_builds_expected_trie_for_small_example(spark):
    rows = [(conv_id, 0, "system", "Be very brief.") for conv_id in (5, 6, 7)]
    rows += [
        (6, 1, "user", "Hi there."),
        (7, 1, "user", "Hi there."),
        (8, 0, "user", "Hi there."),
    ]
    trie = build_trie(
        make_chat_df(spark, rows), members=spark.range(9, 10).toDF("conv_id")
    )
    assert collect_tuples(trie.nodes) == [
        (5, 0, None, 5, 2, 2, 8, 0),
        (5, 1, 5, 3, 1, 1, 8, 3),
        (6, 2, 5, 2, 0, 1, 2, 2),
        (8, 1, 5, 1, 0, 1, 0, 2),
    ]
    assert collect_tuples(trie.ends) == [
        (5, 0, 9),
        (5, 1, 5),
        (6, 2, 6),
        (6, 2, 7),
        (8, 1, 8),
    ]


@pytest.mark.parametrize(
    "tier_turns, shard_bytes", [(4_096, 2**20), (4_096, 1), (3, 400)]
)
def test_trie_is_independent_of_shard_and_tier_sizes(spark, tier_turns, shard_bytes):
    rows = make_branching_chats(150, 11)
    empty_conv_ids = range(1_000, 1_030)
    rows += [
        (None, 0, "user", "Lost."),
        (2**63 - 1, 0, "user", "word " * 300_000),
        *[(900, 1, "user", "Twice.")] * 2,
    ]
    members = spark.range(empty_conv_ids.start, empty_conv_ids.stop).toDF("conv_id")
    with settings(
        spark,
        SMALL_PARTITIONS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"},
    ):
        trie = build_trie(
            with_clashing_columns(make_chat_df(spark, rows)),
            members,
            None,
            tier_turns,
            shard_bytes,
        )
        assert_matches_brute_force(trie, rows, empty_conv_ids)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (conv_id, 0, *turn)
        for conv_id in range(9)
        for turn in random.Random(conv_id).sample(TURNS, len(TURNS))
    ]
    assert collect_tuples(
        build_trie(make_chat_df(spark, rows)).nodes, "depth", "n_convs"
    ) == [(depth, 9) for depth in range(6)]


def test_empty_input(spark):
    trie = build_trie(make_chat_df(spark, []))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_job_matches_brute_force(spark, extract):
    rows = collect_tuples(spark.read.parquet(f"{extract}/conversations.parquet"))
    expected = brute_force_trie(
        {
            key: [row[1:] for row in chat]
            for key, chat in group_turns_by_conversation(rows).items()
        }
    )
    assert set(
        collect_tuples(jobs.find_shared_openings(spark, extract).drop("n_tokens"))
    ) == set(expected)


def test_joined_sha256_handles_single_and_multi_block_groups(spark):
    df = spark.range(600).withColumn(
        "key", least(col("id") % 9, lit(1)) * (col("id") % 100)
    )
    blocks = SlicedWindow(df, ["key"], ["id"]).blocks(df, col("id"), 7)
    texts = F.filter("items", lambda n: (n < 100) | (n > 300)).cast("array<string>")
    ids_by_key = {
        key: [n for k, n in collect_tuples(df, "key", "id") if k == key]
        for key in (0, 1)
    }
    assert collect_tuples(
        joined_sha256(blocks, ["key"], texts, ",").where("key < 2")
    ) == [
        (
            key,
            hashlib.sha256(
                ",".join(str(n) for n in ids if not 100 <= n <= 300).encode()
            ).hexdigest(),
        )
        for key, ids in ids_by_key.items()
    ]
