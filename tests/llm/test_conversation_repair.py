"""Test conversation repair against a brute-force search over all edit scripts. All turns are synthetic."""

import random
from itertools import product

import pytest

from deedflow.llm import conversation_repair, jobs, role_alignment
from deedflow.llm.conversation_repair import repair
from deedflow.llm.role_alignment import EditCosts
from tests.llm.chats import (
    make_chat_df,
    group_turns_by_conversation,
    make_messy_chat,
    brute_force_repair,
)
from tests.llm.corpus import SMALL_PARTITIONS_CONF, with_clashing_columns
from tests.support import settings, collect_tuples


def assert_matches_brute_force(repaired, rows):
    expected = {
        conv_id: brute_force_repair(chat)
        for conv_id, chat in group_turns_by_conversation(rows).items()
    }
    assert {row[0]: row[1:] for row in collect_tuples(repaired.report())} == {
        key: result[0] for key, result in expected.items()
    }
    assert collect_tuples(repaired.turns(), "conv_id", "turn", "role", "text") == [
        (conv_id, index, *turn)
        for conv_id in sorted(expected)
        for index, turn in enumerate(expected[conv_id][1])
    ]


def test_repair_matches_hand_computed_results(spark):
    rows = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hi!"),
            (1, 2, "assistant", "Hello."),
        ],
        *[
            (2, 0, "user", "One?"),
            (2, 1, "user", "One?"),
            (2, 4, "user", "Two?"),
            (2, 5, "assistant", " "),
        ],
        *[(3, 0, "assistant", "I was saying"), (4, 0, "system", "Alone.")],
    ]
    repaired = repair(make_chat_df(spark, rows))
    assert collect_tuples(repaired.report()) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 2, 1, 1, 0, 2, 11, "KDRD"),
        (3, 0, 0, 0, 1, 0, 4, "D"),
        (4, 0, 0, 0, 0, 0, 4, "D"),
    ]
    assert collect_tuples(repaired.turns().where("conv_id = 2")) == [
        (2, 0, "user", "One?", "K", 0),
        (2, 1, "assistant", "Two?", "R", 4),
    ]


def test_repair_block_matches_brute_force_on_all_short_conversations():
    turn_types = [
        ("user", " "),
        *product(["system", "user", "assistant", "tool"], [".", ""]),
    ]
    for length in range(1, 5):
        for sequence in product(turn_types, repeat=length):
            chat = [
                (n, role, suffix if suffix == " " else f"{n}{suffix}")
                for n, (role, suffix) in enumerate(sequence)
            ]
            rows = [
                {"turn": turn, "role": role.encode(), "text": text.encode()}
                for turn, role, text in chat
            ]
            repaired = conversation_repair._repair_block(
                rows, None, None, role_alignment.START, None, EditCosts()
            )
            assert (repaired["cost"], repaired["audit"]) == brute_force_repair(chat)[0][
                -2:
            ], chat


def test_block_level_states_match_row_level_states():
    rng = random.Random(5)
    terminal_costs = EditCosts().to_end_in(None)
    turn_types = [
        (rng.choice("suat"), rng.random() < 0.1, rng.random() < 0.3)
        for _ in range(3_000)
    ]
    steps = conversation_repair._alignment_steps(tuple(turn_types), EditCosts())
    blocks = [
        role_alignment.as_one_step(steps[start : start + 30])
        for start in range(0, len(steps), 30)
    ]
    assert (
        role_alignment.best_states(blocks, 0, terminal_costs)
        == role_alignment.best_states(steps, 0, terminal_costs)[29::30]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        row
        for conv_id in range(-20, 120)
        for row in make_messy_chat(conv_id, conv_id % 11)
    ]
    rows += [
        (None, 0, "user", "Lost."),
        (2**63 - 1, None, None, None),
        (500, 0, "user", "word " * 300_000),
    ]
    rows += [(501, 7, "user", "Twice.")] * 2
    assert_matches_brute_force(
        repair(with_clashing_columns(make_chat_df(spark, rows))), rows
    )


def test_skewed_conversation_is_repaired_in_blocks(spark):
    rows = [
        row for conv_id in range(60) for row in make_messy_chat(conv_id, 6)
    ] + make_messy_chat(77, 180)
    with settings(spark, SMALL_PARTITIONS_CONF):
        repaired = repair(make_chat_df(spark, rows), block_turns=8)
        assert repaired.blocks.where("conv_id = 77").count() >= 180 / 8
        assert_matches_brute_force(repaired, rows)


def test_custom_edit_costs_are_applied_and_validated(spark):
    df = make_chat_df(spark, [(1, 0, "user", "One."), (1, 1, "user", "Two.")])
    assert collect_tuples(
        repair(df, EditCosts(rerole=9, insert=1)).report(), "cost", "audit"
    ) == [(2, "KIKI")]
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_large_turn_gap_does_not_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert collect_tuples(
        repair(make_chat_df(spark, rows)).report(), "gaps", "audit"
    ) == [(2**63 - 1, "KK")]


def test_handles_empty_input(spark):
    repaired = repair(make_chat_df(spark, []))
    assert repaired.report().count() == repaired.turns().count() == 0


def test_job_writes_conversations_with_valid_role_order(spark, extract, tmp_path):
    report = jobs.repair_conversations(spark, extract, str(tmp_path))
    chats = group_turns_by_conversation(
        collect_tuples(spark.read.parquet(f"{extract}/conversations.parquet"))
    )
    assert collect_tuples(report) == [
        (conv_id, *brute_force_repair(chats[conv_id])[0]) for conv_id in sorted(chats)
    ]
    assert (
        jobs.repair_conversations(spark, str(tmp_path))
        .where("illegal > 0 OR gaps > 0")
        .count()
        == 0
    )
