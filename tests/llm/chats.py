"""Synthetic test conversations, and brute-force reference implementations of the two conversation operators."""

import heapq
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_chat_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(_COLUMNS)
    )
    return spark.createDataFrame(table).coalesce(2)


def make_messy_chat(conv_id: int, num_turns: int) -> list[tuple]:
    rng, rows = random.Random(conv_id), []
    for turn in range(num_turns):
        role = rng.choice(
            [["user", "assistant"][turn % 2]] * 8
            + ["system", "user", "assistant", "tool", "", None]
        )
        text = rng.choice(
            [f"Line {turn}."] * 6
            + ["Again!", "Sure? \n", f"cut at {turn}", "", " \t", None, "é\xa0"]
        )
        rows.append((conv_id, rng.choice([turn] * 8 + [None, turn + 3]), role, text))
    return rows


def group_turns_by_conversation(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Return the sorted ``(turn, role, text)`` tuples for each conversation."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            chats[conv_id].append((turn, role or "", text or ""))
    for chat in chats.values():
        chat.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return dict(chats)


def _fault(chat: list[tuple], index: int) -> str | None:
    _, role, text = chat[index]
    if not (words := _WORD.findall(text)):
        return "blank"
    if any(row[1:] == (role, text) for row in chat[:index]):
        return "duplicate"
    return None if words[-1][-1] in ".!?" else "truncated"


def brute_force_repair(chat: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """Return the report metrics and repaired turns by searching all edit scripts in ``(cost, audit)`` order."""
    faults = [_fault(chat, index) for index in range(len(chat))]
    queue = [(0, "", 0, "", ())]
    best_by_state = {}
    solutions = []
    while queue and not (solutions and queue[0][0] > solutions[0][0]):
        cost, audit, index, role_codes, turns = heapq.heappop(queue)
        if not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        # Scripts with the same row, last role and last edit have the same continuations; only the first can be optimal.
        if best_by_state.setdefault(
            (index, role_codes[-1:], audit[-1:]), (cost, audit)
        ) != (cost, audit):
            continue
        if index == len(chat) and re.fullmatch("(s?(ua)+)?", role_codes):
            solutions.append((cost, audit, turns))
        edits = [(3, "I", 0, (role, "")) for role in ("user", "assistant")]
        if index < len(chat):
            (_, role, text), penalty = chat[index], 3 * (faults[index] == "truncated")
            heapq.heappush(queue, (cost + 4, audit + "D", index + 1, role_codes, turns))
            if faults[index] not in ("blank", "duplicate"):
                edits += [
                    (3 + penalty, "R", 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
                edits += [(penalty, "K", 1, (role, text))] if role else []
        for op_cost, op, n_rows, turn in edits:
            heapq.heappush(
                queue,
                (
                    cost + op_cost,
                    audit + op,
                    index + n_rows,
                    role_codes + turn[0][0],
                    (*turns, turn),
                ),
            )

    cost, audit, turns = min(solutions)
    turn_numbers = {turn for turn, _, _ in chat if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(chat)
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        audit,
    ), list(turns)


def brute_force_trie(chats: dict[int, list[tuple[str, str]]]) -> dict[tuple, list[int]]:
    """Map each trie node's row to the ids of the conversations that end there, by enumerating every prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(chat[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].append(prefix)

    nodes, leaf_counts, words_saved = {}, {}, {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_prefixes = ids_by_prefix[prefix], children[prefix]
        num_words = len(_WORD.findall(prefix[-1][1])) if prefix else 0
        leaf_counts[prefix] = sum(map(leaf_counts.get, child_prefixes)) or 1
        words_saved[prefix] = (
            sum(map(words_saved.get, child_prefixes)) + (len(ids) - 1) * num_words
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        row = (
            ids[0],
            len(prefix),
            parent,
            len(ids),
            len(child_prefixes),
            leaf_counts[prefix],
            words_saved[prefix],
        )
        nodes[row] = [conv_id for conv_id in ids if len(chats[conv_id]) == len(prefix)]
    return nodes
