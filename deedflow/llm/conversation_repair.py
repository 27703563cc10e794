"""Detect faults in conversations and repair their structure with minimum-cost edits.

A row is assigned the first fault that applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an
earlier row) or *truncated* (does not end in one of ``.!?``). Blank and duplicate rows are deleted. Other rows are kept,
deleted or relabelled, and empty turns are inserted, until the role initials form an optional ``s`` followed by ``ua``
pairs. Cost ties are broken by the smallest audit string, so the result is deterministic.

Conversations are processed in blocks of bounded size, and nearly all fit in one. For longer conversations, each block
is reduced to a single alignment step, a search over those steps resolves the states at block boundaries, and each
block is then repaired independently.

A null role or text is treated as empty, and empty text is blank. Null turns sort first, and ties on turn are ordered by
role and text. Repeated rows count as duplicates. Rows with a null ``conv_id`` and extra columns are ignored. Empty
input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from deedflow.llm import role_alignment as alignment
from deedflow.llm.batches import make_row_udf
from deedflow.llm.conversations import turn_order, select_turns
from deedflow.llm.role_alignment import START, EditCosts
from deedflow.scaling.joins import lookup
from deedflow.scaling.running import SlicedWindow, running_last, running, total
from deedflow.sources.scratch import materialize, materialize_and_count

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
BLOCK_TURNS = 4_096

# Each turn counts as at least this many bytes, so a single limit bounds both the rows and the bytes in a block.
_TURN_BYTES = 1_024

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_LEGAL_NEIGHBOURS = {("s", "u"), ("u", "a"), ("a", "u")}
_COUNT_COLUMNS = (*FAULTS, "illegal", "cost")
_BLOCK_KEYS = ["conv_id", "block"]
_STEP_SCHEMA = "array<array<array<bigint>>>"
_REPAIR_SCHEMA = (
    f"struct<{', '.join(f'{name}: bigint' for name in (*_COUNT_COLUMNS, 'n_numbers'))}, audit: string,"
    " repaired: array<struct<source_turn: bigint, edit: string, role: binary, text: binary>>>"
)

TurnKind = tuple[str, bool, bool]


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations, held as materialized ``blocks`` from which the turns and the report are derived."""

    blocks: DataFrame

    def turns(self) -> DataFrame:
        """Return ``(conv_id, turn, role, text, edit, source_turn)``, renumbered from 0. Inserts have a null source."""
        with_offsets = running(
            self.blocks, ["conv_id"], ["block"], end=total(F.size("repaired"))
        )
        start_offset = (col("end") - F.size("repaired")).alias("first")
        rows = with_offsets.select(
            "conv_id", start_offset, posexplode("repaired").alias("index", "row")
        )
        turn = (col("first") + col("index")).alias("turn")
        return rows.select(
            "conv_id", turn, "row.role", "row.text", "row.edit", "row.source_turn"
        )

    def report(self) -> DataFrame:
        """Summarize each conversation: the ``gaps`` in its turn numbers, the row count per fault, the number of
        ``illegal`` role transitions, and the ``cost`` and ``audit`` string of its repair.
        """
        span = F.max("last_turn").cast("decimal(20, 0)") - F.min("first_turn") + 1
        return self.blocks.groupBy("conv_id").agg(
            least(coalesce(span - F.sum("n_numbers"), lit(0)), lit(2**63 - 1))
            .cast("bigint")
            .alias("gaps"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            array_join(
                sort_array(collect_list(struct("block", "audit")))["audit"], ""
            ).alias("audit"),
        )


def repair(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    block_turns: int = BLOCK_TURNS,
) -> RepairResult:
    """Repair all conversations. ``block_turns`` limits memory per task and does not affect the result."""
    if block_turns < 2:
        raise ValueError("a block needs room for two turns")
    turns = select_turns(conversations)
    row = struct(
        "turn", *(col(name).cast("binary").alias(name) for name in ("role", "text"))
    )
    row_bytes = greatest(octet_length("role") + octet_length("text"), lit(_TURN_BYTES))
    window = SlicedWindow(turns, ["conv_id"], turn_order(), ties=["role", "text"])
    blocks = window.blocks(turns, row, block_turns * _TURN_BYTES, row_bytes)
    blocks, n_split_blocks = materialize_and_count(blocks, ~col("whole"))

    null_int = lit(None).cast("int")
    repaired = _repair_blocks(
        blocks.where("whole"), costs, null_int, null_int, lit(START), null_int
    )
    if n_split_blocks:
        split_blocks = _with_block_context(blocks.where("NOT whole"))
        step = _python_udf(partial(_block_step, costs=costs), _STEP_SCHEMA)(
            "items", "seen"
        )
        states = _resolve_block_states(
            materialize(split_blocks.select(*_BLOCK_KEYS, step.alias("step"))),
            costs,
            block_turns,
        )
        repaired = repaired.union(
            _repair_blocks(
                split_blocks.join(states, _BLOCK_KEYS),
                costs,
                "seen",
                "previous",
                "entry",
                "exit",
            )
        )
    return RepairResult(materialize(repaired))


def _python_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    return make_row_udf(
        function, return_type, to_arrow_type(DataType.fromDDL(return_type))
    )


def _repair_blocks(
    blocks: DataFrame, costs: EditCosts, *context: Column | str
) -> DataFrame:
    repaired = _python_udf(partial(_repair_block, costs=costs), _REPAIR_SCHEMA)(
        "items", *context
    )
    turn_bounds = array_min("items.turn").alias("first_turn"), array_max(
        "items.turn"
    ).alias("last_turn")
    decoded = repaired.cast(_REPAIR_SCHEMA.replace("binary", "string")).alias("mended")
    return (
        blocks.select(*_BLOCK_KEYS, "whole", *turn_bounds, decoded)
        .select("*", "mended.*")
        .drop("mended")
    )


def _with_block_context(blocks: DataFrame) -> DataFrame:
    """Add ``seen`` (indexes of rows already present in an earlier block) and ``previous`` (the prior block's last row)."""
    digests = concat(sha2("row.role", 256), sha2("row.text", 256))
    rows = blocks.select(*_BLOCK_KEYS, posexplode("items").alias("index", "row"))
    rows = materialize(
        rows.select(*_BLOCK_KEYS, "index", unhex(sha2(digests, 256)).alias("content"))
    )
    block_ranges = rows.groupBy("conv_id", "content").agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    duplicates = lookup(
        rows, block_ranges.where("first < last"), ["conv_id", "content"], "inner"
    ).where("block > first")
    seen = duplicates.groupBy(_BLOCK_KEYS).agg(collect_list("index").alias("seen"))

    last_rows = blocks.select(
        *_BLOCK_KEYS, element_at("items", -1).dropFields("text").alias("previous")
    )
    previous_rows = running(
        last_rows,
        ["conv_id"],
        ["block"],
        previous=running_last(col("previous")).before(),
    )
    return materialize(
        blocks.join(previous_rows.join(seen, _BLOCK_KEYS, "left"), _BLOCK_KEYS)
    )


def _resolve_block_states(steps: DataFrame, costs: EditCosts, size: int) -> DataFrame:
    """Compute the ``entry`` and ``exit`` state of each ``(conv_id, block, step)`` row. The last block's exit is null.

    If a conversation has too many steps for one task, they are grouped into coarser steps and resolved recursively.
    """
    groups = SlicedWindow(steps, ["conv_id"], ["block"]).blocks(
        steps, struct("block", "step"), size
    )
    groups, n_split_groups = materialize_and_count(groups, ~col("whole"))
    resolved = groups.where("whole").withColumns(
        {"entry": lit(START), "exit": lit(None).cast("int")}
    )
    if n_split_groups:
        split_groups = groups.where("NOT whole")
        step = _python_udf(alignment.as_one_step, _STEP_SCHEMA)("items.step")
        group_states = _resolve_block_states(
            materialize(split_groups.select(*_BLOCK_KEYS, step.alias("step"))),
            costs,
            size,
        )
        resolved = resolved.unionByName(split_groups.join(group_states, _BLOCK_KEYS))
    states = _python_udf(partial(_boundary_states, costs=costs), "array<int>")(
        "items.step", "entry", "exit"
    )
    with_states = resolved.select(
        "conv_id", col("items.block").alias("blocks"), states.alias("states")
    )
    block_states = transform(
        "blocks", lambda block, i: struct(block, get("states", i), get("states", i + 1))
    )
    return with_states.select(
        "conv_id", inline(block_states).alias("block", "entry", "exit")
    )


def _boundary_states(
    steps: list[alignment.Step], entry: int, exit_state: int | None, costs: EditCosts
) -> list[int | None]:
    return [
        entry,
        *alignment.best_states(steps, entry, costs.to_end_in(exit_state))[:-1],
        exit_state,
    ]


def _detect_faults(rows: list[dict], seen: list[int] | None) -> list[str | None]:
    seen_content = {(rows[index]["role"], rows[index]["text"]) for index in seen or ()}
    faults = []
    for row in rows:
        content = (row["role"], row["text"])
        last_byte = row["text"].rstrip(_WHITE_SPACE)[-1:]
        has_fault = {
            BLANK: not last_byte,
            DUPLICATE: content in seen_content,
            TRUNCATED: last_byte not in b".!?",
        }
        faults.append(next((fault for fault in FAULTS if has_fault[fault]), None))
        seen_content.add(content)
    return faults


def _role_initial(row: dict) -> str:
    return row["role"][:1].decode("latin-1")


def _classify_turns(rows: list[dict], faults: list[str | None]) -> tuple[TurnKind, ...]:
    return tuple(
        (_role_initial(row), fault in (BLANK, DUPLICATE), fault == TRUNCATED)
        for row, fault in zip(rows, faults)
    )


def _alignment_steps(
    kinds: tuple[TurnKind, ...], costs: EditCosts
) -> list[alignment.Step]:
    return [
        [transitions.values() for transitions in alignment.row_moves(*kind, costs)]
        for kind in kinds
    ]


def _block_step(
    rows: list[dict], seen: list[int] | None, costs: EditCosts
) -> alignment.Step:
    return alignment.as_one_step(
        _alignment_steps(_classify_turns(rows, _detect_faults(rows, seen)), costs)
    )


@lru_cache(maxsize=512)
def _edits(
    kinds: tuple[TurnKind, ...], state: int, exit_state: int | None, costs: EditCosts
) -> tuple[list[str], int]:
    """Return the per-row and closing audit strings and the total cost. Cached, as short conversations have few patterns."""
    audits = []
    path_cost = 0
    terminal_costs = costs.to_end_in(exit_state)
    for kind, target in zip(
        kinds,
        alignment.best_states(_alignment_steps(kinds, costs), state, terminal_costs),
    ):
        transitions = alignment.row_moves(*kind, costs)[state]
        cost, audit = min(
            (cost, audit)
            for audit, (next_state, cost) in transitions.items()
            if next_state == target
        )
        audits.append(audit)
        state, path_cost = target, path_cost + cost
    return [
        *audits,
        alignment.CLOSING_EDITS[state] if exit_state is None else "",
    ], path_cost + terminal_costs[state]


def _repair_block(
    rows: list[dict],
    seen: list[int] | None,
    previous: dict | None,
    state: int,
    exit_state: int | None,
    costs: EditCosts,
) -> dict:
    faults = _detect_faults(rows, seen)
    audits, cost = _edits(_classify_turns(rows, faults), state, exit_state, costs)
    repaired = []
    for row, audit in zip([*rows, None], audits):
        for edit in audit.replace("D", ""):
            role = (
                row["role"] if edit == "K" else alignment.EXPECTED_ROLE[state].encode()
            )
            repaired.append(
                (None, edit, role, b"")
                if edit == "I"
                else (row["turn"], edit, role, row["text"])
            )
            state = alignment.after(state, chr(role[0]))

    previous_rows = [previous] if previous else []
    return {
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(
            pair not in _LEGAL_NEIGHBOURS
            for pair in pairwise(map(_role_initial, previous_rows + rows))
        ),
        "cost": cost,
        "n_numbers": len(
            {row["turn"] for row in rows}
            - {None, *(row["turn"] for row in previous_rows)}
        ),
        "audit": "".join(audits),
        "repaired": repaired,
    }
