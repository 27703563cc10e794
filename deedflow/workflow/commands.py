"""Shared helpers for command jobs.

A job takes ``tables``, whose ``commands`` table is the queue, and a clock. It filters the queue to the commands it
handles (its *calls*) and validates them, recording the first failed check in a ``reason`` column. The validated calls
are its *verdicts*, and those with a null reason become patches. The result is equivalent to applying the calls
sequentially in ``cmd_id`` order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    create_map,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from deedflow import reasons
from deedflow.clock import Clock
from deedflow.functions.dates import timestamp_literal
from deedflow.functions.rules import Check, first_failure_reason
from deedflow.model import COMMAND_COLUMNS, ID_COLUMNS
from deedflow.operators.access import AccessPolicy
from deedflow.scaling.joins import (
    left_lookup,
    select_with_foreign_key,
    lookup,
    prepare_join,
)
from deedflow.scaling.running import SlicedWindow, running_last, row_number, running
from deedflow.sources.scratch import materialize
from deedflow.tables import Changes, Patch, Tables, union_all

_MAX_ID = 2**63 - 1
_ID_RANGE_BITS = 52


class CommandsRejected(ValueError):
    """Raised when an all-or-nothing batch contains a rejected command."""


@dataclass(frozen=True)
class Outcome:
    """One verdict per distinct command, and the table changes produced by the successful commands."""

    verdicts: DataFrame
    changes: Changes

    @property
    def rejected(self) -> DataFrame:
        messages = create_map(
            *(lit(text) for entry in reasons.MESSAGES.items() for text in entry)
        )
        failed = self.verdicts.where(~succeeded())
        return failed.select(
            *COMMAND_COLUMNS, "reason", messages[col("reason")].alias("message")
        )

    @property
    def journal(self) -> Changes:
        """The journal inserts that record these commands as applied or rejected."""
        applied = self.verdicts.where(succeeded()).select(*COMMAND_COLUMNS)
        return {
            "applied_commands": Patch(inserts=applied),
            "rejected_commands": Patch(inserts=self.rejected),
        }

    def raise_if_rejected(self) -> None:
        first = self.rejected.orderBy("cmd_id").first()
        if first is not None:
            raise CommandsRejected(
                f"command {first.cmd_id} was rejected ({first.reason}): {first.message}"
            )


def exclude_seen_commands(commands: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Return the commands whose ``cmd_id`` isn't in ``seen``."""
    if seen is None:
        return commands
    return lookup(
        *prepare_join(commands, seen.select("cmd_id"), "cmd_id"), "cmd_id", "left_anti"
    )


def without_handled_commands(tables: Tables) -> Tables:
    """Return the tables with previously applied or rejected commands removed from the queue."""
    handled = union_all(tables.get("applied_commands"), tables.get("rejected_commands"))
    return tables.after({"commands": exclude_seen_commands(tables.commands, handled)})


def get_checked_calls(tables: Tables, model: str, *verbs: str) -> DataFrame:
    """Return the deduplicated commands for ``model`` and ``verbs``, checked against their users' permissions."""
    if "authorized_calls" in tables:
        return tables.authorized_calls.where((col("model") == model) & is_verb(*verbs))
    return AccessPolicy(tables).authorize(tables.commands, model, verbs)


def preauthorize_calls(tables: Tables, model: str, *verbs: str) -> Tables:
    """Add a materialized ``authorized_calls`` table, so that a multi-stage job checks permissions in one pass."""
    return tables.after(
        {"authorized_calls": materialize(get_checked_calls(tables, model, *verbs))}
    )


def succeeded() -> Column:
    return col("reason").isNull()


def is_verb(*verbs: str) -> Column:
    return col("verb").isin(*verbs)


def sets_column(column: str) -> Column:
    """Check whether a write lists ``column`` in ``set_cols``. Only listed values are applied, including nulls."""
    return coalesce(array_contains("set_cols", column), lit(False))


def reject(calls: DataFrame, *checks: Check) -> DataFrame:
    return calls.withColumn("reason", coalesce("reason", first_failure_reason(*checks)))


def roll_back_failed_requests(calls: DataFrame) -> DataFrame:
    """Reject all calls in a failed request, setting ``failed_cmd_id`` and ``reason`` from its first failure."""
    aggs = F.min("cmd_id").alias("failed_cmd_id"), min_by("reason", "cmd_id").alias(
        "reason"
    )
    return lookup(
        calls.drop("reason"),
        calls.where(~succeeded()).groupBy("request_id").agg(*aggs),
        "request_id",
    )


def get_deletions(calls: DataFrame, key: str) -> DataFrame:
    """Return each deleted record's ``id``, with the ``cmd_id`` of its first authorized unlink as ``deleted_at``."""
    unlinks = calls.where(succeeded() & is_verb("unlink"))
    return unlinks.groupBy(col(key).alias("id")).agg(
        F.min("cmd_id").alias("deleted_at")
    )


def with_deleted_at(table: DataFrame, calls: DataFrame, key: str) -> DataFrame:
    """Add a ``deleted_at`` column: the ``cmd_id`` after which ``attach_record`` no longer finds the row."""
    return table.join(get_deletions(calls, key), "id", "left")


def attach_record(
    calls: DataFrame, table: DataFrame, key: str, name: str, *columns: str
) -> DataFrame:
    """Join the row referenced by ``key`` as the struct ``name``; null if it doesn't exist at the time of the call."""
    deleted_at = col("deleted_at") if "deleted_at" in table.columns else lit(None)
    records = select_with_foreign_key(
        table, key, struct("id", *columns).alias(name), deleted_at.alias("deleted_at")
    )
    record = when(
        col("deleted_at").isNull() | (col("cmd_id") <= col("deleted_at")), col(name)
    )
    return left_lookup(calls, records, key).withColumn(name, record).drop("deleted_at")


def attach_target(
    calls: DataFrame, table: DataFrame, key: str, name: str, *columns: str
) -> DataFrame:
    """Attach each call's target record, and reject the calls whose target is not found."""
    return reject(
        attach_record(calls, table, key, name, *columns),
        (col(name).isNull(), reasons.NOT_FOUND),
    )


def copy_from_record(
    calls: DataFrame, record_col: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` with the matching fields of an attached record."""
    return calls.withColumns({column: col(record_col)[column] for column in columns})


def with_record_state(
    calls: DataFrame, window: SlicedWindow, record_col: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` with the record's state immediately after each call.

    Values are forward-filled from successful calls, falling back to the stored value. Wrapping them in a struct
    distinguishes "set to null" from "not set".
    """
    assigned = {
        column: running_last(when(succeeded() & sets_column(column), struct(column)))
        for column in columns
    }
    return window.running(calls, **assigned).withColumns(
        {
            c: when(col(c).isNull(), col(record_col)[c]).otherwise(col(c)[c])
            for c in columns
        }
    )


def get_last_calls(calls: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest call for each record, with ``key`` renamed to ``id``."""
    last_call = max_by(struct(*columns), "cmd_id").alias("last")
    return calls.groupBy(col(key).alias("id")).agg(last_call).select("id", "last.*")


def edited(values: DataFrame, clock: Clock) -> Patch:
    """Build a patch that updates rows by ``id`` from ``values`` and sets ``write_date`` to the current time."""
    return Patch(updates=values.withColumn("write_date", timestamp_literal(clock.now)))


def get_successful_targets(verdicts: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``id`` values of records with at least one successful call."""
    return verdicts.where(succeeded()).select(col(key).alias("id")).distinct()


def materialize_verdicts(
    calls: DataFrame,
    extra_cols: Sequence[Column | str] = (),
    success_cols: Sequence[str] = (),
) -> DataFrame:
    """Materialize the verdicts so that every patch is derived from the same results.

    The output has the command columns, ``reason``, ``extra_cols``, and ``success_cols`` (null for rejected calls).
    """
    masked_cols = [
        when(succeeded(), col(column)).alias(column) for column in success_cols
    ]
    return materialize(
        calls.select(*COMMAND_COLUMNS, "reason", *extra_cols, *masked_cols)
    )


def ids_in_use(tables: Tables, table_name: str) -> DataFrame:
    """Return the table's ids and all foreign keys that reference it, even dangling ones, in a ``used`` column."""
    return union_all(
        *(
            tables[name].select(col(column).alias("used"))
            for name, column in ID_COLUMNS[table_name]
            if name in tables
        )
    )


def with_new_ids(
    df: DataFrame,
    needs_id: Column,
    tables: Tables,
    table_name: str,
    id_col: str,
    key: str = "cmd_id",
    max_id_df: DataFrame | None = None,
) -> DataFrame:
    """Assign deterministic new ids for ``table_name`` to the rows matching ``needs_id``, in the column ``id_col``.

    New ids avoid dangling foreign keys as well as existing ids, so orphaned rows never end up referencing a new row.
    If there is room above the maximum id in use, each id is the row's unique ``key`` plus an offset, which avoids a
    shuffle. Otherwise the rows are ranked and assigned free ids in order. If the maximum id is already known, pass it
    as ``max_id_df`` to avoid scanning for it.
    """
    used_ids = ids_in_use(tables, table_name)
    keys = df.where(needs_id).select(key, lit(0).cast("bigint").alias("used"))
    keys_and_ids = union_all(keys, used_ids if max_id_df is None else max_id_df)
    stats = keys_and_ids.agg(F.max("used"), F.min(key), F.max(key), F.count(key))
    max_used_id, min_key, max_key, count = (value or 0 for value in stats.first())
    if not count:
        return df.withColumn(id_col, lit(None).cast("bigint"))
    if max_used_id + (max_key - min_key) < _MAX_ID:
        return df.withColumn(
            id_col, when(needs_id, col(key) - min_key + (max_used_id + 1))
        )

    ranked = running(df.where(needs_id), [], [key], _rank=row_number())
    if max_used_id + count <= _MAX_ID:
        ranked = ranked.withColumn("_free", col("_rank") + max_used_id)
    else:
        ranked = ranked.join(_find_free_ids(used_ids, count), "_rank")
    return materialize(
        union_all(
            ranked.withColumn(id_col, col("_free")).drop("_rank", "_free"),
            df.where(~needs_id),
        )
    )


def _find_free_ids(used_ids: DataFrame, count: int) -> DataFrame:
    """Return at least ``count`` unused ids as ``_free``, with their ``_rank``, from the sparsest positive id range."""
    range_counts = dict(
        used_ids.where("used >= 0")
        .groupBy(shiftright("used", _ID_RANGE_BITS))
        .count()
        .collect()
    )
    sparsest_range = min(
        range(_MAX_ID >> _ID_RANGE_BITS), key=lambda index: range_counts.get(index, 0)
    )
    start = (sparsest_range << _ID_RANGE_BITS) + 1
    stop = start + count + range_counts.get(sparsest_range, 0)
    used_in_range = (
        used_ids.where(col("used").between(start, stop)).distinct().toDF("_free")
    )
    free_ids = (
        used_ids.sparkSession.range(start, stop)
        .toDF("_free")
        .join(used_in_range, "_free", "left_anti")
    )
    return running(materialize(free_ids), [], ["_free"], _rank=row_number())
