"""A collection of named DataFrames, and row-level edits that can be applied to them."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from deedflow.sources.layout import Layout


def union_all(*dfs: DataFrame | None) -> DataFrame | None:
    """Union the DataFrames by column name, skipping None inputs and filling missing columns with null."""
    present_dfs = [df for df in dfs if df is not None]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), present_dfs)
        if present_dfs
        else None
    )


@dataclass(frozen=True)
class Patch:
    """Row-level changes to one table, so that a job does not have to process unchanged rows.

    ``inserts`` are rows with new keys, and ``upserts`` replace or insert rows by key. ``updates`` hold the key and
    only the columns to set, and ``deletes`` hold the keys to remove. A key appears in at most one of the four.
    """

    inserts: DataFrame | None = None
    upserts: DataFrame | None = None
    updates: DataFrame | None = None
    deletes: DataFrame | None = None
    key: str = "id"

    @property
    def touched_keys(self) -> DataFrame | None:
        """The keys of existing rows that may change, or None if the patch is append-only."""
        return self._keys(self.upserts, self.updates, self.deletes)

    def _keys(self, *dfs: DataFrame | None) -> DataFrame | None:
        return union_all(*(df.select(self.key) for df in dfs if df is not None))

    def apply(self, table: DataFrame | None) -> DataFrame:
        """Return the patched table. If the table doesn't exist yet, build it from the upserts and inserts."""
        return union_all(
            None if table is None else self._edit_stored(table),
            self.upserts,
            self.inserts,
        )

    def _edit_stored(self, table: DataFrame) -> DataFrame:
        df = table
        keys_to_remove = self._keys(self.upserts, self.deletes)
        if keys_to_remove is not None:
            df = df.join(keys_to_remove, self.key, "left_anti")
        if self.updates is not None:
            columns = self.updates.drop(self.key).columns
            new_values = col("_new")
            df = df.join(
                self.updates.select(self.key, struct(columns).alias("_new")),
                self.key,
                "left",
            )
            df = ConditionalUpdate(
                new_values.isNotNull(),
                {column: new_values[column] for column in columns},
            ).apply(df)
        return df.select(table.columns)

    def flag(self, table: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that marks the rows affected by the patch."""
        keys = self.touched_keys
        if keys is None:
            return table.withColumn(name, lit(False))
        return table.join(keys.withColumn(name, lit(True)), self.key, "left").fillna(
            {name: False}
        )


@dataclass(frozen=True)
class ConditionalUpdate:
    """An update that sets ``values`` on rows matching a condition. Unlike a patch, it never shuffles the table by key.

    If ``overdue_on`` is set, only offers overdue on that date match the condition, so the scan can skip the rest.
    """

    where: Column
    values: Mapping[str, Column]
    overdue_on: date | None = None

    def apply(self, table: DataFrame) -> DataFrame:
        return table.withColumns(
            {
                c: when(self.where, value).otherwise(col(c))
                for c, value in self.values.items()
            }
        )

    def flag(self, table: DataFrame, name: str) -> DataFrame:
        return table.withColumn(name, coalesce(self.where, lit(False)))


class EditSequence:
    """Multiple edits applied in order to one table. The table is still written only once."""

    def __init__(self, *edits: Edit) -> None:
        self._edits = [
            step
            for edit in edits
            for step in (edit._edits if isinstance(edit, EditSequence) else [edit])
        ]

    @property
    def touched_keys(self) -> DataFrame | None:
        """The keys of rows the patches may change, or None if there are none or they use different key columns."""
        keys = union_all(
            *(edit.touched_keys for edit in self._edits if isinstance(edit, Patch))
        )
        return keys if keys is not None and len(keys.columns) == 1 else None

    @property
    def sweeps(self) -> EditSequence:
        """The conditional updates, which are the only edits that affect existing rows outside ``touched_keys``."""
        return EditSequence(
            *(edit for edit in self._edits if isinstance(edit, ConditionalUpdate))
        )

    def apply(self, table: DataFrame) -> DataFrame:
        return reduce(lambda df, edit: edit.apply(df), self._edits, table)

    def flag(self, table: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that marks the rows affected by any edit.

        The first edit to change a row sees its stored values, so each edit can be evaluated against the original table.
        """
        flag_columns = [f"{name}_{index}" for index in range(len(self._edits))]
        for edit, flag_column in zip(self._edits, flag_columns):
            table = edit.flag(table, flag_column)
        return table.withColumn(
            name, reduce(or_, map(col, flag_columns), lit(False))
        ).drop(*flag_columns)


Edit = Patch | ConditionalUpdate | EditSequence

# A job's changes, keyed by table name: a DataFrame overwrites the table, an edit changes some of its rows,
# and a function derives it from the other tables after their own changes have been applied.
Changes = Mapping[str, DataFrame | Edit | Callable[["Tables"], DataFrame]]


class Tables:
    """DataFrames keyed by name, also accessible as attributes: ``tables.listings``, ``tables.offers`` and so on.

    The DataFrames can come from any Spark source, as long as they conform to ``model.SCHEMAS``.
    """

    def __init__(self, frames: Mapping[str, DataFrame]) -> None:
        self._frames = frames

    def __contains__(self, name: str) -> bool:
        return name in self._frames

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._frames:
            raise AttributeError(f"there is no table named {name!r}")
        return self._frames[name]

    def get(self, name: str) -> DataFrame | None:
        return self._frames[name] if name in self._frames else None

    def layout(self, name: str) -> Layout | None:
        """Return the table's file layout, or None if it is unknown."""
        return None

    def bucketed(self, name: str) -> DataFrame | None:
        """Return a bucketed scan of the table, if available. Rows of hot (skewed) listings may be missing."""
        return None

    def outdated_listings(self, name: str) -> DataFrame | None:
        """Return the ``id`` of each listing whose ``bucketed`` rows are stale, if any. The result is small enough to
        broadcast."""
        return None

    def has_key_filters(self, name: str) -> bool:
        """Return whether a scan for a few keys is known to skip most of the table."""
        return False

    def maybe_overdue(self, today: date) -> DataFrame:
        """Return the offers that may be overdue, pruning any that can be ruled out without reading them."""
        return self.offers

    def after(self, changes: Changes) -> Tables:
        """Return the tables with ``changes`` applied lazily. Nothing is computed or written."""
        updated_frames = {
            name: (
                change
                if isinstance(change, DataFrame)
                else change.apply(self.get(name))
            )
            for name, change in changes.items()
            if not callable(change)
        }
        frames = ChainMap(updated_frames, self._frames)
        return Tables(frames.new_child(Tables(frames).derive(changes)))

    def derive(self, changes: Changes) -> dict[str, DataFrame]:
        """Build the derived tables in ``changes`` from the current tables."""
        return {
            name: change(self) for name, change in changes.items() if callable(change)
        }
