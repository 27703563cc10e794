"""Parquet storage for one snapshot table, with copy-on-write and merge-on-read edits.

Batch jobs use copy-on-write: files containing changed rows are rewritten, and readers skip the old files without a
join. That is too expensive for micro-batches, whose changes are scattered across all files. Streams instead write a
*delta* of the changed rows, which is merged on read, and compact the table only once the deltas exceed a size threshold.

Appended folders use tiered compaction, so their count grows logarithmically with the number of appends. All of these
operations preserve a table's layout. A table without a layout that a stream writes is marked ``searched``, because
every later batch runs key lookups on it. It gets Bloom filters on its keys, which are also preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from deedflow.scaling.joins import (
    KeyPrefilter,
    is_large,
    prefilter_by_key,
    get_size_in_bytes,
)
from deedflow.sources.external_tables import (
    register_external_table,
    sql_name,
    sql_string,
)
from deedflow.sources.files import Folder, literal_glob
from deedflow.sources.layout import ROWS_PER_GROUP, Layout, bloom_filter_options
from deedflow.tables import Edit, EditSequence, Patch, ConditionalUpdate, union_all

# Deltas are merged into one at this count, and compacted into the base table once they exceed this fraction of its size.
MAX_DELTAS = 16
MAX_DELTA_SHARE = 0.25

# Maximum number of replaced files to track. An edit that would exceed it rewrites the whole table and clears the list.
MAX_REPLACED_FILES = 4_096

# Number of appended folders in a tier that are compacted into a single folder in the next tier.
APPENDS_PER_TIER = 8

# Maximum delta row count for a bucketed read. Each row invalidates at most two listings, whose ids are broadcast.
MAX_ROWS_OVER_BUCKETS = 250_000

_DELTA_COLUMNS = "_deleted boolean, _layer int"
_SEARCH_KEYS = ("id", "property_id", "cmd_id")


@dataclass(frozen=True)
class StoredTable:
    """A table stored in ``paths``, excluding the ``replaced`` files. The latest entry in ``deltas`` for a ``key``
    overrides the base row. ``appends`` lists the (folder, tier) pairs added since the last full write.
    """

    schema: StructType
    paths: tuple[str, ...]
    deltas: tuple[str, ...] = ()
    key: str = "id"
    replaced: tuple[str, ...] = ()
    layout: Layout | None = None
    appends: tuple[tuple[str, int], ...] = ()
    searched: bool = False

    @classmethod
    def from_json(cls, entry: dict) -> StoredTable:
        paths, deltas, replaced = (
            tuple(entry.get(name, ())) for name in ("paths", "deltas", "replaced")
        )
        schema = StructType.fromJson(entry["schema"])
        layout = entry.get("layout") and Layout.from_json(entry["layout"])
        appends = tuple(map(tuple, entry.get("appends", ())))
        key = entry.get("key", "id")
        searched = entry.get("searched", False)
        return cls(schema, paths, deltas, key, replaced, layout, appends, searched)

    def to_json(self) -> dict:
        return vars(self) | {
            "schema": self.schema.jsonValue(),
            "layout": self.layout and vars(self.layout),
        }

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        layout: Layout | None = None,
        searched: bool = False,
    ) -> StoredTable:
        if layout is None:
            _writer(df, searched).parquet(path)
            return cls(df.schema, (path,), searched=searched)
        layout, paths = layout.write(df, path)
        return cls(df.schema, paths, layout=layout)

    @classmethod
    def write_split(
        cls, df: DataFrame, split_column: str, path: str
    ) -> tuple[StoredTable, StoredTable]:
        """Write two tables in one pass: rows where ``split_column`` is null (with that column dropped), and the rest."""
        df.withColumn("marked", col(split_column).isNotNull()).write.partitionBy(
            "marked"
        ).parquet(path)
        folder = Folder(df.sparkSession, path)

        def get_partition(name: str, template: DataFrame) -> StoredTable:
            return (
                cls(template.schema, (folder / name,))
                if name in folder
                else cls.write(template.limit(0), folder / name)
            )

        return get_partition("marked=false", df.drop(split_column)), get_partition(
            "marked=true", df
        )

    def read(self, spark: SparkSession) -> DataFrame:
        df = (
            self._with_files(spark).drop("_file")
            if self.replaced
            else _read_parquet(spark, self.schema, self.paths)
        )
        if not self.deltas:
            return df
        # Unlike an anti-join, an outer join lets Spark push a downstream semi-join down to the scan.
        delta_keys = self._read_deltas(spark).select(self.key, "_layer")
        unchanged = df.join(delta_keys, self.key, "left").where(col("_layer").isNull())
        return unchanged.select(df.columns).union(
            self._last_entries(spark).where(~col("_deleted")).select(df.columns)
        )

    def read_buckets(self, spark: SparkSession) -> DataFrame | None:
        """Read the bucketed folders as a Spark bucketed table, without applying deltas. Return None if there are no
        buckets or the deltas exceed ``MAX_ROWS_OVER_BUCKETS`` rows."""
        folders = (
            tuple(filter(self.layout.is_bucketed, self.paths)) if self.layout else ()
        )
        if (
            not folders
            or self.deltas
            and self._read_deltas(spark).count() > MAX_ROWS_OVER_BUCKETS
        ):
            return None
        return spark.sql(self._select(spark, folders, self.layout.bucket_clause))

    def outdated_listings(self, spark: SparkSession) -> DataFrame | None:
        """Return the ``id`` of the listings that gain or lose a row in the deltas, or None if there are no deltas."""
        if not self.deltas:
            return None
        delta_df = self._read_deltas(spark)
        listing_key = self.layout.key
        listing_ids = delta_df.select(listing_key).dropna()
        if listing_key != self.key:
            delta_keys = delta_df.select(self.key)
            base_df = prefilter_by_key(
                replace(self, deltas=()).read(spark), self.key, delta_keys
            )
            listing_ids = listing_ids.union(
                base_df.join(delta_keys, self.key, "left_semi").select(listing_key)
            )
        return listing_ids.toDF("id")

    def as_sql(self, spark: SparkSession, database: str) -> str:
        """Return a query for all rows, backed by an external table in ``database``. The table must have no deltas."""
        if not self.paths:
            nulls = (
                f"CAST(NULL AS {field.dataType.simpleString()}) {sql_name(field.name)}"
                for field in self.schema
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        bucketed = self.layout and all(map(self.layout.is_bucketed, self.paths))
        return self._select(
            spark, self.paths, self.layout.bucket_clause if bucketed else "", database
        )

    def _select(
        self,
        spark: SparkSession,
        folders: tuple[str, ...],
        buckets: str,
        database: str | None = None,
    ) -> str:
        table = register_external_table(spark, self.schema, folders, buckets, database)
        predicate = (
            f"_metadata.file_path NOT IN ({', '.join(map(sql_string, self.replaced))})"
            if self.replaced
            else "true"
        )
        return f"SELECT {', '.join(map(sql_name, self.schema.names))} FROM {table} WHERE {predicate}"

    def maybe_overdue(self, today: date) -> StoredTable:
        """Prune the partitions that cannot contain an offer that is overdue as of ``today``."""
        return self._part(
            lambda folder: self.layout is None
            or self.layout.may_be_overdue(folder, today)
        )

    def added_since(self, spark: SparkSession, earlier: StoredTable) -> DataFrame:
        """Return the rows whose keys are not in ``earlier``, skipping folders known to be unchanged."""
        current = self
        if not self.deltas and not earlier.deltas and self.replaced == earlier.replaced:
            current = self._without(earlier)
            earlier = earlier._without(self)
            if not earlier.paths:
                return current.read(spark)
        return current.read(spark).join(earlier.read(spark), self.key, "left_anti")

    def edited(
        self, spark: SparkSession, edit: Edit, path: str, as_delta: bool
    ) -> StoredTable:
        """Apply ``edit``, writing its files to the new folder ``path``, and return the updated table."""
        if isinstance(edit, Patch) and edit.touched_keys is None and not self.deltas:
            return self._extended(edit.inserts.select(self.schema.names), path)
        if (
            as_delta
            and isinstance(edit, Patch)
            and edit.updates is None
            and not self._needs_compaction(spark)
        ):
            return self._with_delta(spark, edit, path)
        if (
            isinstance(edit, ConditionalUpdate)
            and edit.overdue_on
            and self.layout
            and not self._needs_compaction(spark)
        ):
            pruned = self.maybe_overdue(edit.overdue_on)
            if self.deltas:
                return self._with_delta(
                    spark,
                    Patch(upserts=edit.apply(pruned.read(spark).where(edit.where))),
                    path,
                )
            return self._without(pruned)._extended(edit.apply(pruned.read(spark)), path)
        df = self.read(spark)
        edit = _PrefilteredEdit(edit, df)
        if self.deltas or not is_large(df):
            return self.rewritten(edit.apply(df), path)
        max_files = MAX_REPLACED_FILES - len(self.replaced)
        affected_files = (
            edit.flag(self._with_files(spark), "_hit")
            .where("_hit")
            .select("_file")
            .distinct()
        )
        files = [
            file for (file,) in affected_files.orderBy("_file").take(max_files + 1)
        ]
        if len(files) > max_files:
            return self.rewritten(edit.apply(df), path)
        return self._extended(
            edit.apply(_read_parquet(spark, self.schema, map(unquote, files))),
            path,
            files,
        )

    def rewritten(self, df: DataFrame, path: str) -> StoredTable:
        """Rewrite the whole table from ``df``, keeping the layout but recomputing which listings are skewed."""
        return self.write(
            df, path, self.layout and replace(self.layout, crowded=()), self.searched
        )

    def _extended(
        self, df: DataFrame, path: str, replaced_files: Iterable[str] = ()
    ) -> StoredTable:
        """Append ``df``, superseding ``replaced_files``. Each tier that fills up is compacted into the next."""
        table, tier = replace(self, replaced=(*self.replaced, *replaced_files)), 0
        while (
            len(
                tier_folders := [
                    folder for folder, level in table.appends if level == tier
                ]
            )
            >= APPENDS_PER_TIER - 1
        ):
            to_compact = table._part(lambda folder: _is_under_any(folder, tier_folders))
            df = df.unionByName(to_compact.read(df.sparkSession))
            table, tier = table._without(to_compact), tier + 1
        # Sort compacted rows by their key (the first column) so that lookups of recent keys can skip old files.
        df = df.orderBy(df.columns[0]) if tier and not self.layout else df
        added = self.write(df, path, self.layout, self.searched)
        appends = (*table.appends, (path, tier))
        return replace(
            table, paths=table.paths + added.paths, layout=added.layout, appends=appends
        )

    def _part(self, predicate: Callable[[str], bool]) -> StoredTable:
        paths = tuple(filter(predicate, self.paths))
        appends = tuple(
            entry
            for entry in self.appends
            if any(_is_under_any(folder, entry[:1]) for folder in paths)
        )
        return replace(self, paths=paths, appends=appends)

    def _without(self, other: StoredTable) -> StoredTable:
        return self._part(lambda folder: folder not in other.paths)

    def _with_files(self, spark: SparkSession) -> DataFrame:
        """Read the base rows with a ``_file`` column. Spark prunes replaced files from its listing without opening them."""
        df = _read_parquet(spark, self.schema, self.paths).withColumn(
            "_file", col("_metadata.file_path")
        )
        return (
            df.where(~col("_file").isin(list(self.replaced))) if self.replaced else df
        )

    def _needs_compaction(self, spark: SparkSession) -> bool:
        if not self.deltas:
            return False
        base_df = _read_parquet(spark, self.schema, self.paths)
        return get_size_in_bytes(
            self._read_deltas(spark)
        ) > MAX_DELTA_SHARE * get_size_in_bytes(base_df)

    def _with_delta(self, spark: SparkSession, patch: Patch, path: str) -> StoredTable:
        tombstones = (
            None
            if patch.deletes is None
            else patch.deletes.select(patch.key, lit(True).alias("_deleted"))
        )
        entries = union_all(
            _read_parquet(spark, self._delta_schema(), ()),
            patch.inserts,
            patch.upserts,
            tombstones,
        )
        entries = entries.fillna({"_deleted": False}).select(
            *self.schema.names, "_deleted"
        )
        prior_deltas = self.deltas
        if len(prior_deltas) >= MAX_DELTAS:
            entries = (
                self._last_entries(spark)
                .join(entries, patch.key, "left_anti")
                .unionByName(entries)
            )
            prior_deltas = ()
        _writer(
            entries.withColumn("_layer", lit(len(prior_deltas))).hint("rebalance"),
            searched=True,
        ).parquet(path)
        return replace(self, deltas=(*prior_deltas, path), key=patch.key)

    def _delta_schema(self) -> StructType:
        return StructType([*self.schema, *StructType.fromDDL(_DELTA_COLUMNS)])

    def _read_deltas(self, spark: SparkSession) -> DataFrame:
        return _read_parquet(spark, self._delta_schema(), self.deltas)

    def _last_entries(self, spark: SparkSession) -> DataFrame:
        entries = self._read_deltas(spark)
        if len(self.deltas) > 1:
            entries = (
                entries.groupBy(self.key)
                .agg(max_by(struct("*"), "_layer").alias("last"))
                .select("last.*")
            )
        return entries.drop("_layer")


class _PrefilteredEdit:
    """An edit that prefilters ``table`` by key before joining, so rows that cannot match are never shuffled."""

    def __init__(self, edit: Edit, table: DataFrame) -> None:
        self._edit = EditSequence(edit)
        keys = self._edit.touched_keys
        self._sieve = None if keys is None else KeyPrefilter(table, keys)

    def apply(self, df: DataFrame) -> DataFrame:
        return union_all(*(edit.apply(part) for edit, part in self._parts(df)))

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        return union_all(*(edit.flag(part, name) for edit, part in self._parts(df)))

    def _parts(self, df: DataFrame) -> list[tuple[EditSequence, DataFrame]]:
        unmatched_df = self._sieve and self._sieve.rest(df)
        if unmatched_df is None:
            return [(self._edit, df)]
        return [(self._edit, self._sieve.near(df)), (self._edit.sweeps, unmatched_df)]


def _is_under_any(folder: str, parents: Iterable[str]) -> bool:
    return f"{folder}/".startswith(tuple(f"{parent}/" for parent in parents))


def _writer(df: DataFrame, searched: bool) -> DataFrameWriter:
    keys = [column for column in _SEARCH_KEYS if searched and column in df.columns]
    return (
        df.write.options(**bloom_filter_options(keys, ROWS_PER_GROUP))
        if keys
        else df.write
    )


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(literal_glob, paths))
