"""Read a folder of tables and publish multi-table changes atomically.

An *extract* is a folder with one ``<table>.parquet`` file or directory per table. Jobs never write to their
source. They write new Parquet files to an output folder and commit with one small manifest, which lists the
folders of every table. Readers follow the manifest, so they see all of a job's changes or none, and an interrupted job
can safely be rerun. Unchanged files are referenced in place instead of being copied.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.model import INBOUND_TABLES, INDEXES, SCHEMAS
from deedflow.session import for_each_table
from deedflow.sources.files import Folder, NewFolder, literal_glob
from deedflow.sources.layout import Layout
from deedflow.sources.scratch import output_folder, scratch_scope
from deedflow.sources.stored import StoredTable
from deedflow.tables import Changes, Tables

_MANIFESTS = "manifests"

# By default, a file stream ignores new files that are more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"

log = logging.getLogger(__name__)


class Snapshot(Mapping[str, DataFrame]):
    """One consistent version of a set of Parquet tables.

    ``origin`` identifies the run that published it, and ``notes`` holds the metadata that run needs to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        stored: dict[str, StoredTable],
        origin: str = "",
        version: int = 0,
        notes: dict | None = None,
    ) -> None:
        self.spark = spark
        self.stored = stored
        self.origin = origin
        self.version = version
        self.notes = notes or {}
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot:
        """Load the latest snapshot published in ``path``, falling back to the extract stored there.

        A queue or change log placed in a snapshot's folder is its next batch and overrides the one in the manifest.
        """
        folder = Folder(spark, path)
        published = cls.published(spark, path)
        files = set(folder.names())
        discovered = {
            name: StoredTable(SCHEMAS[name], (folder / f"{name}.parquet",))
            for name in (SCHEMAS if published is None else INBOUND_TABLES)
            if f"{name}.parquet" in files
        }
        if published is not None:
            return cls(
                spark,
                published.stored | discovered,
                published.origin,
                published.version,
                published.notes,
            )
        if not discovered:
            raise FileNotFoundError(
                f"{path} holds neither an extract nor a published snapshot"
            )
        return cls(spark, discovered)

    @classmethod
    def published(cls, spark: SparkSession, path: str) -> Snapshot | None:
        folder = Folder(spark, f"{path}/{_MANIFESTS}")
        version = _find_latest_version(folder)
        if version is None:
            return None
        manifest = json.loads(folder.read_text(_manifest_name(version)))
        stored = {
            name: StoredTable.from_json(table)
            for name, table in manifest["tables"].items()
        }
        return cls(
            spark,
            stored,
            manifest["origin"],
            manifest["version"],
            manifest.get("notes"),
        )

    @classmethod
    def resume(cls, spark: SparkSession, path: str, origin: str) -> Snapshot | None:
        """Return the snapshot published in ``path`` by a previous attempt of the same run, if any."""
        published = cls.published(spark, path)
        if published is not None and published.origin != origin:
            raise FileExistsError(
                f"{path} already holds the output of another run: {published.origin}"
            )
        return published

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.stored[name].read(self.spark)
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def only(self, names: Iterable[str]) -> Snapshot:
        """Return a snapshot containing only the named tables."""
        return Snapshot(
            self.spark,
            {name: self.stored[name] for name in names if name in self.stored},
        )

    def uses(self, folder: Folder) -> bool:
        """Return whether any table references files under ``folder``."""
        paths = (
            path
            for table in self.stored.values()
            for path in table.paths + table.deltas
        )
        return any(path.startswith(folder / "") for path in paths)

    def fingerprint(self) -> dict[str, object]:
        """Return a content fingerprint. Published files are immutable, so only external input files are checked."""
        input_tables = (
            name for name in self.stored if name in INBOUND_TABLES or not self.origin
        )
        fingerprints = {
            name: Folder(self.spark, self.stored[name].paths[0]).fingerprint()
            for name in input_tables
        }
        return {"version": self.version, **fingerprints}

    def schema_on_disk(self, name: str) -> StructType:
        """Return the merged schema of a table's files, regardless of its declared schema."""
        return self.spark.read.parquet(
            *map(literal_glob, self.stored[name].paths), mergeSchema=True
        ).schema

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a stream of its existing files and any that arrive in its directory later."""
        reader = self.spark.readStream.schema(self.stored[name].schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts a directory or glob, but not a single file. "parent/{name}" matches a file or directory.
        [(parent, _, basename)] = (
            literal_glob(path).rpartition("/") for path in self.stored[name].paths
        )
        return reader.parquet(f"{parent}/{{{basename}}}")

    def publish(
        self,
        changes: Changes,
        path: str,
        origin: str,
        version: int = 0,
        notes: dict | None = None,
        delta_folder: Folder | None = None,
    ) -> Snapshot:
        """Write the changed tables, then the tables derived from them, and commit the manifest in ``path``.

        If a new ``delta_folder`` is given, all data is written there and patches are written as deltas. A change may
        also be a ``StoredTable`` that the job has already written.
        """
        folder = delta_folder or NewFolder(
            self.spark, f"{path}/data", f"{version:010d}"
        )
        as_delta = bool(delta_folder)
        direct_changes = {
            name: change for name, change in changes.items() if not callable(change)
        }
        staged = self._written(direct_changes, folder, as_delta)
        stored = staged._written(
            SnapshotTables(staged).derive(changes), folder, as_delta
        ).stored
        tables = {name: table.to_json() for name, table in stored.items()}
        manifest = json.dumps(
            {"origin": origin, "version": version, "notes": notes, "tables": tables}
        )
        Folder(self.spark, f"{path}/{_MANIFESTS}").create_text(
            _manifest_name(version), manifest
        )
        log.info(
            "published version %d in %s, changing %s", version, path, ", ".join(changes)
        )
        return Snapshot(self.spark, stored, origin, version, notes)

    def _written(self, changes: Changes, folder: Folder, as_delta: bool) -> Snapshot:
        def write_table(name: str) -> StoredTable:
            change = changes[name]
            path = folder / f"{name}.parquet"
            if isinstance(change, StoredTable):
                return change
            if isinstance(change, DataFrame):
                return StoredTable.write(change, path, searched=as_delta)
            if name not in self:
                return StoredTable.write(change.apply(None), path, searched=as_delta)
            return self.stored[name].edited(self.spark, change, path, as_delta)

        return Snapshot(
            self.spark, self.stored | for_each_table(self.spark, write_table, changes)
        )


class SnapshotTables(Tables):
    """Snapshot-backed tables that expose their physical layout so that jobs can optimize reads."""

    _frames: Snapshot

    def layout(self, name: str) -> Layout | None:
        return self._frames.stored[name].layout

    def bucketed(self, name: str) -> DataFrame | None:
        return self._frames.stored[name].read_buckets(self._frames.spark)

    def outdated_listings(self, name: str) -> DataFrame | None:
        return self._frames.stored[name].outdated_listings(self._frames.spark)

    def has_key_filters(self, name: str) -> bool:
        return self._frames.stored[name].searched or self.layout(name) is not None

    def maybe_overdue(self, today: date) -> DataFrame:
        return (
            self._frames.stored["offers"].maybe_overdue(today).read(self._frames.spark)
        )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(manifests: Folder) -> int | None:
    """Find the latest version by exponential search. Batch jobs publish 0; streams count up from 1 without gaps."""

    def is_missing(version: int) -> bool:
        return _manifest_name(version) not in manifests

    upper_bound = next(2**exponent for exponent in count() if is_missing(2**exponent))
    first_missing = bisect_left(
        range(upper_bound), True, lo=upper_bound // 2, key=is_missing
    )
    return first_missing - 1 if first_missing else None


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Load the tables of an extract or a job's output folder, reading each lazily with its declared schema."""
    return SnapshotTables(Snapshot.open(spark, path))


def stream_versions(spark: SparkSession, path: str) -> DataFrame:
    """Return a stream that emits one row for each version published in ``path``."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE).text(
        literal_glob(f"{path}/{_MANIFESTS}"), wholetext=True
    )


def locate_run(
    spark: SparkSession,
    job_name: str,
    source: str,
    output: str | None,
    parameters: Iterable[object],
) -> tuple[str, str]:
    """Return a run's output path and the origin that a retry uses to recognize a previous attempt's output."""
    source = Folder(spark, source).uri
    output = output_folder(spark, job_name, output)
    if Folder(spark, output).uri == source:
        raise ValueError(f"{job_name} can't publish into its own source, {source}")
    return output, " ".join([job_name, source, *map(repr, parameters)])


def publish_once(
    spark: SparkSession,
    job_name: str,
    source: str,
    output: str | None,
    transform: Callable[[Tables], Changes],
    *parameters: object,
) -> Tables:
    """Idempotently apply ``transform`` to the source, publish the changes, and return the resulting tables.

    The model's tables are carried over from the source, along with the indexes of unchanged tables. Results of earlier
    jobs are not, as they may be stale. Existing output produced with different parameters or different source data
    raises ``FileExistsError`` instead of being reused.
    """
    output, origin = locate_run(spark, job_name, source, output, parameters)
    source_snapshot = Snapshot.open(spark, source)
    snapshot = Snapshot.resume(spark, output, origin)
    notes = {"source": source_snapshot.fingerprint()}
    if snapshot is None:
        # All intermediate tables are retained until the job publishes, so use a high-compression codec.
        with scratch_scope(spark, "zstd"):
            changes = transform(SnapshotTables(source_snapshot))
            indexes = [
                index for index, table in INDEXES.items() if table not in changes
            ]
            snapshot = source_snapshot.only([*SCHEMAS, *indexes, *changes]).publish(
                changes, output, origin, 0, notes
            )
    elif snapshot.notes != notes:
        raise FileExistsError(
            f"{source} has changed since {output} was made from it; choose a new output folder"
        )
    return SnapshotTables(snapshot)
