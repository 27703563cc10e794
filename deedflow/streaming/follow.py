"""Run a streaming query that publishes a new snapshot version for each micro-batch.

Each version records how many batches it includes. A batch that Spark replays after a restart was either already
published, and is skipped, or was never visible to readers. This gives exactly-once semantics.

Late and duplicate rows can arrive at any time and must still be handled, so a watermark could never evict state. Job
state is therefore stored in snapshot tables, which use no executor memory and are committed atomically with the
results.
"""

import threading
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedflow.model import INBOUND_TABLES, SCHEMAS
from deedflow.sources.files import Folder, NewFolder
from deedflow.sources.scratch import materialize, scratch_scope
from deedflow.sources.snapshots import (
    Snapshot,
    SnapshotTables,
    locate_run,
    stream_versions,
)
from deedflow.tables import Changes, Tables

# Takes a source table name and returns that table's new rows.
OpenStream = Callable[[str], DataFrame]
Step = Callable[[Tables, DataFrame], Changes]

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """With an ``interval`` such as ``"1 minute"``, a stream runs until stopped; otherwise it catches up and exits.

    With ``keep_versions``, a run deletes files that it wrote itself once none of the latest ``keep_versions`` versions
    references them. Retain enough versions for the slowest reader.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    keep_versions: int | None = None


CATCH_UP = Pace()


def run_stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str | None,
    options: Pace,
    read: Callable[[OpenStream], DataFrame],
    step: Step,
    *parameters: object,
    period: Callable[[], str] = str,
) -> Tables:
    """Apply ``step`` to each micro-batch produced by ``read`` and return the tables of the latest version.

    ``step`` receives the previous version's tables and the new rows. It runs as a batch query, so its joins get
    adaptive query execution and skew handling, which streaming joins lack. For time-dependent results, ``period``
    returns the period they are valid for; when it changes, ``step`` runs even without new rows.

    Queues, logs and extract tables are streamed file by file. All other snapshot tables are streamed version by
    version, so the result does not depend on how the upstream job organizes their files.
    """
    output, origin = locate_run(spark, job, source, output, parameters)
    snapshot = Snapshot.open(spark, source)
    input_tables, empty_batch = _dry_run_read(read, snapshot)
    publisher = _VersionPublisher(
        snapshot.only(SCHEMAS), output, origin, step, period, options.keep_versions
    )
    checkpoint = Folder(spark, f"{output}/checkpoint")
    if publisher.batches and not checkpoint.names():
        raise FileNotFoundError(
            f"{checkpoint.uri} is gone, so it is unknown which files {output} already holds"
        )

    def process_files(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= publisher.batches:
            with scratch_scope(spark):
                publisher.advance(materialize(batch, spark), batch_id + 1)

    def process_version(manifests: DataFrame, batch_id: int) -> None:
        if batch_id >= publisher.batches:
            latest = Snapshot.open(spark, source).only(SCHEMAS)
            previous = publisher.current.stored
            added = {
                table: latest.stored[table].added_since(spark, previous[table])
                for table in input_tables
            }
            batch = read((added if batch_id else latest).get)
            publisher.advance(batch, batch_id + 1, latest)

    if snapshot.origin and not input_tables.issubset(INBOUND_TABLES):
        writer = stream_versions(spark, source).writeStream.foreachBatch(
            process_version
        )
    else:
        writer = read(
            lambda table: snapshot.stream(table, options.files_per_batch)
        ).writeStream.foreachBatch(process_files)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint.uri)
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if publisher.batches or query.lastProgress:
                publisher.refresh(empty_batch)
    finally:
        query.stop()
    publisher.refresh(empty_batch)
    return Tables(publisher.current)


def _dry_run_read(
    read: Callable[[OpenStream], DataFrame], source: Snapshot
) -> tuple[set[str], DataFrame]:
    """Call ``read`` on empty inputs and return the names of the tables it opens and the resulting empty batch."""
    input_tables = set()

    def open_empty(table: str) -> DataFrame:
        input_tables.add(table)
        return source[table].limit(0)

    return input_tables, read(open_empty)


class _VersionPublisher:
    """Publishes a run's snapshot versions one at a time, whether triggered by new rows or by a new period."""

    def __init__(
        self,
        start: Snapshot,
        output: str,
        origin: str,
        step: Step,
        period: Callable[[], str],
        keep_versions: int | None,
    ) -> None:
        self.current = Snapshot.resume(start.spark, output, origin) or start
        self._output = output
        self._origin = origin
        self._step = step
        self._period = period
        self._lock = threading.RLock()
        self._kept: deque[Snapshot] | None = (
            deque(maxlen=keep_versions) if keep_versions else None
        )
        self._own_folders: list[NewFolder] = []

    @property
    def batches(self) -> int:
        return self.current.notes.get("batches", self.current.version)

    def advance(
        self, batch: DataFrame, batch_count: int, source: Snapshot | None = None
    ) -> None:
        """Process ``batch`` and publish the result together with the ``source`` version it was read from."""
        spark = self.current.spark
        with self._lock, scratch_scope(spark):
            base = (
                self.current
                if source is None
                else Snapshot(spark, self.current.stored | source.stored)
            )
            version = self.current.version + 1
            metadata = {"batches": batch_count, "period": self._period()}
            changes = self._step(SnapshotTables(base), batch)
            folder = NewFolder(spark, f"{self._output}/data", f"{version:010d}")
            self.current = base.publish(
                changes, self._output, self._origin, version, metadata, folder
            )
            self._expire(folder)

    def refresh(self, empty_batch: DataFrame) -> None:
        """Publish a version if none exists yet or the current one belongs to a different period."""
        with self._lock:
            if self.current.notes.get("period") != self._period():
                self.advance(empty_batch, self.batches)

    def _expire(self, new_folder: NewFolder) -> None:
        if self._kept is None:
            return
        self._kept.append(self.current)
        self._own_folders.append(new_folder)
        for folder in [
            owned
            for owned in self._own_folders
            if not any(snapshot.uses(owned) for snapshot in self._kept)
        ]:
            folder.remove()
            self._own_folders.remove(folder)
