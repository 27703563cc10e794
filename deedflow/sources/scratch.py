"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from deedflow.sources.files import NewFolder, TemporaryFolder, literal_glob

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch folder", default=None
)
_scoped_codec: ContextVar[str | None] = ContextVar("scratch compression", default=None)
_local_folder: str | None = None

# Clean up a step's shuffle files once it is written, and use concurrent writers to avoid sorting by wave partition.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def use_local_folder(folder: str | None) -> None:
    """Choose the folder for local sessions that lack ``spark.checkpoint.dir``, in place of their warehouse."""
    global _local_folder
    _local_folder = folder


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"


@contextmanager
def scratch_scope(
    spark: SparkSession, compression: str | None = None
) -> Iterator[None]:
    """Delete data materialized in this scope on exit. Data materialized outside any scope lasts for the session.

    ``compression`` overrides the session's Parquet codec for data materialized in this scope.
    """
    folder = TemporaryFolder(spark, shared_folder(spark))
    folder_token = _scoped_folder.set(folder)
    codec_token = _scoped_codec.set(compression)
    try:
        yield
    finally:
        _scoped_codec.reset(codec_token)
        _scoped_folder.reset(folder_token)
        folder.remove()


@cache
def _session_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _session_folder(spark, shared_folder(spark))


def output_folder(spark: SparkSession, job_name: str, path: str | None) -> str:
    """Return the job's output folder: ``path`` if given, otherwise a session-scoped temporary folder for a dry run."""
    return (
        str(path)
        if path
        else _session_folder(spark, shared_folder(spark))
        / f"{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using its own session unless ``spark`` is given.

    This truncates the lineage like ``checkpoint()``. It also enables column pruning in later steps and gives Spark
    accurate size statistics for choosing a join strategy.
    """
    spark = spark or df.sparkSession
    path = _scratch_folder(spark) / uuid.uuid4().hex
    df.write.parquet(path, compression=_scoped_codec.get())
    return spark.read.schema(df.schema).parquet(literal_glob(path))


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, counting only rows that match ``condition`` if given."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        (
            materialized_df if condition is None else materialized_df.where(condition)
        ).count(),
    )


@contextmanager
def _override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class Relay:
    """Checkpoints each step of an iterative computation, retaining only the latest checkpoint.

    Storing a step deletes the previous checkpoint and the shuffle files produced between the two steps. ``options``
    are passed to the Parquet writer.
    """

    def __init__(self, options: dict[str, str] | None = None) -> None:
        self._options = options or {}
        self._folder: NewFolder | None = None

    def store(
        self, df: DataFrame, rows_per_file: int = 0, wave: Column | None = None
    ) -> DataFrame:
        return self.store_parts([df], rows_per_file, wave)

    def store_parts(
        self,
        parts: Iterable[DataFrame],
        rows_per_file: int = 0,
        wave: Column | None = None,
    ) -> DataFrame:
        """Write one or more DataFrames as a single checkpoint. Only one part's shuffle files exist at a time.

        ``wave`` is an optional integer expression to partition by, so each wave can be read and released separately.
        """
        folder = None
        for part in parts:
            spark = part.sparkSession
            df = part if wave is None else part.withColumn("wave", wave)
            folder = folder or NewFolder(spark, _scratch_folder(spark).uri, "step")
            writer = df.write.options(**self._options, maxRecordsPerFile=rows_per_file)
            with _override_conf(spark, _STEP_SETTINGS):
                writer.parquet(folder.uri, "append", None if wave is None else "wave")
        self.clear()
        self._folder = folder
        return spark.read.schema(df.schema).parquet(literal_glob(folder.uri))

    def release(self, wave: int) -> None:
        """Delete one wave partition of the latest checkpoint once the next step no longer needs it."""
        self._folder.remove_wave(wave)

    def beside(self) -> "Relay":
        """Return a new instance with the same options, for checkpoints that must coexist with this one's."""
        return Relay(self._options)

    def clear(self) -> None:
        """Delete the latest checkpoint."""
        if self._folder is not None:
            self._folder.remove()
        self._folder = None
