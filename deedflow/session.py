"""Spark session setup and helpers for the jobs."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from deedflow.sources.files import Folder
from deedflow.sources.scratch import output_folder

_ARCHIVE = "deedflow-library.zip"
_ship_lock = threading.Lock()

# The jobs give the same results in any session; these settings only affect speed and memory.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark records only average block sizes above 2,000 partitions, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "deedflow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The master and cluster size come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the session can distribute a shuffle across."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def for_each_table[T](
    spark: SparkSession, func: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Call ``func`` for each table name and return the results by name. Calls are independent and run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so their Python workers can import it.

    If the package was itself imported from an archive, it has already been distributed with ``--py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, output_folder(spark, "library", None))
        folder.create(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder / _ARCHIVE)
