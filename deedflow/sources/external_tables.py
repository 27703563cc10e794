"""Register Parquet folders as external tables, since Spark only gets bucketing metadata from its catalog."""

import hashlib
import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Table option that stops Spark from interpreting the table's location as a glob pattern.
LITERAL_LOCATION = {"__globPaths__": "false"}

_ddl_lock = threading.Lock()


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(*parts: str | None) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts if part)


def register_external_table(
    spark: SparkSession,
    schema: StructType,
    folders: Sequence[str],
    bucket_ddl: str = "",
    database: str | None = None,
) -> str:
    """Register a table with one partition per folder, bucketed by the ``bucket_ddl`` clause, and return its name.

    The name is deterministic for the same folders. The table is external, so dropping it deletes no data.
    """
    columns = schema.toNullable().toDDL()
    name = sql_name(
        database,
        "deedflow_"
        + hashlib.sha256(repr((columns, folders, bucket_ddl)).encode()).hexdigest()[
            :32
        ],
    )
    partitions = " ".join(
        f"PARTITION (folder = {i}) LOCATION {sql_string(path)}"
        for i, path in enumerate(folders)
    )
    options = ", ".join(
        f"{sql_string(key)} = {sql_string(value)}"
        for key, value in LITERAL_LOCATION.items()
    )
    with _ddl_lock:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, folder INT) USING parquet OPTIONS ({options}) "
            f"PARTITIONED BY (folder) {bucket_ddl} LOCATION {sql_string(folders[0])}"
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
    return name
