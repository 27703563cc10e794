"""Jobs that import the entity tables from a database's CSV export and export them in the same format.

An export is a folder with one ``<table>.csv`` file or directory per table.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from deedflow.model import ENTITY_TABLES, SCHEMAS
from deedflow.plans.loading import inventory
from deedflow.session import for_each_table
from deedflow.sources.csv_tables import read_csv, write_csv
from deedflow.sources.files import Folder, NewFolder
from deedflow.sources.scratch import output_folder, scratch_scope
from deedflow.sources.snapshots import Snapshot, load_tables, locate_run
from deedflow.sources.stored import StoredTable
from deedflow.tables import union_all

_DAMAGED_RECORDS = (
    "table_name string, id bigint, reason string, file string, text string"
)


def export_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the entity tables as CSV files that a database can load. Reads them back and returns their inventory."""
    tables = load_tables(spark, source)
    folder = Folder(spark, output_folder(spark, "export_csv", output))

    def export_table(name: str) -> DataFrame:
        write_csv(tables[name], folder / f"{name}.csv")
        return read_csv(spark, folder / f"{name}.csv", SCHEMAS[name])

    return inventory(for_each_table(spark, export_table, ENTITY_TABLES))


def import_csv_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import a CSV export as a snapshot of typed tables, quarantining malformed records in ``damaged_records``.

    Returns one row per record: its ``table_name`` and ``id``, and either its values or its quarantine ``reason``.
    If a header is missing a declared column, the import raises ``InvalidHeaderError`` and nothing is published.
    """
    export = Folder(spark, source)
    fingerprints = [
        Folder(spark, export / f"{name}.csv").fingerprint() for name in ENTITY_TABLES
    ]
    output, origin = locate_run(
        spark, "import_csv_export", source, output, fingerprints
    )
    snapshot = Snapshot.resume(spark, output, origin)
    if snapshot is None:
        with scratch_scope(spark):
            snapshot = Snapshot(spark, {}).publish(
                _import_tables(spark, export, output), output, origin
            )

    imported_tables = (
        snapshot[name].withColumn("table_name", lit(name)) for name in ENTITY_TABLES
    )
    return union_all(
        snapshot["damaged_records"].select("table_name", "id", "reason"),
        *imported_tables,
    )


def _import_tables(
    spark: SparkSession, export: Folder, output: str
) -> dict[str, StoredTable]:
    """Write valid records to their tables and quarantine malformed ones, parsing each record only once."""
    records = for_each_table(
        spark,
        lambda name: read_csv(spark, export / f"{name}.csv", SCHEMAS[name]),
        ENTITY_TABLES,
    )
    folder = NewFolder(spark, f"{output}/data", "imported")

    def write_table(name: str) -> tuple[StoredTable, StoredTable]:
        return StoredTable.write_split(
            records[name].withColumn("table_name", lit(name)), "reason", folder / name
        )

    splits = for_each_table(spark, write_table, ENTITY_TABLES)
    quarantine_paths = tuple(
        path for _, malformed in splits.values() for path in malformed.paths
    )
    tables = {
        name: replace(valid, schema=SCHEMAS[name])
        for name, (valid, _) in splits.items()
    }
    return tables | {
        "damaged_records": StoredTable(
            StructType.fromDDL(_DAMAGED_RECORDS), quarantine_paths
        )
    }
