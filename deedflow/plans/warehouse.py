"""Jobs that register tables, the report and the sales rules in a Spark catalog database for any session to query.

Each table version is an external table over its snapshot's files. The stable name is a view of the current version,
so switching versions is one atomic statement: running queries keep reading the old files, and new queries in every
session see the new rows without a refresh. The views live as long as the catalog; with a metastore they are permanent.
"""

from pyspark.sql import DataFrame, SparkSession

from deedflow.functions.sql_functions import define_functions
from deedflow.plans.loading import REPORT_VIEW, inventory, choose_layouts
from deedflow.session import for_each_table
from deedflow.sources.external_tables import sql_name
from deedflow.sources.files import NewFolder
from deedflow.sources.scratch import output_folder
from deedflow.sources.snapshots import Snapshot, publish_once
from deedflow.sources.stored import StoredTable
from deedflow.tables import Changes, Tables

DATABASE = "deedflow"
NAMED_TABLES = ("listings", "offers")

_REPORT = """
SELECT l.id, l.id AS property_id, l.name, l.create_date, l.state, l.property_type_id, l.expected_price, l.selling_price,
       coalesce(o.best_offer, 0D) AS best_offer, coalesce(o.offer_count, 0L) AS offer_count,
       {database}.days_to_sell(l.state, l.selling_price, l.create_date, l.write_date) AS days_to_sell
FROM {database}.listings l
LEFT JOIN (
    SELECT property_id, max(price) AS best_offer, count(*) AS offer_count FROM {database}.offers GROUP BY property_id
) o ON o.property_id = l.id"""


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view, or alter it if it exists. Replacing it would drop it first and briefly make it unavailable."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def store_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Point the database's listings and offers views at the source's data and return an inventory of those views.

    Tables already laid out by an earlier job are referenced in place. Tables from a stream, or from an extract whose
    owner may replace its files, are copied to ``output`` first.
    """
    output, snapshot = output_folder(spark, "store_tables", output), Snapshot.open(
        spark, source
    )

    def is_reusable(name: str) -> bool:
        return (
            snapshot.version == 0
            and snapshot.stored[name].layout is not None
            and not snapshot.stored[name].deltas
        )

    def copy_tables(tables: Tables) -> Changes:
        layouts = choose_layouts(tables)
        folder = NewFolder(spark, f"{output}/data", "copy")
        to_copy = [name for name in NAMED_TABLES if not is_reusable(name)]
        return for_each_table(
            spark,
            lambda name: StoredTable.write(tables[name], folder / name, layouts[name]),
            to_copy,
        )

    publish_once(spark, "store_tables", source, output, copy_tables)
    stored_tables = Snapshot.open(spark, output).stored
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(database)}")
    view_queries = {
        name: stored_tables[name].as_sql(spark, database) for name in NAMED_TABLES
    }
    for name, query in view_queries.items():
        _create_or_alter_view(spark, sql_name(database, name), query)
    return inventory(
        {name: spark.table(sql_name(database, name)) for name in NAMED_TABLES}
    )


def install_report_view(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Register the report as a persistent view and the sales rules as SQL functions. Return the view's rows.

    The view is not materialized; it reads whatever ``store_tables`` last published. The source is stored only if a
    table is missing from the database, so reinstalling replaces the definitions and keeps the existing data.
    """
    if not all(
        spark.catalog.tableExists(sql_name(database, name)) for name in NAMED_TABLES
    ):
        store_tables(spark, source, output, database)
    define_functions(spark, database)
    _create_or_alter_view(
        spark,
        sql_name(database, REPORT_VIEW),
        _REPORT.format(database=sql_name(database)),
    )
    return spark.table(sql_name(database, REPORT_VIEW))
