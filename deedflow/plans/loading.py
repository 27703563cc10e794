"""Jobs that ingest tables, register them as SQL views and write snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from deedflow.functions.sql_functions import define_functions
from deedflow.model import ENTITY_TABLES, PAGE_MARK_TABLES
from deedflow.operators import validation
from deedflow.operators.report import get_report
from deedflow.scaling.joins import get_size_in_bytes
from deedflow.session import for_each_table
from deedflow.sources.files import NewFolder
from deedflow.sources.layout import HOT_KEY_MIN_ROWS, ROWS_PER_GROUP, Layout
from deedflow.sources.scratch import output_folder
from deedflow.sources.snapshots import Snapshot, SnapshotTables, publish_once
from deedflow.sources.stored import StoredTable
from deedflow.tables import Changes, Tables, union_all

REPORT_VIEW = "property_report"

# Target size of listings plus offers per bucket (one task each). Spark caps the bucket count, by default at 100,000.
BUCKET_BYTES = 256 * 2**20

# Sort keys used when compacting the large tables that have no layout.
_SORT_KEYS = {
    "invoices": ["id"],
    "name_trigrams": ["gram", "block"],
    "name_trigram_counts": ["gram"],
    **dict.fromkeys(PAGE_MARK_TABLES.values(), ["position"]),
}


def inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's name, row count and id range."""
    agg_exprs = (
        count("*").alias("row_count"),
        F.min("id").alias("lowest_id"),
        F.max("id").alias("highest_id"),
    )
    return union_all(
        *(
            df.agg(lit(name).alias("table_name"), *agg_exprs)
            for name, df in tables.items()
        )
    )


def table_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Read the entity tables with their declared schemas and return their row counts and id ranges."""
    snapshot = Snapshot.open(spark, source)
    return inventory({name: snapshot[name] for name in ENTITY_TABLES})


def publish_views(tables: Tables, names: list[str]) -> None:
    """Create or replace temp views for the named tables and for the report (as ``property_report``)."""
    for name in names:
        tables[name].createOrReplaceTempView(name)
    get_report(tables).createOrReplaceTempView(REPORT_VIEW)


def register_views(spark: SparkSession, source: str) -> DataFrame:
    """Register all tables and the report as temp views, and the sales rules as SQL functions, for this session.

    Returns the inventory of the entity and report views.
    """
    snapshot = Snapshot.open(spark, source)
    publish_views(SnapshotTables(snapshot), list(snapshot))
    define_functions(spark)
    return inventory(
        {name: spark.table(name) for name in (*ENTITY_TABLES, REPORT_VIEW)}
    )


def _repartition_and_sort(name: str, df: DataFrame) -> DataFrame:
    sort_keys = _SORT_KEYS.get(name)
    return (
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        if sort_keys
        else df
    )


def choose_layouts(
    tables: Tables,
    buckets: int | None = None,
    rows_per_group: int = ROWS_PER_GROUP,
    crowd: int = HOT_KEY_MIN_ROWS,
) -> dict[str, Layout]:
    """Return layouts for listings and offers with the same bucket count, derived from their size by default."""
    spark = tables.offers.sparkSession
    size_based_buckets = (
        get_size_in_bytes(tables.listings) + get_size_in_bytes(tables.offers)
    ) // BUCKET_BYTES
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = buckets or min(
        max(size_based_buckets, spark.sparkContext.defaultParallelism), max_buckets
    )
    return {
        "listings": Layout("id", buckets, False, rows_per_group),
        "offers": Layout("property_id", buckets, True, rows_per_group, crowd),
    }


def write_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    buckets: int | None = None,
    rows_per_group: int = ROWS_PER_GROUP,
    crowd: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Write a compacted, self-contained snapshot of all tables and return its inventory.

    Listings and offers are co-bucketed, so that the report needs no shuffle, and have Bloom filters on their keys.
    Offers are partitioned by deadline month. A listing with at least ``crowd`` offers is a hot key, and its offers are
    stored outside the buckets. Later jobs preserve this layout when they modify the tables.
    """
    output = output_folder(spark, "write_snapshot", output)

    def build_changes(tables: Tables) -> Changes:
        layouts = choose_layouts(tables, buckets, rows_per_group, crowd)
        folder = NewFolder(spark, f"{output}/data", "copy")

        def copy_table(name: str) -> StoredTable:
            return StoredTable.write(
                _repartition_and_sort(name, tables[name]),
                folder / f"{name}.parquet",
                layouts.get(name),
            )

        return for_each_table(spark, copy_table, Snapshot.open(spark, source))

    published = publish_once(
        spark,
        "write_snapshot",
        source,
        output,
        build_changes,
        buckets,
        rows_per_group,
        crowd,
    )
    return inventory({name: published[name] for name in ENTITY_TABLES})


def load_snapshot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate an extract, publishing valid rows as a snapshot and invalid rows as quarantine tables.

    Returns ``table_name``, ``id`` and ``reason`` for every row of the five entity tables. A missing column, a type
    mismatch, a null in a required column or a duplicate id raises ``InvalidExtractError``. Listings and offers are
    fully scanned only once: each row is validated and routed to the main or quarantine table in the same pass.
    """
    output = output_folder(spark, "load_snapshot", output)

    def write_with_quarantine(
        name: str, validated_df: DataFrame
    ) -> dict[str, StoredTable]:
        path = NewFolder(spark, f"{output}/data", "judged") / f"{name}.parquet"
        return dict(
            zip(
                (name, f"quarantined_{name}"),
                StoredTable.write_split(validated_df, "reason", path),
                strict=True,
            )
        )

    def build_changes(tables: Tables) -> Changes:
        extract = Snapshot.open(spark, source)
        for name in ENTITY_TABLES:
            validation.check_columns(name, extract.schema_on_disk(name))
        validation.check_required_and_unique(tables)
        listing_tables = write_with_quarantine(
            "listings", validation.validate_listings(tables)
        )
        offer_tables = write_with_quarantine(
            "offers",
            validation.validate_offers(
                tables, listing_tables["quarantined_listings"].read(spark)
            ),
        )
        return (
            {name: tables[name] for name in ENTITY_TABLES}
            | listing_tables
            | offer_tables
        )

    published = publish_once(spark, "load_snapshot", source, output, build_changes)

    def get_validation_results(name: str) -> DataFrame:
        results_df = union_all(
            published[name].select("id"), published.get(f"quarantined_{name}")
        )
        return results_df.withColumn("table_name", lit(name))

    return union_all(*map(get_validation_results, ENTITY_TABLES)).select(
        "table_name", "id", "reason"
    )
