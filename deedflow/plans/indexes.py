"""Jobs that add an index to a snapshot.

Readers use an index when available and return the same rows without it. Later jobs carry an index forward only while
its base table is unchanged, so a snapshot never contains a stale index.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedflow.model import INDEXES, PAGE_MARK_TABLES
from deedflow.operators import name_index, paging
from deedflow.sources.snapshots import publish_once
from deedflow.tables import Changes, Tables, union_all


def index_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Index the start of every tenth page of each list, so that deep pages are as cheap to read as the first.

    Returns the ``position`` and ``id`` of the page marks for each sort order.
    """

    def build_changes(tables: Tables) -> Changes:
        return {
            mark_table: paging.build_page_marks(tables[INDEXES[mark_table]], order)
            for order, mark_table in PAGE_MARK_TABLES.items()
        }

    indexed = publish_once(spark, "index_pages", source, output, build_changes)
    return union_all(
        *(
            indexed[mark_table].select(lit(order).alias("list"), "position", "id")
            for order, mark_table in PAGE_MARK_TABLES.items()
        )
    )


def index_names(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    block_listings: int = name_index.BLOCK_LISTINGS,
) -> DataFrame:
    """Build a trigram index for listing name searches. Returns the listing count per trigram."""

    def build_changes(tables: Tables) -> Changes:
        return name_index.build_index(tables.listings, block_listings)

    return publish_once(
        spark, "index_names", source, output, build_changes, block_listings
    ).name_trigram_counts
