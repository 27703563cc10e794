"""Column projection and pagination for the property, offer, property type and report list views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from deedflow.model import PAGE_MARK_TABLES
from deedflow.operators import paging
from deedflow.operators.search import read_by_ids
from deedflow.scaling.joins import select_with_foreign_key, lookup, salted_lookup
from deedflow.sources.scratch import materialize
from deedflow.tables import Tables, union_all

# Maps each list to its source table and the name of its default sort order.
LIST_SOURCES = {
    "property": ("listings", "listings"),
    "offer": ("offers", "offers"),
    "property_type": ("property_types", "property_types"),
    "report": ("listings", "report"),
}

_ENTRY_FIELDS = {
    "id": "bigint",
    "name": "string",
    "related_name": "string",
    "price": "double",
    "state": "string",
}


def _as_entries(df: DataFrame, table_name: str, tables: Tables) -> DataFrame:
    """Project numbered rows to ``position`` and the entry columns. An unmatched foreign key gives a null name."""
    related_name = col("name").alias("related_name")
    if table_name == "listings":
        df = lookup(
            df,
            select_with_foreign_key(
                tables.property_types, "property_type_id", related_name
            ),
            "property_type_id",
        )
    if table_name == "offers":
        df = salted_lookup(
            df,
            select_with_foreign_key(tables.partners, "partner_id", related_name),
            "partner_id",
            source=tables.offers,
        )
        df = salted_lookup(
            df,
            select_with_foreign_key(tables.listings, "property_id", "name"),
            "property_id",
            source=tables.offers,
        )
    df = df.withColumnsRenamed({"expected_price": "price", "status": "state"})
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _ENTRY_FIELDS.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns).select("position", *_ENTRY_FIELDS)


def get_stored_marks(tables: Tables, sort_order: str) -> DataFrame | None:
    return (
        tables.get(PAGE_MARK_TABLES[sort_order])
        if sort_order in PAGE_MARK_TABLES
        else None
    )


def page(
    tables: Tables, list_name: str, offset: int = 0, limit: int = paging.PAGE_SIZE
) -> DataFrame:
    """Return one page of entries. Pagination runs before the lookups, so only the names on that page are read."""
    table_name, sort_order = LIST_SOURCES[list_name]
    page_df = materialize(
        paging.page(
            tables[table_name],
            sort_order,
            offset,
            limit,
            get_stored_marks(tables, sort_order),
        )
    )
    if table_name == "offers":
        foreign_keys = {"listings": "property_id", "partners": "partner_id"}
        lookup_tables = {
            name: read_by_ids(tables[name], page_df.select(key), ["name"])
            for name, key in foreign_keys.items()
        }
        tables = tables.after({"offers": page_df, **lookup_tables})
    return _as_entries(page_df, table_name, tables)


def build_all_pages(tables: Tables, page_size: int = paging.PAGE_SIZE) -> DataFrame:
    """Return ``(list_name, page, total_rows, entries)`` for every page of every list. Empty lists have no pages."""

    def build_pages(list_name: str) -> DataFrame:
        table_name, sort_order = LIST_SOURCES[list_name]
        entries = _as_entries(
            paging.with_position(tables[table_name], sort_order), table_name, tables
        )
        sorted_entries = sort_array(
            collect_list(struct("position", struct(*_ENTRY_FIELDS).alias("entry")))
        )["entry"]
        total_rows = tables[table_name].agg(count("*")).scalar()
        pages = entries.groupBy(ceil(col("position") / page_size).alias("page")).agg(
            sorted_entries.alias("entries")
        )
        return pages.select(
            lit(list_name).alias("list_name"),
            "page",
            total_rows.alias("total_rows"),
            "entries",
        )

    return union_all(*map(build_pages, LIST_SOURCES))
