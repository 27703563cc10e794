"""Composable filters and projections for the list views. Their predicates are pushed down to the Parquet scan."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from deedflow.clock import Clock
from deedflow.functions import rules
from deedflow.functions.dates import day, timestamp_literal
from deedflow.functions.text import contains_any
from deedflow.model import CANCELED, SOLD
from deedflow.operators import name_index
from deedflow.scaling.joins import (
    select_with_foreign_key,
    lookup,
    prepare_join,
    salted_lookup,
)
from deedflow.tables import Tables


def _with_id(columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(["id", *columns]))


def read_by_ids(df: DataFrame, ids: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows matching a single-column DataFrame of keys. Duplicate, null and unknown keys are ignored.

    A small key set is pushed down to the scan of a large table, where statistics and Bloom filters skip most row groups.
    """
    ids, df = prepare_join(ids.toDF("id").distinct(), df, "id")
    return df.join(ids, "id", "left_semi").select(_with_id(columns))


def search_read(
    df: DataFrame, conditions: Iterable[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Select ``id`` and ``columns`` from the rows that match all conditions, given as Columns or SQL strings."""
    return reduce(lambda acc, condition: acc.where(condition), conditions, df).select(
        _with_id(columns)
    )


def filter_by_state(df: DataFrame, states: Iterable[str]) -> DataFrame:
    return df.where(col("state").isin(list(states)))


def search_by_name(df: DataFrame, texts: Iterable[str]) -> DataFrame:
    """Return the rows whose name contains any of the search terms, ignoring case."""
    return df.where(contains_any(col("name"), texts))


def filter_by_type(
    df: DataFrame, types: DataFrame, ids: Iterable[int] = (), texts: Iterable[str] = ()
) -> DataFrame:
    """Return the rows whose property type exists and matches by id or by a substring of its name."""
    matched_types = types.where(
        col("id").isin(list(ids)) | contains_any(col("name"), texts)
    )
    return lookup(
        df,
        select_with_foreign_key(matched_types, "property_type_id"),
        "property_type_id",
        "left_semi",
    )


def filter_created_this_month(df: DataFrame, clock: Clock) -> DataFrame:
    """Keep rows created from 00:00 UTC on the 1st of this month, with no end date. The dashboard uses local midnight."""
    return df.where(col("create_date") >= timestamp_literal(clock.first_of_month))


@dataclass(frozen=True)
class SearchFilters:
    """Search bar filters. Active filters are combined with AND, and the values within a filter with OR."""

    names: Sequence[str] = ()
    types: Sequence[str] = ()
    states: Sequence[str] = ()
    this_month: bool = False

    def __bool__(self) -> bool:
        return any(astuple(self))

    def apply(self, df: DataFrame, tables: Tables, clock: Clock) -> DataFrame:
        df = (
            search_by_name(name_index.narrowed(df, tables, self.names), self.names)
            if self.names
            else df
        )
        df = filter_by_state(df, self.states) if self.states else df
        df = filter_created_this_month(df, clock) if self.this_month else df
        return (
            filter_by_type(df, tables.property_types, texts=self.types)
            if self.types
            else df
        )


def priced_sales(listings: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return sold listings with a positive price, optionally only those last modified at or after ``since`` (UTC)."""
    sales = listings.where(rules.is_priced_sale())
    return (
        sales
        if since is None
        else sales.where(col("write_date") >= timestamp_literal(since))
    )


def price_floor_violations(
    listings: DataFrame, ratio: float = rules.PRICE_FLOOR_RATIO
) -> DataFrame:
    """Return listings in any state whose selling price is below the floor, which is added as ``floor_price``."""
    expected = col("expected_price")
    is_below_floor = rules.is_below_price_floor(col("selling_price"), expected, ratio)
    return listings.where(is_below_floor).withColumn(
        "floor_price", rules.floor_price(expected, ratio)
    )


def overdue_offers(offers: DataFrame, clock: Clock) -> DataFrame:
    return offers.where(rules.is_overdue(day(clock.today)))


def actionable_offers(offers: DataFrame, listings: DataFrame) -> DataFrame:
    """Return pending offers, excluding those on sold listings. Offers on canceled listings can still be accepted."""
    sold_ids = select_with_foreign_key(listings.where(rules.is_sold()), "property_id")
    return salted_lookup(
        offers.where(rules.is_pending()), sold_ids, "property_id", "left_anti"
    )


def property_actions(listings: DataFrame) -> DataFrame:
    """Add ``show_sell`` and ``show_cancel``. The sell action is shown for canceled listings but will be rejected."""
    return listings.withColumns(
        {
            "show_sell": ~rules.is_sold(),
            "show_cancel": ~col("state").isin(SOLD, CANCELED),
        }
    )
