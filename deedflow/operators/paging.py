"""Default sort orders, row numbering and pagination for each table.

Deep pages use keyset pagination to avoid numbering all preceding rows. A *mark* is a row's sort key and position. The
marks on either side of a page become a predicate that is pushed down to the scan, so only the few rows between them
are sorted. Marks are read from a precomputed table when available, and otherwise computed by sampling and counting.
"""

import math
from collections.abc import Iterable
from datetime import datetime
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
)

from deedflow.functions.dates import epoch_micros, timestamp_literal
from deedflow.scaling.running import row_number, running

PAGE_SIZE = 80

# Pages that end within this many rows of a mark, or of the first row, use a top-k scan.
TOP_K_ROWS = 2_000

# Interval, in rows, between stored marks.
MARK_STRIDE = 10 * PAGE_SIZE

# Without stored marks, each pass samples about SAMPLED_KEYS keys and computes exact positions for about _COUNTED_KEYS
# of them. A pass retains roughly one row in 400, so four passes locate a page in a trillion rows.
SAMPLED_KEYS = 10_000
_COUNTED_KEYS = 16

_BEFORE_ALL = -(2**63)

# Each table's primary sort column (descending, nulls first). Ties are broken by ascending ``id``.
_FALLS_BY = {
    "listings": "id",
    "offers": "price",
    "property_types": None,
    "report": "create_date",
}


class PageMark(NamedTuple):
    """A keyset cursor: the ``id`` and descending sort column ``value`` of the row at ``position``."""

    position: int
    id: int
    value: int | float | datetime | None


def descending_key(column: Column | str) -> Column:
    """Return a sort key that reverses the order of 64-bit integers and, unlike negation, can't overflow."""
    return bitwise_not(column)


def default_order(table: str) -> list[Column]:
    """Return a table's default sort order as ascending numeric keys. ``id`` breaks ties, so pages never overlap."""
    return {
        "listings": lambda: [descending_key("id")],
        "offers": lambda: [-col("price"), col("id")],
        "property_types": lambda: [col("id")],
        "report": lambda: [
            coalesce(-epoch_micros(col("create_date")), lit(_BEFORE_ALL)),
            col("id"),
        ],
    }[table]()


def with_position(df: DataFrame, table: str) -> DataFrame:
    """Add a 1-based ``position`` column following the default sort order of ``table``.

    Listings are sorted by id descending, offers by price descending, property types by id ascending, and the report
    by creation date descending with nulls first.
    """
    return running(df, [], default_order(table), position=row_number())


def build_page_marks(df: DataFrame, table: str) -> DataFrame:
    """Build the page marks to store for a table, sorted by position. They remain valid until the data changes."""
    keys_df = df.select(*{"id", _FALLS_BY[table] or "id"})
    marks_df = with_position(keys_df, table).where(
        (col("position") - 1) % MARK_STRIDE == 0
    )
    return marks_df.select("position", "id", _sort_value(table)).sortWithinPartitions(
        "position"
    )


def page(
    df: DataFrame,
    table: str,
    offset: int = 0,
    limit: int = PAGE_SIZE,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Return up to ``limit`` rows after skipping ``offset`` rows, each with its global ``position``."""
    if offset < 0 or limit < 1:
        raise ValueError(
            "a page needs an offset of at least 0 and a limit of at least 1"
        )
    first = offset + 1
    last = offset + limit
    num_skipped = 0
    if last > TOP_K_ROWS:
        if marks is not None:
            df, num_skipped = _filter_between_marks(
                df,
                table,
                _collect_stored_marks(marks, first, last),
                first,
                last,
                num_skipped,
            )
        for seed in count():
            if offset - num_skipped < MARK_STRIDE:
                break
            row_count = df.count()
            if num_skipped + row_count <= offset:
                df, num_skipped = df.limit(0), offset
                break
            sampled_marks = _compute_marks_from_sample(
                df, table, row_count, num_skipped, first, last, seed
            )
            df, num_skipped = _filter_between_marks(
                df, table, sampled_marks, first, last, num_skipped
            )
    numbered_df = _top_n_rows(df, table, last - num_skipped).withColumn(
        "position", col("position") + num_skipped
    )
    return numbered_df.where(col("position") >= first)


def _top_n_rows(df: DataFrame, table: str, number: int) -> DataFrame:
    if number > TOP_K_ROWS:
        return with_position(df, table).where(col("position") <= number)
    sort_keys = default_order(table)
    entry = struct(*sort_keys, struct(*df.columns).alias("row"))
    return (
        df.orderBy(*sort_keys)
        .limit(number)
        .select(posexplode(sort_array(collect_list(entry))).alias("index", "entry"))
        .select("entry.row.*", (col("index") + 1).cast("bigint").alias("position"))
        .limit(number)
    )


def _sort_value(table: str) -> Column:
    return (col(_FALLS_BY[table]) if _FALLS_BY[table] else lit(0)).alias("value")


def _keyset_predicates(table: str, mark: PageMark) -> tuple[Column, Column]:
    """Return predicates for rows before the mark and rows at or after it. Both support Parquet predicate pushdown."""
    sort_col, row_id = _sort_value(table), col("id")
    if mark.value is None:
        return sort_col.isNull() & (row_id < mark.id), sort_col.isNotNull() | (
            row_id >= mark.id
        )
    value = (
        timestamp_literal(mark.value)
        if isinstance(mark.value, datetime)
        else lit(mark.value)
    )
    is_tied = sort_col == value
    if isinstance(mark.value, float) and mark.value == 0:
        # 0.0 and -0.0 tie here, but Parquet distinguishes them, and Spark miscounts when a query has both as literals.
        value = lit(0.0)
        is_tied = (sort_col > -math.ulp(0)) & (sort_col < math.ulp(0))
    is_before = sort_col.isNull() | (sort_col > value) | (is_tied & (row_id < mark.id))
    return is_before, (sort_col < value) | (is_tied & (row_id >= mark.id))


def _filter_between_marks(
    df: DataFrame,
    table: str,
    marks: Iterable[PageMark],
    first: int,
    last: int,
    num_skipped: int,
) -> tuple[DataFrame, int]:
    """Return the rows between the nearest marks enclosing positions ``first`` to ``last``, and their global offset."""
    marks = sorted(marks, key=lambda mark: mark.position)
    if upper_marks := [mark for mark in marks if mark.position > last]:
        df = df.where(_keyset_predicates(table, upper_marks[0])[0])
    if lower_marks := [mark for mark in marks if mark.position <= first]:
        df = df.where(_keyset_predicates(table, lower_marks[-1])[1])
        num_skipped = lower_marks[-1].position - 1
    return df, num_skipped


def _collect_stored_marks(marks: DataFrame, first: int, last: int) -> list[PageMark]:
    position = col("position")
    is_near_boundary = position.between(first - MARK_STRIDE, first) | position.between(
        last, last + MARK_STRIDE
    )
    return [
        PageMark(*row)
        for row in marks.where(is_near_boundary).select(*PageMark._fields).collect()
    ]


def _compute_marks_from_sample(
    df: DataFrame,
    table: str,
    size: int,
    num_skipped: int,
    first: int,
    last: int,
    seed: int,
) -> list[PageMark]:
    """Sample candidate marks near ``first`` and ``last``, then compute their exact positions in a single scan."""
    keys_df = df.select(
        struct(*default_order(table)).alias("key"), "id", _sort_value(table)
    )
    sample = (
        keys_df.sample(min(1.0, SAMPLED_KEYS / size), seed=seed)
        .orderBy("key")
        .drop("key")
        .take(2 * SAMPLED_KEYS)
    )
    if not sample:
        return []
    start, end = (
        (position - 1 - num_skipped) * len(sample) // size for position in (first, last)
    )
    step = math.ceil(4 * math.sqrt(len(sample)) / _COUNTED_KEYS)
    margin = step * _COUNTED_KEYS // 2
    sample_indices = [*range(start - margin, start + margin, step), end + margin]
    candidates = list(
        {
            PageMark(0, *sample[min(max(index, 0), len(sample) - 1)])
            for index in sample_indices
        }
    )
    preceding_counts = df.agg(
        *(count_if(_keyset_predicates(table, mark)[0]) for mark in candidates)
    ).first()
    return [
        mark._replace(position=num_skipped + num_before + 1)
        for mark, num_before in zip(candidates, preceding_counts)
    ]
