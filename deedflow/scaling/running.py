"""Running counts, sums, maxima and last values over ordered groups of any size.

A window puts each group into one task, which fails when a single listing or buyer holds a third of the rows, or
when the order runs over a whole table. Here a small sample finds such groups and chooses points at which to cut
them into slices. The window runs within each slice, and what the earlier slices add up to is carried in by a join.
The sample only decides how evenly the work is spread; the results are exact for any choice of cuts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from deedflow.session import get_shuffle_parallelism
from deedflow.tables import union_all

SLICES_PER_TASK = 2
SAMPLES_PER_SLICE = 24


@dataclass(frozen=True)
class RunningAggregate:
    """How a value accumulates: within a window, over a whole slice, and from one slice into the next."""

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    carry: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> RunningAggregate:
        """The same measure over the earlier rows only; null on a group's first row."""
        return replace(self, last_row=-1)


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda earlier, own: coalesce(earlier + own, own, earlier),
    )


def row_number() -> RunningAggregate:
    """The row's place in its group, from 1, as a 64-bit number."""
    return total(lit(1))


def running_xor(value: Column) -> RunningAggregate:
    """The exclusive or of 64-bit numbers."""
    return RunningAggregate(
        value,
        bit_xor,
        lambda v, _: bit_xor(v),
        lambda a, b: coalesce(a.bitwiseXOR(b), a, b),
    )


def highest(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), greatest)


def running_last(value: Column) -> RunningAggregate:
    """The last value that is not null."""
    return RunningAggregate(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda v, place: max_by(v, when(v.isNotNull(), place)),
        lambda earlier, own: coalesce(own, earlier),
    )


class SlicedWindow:
    """Rows grouped by ``keys`` and ordered within each group, with cuts through the over-large groups.

    ``order`` lists numeric, non-null expressions, taken in ascending order. Null keys form a group like any other.
    The cuts are chosen from the rows given here and can be reused for any rows that are distributed like them.
    Columns of any type may break ``ties``, but rows that only they tell apart are never cut.
    With ``shuffle_first``, the measures' values are worked out after the shuffle, for when they outweigh the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        ties: Sequence[str] = (),
        shuffle_first: bool = False,
    ) -> None:
        self._keys = list(keys)
        self._ties = list(ties)
        self._shuffle_first = shuffle_first
        self._order = {
            f"_order_{n}": col(part) if isinstance(part, str) else part
            for n, part in enumerate(order)
        }
        self._group = xxhash64(*keys) if keys else lit(0)
        points = rows.withColumns(self._order).select(
            self._group.alias("_group"), *self._order
        )
        self._cut_type = ArrayType(points.schema)
        self._cuts = _choose_slice_boundaries(points)

    def running(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """``rows`` with a column added or replaced for each named measure."""
        values = {f"_value_{name}": measure.value for name, measure in measures.items()}
        sliced = self._with_slice(rows.withColumns(self._order | values))
        window = Window.partitionBy(*self._keys, "_slice").orderBy(
            *self._order, *self._ties
        )
        results = {
            name: measure.accumulate(col(f"_value_{name}")).over(
                window.rowsBetween(Window.unboundedPreceding, measure.last_row)
            )
            for name, measure in measures.items()
        }
        dealt = sliced
        if self._shuffle_first:
            # Without cuts the slice is a constant, which the window leaves out of its partitioning.
            by = [*self._keys, "_slice"] if self._cuts else self._keys
            dealt = (
                sliced.select(*rows.columns, "_slice")
                .repartition(*by)
                .withColumns(self._order | values)
            )
        extended = dealt.withColumns(results)
        if self._cuts:
            extended = self._with_carry(extended, sliced, measures)
        return extended.select(*dict.fromkeys([*rows.columns, *measures]))

    def blocks(
        self, rows: DataFrame, item: Column, size: int, weight: Column | None = None
    ) -> DataFrame:
        """Each group's ``items`` in order, in arrays that weigh less than ``size`` without their last item.

        Returns the keys, a ``block`` number that rises through the group, ``whole`` on a group's only block, and
        ``items``. An item weighs 1 by default. The rows shuffle once.
        """
        weight = lit(1) if weight is None else weight
        sliced = self._with_slice(
            rows.withColumns(self._order | {"_item": item, "_weight": weight})
        )
        same_slice = Window.partitionBy(*self._keys, "_slice")
        so_far = same_slice.orderBy(*self._order, *self._ties).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        placed = sliced.withColumn(
            "_start", F.sum("_weight").over(so_far) - col("_weight")
        )
        block = shiftleft(col("_slice").cast("bigint"), 32) + expr(f"_start div {size}")
        packed = placed.groupBy(*self._keys, "_slice", block.alias("block")).agg(
            sort_array(collect_list(struct("_start", "_item")))["_item"].alias("items")
        )
        whole = (count("*").over(same_slice) == 1) & ~self._is_cut()
        return packed.select(*self._keys, "block", whole.alias("whole"), "items")

    def _is_cut(self) -> Column:
        return self._group.isin({cut["_group"] for cut in self._cuts})

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Number each row's slice by a binary search for the number of cuts below it."""
        rows = rows.withColumns(
            {
                "_slice": lit(0),
                "_point": struct(self._group.alias("_group"), *self._order),
            }
        )
        cuts = from_json(lit(json.dumps(self._cuts)), self._cut_type)
        found = col("_slice")
        for bit in reversed(range(len(self._cuts).bit_length())):
            further = found + (1 << bit)
            passed = get(cuts, further - 1) < col("_point")
            rows = rows.withColumn("_slice", when(passed, further).otherwise(found))
        return rows

    def _with_carry(
        self,
        extended: DataFrame,
        sliced: DataFrame,
        measures: dict[str, RunningAggregate],
    ) -> DataFrame:
        place = struct(*self._order, *self._ties)
        totals = [
            measure.summarize(col(f"_value_{name}"), place).alias(name)
            for name, measure in measures.items()
        ]
        summaries = (
            sliced.where(self._is_cut())
            .groupBy(*self._keys, "_slice")
            .agg(F.min(self._group).alias("_group"), *totals)
        )
        earlier = (
            Window.partitionBy("_group", *self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = summaries.select(
            *(
                col(column).alias(f"_carry_to_{column}")
                for column in (*self._keys, "_slice")
            ),
            *(
                m.accumulate(col(name)).over(earlier).alias(f"_carry_{name}")
                for name, m in measures.items()
            ),
        )
        # There is one carry per slice of a cut group: a few rows per shuffle task at most, however large the data.
        same_slice = [
            col(column).eqNullSafe(col(f"_carry_to_{column}"))
            for column in (*self._keys, "_slice")
        ]
        return extended.join(broadcast(carries), same_slice, "left").withColumns(
            {
                name: measure.carry(col(f"_carry_{name}"), col(name))
                for name, measure in measures.items()
            }
        )


def _choose_slice_boundaries(points: DataFrame) -> list[dict]:
    """Every n-th sampled row of each group, in order. A group smaller than a slice gets no cut."""
    sample_size = (
        get_shuffle_parallelism(points.sparkSession)
        * SLICES_PER_TASK
        * SAMPLES_PER_SLICE
    )
    sample = (
        points.sample(sample_size / max(points.count(), sample_size), seed=0)
        .dropna()
        .collect()
    )
    return [
        point.asDict()
        for _, group in groupby(sorted(sample), key=lambda point: point["_group"])
        for point in list(group)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running measures per group of ``keys``, or over the whole table when there are no keys."""
    return SlicedWindow(rows, keys, order).running(rows, **measures)


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Give each row the ``value`` of the latest version of its key that lies strictly before its ``time``."""
    versions = versions.select(key, time, value, lit(1).alias("_version"))
    mixed = union_all(rows.withColumn("_version", lit(0)), versions)
    mixed = running(
        mixed, [key], [time, "_version"], **{value: running_last(col(value))}
    )
    return mixed.where(col("_version") == 0).drop("_version")
