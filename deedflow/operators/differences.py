"""What changed between two full extracts of a table, and the change log that says so."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from deedflow.clock import Clock
from deedflow.functions.dates import epoch_micros, instant
from deedflow.model import CHANGE_COLUMNS
from deedflow.scaling.joins import is_large, restrict
from deedflow.scaling.running import row_number, running
from deedflow.sources.scratch import materialize_counting

SUMMARY = ("id", "op", "changed_columns")


def compare(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """For each ``id`` that differs: its ``op``, an update's ``changed_columns``, and the later row, if there is one.

    A null equals only a null, text compares exactly, and numbers compare by value.
    """
    values = [column for column in earlier.columns if column != "id"]
    if is_large(earlier):
        suspects, count = materialize_counting(
            _with_other_digests(earlier, later, values)
        )
        earlier, later = (
            restrict(rows, "id", suspects, count) for rows in (earlier, later)
        )

    old, new = col("old"), col("new")
    pairs = earlier.select("id", struct(values).alias("old")).join(
        later.select("id", struct(values).alias("new")), "id", "full"
    )
    op = when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    differing = (
        when((op == "update") & ~old[column].eqNullSafe(new[column]), column)
        for column in values
    )
    changed_columns = array_compact(array(*differing)).alias("changed_columns")
    return pairs.where(~old.eqNullSafe(new)).select(
        "id", op.alias("op"), changed_columns, "new.*"
    )


def _with_other_digests(
    earlier: DataFrame, later: DataFrame, values: list[str]
) -> DataFrame:
    """The ids whose rows may differ. Most rows don't, and this finds out by shuffling 16 bytes for each."""

    def digest(name: str) -> Column:
        # Hashing skips nulls, so it has to be told where they are.
        return xxhash64(*values, *(col(column).isNull() for column in values)).alias(
            name
        )

    pairs = earlier.select("id", digest("old")).join(
        later.select("id", digest("new")), "id", "full"
    )
    return pairs.where(~col("old").eqNullSafe(col("new"))).select("id")


def as_change_log(
    differences: DataFrame, clock: Clock, merged: DataFrame | None = None
) -> DataFrame:
    """The differences as a change log, all made at the time of ``clock``.

    Changes are numbered on from that time in microseconds, or from the last change ``merged`` if that is higher. So the
    log of a later extract outranks that of an earlier one even when neither run knows of the other.
    """
    highest = None if merged is None else merged.agg(F.max("change_id")).first()[0]
    base = greatest(epoch_micros(instant(clock.now)), lit(highest))
    numbered = running(differences, [], ["id"], change_id=row_number())
    log = numbered.withColumns(
        {"change_id": col("change_id") + base, "changed_at": instant(clock.now)}
    )
    return log.select(
        *CHANGE_COLUMNS, *differences.drop("op", "changed_columns").columns
    )
