"""Physical layout of listings and offers, designed to minimize scans and shuffles in the most frequent jobs.

- Both are *bucketed* and sorted by listing, so a listing and all its offers are co-located in the same bucket.
- A *hot key* is a listing with too many offers for one task. Its offers are stored unbucketed, across many files.
- Offers are *partitioned* by due month. Those that can no longer expire share one partition, which grows with the
  history and is always pruned by the daily expiry job.
- Row groups are small and have *Bloom filters* on the keys, so a lookup of a few keys skips nearly all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, desc, greatest, least, lit, when

from deedflow.functions import rules
from deedflow.functions.dates import month_label
from deedflow.scaling.key_filters import pushdown_isin
from deedflow.sources.external_tables import LITERAL_LOCATION
from deedflow.sources.files import Folder

ROWS_PER_GROUP = 200_000
HOT_KEY_MIN_ROWS = 2_000_000

# Any listing outside the top N by row count accounts for less than 1/N of the rows written.
MAX_HOT_KEYS = 4_096

_SAMPLES_PER_HOT_KEY = 100
_BUCKETED, _CROWDED = "bucketed", "crowded"
_DUE, _NEVER = "due", "never"

# A row group is read if its filter matches any lookup key, so the per-key false positive rate must be very low.
_BLOOM_SETTINGS = {"enabled": "true", "fpp": "0.00001", "candidates.number": "10"}
_BLOOM_BYTES_PER_ROW = 5

# Parquet sizes filters in increments of 500 keys. With a smaller size limit, it falls back to a useless 32-byte filter.
_BLOOM_MIN_ROWS = 500


def bloom_filter_options(
    columns: Iterable[str], rows_per_group: int
) -> dict[str, str | int]:
    """Return Parquet writer options that set the row group size and enable a Bloom filter on each of ``columns``."""
    options = {
        f"parquet.bloom.filter.{setting}#{column}": value
        for column in columns
        for setting, value in _BLOOM_SETTINGS.items()
    }
    filter_bytes = _BLOOM_BYTES_PER_ROW * max(rows_per_group, _BLOOM_MIN_ROWS)
    options["parquet.bloom.filter.max.bytes"] = 2 ** filter_bytes.bit_length()
    # Adaptive sizing shrinks each filter to fit its keys. The option has no effect when set per column.
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    options["parquet.block.row.count.limit"] = rows_per_group
    return options


@dataclass(frozen=True)
class Layout:
    """``key`` is the listing id column. ``crowded`` holds the hot keys: listings with at least ``crowd`` rows."""

    key: str
    buckets: int
    by_due_month: bool = False
    rows_per_group: int = ROWS_PER_GROUP
    crowd: int = HOT_KEY_MIN_ROWS
    crowded: tuple[int, ...] = ()

    @classmethod
    def from_json(cls, entry: dict) -> Layout:
        return cls(**entry | {"crowded": tuple(entry["crowded"])})

    @property
    def sort_keys(self) -> list[str]:
        return list(dict.fromkeys([self.key, "id"]))

    @property
    def bucket_clause(self) -> str:
        return f"CLUSTERED BY ({self.key}) SORTED BY ({', '.join(self.sort_keys)}) INTO {self.buckets} BUCKETS"

    def write(self, df: DataFrame, path: str) -> tuple[Layout, tuple[str, ...]]:
        """Write ``df`` to a new folder. Return the layout updated with any new hot keys, and the data folders."""
        # The bucket hash depends on the key's data type, so cast every source to the type that readers expect.
        df = df.withColumn(self.key, col(self.key).cast("bigint"))
        spark = df.sparkSession
        hot_keys = self._crowded_after(df)
        is_hot_key = pushdown_isin(self.key, hot_keys)
        name = f"deedflow_writing_{uuid.uuid4().hex}"
        if self.by_due_month:
            df = df.withColumn(_DUE, _due_month())

        # Bucketing requires saveAsTable. An explicit path makes the table external, so dropping it keeps the files.
        writer = self._writer(df.where(~is_hot_key).repartition(self.buckets, self.key))
        writer.bucketBy(self.buckets, self.key).sortBy(*self.sort_keys).saveAsTable(
            name, path=f"{path}/{_BUCKETED}"
        )
        spark.sql(f"DROP TABLE {name}")
        roots = [f"{path}/{_BUCKETED}"]
        if hot_keys:
            roots.append(f"{path}/{_CROWDED}")
            hot_key_df = df.where(is_hot_key).repartitionByRange(*self.sort_keys)
            self._writer(
                hot_key_df.sortWithinPartitions(*self._partitions, *self.sort_keys)
            ).save(roots[-1])
        if self.by_due_month:
            roots = [
                f"{root}/{name}"
                for root in roots
                for name in Folder(spark, root).names()
                if _parse_partition_month(name)
            ]
        return replace(self, crowded=hot_keys), tuple(roots)

    def is_bucketed(self, folder: str) -> bool:
        return folder.split("/")[-1 - self.by_due_month] == _BUCKETED

    def may_be_overdue(self, folder: str, today: date) -> bool:
        month = _parse_partition_month(folder)
        return (
            not self.by_due_month or month != _NEVER and month <= today.isoformat()[:7]
        )

    @property
    def _partitions(self) -> list[str]:
        return [_DUE] if self.by_due_month else []

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = bloom_filter_options(self.sort_keys, self.rows_per_group)
        return (
            df.write.format("parquet")
            .options(**options, **LITERAL_LOCATION)
            .partitionBy(*self._partitions)
        )

    def _crowded_after(self, df: DataFrame) -> tuple[int, ...]:
        """Return known hot keys plus any found by sampling ``df``. Sampling affects load balancing, never results."""
        if self.key == "id":
            return ()
        rate = min(1.0, _SAMPLES_PER_HOT_KEY / self.crowd)
        counts = (
            df.select(self.key).dropna().sample(rate, seed=0).groupBy(self.key).count()
        )
        top_keys = (
            counts.where(col("count") >= rate * self.crowd)
            .orderBy(desc("count"), self.key)
            .take(MAX_HOT_KEYS)
        )
        return tuple(
            dict.fromkeys([*self.crowded, *(row[self.key] for row in top_keys)])
        )[:MAX_HOT_KEYS]


def _due_month() -> Column:
    """Return the due month as ``yyyy-MM``, clamped to years that sort correctly as strings, or ``never``."""
    deadline = least(
        greatest("deadline", lit("0001-01-01").cast("date")),
        lit("9999-12-31").cast("date"),
    )
    return when(
        rules.is_pending() & col("deadline").isNotNull(), month_label(deadline)
    ).otherwise(_NEVER)


def _parse_partition_month(folder: str) -> str:
    return folder.rpartition("/")[2].partition(f"{_DUE}=")[2]
