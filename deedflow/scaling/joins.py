"""Many-to-one joins where the many side is skewed or much smaller than the lookup table.

Use ``salted_lookup`` for rows read directly from a table, where hot keys are cheap to detect up front. Use ``lookup``
for derived rows; it leaves skew to adaptive query execution (AQE). ``left_lookup`` handles batches of any size.
``prefilter_by_key`` filters a large table by the required keys before a join shuffles it.
``KeyPrefilter`` and ``sparse_lookup`` also keep the non-matching rows, which bypass the join.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from deedflow.scaling.key_filters import BloomFilter, pushdown_isin, bloom_semi_join
from deedflow.session import get_shuffle_parallelism
from deedflow.sources.scratch import materialize, materialize_and_count

# Below this size, shuffling or rewriting a whole table is faster than running an extra job that might avoid it.
LARGE_TABLE_BYTES = 64 * 2**20

# At or above this size, scan a table twice rather than shuffle all of it when only some rows are needed.
SIEVED_TABLE_BYTES = 5 * 2**20

# Below this size, Spark broadcasts the table, so skew on the other side of the join is harmless.
TINY_TABLE_BYTES = 2**20

# Maximum number of 64-bit keys for each prefilter strategy: predicate pushdown, broadcast, and a 256 MB Bloom filter.
PUSHED_KEYS = 5_000
BROADCAST_KEYS = 1_000_000
BLOOM_KEYS = 128_000_000

# A key gets one salt per ROWS_PER_SALT rows, estimated by sampling SAMPLES_PER_SALT of those rows.
ROWS_PER_SALT = 50_000
SAMPLES_PER_SALT = 25
SALTS_PER_TASK = 8


def get_size_in_bytes(df: DataFrame) -> int:
    """Return the size of the files underlying ``df`` from query plan statistics, without running a job."""
    return sum(
        int(relation.stats().sizeInBytes()) for relation in _get_leaf_relations(df)
    )


def _get_leaf_relations(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _is_bucketed(df: DataFrame, key: str) -> bool:
    relation, *other_relations = _get_leaf_relations(df)
    if (
        other_relations
        or relation.nodeName() != "LogicalRelation"
        or relation.catalogTable().isEmpty()
    ):
        return False
    bucket_spec = relation.catalogTable().get().bucketSpec()
    return (
        bucket_spec.isDefined()
        and bucket_spec.get().bucketColumnNames().mkString(",") == key
    )


def is_large(df: DataFrame) -> bool:
    return get_size_in_bytes(df) >= LARGE_TABLE_BYTES


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row, or a small bounded number, per key. Null keys never match.

    Spark broadcasts ``lookup_df`` if its measured size allows. Otherwise AQE splits skewed partitions, but only when
    both sides come directly from a shuffle and no downstream operator relies on the join's output partitioning. A
    plain equi-join stops qualifying when it is adjacent to an aggregation on the same key. Null-safe equality is
    partitioned on its own expression, so this join can always be split.
    """
    key_aliases = {
        key: f"_looked_up_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    for key, alias in key_aliases.items():
        lookup_df = lookup_df.where(col(key).isNotNull()).withColumnRenamed(key, alias)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df, join_conditions, how).drop(*key_aliases.values())


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    row_id: str = "id",
    source: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` that salts hot keys by ``row_id``, replicating only those keys' rows in ``lookup_df``.

    Hot keys are detected in ``df``, or in its ``source`` table if ``df`` has already been joined. If ``df`` is
    bucketed by ``key``, it is assumed to have no hot keys and is joined without being shuffled.
    """
    if _is_bucketed(df, key):
        return df.join(lookup_df, key, how)
    source_df = df if source is None else source
    hot_keys = (
        _find_hot_keys(source_df, key)
        if is_large(source_df) and get_size_in_bytes(lookup_df) >= TINY_TABLE_BYTES
        else None
    )
    if hot_keys is None:
        return lookup(df, lookup_df, key, how)

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
        )
        return joined_df.withColumn("_salt", salt).drop(*hot_keys.columns)

    num_salts = coalesce("_salts", lit(1))
    replicated_df = with_salt(
        lookup_df.where(col(key).isNotNull()), explode(sequence(lit(0), num_salts - 1))
    )
    return lookup(
        with_salt(df, pmod(xxhash64(row_id), num_salts)),
        replicated_df,
        [key, "_salt"],
        how,
    ).drop("_salt")


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the most frequent hot keys with their salt counts, or None if there are no hot keys.

    The number of keys and the salts per key are both capped by the shuffle slot count, so they scale with the cluster.
    An omitted key holds less than one slot's share of the rows and cannot overload a task.
    """
    num_slots = SALTS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    sample_df = df.select(col(key).alias("_hot_key")).sample(
        SAMPLES_PER_SALT / ROWS_PER_SALT, seed=0
    )
    frequent_keys = (
        sample_df.groupBy("_hot_key")
        .count()
        .where(col("count") >= 2 * SAMPLES_PER_SALT)
    )
    num_salts = least(floor(col("count") / SAMPLES_PER_SALT), lit(num_slots)).alias(
        "_salts"
    )
    hot_keys = (
        frequent_keys.orderBy(desc("count"))
        .limit(num_slots)
        .select("_hot_key", num_salts)
    )
    arrow_table = hot_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if len(arrow_table)
        else None
    )


def prefilter_by_key(
    df: DataFrame, key: str, keys_df: DataFrame, count: int | None = None
) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` is in the single-column ``keys_df``, allowing false positives.

    ``df`` is not shuffled. The keys are counted, unless ``count`` is given, and then read again. Smaller key sets are
    applied closer to the scan. If there are too many keys for any bounded-size filter, ``df`` is returned unchanged.
    """
    key_type = df.schema[key].dataType
    keys_df, count = keys_df.select(keys_df[0].cast(key_type).alias(key)).dropna(), (
        keys_df.count() if count is None else count
    )
    if count <= min(PUSHED_KEYS, BROADCAST_KEYS) and isinstance(key_type, IntegralType):
        return df.where(pushdown_isin(key, keys_df.toArrow()[key].to_pylist()))
    if count <= BROADCAST_KEYS:
        return df.join(broadcast(keys_df), key, "left_semi").select(df.columns)
    return bloom_semi_join(df, key, keys_df, count) if count <= BLOOM_KEYS else df


def should_prefilter(df: DataFrame) -> bool:
    """Return whether ``df`` reads a single stored table, which is cheap to rescan, and is large enough to prefilter."""
    return (
        len(_get_leaf_relations(df)) == 1
        and get_size_in_bytes(df) >= SIEVED_TABLE_BYTES
    )


class KeyPrefilter:
    """Splits ``df`` into rows that may match a set of keys and rows that cannot, without shuffling either.

    ``keys_df`` contains only the key columns, named as in ``df``, and is read twice. If ``df`` is not worth
    prefiltering, or there are too many keys for a bounded-size filter, every row is treated as a possible match.
    """

    def __init__(self, df: DataFrame, keys_df: DataFrame) -> None:
        self._filter = None
        if should_prefilter(df) and (count := keys_df.count()) <= BLOOM_KEYS:
            cast_keys_df = keys_df.withColumns(
                {key: col(key).cast(df.schema[key].dataType) for key in keys_df.columns}
            )
            bloom = BloomFilter.of(cast_keys_df, count)
            self._filter = replace(bloom, pages=materialize(bloom.pages))

    def near(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, possibly with false positives."""
        return df if self._filter is None else self._filter.passing(df)

    def rest(self, df: DataFrame) -> DataFrame | None:
        """Return the rows excluded by ``near``, or None if no filter was built."""
        return None if self._filter is None else self._filter.failing(df)


def approximate_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows of ``df`` that match a key in ``keys_df``, possibly with false positives."""
    return KeyPrefilter(df, keys_df).near(df)


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` that shuffles only possible matches from a stored ``df``. ``lookup_df`` is read three times."""
    prefilter = KeyPrefilter(df, lookup_df.select(key))
    joined_df = lookup(prefilter.near(df), lookup_df, key, how)
    unmatched_df = prefilter.rest(df)
    if unmatched_df is None or how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def prepare_join(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Prepare a join on ``key`` so that a small batch ``df`` does not force a full shuffle of a large ``lookup_df``.

    Spark cannot broadcast the preserved side of an outer join, so ``df`` is materialized and its keys are used to
    filter ``lookup_df`` with ``prefilter_by_key``.
    """
    if not is_large(lookup_df):
        return df, lookup_df
    df, count = materialize_and_count(df)
    return df, prefilter_by_key(lookup_df, key, df.select(key), count)


def left_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Run a left ``lookup`` for a batch of any size, prefiltering ``lookup_df`` if it is large."""
    return lookup(*prepare_join(df, lookup_df, key), [key, *extra_keys])


def select_with_foreign_key(
    df: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from an entity table, along with its ``id`` aliased to the foreign key name ``key``."""
    return df.select(col("id").alias(key), *columns)
