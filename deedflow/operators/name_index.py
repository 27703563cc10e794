"""An inverted trigram index on listing names, which lets substring searches avoid a full scan.

Each name is lowercased and split into overlapping trigrams, plus two shorter n-grams at its end. A search term of three
or more characters can only match names that contain all its trigrams, and a shorter term only names with an n-gram that
starts with it. The index only returns candidates; the search predicate is still applied to each of them.

Listings are hash-partitioned into blocks, with one posting list of ids per n-gram and block. This bounds the row size
even for an n-gram that occurs in every name, and lets posting lists be intersected block by block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    lower,
    pmod,
    reduce,
    regexp_extract_all,
    size,
    sort_array,
    xxhash64,
)

from deedflow.scaling.joins import prefilter_by_key
from deedflow.sources.scratch import materialize
from deedflow.tables import Changes, Tables, union_all

BLOCK_LISTINGS = 50_000

# Number of trigrams looked up per term, rarest first. More would add little selectivity and read the longest lists.
GRAMS_PER_TEXT = 4

# If even the rarest n-grams match more than this fraction of listings, a full scan is cheaper than using the index.
MAX_CANDIDATE_FRACTION = 0.25

_NGRAM_SIZE = 3


def build_index(listings: DataFrame, block_size: int = BLOCK_LISTINGS) -> Changes:
    """Build ``name_trigrams (gram, block, ids)`` and ``name_trigram_counts (gram, listings)``, both sorted by gram.

    Names are repartitioned by block before they are exploded, which avoids shuffling individual n-grams.
    """
    block = pmod(xxhash64("id"), lit(listings.count() // block_size + 1)).alias("block")
    grams = array_distinct(
        regexp_extract_all(lower("name"), lit(f"(?s)(?=(.{{1,{_NGRAM_SIZE}}}))."), 1)
    )
    entries = (
        listings.select("id", "name", block)
        .repartition("block")
        .withColumn("gram", explode(grams))
    )
    posting_lists = materialize(
        entries.groupBy("gram", "block").agg(
            sort_array(collect_list("id")).alias("ids")
        )
    )
    counts = posting_lists.groupBy("gram").agg(F.sum(size("ids")).alias("listings"))
    return {
        "name_trigrams": posting_lists.orderBy("gram", "block"),
        "name_trigram_counts": counts.orderBy("gram"),
    }


def narrowed(df: DataFrame, tables: Tables, texts: Sequence[str]) -> DataFrame:
    """Prefilter listings to those whose name may contain a search term, if ``tables`` has a name index."""
    candidate_ids = (
        candidates(tables, texts) if texts and "name_trigrams" in tables else None
    )
    return (
        df
        if candidate_ids is None
        else prefilter_by_key(df, "id", materialize(candidate_ids))
    )


def candidates(tables: Tables, texts: Sequence[str]) -> DataFrame | None:
    """Return the ``id`` of each listing whose name may contain a search term, or None if the terms are too common."""
    index = tables.name_trigrams
    counts = tables.name_trigram_counts
    # Lowercase in Spark to match the indexed names; Python may use a different Unicode version.
    lowercased = (
        index.sparkSession.range(1)
        .select(*(lower(lit(text)) for text in texts))
        .first()
    )
    lookups = [
        (_lookup_by_trigrams if len(text) >= _NGRAM_SIZE else _lookup_by_prefix)(
            index, counts, text
        )
        for text in set(lowercased)
    ]
    if (
        sum(upper_bound for _, upper_bound in lookups)
        > MAX_CANDIDATE_FRACTION * tables.listings.count()
    ):
        return None
    return (
        union_all(*(id_lists for id_lists, _ in lookups))
        .select(explode("ids").alias("id"))
        .distinct()
    )


def _lookup_by_trigrams(
    index: DataFrame, counts: DataFrame, text: str
) -> tuple[DataFrame, int]:
    """Intersect the rarest trigrams' posting lists. Return the ``ids`` arrays and an upper bound on the id count."""
    gram_counts = dict.fromkeys(
        (
            text[start : start + _NGRAM_SIZE]
            for start in range(len(text) - _NGRAM_SIZE + 1)
        ),
        0,
    )
    gram_counts |= dict(counts.where(col("gram").isin(*gram_counts)).collect())
    rarest = sorted(gram_counts, key=gram_counts.get)[:GRAMS_PER_TEXT]
    blocks = (
        index.where(col("gram").isin(rarest))
        .groupBy("block")
        .agg(collect_list("ids").alias("lists"))
    )
    intersection = reduce(
        "lists", col("lists")[0], lambda acc, ids: array_intersect(acc, ids)
    )
    return (
        blocks.where(size("lists") == len(rarest)).select(intersection.alias("ids")),
        gram_counts[rarest[0]],
    )


def _lookup_by_prefix(
    index: DataFrame, counts: DataFrame, text: str
) -> tuple[DataFrame, int]:
    has_prefix = col("gram").startswith(text)
    return (
        index.where(has_prefix).select("ids"),
        counts.where(has_prefix).agg(F.sum("listings")).first()[0] or 0,
    )
