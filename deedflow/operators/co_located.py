"""Per-listing computations that avoid a shuffle when a snapshot co-locates listings and their offers in the same
buckets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from deedflow.scaling.joins import prefilter_by_key
from deedflow.scaling.key_filters import pushdown_isin
from deedflow.sources.scratch import materialize_and_count
from deedflow.tables import Tables, union_all


def compute_by_listing(
    tables: Tables,
    transform: Callable[..., DataFrame],
    *table_names: str,
    key: str = "id"
) -> DataFrame:
    """Apply ``transform`` to the named tables (listings and offers by default), using buckets where available.

    Each output row must identify its listing in ``key`` and depend only on that listing's rows. Two kinds of listings
    are processed separately, without bucketing: skewed listings, so their offers are still spread across many tasks,
    and listings that a stream has changed since the buckets were written. Only their rows are shuffled.
    """
    table_names = table_names or ("listings", "offers")
    bucketed_dfs = [tables.bucketed(name) for name in table_names]
    if any(df is None for df in bucketed_dfs):
        return transform(*(tables[name] for name in table_names))
    layouts = [tables.layout(name) for name in table_names]
    skewed_ids = {listing_id for layout in layouts for listing_id in layout.crowded}
    skew_filters = [pushdown_isin(layout.key, skewed_ids) for layout in layouts]
    result = transform(
        *(df.where(~is_skewed) for df, is_skewed in zip(bucketed_dfs, skew_filters))
    )

    stale_ids = union_all(*map(tables.outdated_listings, table_names))
    if stale_ids is not None:
        stale_ids, stale_count = materialize_and_count(
            stale_ids.where(~pushdown_isin("id", skewed_ids)).distinct().toDF(key)
        )
        recomputed = transform(
            *(
                prefilter_by_key(tables[name], layout.key, stale_ids, stale_count)
                for name, layout in zip(table_names, layouts)
            )
        )
        unchanged = result.join(broadcast(stale_ids), key, "left_anti")
        result = unchanged.unionByName(
            recomputed.join(broadcast(stale_ids), key, "left_semi")
        ).select(result.columns)
    if skewed_ids:
        result = result.unionByName(
            transform(
                *(
                    tables[name].where(is_skewed)
                    for name, is_skewed in zip(table_names, skew_filters)
                )
            )
        )
    return result
