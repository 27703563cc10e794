"""Deleting a listing cascades to its offers, at a cost proportional to the changes rather than the table size."""

from pyspark.sql.functions import col

from deedflow.operators import changelog
from deedflow.sources.scratch import materialize
from deedflow.tables import Tables
from tests.support import settings, count_shuffled_rows, collect_tuples


def test_cascade_delete_shuffles_only_offers_of_deleted_listings(
    spark, sieved_tables, monkeypatch
):
    tables = Tables(
        {
            "offers": materialize(
                spark.range(5_000).withColumn("property_id", col("id") % 1_000)
            )
        }
    )
    log_schema = "change_id bigint, op string, changed_at timestamp_ntz, id bigint"
    listing_log_df = spark.createDataFrame([(1, "delete", None, 7)], log_schema)
    offer_updates = [(1, "update", None, 7, 8), (2, "update", None, 9, 7)]
    offer_log_df = spark.createDataFrame(
        offer_updates, f"{log_schema}, property_id bigint"
    )
    shuffled_row_counts = []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(changelog, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes = changelog.merge_offers_and_cascade(
            tables, offer_log_df, listing_log_df
        )
    deleted_df = tables.offers.select("id").subtract(
        tables.after(changes).offers.select("id")
    )
    assert collect_tuples(deleted_df) == [(9,), (1_007,), (2_007,), (3_007,), (4_007,)]
    assert sum(shuffled_row_counts) < 500
