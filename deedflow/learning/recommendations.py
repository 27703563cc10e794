"""Recommend properties to each buyer based on the offers of similar buyers.

A buyer's ``taste`` is the title keyword with the highest TF-IDF across their bids, usually a district or house type.
For each keyword, listings for sale are ranked by how many of its buyers bid on them. Each buyer gets the top-ranked
listings they have not bid on, and any remaining slots are filled from the global popularity ranking.
Buyers are never cross-joined with each other or with all listings, so the cost is linear in the number of offers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from deedflow.functions.text import title_words
from deedflow.model import NEW
from deedflow.operators.paging import descending_key
from deedflow.scaling.joins import select_with_foreign_key, lookup
from deedflow.scaling.running import row_number, running
from deedflow.sources.scratch import materialize
from deedflow.tables import union_all

# Fallback for buyers with no eligible keyword. Its ranking counts all buyers and includes every listing for sale.
ANY_TASTE = ""


def recommend_properties(
    offers: DataFrame, listings: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top ``places`` listings per buyer, each with its ``taste`` keyword and ``similar_buyers`` bid count.

    A buyer gets fewer only if they have already bid on all other listings for sale.
    """
    words = title_words(col("name"))
    for_sale = col("state") == NEW
    listing_words = select_with_foreign_key(
        listings, "property_id", words.alias("words"), for_sale.alias("for_sale")
    )
    bids = lookup(
        offers.select("partner_id", "property_id").distinct(),
        listing_words,
        "property_id",
    )
    keywords = materialize(_top_buyer_keywords(bids, listing_words, places))
    open_bids = materialize(
        lookup(
            bids.where("for_sale").select("partner_id", "property_id"),
            keywords,
            "partner_id",
        )
    )

    keyword_bids = open_bids.withColumn(
        "taste", explode(array_distinct(array("taste", lit(ANY_TASTE))))
    )
    candidates = listing_words.where("for_sale").select(
        "property_id", lit(ANY_TASTE).alias("taste")
    )
    bid_counts = (
        union_all(keyword_bids, candidates)
        .groupBy("taste", "property_id")
        .agg(count("partner_id").alias("similar_buyers"))
    )
    order = [descending_key("similar_buyers"), "property_id"]
    ranking = materialize(
        running(materialize(bid_counts), ["taste"], order, rank=row_number())
    )

    keyword_recs = materialize(
        _top_unseen_listings(keywords, open_bids, ranking, places)
    )
    rec_counts = keyword_recs.groupBy("partner_id").agg(F.max("place").alias("filled"))
    underfilled = (
        keywords.join(rec_counts, "partner_id", "left")
        .fillna({"filled": 0})
        .where(col("filled") < places)
    )
    underfilled = materialize(underfilled.withColumn("taste", lit(ANY_TASTE)))
    seen = lookup(
        union_all(open_bids, keyword_recs).select("partner_id", "property_id"),
        underfilled,
        "partner_id",
        "inner",
    )
    fallback_recs = _top_unseen_listings(underfilled, seen, ranking, places).withColumn(
        "place", col("place") + col("filled")
    )
    return union_all(keyword_recs, fallback_recs.where(col("place") <= places)).select(
        "partner_id", "place", "property_id", "taste", "similar_buyers"
    )


def _top_unseen_listings(
    buyers: DataFrame, seen: DataFrame, ranking: DataFrame, places: int
) -> DataFrame:
    """Return the top-ranked listings for each buyer's ``taste``, excluding those they have already ``seen``."""
    seen_ranks = materialize(
        lookup(seen, ranking, ["taste", "property_id"], "inner").select(
            "partner_id", "rank"
        )
    )
    return lookup(
        _first_unseen_ranks(buyers, seen_ranks, places),
        ranking,
        ["taste", "rank"],
        "inner",
    )


def _top_buyer_keywords(
    bids: DataFrame, listing_words: DataFrame, min_for_sale: int
) -> DataFrame:
    """Return each buyer's highest TF-IDF word among those in at least ``min_for_sale`` listings for sale."""
    listing_count = listing_words.agg(count("*")).scalar()
    idf = (
        listing_words.select(explode("words").alias("word"), "for_sale")
        .groupBy("word")
        .agg(count("*").alias("titles"), count_if("for_sale").alias("on_offer"))
        .where(col("on_offer") >= min_for_sale)
        .select("word", log(listing_count / col("titles")).alias("rarity"))
    )
    tf = (
        bids.select("partner_id", explode_outer("words").alias("word"))
        .groupBy("partner_id", "word")
        .count()
    )
    tf_idf = col("count") * col("rarity")
    top_word = F.max(when(tf_idf.isNotNull(), struct(tf_idf, "word")))["word"]
    return (
        lookup(tf, idf, "word")
        .groupBy("partner_id")
        .agg(coalesce(top_word, lit(ANY_TASTE)).alias("taste"))
    )


def _first_unseen_ranks(
    buyers: DataFrame, seen_ranks: DataFrame, places: int
) -> DataFrame:
    """Map each ``place`` to the buyer's next unseen ``rank``, skipping any number of seen ranks.

    A buyer's i-th seen rank r has r - i unseen ranks before it, so it shifts every place after r - i by one.
    """
    numbered = running(seen_ranks, ["partner_id"], ["rank"], own=row_number())
    unseen_before = col("rank") - col("own")
    positions = list(range(1, places + 1))
    shifted = numbered.groupBy("partner_id").agg(
        array(*(count_if(unseen_before < p) + p for p in positions)).alias("ranks")
    )
    return (
        buyers.join(shifted, "partner_id", "left")
        .select(
            *buyers.columns,
            posexplode(coalesce("ranks", lit(positions))).alias("place", "rank")
        )
        .withColumn("place", col("place") + 1)
    )
