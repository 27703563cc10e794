"""Detect benchmark items in documents, tolerating differences in case, punctuation or a few words.

Item-sized windows slide over each text one word at a time. Each window's SimHash is looked up in a multi-index of the
items of that size, which returns all candidates within a Hamming radius. Candidates are then verified by exact weighted
shingle similarity. A text shorter than the window is treated as a single window.

Window sizes are rounded down by less than an eighth, so a thousand distinct item lengths need only about sixty sizes.
An item is indexed by its first and last windows, which together cover it, and each hit is expanded to the full item
length before verification.

Documents are never shuffled. The benchmark is broadcast as an ``ItemIndex``, which cheaply prunes spans where no window
can match. A benchmark that exceeds the index size limits is split into blocks, with one corpus scan per block.

An item too short to have a shingle matches wherever its words appear consecutively, so an item of one common word
matches most documents. Texts and items with no words, including null and empty ones, never match.
Duplicate documents or items produce a single match, and ties go to the earliest window. Texts are searched in full
regardless of length, other columns are unchanged, and an empty benchmark flags no documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from deedflow.llm import documents
from deedflow.llm.batches import Batches, iter_chunks, map_batches
from deedflow.llm.item_index import ItemIndex
from deedflow.llm.passages import Words
from deedflow.sources.scratch import materialize
from deedflow.tables import union_all

_CHUNK_BYTES = 2**18
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_MATCHES_SCHEMA = (
    "document struct<doc_id: bigint, text_hash: bigint>, item_id bigint, similarity double, first_word bigint,"
    " n_words bigint"
)


@dataclass(frozen=True)
class MatchConfig:
    """A window matches an item if their word-bigram fingerprints differ in at most ``radius`` of 64 bits and their
    shingle similarity is at least ``min_similarity``. The block limits cap memory use and do not affect results.
    """

    radius: int = 13
    shingle_words: int = 5
    min_similarity: float = 0.8
    block_items: int = 200_000
    block_bytes: int = 24 * 2**20


def find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best matching window per document and item as ``(document, item_id, similarity, first_word, n_words)``.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column.
    """
    texts = docs.select(documents.document_key(), documents.utf8())
    block_matches = []
    for block in _iter_benchmark_blocks(benchmark, config):
        index = ItemIndex(
            [text for _, text in block],
            config.radius,
            config.shingle_words,
            config.min_similarity,
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            ([item_id for item_id, _ in block], index)
        )
        block_matches.append(
            materialize(
                map_batches(
                    texts,
                    partial(_match_batches, items=broadcast_items),
                    _MATCHES_SCHEMA,
                )
            )
        )
        broadcast_items.destroy()
    best_match = F.min(
        struct(
            (-col("similarity")).alias("rank"), "first_word", "n_words", "similarity"
        )
    ).alias("best")
    matches = union_all(*block_matches).groupBy("document", "item_id").agg(best_match)
    return matches.select(
        "document", "item_id", "best.similarity", "best.first_word", "best.n_words"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, similarity)`` per row; the last two describe any best match."""
    best_match = F.min(
        struct((-col("similarity")).alias("rank"), "item_id", "similarity")
    ).alias("best")
    match_stats = (
        find_matches(docs, benchmark, config)
        .groupBy("document")
        .agg(count("*").alias("n_items"), best_match)
    )
    flagged = docs.select(documents.document_key()).join(
        match_stats, "document", "left"
    )
    return flagged.select(
        "document.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return documents.exclude_documents(docs, find_matches(docs, benchmark, config))


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Yield deduplicated benchmark items in size-limited blocks. Always yields at least one block, possibly empty."""
    items = benchmark.select(col("item_id").cast("bigint"), documents.utf8()).distinct()
    block, n_bytes = [], 0
    for item_id, text in materialize(items).toLocalIterator():
        if block and (
            len(block) == config.block_items or n_bytes + len(text) > config.block_bytes
        ):
            yield block
            block, n_bytes = [], 0
        block.append((item_id, bytes(text)))
        n_bytes += len(text)
    yield block


def _match_batches(batches: Batches, items: Broadcast) -> Batches:
    item_ids, index = items.value
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        if matches := index.matches(Words.of(chunk["text"].to_pylist())):
            rows = [
                (item_ids[item_idx], *window)
                for (_, item_idx), window in matches.items()
            ]
            match_batch = pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=_MATCH_ARROW_SCHEMA
            )
            yield match_batch.add_column(
                0,
                "document",
                chunk["document"].take([text_idx for text_idx, _ in matches]),
            )
