"""Exact substring deduplication across documents using a suffix array (based on Lee et al., 2022).

Texts are processed as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs
in a document with a smaller id. Matches never cross document boundaries, may overlap, and are computed on the original
input. A minimizer prefilter discards text that cannot be duplicated; the remaining suffixes are sorted by prefix
doubling, which compares actual bytes, so hash collisions cannot affect the result.

Null text is treated as empty. Repeats within a document, or across rows with the same id, do not count as duplicates,
so duplicate rows get the same result. Rows with a null id are excluded from matching and keep their text. Texts are
never truncated, other columns pass through unchanged, and empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    sort_array,
    struct,
)

from deedflow.llm import documents, minimizers, suffix_ranks, text_blocks
from deedflow.llm.batches import (
    to_binary_array,
    merge_intervals,
    flatten,
    lists,
    lengths_to_offsets,
    make_row_udf,
    prepare_workers,
)
from deedflow.sources.scratch import Relay

MIN_BYTES = 50
BLOCK_BYTES = 2**20

# Minimizers are sparse, so the minimizer scan can use larger blocks.
_TEXT_BLOCK_FACTOR = 4

_SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(document, spans)`` per document with duplicate bytes, as sorted, merged ``(start, stop)`` ranges.

    Each task sorts about ``block_bytes`` positions at a time, which bounds memory use without affecting the result.
    """
    if not 0 < 2 * min_bytes <= block_bytes <= suffix_ranks.MAX_BLOCK_BYTES:
        raise ValueError(
            f"need 0 < 2 * min_bytes <= block_bytes <= {suffix_ranks.MAX_BLOCK_BYTES}"
        )
    texts = docs.select(
        documents.document_key(), lit(0).cast("bigint").alias("start"), documents.utf8()
    )
    texts = texts.where(
        col("document.doc_id").isNotNull() & (length("text") >= min_bytes)
    )

    relay = Relay(text_blocks.PARQUET_OPTIONS)
    segments = minimizers.find_candidate_segments(
        texts, min_bytes, _TEXT_BLOCK_FACTOR * block_bytes, relay
    )
    sort_keys = ["likeness", "document", "start"]
    clustered_segments = (
        segments.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("likeness")
    )
    duplicates = suffix_ranks.find_later_occurrences(
        clustered_segments, min_bytes, block_bytes, relay
    )

    spans = duplicates.groupBy("document").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans")
    )
    return spans.withColumn("spans", arrow_udf(_merge_spans, _SPANS_SCHEMA)("spans"))


def apply_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``(row, spans, kept)`` per row: the removed spans and the remaining bytes, which may split a character."""
    prepare_workers(docs.sparkSession)
    joined = documents.pack(docs).join(spans.hint("shuffle_hash"), "document", "left")
    joined = joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))
    remaining_bytes = arrow_udf(_remove_spans, "binary")(
        documents.utf8("row.text"), "spans"
    )
    return joined.select("row", "spans", remaining_bytes.alias("kept"))


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings and any resulting partial characters, preserving all rows and columns."""
    decode_udf = make_row_udf(
        lambda text_bytes: text_bytes.decode(errors="ignore"), "string", pa.string()
    )
    return documents.unpack_rows(
        apply_spans(docs, find_repeated_spans(docs, min_bytes)), decode_udf("kept")
    )


def _flatten_spans(
    spans: pa.ListArray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten spans into start and stop arrays, shifting each span by its row's offset."""
    shifts = np.repeat(row_offsets, spans.value_lengths().to_numpy())
    starts, stops = (bounds.to_numpy() + shifts for bounds in spans.flatten().flatten())
    return starts, stops


def _merge_spans(spans: pa.Array) -> pa.Array:
    row_offsets = np.arange(len(spans) + 1) << 32
    starts, stops = merge_intervals(*_flatten_spans(spans, row_offsets[:-1]))
    merged = pa.StructArray.from_arrays(
        [starts % 2**32, stops % 2**32], ["start", "stop"]
    )
    return lists(np.searchsorted(starts, row_offsets), merged)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten(texts)
    starts, stops = _flatten_spans(spans, offsets[:-1])
    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    removed_before = lengths_to_offsets(stops - starts)[
        lengths_to_offsets(spans.value_lengths())
    ]
    return to_binary_array(
        offsets - removed_before,
        data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)],
    )
