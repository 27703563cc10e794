"""Line-level deduplication: remove lines shared by many documents from all but one of them.

Only line hashes are sorted. They are range-partitioned by key and document to avoid skew, so a key that covers a third
of the corpus is spread over a third of the tasks. Each task streams its partition and keeps the first document per key.
The result is one compressed keep bitmap per document, which can be stored and applied to the texts later.

Null or empty text is treated as one empty line. Rows with the same id and text count as one document, and each receives
its result. Ties on id are broken by text hash, and a null id sorts lowest. Texts are never truncated, other columns
are preserved, and empty input produces empty output.
"""

import zlib
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from deedflow.llm import documents
from deedflow.llm.batches import (
    Batches,
    flatten,
    map_batches,
    make_row_udf,
    run_start_mask,
)
from deedflow.sources.scratch import materialize


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``(document, n_lines, n_dropped, keep)`` for each distinct document.

    ``keep`` is a zlib-compressed bitmap with one bit per line. A line's deduplication key is the line with surrounding
    ASCII whitespace stripped and A-Z lowercased. A key of at least ``min_length`` code points that occurs in at least
    ``min_documents`` documents is kept only in the document with the largest id.
    """
    line_keys_udf = make_row_udf(
        partial(_line_keys, min_length=min_length),
        "array<binary>",
        pa.list_(pa.binary()),
    )
    hashed = docs.select(
        documents.document_key(), line_keys_udf(documents.utf8()).alias("keys")
    )
    hashed = materialize(
        hashed.dropDuplicates(["document"]).withColumn(
            "serial", monotonically_increasing_id()
        )
    )

    lines = hashed.select(
        "document", "serial", posexplode("keys").alias("position", "key")
    )
    dropped = _find_lines_to_drop(lines.where(col("key").isNotNull()), min_documents)
    dropped = dropped.groupBy("serial").agg(collect_list("position").alias("dropped"))
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    return hashed.join(dropped, "serial", "left").select(
        "document",
        size("keys").cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
        make_row_udf(encode_bitmap, "binary", pa.binary())(
            size("keys"), dropped_positions
        ).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``(row, n_lines, n_dropped, keep, kept_text)`` for each row of ``docs`` with a match in ``bitmaps``."""
    joined = documents.pack(docs).join(bitmaps.hint("shuffle_hash"), "document")
    has_dropped_lines = col("n_dropped") > 0
    filtered_text = make_row_udf(_filter_lines, "binary", pa.binary())(
        when(has_dropped_lines, documents.utf8("row.text")), "keep"
    )
    kept_text = coalesce(filtered_text.cast("string"), documents.text("row.text"))
    return joined.select(
        "row", "n_lines", "n_dropped", "keep", kept_text.alias("kept_text")
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps``, preserving all rows and columns of ``docs``."""
    return documents.unpack_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents)),
        col("kept_text"),
    )


def encode_bitmap(n_lines: int, dropped: list[int]) -> bytes:
    keep_mask = np.ones(n_lines, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask).tobytes())


def decode_bitmap(n_lines: int, bitmap: bytes) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines
    ).astype(bool)


def _line_keys(text: bytes, min_length: int) -> list[bytes | None]:
    """Return a 128-bit hash of each line's key, or None for keys shorter than ``min_length``."""
    keys = map(bytes.strip, text.lower().split(b"\n"))
    return [
        (
            xxhash.xxh3_128_digest(key)
            if len(key.decode(errors="replace")) >= min_length
            else None
        )
        for key in keys
    ]


def _filter_lines(text: bytes | None, bitmap: bytes) -> bytes | None:
    if text is None:
        return None
    lines = text.split(b"\n")
    return b"\n".join(compress(lines, decode_bitmap(len(lines), bitmap)))


def _find_lines_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return ``(serial, position)`` for each line to drop."""
    sort_keys = ["key", desc("document")]
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "position"
    )
    schema = f"{lines.schema.toDDL()}, undecided boolean"
    candidates = materialize(
        map_batches(
            sorted_lines,
            partial(_scan_sorted_range, min_documents=min_documents),
            schema,
        )
    )

    # Each partition leaves at most min_documents documents undecided per key, so these windows are small.
    undecided = candidates.where("undecided").withColumn(
        "rank", dense_rank().over(Window.partitionBy("key").orderBy(desc("document")))
    )
    boundary_duplicates = undecided.withColumn(
        "holders", F.max("rank").over(Window.partitionBy("key"))
    ).where((col("rank") > 1) & (col("holders") >= min_documents))
    return (
        candidates.where(~col("undecided"))
        .select("serial", "position")
        .union(boundary_duplicates.select("serial", "position"))
    )


def _scan_sorted_range(batches: Batches, min_documents: int) -> Batches:
    """Yield the lines to drop from one sorted range partition, plus those that cannot be resolved locally.

    The first and last keys may span adjacent partitions, so their first ``min_documents`` documents are marked
    undecided. Later documents drop the line regardless of other partitions. Only the current key's leading documents
    are buffered between batches.
    """
    buffered_rows = first_key = None
    for batch in batches:
        rows = (
            batch
            if buffered_rows is None
            else pa.concat_batches([buffered_rows, batch])
        )
        keys = flatten(rows["key"])[0].view("V16")
        first_key = keys[0].copy() if first_key is None else first_key
        is_new_key = run_start_mask(keys)
        run_ids = np.cumsum(is_new_key) - 1
        doc_ordinals = np.cumsum(is_new_key | run_start_mask(rows["serial"].to_numpy()))
        doc_ranks = doc_ordinals - doc_ordinals[is_new_key][run_ids]
        doc_counts = (
            np.maximum.reduceat(doc_ranks, np.flatnonzero(is_new_key))[run_ids] + 1
        )

        is_leading = doc_ranks < min_documents
        is_pending = is_leading & (run_ids == run_ids[-1])
        is_undecided = is_leading & (keys == first_key)
        should_drop = (doc_ranks > 0) & (doc_counts >= min_documents)
        buffered_rows = rows.filter(is_pending)
        yield rows.append_column("undecided", pa.array(is_undecided)).filter(
            (is_undecided | should_drop) & ~is_pending
        )
    if buffered_rows is not None:
        yield buffered_rows.append_column(
            "undecided", pa.repeat(True, len(buffered_rows))
        )
