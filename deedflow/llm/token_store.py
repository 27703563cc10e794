"""Random-access Parquet storage for a tokenized corpus, sorted by ``doc_id`` by default.

A store is a directory with two tables. ``tokens`` has one row per document, with its token ids in an array column. Row
group and page sizes are configurable, and every column has a page index, so a filter on ``doc_id`` or position reads
only the pages it needs, and a query that omits ``ids`` reads no token data. ``shards`` has one row per file, with its
start offset in the global token stream. It is written last and serves as the completion marker.

Null text is treated as empty and stored as just the end-of-sequence (EOS) token. Rows are not deduplicated; rows with
the same id are ordered by text hash, and null ids sort first. Texts are never truncated, other columns are stored only
on request, and empty input produces an empty store.
"""

import os
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from deedflow.llm import documents
from deedflow.llm.batches import (
    Batches,
    iter_chunks,
    lists,
    map_batches,
    make_row_udf,
    prepare_workers,
)
from deedflow.llm.tokenization import Vocabulary
from deedflow.scaling import running
from deedflow.sources.files import literal_glob

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

_CHUNK_BYTES = 3 * 2**19


@dataclass(frozen=True)
class Layout:
    """Parquet layout for token ids. Dictionary encoding works best; delta pages decode without a dictionary."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**18
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str | int]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


class StoredTokenCounter:
    """Counts tokens and truncates texts using the store's tokenization, including the EOS token."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer: str | None = None,
        specials_as_text: bool = False,
    ) -> None:
        prepare_workers(spark)
        self._vocabulary = _broadcast_vocabulary(spark, tokenizer, specials_as_text)

    def count(self, text: Column) -> Column:
        """Return the token count. Empty text counts as zero so that it consumes no token budget."""
        vocabulary = self._vocabulary

        def count_tokens(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            counts = np.concatenate(
                [
                    np.diff(vocabulary.value.encoder.encode(chunk["text"])[1])
                    for chunk in chunks
                ]
            )
            return pa.array(counts + (counts > 0))

        return arrow_udf(count_tokens, "bigint")(text.cast("binary"))

    def prefix(self, text: Column, max_tokens: Column) -> Column:
        """Truncate text to ``max_tokens`` tokens, or slightly fewer to avoid splitting a character."""
        vocabulary = self._vocabulary

        def truncate(text_bytes: bytes | None, limit: int | None) -> str | None:
            return (
                None
                if text_bytes is None
                else vocabulary.value.encoder.prefix(
                    text_bytes.decode(errors="replace"), limit - 1
                )
            )

        return make_row_udf(truncate, "string", pa.string())(
            text.cast("binary"), max_tokens
        )


def _broadcast_vocabulary(
    spark: SparkSession, tokenizer: str | None, specials_as_text: bool
) -> Broadcast:
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(
        Vocabulary(path.read_text(encoding="utf-8"), specials_as_text)
    )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    metadata: Sequence[str] = (),
    layout: Layout = Layout(),
    specials_as_text: bool = False,
    order: Sequence[Column] = (),
) -> None:
    """Tokenize each text, append ``end_id``, and write a new store. ``metadata`` columns are stored in one struct.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``; only the
    driver needs access to it. With ``specials_as_text``, special token strings in the input are encoded as ordinary
    text. Rows are sorted by the keys in ``order``, then by ``doc_id``.
    """
    spark = docs.sparkSession
    vocabulary = _broadcast_vocabulary(spark, tokenizer, specials_as_text)

    metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
    order_cols = {f"key_{index}": key for index, key in enumerate(order)}
    sort_keys = [*order_cols, "doc_id", xxhash64("text")]
    texts = docs.select(
        *(order_cols[name].alias(name) for name in order_cols),
        documents.doc_id(),
        *metadata_cols,
        documents.utf8(),
    )
    texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    texts = texts.drop(*order_cols).withColumn("shard", spark_partition_id())
    encode = partial(_encode_shard, vocabulary=vocabulary, end_id=end_id)
    schema = f"{texts.drop('text').schema.toDDL()}, offset bigint, n_tokens bigint, ids array<int>"
    map_batches(texts, encode, schema).write.options(**layout.options()).parquet(
        f"{folder}/tokens"
    )

    shards = (
        _read_table(spark, folder, "tokens")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shards = running.running(
        shards, [], ["shard"], shard_end=running.total(col("shard_tokens"))
    )
    shard_start = (col("shard_end") - col("shard_tokens")).alias("shard_start")
    shards.select("shard", shard_start, "shard_end").hint("rebalance").write.parquet(
        f"{folder}/shards"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` and any ``metadata``. ``start`` is the document's global token offset."""
    return _with_global_offsets(
        _read_table(spark, folder, "tokens"), _read_table(spark, folder, "shards")
    )


def read_span(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the range ``[start, stop)`` of the token stream, with the same schema as ``read_tokens``.

    Overlapping documents are located without reading ``ids``, and then only their pages are decoded.
    """
    tokens = _read_table(spark, folder, "tokens")
    shards = _read_table(spark, folder, "shards")
    overlapping_shards = shards.where(
        (col("shard_end") > start) & (col("shard_start") < stop)
    )
    tokens = tokens.where(
        col("shard").between(
            *overlapping_shards.agg(F.min("shard"), F.max("shard")).first()
        )
    )

    global_offset = col("shard_start") + col("offset")
    row_key = struct("shard", "offset")
    overlapping_docs = tokens.join(shards, "shard").where(
        (global_offset + col("n_tokens") > start) & (global_offset < stop)
    )
    first, last = overlapping_docs.agg(F.min(row_key), F.max(row_key)).first()
    if first is None or start >= stop:
        return _with_global_offsets(tokens.limit(0), shards)
    within_lower_bound = (col("shard") > first.shard) | (col("offset") >= first.offset)
    within_upper_bound = (col("shard") < last.shard) | (col("offset") <= last.offset)

    begin = greatest("start", lit(start))
    end = least(col("start") + col("n_tokens"), lit(stop))
    ids = F.slice(
        "ids", (begin - col("start") + 1).cast("int"), (end - begin).cast("int")
    )
    untrimmed_docs = _with_global_offsets(
        tokens.where(within_lower_bound & within_upper_bound), shards
    )
    return untrimmed_docs.withColumns(
        {"start": begin, "n_tokens": end - begin, "ids": ids}
    )


def compute_checksums(tokens: DataFrame) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)``, computing the CRC-32 over the ids as little-endian uint32."""
    prepare_workers(tokens.sparkSession)
    return tokens.select(
        "doc_id", "start", "n_tokens", _crc32(col("ids")).alias("ids_crc32")
    )


def _crc32(ids: Column) -> Column:
    def checksum_batch(batch: pa.Array) -> pa.Array:
        values = batch.values.to_numpy().astype("<i4", copy=False)
        offsets = batch.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[begin:end]) for begin, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return arrow_udf(checksum_batch, "bigint")(ids)


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_glob(f"{folder}/{name}"))


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    # The broadcast is bounded: one small row per shuffle partition, and at most 2**24 partitions.
    joined = tokens.join(broadcast(shards), "shard").withColumn(
        "start", col("shard_start") + col("offset")
    )
    return joined.select(
        "doc_id", "start", "n_tokens", "ids", *({"metadata"} & set(tokens.columns))
    )


def _encode_shard(batches: Batches, vocabulary: Broadcast, end_id: int) -> Batches:
    chunk_offset = 0
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        ids, offsets = vocabulary.value.encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        rows = chunk.drop_columns("text").append_column(
            "offset", pa.array(chunk_offset + offsets[:-1])
        )
        yield rows.append_column("n_tokens", pa.array(np.diff(offsets))).append_column(
            "ids", lists(offsets, ids)
        )
        chunk_offset += len(ids)
