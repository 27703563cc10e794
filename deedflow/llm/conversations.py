"""Shared helpers for conversations, represented as ``(conv_id, turn, role, text)`` rows ordered by turn."""

import hashlib
from collections.abc import Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    sha2,
    size,
    struct,
    when,
)

from deedflow.llm import documents
from deedflow.llm.batches import Batches, map_batches


def select_turns(conversations: DataFrame) -> DataFrame:
    """Select the four conversation columns, treating a null role or text as empty. Drop rows with a null ``conv_id``."""
    key_columns = (col(name).cast("bigint").alias(name) for name in ("conv_id", "turn"))
    text_columns = (documents.text(name).alias(name) for name in ("role", "text"))
    return conversations.select(*key_columns, *text_columns).where(
        col("conv_id").isNotNull()
    )


def turn_order() -> list[Column]:
    """Return sort keys that order by turn, nulls first."""
    return [col("turn").isNotNull().cast("int"), coalesce("turn", lit(0))]


def joined_sha256(
    blocks: DataFrame, keys: Sequence[str], texts: Column, separator: str
) -> DataFrame:
    """Return each group's keys and the ``sha256`` of its ``texts`` joined by ``separator``, given ``SlicedWindow`` blocks.

    SHA-256 must be computed sequentially, so a group that spans several blocks is hashed incrementally in block order.
    """
    block_text = when(size(texts) > 0, array_join(texts, separator))
    parts = blocks.select(*keys, "block", "whole", block_text.alias("part"))
    single_block_digests = parts.where("whole").select(
        *keys, sha2(documents.text("part"), 256).alias("sha256")
    )
    split_blocks = parts.where("NOT whole").select(
        struct(*keys).alias("group"), "block", col("part").cast("binary")
    )
    sorted_blocks = split_blocks.repartition("group").sortWithinPartitions(
        "group", "block"
    )
    schema = f"{sorted_blocks.select('group').schema.toDDL()}, sha256 string"
    multi_block_digests = map_batches(
        sorted_blocks, partial(_stream_digests, separator=separator.encode()), schema
    )
    return single_block_digests.union(multi_block_digests.select("group.*", "sha256"))


def _stream_digests(batches: Batches, separator: bytes) -> Batches:
    rows = (row for batch in batches for row in zip(batch["group"], batch["part"]))
    for group, parts in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for i, part in enumerate(part for _, part in parts if part.is_valid):
            digest.update(separator if i else b"")
            digest.update(part.as_buffer())
        yield pa.record_batch(
            {
                "group": pa.array([group.as_py()], group.type),
                "sha256": [digest.hexdigest()],
            }
        )
