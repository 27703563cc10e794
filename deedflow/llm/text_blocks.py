"""Pack document segments into blocks so that vectorized code processes a bounded number of bytes at a time."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedflow.llm.batches import Batches, lists, lengths_to_offsets, expand_ranges

DOCUMENT_FIELD = "document struct<doc_id: bigint, text_hash: bigint>"
SEGMENTS_SCHEMA = f"{DOCUMENT_FIELD}, start bigint, text binary"
CONTENTS_FIELD = (
    f"contents array<struct<{DOCUMENT_FIELD}, start bigint, length bigint>>"
)

# Write options for multi-megabyte rows: by default, Parquet buffers 100 rows before checking their size.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 * 2**20),
}


@dataclass(frozen=True)
class Contents:
    """Source locations of a block's segments, and their ``offsets`` in the block. A separator byte follows each."""

    document: pa.StructArray
    start: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch) -> "Contents":
        document, start, length = block["contents"].flatten().flatten()
        return cls(
            document, start.to_numpy(), lengths_to_offsets(length.to_numpy() + 1)
        )

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the block positions that start a ``width``-byte window contained in a single segment."""
        lengths = np.diff(self.offsets)
        n_windows = np.maximum(lengths - width, 0)
        return np.repeat(
            np.tile([True, False], len(lengths)),
            np.column_stack([n_windows, lengths - n_windows]).ravel(),
        )

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each position. ``positions`` must be in ascending order."""
        return np.repeat(
            self.document.field("doc_id").to_numpy(),
            np.diff(np.searchsorted(positions, self.offsets)),
        )

    def locate(self, positions: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Map each block position to its ``document`` and its byte offset (``start``) within that document."""
        segment_indices = np.searchsorted(self.offsets, positions, "right") - 1
        start = self.start[segment_indices] + positions - self.offsets[segment_indices]
        return {"document": self.document.take(segment_indices), "start": start}


def pack(stretches: Batches, size: int, window: int) -> Batches:
    """Pack segments into ``(contents, text)`` blocks of at most ``size`` bytes, yielding one block per batch.

    Oversized segments are split into overlapping chunks so that every ``window``-byte substring lies within one chunk.
    """
    buffered, free_bytes = [], size
    for batch in stretches:
        chunks = _parts(batch, size - 1, window)
        offsets = lengths_to_offsets(pc.binary_length(chunks["text"]).to_numpy() + 1)
        start = 0
        while start < len(chunks):
            stop = (
                int(np.searchsorted(offsets, offsets[start] + free_bytes, "right")) - 1
            )
            buffered.append(chunks.slice(start, stop - start))
            free_bytes = free_bytes - (offsets[stop] - offsets[start])
            start = stop
            if start < len(chunks):
                yield from _build_block(buffered)
                buffered, free_bytes = [], size
    yield from _build_block(buffered)


def _parts(batch: pa.RecordBatch, max_bytes: int, window: int) -> pa.RecordBatch:
    lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    stride = max_bytes - window + 1
    if lengths.max(initial=0) <= max_bytes:
        return pa.record_batch(
            {name: batch[name] for name in ("document", "start", "text")}
        )
    rows, chunk_indices = expand_ranges(
        np.zeros_like(lengths), np.maximum(lengths - window, 0) // stride + 1
    )
    offsets = chunk_indices * stride
    texts = [
        batch["text"][row].as_buffer()[offset : offset + max_bytes].to_pybytes()
        for row, offset in zip(rows, offsets.tolist())
    ]
    start = batch["start"].to_numpy()[rows] + offsets
    return pa.record_batch(
        {"document": batch["document"].take(rows), "start": start, "text": texts}
    )


def _build_block(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches:
        chunks = pa.concat_batches(batches)
        fields = [
            chunks["document"],
            chunks["start"],
            pc.binary_length(chunks["text"]).cast(pa.int64()),
        ]
        contents = pa.StructArray.from_arrays(fields, ["document", "start", "length"])
        text = b"\0".join([*chunks["text"].to_pylist(), b""])
        yield pa.record_batch(
            {"contents": lists(np.array([0, len(chunks)]), contents), "text": [text]}
        )


def get_block_text(block: pa.RecordBatch) -> bytes:
    return block["text"][0].as_py()


def uint64_windows(text: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded past the end of the text."""
    return np.ndarray(len(text), f"{byte_order}u8", text + bytes(7), strides=1)
