"""Parallel reader for CSV records whose quoted fields may contain line breaks.

A database exports a table as one huge file. Spark splits it on line boundaries, but a task can't tell whether its
first line starts a record or continues a quoted field. The first pass therefore computes each split's quote state
transition, and a prefix scan derives each split's initial state. The second pass concatenates each record's lines in
the task that reads them. Only records that span a split or batch boundary are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    last,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from deedflow.scaling.running import SlicedWindow, running, total
from deedflow.session import ship_library
from deedflow.sources.csv_format import ends_within_quotes
from deedflow.sources.files import literal_glob
from deedflow.sources.scratch import materialize

# An unterminated quote would consume the rest of its file, so records above this size are emitted in chunks.
MAX_RECORD_BYTES = 64 * 2**20

_SPLIT = ["file", "split"]
_PIECES = (
    "file string, split bigint, line bigint, text binary, begins boolean, ends boolean"
)


@dataclass(frozen=True)
class Records:
    """``rows`` are ``(file, text, whole)`` without line endings, headers included; ``headers`` maps header to files."""

    rows: DataFrame
    headers: dict[str, list[str]]


def read_records(spark: SparkSession, path: str) -> Records:
    """Read the raw records of a CSV file or a directory of CSV files. Both LF and CRLF line endings are
    supported."""
    text = col("value")
    lines = spark.read.text(literal_glob(path), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        ends_within_quotes(text, starts_within=False).alias("opens"),
        ends_within_quotes(text, starts_within=True).alias("stays"),
    )
    # With one row per split, the data collected or broadcast here is smaller than Spark's own file listing.
    splits = materialize(_scan_split_quote_states(lines))
    headers = defaultdict(list)
    for file, header in (
        splits.where("split = 0")
        .select("file", _strip_line_ending(col("first_line")))
        .collect()
    ):
        headers[header].append(file)

    records = lines.withColumn("whole", lit(True))
    if not splits.where("any_opens").isEmpty():
        mid_quote_splits = broadcast(
            splits.where("starts_within").select(*_SPLIT, "starts_within")
        )
        records = _assemble_records(
            lines.join(mid_quote_splits, _SPLIT, "left").fillna(
                {"starts_within": False}
            )
        )
    return Records(
        records.select("file", _strip_line_ending(col("text")).alias("text"), "whole"),
        dict(headers),
    )


def _strip_line_ending(text: Column) -> Column:
    raw = text.cast("binary")
    return when(
        text.endswith("\r"), substring(raw, 1, length(raw) - 1).cast("string")
    ).otherwise(text)


def _scan_split_quote_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state. A line preserves the state, toggles it, or resets it to a fixed value,
    so the state at any point is the value of the last reset, inverted once for each subsequent toggle.
    """
    opens, stays_open = col("opens"), col("stays")
    splits = lines.groupBy(_SPLIT).agg(
        F.max(when(opens == stays_open, struct("line", "opens"))).alias("settled"),
        collect_list(when(opens & ~stays_open, col("line"))).alias("flips"),
        bool_or(opens).alias("any_opens"),
        min_by(when(col("split") == 0, col("text")), "line").alias("first_line"),
    )
    preceding = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggle_count = size(
        F.filter("flips", lambda line: line > coalesce("settled.line", lit(-1)))
    )
    splits = splits.withColumn(
        "flips_before", coalesce(F.sum(toggle_count).over(preceding), lit(0))
    )
    last_reset = last(
        col("settled.opens").cast("int") - col("flips_before"), ignorenulls=True
    ).over(preceding)
    starts_within = (coalesce(last_reset, lit(0)) + col("flips_before")) % 2 == 1
    return splits.select(
        *_SPLIT, "any_opens", "first_line", starts_within.alias("starts_within")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    ship_library(lines.sparkSession)
    segments = materialize(
        lines.withColumn("text", col("text").cast("binary")).mapInArrow(
            _join_lines, _PIECES
        )
    )
    complete = segments.where("begins AND ends").select(
        "file", col("text").cast("string"), lit(True).alias("whole")
    )

    order_by = ["split", "line"]
    record_id = total(col("begins").cast("int"))
    parts = materialize(
        running(
            materialize(segments.where("NOT (begins AND ends)")),
            ["file"],
            order_by,
            record=record_id,
        )
    )
    parts = SlicedWindow(parts, ["file", "record"], order_by).running(
        parts, before=total(length("text") + 1).before()
    )
    chunk_id = floor(coalesce("before", lit(0)) / MAX_RECORD_BYTES)
    sorted_texts = sort_array(
        collect_list(struct(*order_by, col("text").cast("string").alias("text")))
    )["text"]
    reassembled = parts.groupBy("file", "record", chunk_id).agg(
        array_join(sorted_texts, "\n").alias("text"),
        (bool_or("begins") & bool_or("ends")).alias("whole"),
    )
    return complete.unionByName(reassembled.select("file", "text", "whole"))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a record's consecutive lines into segments, flagging whether each ``begins`` and ``ends`` it."""
    prev_split, prev_state = None, False
    for batch in batches:
        file = batch["file"]
        split = batch["split"].to_numpy()
        opens, stays_open, start_state = (
            np.array(batch[name]) for name in ("opens", "stays", "starts_within")
        )
        is_boundary = np.append(
            True,
            (split[1:] != split[:-1])
            | np.array(pc.not_equal(file[1:], file[:-1]), bool),
        )
        if (file[0], split[0]) == prev_split:
            start_state[0] = prev_state

        is_reset = is_boundary | (opens == stays_open)
        toggles = np.cumsum(opens & ~is_reset)
        last_reset = np.flatnonzero(is_reset)[np.cumsum(is_reset) - 1]
        end_state = np.where(start_state, stays_open, opens)[last_reset] ^ (
            (toggles - toggles[last_reset]) % 2 == 1
        )
        start_state = np.where(is_boundary, start_state, np.roll(end_state, 1))
        prev_split = (file[-1], split[-1])
        prev_state = end_state[-1]

        offsets = np.append(np.flatnonzero(is_boundary | ~start_state), len(batch))
        text = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch["text"]),
            b"\n",
        )
        start_positions = {
            name: batch[name].take(offsets[:-1]) for name in (*_SPLIT, "line")
        }
        flags = {
            "begins": ~start_state[offsets[:-1]],
            "ends": ~end_state[offsets[1:] - 1],
        }
        yield pa.record_batch(start_positions | {"text": text} | flags)
