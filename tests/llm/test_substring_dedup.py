"""Test suffix-array deduplication against a brute-force index of all byte windows."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from deedflow.llm import jobs, minimizers, pair_sort, substring_dedup, suffix_ranks
from deedflow.sources.scratch import Relay, materialize, shared_folder
from tests.llm.corpus import (
    SMALL_PARTITIONS_CONF,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)
from tests.support import settings, collect_tuples


def brute_force_substring_dedup(rows, width: int = 50) -> Counter:
    """Return a multiset of the expected ``(doc_id, removed spans, retained bytes)`` for each row."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(entry for entry in texts if entry[0] is not None):
        for start in range(len(text) - width + 1):
            min_doc_id_by_window.setdefault(text[start : start + width], doc_id)
    results = Counter()
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text[start : start + width]] < doc_id
            ):
                duplicate_mask[start : start + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results[
            doc_id,
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            ),
        ] += 1
    return results


def found(docs, *args) -> Counter:
    deduped = substring_dedup.apply_spans(
        docs, substring_dedup.find_repeated_spans(docs, *args)
    )
    return Counter(
        (row.row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped.collect()
    )


def make_overlapping_rows(n_rows: int) -> list[tuple]:
    """Generate texts that share substrings of varying length. A third are near duplicates of the first text."""
    rng = random.Random(n_rows)
    texts = [make_prose("first", 150)]
    for i in range(1, n_rows):
        source = texts[0] if i % 3 == 0 else rng.choice(texts)
        start = rng.randrange(len(source))
        insert_pos = rng.randrange(len(source))
        overlap = (
            f"{source[:insert_pos]}#{source[insert_pos:]}"
            if i % 3 == 0
            else source[start:][: rng.randint(30, 160)]
        )
        texts.append(
            make_prose(i, rng.randint(0, 20))
            + overlap
            + make_prose(-i, rng.randint(0, 20))
        )
    return list(zip(rng.sample(range(-n_rows, n_rows), n_rows), texts))


def test_removes_expected_spans_for_small_example(spark):
    shared = "".join(map(chr, range(65, 115)))
    rows = [
        (3, f"<{shared}>"),
        (1, f"({shared})"),
        (2, f"[{shared[:49]}]"),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    rows += [(6, "z" * 200), (7, shared + shared), (8, "z" * 49)]
    assert {
        doc_id: (spans, retained)
        for doc_id, spans, retained in found(make_documents_df(spark, rows))
        if spans
    } == {
        3: (((1, 51),), b"<>"),
        7: (((0, 100),), b""),
    }


@pytest.mark.parametrize(
    "width, block_bytes", [(50, 2**20), (50, 700), (64, 4_000), (1, 900), (11, 5_000)]
)
def test_matches_brute_force_across_widths_and_block_sizes(spark, width, block_bytes):
    rows = make_overlapping_rows(90) + [
        (500, "ab" * 2_000),
        (501, "ba" * 1_700),
        (502, "\0" * 70),
        (503, "\0" * 69 + "\1"),
    ]
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert found(
            make_documents_df(spark, rows), width, block_bytes
        ) == brute_force_substring_dedup(rows, width)


def test_two_level_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pair_sort, "DIRECT_RANGES", 2)
    rows = make_overlapping_rows(90) + [(500, "ab" * 2_000), (501, "ba" * 1_700)]
    assert found(
        make_documents_df(spark, rows), 50, 700
    ) == brute_force_substring_dedup(rows)


@pytest.mark.parametrize("direct_ranges", [pair_sort.DIRECT_RANGES, 2])
def test_sorting_in_waves_matches_brute_force(spark, monkeypatch, direct_ranges):
    monkeypatch.setattr(pair_sort, "DIRECT_RANGES", direct_ranges)
    monkeypatch.setattr(pair_sort, "WAVE_BYTES", 0)
    rows = make_overlapping_rows(60) + [(500, "ab" * 2_000), (501, "ba" * 1_700)]
    assert found(
        make_documents_df(spark, rows), 26, 2_000
    ) == brute_force_substring_dedup(rows, 26)


def test_waves_split_pairs_evenly_and_delete_their_files(spark):
    def make_pairs(block, *_):
        right = np.arange(block["block"][0].as_py(), 600, 6)
        return pair_sort.Pairs(right // 300, right)

    class RowCountCheckingRelay(Relay):
        def store_parts(self, parts, **kwargs):
            parts = list(parts)
            assert [part.count() for part in parts] == [6 * 10] * 3
            return super().store_parts(parts, **kwargs)

    def count_wave_dirs() -> int:
        return len(list(Path(shared_folder(spark)).glob("*/step-*/wave=*")))

    def to_rank_table(_, rank_results):
        return pa.table({"rank": rank_results.rank})

    relays = (Relay(), RowCountCheckingRelay())
    initial_dir_count = count_wave_dirs()
    observed = []
    blocks = relays[0].store(
        spark.range(6).toDF("block"), wave=pair_sort.block_wave_id()
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pair_sort, "WAVE_BYTES", 0)
        rank_results = pair_sort.rank_in_waves(
            blocks, make_pairs, np.arange(20, 600, 20)[:, None] // [300, 1], relays[1]
        )
        for part in pair_sort.map_with_ranks_in_waves(
            blocks, rank_results, to_rank_table, "rank bigint", relays
        ):
            observed.append(
                (count_wave_dirs() - initial_dir_count, part.distinct().count())
            )
    assert observed == [(6, 200), (4, 200), (2, 200)]


def test_two_level_shuffle_reduces_fragments_per_block(spark, monkeypatch):
    def make_pairs(block):
        left = np.arange(block["block"][0].as_py(), 20_000, 20)
        return pair_sort.Pairs(left, left, left)

    blocks = spark.range(20, numPartitions=2).toDF("block")
    splitters = np.arange(1, 400)[:, None] * [50, 0]
    assert pair_sort.rank_pairs(blocks, make_pairs, splitters).count() == 20 * 400
    monkeypatch.setattr(pair_sort, "DIRECT_RANGES", 2)
    assert pair_sort.rank_pairs(blocks, make_pairs, splitters).count() == 20 * 20


def test_edge_case_rows_match_brute_force(spark):
    rows = edge_case_rows()
    rows += [
        (doc_id, rows[source_index][1])
        for doc_id, source_index in [
            (9100, 3),
            (9101, 4),
            (9101, 4),
            (None, 6),
            (9102, 8),
        ]
    ]
    assert found(
        with_clashing_columns(make_documents_df(spark, rows)), 50, 2**16
    ) == brute_force_substring_dedup(rows)


def test_preserves_columns_and_utf8_character_boundaries(spark):
    shared = make_prose("shared", 30)
    docs = with_clashing_columns(
        make_documents_df(
            spark, [(1, f"{shared}é"), (2, f"own {shared}è rest"), (3, None)]
        )
    )
    deduped = substring_dedup.drop_repeated_passages(docs)
    assert deduped.columns == docs.columns
    assert row_multiset(deduped, "doc_id", "text") == Counter(
        [(1, f"{shared}é"), (2, "own  rest"), (3, None)]
    )


@pytest.mark.parametrize("rows", [[], [(1, make_prose(1, 40)), (2, make_prose(2, 40))]])
def test_empty_input_or_no_duplicates(spark, rows):
    assert found(make_documents_df(spark, rows)) == brute_force_substring_dedup(rows)


def test_prefix_widths_at_most_double_each_round():
    assert suffix_ranks.prefix_widths(50) == [7, 13, 25, 50]
    for depth in range(1, 300):
        widths = suffix_ranks.prefix_widths(depth)
        assert (
            widths[0] <= 7
            and widths[-1] == depth
            and all(b <= 2 * a for a, b in zip(widths, widths[1:]))
        )


@pytest.mark.parametrize("width", [1, 2, 11, 20, 50, 64])
def test_minimizer_depends_only_on_its_window(width):
    text = make_prose("minimizers", 60).encode()
    expected = [
        minimizers.window_minimizers(text[start : start + width], width)[0]
        for start in range(len(text) - width + 1)
    ]
    assert minimizers.window_minimizers(text, width).tolist() == expected


@pytest.mark.parametrize("direct_ranges", [pair_sort.DIRECT_RANGES, 2])
def test_ranks_preserve_pair_ordering(spark, monkeypatch, direct_ranges):
    def make_pairs(block):
        block_id = block["block"][0].as_py()
        left, right = np.unique(
            np.random.default_rng(block_id).integers(0, [3, 40], (50, 2)), axis=0
        ).T
        return pair_sort.Pairs(left, right, np.full(len(left), block_id))

    def to_ranked_pairs_table(block, rank_results):
        return pa.table(make_pairs(block)._asdict() | rank_results._asdict())

    monkeypatch.setattr(pair_sort, "DIRECT_RANGES", direct_ranges)
    blocks = spark.range(6).toDF("block")
    rank_results = materialize(
        pair_sort.rank_pairs(
            blocks, make_pairs, np.array([[0, 9], [1, 5], [1, 6], [1, 30], [7, 0]])
        )
    )
    schema = "left bigint, right bigint, value bigint, rank bigint, shared boolean, least bigint"
    rows = collect_tuples(
        pair_sort.map_with_ranks(blocks, rank_results, to_ranked_pairs_table, schema)
    )
    for a, b in zip(rows, rows[1:]):
        assert a[3] == b[3] if a[:2] == b[:2] else a[3] < b[3]
    for row in rows:
        block_ids = [other[2] for other in rows if other[:2] == row[:2]]
        assert row[4:] == (len(block_ids) > 1, min(block_ids))


def test_job_matches_brute_force(spark, extract):
    rows = collect_tuples(
        spark.read.parquet(f"{extract}/documents.parquet"), "doc_id", "text"
    )
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert collect_tuples(
        jobs.deduplicate_passages(spark, extract).drop("spans")
    ) == sorted(
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, spans, retained in brute_force_substring_dedup(rows)
    )
