import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from deedflow.llm import context_tree, documents, jobs, language_model
from tests.llm.corpus import (
    SMALL_PARTITIONS_CONF,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)
from tests.support import settings


def bit_contexts(text: str | None, depth: int):
    """Yield ``(bit prefix, preceding bytes nearest first, bit)`` for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def log_weighted(events: list[tuple[bytes, int]], depth: int, level: int = 0) -> float:
    """Return the context-tree weighting log probability of ``(context, bit)`` events, using a sequential KT estimator."""
    bit_counts = [0, 0]
    log_kt = 0.0
    children = defaultdict(list)
    for context, bit in events:
        log_kt += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return log_kt
    log_split = sum(
        log_weighted(child_events, depth, level + 1)
        for child_events in children.values()
    )
    return (
        max(log_kt, log_split)
        + math.log1p(math.exp(-abs(log_kt - log_split)))
        - math.log(2)
    )


def unigram_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token
        for doc_id, text, *_ in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    return [
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokenize(text)),
                sum(token in counts for token in tokenize(text)),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokenize(text)
            ),
        )
        for doc_id, text, *_ in rows
    ]


def assert_baseline(scored: list, expected: list[tuple]) -> None:
    def sort_key(row) -> tuple:
        return str(row[0]), row[5]

    for row, expected_row in zip(
        sorted(scored, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert tuple(row[:5]) == expected_row[:5] and row.base_score == pytest.approx(
            expected_row[5], rel=1e-10
        )


@pytest.mark.parametrize(
    ("depth", "broadcast_keys", "subtree_grams"),
    [(2, 10**6, 10**6), (4, 20, 10**6), (7, 0, 10**6), (6, 10**6, 1)],
)
def test_scores_match_reference_context_tree_weighting(
    spark, monkeypatch, depth, broadcast_keys, subtree_grams
):
    monkeypatch.setattr(context_tree, "SUBTREE_GRAMS", subtree_grams)
    rows = [
        (0, "Abra cadabra abra"),
        (1, "cadabra é"),
        (2, ""),
        (3, "abracadabra"),
        (4, "Zébra abra"),
        (5, None),
    ]
    trees = defaultdict(list)
    for bit_prefix, context, bit in (
        event for _, text in rows[:4] for event in bit_contexts(text, depth)
    ):
        trees[bit_prefix].append((context, bit))

    def reference_score(text: str | None) -> float:
        log_probs = (
            log_weighted([*trees[bit_prefix], (context, bit)], depth)
            - log_weighted(trees[bit_prefix], depth)
            for bit_prefix, context, bit in bit_contexts(text, depth)
        )
        return sum(log_probs) / math.log(10)

    with settings(spark, SMALL_PARTITIONS_CONF):
        scored = language_model.score_texts(
            make_documents_df(spark, rows), col("doc_id") >= 4, depth, 1, broadcast_keys
        )
        scored = sorted(scored.collect())
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(text) for _, text in rows]
    )
    assert_baseline(scored, unigram_scores(rows, lambda doc_id: doc_id >= 4))


def test_job_fits_on_training_folds_and_beats_zlib_on_held_out_text(spark, extract):
    rows = documents.read_table(spark, extract, "documents").collect()
    scored = jobs.score_likelihood(spark, extract).collect()
    assert_baseline(
        scored,
        unigram_scores(rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2),
    )
    held_out_scores = {row.doc_id: row.score for row in scored if row.held_out}
    compressed = zlib.compress(
        b"".join(
            row.text.encode().lower() for row in rows if row.doc_id in held_out_scores
        ),
        9,
    )
    assert -sum(held_out_scores.values()) / math.log10(256) < 0.9 * len(compressed)


def test_scores_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, make_prose("like the rest", 50)),
        (2, "qxz jjw vvq " * 20),
    ]
    scored = language_model.score_texts(
        with_clashing_columns(make_documents_df(spark, rows)), col("doc_id").isin(1, 2)
    ).collect()
    assert_baseline(scored, unigram_scores(rows, lambda doc_id: doc_id in (1, 2)))
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert all(-math.inf < row.score < 0 for row in scored)
    assert (
        bits_per_byte[9001] == bits_per_byte[9002]
        and 2 * bits_per_byte[1] < bits_per_byte[2]
    )


def test_empty_training_set_or_empty_input(spark):
    row = language_model.score_texts(
        make_documents_df(spark, [(1, "two words")]), lit(True)
    ).first()
    assert tuple(row[2:6]) == (3, 0, 0, 0) and row.bits_per_byte == pytest.approx(8)
    assert (
        language_model.score_texts(make_documents_df(spark, []), lit(False)).collect()
        == []
    )
