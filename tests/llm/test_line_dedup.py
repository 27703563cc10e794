import random
from collections import Counter, defaultdict

import pytest

from deedflow.llm import jobs, jobs_sql, line_dedup
from tests.llm.corpus import (
    SMALL_PARTITIONS_CONF,
    assert_matches_sql,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)
from tests.support import settings

SHARED_LINE = "All rights reserved by the people who wrote this page"


def brute_force_line_dedup(
    rows: list[tuple], min_length: int = 40, min_documents: int = 5
) -> Counter:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    return Counter(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text, *_ in rows
    )


def test_job_matches_reference_sql(spark, extract):
    assert_matches_sql(
        jobs.deduplicate_lines(spark, extract),
        extract,
        "documents",
        jobs_sql.KEPT_LINE_DIGESTS,
    )


@pytest.mark.parametrize("min_documents", [1, 5])
def test_deduplicates_keys_spanning_range_partitions_and_batches(spark, min_documents):
    rng = random.Random(min_documents)
    line_pool = (
        [make_prose(n, 14) for n in range(40)]
        + [SHARED_LINE, f" {SHARED_LINE.upper()}\r"] * 10
        + ["", "short"]
    )
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9)))) for n in range(60)
    ]
    with settings(spark, SMALL_PARTITIONS_CONF):
        actual = row_multiset(
            line_dedup.drop_repeated_lines(
                make_documents_df(spark, rows), 40, min_documents
            ),
            "doc_id",
            "text",
        )
    assert actual == brute_force_line_dedup(rows, 40, min_documents)


def test_length_counts_code_points_and_case_folding_is_ascii_only(spark):
    lines = ["é" * 39, "😀" * 40, "x" * 40 + " "]
    rows = [
        (n, "\n".join([*lines, "é" * 40 if n else "É" * 40, lines[1]]))
        for n in range(5)
    ]
    bitmaps = line_dedup.build_keep_bitmaps(make_documents_df(spark, rows)).collect()
    keep_masks = {
        row.document.doc_id: line_dedup.decode_bitmap(row.n_lines, row.keep).tolist()
        for row in bitmaps
    }
    assert keep_masks == dict.fromkeys(range(4), [True, False, False, True, False]) | {
        4: [True] * 5
    }


def test_preserves_columns_of_edge_case_rows(spark):
    rows = (
        edge_case_rows()
        + [(n, f"{SHARED_LINE}\n{n}") for n in range(5)]
        + [(0, f"{SHARED_LINE}\n0")]
    )
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduped = line_dedup.drop_repeated_lines(docs)
    assert deduped.columns == docs.columns
    expected = brute_force_line_dedup(rows).elements()
    assert row_multiset(deduped, "doc_id", "text", "n_chars", "keep") == Counter(
        (doc_id, text, None if text is None else len(text), "keep")
        for doc_id, text in expected
    )


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    other_line = SHARED_LINE[::-1]
    rows = [(7, SHARED_LINE)] * 6 + [
        (doc_id, other_line) for doc_id in (None, -3, -2, -1, 0)
    ]
    deduped = line_dedup.drop_repeated_lines(make_documents_df(spark, rows)).where(
        "text <> ''"
    )
    assert row_multiset(deduped, "doc_id") == {(7,): 6, (0,): 1}


def test_empty_input(spark):
    assert line_dedup.drop_repeated_lines(make_documents_df(spark, [])).collect() == []
