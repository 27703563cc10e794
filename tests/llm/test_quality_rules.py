import random
import re
from collections import Counter

from deedflow.llm import jobs, jobs_sql, quality_rules
from deedflow.llm.quality_rules import QualityThresholds
from tests.llm.corpus import (
    assert_matches_sql,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)
from tests.support import final_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text: str) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *metrics, len(words) < 10 or 100 * n_repeat_words > 20 * len(words)


def test_job_matches_reference_sql_and_keeps_most_documents(spark, extract):
    results = jobs.check_quality_rules(spark, extract)
    assert_matches_sql(results, extract, "documents", jobs_sql.QUALITY_VERDICTS)
    outcome_counts = row_multiset(results, "base_failed", "kept")
    assert (
        not outcome_counts[True, True]
        and outcome_counts[False, True] > 30 * outcome_counts[False, False]
    )


def test_metrics_match_brute_force_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "#é\r\n", "\n", " "]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    rows += [
        (200 + n, f"{make_prose(0, 5)} {make_prose(1, n)} {make_prose(0, 5)}")
        for n in (39, 40)
    ] + [(300, "a " * 6)]
    results = quality_rules.assess_quality(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    expected = Counter(
        (doc_id, *brute_force_metrics(text or "")) for doc_id, text, *_ in rows
    )
    assert row_multiset(results, "document.doc_id", *METRIC_COLUMNS) == expected


def test_boilerplate_is_counted_per_host_and_removed(spark, large_tables):
    def make_boilerplate(doc_id: int) -> str:
        return f"{'PAGE' if doc_id % 2 else 'page '} {doc_id} of this site was brought to you by its own friendly team"

    def make_page(doc_id: int, host: str | None, n_words: int = 20) -> tuple:
        return (
            doc_id,
            f"{make_boilerplate(doc_id)}\n{make_prose(doc_id, n_words)}\n\nend {make_prose(-doc_id, 3)}",
            "en",
            host,
        )

    above_threshold = [make_page(n, None) for n in range(1, 5)] + [
        make_page(5, None, 10),
        make_page(6, None, 9),
    ]
    at_count_threshold = [make_page(n, "five") for n in (11, 12, 13, 14, 15, 15, 15)]
    at_share_threshold = [make_page(n, "large") for n in range(21, 27)] + [
        (n, make_prose(n, 20), "en", "large") for n in range(30, 36)
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark, above_threshold + at_count_threshold + at_share_threshold
        )
    )
    filtered = quality_rules.apply_rules(
        docs, limits=QualityThresholds(max_line_share=0.5)
    )
    assert filtered.columns == docs.columns
    cleaned = [(n, text.partition("\n")[2]) for n, text, *_ in above_threshold[:-1]]
    assert row_multiset(filtered, "doc_id", "text") == Counter(
        cleaned + [row[:2] for row in at_count_threshold + at_share_threshold]
    )


def test_keeps_edge_case_rows_with_enough_words(spark):
    docs = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    assert row_multiset(quality_rules.apply_rules(docs)) == row_multiset(
        docs.where("n_chars > 100")
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark):
    metrics = quality_rules._compute_metrics(
        make_documents_df(spark, [(1, "a")]), "source"
    )
    assert not re.search("Python|Arrow|Exchange", final_plan(metrics))


def test_empty_input(spark):
    assert quality_rules.apply_rules(make_documents_df(spark, [])).collect() == []
