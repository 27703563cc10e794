import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from deedflow.llm import decontamination, documents, jobs, passages
from deedflow.llm.decontamination import MatchConfig
from deedflow.llm.hamming_index import HammingIndex
from deedflow.llm.passages import Words
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)

ITEMS = {
    length: make_prose(("item", length), length) for length in (5, 14, 37, 59, 60, 333)
}


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 6, 11, 12, 13])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 50, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 15, replace=False))
        for n in range(3_000)
    ]
    probes = np.resize(indexed, 3_000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert HammingIndex(indexed, radius).search(probes) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("radius", [2, 5, 12, 13, 14])
def test_hamming_index_handles_any_bit_flip_distribution_across_blocks(radius):
    distributions = [
        counts
        for counts in product(range(radius + 1), repeat=4)
        if sum(counts) == radius
    ]
    probes = [
        sum(2**bits - 1 << 16 * block for block, bits in enumerate(counts))
        for counts in distributions
    ]
    assert len(
        HammingIndex(np.zeros(1, np.uint64), radius).search(np.array(probes, np.uint64))
    ) == len(probes)


@pytest.mark.parametrize("lengths", [[1, 4, 255], [300, 9_999]])
def test_window_fingerprint_is_bitwise_majority_of_hashes(lengths):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, 5_000, np.uint64
    ) | np.uint64(0xFF00)
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(
        int
    )
    for length, actual in passages.window_fingerprints(hashes, lengths, 4_800).items():
        votes = [
            bits[start : start + length].sum(axis=0)
            for start in range(min(4_800, 5_001 - length))
        ]
        assert actual.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(2 * vote > length))
            for vote in votes
        ]


def test_tokenization_ignores_case_and_punctuation_and_splits_ideographs():
    words = Words.of(
        [text.encode() for text in ("", "“Straße”, ab 12", "!!", "STRASSE ba\n12 漢字")]
    )
    assert words.offsets.tolist() == [0, 0, 3, 3, 8] and words.sizes.tolist() == [
        7,
        2,
        2,
        7,
        2,
        2,
        1,
        1,
    ]
    assert (words.hashes[:3] == words.hashes[3:6]).tolist() == [True, False, True]


def test_job_flags_only_documents_containing_benchmark_items(spark, extract):
    def read_normalized(table_name: str) -> dict[int, str]:
        rows = documents.read_table(spark, extract, table_name).collect()
        return {
            row[0]: f" {' '.join(re.findall(r'\w+', row.text.casefold()))} "
            for row in rows
        }

    items = read_normalized("benchmark").values()
    expected = {
        (doc_id, sum(item in text for item in items))
        for doc_id, text in read_normalized("documents").items()
    }
    assert any(count for _, count in expected)
    assert (
        set(row_multiset(jobs.find_contamination(spark, extract), "doc_id", "n_items"))
        == expected
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_items=4)])
def test_finds_exact_and_fuzzy_matches_at_any_offset(spark, matching):
    words = ITEMS[60].split()
    rows = [
        (1, f"{ITEMS[5]} {make_prose(1, 20)} {ITEMS[14].upper()}"),
        (
            2,
            f"{make_prose(2, 65_520)} {ITEMS[37].replace(' ', ',\n')} {make_prose(2, 9)} {ITEMS[37]}",
        ),
        (3, f"{make_prose(3, 7)} {ITEMS[333]}"),
        (
            4,
            " ".join(
                [
                    make_prose(4, 11),
                    *words[:30],
                    "changed",
                    *words[31:],
                    make_prose(4, 5),
                ]
            ),
        ),
        (5, " ".join(ITEMS[59].split()[:-5])),
        (6, " ".join(words[:30])),
        (7, " ".join(words[30:])),
        (8, " ".join(reversed(words))),
    ]
    matches = decontamination.find_matches(
        make_documents_df(spark, rows).coalesce(1),
        benchmark(spark, ITEMS.items()),
        matching,
    )
    matches = {
        (row.document.doc_id, row.item_id): (row.first_word, row.similarity == 1)
        for row in matches.collect()
    }
    exact_matches = {
        (1, 5): (0, True),
        (1, 14): (25, True),
        (2, 37): (65_520, True),
        (3, 333): (7, True),
    }
    assert matches == exact_matches | {(4, 60): (11, False), (5, 59): (0, False)}


def test_high_recall_for_items_truncated_by_ten_percent(spark):
    items = [(n, make_prose(("cut", n), 50)) for n in range(300)]
    rows = [
        (n, " ".join([make_prose(n, 9), *text.split()[:45], make_prose(-n - 1, 9)]))
        for n, text in items
    ]
    matches = row_multiset(
        decontamination.find_matches(
            make_documents_df(spark, rows), benchmark(spark, items)
        ),
        "document.doc_id",
        "item_id",
    )
    assert all(doc_id == item_id for doc_id, item_id in matches) and len(
        matches
    ) >= 0.97 * len(items)


def test_fingerprint_candidates_must_meet_min_similarity(spark):
    words = ITEMS[333].split()
    edited = " ".join(
        "changed" if n % 40 == 20 else word for n, word in enumerate(words)
    )
    docs = make_documents_df(spark, [(1, edited)])
    items = benchmark(spark, ITEMS.items())
    weights = [len("".join(words[n : n + 5])) for n in range(329)]
    shared_weight = sum(
        weight for n, weight in enumerate(weights) if not 16 <= n % 40 <= 20
    )
    doc_weight = sum(len("".join(edited.split()[n : n + 5])) for n in range(329))
    match = decontamination.find_matches(docs, items, MatchConfig(radius=15)).first()
    assert match.similarity == pytest.approx(
        2 * shared_weight / (sum(weights) + doc_weight)
    )
    assert (
        decontamination.find_matches(
            docs, items, MatchConfig(radius=15, min_similarity=0.95)
        ).collect()
        == []
    )


def test_short_items_match_in_full_and_thai_matches_by_character(spark):
    thai = "ใครเป็นคนเขียนสงครามและสันติภาพ"
    rows = [
        (1, "Who wrote War Peace?"),
        (2, "so who wrote war"),
        (3, "peace, or zebras"),
        (4, f"คำถาม{thai}ครับ"),
    ]
    items = [
        (1, "who wrote war peace"),
        (2, "Zebras!"),
        (3, "zebra"),
        (4, thai),
        (5, "war peace"),
        (6, "zebras"),
    ]
    matches = decontamination.find_matches(
        make_documents_df(spark, rows).coalesce(1), benchmark(spark, items)
    )
    assert set(row_multiset(matches, "document.doc_id", "item_id", "first_word")) == {
        *[(1, 1, 0), (1, 5, 2), (3, 2, 2), (3, 6, 2), (4, 4, 5)]
    }


def test_matches_are_consistent_with_brute_force_window_comparison(spark):
    def get_shingle_weights(words: list[str]) -> Counter:
        shingles = Counter(zip(*(words[shift:] for shift in range(5))))
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in shingles.items()
            }
        )

    def get_max_similarity(text: list[str], item: list[str]) -> float:
        windows = (
            text[max(start, 0) : start + len(item)]
            for start in range(5 - len(item), len(text))
        )
        item_weights = get_shingle_weights(item)
        return max(
            2
            * (weights & item_weights).total()
            / (weights.total() + item_weights.total())
            for weights in map(get_shingle_weights, windows)
        )

    rng = random.Random(0)
    items = [make_prose(("all", n), 12 + 7 * n).split() for n in range(10)]
    texts = []
    for n in range(200):
        words = list(items[n % 10])
        for _ in range(n % 3):
            words[rng.randrange(len(words))] = "changed"
        texts.append(
            make_prose(n, n % 7).split()
            + words[: len(words) - n % 4]
            + make_prose(-n, n % 5).split()
        )
    exact_scores = {
        (n, n % 10): get_max_similarity(text, items[n % 10])
        for n, text in enumerate(texts)
    }
    expected = {pair for pair, similarity in exact_scores.items() if similarity >= 0.8}

    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    matches = row_multiset(
        decontamination.find_matches(docs, benchmark_df),
        "document.doc_id",
        "item_id",
        "similarity",
    )
    assert all(
        0.8 <= similarity <= exact_scores[doc_id, item_id] + 1e-9
        for doc_id, item_id, similarity in matches
    )
    assert 100 < 0.9 * len(expected) <= len(matches) <= len(expected) < len(texts)


def test_fifty_thousand_items_fit_in_one_block(spark):
    items = spark.range(50_000).selectExpr(
        "id AS item_id", "repeat(concat('word', id, ' '), 40) AS text"
    )
    assert [
        len(block)
        for block in decontamination._iter_benchmark_blocks(items, MatchConfig())
    ] == [50_000]


def test_handles_edge_case_documents_and_items(spark):
    contaminated = [
        (None, ITEMS[14]),
        (9005, ITEMS[37]),
        (1, ITEMS[37]),
        (1, ITEMS[37]),
    ]
    docs, clean_docs = (
        with_clashing_columns(make_documents_df(spark, rows))
        for rows in (edge_case_rows() + contaminated, edge_case_rows())
    )
    items = [
        (None, ITEMS[14]),
        (1, ITEMS[37]),
        (1, ITEMS[37]),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    assert row_multiset(
        decontamination.drop_contaminated(
            docs, with_clashing_columns(benchmark(spark, items))
        )
    ) == row_multiset(clean_docs)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontamination.flag_contaminated(
            make_documents_df(spark, []), benchmark(spark, ITEMS.items())
        ).collect()
        == []
    )
    flagged = decontamination.flag_contaminated(
        make_documents_df(spark, [(1, ITEMS[14])]), benchmark(spark, [])
    )
    assert row_multiset(flagged) == {(1, False, 0, None, None): 1}
