import os
import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from tokenizers import Tokenizer

from deedflow.llm import documents, jobs, token_store, tokenization
from deedflow.llm.token_store import Layout
from tests.llm.corpus import (
    SMALL_PARTITIONS_CONF,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)
from tests.support import final_plan, settings

FRAGMENTS = [
    *" \n\t\r\x1c\x85  ᠎　.,!'|<>_1aZéя×漢😀́",
    "'s",
    "'ll",
    "<|endoftext|>",
    " word",
]


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def plain(vocabularies) -> Tokenizer:
    return Tokenizer.from_file(str(vocabularies / token_store.DEFAULT_TOKENIZER))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_export_tokens_matches_per_document_encoding(spark, extract, plain):
    rows = sorted(documents.read_table(spark, extract, "documents").collect())
    ids_per_doc = [[*encode_text(plain, row.text), 2] for row in rows]
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for row, ids, start in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    assert sorted(map(tuple, jobs.export_tokens(spark, extract).collect())) == expected


@pytest.mark.parametrize(
    ("name", "specials_as_text", "kind"),
    [
        ("byte_bpe_50k.json", False, tokenization.PieceEncoder),
        ("byte_bpe_50k.json", True, tokenization.PieceEncoder),
        ("word_bpe_49k.json", False, tokenization.Encoder),
    ],
)
def test_piece_cache_preserves_token_ids(
    vocabularies, monkeypatch, name, specials_as_text, kind
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 5_000)
    definition = (vocabularies / name).read_text(encoding="utf-8")
    encoder = tokenization.Vocabulary(definition, specials_as_text).encoder
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    assert type(encoder) is kind

    @hypothesis_settings(max_examples=300, deadline=None, database=None)
    @given(
        strategies.lists(
            strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts: list[str]) -> None:
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts], pa.binary())[1:])
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            encode_text(tokenizer, text) for text in texts
        ]

    assert_matches_tokenizer()


@pytest.mark.parametrize("added", [[], ["or"]])
def test_encoder_matches_tokenizer_for_code_points_within_words(plain, added):
    tokenizer = Tokenizer.from_str(plain.to_str())
    tokenizer.add_tokens(added)
    text = "".join(
        f" w{chr(codepoint)}{chr(codepoint)}ord"
        for codepoint in [*range(0xD800), *range(0xE000, 0x10400)]
    )
    ids, _ = tokenization.Vocabulary(tokenizer.to_str(), False).encoder.encode(
        pa.array([text], pa.binary())
    )
    assert ids.tolist() == encode_text(tokenizer, text)


def test_edge_case_rows_are_stored_in_order_and_readable_by_span(
    spark, plain, tmp_path
):
    rows = edge_case_rows() + [(n, make_prose(n, n)) for n in range(30)]
    with settings(spark, SMALL_PARTITIONS_CONF):
        token_store.write_tokens(
            with_clashing_columns(make_documents_df(spark, rows)),
            tmp_path,
            end_id=7,
            metadata=["ids"],
        )
    stored = token_store.read_tokens(spark, tmp_path).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )
    assert Counter(
        (row.doc_id, row.metadata.ids, *row.ids) for row in stored
    ) == Counter(
        (doc_id, "ids", *encode_text(plain, text), 7) for doc_id, text, *_ in rows
    )

    stream = [token for row in stored for token in row.ids]
    for start, stop in [
        (0, 1),
        (200, 900),
        (5, 5),
        (len(stream) - 2, len(stream) + 9),
        (10**9, 10**10),
    ]:
        span_rows = (
            token_store.read_span(spark, tmp_path, start, stop)
            .orderBy("start")
            .collect()
        )
        assert [token for row in span_rows for token in row.ids] == stream[start:stop]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, plain, tmp_path, encoding, stored_as
):
    layout = Layout(encoding, row_group_bytes=20_000, page_bytes=2_000)
    token_store.write_tokens(
        make_documents_df(spark, [(n, make_prose(n, 100)) for n in range(600)]),
        tmp_path,
        layout=layout,
    )
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    ids_chunks = [rg.column(rg.num_columns - 1) for rg in row_groups]
    assert len(row_groups) > 2 * len(footers) and all(
        stored_as in col.encodings for col in ids_chunks
    )
    assert all(rg.column(0).has_column_index for rg in row_groups) and all(
        col.has_offset_index for col in ids_chunks
    )
    ranges = sorted(
        (rg.column(0).statistics.min, rg.column(0).statistics.max) for rg in row_groups
    )
    assert all(prev[1] < curr[0] for prev, curr in pairwise(ranges))

    filtered_df = token_store.read_tokens(spark, tmp_path).where("doc_id = 345")
    assert filtered_df.first().ids == [*encode_text(plain, make_prose(345, 100)), 2]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(filtered_df.select("start"))
    assert "EqualTo(doc_id,345)" in plan and "ids:array" not in plan


def test_empty_input(spark, vocabularies, tmp_path):
    token_store.write_tokens(make_documents_df(spark, []), tmp_path)
    assert (
        token_store.compute_checksums(
            token_store.read_tokens(spark, tmp_path)
        ).collect()
        == []
    )
