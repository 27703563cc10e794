"""Test lossless CSV round trips and the handling of synthetic malformed records."""

import random
from pathlib import Path

import pytest

from deedflow import load_tables
from deedflow.model import ENTITY_TABLES, SCHEMAS
from deedflow.plans import csv_files, loading, reports
from deedflow.sources import csv_records
from deedflow.sources.csv_tables import InvalidHeaderError, read_csv, write_csv
from tests import samples
from tests.support import (
    final_plan,
    collect_rows,
    settings,
    collect_tuples,
    write_extract,
)

PARTNERS_SCHEMA = SCHEMAS["partners"]
TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    " ",
    "\t",
    "\0",
    "é",
    "é",
    "😀",
    " ",
    "\n7,x\n",
    "id,name",
]
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "257",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def read(spark, folder: Path, content: str | bytes, table: str = "partners"):
    (folder / "table.csv").write_bytes(
        content.encode() if isinstance(content, str) else content
    )
    return read_csv(spark, str(folder / "table.csv"), SCHEMAS[table])


def test_arbitrary_text_round_trips_across_input_splits(spark, tmp_path):
    rng = random.Random(0)
    names = [None, "", "\n" * 900, "x" * 900]
    names += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 9))) for _ in range(300)
    ]
    write_csv(
        spark.createDataFrame(list(enumerate(names)), PARTNERS_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
    )
    with settings(spark, TINY_SPLITS_CONF):
        parsed_df = read_csv(spark, str(tmp_path / "out"), PARTNERS_SCHEMA)
    assert collect_tuples(parsed_df, "id", "name", "reason") == [
        (id_, name, None) for id_, name in enumerate(names)
    ]


def test_csv_dialect_round_trips_without_arrow_or_shuffle(spark, tmp_path):
    fractional_ts = samples.at("2024-03-10 02:30:00.25")
    whole_second_ts = samples.at("2024-03-15 03:00")
    rows = [
        (
            1,
            'a "b"\\',
            1e21,
            None,
            "",
            None,
            -3,
            True,
            2**63 - 1,
            fractional_ts,
            whole_second_ts,
        ),
        (2, " c ", 0.1, 5e-324, "x,y"),
    ]
    listings_df = load_tables(
        spark, write_extract(tmp_path, {"listings": samples.table("listings", *rows)})
    ).listings
    write_csv(listings_df, str(tmp_path / "out"))
    assert next((tmp_path / "out").glob("part-*")).read_text().splitlines() == [
        ",".join(listings_df.columns),
        '1,"a ""b""\\",1.0E21,,"",,-3,t,9223372036854775807,2024-03-10 02:30:00.25,2024-03-15 03:00:00',
        '2, c ,0.1,4.9E-324,"x,y",,,,,,',
    ]
    parsed_df = read_csv(spark, str(tmp_path / "out"), SCHEMAS["listings"])
    assert collect_rows(parsed_df.select(listings_df.columns)) == collect_rows(
        listings_df
    )
    assert "Arrow" not in final_plan(parsed_df) and "Exchange" not in final_plan(
        parsed_df
    )


def test_malformed_records_are_isolated_and_preserved(spark, tmp_path):
    lines = [
        b"id,name",
        b'1,five "inch',
        b"2,fine",
        b"3",
        b"4,a,b",
        b'5,"a"b',
        b"x,y",
        b"",
        b"7,\xff",
    ]
    lines += [
        b'8,"two\nlines"',
        b'9,"' + b'long "" ' * 200_000 + b'",x',
        b'10,"never\nclosed',
    ]
    records = collect_tuples(read(spark, tmp_path, b"\n".join(lines)).drop("file"))
    assert [(*row, text and text[:30]) for *row, text in records] == [
        (None, None, "bad_value", "x,y"),
        (None, None, "wrong_field_count", ""),
        (1, None, "bad_quoting", '1,five "inch'),
        (2, "fine", None, None),
        (3, None, "wrong_field_count", "3"),
        (4, None, "wrong_field_count", "4,a,b"),
        (5, None, "bad_quoting", '5,"a"b'),
        (7, None, "bad_value", "7,�"),
        (8, "two\nlines", None, None),
        (9, None, "wrong_field_count", '9,"long "" long "" long "" lon'),
        (10, None, "bad_quoting", '10,"never\nclosed'),
    ]


def test_unterminated_quote_is_quarantined_in_bounded_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 300)
    unterminated_lines = ['2,"open', *(f"{id_},name" for id_ in range(3, 200))]
    with settings(spark, TINY_SPLITS_CONF):
        parsed_df = read(
            spark, tmp_path, "\n".join(["id,name", "1,fine", *unterminated_lines])
        )
    chunks = [
        text
        for (text,) in collect_tuples(parsed_df.where("reason = 'bad_quoting'"), "text")
    ]
    assert (
        sorted("\n".join(chunks).split("\n")) == sorted(unterminated_lines)
        and max(map(len, chunks)) < 400
    )
    assert parsed_df.count() == len(chunks) + 1


def test_values_are_parsed_strictly_by_column_type(spark, tmp_path):
    valid_row = dict(
        zip(
            SCHEMAS["offers"].names,
            '1,"2",-3,1e3,,7,2024-02-29,2024-03-15 03:00:00.000001,'.split(","),
        )
    )
    invalid_values = {
        "partner_id": ["1.0", " 1", str(2**63), '""'],
        "price": ["1d", "0x1p3", "1e999"],
        "validity": [str(2**31)],
        "deadline": ["2023-02-29", "2024", "2024-03-15 00:00:00"],
        "create_date": [
            "2024-03-15",
            "2024-03-15 03:00:00+07",
            "2024-03-15 03:00:00.0000001",
            "2024-03-15 25:00:00",
        ],
    }
    rows = [
        valid_row,
        *(
            valid_row | {column: value}
            for column, values in invalid_values.items()
            for value in values
        ),
    ]
    parsed_df = read(
        spark,
        tmp_path,
        "\n".join(map(",".join, [valid_row, *(row.values() for row in rows)])),
        "offers",
    )
    assert [row.reason for row in parsed_df.collect()] == [None] + ["bad_value"] * (
        len(rows) - 1
    )


def test_headers_and_line_endings_are_handled_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('﻿id,name\r\n1,"x\r\ny"\r\n2,\r\n'.encode())
    (tmp_path / "b.csv").write_text('"name",city,id\nz,Hue,3')
    assert collect_tuples(
        read_csv(spark, str(tmp_path), PARTNERS_SCHEMA), "id", "name"
    ) == [(1, "x\r\ny"), (2, None), (3, "z")]


@pytest.mark.parametrize("content", ["id\n1\n", "id,name,name\n", ""])
def test_rejects_header_with_missing_or_duplicate_columns(spark, tmp_path, content):
    with pytest.raises(InvalidHeaderError):
        read(spark, tmp_path, content)


def test_imported_export_is_usable_by_downstream_jobs(spark, tmp_path):
    source = write_extract(tmp_path / "in", samples.village() | {"invoices": []})
    export = str(tmp_path / "export")
    output = str(tmp_path / "out")
    csv_files.export_csv(spark, source, export)
    (tmp_path / "export" / "partners.csv" / "more.csv").write_text("id\n3\n")
    with pytest.raises(InvalidHeaderError, match="lacks or repeats name"):
        csv_files.import_csv_export(spark, export, output)

    (tmp_path / "export" / "partners.csv" / "more.csv").write_text("id,name\n3\n")
    for _ in range(2):
        assert (
            csv_files.import_csv_export(spark, export, output).count()
            == 6 + 8 + 4 + 2 + 1
        )
    original = load_tables(spark, source)
    imported = load_tables(spark, output)
    assert all(
        collect_tuples(imported[name]) == collect_tuples(original[name])
        for name in ENTITY_TABLES
    )
    assert collect_tuples(imported.damaged_records.drop("file")) == [
        ("partners", 3, "wrong_field_count", "3")
    ]
    assert collect_tuples(reports.group_report(spark, output)) == collect_tuples(
        reports.group_report(spark, source)
    )
    # Without the invoices, two sold listings and their three offers fail referential integrity checks.
    assert (
        loading.load_snapshot(spark, output).where("reason IS NULL").count()
        == 6 + 8 + 4 + 2 - 5
    )
