"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import assert_same_rows, collect_rows

_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeioué"]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "document row key serial score count first keep n_lines fingerprint epoch times leaf domain page host lines words"
    " entities new_text kept_text held_out shard offset ids n_tokens metadata label draw odd.name"
).split()

# Force many small tasks and Arrow batches, so that even a few rows exercise partition and batch boundaries.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_prose(seed: object, num_words: int) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, lang, source)`` tuples; missing trailing values are null."""
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(_COLUMNS)
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long text, a duplicate row and a duplicate id."""
    return [
        (9001, None, "en", "a"),
        (9002, "", None, None),
        (9003, " \t\r\n\x0b\x0c\n", "en", "a"),
        (None, make_prose("no id", 30), "en", None),
        (9004, make_prose("twice", 30), "de", "b"),
        (9004, make_prose("twice", 30), "de", "b"),
        (9005, make_prose("one of two", 30), "en", "a"),
        (9005, make_prose("two of two", 30), "en", "a"),
        (
            9006,
            "\n".join(make_prose(("long", line), 500) for line in range(140)),
            "fr",
            "b",
        ),
        (9007, "ÀB ÇD İstanbul 😀\x00 漢字\x1c\u0085 one", "zh", "b"),
        (-(2**63), "One", "en", "a"),
        (2**63 - 1, "Two Words", "en", "a"),
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns (all by default) into a multiset for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def assert_matches_sql(df: DataFrame, folder: str, table_name: str, sql: str) -> None:
    """Assert that the leading columns of ``df`` match the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
        expected = pa.table(connection.sql(sql))
    assert df.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(
        collect_rows(df.select(expected.column_names)), expected.to_pylist()
    )
