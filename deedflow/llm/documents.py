"""The document model shared by all corpus operators, with helpers for joining results back to the source rows.

A document is a row with an integer ``doc_id`` and a string ``text``. Null text is treated as empty. IDs should be
unique, but no operator relies on that: documents are keyed by ID and text hash. Rows that share both are the same
document, while rows that share only an ID, even a null one, remain distinct. Other columns may have any name; they are
packed into a struct so they cannot collide with an operator's own columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from deedflow.sources.files import literal_glob
from deedflow.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Row count threshold for broadcasting per-document results.
MAX_BROADCAST_DOCUMENTS = 250_000


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(literal_glob(f"{source}/{table}.parquet"))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def utf8(column: str = "text") -> Column:
    """Cast the text to binary so that invalid UTF-8 cannot crash Python workers."""
    return text(column).cast("binary").alias(column)


def words(value: Column) -> Column:
    return regexp_extract_all(value, lit(WORD), 0)


def document_key() -> Column:
    """Build a non-null join key that identifies a document by its ID and text hash."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("document")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ID string, modulo ``n_folds``, equals ``fold``. A null ID is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def pack(docs: DataFrame) -> DataFrame:
    """Return ``(document, row)``: the document key and the full row as a struct."""
    return docs.select(document_key(), struct("*").alias("row"))


def unpack_rows(packed: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Restore packed rows. If given, ``new_text`` replaces non-null text and any integer ``n_chars`` is recomputed."""
    if new_text is None:
        return packed.select("row.*")
    text_or_null = when(col("row.text").isNotNull(), new_text)
    rows = packed.select(
        col("row").withField("text", text_or_null).alias("row")
    ).select("row.*")
    if dict(rows.dtypes).get("n_chars") not in ("int", "bigint"):
        return rows
    return rows.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def broadcast_if_small(results: DataFrame) -> DataFrame:
    """Add a join hint to narrow, materialized results before joining them to the documents.

    Triggers a count. Small results are broadcast to avoid shuffling the texts; large ones use a shuffle hash join to
    avoid a sort.
    """
    return (
        broadcast(results)
        if results.count() <= MAX_BROADCAST_DOCUMENTS
        else results.hint("shuffle_hash")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the ``document`` column of ``excluded``."""
    return unpack_rows(
        pack(docs).join(
            broadcast_if_small(materialize(excluded.select("document"))),
            "document",
            "left_anti",
        )
    )
