"""Jobs that run the corpus operators on a directory of tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

import json
import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length, sha2, size

from deedflow.llm import (
    conversation_repair,
    decontamination,
    documents,
    language_model,
    line_dedup,
    mixing,
    pii,
    prefix_trie,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    token_store,
    warc,
)
from deedflow.llm.documents import read_table
from deedflow.sources.scratch import output_folder

# Mixture used when no recipe is provided. Unlisted sources default to the web domain.
DEFAULT_RECIPE = mixing.Recipe(
    domains={
        **dict.fromkeys(["src1", "src2", "src3", "src4"], "books"),
        **dict.fromkeys(["src5", "src6", "src7", "src8", "src9"], "news"),
    },
    weights={
        "domain": {"web": 5, "books": 3, "news": 2},
        "lang": {"en": 3},
        "source": {"src0": 3},
    },
    share=0.8,
    max_epochs=2,
)

_TRIAL_KEY = b"for trial runs only"

log = logging.getLogger(__name__)


def deduplicate_lines(
    spark: SparkSession, source: str, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate long lines shared by many documents. Returns each document's keep bitmap and retained-text digest."""
    docs = read_table(spark, source, "documents")
    deduplicated = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_length, min_documents)
    )
    return deduplicated.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
        "keep",
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame
) -> quality_classifier.SubwordClassifier:
    """Train a classifier for ``labels.quality``, holding out one fifth of the ids for evaluation."""
    return quality_classifier.fit(
        docs, labels.where(~documents.in_fold(0, 5)), "quality"
    )


def score_quality(
    spark: SparkSession, source: str, threshold: float = quality_classifier.THRESHOLD
) -> DataFrame:
    """Train the quality classifier on labelled documents and score every document."""
    docs = read_table(spark, source, "documents")
    score = fit_quality(docs, read_table(spark, source, "labels")).score()
    scored = docs.select(
        "doc_id", documents.in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write pages to Zstandard WARC archives and list the records read back. Duplicate payloads become revisits."""
    output_dir = output_folder(spark, "archives", output)
    warc.write_archives(read_table(spark, source, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def find_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def mix_sources(
    spark: SparkSession, source: str, recipe_file: str | None = None
) -> DataFrame:
    """List the documents sampled in each epoch to fill the token budget of every domain, language and source.

    A recipe file is a JSON object with the fields of ``mixing.Recipe``.
    """
    recipe = (
        mixing.Recipe(**json.loads(Path(recipe_file).read_text()))
        if recipe_file
        else DEFAULT_RECIPE
    )
    samples = mixing.plan_mixture(read_table(spark, source, "documents"), recipe)
    return samples.select(
        "document.doc_id", *mixing.LEVELS, "epoch", "n_tokens", "tokens_taken"
    )


def group_near_duplicates(
    spark: SparkSession,
    source: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.RADIUS,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    grouped = simhash.group_near_duplicates(
        read_table(spark, source, "documents"), shingle_words, radius
    )
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    return grouped.select(
        "document.doc_id", fingerprint_hex, col("first.doc_id").alias("component_id")
    )


def replace_personal_data(
    spark: SparkSession,
    source: str,
    key_file: str | None = None,
    gazetteer: str | None = None,
) -> DataFrame:
    """Pseudonymize the names, contact details, account numbers and secrets in each text.

    ``key_file`` contains the secret used to derive surrogates. If omitted, a publicly known trial key is used.
    ``gazetteer`` is an optional ``(name, kind)`` table in ``source`` that lists additional known names.
    """
    if not key_file:
        log.warning(
            "surrogates are drawn with the trial key; give a key file for data that leaves the house"
        )
    key = Path(key_file).read_bytes() if key_file else _TRIAL_KEY
    known_names = read_table(spark, source, gazetteer) if gazetteer else None
    pseudonymized = pii.pseudonymize_texts(
        read_table(spark, source, "documents"), key, known_names
    )
    n_entities = size("entities").cast("bigint").alias("n_entities")
    return pseudonymized.select(
        "row.doc_id", col("new_text").alias("text"), n_entities, "entities"
    )


def score_likelihood(
    spark: SparkSession, source: str, depth: int = language_model.DEPTH
) -> DataFrame:
    """Score each text with a context-tree model and a unigram baseline, both trained on six sevenths of the ids."""
    return language_model.score_texts(
        read_table(spark, source, "documents"), documents.in_fold(2, 7), depth
    )


def check_quality_rules(
    spark: SparkSession, source: str, host: str = "source"
) -> DataFrame:
    """Compute text quality metrics, detect per-host boilerplate lines, and flag whether enough content remains."""
    assessed = quality_rules.assess_quality(
        read_table(spark, source, "documents"), host
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    n_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return assessed.select("document.doc_id", *metric_cols, n_removed, "n_kept_words")


def export_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write token ids to Parquet, then read them back and return each document's position and checksum."""
    output_dir = output_folder(spark, "tokens", output)
    token_store.write_tokens(
        read_table(spark, source, "documents"), output_dir, tokenizer
    )
    return token_store.compute_checksums(token_store.read_tokens(spark, output_dir))


def deduplicate_passages(
    spark: SparkSession, source: str, min_bytes: int = substring_dedup.MIN_BYTES
) -> DataFrame:
    """Remove passages also found in a document with a smaller id. Returns their spans and a retained-text digest."""
    docs = read_table(spark, source, "documents")
    deduplicated = substring_dedup.apply_spans(
        docs, substring_dedup.find_repeated_spans(docs, min_bytes)
    )
    n_bytes = length(documents.utf8("row.text")).cast("bigint")
    return deduplicated.select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def repair_conversations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write structurally repaired conversations and return a report of each one's faults and edits."""
    repaired = conversation_repair.repair(read_table(spark, source, "conversations"))
    repaired.turns().write.parquet(
        f"{output_folder(spark, 'repaired', output)}/conversations.parquet"
    )
    return repaired.report()


def find_shared_openings(spark: SparkSession, source: str) -> DataFrame:
    """Return the nodes of the conversation prefix trie, with their members and the tokens saved by prefix sharing."""
    return prefix_trie.build_trie(read_table(spark, source, "conversations")).nodes
