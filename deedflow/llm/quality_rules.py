"""Rule-based quality filtering that detects boilerplate by each line's document frequency within its host.

Lines are normalised and hashed, and the distinct documents containing each are counted per host. Lines above the
thresholds are removed. A document is rejected if too little of it remains, or if it is too short or too repetitive.
Only built-in Spark functions are used. Metrics are computed map-side, so hashes are shuffled instead of texts.

A null text has no words and is rejected. Documents with a null host are grouped as one host. Rows with the same id,
text and host count as one document, but each gets a result; a null id is treated like any other. Counts exactly at a
threshold pass. Texts are never truncated, other columns are unchanged, and empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from deedflow.llm import documents
from deedflow.scaling.joins import lookup, salted_lookup
from deedflow.sources.scratch import materialize

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WORDS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is boilerplate if its document frequency within a host exceeds both ``max_line_documents`` and the fraction
    ``max_line_share``. A document needs at least ``min_words`` words before and after boilerplate removal, and must
    retain at least ``min_kept_share`` of its words.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_words: int = 10
    min_kept_share: float = 0.5
    max_repeat_percent: int = 20


def assess_quality(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the ``document``, ``host``, quality metrics and ``kept`` flag for each row of ``docs``.

    ``n_words`` counts words and ``word_chars`` their code points. ``n_symbols`` counts markup characters, ``n_dup_lines``
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words covered by a repeated 5-gram.
    ``base_failed`` flags short or repetitive documents. ``removed_lines`` lists the zero-based positions of boilerplate
    lines, ``n_kept_words`` counts the remaining words, and ``depleted`` flags documents where removal leaves too few.
    """
    metrics = materialize(_compute_metrics(docs, host))
    boilerplate = _find_boilerplate(metrics, limits).groupBy("page")
    boilerplate = boilerplate.agg(collect_set(struct("position", "words")).alias("cut"))
    joined = metrics.drop("lines").join(boilerplate, "page", "left")

    removed_lines = sort_array(coalesce("cut", array()))
    n_words = col("n_words")
    n_kept_words = col("n_kept_words")
    too_few_kept = (n_kept_words < limits.min_words) | (
        n_kept_words < limits.min_kept_share * n_words
    )
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    return (
        joined.withColumn("base_failed", (n_words < limits.min_words) | is_repetitive)
        .withColumn("removed_lines", removed_lines["position"])
        .withColumn("n_kept_words", n_words - _array_sum(removed_lines["words"]))
        .withColumn("depleted", (n_kept_words < n_words) & too_few_kept)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
        .select("page.*", "*")
        .drop("page", "cut")
    )


def apply_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with boilerplate lines removed and all columns preserved."""
    accepted = assess_quality(docs, host, limits).where("kept")
    accepted = accepted.select(
        struct("document", "host").alias("page"), "removed_lines"
    ).distinct()
    rows = docs.select(_page(host), struct("*").alias("row")).join(
        accepted.hint("shuffle_hash"), "page"
    )

    def remove_boilerplate(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    return documents.unpack_rows(
        rows, _let(split("row.text", "\n"), remove_boilerplate)
    )


def _page(host: Column | str) -> Column:
    host = col(host) if isinstance(host, str) else host
    return struct(documents.document_key(), host.cast("string").alias("host")).alias(
        "page"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlining it in a lambda would re-evaluate it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)


def _compute_metrics(docs: DataFrame, host: Column | str) -> DataFrame:
    def build_metrics(lines: Column, words_by_line: Column, words: Column) -> Column:
        non_blank_lines = F.filter(
            lines, lambda _, position: size(words_by_line[position]) > 0
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            length(array_join(words, "")).cast("bigint").alias("word_chars"),
            regexp_count(documents.text(), lit(_SYMBOL))
            .cast("bigint")
            .alias("n_symbols"),
            (size(non_blank_lines) - size(array_distinct(non_blank_lines)))
            .cast("bigint")
            .alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            transform(words_by_line, _line_stats).alias("lines"),
        )

    def measure_lines(lines: Column) -> Column:
        words_by_line = transform(lines, lambda line: documents.words(line))
        return _let(
            words_by_line,
            lambda tokenised: _let(
                flatten(tokenised), lambda words: build_metrics(lines, tokenised, words)
            ),
        )

    return docs.select(
        _page(host),
        inline(transform(array(split(documents.text(), "\n")), measure_lines)),
    )


def _line_stats(words: Column, position: Column) -> Column:
    """Return a line's position, hash and word count. The hash ignores differences in case, spacing and numeric values."""
    normalised = regexp_replace(lower(array_join(words, " ")), "[0-9]+", "0")
    return struct(
        position.alias("position"),
        xxhash64(normalised).alias("hash"),
        size(words).alias("words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting the n-grams makes duplicates adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry["run"] == get(ngrams, index - 1)["run"]) | (
                entry["run"] == get(ngrams, index + 1)["run"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WORDS)),
            )
        )

    def count_words_in_duplicates(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("run"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            _let(
                _let(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        )

    starts = sequence(lit(1), size(words) - _REPEAT_WORDS + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, _REPEAT_WORDS), " ")
    )
    return coalesce(
        when(size(words) > _REPEAT_WORDS, _let(ngrams, count_words_in_duplicates)),
        lit(0),
    )


def _find_boilerplate(metrics: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``(page, position, words)`` for the lines that exceed the document frequency thresholds."""
    host = xxhash64("page.host").alias("host")
    lines = metrics.select("page", host, inline("lines")).where("words > 0")
    lines = lines.withColumn("line", xxhash64("host", "hash"))
    line_doc_counts = lines.groupBy("host", "line").agg(
        count_distinct("page.document").alias("holders")
    )
    host_doc_counts = metrics.groupBy(host).agg(
        count_distinct("page.document").alias("documents")
    )
    frequent_lines = lookup(
        line_doc_counts.where(col("holders") > limits.max_line_documents),
        host_doc_counts,
        "host",
    )
    frequent_lines = materialize(
        frequent_lines.where(
            col("holders") > limits.max_line_share * col("documents")
        ).select("line")
    )
    return salted_lookup(lines, frequent_lines, "line", "left_semi", "page")
