"""Convert raw documents to training tokens: ``python corpus_pipeline.py <source> <output>``.

The source directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the full
output of the previous stage and is checkpointed to Parquet, so an executor failure recomputes at most one stage.

Every stage treats null text as empty, and null ids, languages and sources as values in their own right. Texts are
processed in full, extra columns pass through until the last stage, and an empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from deedflow.llm import decontamination, documents, jobs, mixing, simhash, token_store
from deedflow.llm.documents import read_table
from deedflow.session import build_session
from deedflow.sources.scratch import output_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Duplicates share a prediction; without labels all rows are kept."""
    return jobs.fit_quality(docs, read_table(spark, sf_dir, "labels")).keep_accepted(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each cluster.

    Exact duplicates belong to the same cluster, as do all empty texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch that includes it (zero, one or two rows). Empty texts are excluded.

    Budgets are measured in the token ids stored by the last stage, and a document that crosses a budget is truncated
    at the limit. Ordering ties within an epoch are broken by id, and duplicate rows count as separate documents.
    """
    token_counter = token_store.StoredTokenCounter(spark)
    return mixing.mix_documents(
        docs,
        jobs.DEFAULT_RECIPE,
        token_counter.count(documents.text()),
        token_counter.prefix,
    )


def export_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write each row's token ids to a token store and return their locations and checksums.

    Rows are stored by epoch, in a seeded order within each epoch. Rows that share an id are treated as that document's
    epochs, with the shortest row assigned to the last one.
    """
    store = output_folder(spark, "tokens", store)
    epoch_docs, training_order = mixing.with_training_order(
        docs, jobs.DEFAULT_RECIPE.seed
    )
    token_store.write_tokens(
        epoch_docs, store, metadata=("lang", "source", "epoch"), order=training_order
    )
    return token_store.compute_checksums(token_store.read_tokens(spark, store))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", export_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing a table per stage and ``token_store`` to a new ``output`` directory."""
    output_dir = output_folder(spark, "corpus", output)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_kwargs = (
            {"store": f"{output_dir}/token_store"} if stage is export_tokens else {}
        )
        with scratch_scope(spark):
            stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
                f"{output_dir}/{stage_name}.parquet"
            )
        docs = read_table(spark, output_dir, stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "source", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for each stage's table and the token store"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.source, arguments.output).show()
