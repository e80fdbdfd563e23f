"""Build a training mix from raw documents: filter toxic text, deduplicate, decontaminate and weight by source.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the auxiliary tables.
Every stage passes extra columns through, accepts empty input, drops rows with a null id, deduplicates by id, and
processes texts without truncation. Null and empty texts are treated as clean; SimHash keeps the first of them, and
mixing excludes them. Ties are broken by the smallest ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.llm import decontamination, line_dedup, mixing, simhash, toxicity
from swipewatch.llm.corpus import read_corpus
from swipewatch.llm.jobs import train_toxicity_from_labels
from swipewatch.session import materialize_to_parquet


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, train_toxicity_from_labels(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line in each near-duplicate cluster and drop documents with no remaining lines."""
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample sources to their target weights, returning one row per sampled document and ``epoch``."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is written to Parquet and read back. It is stored under the stage name in ``output_dir`` if
    given, otherwise in the shared directory.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, docs, sf_dir), output_dir and f"{output_dir}/{name}"
        )
    return docs
