"""Jobs that run each operator with default settings on the full tables in a data directory and return a summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    avg,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from swipewatch.llm import (
    credentials,
    decontamination,
    exact_dedup,
    line_dedup,
    masked_lm,
    mixing,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from swipewatch.llm.corpus import deduplicate_by_key, read_corpus
from swipewatch.session import new_scratch_dir

FOLDS = 5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and digest of the matched items."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.build_contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix."""
    return mixing.plan_mix(read_corpus(spark, data_dir))


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, predicted label and whether it was held out from training."""
    docs = read_corpus(spark, data_dir)
    scores = toxicity.score_toxicity(
        docs, train_toxicity_from_labels(docs, read_corpus(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_toxicity_from_labels(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train a toxicity model, excluding the documents and labels in the 20% holdout set.

    Rows labeled toxic are the positive examples. Rows labeled clean are only used to estimate the class prior.
    """
    train_labels = deduplicate_by_key(
        labels.select("doc_id", "toxic").filter(
            ~_is_held_out() & col("toxic").isin(0, 1)
        )
    )
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    return toxicity.fit_toxicity(
        docs.filter(~_is_held_out()), train_labels.filter("toxic = 1"), prior
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pseudo-likelihood under a masked language model trained on all documents."""
    return masked_lm.train_and_score_documents(read_corpus(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document are in repeated spans, with a digest of the remaining bytes."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return substring_dedup.remove_repeated_spans(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_corpus(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(
        read_corpus(spark, data_dir)
    ).withColumnRenamed("digest", "text_sha256")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's strong findings, plus all its spans as ``kind:start:end``.

    A strong finding spans the full match, so the span of an assignment starts at the setting's name.
    """
    rule_names = lit([rule.name for rule in credentials.CREDENTIAL_RULES])

    def to_span(finding: Column) -> Column:
        start = (
            when(finding["strong"], finding["match_start"])
            .otherwise(finding["start"])
            .alias("start")
        )
        rule_position = array_position(rule_names, finding["kind"]).alias("number")
        return struct(
            start,
            rule_position,
            finding["kind"].alias("kind"),
            finding["end"].alias("end"),
        )

    def format_spans(findings: Column | str) -> Column:
        sorted_spans = sort_array(transform(findings, to_span))
        span_strings = transform(
            sorted_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(span_strings, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("parts", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.find_secrets_by_document(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            count_findings(rule.name)
            for rule in credentials.CREDENTIAL_RULES
            if rule.strong
        ),
        sha2(
            format_spans(F.filter("parts", lambda finding: finding["strong"])), 256
        ).alias("base_sha256"),
        format_spans("parts").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line-deduplicated text, with the cluster and link count of each linked line."""
    return line_dedup.dedup_lines(read_corpus(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to a new directory, read them back, and report each page's record."""
    archive_dir = output_dir or new_scratch_dir(spark)
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_inventory(warc.read_archives(spark, archive_dir))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == 0
