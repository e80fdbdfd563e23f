"""Skew-resistant exact deduplication that stays balanced even when a third of the corpus is the same text.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; the smallest
``doc_id`` in each group is kept. Digests are used only for partitioning and to avoid shuffling texts with a unique
digest. The rest are aggregated in three stages, each comparing the full text, so a digest collision never merges
different texts:

1. within each batch of a task;
2. per digest and salt, where the salt spreads a hot digest over many tasks;
3. per digest, over one representative from each salt.

Null and empty texts form one group. The subpackage's conventions apply otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    regexp_replace,
    sha2,
    size,
    when,
    xxhash64,
)

from swipewatch.llm.corpus import deduplicate_by_key, select_texts
from swipewatch.llm.findings import SparseLookup
from swipewatch.operators.bounded import prepare_join_side
from swipewatch.session import materialize, spread

NUM_SALTS = 256

DigestFunction = Callable[[Column], Column]


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, which saves most of the work."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size``, ``kept`` flag and the ``digest`` of its normalised text."""
    digests, groups = _compute_digests_and_groups(
        select_texts(deduplicate_by_key(docs)), salts, digest
    )
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Keep only the document with the smallest ``doc_id`` in each duplicate group, preserving all input columns."""
    docs = deduplicate_by_key(docs)
    _, groups = _compute_digests_and_groups(select_texts(docs), salts, sha256)
    return SparseLookup(groups.filter("doc_id != keep_id").select("doc_id")).join(
        docs, "left_anti"
    )


def _compute_digests_and_groups(
    texts: DataFrame, salts: int, digest: DigestFunction
) -> tuple[DataFrame, DataFrame]:
    digests = materialize(
        spread(texts).select(
            "doc_id", digest(normalise_whitespace("text")).alias("digest")
        )
    )
    duplicate_digests = prepare_join_side(
        digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = SparseLookup(
        digests.join(duplicate_digests, "digest", "left_semi")
    ).join(texts)
    local_groups = candidates.select(
        "digest", normalise_whitespace("text").alias("text"), "doc_id"
    ).mapInArrow(_combine_locally, "digest string, text string, members array<bigint>")
    salted = materialize(_combine_salted(local_groups, salts))
    text_window = Window.partitionBy("digest", "text")
    representatives = (
        salted.filter(col("text").isNotNull())
        .select("digest", "text", "salt_winner", "salt_size")
        .repartition("digest")
        .select(
            "salt_winner",
            F.min("salt_winner").over(text_window).alias("keep_id"),
            F.sum("salt_size").over(text_window).alias("group_size"),
        )
    )
    groups = salted.select("salt_winner", "members").join(
        representatives, "salt_winner"
    )
    return digests, groups.select(
        explode("members").alias("doc_id"), "keep_id", "group_size"
    )


def _combine_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per distinct text, with its list of document IDs."""
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["digest", "text"], use_threads=False)
            .aggregate([("doc_id", "list")])
        )
        yield from groups.select(["digest", "text", "doc_id_list"]).to_batches()


def _combine_salted(local_groups: DataFrame, salts: int) -> DataFrame:
    """Add the smallest ID and document count per text and salt. Only the row containing that ID keeps its text."""
    text_window = Window.partitionBy("digest", "salt", "text")
    min_doc_id = array_min("members")
    return (
        local_groups.withColumn("salt", pmod(xxhash64(min_doc_id), lit(salts)))
        .repartition("digest", "salt")
        .withColumn("salt_winner", F.min(min_doc_id).over(text_window))
        .withColumn("salt_size", F.sum(size("members")).over(text_window))
        .withColumn("text", when(min_doc_id == col("salt_winner"), col("text")))
    )
