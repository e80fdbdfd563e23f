"""Remove duplicate and near-duplicate lines across a corpus using a segment-partitioned edit distance join.

Leading and trailing spaces, tabs and carriage returns are ignored when comparing lines. Two lines are linked if they
are equal, or if both have at least ``min_chars`` characters and are within ``max_edits`` edits; shorter lines would all
match each other. A cluster is a connected component of the links. Its first line, by ``doc_id`` and then line number,
is kept as the canonical line.

Exact duplicates are grouped first by a 128-bit digest, so the join (see ``edit_join``) sees each distinct line once.

Blank lines are always kept, and null text stays null. The subpackage's conventions otherwise apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from swipewatch.llm.components import find_connected_components
from swipewatch.llm.corpus import let, deduplicate_by_key, select_texts
from swipewatch.llm.edit_join import (
    LineMatchConfig,
    find_near_duplicate_links,
    compute_line_signatures,
)
from swipewatch.llm.findings import SparseLookup
from swipewatch.operators.bounded import prepare_join_side
from swipewatch.session import materialize, temporary_work_dir


def find_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return one row per linked line: ``doc_id``, ``line_no`` (0-based), the canonical line's ``class_doc_id`` and
    ``class_line_no``, ``n_copies`` (equal lines, including itself) and ``n_links`` (distinct near-duplicate texts).
    """
    with temporary_work_dir(docs.sparkSession) as work_dir:
        return materialize(
            _classes(select_texts(deduplicate_by_key(docs)), config, work_dir)
        )


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each document's deduplicated ``text``, ``n_lines``, ``n_removed``, total ``n_links``, and its sorted
    ``find_duplicate_lines`` rows as ``linked_lines``. Any line not listed there is a singleton cluster.
    """
    docs = deduplicate_by_key(docs).select("doc_id", "text")
    with temporary_work_dir(docs.sparkSession) as work_dir:
        clusters = _classes(select_texts(docs), config, work_dir)
        links_by_doc = clusters.groupBy("doc_id").agg(
            sort_array(collect_list(struct(*clusters.columns[1:]))).alias(
                "linked_lines"
            ),
            F.sum("n_links").alias("n_links"),
            _collect_removed_lines(),
        )
        docs_with_links = SparseLookup(links_by_doc).join(docs, "left")
    return docs_with_links.select(
        "doc_id",
        _remove_lines(col("text"), col("removed")).alias("text"),
        coalesce(regexp_count("text", lit("\n")) + 1, lit(0)).alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).alias("n_removed"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("linked_lines", array()).alias("linked_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from the documents, preserving all columns and updating ``n_chars`` if present.

    A document is dropped only if lines were removed from it and nothing but whitespace remains.
    """
    docs = deduplicate_by_key(docs)
    with temporary_work_dir(docs.sparkSession) as work_dir:
        removals_by_doc = (
            _classes(select_texts(docs), config, work_dir)
            .groupBy("doc_id")
            .agg(_collect_removed_lines())
        )
        removal_lookup = SparseLookup(removals_by_doc.filter(size("removed") > 0))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = isnull("removed")
    return (
        removal_lookup.join(docs.select("doc_id", struct("*").alias("row")), "left")
        .withColumn("text", _remove_lines(col("row.text"), col("removed")))
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .select(when(is_unchanged, col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def _collect_removed_lines() -> Column:
    is_canonical = (col("doc_id") == col("class_doc_id")) & (
        col("line_no") == col("class_line_no")
    )
    return collect_list(when(~is_canonical, col("line_no"))).alias("removed")


def _remove_lines(text: Column, removed_line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removed_line_nos
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return when(
        size(removed_line_nos) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def _classes(texts: DataFrame, config: LineMatchConfig, work_dir: str) -> DataFrame:
    lines = compute_line_signatures(texts, config, work_dir)
    line_key = struct("doc_id", "line_no")
    exact_groups = lines.groupBy("digest").agg(
        F.min(line_key).alias("node"), count("*").alias("n_copies")
    )
    exact_groups = SparseLookup(exact_groups.filter("n_copies > 1"), "digest")
    distinct_lines = exact_groups.join(lines, "left").filter(
        isnull("node") | (col("node") == line_key)
    )

    links = materialize(
        find_near_duplicate_links(texts, distinct_lines, config, work_dir)
    )
    near_dups = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    near_dups = prepare_join_side(
        near_dups.join(
            find_connected_components(links.select("node", "linked")), "node", "left"
        )
    )
    exact_dups = (
        exact_groups.join(lines)
        .select("doc_id", "line_no", "node", "n_copies")
        .join(near_dups, "node", "left")
    )
    near_dups_only = near_dups.join(
        exact_groups.table.select("node"), "node", "left_anti"
    ).select("*", "node.*")
    canonical_key = coalesce("root", "node")
    return exact_dups.unionByName(near_dups_only, allowMissingColumns=True).select(
        "doc_id",
        "line_no",
        canonical_key["doc_id"].alias("class_doc_id"),
        canonical_key["line_no"].alias("class_line_no"),
        coalesce("n_copies", lit(1)).alias("n_copies"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
