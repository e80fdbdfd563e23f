"""Find and remove training documents that overlap a benchmark, using phrase search over a positional index.

Words are compared after lower-casing A-Z and removing ASCII punctuation. A *window* is ``window`` consecutive words of
a benchmark item, or all words of a shorter item. A document's word is a *hit* if it lies inside an occurrence of any
window, and the document is *contaminated* if hits make up at least ``1 / one_in`` of its words.

Null and empty texts have no words, so such items match nothing and such documents are clean. Items with the same
``item_id`` count as one item. An item with a null ID still produces hits but is omitted from ``item_ids``. The
subpackage's conventions apply otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    split,
    transform,
)

from swipewatch.llm.corpus import let, deduplicate_by_key, select_texts
from swipewatch.llm.findings import SparseLookup
from swipewatch.llm.phrase_index import PhraseIndex, extract_terms, extract_words
from swipewatch.operators.bounded import SizedLookup
from swipewatch.session import spread, temporary_work_dir

WINDOW_WORDS = 13
CONTAMINATED_ONE_IN = 20


def build_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct window as a ``phrase``, with the ``item_ids`` (as strings) of the items containing it."""

    def build_phrases(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - window + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(terms, start, window), " ")
        )

    return (
        benchmark.select(
            col("item_id").cast("string"),
            explode(let(extract_terms("text"), build_phrases)).alias("phrase"),
        )
        .filter(col("phrase") != "")
        .groupBy("phrase")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return every window match: ``doc_id``, ``phrase``, ``start``, ``n_terms``, ``exact`` and ``item_ids``.

    A positive ``slop`` also includes proximity matches, where words are offset by up to that many positions.
    """
    return _find_matches(
        select_texts(deduplicate_by_key(docs)), benchmark, window, slop
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    one_in: int = CONTAMINATED_ONE_IN,
    slop: int = 0,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and a ``contaminated`` flag per document."""
    texts = select_texts(deduplicate_by_key(docs))
    hits = SparseLookup(
        _aggregate_matches(_find_matches(texts, benchmark, window, slop))
    )
    return _flag_contaminated(hits.join(_count_words(spread(texts)), "left"), one_in)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    one_in: int = CONTAMINATED_ONE_IN,
    slop: int = 0,
) -> DataFrame:
    """Drop contaminated documents, preserving all input columns."""
    docs = deduplicate_by_key(docs)
    texts = select_texts(docs)
    matched_docs = _count_words(
        SparseLookup(
            _aggregate_matches(_find_matches(texts, benchmark, window, slop))
        ).join(texts)
    )
    return SparseLookup(
        _flag_contaminated(matched_docs, one_in).filter("contaminated").select("doc_id")
    ).join(docs, "left_anti")


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    windows = SizedLookup(build_benchmark_windows(benchmark, window), ["phrase"])
    vocabulary = windows.table.select(explode(split("phrase", " ")).alias("term"))
    with temporary_work_dir(texts.sparkSession) as work_dir:
        index = PhraseIndex.build(texts, vocabulary, f"{work_dir}/postings")
        return windows.attach(index.search(windows.table, slop))


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Count the matched words and collect the item IDs per document. Words in overlapping matches count once."""
    end = col("start") + col("n_terms")
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        end - greatest("start", F.max(end).over(preceding_window)), lit(0)
    )
    item_ids = array_sort(array_distinct(flatten(collect_set("item_ids"))))
    return (
        matches.withColumn("new_words", new_words)
        .groupBy("doc_id")
        .agg(F.sum("new_words").alias("n_hit"), item_ids.alias("item_ids"))
    )


def _count_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("n_words", size(extract_words("text")).cast("long")).drop(
        "text"
    )


def _flag_contaminated(counts_with_hits: DataFrame, one_in: int) -> DataFrame:
    n_words, n_hit = col("n_words"), col("n_hit")
    return counts_with_hits.select(
        "doc_id",
        n_words,
        least(coalesce(n_hit, lit(0)), n_words).alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    ).withColumn("contaminated", (n_hit > 0) & (one_in * n_hit >= n_words))
