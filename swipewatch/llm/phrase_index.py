"""A distributed positional inverted index with exact phrase and proximity search, using only DataFrame functions."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_min,
    bit_or,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from swipewatch.llm.corpus import let
from swipewatch.llm.findings import SparseLookup, KeyBloomFilter
from swipewatch.operators.bounded import SizedLookup, prepare_join_side
from swipewatch.session import materialize, spread, materialize_to_parquet

# Match everything except ASCII punctuation, whitespace and control characters. Listing them individually rather than
# as ranges lets the regex engine test them with a single table lookup.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
NUM_RAREST_TERMS = 3


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def as_term(word: Column) -> Column:
    """Lowercase the ASCII letters in a word, leaving all other characters unchanged."""
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_terms(text: Column | str) -> Column:
    return transform(extract_words(text), as_term)


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index of ``texts``. ``postings`` holds each word's ``term``, ``doc_id`` and 0-based ``position``.

    The index is partitioned by document: each task inverts its own texts into a file of term-contiguous posting
    lists. Building it needs no shuffle, and a frequent term's posting list is distributed across all files.
    """

    texts: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        texts: DataFrame,
        vocabulary: DataFrame | None = None,
        folder: str | None = None,
    ) -> PhraseIndex:
        """Index ``texts`` (unique ``doc_id``, ``text``) into a new ``folder``, by default under the shared directory.

        If a ``vocabulary`` (a single ``term`` column) is given, only its posting lists are stored, so only phrases
        made up of those terms can be found.
        """
        words = spread(texts).select(
            "doc_id", posexplode(extract_words("text")).alias("position", "word")
        )
        postings = words.select(
            as_term(col("word")).alias("term"), "doc_id", "position"
        )
        if vocabulary is not None:
            vocab_terms = vocabulary.distinct().withColumn("wanted", lit(True))
            postings = (
                _get_postings(vocab_terms, postings).filter("wanted").drop("wanted")
            )
        # A single numeric sort key lets Spark use radix sort.
        return cls(
            texts,
            materialize_to_parquet(
                postings.sortWithinPartitions(F.hash("term")), folder
            ),
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of the distinct ``phrase`` values, which are terms joined by single spaces.

        A phrase matches at ``start`` if its first term is at that position and every other term is within ``slop``
        words of its expected position. Returns ``doc_id``, ``phrase``, ``start``, ``n_terms`` and ``exact`` (true if
        every term is at its expected position).

        The posting lists of a phrase's rarest terms are shifted by the terms' offsets and intersected. The few
        remaining candidates are verified against the document text, so the long posting lists of common terms are
        never joined. The postings are read eagerly, so the result does not depend on them once this method returns.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative.")
        distinct_phrases = phrases.select("phrase").distinct()
        phrases_with_ids = materialize(
            distinct_phrases.withColumn("number", monotonically_increasing_id())
        )
        candidates = (
            SizedLookup(phrases_with_ids, ["number"])
            .attach(self._intersect(self._rarest_terms(phrases_with_ids), slop))
            .groupBy("doc_id")
            .agg(collect_list(struct("phrase", "start")).alias("places"))
        )

        def verify_candidates(doc_terms: Column) -> Column:
            return array_compact(
                transform(
                    "places",
                    lambda candidate: _verify_match(doc_terms, candidate, slop),
                )
            )

        return (
            SparseLookup(candidates)
            .join(self.texts)
            .select("doc_id", inline(let(extract_terms("text"), verify_candidates)))
        )

    def _rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Select the rarest terms of each phrase, each with its offset, a bit flag and the phrase's full bitmask."""
        terms = phrases.select(
            "number", posexplode(split("phrase", " ")).alias("offset", "term")
        )
        posting_counts = self.postings.groupBy("term").agg(count("*").alias("length"))
        phrase_window = Window.partitionBy("number")
        return (
            terms.join(prepare_join_side(posting_counts), "term", "left")
            .withColumn(
                "all_indexed", bool_and(col("length").isNotNull()).over(phrase_window)
            )
            .withColumn(
                "rank", row_number().over(phrase_window.orderBy("length", "offset"))
            )
            .filter(col("all_indexed") & (col("rank") <= NUM_RAREST_TERMS))
            .withColumn("bit", expr("shiftleft(1L, rank)"))
            .select(
                "term",
                "number",
                "offset",
                "bit",
                F.sum("bit").over(phrase_window).alias("all_bits"),
            )
        )

    def _intersect(self, probe_terms: DataFrame, slop: int) -> DataFrame:
        """Intersect the posting lists of each phrase's probe terms to find candidate start positions."""
        start = col("position") - col("offset")
        return (
            _get_postings(probe_terms, self.postings)
            .filter(col("number").isNotNull())
            .withColumn(
                "start",
                explode(sequence(start - slop, start + slop)) if slop else start,
            )
            .filter(col("start") >= 0)
            .groupBy("doc_id", "number", "start", "all_bits")
            .agg(bit_or("bit").alias("bits"))
            .filter(col("bits") == col("all_bits"))
        )


def _get_postings(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Join the columns of ``terms`` onto their postings. Unmatched postings may remain, with nulls in those columns.

    If ``terms`` is too large to broadcast, a Bloom filter drops nearly all unmatched postings before the shuffle.
    """
    lookup = SizedLookup(terms, ["term"])
    if not lookup.is_small:
        postings, _ = KeyBloomFilter(lookup.table, "term").split(postings)
    return lookup.attach(postings)


def _verify_match(doc_terms: Column, candidate: Column, slop: int) -> Column:
    """Check a candidate against the document's terms and return a match struct, or null if it does not match."""
    start = candidate["start"]

    def is_within_slop(term: Column, offset: Column) -> Column:
        term_slop = when(offset == 0, 0).otherwise(slop)
        min_pos = greatest(start + offset - term_slop, lit(0))
        return array_contains(
            F.slice(doc_terms, min_pos + 1, start + offset + term_slop + 1 - min_pos),
            term,
        )

    def match_phrase(phrase_terms: Column) -> Column:
        is_exact = F.slice(doc_terms, start + 1, size(phrase_terms)) == phrase_terms
        is_match = (
            array_min(transform(phrase_terms, is_within_slop)) if slop else is_exact
        )
        fields = {
            "phrase": candidate["phrase"],
            "start": start,
            "n_terms": size(phrase_terms),
            "exact": is_exact,
        }
        return when(
            is_match, struct(*(value.alias(name) for name, value in fields.items()))
        )

    return let(split(candidate["phrase"], " "), match_phrase)
