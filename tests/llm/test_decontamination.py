import random
import re

import pytest

from swipewatch.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from swipewatch.llm.phrase_index import PhraseIndex
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.support import collect_by_key, collect_rows


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, items, ngram_size=13):
    tokens = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        for ngram in (
            item_tokens[i : i + ngram_size]
            for i in range(max(1, len(item_tokens) - ngram_size + 1))
        ):
            for start in (
                start
                for start in range(len(tokens))
                if tokens[start : start + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
    return {
        "n_words": len(tokens),
        "n_hit": len(hit_positions),
        "item_ids": item_ids,
        "contaminated": contaminated,
    }


def make_benchmark(spark, items):
    return table(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_report_matches_brute_force_ngram_scan(spark, joins, request):
    if joins == "shuffled":
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)
    long_item = generate_text(rng, 30, 40)
    short_item = generate_text(rng, 14, 40)
    items = [(9, long_item), (10, long_item[20:]), (2, short_item), (2, "ONE")]
    items += [(3, None), (4, "..."), (None, "x"), (5, "éa"), (6, "a " * 13)]
    texts = EDGE_CASE_TEXTS + [
        long_item.upper().replace(" ", ", "),
        " ".join(long_item.split()[:12]),
        f"{generate_text(rng, 246)} {' '.join(short_item.split()[1:])} {generate_text(rng, 1)}",
        f"{generate_text(rng, 248)} {' '.join(short_item.split()[1:])}",
        f"{short_item} {generate_text(rng, 20_000)} {long_item}",
        "a " * 40,
        "Éa éA",
    ]
    report = collect_by_key(
        build_contamination_report(
            make_documents(spark, texts), make_benchmark(spark, items)
        ),
        "doc_id",
    )
    assert report == {
        doc_id: {"doc_id": doc_id, **reference_contamination(text, items)}
        for doc_id, text in enumerate(texts)
    }
    assert [
        report[len(EDGE_CASE_TEXTS) + offset]["contaminated"] for offset in range(4)
    ] == [True, False, True, False]


def test_drops_contaminated_documents(spark):
    docs = make_documents(spark, ["the quick brown fox", "the brown quick fox", None])
    assert collect_by_key(
        drop_contaminated(docs, make_benchmark(spark, [(1, "Quick, brown!")])), "doc_id"
    ).keys() == {1, 2}


def test_slop_adds_proximity_matches(spark):
    docs = make_documents(
        spark, ["x a b c", "a x b c", "a c b", "a x x b c", "a b", "b c a"]
    )
    matches = collect_rows(
        find_benchmark_matches(docs, make_benchmark(spark, [(1, "a b c")]), slop=1)
    )
    actual = sorted((row["doc_id"], row["start"], row["exact"]) for row in matches)
    assert actual == [(0, 1, True), (1, 0, False), (2, 0, False)]


def test_persisted_full_index_matches_brute_force_scan(spark, output):
    rng = random.Random(2)
    texts = [generate_text(rng, 60, 6) for _ in range(5)]
    phrases = {generate_text(rng, length, 7) for length in (1, 2, 3, 4, 4, 5, 6)}
    index = PhraseIndex.build(make_documents(spark, texts), folder=output)
    assert spark.read.parquet(output).count() == 300
    matches = collect_rows(
        index.search(table(spark, "phrase string", zip(phrases)), slop=2)
    )
    assert sorted(
        (row["doc_id"], row["phrase"], row["start"]) for row in matches
    ) == sorted(
        (doc_id, phrase, start)
        for doc_id, tokens in enumerate(map(words, texts))
        for phrase in phrases
        for start, word in enumerate(tokens)
        if word == phrase.split()[0]
        and all(
            term in tokens[max(0, pos - 2) : pos + 3]
            for pos, term in enumerate(phrase.split(), start)
        )
    )
