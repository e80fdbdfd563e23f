import random
import re

import pytest
from pyspark.sql.functions import length

from swipewatch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_by_key


def colliding(text):
    return (length(text) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_groups_by_full_content_regardless_of_hash_collisions(
    spark, digest, no_broadcasts
):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    texts = (
        EDGE_CASE_TEXTS
        + ["hot  text"] * 200
        + [
            long_text + "a",
            long_text + "b",
            long_text.replace(" ", "\n") + "a",
            "hot text",
        ]
    )
    texts += ["".join(rng.choices("aA \t\n\x0b\x0c\r", k=3)) for _ in range(300)]
    rng.shuffle(texts)
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    rows = collect_by_key(
        find_exact_duplicates(make_documents(spark, texts), salts=2, digest=digest),
        "doc_id",
    )
    assert {
        doc_id: (row["keep_id"], row["group_size"], row["kept"])
        for doc_id, row in rows.items()
    } == {
        doc_id: (
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
        )
        for doc_id, text in enumerate(normalized)
    }


def test_keeps_first_occurrence_with_original_text(spark):
    deduped_df = drop_exact_duplicates(
        make_documents(spark, ["a  b", "a b", " a b", None, ""])
    )
    assert sorted(deduped_df.collect()) == [(0, "a  b"), (2, " a b"), (3, None)]
