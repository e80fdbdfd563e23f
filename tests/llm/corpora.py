"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from swipewatch.sources.tables import from_records

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "Éa 𝄞\x00 İx ß K", "\n\nx\n\n", "?!"]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def table(spark, schema: str, rows: Iterable[Sequence], partitions: int = 3):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return from_records(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(partitions)


def make_documents(spark, texts: Iterable[str | None]):
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    roots, edges = {node: node for node in nodes}, list(edges)
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
