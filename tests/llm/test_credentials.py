"""Tests for credential detection. All credentials, hosts and addresses are fake."""

import random
import re

from swipewatch.llm.credentials import (
    CREDENTIAL_RULES,
    find_secrets,
    find_secrets_by_document,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import collect_by_key, collect_rows

ACCESS = "AKIA" + "MADEUP00" * 2
BARE_KEY = "MadeUp/Key" * 4
FRAGMENTS = [
    *(
        "password=",
        "TOKEN' : \"",
        "api_key:",
        "ſecret=",
        "user=",
        "host=",
        "https://",
        "AKIA",
        ACCESS,
        BARE_KEY,
    ),
    *(
        "0123456789abcdef",
        "deadbeef",
        "db.example",
        "192.0.2.7",
        "Z" * 13,
        " ",
        " ",
        "𝄞",
        "\n",
        "\n\n",
        "\n[next]\n",
    ),
]


def reference_strong_spans(text, group=1):
    """Match the strong rules with plain regexes. Return value spans, or full match spans if ``group`` is 0."""
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    matches = [
        (kind, min_length, match)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span(group))
        for kind, min_length, match in matches
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_reported_spans(text, max_gap):
    """Return the spans of strong and linked credential parts using brute-force pairwise comparison."""
    parts = [
        (rule, *match.span(1))
        for rule in CREDENTIAL_RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.shortest <= len(match[1]) <= rule.longest
    ]
    linked_parts = {
        part
        for left in parts
        for right in parts
        for part in (left, right)
        if 0 <= right[1] - left[2] <= max_gap
        and left[0].role != right[0].role
        and any(rule.strong or rule.role == "secret" for rule in (left[0], right[0]))
        and not re.search(r"\n *(\[next\])?\n", text[left[2] : right[1]])
    }
    return sorted(
        (rule.name, start, end)
        for rule, start, end in parts
        if rule.strong or (rule, start, end) in linked_parts
    )


def test_spans_match_regex_and_pairwise_references(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(500)
    ]
    rows = collect_by_key(
        find_secrets_by_document(make_documents(spark, texts), reach=20), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        spans = {
            (part["kind"], part["start"], part["end"]): part["strong"]
            for part in rows[doc_id]["parts"]
        }
        assert [
            span for span, is_strong in spans.items() if is_strong
        ] == reference_strong_spans(text or "")
        assert sorted(spans) == reference_reported_spans(text or "", 20)


def test_weak_parts_require_nearby_complementary_part_in_same_scope(spark):
    texts = [
        "host=db.example user=alex password=short1",
        f"{ACCESS}\n{BARE_KEY}",
        f"password=short1 {BARE_KEY}",
        "user=alex at 192.0.2.7",
        "user=alex\n\npassword=short1",
        "[one]\nuser=alex\n[two]\npassword=short1",
        f"user=alex{' ' * 300}password=short1",
    ]
    findings = collect_rows(find_secrets(make_documents(spark, texts)))
    assert {
        (row["doc_id"], texts[row["doc_id"]][row["start"] : row["end"]]): row[
            "linked_roles"
        ]
        for row in findings
    } == {
        (0, "db.example"): ["secret"],
        (0, "alex"): ["secret"],
        (0, "short1"): ["endpoint", "identifier"],
        (1, ACCESS): ["secret"],
        (1, BARE_KEY): ["identifier"],
    }


def test_finds_all_credentials_in_long_text(spark):
    assert (
        find_secrets(
            make_documents(spark, ["é user=alex password=short1\n" * 20_000])
        ).count()
        == 40_000
    )
