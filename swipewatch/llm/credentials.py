"""Find secrets in text, and link the parts of multipart credentials. DataFrame functions only.

A credential has up to three *roles*: an identifier, a secret and an endpoint. Parts of a *strong* kind are always
reported. A *weak* kind, such as a user name, a short password or an address, is too common to report alone, and counts
only if it is linked. Two parts are linked if they have different roles, do not overlap, lie at most ``reach``
characters apart in the same scope, and at least one of them is strong or a secret. A blank line or a ``[section]``
header starts a new scope.

Positions count code points from 0, with the end excluded. Matches of one kind are leftmost and do not overlap; equal
starts go in the order of ``KINDS``. Null and empty texts hold nothing. The subpackage's rules cover the rest.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from swipewatch.llm.corpus import let, deduplicate_by_key, select_texts
from swipewatch.session import materialize, spread

MAX_LINK_DISTANCE = 256


@dataclass(frozen=True)
class CredentialRule:
    """A kind of part. The span is the pattern's one group, which ends the match; spans of other lengths are dropped."""

    name: str
    role: str
    pattern: str
    strong: bool = False
    shortest: int = 1
    longest: int = 2**31 - 1


# These classes are tried at every character. Spelled out, they become one table lookup instead of a chain of ranges.
_HEX = string.digits + "abcdef"
_BASE64 = string.ascii_letters + string.digits + "+/"
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
# A look at the first letter saves trying each name in turn.
_SECRET_ASSIGNMENT_PATTERN = rf"(?i)(?=[psta])(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)"
_ACCOUNT_ASSIGNMENT_PATTERN = rf"(?i)(?=[ulck])(?:user(?:_?name)?|login|client_?id|key_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]+)"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*(?::[0-9]{1,5})?"

CREDENTIAL_RULES = (
    CredentialRule(
        "assign", "secret", _SECRET_ASSIGNMENT_PATTERN, strong=True, shortest=12
    ),
    CredentialRule("access", "identifier", r"(AKIA[A-Z0-9]{14,})", strong=True),
    CredentialRule("hex", "secret", rf"([{_HEX}]{{16,}})", strong=True),
    CredentialRule(
        "short_assign", "secret", _SECRET_ASSIGNMENT_PATTERN, shortest=4, longest=11
    ),
    CredentialRule(
        "bare_key", "secret", rf"(?<![{_BASE64}])([{_BASE64}]{{40,}})", longest=40
    ),
    CredentialRule("account", "identifier", _ACCOUNT_ASSIGNMENT_PATTERN, shortest=2),
    CredentialRule(
        "host",
        "endpoint",
        rf"(?i)(?=[hse])(?:host|server|endpoint){_ASSIGNMENT_PATTERN}((?>{_HOST_PATTERN}))(?!://)",
        shortest=2,
    ),
    CredentialRule(
        "url_host",
        "endpoint",
        rf"://(?:[^\s/@]{{1,200}}@)?({_HOST_PATTERN})",
        shortest=2,
    ),
    CredentialRule(
        "address",
        "endpoint",
        r"([0-9](?<![0-9.][0-9])[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?)(?!\.?[0-9])",
    ),
)
_SCOPE_BREAK = CredentialRule(
    "scope_break", "", r"(\n[\x20\t\r]*(?=\n|\[[^\]\n]{1,100}\][\x20\t\r]*\n))"
)


def find_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """One row per reported part: ``doc_id``, ``kind``, ``role``, ``strong``, ``start``, ``end`` and ``linked_roles``.

    ``linked_roles`` lists the roles of the parts that it is linked with, so two of them mark a complete credential.
    ``match_start`` is where the whole match begins, which for a setting is at its name and not at its value.
    """
    return _find_reportable_parts(select_texts(deduplicate_by_key(docs)), reach).drop(
        "number"
    )


def find_secrets_by_document(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Per document, its ``parts`` in order, each with the fields of ``find_secrets``."""
    texts = select_texts(deduplicate_by_key(docs))
    part = struct(
        "start",
        "number",
        "end",
        "kind",
        "role",
        "strong",
        "linked_roles",
        "match_start",
    )
    in_order = transform(
        sort_array(collect_list(part)), lambda each: each.dropFields("number")
    )
    found = (
        _find_reportable_parts(texts, reach)
        .groupBy("doc_id")
        .agg(in_order.alias("parts"))
    )
    return (
        texts.select("doc_id")
        .join(found, "doc_id", "left")
        .withColumn("parts", coalesce("parts", array()))
    )


def _find_reportable_parts(texts: DataFrame, reach: int) -> DataFrame:
    if reach < 1:
        raise ValueError("The reach must be at least one character.")
    parts = materialize(_extract_candidate_parts(texts))
    return (
        parts.join(
            _link_nearby_parts(parts, reach), ["doc_id", "number", "start"], "left"
        )
        .filter(col("strong") | col("linked_roles").isNotNull())
        .withColumn("linked_roles", coalesce("linked_roles", array()))
        .select(
            "doc_id",
            "number",
            "kind",
            "role",
            "strong",
            "start",
            "end",
            "linked_roles",
            "match_start",
        )
    )


def _extract_candidate_parts(texts: DataFrame) -> DataFrame:
    """Every candidate part with its span and scope. Scope breaks are only looked for in texts that have a part."""
    kinds = (*CREDENTIAL_RULES, _SCOPE_BREAK)

    def with_breaks(found: Column) -> Column:
        return when(
            size(found) > 0,
            concat(found, _extract_rule_matches(len(CREDENTIAL_RULES), _SCOPE_BREAK)),
        )

    def of_kind(field: str) -> Column:
        return lit([getattr(kind, field) for kind in kinds])[col("number")]

    found = let(
        concat(
            *(
                _extract_rule_matches(number, kind)
                for number, kind in enumerate(CREDENTIAL_RULES)
            )
        ),
        with_breaks,
    )
    is_break = col("number") == len(CREDENTIAL_RULES)
    document = Window.partitionBy("doc_id")
    return (
        spread(texts)
        .select("doc_id", inline(found))
        .repartition("doc_id")
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy("doc_id", "number").orderBy("place")
            ),
        )
        .withColumns(
            {
                "start": col("end") - col("length"),
                "match_start": col("end") - col("matched"),
            }
        )
        .withColumn("scope", count_if(is_break).over(document.orderBy("start")))
        .filter(
            ~is_break & col("length").between(of_kind("shortest"), of_kind("longest"))
        )
        .withColumns(
            {
                "kind": of_kind("name"),
                "role": of_kind("role"),
                "strong": of_kind("strong"),
            }
        )
        .drop("place", "advance", "length", "matched")
    )


def _extract_rule_matches(number: int, kind: CredentialRule) -> Column:
    """For each match of a kind: its place, how far it ends beyond the one before, its length and its span's.

    No function returns the positions of all matches, so they are rebuilt from the matches and the gaps between them.
    """
    pattern = lit(kind.pattern)

    def measured(match: Column, place: Column) -> Column:
        gap, whole, span = (length(match[name]) for name in ("gap", "whole", "span"))
        fields = {
            "number": lit(number),
            "place": place,
            "advance": gap + whole,
            "matched": whole,
            "length": span,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def located(spans: Column) -> Column:
        gaps = F.slice(split("text", kind.pattern), 1, size(spans))
        zipped = arrays_zip(gaps, regexp_extract_all("text", pattern, 0), spans)
        named = zipped.cast("array<struct<gap: string, whole: string, span: string>>")
        return when(size(spans) > 0, transform(named, measured)).otherwise(array())

    return let(regexp_extract_all("text", pattern, 1), located)


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The interval join: per linked part, the roles of its partners.

    Parts are joined on cells of ``reach`` characters, so a part meets a bounded number of others even in a text that
    is full of them. Each pair is found once: in the cell where the later part starts.
    """
    cell = floor(col("end") / reach)
    part = struct(
        "number",
        "start",
        "end",
        "role",
        (col("strong") | (col("role") == "secret")).alias("telling"),
    )
    earlier = parts.select(
        "doc_id",
        "scope",
        explode(array(cell, cell + 1)).alias("cell"),
        part.alias("one"),
    )
    later = parts.select(
        "doc_id",
        "scope",
        floor(col("start") / reach).alias("cell"),
        part.alias("other"),
    )
    one, other = col("one"), col("other")
    both_ways = (
        struct(own["number"], own["start"], partner["role"])
        for own, partner in ((one, other), (other, one))
    )
    return (
        earlier.join(later, ["doc_id", "scope", "cell"])
        .filter((other["start"] - one["end"]).between(0, reach))
        .filter((one["role"] != other["role"]) & (one["telling"] | other["telling"]))
        .select("doc_id", inline(array(*both_ways)))
        .groupBy("doc_id", "number", "start")
        .agg(sort_array(collect_set("role")).alias("linked_roles"))
    )
