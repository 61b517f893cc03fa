"""Test the indexed secret scan against a brute-force regex scan. All credentials are fake."""

import random
import re

import pytest

from casemill.llm.secret_scan import SecretRule, SecretScanner
from casemill.llm.trigram_index import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_index,
    search_index,
    build_trigram_query,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_from_texts,
    collect_records,
    with_conflicting_columns,
)


def reference_spans(text: str | None, rules) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_secret_spans(scanner: SecretScanner, docs) -> list[list[tuple]]:
    rows = collect_records(scanner.spans(docs))
    return [[(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in rows]


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(6)
    fragments = [
        "token",
        "PassWd",
        "secret",
        "api_key",
        "APIKEY",
        "password",
        "AKIA",
        "0A1B2C3D4E",
    ]
    fragments += [
        *"==::  \"'🧊İ\n",
        "0123abcd",
        "x/y+z._-",
        "Bearer ",
        "xoxb-",
        "://u:",
        "@",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "ghp_" + "a1" * 18, "eyJabcdefgh.eyJabcdefgh.abcdefgh"]
    texts += [
        "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    ]
    texts += [
        "é" * 500 + "x" * offset + "token=abcdefghijkl" for offset in range(17, 28)
    ]
    scanner = SecretScanner()
    expected = [reference_spans(text, scanner.rules) for text in texts]
    assert {kind for spans in expected for kind, *_ in spans} == {
        rule.kind for rule in scanner.rules
    }
    assert (
        collect_secret_spans(
            scanner, with_conflicting_columns(make_docs_from_texts(spark, texts))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", AllOf(("aki", "kia"))),
        (r"(?i)\b(abc|xyz)\d+key", AllOf((AnyOf(("abc", "xyz")), "key"))),
        ("ab[cd]", AnyOf(("abc", "abd"))),
        ("(abc)+.*(xyz)*", "abc"),
        *[
            (pattern, MATCH_ALL)
            for pattern in ("[0-9a-f]{16,}", "abc|x", "ab?c", "a[^b]c", "äöü")
        ],
        *[
            (pattern, MATCH_ALL)
            for pattern in (r"\p{L}abc", "[a-c&&[b]]xy", r"\Qabc\E", "[a[b]]xy")
        ],
    ],
)
def test_query_contains_only_required_trigrams(pattern, query):
    assert build_trigram_query(pattern) == query


def satisfies(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        satisfies(text, part) for part in query.parts
    )


def test_trigram_query_has_no_false_negatives_for_random_patterns():
    rng = random.Random(7)
    atoms = [*"aabbC", "[ab]", ".", "(ab|C)", "(aba|bCb+)", "(?=a)", r"\b"]
    texts = ["".join(rng.choices("aabbC ", k=12)) for _ in range(300)]
    for _ in range(400):
        parts = rng.choices(atoms, k=rng.randint(2, 6))
        quantifiers = rng.choices(
            ["", "?", "*", "+", "{2}", "{1,3}"], [9, 1, 1, 1, 1, 1], k=6
        )
        pattern = "".join(
            f"(?:{part}){quantifier}" for part, quantifier in zip(parts, quantifiers)
        )
        query = build_trigram_query(pattern)
        assert all(
            satisfies(text, query) for text in texts if re.search(pattern, text)
        ), pattern


def test_prebuilt_full_index_supports_custom_rules(spark):
    docs = documents(
        spark, [(-70, "Key-1"), (3, "ey- key"), (64, "none"), (2**62, "a key-7")]
    )
    index = build_index(docs)
    candidates = search_index(index, [build_trigram_query(r"key-\d")]).select("slot")
    assert_same_rows(candidates, [(-70,), (3,), (2**62,)])
    scanner = SecretScanner([SecretRule("key", r"key-\d")], index)
    assert collect_secret_spans(scanner, docs) == [[], [], [], [("key", 2, 7)]]


def test_redact_masks_only_secrets_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr("casemill.operators.groups.BROADCAST_ROWS", 0)
    key = "0123456789abcdef"
    expected_by_text = {
        f'﻿🧊 token = "x{key}y"﻿ {key}': '﻿🧊 token = "[SECRET]"﻿ [SECRET]',
        f"{key} " * 20_000: "[SECRET] " * 20_000,
        "token = short": "token = short",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(
        documents(spark, [(n, t) for t in expected_by_text for n in (1, 1, None)])
    )
    redacted_df = SecretScanner().redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        (n, text, "slot") for text in expected_by_text.values() for n in (1, 1, None)
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "slot"), expected)
