"""Tests for anchor-based PII detection against reference regexes. All personal data is synthetic."""

import random
import re

from casemill.llm.pii import BASE_KINDS, pii_spans, redact_pii
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, evaluate_on_texts


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits))
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def spans_by_regex(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in evaluate_on_texts(spark, texts, pii_spans)
    ]


def test_base_kinds_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"@@...--++  ()0127aZ_%é🧊\n٣",
        "255",
        "256",
        "1.2.3",
        "x.y",
        "+49 30 1234",
    ]
    fragments += ["4111 1111 1111 1111", "0000001", "a@b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(6000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "1.2.3.4.5.6.7.8",
        "a@b.c@d.e",
        "a@b@c.d",
        "999.1.2.3.4",
    ]
    expected = list(map(spans_by_regex, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(BASE_KINDS)
    actual = [
        [span for span in spans if span[0] in BASE_KINDS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == expected


def test_detects_additional_kinds_from_schemes_and_context_keywords(spark):
    expected = {
        "to jo [at] example [dot] org today": [
            ("masked_email", "jo [at] example [dot] org")
        ],
        "mailto:jo%40example.org": [("masked_email", "jo%40example.org")],
        "from 2001:db8::8a2e:370 on": [("ip_long", "2001:db8::8a2e:370")],
        "ftp://jo:sesame@host/file": [("login", "jo:sesame")],
        "Tel.: (030) 123-4567.": [("local_phone", "(030) 123-4567")],
        "IBAN: DE89 3704 0044 0532 0130 00 BIC": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "account no. 123-456-78, SSN 000-12-3456": [
            ("account", "123-456-78"),
            ("account", "000-12-3456"),
        ],
        "IBAN DE88 3704 0044 0532 0130 00": [],
        "hotel 1234567 at 12:30:45, std::abs, x[1::2], https://example.org/a, account 12": [],
    }
    for (text, expected_matches), spans in zip(
        expected.items(), collect_pii_spans(spark, expected)
    ):
        assert [
            (kind, text[start:end]) for kind, start, end in spans
        ] == expected_matches


def test_long_anchor_runs_take_linear_time_and_later_pii_is_detected(spark):
    runs = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "@" * 200_000,
        "+1" * 100_000,
        "1:" * 100_000,
    ]
    runs += ["0" * 5000 + "256.1.1.1", "%40" * 350_000, "a%40b" * 50_000]
    actual = collect_pii_spans(spark, [f"{run}, jo@example.org" for run in runs])
    assert actual == [[("email", len(run) + 2, len(run) + 16)] for run in runs]


def test_redaction_handles_overlapping_spans_and_preserves_rows(spark):
    text = "🧊 jo@10.0.0.1 or +1 (555) 010-0199."
    docs = documents(spark, [(1, text), (1, text), (None, None), (2, "")])
    expected_text = "🧊 [EMAIL] or [PHONE]."
    redacted_df = docs.select("doc_id", redact_pii("text"))
    assert_same_rows(
        redacted_df, [(1, expected_text), (1, expected_text), (None, None), (2, "")]
    )
    assert evaluate_on_texts(spark, [], pii_spans) == []
