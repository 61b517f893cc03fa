"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digit pairs, URL schemes and cue words that
precede an identifier. A parser for each PII kind then scans outwards from the anchor to the token
boundaries and validates the candidate. Text without anchors is never parsed, and a parser never
rescans text already consumed for its kind, so the running time is linear in the text length.

Span offsets are in code points, with an exclusive end. Spans of the same kind are leftmost and
non-overlapping; spans of different kinds may overlap. A candidate that fails validation is
discarded without retrying its substrings. Null and empty texts have no spans. Both public functions
return column expressions, so every row, including duplicates, gets a result without a shuffle.
"""

from __future__ import annotations

import ipaddress
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import product
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from casemill.llm.batches import map_texts

# PII kinds that can be detected from their format alone.
BASE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = ascii_letters + digits + "._%+-"
_HOST_LABEL_CHARS = ascii_letters + digits + "-"
_URL_USERINFO_CHARS = ascii_letters + digits + "-._~%!$&'()*+,;=:"
_PHONE_SEPARATORS = " ().-"
_CUE_DELIMITERS = " :.#="

# Substitutes for "@" and "." in email addresses that are obfuscated against scraping or URL-encoded.
_OBFUSCATED_ATS = (" [at] ", "[at]", " (at) ", "(at)", "%40")
_OBFUSCATED_DOTS = (" [dot] ", "[dot]", " (dot) ", "(dot)", ".")

# URL schemes that can include credentials, and cue words that precede a phone or account number.
_URL_SCHEMES = (
    "http",
    "https",
    "ftp",
    "ssh",
    "smtp",
    "imap",
    "ldap",
    "mysql",
    "postgresql",
    "redis",
)
_PHONE_CUES = ("tel", "telephone", "phone", "mobile", "fax", "sms")
_ACCOUNT_CUES = ("account", "acct", "konto", "ssn", "passport", "customer", "patient")
_NUMBER_LABELS = ("number", "no", "nr", "id")

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class _Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool


# A parser takes the text, the anchor's start and end offsets, and the first unconsumed offset.
_Parser = Callable[[str, int, int, int], _Candidate | None]


def pii_spans(text: Column | str) -> Column:
    """Return an array of ``(kind, start, end)`` spans, sorted in ``KINDS`` order, then by start."""
    automaton = _build_automaton()

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_spans(automaton, t) for t in texts.to_pylist()], _SPANS_TYPE
        )

    return map_texts(
        text, find_batch_spans, "array<struct<kind: string, start: long, end: long>>"
    )


def redact_pii(text: Column | str) -> Column:
    """Replace each PII span with a placeholder for its kind, e.g. ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged and labelled with the kind of the first span.
    """
    automaton = _build_automaton()

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            ["".join(_iter_redacted_parts(automaton, t)) for t in texts.to_pylist()],
            texts.type,
        )

    return when(isnotnull(text), map_texts(text, redact_batch, "string"))


def _find_spans(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, int, int]]:
    spans, consumed_until = [], [0] * len(KINDS)
    for last_idx, (kind_idx, length) in automaton.iter(text):
        start = last_idx + 1 - length
        if start < consumed_until[kind_idx]:
            continue
        if candidate := _PARSERS[kind_idx](
            text, start, last_idx + 1, consumed_until[kind_idx]
        ):
            consumed_until[kind_idx] = candidate.end
            if candidate.is_valid:
                spans.append((kind_idx, candidate.start, candidate.end))
    return [(KINDS[kind_idx], start, end) for kind_idx, start, end in sorted(spans)]


def _iter_redacted_parts(automaton: ahocorasick.Automaton, text: str) -> Iterator[str]:
    cursor = 0
    for kind, start, end in sorted(
        _find_spans(automaton, text), key=lambda span: span[1]
    ):
        if start >= cursor:
            yield f"{text[cursor:start]}[{kind.upper()}]"
        cursor = max(cursor, end)
    yield text[cursor:]


def _scan_right(text: str, pos: int, charset: str) -> int:
    while pos < len(text) and text[pos] in charset:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, charset: str, floor: int) -> int:
    while pos > floor and text[pos - 1] in charset:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, charset: str, separators: Iterable[str], most: float = math.inf
) -> tuple[list[str], int]:
    """Return up to ``most`` runs of ``charset`` joined by single separators, and their end offset."""
    groups, end = [], pos
    while len(groups) < most and (group_end := _scan_right(text, pos, charset)) > pos:
        groups.append(text[pos:group_end])
        end = group_end
        pos = group_end + next(
            (len(sep) for sep in separators if text.startswith(sep, group_end)), 0
        )
    return groups, end


def _parse_email(
    text: str, start: int, end: int, floor: int, dots: Iterable[str] = "."
) -> _Candidate | None:
    """Parse an email address, validating the host first as the local part may hold more anchors."""
    labels, span_end = _scan_groups(text, end, _HOST_LABEL_CHARS, dots)
    span_start = (
        _scan_left(text, start, _MAILBOX_CHARS, floor) if len(labels) > 1 else start
    )
    return _Candidate(span_start, span_end, True) if span_start < start else None


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    span_start = _scan_left(text, start, digits, floor)
    octets, span_end = _scan_groups(text, span_start, digits, ".", most=4)
    in_range = all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets
    )
    return _Candidate(span_start, span_end, in_range) if len(octets) == 4 else None


def _parse_card(text: str, start: int, end: int, floor: int) -> _Candidate:
    groups, span_end = _scan_groups(text, start, digits, " -")
    number = "".join(groups)
    return _Candidate(start, span_end, 16 <= len(number) <= 19 and _passes_luhn(number))


def _passes_luhn(number: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (doubled_sum + sum(map(int, number[::-2]))) % 10 == 0


def _parse_phone(
    text: str, start: int, end: int, floor: int, fewest: int = 8
) -> _Candidate:
    span_end = _scan_left(
        text, _scan_right(text, end, digits + _PHONE_SEPARATORS), _PHONE_SEPARATORS, end
    )
    return _Candidate(
        start, span_end, fewest <= sum(c in digits for c in text[start:span_end]) <= 15
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _Candidate:
    span_start = _scan_left(text, start, hexdigits + ":", floor)
    span_end = _scan_right(text, end, hexdigits + ":")
    address = text[span_start:span_end]
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return _Candidate(span_start, span_end, False)
    # Avoid false positives: scope operators and slices such as a::b or [1::2] are also valid IPv6.
    is_delimited = not (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    return _Candidate(
        span_start, span_end, is_delimited and sum(c in digits for c in address) >= 3
    )


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> _Candidate:
    span_end = _scan_right(text, end, _URL_USERINFO_CHARS)
    return _Candidate(end, span_end, span_end > end and text.startswith("@", span_end))


def _make_cue_parser(parser: _Parser) -> _Parser:
    """Wrap ``parser`` to start after a whole-word cue and an optional label such as "no.:"."""

    def parse(text: str, start: int, end: int, floor: int) -> _Candidate | None:
        if text[start - 1 : start].isalnum():
            return None
        pos = _scan_right(text, end, _CUE_DELIMITERS)
        word_end = _scan_right(text, pos, ascii_letters + digits)
        if text[pos:word_end].lower() in _NUMBER_LABELS:
            pos = _scan_right(text, word_end, _CUE_DELIMITERS)
        return parser(text, pos, pos, floor)

    return parse


def _parse_iban(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    """Match the longest run of groups with a valid checksum, as a capitalised word may follow."""
    groups, _ = _scan_groups(text, start, ascii_uppercase + digits, " ", most=9)
    for n_groups in range(len(groups), 0, -1):
        iban = "".join(groups[:n_groups])
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1:
                return _Candidate(start, start + len(iban) + n_groups - 1, True)
    return None


def _parse_account(text: str, start: int, end: int, floor: int) -> _Candidate:
    groups, span_end = _scan_groups(text, start, ascii_uppercase + digits, "-/")
    return _Candidate(
        start, span_end, 6 <= sum(c in digits for c in "".join(groups)) <= 20
    )


def _concat_product(*parts: Iterable[str]) -> list[str]:
    return ["".join(combination) for combination in product(*parts)]


def _case_variants(words: Iterable[str]) -> list[str]:
    return [variant for word in words for variant in (word, word.title(), word.upper())]


# Maps each PII kind to its anchors and parser.
_GRAMMAR: dict[str, tuple[list[str], _Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (_concat_product(digits, ".", digits), _parse_ipv4),
    "card": (_concat_product(digits, ("", " ", "-"), digits), _parse_card),
    "phone": (_concat_product("+", digits), _parse_phone),
    "masked_email": (
        _case_variants(_OBFUSCATED_ATS),
        partial(_parse_email, dots=_OBFUSCATED_DOTS),
    ),
    "ip_long": (["::", *_concat_product(hexdigits, ":", hexdigits)], _parse_ipv6),
    "login": (
        _concat_product(_case_variants(_URL_SCHEMES), ["://"]),
        _parse_url_credentials,
    ),
    "local_phone": (
        _concat_product(_case_variants(_PHONE_CUES), _CUE_DELIMITERS),
        _make_cue_parser(partial(_parse_phone, fewest=7)),
    ),
    "iban": (
        _concat_product(_case_variants(["iban"]), _CUE_DELIMITERS),
        _make_cue_parser(_parse_iban),
    ),
    "account": (
        _concat_product(_case_variants(_ACCOUNT_CUES), _CUE_DELIMITERS),
        _make_cue_parser(_parse_account),
    ),
}
KINDS = tuple(_GRAMMAR)
_PARSERS = [parser for _, parser in _GRAMMAR.values()]


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind_idx, (anchors, _) in enumerate(_GRAMMAR.values()):
        for anchor in anchors:
            automaton.add_word(anchor, (kind_idx, len(anchor)))
    automaton.make_automaton()
    return automaton
