"""Detect and redact credentials using regular expressions with a trigram index prefilter.

Each rule's pattern is compiled to a Boolean trigram query. The postings of those trigrams identify
candidate documents, and the regex runs only on those candidates. A rule with no required trigrams,
such as a bare run of hexadecimal digits, runs on every document. Implemented entirely in Spark SQL.

Spans are half-open ranges of code points. Matches of a single rule are leftmost and
non-overlapping; a match whose secret is too short is dropped without retrying its substrings. Null
and empty texts have no spans. Each input row produces one output row, whether its id is null,
duplicated or unique, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from casemill.llm.documents import prepare_decision_join
from casemill.llm.expressions import let, prefix_scan
from casemill.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    search_index,
    slot,
    build_trigram_query,
    trigrams_of,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must never match the empty string.

    The secret is capture group ``secret_group``. It must end where the match ends and be at least
    ``min_length`` characters long.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids and bare hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials identifiable by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("repository_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?<!\w)Bearer\x20+([A-Za-z0-9._~+/=-]{20,})", secret_group=1
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@\x5B]++)(?=@)", secret_group=1),
)

MASK = "[SECRET]"

_SPANS_DDL = (
    "array<struct<start: int, rank: int, kind: string, end: int, secret_start: int>>"
)


@dataclass(frozen=True)
class SecretScanner:
    """Scan documents with a set of rules, optionally using a prebuilt ``build_index`` result.

    If no index is given, only the trigrams that the rules require are indexed.
    """

    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
    index: DataFrame | None = None

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for each row, with spans sorted by start, then rule.

        Each span has the ``start`` and ``end`` of the match, the ``rank`` and ``kind`` of its rule,
        and ``secret_start``.
        """
        dfs = [
            df.select("doc_id", spans_col.alias("spans"))
            for df, spans_col, _ in self._scan(docs)
        ]
        return reduce(DataFrame.union, dfs)

    def redact(self, docs: DataFrame, mask: str = MASK) -> DataFrame:
        """Replace each secret in ``text`` with ``mask``, keeping all rows and columns of ``docs``.

        Overlapping secrets are merged into one mask. In an assignment, only the value is masked.
        """
        text = col("text")

        def redact_text(spans_col: Column) -> Column:
            return when(size(spans_col) > 0, _masked(text, spans_col, mask)).otherwise(
                text
            )

        dfs = [
            df.withColumn("text", let(spans_col, redact_text)).drop(*helper_cols)
            for df, spans_col, helper_cols in self._scan(docs)
        ]
        return reduce(DataFrame.union, dfs)

    def _scan(
        self, docs: DataFrame
    ) -> Iterator[tuple[DataFrame, Column, list[Column]]]:
        """Yield disjoint subsets of ``docs``, each with its spans expression and helper columns."""
        queries = {rule: build_trigram_query(rule.pattern) for rule in self.rules}
        indexed_queries = {
            rule: query for rule, query in queries.items() if query != MATCH_ALL
        }
        if indexed_queries:
            query_trigrams = set().union(*map(trigrams_of, indexed_queries.values()))
            index = (
                build_index(docs, query_trigrams) if self.index is None else self.index
            )
            hits = search_index(index, list(indexed_queries.values()))
            hits, candidate_docs, docs = prepare_decision_join(
                docs, hits, "candidates", slot("doc_id")
            )
            joined = candidate_docs.join(hits, slot("doc_id") == hits["slot"], "left")
            # Coerce null to false: only a literal false short-circuits the regex evaluation.
            flags = {
                rule: hits["satisfies"][i].eqNullSafe(True)
                for i, rule in enumerate(indexed_queries)
            }
            yield joined, self._verified(flags), [hits["slot"], hits["satisfies"]]
        yield docs, self._verified(dict.fromkeys(indexed_queries, lit(False))), []

    def _verified(self, flags: Mapping[SecretRule, Column]) -> Column:
        """Return a row's sorted spans for all rules whose candidate flag is true or absent."""
        is_candidate = {**dict.fromkeys(self.rules, lit(True)), **flags}
        text = col("text")
        empty_spans = array().cast(_SPANS_DDL)
        spans_by_rule = [
            when(
                is_candidate[rule] & text.rlike(rule.pattern),
                _find_rule_spans(text, rule, rank),
            )
            for rank, rule in enumerate(self.rules)
        ]
        spans = concat(
            empty_spans,
            *[rule_spans.otherwise(empty_spans) for rule_spans in spans_by_rule],
        )
        return sort_array(spans)


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return one rule's spans. End offsets are the cumulative sum of gap and match lengths."""

    def group_lengths(group: int) -> Column:
        captures = regexp_extract_all(text, lit(rule.pattern), group)
        return transform(captures, lambda capture: length(capture))

    # The text after the last match adds an all-null element, which the filter below drops.
    deltas = zip_with(
        split(text, rule.pattern), group_lengths(0), lambda gap, n: length(gap) + n
    )
    matches = arrays_zip(
        prefix_scan(deltas, add).alias("end"),
        group_lengths(0).alias("whole"),
        group_lengths(rule.secret_group).alias("secret"),
    )
    return transform(
        F.filter(matches, lambda match: match.secret >= rule.min_length),
        lambda match: struct(
            (match.end - match.whole).alias("start"),
            lit(rank).alias("rank"),
            lit(rule.kind).alias("kind"),
            match.end.alias("end"),
            (match.end - match.secret).alias("secret_start"),
        ),
    )


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """Replace secrets with ``mask``, slicing in UTF-32 to avoid rescanning from the text start."""
    secrets = sort_array(
        transform(
            spans, lambda s: struct(s.secret_start.alias("start"), s.end.alias("end"))
        )
    )
    running_max_end = prefix_scan(array_prepend(secrets.getField("end"), 0), greatest)
    utf32_text = encode(text, "UTF-32")

    def join_segments(bindings: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(bindings.wide, 4 * start + 1, 4 * (end - start))
            # The decoder strips one byte order mark, so prepend one to preserve any in the text.
            return decode(concat(lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32")

        segments = zip_with(
            bindings.reach,
            secrets.getField("start"),
            lambda pos, start: when(
                start >= pos, concat(slice_text(pos, start), lit(mask))
            ).when(start.isNull(), slice_text(pos, length(text))),
        )
        return array_join(segments, "")

    return let(
        struct(utf32_text.alias("wide"), running_max_end.alias("reach")), join_segments
    )
