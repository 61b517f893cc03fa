"""An inverted trigram index for prefiltering documents before a regular expression search.

Following Cox's description of code search (2012), a pattern is compiled to a Boolean query over
the trigrams that every match must contain. Postings are bitmaps over blocks of 64 document ids, so
a query is evaluated with bitwise AND and OR per block, and a trigram that occurs in every document
is spread over one key per block, avoiding skew. Texts and trigrams are lowercased, so one index
serves patterns of either case. Indexing and search are implemented in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    length,
    lit,
    lower,
    map_from_entries,
    shiftleft,
    shiftright,
    struct,
    substring,
    transform,
    try_element_at,
    zeroifnull,
)

from casemill.llm.expressions import null_to_empty

# A subpattern is expanded into literals only if it matches at most this many strings.
_MAX_EXPANSIONS = 8

# Texts are split into overlapping chunks of this many bytes to keep row size bounded.
_PIECE_BYTES = 1024

# Regex syntax that Java and Python both accept but interpret differently.
_AMBIGUOUS_SYNTAX_PATTERN = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-z]*[ux]")
_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple[Query, ...]


Query = str | AllOf | AnyOf

# Matches every text; used for patterns with no required trigrams.
MATCH_ALL = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every match of a Java regex satisfies, falling back to ``MATCH_ALL``."""
    if _AMBIGUOUS_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_to_query(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def slot(doc_id: Column | str) -> Column:
    """Return a document's bitmap position. Collisions can only add false-positive candidates."""
    return coalesce(doc_id, lit(0)).cast("long")


def build_index(
    docs: DataFrame, trigram_filter: Iterable[str] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``members``) for all byte trigrams or a given subset."""
    lowercased = docs.select(
        slot("doc_id").alias("slot"),
        lower(null_to_empty("text")).cast("binary").alias("bytes"),
    )
    starts = F.sequence(lit(1), length("bytes") + 1, lit(_PIECE_BYTES))
    chunks = transform(
        starts, lambda start: substring("bytes", start, _PIECE_BYTES + 2)
    )
    trigrams = (
        lowercased.select("slot", explode(chunks).alias("piece"))
        .where(length("piece") >= 3)
        .withColumn("at", explode(F.sequence(lit(1), length("piece") - 2)))
        .select("slot", substring("piece", col("at"), 3).alias("trigram"))
    )
    if trigram_filter is not None:
        trigrams = trigrams.where(
            col("trigram").cast("string").isin(sorted(trigram_filter))
        )
    return trigrams.groupBy("trigram", shiftright("slot", 6).alias("block")).agg(
        expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("members")
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``slot`` that matches any query, with one flag per query in ``satisfies``.

    Queries must not be ``MATCH_ALL``, since the index cannot filter on it.
    """
    query_trigrams = [
        trigram.encode() for trigram in sorted(trigrams_of(AnyOf(tuple(queries))))
    ]
    entry = struct(col("trigram").cast("string"), "members")
    blocks = (
        index.where(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(map_from_entries(collect_list(entry)).alias("postings"))
        .select("block", array(*map(_query_bitmap, queries)).alias("bitmaps"))
    )
    flags = transform("bitmaps", lambda bitmap: getbit(bitmap, col("bit")) == 1)
    return (
        blocks.withColumn("bit", explode(F.sequence(lit(0), lit(63))))
        .select(
            (shiftleft("block", 6) + col("bit")).alias("slot"), flags.alias("satisfies")
        )
        .where(array_contains("satisfies", True))
    )


def _query_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return zeroifnull(try_element_at("postings", lit(query)))
    bitmaps = map(_query_bitmap, query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda a, b: a.bitwiseAND(b), bitmaps)
    return reduce(lambda a, b: a.bitwiseOR(b), bitmaps)


def _all_of(clauses: Iterable[Query]) -> Query:
    required = tuple(dict.fromkeys(clause for clause in clauses if clause != MATCH_ALL))
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(clauses: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(clauses))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else AnyOf(alternatives)


def _literals_to_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _sequence_to_query(sequence: Iterable[tuple]) -> Query:
    """Expand runs of nodes that match few strings into literals, and recurse into the rest."""
    required, literals = [], {""}
    for node in sequence:
        expansions = _expand_node(*node)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
            continue
        required += [
            _literals_to_query(literals),
            MATCH_ALL if expansions else _node_to_query(*node),
        ]
        literals = expansions or {""}
    return _all_of([*required, _literals_to_query(literals)])


def _node_to_query(opcode: int, operand) -> Query:
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_to_query, operand[1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPS and operand[0] > 0):
        return _sequence_to_query(operand[-1])
    return MATCH_ALL


def _expand_node(opcode: int, operand) -> set[str] | None:
    """Return all lowercased strings a node matches, or ``None`` if too many or non-ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode is syntax.RANGE:
        first, last = operand
        return _union_expansions(
            _expand_node(syntax.LITERAL, code) for code in range(first, last + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(_expand_node(*member) for member in operand)
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, operand[1]))
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode in _REPEAT_OPS and operand[1] <= 3:
        min_count, max_count, body = operand
        return _union_expansions(
            _expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_node(*node) for node in sequence), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads and tails and len(heads) * len(tails) <= _MAX_EXPANSIONS:
        return {head + tail for head in heads for tail in tails}
    return None


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    merged: set[str] = set()
    for expansions in alternatives:
        if expansions is None or len(merged := merged | expansions) > _MAX_EXPANSIONS:
            return None
    return merged
