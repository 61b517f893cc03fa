"""Helpers for building small test corpora. All texts are synthetic."""

import random
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_arrow_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "size count rows queue target places text_hash group weight distance kept words lines node "
    "slot satisfies spans matches item_id is_leader label row token _salt _word _bits name copy "
    "family precision first"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "two words",
    "🧊 é İ ß",
    "\x00\x0b\x1c\xa0",
    "a " * 50_000,
]


@cache
def _build_vocabulary(syllables: str) -> tuple[list[str], list[float]]:
    rng = random.Random(syllables)
    lengths = [1 + (rank > 20) + rank % 3 for rank in range(6000)]
    words = ["".join(rng.choices(syllables.split(), k=length)) for length in lengths]
    return words, list(accumulate(1 / (rank + 3) for rank in range(len(words))))


def prose(
    seed: int, n_words: int, syllables: str = "ta ne ri so lu ke mi an or el pa du"
) -> str:
    """Generate synthetic sentences whose word frequencies follow Zipf's law."""
    rng, (vocabulary, cum_weights) = random.Random(seed), _build_vocabulary(syllables)
    words = rng.choices(vocabulary, cum_weights=cum_weights, k=n_words)
    separators = rng.choices([" ", ". ", ".\n"], [40, 3, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples; trailing fields are optional."""
    return spark.createDataFrame(make_arrow_table(DOCUMENT_SCHEMA, rows))


def make_docs_from_texts(spark, texts) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def evaluate_on_texts(spark, texts, expr_fn) -> list:
    """Evaluate ``expr_fn("text")`` for each text and return the values in input order."""
    docs = with_conflicting_columns(make_docs_from_texts(spark, texts))
    return collect_sorted_table(docs.select("doc_id", expr_fn("text").alias("value")))[
        "value"
    ].to_pylist()


def collect_sorted_table(df: DataFrame) -> pa.Table:
    return df.toArrow().sort_by("doc_id")


def collect_records(df: DataFrame) -> list[dict]:
    return collect_sorted_table(df).to_pylist()
