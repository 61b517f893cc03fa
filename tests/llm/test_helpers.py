"""Tests for the utilities shared by the corpus operators."""

import random
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from casemill.llm.batches import (
    iter_chunks,
    pack_histories,
    sum_over_tasks,
    to_terminated_bytes,
)
from casemill.llm.documents import key_columns, exclude_documents
from casemill.llm.expressions import prefix_scan
from casemill.llm.prefix_sums import add_running_totals
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpus import documents, make_docs_from_texts


def test_iter_chunks_does_not_split_texts():
    texts = ["a" * size for size in (0, 3, 50, 1, 1, 9, 0)]
    chunks = [
        chunk.to_pylist()
        for chunk in iter_chunks(pa.array([*texts, None]), chunk_bytes=8)
    ]
    assert sum(chunks, []) == [*texts, ""] and len(chunks) > 2


def test_pack_histories_does_not_cross_text_boundaries():
    content, starts = to_terminated_bytes(
        pa.array(["skipped", "abcde", "", "f"])[1:], ord(".")
    )
    packed = [
        int(value).to_bytes(4).lstrip(b"\0")
        for value in pack_histories(content, starts, 8)
    ]
    assert packed == [b"a", b"ab", b"abc", b"abcd", b"bcde", b"cde.", b".", b"f", b"f."]


def test_sums_arrays_across_tasks(spark):
    def count_lengths(acc, batch):
        np.add.at(acc, [len(text) * 9000 for text in batch["text"].to_pylist()], 1)

    docs = make_docs_from_texts(spark, ["a" * (n % 5) for n in range(100)]).repartition(
        3
    )
    total = sum_over_tasks(docs, count_lengths, (40_000,))
    assert total[::9000].tolist() == [20] * 5 and total.sum() == 100


def test_prefix_scan_computes_cumulative_sums(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 7, 8, 9, 100)]
    df = spark.createDataFrame(pa.table({"values": arrays}))
    result = collect_tuples(df.select(prefix_scan(col("values"), add)))
    assert [sums for (sums,) in result] == [list(accumulate(array)) for array in arrays]


def test_running_totals_span_range_partitions_of_skewed_key(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    totals = {"hot": 0, "cold": 0, None: 0}
    rows = [
        (rng.choice([*totals, "hot", "hot"]), position, rng.randrange(9))
        for position in range(500)
    ]
    expected = []
    for key, position, value in rows:
        totals[key] += value
        expected.append((key, position, value, totals[key]))
    df = make_df(spark, "key string, at int, value int", rng.sample(rows, len(rows)))
    assert_same_rows(
        add_running_totals(df, ["at"], {"sum": col("value")}, ["key"]), expected
    )


def test_document_key_disambiguates_null_and_duplicate_ids_by_text(spark, monkeypatch):
    monkeypatch.setattr("casemill.operators.groups.BROADCAST_ROWS", 0)
    docs = documents(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, "c"), (2, None), (3, None)]
    )
    excluded_keys = docs.where("text = 'a' OR doc_id = 2").select(*key_columns())
    result = exclude_documents(docs, excluded_keys).select("doc_id", "text")
    assert_same_rows(result, [(1, "b"), (None, "c"), (3, None)])
