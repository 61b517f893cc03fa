"""End-to-end tests for the five pipeline stages on a synthetic corpus with one defect per stage."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from casemill.llm import decontamination, queries
from tests.helpers import make_arrow_table, make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_from_texts,
    prose,
    collect_records,
    with_conflicting_columns,
)

BENCHMARK_ITEM = prose(777, 30)
SHORT_BENCHMARK_ITEM = "sorilu kemian padutane"
SECRET = "made-up-credential"
CLEAN_DOCS = [(n, prose(n, 150), "xx", ("a", "b", None)[n % 3]) for n in range(60)]
BAD_DOCS_BY_STAGE = {
    "quality_rules": [(100, prose(100, 90).upper()), *enumerate(EDGE_CASE_TEXTS, 101)],
    "simhash_near_dedup": [
        (200, CLEAN_DOCS[0][1].replace(" ", "  ")),
        (None, CLEAN_DOCS[1][1]),
    ],
    "benchmark_decontamination": [
        (300, f"{prose(300, 100)} {BENCHMARK_ITEM} {prose(301, 40)}"),
        (301, f"{prose(302, 100)} {SHORT_BENCHMARK_ITEM} {prose(303, 40)}"),
    ],
}
DOC_WITH_SECRET = (400, f"{prose(400, 150)} password: {SECRET}", "xx", "a")


def write_corpus(data_dir, rows) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), data_dir / "documents.parquet"
    )
    items = make_arrow_table(
        "item_id bigint, text string",
        enumerate([BENCHMARK_ITEM, SHORT_BENCHMARK_ITEM, "ta", "the"]),
    )
    pq.write_table(items, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[2],
        DOC_WITH_SECRET,
        *[row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs],
    ]
    data_dir, docs = write_corpus(tmp_path, []), with_conflicting_columns(
        documents(spark, rows)
    )
    columns = docs.columns
    expected_ids = {row[0] for row in rows}
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        expected_ids -= {doc_id for doc_id, _ in BAD_DOCS_BY_STAGE.get(name, [])}
        assert (
            docs.columns == columns
            and {row["doc_id"] for row in collect_records(docs)} == expected_ids
        )

    *clean_rows, masked_row = collect_records(docs)
    assert [row["text"] for row in clean_rows] == [text for _, text, *_ in CLEAN_DOCS]
    assert masked_row["text"] == DOC_WITH_SECRET[1].replace(SECRET, "[SECRET]")
    assert masked_row["n_chars"] == len(masked_row["text"])
    counts_by_source = dict(
        mix_stage(spark, docs, data_dir).groupBy("source").count().collect()
    )
    assert counts_by_source == pytest.approx({"a": 10, "b": 20, None: 30}, abs=1)


def test_pipeline_returns_empty_mix_for_empty_corpus(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert mixed_df.isEmpty() and mixed_df.columns[-2:] == ["mix_position", "mix_epoch"]


@pytest.mark.parametrize(
    "job",
    [
        *[queries.model_scores, queries.benchmark_leaks, queries.source_mix],
        *[queries.quality_verdicts, queries.secrets, queries.near_duplicates],
    ],
)
def test_queries_return_no_rows_for_empty_corpus(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_low_quality, corpus_pipeline.mask_secrets]
)
def test_quality_and_secret_stages_avoid_python_udfs_and_text_shuffles(
    spark, tmp_path, monkeypatch, capsys, stage
):
    def explain_and_write(df, original_write=DataFrame.write.fget):
        df.explain("formatted")
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(explain_and_write))
    data_dir = write_corpus(tmp_path, CLEAN_DOCS)
    stage(spark, queries.table(spark, data_dir, "documents"), data_dir).explain(
        "formatted"
    )
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 1
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
    assert not re.search(r"\) Exchange\nInput .*\btext#", plans)


def test_decontamination_stage_fits_on_all_documents(spark, tmp_path, monkeypatch):
    original_fit = decontamination.latent_directions
    training_texts = []

    def fit_spy(texts_df, *args):
        training_texts.extend(row.text for row in texts_df.collect())
        return original_fit(texts_df, *args)

    monkeypatch.setattr(decontamination, "latent_directions", fit_spy)
    benchmark_df = make_df(spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [
        f"{prose(0, 20)} {BENCHMARK_ITEM}",
        *[prose(1000 + n, 20) for n in range(900)],
    ]
    clean_df = corpus_pipeline.drop_benchmark_leaks(
        spark, make_docs_from_texts(spark, texts), str(tmp_path)
    )
    assert (
        sorted(training_texts) == sorted([BENCHMARK_ITEM, *texts])
        and clean_df.count() == 900
    )
