"""End-to-end pipeline tests on a synthetic corpus. All insults and credentials are fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cohortlens.llm.frames import BROADCAST_ROWS_SETTING
from cohortlens.workspace import materialise_as_parquet
from tests.llm.rows import documents, generate_words, with_conflicting_columns

BENCHMARK_ITEM = " ".join(generate_words(900, 20))
CLEAN_TEXTS = {i: " ".join(generate_words(i, 60)) for i in range(60)}
TOXIC_TEXTS = {
    i: " ".join(generate_words(i, 30) + ["nitwit"] * 4) for i in range(100, 160)
}
EDGE_CASE_DOCS = [
    (200, CLEAN_TEXTS[0].upper()),
    (201, CLEAN_TEXTS[1] + " postscript"),
    (202, f"{CLEAN_TEXTS[2][:99]} {BENCHMARK_ITEM}"),
    (203, "é password=madeup12345 end"),
    (204, None),
    (205, ""),
    (3, CLEAN_TEXTS[3]),
    (None, "no id"),
    (206, " ".join(generate_words(206, 60_000))),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (i, int(i in TOXIC_TEXTS)) for i in [*CLEAN_TEXTS, *TOXIC_TEXTS] if i % 10
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_affects_only_targeted_documents(spark, configure, folder):
    configure({BROADCAST_ROWS_SETTING: 0})
    docs_df = with_conflicting_columns(
        documents(spark, [*CLEAN_TEXTS.items(), *TOXIC_TEXTS.items(), *EDGE_CASE_DOCS])
    )
    columns = docs_df.columns
    expected_ids = {*CLEAN_TEXTS, *TOXIC_TEXTS, *dict(EDGE_CASE_DOCS)}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*TOXIC_TEXTS}, {200, 201}, {202}, set()]
    ):
        docs_df, expected_ids = (
            materialise_as_parquet(stage(spark, docs_df, folder)),
            expected_ids - dropped_ids,
        )
        assert docs_df.columns == columns
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids
    assert docs_df.count() == len(expected_ids)
    assert tuple(docs_df.filter("doc_id = 203").select("text", "n_chars").first()) == (
        "é password=<SECRET> end",
        23,
    )
    segments_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert {
        row.doc_id for row in segments_df.select("doc_id").collect()
    } == expected_ids


def test_empty_corpus_produces_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 0
