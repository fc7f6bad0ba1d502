"""Tests that each pipeline stage applies its filter and that clean documents pass every stage."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from opslake.llm.corpus import DOCUMENTS
from opslake.sources.workspace import stage
from tests.comparison import collect_rows
from tests.llm.samples import SYLLABLES, prose

CLEAN = list(range(90))


@pytest.fixture(scope="module")
def documents(spark):
    languages = [list(SYLLABLES)[doc_id % 3] for doc_id in CLEAN]
    rows = [
        (n, prose(n, 100 + 4 * n, lang), lang, "web")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (100, None, "south", "web"),
        (101, " ".join(map(str, range(50))), "south", "web"),
        (102, prose(102, 6), "south", "web"),
        (103, prose(103, 200).upper(), "south", "web"),
        (104, *rows[1][1:]),
        (105, rows[50][1] + " lami cora", *rows[50][2:]),
        rows[7],
        (106, prose(106, 9000), None, None),
        (None, prose(107, 150), "south", "web"),
    ]
    return spark.createDataFrame([(*row, None) for row in rows], DOCUMENTS.schema)


@pytest.fixture
def shared(monkeypatch, tmp_path):
    """Point shared storage at a directory isolated from other tests."""
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "opslake.sources.workspace.shared_folder", lambda spark: str(shared_dir)
    )
    return shared_dir


def test_each_stage_removes_expected_documents(spark, documents):
    conflicting_cols = ("score", "kept", "row", "component_id", "document", "length")
    df = stage(documents.withColumns({name: lit("extra") for name in conflicting_cols}))
    expected_dtypes = df.dtypes
    retained_ids = [*CLEAN, 106, None]
    extra_ids_by_stage = [[7, 102, 103, 104, 105], [7, 104, 105], []]
    for (_, run_stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        df = stage(run_stage(spark, df, "unused"))
        assert df.dtypes == expected_dtypes
        assert sorted(
            str(doc_id) for (doc_id,) in collect_rows(df, "doc_id")
        ) == sorted(map(str, retained_ids + extra_ids))
    packed_rows = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, df, "unused"), "doc_id", "piece"
    )
    assert {doc_id for doc_id, _ in packed_rows} == set(retained_ids)
    assert (106, 5) in packed_rows


def test_empty_corpus_stores_only_an_empty_result(spark, documents, shared, tmp_path):
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
    assert len(list(shared.iterdir())) == 1


def test_intermediate_outputs_are_cleaned_up_between_stages(
    spark, documents, shared, monkeypatch, tmp_path
):
    staged_dir_counts = []

    def drop_first(spark, df, sf_dir):
        staged_dir_counts.append(len(list(shared.rglob("stage-*"))))
        return stage(df).filter(col("doc_id") >= len(staged_dir_counts))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 4)
    documents.filter("doc_id < 6").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(
        collect_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    ) == [(4,), (5,)]
    assert staged_dir_counts == [0, 1, 1, 1]
    assert spark.read.parquet(f"{tmp_path}/documents.parquet").count() == 6


def test_full_pipeline_builds_training_sequences_from_clean_documents(
    spark, documents, tmp_path
):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    sequences = collect_rows(
        corpus_pipeline.training_sequences(spark, str(tmp_path)), "ids", "doc_ids"
    )
    assert {doc_id for _, doc_ids in sequences for doc_id in doc_ids} == {
        *CLEAN,
        106,
        None,
    }
    assert all(0 < len(ids) <= 4 * 2048 for ids, _ in sequences)
