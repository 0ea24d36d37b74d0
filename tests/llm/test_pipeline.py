"""Test that each corpus pipeline stage removes exactly the data it targets."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from pixelmill.llm.__main__ import main
from tests.llm import made_up
from tests.llm.made_up import create_documents_df, replace_words, junk, prose

FOOTER, LEAK = prose(9, 5000), prose(36, 5001)
CLEAN_DOCS = [(i, prose(90 + 9 * (i % 20), i)) for i in range(120)]
INJECTED_DOCS = [
    *((200 + i, junk(100, i)) for i in range(24)),
    *((300 + i, f"{prose(90, 300 + i)}\n{FOOTER}") for i in range(3)),
    (400, CLEAN_DOCS[19][1]),
    (401, replace_words(CLEAN_DOCS[19][1], [40], 0)),
    (500, f"{prose(90, 500)} {LEAK}"),
    # This document has the largest ID and would keep the footer, but the quality stage drops it first.
    (600, f"{junk(300, 1)}\n{FOOTER}"),
]


def write_data_dir(spark, data_dir, rows: list[tuple]) -> str:
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    tables = {
        "documents": made_up.with_clashing_columns(docs),
        "labels": spark.range(60).selectExpr("id doc_id", "1 quality"),
        "benchmark": spark.createDataFrame([(1, LEAK)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    data_dir = write_data_dir(
        spark, tmp_path, CLEAN_DOCS + INJECTED_DOCS + made_up.make_edge_case_rows()
    )
    monkeypatch.setattr(corpus_pipeline, "new_run_folder", lambda *_: f"{tmp_path}/run")
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}

    source = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = {row.doc_id for row in source.select("doc_id").collect()}
    removed_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs = spark.read.parquet(f"{tmp_path}/run/{name}")
        assert docs.dtypes == source.dtypes
        rows = docs.collect()
        assert all(
            row[column] == "theirs"
            for row in rows
            for column in made_up.CONFLICTING_COLUMN_NAMES
        )
        removed_by_stage[name] = remaining_ids - {row.doc_id for row in rows}
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "quality": {*range(200, 224), 600, 900, 901, 902},
        "line_dedup": set(),
        "near_dedup": {400, 401},
        "decontamination": {500},
    }
    assert [row.doc_id for row in rows if FOOTER in row.text] == [302]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert [row.doc_id for row in rows].count(907) == 1
    assert packed_ids == remaining_ids


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_null_text_without_quality_filter(
    spark, tmp_path, name
):
    data_dir = write_data_dir(spark, tmp_path, [(1, None), (None, None), (2, "")])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert len(result.collect()) == (1 if name == "near_dedup" else 3)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )


def test_cli_runs_single_job(spark, tmp_path):
    main(
        [
            "repeated_line_report",
            write_data_dir(spark, tmp_path, INJECTED_DOCS),
            f"{tmp_path}/report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report").filter("n_dropped > 0").count() == 3
