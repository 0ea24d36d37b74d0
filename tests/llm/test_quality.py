"""Test the positive-unlabelled quality classifier on held-out data and edge cases."""

import shutil

import numpy as np
import pytest

from pixelmill.llm import quality
from pixelmill.llm.jobs import quality_scores
from pixelmill.llm.quality import (
    extract_text_features,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from tests.llm import made_up
from tests.llm.made_up import create_documents_df, junk, prose


def make_crawl_texts(n_good: int, n_bad: int, seed: int) -> list[str]:
    sizes = np.random.default_rng(seed).integers(30, 400, n_good + n_bad).tolist()
    return [
        (prose if i < n_good else junk)(size, seed + i) for i, size in enumerate(sizes)
    ]


@pytest.mark.parametrize(
    ("prior", "max_cells"), [(0.3, 30_000), (0.6, 1), (0.9, 30_000)]
)
def test_estimates_prior_and_drops_low_quality_text_without_negative_labels(
    spark, prior, max_cells
):
    n_good = round(600 * prior)
    features = extract_text_features(
        create_documents_df(
            spark, enumerate(make_crawl_texts(n_good, 600 - n_good, 1000))
        )
    )
    model = fit_quality(
        features, spark.range(n_good // 2).toDF("doc_id"), max_cells=max_cells
    )
    assert model.prior == pytest.approx(prior, abs=0.05)
    filtered = filter_by_quality(
        create_documents_df(spark, enumerate(make_crawl_texts(100, 100, 5000))), model
    ).select("doc_id")
    assert len({row.doc_id for row in filtered.collect()} ^ set(range(100))) <= 4


def test_local_and_distributed_training_produce_same_model(
    spark, session_settings, monkeypatch
):
    # Each step runs a Spark job, and a few steps are enough to detect divergence between the fits.
    monkeypatch.setattr(quality, "STEPS", 5)
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    features = extract_text_features(
        create_documents_df(spark, enumerate(make_crawl_texts(200, 100, 1000)))
    )
    positive_ids = spark.range(100).toDF("doc_id")
    local_model, distributed_model = (
        fit_quality(features, positive_ids, max_cells=n) for n in (30_000, 1)
    )
    assert distributed_model.prior == pytest.approx(local_model.prior, abs=1e-9)
    np.testing.assert_allclose(
        distributed_model.weights, local_model.weights, atol=1e-9
    )


def test_negative_class_risk_does_not_fall_far_below_zero():
    positive, unlabelled = np.split(np.eye(60), [20])
    weights = quality.minimise_risk(
        positive, unlabelled, np.ones(40), 0.5, np.zeros(60)
    )
    positive_scores, unlabelled_scores = np.split(1 / (1 + np.exp(-weights)), [20])
    assert unlabelled_scores.mean() - 0.5 * positive_scores.mean() > -0.05


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = quality_scores(spark, sample_dir)
    rows = scores.join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.97

    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores.collect()
    )


def test_handles_edge_case_rows_conflicting_columns_and_sample_limit(spark):
    junk_suffix_row = (999, prose(100, 1) + junk(9000, 1))
    rows = [
        *enumerate(make_crawl_texts(500, 100, 0)),
        *made_up.make_edge_case_rows(),
        junk_suffix_row,
    ]
    docs = made_up.with_clashing_columns(create_documents_df(spark, rows))
    positive_ids = spark.createDataFrame(
        [(i // 2,) for i in range(600)] + [(None,)], "doc_id bigint"
    )
    features = extract_text_features(docs)
    model = fit_quality(features, positive_ids, max_examples=200)
    scores = score_quality(features, model).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [score for doc_id, score in scores if doc_id in (900, 901, 902)] == [0, 0, 0]
    filtered = filter_by_quality(docs, model)
    ids = [
        row.doc_id
        for row in filtered.filter("score = 'theirs'").select("doc_id").collect()
    ]
    assert {*range(500), None, 903} <= set(ids) and ids.count(907) == 2
    assert not {*range(500, 600), 999} & set(ids)


def test_keeps_all_documents_with_words_when_no_positive_examples(spark):
    docs = create_documents_df(spark, [(1, "some words"), (2, None)])
    empty = create_documents_df(spark, [])
    model = fit_quality(extract_text_features(docs), empty)
    assert filter_by_quality(docs, model).collect() == [(1, "some words")]
    empty_features = extract_text_features(empty)
    assert (
        score_quality(empty_features, fit_quality(empty_features, docs)).collect() == []
    )
