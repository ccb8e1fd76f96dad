"""Boosted trees, candidate search and feature-vector tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewise.operators.trees import vector_long_form
from tablewise.plans import boosted, census_jobs
from tablewise.plans import census_model as cm
from tablewise.plans.census_data import prepare_census


@pytest.fixture(scope="module")
def data_dir():
    from data_folders import data_root

    return f"{data_root()}/sf0.01"


def test_boosted_quality_and_coverage(spark, data_dir):
    out = boosted.census_boosted_job(spark, data_dir)
    stats = out.agg(
        F.count("*").alias("n"),
        F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("acc"),
        F.avg((F.col("label") == "<=50K").cast("double")).alias("low"),
    ).first()
    assert stats.acc >= max(stats.low, 1 - stats.low) + 0.05
    labelled_test = (
        spark.read.parquet(f"{data_dir}/census_lines.parquet").where(F.col("file") == "census.test").count()
    )
    assert 0 < stats.n <= labelled_test
    assert out.where(~F.col("predicted_code").isin(0, 1)).count() == 0


def test_feature_vectors_and_slots(spark, data_dir):
    slots = [tuple(r) for r in census_jobs.census_feature_slots(spark, data_dir).orderBy("slot").collect()]
    assert [s[1] for s in slots] == [
        "workclass", "education", "marital-status", "occupation", "race", "sex", "native-country",
        "age", "capital-gain", "capital-loss", "hours-per-week",
    ]
    vectors = census_jobs.census_feature_vectors(spark, data_dir)
    assert vectors.where(F.size("features") != 11).count() == 0


def test_inference_bundle_matches_tree_job(spark, data_dir):
    bundle = census_jobs.census_inference_bundle(spark, data_dir)
    job = census_jobs.census_tree_job(spark, data_dir).select("line_id", "predicted_label")
    assert bundle.exceptAll(job).count() == 0 and job.exceptAll(bundle).count() == 0


def test_vector_long_form(spark, data_dir, tmp_path):
    data = prepare_census(spark, data_dir, str(tmp_path))
    indexer, assembler = cm.feature_stages(cm.CENSUS_SPEC)
    train = data.train.limit(20)
    assembled = assembler.transform(indexer.fit(data.train).transform(train))
    long = vector_long_form(assembled, "line_id")
    assert long.count() == 20 * 11
    assert long.where((F.col("slot") == 7) & (F.col("feature") != "age")).count() == 0
