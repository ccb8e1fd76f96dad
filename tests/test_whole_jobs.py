"""Jobs run end to end: forest, surrogate, wrong predictions and deployment."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablewise.plans import census_jobs
from tablewise.plans.census_data import usable_test_rows
from tablewise.session import new_output_dir, read_table


def test_forest_beats_the_majority_label(spark, sf01):
    found = census_jobs.census_forest_job(spark, sf01).agg(
        F.count("*").alias("n"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg((F.col("label") == "<=50K").cast("double")).alias("low"),
    ).first()
    assert found.n == usable_test_rows(spark, sf01).count()
    assert found.accuracy >= max(found.low, 1 - found.low) + 0.05


def test_forest_dependence_follows_income(spark, sf01):
    rows = census_jobs.census_forest_partial_dependence(spark, sf01).collect()
    score = {(r.feature, r.value): r.mean_score for r in rows}
    assert {r.n_rows for r in rows} == {usable_test_rows(spark, sf01).count()}
    assert all(0 <= s <= 1 for s in score.values())
    assert score["marital-status", "Married"] > score["marital-status", "Never-married"]
    assert score["education", "Bachelor"] > score["education", "High-school"]
    assert score["age", "50"] >= score["age", "20"]


def test_chosen_model_is_saved_and_all_beat_the_majority_label(spark, sf01):
    out = new_output_dir(spark, "test-model-choice")
    rows = census_jobs.run_census_model_choice(spark, sf01, out).orderBy("rank").collect()
    test = usable_test_rows(spark, sf01)
    high = test.where("label = '>50K'").count() / test.count()
    assert sorted(r.model for r in rows) == ["boosted", "forest", "tree"]
    assert [r.rank for r in rows] == [1, 2, 3]
    assert [r.choice_accuracy for r in rows] == sorted((r.choice_accuracy for r in rows), reverse=True)
    for r in rows:
        assert r.true_high + r.false_high + r.true_low + r.false_low == r.test_rows == test.count()
        assert r.test_accuracy >= max(high, 1 - high) + 0.05
    assert len({r.true_high + r.false_low for r in rows}) == 1
    unlabeled = test.drop("label")
    assert PipelineModel.load(f"{out}/winner").transform(unlabeled).where("predicted_label is null").count() == 0


def test_surrogate_agrees_with_its_forest(spark, sf01):
    found = census_jobs.census_surrogate_job(spark, sf01).first()
    assert found.n_rows == usable_test_rows(spark, sf01).count()
    assert found.agreement >= 0.85


def test_misclassified_rows_are_the_wrong_predictions(spark, sf01):
    wrong = census_jobs.census_misclassified(spark, sf01)
    predicted = census_jobs.census_tree_job(spark, sf01).where(~F.col("correct"))
    columns = ["line_id", "label", "predicted_label"]
    assert len(wrong.columns) == 3 + 11
    assert sorted(wrong.select(columns).collect()) == sorted(predicted.select(columns).collect())
