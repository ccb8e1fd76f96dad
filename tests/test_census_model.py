"""Census tree, its explanation tables and their laws."""

from __future__ import annotations

import json

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablewise import session
from tablewise.plans import census_jobs
from tablewise.plans import census_model as cm
from tablewise.plans.census_data import prepare_census
from tablewise.plans.census_data import usable_test_rows, usable_training_rows
from tablewise.session import new_output_dir


@pytest.fixture(scope="module")
def data_dir():
    from data_folders import data_root

    return f"{data_root()}/sf0.01"


def test_tree_job_quality_and_coverage(spark, data_dir):
    pred = census_jobs.census_tree_job(spark, data_dir)
    stats = pred.agg(
        F.count("*").alias("n"),
        F.avg(F.col("correct").cast("double")).alias("acc"),
        F.avg((F.col("label") == "<=50K").cast("double")).alias("low"),
    ).first()
    assert stats.n == usable_test_rows(spark, data_dir).count()
    assert stats.acc >= max(stats.low, 1 - stats.low) + 0.05
    assert set(r[0] for r in pred.select("predicted_label").distinct().collect()) <= {"<=50K", ">50K"}
    again = census_jobs.census_tree_job(spark, data_dir)
    assert pred.exceptAll(again).count() == 0 and again.exceptAll(pred).count() == 0


def test_feature_importance_laws(spark, data_dir):
    imp = {r.feature: r for r in census_jobs.census_feature_importance(spark, data_dir).collect()}
    assert len(imp) == 11
    assert abs(sum(r.importance for r in imp.values()) - 1.0) < 1e-9
    assert [imp[f].slot for f in ["workclass", "age", "hours-per-week"]] == [0, 7, 10]
    for strong in ["marital-status", "education"]:
        for weak in ["race", "native-country"]:
            assert imp[strong].rank < imp[weak].rank


@pytest.fixture(scope="module")
def fitted_tree(spark, data_dir):
    fitted = cm.fit_census_tree(usable_training_rows(spark, data_dir))
    nodes = cm.node_table(spark, fitted, new_output_dir(spark, "test-tree"))[0]
    return fitted, nodes


def test_tree_node_laws(fitted_tree):
    _, nodes = fitted_tree
    by_id = {n["node_id"]: n for n in nodes}
    assert sum(1 for n in nodes if n["parent_id"] is None) == 1
    assert max(n["depth"] for n in nodes) <= 5
    for n in nodes:
        if n["node_type"] == "internal":
            left, right = by_id[n["left_child"]], by_id[n["right_child"]]
            assert left["train_rows"] + right["train_rows"] == n["train_rows"]
            if n["split_type"] == "categorical":
                assert not set(n["left_values"]) & set(n["right_values"])


def test_tree_json_round_trip(fitted_tree):
    _, nodes = fitted_tree
    from tablewise.operators.trees import tree_json

    doc = json.loads(tree_json(nodes))
    flat = []

    def walk(obj, depth):
        flat.append((obj["node_id"], obj["feature"], obj["threshold"], obj["prediction"], depth))
        for side in ("left", "right"):
            if side in obj:
                walk(obj[side], depth + 1)

    walk(doc, 1)
    assert sorted(flat) == sorted(
        (n["node_id"], n["feature"], n["threshold"], n["prediction"], n["depth"] + 1) for n in nodes
    )
    assert max(d for *_, d in flat) == max(n["depth"] for n in nodes) + 1


def test_rules_cover_every_test_row(spark, data_dir):
    rules = census_jobs.census_tree_rules(spark, data_dir)
    total = rules.agg(F.sum("test_rows")).first()[0]
    assert total == usable_test_rows(spark, data_dir).count()
    assert rules.where(F.col("rule").contains("_c")).count() == 0


def test_partial_dependence_matches_brute_force(spark, data_dir, fitted_tree):
    fitted, nodes = fitted_tree
    train = usable_training_rows(spark, data_dir)
    test = usable_test_rows(spark, data_dir).cache()
    pd_rows = cm.partial_dependence(spark, fitted, [nodes], train, test).collect()
    got = {(r.feature, r.value): r for r in pd_rows}
    assert len({r.n_rows for r in pd_rows}) == 1
    assert all(0.0 <= r.mean_score <= 1.0 for r in pd_rows)
    assert got[("marital-status", "Married")].mean_score > got[("marital-status", "Never-married")].mean_score
    assert got[("age", "50")].mean_score >= got[("age", "20")].mean_score
    high = fitted.labels.index(">50K")
    # Brute force: force every value on every test row and score directly.
    for feature in ["education", "age"]:
        values = [r[0] for r in train.select(feature).distinct().collect()]
        for v in values:
            forced = test.withColumn(feature, F.lit(v))
            mean = fitted.score(forced).agg(F.avg(vector_to_array("probability")[high])).first()[0]
            key = (feature, str(int(v)) if feature == "age" else v)
            assert abs(got[key].mean_score - mean) < 1e-12


def test_forest_partial_dependence_equals_forcing_each_value(spark, data_dir):
    from pyspark.ml.classification import RandomForestClassifier

    data = prepare_census(spark, data_dir, new_output_dir(spark, "test-forest-pd"))
    small = RandomForestClassifier(labelCol=cm.LABEL_CODE, numTrees=5, maxDepth=6, maxBins=42, seed=3)
    fitted = cm.fit_classifier(data.train, small)
    nodes = cm.node_table(spark, fitted, new_output_dir(spark, "test-forest-pd-model"))
    test = data.test.unionByName(data.test.limit(30).withColumn("occupation", F.lit("Never-seen-before")))
    want = {(r.feature, r.value): r for r in cm.partial_dependence(spark, fitted, nodes, data.train, test).collect()}
    got = cm.forest_partial_dependence(spark, fitted, nodes, data.train, test).collect()
    assert len(got) == len(want) > 50
    for r in got:
        known = want[r.feature, r.value]
        assert r.n_rows == known.n_rows and abs(r.mean_score - known.mean_score) < 1e-9


def test_forest_partial_dependence_counts_rows_of_every_batch(spark, data_dir):
    data = prepare_census(spark, data_dir, new_output_dir(spark, "test-forest-batches"))
    fitted = cm.fit_classifier(data.train, cm.census_forest().setNumTrees(3).setMaxDepth(4))
    nodes = cm.node_table(spark, fitted, new_output_dir(spark, "test-forest-batches-model"))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    found = []
    try:
        for rows in (before, "20"):
            spark.conf.set(size, rows)
            table = cm.forest_partial_dependence(spark, fitted, nodes, data.train, data.test)
            found.append(sorted(map(tuple, table.collect())))
    finally:
        spark.conf.set(size, before)
    assert found[0] == found[1] and len(found[0]) > 50


def test_class_scores_laws(spark, data_dir):
    scores = census_jobs.census_class_scores(spark, data_dir)
    bad = scores.where(
        (F.abs(F.col("score_low") + F.col("score_high") - 1) > 1e-9)
        | ((F.col("score_high") > F.col("score_low")) != (F.col("predicted_label") == ">50K"))
    )
    assert bad.count() == 0


def test_forest_rules_cover_every_test_row_in_every_tree(spark, data_dir):
    from pyspark.ml.classification import RandomForestClassifier

    data = prepare_census(spark, data_dir, new_output_dir(spark, "test-forest"))
    small = RandomForestClassifier(labelCol=cm.LABEL_CODE, numTrees=3, maxDepth=4, maxBins=42, seed=7)
    fitted = cm.fit_classifier(data.train, small)
    nodes = cm.node_table(spark, fitted, new_output_dir(spark, "test-forest-model"))
    rules = cm.forest_rules_with_accuracy(spark, fitted, nodes, data.test)
    per_tree = {r.tree_id: r.n for r in rules.groupBy("tree_id").agg(F.sum("test_rows").alias("n")).collect()}
    assert per_tree == {0: data.test.count(), 1: data.test.count(), 2: data.test.count()}
    assert rules.where(F.col("rule").isNull() | (F.col("test_accuracy") > 1)).count() == 0


def test_fidelity_formula_and_agreement(spark):
    from tablewise.plans.census_jobs import surrogate_fidelity

    aligned = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 1.0), (4, 1.0, 1.0), (5, None, 1.0)], "line_id long, f double, s double"
    )
    row = surrogate_fidelity(aligned).first()
    assert row.n_rows == 4 and row.agreement == 0.75
    assert abs(row.fidelity - 0.2) < 1e-12
    assert abs(row.r2 - (-1.0 / 3.0)) < 1e-12
    constant = spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0)], "line_id long, f double, s double")
    assert surrogate_fidelity(constant).first().r2 is None


def test_unseen_category_is_scored_not_rejected(spark, fitted_tree, data_dir):
    fitted, _ = fitted_tree
    row = usable_test_rows(spark, data_dir).limit(1).withColumn("workclass", F.lit("Never-seen-before"))
    assert fitted.score(row).first().predicted_label in {"<=50K", ">50K"}


def test_leaf_prediction_is_majority_training_label(spark, fitted_tree, data_dir):
    from tablewise.operators.trees import leaf_rules

    fitted, nodes = fitted_tree
    leaf_of_index = {r["leaf_index"]: r["leaf_id"] for r in leaf_rules(nodes)}
    prediction = {n["node_id"]: n["prediction"] for n in nodes if n["node_type"] == "leaf"}
    train = usable_training_rows(spark, data_dir)
    counts = (
        fitted.score(train).groupBy(F.col("leaf").cast("int").alias("leaf"), "label").count().collect()
    )
    per_leaf: dict = {}
    for r in counts:
        per_leaf.setdefault(leaf_of_index[r.leaf], {})[r.label] = r["count"]
    for leaf_id, by_label in per_leaf.items():
        top = max(by_label.values())
        assert by_label.get(prediction[leaf_id], 0) == top
    train_rows = {n["node_id"]: n["train_rows"] for n in nodes}
    assert all(sum(v.values()) == train_rows[k] for k, v in per_leaf.items())


def test_more_training_rows_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(session, "TRAINING_ROWS", 10)
    assert session.training_layout(spark.range(500), "id").rdd.getNumPartitions() == 50
    assert session.training_layout(spark.range(20), "id").rdd.getNumPartitions() == session.TRAINING_PARTITIONS
