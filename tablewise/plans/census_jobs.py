"""End-to-end census classification jobs and the explanation tables of the
fitted census tree.

Each ``run_*`` function is a job given input and output locations: it reads
``census_lines`` under the input folder, trains on usable ``census.data``
rows, scores usable ``census.test`` rows once, writes the scored rows, and
derives every report (accuracy, confusion matrix, importances, rules,
misclassified rows, partial dependence) from that written table, so the
model is never re-applied for a report and lineage stays short.

The ``census_*`` query functions take ``(spark, data_dir)`` and return one
result table each; side results go to a fresh folder under the session's
shared folder.
"""

from __future__ import annotations

import functools
import argparse
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import trees
from tablewise.operators.evaluate import (
    accuracy_error,
    class_columns_by_label,
    confusion_matrix,
    misclassified,
)
from tablewise.operators.split import BUCKETS, row_bucket
from tablewise.plans import census_model as cm
from tablewise.plans.census_data import CENSUS_SPEC, PreparedCensus, prepare_census, store_census_files
from tablewise.session import materialize, new_output_dir
from tablewise.sources.census import KNOWN_LABELS, LABEL, LABEL_HIGH, LABEL_LOW, TEST_FILE

PREDICTION_COLUMNS = ["line_id", "label", "predicted_label", "correct"]


def _feature_columns() -> list:
    return [F.col(f"`{c}`") for c in CENSUS_SPEC.features]


def _score_test(spark: SparkSession, fitted: cm.FittedClassifier, test: DataFrame, path: str, leaf: bool) -> DataFrame:
    """Score usable test rows once and keep everything reports need."""
    scored = fitted.score(test).select(
        "line_id",
        *_feature_columns(),
        F.col(LABEL).alias("label"),
        "predicted_label",
        (F.col(LABEL) == F.col("predicted_label")).alias("correct"),
        *class_columns_by_label("probability", fitted.labels, {LABEL_LOW: "score_low", LABEL_HIGH: "score_high"}),
        *class_columns_by_label("rawPrediction", fitted.labels, {LABEL_LOW: "raw_low", LABEL_HIGH: "raw_high"}),
        *([F.col("leaf").cast("int").alias("leaf")] if leaf else []),
    )
    return materialize(scored, path)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _concurrently(*steps) -> None:
    """Run independent report steps as concurrent Spark jobs.

    Each report is a small job over the written scored rows; submitting them
    together lets their tasks share the cores instead of queueing behind one
    another. Any failure is raised.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def _classes(fitted: cm.FittedClassifier) -> list[str]:
    return sorted(set(KNOWN_LABELS) | set(fitted.labels))


def run_census_tree_job(spark: SparkSession, input_dir: str, output_dir: str, seed: int = cm.SEED) -> DataFrame:
    """Train the depth-5 census tree, score the test file and write its
    reports under ``output_dir``. Returns the prediction table."""
    data = prepare_census(spark, input_dir, output_dir)
    fitted = cm.fit_census_tree(data.train, seed)
    scored = _score_test(spark, fitted, data.test, f"{output_dir}/scored", leaf=True)
    nodes = cm.node_table(spark, fitted, f"{output_dir}/model")[0]

    def partial_dependence() -> None:
        pd_table = cm.partial_dependence(
            spark, fitted, [nodes], data.train, scored, rows_dir=f"{output_dir}/partial_dependence_rows"
        )
        _write(pd_table, f"{output_dir}/partial_dependence")

    _concurrently(
        partial_dependence,
        lambda: _write(accuracy_error(scored), f"{output_dir}/evaluation"),
        lambda: _write(confusion_matrix(scored, _classes(fitted)), f"{output_dir}/confusion"),
        lambda: _write(cm.importance_table(spark, fitted), f"{output_dir}/importances"),
        lambda: _write(spark.createDataFrame(nodes, trees.NODE_SCHEMA), f"{output_dir}/nodes"),
        lambda: _write(cm.rules_with_accuracy(spark, nodes, scored), f"{output_dir}/rules"),
        lambda: _write(misclassified(scored).drop("leaf"), f"{output_dir}/misclassified"),
    )
    return scored.select(*PREDICTION_COLUMNS)


def run_census_forest_job(spark: SparkSession, input_dir: str, output_dir: str, seed: int = cm.SEED) -> DataFrame:
    """Train the 50-tree census forest, score the test file and write its
    reports (rules of every tree included) under ``output_dir``."""
    data = prepare_census(spark, input_dir, output_dir)
    fitted = cm.fit_census_forest(data.train, seed)
    scored = _score_test(spark, fitted, data.test, f"{output_dir}/scored", leaf=False)
    forest_nodes = cm.node_table(spark, fitted, f"{output_dir}/model")
    _concurrently(
        lambda: _write(
            cm.forest_partial_dependence(spark, fitted, forest_nodes, data.train, scored), f"{output_dir}/mean_score_by_value"
        ),
        lambda: _write(cm.forest_rules_with_accuracy(spark, fitted, forest_nodes, data.test), f"{output_dir}/rules"),
        lambda: _write(accuracy_error(scored), f"{output_dir}/evaluation"),
        lambda: _write(confusion_matrix(scored, _classes(fitted)), f"{output_dir}/confusion"),
        lambda: _write(cm.importance_table(spark, fitted), f"{output_dir}/importances"),
        lambda: _write(misclassified(scored), f"{output_dir}/misclassified"),
    )
    return scored.select(*PREDICTION_COLUMNS)


SQUARED_DIFFERENCE_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION squared_difference(x DOUBLE, y DOUBLE) "
    "RETURNS DOUBLE RETURN (x - y) * (x - y)"
)


def surrogate_fidelity(aligned: DataFrame) -> DataFrame:
    """Agreement, fidelity and R^2 of surrogate codes ``s`` against forest
    codes ``f`` in one aggregation.

    fidelity = 1 - SSE / sum((s - mean(f))^2); r2 = 1 - SSE / sum((f - mean(f))^2);
    both sums are expanded into running sums so one pass suffices. A ratio
    with a zero denominator is NULL.
    """
    spark = aligned.sparkSession
    spark.sql(SQUARED_DIFFERENCE_FUNCTION)
    both = aligned.where(F.col("f").isNotNull() & F.col("s").isNotNull())
    sums = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("s") == F.col("f")).cast("double")).alias("same"),
        F.sum(F.call_function("squared_difference", F.col("s"), F.col("f"))).alias("sse"),
        F.sum("s").alias("sum_s"),
        F.sum(F.col("s") * F.col("s")).alias("sum_s2"),
        F.sum("f").alias("sum_f"),
        F.sum(F.col("f") * F.col("f")).alias("sum_f2"),
    )
    mean_f = F.col("sum_f") / F.col("n")
    sst_surrogate = F.col("sum_s2") - 2 * mean_f * F.col("sum_s") + F.col("n") * mean_f * mean_f
    sst_forest = F.col("sum_f2") - F.col("n") * mean_f * mean_f
    return sums.select(
        F.col("n").cast("bigint").alias("n_rows"),
        F.try_divide(F.col("same"), F.col("n").cast("double")).alias("agreement"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.abs(sst_surrogate) > 1e-12, sst_surrogate))).alias("fidelity"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.abs(sst_forest) > 1e-12, sst_forest))).alias("r2"),
    )


def run_census_surrogate_job(spark: SparkSession, input_dir: str, output_dir: str, seed: int = cm.SEED) -> DataFrame:
    """Fit the forest, relabel the training rows with its predictions, fit a
    depth-5 tree on them with the same label codes, and measure fidelity."""
    data = prepare_census(spark, input_dir, output_dir)
    forest = cm.fit_census_forest(data.train, seed)
    forest_test = _score_test(spark, forest, data.test, f"{output_dir}/forest_scored", leaf=False)

    relabeled = materialize(
        forest.score(data.train)
        .drop(LABEL, "features", "rawPrediction", "probability", "prediction")
        .drop(*[c + cm.CODE_SUFFIX for c in CENSUS_SPEC.categorical])
        .withColumnRenamed("predicted_label", LABEL),
        f"{output_dir}/relabeled_training",
    )
    surrogate = cm.fit_classifier(relabeled, cm.census_tree(seed), label_model=forest.label_model)
    surrogate_test = _score_test(spark, surrogate, data.test, f"{output_dir}/surrogate_scored", leaf=True)

    def code(c):
        return F.when(F.col(c) == LABEL_HIGH, 1.0).when(F.col(c) == LABEL_LOW, 0.0)

    aligned = forest_test.select("line_id", code("predicted_label").alias("f")).join(
        surrogate_test.select("line_id", code("predicted_label").alias("s")), "line_id", "left"
    )
    aligned = materialize(aligned, f"{output_dir}/aligned_predictions")
    vs_forest = surrogate_test.select("line_id", F.col("predicted_label").alias("surrogate_label")).join(
        forest_test.select("line_id", F.col("predicted_label").alias("forest_label")), "line_id"
    )
    nodes = cm.node_table(spark, surrogate, f"{output_dir}/surrogate_model")[0]
    _concurrently(
        lambda: _write(accuracy_error(forest_test), f"{output_dir}/forest_evaluation"),
        lambda: _write(confusion_matrix(forest_test, _classes(forest)), f"{output_dir}/forest_confusion"),
        lambda: _write(
            confusion_matrix(vs_forest, _classes(forest), "forest_label", "surrogate_label"),
            f"{output_dir}/surrogate_confusion",
        ),
        lambda: _write(cm.importance_table(spark, surrogate), f"{output_dir}/surrogate_importances"),
        lambda: _write(cm.rules_with_accuracy(spark, nodes, surrogate_test), f"{output_dir}/surrogate_rules"),
    )
    fidelity = materialize(surrogate_fidelity(aligned), f"{output_dir}/fidelity")
    spark.sql("DROP TEMPORARY FUNCTION IF EXISTS squared_difference")
    return fidelity


MODELS = {"boosted": cm.census_boosted, "forest": cm.census_forest, "tree": cm.census_tree}
HELD_OUT = 0.2


def run_census_model_choice(spark: SparkSession, input_dir: str, output_dir: str, seed: int = cm.SEED) -> DataFrame:
    """Fit all census models on the same rows, rank them on held-out training
    rows and report each on the test file.

    The winner is refitted on all usable training rows and saved, with its
    encoders and label decoder, as ``<output_dir>/winner``.
    """
    data = prepare_census(spark, input_dir, output_dir)
    held_out = row_bucket(seed, ["line_id"]) < int(HELD_OUT * BUCKETS)
    judged = data.train.where(held_out).unionByName(data.test)
    in_test = F.col("file") == TEST_FILE
    high, predicted_high = F.col(LABEL) == LABEL_HIGH, F.col("predicted_label") == LABEL_HIGH
    counts: dict = {}

    def judge(model: str) -> None:
        fitted = cm.fit_classifier(data.train.where(~held_out), MODELS[model](seed))
        counts[model] = fitted.score(judged).agg(
            F.avg(F.when(~in_test, (high == predicted_high).cast("double"))).alias("choice_accuracy"),
            F.count_if(in_test).alias("test_rows"),
            F.count_if(in_test & high & predicted_high).alias("true_high"),
            F.count_if(in_test & ~high & predicted_high).alias("false_high"),
            F.count_if(in_test & ~high & ~predicted_high).alias("true_low"),
            F.count_if(in_test & high & ~predicted_high).alias("false_low"),
        ).first()

    _concurrently(*[functools.partial(judge, model) for model in MODELS])
    ranked = sorted(MODELS, key=lambda model: (-(counts[model].choice_accuracy or 0.0), model))
    winner = cm.fit_classifier(data.train, MODELS[ranked[0]](seed))
    winner.scoring_model().write().save(f"{output_dir}/winner")
    rows = [(model, counts[model].choice_accuracy, rank, *counts[model][1:]) for rank, model in enumerate(ranked, 1)]
    report = spark.createDataFrame(
        rows,
        "model string, choice_accuracy double, rank int, test_rows bigint, "
        "true_high bigint, false_high bigint, true_low bigint, false_low bigint",
    )
    right = (F.col("true_high") + F.col("true_low")).cast("double")
    return report.withColumn("test_accuracy", F.try_divide(right, F.col("test_rows").cast("double")))


# ------------------------------------------------------------- query forms


def census_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the census tree for every usable test line."""
    return run_census_tree_job(spark, data_dir, new_output_dir(spark, "census-tree-job"))


def census_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the 50-tree census forest for every usable test line."""
    return run_census_forest_job(spark, data_dir, new_output_dir(spark, "census-forest-job"))


def census_model_choice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree, forest and boosted trees compared; the best one refitted and saved."""
    return run_census_model_choice(spark, data_dir, new_output_dir(spark, "census-model-choice"))


def census_surrogate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How faithfully a depth-5 tree reproduces the census forest."""
    return run_census_surrogate_job(spark, data_dir, new_output_dir(spark, "census-surrogate-job"))


def _fitted_tree(spark: SparkSession, data_dir: str, name: str) -> tuple[str, PreparedCensus, cm.FittedClassifier]:
    out = new_output_dir(spark, name)
    data = prepare_census(spark, data_dir, out)
    return out, data, cm.fit_census_tree(data.train)


def census_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 census features ranked by the tree's impurity-decrease importance
    (the same listing for the census forest is written beside it)."""
    out = new_output_dir(spark, "census-feature-importance")
    data = prepare_census(spark, data_dir, out)
    fitted: dict = {}

    def forest_listing() -> None:
        forest = cm.fit_census_forest(data.train)
        _write(cm.importance_table(spark, forest), f"{out}/forest_importances")

    def tree_fit() -> None:
        fitted["tree"] = cm.fit_census_tree(data.train)

    _concurrently(tree_fit, forest_listing)
    return cm.importance_table(spark, fitted["tree"])


def census_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the fitted census tree as one flat row."""
    out, _, fitted = _fitted_tree(spark, data_dir, "census-tree-nodes")
    nodes = cm.node_table(spark, fitted, f"{out}/model")[0]
    return spark.createDataFrame(nodes, trees.NODE_SCHEMA)


def census_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable rule per leaf with its test rows and test accuracy."""
    out = new_output_dir(spark, "census-tree-rules")
    data = prepare_census(spark, data_dir, out)
    result: dict = {}

    def tree_rules() -> None:
        fitted = cm.fit_census_tree(data.train)
        nodes = cm.node_table(spark, fitted, f"{out}/model")[0]
        scored = _score_test(spark, fitted, data.test, f"{out}/scored", leaf=True)
        result["rules"] = materialize(cm.rules_with_accuracy(spark, nodes, scored), f"{out}/rules")

    def forest_rules() -> None:
        # The rules of every tree of the census forest, in the same form.
        forest = cm.fit_census_forest(data.train)
        forest_nodes = cm.node_table(spark, forest, f"{out}/forest_model")
        _write(cm.forest_rules_with_accuracy(spark, forest, forest_nodes, data.test), f"{out}/forest_rules")

    _concurrently(tree_rules, forest_rules)
    return result["rules"]


def census_tree_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted census tree as one nested JSON document, also written to a file."""
    out, _, fitted = _fitted_tree(spark, data_dir, "census-tree-json")
    nodes = cm.node_table(spark, fitted, f"{out}/model")[0]
    doc = spark.createDataFrame([(trees.tree_json(nodes),)], "tree_json string")
    doc.coalesce(1).write.text(f"{out}/tree_json")
    return doc


def census_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability of >50K with age, education or
    marital-status forced to each of its training values."""
    out, data, fitted = _fitted_tree(spark, data_dir, "census-partial-dependence")
    nodes = cm.node_table(spark, fitted, f"{out}/model")[0]
    return cm.partial_dependence(spark, fitted, [nodes], data.train, data.test, rows_dir=f"{out}/per_row_scores")


def census_forest_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's mean predicted probability of >50K with age, education or
    marital-status forced to each of its training values."""
    out = new_output_dir(spark, "census-forest-partial-dependence")
    data = prepare_census(spark, data_dir, out)
    forest = cm.fit_census_forest(data.train)
    nodes = cm.node_table(spark, forest, f"{out}/model")
    return cm.forest_partial_dependence(spark, forest, nodes, data.train, data.test)


def census_forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf of every census forest tree as a readable rule, with the
    usable test rows reaching it and the share of them it predicts correctly."""
    out = new_output_dir(spark, "census-forest-rules")
    data = prepare_census(spark, data_dir, out)
    forest = cm.fit_census_forest(data.train)
    nodes = cm.node_table(spark, forest, f"{out}/model")
    return cm.forest_rules_with_accuracy(spark, forest, nodes, data.test)


def census_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable test rows the census tree gets wrong, with their 11 features."""
    _, data, fitted = _fitted_tree(spark, data_dir, "census-misclassified")
    scored = fitted.score(data.test).select(
        "line_id", *_feature_columns(), F.col(LABEL).alias("label"), "predicted_label"
    )
    return misclassified(scored)


def census_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable test row's class probabilities and raw class weights."""
    _, data, fitted = _fitted_tree(spark, data_dir, "census-class-scores")
    scored = fitted.score(data.test)
    return scored.select(
        "line_id",
        *class_columns_by_label("rawPrediction", fitted.labels, {LABEL_LOW: "raw_low", LABEL_HIGH: "raw_high"}),
        *class_columns_by_label("probability", fitted.labels, {LABEL_LOW: "score_low", LABEL_HIGH: "score_high"}),
        "predicted_label",
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Census classification jobs")
    parser.add_argument("job", choices=["tree", "forest", "surrogate"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder holding census_lines.parquet")
    source.add_argument("--files", nargs=2, metavar=("TRAIN", "TEST"), help="the two raw census files")
    parser.add_argument("--output", required=True, help="folder for the job's results")
    parser.add_argument("--seed", type=int, default=cm.SEED)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"census-{args.job}-job").getOrCreate()
    if args.files:
        args.input = f"{args.output}/input"
        store_census_files(spark, *args.files, args.input)
    runner = {"tree": run_census_tree_job, "forest": run_census_forest_job, "surrogate": run_census_surrogate_job}
    runner[args.job](spark, args.input, args.output, args.seed)


if __name__ == "__main__":
    main()


# ------------------------------------------------------- features and bundle


def census_feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which census column feeds each slot of the fitted feature vector."""
    data = prepare_census(spark, data_dir, new_output_dir(spark, "census-feature-slots"))
    train = data.train
    indexer, assembler = cm.feature_stages(CENSUS_SPEC)
    assembled = assembler.transform(indexer.fit(train).transform(train.limit(1)))
    slots = trees.vector_slots(assembled)
    rows = [(s.index, s.name, "continuous" if s.categories is None else "categorical") for s in slots]
    return spark.createDataFrame(rows, "slot int, feature string, role string")


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row of both files as its label code and 11-slot vector
    (codes fitted on training rows; an unseen category gets the next code)."""
    from pyspark.ml.feature import StringIndexer

    data = prepare_census(spark, data_dir, new_output_dir(spark, "census-feature-vectors"))
    train = data.train
    indexer, assembler = cm.feature_stages(CENSUS_SPEC)
    feature_model = indexer.fit(train).setHandleInvalid("keep")
    label_model = StringIndexer(
        inputCol=LABEL, outputCol=cm.LABEL_CODE, stringOrderType="frequencyDesc", handleInvalid="keep"
    ).fit(train)
    rows = data.usable_rows
    assembled = assembler.transform(feature_model.transform(label_model.transform(rows)))
    return assembled.select(
        "line_id",
        "file",
        F.col(cm.LABEL_CODE).cast("int").alias("label_code"),
        vector_to_array("features").alias("features"),
    )


def run_census_inference_bundle(spark: SparkSession, input_dir: str, output_dir: str, seed: int = cm.SEED) -> DataFrame:
    """Fit the census tree, save encoders + assembly + tree + label decoder as
    one pipeline model, reload it and score the test file without labels.
    Predictions are written under ``output_dir``."""
    from pyspark.ml import PipelineModel

    data = prepare_census(spark, input_dir, output_dir)
    fitted = cm.fit_census_tree(data.train, seed)
    bundle = fitted.scoring_model()
    bundle.write().save(f"{output_dir}/bundle")
    reloaded = PipelineModel.load(f"{output_dir}/bundle")
    complete = functools.reduce(Column.__and__, [F.col(f"`{c}`").isNotNull() for c in CENSUS_SPEC.features])
    unlabeled = data.clean.where((F.col("file") == TEST_FILE) & complete).drop(LABEL, "usable")
    predictions = reloaded.transform(unlabeled).select("line_id", "predicted_label")
    return materialize(predictions, f"{output_dir}/predictions")


def census_inference_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved and reloaded census bundle for unlabeled test rows."""
    return run_census_inference_bundle(spark, data_dir, new_output_dir(spark, "census-inference-bundle"))
