"""Census income classifiers: fit, score, evaluate and explain.

The model is an ``pyspark.ml`` pipeline: one multi-column ``StringIndexer``
for the seven categorical features (codes by descending frequency, fitted on
training rows), a label indexer, a ``VectorAssembler`` (categorical codes
first, then continuous values) and a tree classifier. Training reads only the
usable training rows and persists them while the learner makes its passes;
scoring is a narrow ``transform`` that pipelines with the scan.

At scoring time the feature indexer switches to ``handleInvalid='keep'``, so
a category never seen in training gets one extra code instead of failing the
job; the tree routes it like any category outside a split's listed set.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import trees
from tablewise.operators.features import FeatureSpec
from tablewise.plans.census_data import CENSUS_SPEC
from tablewise.session import training_layout
from tablewise.sources.census import LABEL, LABEL_HIGH

SEED = 42
CODE_SUFFIX = trees.CODE_SUFFIX
LABEL_CODE = "label_code"


def census_tree(seed: int = SEED) -> DecisionTreeClassifier:
    """The census decision tree: gini, depth 5, at most 42 bins."""
    return DecisionTreeClassifier(
        labelCol=LABEL_CODE,
        featuresCol="features",
        impurity="gini",
        maxDepth=5,
        maxBins=42,
        seed=seed,
        leafCol="leaf",
    )


def census_forest(seed: int = SEED) -> RandomForestClassifier:
    """The census forest: 50 gini trees, depth 10, at most 100 bins.

    Each row's current node is cached between levels (``cacheNodeIds``), so
    deep levels do not re-route every row from the root; this changes how the
    forest is computed, not the forest.
    """
    return RandomForestClassifier(
        labelCol=LABEL_CODE,
        featuresCol="features",
        impurity="gini",
        numTrees=50,
        maxDepth=10,
        maxBins=100,
        seed=seed,
        cacheNodeIds=True,
    )


def census_boosted(seed: int = SEED) -> GBTClassifier:
    """Boosted census trees: 10 rounds over the same feature vector."""
    return GBTClassifier(labelCol=LABEL_CODE, featuresCol="features", maxIter=10, maxBins=42, seed=seed)


@dataclass
class FittedClassifier:
    """A fitted census classifier with the stages needed to score and explain it."""

    spec: FeatureSpec
    label_model: StringIndexerModel
    feature_model: StringIndexerModel
    assembler: VectorAssembler
    classifier: object
    slots: list[trees.VectorSlot] = field(default_factory=list)

    @property
    def labels(self) -> list[str]:
        return list(self.label_model.labels)

    def decoder(self) -> IndexToString:
        return IndexToString(inputCol="prediction", outputCol="predicted_label", labels=self.labels)

    def scoring_model(self) -> PipelineModel:
        """Encoders, assembly, classifier and label decoder as one model; it
        needs no label column."""
        return PipelineModel(
            stages=[self.feature_model, self.assembler, self.classifier, self.decoder()]
        )

    def score(self, rows: DataFrame) -> DataFrame:
        return self.scoring_model().transform(rows)


def feature_stages(spec: FeatureSpec, handle_invalid: str = "error") -> tuple[StringIndexer, VectorAssembler]:
    codes = [c + CODE_SUFFIX for c in spec.categorical]
    indexer = StringIndexer(
        inputCols=list(spec.categorical),
        outputCols=codes,
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    assembler = VectorAssembler(inputCols=[*codes, *spec.continuous], outputCol="features")
    return indexer, assembler


def fit_classifier(
    train: DataFrame,
    estimator,
    spec: FeatureSpec = CENSUS_SPEC,
    label_col: str = LABEL,
    label_model: StringIndexerModel | None = None,
) -> FittedClassifier:
    """Fit indexers and ``estimator`` on ``train`` (usable rows only).

    ``label_model`` reuses an already fitted label coding (so that two models
    share class codes); otherwise the labels are coded by frequency. The
    training rows are persisted for the learner's repeated passes and
    released afterwards.
    """
    train = training_layout(train, "line_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if label_model is None:
            label_model = StringIndexer(
                inputCol=label_col, outputCol=LABEL_CODE, stringOrderType="frequencyDesc"
            ).fit(train)
        indexer, assembler = feature_stages(spec)
        feature_model = indexer.fit(train)
        prepared = assembler.transform(feature_model.transform(label_model.transform(train)))
        model = estimator.fit(prepared)
        slots = trees.vector_slots(prepared)
    finally:
        train.unpersist()
    feature_model.setHandleInvalid("keep")
    return FittedClassifier(spec, label_model, feature_model, assembler, model, slots)


def fit_census_tree(train: DataFrame, seed: int = SEED) -> FittedClassifier:
    """The census tree fitted on usable training rows."""
    return fit_classifier(train, census_tree(seed))


def fit_census_forest(train: DataFrame, seed: int = SEED) -> FittedClassifier:
    """The census forest fitted on usable training rows."""
    return fit_classifier(train, census_forest(seed))


# ------------------------------------------------------------ explanation


def node_table(spark: SparkSession, fitted: FittedClassifier, model_dir: str) -> list[list[dict]]:
    """Node rows of every tree of the fitted model (one list per tree)."""
    raw = trees.saved_nodes(spark, fitted.classifier, model_dir)
    by_tree: dict[int, list[dict]] = {}
    for n in raw:
        by_tree.setdefault(n["tree_id"], []).append(n)
    return [trees.node_rows(by_tree[t], fitted.slots, fitted.labels) for t in sorted(by_tree)]


def importance_table(spark: SparkSession, fitted: FittedClassifier) -> DataFrame:
    rows = trees.importance_rows(fitted.classifier.featureImportances, fitted.slots)
    return spark.createDataFrame(rows, trees.IMPORTANCE_SCHEMA)


def rules_with_accuracy(spark: SparkSession, node_rows: list[dict], scored: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    rules = spark.createDataFrame(trees.leaf_rules(node_rows), trees.RULE_SCHEMA)
    return trees.rule_accuracy(scored, rules, leaf_col)


def forest_rules(spark: SparkSession, forest_nodes: list[list[dict]]) -> DataFrame:
    """Rules of every tree of a forest:
    ``tree_id, leaf_index, leaf_id, rule, predicted_label``."""
    rows = []
    for tree_id, nodes in enumerate(forest_nodes):
        for r in trees.leaf_rules(nodes):
            rows.append((tree_id, r["leaf_index"], r["leaf_id"], r["rule"], r["predicted_label"]))
    return spark.createDataFrame(
        rows, "tree_id int, leaf_index int, leaf_id int, rule string, predicted_label string"
    )


def forest_rules_with_accuracy(
    spark: SparkSession, fitted: FittedClassifier, forest_nodes: list[list[dict]], test: DataFrame
) -> DataFrame:
    """Every rule of every tree with the test rows reaching its leaf and the
    share of them whose label is the leaf's prediction.

    Test rows are routed once through the forest (one leaf per tree), counted
    per (tree, leaf, label) with partial aggregation, and only those counts
    are joined to the rule table.
    """
    model = fitted.classifier.copy()
    model.setLeafCol("leaves")
    routed = PipelineModel(stages=[fitted.feature_model, fitted.assembler, model]).transform(test)
    per_leaf = (
        routed.select(LABEL, F.posexplode(vector_to_array("leaves")).alias("tree_id", "leaf_index"))
        .groupBy("tree_id", F.col("leaf_index").cast("int").alias("leaf_index"), LABEL)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rules = forest_rules(spark, forest_nodes)
    joined = rules.join(per_leaf, ["tree_id", "leaf_index"], "left")
    hits = F.when(F.col(LABEL) == F.col("predicted_label"), F.col("n")).otherwise(0)
    stats = joined.groupBy("tree_id", "leaf_id", "rule", "predicted_label").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("test_rows"), F.sum(hits).alias("_hits")
    )
    return stats.select(
        "tree_id",
        "leaf_id",
        "rule",
        "predicted_label",
        "test_rows",
        F.try_divide(F.col("_hits").cast("double"), F.col("test_rows").cast("double")).alias("test_accuracy"),
    )


# ------------------------------------------------------- partial dependence

PD_FEATURES = ["age", "education", "marital-status"]
# Batches of rows that go down a forest together: each visit of a node has a fixed price.
BATCHES_AT_ONCE = 8


def _cells(forest_nodes: list[list[dict]], feature: str, slot: trees.VectorSlot):
    """The value cells of one feature that the model can tell apart.

    Two values of a feature in the same cell take the same branch at every
    split on that feature, so every row scores the same with either. For a
    continuous feature the cells are the intervals between split thresholds;
    for a categorical one, the groups of categories with the same left/right
    pattern over all its splits. Returns (representatives, cell expression).
    """
    splits = [n for nodes in forest_nodes for n in nodes if n["feature"] == feature]
    if slot.categories is None:
        thresholds = sorted({n["threshold"] for n in splits})
        reps = [*thresholds, (thresholds[-1] + 1.0) if thresholds else 0.0]

        def cell_of(value_col):
            if not thresholds:
                return F.lit(0)
            return sum((value_col > F.lit(t)).cast("int") for t in thresholds)

        return [(i, float(v)) for i, v in enumerate(reps)], cell_of
    signature: dict[str, tuple] = {}
    for cat in slot.categories:
        signature[cat] = tuple(cat in n["left_values"] for n in splits)
    cell_ids: dict[tuple, int] = {}
    rep_of_cell: dict[int, str] = {}
    mapping: dict[str, int] = {}
    for cat in slot.categories:
        cid = cell_ids.setdefault(signature[cat], len(cell_ids))
        rep_of_cell.setdefault(cid, cat)
        mapping[cat] = cid
    lookup = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])

    def cell_of(value_col):
        return F.element_at(lookup, value_col)

    return sorted(rep_of_cell.items()), cell_of


def _value_cells(train: DataFrame, feature: str, is_category: bool, cell_of) -> DataFrame:
    """Each distinct training value of a feature, as text, with its cell."""
    # Continuous values are whole numbers.
    text = F.col("raw") if is_category else F.col("raw").cast("bigint").cast("string")
    values = train.select(F.col(f"`{feature}`").alias("raw")).distinct()
    return values.select(F.lit(feature).alias("feature"), text.alias("value"), cell_of(F.col("raw")).cast("int").alias("cell"))


def forest_partial_dependence(
    spark: SparkSession,
    fitted: FittedClassifier,
    forest_nodes: list[list[dict]],
    train: DataFrame,
    test: DataFrame,
    features: list[str] = PD_FEATURES,
) -> DataFrame:
    """The same table as ``partial_dependence``, without scoring a row for every value.

    Rows go down each tree once per feature, both ways at that feature's splits. How many
    reach each leaf is all that the means need: a forced value then only decides which of
    the leaves count.
    """
    slots = {s.name: s for s in fitted.slots}
    place = {s.name: s.index for s in fitted.slots}
    high = fitted.labels.index(LABEL_HIGH)

    def side(node: dict) -> float | np.ndarray:
        """What sends a value left: a threshold, or whether each category code goes there."""
        categories = slots[node["feature"]].categories
        if categories is None:
            return node["threshold"]
        listed = set(node["left_values"])
        return np.array([c in listed for c in categories] + [node["unseen_left"]])

    def goes_left(test: float | np.ndarray, values: np.ndarray) -> np.ndarray:
        return test[values.astype(int)] if isinstance(test, np.ndarray) else values <= test

    # Per tree, each split as (slot, side, left child, right child).
    splits = [
        {n["node_id"]: (place[n["feature"]], side(n), n["left_child"], n["right_child"]) for n in nodes if n["left_child"] is not None}
        for nodes in forest_nodes
    ]
    roots = [min(n["node_id"] for n in nodes) for nodes in forest_nodes]
    free_slots = [place[feature] for feature in features]

    def reach(batches):
        counts: dict[tuple[int, int, int], int] = {}
        filled = (np.stack(batch["features"].to_numpy()) for batch in batches if len(batch))
        for group in iter(lambda: list(itertools.islice(filled, BATCHES_AT_ONCE)), []):
            columns = np.concatenate(group).T.copy()
            for t, tree in enumerate(splits):
                # Features share a walk until one of them meets a split of its own.
                waiting = [(roots[t], list(range(len(features))), np.arange(columns.shape[1]))]
                while waiting:
                    i, walking, rows = waiting.pop()
                    if i not in tree:
                        for f in walking:
                            counts[f, t, i] = counts.get((f, t, i), 0) + len(rows)
                        continue
                    slot, test_side, left_child, right_child = tree[i]
                    both = [f for f in walking if free_slots[f] == slot]
                    if both:
                        waiting += [(left_child, both, rows), (right_child, both, rows)]
                    one = [f for f in walking if free_slots[f] != slot]
                    if one:
                        left = goes_left(test_side, columns[slot][rows])
                        waiting += [(c, one, r) for c, r in ((left_child, rows[left]), (right_child, rows[~left])) if len(r)]
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["f", "tree", "leaf", "n"])

    assembled = fitted.assembler.transform(fitted.feature_model.transform(test))
    vectors = assembled.select(vector_to_array("features").alias("features"))
    vectors = vectors.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    reached = vectors.mapInPandas(reach, "f int, tree int, leaf int, n long").groupBy("f", "tree", "leaf").agg(F.sum("n").alias("n"))
    at_leaf = {(r.f, r.tree, r.leaf): r.n for r in reached.collect()}  # at most features x leaves
    n_rows = test.count()

    means, grid = [], None
    for f, feature in enumerate(features):
        reps, cell_of = _cells(forest_nodes, feature, slots[feature])
        categories = slots[feature].categories
        forced = np.array([categories.index(v) if categories is not None else v for _, v in reps], dtype=float)
        total = np.zeros(len(reps))
        for t, nodes in enumerate(forest_nodes):
            class_rows = {n["node_id"]: n["class_rows"] for n in nodes}
            waiting = [(roots[t], np.ones(len(reps), dtype=bool))]
            while waiting:
                i, cells = waiting.pop()
                if i not in splits[t]:
                    total[cells] += at_leaf.get((f, t, i), 0) * class_rows[i][high] / sum(class_rows[i])
                    continue
                slot, test_side, left_child, right_child = splits[t][i]
                own = slot == free_slots[f]
                left = goes_left(test_side, forced) if own else np.ones(len(reps), dtype=bool)
                waiting += [(left_child, cells & left), (right_child, cells & ~left if own else cells)]
        means += [(feature, c, n_rows, float(x) / n_rows / len(forest_nodes) if n_rows else None) for (c, _), x in zip(reps, total)]
        values = _value_cells(train, feature, categories is not None, cell_of)
        grid = values if grid is None else grid.unionByName(values)
    scores = spark.createDataFrame(means, "feature string, cell int, n_rows bigint, mean_score double")
    return grid.join(F.broadcast(scores), ["feature", "cell"], "left").select("feature", "value", "n_rows", "mean_score")


def partial_dependence(
    spark: SparkSession,
    fitted: FittedClassifier,
    forest_nodes: list[list[dict]],
    train: DataFrame,
    test: DataFrame,
    features: list[str] = PD_FEATURES,
    rows_dir: str | None = None,
) -> DataFrame:
    """Mean predicted probability of >50K with each feature forced to each
    of its distinct training values, over all test rows.

    Exact, but without scoring rows x values: test rows are scored once per
    *cell* of values the model can distinguish (bounded by the number of
    splits on the feature), and every training value inherits its cell's
    mean. Rows alike in all other features are scored once and weigh as many;
    only where the per-row cell scores are wanted, written to ``rows_dir``, is
    every row scored by itself.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = {s.name: s for s in fitted.slots}
    high = fitted.labels.index(LABEL_HIGH)
    # Categories are coded once per test row; the forced values are then
    # written straight into the code or value column that feeds the vector.
    inputs = fitted.assembler.getInputCols()
    indexed = fitted.feature_model.transform(test.select("line_id", *[F.col(f"`{c}`") for c in fitted.spec.features]))
    per_feature_scores = []
    grids = []
    for f in features:
        reps, cell_of = _cells(forest_nodes, f, slots[f])
        categories = slots[f].categories
        is_cat = categories is not None
        target = f + CODE_SUFFIX if is_cat else f
        options = F.array(
            *[
                F.struct(F.lit(c).alias("cell"), F.lit(float(categories.index(v) if is_cat else v)).alias("v"))
                for c, v in reps
            ]
        )
        others = [F.col(f"`{c}`") for c in inputs if c != target]
        if rows_dir is None:
            # A stated number of partitions stays, however few rows are left to score.
            rows = indexed.groupBy(*others).agg(F.count(F.lit(1)).alias("copies")).repartition(partitions, *others)
        else:
            rows = indexed.select("line_id", *others, F.lit(1).alias("copies"))
        exploded = rows.select("*", F.explode(options).alias("o")).select(
            "*", F.col("o.v").alias(target), F.col("o.cell").alias("cell"), F.lit(f).alias("pd_feature")
        )
        per_feature_scores.append(exploded.drop("o"))
        grids.append(_value_cells(train, f, is_cat, cell_of))
    combined = per_feature_scores[0]
    for other in per_feature_scores[1:]:
        combined = combined.unionByName(other)
    scored = fitted.classifier.transform(fitted.assembler.transform(combined)).select(
        *(["line_id"] if rows_dir is not None else []),
        "copies",
        F.col("pd_feature").alias("feature"),
        "cell",
        vector_to_array("probability")[high].alias("score"),
    )
    grid = grids[0]
    for g in grids[1:]:
        grid = grid.unionByName(g)
    if rows_dir is not None:
        # Per-row scores by cell, plus the value-to-cell table to read them by value.
        scored.drop("copies").write.mode("errorifexists").parquet(f"{rows_dir}/scores")
        grid.write.mode("errorifexists").parquet(f"{rows_dir}/value_cells")
        scored = spark.read.parquet(f"{rows_dir}/scores").withColumn("copies", F.lit(1))
    # Every cell is scored on every test row, so its row count is n_rows.
    means = scored.groupBy("feature", "cell").agg(
        F.sum("copies").alias("n_rows"), (F.sum(F.col("copies") * F.col("score")) / F.sum("copies")).alias("mean_score")
    )
    return grid.join(means, ["feature", "cell"], "left").select(
        "feature",
        "value",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "mean_score",
    )
