"""Furniture shape classification: splits, encodings and tree jobs.

The shape classifiers predict ``shape`` from ``height`` (and optionally the
one-hot hand rest) with a small decision tree. Splits are content-hashed (see
``operators.split``) so they are reproducible on any layout; the held-out
rows are everything not sampled for training, so no row is lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import trees
from tablewise.operators.encode import frequency_codes
from tablewise.operators.evaluate import accuracy_error, confusion_matrix
from tablewise.operators.split import duckdb_bucket_sql, random_split, stratified_split
from tablewise.session import materialize, new_output_dir, read_table, training_layout

FURNITURE_COLUMNS = ["rec_number", "height", "hand_rest", "shape"]
# Sampling rate of each shape in the stratified splits.
SHAPE_FRACTIONS = {"table": 0.8, "chair": 0.8, "BabyChair": 0.8}
RANDOM_SEED = 42
STRATIFIED_SEED = 100
TREE_SEED = 42


def furniture(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "furniture").select(*FURNITURE_COLUMNS)


def usable_rows(df: DataFrame, *columns: str) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def shape_tree(seed: int = TREE_SEED) -> DecisionTreeClassifier:
    """The shape tree: gini, depth 5, 32 bins."""
    return DecisionTreeClassifier(
        labelCol="shape_code", featuresCol="features", impurity="gini", maxDepth=5, maxBins=32, seed=seed,
        leafCol="leaf",
    )


def fit_shape_model(
    train: DataFrame, label_rows: DataFrame, with_hand_rest: bool = False
) -> tuple[PipelineModel, StringIndexerModel]:
    """Fit the shape classifier. Shape codes come from ``label_rows``; the
    hand-rest codes (when used) from the training rows only. Returns the
    scoring model (features, tree, decoder) and the shape coding."""
    label_model = StringIndexer(inputCol="shape", outputCol="shape_code", stringOrderType="frequencyDesc").fit(
        label_rows
    )
    stages = [label_model]
    inputs = ["height"]
    train = training_layout(train, *train.columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prepared = label_model.transform(train)
        if with_hand_rest:
            hand_model = StringIndexer(
                inputCol="hand_rest", outputCol="hand_rest_code", stringOrderType="frequencyDesc"
            ).fit(train)
            hand_model.setHandleInvalid("keep")
            k = len(hand_model.labels)
            names = [f"hand_rest_{i}" for i in range(k - 1)]
            # k - 1 indicator columns: the last code (and a code unseen in
            # training) is all zeros.
            indicators = SQLTransformer(
                statement="SELECT *, "
                + ", ".join(f"CASE WHEN hand_rest_code = {i} THEN 1.0 ELSE 0.0 END AS {n}" for i, n in enumerate(names))
                + " FROM __THIS__"
            )
            stages += [hand_model, indicators]
            inputs += names
            prepared = indicators.transform(hand_model.transform(prepared))
        assembler = VectorAssembler(inputCols=inputs, outputCol="features")
        stages.append(assembler)
        model = shape_tree().fit(assembler.transform(prepared))
    finally:
        train.unpersist()
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_shape", labels=label_model.labels)
    label_model.setHandleInvalid("keep")
    return PipelineModel(stages=[*stages[1:], model, decoder]), label_model


def _held_out_report(spark: SparkSession, scored: DataFrame, labels: list[str], output_dir: str) -> None:
    evaluated = scored.select(F.col("shape").alias("label"), F.col("predicted_shape").alias("predicted_label"))
    accuracy_error(evaluated).write.parquet(f"{output_dir}/evaluation")
    confusion_matrix(evaluated, labels).write.parquet(f"{output_dir}/confusion")


def _tree_tables(spark: SparkSession, model: PipelineModel, sample: DataFrame, labels: list[str], output_dir: str) -> list[dict]:
    tree = model.stages[-2]
    prepared = PipelineModel(stages=model.stages[:-2]).transform(sample)
    slots = trees.vector_slots(prepared)
    raw = trees.saved_nodes(spark, tree, f"{output_dir}/model")
    nodes = trees.node_rows(raw, slots, labels)
    spark.createDataFrame(nodes, trees.NODE_SCHEMA).write.parquet(f"{output_dir}/nodes")
    spark.createDataFrame(trees.leaf_rules(nodes), trees.RULE_SCHEMA).write.parquet(f"{output_dir}/rules")
    return nodes


def run_shapes_job(
    spark: SparkSession, data_dir: str, output_dir: str, stratified: bool, with_hand_rest: bool = False
) -> DataFrame:
    """Split usable furniture rows, train the shape tree and predict every
    held-out row; write accuracy, confusion matrix and tree tables."""
    required = ["height", "shape"] + (["hand_rest"] if with_hand_rest else [])
    rows = usable_rows(furniture(spark, data_dir), *required)
    if stratified:
        split = stratified_split(rows, "shape", SHAPE_FRACTIONS, STRATIFIED_SEED)
    else:
        split = random_split(rows, 0.8, RANDOM_SEED)
    split = materialize(split, f"{output_dir}/split")
    train = split.where(F.col("side") == "train").drop("side")
    held_out = split.where(F.col("side") == "test").drop("side")
    model, label_model = fit_shape_model(train, rows, with_hand_rest)
    labels = list(label_model.labels)
    columns = ["rec_number", "height", *(["hand_rest"] if with_hand_rest else []), "shape", "predicted_shape"]
    scored = materialize(model.transform(held_out).select(*columns), f"{output_dir}/predictions")
    _held_out_report(spark, scored, labels, output_dir)
    _tree_tables(spark, model, train.limit(1), labels, output_dir)
    if stratified:
        held_out.subtract(train).write.parquet(f"{output_dir}/held_out_not_in_training")
    return scored


def shapes_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape predictions for the held-out rows of a seeded 80/20 split."""
    return run_shapes_job(spark, data_dir, new_output_dir(spark, "shapes-tree-job"), stratified=False)


def shapes_stratified_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape predictions for rows held out of an 80% per-shape sample."""
    return run_shapes_job(spark, data_dir, new_output_dir(spark, "shapes-stratified-job"), stratified=True)


def shapes_hand_rest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape predictions from height plus the one-hot hand rest."""
    return run_shapes_job(
        spark, data_dir, new_output_dir(spark, "shapes-hand-rest-job"), stratified=True, with_hand_rest=True
    )


def shapes_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted shape for every whole height 0..39 from a tree fitted on all rows."""
    out = new_output_dir(spark, "shapes-sweep-job")
    rows = usable_rows(furniture(spark, data_dir), "height", "shape")
    model, label_model = fit_shape_model(rows, rows)
    sweep = spark.range(0, 40).select(F.col("id").cast("int").alias("height"))
    _tree_tables(spark, model, sweep, list(label_model.labels), out)
    return model.transform(sweep).select("height", "predicted_shape")


def shape_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape labels coded by descending frequency, ties by value."""
    codes = frequency_codes(furniture(spark, data_dir), ["shape"])
    return codes.select(F.col("value").alias("shape"), "n", "code")


def hand_rest_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hand rest as a frequency code and a drop-last indicator vector."""
    rows = furniture(spark, data_dir).where(F.col("hand_rest").isNotNull())
    indexer = StringIndexer(inputCol="hand_rest", outputCol="code_d", stringOrderType="frequencyDesc").fit(rows)
    encoder = OneHotEncoder(inputCol="code_d", outputCol="one_hot_v", dropLast=True)
    coded = indexer.transform(rows)
    encoded = encoder.fit(coded).transform(coded)
    return encoded.select(
        "rec_number", "hand_rest", F.col("code_d").cast("int").alias("code"), vector_to_array("one_hot_v").alias("one_hot")
    )


def furniture_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every furniture row with its side of a seeded 0.8/0.2 split."""
    return random_split(furniture(spark, data_dir), 0.8, RANDOM_SEED)


def furniture_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every furniture row with its side of an 80%-per-shape sample (seed 100)."""
    return stratified_split(furniture(spark, data_dir), "shape", SHAPE_FRACTIONS, STRATIFIED_SEED)


def furniture_height_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shape: rows, missing heights and the height range and mean."""
    return furniture(spark, data_dir).groupBy("shape").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("height").isNull()).alias("null_heights"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
        F.avg("height").alias("mean_height"),
    )


# ------------------------------------------------------ reference SQL (DuckDB)

_COLS = ", ".join(FURNITURE_COLUMNS)

FURNITURE_RANDOM_SPLIT_SQL = (
    f"SELECT {_COLS}, CASE WHEN {duckdb_bucket_sql(RANDOM_SEED, FURNITURE_COLUMNS)} < 8000 "
    "THEN 'train' ELSE 'test' END AS side FROM furniture"
)

FURNITURE_STRATIFIED_SPLIT_SQL = (
    f"SELECT {_COLS}, CASE WHEN {duckdb_bucket_sql(STRATIFIED_SEED, FURNITURE_COLUMNS)} < "
    "(CASE WHEN shape IN ('table', 'chair', 'BabyChair') THEN 8000 ELSE 0 END) "
    "THEN 'train' ELSE 'test' END AS side FROM furniture"
)

SHAPE_LABEL_CODES_SQL = """
SELECT shape, n, CAST(row_number() OVER (ORDER BY n DESC, shape) - 1 AS INTEGER) AS code
FROM (SELECT shape, count(*) AS n FROM furniture WHERE shape IS NOT NULL GROUP BY shape)
"""

HAND_REST_ONE_HOT_SQL = """
WITH codes AS (
  SELECT hand_rest, CAST(row_number() OVER (ORDER BY n DESC, hand_rest) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT hand_rest, count(*) AS n FROM furniture WHERE hand_rest IS NOT NULL GROUP BY hand_rest))
SELECT f.rec_number, f.hand_rest, c.code,
       list_transform(range(c.k - 1), lambda i: CASE WHEN i = c.code THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM furniture f JOIN codes c USING (hand_rest)
"""

FURNITURE_HEIGHT_PROFILE_SQL = """
SELECT shape, count(*) AS n_rows, count(*) FILTER (WHERE height IS NULL) AS null_heights,
       min(height) AS min_height, max(height) AS max_height, avg(height) AS mean_height
FROM furniture GROUP BY shape
"""
