"""Boosted trees on the census files with one shared category vocabulary.

The vocabulary codes every value of the label and the eight text columns by
its position in sorted order over both files, so training and test rows share
codes. The job exports the encoded training rows (label code first, then the
14 features in file order) and the scoring rows (features only) as headerless
CSV, trains ``GBTClassifier`` (10 rounds, binary) from the exported training
CSV, scores the test rows, and writes one predicted code per line.

Missing features stay in the row: they are exported as empty CSV fields and
enter the model as -1, a value below every real code and measurement, so a
tree can route them apart (as a learner with native missing-value handling
would) instead of the row being dropped.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.evaluate import accuracy_error
from tablewise.plans.census_data import prepare_census, shared_vocabulary
from tablewise.session import materialize, new_output_dir
from tablewise.sources.files import export_csv, read_headerless_csv
from tablewise.sources.census import CENSUS_COLUMNS, LABEL, TEST_FILE, TEXT_COLUMNS, TRAIN_FILE

FEATURES = CENSUS_COLUMNS[:-1]
MISSING = -1.0
SEED = 42
CSV_TYPES = {c: "double" for c in [LABEL, *FEATURES]}


def encode_with_vocabulary(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the label and every text column by its vocabulary code.

    One equi-join per column against that column's slice of the vocabulary;
    the slices are small, so the planner broadcasts them after checking their
    size and falls back to a shuffle join otherwise.
    """
    out = rows
    for c in [LABEL, *TEXT_COLUMNS]:
        codes = vocabulary.where(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").cast("double").alias(f"_code_{c}")
        )
        out = out.join(codes, out[f"`{c}`"] == codes[f"_v_{c}"], "left").drop(f"_v_{c}", c)
        out = out.withColumnRenamed(f"_code_{c}", c)
    return out.select("line_id", "file", *[F.col(f"`{c}`") for c in CENSUS_COLUMNS])


def _features_filled(df: DataFrame) -> DataFrame:
    return df.fillna(MISSING, subset=FEATURES)


def run_census_boosted_job(spark: SparkSession, input_dir: str, output_dir: str, seed: int = SEED) -> DataFrame:
    """Shared vocabulary, CSV export, boosted-tree training, test scoring."""
    rows = prepare_census(spark, input_dir, output_dir).labelled
    vocabulary = materialize(shared_vocabulary(rows), f"{output_dir}/vocabulary")
    encoded = materialize(encode_with_vocabulary(rows, vocabulary), f"{output_dir}/encoded")

    train = encoded.where(F.col("file") == TRAIN_FILE)
    test = encoded.where(F.col("file") == TEST_FILE)
    export_csv(train.select(*[F.col(f"`{c}`") for c in [LABEL, *FEATURES]]), f"{output_dir}/train_csv")
    export_csv(test.select(*[F.col(f"`{c}`") for c in FEATURES]), f"{output_dir}/score_csv")

    # Train from the exported file, as a separate trainer would.
    exported = read_headerless_csv(spark, f"{output_dir}/train_csv", [LABEL, *FEATURES], CSV_TYPES)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = assembler.transform(_features_filled(exported)).where(F.col(LABEL).isin(0.0, 1.0))
    model = GBTClassifier(labelCol=LABEL, featuresCol="features", maxIter=10, seed=seed).fit(training)

    label_names = vocabulary.where(F.col("column") == LABEL).select(
        F.col("code").alias("predicted_code"), F.col("value").alias("predicted_label")
    )
    scored = model.transform(assembler.transform(_features_filled(test))).select(
        "line_id", F.col(LABEL).cast("int").alias("label_code"), F.col("prediction").cast("int").alias("predicted_code")
    )
    truth = rows.where(F.col("file") == TEST_FILE).select("line_id", F.col(LABEL).alias("label"))
    predictions = materialize(
        scored.join(truth, "line_id").join(label_names, "predicted_code", "left").select(
            "line_id", "label", "predicted_code", "predicted_label"
        ),
        f"{output_dir}/predictions",
    )
    predictions.orderBy("line_id").select(F.col("predicted_code").cast("string")).write.text(
        f"{output_dir}/predicted_codes"
    )
    accuracy_error(predictions).write.parquet(f"{output_dir}/evaluation")
    return predictions


def census_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions for every labelled census.test row."""
    return run_census_boosted_job(spark, data_dir, new_output_dir(spark, "census-boosted-job"))
