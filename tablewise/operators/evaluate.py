"""Evaluation of predictions as small tables: accuracy, confusion matrix,
misclassified rows and class scores.

Every metric is a single aggregation over the scored rows, so it combines
map-side and never collects the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array


def accuracy_error(scored: DataFrame, label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """One row: ``rows, correct, accuracy, error`` (NULL ratios on no rows)."""
    hit = (F.col(label) == F.col(predicted)).cast("int")
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    accuracy = F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double"))
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.col("correct").cast("bigint").alias("correct"),
        accuracy.alias("accuracy"),
        (F.lit(1.0) - accuracy).alias("error"),
    )


def confusion_matrix(
    scored: DataFrame,
    classes: list[str],
    label: str = "label",
    predicted: str = "predicted_label",
) -> DataFrame:
    """Counts per (label, predicted_label) over every pair of ``classes``,
    zero cells included. The class list is the model's label set, so the cell
    grid is bounded by the square of the number of classes."""
    spark = scored.sparkSession
    cells = spark.createDataFrame(
        [(a, p) for a in classes for p in classes], f"`{label}` string, `{predicted}` string"
    )
    counts = scored.groupBy(label, predicted).agg(F.count(F.lit(1)).alias("n"))
    return (
        F.broadcast(cells)
        .join(counts, [label, predicted], "left")
        .select(label, predicted, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def misclassified(scored: DataFrame, label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Rows whose prediction differs from the label, all columns kept."""
    return scored.where(~F.col(label).eqNullSafe(F.col(predicted)))


def class_columns_by_label(vector_col: str, labels: list[str], wanted: dict[str, str]) -> list[Column]:
    """Columns named by ``wanted`` (class label -> column name) from a vector
    whose slots follow ``labels``; each class is chosen by its label text."""
    arr = vector_to_array(F.col(vector_col))
    return [arr[labels.index(lbl)].alias(name) for lbl, name in wanted.items()]
