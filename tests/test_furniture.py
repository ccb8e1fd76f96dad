"""Shape classifiers and furniture encodings: quality and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewise.plans import furniture


@pytest.fixture(scope="module")
def data_dir():
    from data_folders import data_root

    return f"{data_root()}/sf0.1"


def accuracy(df):
    return df.agg(F.avg((F.col("shape") == F.col("predicted_shape")).cast("double"))).first()[0]


def test_shapes_tree_job(spark, data_dir):
    out = furniture.shapes_tree_job(spark, data_dir)
    usable = furniture.usable_rows(furniture.furniture(spark, data_dir), "height", "shape").count()
    assert abs(out.count() / usable - 0.2) <= 0.01
    assert accuracy(out) >= 0.93
    again = furniture.shapes_tree_job(spark, data_dir)
    assert out.exceptAll(again).count() == 0


def test_shapes_stratified_and_hand_rest_jobs(spark, data_dir):
    strat = furniture.shapes_stratified_job(spark, data_dir)
    assert accuracy(strat) >= 0.93
    rows = furniture.usable_rows(furniture.furniture(spark, data_dir), "height", "shape")
    per_shape = {r.shape: r.n for r in rows.groupBy("shape").agg(F.count("*").alias("n")).collect()}
    held = {r.shape: r.n for r in strat.groupBy("shape").agg(F.count("*").alias("n")).collect()}
    for shape, n in per_shape.items():
        if n >= 1000:
            assert abs(held[shape] / n - 0.2) <= 0.02
    assert accuracy(furniture.shapes_hand_rest_job(spark, data_dir)) >= 0.93


def test_sweep_boundaries(spark, data_dir):
    got = {r.height: r.predicted_shape for r in furniture.shapes_sweep_job(spark, data_dir).collect()}
    assert sorted(got) == list(range(40))
    assert all(got[h] == "BabyChair" for h in range(0, 12))
    assert all(got[h] == "chair" for h in range(17, 22))
    assert all(got[h] == "table" for h in range(28, 40))


def test_splits_keep_every_row(spark, data_dir):
    rows = furniture.furniture(spark, data_dir)
    for split in (furniture.furniture_random_split, furniture.furniture_stratified_split):
        out = split(spark, data_dir)
        assert out.drop("side").exceptAll(rows).count() == 0 and rows.exceptAll(out.drop("side")).count() == 0
    strat = furniture.furniture_stratified_split(spark, data_dir)
    assert strat.where(F.col("shape").isNull() & (F.col("side") == "train")).count() == 0


def test_one_hot_drops_last_code(spark, data_dir):
    out = furniture.hand_rest_one_hot(spark, data_dir)
    k = out.select("code").distinct().count()
    bad = out.where(
        (F.size("one_hot") != k - 1)
        | ((F.col("code") < k - 1) & (F.element_at("one_hot", F.col("code") + 1) != 1.0))
        | (F.aggregate("one_hot", F.lit(0.0), lambda a, x: a + x) != F.when(F.col("code") < k - 1, 1.0).otherwise(0.0))
    )
    assert bad.count() == 0
