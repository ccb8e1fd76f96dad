"""Splits: disjoint, complete, seeded and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewise.operators.split import random_split, stratified_split


def test_random_split_is_complete_and_layout_independent(spark):
    df = spark.range(0, 20_000).select(F.col("id").alias("rec_number"), (F.col("id") % 40).alias("height"))
    a = random_split(df.repartition(3), 0.8, 7)
    b = random_split(df.repartition(11), 0.8, 7)
    assert a.count() == 20_000
    joined = a.join(b.withColumnRenamed("side", "side_b"), ["rec_number", "height"])
    assert joined.where(F.col("side") != F.col("side_b")).count() == 0
    share = a.agg(F.avg((F.col("side") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.01


def test_different_seeds_differ(spark):
    df = spark.range(0, 2_000).withColumnRenamed("id", "rec_number")
    a = random_split(df, 0.8, 1).withColumnRenamed("side", "a")
    b = random_split(df, 0.8, 2).withColumnRenamed("side", "b")
    assert a.join(b, "rec_number").where(F.col("a") != F.col("b")).count() > 0


def test_stratified_split_rates_and_unlisted_strata(spark):
    shapes = F.when(F.col("id") % 4 == 0, "table").when(F.col("id") % 4 == 1, "chair").when(
        F.col("id") % 4 == 2, "Table"
    )
    df = spark.range(0, 40_000).select(F.col("id").alias("rec_number"), shapes.alias("shape"))
    out = stratified_split(df, "shape", {"table": 0.8, "chair": 0.5}, 100)
    rates = {r.shape: r.share for r in out.groupBy("shape").agg(
        F.avg((F.col("side") == "train").cast("double")).alias("share")).collect()}
    assert abs(rates["table"] - 0.8) < 0.02
    assert abs(rates["chair"] - 0.5) < 0.02
    assert rates["Table"] == 0.0 and rates[None] == 0.0
    assert out.count() == 40_000
