"""Ranges of measured shares, and the comparison of two scorers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from data_folders import data_root
from tablewise.operators.resampling import resampled_range
from tablewise.plans import challenger, scored


def test_ranges_cover_the_known_spread_and_ignore_the_layout(spark):
    counts = spark.createDataFrame([(10_000, 8_000, 0), (400, 100, 60), (50, 50, 0), (0, 0, 0)], "n long, up long, down long")
    ranged = counts.withColumn("r", resampled_range(F.col("n"), F.col("up"), F.col("down")))
    got = {r.n: (r.r.low, r.r.high) for r in ranged.collect()}
    for n, up, down in ((10_000, 8_000, 0), (400, 100, 60)):
        mean = (up - down) / n
        reach = 1.96 * math.sqrt(((up + down) / n - mean**2) / n)
        assert abs(got[n][0] - (mean - reach)) < 0.2 * reach + 1 / n and abs(got[n][1] - (mean + reach)) < 0.2 * reach + 1 / n
    assert got[50] == (1.0, 1.0) and got[0] == (None, None)
    assert {r.n: (r.r.low, r.r.high) for r in ranged.repartition(3).collect()} == got


def test_accuracy_range_holds_the_accuracy(spark):
    folder = f"{data_root()}/sf0.01"
    rows = challenger.scored_accuracy_range(spark, folder).collect()
    whole = next(r for r in rows if r.column == "all")
    known = scored.scored_evaluation_job(spark, folder).first()
    assert (whole.n_rows, whole.correct, whole.accuracy) == (known.scored_rows, known.correct, known.accuracy)
    assert all(r.accuracy_low <= r.accuracy <= r.accuracy_high for r in rows)


def test_groups_of_the_comparison_add_up(spark):
    rows = challenger.census_challenger_job(spark, f"{data_root()}/sf0.001").collect()
    counts = ("n_rows", "external_right", "forest_right", "both_right")
    whole = next(r for r in rows if r.column == "all")
    for column in {r.column for r in rows}:
        assert [sum(r[c] for r in rows if r.column == column) for c in counts] == [whole[c] for c in counts]
    assert all(r.gain_low <= r.gain <= r.gain_high for r in rows)
