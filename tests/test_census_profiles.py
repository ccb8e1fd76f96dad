"""Approximate census profiles stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewise.plans import census_data


@pytest.fixture(scope="module")
def data_dir():
    from data_folders import data_root

    return f"{data_root()}/sf0.1"


def test_distinct_estimates_within_five_percent(spark, data_dir):
    clean = census_data.census_clean(spark, data_dir).cache()
    est = {r.column: r.distinct_estimate for r in census_data.census_approx_distinct(spark, data_dir).collect()}
    exact = clean.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in est]).first().asDict()
    for column, n in exact.items():
        assert abs(est[column] - n) <= 0.05 * n, column


def test_quantiles_within_rank_bound(spark, data_dir):
    clean = census_data.census_clean(spark, data_dir).cache()
    for r in census_data.census_approx_quantiles(spark, data_dir).collect():
        col = F.col(f"`{r.column}`")
        stats = clean.where(col.isNotNull()).agg(
            F.count("*").alias("n"),
            F.count_if(col < r.value).alias("below"),
            F.count_if(col <= r.value).alias("upto"),
        ).first()
        target = r.p * stats.n
        # Some rank of the value (ties counted each time) lies within 0.01 N of p N.
        assert stats.below - 0.01 * stats.n <= target <= stats.upto + 0.01 * stats.n, (r.column, r.p)
