"""Streams read stored tables whole, and jobs mind odd numbers, layouts and labels."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewise.functions.text import is_number, read_number
from tablewise.plans import census_data, census_model, compare
from tablewise.session import materialize
from tablewise.streaming import jobs


@pytest.fixture(scope="module")
def split_tables(sf001):
    """The small tables again, each stored as a folder of three part files."""
    folder = tempfile.mkdtemp()
    for name in ("text_left", "text_right", "recon_left", "recon_right", "training_jobs", "census_lines"):
        table = pq.read_table(f"{sf001}/{name}.parquet")
        size = -(-table.num_rows // 3)
        os.makedirs(f"{folder}/{name}.parquet")
        for part in range(3):
            pq.write_table(table.slice(part * size, size), f"{folder}/{name}.parquet/part-{part}.parquet")
    return folder


def test_numbers_followed_by_line_terminators_are_unreadable(spark):
    rows = spark.createDataFrame([("13",), ("13\u0085",), ("13 ",)], "n string")
    got = rows.select(read_number("n").alias("value"), is_number("n").alias("ok")).collect()
    assert [tuple(r) for r in got] == [(13.0, True), (None, False), (None, False)]


def test_quantiles_cover_the_measured_columns(spark, sf001):
    got = census_data.census_approx_quantiles(spark, sf001).collect()
    assert {r.column for r in got} == {"age", "fnlwgt", "capital-gain", "capital-loss", "hours-per-week"}
    assert len(got) == 25


def test_exports_with_different_columns_are_refused(spark):
    folder = tempfile.mkdtemp()
    materialize(spark.createDataFrame([("a",)], "values string"), f"{folder}/text_left.parquet")
    materialize(spark.createDataFrame([("a", 1)], "values string, extra int"), f"{folder}/text_right.parquet")
    with pytest.raises(ValueError):
        compare.text_diff_job(spark, folder)


def test_same_rows_in_another_layout_give_the_same_tree(spark, sf01):
    train = census_data.usable_training_rows(spark, sf01)
    trees = [census_model.fit_census_tree(train.repartition(n)).classifier.toDebugString for n in (2, 7)]
    assert trees[0].split("\n", 1)[1] == trees[1].split("\n", 1)[1]
