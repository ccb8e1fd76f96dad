"""Streaming jobs: the final result equals the batch job, and a restart
after a stop (with more files arriving) neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from tablewise.plans import census_model, compare, scored
from tablewise.plans.census_data import prepare_census
from tablewise.streaming import jobs
from tablewise.streaming.batches import append_batch, batch_rows, latest_batch


@pytest.fixture(scope="module")
def data_dir():
    from data_folders import data_root

    return f"{data_root()}/sf0.01"


def chunks(table_path: str, n: int, shuffle: bool = False) -> list:
    table = pq.read_table(table_path)
    if shuffle:
        import numpy as np

        order = np.random.default_rng(7).permutation(table.num_rows)
        table = table.take(order)
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def land(parts, folder: str, start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        pq.write_table(part, f"{folder}/part-{i:04d}.parquet")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_text_diff_stream_resumes(spark, data_dir):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    parts = chunks(f"{data_dir}/text_right.parquet", 5)
    left = spark.read.parquet(f"{data_dir}/text_left.parquet")
    land(parts[:2], src, 0)
    jobs.run_stream_diff(spark, left, src, ["values"], "values string", out, max_files=1)
    land(parts[2:], src, 2)
    result = jobs.run_stream_diff(spark, left, src, ["values"], "values string", out, max_files=1)
    assert same_rows(result, compare.text_diff_job(spark, data_dir))


def test_a_batch_run_again_counts_once(spark):
    folder = f"{tempfile.mkdtemp()}/batches"
    assert batch_rows(spark, folder, "k string, n bigint").count() == 0
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    append_batch(rows, 0, folder)
    append_batch(rows, 0, folder)  # the same micro-batch after a stop
    append_batch(rows.limit(1), 1, folder)
    stored = batch_rows(spark, folder, "k string, n bigint")
    assert stored.agg(F.sum("n")).first()[0] == 4
    assert latest_batch(stored).count() == 1 and latest_batch(stored, before=1).count() == 2


def test_search_progress_stream_resumes_with_late_rows(spark, data_dir):
    for folder in (data_dir, data_dir.replace("sf0.01", "odd")):
        src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
        parts = chunks(f"{folder}/training_jobs.parquet", 4, shuffle=True)
        land(parts[:2], src, 0)
        jobs.run_search_progress_stream(spark, src, out, max_files=1)
        land(parts[2:], src, 2)
        result = jobs.run_search_progress_stream(spark, src, out, max_files=1)
        assert_matches_sql(result, jobs.SEARCH_PROGRESS_STREAM_SQL, folder)


def test_scored_stream_accuracy_resumes(spark, data_dir):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    parts = chunks(f"{data_dir}/scored_lines.parquet", 3)
    truth = scored.truth_rows(spark, data_dir)
    land(parts[:1], src, 0)
    jobs.run_scored_stream_accuracy(spark, truth, src, out, max_files=1)
    land(parts[1:], src, 1)
    result = jobs.run_scored_stream_accuracy(spark, truth, src, out, max_files=1)
    assert same_rows(result, scored.scored_evaluation_job(spark, data_dir))


def test_census_streams_resume(spark, data_dir):
    src, out_clean, out_score = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    parts = chunks(f"{data_dir}/census_lines.parquet", 4)
    data = prepare_census(spark, data_dir, tempfile.mkdtemp())
    fitted = census_model.fit_census_tree(data.train)
    land(parts[:2], src, 0)
    jobs.run_census_clean_stream(spark, src, out_clean, max_files=1)
    jobs.run_census_stream_score(spark, fitted, src, out_score, max_files=1)
    land(parts[2:], src, 2)
    clean = jobs.run_census_clean_stream(spark, src, out_clean, max_files=1)
    scored_rows = jobs.run_census_stream_score(spark, fitted, src, out_score, max_files=1)
    from tablewise.plans.census_data import census_bad_lines, census_clean

    assert same_rows(clean, census_clean(spark, data_dir).select(*clean.columns))
    quarantine = spark.read.parquet(f"{out_clean}/quarantine").select("line_id", "file", "reason")
    assert same_rows(quarantine, census_bad_lines(spark, data_dir))
    batch = fitted.score(data.test).select("line_id", "predicted_label")
    assert same_rows(scored_rows, batch)


def test_recon_diff_stream_resumes(spark, data_dir):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    parts = chunks(f"{data_dir}/recon_right.parquet", 4, shuffle=True)
    left = spark.read.parquet(f"{data_dir}/recon_left.parquet")
    ddl = "key1 string, key2 string, value1 string, value2 string"
    cols = compare.RECON_COLUMNS
    land(parts[:3], src, 0)
    jobs.run_stream_diff(spark, left, src, cols, ddl, out, max_files=2)
    land(parts[3:], src, 3)
    result = jobs.run_stream_diff(spark, left, src, cols, ddl, out, max_files=2, result_view="recon_live")
    assert same_rows(result, compare.recon_table_diff(spark, data_dir))
    assert spark.table("recon_live").count() == result.count()
