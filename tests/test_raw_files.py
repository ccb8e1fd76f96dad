"""Jobs that start from raw files."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewise.plans import census_data, census_jobs, compare
from tablewise.session import new_output_dir, read_table
from tablewise.sources.files import read_text_table


def test_tree_job_runs_on_two_raw_files(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "census_lines")
    for file in ("census.data", "census.test"):
        stored.where(F.col("file") == file).select("line").coalesce(1).write.text(f"{tmp_path}/{file}")
    census_data.store_census_files(spark, f"{tmp_path}/census.data", f"{tmp_path}/census.test", f"{tmp_path}/tables")
    lines = read_table(spark, f"{tmp_path}/tables", "census_lines")
    assert lines.count() == lines.select("line_id").distinct().count() == stored.count()
    assert lines.select("file", "line").exceptAll(stored.select("file", "line")).isEmpty()
    predicted = census_jobs.run_census_tree_job(spark, f"{tmp_path}/tables", new_output_dir(spark, "raw-tree"))
    assert predicted.count() == census_data.usable_test_rows(spark, sf001).count()


def test_text_diff_runs_on_two_text_files(spark, tmp_path):
    # Lines made up for the test.
    (tmp_path / "old.txt").write_text("a\nb\nb\n")
    (tmp_path / "new.txt").write_text("b\na\nc\n")
    left, right = (read_text_table(spark, f"{tmp_path}/{name}.txt") for name in ("old", "new"))
    rows = compare.run_text_diff_job(spark, left, right, f"{tmp_path}/out")
    assert {tuple(r) for r in rows.collect()} == {("b", 2, 1), ("c", 0, 1)}
