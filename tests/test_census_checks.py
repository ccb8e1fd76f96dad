"""Census checks and totals on a small made-up file with the dirt the real
files carry (blank lines, short lines, unreadable numbers, repeats)."""

from __future__ import annotations

import pytest

from tablewise.plans import census_data

# Made-up census lines for the test.
GOOD = "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K"
HIGH = "50, Private, 83311, Masters, 14, Married, Exec, Husband, White, Male, 0, 0, 13, United-States, >50K."


@pytest.fixture()
def data_dir(spark, tmp_path):
    lines = [
        (1, "census.data", GOOD),
        (2, "census.data", GOOD),
        (3, "census.data", ""),
        (4, "census.data", " \t "),
        (5, "census.data", "38, Private, 215646"),
        (6, "census.data", GOOD.replace("39,", "NA,", 1)),
        (7, "census.test", HIGH),
        (8, "census.test", HIGH.replace(">50K.", "maybe")),
    ]
    spark.createDataFrame(lines, "line_id bigint, file string, line string").coalesce(1).write.parquet(
        str(tmp_path / "census_lines.parquet")
    )
    return str(tmp_path)


def test_checks_count_each_failure(spark, data_dir):
    got = {r.function_name: (r.failing, r.status, r.message) for r in census_data.census_checks(spark, data_dir).collect()}
    assert got["lines_not_empty"][:2] == (2, False)
    assert got["fifteen_fields"][0] == 1
    assert got["numbers_readable"][0] == 2  # the short line and the NA age
    assert got["label_known"][0] == 2  # the short line and 'maybe'
    assert got["lines_not_repeated"][0] == 1
    assert all(r.executed for r in census_data.census_checks(spark, data_dir).collect())


def test_totals_per_file(spark, data_dir):
    got = {r.file: r for r in census_data.census_totals(spark, data_dir).collect()}
    data = got["census.data"]
    assert (data.lines, data.clean_rows, data.usable_rows) == (6, 4, 2)
    assert data.mean_age == pytest.approx((39 + 39 + 38) / 3)
    assert data.high_share == 0.0
    test = got["census.test"]
    assert (test.lines, test.clean_rows, test.usable_rows) == (2, 2, 2)
    assert test.high_share == 0.5
