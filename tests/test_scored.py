"""Scorer statuses and evaluation on made-up scorer output."""

from __future__ import annotations

import pytest

from tablewise.plans import scored

# Made-up census test lines and scorer output for the test.
LINE = "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 0, 0, 40, United-States, {}"


@pytest.fixture()
def data_dir(spark, tmp_path):
    labels = {1: "<=50K.", 2: ">50K.", 3: ">50K.", 4: "<=50K.", 5: "<=50K.", 6: ">50K."}
    lines = [(i, "census.test", LINE.format(lbl)) for i, lbl in labels.items()]
    spark.createDataFrame(lines, "line_id bigint, file string, line string").coalesce(1).write.parquet(
        str(tmp_path / "census_lines.parquet")
    )
    out = [
        (1, "0"), (1, "0.0 "),   # scored twice, same class
        (2, "1"), (2, "0"),      # conflict
        (3, "nan"),              # invalid
        (4, "10"),               # not a class code
        (5, "1.0"),              # scored, wrong
        (9, "1"), (9, "1"),      # orphan line, repeated
    ]
    spark.createDataFrame(out, "line_id bigint, line string").coalesce(1).write.parquet(
        str(tmp_path / "scored_lines.parquet")
    )
    return str(tmp_path)


def test_statuses(spark, data_dir):
    got = {r.line_id: (r.status, r.predicted_code) for r in scored.scored_attach(spark, data_dir).collect()}
    assert got == {
        1: ("scored", 0), 2: ("conflict", None), 3: ("invalid", None),
        4: ("invalid", None), 5: ("scored", 1), 6: ("unscored", None),
    }


def test_evaluation_row(spark, data_dir):
    row = scored.scored_evaluation_job(spark, data_dir).first()
    assert (row.test_rows, row.scored_rows, row.unscored_rows, row.invalid_rows) == (6, 2, 1, 3)
    assert (row.orphan_lines, row.correct) == (2, 1)
    assert row.accuracy == 0.5 and row.error == 0.5
    cells = {(r.label, r.predicted_label): r.n for r in scored.scored_confusion(spark, data_dir).collect()}
    assert cells == {("<=50K", "<=50K"): 1, ("<=50K", ">50K"): 1, (">50K", "<=50K"): 0, (">50K", ">50K"): 0}
