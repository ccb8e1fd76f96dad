"""Feature vectors: categorical codes first, an unseen test category gets
the next code after the training categories."""

from __future__ import annotations

from tablewise.plans import census_jobs

# Made-up census lines for the test.
ROW = "{age}, {wc}, 1, HS, 9, Married, Sales, Husband, White, Male, 0, 0, 40, Peru, {label}"


def test_unseen_category_code(spark, tmp_path):
    lines = [
        (1, "census.data", ROW.format(age=30, wc="Private", label="<=50K")),
        (2, "census.data", ROW.format(age=40, wc="Private", label=">50K")),
        (3, "census.data", ROW.format(age=50, wc="State-gov", label="<=50K")),
        (4, "census.test", ROW.format(age=60, wc="Never-worked", label=">50K.")),
    ]
    spark.createDataFrame(lines, "line_id bigint, file string, line string").coalesce(1).write.parquet(
        str(tmp_path / "census_lines.parquet")
    )
    got = {r.line_id: (r.label_code, r.features) for r in census_jobs.census_feature_vectors(spark, str(tmp_path)).collect()}
    assert got[1] == (0, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 30.0, 0.0, 0.0, 40.0])
    assert got[3][1][0] == 1.0
    assert got[4][1][0] == 2.0 and got[4][0] == 1
