"""The side-by-side text preview: code-point order, statuses and positions."""

from __future__ import annotations

import pytest

from tablewise.plans import compare, values


@pytest.fixture()
def data_dir(spark, tmp_path):
    # Made-up export lines: upper before lower case, an accent after ASCII.
    left = ["b", "B", "a", "a", "é", "same"] + [f"z{i:02d}" for i in range(12)]
    right = ["a", "c", "same"]
    for name, rows in (("text_left", left), ("text_right", right)):
        spark.createDataFrame([(v,) for v in rows], "values string").coalesce(1).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    ids = [(1, 5), (1, 6), (2, None), (None, 1), (3, 7), (3, 7)]
    spark.createDataFrame(ids, "id bigint, value int").coalesce(1).write.parquet(str(tmp_path / "test_values.parquet"))
    return str(tmp_path)


def test_preview_order_and_status(spark, data_dir):
    rows = compare.text_side_by_side_preview(spark, data_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 11))
    assert [r["values"] for r in rows[:5]] == ["B", "a", "b", "c", "z00"]
    status = {r["values"]: r.status for r in rows}
    assert status["a"] == "count_differs" and status["c"] == "right_only" and status["B"] == "left_only"


def test_duplicate_ids(spark, data_dir):
    got = {r.id: (r.n_rows, r.n_values, r.has_null_value) for r in values.value_duplicate_ids(spark, data_dir).collect()}
    assert got == {1: (2, 2, False), 3: (2, 1, False)}


def test_lookup_by_id(spark, data_dir):
    assert sorted(r.value for r in values.value_lookup(spark, data_dir, 1).collect()) == [5, 6]
    assert [tuple(r) for r in values.value_lookup(spark, data_dir, 2).collect()] == [(2, None)]
    assert values.value_lookup(spark, data_dir, 99).count() == 0
    assert values.value_lookup(spark, data_dir, None).count() == 0
