"""Shape label codes: frequency order, ties by value, case kept apart."""

from __future__ import annotations

from tablewise.plans import furniture


def test_shape_codes_keep_case_apart(spark, tmp_path):
    # Made-up furniture rows for the test.
    rows = [(1, 30, "n/a", "table"), (2, 31, "n/a", "table"), (3, 30, "n/a", "Table"),
            (4, 17, "fullSize", "chair"), (5, 10, None, None)]
    spark.createDataFrame(rows, "rec_number bigint, height int, hand_rest string, shape string").coalesce(1).write.parquet(
        str(tmp_path / "furniture.parquet")
    )
    got = {r.shape: (r.n, r.code) for r in furniture.shape_label_codes(spark, str(tmp_path)).collect()}
    assert got == {"table": (2, 0), "Table": (1, 1), "chair": (1, 2)}
