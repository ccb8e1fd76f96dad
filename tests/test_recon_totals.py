"""Per-account reconciliation on made-up postings: NULL accounts, unreadable
amounts and repeated rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tablewise.plans import compare

SCHEMA = "key1 string, key2 string, value1 string, value2 string"


@pytest.fixture()
def data_dir(spark, tmp_path):
    # Made-up posting rows for the test.
    left = [
        ("A", "d1", "10.50", "x"), ("A", "d1", "10.50", "x"), ("A", "d2", "n/a", "y"),
        (None, "d1", "1.00", "z"), ("B", "d1", "-2.25", "w"),
    ]
    right = [("A", "d1", "10.50", "x"), ("A", "d2", "n/a", "y"), (None, "d1", "1.00", "z"), ("B", "d1", "-2.25", "w")]
    for name, rows in (("recon_left", left), ("recon_right", right)):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_account_totals(spark, data_dir):
    got = {r.key1: r for r in compare.recon_account_totals(spark, data_dir).collect()}
    a = got["A"]
    assert (a.left_rows, a.right_rows, a.status) == (3, 2, "differs")
    assert (a.left_amount, a.right_amount) == (Decimal("21.00"), Decimal("10.50"))
    assert got[None].status == "equal" and got[None].left_amount == Decimal("1.00")
    assert got["B"].status == "equal" and got["B"].right_amount == Decimal("-2.25")


def test_diff_job_per_key_law(spark, data_dir):
    rows = compare.recon_diff_job(spark, data_dir).collect()
    assert [(r.key1, r.key2, r.left_unmatched, r.right_unmatched) for r in rows] == [("A", "d1", 1, 0)]
    for r in rows:
        assert r.left_rows - r.left_unmatched == r.right_rows - r.right_unmatched
