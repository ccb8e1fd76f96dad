"""Keyed values: the add-one update and the checks built on it."""

from __future__ import annotations

import pytest

from tablewise.plans import values

SCHEMA = "id bigint, value int"


def test_each_row_is_updated_from_its_own_value(spark):
    rows = spark.createDataFrame([(1, 25), (2, 41), (1, 10), (1, 20), (None, 5), (3, None)], SCHEMA)
    got = sorted(tuple(r) for r in values.add_one(rows).fillna(-999).collect())
    assert got == sorted([(1, 26), (2, 42), (1, 11), (1, 21), (-999, 5), (3, -999)])


def test_twice_adds_two(spark):
    rows = spark.createDataFrame([(1, -25), (2, 0), (None, 7)], SCHEMA)
    twice = values.add_one(values.add_one(rows))
    assert sorted(tuple(r) for r in twice.fillna(-1, ["id"]).collect()) == [(-1, 7), (1, -23), (2, 2)]


def test_overflow_fails_instead_of_wrapping(spark):
    rows = spark.createDataFrame([(1, 2_147_483_647)], SCHEMA)
    with pytest.raises(Exception):
        values.add_one(rows).collect()


def test_null_id_at_max_value_is_left_alone(spark):
    rows = spark.createDataFrame([(None, 2_147_483_647)], SCHEMA)
    assert values.add_one(rows).first().value == 2_147_483_647


def test_expectations_and_report(spark):
    updated = spark.createDataFrame([(1, 26), (2, 42), (2, 42), (3, None)], SCHEMA)
    checks = spark.createDataFrame(
        [
            ("ok", 1, 26),
            ("ok", 2, 42),
            ("ok", 2, 42),
            ("wrong", 1, 25),
            ("missing", 9, 1),
            ("null", 3, None),
            ("nullid", None, 1),
        ],
        "check_name string, id bigint, expected int",
    )
    exp = values.expectations(checks, updated)
    assert exp.count() == 7
    by = {(r.check_name, r.id): r for r in exp.collect()}
    assert by[("ok", 2)].actual_rows == 2 and by[("ok", 2)].passed
    assert not by[("wrong", 1)].passed and by[("wrong", 1)].mismatched_rows == 1
    assert by[("missing", 9)].actual_rows == 0 and not by[("missing", 9)].passed
    assert by[("null", 3)].passed
    assert not by[("nullid", None)].passed
    report = {r.function_name: r for r in values.check_report(exp).collect()}
    assert report["ok"].status and report["ok"].message == "Test passed."
    assert not report["missing"].status and "9" in report["missing"].message
    assert not report["nullid"].status and "missing" in report["nullid"].message


def test_snapshots_keep_history(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1), (2, 2)], SCHEMA)
    checks = spark.createDataFrame([("c", 1, 2)], "check_name string, id bigint, expected int")
    table, location = "values_snapshot_test", str(tmp_path / "table")
    first = values.run_add_one_job(spark, rows, checks, table, location, str(tmp_path / "run1"))
    second = values.run_add_one_job(spark, rows, checks, table, location, str(tmp_path / "run2"))
    assert sorted(tuple(r) for r in first.collect()) == [(1, 2), (2, 3)]
    assert sorted(tuple(r) for r in second.collect()) == [(1, 3), (2, 4)]
    snapshots = spark.table(table).groupBy("snapshot").count().orderBy("snapshot").collect()
    assert [r.snapshot for r in snapshots] == [0, 1, 2]
    report = spark.read.parquet(str(tmp_path / "run2" / "check_report")).first()
    assert report.status is False
