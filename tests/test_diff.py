"""Properties of the duplicate-aware table comparison on small built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewise.operators import diff

SCHEMA = "key1 string, key2 string, value1 string, value2 string"

# Made-up posting rows: repeats, NULL keys, a changed amount, and a memo that
# differs only by Unicode form (composed on the left, decomposed on the right).
COMPOSED = "caf\u00e9"
DECOMPOSED = "cafe\u0301"
LEFT = [
    ("A", "d1", "1.00", "memo"),
    ("A", "d1", "1.00", "memo"),
    ("A", "d1", "2.00", "x"),
    ("B", "d2", "5.00", COMPOSED),
    (None, "d3", "7.00", None),
    ("C", "d4", "9.00", "same"),
]
RIGHT = [
    ("A", "d1", "1.00", "memo"),
    ("A", "d1", "3.00", "x"),
    ("B", "d2", "5.00", DECOMPOSED),
    (None, "d3", "7.00", None),
    ("C", "d4", "9.00", "same"),
    ("D", None, "1.00", "new"),
]


@pytest.fixture()
def sides(spark):
    return spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_diff_counts(sides):
    left, right = sides
    got = {tuple(r[:4]): (r.left_count, r.right_count) for r in diff.table_diff(left, right).collect()}
    assert got == {
        ("A", "d1", "1.00", "memo"): (2, 1),
        ("A", "d1", "2.00", "x"): (1, 0),
        ("A", "d1", "3.00", "x"): (0, 1),
        ("B", "d2", "5.00", COMPOSED): (1, 0),
        ("B", "d2", "5.00", DECOMPOSED): (0, 1),
        ("D", None, "1.00", "new"): (0, 1),
    }


def test_diff_with_itself_is_empty(sides):
    left, _ = sides
    assert diff.table_diff(left, left).count() == 0


def test_swapping_inputs_swaps_counts(sides):
    left, right = sides
    a = {tuple(r[:4]): (r[4], r[5]) for r in diff.table_diff(left, right).collect()}
    b = {tuple(r[:4]): (r[5], r[4]) for r in diff.table_diff(right, left).collect()}
    assert a == b


def test_count_difference_law(sides):
    left, right = sides
    d = diff.table_diff(left, right).agg(F.sum(F.col("left_count") - F.col("right_count"))).first()[0]
    assert d == left.count() - right.count()


def test_one_sided_outputs_keep_both_sides_of_a_count_change(sides):
    left, right = sides
    d = diff.table_diff(left, right)
    lo = {tuple(r[:4]): r["count"] for r in diff.one_sided(d, "left").collect()}
    ro = {tuple(r[:4]): r["count"] for r in diff.one_sided(d, "right").collect()}
    assert lo[("A", "d1", "1.00", "memo")] == 2 and ro[("A", "d1", "1.00", "memo")] == 1


def test_except_distinct_ignores_copy_counts(sides):
    left, right = sides
    got = rows(diff.except_distinct(left, right))
    assert got == sorted([("A", "d1", "2.00", "x"), ("B", "d2", "5.00", COMPOSED)], key=repr)


def test_side_by_side_pairs_unmatched_rows_in_value_order(sides):
    left, right = sides
    out = diff.side_by_side(left, right, ["key1", "key2"], ["value1", "value2"])
    got = {(r.key1, r.key2, r.pair_no): r for r in out.collect()}
    a1 = got[("A", "d1", 1)]
    # Left unmatched in A/d1: one extra memo copy (1.00) and 2.00; right: 3.00.
    assert (a1.left_value1, a1.right_value1, a1.status) == ("1.00", "3.00", "changed")
    a2 = got[("A", "d1", 2)]
    assert (a2.left_value1, a2.right_value1, a2.status) == ("2.00", None, "left_only")
    assert got[("B", "d2", 1)].status == "changed"
    assert got[("D", None, 1)].status == "right_only"
    assert (None, "d3", 1) not in got and ("C", "d4", 1) not in got


def test_side_by_side_handles_many_copies(spark):
    many = spark.range(0, 250_000).select(F.lit("K").alias("key1"), F.lit("d").alias("key2"),
                                          F.lit("1.00").alias("value1"), F.lit("m").alias("value2"))
    right = spark.createDataFrame([("K", "d", "1.00", "m")], SCHEMA)
    out = diff.side_by_side(many, right, ["key1", "key2"], ["value1", "value2"])
    stats = out.agg(F.count("*"), F.min("pair_no"), F.max("pair_no"), F.count_distinct("pair_no")).first()
    assert tuple(stats) == (249_999, 1, 249_999, 249_999)


def test_schema_check(spark, sides):
    left, _ = sides
    other = left.withColumn("value1", F.col("value1").cast("double"))
    with pytest.raises(ValueError):
        diff.require_same_schema(left, other)


def test_text_lines_compare_exactly(spark):
    # Made-up export lines: a carriage return, blank-only and empty lines, case.
    left = spark.createDataFrame([("a|1",), ("a|1\r",), ("",), ("  ",), ("A|1",)], "values string")
    right = spark.createDataFrame([("a|1",), ("",), ("",), ("a|1 ",)], "values string")
    got = {r["values"]: (r.left_count, r.right_count) for r in diff.table_diff(left, right).collect()}
    assert got == {"a|1\r": (1, 0), "": (1, 2), "  ": (1, 0), "A|1": (1, 0), "a|1 ": (0, 1)}


def test_hot_account_does_not_change_totals(spark):
    from tablewise.plans.compare import RECON_COLUMNS

    hot = [("HOT", f"d{i % 30}", f"{i}.00", "m") for i in range(3000)]
    rows = hot + [("COLD", "d1", "1.00", "m")]
    left = spark.createDataFrame(rows, SCHEMA).select(*RECON_COLUMNS)
    right = spark.createDataFrame(rows[1:], SCHEMA).select(*RECON_COLUMNS)
    summary = {tuple(r[:2]): r for r in diff.per_key_summary(diff.multiset_counts(left, right), ["key1", "key2"]).collect()}
    assert list(summary) == [("HOT", "d0")]
    assert summary[("HOT", "d0")].left_unmatched == 1 and summary[("HOT", "d0")].right_unmatched == 0


def test_near_copies_pair_memos_equal_up_to_case_blanks_and_form(spark):
    from tablewise.plans.compare import near_copies

    # Made-up memos: one composed/decomposed accent pair, one case change, one
    # trailing blank, one real change and one unchanged row.
    left = spark.createDataFrame(
        [
            ("A", "d1", "1.00", COMPOSED),
            ("A", "d1", "2.00", "wire"),
            ("A", "d1", "3.00", "fee"),
            ("A", "d1", "4.00", "rent"),
            ("A", "d1", "5.00", "same"),
        ],
        SCHEMA,
    )
    right = spark.createDataFrame(
        [
            ("A", "d1", "1.00", DECOMPOSED),
            ("A", "d1", "2.00", "WIRE"),
            ("A", "d1", "3.00", "fee "),
            ("A", "d1", "4.00", "rant"),
            ("A", "d1", "5.00", "same"),
        ],
        SCHEMA,
    )
    got = {(r.value1, r.left_value2, r.right_value2) for r in near_copies(left, right).collect()}
    assert got == {("1.00", COMPOSED, DECOMPOSED), ("2.00", "wire", "WIRE"), ("3.00", "fee", "fee ")}
