"""Explanations of unmatched postings against brute force."""

from __future__ import annotations

import contextlib
import io
import itertools
import random

from pyspark.sql import functions as F

from data_folders import data_root
from tablewise.operators import digests
from tablewise.operators.closest_pairs import closest_pairs, edit_distances
from tablewise.operators.subset_sums import split_amounts
from tablewise.plans import compare, reconcile
from tablewise.session import new_output_dir

POSTING = "key1 string, key2 string, value1 string, value2 string, side string, copies long"


def fewest_parts(amount: int, parts: list[int]) -> int | None:
    own = [p for p in parts if p * amount > 0]
    return next((n for n in (2, 3, 4) if any(sum(c) == amount for c in itertools.combinations(own, n))), None)


def test_splits_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        top = rng.choice([6, 30, 400])
        amounts = [rng.randint(-top, 2 * top) for _ in range(rng.randint(0, 6))]
        parts = [rng.randint(-top, top) for _ in range(rng.randint(0, 9))]
        found = dict(split_amounts(amounts, parts))
        for a in amounts:
            assert (len(found[a]) if a in found else None) == fewest_parts(a, parts)
        for a, some in found.items():
            assert sum(some) == a and all(some.count(p) <= parts.count(p) for p in some)


def test_split_postings_odd_rows_and_undecided_groups(spark):
    rows = [
        ("A", "d", "10.00", "whole", "left", 2),
        ("A", "d", "4.00", "a", "right", 1),
        ("A", "d", "6.00", None, "right", 1),
        ("A", None, "3.00", "whole", "right", 1),  # a day that is NULL is a day of its own
        ("A", None, "1.50", "twice", "left", 2),
        ("A", "e", "10.00", "no partner", "left", 1),
        ("A", "e", None, "no amount", "right", 1),
        ("A", "e", "n/a", "no number", "right", 1),
        ("B", "d", "-7.00", "minus", "left", 1),
        ("B", "d", "-3.00", "x", "right", 1),
        ("B", "d", "-4.00", "y", "right", 1),
        *[("C", "d", f"{n}.25", "many", "left", 1) for n in range(1, 20)],
    ]
    got = reconcile.split_postings(spark.createDataFrame(rows, POSTING), most_amounts=10).collect()
    found = {(r.key1, r.key2, r.value1, r.side, r.copies, tuple(map(float, r.parts or ())), r.status) for r in got}
    assert found == {
        ("A", "d", "10.00", "left", 2, (4.0, 6.0), "split"),
        ("A", None, "3.00", "right", 1, (1.5, 1.5), "split"),
        ("B", "d", "-7.00", "left", 1, (-3.0, -4.0), "split"),
        ("C", "d", None, None, 19, (), "undecided"),
    }
    assert reconcile.split_postings(spark.createDataFrame([], POSTING)).count() == 0


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_digest_diff_equals_the_plain_diff(spark):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root()}/{folder}"
        assert same_rows(reconcile.recon_digest_diff(spark, data_dir), compare.recon_table_diff(spark, data_dir))


def test_digest_diff_reads_only_what_differs(spark):
    out = new_output_dir(spark, "test-digests")
    rows = spark.range(20_000).select(
        F.date_format(F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 50).cast("int")), "yyyy-MM-dd").alias("day"),
        F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("value"),
    )
    changed = rows.withColumn("value", F.when((F.col("day") == "2026-01-09") & (F.col("value") == "8"), "9").otherwise(F.col("value")))
    # The same rows in another order have the same digests.
    digests.store_snapshot(rows, ["day", "value"], "day", f"{out}/a")
    digests.store_snapshot(rows.orderBy(F.rand(1)), ["day", "value"], "day", f"{out}/b")
    digests.store_snapshot(changed, ["day", "value"], "day", f"{out}/c")
    assert digests.snapshot_diff(spark, f"{out}/a", f"{out}/b", ["day", "value"]).count() == 0
    found = digests.snapshot_diff(spark, f"{out}/a", f"{out}/c", ["day", "value"])
    assert {tuple(r) for r in found.collect()} == {("2026-01-09", "8", 1, 0), ("2026-01-09", "9", 0, 1)}
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        found.explain("formatted")
    assert "PartitionFilters: [isnotnull(_branch" in text.getvalue() and "PushedFilters: [In(_leaf" in text.getvalue()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_two_rows_would_rather_have_each_other(spark):
    rng = random.Random(9)

    def side(n):
        rows = {(rng.choice(["k", "k", None]), "".join(rng.choice("ab ") for _ in range(rng.randint(0, 6))) or None, rng.randint(0, 3)) for _ in range(n)}
        return [(*r, rng.randint(1, 3)) for r in rows]

    sides = [side(180), side(150)]  # some keys fit into a block, some do not
    frames = [spark.createDataFrame(rows, "k string, t string, n int, copies long") for rows in sides]
    pairs = closest_pairs(*frames, ["k"], "t", "n", block_rows=40).collect()

    taken = [{r[:3]: [] for r in rows} for rows in sides]
    for p in pairs:
        cost = (edits(p.left.t or "", p.right.t or ""), abs(p.left.n - p.right.n))
        assert p.distance == cost[0]
        taken[0][p.k, p.left.t, p.left.n] += [cost] * p.copies
        taken[1][p.k, p.right.t, p.right.n] += [cost] * p.copies
    # The worst partner of each row; none at all while copies are left over.
    worst = [
        {r[:3]: max(t[r[:3]]) if len(t[r[:3]]) == r[3] else (99, 99) for r in rows} for rows, t in zip(sides, taken)
    ]
    assert all(len(t[r[:3]]) <= r[3] for rows, t in zip(sides, taken) for r in rows)
    for (a, wa), (b, wb) in itertools.product(worst[0].items(), worst[1].items()):
        if a[0] == b[0]:
            cost = (edits(a[1] or "", b[1] or ""), abs(a[2] - b[2]))
            assert not (cost < wa and cost < wb)


def test_edit_distances_of_texts_of_any_length():
    rng = random.Random(4)
    sides = [["".join(rng.choice("abé ") for _ in range(n)) for n in (0, 1, 7, 63, 64, 65, 140)] for _ in range(2)]
    assert edit_distances(*sides).tolist() == [[edits(a, b) for b in sides[1]] for a in sides[0]]


def test_a_day_of_hundreds_of_postings_is_paired_in_one_pass(spark, monkeypatch):
    # Made up: few of the postings are each other's closest, so pairing by rounds takes dozens.
    rng = random.Random(6)
    rows = [[("k", "".join(rng.choice("abcdef") for _ in range(12)), n + 10**30, 1) for n in range(300)] for _ in range(2)]
    passes, checkpoint = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a: passes.append(1) or checkpoint(df, *a))
    frames = [spark.createDataFrame(r, "k string, t string, n string, copies long").withColumn("n", F.col("n").cast("decimal(38,2)")) for r in rows]
    pairs = closest_pairs(*frames, ["k"], "t", "n").collect()
    assert len(pairs) == 300 and len(passes) == 1
    assert all(p.distance == edits(p.left.t, p.right.t) for p in pairs)
