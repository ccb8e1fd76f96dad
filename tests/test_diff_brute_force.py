"""Diffs against brute-force Python versions on generated tables with
repeats, NULLs and shared keys."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewise.operators import diff

SCHEMA = "key1 string, key2 string, value1 string, value2 string"
small_text = st.sampled_from(["a", "b", "B", "", None])
rows = st.lists(st.tuples(small_text, st.sampled_from(["d1", None]), small_text, small_text), max_size=12)


def nulls_first(row):
    return tuple((x is not None, x or "") for x in row)


def brute_side_by_side(left, right):
    lc, rc = Counter(left), Counter(right)
    out = []
    by_key = defaultdict(lambda: ([], []))
    for row in set(lc) | set(rc):
        extra_l, extra_r = max(lc[row] - rc[row], 0), max(rc[row] - lc[row], 0)
        by_key[row[:2]][0].extend([row[2:]] * extra_l)
        by_key[row[:2]][1].extend([row[2:]] * extra_r)
    for key, (ls, rs) in by_key.items():
        ls.sort(key=nulls_first)
        rs.sort(key=nulls_first)
        for i in range(max(len(ls), len(rs))):
            lv = ls[i] if i < len(ls) else (None, None)
            rv = rs[i] if i < len(rs) else (None, None)
            status = "changed" if i < len(ls) and i < len(rs) else ("left_only" if i < len(ls) else "right_only")
            out.append((*key, i + 1, *lv, *rv, status))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=rows, right=rows)
def test_table_diff_matches_counter(spark, left, right):
    lc, rc = Counter(left), Counter(right)
    expected = sorted(
        ((*row, lc[row], rc[row]) for row in set(lc) | set(rc) if lc[row] != rc[row]), key=repr
    )
    got = diff.table_diff(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=rows, right=rows)
def test_side_by_side_matches_brute_force(spark, left, right):
    out = diff.side_by_side(
        spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), ["key1", "key2"], ["value1", "value2"]
    ).collect()
    assert sorted((tuple(r) for r in out), key=repr) == brute_side_by_side(left, right)
