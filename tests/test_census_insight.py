"""Explanations of the census models against direct computation."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from tablewise.operators import pruning
from tablewise.operators.subgroups import error_subgroups
from tablewise.operators.trees import leaf_rules
from tablewise.plans.census_data import CENSUS_SPEC


@pytest.fixture(scope="module")
def data_dir():
    return f"{data_root()}/sf0.01"


def score_with(tree, cells, known: set[int]) -> float:
    """The score reached when only the features in ``known`` direct the row."""

    def below(node_id: int) -> float:
        node = tree.nodes[node_id]
        if node["node_type"] == "leaf":
            return tree.share_of(node, ">50K")
        left, right = node["left_child"], node["right_child"]
        i = tree.index[node["feature"]]
        if i in known:
            return below(left if tree.goes_left[node_id][cells[i]] else right)
        n = {c: tree.nodes[c]["train_rows"] for c in (left, right)}
        return (n[left] * below(left) + n[right] * below(right)) / sum(n.values())

    return below(tree.root)


def test_each_pruned_tree_has_the_least_cost_at_its_price():
    """On a small made-up tree every subtree is tried at every price."""

    def node(i, parent, left, right, a, b):
        return {"node_id": i, "parent_id": parent, "left_child": left, "right_child": right, "prediction": "a" if a >= b else "b"}

    rows = {0: (50, 50), 1: (40, 15), 2: (30, 5), 3: (10, 10), 4: (9, 4), 5: (1, 6), 6: (10, 35), 7: (8, 7), 8: (2, 28)}
    shape = {0: (None, 1, 6), 1: (0, 2, 3), 2: (1, None, None), 3: (1, 4, 5), 4: (3, None, None), 5: (3, None, None)}
    shape |= {6: (0, 7, 8), 7: (6, None, None), 8: (6, None, None)}
    nodes = [node(i, *shape[i], *rows[i]) for i in rows]
    counts = [{i: {"a": a, "b": b} for i, (a, b) in rows.items()}]
    error = {i: min(a, b) for i, (a, b) in rows.items()}

    def subtrees(i):
        yield error[i], 1
        if shape[i][1] is not None:
            for (e, n), (f, m) in itertools.product(subtrees(shape[i][1]), subtrees(shape[i][2])):
                yield e + f, n + m

    for s in pruning.pruning_steps(nodes, counts)[1:]:
        least = min(e + s.price * n for e, n in subtrees(0))
        assert abs(s.errors[0] + s.price * s.leaves - least) < 1e-9
        smallest = min(n for e, n in subtrees(0) if abs(e + s.price * n - least) < 1e-9)
        assert s.leaves == smallest


def test_subgroups_equal_full_enumeration(spark):
    import random

    rng = random.Random(5)
    rows = [
        (rng.choice("ab?"), rng.choice(["x", "X ", None]), rng.choice("1234"), rng.random() < 0.3) for _ in range(400)
    ]
    rows = [(a, b, c, w or (a == "a" and c == "1" and rng.random() < 0.7)) for a, b, c, w in rows]
    df = spark.createDataFrame(rows, "f string, `g-1` string, h string, wrong boolean")
    names = ["f", "g-1", "h"]
    share, size = {(): sum(r[3] for r in rows) / len(rows)}, {}
    for n in (1, 2, 3):
        for places in itertools.combinations(range(3), n):
            for key in {tuple((i, r[i]) for i in places) for r in rows if all(r[i] is not None for i in places)}:
                met = [r for r in rows if all(r[i] == v for i, v in key)]
                share[key], size[key] = sum(r[3] for r in met) / len(met), (len(met), sum(r[3] for r in met))
    want = set()
    for key, (n, e) in size.items():
        parts = [p for k in range(len(key)) for p in itertools.combinations(key, k)]
        if n >= 0.05 * len(rows) and all(share[key] > share[p] for p in parts):
            want.add((" AND ".join(f"{names[i]} = {v}" for i, v in key), len(key), n, e, e / n))
    assert want and {tuple(r) for r in error_subgroups(df, names, "wrong", 0.05).collect()} == want
    assert error_subgroups(df.withColumn("wrong", F.lit(False)), names, "wrong").count() == 0
    assert error_subgroups(df.limit(0), names, "wrong").count() == 0
