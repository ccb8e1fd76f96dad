"""Tree models as tables: nodes, rules, nested JSON and feature importances.

PySpark's tree models do not expose their nodes, but a saved model stores
them as Parquet (one row per node, children by id, pre-order ids). The node
set is model-sized (at most 2^(depth+1) - 1 per tree), so once read it is
shaped on the driver like any model parameter; everything that touches data
rows (leaf counts, accuracies) stays a Spark aggregation.

Slot names come from the ``ml_attr`` metadata of the assembled feature
vector, so importances and rules always name the column that really feeds
each slot.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Suffix of category-code columns produced by the feature indexers.
CODE_SUFFIX = "__code"


@dataclass(frozen=True)
class VectorSlot:
    index: int
    name: str
    categories: tuple[str, ...] | None  # category texts by code, None if continuous


def vector_slots(df: DataFrame, vector_col: str = "features") -> list[VectorSlot]:
    """Slots of an assembled vector, read from its column metadata."""
    meta = df.schema[vector_col].metadata["ml_attr"]
    slots: list[VectorSlot] = []
    for kind, attrs in meta["attrs"].items():
        for a in attrs:
            name = a.get("name", f"slot_{a['idx']}")
            if name.endswith(CODE_SUFFIX):
                name = name[: -len(CODE_SUFFIX)]
            cats = None
            if kind == "nominal":
                cats = tuple(a.get("vals", ()))
            elif kind == "binary":
                cats = tuple(a.get("vals", ("0", "1")))
            slots.append(VectorSlot(a["idx"], name, cats))
    return sorted(slots, key=lambda s: s.index)


def saved_nodes(spark: SparkSession, model, path: str) -> list[dict]:
    """Save a tree or forest model under ``path`` and return its nodes as
    dicts with a ``tree_id`` (0 for a single tree)."""
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        data = data.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    else:
        data = data.select(F.lit(0).alias("tree_id"), "*")
    rows = data.select(
        "tree_id",
        "id",
        "prediction",
        "impurity",
        "impurityStats",
        "rawCount",
        "gain",
        "leftChild",
        "rightChild",
        F.col("split.featureIndex").alias("feature_index"),
        F.col("split.leftCategoriesOrThreshold").alias("left_or_threshold"),
        F.col("split.numCategories").alias("num_categories"),
    ).collect()
    return [r.asDict() for r in rows]


def node_rows(nodes: list[dict], slots: list[VectorSlot], class_labels: list[str]) -> list[dict]:
    """Flat node descriptions of one tree, with parents, depths and texts."""
    by_id = {n["id"]: n for n in nodes}
    parent: dict[int, int | None] = {}
    for n in nodes:
        for child in (n["leftChild"], n["rightChild"]):
            if child is not None and child >= 0:
                parent[child] = n["id"]
    depth: dict[int, int] = {}
    for nid in sorted(by_id):  # pre-order ids: a parent precedes its children
        p = parent.get(nid)
        depth[nid] = 0 if p is None else depth[p] + 1
    out = []
    for nid in sorted(by_id):
        n = by_id[nid]
        is_leaf = n["leftChild"] is None or n["leftChild"] < 0
        row = {
            "node_id": nid,
            "parent_id": parent.get(nid),
            "left_child": None if is_leaf else n["leftChild"],
            "right_child": None if is_leaf else n["rightChild"],
            "depth": depth[nid],
            "node_type": "leaf" if is_leaf else "internal",
            "split_type": None,
            "feature": None,
            "threshold": None,
            "left_values": None,
            "right_values": None,
            "gain": None if is_leaf else float(n["gain"]),
            "impurity": float(n["impurity"]),
            "prediction": class_labels[int(n["prediction"])],
            "train_rows": int(n["rawCount"]),
            "class_rows": [int(x) for x in n["impurityStats"]],
            "unseen_left": False,
        }
        if not is_leaf:
            slot = slots[n["feature_index"]]
            row["feature"] = slot.name
            if n["num_categories"] is not None and n["num_categories"] >= 0:
                k = n["num_categories"]
                left = sorted(int(c) for c in n["left_or_threshold"])
                right = [c for c in range(k) if c not in set(left)]
                names = slot.categories or ()

                def text(code: int, names=names) -> str:
                    return names[code] if code < len(names) else f"<code {code}>"

                row["split_type"] = "categorical"
                row["left_values"] = [text(c) for c in left]
                row["right_values"] = [text(c) for c in right]
                # The learner lists the smaller side; any other value takes the other one.
                row["unseen_left"] = len(left) > k // 2
            else:
                row["split_type"] = "continuous"
                row["threshold"] = float(n["left_or_threshold"][0])
        out.append(row)
    return out


NODE_SCHEMA = (
    "node_id int, parent_id int, left_child int, right_child int, depth int, node_type string, "
    "split_type string, feature string, threshold double, left_values array<string>, "
    "right_values array<string>, gain double, impurity double, prediction string, train_rows bigint"
)
RULE_SCHEMA = "leaf_index int, leaf_id int, rule string, predicted_label string"


def _condition(node: dict, go_left: bool) -> str:
    if node["split_type"] == "continuous":
        op = "<=" if go_left else ">"
        return f"{node['feature']} {op} {node['threshold']:.15g}"
    # A value unseen in training meets the condition of the side it is sent to.
    listed = node["right_values"] if node["unseen_left"] else node["left_values"]
    op = "not in" if go_left == node["unseen_left"] else "in"
    return f"{node['feature']} {op} ({', '.join(listed)})"


def leaf_rules(rows: list[dict]) -> list[dict]:
    """One rule per leaf, from the root down, in left-to-right leaf order
    (the numbering of the model's ``leafCol``)."""
    by_id = {r["node_id"]: r for r in rows}
    rules = []

    def walk(nid: int, conds: list[str]) -> None:
        node = by_id[nid]
        if node["node_type"] == "leaf":
            rules.append(
                {
                    "leaf_index": len(rules),
                    "leaf_id": nid,
                    "rule": " AND ".join(conds) if conds else "TRUE",
                    "predicted_label": node["prediction"],
                }
            )
            return
        walk(node["left_child"], [*conds, _condition(node, True)])
        walk(node["right_child"], [*conds, _condition(node, False)])

    root = next(r["node_id"] for r in rows if r["parent_id"] is None)
    walk(root, [])
    return rules


def tree_json(rows: list[dict]) -> str:
    """The tree as one nested JSON object; children under 'left'/'right'."""
    by_id = {r["node_id"]: r for r in rows}
    hidden = {"parent_id", "left_child", "right_child", "class_rows", "unseen_left"}

    def build(nid: int) -> dict:
        node = by_id[nid]
        obj = {k: v for k, v in node.items() if k not in hidden}
        if node["node_type"] == "internal":
            obj["left"] = build(node["left_child"])
            obj["right"] = build(node["right_child"])
        return obj

    root = next(r["node_id"] for r in rows if r["parent_id"] is None)
    return json.dumps(build(root))


def rule_accuracy(scored_with_leaf: DataFrame, rules: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Per rule: rows reaching its leaf and the share predicted correctly.

    ``scored_with_leaf`` holds ``label``, ``predicted_label`` and the model's
    leaf index; one aggregation over it, then a join with the (model-sized)
    rule table.
    """
    per_leaf = scored_with_leaf.groupBy(F.col(leaf_col).cast("int").alias("leaf_index")).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum((F.col("label") == F.col("predicted_label")).cast("long")).alias("hits"),
    )
    return (
        F.broadcast(rules)
        .join(per_leaf, "leaf_index", "left")
        .select(
            "leaf_id",
            "rule",
            "predicted_label",
            F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
            F.try_divide(F.col("hits").cast("double"), F.col("test_rows").cast("double")).alias(
                "test_accuracy"
            ),
        )
    )


def importance_rows(importances, slots: list[VectorSlot]) -> list[tuple]:
    """``(feature, slot, importance, rank)``; rank 1 is the largest, ties by slot."""
    values = [float(x) for x in importances.toArray()]
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(slots[i].name, i, values[i], rank[i]) for i in range(len(values))]


IMPORTANCE_SCHEMA = "feature string, slot int, importance double, rank int"


def vector_long_form(df: DataFrame, key: str, vector_col: str = "features") -> DataFrame:
    """Unpack an assembled vector into ``(key, slot, feature, value)`` rows,
    naming each slot from the vector's metadata (model-sized, so the slot
    table is a broadcast join)."""
    from pyspark.ml.functions import vector_to_array

    slots = vector_slots(df, vector_col)
    names = df.sparkSession.createDataFrame([(s.index, s.name) for s in slots], "slot int, feature string")
    exploded = df.select(key, F.posexplode(vector_to_array(vector_col)).alias("slot", "value"))
    return exploded.join(F.broadcast(names), "slot").select(key, "slot", "feature", "value")
