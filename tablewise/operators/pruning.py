"""Cost-complexity pruning of a decision tree.

Only the tree's nodes are handled here, with the rows of each label that reached
them; the rows themselves are counted in Spark beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np


@dataclass(frozen=True)
class PruningStep:
    step: int
    price: float | None  # errors added per leaf removed; None for the full tree
    leaves: int
    errors: tuple[int, ...]  # on each set of rows, the fitting rows first
    cut: frozenset[int]  # nodes that are leaves now and were not in the full tree


def pruning_steps(nodes: list[dict], counts: list[dict[int, dict[str, int]]]) -> list[PruningStep]:
    """Prune the cheapest nodes step by step until only the root is left.

    ``counts`` holds, for each set of rows, the rows by label at every node; the
    price is measured on the first set. All nodes of the lowest price go together.
    """
    by_id = {n["node_id"]: n for n in nodes}

    def as_leaf(node_id: int) -> np.ndarray:
        label = by_id[node_id]["prediction"]
        wrong = [sum(n for k, n in c.get(node_id, {}).items() if k != label) for c in counts]
        return np.array([1, *wrong], dtype=np.int64)

    own = {i: as_leaf(i) for i in by_id}
    below: dict[int, np.ndarray] = {}
    for i in sorted(by_id, reverse=True):  # children have larger ids than their parent
        n = by_id[i]
        below[i] = own[i] if n["left_child"] is None else below[n["left_child"]] + below[n["right_child"]]
    root = min(by_id)
    alive = {i for i in by_id if by_id[i]["left_child"] is not None}

    def price_of(i: int) -> Fraction:
        return Fraction(int(own[i][1] - below[i][1]), int(below[i][0] - 1))

    prices = {i: price_of(i) for i in alive}
    steps = [PruningStep(0, None, int(below[root][0]), tuple(int(x) for x in below[root][1:]), frozenset())]
    cut: set[int] = set()
    while alive:
        lowest = min(prices.values())
        touched: set[int] = set()
        for i in sorted(i for i in alive if prices[i] == lowest):
            if i not in alive:
                continue  # went with a node above it
            gone = [i]
            while gone:
                g = gone.pop()
                cut.discard(g)
                if g in alive:
                    alive.remove(g)
                    del prices[g]
                    gone += [by_id[g]["left_child"], by_id[g]["right_child"]]
            cut.add(i)
            change, at = own[i] - below[i], i
            while at is not None:
                below[at] = below[at] + change
                touched.add(at)
                at = by_id[at]["parent_id"]
        for i in alive & touched:
            prices[i] = price_of(i)
        steps.append(
            PruningStep(len(steps), float(lowest), int(below[root][0]), tuple(int(x) for x in below[root][1:]), frozenset(cut))
        )
    return steps


def cut_tree(nodes: list[dict], cut: frozenset[int]) -> list[dict]:
    """The nodes left when the nodes in ``cut`` become leaves."""
    by_id = {n["node_id"]: n for n in nodes}
    kept = []
    waiting = [min(by_id)]
    while waiting:
        n = by_id[waiting.pop()]
        if n["left_child"] is None or n["node_id"] in cut:
            n = n | {"node_type": "leaf", "left_child": None, "right_child": None, "feature": None, "split_type": None}
        else:
            waiting += [n["left_child"], n["right_child"]]
        kept.append(n)
    return sorted(kept, key=lambda n: n["node_id"])


def counts_at_all_nodes(nodes: list[dict], at_leaves: dict[int, dict[str, int]]) -> dict[int, dict[str, int]]:
    """Rows by label at every node, from those at the leaves."""
    total: dict[int, dict[str, int]] = {i: dict(c) for i, c in at_leaves.items()}
    for n in sorted(nodes, key=lambda n: -n["node_id"]):
        if n["parent_id"] is not None:
            above = total.setdefault(n["parent_id"], {})
            for label, rows in total.get(n["node_id"], {}).items():
                above[label] = above.get(label, 0) + rows
    return total
