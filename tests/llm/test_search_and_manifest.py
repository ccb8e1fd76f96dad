"""Lexical search and the dataset manifest against direct computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from tablewise.llm import dataset_manifest, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(dataset_manifest.UPPER, dataset_manifest.LOWER)


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def best_documents(docs, items, k):
    words = {d: terms(t) for d, t in docs}
    n_docs, n_terms = sum(map(bool, words.values())), sum(map(len, words.values()))
    out = set()
    for item, text in items:
        scores = []
        for d, own in words.items():
            score = 0
            for t in terms(text):
                tf, df = own.count(t), sum(t in w for w in words.values())
                m = 75 + 25 * len(own) * n_docs // n_terms
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_best_documents_equal_direct_scores(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = ["a", "B", "b", "Ärger", "ärger", "x1", "日本", "über-", "c", "d_e"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "B b " * 5000), (83, docs[0][1]), (84, docs[0][1])]
    items = [(1, "a b-b Ärger"), (2, "x1 日本퟿"), (3, None), (4, "..."), (5, "nowhere"), (6, "c c c d e")]
    frames = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double"), spark.createDataFrame(items, "item_id long, text string")
    got = {tuple(r) for r in lexical_search.top_documents(*frames, k=7).collect()}
    assert got == best_documents(docs, items, 7)
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", 8)  # several passes
    assert {tuple(r) for r in lexical_search.top_documents(*frames, k=7).collect()} == got
    assert lexical_search.top_documents(frames[0].limit(0), frames[1]).count() == 0
    assert lexical_search.top_documents(frames[0], frames[1].limit(0)).count() == 0


def test_exact_sums_need_tiles():
    block = lexical_search.ItemBlock([1], [" ".join(f"t{i} " * 400 for i in range(3000))])
    block.weigh(10**9, 10**12, {})
    assert len(block.tiles) > 2
    for low, high, weights in block.products():
        assert (weights.sum(axis=0) * lexical_search.MOST_IMPACT < 2**53).all()
    assert sum(w.sum() for _, _, w in block.products()) == block.weights.sum()


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def prove(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over ``nodes`` and each node's siblings, level by level."""
    steps: list[list] = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for r in runs:
            for i in range(r, min(r + 8, len(nodes))):
                for m in members[i]:
                    steps[m].append((nodes[r:i], nodes[i + 1 : r + 8]))
        members = [sum(members[r : r + 8], []) for r in runs]
        nodes = [digest(*nodes[r : r + 8]) for r in runs]
    return nodes[0], steps


def test_manifest_equals_a_tree_built_by_hand(spark):
    langs = [None, "", "en", "é", "zz"] + [f"l{i}" for i in range(7)]
    sizes = [9, 1, 137, 8, 65] + [1, 2, 3, 1, 1, 1, 1]
    docs, i = [], 0
    for lang, n in zip(langs, sizes):
        for _ in range(n):
            docs.append((i, random.Random(i).choice(["web", None]), lang, i % 5 or None, ["Some Text", "lower", "", None, "Ünï A"][i % 5]))
            i += 1
    random.Random(1).shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string")
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    shown = F.when(chosen, F.translate("text", dataset_manifest.UPPER, dataset_manifest.LOWER)).otherwise(F.col("text"))
    got = {r.doc_id: r for r in dataset_manifest.manifest(frame.withColumn("digest", F.lit(0)), {"text": shown}).collect()}

    by_lang: dict = {}
    for d in sorted(docs):
        by_lang.setdefault(d[2], []).append(d)
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: prove([leaf(d) for d in by_lang[lang]]) for lang in order}
    root, upper = prove([trees[lang][0] for lang in order])
    assert len(got) == len(docs)
    for lang, above in zip(order, upper):
        for d, steps in zip(by_lang[lang], trees[lang][1]):
            row, folded = got[d[0]], d
            if d[4] is not None and zlib.crc32(str(d[0]).encode()) % 3 == 0:
                folded = (*d[:4], d[4].translate(LOWER))
            folded = leaf(folded)
            for left, right in steps + above:
                folded = digest(*left, folded, *right)
            proof = digest(*[s for left, right in steps + above for s in left + right])
            assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (leaf(d), trees[lang][0], root, proof)
            assert row.folded_root == folded and row.verified == (folded == root)


def test_manifest_of_odd_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert dataset_manifest.manifest(spark.createDataFrame([], schema)).count() == 0
    one = dataset_manifest.manifest(spark.createDataFrame([(1, "s", "en", 3, "x" * 300_000)], schema)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified
    rows = [(1, "s", "en", 3, "abc")] * 9 + [(None, None, None, None, None)] * 2
    again = dataset_manifest.manifest(spark.createDataFrame(rows, schema))
    assert again.count() == 11 and again.where("verified").count() == 11
