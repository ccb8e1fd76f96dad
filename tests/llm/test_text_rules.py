"""Distribution rules against direct counting, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablewise.llm import text_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines, seen, again = (text or "").split("\n"), set(), 0
    for line in lines:
        again += line in seen and bool(WORD.search(line))
        seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(covered)


def prose(rng: random.Random, n: int) -> str:
    """Words of which a few are far more frequent than the rest, with sentence ends."""
    common = ["the", "of", "and", "to", "in", "is", "it"]
    return " ".join(
        rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("aeiorstnl", k=6)) + rng.choice(["", "", ".", ","])
        for _ in range(n)
    )


def test_counts_equal_direct_counting_and_odd_texts_are_judged(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "é ü 日本\x0bx", "a b c d e f g h " * 3, "l\nl\n\nl \nl\r\n", "<#> " * 40_000, "w" * 200_000]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "#", "é"]) for _ in range(rng.randint(0, 200))) for _ in range(120)]
    texts += [prose(rng, 200) for _ in range(60)]
    rows = [(i, t, rng.choice(["en", None]), i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept long")
    got = {r.doc_id: r for r in text_rules.judged_documents(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = counts(text)
        assert tuple(got[i])[1:6] == want, text and text[:80]
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (got[i].base_failed and got[i].kept)
    assert text_rules.judged_documents(docs.limit(0)).count() == 0
    # Without any stated language there are no references, so the plain rules decide.
    alone = text_rules.judged_documents(docs.withColumn("lang", F.lit(None).cast("string")))
    assert alone.where("kept = base_failed").count() == 0


def test_texts_far_from_their_language_go_and_others_stay(spark):
    rng = random.Random(8)
    good = [prose(rng, 120) for _ in range(300)]
    salad = [" ".join("".join(rng.choices("aeiorstnl", k=6)) for _ in range(120)) for _ in range(5)]
    tables = [" ".join(str(rng.randint(0, 10**6)) for _ in range(120)) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(good + salad + tables)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    kept = {r.doc_id for r in text_rules.judged_documents(docs).where("kept").collect()}
    assert kept == set(range(300))


def test_distance_of_known_distributions():
    half = np.array([0.5, 0.5, 0.0])
    got = text_rules.jensen_shannon(np.array([[0.5, 0.5, 0], [0, 0, 1], [1, 0, 0]]), half)
    mixed = (math.log2(1 / 0.75) + 0.5 * math.log2(0.5 / 0.75) + 0.5 * math.log2(0.5 / 0.25)) / 2
    assert np.allclose(got, [0, 1, math.sqrt(mixed)])
