"""The documents that match each of a set of short texts best, by their words.

Texts and documents are compared by matrix products: the terms of all items form a
compact vocabulary, a tile of documents becomes a dense matrix of term impacts, and its
product with the items' weights gives all scores of the tile. Weights and impacts are
whole numbers; the vocabulary is cut so that no sum in a product reaches 2^53. Double
precision is then exact, and equal scores stay equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.words import TextWords, small_batches
from tablewise.session import read_table

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
EXACT = 1 << 53
MOST_IMPACT = 10**6
TILE_CELLS = 1 << 21
ITEM_TERMS = 1 << 20  # terms of items, with repeats, that are searched for in one pass
KEPT_HITS = 1 << 18
NO_ID = (1 << 63) - 1
MERGE_PARTS = 64


def _terms(texts: pa.Array) -> TextWords:
    return TextWords(texts, lower=True, separators=IS_BREAK)


def _vocabulary_counts(terms: TextWords, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, term, times)`` of each vocabulary term in each row."""
    row = np.repeat(np.arange(len(terms.bounds) - 1), np.diff(terms.bounds))
    at = np.minimum(np.searchsorted(vocabulary, terms.hashes), len(vocabulary) - 1)
    known = vocabulary[at] == terms.hashes
    cells, times = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
    return cells // len(vocabulary), cells % len(vocabulary), times


class ItemBlock:
    """Items with their vocabulary; later the weights of its terms."""

    def __init__(self, ids: list, texts: list):
        terms = _terms(pa.array(texts, pa.large_string()))
        self.ids = ids
        self.vocabulary = np.unique(terms.hashes)
        self.item, self.term, self.times = (
            _vocabulary_counts(terms, self.vocabulary) if len(self.vocabulary) else (np.zeros(0, np.int64),) * 3
        )

    def weigh(self, n_docs: int, n_terms: int, holding: dict[int, int]) -> None:
        """Set the terms' weights from the number of documents holding each."""
        self.n_docs, self.n_terms = n_docs, n_terms
        ratio = [(2 * n_docs + 2) / (2 * holding.get(t, 0) + 1) for t in range(len(self.vocabulary))]
        weights = np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)
        self.weights = weights[self.term] * self.times
        # Cut the vocabulary into tiles: narrow enough for exact sums and for memory.
        order = np.argsort(self.term, kind="stable")
        self.tiles = [0]
        width = max(1, min(4096, TILE_CELLS // max(1, len(self.ids))))
        sums: dict[int, int] = {}
        for i in order:
            item, term, most = int(self.item[i]), int(self.term[i]), int(self.weights[i]) * MOST_IMPACT
            if most >= EXACT:
                raise ValueError("an item repeats one term too often for exact scores")
            if sums.get(item, 0) + most >= EXACT or term - self.tiles[-1] >= width:
                self.tiles.append(term)
                sums = {}
            sums[item] = sums.get(item, 0) + most
        self.tiles.append(len(self.vocabulary))

    def products(self) -> list[tuple[int, int, np.ndarray]]:
        """Per tile its range of terms and the dense weights, term by item."""
        out = []
        for low, high in zip(self.tiles, self.tiles[1:]):
            inside = (self.term >= low) & (self.term < high)
            dense = np.zeros((high - low, len(self.ids)))
            dense[self.term[inside] - low, self.item[inside]] = self.weights[inside]
            out.append((low, high, dense))
        return out


class BestHits:
    """The ``k`` best documents of each item so far; ties go to smaller ids."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.least = np.ones(n_items, dtype=np.int64)  # a score below this one has lost
        self.hits = np.zeros((3, 0), dtype=np.int64)  # item, score, document
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        self.waiting.append(np.stack([item, scores[row, item], docs[row]]))
        self.n_waiting += len(row)
        if self.n_waiting > KEPT_HITS:
            self.settle()

    def settle(self) -> np.ndarray:
        found = np.concatenate([self.hits, *self.waiting], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        item = found[0]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.hits = found[:, place < self.k]
        last = found[:, place == self.k - 1]
        self.least[last[0]] = last[1]
        self.waiting, self.n_waiting = [], 0
        return self.hits


def _count_terms(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(vocabulary), dtype=np.int64)
        n_docs = n_terms = 0
        for batch in small_batches(batches):
            terms = _terms(batch.column(1))
            n_docs += int(np.count_nonzero(np.diff(terms.bounds)))
            n_terms += len(terms.hashes)
            holding += np.bincount(_vocabulary_counts(terms, vocabulary)[1], minlength=len(vocabulary))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *seen], pa.int64()), pa.array([n_docs, *holding[seen]], pa.int64()), pa.array([n_terms] + [0] * len(seen), pa.int64())],
            names=["term", "docs", "terms"],
        )

    return count


def _best_of_task(block: ItemBlock, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = block.products()
        best = BestHits(len(block.ids), k)
        widest = max(max(high - low for low, high, _ in products), len(block.ids))
        tile = max(1, TILE_CELLS // widest)
        for batch in small_batches(batches):
            terms = _terms(batch.column(1))
            row, term, times = _vocabulary_counts(terms, block.vocabulary)
            length = 75 + (25 * np.diff(terms.bounds).astype(np.int64) * block.n_docs) // block.n_terms if block.n_terms else None
            if not len(row):
                continue
            impact = (10**9 * times) // (1000 * times + 12 * length[row])
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for first in range(0, batch.num_rows, tile):
                a, b = np.searchsorted(row, [first, first + tile])
                n = min(tile, batch.num_rows - first)
                scores = np.zeros((n, len(block.ids)), dtype=np.int64)
                for low, high, weights in products:
                    inside = (term[a:b] >= low) & (term[a:b] < high)
                    impacts = np.zeros((n, high - low))
                    impacts[row[a:b][inside] - first, term[a:b][inside] - low] = impact[a:b][inside]
                    scores += (impacts @ weights).astype(np.int64)
                best.add(ids[first : first + n], scores)
        item, score, doc = best.settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(doc, mask=doc == NO_ID), pa.array(score)], names=["item", "doc_id", "score"]
        )

    return search


def _blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """The items in blocks of bounded size, so that any number can be searched for."""
    ids, texts, terms = [], [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        terms += len(row.text or "") // 2 + 1
        if terms >= ITEM_TERMS:
            yield ItemBlock(ids, texts)
            ids, texts, terms = [], [], 0
    if ids:
        yield ItemBlock(ids, texts)


def top_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each item, over whole texts.

    A term counts more the fewer documents hold it, the more often the document has it
    and the shorter the document is. Returns item_id, rank from 1, doc_id and score; ties
    go to the smaller id, a document without an id comes last among equals. Documents
    that share no weighted term with an item are left out, so items without terms, NULL
    texts and empty tables give no rows. Repeated documents rank each by itself; equal
    items count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items):
        if not len(block.vocabulary):
            continue
        counts = texts.mapInArrow(_count_terms(block.vocabulary), "term long, docs long, terms long")
        totals = {r.term: r for r in counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).collect()}
        whole = totals.pop(-1, None)
        if whole is None or not whole.terms:
            continue
        block.weigh(whole.docs, whole.terms, {t: r.docs for t, r in totals.items()})
        hits = texts.mapInArrow(_best_of_task(block, k), "item long, doc_id long, score long")
        # Merged in two steps: an item's hits from very many tasks do not meet in one.
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))
        for within in ([F.col("item"), part], [F.col("item")]):
            hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(block.ids)), "item long, item_id long")
        found = found.unionByName(hits.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return top_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
