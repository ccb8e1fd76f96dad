"""Text quality as judged by a factorisation machine.

Features are hashed words, statistics of a text's structure and numeric
metadata columns. Next to its own weight each feature has a short vector, and
every pair of features interacts with the product of their vectors. The sum
over all pairs is half the square of the summed vectors less the sum of their
squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.words import TextWords, small_batches
from tablewise.session import read_table

WORD_BUCKETS = 1 << 15
FACTORS = 4
# The classifier is fitted on at most this many labelled rows, chosen by a hash
# of their id; a larger sample did not change held-out accuracy.
TRAINING_ROWS = 10_000
GOOD_FROM = 0.3
FOLDS = 5
STATISTICS = ("upper case", "punctuation", "digits", "non-ASCII", "repeated word", "distinct words", "word length", "signs only", "line breaks", "text length")
METADATA = ("n_chars",)


class Features(NamedTuple):
    """Sparse rows: the features of row r lie at bounds[r]:bounds[r+1]."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


# Text whose features are made at once: they take far more memory than the text.
BATCH_BYTES = 2 << 20


def _byte_class(*spans: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, dtype=np.float32)
    for low, high in spans:
        out[low : high + 1] = 1
    return out


UPPER, DIGIT, HIGH = _byte_class((65, 90)), _byte_class((48, 57)), _byte_class((128, 255))
PUNCTUATION = _byte_class((33, 47), (58, 64), (91, 96), (123, 126))


def text_features(texts: pa.Array, metadata: list[np.ndarray]) -> Features:
    """Hashed words with root-scaled counts of unit length, then statistics and metadata."""
    words = TextWords(texts, lower=True)
    n, bounds = len(texts), words.bounds
    counts = np.diff(bounds)
    row = np.repeat(np.arange(n), counts)
    cells, times = np.unique((row << 15) | (words.hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64), return_counts=True)
    word_row = cells >> 15
    # Root counts: their squares sum to the number of words.
    word_value = np.sqrt(times / np.maximum(counts, 1)[word_row])

    def per_row(values: np.ndarray) -> np.ndarray:
        total = np.append(0.0, np.cumsum(values, dtype=np.float64))
        return total[bounds[1:]] - total[bounds[:-1]]

    lengths = (words.ends - words.starts).astype(np.float64)
    size = np.maximum(per_row(lengths), 1)

    def share(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = np.append(0.0, np.cumsum(kind[words.data], dtype=np.float64))
        in_word = total[words.ends] - total[words.starts]
        return per_row(in_word) / size, in_word

    punctuation, marks = share(PUNCTUATION)
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1]))[: len(row)]
    lines = np.append(0, np.cumsum(words.data == 10))
    text_bytes = np.diff(np.append(0, np.cumsum([len(t) for t in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()])))
    ends = np.append(0, np.cumsum(text_bytes))
    many = np.maximum(counts, 1)
    dense = [
        share(UPPER)[0],
        np.sqrt(punctuation),
        share(DIGIT)[0],
        share(HIGH)[0],
        per_row(again) / many,
        np.bincount(word_row, minlength=n) / many,
        np.minimum(size / many / 20, 1),
        per_row(marks == lengths) / many,
        (lines[ends[1:]] - lines[ends[:-1]]) / many,
        np.log1p(counts) / 12,
        *metadata,
    ]
    dense_row = np.tile(np.arange(n), len(dense))
    dense_index = np.repeat(WORD_BUCKETS + np.arange(len(dense)), n)
    every_row = np.concatenate([word_row, dense_row])
    order = np.argsort(every_row, kind="stable")
    return Features(
        np.concatenate([cells & (WORD_BUCKETS - 1), dense_index])[order],
        np.concatenate([word_value, *dense]).astype(np.float32)[order],
        np.searchsorted(every_row[order], np.arange(n + 1)),
    )


def scores(model: Model, rows: Features) -> np.ndarray:
    """The probability of good quality for each row."""
    raw, _ = _raw(model, rows)
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _raw(model: Model, rows: Features) -> tuple[np.ndarray, np.ndarray]:
    scaled = model.vectors[rows.index] * rows.value[:, None]
    starts = rows.bounds[:-1]
    total = np.add.reduceat(scaled, starts, axis=0)
    squares = np.add.reduceat((scaled**2).sum(axis=1), starts)
    linear = np.add.reduceat(model.weights[rows.index] * rows.value, starts)
    return model.bias + linear + ((total**2).sum(axis=1) - squares) / 2, total


def _take(rows: Features, chosen: np.ndarray) -> Features:
    sizes = np.diff(rows.bounds)[chosen]
    bounds = np.append(0, np.cumsum(sizes))
    at = np.arange(bounds[-1]) + np.repeat(rows.bounds[chosen] - bounds[:-1], sizes)
    return Features(rows.index[at], rows.value[at], bounds)


def fit(rows: Features, good: np.ndarray, steps: int = 300, batch: int = 500, rate: float = 0.02, decay: float = 1e-4) -> Model:
    """Fit by a fixed number of Adam steps on the logistic loss."""
    draw = np.random.default_rng(7)
    width = WORD_BUCKETS + len(STATISTICS) + len(METADATA)
    width = max(width, int(rows.index.max()) + 1)
    table = np.zeros((width, FACTORS + 1), dtype=np.float32)
    table[:, 1:] = draw.normal(0, 0.02, (width, FACTORS))
    first, second = np.zeros_like(table), np.zeros_like(table)
    bias, step = 0.0, 0
    while step < steps:
        order = draw.permutation(len(good))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            part = _take(rows, chosen)
            model = Model(bias, table[:, 0], table[:, 1:])
            raw, total = _raw(model, part)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - good[chosen]) / len(chosen)
            sizes = np.diff(part.bounds)
            pull = np.repeat(error, sizes) * part.value
            slopes = np.empty_like(table)
            slopes[:, 0] = np.bincount(part.index, pull, minlength=width)
            spread = np.repeat(total, sizes, axis=0)
            for f in range(FACTORS):
                own = spread[:, f] - table[part.index, f + 1] * part.value
                slopes[:, f + 1] = np.bincount(part.index, pull * own, minlength=width)
            slopes += decay * table
            step += 1
            first += 0.1 * (slopes - first)
            second += 0.001 * (slopes**2 - second)
            table -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            bias -= rate * float(error.sum())
    return Model(bias, table[:, 0].copy(), table[:, 1:].copy())


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to FOLDS - 1, from a checksum of its id; fold 0 is held out."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % FOLDS


def _metadata(batch: pa.RecordBatch, names: list[str]) -> list[np.ndarray]:
    columns = [batch.column(c).fill_null(0).to_numpy(zero_copy_only=False) for c in names]
    return [np.log1p(np.maximum(np.nan_to_num(c), 0)) / 15 for c in columns]


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = METADATA, most_rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``most_rows`` labelled documents outside the held-out fold.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with another
    quality or without an id are ignored, and an id labelled both ways is bad.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1) & (fold(F.col("doc_id")) != 0))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    names = list(metadata)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            rows = text_features(batch.column("text"), _metadata(batch, names))
            cut = rows.bounds[1:-1]
            packed = [[x.tobytes() for x in np.split(part, cut)] for part in (rows.index.astype(np.int32), rows.value)]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *map(pa.array, packed)], ["quality", "index", "value"])

    # The sample is bounded by ``most_rows``, hence small enough to broadcast.
    found = (
        _inputs(docs, names)
        .join(F.broadcast(sample), "doc_id")
        .dropDuplicates(["doc_id"])
        .select("quality", "text", *names)
        .mapInArrow(extract, "quality int, index binary, value binary")
        .toArrow()
    )
    if not found.num_rows:
        return Model(0.0, np.zeros(WORD_BUCKETS + len(STATISTICS) + len(names)), np.zeros((WORD_BUCKETS + len(STATISTICS) + len(names), FACTORS)))
    index = [np.frombuffer(x, np.int32) for x in found.column("index").to_pylist()]
    value = np.concatenate([np.frombuffer(x, np.float32) for x in found.column("value").to_pylist()])
    bounds = np.append(0, np.cumsum([len(x) for x in index]))
    return fit(Features(np.concatenate(index), value, bounds), found.column("quality").to_numpy() == 1)


def _inputs(docs: DataFrame, metadata: list[str]) -> DataFrame:
    numbers = [F.col(c).cast("double").alias(c) for c in metadata]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *numbers)


def score_quality(docs: DataFrame, model: Model, metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text and the metadata columns).

    Returns doc_id, held_out, score (0 to 1, higher is better) and predicted
    (1 from GOOD_FROM on). Only text and metadata enter the score; a NULL text
    scores as an empty one and NULL metadata as 0. Repeated rows are scored
    each; other columns are ignored.
    """
    names = list(metadata)
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            found = scores(model.value, text_features(batch.column("text"), _metadata(batch, names)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.astype(np.float64))], ["doc_id", "score"])

    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    return _inputs(docs, names).mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted")
    )


def good_documents(docs: DataFrame, model: Model, metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """The rows of ``docs``, all columns, that score at least GOOD_FROM."""
    names = list(metadata)
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            found = scores(model.value, text_features(batch.column("text"), _metadata(batch, names)))
            yield batch.filter(pa.array(found >= GOOD_FROM))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train(docs, read_table(spark, data_dir, "labels")))
