"""Find benchmark items that leaked into documents, also with small edits.

Both sides are compared as word sequences. A random walk over a sequence (the
CGK embedding) repeats or skips words so that two sequences a few edits apart
fall back into step and agree at most places. Items and item-sized windows of
the documents are bucketed by words sampled at a few places of several such
walks; whatever shares a bucket is verified by its exact edit distance.

A window can only be within the allowed edits if enough runs of three of the item's
words survived. An item is therefore looked up by its rarest runs, which a question stem
shared by many items is not among, and only windows lined up on surviving runs are
embedded. Items of a few words are looked up as exact word sequences.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.words import MULTIPLIER, TextWords, mix, ngram_hashes
from tablewise.session import read_table

# Edits allowed per hundred words of an item.
EDIT_PERCENT = 20
RUN = 3
# Shorter items may have no surviving run of RUN words after one edit: only exact copies
# of them are found.
LEAST_WORDS = 6
# Ordinary text holds still shorter items by chance; they remove no document.
LEAST_WORDS_TO_REMOVE = 4
# Walks and samplings per walk; enough for a recall above 0.9 at the most edits.
WALKS = 8
SAMPLES = 16
PLACES = 3
ITEMS_AT_ONCE = 20_000
# Places and runs compared at once, so that memory does not depend on the texts.
AT_ONCE = 1 << 20


def _keys(codes: np.ndarray) -> np.ndarray:
    """Bucket keys (rows x WALKS * SAMPLES) of equally long word sequences."""
    n, length = codes.shape
    draw = np.random.default_rng(length)
    rows, keys = np.arange(n), np.zeros((n, WALKS * SAMPLES), dtype=np.uint64)
    padded = np.concatenate([codes, np.zeros((n, 1), np.uint64)], axis=1)
    for walk in range(WALKS):
        places = draw.integers(0, 2 * length, (SAMPLES, PLACES))
        at = np.zeros(n, dtype=np.int64)
        turns = draw.integers(1, 2**63, 2 * length, dtype=np.uint64) | np.uint64(1)
        for step in range(2 * length):
            word = padded[rows, at]
            for sample in np.flatnonzero((places == step).any(axis=1)):
                column = walk * SAMPLES + sample
                keys[:, column] = mix(keys[:, column] + word + np.uint64(step * 1024 + column + 1))
            at = np.minimum(at + ((word * turns[step]) >> np.uint64(63)).astype(np.int64), length)
    return keys


class Index(NamedTuple):
    items: list[np.ndarray]
    ids: list[int | None]
    runs: list[np.ndarray]  # per item the hashes of its three-word runs
    needed: np.ndarray  # how many of them survive the most edits
    rare: np.ndarray  # sorted hashes of the runs that items are looked up by
    rare_item: np.ndarray
    buckets: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: sorted keys, their items
    short: dict[int, tuple[np.ndarray, list[int | None]]]  # by length: sorted hashes of whole items, their ids


def build_index(texts: pa.Array, ids: list[int | None]) -> Index:
    words = TextWords(texts, lower=True)
    found = [(words.hashes[a:b], i) for a, b, i in zip(words.bounds[:-1], words.bounds[1:], ids) if b - a >= LEAST_WORDS]
    items = [codes for codes, _ in found]
    runs = [ngram_hashes(codes, RUN) for codes in items]
    length = np.array([len(codes) for codes in items], dtype=np.int64)
    needed = length - RUN + 1 - RUN * (length * EDIT_PERCENT // 100)
    # If ``needed`` runs survive, so does one of those left without the needed - 1 most common.
    known, times = np.unique(np.concatenate([np.unique(r) for r in runs]) if runs else np.zeros(0, np.uint64), return_counts=True)
    rare = [r[np.argsort(times[np.searchsorted(known, r)], kind="stable")[: len(r) - n + 1]] for r, n in zip(runs, needed)]
    owner = np.repeat(np.arange(len(items)), [len(r) for r in rare])
    rare = np.concatenate(rare) if rare else np.zeros(0, np.uint64)
    order = np.argsort(rare, kind="stable")
    by_length = defaultdict(list)
    for number, codes in enumerate(items):
        by_length[len(codes)].append(number)
    buckets = {}
    for length, numbers in by_length.items():
        keys = _keys(np.stack([items[i] for i in numbers])).ravel()
        first = np.argsort(keys, kind="stable")
        buckets[length] = keys[first], np.repeat(numbers, WALKS * SAMPLES)[first]
    short = defaultdict(list)
    for a, b, i in zip(words.bounds[:-1], words.bounds[1:], ids):
        if 0 < b - a < LEAST_WORDS:
            short[int(b - a)].append((ngram_hashes(words.hashes[a:b], int(b - a))[0], i))
    exact = {}
    for n, pairs in short.items():
        pairs.sort(key=lambda pair: pair[0])
        exact[n] = np.array([h for h, _ in pairs], dtype=np.uint64), [i for _, i in pairs]
    return Index(items, [i for _, i in found], runs, needed, rare[order], owner[order], buckets, exact)


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the ranges low:high, and the range each belongs to."""
    sizes = high - low
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which], which


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest word edits between ``item`` and any stretch of ``text``, and that stretch."""
    across = np.arange(len(text) + 1)
    cost, begin = np.zeros(len(text) + 1, np.int64), across.copy()
    for row, word in enumerate(item, 1):
        change = np.append(row, cost[:-1] + (text != word))
        drop = cost + 1
        best = np.minimum(change, drop)
        from_ = np.where(change <= drop, np.append(0, begin[:-1]), begin)
        from_[0] = 0
        # An added text word costs one more than the cell before it.
        level = best - across
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, across, 0))
        cost, begin = lowest + across, from_[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def _pieces(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive stretches whose sizes add up to about AT_ONCE."""
    total = np.cumsum(sizes)
    cuts = np.unique(np.searchsorted(total, np.arange(AT_ONCE, int(total[-1]) + AT_ONCE, AT_ONCE)) + 1) if len(sizes) else []
    start = 0
    for cut in cuts:
        yield slice(start, min(int(cut), len(sizes)))
        start = min(int(cut), len(sizes))


def _windows(words: TextWords, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Length, start and row of each item-sized window lined up on a surviving run, and
    the pairs (row * items + item) with enough surviving runs."""
    runs = ngram_hashes(words.hashes, RUN)
    rows = np.searchsorted(words.bounds, np.arange(len(runs)), side="right") - 1
    seen = np.zeros(1 << 20, dtype=bool)
    seen[(index.rare >> np.uint64(44)).astype(np.int64)] = True
    at = np.flatnonzero(seen[(runs >> np.uint64(44)).astype(np.int64)])
    low, high = (np.searchsorted(index.rare, runs[at], side=side) for side in ("left", "right"))
    pairs = [np.zeros(0, np.int64)]
    for piece in _pieces(high - low):
        entry, which = _ranges(low[piece], high[piece])
        pairs.append(np.unique(rows[at[piece][which]] * len(index.items) + index.rare_item[entry]))
    row, item = np.divmod(np.unique(np.concatenate(pairs)), len(index.items))
    # All runs of the rows concerned, to be looked up by row and run.
    inside = np.flatnonzero(np.isin(rows, row))
    own = mix(runs[inside] + rows[inside].astype(np.uint64) * MULTIPLIER)
    order = np.argsort(own, kind="stable")
    own, inside = own[order], inside[order]
    n_runs = np.array([len(r) for r in index.runs])[item]
    length = np.array([len(x) for x in index.items])
    found = [np.zeros((3, 0), np.int64)]
    possible = [np.zeros(0, np.int64)]
    for piece in _pieces(n_runs):
        sizes = n_runs[piece]
        if not len(sizes):
            continue
        pair = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        wanted = mix(np.concatenate([index.runs[i] for i in item[piece]]) + row[piece][pair].astype(np.uint64) * MULTIPLIER)
        low, high = (np.searchsorted(own, wanted, side=side) for side in ("left", "right"))
        survived = np.bincount(pair, high > low, len(sizes)) >= index.needed[item[piece]]
        possible.append((row[piece] * len(index.items) + item[piece])[survived])
        low, high, place, pair = (x[survived[pair]] for x in (low, high, place, pair))
        for part in _pieces(high - low):
            entry, which = _ranges(low[part], high[part])
            its_row, its_length = row[piece][pair[part][which]], length[item[piece]][pair[part][which]]
            # Windows stay inside their document; a shorter document has none but itself.
            start = np.minimum(inside[entry] - place[part][which], words.bounds[its_row + 1] - its_length)
            start = np.maximum(start, words.bounds[its_row])
            found.append(np.unique(np.stack([its_length, start, its_row]), axis=1))
    return np.unique(np.concatenate(found, axis=1), axis=1), np.concatenate(possible)


def find_short(words: TextWords, index: Index) -> list[tuple[int, int | None, int, int, int]]:
    """(row, item id, first word, words, 0): the first exact copy of each short item."""
    out = []
    for n, (hashes, ids) in index.short.items():
        sequences = ngram_hashes(words.hashes, n)
        low, high = (np.searchsorted(hashes, sequences, side=side) for side in ("left", "right"))
        at = np.flatnonzero(high > low)
        row = np.searchsorted(words.bounds, at, side="right") - 1
        within = at + n <= words.bounds[row + 1]
        at, row = at[within], row[within]
        if not len(at):
            continue
        _, first = np.unique(np.stack([row, low[at]]), axis=1, return_index=True)
        for i in first:
            out += [(int(row[i]), ids[e], int(at[i] - words.bounds[row[i]]), n, 0) for e in range(low[at[i]], high[at[i]])]
    return out


def find_leaks(words: TextWords, index: Index) -> list[tuple[int, int, int, int, int]]:
    """(row, item, first word, words, edits): each longer item's closest place in each row."""
    if not index.items or len(words.hashes) < RUN:
        return []
    windows, possible = _windows(words, index)
    found = []
    for length in np.unique(windows[0]):
        _, starts, rows = windows[:, windows[0] == length]
        place = starts[:, None] + np.arange(length)
        inside = place < words.bounds[rows + 1][:, None]
        codes = np.where(inside, words.hashes[np.minimum(place, len(words.hashes) - 1)], np.uint64(0))
        keys = _keys(codes).ravel()
        table, owner = index.buckets[int(length)]
        entry, which = _ranges(np.searchsorted(table, keys, side="left"), np.searchsorted(table, keys, side="right"))
        window = which // (WALKS * SAMPLES)
        # A bucket also holds items that share no more than the sampled words.
        likely = np.isin(rows[window] * len(index.items) + owner[entry], possible)
        found.append(np.stack([rows[window], owner[entry], starts[window]])[:, likely])
    if not found:
        return []
    candidates, shared = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    # Most shared buckets first: an exact copy then ends the search for its item.
    for row, item, start in candidates[:, np.argsort(-shared, kind="stable")].T.tolist():
        codes = index.items[item]
        allowed = len(codes) * EDIT_PERCENT // 100
        known = best.get((row, item))
        if known and known[0] == 0:
            continue
        low = max(start - allowed, int(words.bounds[row]))
        edits, begin, end = closest(codes, words.hashes[low : min(start + len(codes) + allowed, int(words.bounds[row + 1]))])
        if edits <= allowed and (known is None or edits < known[0]):
            best[row, item] = edits, low + begin - int(words.bounds[row]), end - begin
    return [(row, item, first, size, edits) for (row, item), (edits, first, size) in best.items()]


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast[Index]]:
    """Indexes over the items, ITEMS_AT_ONCE or so in each."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        texts = pa.array(part.column("text").to_pylist(), pa.string())
        yield benchmark.sparkSession.sparkContext.broadcast(build_index(texts, part.column("item_id").to_pylist()))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns
    doc_id, item_id, first_word, n_words and edits (the item's closest place
    in the document) where at most 20 edits per hundred item words, in
    lower-cased words, lead from one to the other. NULL and empty texts match
    nothing; items under six words match exact copies only; repeated rows are
    reported each; other columns are ignored. Items are searched for in blocks, so their
    number is not bounded by memory.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(index: Broadcast[Index]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["doc_id", "item_id", "first_word", "n_words", "edits"]
            for batch in batches:
                words = TextWords(batch.column("text"), lower=True)
                leaks = [(r, index.value.ids[i], *rest) for r, i, *rest in find_leaks(words, index.value)]
                rows = [(batch.column("doc_id")[r].as_py(), *rest) for r, *rest in leaks + find_short(words, index.value)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names)

        return texts.mapInArrow(scan, "doc_id long, item_id long, first_word long, n_words long, edits long")

    return functools.reduce(DataFrame.unionByName, map(search, _indexes(benchmark)))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that contain no item of ``benchmark``.

    Items under ``LEAST_WORDS_TO_REMOVE`` words are left out: ordinary text has them too.
    """

    def clean(docs: DataFrame, index: Broadcast[Index]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                words = TextWords(batch.column("text"), lower=True)
                keep[[leak[0] for leak in find_leaks(words, index.value)]] = False
                keep[[leak[0] for leak in find_short(words, index.value) if leak[3] >= LEAST_WORDS_TO_REMOVE]] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(scan, docs.schema)

    return functools.reduce(clean, _indexes(benchmark), docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
