"""Remove passages that occur more than once in a corpus.

A passage counts from ``WINDOW`` words on. Every window names the smallest hash
of the runs of ``RUN`` words inside it as its anchor, so equal windows share
one, and windows in a row mostly do too. Only stretches of windows under a
recurring anchor are compared: first whole stretches, then the windows of those
that have no equal. The recurring passages found this way are compiled into
Aho-Corasick automata, one per shard of documents, through which the whole
texts stream to locate every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.words import MULTIPLIER, TextWords, mix, ngram_hashes, small_batches
from tablewise.session import materialize, new_output_dir, read_table

WINDOW = 35
RUN = 18
# Bits of the filter that spares stretches under an anchor seen once. Its size
# is fixed; where it fills up, more stretches are compared, with the same result.
FILTER_BITS = 27
FILTER_SLICES = 64
# Documents whose passages share one automaton.
SHARD_ROWS = 400


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum over each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _windows(words: TextWords, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per place of the batch: the window hash and its anchor (0 where the window
    would leave its text), the run hashes, and the text of each place."""
    n = max(len(words.hashes) - window + 1, 0)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    if not n:
        empty = np.zeros(0, np.uint64)
        return empty, empty, empty, row
    runs = ngram_hashes(words.hashes, RUN) | np.uint64(1)
    anchor = _extreme(runs, window - RUN + 1, np.minimum)
    return ngram_hashes(words.hashes, window), np.where(row[:n] == row[window - 1 :], anchor, np.uint64(0)), runs, row


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs that anchor some window, with how often they do so in the batch."""
    reach = window - RUN + 1
    for batch in small_batches(batches):
        _, anchor, runs, _ = _windows(TextWords(batch.column("text")), window)
        if len(anchor):
            edge = np.zeros(reach - 1, np.uint64)
            chosen = runs[_extreme(np.concatenate([edge, anchor, edge]), reach, np.maximum) == runs]
            found, times = np.unique(chosen, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["anchor", "times"])


def _cells(anchors: np.ndarray) -> np.ndarray:
    """Filter cells, from low bits: the high ones of a minimum are mostly zero."""
    return (anchors.view(np.uint64) >> np.uint64(1)).astype(np.int64) & ((1 << FILTER_BITS) - 1)


def _filter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = (1 << FILTER_BITS) // FILTER_SLICES
    bits: dict[int, np.ndarray] = {}
    for batch in batches:
        cells = _cells(batch.column("anchor").to_numpy())
        for part in np.unique(cells // size).tolist():
            own = cells[cells // size == part] % size
            np.bitwise_or.at(bits.setdefault(part, np.zeros(size // 8, np.uint8)), own >> 3, (1 << (own & 7)).astype(np.uint8))
    packed = [b.tobytes() for b in bits.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(bits), pa.int64()), pa.array(packed, pa.binary())], ["slice", "bits"])


def recurring_filter(anchors: DataFrame) -> bytes:
    """One bit per cell that some of ``anchors`` falls into: 16 MB for any number of them."""
    cell = F.shiftrightunsigned("anchor", 1).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    sliced = anchors.repartition(FILTER_SLICES, F.floor(cell / ((1 << FILTER_BITS) // FILTER_SLICES)))
    bits = np.zeros((FILTER_SLICES, (1 << FILTER_BITS) // FILTER_SLICES // 8), dtype=np.uint8)
    for part in sliced.mapInArrow(_filter_slices, "slice long, bits binary").collect():
        bits[part["slice"]] |= np.frombuffer(part["bits"], np.uint8)
    return bits.tobytes()


def text_keys(words: TextWords) -> np.ndarray:
    """A signed 64-bit key of each row's word sequence."""
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
    total = np.append(np.uint64(0), np.cumsum(mix(words.hashes + place.astype(np.uint64) * MULTIPLIER), dtype=np.uint64))
    return mix(total[words.bounds[1:]] - total[words.bounds[:-1]] + np.uint64(1)).view(np.int64)


def _stretches(window: int, recurring):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows in a row under one anchor that may recur, as one row."""
        seen = np.frombuffer(recurring.value, np.uint8)
        for batch in small_batches(batches):
            words = TextWords(batch.column("text"))
            hashes, anchor, _, row = _windows(words, window)
            if not len(hashes):
                continue
            begins = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1 : len(anchor)] != row[: len(anchor) - 1]))
            first = np.flatnonzero(begins)
            last = np.append(first[1:], len(anchor)) - 1
            cell = _cells(anchor[first])
            keep = (anchor[first] != 0) & ((seen[cell >> 3] >> (cell & 7)) & 1).astype(bool)
            first, last = first[keep], last[keep]
            # The first and the last window overlap, so they settle all words between.
            whole = mix(hashes[first] * MULTIPLIER + hashes[last]) + (last - first).astype(np.uint64)
            offsets = np.append(0, np.cumsum(last - first + 1)).astype(np.int32)
            inside = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], last - first + 1)
            windows = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[inside].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole.view(np.int64)), pa.array(text_keys(words)[row[first]]), pa.array(first - words.bounds[row[first]]), windows],
                ["whole", "text_key", "first", "windows"],
            )

    return run


def _repeats(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Mark rows, sorted by ``key``, that have an equal neighbour, and the first of equal ones."""
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys = batch.column(key).to_numpy()
        first = np.append(before is None or keys[0] != before, keys[1:] != keys[:-1])
        repeated = ~first | np.append(~first[1:], False)
        held, before = batch.slice(batch.num_rows - 1), keys[-2] if len(keys) > 1 else before
        done = slice(0, batch.num_rows - 1)
        yield pa.RecordBatch.from_arrays(
            [*batch.slice(0, batch.num_rows - 1).columns, pa.array(repeated[done]), pa.array(first[done])], [*batch.schema.names, "repeated", "leads"]
        )
    if held is not None:
        leads = before is None or held.column(key)[0].as_py() != before
        yield pa.RecordBatch.from_arrays([*held.columns, pa.array([not leads]), pa.array([leads])], [*held.schema.names, "repeated", "leads"])


def recurring_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(text_key, first, size): rows of windows, by place in the text, that also start elsewhere."""
    spark = texts.sparkSession
    anchors = texts.mapInArrow(lambda b: _anchors(b, window), "anchor long, times long")
    again = anchors.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    recurring = spark.sparkContext.broadcast(recurring_filter(again))

    kind = "text_key long, first long, windows array<long>"
    stretches = texts.mapInArrow(_stretches(window, recurring), f"whole long, {kind}")
    stretches = stretches.repartition("whole").sortWithinPartitions("whole")
    stretches = stretches.mapInArrow(lambda b: _repeats(b, "whole"), f"whole long, {kind}, repeated boolean, leads boolean")
    # Of equal stretches one is compared with the rest window by window.
    slim = stretches.select("text_key", "first", F.size("windows").alias("size"), "repeated", F.when(F.col("leads"), F.col("windows")).alias("windows"))
    slim = materialize(slim, new_output_dir(spark, "passages"))

    single = slim.where("windows is not null").select("text_key", "first", "repeated", F.posexplode("windows").alias("at", "hash"))
    single = single.select("hash", "text_key", (F.col("first") + F.col("at")).alias("first"), F.col("repeated").alias("known"))
    single = single.repartition("hash").sortWithinPartitions("hash")
    kind = "hash long, text_key long, first long, known boolean, repeated boolean, leads boolean"
    single = single.mapInArrow(lambda b: _repeats(b, "hash"), kind).where("repeated and not known")
    return slim.where("repeated").select("text_key", "first", "size").unionByName(single.select("text_key", "first", F.lit(1).alias("size")))


def _located(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Compile each shard's recurring passages and stream its texts through them."""
    for big in batches:
        for at in range(0, big.num_rows, SHARD_ROWS):
            batch = big.slice(at, SHARD_ROWS)
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            for words, found in zip(texts, batch.column("found").to_pylist()):
                starts = sorted({p for f in found or [] for p in range(f["first"], f["first"] + f["size"])})
                covered = 0  # words before this place need no further window
                for start, following in zip(starts, [*starts[1:], None]):
                    # The last window that leaves no gap, as few as cover the passage.
                    if following is None or following > covered:
                        automaton.add_word(" " + b" ".join(words[start : start + window]).decode() + " ", 1)
                        covered = start + window
            ready = len(automaton) > 0
            if ready:
                automaton.make_automaton()
            rows = []
            for doc, words in zip(batch.column("doc_id").to_pylist(), texts):
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if ready and len(words) >= window:
                    joined = " " + b" ".join(words).decode() + " "
                    ends = np.fromiter((end for end, _ in automaton.iter(joined)), np.int64)
                    if len(ends):
                        spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
                        last = np.searchsorted(spaces, ends)
                        np.add.at(gone, last - window, 1)
                        np.add.at(gone, last, -1)
                gone = np.cumsum(gone)[:-1] > 0
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words)
                rows.append((doc, len(words), int(gone.sum()), kept.decode()))
            names = ["doc_id", "n_words", "n_removed", "kept_text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], names)


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_removed and kept_text.

    Every word inside some run of ``window`` words whose sequence also starts
    anywhere else in ``docs``, the same text included, is removed, all
    occurrences alike; the remaining words are joined by single spaces. NULL
    and blank texts have no words; repeated rows remove each other; other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Copies of one text name the same places; the places of a text are bounded by its length.
    found = recurring_windows(texts, window).distinct().groupBy("text_key").agg(F.collect_list(F.struct("first", "size")).alias("found"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("text_key", pa.array(text_keys(TextWords(batch.column("text")))))

    joined = texts.mapInArrow(keyed, "doc_id long, text string, text_key long").join(found, "text_key", "left")
    return joined.select("doc_id", "text", "found").mapInArrow(
        lambda b: _located(b, window), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without their repeated passages."""
    kept = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
