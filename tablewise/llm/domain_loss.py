"""Score documents by how much better a target model predicts them than a
background model does.

Both models are word bigram models backed by word frequencies, with the same smoothing
over one shared vocabulary. Every word and word pair of both corpora is counted exactly,
so the counts grow with the corpora and are never held in one place: documents are dealt
into blocks of bounded size, each block sends its distinct words and pairs to be added
up by ranges of their hashes, and gets back the totals of just those. A word that is in
every text is sent once per block, not once per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.words import MULTIPLIER, TextWords, mix, small_batches
from tablewise.session import read_table

BLOCK_BYTES = 8 << 20
# Text whose words and pairs are added up by one task.
RANGE_BYTES = 8 << 20
# Weight of the word frequencies when a pair is rare.
BACKOFF = 5.0
# Words that a text may use at all: what an unseen word's chance is spread over.
PRIOR_WORDS = 1 << 20
START = np.uint64(1)
TARGET = -1
PARTS_SCHEMA = "range long, block long, keys binary, times binary"


def keys_of(words: TextWords) -> np.ndarray:
    """Three keys for each word: the word, the word before it, and the pair."""
    before = np.append(START, words.hashes[:-1])[: len(words.hashes)]
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    before[first] = START
    return np.stack([mix(words.hashes), mix(before ^ MULTIPLIER), mix(before * MULTIPLIER + words.hashes)])


def _to_bytes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their equal bytes side by side: small ones then compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_bytes(data: pa.Scalar) -> np.ndarray:
    columns = np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(columns.T).view(np.int64).ravel()


def _parts(keys: np.ndarray, block: int, ranges: int) -> pa.RecordBatch:
    """The distinct keys and how often each occurs, cut into ranges."""
    distinct, times = np.unique(keys, return_counts=True)
    starts = np.array([-(-(r << 64) // ranges) for r in range(ranges)], dtype=np.uint64)
    cuts = np.append(np.searchsorted(distinct, starts), len(distinct))
    filled = np.flatnonzero(np.diff(cuts))
    pieces = [slice(cuts[r], cuts[r + 1]) for r in filled]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(filled, pa.int64()),
            pa.array([block] * len(filled), pa.int64()),
            # Sorted keys are sent as the steps between them.
            pa.array([_to_bytes(np.diff(distinct[p], prepend=np.uint64(0))) for p in pieces], pa.binary()),
            pa.array([_to_bytes(times[p].astype(np.int64)) for p in pieces], pa.binary()),
        ],
        names=["range", "block", "keys", "times"],
    )


def _added_up(parts: pa.Table) -> pa.Table:
    """Totals in both corpora of one range's keys, for each block in its own order."""
    blocks = parts.column("block").to_numpy()
    keys = [np.cumsum(_from_bytes(k).view(np.uint64)) for k in parts.column("keys")]
    times = np.concatenate([_from_bytes(t) for t in parts.column("times")])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    in_target = np.repeat(blocks == TARGET, [len(k) for k in keys])
    totals = [np.bincount(place, times * side, len(distinct)).astype(np.int64)[place] for side in (in_target, ~in_target)]
    cuts = np.cumsum([0, *map(len, keys)])
    own = np.flatnonzero(blocks != TARGET)
    columns = [pa.array([_to_bytes(t[cuts[i] : cuts[i + 1]]) for i in own], pa.binary()) for t in totals]
    return pa.table([pa.array(blocks[own]), pa.array(parts.column("range").to_numpy()[own]), *columns], names=["block", "range", "target", "background"])


def losses(counts: np.ndarray, n_words: int) -> np.ndarray:
    """Negative log-probability of each word after the one before it, from the counts
    of the word, of the word before it and of the pair."""
    alone = (counts[0] + 0.5) / (n_words + 0.5 * PRIOR_WORDS)
    return -np.log((counts[2] + BACKOFF * alone) / (counts[1] + BACKOFF))


def _count_words(texts: DataFrame) -> int:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = sum(len(TextWords(batch.column(0)).starts) for batch in small_batches(batches))
        yield pa.RecordBatch.from_arrays([pa.array([n])], names=["n"])

    return texts.select("text").mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0


def loss_differences(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, target_loss, background_loss and score.

    The background model is counted over ``docs``, the target model over
    ``target`` (text). Losses are means over the document's lower-cased words;
    ``score`` is target less background, lower for documents closer to the
    target. A text without words (NULL included) has NULL losses and score.
    Repeated rows count and are scored each; other columns are ignored. Empty
    tables are fine: without documents there are no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = target.select(F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, ranges = (max(1, -(-size // b)) for b in (BLOCK_BYTES, RANGE_BYTES))
    block = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(n_blocks))
    dealt = texts.withColumn("block", block)

    def block_parts(rows: pa.Table) -> pa.Table:
        words = TextWords(rows.column("text").combine_chunks(), lower=True)
        return pa.Table.from_batches([_parts(keys_of(words), rows.column("block")[0].as_py(), ranges)])

    def target_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield _parts(keys_of(TextWords(batch.column(0), lower=True)), TARGET, ranges)

    parts = dealt.groupBy("block").applyInArrow(block_parts, PARTS_SCHEMA)
    parts = parts.unionByName(wanted.mapInArrow(target_parts, PARTS_SCHEMA))
    totals = parts.groupBy("range").applyInArrow(_added_up, "block long, range long, target binary, background binary")
    n_words = [_count_words(wanted), _count_words(texts)]

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        words = TextWords(rows.column("text").combine_chunks(), lower=True)
        keys = keys_of(words)
        distinct, place = np.unique(keys, return_inverse=True)
        place = place.reshape(keys.shape)
        totals = totals.sort_by("range")
        n = np.diff(words.bounds)
        means = []
        for side, size in zip(("target", "background"), n_words):
            counts = np.concatenate([np.zeros(0, np.int64), *map(_from_bytes, totals.column(side))])
            total = np.append(0.0, np.cumsum(losses(counts[place], size)))
            means.append(pa.array((total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.maximum(n, 1), mask=n == 0))
        return pa.table([rows.column("doc_id"), pa.array(n), *means], names=["doc_id", "n_words", "target_loss", "background_loss"])

    scored = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, target_loss double, background_loss double"
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def closeness_to_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to the chat conversations than to all documents."""
    chat = read_table(spark, data_dir, "conversations").select("text")
    return loss_differences(read_table(spark, data_dir, "documents"), chat)
