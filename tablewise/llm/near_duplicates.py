"""Near-duplicate documents by an inverted join over MinHash coordinates.

Each distinct shingle set gets a signature of ``COORDINATES`` minimum hashes.
Sets whose Jaccard similarity is 0.8 agree on a coordinate with probability
0.8, so fewer than ``MATCHES`` agreements are a one in 500,000 event; and two
signatures with that many agreements must already agree within the first
``COORDINATES - MATCHES + 1`` coordinates. Sets are therefore posted only under
those coordinate-value pairs, collisions are counted inside each posting list,
and a pair that has met in an earlier list is skipped. What remains are small
groups of look-alikes, in which full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.components import connected_components
from tablewise.llm.words import TextWords, mix, shingle_sets, small_batches, whole_groups
from tablewise.session import materialize, new_output_dir, read_table

COORDINATES = 20
MATCHES = 7
POSTED = COORDINATES - MATCHES + 1
# Longer lists and groups are compared block against block, each pair of
# blocks in a group of its own.
LIST_BLOCK = 8192
GROUP_BLOCK = 2048
SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).reshape(2, COORDINATES) | np.uint64(1)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a shingle set; equal for equal sets."""
    return int((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def signature(shingles: np.ndarray) -> bytes:
    """The minimum of each coordinate's hash over the set, as 32-bit values."""
    hashed = (shingles * SEEDS[0][:, None] + SEEDS[1][:, None]) >> np.uint64(32)
    return hashed.min(axis=1).astype(np.uint32).tobytes()


def _signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = shingle_sets(TextWords(batch.column("text"), lower=True), words)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_key", "signature"],
        )


def spanning_links(
    members: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Just enough pairs to connect all that ``linked`` connects among ``members``.

    Rows are (first, via, member): the first member of a connected part, the one
    through which the third was reached, and that third.
    """
    found: list[np.ndarray] = [np.zeros((0, 3), dtype=np.int64)]
    while len(members) > 1:
        first, edge, rest = members[0], members[:1], members[1:]
        while len(edge) and len(rest):
            via = np.full(len(rest), -1)
            for at in range(0, len(edge), 64):
                open_ = np.flatnonzero(via < 0)
                if not len(open_):
                    break
                near = linked(edge[at : at + 64], rest[open_])
                hit = near.any(axis=0)
                via[open_[hit]] = edge[at : at + 64][near[:, hit].argmax(axis=0)]
            reached = via >= 0
            edge = rest[reached]
            found.append(np.stack([np.full(len(edge), first), via[reached], edge], axis=1))
            rest = rest[~reached]
        members = rest
    return np.concatenate(found)


def _collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets of one posting list with at least MATCHES equal coordinates."""
    for table in whole_groups(batches, "list"):
        keys, nodes = table.column("list").to_numpy(), table.column("set_key").to_numpy()
        posted = table.column("coordinate").to_numpy()
        signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        head = np.repeat(starts, sizes)
        alike = (signs == signs[head]).sum(axis=1) >= MATCHES
        simple = np.repeat(np.logical_and.reduceat(alike, starts), sizes)
        own = np.arange(len(keys))
        links = [np.stack([head, head, own], axis=1)[simple & (head != own)]]
        for start, size in zip(starts[~simple[starts]], sizes[~simple[starts]]):
            links.append(
                spanning_links(
                    np.arange(start, start + size),
                    lambda a, b: (signs[a][:, None, :] == signs[b][None, :, :]).sum(axis=2) >= MATCHES,
                )
            )
        first, via, member = np.concatenate(links).T
        # A pair that shares an earlier list is already connected there.
        met = ((signs[via] == signs[member]) & (np.arange(COORDINATES) < posted[via][:, None])).any(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[first[~met]]), pa.array(nodes[member[~met]])], ["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each look-alike group whose full shingle sets are similar enough."""
    for table in whole_groups(batches, "cell"):
        table = table.combine_chunks()
        cells, nodes = table.column("cell").to_numpy(), table.column("set_key").to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, cells[1:] != cells[:-1])), len(cells))
        links: list[np.ndarray] = []
        for low, high in zip(starts[:-1], starts[1:]):
            texts = table.column("text").slice(low, high - low).combine_chunks()
            texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
            sets = {}
            for node, shingles in zip(nodes[low:high], shingle_sets(TextWords(texts, lower=True), words)):
                if len(shingles) and set_key(shingles) == node:
                    sets[node] = shingles
            links.append(similar_sets(list(sets), list(sets.values()), percent))
        a, b = np.concatenate(links).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def similar_sets(names: list[int], sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Spanning links between sets with 100 * intersection >= percent * union.

    Intersections are sums of products over the shingles that at least two of
    the sets hold, a slice of columns at a time.
    """
    if len(sets) < 2:
        return np.zeros((0, 2), dtype=np.int64)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    places = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column, width = owner[keep], places[column[keep]], int(shared.sum())
    step = max(1, (1 << 22) // len(sets))
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, width, step):
        inside = (column >= low) & (column < low + step)
        part = np.zeros((len(sets), min(step, width - low)), dtype=np.float32)
        part[owner[inside], column[inside] - low] = 1
        for row in range(0, len(sets), 256):
            common[row : row + 256] += part[row : row + 256] @ part.T
    similar = np.zeros(common.shape, dtype=bool)
    for row, size in enumerate(sizes):
        both = common[row].astype(np.float64)
        similar[row] = (both > 0) & (100 * both >= percent * (size + sizes - both))
    names = np.array(names, dtype=np.int64)
    return names[spanning_links(np.arange(len(sets)), lambda a, b: similar[np.ix_(a, b)])[:, [0, 2]]]


def _in_blocks(df: DataFrame, name: str, key: Column, size: Column, block: int) -> DataFrame:
    """Give each row the ``name`` of every pair of blocks of its group that it is in."""
    blocks = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    return (
        df.withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn(name, F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_own", "_other")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Words are lower-cased in A-Z only. Documents whose sets of ``words``-word
    shingles have 100 * intersection >= ``percent`` * union are linked;
    ``component_id`` is the smallest doc_id reachable over links and ``kept``
    marks the document of that id. A text without words (NULL included) has an
    empty set and is linked with nothing. Repeated rows are linked like any
    equal texts; other columns of ``docs`` are ignored. ``percent`` must be at
    least 80, for which the signature parameters are chosen.
    """
    if percent < 80:
        raise ValueError("signatures are laid out for a similarity of 80 percent or more")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    facts = materialize(
        texts.mapInArrow(
            lambda batches: _signed(batches, words),
            "doc_id long, n_shingles long, set_key long, signature binary",
        ),
        new_output_dir(spark, "signatures"),
    )
    sets = facts.where("set_key is not null")
    classes = materialize(
        sets.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")),
        new_output_dir(spark, "shingle-sets"),
    )

    coordinate = F.explode(F.sequence(F.lit(0), F.lit(POSTED - 1)))
    postings = classes.select("set_key", "signature", coordinate.alias("coordinate")).select(
        "set_key", "coordinate", F.xxhash64("coordinate", F.expr("substring(signature, coordinate * 4 + 1, 4)")).alias("value")
    )
    lists = postings.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    posted = _in_blocks(postings.join(lists, "value"), "list", F.col("value"), F.col("size"), LIST_BLOCK)
    collisions = (
        posted.select("set_key", "coordinate", "list")
        .join(classes.select("set_key", "signature"), "set_key")
        .repartition("list")
        .sortWithinPartitions("list", "set_key")
        .mapInArrow(_collisions, "a long, b long")
    )
    groups = connected_components(collisions)

    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = (
        groups.join(sizes, "component")
        .withColumnRenamed("node", "set_key")
        .join(classes.select("set_key", "doc_id"), "set_key")
    )
    candidates = (
        texts.withColumnRenamed("doc_id", "_id")
        .join(members, F.col("_id").eqNullSafe(F.col("doc_id")))
        .select("set_key", "text", "component", "size")
    )
    links = (
        _in_blocks(candidates, "cell", F.col("component"), F.col("size"), GROUP_BLOCK)
        .select("cell", "set_key", "text")
        .repartition("cell")
        .sortWithinPartitions("cell", "set_key")
        .mapInArrow(lambda batches: _confirmed(batches, words, percent), "a long, b long")
    )
    linked = connected_components(links).withColumnRenamed("node", "set_key")
    labelled = classes.select("set_key", "doc_id").join(linked, "set_key", "left")
    labelled = labelled.select("set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(lowest, "component").select("set_key", "component_id")
    return facts.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, whose document is kept; exact repeats of a row once.

    Rows without a doc_id cannot be told apart and all stay if one of them does.
    """
    kept = near_duplicates(docs, words, percent).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    chosen = docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_kept")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "text"])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents over four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
