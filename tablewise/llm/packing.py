"""Pack tokenized documents into training sequences of bounded length.

Every partition packs its documents as they stream by: a fixed number of
windows stays open, each piece goes to the window it fills best, and when it
fits none the fullest window is closed. The few windows still open at the end
of the partitions are then merged with each other.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import materialize, new_output_dir, read_table

LENGTH = 4096
OPEN_WINDOWS = 64
END_ID = 2
# Partitions whose open windows are merged together.
MERGED_PARTITIONS = 256
WORDS_PER_CALL = 4096
VOCABULARY = "word_bpe_49k.json"
PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("part", pa.int64()), ("used", pa.int64())]
)
PIECES_TYPE = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, part long, used long"


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _simplified(texts: pa.Array) -> pa.Array:
    """The texts with fewer distinct words but the same ids.

    The vocabulary ignores case and always splits between a letter and a sign,
    so ASCII letters are lowered and signs after them stand apart. Texts with
    combining marks, which upper and lower case compose differently, or with
    the opening of a special token stay as they are.
    """
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([!-&(-/:-@\[-`{}~]+)", r"\1 \2")
    return pc.if_else(pc.match_substring_regex(texts, "<\\||[\u0300-\u036f]"), texts, plain)


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in a row, and where each text's ids start and end.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of its words in order; each distinct word is tokenized once.
    """
    words = pc.ascii_split_whitespace(_simplified(texts.cast(pa.large_string()).fill_null("")))
    bounds = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))
    coded = words.flatten().dictionary_encode()
    distinct, which = coded.dictionary, coded.indices.to_numpy()
    parts, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for at in range(0, len(distinct), WORDS_PER_CALL):
        found = _tokenizer(path).encode_batch_fast(distinct.slice(at, WORDS_PER_CALL).to_pylist(), add_special_tokens=False)
        ids = [x.ids for x in found]
        sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        parts.append(np.fromiter((i for own in ids for i in own), np.uint32, int(sizes[-1].sum())))
    table, size = np.concatenate(parts), np.concatenate(sizes)
    begin = np.cumsum(size) - size
    ends = np.append(0, np.cumsum(size[which]))
    inside = np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], size[which])
    return table[inside], ends[bounds]


class _Windows:
    """The open windows of one partition; closed ones are handed back as rows."""

    def __init__(self, part: int, length: int, most: int):
        self.part, self.length, self.most, self.made = part, length, most, 0
        self.open: list[list] = []  # [room left, sequence id, rows]

    def _new(self) -> list:
        self.made += 1
        return [self.length, (self.part << 32) | self.made, []]

    def _place(self, window: list, piece: tuple) -> None:
        window[2].append((*piece, window[1], self.length - window[0]))
        window[0] -= piece[2]

    def add(self, piece: tuple) -> list[tuple]:
        """Place (doc_id, start, length, ids, doc_tokens); returns rows of a window this closes."""
        size, closed = piece[2], []
        window = min((w for w in self.open if w[0] >= size), default=None)
        if window is None:
            if len(self.open) == self.most:
                closed = self._close(min(self.open))
            window = self._new()
            self.open.append(window)
        self._place(window, piece)
        return closed + (self._close(window) if not window[0] else [])

    def _close(self, window: list) -> list[tuple]:
        self.open.remove(window)
        return [(*row, None, None) for row in window[2]]

    def left(self) -> list[tuple]:
        return [(*row, self.part, self.length - w[0]) for w in self.open for row in w[2]]


def _pack(path: str, length: int, end_id: int, open_windows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(TaskContext.get().partitionId(), length, open_windows)
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)], schema=PIECES)
        for batch in batches:
            ids, bounds = token_ids(batch.column("text"), path)
            rows: list[tuple] = []
            for doc, low, high in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[low:high], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), length):
                    cut = own[start : start + length]
                    rows += windows.add((doc, start, len(cut), cut.tobytes(), len(own)))
                if len(rows) >= 1024:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)
        if rows := windows.left():
            yield batch_of(rows)

    return run


def _merge(length: int):
    """Best-fit the partly filled windows of one group of partitions into each other."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["used", "sequence_id"]).to_pylist(), key=lambda r: (-r["used"], r["sequence_id"]))
        by_room: list[list[int]] = [[] for _ in range(length + 1)]  # windows with that room left
        out = []
        for row in rows:
            room = next((r for r in range(row["used"], length + 1) if by_room[r]), None)
            target, room = (row["sequence_id"], length) if room is None else (by_room[room].pop(), room)
            out.append((row["sequence_id"], target, length - room))
            by_room[room - row["used"]].append(target)
        names = ["sequence_id", "merged_id", "shift"]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    return run


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    length: int = LENGTH,
    end_id: int = END_ID,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    ``vocabulary`` is the path of a tokenizers file, readable on every executor,
    that drops white space. A document is its token ids and ``end_id``; one
    longer than a sequence is cut every ``length`` tokens, others stay whole.
    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, token_ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset. The pieces of a sequence follow each other from
    offset 0 without a gap. NULL and blank texts are just ``end_id``; repeated
    rows are packed each; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = texts.mapInArrow(_pack(vocabulary, length, end_id, open_windows), PIECES_TYPE)
    packed = materialize(packed, new_output_dir(spark, "packed"))
    left = packed.where("used is not null")
    merged = (
        left.select("part", "sequence_id", "used")
        .distinct()
        .groupBy(F.floor(F.col("part") / MERGED_PARTITIONS).alias("parts"))
        .applyInArrow(_merge(length), "sequence_id long, merged_id long, shift long")
    )
    left = left.join(merged, "sequence_id").withColumn("offset", F.col("offset") + F.col("shift"))
    left = left.drop("sequence_id").withColumnRenamed("merged_id", "sequence_id")
    columns = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    return packed.where("used is null").select(columns).unionByName(left.select(columns))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and list the pieces with a checksum of their ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(read_table(spark, data_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
