"""Words, shingles and rolling word hashes of whole text batches in numpy.

A word is a maximal run of bytes other than separators, by default the six ASCII
white space characters. Text is read straight from the Arrow buffer, so no Python string
is made per word; a batch of any size is hashed in bounded slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
SLICE_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


CODES = {lower: _byte_codes(lower) for lower in (False, True)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class TextWords:
    """The words of a string column: ``hashes``, byte ``starts`` and ``ends``
    in ``data``, and ``bounds`` with the words of row r at bounds[r]:bounds[r+1].

    NULL texts have no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = IS_SPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
        first = int(offsets[0]) if n else 0
        self.data = self.data[first : int(offsets[-1]) if n else 0]
        row_starts = offsets - first if n else np.zeros(1, np.int64)
        space = separators[self.data]
        fresh = np.zeros(len(self.data) + 1, dtype=bool)
        fresh[row_starts] = True
        before = np.empty_like(space)
        before[:1] = True
        before[1:] = space[:-1]
        self.starts = np.flatnonzero(~space & (before | fresh[:-1]))
        after = np.empty_like(space)
        after[-1:] = True
        after[:-1] = space[1:]
        self.ends = np.flatnonzero(~space & (after | fresh[1:])) + 1
        self.bounds = np.searchsorted(self.starts, row_starts)
        # What follows a word up to the next one must not change its hash.
        self.hashes = self._hash(np.where(separators, np.uint64(0), CODES[lower]))

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(self.starts):
            to = int(np.searchsorted(self.starts, self.starts[at] + SLICE_BYTES))
            starts = self.starts[at:to]
            low, high = int(starts[0]), int(self.ends[to - 1])
            reach = np.diff(np.append(starts, high))
            inside = np.arange(low, high) - np.repeat(starts, reach)
            weights = powers(MULTIPLIER, int(reach.max()))
            out[at:to] = np.add.reduceat(codes[self.data[low:high]] * weights[inside], starts - low)
            at = to
        return mix(out + (self.ends - self.starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes (by doubling)."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    out, length, piece, size = None, 0, words, 1
    left = n
    while left:
        if left & 1:
            if out is None:
                out, length = piece, size
            else:
                step = powers(MULTIPLIER, size + 1)[size]
                keep = len(words) - length - size + 1
                out, length = out[:keep] * step + piece[length : length + keep], length + size
        left >>= 1
        if left:
            step = powers(MULTIPLIER, size + 1)[size]
            keep = max(len(piece) - size, 0)
            piece, size = piece[:keep] * step + piece[size : size + keep], size * 2
    return mix(out)


def shingle_sets(words: TextWords, n: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``n``-word shingles; a row with
    fewer words has its whole word sequence as one, a row without words none."""
    sets = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        own = words.hashes[a:b]
        sets.append(np.unique(ngram_hashes(own, min(n, len(own)))) if len(own) else own)
    return sets


def small_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the arrays made for their words stay small."""
    for batch in batches:
        rows = max(1, batch.num_rows * most_bytes // max(batch.nbytes, most_bytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the 64-bit ``key`` so that no group is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (waiting and waiting[-1].column(key)[-1].as_py() != keys[0]):
            ready = [*waiting, batch.slice(0, cut)]
            waiting = []
            if any(x.num_rows for x in ready):
                yield pa.Table.from_batches(ready)
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
