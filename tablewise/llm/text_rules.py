"""Quality rules by how a text's characters and common words are distributed.

Natural text of one language uses its character classes and its common words in much
the same shares. References for every language are counted over the whole corpus; a
text that is far from all of them, by Jensen-Shannon distance, is menus, code, number
tables or word salad. Short texts scatter widely by chance, so a text is compared only
from a minimum length on. Two plain rules come first: very short texts and texts that
repeat themselves fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.words import IS_SPACE, TextWords, ngram_hashes, small_batches
from tablewise.session import materialize, new_output_dir, read_table

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Character classes: small and capital letters, digits, blanks, line ends, sentence
# marks, other ASCII symbols, and everything beyond ASCII.
CLASSES = 8
CLASS_OF = np.full(256, 6, dtype=np.int64)
CLASS_OF[97:123], CLASS_OF[65:91], CLASS_OF[48:58], CLASS_OF[128:] = 0, 1, 2, 7
CLASS_OF[[32, 9]], CLASS_OF[[10, 11, 12, 13]] = 3, 4
CLASS_OF[[ord(c) for c in ".,;:!?'\"()-"]] = 5
IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
IS_LINE_END = np.arange(256) == 10

# Words are counted in cells by their hash. A cell is common when it holds this share of
# a language's words: that takes a common word, as all rare words together add about
# 1 / CELLS to a cell, however many there are.
CELLS = 1 << 14
COMMON_SHARE = 0.002
# Languages with a smaller share of all words have no reference of their own.
LANGUAGE_SHARE = 0.001

CHARACTERS_TO_COMPARE = 200
WORDS_TO_COMPARE = 50
MOST_CHARACTER_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.5


def _per_row(bounds: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set in each row's stretch."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class Measures:
    """Counts of a batch of texts: words, symbols, repeats and both histograms."""

    def __init__(self, texts: pa.Array):
        words = self.words = TextWords(texts)
        self.row_starts = _row_starts(texts)
        data = words.data
        self.n_words = np.diff(words.bounds)
        starts_character = STARTS_CHARACTER[data]
        self.word_chars = _per_row(self.row_starts, starts_character & ~IS_SPACE[data])
        self.n_symbols = _per_row(self.row_starts, IS_SYMBOL[data])
        rows = len(self.n_words)
        self.classes = np.stack(
            [_per_row(self.row_starts, starts_character & (CLASS_OF[data] == c)) for c in range(CLASSES)], axis=1
        ).reshape(rows, CLASSES)

    def repeated_lines(self, texts: pa.Array) -> np.ndarray:
        """Lines with a word that equal an earlier line of the same text."""
        lines = TextWords(texts, separators=IS_LINE_END)
        first_word = np.searchsorted(self.words.starts, lines.starts)
        has_word = np.append(self.words.starts, np.iinfo(np.int64).max)[first_word] < lines.ends
        row = np.repeat(np.arange(len(self.n_words)), np.diff(lines.bounds))[has_word]
        hashes = lines.hashes[has_word]
        order = np.lexsort((hashes, row))
        again = (np.diff(row[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
        return np.bincount(row[order][1:][again], minlength=len(self.n_words))

    def repeated_words(self) -> np.ndarray:
        """Words inside word windows that occur more than once in the same text."""
        out = np.zeros(len(self.n_words), dtype=np.int64)
        for r in np.flatnonzero(self.n_words > REPEAT_WINDOW):
            windows = ngram_hashes(self.words.hashes[self.words.bounds[r] : self.words.bounds[r + 1]], REPEAT_WINDOW)
            order = np.argsort(windows, kind="stable")
            same = windows[order][1:] == windows[order][:-1]
            if not same.any():
                continue
            covered = np.zeros(self.n_words[r] + 1, dtype=np.int64)
            found = np.zeros(len(windows), dtype=bool)
            found[order[1:][same]] = found[order[:-1][same]] = True
            covered[: len(windows)] += found
            covered[REPEAT_WINDOW:] -= found
            out[r] = np.count_nonzero(np.cumsum(covered))
        return out

    def cells(self) -> np.ndarray:
        return (self.words.hashes & np.uint64(CELLS - 1)).astype(np.int64)


def _row_starts(texts: pa.Array) -> np.ndarray:
    sizes = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    return offsets - offsets[0] if len(sizes) else np.zeros(1, np.int64)


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language the words in each cell, then the characters of each class."""
    totals: dict[str | None, np.ndarray] = {}
    for batch in small_batches(batches):
        measured = Measures(batch.column(1))
        languages = batch.column(0).dictionary_encode()
        names = languages.dictionary.to_pylist()
        code = languages.indices.fill_null(len(names)).to_numpy().astype(np.int64)
        cells = np.repeat(code, measured.n_words) * CELLS + measured.cells()
        places, times = np.unique(cells, return_counts=True)
        for i, name in enumerate(names):  # texts without a language shape no reference
            own = totals.setdefault(name, np.zeros(CELLS + CLASSES, dtype=np.int64))
            a, b = np.searchsorted(places, [i * CELLS, (i + 1) * CELLS])
            own[places[a:b] - i * CELLS] += times[a:b]
            own[CELLS:] += measured.classes[code == i].sum(axis=0)
    for name, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen])],
            names=["lang", "cell", "n"],
        )


class Reference:
    """Shares of one language: its common cells, all other words, and its characters."""

    def __init__(self, cells: dict[int, int], n_words: int):
        common = sorted(c for c, n in cells.items() if c < CELLS)
        self.cells = np.array(common, dtype=np.int64)
        shares = np.array([cells[c] / n_words for c in common])
        self.words = np.append(shares, max(0.0, 1.0 - shares.sum()))
        characters = np.array([cells.get(CELLS + c, 0) for c in range(CLASSES)], dtype=float)
        self.characters = characters / characters.sum()


def references(docs: DataFrame) -> list[Reference]:
    """The references of all languages, counted over every word of ``docs``.

    At most ``1 / LANGUAGE_SHARE`` languages with ``1 / COMMON_SHARE`` cells each."""
    counts = docs.select(F.col("lang").cast("string"), "text").mapInArrow(_count_languages, "lang string, cell int, n long")
    # Written, so that the texts are read once for all that follows.
    counts = materialize(counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")), new_output_dir(docs.sparkSession, "language-counts"))
    is_word = F.col("cell") < CELLS
    whole = Window.partitionBy("lang")
    sized = counts.withColumn("n_words", F.sum(F.when(is_word, F.col("n")).otherwise(0)).over(whole))
    kept = sized.where(~is_word | (F.col("n") >= COMMON_SHARE * F.col("n_words")))
    kept = kept.groupBy("lang", "n_words").agg(F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("cells"))
    total = kept.agg(F.sum("n_words")).first()[0] or 0
    large = kept.where((F.col("n_words") > 0) & (F.col("n_words") >= LANGUAGE_SHARE * total)).orderBy("lang").collect()
    return [Reference(r.cells, r.n_words) for r in large]


def jensen_shannon(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The distance of each row of ``shares`` from ``reference``: 0 equal, 1 disjoint."""
    middle = (shares + reference) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        return np.sum(np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0), axis=1)

    return np.sqrt(np.clip((divergence(shares) + divergence(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))


def _distances(measured: Measures, languages: list[Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distance from the nearest language, by characters and by words."""
    rows = len(measured.n_words)
    by_characters, by_words = np.ones(rows), np.ones(rows)
    if not rows:
        return by_characters, by_words
    row = np.repeat(np.arange(rows), measured.n_words)
    cells = measured.cells()
    characters = measured.classes / np.maximum(measured.classes.sum(axis=1), 1)[:, None]
    for language in languages:
        by_characters = np.minimum(by_characters, jensen_shannon(characters, language.characters))
        place = np.full(CELLS, len(language.cells))
        place[language.cells] = np.arange(len(language.cells))
        width = len(language.words)
        counts = np.bincount(row * width + place[cells], minlength=rows * width).reshape(rows, width)
        by_words = np.minimum(by_words, jensen_shannon(counts / np.maximum(measured.n_words, 1)[:, None], language.words))
    return by_characters, by_words


RULES_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "character_distance double, word_distance double, base_failed boolean, kept boolean"
)


def _judge(languages: list[Reference]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(1)
            m = Measures(texts)
            repeated = m.repeated_words()
            failed = (m.n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * m.n_words)
            by_characters, by_words = _distances(m, languages)
            far = (m.classes.sum(axis=1) >= CHARACTERS_TO_COMPARE) & (by_characters > MOST_CHARACTER_DISTANCE)
            far |= (m.n_words >= WORDS_TO_COMPARE) & (by_words > MOST_WORD_DISTANCE)
            kept = ~failed & ~(far if languages else np.zeros(len(far), dtype=bool))
            columns = [m.n_words, m.word_chars, m.n_symbols, m.repeated_lines(texts), repeated, by_characters, by_words, failed, kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=[c.split()[0] for c in RULES_SCHEMA.split(", ")]
            )

    return judge


def judged_documents(docs: DataFrame) -> DataFrame:
    """Every document with its counts, its distances from the nearest language and
    whether it is kept.

    The stated language of a document only shapes the references; the text is compared
    with all of them, so a wrong or missing one does no harm. NULL and empty texts have
    no words and fail; repeated rows are judged alike. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_judge(references(docs)), RULES_SCHEMA)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules applied to all stored documents."""
    return judged_documents(read_table(spark, data_dir, "documents"))
