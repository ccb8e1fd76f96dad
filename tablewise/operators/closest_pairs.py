"""One-to-one pairing of rows whose texts are closest.

Pairs are made closest first within each key, so that no two rows end up apart that
both would rather have had each other. A key with few rows is settled in one task. The
rows of a larger key are compared block by block, spread over tasks: each round pairs
the rows that are closest to one another, until what is left of the key fits in a task.
A row's edit distances to a whole block are computed together.
"""

from __future__ import annotations

import functools
from decimal import Context, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablewise.session import shared_root

BLOCK_ROWS = 1024
LONG = Context(prec=80)


def _same(keys: list[str], other: str) -> Column:
    return functools.reduce(Column.__and__, [F.col(f"`{k}`").eqNullSafe(F.col(f"`{other}{k}`")) for k in keys])


def _renamed(keys: list[str], prefix: str) -> list[Column]:
    return [F.col(f"`{k}`").alias(f"{prefix}{k}") for k in keys]


def edit_distances(texts: list[str], others: list[str]) -> np.ndarray:
    """The edit distance of every text to every other one, by Myers' bit vectors.

    A bit stands for a character of ``others`` and says whether the usual table's cell
    there is one more (``more``) or one less (``less``) than the cell above it. All
    ``others`` lie in one long integer, each followed by an unused bit that takes up
    carries, so a character of a text is compared with all of them at once.
    """
    starts = np.cumsum([0, *(len(t) + 1 for t in others)])
    places: dict[str, bytearray] = {}
    for start, other in zip(starts.tolist(), others):
        for i, c in enumerate(other, start):
            places.setdefault(c, bytearray(starts[-1] // 8 + 1))[i // 8] |= 1 << i % 8
    equal = {c: int.from_bytes(bits, "little") for c, bits in places.items()}
    used = functools.reduce(int.__or__, equal.values(), 0)
    firsts = used & ~(used << 1)

    def bits_of_each(bits: int) -> np.ndarray:
        flags = np.unpackbits(np.frombuffer(bits.to_bytes(starts[-1] // 8 + 1, "little"), dtype=np.uint8), bitorder="little")
        return np.add.reduceat(flags, starts[:-1], dtype=np.int64)

    found = np.zeros((len(texts), len(others)), dtype=np.int64)
    for n, t in enumerate(texts):
        more, less = used, 0
        for c in t:
            same = equal.get(c, 0)
            across = (((same & more) + more) ^ more) | same
            rise = ((less | (used & ~(across | more))) << 1 | firsts) & used
            fall = ((more & across) << 1) & used
            same |= less
            more, less = fall | (used & ~(same | rise)), rise & same
        found[n] = len(t) + bits_of_each(more) - bits_of_each(less)
    return found


def _exact(numbers) -> np.ndarray:
    """Numbers whose differences are exact: decimals of one scale count in their last digit."""
    values = [int(v.scaleb(-v.as_tuple().exponent, LONG)) if isinstance(v, Decimal) else v for v in numbers]
    return np.array(values, dtype=object if any(abs(v) >= 2**62 for v in values) else None)


def _costs(texts, numbers, others, other_numbers) -> tuple[np.ndarray, np.ndarray]:
    gap = np.abs(_exact(numbers)[:, None] - _exact(other_numbers))
    if gap.dtype == object:
        gap = np.unique(gap, return_inverse=True)[1].reshape(gap.shape)
    return edit_distances(list(texts), list(others)), gap


def _places(chosen: np.ndarray) -> list[dict]:
    return [{"i": i, "j": j} for i, j in zip(*(axis.tolist() for axis in np.nonzero(chosen)))]


PLACES = ArrayType(StructType().add("i", "integer").add("j", "integer"))


@F.pandas_udf(PLACES)
def _nearest(texts: pd.Series, numbers: pd.Series, others: pd.Series, other_numbers: pd.Series) -> pd.Series:
    """The pairs of two blocks that are closest for one of their two rows."""

    def of(*block) -> list[dict]:
        distance, gap = _costs(*block)
        chosen = np.zeros(distance.shape, dtype=bool)
        for axis in (0, 1):
            closest = distance == distance.min(axis=axis, keepdims=True)
            least = np.where(closest, gap, gap.max()).min(axis=axis, keepdims=True)
            chosen |= closest & (gap == least)
        return _places(chosen)

    return pd.Series([of(*block) for block in zip(texts, numbers, others, other_numbers)])


@F.pandas_udf(PLACES)
def _tied(texts: pd.Series, numbers: pd.Series, others: pd.Series, other_numbers: pd.Series) -> pd.Series:
    """The pairs as close as another pair of one of their two rows."""

    def of(*block) -> list[dict]:
        distance, gap = _costs(*block)
        if distance.size == 1:
            return []
        tied = np.zeros(distance.shape, dtype=bool)
        for turn in (lambda m: m, np.transpose):
            d, g, out = turn(distance), turn(gap), turn(tied)
            order = np.lexsort((g, d), axis=1)
            d, g = np.take_along_axis(d, order, 1), np.take_along_axis(g, order, 1)
            same = np.pad((d[:, 1:] == d[:, :-1]) & (g[:, 1:] == g[:, :-1]), ((0, 0), (1, 1)))
            back = np.argsort(order, axis=1)
            out |= np.take_along_axis(same[:, 1:] | same[:, :-1], back, 1)
        return _places(tied)

    return pd.Series([of(*block) for block in zip(texts, numbers, others, other_numbers)])


@F.pandas_udf(ArrayType(StructType().add("i", "integer").add("j", "integer").add("distance", "integer").add("copies", "long")))
def _settled(
    texts: pd.Series, numbers: pd.Series, others: pd.Series, other_numbers: pd.Series, copies: pd.Series, other_copies: pd.Series, ties: pd.Series
) -> pd.Series:
    """All pairs of one key, closest first, each with the copies it takes."""

    def of(block, mine, theirs, tied) -> list[dict]:
        distance, gap = _costs(*block)
        tie = np.zeros(distance.shape, dtype=np.int64)
        for t in tied:
            tie[t["i"], t["j"]] = t["tie"]
        mine, theirs, pairs = mine.tolist(), theirs.tolist(), []
        left = min(sum(mine), sum(theirs))
        for place in np.lexsort((tie.ravel(), gap.ravel(), distance.ravel())).tolist():
            i, j = divmod(place, len(theirs))
            n = min(mine[i], theirs[j])
            if n:
                pairs.append({"i": i, "j": j, "distance": int(distance[i, j]), "copies": n})
                mine[i], theirs[j], left = mine[i] - n, theirs[j] - n, left - n
                if not left:
                    break
        return pairs

    blocks = zip(texts, numbers, others, other_numbers)
    return pd.Series([of(*rest) for rest in zip(blocks, copies, other_copies, ties)])


def closest_pairs(left: DataFrame, right: DataFrame, keys: list[str], text: str, number: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pair the rows of two tables that share ``keys`` by the edit distance of ``text``,
    then by the difference of ``number``.

    Both tables hold distinct rows with their ``copies``; a pair takes as many copies as
    both still have. NULL keys equal each other, a NULL text counts as empty and a NULL
    number as 0. Returns the keys, the other columns as ``left`` and ``right``,
    ``distance`` and ``copies``; rows without a partner are missing.
    """
    shared_root(left.sparkSession)
    own = [F.col(f"`{k}`") for k in keys]
    values = [c for c in left.columns if c not in keys and c != "copies"]

    def rank(a: Column, b: Column) -> Column:
        x, y = a["row"], b["row"]
        gap = F.abs(F.coalesce(x[number], F.lit(0)) - F.coalesce(y[number], F.lit(0)))
        distance = F.levenshtein(F.coalesce(x[text], F.lit("")), F.coalesce(y[text], F.lit("")))
        return F.struct(distance.alias("distance"), gap.alias("gap"), tie(a, b).alias("tie"), x.alias("left"), y.alias("right"))

    def tie(a: Column, b: Column) -> Column:
        # Equal distances are settled by a hash of the pair: the same on any layout, and
        # unlike an order by value it lets many pairs of a key settle in one round.
        return F.xxhash64(a["row"], b["row"])

    sides = [
        part(members)
        for members in ("lefts", "rights")
        for part in (
            lambda rows: F.transform(rows, lambda m: F.coalesce(m["row"][text], F.lit(""))),
            lambda rows: F.transform(rows, lambda m: F.coalesce(m["row"][number], F.lit(0).cast(left.schema[number].dataType))),
        )
    ]

    def tagged(side: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[F.col(f"`{c}`") for c in values]).alias("row")
        return side.select(*own, F.lit(name).alias("side"), row, F.col("copies").cast("bigint"))

    partitions = 4 * left.sparkSession.sparkContext.defaultParallelism
    rows = tagged(left, "left").unionByName(tagged(right, "right"))
    found = None
    while True:
        sizes = rows.groupBy(*_renamed(keys, "_n_")).agg(
            F.count_if(F.col("side") == "left").alias("_lefts"), F.count_if(F.col("side") == "right").alias("_rights")
        )
        sizes = sizes.where("_lefts > 0 and _rights > 0")
        small = F.greatest("_lefts", "_rights") <= block_rows
        own_rows = F.when(F.col("side") == "left", F.col("_lefts")).otherwise(F.col("_rights"))
        blocks = F.when(small, 1).otherwise(F.ceil(own_rows / block_rows))
        in_blocks = (
            rows.join(sizes, _same(keys, "_n_"))
            .groupBy(*own, small.alias("small"), "side", F.pmod(F.xxhash64("row"), blocks).alias("block"))
            .agg(F.collect_list(F.struct("row", "copies")).alias("members"))
            .checkpoint()
        )

        def side_blocks(name: str, is_small: bool) -> DataFrame:
            chosen = in_blocks.where((F.col("side") == name) & (F.col("small") == is_small))
            return chosen.select(*(own if name == "left" else _renamed(keys, "_r_")), F.col("members").alias(f"{name}s"))

        def pairs_of_blocks(is_small: bool) -> DataFrame:
            # Few bytes make much work here, so a stated number of partitions shares it out.
            return side_blocks("left", is_small).join(side_blocks("right", is_small), _same(keys, "_r_")).repartition(partitions)

        ties = F.transform(
            _tied(*sides), lambda p: F.struct(p["i"].alias("i"), p["j"].alias("j"), tie(F.get("lefts", p["i"]), F.get("rights", p["j"])).alias("tie"))
        )
        copies = [F.transform(members, lambda m: m["copies"]) for members in ("lefts", "rights")]
        made = F.transform(
            _settled(*sides, *copies, ties),
            lambda p: F.struct(
                F.get("lefts", p["i"])["row"].alias("left"), F.get("rights", p["j"])["row"].alias("right"), p["distance"].alias("distance"), p["copies"].alias("copies")
            ),
        )
        settled = pairs_of_blocks(True).select(*own, F.inline(made))
        found = settled if found is None else found.unionByName(settled)
        if in_blocks.where(~F.col("small")).isEmpty():
            return found

        compared = pairs_of_blocks(False)
        ranks = F.transform(_nearest(*sides), lambda p: F.struct(rank(F.get("lefts", p["i"]), F.get("rights", p["j"])).alias("best")))
        ranked = compared.select(*own, F.inline(ranks)).checkpoint()
        best = functools.reduce(
            DataFrame.unionByName,
            [ranked.groupBy(*own, F.col(f"best.{n}").alias("row")).agg(F.min("best").alias("best")).select(*own, "best") for n in ("left", "right")],
        )
        # A pair that is the best one for both sides is there twice.
        mutual = best.groupBy(*own, "best").count().where("count = 2").select(*own, "best.left", "best.right", "best.distance")
        large = in_blocks.where(~F.col("small")).select(*own, "side", F.inline("members"))
        for name in ("left", "right"):
            held = large.where(F.col("side") == name).select(*_renamed(keys, f"_{name}_"), F.col("row").alias(f"_{name}"), F.col("copies").alias(f"_{name}_copies"))
            mutual = mutual.join(held, _same(keys, f"_{name}_") & F.col(name).eqNullSafe(F.col(f"_{name}")))
        pairs = mutual.select(*own, "left", "right", "distance", F.least("_left_copies", "_right_copies").alias("copies")).checkpoint()
        found = found.unionByName(pairs)
        used = [pairs.select(*own, F.lit(n).alias("side"), F.col(n).alias("row"), (-F.col("copies")).alias("copies")) for n in ("left", "right")]
        rows = (
            large.unionByName(used[0]).unionByName(used[1])
            .groupBy(*own, "side", "row")
            .agg(F.sum("copies").alias("copies"))
            .where("copies > 0")
        )
