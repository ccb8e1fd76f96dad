"""Exact top-k inner-product search over norm buckets.

Vectors are sorted by length into blocks. A first pass over the block of
longest vectors gives every query a score to beat. For any other block that
score, divided by the query's length and the block's greatest length, is a
local cosine threshold: above 1 the block is skipped, near 1 the query's
largest coordinates bound where matches can lie, and below that only vectors
too short to reach the score are left out. Products of what remains decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.session import materialize, new_output_dir

BLOCK = 4096
QUERY_BLOCK = 512
STRIPES = 64
# From this local cosine threshold on, coordinates prune better than length.
COORDINATE_COSINE = 0.9
FOCUS = 3
SLACK = 1e-9
BLOCK_TYPE = "block long, dim int, longest double, ids binary, rows binary, vectors binary"
HIT_TYPE = "query_row long, query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for a vector without NULL, NaN or infinite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~odd, F.lit(False))


def _blocks(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            cuts = np.flatnonzero(np.append(True, dims[1:] != dims[:-1])) if len(dims) else []
            for low, high in zip(cuts, [*cuts[1:], len(dims)]):
                for at in range(low, high, size):
                    part = batch.slice(at, min(size, high - at))
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "block": part.column("row")[0].as_py(),
                                "dim": int(dims[at]),
                                "longest": float(part.column("norm")[0].as_py()),
                                "ids": np.array(part.column("vec_id").to_pylist(), dtype=np.int64).tobytes(),
                                "rows": part.column("row").to_numpy().tobytes(),
                                "vectors": part.column("vector").flatten().to_numpy().tobytes(),
                            }
                        ],
                        pa.schema([("block", pa.int64()), ("dim", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()), ("rows", pa.binary()), ("vectors", pa.binary())]),
                    )

    return pack


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _matches(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best k of one block for each query of one query block, if they can count."""
    for batch in batches:
        for pair in batch.to_pylist():
            dim = pair["dim"]
            queries, vectors = (np.frombuffer(pair[c], np.float64).reshape(-1, dim) for c in ("q_vectors", "vectors"))
            q_ids, q_rows, ids, rows = (np.frombuffer(pair[c], np.int64) for c in ("q_ids", "q_rows", "ids", "rows"))
            beat = np.frombuffer(pair["beat"], np.float64) if pair["beat"] else np.full(len(queries), -np.inf)
            q_norms, norms = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
            reach = q_norms * norms[0]
            cosine = np.where(reach > 0, beat / np.where(reach > 0, reach, 1), np.where(beat > 0, np.inf, -np.inf))
            out: list[tuple] = []

            def keep(q: int, inside: np.ndarray, scores: np.ndarray) -> None:
                good = (scores >= beat[q]) & (rows[inside] != q_rows[q])
                inside, scores = inside[good], scores[good]
                best = _best(scores, ids[inside], k)
                out.append((np.full(len(best), q_rows[q]), np.full(len(best), q_ids[q]), ids[inside][best], scores[best]))

            by_coordinate = (cosine >= COORDINATE_COSINE) & (cosine <= 1 + SLACK)
            if by_coordinate.any():
                units = vectors / np.where(norms > 0, norms, 1)[:, None]
            for q in np.flatnonzero(by_coordinate):
                unit, widest = queries[q] / q_norms[q], np.arccos(min(cosine[q], 1.0))
                inside = np.ones(len(vectors), dtype=bool)
                for f in np.argsort(-np.abs(unit))[:FOCUS]:
                    # A match is within the angle ``widest`` of the query, hence
                    # also within it of the query's angle to this axis.
                    angle = np.arccos(np.clip(unit[f], -1, 1))
                    inside &= units[:, f] <= np.cos(max(angle - widest, 0)) + 1e-6
                    inside &= units[:, f] >= np.cos(min(angle + widest, np.pi)) - 1e-6
                inside = np.flatnonzero(inside)
                keep(q, inside, vectors[inside] @ queries[q])
            by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
            if len(by_length):
                with np.errstate(divide="ignore", invalid="ignore"):
                    shortest = np.nanmin(np.where(beat[by_length] > 0, beat[by_length] / q_norms[by_length], 0))
                prefix = int(np.searchsorted(-norms, -shortest * (1 - SLACK), side="right"))
                products = queries[by_length] @ vectors[:prefix].T
                for q, scores in zip(by_length, products):
                    keep(q, np.arange(prefix), scores)
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_row", "query_id", "vec_id", "score"])


def _top(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``vectors`` has vec_id and vector (array<double>); rows for which
    ``is_query`` holds are queries. Returns query_id, rank from 1, vec_id and
    score, ties to the smaller vec_id, fewer than ``k`` where there are fewer
    candidates. Vectors that are NULL, empty or hold a NULL or non-finite
    component take no part, nor do rows without a vec_id; only vectors of equal
    dimension are compared. A repeated row is a candidate (and a query) of its
    own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col("vector").cast("array<double>")
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(vector)).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.size(vector).alias("dim"),
        F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x)).alias("norm"),
        vector.alias("vector"),
    )
    rows = materialize(rows, new_output_dir(spark, "vectors"))

    def blocks(source: DataFrame, size: int) -> DataFrame:
        ordered = source.repartitionByRange("dim", F.desc("norm"), "row").sortWithinPartitions("dim", F.desc("norm"), "row")
        return materialize(ordered.mapInArrow(_blocks(size), BLOCK_TYPE), new_output_dir(spark, "vector-blocks"))

    candidates = blocks(rows, BLOCK)
    queries = blocks(rows.where("is_query"), QUERY_BLOCK).select(
        "dim",
        F.col("block").alias("q_block"),
        F.col("longest").alias("q_longest"),
        *(F.col(c).alias(f"q_{c}") for c in ("ids", "rows", "vectors")),
    )
    scan = lambda batches: _matches(batches, k)

    # One block per dimension, of its longest vectors, sets the scores to beat.
    longest = candidates.groupBy("dim").agg(F.max(F.struct("longest", "block")).alias("first"))
    longest = longest.select("dim", F.col("first.block").alias("block"))
    seeds = queries.join(candidates.join(longest, ["dim", "block"]), "dim").withColumn("beat", F.lit(None).cast("binary"))
    seeds = materialize(seeds.mapInArrow(scan, HIT_TYPE), new_output_dir(spark, "vector-hits"))
    least = _top(seeds, k).groupBy("query_row").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    least = least.where(F.col("n") == k).select("query_row", "least")

    others = candidates.join(longest, ["dim", "block"], "left_anti").withColumn("stripe", F.pmod(F.xxhash64("block"), F.lit(STRIPES)).cast("int"))
    asked = _with_scores(queries, least).withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1))))
    reachable = F.col("floor").isNull() | (F.col("longest") * F.col("q_longest") * (1 + SLACK) >= F.col("floor"))
    rest = others.join(asked, ["dim", "stripe"]).where(reachable)
    hits = seeds.unionByName(rest.drop("stripe", "q_block", "floor").mapInArrow(scan, HIT_TYPE))
    return _top(hits, k).select("query_id", "rank", "vec_id", "score")


def _with_scores(queries: DataFrame, least: DataFrame) -> DataFrame:
    """Attach to each query block its queries' scores to beat and the lowest of them."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("q_block").to_pylist(), batch.column("q_rows").to_pylist()):
                row = np.frombuffer(rows, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), block)), pa.array(np.arange(len(row))), pa.array(row)], ["q_block", "at", "query_row"]
                )

    scores = queries.select("q_block", "q_rows").mapInArrow(unpack, "q_block long, at long, query_row long")
    scores = scores.join(least, "query_row", "left").groupBy("q_block").agg(
        # At most QUERY_BLOCK rows each.
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("least", F.lit(float("-inf"))).alias("least")))).alias("scores")
    )

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.array([x["least"] for x in s]) for s in batch.column("scores").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("q_block"), pa.array([v.tobytes() for v in values], pa.binary()), pa.array([float(v.min()) for v in values])],
                ["q_block", "beat", "floor"],
            )

    return queries.join(scores.mapInArrow(join_up, "q_block long, beat binary, floor double"), "q_block")
