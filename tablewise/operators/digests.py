"""Snapshots stored with digests, so that two of them are compared by reading only
what differs.

A snapshot is laid out in branches (folders) and leaves (ranges within their files).
The digest of a leaf is a sum over its rows and so depends on neither their order nor
the layout of the input; digests of branches and of the whole table are sums of those
below. Comparing two snapshots reads the small digest tables from the top down, then
the rows of differing leaves alone.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import diff

BRANCHES = 64
LEAVES = 64
BRANCH, LEAF = "_branch", "_leaf"
DIGEST = ["n_rows", "sum_a", "sum_b"]


def _row_hash(columns: list[str], salt: int) -> Column:
    """A hash of the whole row that tells NULL from every value."""
    values = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(F.lit(salt), *values, *[v.isNull() for v in values])


def store_snapshot(df: DataFrame, columns: list[str], branch_by: str, path: str) -> None:
    """Write ``columns`` of ``df`` to ``<path>/rows`` and its digests to ``<path>/digests``.

    Rows are put in branches by ``branch_by``, best a column whose values change
    together, such as a date. Leaves go by the hash of the whole row, so a branch
    that holds most of the table is still spread evenly over tasks.
    """
    placed = df.select(
        *[F.col(f"`{c}`") for c in columns],
        F.pmod(F.xxhash64(F.col(f"`{branch_by}`")), F.lit(BRANCHES)).cast("int").alias(BRANCH),
        F.pmod(_row_hash(columns, 0), F.lit(LEAVES)).cast("int").alias(LEAF),
    )
    placed.repartition(BRANCH, LEAF).sortWithinPartitions(BRANCH, LEAF).write.partitionBy(BRANCH).parquet(f"{path}/rows")
    stored = df.sparkSession.read.parquet(f"{path}/rows")
    sums = [F.sum(_row_hash(columns, salt).cast("decimal(20,0)")).alias(name) for salt, name in ((1, "sum_a"), (2, "sum_b"))]
    stored.groupBy(BRANCH, LEAF).agg(F.count(F.lit(1)).alias("n_rows"), *sums).coalesce(1).write.parquet(f"{path}/digests")


def _differing(left: DataFrame, right: DataFrame, level: list[str]) -> DataFrame:
    """Nodes of one level whose digests differ, or that only one side has."""
    sides = left.withColumn("_sign", F.lit(1)).unionByName(right.withColumn("_sign", F.lit(-1)))
    signed = [F.sum(F.col(c) * F.col("_sign")).alias(c) for c in DIGEST]
    unequal = functools.reduce(Column.__or__, [F.col(c) != 0 for c in DIGEST])
    return sides.groupBy(*level).agg(*signed).where(unequal).select(*level)


def snapshot_diff(spark: SparkSession, left_path: str, right_path: str, columns: list[str]) -> DataFrame:
    """Every row whose number of copies differs between two stored snapshots.

    At most ``BRANCHES * LEAVES`` digests are compared, whatever the size of the tables.
    """
    left, right = (spark.read.parquet(f"{p}/digests") for p in (left_path, right_path))
    branches = [r[0] for r in _differing(left, right, [BRANCH]).collect()]
    inside = F.col(BRANCH).isin(branches)
    leaves = {r[0] for r in _differing(left.where(inside), right.where(inside), [BRANCH, LEAF]).select(LEAF).distinct().collect()}
    to_read = inside & F.col(LEAF).isin(sorted(leaves))
    sides = [spark.read.parquet(f"{p}/rows").where(to_read).select(*[F.col(f"`{c}`") for c in columns]) for p in (left_path, right_path)]
    return diff.table_diff(*sides, columns)
