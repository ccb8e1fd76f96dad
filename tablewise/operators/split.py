"""Reproducible splits that do not depend on partitioning.

``DataFrame.randomSplit`` and ``sampleBy`` draw per-partition random
numbers, so the same seed can give different sides when the input is read
with a different layout. Here each row's side comes from a salted MD5 of its
own content: the same seed gives the same assignment on any cluster, no row
is lost or duplicated, and equal rows share a side. The bucket expression is
plain SQL, so other engines can reproduce it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
NULL_MARK = "\\N"


def row_bucket(seed: int | str, columns: list[str]) -> Column:
    """A bucket in [0, 10000) from the salted MD5 of the row's values."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_MARK)) for c in columns]
    digest = F.md5(F.concat_ws("\u0001", *parts))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(BUCKETS))


def random_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42, side: str = "side") -> DataFrame:
    """Each row goes to 'train' with probability ``train_fraction``, else 'test'."""
    bucket = row_bucket(seed, df.columns)
    return df.withColumn(side, F.when(bucket < F.lit(int(round(train_fraction * BUCKETS))), "train").otherwise("test"))


def stratified_split(
    df: DataFrame, column: str, fractions: dict[str, float], seed: int = 100, side: str = "side"
) -> DataFrame:
    """Each row goes to 'train' with its stratum's fraction (0 for strata not
    listed, NULL included); every other row goes to 'test'."""
    bucket = row_bucket(seed, df.columns)
    threshold = F.lit(0)
    for value, fraction in fractions.items():
        threshold = F.when(F.col(f"`{column}`") == F.lit(value), F.lit(int(round(fraction * BUCKETS)))).otherwise(
            threshold
        )
    return df.withColumn(side, F.when(bucket < threshold, "train").otherwise("test"))


def duckdb_bucket_sql(seed: int | str, columns: list[str]) -> str:
    """The same bucket as ``row_bucket`` in DuckDB SQL (for reference queries)."""
    parts = [f"'{seed}'"] + [f"coalesce(CAST(\"{c}\" AS VARCHAR), '\\N')" for c in columns]
    digest = f"md5(concat_ws(chr(1), {', '.join(parts)}))"
    return f"(CAST(('0x' || substr({digest}, 1, 8)) AS BIGINT) % {BUCKETS})"
