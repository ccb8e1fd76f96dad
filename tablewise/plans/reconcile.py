"""Explaining what a comparison of two posting snapshots leaves unmatched."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import diff, digests
from tablewise.operators.closest_pairs import closest_pairs
from tablewise.operators.subset_sums import split_amounts
from tablewise.plans.compare import AMOUNT_TYPE, RECON_COLUMNS, RECON_KEYS, RECON_VALUES
from tablewise.session import materialize, new_output_dir, read_table

# Unmatched amounts of one account and day up to which splits are looked for. Beyond
# it nearly every amount is the sum of some four others, and a split proves nothing.
MOST_AMOUNTS = 300


def unmatched_postings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Postings with more copies on one side: the columns, ``side`` and ``copies``."""
    surplus = F.col(diff.LEFT_COUNT) - F.col(diff.RIGHT_COUNT)
    return diff.table_diff(left, right, RECON_COLUMNS).select(
        *RECON_COLUMNS, F.when(surplus > 0, "left").otherwise("right").alias("side"), F.abs(surplus).alias("copies")
    )


def split_postings(unmatched: DataFrame, most_amounts: int = MOST_AMOUNTS) -> DataFrame:
    """Unmatched postings that the other snapshot holds as two to four smaller ones of
    the same account, day and sign.

    Returns the posting with ``side``, its unmatched ``copies``, the amounts ``parts``
    and status 'split'. Each posting is explained by itself, by the fewest parts that
    add up to it; two postings may name the same part. An account's day with more than
    ``most_amounts`` distinct unmatched amounts is not searched: it gives one row with
    status 'undecided', its number of unmatched postings and NULL elsewhere. Postings
    without a readable amount take no part.
    """
    cents = (F.col("value1").try_cast(AMOUNT_TYPE) * 100).try_cast("bigint")
    postings = unmatched.withColumn("cents", cents)
    amounts = (
        postings.where("cents <> 0").groupBy(*RECON_KEYS, "side", "cents").agg(F.sum("copies").alias("copies"))
    )
    sizes = amounts.groupBy(*[F.col(k).alias(f"_{k}") for k in RECON_KEYS]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("copies").alias("_copies")
    )
    large = sizes.where(F.col("_n") > most_amounts)
    same_group = F.col("key1").eqNullSafe(F.col("_key1")) & F.col("key2").eqNullSafe(F.col("_key2"))
    # No sum has more than four parts, so further copies of an amount add nothing.
    repeated = F.array_repeat("cents", F.least("copies", F.lit(4)).cast("int"))
    groups = (
        amounts.join(large, same_group, "left_anti")
        .groupBy(*RECON_KEYS)
        .agg(
            *[F.flatten(F.collect_list(F.when(F.col("side") == s, repeated))).alias(s) for s in ("left", "right")]
        )
        .where((F.size("left") > 0) & (F.size("right") > 0) & (F.size("left") + F.size("right") > 2))
    )

    @F.pandas_udf("array<struct<side: string, cents: bigint, parts: array<bigint>>>")
    def splits(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"side": "left", "cents": a, "parts": p} for a, p in split_amounts(list(one), list(other))]
                + [{"side": "right", "cents": a, "parts": p} for a, p in split_amounts(list(other), list(one))]
                for one, other in zip(left, right)
            ]
        )

    found = groups.select(*[F.col(k).alias(f"_{k}") for k in RECON_KEYS], F.inline(splits("left", "right")))
    found = found.withColumnsRenamed({"side": "_side", "cents": "_cents"})
    explained = postings.join(found, same_group & (F.col("side") == F.col("_side")) & (F.col("cents") == F.col("_cents")))
    part_type = f"array<{AMOUNT_TYPE}>"
    undecided = large.select(
        F.col("_key1").alias("key1"),
        F.col("_key2").alias("key2"),
        *[F.lit(None).cast("string").alias(c) for c in (*RECON_VALUES, "side")],
        F.col("_copies").alias("copies"),
        F.lit(None).cast(part_type).alias("parts"),
        F.lit("undecided").alias("status"),
    )
    return explained.select(
        *RECON_COLUMNS,
        "side",
        "copies",
        F.transform("parts", lambda p: (p.cast(AMOUNT_TYPE) / 100).cast(AMOUNT_TYPE)).alias("parts"),
        F.lit("split").alias("status"),
    ).unionByName(undecided)


def run_recon_split_postings(spark: SparkSession, left: DataFrame, right: DataFrame, output_dir: str) -> DataFrame:
    """Write the unmatched postings under ``output_dir`` and return those split up."""
    return split_postings(materialize(unmatched_postings(left, right), f"{output_dir}/unmatched"))


def recon_split_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings that the other snapshot holds as several smaller ones."""
    left, right = (read_table(spark, data_dir, f"recon_{side}") for side in ("left", "right"))
    return run_recon_split_postings(spark, left, right, new_output_dir(spark, "recon-split-postings"))


def recon_digest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting rows whose number of copies differs, found by comparing digests of the
    stored snapshots first and reading differing parts only."""
    out = new_output_dir(spark, "recon-digest-diff")
    for side in ("left", "right"):
        digests.store_snapshot(read_table(spark, data_dir, f"recon_{side}"), RECON_COLUMNS, "key2", f"{out}/{side}")
    return digests.snapshot_diff(spark, f"{out}/left", f"{out}/right", RECON_COLUMNS)


def recon_closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched postings of one account and day paired by the closest memo, then the
    closest amount; ``distance`` is the number of edits between the memos in lower case."""
    out = new_output_dir(spark, "recon-closest-pairs")
    left, right = (read_table(spark, data_dir, f"recon_{side}") for side in ("left", "right"))
    unmatched = materialize(unmatched_postings(left, right), f"{out}/unmatched")
    unmatched = unmatched.select("*", F.col("value1").try_cast(AMOUNT_TYPE).alias("amount"), F.lower("value2").alias("memo"))
    sides = [unmatched.where(F.col("side") == side).drop("side") for side in ("left", "right")]
    pairs = closest_pairs(*sides, RECON_KEYS, "memo", "amount")
    return pairs.select(
        *RECON_KEYS,
        *[F.col(f"{side}.{v}").alias(f"{side}_{v}") for side in ("left", "right") for v in RECON_VALUES],
        "distance",
        "copies",
    )
