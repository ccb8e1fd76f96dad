"""Duplicate-aware table comparison.

Two tables are compared as multisets of whole rows: NULL equals NULL in every
column and strings compare exactly. The core is one aggregation over both
sides tagged and stacked, so each side is scanned once, repeats collapse
map-side before the shuffle, and the shuffle is keyed by the whole row (a
dominant account or date spreads over its many distinct rows).

The keyed side-by-side report pairs the unmatched copies of each key in value
order. Pair numbers come from a skew-safe prefix sum (range partitioning plus
per-partition offsets) instead of one window per key, and the copies of a row
are generated in bounded chunks, so neither a hot key nor a row repeated
millions of times lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import shared_root

LEFT_COUNT = "left_count"
RIGHT_COUNT = "right_count"
# Copies generated per task when a row's unmatched copies are expanded.
COPY_CHUNK = 100_000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def require_same_schema(left: DataFrame, right: DataFrame) -> None:
    """Fail unless both tables have the same column names and types, in order."""
    lt = [(f.name, f.dataType.simpleString()) for f in left.schema.fields]
    rt = [(f.name, f.dataType.simpleString()) for f in right.schema.fields]
    if lt != rt:
        raise ValueError(f"schemas differ: left {lt} vs right {rt}")


def multiset_counts(
    left: DataFrame,
    right: DataFrame,
    columns: list[str] | None = None,
    left_weight: str | None = None,
    right_weight: str | None = None,
) -> DataFrame:
    """One row per distinct row of either side with its copies on each side.

    A side given with a weight column holds pre-counted rows (a row standing
    for ``weight`` copies), as partial counts of a stream do.
    """
    columns = columns or left.columns

    def weight(name: str | None) -> Column:
        return F.col(name).cast("bigint") if name else F.lit(1).cast("bigint")

    zero = F.lit(0).cast("bigint")
    tagged = left.select(*[_q(c) for c in columns], weight(left_weight).alias("_l"), zero.alias("_r")).unionByName(
        right.select(*[_q(c) for c in columns], zero.alias("_l"), weight(right_weight).alias("_r"))
    )
    return tagged.groupBy(*[_q(c) for c in columns]).agg(
        F.sum("_l").cast("bigint").alias(LEFT_COUNT), F.sum("_r").cast("bigint").alias(RIGHT_COUNT)
    )


def table_diff(left: DataFrame, right: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct row whose number of copies differs, with both counts."""
    return multiset_counts(left, right, columns).where(F.col(LEFT_COUNT) != F.col(RIGHT_COUNT))


def one_sided(diff: DataFrame, side: str = "left") -> DataFrame:
    """Rows of a diff present on one side, with that side's ``count``
    (so a row with counts 2 and 1 appears on both sides)."""
    count_col = LEFT_COUNT if side == "left" else RIGHT_COUNT
    value_cols = [c for c in diff.columns if c not in (LEFT_COUNT, RIGHT_COUNT)]
    return diff.where(F.col(count_col) > 0).select(*[_q(c) for c in value_cols], F.col(count_col).alias("count"))


def except_distinct(left: DataFrame, right: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows of ``left`` that never occur in ``right``."""
    counts = multiset_counts(left, right, columns)
    value_cols = [c for c in counts.columns if c not in (LEFT_COUNT, RIGHT_COUNT)]
    return counts.where((F.col(LEFT_COUNT) > 0) & (F.col(RIGHT_COUNT) == 0)).select(*[_q(c) for c in value_cols])


def diff_status(left_count: Column, right_count: Column) -> Column:
    return (
        F.when(right_count == 0, "left_only").when(left_count == 0, "right_only").otherwise("count_differs")
    )


def _null_safe_join(a: DataFrame, b: DataFrame, pairs: list[tuple[str, str]], how: str) -> DataFrame:
    """Join on ``a[x] <=> b[y]`` for each (x, y); the two sides must not share
    column names."""
    cond = None
    for x, y in pairs:
        c = _q(x).eqNullSafe(_q(y))
        cond = c if cond is None else cond & c
    return a.join(b, cond, how)


def ranked_copies(rows: DataFrame, keys: list[str], order: list[str], copies: str) -> DataFrame:
    """Position of each row's copies within its key, in ``order``.

    ``rows`` holds distinct rows with a count of ``copies`` (> 0). Returns the
    rows with ``start``: the position of their first copy (1-based) when all
    copies of the key are laid out in ascending ``order`` (NULLs first).

    Skew-safe prefix sum: rows are range-partitioned on (keys, order), a
    window numbers them within each (partition, key) slice, and a key's
    slices are offset by the totals of its earlier slices. No task holds more
    than one range partition, however many rows one key has.
    """
    spark = rows.sparkSession
    shared_root(spark)  # checkpoints go to the session's shared folder
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*keys, *order]
    sliced = (
        rows.repartitionByRange(n_parts, *[_q(c).asc_nulls_first() for c in sort_cols])
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint()
    )
    in_slice = Window.partitionBy("_slice", *[_q(k) for k in keys]).orderBy(
        *[_q(c).asc_nulls_first() for c in order]
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_local_end", F.sum(copies).over(in_slice))
    totals = sliced.groupBy("_slice", *[_q(k) for k in keys]).agg(F.sum(copies).alias("_slice_total"))
    earlier = Window.partitionBy(*[_q(k) for k in keys]).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        F.col("_slice").alias("_o_slice"),
        *[_q(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)).alias("_offset"),
    )
    pairs = [("_slice", "_o_slice"), *[(k, f"_o_{k}") for k in keys]]
    joined = _null_safe_join(local, offsets, pairs, "inner")
    return joined.select(
        *[_q(c) for c in rows.columns],
        (F.col("_offset") + F.col("_local_end") - _q(copies) + 1).alias("start"),
    )


def expand_copies(rows: DataFrame, copies: str, start: str, position: str) -> DataFrame:
    """One row per copy, numbered ``start`` .. ``start + copies - 1``.

    Copies are cut into chunks of ``COPY_CHUNK`` that are spread over tasks, so
    a row repeated millions of times is generated by many tasks, not one.
    """
    n_parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = F.col(start) + F.col(copies) - 1
    return (
        rows.where(F.col(copies) > 0)
        .withColumn("_from", F.explode(F.sequence(F.col(start), end, F.lit(COPY_CHUNK).cast("bigint"))))
        .repartition(n_parts, "_from", start)
        .withColumn(position, F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + COPY_CHUNK - 1, end))))
        .drop("_from")
    )


def side_by_side(
    left: DataFrame, right: DataFrame, keys: list[str], values: list[str], counts: DataFrame | None = None
) -> DataFrame:
    """Unmatched rows of both sides lined up by key.

    Whole rows present on both sides are matched one for one and dropped.
    Within each key the remaining copies of each side are sorted by
    ``values`` (ascending, NULLs first) and paired by position. One row per
    pair or leftover: keys, ``pair_no``, ``left_<v>``/``right_<v>`` (NULL on
    a missing side) and ``status`` ('changed', 'left_only', 'right_only').
    """
    counts = counts if counts is not None else multiset_counts(left, right, [*keys, *values])
    shared_root(left.sparkSession)
    # Written once (lineage cut) and shared by both sides' numbering.
    unmatched = (
        counts.select(
            *[_q(c) for c in [*keys, *values]],
            F.greatest(F.col(LEFT_COUNT) - F.col(RIGHT_COUNT), F.lit(0)).alias("_l"),
            F.greatest(F.col(RIGHT_COUNT) - F.col(LEFT_COUNT), F.lit(0)).alias("_r"),
        )
        .where((F.col("_l") > 0) | (F.col("_r") > 0))
        .checkpoint()
    )

    def side(copies: str, prefix: str) -> DataFrame:
        rows = unmatched.where(F.col(copies) > 0).select(*[_q(c) for c in [*keys, *values]], F.col(copies))
        ranked = ranked_copies(rows, keys, values, copies)
        expanded = expand_copies(ranked, copies, "start", "pair_no")
        return expanded.select(
            *[_q(k).alias(f"_{prefix}_{k}") for k in keys],
            F.col("pair_no").cast("int").alias(f"_{prefix}_pair_no"),
            *[_q(v).alias(f"{prefix}_{v}") for v in values],
            F.lit(True).alias(f"_{prefix}_present"),
        )

    lpairs = side("_l", "left")
    rpairs = side("_r", "right")
    pairs = [(f"_left_{k}", f"_right_{k}") for k in [*keys, "pair_no"]]
    joined = _null_safe_join(lpairs, rpairs, pairs, "full")
    present_l = F.coalesce(F.col("_left_present"), F.lit(False))
    present_r = F.coalesce(F.col("_right_present"), F.lit(False))
    return joined.select(
        *[F.when(present_l, _q(f"_left_{k}")).otherwise(_q(f"_right_{k}")).alias(k) for k in keys],
        F.coalesce(F.col("_left_pair_no"), F.col("_right_pair_no")).alias("pair_no"),
        *[_q(f"left_{v}") for v in values],
        *[_q(f"right_{v}") for v in values],
        F.when(present_l & present_r, "changed").when(present_l, "left_only").otherwise("right_only").alias("status"),
    )


def per_key_summary(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: all rows and unmatched rows of each side, keys with at least
    one unmatched row only. Partial aggregation absorbs hot keys."""
    l, r = F.col(LEFT_COUNT), F.col(RIGHT_COUNT)
    summary = counts.groupBy(*[_q(k) for k in keys]).agg(
        F.sum(l).cast("bigint").alias("left_rows"),
        F.sum(r).cast("bigint").alias("right_rows"),
        F.sum(F.greatest(l - r, F.lit(0))).cast("bigint").alias("left_unmatched"),
        F.sum(F.greatest(r - l, F.lit(0))).cast("bigint").alias("right_unmatched"),
    )
    return summary.where((F.col("left_unmatched") > 0) | (F.col("right_unmatched") > 0))
