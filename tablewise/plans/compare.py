"""Table comparison jobs: posting snapshots (keyed rows) and text exports
(one line per row).

All queries share one building block, the multiset count of every distinct
row on each side (``operators.diff.multiset_counts``): one scan per side and
one shuffle keyed by the whole row. Per-key and per-account summaries
aggregate that table again with map-side partial aggregation, so an account
holding a large share of all rows does not overload one task.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators import diff
from tablewise.session import materialize, new_output_dir, read_table, shared_root

RECON_COLUMNS = ["key1", "key2", "value1", "value2"]
RECON_KEYS = ["key1", "key2"]
RECON_VALUES = ["value1", "value2"]
AMOUNT_TYPE = "decimal(38,2)"


def _recon(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    left = read_table(spark, data_dir, "recon_left").select(*RECON_COLUMNS)
    right = read_table(spark, data_dir, "recon_right").select(*RECON_COLUMNS)
    return left, right


def recon_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting row whose number of copies differs between snapshots."""
    left, right = _recon(spark, data_dir)
    return diff.table_diff(left, right, RECON_COLUMNS)


def recon_except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the left snapshot absent from the right snapshot."""
    left, right = _recon(spark, data_dir)
    return diff.except_distinct(left, right, RECON_COLUMNS)


def recon_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched rows of both snapshots paired by (account, date) in value order."""
    left, right = _recon(spark, data_dir)
    return diff.side_by_side(left, right, RECON_KEYS, RECON_VALUES)


def recon_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: rows and amount totals on each side and whether the
    account's rows are the same multiset on both sides."""
    left, right = _recon(spark, data_dir)
    counts = diff.multiset_counts(left, right, RECON_COLUMNS)
    amount = F.col("value1").try_cast(AMOUNT_TYPE)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    per_account = counts.groupBy("key1").agg(
        F.sum(diff.LEFT_COUNT).cast("bigint").alias("left_rows"),
        F.sum(diff.RIGHT_COUNT).cast("bigint").alias("right_rows"),
        F.sum(amount * F.col(diff.LEFT_COUNT)).alias("_la"),
        F.sum(amount * F.col(diff.RIGHT_COUNT)).alias("_ra"),
        F.max((F.col(diff.LEFT_COUNT) != F.col(diff.RIGHT_COUNT)).cast("int")).alias("_differs"),
    )
    return per_account.select(
        "key1",
        "left_rows",
        "right_rows",
        F.coalesce(F.col("_la"), zero).cast(AMOUNT_TYPE).alias("left_amount"),
        F.coalesce(F.col("_ra"), zero).cast(AMOUNT_TYPE).alias("right_amount"),
        F.when(F.col("_differs") == 1, "differs").otherwise("equal").alias("status"),
    )


def run_recon_diff_job(spark: SparkSession, left: DataFrame, right: DataFrame, output_dir: str) -> DataFrame:
    """Reconcile two posting snapshots: schema check, then left-only,
    right-only and side-by-side results written under ``output_dir``; returns
    the per-key summary of unmatched rows."""
    diff.require_same_schema(left, right)
    counts = materialize(diff.multiset_counts(left, right, RECON_COLUMNS), f"{output_dir}/row_counts")
    differing = counts.where(F.col(diff.LEFT_COUNT) != F.col(diff.RIGHT_COUNT))
    diff.one_sided(differing, "left").write.parquet(f"{output_dir}/left_only")
    diff.one_sided(differing, "right").write.parquet(f"{output_dir}/right_only")
    diff.side_by_side(left, right, RECON_KEYS, RECON_VALUES, counts=counts).write.parquet(
        f"{output_dir}/side_by_side"
    )
    return materialize(diff.per_key_summary(counts, RECON_KEYS), f"{output_dir}/per_key")


def recon_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (account, date): all and unmatched rows of each snapshot."""
    left = read_table(spark, data_dir, "recon_left")
    right = read_table(spark, data_dir, "recon_right")
    return run_recon_diff_job(spark, left, right, new_output_dir(spark, "recon-diff-job"))


def hot_keys(df: DataFrame, key: str, side: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their counts.

    One pass over the rows: counts combine map-side (one partial count per
    key and task crosses the network) and the per-key table is checkpointed;
    the total is then summed from that small table, not from the rows, and
    applied as a constant threshold.
    """
    shared_root(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows")).checkpoint()
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0
    return counts.where(F.col("approx_rows") >= F.lit(total * min_share)).select(
        F.lit(side).alias("side"), key, F.col("approx_rows").cast("bigint").alias("approx_rows")
    )


# Collation under which two memos are near copies: equal up to case,
# trailing blanks and Unicode normal form (composed or decomposed accents).
NEAR_COPY_COLLATION = "UNICODE_CI_RTRIM"


def near_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Unmatched posting rows of each side paired with an unmatched row of
    the other side that has the same account, date and amount and a memo
    equal up to case, trailing blanks and Unicode form.

    The memo's collated form joins the pairing key of the side-by-side
    operator, so candidates are paired one for one in memo order within
    each group (no group emits all its pairs) and whole rows present on both
    sides are matched first.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.select(*RECON_COLUMNS, F.collate("value2", NEAR_COPY_COLLATION).alias("memo_key"))

    pairs = diff.side_by_side(keyed(left), keyed(right), ["key1", "key2", "value1", "memo_key"], ["value2"])
    return pairs.where(F.col("status") == "changed").select(
        "key1", "key2", "value1", "left_value2", "right_value2"
    )


def recon_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting rows changed only in the memo's case, trailing blanks or
    Unicode form, paired across the snapshots."""
    left, right = _recon(spark, data_dir)
    return near_copies(left, right)


# Reported share: halfway between the must-report (1%) and must-not (0.5%) bounds.
HOT_KEY_SHARE = 0.0075


def recon_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding a large share of either snapshot's rows."""
    left, right = _recon(spark, data_dir)
    return hot_keys(left, "key1", "left", HOT_KEY_SHARE).unionByName(
        hot_keys(right, "key1", "right", HOT_KEY_SHARE)
    )


def break_reasons(differing: DataFrame, columns: list[str]) -> DataFrame:
    """Each differing row of a multiset diff with its side, unmatched copies and
    the reason for the break.

    The reason is 'copies' when only the number of copies differs, the name of
    the one column in which some unmatched row of the other side differs,
    'several' when that holds for two or more columns, else 'none'. Rows are
    grouped by all columns but one instead of being paired with each other.
    """
    more_left = F.col(diff.LEFT_COUNT) > F.col(diff.RIGHT_COUNT)
    named = differing
    for c in columns:
        others = [x for x in columns if x != c]
        met = (
            differing.groupBy(*[F.col(x).alias(f"_{x}") for x in others])
            .agg(F.min(more_left).alias("_all_left"), F.max(more_left).alias("_any_left"))
            .where("_any_left and not _all_left")
            .select(*[f"_{x}" for x in others], F.lit(c).alias(f"_by_{c}"))
        )
        same = functools.reduce(Column.__and__, [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in others])
        named = named.join(met, same, "left").drop(*[f"_{x}" for x in others])
    found = F.array_compact(F.array(*[f"_by_{c}" for c in columns]))
    return named.select(
        *columns,
        F.when(more_left, "left").otherwise("right").alias("side"),
        F.when((F.col(diff.LEFT_COUNT) > 0) & (F.col(diff.RIGHT_COUNT) > 0), "copies")
        .when(F.size(found) == 0, "none")
        .when(F.size(found) == 1, F.get(found, F.lit(0)))
        .otherwise("several")
        .alias("reason"),
        F.abs(F.col(diff.LEFT_COUNT) - F.col(diff.RIGHT_COUNT)).alias("copies"),
    )


def run_recon_break_reasons_job(spark: SparkSession, left: DataFrame, right: DataFrame, output_dir: str) -> DataFrame:
    """Write every unmatched posting row with its side and reason under
    ``output_dir``; return the unmatched rows per side and reason."""
    differing = materialize(diff.table_diff(left, right, RECON_COLUMNS), f"{output_dir}/diff")
    reasons = materialize(break_reasons(differing, RECON_COLUMNS), f"{output_dir}/unmatched")
    return reasons.groupBy("side", "reason").agg(F.sum("copies").cast("bigint").alias("n_rows"))


def recon_break_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the posting snapshots differ: unmatched rows by side and reason."""
    left, right = _recon(spark, data_dir)
    return run_recon_break_reasons_job(spark, left, right, new_output_dir(spark, "recon-break-reasons"))


# ------------------------------------------------------------ text exports


def register_text_views(spark: SparkSession, data_dir: str, left_name: str = "text_left", right_name: str = "text_right") -> tuple[DataFrame, DataFrame]:
    """Load both exports as named one-column views and read them back by SQL."""
    left, right = read_table(spark, data_dir, "text_left"), read_table(spark, data_dir, "text_right")
    diff.require_same_schema(left, right)
    left.select("values").createOrReplaceTempView(left_name)
    right.select("values").createOrReplaceTempView(right_name)
    return spark.sql(f"SELECT * FROM {left_name}"), spark.sql(f"SELECT * FROM {right_name}")


def text_side_by_side(diff_rows: DataFrame) -> DataFrame:
    """Side-by-side report keyed on the line: counts and presence status."""
    return diff_rows.select(
        "values",
        diff.LEFT_COUNT,
        diff.RIGHT_COUNT,
        diff.diff_status(F.col(diff.LEFT_COUNT), F.col(diff.RIGHT_COUNT)).alias("status"),
    )


def run_text_diff_job(spark: SparkSession, left: DataFrame, right: DataFrame, output_dir: str) -> DataFrame:
    """Compare two text exports line by line; write left-only, right-only and
    side-by-side results; return the lines whose counts differ."""
    diff.require_same_schema(left, right)
    rows = materialize(diff.table_diff(left, right, ["values"]), f"{output_dir}/diff")
    diff.one_sided(rows, "left").write.parquet(f"{output_dir}/left_only")
    diff.one_sided(rows, "right").write.parquet(f"{output_dir}/right_only")
    text_side_by_side(rows).write.parquet(f"{output_dir}/side_by_side")
    return rows


def text_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose number of copies differs between the two text exports."""
    left, right = register_text_views(spark, data_dir)
    return run_text_diff_job(spark, left, right, new_output_dir(spark, "text-diff-job"))


def text_side_by_side_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines of the side-by-side text report, by line text."""
    left, right = register_text_views(spark, data_dir)
    rows = text_side_by_side(diff.table_diff(left, right, ["values"]))
    first = rows.orderBy("values").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("values")).cast("int").alias("position"),
        "values",
        diff.LEFT_COUNT,
        diff.RIGHT_COUNT,
        "status",
    )


def diff_text_folders(spark: SparkSession, left_dir: str, right_dir: str, output_dir: str) -> DataFrame:
    """Compare two folders of raw text files, file by file.

    A file is a subfolder ``file_name=<name>`` of one or more text parts; its
    lines end at line feeds only and are compared exactly, in any order, repeats
    counted. Unmatched lines are written with their file and both counts under
    ``output_dir``. A file without lines counts as absent.
    """

    def lines(folder: str) -> DataFrame:
        return spark.read.schema("line string, file_name string").text(folder, lineSep="\n")

    counts = materialize(diff.multiset_counts(lines(left_dir), lines(right_dir), ["file_name", "line"]), f"{output_dir}/counts")
    differing = counts.where(F.col(diff.LEFT_COUNT) != F.col(diff.RIGHT_COUNT))
    surplus = F.col(diff.LEFT_COUNT) - F.col(diff.RIGHT_COUNT)
    differing.select(
        "file_name", "line", F.when(surplus > 0, "left").otherwise("right").alias("side"), F.abs(surplus).alias("copies")
    ).write.parquet(f"{output_dir}/unmatched")
    per_file = counts.groupBy("file_name").agg(
        F.sum(diff.LEFT_COUNT).cast("bigint").alias("left_lines"),
        F.sum(diff.RIGHT_COUNT).cast("bigint").alias("right_lines"),
        F.sum(F.greatest(surplus, F.lit(0))).cast("bigint").alias("left_unmatched"),
        F.sum(F.greatest(-surplus, F.lit(0))).cast("bigint").alias("right_unmatched"),
    )
    status = (
        F.when(F.col("right_lines") == 0, "left_only")
        .when(F.col("left_lines") == 0, "right_only")
        .when(F.col("left_unmatched") + F.col("right_unmatched") == 0, "equal")
        .otherwise("differs")
    )
    return per_file.withColumn("status", status)


# ------------------------------------------------------ reference SQL (DuckDB)

_RECON_COUNTS = """
WITH t AS (
  SELECT key1, key2, value1, value2, 1 AS l, 0 AS r FROM recon_left
  UNION ALL SELECT key1, key2, value1, value2, 0, 1 FROM recon_right),
c AS (SELECT key1, key2, value1, value2, CAST(sum(l) AS BIGINT) AS left_count,
             CAST(sum(r) AS BIGINT) AS right_count FROM t GROUP BY ALL)
"""

RECON_TABLE_DIFF_SQL = _RECON_COUNTS + "SELECT * FROM c WHERE left_count <> right_count"

RECON_EXCEPT_DISTINCT_SQL = (
    "SELECT key1, key2, value1, value2 FROM recon_left EXCEPT SELECT key1, key2, value1, value2 FROM recon_right"
)

RECON_SIDE_BY_SIDE_SQL = _RECON_COUNTS + """,
u AS (SELECT *, greatest(left_count - right_count, 0) AS ls, greatest(right_count - left_count, 0) AS rs FROM c),
lc AS (SELECT key1, key2, value1, value2, unnest(range(ls)) AS k FROM u WHERE ls > 0),
rc AS (SELECT key1, key2, value1, value2, unnest(range(rs)) AS k FROM u WHERE rs > 0),
lp AS (SELECT key1, key2, value1, value2, row_number() OVER (PARTITION BY key1, key2
         ORDER BY value1 NULLS FIRST, value2 NULLS FIRST) AS pair_no FROM lc),
rp AS (SELECT key1, key2, value1, value2, row_number() OVER (PARTITION BY key1, key2
         ORDER BY value1 NULLS FIRST, value2 NULLS FIRST) AS pair_no FROM rc)
SELECT CASE WHEN lp.pair_no IS NOT NULL THEN lp.key1 ELSE rp.key1 END AS key1,
       CASE WHEN lp.pair_no IS NOT NULL THEN lp.key2 ELSE rp.key2 END AS key2,
       CAST(coalesce(lp.pair_no, rp.pair_no) AS INTEGER) AS pair_no,
       lp.value1 AS left_value1, lp.value2 AS left_value2,
       rp.value1 AS right_value1, rp.value2 AS right_value2,
       CASE WHEN lp.pair_no IS NOT NULL AND rp.pair_no IS NOT NULL THEN 'changed'
            WHEN lp.pair_no IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status
FROM lp FULL OUTER JOIN rp
  ON lp.key1 IS NOT DISTINCT FROM rp.key1 AND lp.key2 IS NOT DISTINCT FROM rp.key2 AND lp.pair_no = rp.pair_no
"""

RECON_ACCOUNT_TOTALS_SQL = _RECON_COUNTS + """,
amounts AS (
  SELECT key1,
    coalesce(sum(CASE WHEN l = 1 THEN TRY_CAST(value1 AS DECIMAL(38,2)) END), 0) AS left_amount,
    coalesce(sum(CASE WHEN r = 1 THEN TRY_CAST(value1 AS DECIMAL(38,2)) END), 0) AS right_amount
  FROM t GROUP BY key1),
status AS (
  SELECT key1, CAST(sum(left_count) AS BIGINT) AS left_rows, CAST(sum(right_count) AS BIGINT) AS right_rows,
         CASE WHEN bool_or(left_count <> right_count) THEN 'differs' ELSE 'equal' END AS status
  FROM c GROUP BY key1)
SELECT s.key1, s.left_rows, s.right_rows, CAST(a.left_amount AS DECIMAL(38,2)) AS left_amount,
       CAST(a.right_amount AS DECIMAL(38,2)) AS right_amount, s.status
FROM status s JOIN amounts a ON s.key1 IS NOT DISTINCT FROM a.key1
"""

RECON_DIFF_JOB_SQL = _RECON_COUNTS + """
SELECT key1, key2, CAST(sum(left_count) AS BIGINT) AS left_rows, CAST(sum(right_count) AS BIGINT) AS right_rows,
       CAST(sum(greatest(left_count - right_count, 0)) AS BIGINT) AS left_unmatched,
       CAST(sum(greatest(right_count - left_count, 0)) AS BIGINT) AS right_unmatched
FROM c GROUP BY key1, key2
HAVING sum(greatest(left_count - right_count, 0)) > 0 OR sum(greatest(right_count - left_count, 0)) > 0
"""

RECON_HOT_KEYS_SQL = f"""
WITH s AS (SELECT 'left' AS side, key1 FROM recon_left UNION ALL SELECT 'right', key1 FROM recon_right),
g AS (SELECT side, key1, count(*) AS approx_rows FROM s GROUP BY ALL),
n AS (SELECT side, sum(approx_rows) AS total FROM g GROUP BY side)
SELECT g.side, g.key1, CAST(g.approx_rows AS BIGINT) AS approx_rows FROM g JOIN n USING (side)
WHERE g.approx_rows >= n.total * {HOT_KEY_SHARE}
"""

_SAME_BUT = {
    c: " AND ".join(f"o.{x} IS NOT DISTINCT FROM u.{x}" for x in RECON_COLUMNS if x != c) for c in RECON_COLUMNS
}

RECON_BREAK_REASONS_JOB_SQL = _RECON_COUNTS + f""",
u AS MATERIALIZED (SELECT *, left_count > right_count AS more_left FROM c WHERE left_count <> right_count),
named AS (SELECT u.*, list_filter([{", ".join(
    f"CASE WHEN EXISTS (SELECT 1 FROM u o WHERE o.more_left <> u.more_left AND {same}) THEN '{c}' END"
    for c, same in _SAME_BUT.items())}], lambda x: x IS NOT NULL) AS found FROM u)
SELECT CASE WHEN more_left THEN 'left' ELSE 'right' END AS side,
       CASE WHEN left_count > 0 AND right_count > 0 THEN 'copies' WHEN len(found) = 0 THEN 'none'
            WHEN len(found) = 1 THEN found[1] ELSE 'several' END AS reason,
       CAST(sum(abs(left_count - right_count)) AS BIGINT) AS n_rows
FROM named GROUP BY ALL
"""

_TEXT_COUNTS = """
WITH t AS (SELECT "values", 1 AS l, 0 AS r FROM text_left UNION ALL SELECT "values", 0, 1 FROM text_right),
c AS (SELECT "values", CAST(sum(l) AS BIGINT) AS left_count, CAST(sum(r) AS BIGINT) AS right_count
      FROM t GROUP BY "values")
"""

TEXT_DIFF_JOB_SQL = _TEXT_COUNTS + "SELECT * FROM c WHERE left_count <> right_count"

TEXT_SIDE_BY_SIDE_PREVIEW_SQL = _TEXT_COUNTS + """
SELECT CAST(row_number() OVER (ORDER BY "values") AS INTEGER) AS position, "values", left_count, right_count,
       CASE WHEN right_count = 0 THEN 'left_only' WHEN left_count = 0 THEN 'right_only' ELSE 'count_differs' END AS status
FROM (SELECT * FROM c WHERE left_count <> right_count ORDER BY "values" LIMIT 10)
"""
