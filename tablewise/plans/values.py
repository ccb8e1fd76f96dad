"""Keyed values: the add-one update, its checks and test report.

The update is set-based: every row with an id gets its own value plus one in
one projection (rows sharing an id keep their own results; NULL ids are left
alone), and an overflow fails the job instead of wrapping. Results are kept
as snapshots of one partitioned table, so earlier states stay readable.

Checks join each assertion to the updated values pre-aggregated per
``(id, value)``: an id held by many rows costs one row per distinct value,
and repeated assertions are counted once and expanded afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.diff import expand_copies
from tablewise.session import materialize, new_output_dir, read_table
from tablewise.sources.files import append_rows, create_table, drop_table, truncate_table

INT_MAX = 2_147_483_647
VALUES_SCHEMA = "id BIGINT, value INT"


def add_one(values: DataFrame) -> DataFrame:
    """``value + 1`` for every row with an id; NULL ids and values unchanged.

    A result beyond the int range raises instead of wrapping.
    """
    value = F.col("value")
    updated = (
        F.when(F.col("id").isNull(), value)
        .when(value >= F.lit(INT_MAX), F.raise_error(F.lit("add_one: value + 1 overflows the int range")))
        .otherwise(value + F.lit(1))
    )
    return values.select("id", updated.cast("int").alias("value"))


def duplicate_ids(values: DataFrame) -> DataFrame:
    """Ids held by two or more rows, with their number of distinct values."""
    return (
        values.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.max(F.col("value").isNull()).alias("has_null_value"),
        )
        .where(F.col("n_rows") > 1)
        .select("id", F.col("n_rows").cast("bigint"), F.col("n_values").cast("bigint"), "has_null_value")
    )


def expectations(checks: DataFrame, updated: DataFrame) -> DataFrame:
    """Each assertion ``(check_name, id, expected)`` against the updated rows.

    ``actual_rows`` counts rows with the id (a NULL id matches none),
    ``mismatched_rows`` those whose value differs from ``expected`` (NULL
    equals NULL); ``passed`` needs at least one row and no mismatch.
    """
    per_value = (
        updated.where(F.col("id").isNotNull()).groupBy("id", "value").agg(F.count(F.lit(1)).alias("_c"))
    )
    grouped = checks.groupBy("check_name", "id", "expected").agg(F.count(F.lit(1)).alias("_copies"))
    joined = grouped.join(per_value, "id", "left")
    mismatch = F.when(~F.col("value").eqNullSafe(F.col("expected")) & F.col("_c").isNotNull(), F.col("_c"))
    summary = joined.groupBy("check_name", "id", "expected", "_copies").agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.coalesce(F.sum(mismatch), F.lit(0)).cast("bigint").alias("mismatched_rows"),
    )
    passed = ((F.col("actual_rows") > 0) & (F.col("mismatched_rows") == 0)).alias("passed")
    # Repeated assertions are expanded back to one row each, in bounded chunks.
    with_start = summary.select("*", passed, F.lit(1).cast("bigint").alias("_start"))
    expanded = expand_copies(with_start.withColumn("_copies", F.col("_copies").cast("bigint")), "_copies", "_start", "_copy")
    return expanded.select("check_name", "id", "expected", "actual_rows", "mismatched_rows", "passed")


def check_report(assertions: DataFrame) -> DataFrame:
    """One test-report row per check: status and a message naming the first
    failing id (or a missing NULL id)."""
    failed = ~F.col("passed")
    per_check = assertions.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(failed).alias("n_failed"),
        F.min(F.when(failed, F.col("id"))).alias("first_id"),
    )
    status = F.col("n_failed") == 0
    message = F.when(status, F.lit("Test passed.")).otherwise(
        F.concat(
            F.lit("Test failed: "),
            F.col("n_failed").cast("string"),
            F.lit(" of "),
            F.col("n").cast("string"),
            F.lit(" assertions failed, first at id "),
            F.coalesce(F.col("first_id").cast("string"), F.lit("NULL (missing)")),
            F.lit("."),
        )
    )
    return per_check.select(
        F.col("check_name").alias("function_name"),
        message.alias("message"),
        status.alias("status"),
        F.lit(True).alias("executed"),
    )


def _partitions(spark: SparkSession, table: str) -> list[int]:
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return sorted(int(r[0].split("=", 1)[1]) for r in rows)


def run_add_one_job(
    spark: SparkSession, values: DataFrame, checks: DataFrame, table: str, location: str, output_dir: str
) -> DataFrame:
    """Apply add-one to the latest snapshot of ``table`` (created at
    ``location`` and loaded from ``values`` when absent), write the new
    snapshot, report duplicate ids, evaluate ``checks`` and write the report.
    Returns the new snapshot's rows."""
    create_table(spark, table, "id BIGINT, value INT, snapshot INT", location, partitioned_by=["snapshot"])
    snapshots = _partitions(spark, table)
    if not snapshots:
        values.select("id", "value", F.lit(0).alias("snapshot")).write.insertInto(table)
        snapshots = [0]
    previous = spark.table(table).where(F.col("snapshot") == snapshots[-1]).select("id", "value")
    current = snapshots[-1] + 1
    duplicate_ids(previous).write.parquet(f"{output_dir}/duplicate_ids")
    add_one(previous).withColumn("snapshot", F.lit(current)).write.insertInto(table)
    spark.sql(f"REFRESH TABLE {table}")
    updated = spark.table(table).where(F.col("snapshot") == current).select("id", "value")
    assertions = materialize(expectations(checks, updated), f"{output_dir}/expectations")
    check_report(assertions).write.parquet(f"{output_dir}/check_report")
    return updated


def _job_dirs(spark: SparkSession) -> tuple[str, str, str]:
    out = new_output_dir(spark, "add-one-job")
    return f"test_values_{out.rsplit('-', 1)[1]}", f"{out}/table", out


def add_one_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed values after one add-one update, written as a new snapshot."""
    table, location, out = _job_dirs(spark)
    values = read_table(spark, data_dir, "test_values").select("id", "value")
    checks = read_table(spark, data_dir, "value_checks")
    return run_add_one_job(spark, values, checks, table, location, out)


def run_value_test_cycle(spark: SparkSession, values: DataFrame, checks: DataFrame, table: str, output_dir: str) -> DataFrame:
    """Create ``table``, fill it, add one to its values, check them, empty it and drop it.

    Returns the table's state after each stage. The expectations and their
    report stay under ``output_dir``; the table is dropped also when a stage
    fails. ``table`` must not exist yet.
    """
    if spark.catalog.tableExists(table):
        raise ValueError(f"table {table} exists already")
    stages: list[tuple] = []

    def measure(stage: str) -> None:
        exists = spark.catalog.tableExists(table)
        state = (None, None)
        if exists:
            total = F.coalesce(F.sum(F.col("value").cast("bigint")), F.lit(0).cast("bigint"))
            state = tuple(spark.table(table).agg(F.count(F.lit(1)), total).first())
        stages.append((len(stages) + 1, stage, exists, *state))

    try:
        create_table(spark, table, VALUES_SCHEMA)
        measure("created")
        append_rows(values.select("id", "value"), table)
        measure("filled")
        # A table cannot be read and overwritten at once.
        updated = materialize(add_one(spark.table(table)), f"{output_dir}/updated")
        updated.write.insertInto(table, overwrite=True)
        measure("updated")
        assertions = materialize(expectations(checks, spark.table(table)), f"{output_dir}/expectations")
        check_report(assertions).write.parquet(f"{output_dir}/check_report")
        truncate_table(spark, table)
        measure("emptied")
    finally:
        drop_table(spark, table)
    measure("dropped")
    return spark.createDataFrame(stages, "position int, stage string, table_exists boolean, n_rows bigint, value_sum bigint")


def value_test_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The add-one test cycle on a table of its own, stage by stage."""
    table, _, out = _job_dirs(spark)
    values = read_table(spark, data_dir, "test_values")
    return run_value_test_cycle(spark, values, read_table(spark, data_dir, "value_checks"), table, out)


def value_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each written expectation compared with the updated values."""
    updated = add_one(read_table(spark, data_dir, "test_values").select("id", "value"))
    checks = read_table(spark, data_dir, "value_checks").select("check_name", "id", "expected")
    return expectations(checks, updated)


def value_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass-or-fail row per named check after the update."""
    return check_report(value_expectations(spark, data_dir))


def value_lookup(spark: SparkSession, data_dir: str, k: int | None = 1) -> DataFrame:
    """Stored rows of one id (the filter reaches the Parquet scan)."""
    values = read_table(spark, data_dir, "test_values").select("id", "value")
    if k is None:
        return values.where(F.lit(False))
    return values.where(F.col("id") == F.lit(k).cast("bigint"))


def value_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by more than one row: the uniqueness check before keyed updates."""
    return duplicate_ids(read_table(spark, data_dir, "test_values"))


# ------------------------------------------------------ reference SQL (DuckDB)

_UPDATED = "SELECT id, CASE WHEN id IS NOT NULL THEN value + 1 ELSE value END AS value FROM test_values"

ADD_ONE_JOB_SQL = _UPDATED

VALUE_EXPECTATIONS_SQL = f"""
WITH upd AS ({_UPDATED}),
e AS (
  SELECT c.check_name, c.id, c.expected,
    CAST((SELECT count(*) FROM upd u WHERE u.id = c.id) AS BIGINT) AS actual_rows,
    CAST((SELECT count(*) FROM upd u WHERE u.id = c.id AND u.value IS DISTINCT FROM c.expected) AS BIGINT)
      AS mismatched_rows
  FROM value_checks c)
SELECT *, actual_rows > 0 AND mismatched_rows = 0 AS passed FROM e
"""

VALUE_CHECK_REPORT_SQL = f"""
WITH x AS ({VALUE_EXPECTATIONS_SQL}),
g AS (SELECT check_name, count(*) AS n, count(*) FILTER (WHERE NOT passed) AS n_failed,
             min(CASE WHEN NOT passed THEN id END) AS first_id FROM x GROUP BY check_name)
SELECT check_name AS function_name,
  CASE WHEN n_failed = 0 THEN 'Test passed.'
       ELSE 'Test failed: ' || n_failed || ' of ' || n || ' assertions failed, first at id '
            || coalesce(CAST(first_id AS VARCHAR), 'NULL (missing)') || '.' END AS message,
  n_failed = 0 AS status, true AS executed
FROM g
"""

VALUE_LOOKUP_SQL = "SELECT id, value FROM test_values WHERE id = 1"

VALUE_DUPLICATE_IDS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT value) AS BIGINT) AS n_values,
       bool_or(value IS NULL) AS has_null_value
FROM test_values WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

VALUE_TEST_CYCLE_JOB_SQL = f"""
WITH filled AS (SELECT count(*) AS n, coalesce(sum(value), 0) AS total FROM test_values),
updated AS (SELECT count(*) AS n, coalesce(sum(value), 0) AS total FROM ({_UPDATED}))
SELECT CAST(position AS INTEGER) AS position, stage, table_exists, CAST(n AS BIGINT) AS n_rows, CAST(total AS BIGINT) AS value_sum
FROM (SELECT 1 AS position, 'created' AS stage, true AS table_exists, 0 AS n, 0 AS total
  UNION ALL SELECT 2, 'filled', true, n, total FROM filled
  UNION ALL SELECT 3, 'updated', true, n, total FROM updated
  UNION ALL SELECT 4, 'emptied', true, 0, 0
  UNION ALL SELECT 5, 'dropped', false, NULL, NULL)
"""
