"""Streaming jobs: ingest, score and compare tables whose rows arrive as
Parquet files in a folder.

Every job runs with ``trigger(availableNow=True)`` from a checkpoint folder:
a rerun after a stop resumes at the first unprocessed file and the final
result equals the batch job over the same rows. Stateless jobs append
through Spark's exactly-once file sink; comparison and evaluation jobs append
per-batch partial aggregates (so a repeated line or hot key costs one row per
batch) and finish with one aggregation over the partials. Progress by event time
is kept in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators import diff
from tablewise.plans import census_model as cm
from tablewise.plans import compare, scored, search
from tablewise.plans.census_data import CENSUS_SPEC, prepare_census
from tablewise.session import new_output_dir, read_table
from tablewise.sources import census
from tablewise.sources.census import TEST_FILE
from tablewise.streaming.batches import (
    BATCH,
    append_batch,
    append_files,
    batch_rows,
    latest_batch,
    run_available,
    stored_table,
    table_stream,
)

CENSUS_LINES_SCHEMA = "line_id bigint, file string, line string"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


# ------------------------------------------------------------ census ingest


def run_census_clean_stream(
    spark: SparkSession, source_dir: str, output_dir: str, max_files: int | None = None
) -> DataFrame:
    """Clean census lines as they arrive into ``<output>/clean`` and
    quarantine failing lines with their reason in ``<output>/quarantine``."""
    lines = table_stream(spark, source_dir, _schema(spark, CENSUS_LINES_SCHEMA), max_files)
    append_files(census.clean_lines(lines), f"{output_dir}/clean", f"{output_dir}/checkpoints/clean")
    quarantine = lines.select(
        "line_id", "file", "line", census.bad_line_reason(F.col("line")).alias("reason")
    ).where(F.col("reason").isNotNull())
    append_files(quarantine, f"{output_dir}/quarantine", f"{output_dir}/checkpoints/quarantine")
    return spark.read.parquet(f"{output_dir}/clean")


def census_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census lines ingested as a stream into the clean table."""
    out = new_output_dir(spark, "census-clean-stream")
    clean = run_census_clean_stream(spark, stored_table(data_dir, "census_lines"), out)
    return clean.select("line_id", "file", "age", "label")


def run_census_stream_score(
    spark: SparkSession,
    fitted: cm.FittedClassifier,
    source_dir: str,
    output_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Score usable census.test lines as they arrive with a fitted model,
    appending ``(line_id, predicted_label)`` to ``<output>/predictions``."""
    lines = table_stream(spark, source_dir, _schema(spark, CENSUS_LINES_SCHEMA), max_files)
    rows = census.clean_lines(lines.where(F.col("file") == TEST_FILE))
    features_present = F.lit(True)
    for c in CENSUS_SPEC.features:
        features_present = features_present & F.col(f"`{c}`").isNotNull()
    predictions = fitted.score(rows.where(features_present)).select("line_id", "predicted_label")
    append_files(predictions, f"{output_dir}/predictions", f"{output_dir}/checkpoints/predictions")
    return spark.read.parquet(f"{output_dir}/predictions")


def census_stream_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the census tree for test lines scored as a stream."""
    out = new_output_dir(spark, "census-stream-score")
    fitted = cm.fit_census_tree(prepare_census(spark, data_dir, out).train)
    return run_census_stream_score(spark, fitted, stored_table(data_dir, "census_lines"), out)


# ------------------------------------------------------------- comparisons


def run_stream_diff(
    spark: SparkSession,
    reference: DataFrame,
    source_dir: str,
    columns: list[str],
    row_ddl: str,
    output_dir: str,
    max_files: int | None = None,
    result_view: str | None = None,
) -> DataFrame:
    """Compare rows arriving in ``source_dir`` (right side) with the
    ``reference`` table (left side) as multisets of ``columns``.

    The result is a view over the counts of all batches. ``result_view``
    also registers it under that name for SQL, anew with every batch, so the
    view advances with the stream.
    """
    counts_dir = f"{output_dir}/right_counts"
    stream = table_stream(spark, source_dir, _schema(spark, row_ddl), max_files).select(*columns)

    def current() -> DataFrame:
        partials = batch_rows(spark, counts_dir, f"{row_ddl}, _n bigint")
        counts = diff.multiset_counts(reference.select(*columns), partials, columns, right_weight="_n")
        result = counts.where(F.col(diff.LEFT_COUNT) != F.col(diff.RIGHT_COUNT))
        if result_view:
            result.createOrReplaceTempView(result_view)
        return result

    def advance(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")), batch_id, counts_dir)
        if result_view:
            current()

    run_available(stream.writeStream.foreachBatch(advance), f"{output_dir}/checkpoint")
    return current()


def text_diff_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text export diff with the right export arriving as a stream."""
    left = read_table(spark, data_dir, "text_left").select("values")
    return run_stream_diff(
        spark, left, stored_table(data_dir, "text_right"), ["values"], "values string",
        new_output_dir(spark, "text-diff-stream"), result_view="text_diff_current",
    )


def recon_diff_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting snapshot diff with the right snapshot arriving as a stream."""
    left = read_table(spark, data_dir, "recon_left").select(*compare.RECON_COLUMNS)
    ddl = "key1 string, key2 string, value1 string, value2 string"
    return run_stream_diff(
        spark, left, stored_table(data_dir, "recon_right"), compare.RECON_COLUMNS, ddl,
        new_output_dir(spark, "recon-diff-stream"), result_view="recon_diff_current",
    )


# ------------------------------------------------------------- leaderboard

TRAINING_JOBS_DDL = (
    "training_job_name string, tuning_job_name string, objective_metric string, objective_type string, "
    "final_objective_value double, training_job_status string, creation_time timestamp_ntz, "
    "candidate_definition string"
)
LEADERBOARD_DDL = (
    "tuning_job_name string, rank int, training_job_name string, final_objective_value double, "
    "training_job_status string, objective_type string"
)
_RANK_INPUT = ["tuning_job_name", "training_job_name", "final_objective_value", "training_job_status", "objective_type"]


def run_leaderboard_stream(
    spark: SparkSession, source_dir: str, output_dir: str, max_files: int | None = None,
    k: int = search.TOP_K,
) -> DataFrame:
    """Keep the top-k leaderboard of every search as candidate results arrive
    in any order: each batch merges its rows into the previous leaderboard
    version (top-k of a union of top-k lists is exact) and writes a new one."""
    versions_dir = f"{output_dir}/leaderboard"
    stream = table_stream(spark, source_dir, _schema(spark, TRAINING_JOBS_DDL), max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = batch_rows(batch.sparkSession, versions_dir, LEADERBOARD_DDL)
        previous = latest_batch(versions, before=batch_id)
        current = batch.select(*_RANK_INPUT).unionByName(previous.select(*_RANK_INPUT))
        append_batch(search.leaderboard(current, k), batch_id, versions_dir)

    run_available(stream.writeStream.foreachBatch(merge), f"{output_dir}/checkpoint")
    return latest_batch(batch_rows(spark, versions_dir, LEADERBOARD_DDL))


def leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 leaderboard of every search maintained over a stream of results."""
    return run_leaderboard_stream(
        spark, stored_table(data_dir, "training_jobs"), new_output_dir(spark, "leaderboard-stream")
    )


# --------------------------------------------------------- scorer accuracy

SCORED_LINES_DDL = "line_id bigint, line string"


def run_scored_stream_accuracy(
    spark: SparkSession, truth: DataFrame, source_dir: str, output_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Running evaluation of the external scorer: each batch of output lines
    is reduced to ``(line_id, code, n)``; the evaluation is recomputed from
    those partials and the truth table."""
    codes_dir = f"{output_dir}/codes"
    stream = table_stream(spark, source_dir, _schema(spark, SCORED_LINES_DDL), max_files)

    def count(batch: DataFrame, batch_id: int) -> None:
        codes = scored.parse_codes(batch).groupBy("line_id", "code").agg(F.count(F.lit(1)).alias("n"))
        append_batch(codes, batch_id, codes_dir)

    run_available(stream.writeStream.foreachBatch(count), f"{output_dir}/checkpoint")
    partials = batch_rows(spark, codes_dir, "line_id bigint, code int, n bigint")
    codes = partials.groupBy("line_id", "code").agg(F.sum("n").alias("n"))
    attached = scored.attach(truth, codes.select("line_id", "code"))
    orphans = codes.join(truth.select("line_id"), "line_id", "left_anti")
    return scored.evaluation(attached, orphans, orphan_weight="n")


def scored_stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation of the external scorer with its output arriving as a stream."""
    truth = scored.truth_rows(spark, data_dir)
    return run_scored_stream_accuracy(
        spark, truth, stored_table(data_dir, "scored_lines"), new_output_dir(spark, "scored-stream-accuracy")
    )


# ---------------------------------------------------------- search progress

PROGRESS_DDL = (
    "tuning_job_name string, objective_type string, window_start timestamp_ntz, jobs bigint, completed bigint, "
    "failed bigint, best double"
)
_PROGRESS_KEYS = ["tuning_job_name", "objective_type", "window_start"]


def run_search_progress_stream(
    spark: SparkSession, source_dir: str, output_dir: str, max_files: int | None = None
) -> DataFrame:
    """Follow each model search in steps of ten minutes of its candidates' creation.

    Counts and best values are kept in Spark's state store, one row per search, kind
    of objective and ten minutes. A candidate counts in its own ten minutes however
    late it arrives, so no watermark drops any. Each batch appends the rows that it
    changed; the newest row of each window is the valid one.
    """
    changes_dir = f"{output_dir}/progress"
    stream = table_stream(spark, source_dir, _schema(spark, TRAINING_JOBS_DDL), max_files)
    value = F.when(~F.isnan("final_objective_value"), F.col("final_objective_value"))
    status = F.col("training_job_status")
    windows = (
        stream.groupBy("tuning_job_name", "objective_type", F.window("creation_time", "10 minutes"))
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(status == "Completed").alias("completed"),
            F.count_if(status == "Failed").alias("failed"),
            F.max(value).alias("highest"),
            F.min(value).alias("lowest"),
        )
        .select(
            "tuning_job_name",
            "objective_type",
            F.col("window.start").alias("window_start"),
            "jobs",
            "completed",
            "failed",
            F.when(F.col("objective_type") == "Maximize", F.col("highest")).otherwise(F.col("lowest")).alias("best"),
        )
    )
    writer = windows.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: append_batch(batch, batch_id, changes_dir)
    )
    run_available(writer, f"{output_dir}/checkpoint")
    latest = batch_rows(spark, changes_dir, PROGRESS_DDL).groupBy(*_PROGRESS_KEYS).agg(
        F.max_by(F.struct("jobs", "completed", "failed", "best"), BATCH).alias("last")
    )
    so_far = Window.partitionBy("tuning_job_name", "objective_type").orderBy("window_start")
    best = F.when(F.col("objective_type") == "Maximize", F.max("last.best").over(so_far)).otherwise(
        F.min("last.best").over(so_far)
    )
    return latest.select(*_PROGRESS_KEYS, "last.jobs", "last.completed", "last.failed", best.alias("best_so_far"))


def search_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates created and the best value so far, per search and ten minutes."""
    return run_search_progress_stream(
        spark, stored_table(data_dir, "training_jobs"), new_output_dir(spark, "search-progress-stream")
    )


SEARCH_PROGRESS_STREAM_SQL = """
WITH w AS (
  SELECT tuning_job_name, objective_type, time_bucket(INTERVAL '10 minutes', creation_time) AS window_start,
         count(*) AS jobs, count(*) FILTER (training_job_status = 'Completed') AS completed,
         count(*) FILTER (training_job_status = 'Failed') AS failed,
         max(final_objective_value) FILTER (NOT isnan(final_objective_value)) AS highest,
         min(final_objective_value) FILTER (NOT isnan(final_objective_value)) AS lowest
  FROM training_jobs GROUP BY ALL)
SELECT tuning_job_name, objective_type, window_start, jobs, completed, failed,
       CASE WHEN objective_type = 'Maximize' THEN max(highest) OVER s ELSE min(lowest) OVER s END AS best_so_far
FROM w WINDOW s AS (PARTITION BY tuning_job_name, objective_type ORDER BY window_start)
"""


__all__ = [
    "census_clean_stream",
    "census_stream_score_job",
    "leaderboard_stream",
    "recon_diff_stream",
    "scored_stream_accuracy",
    "search_progress_stream",
    "text_diff_stream",
]
