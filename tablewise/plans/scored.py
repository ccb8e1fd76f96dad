"""Evaluation of an external scorer's output for the census test file.

The scorer wrote one text line per scored test line, keyed by ``line_id``.
Its lines are parsed into class codes with built-in string functions, reduced
to one row per ``line_id`` (count, distinct codes, NULL seen) by a partial
aggregation, and joined once to the truth rows. A line scored many times
costs one partial row per task, not one row per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.text import SIGNED_DIGITS, strip_ws
from tablewise.operators.encode import unpivot_values
from tablewise.operators.evaluate import confusion_matrix
from tablewise.plans.census_data import CENSUS_CLEAN_SQL, CENSUS_SPEC, clean_rows
from tablewise.session import materialize, new_output_dir, read_table
from tablewise.sources.census import KNOWN_LABELS, LABEL, LABEL_HIGH, LABEL_LOW, TEST_FILE

LABEL_CODES = {LABEL_LOW: 0, LABEL_HIGH: 1}


def parse_codes(lines: DataFrame) -> DataFrame:
    """``line_id, line, code``: the integer in each line after stripping white
    space and one final literal '.0'; NULL when no optionally signed digits remain."""
    text = F.regexp_replace(strip_ws(F.col("line")), r"\.0$", "")
    return lines.select("line_id", "line", F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int")).alias("code"))


def truth_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned census.test rows with a known label, and its code."""
    clean = clean_rows(spark, data_dir).where((F.col("file") == TEST_FILE) & F.col(LABEL).isin(*KNOWN_LABELS))
    code = F.when(F.col(LABEL) == LABEL_HIGH, 1).otherwise(0)
    return clean.withColumn("label_code", code)


def attach(truth: DataFrame, codes: DataFrame) -> DataFrame:
    """Each truth row with its scoring status and predicted code."""
    per_line = codes.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct("code").alias("_codes"),
        F.max(F.col("code").isNull()).alias("_has_null"),
        F.min("code").alias("_code"),
    )
    joined = truth.join(per_line, "line_id", "left")
    status = (
        F.when(F.col("_lines").isNull(), "unscored")
        .when(F.col("_codes") >= 2, "conflict")
        .when((F.col("_codes") == 1) & ~F.col("_has_null") & F.col("_code").isin(0, 1), "scored")
        .otherwise("invalid")
    )
    with_status = joined.withColumn("status", status)
    predicted = F.when(F.col("status") == "scored", F.col("_code"))
    return with_status.withColumn("predicted_code", predicted.cast("int")).withColumn(
        "predicted_label",
        F.when(F.col("predicted_code") == 0, LABEL_LOW).when(F.col("predicted_code") == 1, LABEL_HIGH),
    ).drop("_lines", "_codes", "_has_null", "_code")


def _attached(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = parse_codes(read_table(spark, data_dir, "scored_lines"))
    return attach(truth_rows(spark, data_dir), codes)


def evaluation(attached: DataFrame, orphans: DataFrame, orphan_weight: str | None = None) -> DataFrame:
    """Coverage and accuracy of the scorer in one row. ``orphans`` holds the
    scored lines without a truth row (pre-counted in ``orphan_weight`` if given).

    Truth rows and orphan lines are stacked and reduced by one aggregation.
    """
    weight = F.col(orphan_weight).cast("bigint") if orphan_weight else F.lit(1).cast("bigint")
    stacked = attached.select(
        "status",
        (F.col("predicted_code") == F.col("label_code")).alias("hit"),
        F.lit(0).cast("bigint").alias("orphan"),
    ).unionByName(
        orphans.select(
            F.lit(None).cast("string").alias("status"), F.lit(None).cast("boolean").alias("hit"), weight.alias("orphan")
        )
    )
    status = F.col("status")
    scored = status == "scored"
    summary = stacked.agg(
        F.count_if(status.isNotNull()).alias("test_rows"),
        F.count_if(scored).alias("scored_rows"),
        F.count_if(status == "unscored").alias("unscored_rows"),
        F.count_if(status.isin("invalid", "conflict")).alias("invalid_rows"),
        F.coalesce(F.sum("orphan"), F.lit(0)).alias("orphan_lines"),
        F.count_if(scored & F.col("hit")).alias("correct"),
    )
    accuracy = F.try_divide(F.col("correct").cast("double"), F.col("scored_rows").cast("double"))
    return summary.select(
        F.col("test_rows").cast("bigint"),
        F.col("scored_rows").cast("bigint"),
        F.col("unscored_rows").cast("bigint"),
        F.col("invalid_rows").cast("bigint"),
        F.col("orphan_lines").cast("bigint"),
        F.col("correct").cast("bigint"),
        accuracy.alias("accuracy"),
        (F.lit(1.0) - accuracy).alias("error"),
    )


def scored_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorer output line as an integer class code (or NULL)."""
    return parse_codes(read_table(spark, data_dir, "scored_lines"))


def scored_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every census test row paired with the scorer's prediction and status."""
    return _attached(spark, data_dir).select(
        "line_id", F.col(LABEL).alias("label"), "predicted_code", "predicted_label", "status"
    )


def scored_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored test rows counted by actual and predicted class, zeros included."""
    scored = _attached(spark, data_dir).where(F.col("status") == "scored")
    return confusion_matrix(scored.select(F.col(LABEL).alias("label"), "predicted_label"), KNOWN_LABELS)


def scored_rate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted versus actual share of >50K per categorical feature value."""
    scored = _attached(spark, data_dir).where(F.col("status") == "scored")
    long = unpivot_values(scored, list(CENSUS_SPEC.categorical), ids=["predicted_code", "label_code"])
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("predicted_code").cast("double")).alias("mean_predicted"),
            F.avg(F.col("label_code").cast("double")).alias("mean_actual"),
        )
    )


def run_scored_evaluation_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Pair the scorer's output with the truth, write the unscored rows and
    orphan lines, and return the coverage and accuracy row."""
    lines = read_table(spark, data_dir, "scored_lines")
    truth = truth_rows(spark, data_dir)
    attached = materialize(attach(truth, parse_codes(lines)), f"{output_dir}/attached")
    orphans = lines.join(truth.select("line_id"), "line_id", "left_anti")
    orphans = materialize(orphans, f"{output_dir}/orphan_lines")
    attached.where(F.col("status") == "unscored").select("line_id", LABEL).write.parquet(f"{output_dir}/unscored")
    return materialize(evaluation(attached, orphans), f"{output_dir}/evaluation")


def scored_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and accuracy of the external scorer on the census test file."""
    return run_scored_evaluation_job(spark, data_dir, new_output_dir(spark, "scored-evaluation"))


# ------------------------------------------------------ reference SQL (DuckDB)

_WS = r"[ \t\n\x0B\f\r]"
SCORED_PARSE_SQL = f"""
SELECT line_id, line,
  CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS INTEGER) END AS code
FROM (SELECT line_id, line,
        regexp_replace(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), '\\.0$', '') AS t FROM scored_lines)
"""

_ATTACH_CTE = f"""
WITH truth AS (SELECT *, CASE WHEN label = '>50K' THEN 1 ELSE 0 END AS label_code
               FROM ({CENSUS_CLEAN_SQL}) WHERE file = 'census.test' AND label IN ('<=50K', '>50K')),
codes AS ({SCORED_PARSE_SQL}),
per_line AS (SELECT line_id, count(*) AS n, count(DISTINCT code) AS nd, bool_or(code IS NULL) AS has_null,
                    min(code) AS mc FROM codes GROUP BY line_id),
att AS (
  SELECT t.*, CASE WHEN p.n IS NULL THEN 'unscored' WHEN p.nd >= 2 THEN 'conflict'
                   WHEN p.nd = 1 AND NOT p.has_null AND p.mc IN (0, 1) THEN 'scored' ELSE 'invalid' END AS status,
         p.mc
  FROM truth t LEFT JOIN per_line p USING (line_id)),
a AS (SELECT *, CAST(CASE WHEN status = 'scored' THEN mc END AS INTEGER) AS predicted_code,
             CASE WHEN status = 'scored' AND mc = 0 THEN '<=50K' WHEN status = 'scored' AND mc = 1 THEN '>50K' END
               AS predicted_label FROM att)
"""

SCORED_ATTACH_SQL = _ATTACH_CTE + "SELECT line_id, label, predicted_code, predicted_label, status FROM a"

SCORED_CONFUSION_SQL = _ATTACH_CTE + """,
cells AS (SELECT * FROM (VALUES ('<=50K'), ('>50K')) x(label), (VALUES ('<=50K'), ('>50K')) y(predicted_label)),
counts AS (SELECT label, predicted_label, count(*) AS n FROM a WHERE status = 'scored' GROUP BY ALL)
SELECT c.label, c.predicted_label, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM cells c LEFT JOIN counts USING (label, predicted_label)
"""

SCORED_RATE_BY_VALUE_SQL = (
    _ATTACH_CTE
    + ", long AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", \"{c}\" AS value, predicted_code, label_code FROM a WHERE status = 'scored'"
        for c in CENSUS_SPEC.categorical
    )
    + ") SELECT \"column\", value, count(*) AS n, avg(CAST(predicted_code AS DOUBLE)) AS mean_predicted,"
    " avg(CAST(label_code AS DOUBLE)) AS mean_actual FROM long WHERE value IS NOT NULL GROUP BY ALL"
)

SCORED_EVALUATION_JOB_SQL = _ATTACH_CTE + """,
s AS (SELECT count(*) AS test_rows, count(*) FILTER (WHERE status = 'scored') AS scored_rows,
             count(*) FILTER (WHERE status = 'unscored') AS unscored_rows,
             count(*) FILTER (WHERE status IN ('invalid', 'conflict')) AS invalid_rows,
             count(*) FILTER (WHERE status = 'scored' AND predicted_code = label_code) AS correct FROM a),
o AS (SELECT count(*) AS orphan_lines FROM scored_lines WHERE line_id NOT IN (SELECT line_id FROM truth))
SELECT CAST(test_rows AS BIGINT) AS test_rows, CAST(scored_rows AS BIGINT) AS scored_rows,
       CAST(unscored_rows AS BIGINT) AS unscored_rows, CAST(invalid_rows AS BIGINT) AS invalid_rows,
       CAST(orphan_lines AS BIGINT) AS orphan_lines, CAST(correct AS BIGINT) AS correct,
       CASE WHEN scored_rows > 0 THEN correct / scored_rows END AS accuracy,
       CASE WHEN scored_rows > 0 THEN 1 - correct / scored_rows END AS error
FROM s, o
"""
