"""Census data preparation and data checks, before any model is trained.

Every function here is one declarative plan over ``census_lines``: a narrow
projection that parses and cleans each line, then (where needed) one
aggregation. Catalyst prunes the scan to the three input columns and the
aggregations combine map-side, so repeated lines and dominant categories do
not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.diff import ranked_copies
from tablewise.operators.encode import frequency_codes, sorted_codes, unpivot_values
from tablewise.operators.features import FeatureSpec
from tablewise.session import new_output_dir, read_table
from tablewise.sources import census
from tablewise.sources.census import (
    CENSUS_COLUMNS,
    LABEL,
    LABEL_HIGH,
    NUMERIC_COLUMNS,
    TEST_FILE,
    TEXT_COLUMNS,
    TRAIN_FILE,
)

# Feature roles of the census models: 11 of the 14 non-label columns.
CENSUS_SPEC = FeatureSpec.from_columns(CENSUS_COLUMNS, LABEL, NUMERIC_COLUMNS).exclude(
    "fnlwgt", "education-num", "relationship"
)
CONTINUOUS_GRID_COLUMNS = list(CENSUS_SPEC.continuous)


def census_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_lines").select("line_id", "file", "line")


def store_census_files(spark: SparkSession, train_path: str, test_path: str, data_dir: str) -> None:
    """Store the two raw census files as the ``census_lines`` table of ``data_dir``.

    Every line gets an id that is unique and rises in file order; the ids are
    written once, so all later jobs see the same.
    """
    files = {TRAIN_FILE: train_path, TEST_FILE: test_path}
    parts = [spark.read.text(path).select(F.lit(name).alias("file"), F.col("value").alias("line")) for name, path in files.items()]
    lines = parts[0].unionByName(parts[1]).select(F.monotonically_increasing_id().alias("line_id"), "file", "line")
    lines.write.parquet(f"{data_dir.rstrip('/')}/census_lines.parquet")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.clean_lines(census_lines(spark, data_dir))


def usable(df: DataFrame, spec: FeatureSpec = CENSUS_SPEC) -> DataFrame:
    """Rows whose label and every feature of ``spec`` are non-NULL."""
    cond = F.col(f"`{spec.label}`").isNotNull()
    for c in spec.features:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return df.where(cond)


def usable_flag(spec: FeatureSpec = CENSUS_SPEC):
    cond = F.col(f"`{spec.label}`").isNotNull()
    for c in spec.features:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return cond


class PreparedCensus:
    """Census rows cleaned once and written, with a ``usable`` flag.

    Jobs that read the rows several times (fitting, scoring, reports) start
    from this table: the parsing runs once in parallel, and every later
    selection is a column filter the Parquet reader applies itself.
    """

    def __init__(self, clean: DataFrame):
        self.clean = clean

    @property
    def train(self) -> DataFrame:
        return self.clean.where((F.col("file") == TRAIN_FILE) & F.col("usable")).drop("usable")

    @property
    def test(self) -> DataFrame:
        return self.clean.where((F.col("file") == TEST_FILE) & F.col("usable")).drop("usable")

    @property
    def usable_rows(self) -> DataFrame:
        return self.clean.where(F.col("usable")).drop("usable")

    @property
    def labelled(self) -> DataFrame:
        return self.clean.where(F.col(LABEL).isNotNull()).drop("usable")


def prepare_census(spark: SparkSession, data_dir: str, output_dir: str) -> PreparedCensus:
    """Clean every census line once into ``<output_dir>/census_clean``."""
    from tablewise.session import materialize

    clean = clean_rows(spark, data_dir).withColumn("usable", usable_flag())
    return PreparedCensus(materialize(clean, f"{output_dir}/census_clean"))


def usable_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(clean_rows(spark, data_dir).where(F.col("file") == TRAIN_FILE))


def usable_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(clean_rows(spark, data_dir).where(F.col("file") == TEST_FILE))


# ---------------------------------------------------------------- queries


def census_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless census lines as positional text columns, blank lines dropped."""
    return census.parse_lines(census_lines(spark, data_dir))


def census_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed census rows: stripped, named, numbers read, label dots removed."""
    return clean_rows(spark, data_dir)


def census_bad_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine: each failing line with its first failing reason.

    The failing lines are written (with their text) to a quarantine folder,
    then the returned table is read back from it.
    """
    out = quarantine_dir or new_output_dir(spark, "census-quarantine")
    lines = census_lines(spark, data_dir)
    quarantined = lines.select(
        "line_id", "file", "line", census.bad_line_reason(F.col("line")).alias("reason")
    ).where(F.col("reason").isNotNull())
    quarantined.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("line_id", "file", "reason")


def census_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named data checks over the raw lines, one pass-or-fail row per check.

    One pass: each line is checked where it is read and counted by its file and
    digest, so no text is shuffled, and one global aggregation sums the five
    failure counts.
    """
    checked = census_lines(spark, data_dir).select(
        "file",
        F.sha2(F.col("line").cast("binary"), 256).alias("digest"),
        *[check.alias(name) for name, check in census.line_checks(F.col("line")).items()],
    )
    # The checks depend on the line alone, so they split no group of equal lines.
    grouped = checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("n"))
    checks = {name: F.col(name) for name in checked.columns[2:]}
    non_empty = ~checks["empty"]
    n = F.col("n")

    def weighted(cond, value=n):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")

    names = ["lines_not_empty", "fifteen_fields", "numbers_readable", "label_known", "lines_not_repeated"]
    counts = grouped.agg(
        weighted(checks["empty"]).alias(names[0]),
        weighted(non_empty & checks["field_count"]).alias(names[1]),
        weighted(non_empty & checks["bad_number"]).alias(names[2]),
        weighted(non_empty & checks["bad_label"]).alias(names[3]),
        # Rows beyond the first copy of each (file, line): rows minus distinct lines.
        weighted(non_empty, n - 1).alias(names[4]),
    )
    return check_report(counts.unpivot([], names, "function_name", "failing"))


def check_report(failures: DataFrame) -> DataFrame:
    """Test-report rows from ``(function_name, failing)`` counts."""
    status = F.col("failing") == 0
    return failures.select(
        "function_name",
        F.when(status, F.lit("Test passed."))
        .otherwise(F.format_string("Test failed: %d failing lines.", F.col("failing")))
        .alias("message"),
        status.alias("status"),
        F.lit(True).alias("executed"),
        F.col("failing").cast("bigint").alias("failing"),
    )


def census_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, clean rows, usable rows, mean age, capital gain, high share.

    One scan and one aggregation: blank lines are kept but flagged, and
    contribute only to the line count.
    """
    clean = census.clean_parsed(census.parse_lines(census_lines(spark, data_dir), keep_blank=True))
    kept = ~F.col("is_blank")
    usable_flag = kept & F.col(f"`{LABEL}`").isNotNull()
    for c in CENSUS_SPEC.features:
        usable_flag = usable_flag & F.col(f"`{c}`").isNotNull()
    return clean.groupBy("file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(kept).cast("bigint").alias("clean_rows"),
        F.count_if(usable_flag).cast("bigint").alias("usable_rows"),
        F.avg(F.when(kept, F.col("age"))).alias("mean_age"),
        F.sum(F.when(kept, F.col("`capital-gain`"))).alias("capital_gain_sum"),
        F.avg(F.when(kept & F.col(LABEL).isNotNull(), (F.col(LABEL) == LABEL_HIGH).cast("double"))).alias(
            "high_share"
        ),
    )


def census_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines occurring two or more times within the same file."""
    from tablewise.functions.text import has_text

    return (
        census_lines(spark, data_dir)
        .where(has_text("line"))
        .groupBy("file", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def census_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and column: filled, NULL, '?' and distinct value counts."""
    clean = clean_rows(spark, data_dir)
    long = unpivot_values(clean, CENSUS_COLUMNS, ids=["file"])
    is_text = ~F.col("column").isin(*NUMERIC_COLUMNS)
    return long.groupBy("file", "column").agg(
        F.count("value").alias("filled"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(is_text & (F.col("value") == "?")).alias("unknown"),
        F.count_distinct("value").alias("distinct_values"),
    )


def census_approx_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates of all 15 cleaned columns in one pass.

    ``rsd`` is the relative standard deviation of each estimate; 0.01 keeps
    the error well inside 5%. The sketches merge map-side, so only one small
    register array per task and column crosses the network.
    """
    clean = clean_rows(spark, data_dir)
    wide = clean.agg(
        *[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(c) for c in CENSUS_COLUMNS]
    )
    return wide.unpivot([], CENSUS_COLUMNS, "column", "distinct_estimate").select(
        "column", F.col("distinct_estimate").cast("bigint").alias("distinct_estimate")
    )


QUANTILE_COLUMNS = ["age", "fnlwgt", "capital-gain", "capital-loss", "hours-per-week"]
QUANTILE_PROBABILITIES = [0.25, 0.5, 0.75, 0.9, 0.99]


def census_approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles and upper percentiles of the measured columns in one pass.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error
    is at most ``N / accuracy`` (here 0.0001 N), far inside 0.01 N.
    """
    clean = clean_rows(spark, data_dir)
    columns = QUANTILE_COLUMNS
    wide = clean.agg(
        *[
            F.percentile_approx(F.col(f"`{c}`"), QUANTILE_PROBABILITIES, accuracy).alias(c)
            for c in columns
        ]
    )
    long = wide.unpivot([], columns, "column", "values")
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    return long.select(
        "column", F.explode(F.arrays_zip(probs.alias("p"), F.col("values").alias("value"))).alias("q")
    ).select("column", F.col("q.p").alias("p"), F.col("q.value").alias("value"))


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with ``train_usable`` / ``test_usable`` flags.

    Queries over usable rows aggregate with these flags (conditional counts)
    instead of filtering first: a filter on parsed fields would be pushed
    below the parse and evaluate it twice, while a flag is computed once in
    the same projection.
    """
    usable_now = usable_flag()
    return clean_rows(spark, data_dir).select(
        "*",
        (usable_now & (F.col("file") == TRAIN_FILE)).alias("train_usable"),
        (usable_now & (F.col("file") == TEST_FILE)).alias("test_usable"),
    )


def census_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the label and each categorical feature, fitted on usable
    training rows by descending frequency (ties by value)."""
    rows = flagged_rows(spark, data_dir)
    return frequency_codes(rows, [LABEL, *CENSUS_SPEC.categorical], flag="train_usable").select(
        "column", "value", "n", "code"
    )


def shared_vocabulary(labelled: DataFrame) -> DataFrame:
    """Dense codes by value of the label and each text column over the given
    (labelled) rows of both files."""
    return sorted_codes(labelled, [LABEL, *TEXT_COLUMNS]).select("column", "value", "code")


def census_shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense code per value of the label and each text column, shared by
    both files and ordered by value."""
    return shared_vocabulary(clean_rows(spark, data_dir).where(F.col(LABEL).isNotNull()))


def census_label_rate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of >50K per value of each categorical feature (training)."""
    rows = flagged_rows(spark, data_dir)
    long = unpivot_values(rows, list(CENSUS_SPEC.categorical), ids=[LABEL, "train_usable"])
    keep = F.col("train_usable")
    counts = long.groupBy("column", "value").agg(
        F.count_if(keep).alias("n"),
        F.avg(F.when(keep, (F.col(LABEL) == LABEL_HIGH).cast("double"))).alias("high_share"),
    )
    return counts.where(F.col("n") > 0)


def census_grid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct training values of each continuous feature, with counts.

    Values are numbered by range partition, so no task holds a whole column."""
    rows = flagged_rows(spark, data_dir)
    long = rows.select("train_usable", *[F.col(f"`{c}`") for c in CONTINUOUS_GRID_COLUMNS]).unpivot(
        ["train_usable"], CONTINUOUS_GRID_COLUMNS, "column", "value"
    )
    counts = (
        long.groupBy("column", "value")
        .agg(F.count_if(F.col("train_usable")).alias("n"))
        .where(F.col("n") > 0)
    )
    numbered = ranked_copies(counts.withColumn("_one", F.lit(1)), ["column"], ["value"], "_one")
    return numbered.select("column", "value", "n", F.col("start").cast("int").alias("position"))


def census_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test values of each categorical feature never seen in training, with
    their usable test rows: the categories the models code as unseen."""
    rows = flagged_rows(spark, data_dir)
    long = unpivot_values(rows, list(CENSUS_SPEC.categorical), ids=["train_usable", "test_usable"])
    per_value = long.groupBy("column", "value").agg(
        F.count_if(F.col("train_usable")).alias("train_rows"),
        F.count_if(F.col("test_usable")).alias("test_rows"),
    )
    return per_value.where((F.col("train_rows") == 0) & (F.col("test_rows") > 0)).select(
        "column", "value", "test_rows"
    )


def drift(clean: DataFrame) -> DataFrame:
    """How far each feature's and the label's values moved between the two files.

    For the label and categorical features ``distance`` is half the summed
    difference of the values' shares; for continuous ones the largest gap
    between the two running shares. It is NULL for a column that one file
    leaves empty.
    """
    in_file = {"train": F.col("file") == TRAIN_FILE, "test": F.col("file") == TEST_FILE}

    def shares(columns: list[str], rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        counts = (
            rows.unpivot(["file"], columns, "column", "value")
            .where(F.col("value").isNotNull())
            .groupBy("column", "value")
            .agg(*[F.count_if(here).alias(f"{name}_n") for name, here in in_file.items()])
        )
        totals = counts.groupBy("column").agg(*[F.sum(f"{name}_n").alias(f"{name}_rows") for name in in_file])
        share = [F.try_divide(F.col(f"{name}_n").cast("double"), F.col(f"{name}_rows")) for name in in_file]
        return totals, counts.join(totals, "column").select("column", "value", (share[0] - share[1]).alias("gap"))

    texts, numbers = [LABEL, *CENSUS_SPEC.categorical], list(CENSUS_SPEC.continuous)
    quoted = lambda columns: [F.col(f"`{c}`") for c in columns]
    text_totals, text_gaps = shares(texts, clean.select("file", *quoted(texts)))
    number_totals, number_gaps = shares(numbers, clean.select("file", *quoted(numbers)))
    # ``start`` sums the gaps of all smaller values, plus one.
    running = ranked_copies(number_gaps, ["column"], ["value"], "gap").withColumn("gap", F.col("start") - 1 + F.col("gap"))
    distances = (
        text_gaps.groupBy("column")
        .agg((F.sum(F.abs("gap")) / 2).alias("distance"))
        .unionByName(running.groupBy("column").agg(F.max(F.abs("gap")).alias("distance")))
    )
    names = clean.sparkSession.createDataFrame([(c,) for c in [*texts, *numbers]], "column string")
    found = names.join(text_totals.unionByName(number_totals), "column", "left").join(distances, "column", "left")
    rows = [F.coalesce(f"{name}_rows", F.lit(0)).cast("bigint").alias(f"{name}_rows") for name in in_file]
    return found.select("column", *rows, F.least("distance", F.lit(1.0)).alias("distance")).withColumn(
        "distance", F.when((F.col("train_rows") > 0) & (F.col("test_rows") > 0), F.col("distance"))
    )


def census_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the test file's values have moved from the training file's."""
    return drift(clean_rows(spark, data_dir))


# ------------------------------------------------------ reference SQL (DuckDB)

_WS = r"[ \t\n\x0B\f\r]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _duck_clean_expr(i: int, name: str) -> str:
    raw = f"_c{i}"
    if name in NUMERIC_COLUMNS:
        t = f"regexp_replace({raw}, '^{_WS}+|{_WS}+$', '', 'g')"
        return f"CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN CAST({t} AS DOUBLE) END AS \"{name}\""
    stripped = f"regexp_replace({raw}, '^{_WS}+', '')"
    if name == LABEL:
        return f"regexp_replace({stripped}, '\\.', '', 'g') AS \"{name}\""
    return f"{stripped} AS \"{name}\""


CENSUS_PARSE_SQL = (
    "SELECT line_id, file, "
    + ", ".join(f"nullif(p[{i + 1}], '') AS _c{i}" for i in range(15))
    + " FROM (SELECT line_id, file, string_split(line, ',') AS p FROM census_lines"
    + f" WHERE regexp_matches(line, '[^ \\t\\n\\x0B\\f\\r]'))"
)

CENSUS_CLEAN_SQL = (
    "SELECT line_id, file, "
    + ", ".join(_duck_clean_expr(i, n) for i, n in enumerate(CENSUS_COLUMNS))
    + f" FROM ({CENSUS_PARSE_SQL})"
)

_USABLE = " AND ".join(f'"{c}" IS NOT NULL' for c in [LABEL, *CENSUS_SPEC.features])

_NUMERIC_OK = " AND ".join(
    f"coalesce(regexp_matches(regexp_replace(p[{CENSUS_COLUMNS.index(c) + 1}], '^{_WS}+|{_WS}+$', '', 'g'), '{_NUMBER}'), false)"
    for c in NUMERIC_COLUMNS
)
_LABEL_OK = (
    f"coalesce(regexp_replace(regexp_replace(p[15], '^{_WS}+|{_WS}+$', '', 'g'), '\\.', '', 'g') IN ('<=50K', '>50K'), false)"
)
_CHECKS_CTE = (
    "SELECT line_id, file, line, NOT regexp_matches(line, '[^ \\t\\n\\x0B\\f\\r]') AS is_empty,"
    " len(p) <> 15 AS bad_count,"
    f" NOT ({_NUMERIC_OK}) AS bad_number, NOT ({_LABEL_OK}) AS bad_label"
    " FROM (SELECT *, string_split(line, ',') AS p FROM census_lines)"
)

CENSUS_BAD_LINES_SQL = f"""
SELECT line_id, file,
  CASE WHEN is_empty THEN 'empty' WHEN bad_count THEN 'field_count'
       WHEN bad_number THEN 'bad_number' WHEN bad_label THEN 'bad_label' END AS reason
FROM ({_CHECKS_CTE})
WHERE is_empty OR bad_count OR bad_number OR bad_label
"""

CENSUS_CHECKS_SQL = f"""
WITH c AS ({_CHECKS_CTE}),
counts AS (
  SELECT 'lines_not_empty' AS function_name, count(*) FILTER (WHERE is_empty) AS failing FROM c
  UNION ALL SELECT 'fifteen_fields', count(*) FILTER (WHERE NOT is_empty AND bad_count) FROM c
  UNION ALL SELECT 'numbers_readable', count(*) FILTER (WHERE NOT is_empty AND bad_number) FROM c
  UNION ALL SELECT 'label_known', count(*) FILTER (WHERE NOT is_empty AND bad_label) FROM c
  UNION ALL SELECT 'lines_not_repeated',
    (SELECT count(*) FROM c WHERE NOT is_empty) - (SELECT count(*) FROM (SELECT DISTINCT file, line FROM c WHERE NOT is_empty))
)
SELECT function_name,
  CASE WHEN failing = 0 THEN 'Test passed.' ELSE 'Test failed: ' || failing || ' failing lines.' END AS message,
  failing = 0 AS status, true AS executed, CAST(failing AS BIGINT) AS failing
FROM counts
"""

CENSUS_TOTALS_SQL = f"""
WITH clean AS ({CENSUS_CLEAN_SQL}),
per_clean AS (
  SELECT file, count(*) AS clean_rows, count(*) FILTER (WHERE {_USABLE}) AS usable_rows,
         avg(age) AS mean_age, sum("capital-gain") AS capital_gain_sum,
         avg(CASE WHEN label IS NOT NULL THEN CAST(label = '>50K' AS DOUBLE) END) AS high_share
  FROM clean GROUP BY file),
per_lines AS (SELECT file, count(*) AS lines FROM census_lines GROUP BY file)
SELECT l.file, l.lines, coalesce(c.clean_rows, 0) AS clean_rows, coalesce(c.usable_rows, 0) AS usable_rows,
       c.mean_age, c.capital_gain_sum, c.high_share
FROM per_lines l LEFT JOIN per_clean c USING (file)
"""

CENSUS_REPEATED_LINES_SQL = """
SELECT file, line, count(*) AS n FROM census_lines
WHERE regexp_matches(line, '[^ \\t\\n\\x0B\\f\\r]')
GROUP BY file, line HAVING count(*) > 1
"""

_CAT = [LABEL, *CENSUS_SPEC.categorical]

CENSUS_CATEGORY_CODES_SQL = (
    f"WITH u AS (SELECT * FROM ({CENSUS_CLEAN_SQL}) WHERE file = 'census.data' AND {_USABLE}), "
    "long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", \"{c}\" AS value FROM u" for c in _CAT)
    + "), counts AS (SELECT \"column\", value, count(*) AS n FROM long GROUP BY ALL) "
    "SELECT \"column\", value, n, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY n DESC, value) - 1 AS INTEGER) AS code FROM counts"
)

CENSUS_SHARED_VOCABULARY_SQL = (
    f"WITH u AS (SELECT * FROM ({CENSUS_CLEAN_SQL}) WHERE label IS NOT NULL), "
    "long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", \"{c}\" AS value FROM u" for c in [LABEL, *TEXT_COLUMNS])
    + "), d AS (SELECT DISTINCT \"column\", value FROM long WHERE value IS NOT NULL) "
    "SELECT \"column\", value, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY value) - 1 AS INTEGER) AS code FROM d"
)

CENSUS_LABEL_RATE_BY_VALUE_SQL = (
    f"WITH u AS (SELECT * FROM ({CENSUS_CLEAN_SQL}) WHERE file = 'census.data' AND {_USABLE}), "
    "long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", \"{c}\" AS value, label FROM u" for c in CENSUS_SPEC.categorical)
    + ") SELECT \"column\", value, count(*) AS n, avg(CAST(label = '>50K' AS DOUBLE)) AS high_share FROM long GROUP BY ALL"
)

CENSUS_GRID_VALUES_SQL = (
    f"WITH u AS (SELECT * FROM ({CENSUS_CLEAN_SQL}) WHERE file = 'census.data' AND {_USABLE}), "
    "long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", \"{c}\" AS value FROM u" for c in CONTINUOUS_GRID_COLUMNS)
    + "), counts AS (SELECT \"column\", value, count(*) AS n FROM long GROUP BY ALL) "
    "SELECT \"column\", value, n, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY value) AS INTEGER) AS position FROM counts"
)

CENSUS_COLUMN_PROFILE_SQL = (
    f"WITH clean AS ({CENSUS_CLEAN_SQL}), long AS ("
    + " UNION ALL ".join(
        f"SELECT file, '{c}' AS \"column\", CAST(\"{c}\" AS VARCHAR) AS value FROM clean" for c in CENSUS_COLUMNS
    )
    + ") SELECT file, \"column\", count(value) AS filled, count(*) FILTER (WHERE value IS NULL) AS nulls,"
    " count(*) FILTER (WHERE value = '?' AND \"column\" NOT IN ("
    + ", ".join(f"'{c}'" for c in NUMERIC_COLUMNS)
    + ")) AS unknown, count(DISTINCT value) AS distinct_values FROM long GROUP BY ALL"
)

CENSUS_UNSEEN_CATEGORIES_SQL = (
    f"WITH u AS (SELECT * FROM ({CENSUS_CLEAN_SQL}) WHERE {_USABLE}), "
    "long AS ("
    + " UNION ALL ".join(f"SELECT file, '{c}' AS \"column\", \"{c}\" AS value FROM u" for c in CENSUS_SPEC.categorical)
    + "), tr AS (SELECT DISTINCT \"column\", value FROM long WHERE file = 'census.data') "
    "SELECT \"column\", value, count(*) AS test_rows FROM long WHERE file = 'census.test' "
    "AND NOT EXISTS (SELECT 1 FROM tr WHERE tr.\"column\" = long.\"column\" AND tr.value = long.value) GROUP BY ALL"
)

_CONTINUOUS = list(CENSUS_SPEC.continuous)

CENSUS_DRIFT_SQL = (
    f"WITH clean AS MATERIALIZED ({CENSUS_CLEAN_SQL}), long AS ("
    + " UNION ALL ".join(f"SELECT file, '{c}' AS \"column\", \"{c}\" AS value, NULL AS number FROM clean" for c in _CAT)
    + " UNION ALL "
    + " UNION ALL ".join(f"SELECT file, '{c}', CAST(\"{c}\" AS VARCHAR), \"{c}\" FROM clean" for c in _CONTINUOUS)
    + "), names AS (SELECT DISTINCT \"column\" FROM long), counts AS ("
    "SELECT \"column\", value, number, count(*) FILTER (WHERE file = 'census.data') AS a,"
    " count(*) FILTER (WHERE file = 'census.test') AS b FROM long WHERE value IS NOT NULL GROUP BY ALL), "
    "totals AS (SELECT \"column\", sum(a) AS ta, sum(b) AS tb FROM counts GROUP BY ALL), "
    "gaps AS (SELECT \"column\", number, ta, tb, a / ta - b / tb AS gap,"
    " sum(a) OVER w / ta - sum(b) OVER w / tb AS running FROM counts JOIN totals USING (\"column\")"
    " WINDOW w AS (PARTITION BY \"column\" ORDER BY number)) "
    "SELECT n.\"column\", CAST(coalesce(any_value(ta), 0) AS BIGINT) AS train_rows,"
    " CAST(coalesce(any_value(tb), 0) AS BIGINT) AS test_rows,"
    " CASE WHEN any_value(ta) > 0 AND any_value(tb) > 0 THEN"
    " CASE WHEN count(number) > 0 THEN max(abs(running)) ELSE sum(abs(gap)) / 2 END END AS distance"
    " FROM names n LEFT JOIN gaps g USING (\"column\") GROUP BY ALL"
)
