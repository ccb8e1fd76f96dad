"""How good the external scorer is, and whether the census forest is better: with the
range that chance alone explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.resampling import resampled_range
from tablewise.plans import census_model as cm
from tablewise.plans import scored
from tablewise.plans.census_data import CENSUS_SPEC, prepare_census
from tablewise.session import materialize, new_output_dir, read_table
from tablewise.sources.census import LABEL


def _by_group(rows: DataFrame, *counts) -> DataFrame:
    """Counts over all rows and over the rows of every value of every category."""
    groups = [F.struct(F.lit("all").alias("column"), F.lit("all").alias("value"))]
    groups += [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in CENSUS_SPEC.categorical]
    kept = [c for c in rows.columns if c not in CENSUS_SPEC.categorical]
    long = rows.select(*kept, F.inline(F.array(*groups))).where(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"), *counts)


def _attached(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = scored.parse_codes(read_table(spark, data_dir, "scored_lines"))
    return scored.attach(scored.truth_rows(spark, data_dir), codes)


def scored_accuracy_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external scorer's accuracy on scored test rows, overall and for every value
    of every category, with the 95% range it would have on redrawn rows."""
    rows = _attached(spark, data_dir).where("status = 'scored'").select(
        *[F.col(f"`{c}`") for c in CENSUS_SPEC.categorical], (F.col("predicted_label") == F.col(LABEL)).alias("right")
    )
    counts = _by_group(rows, F.count_if("right").alias("correct"))
    ranged = counts.withColumn("_range", resampled_range(F.col("n_rows"), F.col("correct")))
    return ranged.select(
        "column",
        "value",
        "n_rows",
        "correct",
        (F.col("correct") / F.col("n_rows")).alias("accuracy"),
        F.col("_range.low").alias("accuracy_low"),
        F.col("_range.high").alias("accuracy_high"),
    )


def run_census_challenger(spark: SparkSession, input_dir: str, output_dir: str, seed: int = cm.SEED) -> DataFrame:
    """Compare the external scorer with the census forest on the rows both predict.

    Both predictions are written side by side to ``<output_dir>/predictions``, the number
    of test rows that only one of them predicts to ``<output_dir>/one_sided``.
    """
    data = prepare_census(spark, input_dir, output_dir)
    forest = cm.fit_census_forest(data.train, seed)
    own = forest.score(data.test).select("line_id", F.col("predicted_label").alias("forest_label"))
    attached = _attached(spark, input_dir).select(
        "line_id",
        *[F.col(f"`{c}`") for c in CENSUS_SPEC.categorical],
        F.col(LABEL).alias("label"),
        F.col("predicted_label").alias("external_label"),
    )
    both = materialize(attached.join(own, "line_id", "left"), f"{output_dir}/predictions")
    external, forest_label = F.col("external_label"), F.col("forest_label")
    both.agg(
        F.count_if(external.isNotNull() & forest_label.isNull()).alias("external_only"),
        F.count_if(external.isNull() & forest_label.isNotNull()).alias("forest_only"),
    ).write.parquet(f"{output_dir}/one_sided")

    rows = both.where(external.isNotNull() & forest_label.isNotNull()).select(
        *[F.col(f"`{c}`") for c in CENSUS_SPEC.categorical],
        (external == F.col("label")).alias("e"),
        (forest_label == F.col("label")).alias("f"),
    )
    counts = _by_group(
        rows,
        F.count_if("e").alias("external_right"),
        F.count_if("f").alias("forest_right"),
        F.count_if(F.col("e") & F.col("f")).alias("both_right"),
    )
    n, e, f, b = (F.col(c) for c in ("n_rows", "external_right", "forest_right", "both_right"))
    ranged = counts.withColumn("_range", resampled_range(n, f - b, e - b, seed))
    low, high = F.col("_range.low"), F.col("_range.high")
    return ranged.select(
        *counts.columns,
        ((f - e) / n).alias("gain"),
        low.alias("gain_low"),
        high.alias("gain_high"),
        F.when(low > 0, "forest").when(high < 0, "external").otherwise("open").alias("better"),
    )


def census_challenger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the external scorer or the census forest predicts better, per group."""
    return run_census_challenger(spark, data_dir, new_output_dir(spark, "census-challenger"))
