"""Category dictionaries as tables: ``(column, value, [n,] code)``.

Both encoders unpivot the chosen string columns into ``(column, value)``
pairs and aggregate them, so one scan and one small shuffle serve every
column at once (instead of one job per column). Map-side partial
aggregation collapses repeated values before the shuffle, so a value held by
a third of all rows costs one partial count per task. The final numbering
window is partitioned by column and only sees each column's distinct values:
a vocabulary, which is model-sized by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unpivot_values(df: DataFrame, columns: list[str], ids: list[str] | None = None) -> DataFrame:
    """Long form ``(*ids, column, value)`` of the given columns, cast to string."""
    ids = ids or []
    wide = df.select(*ids, *[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    return wide.unpivot(ids, columns, "column", "value")


def frequency_codes(df: DataFrame, columns: list[str], flag: str | None = None) -> DataFrame:
    """Codes by descending frequency, ties by ascending value (code points).

    One row per column and distinct non-NULL value: ``column, value, n, code``;
    code 0 is the most frequent value. This is the order ``StringIndexer``
    uses with ``stringOrderType='frequencyDesc'``. With ``flag``, only rows
    where that boolean column is true are counted (a conditional count, so no
    filter is pushed into the input's projection).
    """
    ids = [flag] if flag else []
    counted = F.count_if(F.col(flag)) if flag else F.count(F.lit(1))
    counts = (
        unpivot_values(df, columns, ids=ids)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(counted.alias("n"))
        .where(F.col("n") > 0)
    )
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def sorted_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Dense codes by ascending value: ``column, value, code`` (0-based)."""
    distinct = (
        unpivot_values(df, columns)
        .where(F.col("value").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("column").orderBy(F.col("value").asc())
    return distinct.withColumn("code", (F.row_number().over(order) - 1).cast("int"))
