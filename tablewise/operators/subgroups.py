"""Subgroups of rows in which errors pile up.

A subgroup is described by values of one or more columns. The search goes level by
level: only descriptions of large subgroups are extended, as an extension never
holds more rows. At most ``1 / min_share`` subgroups of that size fit into one set
of columns, so the tables of large subgroups stay small however many rows there are.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import shared_root


def error_subgroups(rows: DataFrame, columns: list[str], wrong: str, min_share: float = 0.01) -> DataFrame:
    """Subgroups with a higher share of errors than any wider one around them.

    ``wrong`` marks errors. A subgroup counts when it holds at least ``min_share`` of
    all rows and its share of errors is above that of all rows and of every subgroup
    described by only some of its conditions. Returns ``conditions`` ('column = value'
    in the order of ``columns``, joined by ' AND '), n_conditions, n_rows, errors and
    error_share. NULL values describe no subgroup.
    """
    spark = rows.sparkSession
    shared_root(spark)
    base = (
        rows.groupBy(*[F.col(f"`{c}`") for c in columns])
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(wrong)).alias("errors"))
        .select(
            F.filter(
                F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(columns)]),
                lambda p: p["value"].isNotNull(),
            ).alias("values"),
            "n_rows",
            "errors",
        )
        .checkpoint()
    )
    total = base.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n"), F.coalesce(F.sum("errors"), F.lit(0)).alias("e")).first()
    least = math.ceil(total.n * Fraction(str(min_share)))
    share = F.col("errors") / F.col("n_rows")
    nothing = F.filter("values", lambda p: F.lit(False))
    # Every row with each large subgroup it belongs to, and the large subgroups of the last level.
    members = base.withColumn("met", nothing)
    wider = None
    levels = []
    for size in range(1, len(columns) + 1):
        later = F.filter("values", lambda p: (F.size("met") == 0) | (p["i"] > F.coalesce(F.try_element_at("met", F.lit(-1))["i"], F.lit(-1))))
        members = members.select("*", F.explode(F.transform(later, lambda p: F.concat("met", F.array(p)))).alias("grown"))
        members = members.select("values", "n_rows", "errors", F.col("grown").alias("met"))
        large = (
            members.groupBy("met")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("errors").alias("errors"))
            .where(F.col("n_rows") >= least)
        )
        if wider is None:
            large = large.withColumn("highest_around", F.lit(total.e / total.n if total.n else 0.0))
        else:
            parts = large.select("*", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("left_out")).withColumn(
                "part", F.filter("met", lambda p, i: i != F.col("left_out"))
            )
            around = wider.select(F.col("met").alias("part"), F.greatest(share, "highest_around").alias("top"))
            large = (
                parts.join(F.broadcast(around), "part")
                .groupBy("met", "n_rows", "errors")
                .agg(F.max("top").alias("highest_around"))
            )
        wider = large.checkpoint()
        levels.append(wider)
        if wider.isEmpty():
            break
        members = members.join(F.broadcast(wider.select("met")), "met", "left_semi").checkpoint()
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    names = F.array(*[F.lit(c) for c in columns])
    text = F.transform("met", lambda p: F.concat(F.get(names, p["i"]), F.lit(" = "), p["value"]))
    return found.where(share > F.col("highest_around")).select(
        F.array_join(text, " AND ").alias("conditions"),
        F.size("met").alias("n_conditions"),
        "n_rows",
        "errors",
        share.alias("error_share"),
    )
