"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import materialize, new_output_dir


def _are_stars(links: DataFrame) -> bool:
    """True when every node hangs under one component and no component hangs itself."""
    ends = links.select(F.stack(F.lit(2), F.col("node"), F.lit(1), F.col("component"), F.lit(0)).alias("end", "under"))
    uses = ends.groupBy("end").agg(F.sum("under").alias("under"), F.min("under").alias("top"))
    return uses.where("under > 1 or (under = 1 and top = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``links`` has two columns of one sortable type. Every round hangs each
    node's larger neighbours, then its smaller ones, under the smallest node
    it sees (the alternating star scheme), so chains halve from round to round
    and a node of any degree is only ever aggregated. Each round is written to
    the shared folder. Nodes without a link to another node are absent.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    links = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    links = materialize(links, new_output_dir(spark, "components"))
    while not _are_stars(links):
        both = links.select("node", F.col("component").alias("other")).unionByName(
            links.select(F.col("component").alias("node"), F.col("node").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        larger = (
            both.where("other > node")
            .join(lowest, "node")
            .select(F.col("other").alias("node"), F.col("low").alias("component"))
        )
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(lowest, "node").where("component > low").select(F.col("component").alias("node"), "low")
        links = materialize(
            lowest.unionByName(smaller).distinct().withColumnRenamed("low", "component"),
            new_output_dir(spark, "components"),
        )
    roots = links.select(F.col("component").alias("node"), "component").distinct()
    return links.unionByName(roots)
