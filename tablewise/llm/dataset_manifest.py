"""Merkle manifest of a document table: one digest for the whole, and for every
document a proof that it belongs to it.

Each document is a leaf; every run of eight consecutive nodes becomes one parent, per
language up to a subroot and over the subroots up to the root. Siblings are taken with
lag and lead at fixed offsets, and the first child of each run hashes the parent. Runs
are the window's partitions, so a language that holds most documents is spread over all
tasks. Only digests are moved; texts are read once, where they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators.diff import ranked_copies
from tablewise.session import materialize, new_output_dir, read_table

FANOUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _field(value: Column) -> Column:
    """A value with its length in bytes, so that fields cannot run into each other."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: dict[str, Column] | None = None) -> Column:
    """The digest of a document; ``columns`` replaces some of its values."""
    return _digest(*[_field((columns or {}).get(c, F.col(c))) for c in LEAF_COLUMNS])


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Each node with the digests to its left and right in its run, as text."""
    run = F.floor(F.col("place") / FANOUT)
    slot = F.col("place") % FANOUT
    run_length = F.least(F.lit(FANOUT), F.col("n") - run * FANOUT)
    in_run = Window.partitionBy("tree", "run").orderBy("place")
    lefts = [F.when(slot >= d, F.lag("digest", d).over(in_run)) for d in range(FANOUT - 1, 0, -1)]
    rights = [F.when(slot + d < run_length, F.lead("digest", d).over(in_run)) for d in range(1, FANOUT)]
    return nodes.withColumn("run", run).select(
        "*", F.concat_ws("", *lefts).alias("left"), F.concat_ws("", *rights).alias("right")
    )


def _build(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The levels above ``nodes``, each written; a tree ends where one node is left.

    Nodes have ``tree``, ``place`` from 0, ``n`` nodes on their level, and ``digest``.
    """
    levels = [nodes]
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        first = _with_siblings(levels[-1].where("n > 1")).where(F.col("place") % FANOUT == 0)
        parents = first.select(
            "tree",
            F.col("run").alias("place"),
            F.ceil(F.col("n") / FANOUT).alias("n"),
            _digest(F.col("digest"), F.col("right")).alias("digest"),
        )
        levels.append(materialize(parents, f"{path}/level-{len(levels)}"))
        largest = -(-largest // FANOUT)
    return levels


def _steps(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes with ``steps``: the siblings met on the way to the top, and
    what ``tops`` holds for their tree (``tree``, ``steps`` above it and more)."""
    above = None
    extra = [c for c in tops.columns if c not in ("tree", "steps")]
    for level in reversed(levels):
        # The node that a tree ends with goes on with the steps above the tree.
        ended = level.where("n = 1").join(tops, "tree").select(*level.columns, "steps", *extra)
        if above is not None:
            parents = above.select("tree", F.col("place").alias("run"), F.col("steps").alias("_above"), *extra)
            step = F.array(F.struct("left", "right"))
            own = _with_siblings(level.where("n > 1")).join(parents, ["tree", "run"])
            ended = ended.unionByName(own.select(*level.columns, F.concat(step, "_above").alias("steps"), *extra))
        above = ended
    return above


def manifest(docs: DataFrame, altered: dict[str, Column] | None = None) -> DataFrame:
    """Every document's leaf, subroot, root and proof, and whether it passes the proof.

    ``altered`` gives changed values of some columns: what a holder of the documents
    shows for checking, while the manifest is built from the documents themselves.
    Returns doc_id, lang, leaf, subroot, root, proof_sha256 (the digest of all sibling
    digests from the leaf to the root), folded_root (recomputed from what is shown and
    the siblings) and verified.

    Documents stand in order of their ids, NULL first, equal ids by leaf; repeated rows
    are leaves of their own and a NULL language is a language. NULL values and empty
    texts have different digests. Other columns are ignored. No documents give no rows.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "manifest")
    leaves = docs.select("doc_id", "lang", leaf_digest().alias("leaf"), leaf_digest(altered).alias("shown"))
    # NULL becomes a tree name of its own, below all others.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))).withColumn("one", F.lit(1))
    leaves = materialize(named, f"{path}/leaves")
    counts = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    placed = ranked_copies(leaves, ["tree"], ["doc_id", "leaf"], "one").join(counts, "tree")
    nodes = placed.select(
        "tree", (F.col("start") - 1).cast("long").alias("place"), "n", F.col("leaf").alias("digest"), "doc_id", "lang", "shown"
    )
    nodes = materialize(nodes, f"{path}/level-0")
    levels = _build(nodes, path)

    subroots = levels[0].where("n = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("n = 1").select("tree", "digest"))
    subroots = materialize(subroots.select(F.lit("").alias("all"), "*", F.lit(1).alias("one")), f"{path}/subroots")
    total = subroots.count()
    trees = ranked_copies(subroots, ["all"], ["tree"], "one").select(
        F.lit("").alias("tree"),
        (F.col("start") - 1).cast("long").alias("place"),
        F.lit(total).cast("long").alias("n"),
        "digest",
        F.col("tree").alias("language"),
    )
    upper = _build(materialize(trees, f"{path}/trees"), f"{path}/upper")
    root = upper[-1].select("tree", F.col("digest").alias("root"))
    no_steps = F.array().cast("array<struct<left: string, right: string>>")
    tops = _steps(upper, root.withColumn("steps", no_steps)).select(
        F.col("language").alias("tree"), F.col("digest").alias("subroot"), "root", "steps"
    )
    proven = _steps(levels, materialize(tops, f"{path}/tops"))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("steps", F.col("shown"), lambda digest, s: _digest(s["left"], digest, s["right"]))
    return proven.select(
        "doc_id",
        "lang",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def tamper_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all documents against their manifest after a third of them, chosen by id,
    was shown in lower case."""
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(chosen, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return manifest(read_table(spark, data_dir, "documents"), {"text": text})
