"""Session-level helpers: where jobs keep their files and how they read tables.

Jobs that write side results (quarantine folders, saved models, stream
checkpoints, exports) need a folder every executor can reach. That folder is
the cluster's ``spark.checkpoint.dir``. Only a local session without one gets
a fresh temporary folder, because there the local disk *is* shared by every
task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Models are trained on this many partitions at least, and on more where one would hold
# over ``TRAINING_ROWS`` rows. Another number gives another, equally good model, so it
# depends on the number of rows alone, not on the cluster.
TRAINING_PARTITIONS = 16
TRAINING_ROWS = 200_000


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's files.

    Uses the checkpoint folder named by the session. A local-mode session
    without one gets a temporary folder, registered as its checkpoint folder
    so that ``DataFrame.checkpoint`` works too. On a cluster an unset folder is
    an error: a machine-local path would not be visible to other executors.
    """
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder on shared "
            "storage for their side outputs and checkpoints"
        )
    local = tempfile.mkdtemp(prefix="tablewise-")
    spark.sparkContext.setCheckpointDir(local)
    return _checkpoint_root(spark).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder path under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    A small table stored as one row group scans as one partition, and its rows
    are then parsed on one core. Setting ``spark.tablewise.inputPartitions``
    deals the rows of every table to that many partitions; it is unset by default.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get("spark.tablewise.inputPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def training_layout(df: DataFrame, *keys: str) -> DataFrame:
    """Lay rows out by ``keys`` and their number alone, so that learners which sample or
    sum by partition give the same model on any cluster. ``keys`` should tell rows apart."""
    partitions = max(TRAINING_PARTITIONS, -(-df.count() // TRAINING_ROWS))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader over it.

    Writing cuts the lineage: later actions re-read the files instead of
    recomputing (and re-fitting) the plan, which also survives lost executors.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
