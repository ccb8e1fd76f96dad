"""Building blocks for Structured Streaming jobs that resume after a stop.

Spark's checkpoint decides which micro-batches are done; the last one may run again
after a stop, over the same input. Stateless jobs write through the file sink, which
appends exactly once. Other jobs append each batch's result under its batch number,
as rows that are distinct within the batch: a batch that ran twice left the same rows
twice, and reading them as a set counts them once. Nothing written is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "_batch"


def stored_table(data_dir: str, name: str) -> str:
    """Stream source of a stored table, be it one file or a folder of part files.

    A source must be a folder or a pattern; this pattern matches just the table.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def table_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_available(query_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, from its checkpoint."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def append_files(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append a stateless stream to a Parquet folder, exactly once."""
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint)


def append_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Append the result of one micro-batch; its rows must be distinct."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(BATCH).parquet(path)


def batch_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all micro-batches, each batch once, with their ``_batch``.

    ``schema`` is the DDL of the rows as written. A filter on ``_batch`` reads the
    folders of those batches alone.
    """
    full = f"{schema}, {BATCH} bigint"
    try:
        return spark.read.schema(full).parquet(path).distinct()
    except AnalysisException:  # no batch has run yet
        return spark.createDataFrame([], full)


def latest_batch(rows: DataFrame, before: int | None = None) -> DataFrame:
    """The rows of the newest batch, or of the newest one before a given batch."""
    earlier = rows if before is None else rows.where(F.col(BATCH) < before)
    newest = earlier.agg(F.max(BATCH)).first()[0]
    return rows.where(F.col(BATCH) == (-1 if newest is None else newest)).drop(BATCH)
