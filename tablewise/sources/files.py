"""File and catalog sources and sinks: headerless CSV, text lines, CSV
export, typed catalog tables and JDBC tables.

All of them are thin uses of Spark's own readers and writers with the
schema declared up front, so no job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_headerless_csv(spark: SparkSession, path: str, names: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """A headerless CSV file (or folder) as named columns.

    Columns are strings unless ``types`` names a type; the schema is
    declared, so reading needs no inference pass.
    """
    types = types or {}
    ddl = ", ".join(f"`{n}` {types.get(n, 'string')}" for n in names)
    return spark.read.schema(ddl).csv(path, header=False)


def parse_csv_lines(lines: DataFrame, names: list[str], line_col: str = "line") -> DataFrame:
    """CSV text held in a string column, parsed with ``from_csv`` after
    dropping empty lines; other columns of ``lines`` are kept."""
    ddl = ", ".join(f"`{n}` string" for n in names)
    keep = [c for c in lines.columns if c != line_col]
    parsed = lines.where(F.col(line_col) != "").select(*keep, F.from_csv(F.col(line_col), ddl).alias("_row"))
    return parsed.select(*keep, "_row.*")


def read_text_table(spark: SparkSession, path: str, view: str | None = None, column: str = "values") -> DataFrame:
    """A text file as a one-column table (one row per line), optionally
    registered as a named view for SQL."""
    df = spark.read.text(path).withColumnRenamed("value", column)
    if view:
        df.createOrReplaceTempView(view)
    return df


def export_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write a table as CSV files under ``path`` (one file per partition).

    Leading and trailing blanks are kept (Spark's CSV writer trims them by
    default), so values read back exactly as they were written.
    """
    (
        df.write.mode("errorifexists")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path, header=header)
    )


def create_table(
    spark: SparkSession, name: str, ddl: str, location: str | None = None, partitioned_by: list[str] | None = None
) -> None:
    """Create a typed Parquet table unless it exists: at ``location`` when
    given (an external table), else in the catalog's warehouse (managed)."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{parts}{where}")


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by position."""
    df.write.insertInto(table)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Empty a managed table (Spark refuses to truncate external tables)."""
    spark.sql(f"TRUNCATE TABLE {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], column_types: str | None = None) -> None:
    """Append rows to a relational table through JDBC, creating it with
    ``column_types`` (e.g. ``"id BIGINT, value INTEGER"``) when absent."""
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str],
) -> DataFrame:
    """Read a relational table in ``partitions`` parallel ranges of
    ``column`` (rows with a NULL ``column`` land in the first range)."""
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties,
    )
