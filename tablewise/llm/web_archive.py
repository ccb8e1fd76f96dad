"""A content-addressed WARC archive of fetched pages.

Payload bytes are stored once under their SHA-256 address; the exact header
block of every record is kept apart and names that address. Joining the two
gives back each original record, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import new_output_dir, read_table

CRLF = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, forty bits at a time."""
    digest = F.sha1(payload)
    parts = [
        F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)
    ]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _field(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _header(name: str) -> Column:
    """A header field's value, NULL when the block has no such field."""
    return F.nullif(F.regexp_extract("header", rf"(?:^|\r\n){name}: ([^\r\n]*)\r\n", 1), F.lit(""))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) under ``path``.

    ``payloads`` holds (address, payload, payload_digest), each distinct
    payload once; ``records`` holds (record, address, header). Of records with
    equal payloads of at least ``least_bytes`` bytes the one with the largest
    page_id is the response and the others revisit it; among repeated rows of
    that page one is the response. Smaller payloads are always responses. NULL
    html is an empty payload; pages carry no time of their own, so records are
    dated when they are archived. A NULL page_id sorts below all others and is left
    out of the headers, as is a NULL url; line breaks and percent signs in a url
    are percent-encoded. Other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    fetched = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    fetched = fetched.withColumn("address", F.sha2("payload", 256))

    fetched.groupBy("address").agg(F.first("payload").alias("payload")).withColumn(
        "payload_digest", base32_sha1(F.col("payload"))
    ).write.parquet(f"{path}/payloads")

    # Numbered once and written, so that a recomputed task cannot renumber rows.
    fetched.select(
        F.monotonically_increasing_id().alias("record"),
        "page_id",
        "url",
        "address",
        F.octet_length("payload").alias("bytes"),
    ).write.parquet(f"{path}/fetches")
    fetches = pages.sparkSession.read.parquet(f"{path}/fetches")
    digests = pages.sparkSession.read.parquet(f"{path}/payloads").select("address", "payload_digest")
    newest = fetches.groupBy("address").agg(F.max(F.struct("page_id", "record")).alias("newest"))
    first = (F.col("bytes") < least_bytes) | (F.col("record") == F.col("newest.record"))
    url = F.replace(F.col("url"), F.lit("%"), F.lit("%25"))
    url = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(first, "response").otherwise("revisit")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.col("record").cast("string"), F.lit(">"))),
        _field("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Page-ID", F.col("page_id").cast("string")),
        _field("WARC-Target-URI", url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _field("WARC-Profile", F.when(~first, SAME_PAYLOAD)),
        _field("WARC-Refers-To-Page", F.when(~first, F.col("newest.page_id").cast("string"))),
        _field("Content-Length", F.when(first, F.col("bytes")).otherwise(0).cast("string")),
        F.lit(CRLF),
    )
    fetches.join(newest.join(digests, "address"), "address").select("record", "address", header.alias("header")).write.parquet(
        f"{path}/records"
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(address, payload, payload_bytes, payload_digest) of each stored payload.

    Size and digest come from the stored bytes; a payload that no longer
    matches its address or its recorded digest fails the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = (F.sha2("payload", 256) == F.col("address")) & (base32_sha1(F.col("payload")) == F.col("payload_digest"))
    digest = F.when(intact, F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))
    )
    return payloads.select("address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), digest.alias("payload_digest"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record's header fields with its payload's size and digest."""
    headers = spark.read.parquet(f"{path}/records")
    return headers.join(read_payloads(spark, path).drop("payload"), "address").select(
        _header("WARC-Page-ID").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        _header("WARC-Type").alias("record_type"),
        _header("WARC-Refers-To-Page").cast("long").alias("refers_to"),
        _header("WARC-Target-URI").alias("target_uri"),
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, warc, payload): the bytes of each WARC record as they would stand
    in an archive file (a revisit has an empty block), and its full payload."""
    end = F.encode(F.lit(CRLF * 2), "UTF-8")
    block = F.when(_header("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (
        spark.read.parquet(f"{path}/records")
        .join(read_payloads(spark, path), "address")
        .select("record", F.concat(F.encode("header", "UTF-8"), block, end).alias("warc"), "payload")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archive."""
    path = new_output_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_records(spark, path)
