"""A content-addressed web archive: payload bytes once, record headers apart.

``payloads`` holds each distinct payload under its SHA-256, ``headers`` the exact
header bytes of every record with the digest of the payload that it stands for.
Joining the two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of bytes in bare upper-case base32: 8 groups of 20 bits as 4 digits each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), HEX32, BASE32)


def one_line(text: Column) -> Column:
    """Header fields end with the line; line breaks in a value are percent-encoded."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archive(pages: DataFrame, path: str, date: str, least_bytes: int = 0, id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> None:
    """Write one WARC/1.1 record for each row under ``path``, dated ``date`` (as 2024-01-31T00:00:00Z).

    Of records with equal payloads of at least ``least_bytes``, the one with the
    largest id is the response and the others revisit it; smaller payloads are all
    responses.  A null payload counts as empty, a null url gives no target line.
    Rows that repeat an id are separate records; a null id revisits any other.
    Other columns are left behind.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Tasks keep one copy of a payload before the shuffle, however many records share it.
    rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("id").alias("keeper")).write.parquet(
        f"{path}/payloads")

    keepers = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "keeper")
    named = rows.select("id", "url", "digest", F.octet_length("payload").alias("bytes"),
                        base32_sha1(F.col("payload")).alias("sha1")).join(keepers, "digest")
    revisit = (F.col("bytes") >= least_bytes) & F.col("keeper").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper"))

    def name(record: str) -> Column:
        return F.concat(F.lit(f"<{RECORD}"), F.coalesce(one_line(F.col(record).cast("string")), F.lit("")), F.lit(">"))

    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), one_line(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("keeper"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit(""), F.lit(""))
    named.select(header.cast("binary").alias("header"), "digest").write.parquet(f"{path}/headers")


def field(name: str) -> Column:
    """A header field's value; null where the record lacks it."""
    value = F.regexp_extract(F.col("header").cast("string"), f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: header, payload, payload_bytes, payload_digest, record.

    ``payload`` is the full payload, of revisits too; ``record`` has the original
    bytes, in which a revisit has no block.  Each stored payload is checked once
    against its digest, and a damaged one stops the read.
    """
    stored = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", stored.alias("payload")).select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    block = F.when(field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        "header", "payload", "payload_bytes", "payload_digest",
        F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"))
