"""A content-addressed web archive: payloads stored once by digest, record headers kept as written.

The archive is a folder with two Parquet tables. ``payloads`` holds each distinct payload under its
SHA-256; ``headers`` holds one row per WARC record with its exact header block and the digest of its
payload. A join of the two gives back every original record, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize

#: Smaller payloads get a response record of their own instead of a reference to an equal one.
MIN_REVISIT_BYTES = 100
#: The standard's name for revisits whose payload equals that of the record they refer to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"


def _records(pages: DataFrame, id_column: str, url_column: str, body_column: str) -> DataFrame:
    body = F.coalesce(F.col(body_column).cast("binary"), F.lit(b""))
    return pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        body.alias("payload")).withColumn("digest", F.sha2("payload", 256))


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                  body_column: str = "html", captured_at: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one WARC/1.1 record per row of ``pages`` to a new archive in ``folder``.

    The record's payload is the body in UTF-8; null counts as empty. Among records with equal payloads
    of at least ``min_revisit_bytes`` bytes, the one with the smallest id is the ``response`` and the
    others are ``revisit`` records that refer to it. Rows that repeat the id and payload of a response
    are responses too. A null id is written as an empty id and sorts after all others; line breaks in a
    URL are percent-encoded, so that they cannot end the header line. An empty table gives an empty
    archive.
    """
    records = _records(pages, id_column, url_column, body_column)
    narrow = materialize(records.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes")), "warc")
    owners = narrow.groupBy("digest").agg(F.min("page_id").alias("owner"))
    # The payload of each digest is taken from one copy; equal payloads are reduced before the shuffle.
    records.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    revisit = (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    record_id = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id(F.col("owner"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("Content-Length", F.col("bytes").cast("string")),
        F.lit(CRLF))
    narrow.join(owners, "digest").select("page_id", header.alias("header"), "digest").write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive: ``page_id, header, payload`` and the facts stated in its header.

    A payload whose bytes no longer have the digest it is stored under, or that is missing, stops the
    job instead of being returned. Many records can share one payload; adaptive execution splits them.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    headers = spark.read.schema("page_id long, header string, digest string").parquet(f"{folder}/headers")
    intact = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                                 .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))))
    field = lambda name: F.nullif(F.regexp_extract("header", f"(?m)^{name}: ([^\\r\\n]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract(F.coalesce(field(name), F.lit("")), "^<urn:page:(-?[0-9]+)>$", 1)
    return headers.join(intact, "digest", "left").select(
        "page_id", "header",
        F.coalesce("payload", F.raise_error(F.concat(F.lit("missing payload "), "digest"))).alias("payload"),
        field("WARC-Type").alias("record_type"), F.col("digest").alias("payload_digest"),
        F.nullif(page("WARC-Refers-To"), F.lit("")).cast("long").alias("refers_to"), field("WARC-Target-URI").alias("url"))


def export_records(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files that other tools read.

    Each record is its header, its payload and two line breaks; the last line feed is the one with
    which Spark's text writer ends a row.
    """
    whole = F.concat(F.col("header").cast("binary"), "payload", F.lit(b"\r\n\r"))
    records.select(whole.cast("string").alias("value")).write.option("compression", "gzip").text(folder)
