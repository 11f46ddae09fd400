"""A content-addressed archive of WARC records.

Two Parquet tables make up an archive. ``payloads`` holds the bytes of every distinct
payload once, under their SHA-256. ``records`` holds each record's exact header bytes
and the digest of its payload. Joining the two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.session import scratch_path
from textgraph.sources.tables import read_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as WARC headers state it."""
    hexed = F.sha1(payload)

    def letters(part: int) -> list[Column]:
        # Ten hexadecimal digits are eight base32 letters.
        bits = F.conv(F.substring(hexed, 10 * part + 1, 10), 16, 10).cast("long")
        return [F.substring(F.lit(BASE32), (F.shiftright(bits, 35 - 5 * i).bitwiseAND(31) + 1).cast("int"), F.lit(1)) for i in range(8)]

    return F.concat(*(letter for part in range(4) for letter in letters(part)))


def _header(date: str, record_type: Column, record: Column, refers_to: Column, uri: Column, digest: Column, length: Column) -> Column:
    """The header block of a WARC record, up to and with its empty line."""
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), record, F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.when(refers_to.isNotNull(), F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to, F.lit(">"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce(uri, F.concat(F.lit("urn:page:"), record)), r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.when(record_type == "revisit", F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(record_type == "response", F.lit("Content-Type: text/html; charset=utf-8")),
        F.concat(F.lit("Content-Length: "), F.when(record_type == "revisit", F.lit("0")).otherwise(length.cast("string"))),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF)).cast("binary")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) as one WARC record each, under a new folder ``path``.

    ``date`` is the time of capture that every record states, in UTC. It is given and not
    read from the clock, so that a rerun writes the same records.

    Of the records whose payloads are equal and at least ``least_bytes`` long, the one with
    the largest page_id is a response and the others revisit it; shorter payloads make
    responses only. Rows that repeat that largest page_id are responses too. Null html is
    an empty payload, a null url is replaced by the record's own name, and a null page_id ranks
    lowest. An empty table makes an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    content = rows.select(F.unhex(F.sha2("payload", 256)).alias("digest"), "payload")
    content.dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    heads = rows.select(
        "page_id",
        "url",
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        sha1_base32(F.col("payload")).alias("sha1"),
        F.octet_length("payload").cast("long").alias("length"),
    )
    latest = heads.filter(F.col("length") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("response_id"))
    heads = heads.join(latest, "digest", "left")
    revisits = F.coalesce(~F.col("page_id").eqNullSafe(F.col("response_id")) & F.col("response_id").isNotNull(), F.lit(False))
    kind = F.when(revisits, "revisit").otherwise("response")
    header = _header(
        date,
        kind,
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
        F.when(revisits, F.col("response_id").cast("string")),
        F.col("url"),
        F.col("sha1"),
        F.col("length"),
    )
    heads.select(header.alias("header"), "digest").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``header`` and ``payload`` bytes and ``verified``, whether the payload still has its digest and length.

    A revisit record gets the payload that it refers to. ``record_bytes`` joins the two
    parts as they stand in a WARC file.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.unhex(F.sha2("payload", 256)).eqNullSafe(F.col("digest"))
    records = spark.read.parquet(f"{path}/records").join(payloads, "digest", "left")
    as_stated = F.octet_length(record_block()) == header_field("Content-Length").cast("long")
    return records.select("header", "payload", (intact & F.coalesce(as_stated, F.lit(False))).alias("verified"))


def header_field(name: str) -> Column:
    """The value of one field of ``header``; null where the record lacks it."""
    found = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def record_block() -> Column:
    """What follows the header of a record: its payload, or nothing if it is a revisit."""
    return F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))


def record_bytes() -> Column:
    """The whole record as in a WARC file."""
    return F.concat(F.col("header"), record_block(), F.lit((CRLF + CRLF).encode()))


def archived_pages(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Archive all pages and read them back: each page's payload length and digest, its record type and what it refers to,
    and the SHA-256 of the whole record as it stands in a WARC file.

    The archive goes to ``archive_path``, or to a scratch folder if none is given. A
    payload that no longer has its digest stops the job.
    """
    path = archive_path or scratch_path(spark, "page-archive")
    write_archive(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]), path)
    damaged = F.raise_error(F.concat(F.lit("damaged payload of record "), header_field("WARC-Record-ID")))
    records = read_archive(spark, path).withColumn("payload", F.when(F.col("verified"), F.col("payload")).otherwise(damaged.cast("binary")))

    def page(field: str) -> Column:
        return F.regexp_extract(header_field(field), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.sha2(record_bytes(), 256).alias("record_sha256"),
    )
