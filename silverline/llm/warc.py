"""Write web pages as WARC archives in which repeated payloads are stored once.

Headers (id, digest, length) are shuffled by payload digest; of all records
with one payload, the one with the largest id keeps it as a ``response``
and the others become ``revisit`` records that refer to it.  Payloads below
a minimum length are not worth a reference and always stay responses.

Archives are written by Spark's text writer, one record per row, and read
again by a delimiter that no payload can contain, because it names the
archive by a random id.  Readers resolve revisits by joining their headers
to the responses of the same digest.

Defined results: a NULL payload is empty; records without an id are
responses unless another record has their payload; rows that repeat the id
of the largest record are responses as well; an empty table gives an empty
archive.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.common import materialize
from silverline.session import run_folder

END = "\r\n\r\n"
ID_PREFIX = "urn:x-page:"
READ_SCHEMA = ("id string, uri string, record_type string, refers_to string, digest string, "
               "payload string, payload_bytes long")


def resolve_revisits(pages: DataFrame, key: str, payload: str, uri: str, min_bytes: int = 1000) -> DataFrame:
    """``id``, ``uri`` and ``payload`` of every page with the payload's digest and length and, for revisits, the original's id.

    Other columns have no place in an archive and are left out.
    """
    rows = pages.select(F.col(f"`{key}`").alias("id"), F.col(f"`{uri}`").alias("uri"), F.coalesce(F.col(f"`{payload}`"), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    headers = rows.where(F.col("payload_bytes") >= min_bytes).select("digest", "id")
    originals = headers.groupBy(F.col("digest").alias("of_digest")).agg(
        F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written first, so that its true size decides how it is joined to the payloads.
    originals = materialize(pages.sparkSession, originals, "repeated_payloads")
    joined = rows.join(originals, F.col("digest") == F.col("of_digest"), "left").drop("of_digest")
    return joined.withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))).drop("original")


def write_archives(records: DataFrame, path: str, written_at: datetime | None = None) -> None:
    """Write rows of :func:`resolve_revisits` as gzipped WARC files with fresh headers."""
    stamp = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    revisit = F.col("refers_to").isNotNull()
    name = lambda column: F.concat(F.lit("<" + ID_PREFIX), column.cast("string"), F.lit(">"))
    line = lambda head, value: F.concat(F.lit(f"{head}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    url = F.regexp_replace(F.coalesce("uri", F.lit("urn:x-unknown")), r"[\x00-\x20\x7F]", "%20")
    head = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Warcinfo-ID: {archive}\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(name(F.col("id")), F.lit(f"<{ID_PREFIX}>"))),
        line("WARC-Target-URI", url), line("WARC-Date", F.lit(stamp)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", name(F.col("refers_to"))))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    records.withColumn("block", block).select(F.concat(head, F.col("block"))).write.option("lineSep", END).option(
        "compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives written by :func:`write_archives`, one per row.

    A record whose length differs from its header ends the job.
    """
    first = [row[0] for row in spark.read.text(path).take(2)]
    if not first:
        return spark.createDataFrame([], READ_SCHEMA)
    rows = spark.read.option("lineSep", "\r\n".join(first) + "\r\n").text(path).where("value != ''")
    head = F.substring_index("value", END, 1)
    rows = rows.select(head.alias("head"), F.expr("substr(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + 5)").alias("rest"))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract(field(name), rf"<{ID_PREFIX}(.*)>", 1)
    rows = rows.select("head", F.expr("left(rest, length(rest) - 4)").alias("block"))
    whole = F.octet_length("block") == field("Content-Length").cast("long")
    block = F.when(whole, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("broken record: "), F.col("head"))))
    rows = rows.select("head", block.alias("block"))
    payload = F.expr("substr(block, length(substring_index(block, '\\r\\n\\r\\n', 1)) + 5)")
    return rows.select(
        F.nullif(page("WARC-Record-ID"), F.lit("")).alias("id"), field("WARC-Target-URI").alias("uri"),
        field("WARC-Type").alias("record_type"), F.nullif(page("WARC-Refers-To"), F.lit("")).alias("refers_to"),
        F.regexp_extract("head", r"WARC-Payload-Digest: sha1:([^\r]*)", 1).alias("digest"), payload.alias("payload")
    ).withColumn("payload_bytes", F.octet_length("payload").cast("long"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    path = run_folder(spark, "page_archives")
    write_archives(resolve_revisits(pages, "page_id", "html", "url"), path)
    records = read_archives(spark, path).select(
        F.col("id").cast("long").alias("page_id"), "record_type", F.col("refers_to").cast("long").alias("refers_to"),
        "digest", "payload_bytes", F.sha1("payload").alias("own_digest"))
    records = materialize(spark, records, "archive_headers")
    revisits, responses = records.where("record_type = 'revisit'"), records.where("record_type = 'response'")
    stored = responses.join(revisits.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(
        F.max("payload_bytes").alias("stored_bytes"), F.max("own_digest").alias("stored_digest"))
    resolved = revisits.join(stored, "digest", "left").select(
        "page_id", F.col("stored_bytes").alias("payload_bytes"), F.col("stored_digest").alias("payload_digest"),
        "record_type", "refers_to")
    return responses.select("page_id", "payload_bytes", F.col("own_digest").alias("payload_digest"), "record_type",
                            "refers_to").unionByName(resolved)
