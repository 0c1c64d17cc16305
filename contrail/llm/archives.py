"""Archive crawled pages as WARC records, each payload once."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.frames import stored
from contrail.llm.warc import register_warc

# Payloads shorter than this are always stored.
REVISIT_FROM = 1000
ID = "urn:page:"


def archive_pages(pages: DataFrame, folder: str, revisit_from: int = REVISIT_FROM) -> None:
    """Write a record for every row of pages (page_id, url, html) to archives in folder.

    The payload is the html in UTF-8; a null html is empty. Of rows with equal payloads of at least revisit_from bytes,
    that with the largest page_id is a response, and the others are revisit records that refer to it. Rows that
    repeat this page_id are responses too. A null page_id or url is left out of the record.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    # Stored, so that the planner knows their size: while the copied digests fit a broadcast, no payload is shuffled.
    firsts = rows.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = stored(firsts, "copied-pages")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = rows.join(firsts, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.format_string(f"<{ID}%d>", "page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        F.when(revisit, F.format_string(f"<{ID}%d>", "first")).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.col("size").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    register_warc(pages.sparkSession)
    records.write.format("warc").mode("append").save(folder)


def archived_pages(spark, folder: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of the page records in folder.

    Length and digest of a response are those of the payload as read back; a revisit has them in its headers.
    """
    register_warc(spark)
    stored = spark.read.format("warc").load(folder).where(F.col("record_type").isin("response", "revisit"))
    page = lambda column: F.regexp_extract(column, r"(-?[0-9]+)>$", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return stored.select(
        page("record_id").alias("page_id"), F.col("target_uri").alias("url"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
