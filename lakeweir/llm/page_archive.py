"""Archive web pages as WARC with payload deduplication, and list the pages in an archive."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.llm.corpus import deduplicate_by_id
from lakeweir.llm.warc_source import read_warc, write_warc
from lakeweir.operators.joins import lookup_join
from lakeweir.sources.scratch import save

PAGE_ID_FIELD = "WARC-Page-ID"
# WARC 1.1 profile URI for a revisit record whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each ``(page_id, url, html)`` row, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written
    as a response record, and the others as revisit records that refer to it.

    Null HTML is treated as empty, and a null URL defaults to a URN built from the page ID. Rows with a null ID are
    dropped, rows sharing an ID are deduplicated by keeping the maximum ``html``, and other columns are ignored.
    Empty input leaves the output directory empty. Pages are not shuffled as long as few payloads are duplicated.
    """
    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).selectExpr(
        "page_id",
        "url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
        "unhex(sha2(coalesce(html, ''), 256)) AS key",
    )
    by_hash = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy("key")
    duplicates = (
        by_hash.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    is_revisit = F.col("original") > F.col("page_id")
    joined = lookup_join(payloads, duplicates, ["key"], "left").withColumn(
        "sha1", F.sha1("payload")
    )
    records = joined.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        F.coalesce("url", F.concat(F.lit("urn:page:"), "page_id")).alias("target_uri"),
        F.concat(F.lit("sha1:"), _hex_to_base32("sha1")).alias("payload_digest"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.col("page_id").cast("string"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    write_warc(records, path, fields=PAGE_ID_FIELD)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to`` for each page.

    Size and digest are computed from the stored payloads. A revisit record inherits both from the page it refers
    to, or gets nulls if that page is missing.
    """

    def records(record_type: str, payloads: bool) -> DataFrame:
        return read_warc(
            spark,
            path,
            F.col("record_type") == record_type,
            fields=PAGE_ID_FIELD,
            payloads=payloads,
        )

    page_id = F.col("page_id").cast("long").alias("page_id")
    hashed = records("response", payloads=True).withColumn("sha1", F.sha1("payload"))
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = _hex_to_base32("sha1").alias("payload_digest")
    responses = save(hashed.select(page_id, size, digest, "record_type", "record_id"))
    originals = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = records("revisit", payloads=False).select(
        page_id, "record_type", F.col("refers_to").alias("record_id")
    )
    resolved_revisits = lookup_join(revisits, originals, ["record_id"], "left")
    return responses.rows.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id(page_id_col: str) -> Column:
    """Return a name-based UUID of the page ID and payload hash, so task retries and revisits derive the same ID."""
    name_hash = F.md5(
        F.concat(F.col(page_id_col).cast("string").cast("binary"), F.col("key"))
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_hex_col: str) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, encoding each ten-digit chunk as eight characters."""
    chunks = [
        F.lpad(F.conv(F.substring(sha1_hex_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
