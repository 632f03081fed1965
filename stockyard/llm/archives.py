"""Web archives (WARC) that hold each payload once.

Only the pages' headers are shuffled by payload digest to find the original of every repeated
payload. A page that repeats one is written as a revisit record, which names the original instead of
holding the payload again. Every record gets fresh headers.

Each archive has a random id in the first field of every record. No payload can hold it, so the start
of a record is known for certain and archives are read by Spark's own text reader, record by record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import fresh_dir, run_timestamp

END = "\r\n"
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A digest with more than one in this many pages is hot, so at most this many digests are.
HOT_SHARE = 1000


def _marker(archive: str) -> str:
    """The first two lines of every record of an archive."""
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{archive}>{END}"


def _record_id(archive: str, key: Column) -> Column:
    return F.concat(F.lit(f"<urn:x-page:{archive}:"), F.coalesce(F.url_encode(key), F.lit("")), F.lit(">"))


def _one_line(value: Column) -> Column:
    return F.regexp_replace(F.coalesce(value, F.lit("")), "[\\r\\n]+", " ")


def originals(pages: DataFrame) -> DataFrame:
    """(digest, original, copies) of each payload that several rows of ``pages`` (key, url, digest) hold.

    The original is the row with the greatest key; a NULL key counts as least.
    """
    groups = pages.groupBy("digest").agg(F.max(F.struct("key", "url")).alias("original"), F.count(F.lit(1)).alias("copies"))
    return groups.where("copies > 1")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html", min_bytes: int = 1000) -> str:
    """Write a record for each row of ``pages`` to gzipped archives in ``folder``; returns the folder of this archive.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the greatest key becomes a
    response and the others revisits of it; rows that repeat that key are responses too. Shorter payloads
    are always responses. A NULL payload counts as empty. Line breaks in addresses become blanks; other
    columns are not stored. An empty table gives an archive without pages.
    """
    spark = pages.sparkSession
    archive = str(uuid.uuid4())
    payload = F.coalesce(F.col(body), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"), payload.alias("body"))
    long = rows.where(F.col("bytes") >= min_bytes).select("key", "url", "digest")
    # Written down, so that its size is known: while small, it is broadcast and no payload moves.
    repeated = fresh_dir(spark, "originals")
    originals(long).write.parquet(repeated)
    groups = spark.read.parquet(repeated)
    many = F.col("copies") * HOT_SHARE > rows.agg(F.count(F.lit(1))).scalar()
    # At most HOT_SHARE digests are hot, so this side is always small and a hot payload is never gathered.
    hot = F.broadcast(groups.where(many).select("digest", F.col("original").alias("hot")))
    marked = rows.join(hot, "digest", "left")
    again = F.col("hot").isNotNull() & ~F.col("key").eqNullSafe(F.col("hot.key"))
    marked = marked.withColumn("body", F.when(~again, F.col("body")))
    # Rows that are settled already get a key of their own, so that they spread and match nothing.
    settled_already = F.col("hot").isNotNull() | (F.col("bytes") < min_bytes)
    at = F.when(settled_already, F.concat(F.lit("-"), F.xxhash64("key", "url").cast("string"))).otherwise(F.col("digest"))
    rest = groups.where(~many).select(F.col("digest").alias("at"), F.col("original").alias("found"))
    joined = marked.withColumn("at", at).join(rest, "at", "left").withColumn("original", F.coalesce("hot", "found"))
    revisit = F.col("original").isNotNull() & ~F.col("key").eqNullSafe(F.col("original.key"))
    path = f"{folder}/{archive}"
    records = joined.select(_record(archive, revisit).alias("value"))
    records.write.option("lineSep", BLANK_LINE).option("compression", "gzip").text(path)
    return path


def _record(archive: str, revisit: Column) -> Column:
    """One record, without the blank line that ends it."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("bytes").cast("string"), F.lit(BLANK_LINE))
    content = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    original = F.col("original")
    refers = F.concat(
        F.lit(f"WARC-Profile: {REVISIT_PROFILE}{END}WARC-Refers-To: "), _record_id(archive, original["key"].cast("string")),
        F.lit(f"{END}WARC-Refers-To-Target-URI: "), _one_line(original["url"]), F.lit(END),
    )
    return F.concat(
        F.lit(_marker(archive)),
        F.when(revisit, f"WARC-Type: revisit{END}").otherwise(f"WARC-Type: response{END}"),
        F.lit("WARC-Record-ID: "), _record_id(archive, F.col("key").cast("string")),
        F.lit(f"{END}WARC-Target-URI: "), _one_line(F.col("url")),
        F.lit(f"{END}WARC-Date: {run_timestamp():%Y-%m-%dT%H:%M:%SZ}{END}WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(END),
        F.when(revisit, refers).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{END}Content-Length: "), content.cast("string"), F.lit(BLANK_LINE),
        http, F.when(revisit, "").otherwise(F.col("body")),
    )


def _key(record: Column) -> Column:
    """The page key in a record id; NULL where there is none."""
    return F.nullif(F.url_decode(F.substring_index(F.rtrim(record, F.lit(">")), ":", -1)), F.lit(""))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive at ``path``, as ``write_archives`` returned it.

    Columns: key and refers_to (text; the key of a revisit's original), url, record_type, payload_digest and
    payload_bytes (of the full payload, also for revisits), payload (binary; NULL for revisits).
    """
    lines = spark.read.option("lineSep", _marker(path.rstrip("/").rsplit("/", 1)[-1])).text(path).where("value != ''")
    head = F.substring_index("value", BLANK_LINE, 1)
    parts = lines.select("value", head.alias("head"), F.str_to_map(head, F.lit(END), F.lit(": ")).alias("fields"))
    http = F.substring_index(F.expr("substr(value, length(head) + 5)"), BLANK_LINE, 1)
    parts = parts.withColumn("http", http).withColumn("size", F.regexp_extract("http", "Content-Length: ([0-9]+)", 1).cast("long"))
    response = F.col("fields")["WARC-Type"] == "response"
    payload = F.expr("substr(cast(value as binary), octet_length(head) + octet_length(http) + 9, cast(size as int))")
    return parts.select(
        _key(F.col("fields")["WARC-Record-ID"]).alias("key"),
        F.col("fields")["WARC-Target-URI"].alias("url"),
        F.col("fields")["WARC-Type"].alias("record_type"),
        F.substring_index(F.col("fields")["WARC-Payload-Digest"], ":", -1).alias("payload_digest"),
        F.col("size").alias("payload_bytes"),
        _key(F.col("fields")["WARC-Refers-To"]).alias("refers_to"),
        F.when(response, payload).alias("payload"),
    )


def with_payloads(records: DataFrame) -> DataFrame:
    """``records`` with the payload of each revisit taken from its original, found by payload digest."""
    held = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.first("payload").alias("_held"))
    filled = records.where("record_type = 'revisit'").join(held, "payload_digest").withColumn("payload", F.col("_held"))
    return records.where("record_type = 'response'").unionByName(filled.select(records.columns))
