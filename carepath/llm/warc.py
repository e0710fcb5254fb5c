"""Web archive (WARC) files written from a table of pages and read back by many tasks.

Pages with equal payloads are stored once: one becomes a response record, the others revisit records
that refer to it. Reading splits the files at every place where the text that opens a record occurs.
Such a place may also lie inside a payload, so each candidate record names the offset at which its
successor must begin, and only candidates that this chain reaches from the start of their file are
records. The chain is followed by pointer jumping: every pass doubles the distance jumped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.session import Scratch

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
RECORDS_PER_FILE = 20_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8"
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_ID = r"<urn:page:(-?\d+)>"


def payload_digest(text: Column) -> Column:
    """The SHA-1 of a text in UTF-8, in the base 32 of RFC 4648."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into the new folder ``path``.

    Of the pages whose payloads are equal and have at least ``min_bytes`` bytes, the one with the
    largest page_id is the response. A null html is an empty payload, a null url an empty address.
    Line breaks in an address are dropped. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    rows = pages.select(F.col("page_id").cast("long"), url.alias("url"), html.alias("html"), payload_digest(html).alias("digest"))
    stored = rows.filter(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("original"))
    rows = rows.join(stored, "digest", "left")
    revisits = F.col("original") != F.col("page_id")
    block = F.when(revisits, "").otherwise(F.concat(F.lit(_HTTP + GAP), "html"))
    head = F.concat_ws(
        "\r\n", F.concat(F.lit(MAGIC + "WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: <urn:page:%d>", "page_id"), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisits, F.format_string(f"WARC-Refers-To: <urn:page:%d>\r\nWARC-Profile: {_REVISIT}", "original")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    records = rows.withColumn("block", block).select(F.concat(head, F.lit(GAP), "block").alias("value"))
    # The two line breaks that close a record are what the writer puts after each row.
    records.write.options(lineSep=GAP, compression=compression, maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the openings of records, in the order of each file split."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"), (F.octet_length("value") + len(MAGIC)).cast("long").alias("bytes"), "value")


def _located(pieces: DataFrame) -> DataFrame:
    """Replaces split, number and bytes by ``start``, the file offset of the opening before each piece."""
    sizes = pieces.groupBy("file", "split").agg(F.sum("bytes").alias("all"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("file", "split", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "split").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce("above", F.lit(0)) - len(MAGIC)
    placed = pieces.withColumn("above", F.sum("bytes").over(inside)).join(sizes, ["file", "split"]).withColumn("start", start)
    return placed.filter("start >= 0").drop("split", "number", "bytes", "base", "above")


def _fields(text: Column) -> dict[str, Column]:
    """The record's header fields, payload size and digest, from all its text after the opening."""
    head = F.substring_index(text, GAP, 1)

    def value(pattern: str) -> Column:
        found = F.regexp_extract(head, pattern, 1)
        return F.when(found != "", found)

    body = F.substring(text, F.length(F.substring_index(text, GAP, 2)) + len(GAP) + 1, F.length(text))
    payload = F.substring(body, F.lit(1), F.greatest(F.length(body) - len(GAP), F.lit(0)))
    kind = value(r"WARC-Type: (\w+)")
    stored = kind == "response"
    return {
        "page_id": value(f"WARC-Record-ID: {_ID}").try_cast("long"), "record_type": kind,
        "refers_to": value(f"WARC-Refers-To: {_ID}").try_cast("long"),
        "payload_bytes": F.when(stored, F.octet_length(payload).cast("long")),
        "payload_digest": F.when(stored, payload_digest(payload)).otherwise(value(r"WARC-Payload-Digest: sha1:(\w+)")),
        "length": F.octet_length(head) + value(r"Content-Length: (\d+)").try_cast("long") + len(MAGIC) + 2 * len(GAP),
    }


def _reached(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """The (file, start) of candidates on the chain from offset 0 of their file."""
    chain = scratch.store(candidates.select("file", "start", F.col("next").alias("jump"), (F.col("start") == 0).alias("reached")))
    while chain.filter("jump is not null").limit(1).count():
        hit = chain.filter("reached and jump is not null").select("file", F.col("jump").alias("start"), F.lit(True).alias("hit")).distinct()
        on = chain.select("file", F.col("start").alias("jump"), F.col("jump").alias("further"))
        chain = scratch.store(
            chain.join(hit, ["file", "start"], "left").join(on, ["file", "jump"], "left")
            .select("file", "start", F.col("further").alias("jump"), (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")))
    return chain.filter("reached").select("file", "start")


def read_archives(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """The records of all archives under ``path``: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Digest and size of a response are those of the payload read. A revisit takes its size from the
    response it refers to, and null if that is in none of the archives.
    """
    parsed = _pieces(spark, path).select("file", "split", "number", "bytes", *[c.alias(n) for n, c in _fields(F.col("value")).items()])
    pieces = _located(parsed.withColumn("own", F.col("bytes")))
    pieces = scratch.store(pieces.withColumn("next", F.col("start") + F.col("length")))
    records = scratch.store(pieces.join(_reached(pieces, scratch), ["file", "start"]))

    # A record longer than its piece has openings in its payload: put its pieces together again.
    cut = scratch.store(records.filter("length > own").select("file", F.col("start").alias("from"), "next"))
    whole = _located(_pieces(spark, path).join(cut.select("file").distinct(), "file", "left_semi"))
    parts = whole.join(cut, "file").filter("start >= from and start < next").groupBy("file", "from").agg(
        F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = parts.select(F.array_join("parts.value", MAGIC).alias("value"))
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    mended = joined.select(*[c.alias(n) for n, c in _fields(F.col("value")).items()]).select(*names)
    records = scratch.store(records.filter("length <= own").select(*names).union(mended))

    sizes = records.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("payload_bytes").alias("stored"))
    return records.join(sizes, "refers_to", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "stored")).select(*names)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    scratch = Scratch(spark, "archives")
    path = scratch.path()
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    result = scratch.store(read_archives(spark, path, scratch))
    scratch.release(result)
    return result
