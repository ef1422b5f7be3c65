"""Web archives (WARC 1.1): pages written as records, and read back from their segments.

Writing: each page becomes the response it came in, its payload framed in chunks.  A long response is
cut into segments: the first is the response record, the others are continuation records that name it
as their origin and carry their number; the last one states the total length.  Of pages with the same
payload of at least ``LEAST_REPEATED`` bytes only the one of the largest id is written whole; the
others become revisit records that point to it.  Files are gzipped text, written by Spark's own
committer, so a lost task leaves nothing half-written behind.

Reading: a record begins after each line ``WARC/``, and its length says whether that was part of a
payload, so any payload is read whole.  Segments are grouped by their origin, ordered by number and
joined; a record that lacks one, or whose total length differs, has no payload.  Then the chunk
framing is decoded.

Null and empty pages have an empty payload.  Pages without an id are always written whole.  Repeated
rows give a record each; the largest id may then stand on several whole records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.llm.text import PIECE_BYTES, map_arrow, pieces
from mirrorlake.plans.lineage import checkpoint_root
from mirrorlake.tables import read_table

LEAST_REPEATED = 1000
SEGMENT_BYTES, CHUNK_BYTES = 32_768, 8_192
END, MARK = "\r\n\r\n", "WARC/"
RESPONSE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, headers map<string,string>, block binary"


def parts(data: Column, size: int) -> Column:
    """Binary ``data`` cut into an array of parts of ``size`` bytes; none if it is empty."""
    starts = F.when(F.octet_length(data) > 0, F.sequence(F.lit(1), F.octet_length(data), F.lit(size))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.substring(data, at, F.lit(size)))


def chunked(data: Column, size: int = CHUNK_BYTES) -> Column:
    """Binary ``data`` in chunked transfer framing, as text of the same bytes."""
    framed = F.transform(parts(data, size), lambda part: F.concat(
        F.lower(F.hex(F.octet_length(part))), F.lit("\r\n"), part.cast("string"), F.lit("\r\n")))
    return F.concat(F.array_join(framed, ""), F.lit("0" + END))


def header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(name + ": "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def revisits(pages: DataFrame) -> DataFrame:
    """(``page_id``, ``digest``, ``refers_to``) of pages whose payload another page of a larger id has too."""
    long = pages.where(F.octet_length("body") >= LEAST_REPEATED).select("page_id", "digest")
    last = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")).where("first < refers_to")
    return long.join(last.drop("first"), "digest").where("page_id < refers_to").distinct()


def as_records(pages: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The archive records of ``page_id``, ``url`` and ``html``, without the line ends after each."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("body")).withColumn("digest", F.sha1("body"))
    known = pages.join(revisits(pages), ["page_id", "digest"], "left")
    block = F.when(F.col("refers_to").isNull(), F.concat(F.lit(RESPONSE + "Transfer-Encoding: chunked" + END), chunked(F.col("body")))).otherwise(
        F.concat(F.lit(RESPONSE + "Content-Length: "), F.octet_length("body").cast("string"), F.lit(END)))
    blocks = known.select("page_id", "url", "digest", "refers_to", F.expr("uuid()").alias("id"), block.cast("binary").alias("block"))
    segments = blocks.select("page_id", "url", "digest", "refers_to", "id", F.octet_length("block").alias("total"),
                             F.posexplode(parts(F.col("block"), segment_bytes)).alias("at", "part"))
    first, several = F.col("at") == 0, F.col("total") > segment_bytes
    last = (F.col("at") + 1) * segment_bytes >= F.col("total")
    name = lambda value: F.concat(F.lit("<urn:uuid:"), value, F.lit(">"))
    only = lambda condition, value: F.when(condition, value)
    return segments.select(F.concat(
        F.lit(MARK + "1.1\r\n"),
        header("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        header("WARC-Record-ID", name(F.when(first, F.col("id")).otherwise(F.concat_ws("-", "id", "at")))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        header("WARC-Payload-Digest", only(first, F.concat(F.lit("sha1:"), "digest"))),
        header("WARC-Profile", only(F.col("refers_to").isNotNull(), F.lit(SAME_PAYLOAD))),
        header("WARC-Segment-Number", only(several, F.col("at") + 1)),
        header("WARC-Segment-Origin-ID", only(~first, name(F.col("id")))),
        header("WARC-Segment-Total-Length", only(several & last, F.col("total"))),
        header("Page-ID", F.col("page_id")), header("Refers-To-Page-ID", F.col("refers_to")),
        header("Content-Type", only(first, F.lit("application/http;msgtype=response"))),
        header("Content-Length", F.octet_length("part")),
        F.lit("\r\n"), F.col("part").cast("string")).alias("value"))


def write_archive(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` as archive files into the new ``folder``."""
    as_records(pages, segment_bytes).write.option("lineSep", END).option("compression", "gzip").text(folder)


def split_records(rows: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record; ``rows`` are what stands between ``END + MARK``."""
    held: list[bytes] = []
    for row in rows:
        if not held:
            head, _, rest = row.removeprefix(MARK.encode()).partition(END.encode())
            lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
            headers = {name.strip().lower(): value.strip() for name, _, value in lines}
            row, missing = rest, int(headers.get("content-length", 0))
        else:  # the payload holds the mark itself
            row = (END + MARK).encode() + row
        held.append(row)
        missing -= len(row)
        if missing <= 0:
            block = b"".join(held)
            yield headers, block[:len(block) + missing] if missing else block
            held = []


def read_records(spark: SparkSession, folder: str, segmented: bool | None = None) -> DataFrame:
    """All records of the gzipped archives in ``folder``; only those in several segments, or only the others, if told."""

    def run(batches):
        rows = (row for batch in batches for piece in pieces([batch], "value") for row in piece.column("value").to_pylist())
        found, size = [], 0
        for headers, block in split_records(rows):
            if headers and segmented in (None, "warc-segment-number" in headers):
                found.append((headers.get("warc-record-id"), headers.get("warc-type"), list(headers.items()), block))
                size += len(block)
            if size > PIECE_BYTES or len(found) > 10_000:
                yield _batch(found)
                found, size = [], 0
        yield _batch(found)

    lines = spark.read.option("lineSep", END + MARK).text(folder).select(F.col("value").cast("binary"))
    return map_arrow(lines, ["value"], run, RECORDS)


def _batch(records: list[tuple]) -> pa.RecordBatch:
    columns = zip(*records) if records else [[]] * 4
    kinds = [pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
    return pa.record_batch([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], ["record_id", "record_type", "headers", "block"])


def reassembled(segments: DataFrame) -> DataFrame:
    """One record for each origin: its segments' blocks by number, or no block if any is missing or the length differs."""
    named = lambda name: F.element_at("headers", name)
    found = segments.select(
        F.coalesce(named("warc-segment-origin-id"), "record_id").alias("record_id"), "record_type", "headers",
        named("warc-segment-number").cast("int").alias("number"), named("warc-segment-total-length").cast("long").alias("total"), "block")
    whole = found.groupBy("record_id").agg(
        F.max_by("record_type", -F.col("number")).alias("record_type"), F.max_by("headers", -F.col("number")).alias("headers"),
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "block"))).alias("segments"))
    complete = (F.col("segments.number") == F.sequence(F.lit(1), F.size("segments"))) & (
        F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s["block"])) == F.col("total"))
    joined = F.array_join(F.transform("segments", lambda s: s["block"].cast("string")), "").cast("binary")
    return whole.select("record_id", "record_type", "headers", F.when(complete, joined).alias("block"))


def unchunked(data: bytes) -> bytes:
    """The payload inside chunked transfer framing."""
    found, at = [], 0
    while True:
        end = data.index(b"\r\n", at)
        size = int(data[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(found)
        found.append(data[end + 2:end + 2 + size])
        at = end + 4 + size


def response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and decoded payload of an HTTP response."""
    head, _, body = block.partition(END.encode())
    lines = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    return headers, unchunked(body) if headers.get("transfer-encoding", "").lower().endswith("chunked") else body


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every response and revisit in ``folder``: ``record_type``, ``headers``, ``http_headers`` and decoded ``payload``.

    The payload of an incomplete record is null, that of a revisit empty.
    """

    def run(batches):
        for piece in pieces(batches, "block"):
            found = [({}, None) if block is None else response(block) for block in piece.column("block").to_pylist()]
            yield pa.record_batch({"record_type": piece.column("record_type"), "headers": piece.column("headers"),
                                   "http_headers": pa.array([list(h.items()) for h, _ in found], pa.map_(pa.string(), pa.string())),
                                   "payload": pa.array([body for _, body in found], pa.binary())})

    records = read_records(spark, folder, segmented=False).unionByName(reassembled(read_records(spark, folder, segmented=True)))
    return map_arrow(records.where("record_type IN ('response', 'revisit')"), ["record_type", "headers", "block"], run,
                     "record_type string, headers map<string,string>, http_headers map<string,string>, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of ``pages``, archived in a new folder of the checkpoint folder and read back."""
    archive = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, folder, "pages"), archive)
    revisit, named = F.col("record_type") == "revisit", lambda name: F.element_at("headers", name)
    return read_responses(spark, archive).select(
        named("page-id").cast("long").alias("page_id"),
        F.when(revisit, F.element_at("http_headers", "content-length").cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index(named("warc-payload-digest"), ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", named("refers-to-page-id").cast("long").alias("refers_to"))
